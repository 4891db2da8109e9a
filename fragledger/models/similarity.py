"""Find players with similar opponent sets exactly, without an all-pairs comparison.

This is a prefix-filtered set similarity join (Xiao et al., 2008). Each player's opponents are
sorted by ascending frequency. Two lists can only reach the threshold if their prefixes overlap, so
only the prefixes are joined. High-frequency opponents sort last: they count towards the
similarity, but only generate candidates when they alone could satisfy the threshold.

Prefixes are joined on pairs of opponents, so one popular opponent does not inflate the candidate
set. To limit the number of join keys, opponents are hashed into c buckets. Two of the first c + 1
shared opponents must fall in the same bucket, so only pairs within a bucket are needed.

Players are first assigned numeric IDs in order of opponent count. The IDs replace nicks in every
list and join, where they take far less space and also provide the frequency ordering.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fragledger.operators.duels import (
    aggregate_duels,
    unpivot_duels,
    join_player_columns,
)
from fragledger.operators.ordering import number_rows
from fragledger.workspace import materialize

SHARD_SIZE = 4096

# Floating-point tolerance, so the filters do not drop a pair that is exactly on the threshold.
_SLACK = 1e-6


def similar_players(
    kills: DataFrame, threshold: float = 0.5, min_opponents: int = 5
) -> DataFrame:
    """Return all player pairs whose opponent sets have a Jaccard similarity >= ``threshold``."""
    pairs = materialize(aggregate_duels(kills))
    opponent_counts = (
        unpivot_duels(pairs).groupBy("nick").agg(F.count("*").alias("size"))
    )
    players = materialize(number_rows(opponent_counts, [], ["size", "nick"], "number"))
    a_id, b_id, a_size, b_size = map(
        F.col, ("a_number", "b_number", "a_size", "b_size")
    )
    pairs_with_ids = join_player_columns(pairs, players, "number", "size")
    entries = (
        unpivot_duels(
            pairs_with_ids,
            player=(a_id, b_id),
            opponent=(b_id, a_id),
            size=(a_size, b_size),
        )
        .filter(F.col("size") >= min_opponents)
        .select("player", "size", "opponent")
    )
    lists = number_rows(entries, ["player"], ["opponent"], "place")

    overlap = F.col("shared_opponents")
    similar_pairs = (
        _count_shared(_find_candidate_pairs(lists, threshold), lists)
        .select(
            "small",
            "large",
            overlap,
            (overlap / (F.col("small_size") + F.col("large_size") - overlap)).alias(
                "similarity"
            ),
        )
        .filter(F.col("similarity") >= threshold)
    )
    for side in ("small", "large"):
        similar_pairs = similar_pairs.join(
            players.select("number", "nick").toDF(side, f"{side}_nick"), side
        )
    nick_cols = "small_nick", "large_nick"
    return similar_pairs.select(
        F.least(*nick_cols).alias("nick_a"),
        F.greatest(*nick_cols).alias("nick_b"),
        overlap,
        "similarity",
    )


def _find_candidate_pairs(lists: DataFrame, threshold: float) -> DataFrame:
    """Return the (``small``, ``large``) player pairs whose prefixes could meet the threshold."""
    size = F.col("size")
    small_size = F.col("small_size")
    large_size = F.col("large_size")
    # Compare lists in the smaller one's size band, using half its minimum overlap as bucket count.
    num_hash_buckets = F.floor(F.pow(2.0, "band") * threshold / (1 + threshold))
    # Upper bound on the overlap if at most num_hash_buckets shared opponents precede this entry.
    max_overlap = size - F.col("place") + 1 + num_hash_buckets

    def required_overlap(combined_size: Column) -> Column:
        return combined_size * threshold / (1 + threshold) - _SLACK

    def build_prefix_keys(side: str, min_partner_size: Column) -> DataFrame:
        prefix_entries = (
            lists.withColumn(
                "band",
                F.explode(
                    F.sequence(_size_bucket(min_partner_size), _size_bucket(size))
                ),
            )
            .withColumns({"colours": num_hash_buckets, "reach": max_overlap})
            .filter(F.col("reach") >= required_overlap(size + min_partner_size))
        )
        return _build_blocking_keys(prefix_entries).toDF(
            "key", side, f"{side}_size", f"{side}_reach"
        )

    return (
        build_prefix_keys("small", size)
        .join(build_prefix_keys("large", size * threshold), "key")
        .filter(F.col("small") < F.col("large"))
        .filter(
            F.least("small_reach", "large_reach", small_size)
            >= required_overlap(small_size + large_size)
        )
        .select("small", "small_size", "large", "large_size")
        .distinct()
    )


def _size_bucket(size: Column) -> Column:
    """Return the size band, ``floor(log2(size))``, with a minimum of 0."""
    return F.length(F.bin(F.floor(size))) - 1


def _build_blocking_keys(prefix_entries: DataFrame) -> DataFrame:
    """Build a key per opponent pair in a hash bucket, or per opponent if the bucket count is 0."""
    hash_bucket = F.pmod(F.xxhash64("opponent"), F.greatest("colours", F.lit(1)))
    bucketed = prefix_entries.groupBy(
        "player", "size", "band", "colours", hash_bucket
    ).agg(F.sort_array(F.collect_list(F.struct("opponent", "reach"))).alias("alike"))
    preceding_opponents = F.slice("alike.opponent", 1, F.col("index"))
    first_opponents = F.when(F.col("colours") > 0, preceding_opponents).otherwise(
        F.array("second.opponent")
    )
    return (
        bucketed.select("*", F.posexplode("alike").alias("index", "second"))
        .withColumn("first", F.explode(first_opponents))
        .select(
            F.xxhash64("band", "first", "second.opponent"),
            "player",
            "size",
            "second.reach",
        )
    )


def _count_shared(candidates: DataFrame, lists: DataFrame) -> DataFrame:
    """Add ``shared_opponents``, intersecting long lists shard by shard to limit row size.

    Shard counts are powers of two, so each large-list shard maps to exactly one small-list shard.
    """
    shard = F.pmod(F.xxhash64("opponent"), _shard_count("size")).alias("shard")
    sharded_lists = lists.groupBy("player", shard).agg(
        F.collect_list("opponent").alias("part")
    )
    # Use a sort-merge join to avoid a broadcast: ID arrays are far larger in memory than on disk.
    shards = materialize(sharded_lists).hint("merge")
    last_shard = _shard_count("large_size") - 1
    shard_pairs = candidates.withColumn(
        "large_shard", F.explode(F.sequence(F.lit(0), last_shard))
    )
    shard_pairs = shard_pairs.withColumn(
        "small_shard", F.col("large_shard") % _shard_count("small_size")
    )
    for side in ("small", "large"):
        join_keys = [side, f"{side}_shard"]
        shard_pairs = shard_pairs.join(
            shards.toDF(*join_keys, f"{side}_part"), join_keys
        )
    shard_overlap = F.size(F.array_intersect("small_part", "large_part"))
    return shard_pairs.groupBy(candidates.columns).agg(
        F.sum(shard_overlap).alias("shared_opponents")
    )


def _shard_count(size: str) -> Column:
    exponent = F.greatest(F.ceil(F.log2(F.col(size) / SHARD_SIZE)), F.lit(0))
    return F.pow(2.0, exponent).cast("bigint")
