"""Repeated lookups of opponent values without reshuffling the duels.

Players are hash-partitioned, with the partition id in ``zone``. Each partition's duels are packed
into a few cached rows, its *adjacency blocks*, which reference players by index into the
partition's ``inbox`` array. A lookup then shuffles only the values, using a precomputed routing
table: each value is sent once to every partition that needs it. To avoid skew, the duels of a
*hub*, a player with too many opponents for one block, are stored in those opponents' partitions.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fragledger.operators.ordering import cumulative_frame

SIDES_PER_BLOCK = 2**19

_BLOCKS_PER_ZONE = 4
_HUB_SHARE = 1 / 8

_PARCELS = """inline(transform(routes, route -> struct(
    route.target AS zone, transform(route.slots, slot -> held[slot]) AS parcel)))"""
_MEMBERS = """inline(transform(members, member -> struct(
    member.nick AS nick,
    inbox[member.place] AS own_value,
    transform(member.faced, side -> struct(
        side.wins AS wins, side.losses AS losses, inbox[side.place] AS opponent_value)) AS faced
)))"""


class _PartitionLayout(NamedTuple):
    zones: int

    def home(self, nick: str) -> Column:
        return F.pmod(F.xxhash64(nick), self.zones).cast("int")

    def gather(self, rows: DataFrame) -> DataFrame:
        # Hash partitioning on zone would leave some tasks empty and give others several zones.
        return rows.repartitionById(self.zones, "zone")


@contextmanager
def opponent_lookup(
    edges: DataFrame, players: DataFrame
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Prepare ``edges`` (``nick``, ``opponent``, ``wins``, ``losses``) for repeated lookups.

    ``players`` must have one row per ``nick``, with its number of ``opponents``. The yielded
    function takes a DataFrame with a ``value`` for exactly those nicks and returns ``nick``,
    ``wins``, ``losses``, ``own_value`` and ``opponent_value`` for each edge.
    """
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    n_edges = players.agg(F.zeroifnull(F.sum("opponents"))).first()[0]
    layout = _PartitionLayout(
        max(parallelism, ceil(n_edges / (SIDES_PER_BLOCK * _BLOCKS_PER_ZONE)))
    )
    with _eagerly_cached(
        _build_adjacency_blocks(edges, players, layout)
    ) as blocks, _eagerly_cached(_build_routing_table(blocks, layout)) as routes:
        yield partial(_look_up_opponent_values, blocks, routes, layout)


@contextmanager
def _eagerly_cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` eagerly, since Spark only knows the partitioning of a materialized cache."""
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


def _build_adjacency_blocks(
    edges: DataFrame, players: DataFrame, layout: _PartitionLayout
) -> DataFrame:
    """Build one row per block: ``members`` with their edges, and its share of ``wanted`` nicks."""
    is_hub = F.col("opponents") > SIDES_PER_BLOCK * _HUB_SHARE
    # Safe to broadcast: there are at most a few hubs per block.
    hubs = F.broadcast(
        players.filter(is_hub).select("nick", F.lit(True).alias("is_hub"))
    )
    partition_id = F.when(F.col("is_hub"), layout.home("opponent")).otherwise(
        layout.home("nick")
    )
    assigned_edges = (
        edges.join(hubs, "nick", "left").withColumn("zone", partition_id).drop("is_hub")
    )

    # Add self-loops so that each player's own value also gets an inbox index.
    all_partitions = F.sequence(F.lit(0), F.lit(layout.zones - 1))
    player_partitions = F.when(is_hub, all_partitions).otherwise(
        F.array(layout.home("nick"))
    )
    nick, opponent = F.col("nick"), F.col("opponent")
    self_loops = players.select(
        nick, nick.alias("opponent"), F.explode(player_partitions).alias("zone")
    )

    window = Window.partitionBy("zone").orderBy("source", "opponent")
    is_first = ~opponent.eqNullSafe(F.lag(opponent).over(window))
    edge = F.struct("place", "wins", "losses")
    return (
        layout.gather(assigned_edges.unionByName(self_loops, allowMissingColumns=True))
        .withColumn("source", layout.home("opponent"))
        .withColumn("wanted", F.when(is_first, opponent))
        .withColumn(
            "place", (F.count("wanted").over(cumulative_frame(window)) - 1).cast("int")
        )
        .groupBy("zone", "nick")
        .agg(
            F.max(F.when(opponent == nick, F.col("place"))).alias("place"),
            F.collect_list(F.when(opponent != nick, edge)).alias("faced"),
            F.collect_list("wanted").alias("wanted"),
        )
        .groupBy("zone", F.pmod(F.hash("nick"), _BLOCKS_PER_ZONE).alias("block"))
        .agg(
            F.collect_list(F.struct("nick", "place", "faced")).alias("members"),
            F.flatten(F.collect_list("wanted")).alias("wanted"),
        )
    )


def _build_routing_table(blocks: DataFrame, layout: _PartitionLayout) -> DataFrame:
    """For each partition, list the sorted-player indices (``slots``) that each ``target`` needs."""
    requests = blocks.select(
        F.col("zone").alias("target"), F.explode("wanted").alias("nick")
    )
    return (
        layout.gather(requests.withColumn("zone", layout.home("nick")))
        .withColumn(
            "slot", F.dense_rank().over(Window.partitionBy("zone").orderBy("nick")) - 1
        )
        .groupBy("zone", "target")
        .agg(F.sort_array(F.collect_list("slot")).alias("slots"))
        .groupBy("zone")
        .agg(F.collect_list(F.struct("target", "slots")).alias("routes"))
    )


def _look_up_opponent_values(
    blocks: DataFrame, routes: DataFrame, layout: _PartitionLayout, values: DataFrame
) -> DataFrame:
    partition_values = (
        layout.gather(values.select(layout.home("nick").alias("zone"), "nick", "value"))
        .groupBy("zone")
        .agg(_collect_ordered("value", "nick").alias("held"))
    )
    outgoing_values = routes.join(
        partition_values.hint("shuffle_hash"), "zone"
    ).withColumnRenamed("zone", "source")
    incoming_values = (
        layout.gather(outgoing_values.selectExpr("source", _PARCELS))
        .groupBy("zone")
        .agg(F.flatten(_collect_ordered("parcel", "source")).alias("inbox"))
    )
    members = blocks.join(incoming_values.hint("shuffle_hash"), "zone").selectExpr(
        _MEMBERS
    )
    return members.select("nick", "own_value", F.inline("faced"))


def _collect_ordered(column: str, by: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(by, column)))[column]
