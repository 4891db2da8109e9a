"""Fight graph analysis: connected components of players and a max-cut partition of clans."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fragledger.operators.duels import (
    aggregate_duels,
    unpivot_duels,
    join_player_columns,
)
from fragledger.operators.joins import look_up
from fragledger.workspace import discard, materialize, materialize_measured


def fight_components(kills: DataFrame) -> DataFrame:
    """Return each player's connected ``component``, labelled by its minimum nick, and its size.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Every node merges into the node
    with the lowest hash in its neighbourhood, which shrinks the graph by a constant factor per
    iteration, even along chains. The merge mappings are then composed in reverse order.
    """
    edges = materialize(_to_undirected_edges(kills, "nick_kill", "nick_death"))
    mappings = []
    for seed in count():
        mappings.append(materialize(_find_merge_targets(edges, seed)))
        contracted = _to_undirected_edges(
            join_player_columns(edges, mappings[-1], "group"), "a_group", "b_group"
        )
        next_edges, metrics = materialize_measured(
            contracted.filter("a != b"), links=F.count("*")
        )
        discard(edges)
        edges = next_edges
        if not metrics["links"]:
            break

    groups = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        joined = mapping.join(groups.toDF("group", "later"), "group", "left")
        groups = joined.select("nick", F.coalesce("later", "group").alias("group"))
    groups = materialize(groups)
    discard(edges, *mappings)
    components = groups.groupBy("group").agg(
        F.min("nick").alias("component"), F.count("*").alias("component_size")
    )
    return look_up(groups, components, ["group"]).drop("group")


def clan_alliances(events: DataFrame) -> DataFrame:
    """Split clans into two camps so that at least half of each clan's fights are cross-camp.

    Uses local search for a maximum cut. Each iteration increases the number of cross-camp fights,
    which guarantees termination. The search stops only when no clan gains by switching camps.
    """
    clan_duels = materialize(
        aggregate_duels(events, winner="cla_kill", loser="cla_death")
    )
    fights = F.col("wins") + F.col("losses")
    is_cross_camp = F.col("a_camp") != F.col("b_camp")
    camps = materialize(
        unpivot_duels(clan_duels).select("nick", F.lit(0).alias("camp")).distinct()
    )
    for seed in count():
        directed_edges = unpivot_duels(
            join_player_columns(clan_duels, camps, "camp"),
            camp=(F.col("a_camp"), F.col("b_camp")),
        )
        clan_stats, metrics = materialize_measured(
            directed_edges.groupBy("nick", "camp")
            .agg(
                F.sum(fights).alias("fights"),
                F.sum(F.when(is_cross_camp, fights).otherwise(0)).alias("cross_fights"),
            )
            .withColumn("gain", F.col("fights") - 2 * F.col("cross_fights")),
            restless=F.count_if(F.col("gain") > 0),
        )
        discard(camps)
        if not metrics["restless"]:
            break
        camps = materialize(_reassign_camps(clan_duels, clan_stats, seed))
        discard(clan_stats)
    discard(clan_duels)
    return clan_stats.select(
        F.col("nick").alias("clan"), "fights", "camp", "cross_fights"
    )


def _to_undirected_edges(df: DataFrame, src: str, dst: str) -> DataFrame:
    return df.select(
        F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b")
    ).distinct()


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to a ``group``: the lowest-hash node among itself and its neighbours."""
    endpoints = [
        F.struct(
            F.xxhash64(endpoint, F.lit(seed)).alias("rank"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("a", "b")
    ]
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("nick"),
            F.least(*endpoints).alias("lowest"),
        )
        .groupBy("nick")
        .agg(F.min("lowest")["node"].alias("group"))
    )


def _reassign_camps(
    clan_duels: DataFrame, clan_stats: DataFrame, seed: int
) -> DataFrame:
    """Switch the camp of every clan whose gain stays positive regardless of concurrent switches.

    When two opponents leave the same camp together, their mutual fights add nothing to the cut.
    That penalty is charged to the clan with the lower gain, which switches only if its gain exceeds
    its total penalty.
    """
    a_rank, b_rank = (
        F.struct(f"{side}_gain", F.xxhash64(side, F.lit(seed)), side)
        for side in ("a", "b")
    )
    penalties = (
        join_player_columns(
            clan_duels, clan_stats.filter(F.col("gain") > 0), "camp", "gain"
        )
        .filter(F.col("a_camp") == F.col("b_camp"))
        .groupBy(
            F.when(a_rank < b_rank, F.col("a")).otherwise(F.col("b")).alias("nick")
        )
        .agg(F.sum(2 * (F.col("a_wins") + F.col("b_wins"))).alias("risk"))
    )
    camp = F.col("camp")
    new_camp = F.when(F.col("gain") > F.zeroifnull("risk"), 1 - camp).otherwise(camp)
    return clan_stats.join(penalties, "nick", "left").select(
        "nick", new_camp.alias("camp")
    )
