"""Clan tables built from player stats. All of a player's stats count towards their current clan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fragledger.functions.scores import clan_kd_label, streak_tier
from fragledger.operators.ordering import number_rows

_RANKING_COLUMNS = ("nick", "kills", "kill_streak", "deaths", "death_streak", "kd")


def clan_members(stats: DataFrame, *clans: str) -> DataFrame:
    """Return the players in the given clans. Names must match exactly."""
    return stats.filter(F.col("clan").isin(*clans))


def distinct_clans(stats: DataFrame) -> DataFrame:
    """Return the sorted names of clans with at least one member."""
    return stats.select("clan").dropna().distinct().orderBy("clan")


def clan_choices(stats: DataFrame) -> DataFrame:
    """Return distinct clan names with a ``place`` that preserves their order in a stored table."""
    return number_rows(distinct_clans(stats), [], ["clan"], "place")


def clan_leaderboard(stats: DataFrame) -> DataFrame:
    """Rank all clans by kills, descending. Players without a clan form one group."""
    kd_label = clan_kd_label(F.col("kills"), F.col("deaths"))
    return _rank_clans(stats.groupBy("clan").agg(*_member_aggregates())).select(
        "place",
        "clan",
        "members",
        "kills",
        "deaths",
        kd_label.try_cast("double").alias("kd"),
        kd_label.alias("kd_label"),
    )


def clan_standings(stats: DataFrame) -> DataFrame:
    """Rank all clans, including each clan's best kill streak and top killer."""
    top_killer = F.min_by("nick", F.struct(-F.col("kills"), "nick")).alias("top_nick")
    best_streak = F.max("kill_streak").alias("best_kill_streak")
    return _rank_clans(
        stats.groupBy("clan").agg(*_member_aggregates(), best_streak, top_killer)
    )


def clan_totals(stats: DataFrame, clans: Sequence[str]) -> DataFrame:
    """Return one row of totals per requested clan, with zeros for clans without members."""
    names = F.lit(list(dict.fromkeys(clans))).cast("array<string>")
    requested = stats.sparkSession.range(1, numPartitions=1).select(
        F.explode(names).alias("clan")
    )
    totals = clan_members(stats, *clans).groupBy("clan").agg(*_member_aggregates())
    return requested.join(totals, "clan", "left").fillna(0)


def clan_rankings(
    stats: DataFrame, group_cols: Sequence[str] = (), whole: bool = False
) -> DataFrame:
    """Rank players within each clan and ``group_cols`` group by descending kills, then nick."""
    members = stats.select(*group_cols, "clan", *_RANKING_COLUMNS).filter(
        F.col("clan").isNotNull()
    )
    ranked = number_rows(
        members, [*group_cols, "clan"], [F.desc("kills"), "nick"], "place", whole
    )
    return ranked.select(*group_cols, "clan", "place", *_RANKING_COLUMNS)


def clan_versus(stats: DataFrame, left: str, right: str) -> DataFrame:
    """Return two rows of clan totals, one per ``side``. Both sides may be the same clan."""
    clan = F.col("clan")
    sides = F.array_compact(
        F.array(F.when(clan == left, "left"), F.when(clan == right, "right"))
    )
    return clan_totals(stats, [left, right]).select(F.explode(sides).alias("side"), "*")


def versus_dashboard(stats: DataFrame, left: str, right: str) -> DataFrame:
    """Join both clans' full rankings with their totals. An empty side has one row, at place 0."""
    totals = clan_versus(stats, left, right).withColumnsRenamed(
        {"kills": "clan_kills", "deaths": "clan_deaths"}
    )
    # Safe to broadcast: the totals are exactly two rows.
    ranked = clan_rankings(clan_members(stats, left, right)).join(
        F.broadcast(totals), "clan"
    )
    empty_sides = totals.filter(F.col("members") == 0).withColumn("place", F.lit(0))
    return ranked.unionByName(empty_sides, allowMissingColumns=True).select(
        "side",
        "place",
        "clan",
        *_RANKING_COLUMNS,
        streak_tier(F.col("kill_streak")).alias("tier"),
        "members",
        "clan_kills",
        "clan_deaths",
    )


def _member_aggregates() -> list[Column]:
    sums = [F.sum(name).alias(name) for name in ("kills", "deaths")]
    return [F.count("*").alias("members"), *sums]


def _rank_clans(clans: DataFrame) -> DataFrame:
    return number_rows(clans, [], [F.desc("kills"), F.asc_nulls_last("clan")], "place")
