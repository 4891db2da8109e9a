"""Queries on clans."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fragledger.jobs.reports import refresh_versus_dashboard
from fragledger.operators import clans, standings, wars
from fragledger.plans.defaults import LEFT_CLAN, RIGHT_CLAN, WATCHED_CLANS
from fragledger.plans.inputs import distinct_events, history
from fragledger.sources import tables
from fragledger.sources.store import Store
from fragledger.workspace import make_scratch_path


def clan_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank clans by their members' kills, with deaths, member count and clan K/D."""
    return clans.clan_leaderboard(tables.stored_stats(spark, data_dir))


def distinct_clans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted list of current clans for the dashboard's clan selectors."""
    return clans.distinct_clans(tables.stored_stats(spark, data_dir))


def clan_totals(
    spark: SparkSession, data_dir: str, clan_names: Sequence[str] = WATCHED_CLANS
) -> DataFrame:
    """Return member, kill and death counts for the given clans, with zeros for empty clans."""
    return clans.clan_totals(tables.stored_stats(spark, data_dir), clan_names)


def clan_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's player ranking for every clan."""
    return clans.clan_rankings(tables.stored_stats(spark, data_dir))


def clan_versus_dashboard(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    left: str = LEFT_CLAN,
    right: str = RIGHT_CLAN,
) -> DataFrame:
    """Compare the totals and rankings of two clans. Also writes the list of selectable clans."""
    target = Store(spark, output or make_scratch_path(spark, "dashboard"))
    dashboard = refresh_versus_dashboard(
        tables.stored_stats(spark, data_dir), left, right, target
    )
    return dashboard["versus"]


def clan_versus_timeline(
    spark: SparkSession, data_dir: str, left: str = LEFT_CLAN, right: str = RIGHT_CLAN
) -> DataFrame:
    """Return the running score between two clans per minute of UTC message time."""
    kill_lines = wars.messages_with_fights(
        tables.kill_lines(spark, data_dir), left, right
    )
    return wars.clan_versus_timeline(distinct_events(kill_lines), left, right)


def clan_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score of every pair of clans that fought each other."""
    return wars.clan_head_to_head(history(spark, data_dir))


def clan_battles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each clan pair's fights into battles by inactivity gap, each with its id range."""
    return wars.clan_battles(history(spark, data_dir))


def battle_scoreboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank both sides' players in every battle, without requiring a session for each."""
    return wars.battle_scoreboards(history(spark, data_dir))


def clan_credit_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare clan totals by current membership with the totals recorded under each clan's tag."""
    return wars.clan_credit_shift(history(spark, data_dir))


def clan_standings_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an end-of-day snapshot of the clan standings for every day with a kill."""
    return standings.daily_standings(history(spark, data_dir))
