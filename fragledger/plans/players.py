"""Player analytics queries."""

from pyspark.sql import DataFrame, SparkSession

from fragledger.functions.ids import message_time
from fragledger.operators import players, stats
from fragledger.operators.events import with_known_time
from fragledger.operators.history import outcome_history
from fragledger.plans.inputs import history
from fragledger.schemas import ARRIVAL_ORDER
from fragledger.sources import tables
from fragledger.workspace import materialize


def player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's clan, kills, deaths, K/D and streaks from the full history."""
    return stats.player_stats(history(spark, data_dir))


def player_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's clan, kills and deaths without computing streaks."""
    return stats.player_totals(history(spark, data_dir))


def player_outcome_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's kills and deaths with the running totals and streak after each one."""
    return outcome_history(history(spark, data_dir).drop("hora")).select(
        *ARRIVAL_ORDER,
        "role",
        "msg_id",
        message_time().alias("event_time"),
        "nick",
        "clan",
        "opponent",
        "kills_so_far",
        "deaths_so_far",
        "streak",
    )


def kill_streak_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each kill streak that meets the highlight threshold and the player who ended it."""
    return players.kill_streak_runs(history(spark, data_dir))


def streak_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign stored players to tiers by best kill streak, using the dashboard's thresholds."""
    return players.streak_tiers(tables.stored_stats(spark, data_dir))


def clan_membership_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's clan membership periods; the stats table keeps only the latest clan."""
    return players.clan_membership_history(history(spark, data_dir))


def clan_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly transfers between clans, with the players' kills for the clan they left."""
    # Events without a timestamp cannot be ordered and would produce spurious transfers.
    memberships = players.clan_membership_history(
        with_known_time(history(spark, data_dir))
    )
    return players.clan_transfers(materialize(memberships))


def player_rivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's most frequent victim and most frequent killer."""
    return players.player_rivals(history(spark, data_dir))


def daily_top_killers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten players by kills, with that day's K/D and best streak."""
    return players.daily_top_killers(history(spark, data_dir))


def rolling_player_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each player's rolling seven-day K/D with their cumulative K/D."""
    return players.rolling_player_form(history(spark, data_dir))


def kill_farming_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players who inflate their stats by repeatedly killing a victim who rarely kills back."""
    return players.kill_farming_pairs(history(spark, data_dir))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly player retention, with cohorts defined by first active week."""
    return players.weekly_retention(tables.kill_lines(spark, data_dir))
