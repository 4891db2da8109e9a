"""Data quality queries for the stored tables and the feed."""

from pyspark.sql import DataFrame, SparkSession

from fragledger.operators import quality
from fragledger.plans.inputs import history
from fragledger.sources import tables


def reconcile_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the parsed layer with the stored event table for each day."""
    return quality.reconcile_events(
        history(spark, data_dir), tables.stored_events(spark, data_dir)
    )


def missing_id_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id ranges that must be replayed to backfill gaps in the stored event table."""
    stored = tables.stored_events(spark, data_dir)
    return quality.missing_id_ranges(history(spark, data_dir), stored)


def audit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored player rows that do not match the stored events or fail consistency checks."""
    stats = tables.stored_stats(spark, data_dir)
    return quality.audit_stats(stats, tables.stored_events(spark, data_dir))


def repair_late_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corrected streaks and clan of players affected by late-arriving messages."""
    return quality.repair_late_streaks(history(spark, data_dir))


def nick_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate nicks that may split one player's stats or impersonate another player."""
    return quality.nick_variants(history(spark, data_dir))


def posted_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure offsets of posted times from UTC message time, as the minute timeline mixes both."""
    return quality.posted_clock_offsets(tables.kill_lines(spark, data_dir))
