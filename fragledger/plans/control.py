"""Queries for the control page: summary, timelines and feed sessions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fragledger.jobs.reports import refresh_control_page
from fragledger.operators import sessions, timeline
from fragledger.plans.defaults import AS_OF
from fragledger.plans.inputs import read_channel, distinct_events, history
from fragledger.sources import tables
from fragledger.sources.store import Store
from fragledger.workspace import make_scratch_path


def control_report(
    spark: SparkSession, data_dir: str, output: str | None = None, now: datetime = AS_OF
) -> DataFrame:
    """Write all control page tables and return the single-row summary."""
    page_tables = refresh_control_page(
        tables.stored_events(spark, data_dir),
        tables.stored_stats(spark, data_dir),
        tables.feed_sessions(spark, data_dir),
        tables.service_logs(spark, data_dir),
        now,
        Store(spark, output or make_scratch_path(spark, "control")),
    )
    return page_tables["summary"]


def kills_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored kills per HH:MM label, with each count as a percentage of the peak."""
    return timeline.kills_per_minute(tables.stored_events(spark, data_dir))


def recent_kills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 most recent kill events."""
    lines = timeline.filter_latest_messages(tables.kill_lines(spark, data_dir))
    return timeline.recent_kills(distinct_events(lines))


def message_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's next page of up to 100 messages between its cursor and stop id."""
    raw_messages = tables.chat_messages(spark, data_dir)
    return sessions.message_pages(raw_messages, tables.feed_sessions(spark, data_dir))


def session_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's message count, final cursor and resulting status."""
    return sessions.session_cursors(
        read_channel(spark, data_dir), tables.feed_sessions(spark, data_dir)
    )


def session_summaries(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return each session's totals, first and last message ids, status and duration."""
    feed_sessions = tables.feed_sessions(spark, data_dir)
    return sessions.session_summaries(history(spark, data_dir), feed_sessions, now)


def session_player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute player stats for all sessions at once, avoiding a reset and replay per session."""
    feed_sessions = tables.feed_sessions(spark, data_dir)
    return sessions.session_player_stats(history(spark, data_dir), feed_sessions)
