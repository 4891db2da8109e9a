"""Shared query inputs derived from a data directory."""

from pyspark.sql import DataFrame, Row, SparkSession

from fragledger.operators.events import dedup_events
from fragledger.operators.messages import valid_messages
from fragledger.operators.sessions import active_session
from fragledger.schemas import ARRIVAL_ORDER, KILL_COLUMNS
from fragledger.sources import tables


def read_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full text of every chat message with a valid id."""
    return valid_messages(tables.chat_messages(spark, data_dir))


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deduplicated event history from the parsed kill lines."""
    return distinct_events(tables.kill_lines(spark, data_dir))


def distinct_events(kill_lines: DataFrame) -> DataFrame:
    """Deduplicate kill lines to one row per event."""
    return dedup_events(kill_lines.select(*KILL_COLUMNS, *ARRIVAL_ORDER)).drop("copies")


def session_settings(spark: SparkSession, data_dir: str) -> Row:
    """Return the message id range and cursor of the active session."""
    session = active_session(tables.feed_sessions(spark, data_dir)).first()
    if session is None:
        raise ValueError(f"{data_dir} holds no session to follow")
    return session
