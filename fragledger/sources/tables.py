"""Readers for a data directory's ``<name>.parquet`` input tables, using explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fragledger import schemas

_STORED_STATS_SCHEMA = (
    "nick STRING, clan STRING, kills INT, deaths INT, kd DECIMAL(6,2), kill_streak INT, "
    "death_streak INT, cur_kill_streak INT, cur_death_streak INT"
)


def chat_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the channel history as nested messages."""
    return _read_table(spark, data_dir, "chat_messages", schemas.MESSAGE_SCHEMA)


def topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read archived topic records, each with the id of the micro-batch that consumed it."""
    schema = f"{schemas.RECORD_SCHEMA}, batch_id BIGINT"
    return _read_table(spark, data_dir, "topic_records", schema)


def kill_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read parsed kill lines before deduplication; ``hora`` is null if no time was posted."""
    return _read_table(spark, data_dir, "kill_lines", schemas.EVENT_SCHEMA)


def stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read events stored by earlier sessions, which lack line positions and processing times."""
    return _read_table(spark, data_dir, "stored_events", schemas.KILL_SCHEMA)


def stored_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read player stats stored by earlier sessions, widening types to prevent counter overflow."""
    raw_stats = _read_table(spark, data_dir, "stored_stats", _STORED_STATS_SCHEMA)
    return raw_stats.to(StructType.fromDDL(schemas.STATS_SCHEMA))


def feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the id ranges saved by an operator, each with its cursor."""
    return _read_table(spark, data_dir, "feed_sessions", schemas.SESSION_SCHEMA)


def service_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log lines collected from the services."""
    return _read_table(spark, data_dir, "service_logs", schemas.LOG_SCHEMA)


def _read_table(
    spark: SparkSession, data_dir: str, name: str, schema: str
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")
