"""Operational queries: ingestion metrics, redeliveries, logs and recovery."""

from pyspark.sql import DataFrame, SparkSession

from fragledger.operators import logs, monitoring
from fragledger.sources import tables
from fragledger.workspace import make_scratch_path


def batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the strict processor's messages, parsed kills and accepted kills per batch."""
    records = tables.topic_records(spark, data_dir)
    return monitoring.batch_metrics(records, tables.stored_events(spark, data_dir))


def message_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parsed and accepted kills per delivery, with a running total of accepted kills."""
    records = tables.topic_records(spark, data_dir)
    return monitoring.message_metrics(records, tables.stored_events(spark, data_dir))


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redelivered messages and whether edits to them added kills."""
    return monitoring.redelivery_report(tables.topic_records(spark, data_dir))


def recover_skipped_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recover kills from messages skipped after a database error and write them for merging."""
    recovered = monitoring.recover_skipped(
        tables.service_logs(spark, data_dir),
        tables.topic_records(spark, data_dir),
        tables.stored_events(spark, data_dir),
    )
    path = f"{output or make_scratch_path(spark, 'recovery')}/recovered_events"
    recovered.write.parquet(path)
    return spark.read.schema(recovered.schema).parquet(path)


def log_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 60 log lines of each service."""
    return logs.log_tail(tables.service_logs(spark, data_dir))


def log_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify log lines as error, warning, ok or none using the control page's keywords."""
    return logs.with_severity(tables.service_logs(spark, data_dir)).drop("line")


def log_event_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log lines by service, event type and hour."""
    return logs.log_event_rollup(tables.service_logs(spark, data_dir))


def service_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each service's failures into outages, with their time span and most frequent error."""
    return logs.service_outages(tables.service_logs(spark, data_dir))
