"""Reports on service logs, where most lines are JSON objects with ``ts`` and ``event``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fragledger.functions.ids import parse_id
from fragledger.functions.json_members import (
    extract_integer,
    parse_json_object,
    extract_string,
)
from fragledger.functions.times import HOUR_MS, MINUTE_MS, floor_div, period_start
from fragledger.operators.ordering import sessionize_spans, top_rows

# The control page's keywords for each severity, in order of precedence.
SEVERITY_KEYWORDS = {
    "err": ("error", "exception", "traceback", "errno", "failed", "critical"),
    "warn": ("warn", "aviso", "retry"),
    "ok": ("kill", "enviado", "upsert", "batch", "commit", "published", "processado"),
}

_TIME_FORMAT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
_FAILURE_EVENT = r"_(error|unavailable)\z"


def parse_logs(logs: DataFrame) -> DataFrame:
    """Parse each log line and add ``ts``, ``event``, ``msg_id`` and ``total_ms``.

    ``ts`` and ``event`` are both null for unstructured lines. ``msg_id`` is null unless it is a
    valid id, and ``total_ms`` is null unless it is a JSON integer.
    """

    def extract_fields(entry: Column) -> list[Column]:
        raw_ts = entry["ts"]
        return [
            F.when(raw_ts.rlike(_TIME_FORMAT), raw_ts.try_cast("timestamp_ltz")).alias(
                "ts"
            ),
            extract_string(entry["event"]).alias("event"),
            parse_id(entry["msg_id"]).alias("msg_id"),
            extract_integer(entry["total_ms"]).alias("total_ms"),
        ]

    schema = "ts: STRING, event: VARIANT, msg_id: STRING, total_ms: VARIANT"
    parsed_df = logs.select(
        "*", parse_json_object(F.col("line"), schema, extract_fields)
    )
    is_structured = F.col("ts").isNotNull() & F.col("event").isNotNull()
    return parsed_df.withColumns(
        {name: F.when(is_structured, F.col(name)) for name in ("ts", "event")}
    )


def with_severity(logs: DataFrame) -> DataFrame:
    """Add ``severity``: the first level with a keyword anywhere in the line, or ``none``."""
    matches = (
        F.when(_contains_any(keywords), level)
        for level, keywords in SEVERITY_KEYWORDS.items()
    )
    return logs.withColumn("severity", F.coalesce(*matches, F.lit("none")))


def log_tail(logs: DataFrame, limit: int = 60) -> DataFrame:
    """Return the last ``limit`` lines per service, numbered newest first in ``from_end``."""
    return top_rows(logs, ["service"], [F.desc("line_no")], limit, "from_end")


def log_event_rollup(logs: DataFrame) -> DataFrame:
    """Count lines by service, UTC hour and event. Unstructured lines form one group per service."""
    hour_start = period_start(F.unix_millis("ts"), HOUR_MS).alias("hour_start")
    return (
        parse_logs(logs)
        .groupBy("service", hour_start, "event")
        .agg(
            F.count("*").alias("lines"),
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
        )
    )


def service_outages(logs: DataFrame, gap_ms: int = MINUTE_MS) -> DataFrame:
    """Sessionize each service's failures into outages, each with its most frequent event.

    A gap of at least ``gap_ms`` between failures starts a new outage.
    """
    ts_ms = F.unix_millis("ts")
    spans = (
        parse_logs(logs)
        .filter(F.col("event").rlike(_FAILURE_EVENT))
        .groupBy("service", "event", floor_div(ts_ms, gap_ms).alias("period"))
        .agg(
            F.min(ts_ms).alias("first_ms"),
            F.max(ts_ms).alias("last_ms"),
            F.count("*").alias("lines"),
        )
    )
    failure_counts = (
        sessionize_spans(spans, ["service"], gap_ms)
        .groupBy("service", "chain_start_ms", "event")
        .agg(F.max("last_ms").alias("last_ms"), F.sum("lines").alias("lines"))
    )
    return failure_counts.groupBy(
        "service", F.timestamp_millis("chain_start_ms").alias("started_at")
    ).agg(
        F.timestamp_millis(F.max("last_ms")).alias("ended_at"),
        F.sum("lines").alias("failures"),
        F.min_by("event", F.struct(-F.col("lines"), "event")).alias("main_event"),
    )


def error_windows(
    logs: DataFrame,
    window_duration: str = "5 minutes",
    slide_duration: str = "1 minute",
) -> DataFrame:
    """Count structured lines and their errors by service and sliding window. Supports streaming."""
    return (
        parse_logs(logs)
        .filter(F.col("ts").isNotNull())
        .select(
            "service", "ts", _contains_any(SEVERITY_KEYWORDS["err"]).alias("is_error")
        )
        .groupBy("service", F.window("ts", window_duration, slide_duration))
        .agg(F.count_if("is_error").alias("errors"), F.count("*").alias("lines"))
        .select(
            "service", F.col("window.start").alias("window_start"), "errors", "lines"
        )
    )


def skipped_messages(logs: DataFrame) -> DataFrame:
    """Return the ids of messages skipped after a database error, each with ``errors_logged``."""
    return (
        parse_logs(logs)
        .filter("event = 'db_error' AND msg_id IS NOT NULL")
        .groupBy("msg_id")
        .agg(F.count("*").alias("errors_logged"))
    )


def _contains_any(keywords: tuple[str, ...]) -> Column:
    return F.lower("line").rlike("|".join(keywords))
