"""Helpers to build test inputs and collect results. All players and messages are synthetic."""

import json
from collections import Counter
from datetime import datetime, timezone

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fragledger.schemas import EVENT_SCHEMA, RECORD_SCHEMA

MONDAY = datetime(2025, 11, 10, tzinfo=timezone.utc)
MINUTE, HOUR, DAY = 60_000, 3_600_000, 86_400_000
TABLES = (
    "chat_messages",
    "topic_records",
    "kill_lines",
    "stored_events",
    "stored_stats",
    "feed_sessions",
    "service_logs",
)


def make_message_id(offset_ms=0, sequence=0):
    """Return the ID of a message posted ``offset_ms`` after the start of ``MONDAY``."""
    return (
        (int(MONDAY.timestamp()) * 1000 + offset_ms - 1420070400000) << 22
    ) + sequence


def format_kill_line(killer, victim, hora="18:17", emojis=1):
    """Format a kill line. ``killer`` and ``victim`` are given as ``clan/nick``."""
    emoji_tokens = "<:sword:1> " * emojis
    players = ["`[{}]`**{}**".format(*player.split("/")) for player in (killer, victim)]
    time_prefix = f"`{hora}` " if hora else ""
    return f":crossed_swords: {time_prefix}{emoji_tokens}{players[0]} matou {emoji_tokens}{players[1]}"


def make_envelope(msg_id, *lines):
    return json.dumps({"id": str(msg_id), "content": "\n".join(lines)}).encode()


def make_df(spark, rows, schema):
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    struct = StructType.fromDDL(schema)
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct)), struct
    )


def records(spark, payloads, first_offset=0):
    rows = [
        (offset, MONDAY, payload)
        for offset, payload in enumerate(payloads, first_offset)
    ]
    return make_df(spark, rows, RECORD_SCHEMA)


def event(sequence, killer, victim, offset_ms=None):
    """Build an event dict with its own message ID.

    Each player is given as ``clan/nick``, or as a bare nick that is also used as the clan.
    """
    return {
        "msg_id": make_message_id(
            sequence if offset_ms is None else offset_ms, sequence
        ),
        "hora": "18:17",
        "cla_kill": killer.split("/")[0],
        "nick_kill": killer.split("/")[-1],
        "cla_death": victim.split("/")[0],
        "nick_death": victim.split("/")[-1],
        "record_offset": sequence,
        "line_no": 0,
    }


def events(spark, kills):
    """Create an events DataFrame from ``(killer, victim[, offset_ms])`` tuples, in input order."""
    return make_df(
        spark, [event(n, *kill) for n, kill in enumerate(kills)], EVENT_SCHEMA
    )


def collect_rows(df):
    """Collect rows as tuples, converting timestamps to naive UTC datetimes."""
    columns = (column.to_pylist() for column in df.toArrow().columns)
    return [tuple(map(_normalize_value, row)) for row in zip(*columns)]


def collect_row_counts(df):
    return Counter(collect_rows(df))


def collect_by_key(df):
    """Return a dict mapping the first column, which must be unique, to the remaining values."""
    rows = collect_rows(df)
    values_by_key = {key: tuple(values) for key, *values in rows}
    assert len(values_by_key) == len(rows)
    return values_by_key


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df):
    """Execute the plan and count shuffle records written, excluding those that populate a cache."""

    def sum_shuffle_records(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        records_written = metric.get().value() if metric.isDefined() else 0
        return records_written + sum(
            sum_shuffle_records(children.apply(n)) for n in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value
