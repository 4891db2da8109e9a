"""Session reports. A session is a user-selected id range plus the producer's cursor within it."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fragledger.functions.grammar import build_message_text
from fragledger.functions.ids import (
    MAX_ID,
    MISSING_ID,
    NO_STOP,
    before_stop,
    message_ms,
)
from fragledger.functions.times import duration_label
from fragledger.operators.events import is_kill, outcomes
from fragledger.operators.joins import broadcast_if_small
from fragledger.operators.messages import with_message_id
from fragledger.operators.ordering import top_rows
from fragledger.operators.ranges import (
    join_ranges,
    session_ranges,
    build_disjoint_ranges,
)
from fragledger.operators.stats import merge_segment_summaries, stretches
from fragledger.schemas import ID_ORDER, PAGE_SIZE

# Display labels for the control page.
OPEN_STOP_LABEL = "∞ (live)"
STOPPED, LIVE = "STOPPED", "LIVE"
ENDED = "Encerrada"
RUNNING = "Em andamento"
NO_DATA = "Sem dados"
NO_DURATION = "—"


def active_session(sessions: DataFrame) -> DataFrame:
    """Return the session that the producer reads, which is the one with the lowest id."""
    return sessions.orderBy("session_id").limit(1)


def with_status(sessions: DataFrame, cursor: str = "last_msg_id") -> DataFrame:
    """Add ``stop_label`` and ``status``.

    A session is stopped once no id remains between its cursor and ``stop_id``.
    """
    stop_id = F.col("stop_id")
    is_bounded = stop_id != NO_STOP
    return sessions.withColumns(
        {
            "stop_label": F.when(is_bounded, stop_id.cast("string")).otherwise(
                OPEN_STOP_LABEL
            ),
            "status": F.when(
                is_bounded & (F.col(cursor) >= stop_id - 1), STOPPED
            ).otherwise(LIVE),
        }
    )


def with_duration(summaries: DataFrame, now: datetime) -> DataFrame:
    """Add ``duration_ms``, ``duration`` and ``mode``, given ``min_id``, ``max_id`` and ``status``.

    A session lasts from its first kill to its last if it is stopped, and until ``now`` otherwise.
    """
    is_stopped = F.col("status") == STOPPED
    end_ms = F.when(is_stopped, message_ms("max_id")).otherwise(
        F.unix_millis(F.lit(now))
    )
    mode = (
        F.when(F.col("min_id").isNull(), NO_DATA)
        .when(is_stopped, ENDED)
        .otherwise(RUNNING)
    )
    label = F.coalesce(duration_label(F.col("duration_ms")), F.lit(NO_DURATION))
    durations = summaries.withColumn("duration_ms", end_ms - message_ms("min_id"))
    return durations.withColumns({"duration": label, "mode": mode})


def serving_totals(events: DataFrame, stats: DataFrame) -> DataFrame:
    """Summarise both serving tables in one row: row counts, id bounds, clans, kills and deaths."""
    event_totals = events.agg(
        F.struct(F.count("*").alias("total_events"), *_id_bounds("msg_id"))
    )
    stat_totals = stats.agg(
        F.count("*").alias("total_players"),
        F.count_distinct("clan").alias("total_clans"),
        *(F.zeroifnull(F.sum(name)).alias(name) for name in ("kills", "deaths")),
    )
    combined = stat_totals.withColumn("events", event_totals.scalar())
    return combined.select("events.*", *stat_totals.columns)


def control_summary(
    events: DataFrame, stats: DataFrame, sessions: DataFrame, now: datetime
) -> DataFrame:
    """Return one row of serving table totals with the active session's status and duration."""
    active = active_session(sessions).select(
        F.struct("stop_id", "last_msg_id", "poll_interval")
    )
    summary = serving_totals(events, stats).withColumn("session", active.scalar())
    return with_duration(with_status(summary.select("*", "session.*")), now).select(
        "total_players",
        "total_events",
        "total_clans",
        "min_id",
        "max_id",
        "last_msg_id",
        "poll_interval",
        "stop_label",
        "status",
        "duration",
        "mode",
    )


def session_cursors(messages: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return each session's total and unpublished message counts and its final cursor position."""
    cursor = F.col("last_msg_id")
    counts = (
        join_ranges(messages.select("msg_id"), session_ranges(sessions))
        .groupBy("session_id")
        .agg(
            F.count("*").alias("messages"),
            F.max("msg_id").alias("end_cursor"),
            F.count_if(cursor.isNull() | (F.col("msg_id") > cursor)).alias("pending"),
        )
    )
    session_counts = (
        sessions.join(counts, "session_id", "left")
        .fillna(0, ["messages", "pending"])
        .withColumn("end_cursor", F.coalesce("end_cursor", "start_id"))
    )
    return with_status(session_counts, "end_cursor").select(
        "session_id", "messages", "end_cursor", "pending", "stop_label", "status"
    )


def message_pages(
    raw: DataFrame, sessions: DataFrame, size: int = PAGE_SIZE
) -> DataFrame:
    """Return the next page of messages after each session's cursor, truncated at ``stop_id``.

    ``reached_stop`` flags truncated pages. Pagination uses only the ids; only the selected
    messages are then fetched and flattened.
    """
    messages = with_message_id(raw)
    cursors = sessions.select(
        "session_id",
        "stop_id",
        F.coalesce("last_msg_id", "start_id").alias("after_id"),
        F.lit(MAX_ID).alias("through_id"),
    )
    # A message on any page is among the first `size` after the nearest preceding cursor, so one
    # pass over the ids finds the candidates for all sessions.
    spans = build_disjoint_ranges(cursors).withColumn("span", F.col("after_id"))
    ids = join_ranges(messages.select("msg_id"), spans)
    candidates = top_rows(ids, ["span"], ["msg_id"], size, "place").select("msg_id")
    pages = top_rows(
        join_ranges(candidates, cursors), ["session_id"], ["msg_id"], size, "place"
    )

    in_range = before_stop(F.col("msg_id"), F.col("stop_id"))
    reached_stop = F.bool_or(~in_range).over(Window.partitionBy("session_id"))
    entries = broadcast_if_small(
        pages.withColumn("reached_stop", reached_stop).filter(in_range)
    )
    text = build_message_text(F.col("content"), F.col("embeds")).alias("content")
    page_messages = messages.join(entries, "msg_id")
    return page_messages.select("session_id", "place", "msg_id", text, "reached_stop")


def session_summaries(
    events: DataFrame, sessions: DataFrame, now: datetime
) -> DataFrame:
    """Return each session's event, player and clan counts, id bounds, status and duration.

    The clan count uses each player's latest clan in the session.
    """
    ranges, span_outcomes = _split_at_session_bounds(events, sessions)
    span_totals = span_outcomes.groupBy("span_end", "nick").agg(
        F.count_if(is_kill()).alias("kills"),
        F.min("msg_id").alias("first_id"),
        F.max(F.struct(*ID_ORDER, "role", "clan")).alias("last"),
    )
    players = (
        join_ranges(span_totals, ranges, on="span_end")
        .groupBy("session_id", "nick")
        .agg(
            F.sum("kills").alias("kills"),
            F.min("first_id").alias("first_id"),
            F.max("last").alias("last"),
        )
    )
    totals = players.groupBy("session_id").agg(
        F.sum("kills").alias("total_events"),
        F.count("*").alias("total_players"),
        F.count_distinct("last.clan").alias("total_clans"),
        *_id_bounds("first_id", "last.msg_id"),
    )
    count_columns = ["total_events", "total_players", "total_clans"]
    summaries = with_status(
        sessions.join(totals, "session_id", "left").fillna(0, count_columns)
    )
    return with_duration(summaries, now).select(
        "session_id",
        *count_columns,
        "min_id",
        "max_id",
        "status",
        "duration_ms",
        "mode",
    )


def session_player_stats(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compute player stats for every session, as if each had been replayed in isolation."""
    ranges, span_outcomes = _split_at_session_bounds(events, sessions)
    summaries = stretches(span_outcomes, ID_ORDER, by=["span_end"])
    return merge_segment_summaries(
        join_ranges(summaries, ranges, on="span_end"), by=["session_id"]
    )


def _split_at_session_bounds(
    events: DataFrame, sessions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the session ranges, and the outcomes with the next session boundary as ``span_end``.

    Each session is a union of disjoint spans. Outcomes are therefore shuffled and aggregated once,
    regardless of how many sessions overlap, and only the aggregates are joined to each session.
    """
    ranges = session_ranges(sessions).select("session_id", "after_id", "through_id")
    boundaries = ranges.select(
        F.explode(F.array("after_id", "through_id")).alias("after_id")
    )
    spans = build_disjoint_ranges(boundaries).withColumn(
        "span_end", F.col("through_id")
    )
    return ranges, outcomes(join_ranges(events, spans))


def _id_bounds(min_column: str, max_column: str | None = None) -> tuple[Column, Column]:
    missing_id = F.lit(MISSING_ID)
    return (
        F.nullif(F.min(min_column), missing_id).alias("min_id"),
        F.nullif(F.max(max_column or min_column), missing_id).alias("max_id"),
    )
