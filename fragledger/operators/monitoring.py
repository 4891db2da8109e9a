"""Ingestion metrics for grammar coverage, accepted events and duplicate deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fragledger.functions.grammar import Grammar, kills_in, line_kind, lines_of
from fragledger.functions.ids import message_ms
from fragledger.functions.times import clock_label, elapsed_ms, utc_day
from fragledger.operators.envelopes import decode_envelopes, valid_deliveries
from fragledger.operators.events import (
    dedup_events,
    fill_hora,
    filter_new_events,
    with_known_time,
)
from fragledger.operators.joins import look_up
from fragledger.operators.logs import skipped_messages
from fragledger.operators.messages import extract_kills
from fragledger.operators.ordering import with_running_aggregates
from fragledger.schemas import ARRIVAL_ORDER, EVENT_KEY, KILL_COLUMNS
from fragledger.workspace import materialize

# Placeholder shown for empty messages in samples.
EMPTY_CONTENT = "(vazio)"


def kills_with_processed_at(records: DataFrame, grammar: Grammar) -> DataFrame:
    """Return every kill line with its batch's latest arrival time as ``processed_at``."""
    processed_at = F.max("appended_at").alias("processed_at")
    batch_times = materialize(records.groupBy("batch_id").agg(processed_at))
    kills = extract_kills(valid_deliveries(records), grammar)
    return kills.join(batch_times, "batch_id").select(
        *ARRIVAL_ORDER, *KILL_COLUMNS, "processed_at"
    )


def unmatched_sample(
    records: DataFrame, limit: int = 3, max_chars: int = 120
) -> DataFrame:
    """Return content previews of the first ``limit`` valid deliveries with no kill lines."""
    content = F.col("content")
    preview = F.when(content == "", EMPTY_CONTENT).otherwise(
        F.substring(content, 1, max_chars)
    )
    return (
        valid_deliveries(records)
        .filter(~F.exists(lines_of(content), Grammar.DEFAULT.matches))
        .select("record_offset", "msg_id", preview.alias("content_head"))
        .orderBy("record_offset")
        .limit(limit)
    )


def grammar_coverage(messages: DataFrame) -> DataFrame:
    """Count the kills each grammar matches and the duplicates by event key, per UTC day.

    Message ids must be unique, so distinct keys can be counted per message without a shuffle.
    """
    content = F.col("content")
    kinds = F.col("kinds")
    kills = F.col("kills")
    parsed_df = messages.select(
        utc_day(message_ms()).alias("day"),
        clock_label(message_ms()).alias("clock"),
        F.transform(lines_of(content), line_kind).alias("kinds"),
        kills_in(content).alias("kills"),
    )
    event_keys = F.transform(
        kills,
        lambda k: F.array(
            k["nick_kill"], k["nick_death"], F.coalesce(k["hora"], "clock")
        ),
    )
    return (
        parsed_df.groupBy("day")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(F.size(kills) == 0).alias("silent_messages"),
            F.sum(F.size(kills)).alias("default_kills"),
            F.sum(F.size(F.filter(kinds, lambda kind: kind == "strict"))).alias(
                "strict_kills"
            ),
            F.sum(F.size(F.filter(kinds, lambda kind: kind == "near_miss"))).alias(
                "near_misses"
            ),
            F.sum(F.size(F.array_distinct(event_keys))).alias("events"),
        )
        .withColumn("folded_kills", F.col("default_kills") - F.col("events"))
    )


def batch_metrics(
    records: DataFrame, stored_events: DataFrame, grammar: Grammar = Grammar.STRICT
) -> DataFrame:
    """Count total records, invalid records, parsed kills and new kills per micro-batch."""
    return (
        _count_kills_per_record(records, stored_events, grammar)
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(~F.col("good")).alias("bad_records"),
            F.sum("kills_found").alias("kills_parsed"),
            F.sum("kills_new").alias("kills_new"),
        )
        .withColumn("silver_records", F.col("kills_parsed"))
    )


def message_metrics(
    records: DataFrame, stored_events: DataFrame, grammar: Grammar = Grammar.DEFAULT
) -> DataFrame:
    """Count parsed and new kills per delivery with a kill, and add a running total of new kills."""
    deliveries = (
        _count_kills_per_record(records, stored_events, grammar)
        .filter(F.col("kills_found") > 0)
        .select("record_offset", "msg_id", "kills_found", "kills_new")
    )
    return with_running_aggregates(
        deliveries, [], ["record_offset"], sums={"total_new": F.col("kills_new")}
    )


def redelivery_report(records: DataFrame) -> DataFrame:
    """Report redelivered messages with counts of their versions and of events added by edits."""
    deliveries = with_known_time(valid_deliveries(records))
    # Partial aggregation merges exact duplicates before the shuffle; each version is parsed once.
    versions = materialize(
        deliveries.groupBy("msg_id", "content").agg(
            F.count("*").alias("deliveries"),
            F.min("record_offset").alias("record_offset"),
            F.max("record_offset").alias("last_offset"),
            F.min("appended_at").alias("first_at"),
            F.max("appended_at").alias("last_at"),
        )
    )
    redelivered_messages = materialize(
        versions.groupBy("msg_id")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.count("*").alias("versions"),
            F.min("record_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            elapsed_ms(F.min("first_at"), F.max("last_at")).alias("spread_ms"),
        )
        .filter(F.col("deliveries") > 1)
    )
    edited_messages = redelivered_messages.filter(F.col("versions") > 1).select(
        "msg_id", "first_offset"
    )
    added_event_counts = (
        extract_kills(look_up(versions, edited_messages, ["msg_id"]))
        .groupBy(*EVENT_KEY)
        .agg(F.bool_and(F.col("record_offset") > F.col("first_offset")).alias("added"))
        .groupBy("msg_id")
        .agg(F.count_if("added").alias("added_events"))
    )
    return redelivered_messages.join(added_event_counts, "msg_id", "left").fillna(
        0, ["added_events"]
    )


def recover_skipped(
    logs: DataFrame, records: DataFrame, stored_events: DataFrame
) -> DataFrame:
    """Return events not yet stored from messages that a processor logged as skipped."""
    deliveries = look_up(
        valid_deliveries(records), materialize(skipped_messages(logs)), ["msg_id"]
    )
    kills = extract_kills(deliveries).select(
        *KILL_COLUMNS, *ARRIVAL_ORDER, "errors_logged"
    )
    return filter_new_events(dedup_events(kills).drop("copies"), stored_events)


def _count_kills_per_record(
    records: DataFrame, stored_events: DataFrame, grammar: Grammar
) -> DataFrame:
    """Compute ``kills_found`` and ``kills_new`` per record, parsing each payload only once."""
    parsed_df = materialize(
        decode_envelopes(records)
        .withColumn("kills", kills_in(F.col("content"), grammar))
        .withColumn("kills_found", F.zeroifnull(F.array_size("kills")).cast("bigint"))
        .drop("payload", "content", "reason")
    )
    deduplicated_events = (
        fill_hora(parsed_df.select("record_offset", "msg_id", F.inline("kills")))
        .groupBy(*EVENT_KEY)
        .agg(F.min("record_offset").alias("record_offset"))
    )
    new_kill_counts = (
        filter_new_events(deduplicated_events, stored_events)
        .groupBy("record_offset")
        .agg(F.count("*").alias("kills_new"))
    )
    return (
        parsed_df.drop("kills")
        .join(new_kill_counts, "record_offset", "left")
        .fillna(0, ["kills_new"])
    )
