"""Queries that parse channel messages and topic records into text, lines and kills."""

from pyspark.sql import DataFrame, SparkSession

from fragledger.functions.grammar import Grammar
from fragledger.models.templates import line_templates
from fragledger.operators import envelopes, messages, monitoring
from fragledger.plans.inputs import read_channel
from fragledger.schemas import KILL_COLUMNS
from fragledger.sources import pages, tables
from fragledger.sources.store import Store
from fragledger.streaming.processor import quarantine
from fragledger.workspace import materialize, make_scratch_path


def load_message_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive the channel as JSON pages, load them into a typed table and compute embed metrics."""
    output = output or make_scratch_path(spark, "pages")
    pages.write_pages(tables.chat_messages(spark, data_dir), f"{output}/archive")
    loaded = pages.load_pages(spark, f"{output}/archive", f"{output}/messages")
    return messages.measure_embeds(loaded)


def flatten_embeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each nested chat message into one string and derive its event time from its id."""
    flattened = messages.flatten_embeds(tables.chat_messages(spark, data_dir))
    timestamped = messages.with_message_time(flattened)
    return timestamped.select("id", "msg_id", "event_ms", "event_time", "content")


def classify_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each channel line by the grammar it matches, to detect unparsed kill posts."""
    return messages.classify_lines(read_channel(spark, data_dir))


def extract_kills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse channel kills with the default grammar, deriving missing times from the message id."""
    kills = messages.extract_kills(read_channel(spark, data_dir))
    return kills.select("msg_id", "line_no", *KILL_COLUMNS[1:], "time_posted")


def grammar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of kills matched by each grammar and of duplicates by event key."""
    return monitoring.grammar_coverage(read_channel(spark, data_dir))


def mine_line_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine recurring templates from unparsed lines to detect new formats before kills are lost."""
    return line_templates(read_channel(spark, data_dir))


def decode_envelopes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode, validate and return all topic records, also writing invalid ones to quarantine."""
    decoded = materialize(
        envelopes.decode_envelopes(tables.topic_records(spark, data_dir))
    )
    with Store(
        spark, output or make_scratch_path(spark, "quarantine")
    ).transaction() as transaction:
        quarantine(transaction, decoded)
    return decoded.select("record_offset", "good", "msg_id", "content", "reason")


def extract_kills_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse topic kills with the strict grammar, adding one processing timestamp per batch."""
    return monitoring.kills_with_processed_at(
        tables.topic_records(spark, data_dir), Grammar.STRICT
    )


def unmatched_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first messages with no parsed kills, to diagnose post format changes."""
    return monitoring.unmatched_sample(tables.topic_records(spark, data_dir))
