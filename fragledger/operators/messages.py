"""Flatten nested chat messages and parse their text into lines and kills."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fragledger.functions.grammar import (
    Grammar,
    build_message_text,
    kills_in,
    line_kind,
    lines_of,
)
from fragledger.functions.ids import (
    NO_STOP,
    before_stop,
    message_ms,
    message_time,
    parse_id,
)
from fragledger.operators.events import fill_hora


def with_message_id(raw_df: DataFrame) -> DataFrame:
    """Add ``msg_id``, null for invalid ids. An existing column is kept for predicate pushdown."""
    return (
        raw_df
        if "msg_id" in raw_df.columns
        else raw_df.withColumn("msg_id", parse_id(F.col("id")))
    )


def with_message_time(messages: DataFrame) -> DataFrame:
    """Add the timestamp encoded in ``msg_id`` as ``event_ms`` and ``event_time``."""
    return messages.withColumns(
        {"event_ms": message_ms(), "event_time": message_time()}
    )


def flatten_embeds(raw_df: DataFrame) -> DataFrame:
    """Merge each message's text and embeds into ``content``, keeping messages with invalid ids."""
    text = build_message_text(F.col("content"), F.col("embeds"))
    return with_message_id(raw_df).select("id", "msg_id", text.alias("content"))


def valid_messages(raw_df: DataFrame) -> DataFrame:
    """Return the ``msg_id`` and full text of messages with a valid id."""
    return flatten_embeds(raw_df).filter(F.col("msg_id").isNotNull()).drop("id")


def invalid_messages(raw_df: DataFrame) -> DataFrame:
    """Return the raw messages with an invalid id."""
    return with_message_id(raw_df).filter(F.col("msg_id").isNull()).drop("msg_id")


def filter_id_range(
    messages: DataFrame, start_id: int, stop_id: int = NO_STOP
) -> DataFrame:
    """Keep rows with ``start_id < msg_id < stop_id``. A ``stop_id`` of 0 means no upper bound."""
    msg_id = F.col("msg_id")
    return messages.filter((msg_id > start_id) & before_stop(msg_id, F.lit(stop_id)))


def split_lines(messages: DataFrame) -> DataFrame:
    """Explode ``content`` into one row per ``line``, with a zero-based ``line_no``."""
    lines = F.posexplode(lines_of(F.col("content"))).alias("line_no", "line")
    return messages.select("*", lines).drop("content")


def classify_lines(messages: DataFrame) -> DataFrame:
    """Return one row per line, with ``kind`` indicating which grammar matches it."""
    return split_lines(messages).withColumn("kind", line_kind(F.col("line")))


def extract_kills(messages: DataFrame, grammar: Grammar = Grammar.DEFAULT) -> DataFrame:
    """Parse ``content`` into one row per kill line, keeping duplicates and filling in ``hora``."""
    kills = messages.select("*", F.inline(kills_in(F.col("content"), grammar)))
    return fill_hora(
        kills.withColumn("time_posted", F.col("hora").isNotNull()).drop("content")
    )


def measure_embeds(raw_df: DataFrame) -> DataFrame:
    """Return each message's embed count, field count and embed text length in code points."""
    embeds = F.array_compact("embeds")
    field_lists = F.array_compact(F.transform(embeds, lambda embed: embed["fields"]))
    fields = F.array_compact(F.flatten(field_lists))
    texts = embeds["title"], embeds["description"], fields["name"], fields["value"]
    return raw_df.select(
        "id",
        "content",
        F.zeroifnull(F.array_size(embeds)).alias("embed_count"),
        F.zeroifnull(F.array_size(fields)).alias("field_count"),
        F.length(F.concat_ws("", *texts)).cast("bigint").alias("embed_chars"),
    )
