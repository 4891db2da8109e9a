"""Template mining on lines that no grammar parses, to detect new message formats early."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fragledger.functions.grammar import WHITESPACE_PATTERN, KILL_MARKER
from fragledger.functions.ids import message_time
from fragledger.operators.joins import look_up
from fragledger.operators.messages import classify_lines
from fragledger.workspace import materialize

# Maps each placeholder to the regex it replaces. Patterns are applied in this order.
_PLACEHOLDER_PATTERNS = {
    KILL_MARKER: KILL_MARKER,
    "`[{clan}]`": r"`\[[^`\n]+\]`",
    "**{nick}**": r"\*\*[^\n]+?\*\*+",
    "{emoji}": r"<[^<>\n]++>",
    "{url}": r"https?://\S++",
    "{time}": r"(?<!\p{Nd})\p{Nd}{2}:\p{Nd}{2}(?!\p{Nd})",
    "{number}": r"\p{Nd}++",
}
_FREE_TEXT = "{text}"


def line_templates(
    messages: DataFrame, min_lines: int = 3, min_share: float = 0.02
) -> DataFrame:
    """Group non-empty lines with no parsed kill by ``template``, with the earliest as an example.

    A line's ``skeleton`` is the hash of its placeholder sequence. A text segment between
    placeholders is kept if at least ``min_lines`` lines, and ``min_share`` of that skeleton's
    lines, have it at that position; other segments become ``{text}``. Free-form chat therefore
    collapses into a few templates, while a new verb in a kill message gets its own.
    """
    segments = F.col("pieces")
    line_patterns = materialize(
        classify_lines(messages)
        .filter(F.col("kind").isin("near_miss", "other"))
        .groupBy(_split_on_placeholders(F.col("line")).alias("pieces"))
        .agg(
            F.count("*").alias("lines"),
            F.count_if(F.col("kind") == "near_miss").alias("near_misses"),
            F.min(F.struct("msg_id", "line_no", "line")).alias("first"),
            F.max("msg_id").alias("last_id"),
        )
        .withColumn(
            "skeleton", F.xxhash64(F.filter(segments, lambda _, index: index % 2 == 1))
        )
    )

    def mask_rare_segment(segment: Column, index: Column) -> Column:
        is_frequent = F.array_contains("common", F.xxhash64(index, segment))
        keep = (index % 2 == 1) | (F.trim(segment) == "") | is_frequent
        return F.when(keep, segment).otherwise(
            F.regexp_replace(segment, r"(?s)\S(.*\S)?", _FREE_TEXT)
        )

    return (
        look_up(
            line_patterns,
            _find_frequent_segments(line_patterns, min_lines, min_share),
            ["skeleton"],
            "left",
        )
        .groupBy(
            F.array_join(F.transform(segments, mask_rare_segment), "").alias("template")
        )
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("near_misses").alias("near_misses"),
            message_time(F.min("first.msg_id")).alias("first_seen"),
            message_time(F.max("last_id")).alias("last_seen"),
            F.min("first")["line"].alias("example"),
        )
    )


def _split_on_placeholders(line: Column) -> Column:
    """Split a line into an array with text at even indices and placeholders at odd indices."""
    text = F.trim(F.regexp_replace(line, WHITESPACE_PATTERN, " "))
    for placeholder, pattern in _PLACEHOLDER_PATTERNS.items():
        text = F.regexp_replace(text, pattern, f"\n{placeholder}\n")
    return F.split(text, "\n")


def _find_frequent_segments(
    line_patterns: DataFrame, min_lines: int, min_share: float
) -> DataFrame:
    """Return each skeleton's frequent segment hashes, at most ``1 / min_share`` per position."""
    totals = line_patterns.groupBy("skeleton").agg(F.sum("lines").alias("total"))
    line_count = F.col("lines")
    segment_counts = (
        line_patterns.select(
            "skeleton", line_count, F.posexplode("pieces").alias("place", "piece")
        )
        .filter(F.col("place") % 2 == 0)
        .groupBy("skeleton", F.xxhash64("place", "piece").alias("wording"))
        .agg(F.sum(line_count).alias("lines"))
        .filter(line_count >= min_lines)
    )
    return (
        look_up(segment_counts, totals, ["skeleton"])
        .filter(line_count >= min_share * F.col("total"))
        .groupBy("skeleton")
        .agg(F.collect_list("wording").alias("common"))
    )
