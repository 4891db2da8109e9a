"""Skew handling for rows whose id and text are duplicated often enough to overload one task.

No key distinguishes these rows, so hash partitioning cannot distribute them. They are counted before
any text is shuffled, then collapsed into a single row with a ``copies`` count.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fragledger.llm.frames import document_key, text_or_empty
from fragledger.operators.joins import broadcast_if_small

SKEW_THRESHOLD_BYTES = 2**19

_ROW_OVERHEAD_BYTES = 128


class CountedDocs(NamedTuple):
    """Documents with copy counts.

    ``rows`` has columns ``doc``, ``doc_id``, ``text`` and ``copies``. ``size`` is the estimated
    total size in bytes, including all copies.
    """

    rows: DataFrame
    size: int


def collapse_heavy_duplicates(
    docs: DataFrame, threshold_bytes: int = SKEW_THRESHOLD_BYTES
) -> CountedDocs:
    """Collapse each duplicate group over ``threshold_bytes`` to one row; pass other rows through."""
    keyed_docs = docs.select(
        document_key().alias("doc"), "doc_id", text_or_empty().alias("text")
    )
    copies = F.count("*").alias("copies")
    key_stats = keyed_docs.groupBy("doc").agg(
        F.sum(_estimate_row_bytes()).alias("size"), copies
    )
    is_skewed = (F.col("copies") > 1) & (F.col("size") > threshold_bytes)
    total_bytes, num_skewed = key_stats.agg(
        F.zeroifnull(F.sum("size")), F.count_if(is_skewed)
    ).first()

    counted_docs = keyed_docs.withColumn("copies", F.lit(1).cast("long"))
    if num_skewed:
        skewed_keys = broadcast_if_small(key_stats.filter(is_skewed).select("doc"))
        collapsed = (
            keyed_docs.join(skewed_keys, "doc", "left_semi")
            .groupBy(keyed_docs.columns)
            .agg(copies)
        )
        counted_docs = counted_docs.join(skewed_keys, "doc", "left_anti").unionByName(
            collapsed
        )
    return CountedDocs(counted_docs, total_bytes)


def split_heavy_duplicates(counted_docs: DataFrame, split_bytes: int) -> DataFrame:
    """Divide each row's ``copies`` into splits of about ``split_bytes``, salted by ``share``."""
    copies_per_split = F.ceil(split_bytes / _estimate_row_bytes())
    split_offsets = F.explode(
        F.sequence(F.lit(0), F.col("copies") - 1, copies_per_split)
    )
    copies = F.least(copies_per_split, F.col("copies") - F.col("share"))
    return counted_docs.withColumn("share", split_offsets).withColumn("copies", copies)


def _estimate_row_bytes() -> Column:
    return F.octet_length("text") + _ROW_OVERHEAD_BYTES
