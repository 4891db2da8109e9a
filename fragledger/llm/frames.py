"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fragledger.workspace import materialize_measured

BROADCAST_THRESHOLD_BYTES = 32 * 2**20

_ROW_BYTES = 64
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class LookupTable:
    """A materialized ``table``, also exposed as a join ``side`` that is broadcast if small enough.

    Its size is estimated during the write; ``size`` gives the bytes of a row's variable-length values.
    """

    def __init__(
        self,
        rows: DataFrame,
        size: Column,
        broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
    ):
        self.table, metrics = materialize_measured(rows, size=F.sum(size + _ROW_BYTES))
        can_broadcast = (metrics["size"] or 0) <= broadcast_bytes
        self.side = F.broadcast(self.table) if can_broadcast else self.table


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def document_key() -> Column:
    """Hash id and text into a key that also distinguishes documents with duplicate or null ids."""
    return F.xxhash64(F.col("doc_id").cast("long"), text_or_empty())


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to delete each job's shuffle files as soon as the job ends."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def columns_except(df: DataFrame, excluded: Sequence[str]) -> list[str]:
    """Return the backtick-quoted names of the columns not in ``excluded``.

    As in Spark, column name case is ignored. The names in ``excluded`` must be lowercase.
    """
    return [
        f"`{name.replace('`', '``')}`"
        for name in df.columns
        if name.lower() not in excluded
    ]


def with_struct_fields(
    df: DataFrame, struct_col: Column, names: Sequence[str]
) -> DataFrame:
    """Add the fields of an expensive struct expression as top-level columns.

    A generator evaluates the struct once per row. With a plain projection, Spark would duplicate
    the expression in each filter and lambda that references it.
    """
    return df.select(
        *columns_except(df, names), F.inline(F.array(struct_col)).alias(*names)
    )
