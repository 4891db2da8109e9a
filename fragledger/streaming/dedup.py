"""Stateful stream deduplication that keeps the first row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fragledger.operators.events import fill_hora
from fragledger.schemas import ARRIVAL_ORDER, EVENT_KEY, KILL_COLUMNS


def deduplicate_stream(
    stream: DataFrame, key: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Emit one row per key: the first by ``order_by`` in the batch where the key first appears.

    ``dropDuplicates`` would keep an arbitrary row and shuffle every duplicate. An aggregation picks
    the row deterministically and combines duplicates before the shuffle. In update mode it emits
    every key present in a batch, so new keys are identified by the batch timestamp, which is stable
    across retries. State never expires.
    """
    value_cols = [name for name in stream.columns if name not in (*key, *order_by)]
    return (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*key)
        .agg(
            F.min(F.struct("_batch_time", *order_by, *value_cols)).alias("_first"),
            F.max("_batch_time").alias("_last_seen"),
        )
        .filter(F.col("_first._batch_time") == F.col("_last_seen"))
        .select(*key, "_first.*")
        .select(stream.columns)
    )


def deduplicate_events(kills: DataFrame) -> DataFrame:
    """Convert a stream of kill lines into a stream of events, deduplicated by event key."""
    lines = fill_hora(kills).select(*KILL_COLUMNS, *ARRIVAL_ORDER)
    return deduplicate_stream(lines, EVENT_KEY, ARRIVAL_ORDER)
