"""Data skew handling: separate the few keys that are too large for one task from the rest.

Splitting a key across partitions costs several shuffles, and only hot keys need it. Other keys are
shuffled once into a single partition each, so later windows and aggregates need no further shuffle.
Hot keys are detected by sampling, which affects only the execution path, never the result.
"""

from collections.abc import Callable, Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fragledger.workspace import discard, materialize, materialize_measured

ROWS_PER_TASK = 250_000
SAMPLED_PER_TASK = 250

# Up to this fraction of all rows, materializing hot-key rows is cheaper than filtering twice.
_COPIED_SHARE = 0.25


class KeyDistribution(NamedTuple):
    """The total row count and the approximate row count of each hot key, by its ``xxhash64``."""

    rows: int
    busy: dict[int, int]


class SkewSplit(NamedTuple):
    """Non-skewed rows (``quiet``), hot-key rows if any (``busy``), and the total task count."""

    quiet: DataFrame
    busy: DataFrame | None
    tasks: int


def split_hot_keys(
    rows: DataFrame, keys: Sequence[str], distribution: KeyDistribution | None = None
) -> SkewSplit:
    """Split rows by whether their key is too large for one task. ``rows`` must be cheap to rescan.

    Sampling is skipped if a ``distribution`` is provided.
    """
    if distribution is not None:
        return _split_by_distribution(rows, keys, distribution)
    key = F.struct(*keys)
    sample_fraction = min(1.0, SAMPLED_PER_TASK / ROWS_PER_TASK)
    tasks_per_key = F.col("count") / (sample_fraction * ROWS_PER_TASK)
    key_counts, metrics = materialize_measured(
        rows.select(*keys)
        .sample(sample_fraction, seed=0)
        .groupBy(key.alias("_key"))
        .count(),
        tasks=F.zeroifnull(F.sum(tasks_per_key)),
        busy=F.count_if(tasks_per_key > 1),
    )
    num_tasks = max(
        rows.sparkSession.sparkContext.defaultParallelism, ceil(metrics["tasks"])
    )
    if not metrics["busy"]:
        discard(key_counts)
        return SkewSplit(rows, None, num_tasks)
    # Safe to broadcast: there are fewer hot keys than tasks.
    hot_keys = F.broadcast(key_counts.filter(tasks_per_key > 1).select("_key"))
    condition = key == F.col("_key")
    return SkewSplit(
        rows.join(hot_keys, condition, "anti"),
        rows.join(hot_keys, condition, "semi"),
        num_tasks,
    )


def apply_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, bool], DataFrame],
    distribution: KeyDistribution | None = None,
) -> DataFrame:
    """Apply ``transform(rows, whole)``, which must process each key independently.

    ``whole`` is true if each key's rows are already co-located in one partition of bounded size.
    """
    regular_rows, hot_rows, num_tasks = split_hot_keys(rows, keys, distribution)
    result = transform(regular_rows.repartition(num_tasks, *keys), True)
    return (
        result if hot_rows is None else result.unionByName(transform(hot_rows, False))
    )


def _split_by_distribution(
    rows: DataFrame, keys: Sequence[str], distribution: KeyDistribution
) -> SkewSplit:
    num_tasks = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        ceil(distribution.rows / ROWS_PER_TASK),
    )
    if not distribution.busy:
        return SkewSplit(rows, None, num_tasks)
    is_hot = F.xxhash64(*keys).isin(list(distribution.busy))
    hot_rows = rows.filter(is_hot)
    # Range partitioning scans these rows twice: to choose the boundaries, then to shuffle.
    if sum(distribution.busy.values()) <= _COPIED_SHARE * distribution.rows:
        hot_rows = materialize(hot_rows)
    return SkewSplit(rows.filter(~is_hot), hot_rows, num_tasks)
