"""Order-dependent calculations that stay parallel under key skew.

A standard window sends all rows for a key to one task. These helpers range-partition on both the
key and the sort columns, which splits a hot key into consecutive *slices* while small keys
typically stay in one partition. Window functions run within each slice, and the state carried
over from earlier slices is computed from one row per key and slice.

Pass ``whole=True`` to skip repartitioning when rows are already partitioned by some of the keys.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fragledger.workspace import materialize

SLICE = "_slice"

Order = Sequence[Column | str]


def with_slice_id(
    df: DataFrame, keys: Sequence[str], order_by: Order, whole: bool = False
) -> DataFrame:
    """Add a slice id that is non-decreasing in ``(keys, order_by)`` order.

    Spark picks range boundaries by sampling, so materialize the result before reusing it.
    """
    if whole:
        return df.withColumn(SLICE, F.lit(0))
    return df.repartitionByRange(*keys, *order_by).withColumn(
        SLICE, F.spark_partition_id()
    )


def with_position(
    df: DataFrame, keys: Sequence[str], order_by: Order, whole: bool = False
) -> DataFrame:
    """Add a slice id and a monotonically increasing ``position`` without using a window.

    Positions are consecutive within a slice.
    """
    return (
        with_slice_id(df, keys, order_by, whole)
        .sortWithinPartitions(*keys, *order_by)
        .withColumn("position", F.monotonically_increasing_id())
    )


def slice_window(keys: Sequence[str], order_by: Order) -> WindowSpec:
    """Return an ordered window partitioned by key and slice."""
    return Window.partitionBy(*keys, SLICE).orderBy(*order_by)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return a window frame covering all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return a window frame covering all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def with_carry(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    compute_carry: Callable[[DataFrame, WindowSpec], DataFrame],
) -> DataFrame:
    """Add the state carried over from each key's earlier slices.

    ``compute_carry`` receives the last row per key and slice, and a window over each key's slices.
    It must add a struct column ``carry``, which is joined back and is null in a key's first slice.
    """
    is_last = F.lead(SLICE).over(slice_window(keys, order_by)).isNull()
    flagged_df = materialize(sliced_df.withColumn("_is_last", is_last))
    cross_slice_window = Window.partitionBy(*keys).orderBy(SLICE)
    join_key = F.struct(SLICE, *keys)
    carry_df = (
        compute_carry(flagged_df.filter("_is_last"), cross_slice_window)
        .select(
            join_key.alias("_owner"),
            "carry",
            F.lag(SLICE).over(cross_slice_window).alias("_previous"),
        )
        .filter(F.col("_previous").isNotNull())
    )
    # Safe to broadcast: at most one key spans each partition boundary, so there are fewer carry
    # rows than shuffle partitions.
    return (
        flagged_df.withColumn("_owner", join_key)
        .join(F.broadcast(carry_df), "_owner", "left")
        .drop(SLICE, "_owner", "_is_last", "_previous")
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    whole: bool = False,
) -> DataFrame:
    """Add running sums (of non-null values) and maxima per key, including the current row."""
    sums, maxima = sums or {}, maxima or {}
    frame = cumulative_frame(slice_window(keys, order_by))
    sliced_df = with_slice_id(df, keys, order_by, whole).withColumns(
        {name: F.sum(value).over(frame) for name, value in sums.items()}
        | {name: F.max(value).over(frame) for name, value in maxima.items()}
    )
    if whole:
        return sliced_df.drop(SLICE)

    def compute_carry(
        slice_ends: DataFrame, cross_slice_window: WindowSpec
    ) -> DataFrame:
        prior_sums = [
            F.sum(name).over(preceding_frame(cross_slice_window)).alias(name)
            for name in sums
        ]
        prior_maxima = [
            F.max(name).over(preceding_frame(cross_slice_window)).alias(name)
            for name in maxima
        ]
        return slice_ends.withColumn("carry", F.struct(*prior_sums, *prior_maxima))

    return (
        with_carry(sliced_df, keys, order_by, compute_carry)
        .withColumns(
            {name: F.col(name) + F.zeroifnull(f"carry.{name}") for name in sums}
            | {name: F.greatest(name, f"carry.{name}") for name in maxima}
        )
        .drop("carry")
    )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    output_col: str,
    whole: bool = False,
) -> DataFrame:
    """Number each key's rows from 1. With no keys, assign global row numbers in one shuffle."""
    if keys:
        return with_running_aggregates(
            df, keys, order_by, sums={output_col: F.lit(1)}, whole=whole
        )
    sliced_df = materialize(with_position(df, keys, order_by))
    cumulative_count = F.sum(F.count("*")).over(Window.orderBy(SLICE))
    offsets = sliced_df.groupBy(SLICE).agg(
        (cumulative_count - F.max("position")).alias("_shift")
    )
    # Safe to broadcast: there is one offset per shuffle partition.
    return (
        sliced_df.join(F.broadcast(offsets), SLICE)
        .withColumn(output_col, F.col("position") + F.col("_shift"))
        .drop(SLICE, "position", "_shift")
    )


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    value_col: str,
    *aggregates: Column,
) -> DataFrame:
    """Aggregate consecutive rows with equal ``value_col`` into segments ordered by ``position``.

    A run that crosses a partition boundary produces multiple segments; :func:`number_runs` assigns
    them the same run number.
    """
    # Gaps and islands: sorting by value shifts every row in a run by the same offset.
    return (
        with_position(df, keys, order_by)
        .sortWithinPartitions(*keys, value_col, "position")
        .withColumn("_moved", F.col("position") - F.monotonically_increasing_id())
        .groupBy(*keys, value_col, SLICE, "_moved")
        .agg(F.min("position").alias("position"), *aggregates)
        .drop(SLICE, "_moved")
    )


def number_runs(
    df: DataFrame, keys: Sequence[str], order_by: Order, value_col: str, output_col: str
) -> DataFrame:
    """Number each key's runs of consecutive equal, non-null ``value_col`` values from 1."""
    window = slice_window(keys, order_by)
    sliced_df = (
        with_slice_id(df, keys, order_by)
        .withColumn(
            "_opens", ~F.col(value_col).eqNullSafe(F.lag(value_col).over(window))
        )
        .withColumn("_first", F.first(value_col).over(cumulative_frame(window)))
        .withColumn(output_col, F.count_if("_opens").over(cumulative_frame(window)))
    )

    def compute_carry(
        slice_ends: DataFrame, cross_slice_window: WindowSpec
    ) -> DataFrame:
        flagged_df = slice_ends.withColumn(
            "_joins", F.col("_first") == F.lag(value_col).over(cross_slice_window)
        )
        run_offset = F.sum(output_col).over(
            preceding_frame(cross_slice_window)
        ) - F.count_if("_joins").over(cumulative_frame(cross_slice_window))
        return flagged_df.withColumn("carry", F.struct(run_offset.alias("runs")))

    return (
        with_carry(sliced_df, keys, order_by, compute_carry)
        .withColumn(output_col, F.col(output_col) + F.zeroifnull("carry.runs"))
        .drop("carry", "_opens", "_first")
    )


def top_rows(
    df: DataFrame, keys: Sequence[str], order_by: Order, limit: int, output_col: str
) -> DataFrame:
    """Keep and number the top ``limit`` rows per key. Tasks apply the limit before the shuffle."""
    candidates = df if keys else df.orderBy(*order_by).limit(limit)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return candidates.withColumn(output_col, row_number).filter(
        F.col(output_col) <= limit
    )


def sessionize_spans(spans: DataFrame, keys: Sequence[str], gap_ms: int) -> DataFrame:
    """Group each key's spans (``first_ms`` to ``last_ms``) into sessions.

    A gap of at least ``gap_ms`` starts a new session. Adds the one-based session number as
    ``chain_no`` and the session start as ``chain_start_ms``.

    Callers pre-aggregate their rows to one span per ``gap_ms`` time bucket, which is too short to
    contain a session gap. The time range then bounds the row count per key, even for hot keys.
    """
    window = Window.partitionBy(*keys).orderBy("first_ms", "last_ms")
    idle_ms = F.col("first_ms") - F.max("last_ms").over(preceding_frame(window))
    session_start_ms = F.when(
        F.coalesce(idle_ms >= gap_ms, F.lit(True)), F.col("first_ms")
    )
    return (
        spans.withColumn("_opens_at", session_start_ms)
        .withColumn("chain_no", F.count("_opens_at").over(window))
        .withColumn("chain_start_ms", F.max("_opens_at").over(window))
        .drop("_opens_at")
    )
