"""Range joins on message ids, implemented as equi-joins.

A range is a row with ``after_id < msg_id <= through_id``. Ranges may overlap, be empty or reversed.
"""

from collections.abc import Collection
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fragledger.functions.ids import MAX_ID, NO_STOP

# An id block is about twelve days long, and a range spans at most 4,096 of them.
_BLOCK_SHIFT = 52
_BROADCAST_BLOCKS = 1_000_000
# An id period is about 70 minutes long, and there are 2^19 of them.
_PERIOD_SHIFT = 44
_MAX_FILTER_RANGES = 32


def session_ranges(sessions: DataFrame) -> DataFrame:
    """Add range bounds derived from each session's exclusive ``start_id`` and ``stop_id``."""
    stop_id = F.col("stop_id")
    through_id = F.when(stop_id == NO_STOP, MAX_ID).otherwise(
        F.try_subtract(stop_id, F.lit(1))
    )
    return sessions.withColumns(
        {"after_id": F.col("start_id"), "through_id": through_id}
    )


def build_disjoint_ranges(boundaries: DataFrame) -> DataFrame:
    """Build disjoint ranges that begin at each distinct ``after_id`` and end at the next.

    Overlapping ranges are unions of these spans, so expensive work can be done once per span.
    Boundaries come from manually saved sessions, so they are few enough for an unpartitioned
    window.
    """
    next_boundary = F.lead("after_id", default=MAX_ID).over(Window.orderBy("after_id"))
    return (
        boundaries.select("after_id")
        .dropna()
        .distinct()
        .withColumn("through_id", next_boundary)
    )


def join_ranges(rows: DataFrame, ranges: DataFrame, on: str = "msg_id") -> DataFrame:
    """Join each row to every range that contains its id.

    A small set of ranges is broadcast to avoid shuffling ``rows``.
    """
    after_id = F.col("after_id")
    through_id = F.col("through_id")
    first, last = (
        F.shiftright(bound, _BLOCK_SHIFT) for bound in (after_id, through_id)
    )
    blocks = ranges.filter(after_id < through_id).withColumn(
        "_block", F.explode(F.sequence(first, last))
    )
    join_strategy = "broadcast" if blocks.count() <= _BROADCAST_BLOCKS else "merge"
    return (
        rows.withColumn("_block", F.shiftright(on, _BLOCK_SHIFT))
        .join(blocks.hint(join_strategy), "_block")
        .filter((F.col(on) > after_id) & (F.col(on) <= through_id))
        .drop("_block", "after_id", "through_id")
    )


def id_period() -> Column:
    """Return the index of the period that contains ``msg_id``."""
    return F.shiftright("msg_id", _PERIOD_SHIFT)


def period_bounds(periods: Collection[int]) -> list[tuple[int, int]]:
    """Return inclusive id ranges that cover the periods, few enough for a Parquet filter.

    Only the widest gaps between the periods are excluded, so the ranges may also cover other ids.
    """
    sorted_periods = sorted(periods)
    gaps = [
        (before, after)
        for before, after in pairwise(sorted_periods)
        if after - before > 1
    ]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[
        : _MAX_FILTER_RANGES - 1
    ]
    bounds = [
        *sorted_periods[:1],
        *chain.from_iterable(sorted(widest_gaps)),
        *sorted_periods[-1:],
    ]
    return [
        (first << _PERIOD_SHIFT, ((last + 1) << _PERIOD_SHIFT) - 1)
        for first, last in zip(bounds[::2], bounds[1::2])
    ]
