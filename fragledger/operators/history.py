"""Per-player timelines with running totals and streak length after each outcome."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from fragledger.operators.activity import measure_load
from fragledger.operators.busy_keys import KeyDistribution, apply_per_key
from fragledger.operators.events import is_kill, outcomes
from fragledger.operators.ordering import (
    SLICE,
    preceding_frame,
    with_slice_id,
    cumulative_frame,
    with_carry,
    slice_window,
)
from fragledger.schemas import ID_ORDER
from fragledger.workspace import materialize_measured


def outcome_history(events: DataFrame, order_by: Sequence[str] = ID_ORDER) -> DataFrame:
    """Return each outcome with ``kills_so_far``, ``deaths_so_far`` and the current ``streak``."""
    materialized_events, metrics = materialize_measured(
        events, **measure_load(order_by)
    )
    return apply_per_key(
        outcomes(materialized_events),
        ["nick"],
        lambda df, whole: _build_timelines(df, [*order_by, "role"], whole),
        KeyDistribution(**metrics),
    )


def _build_timelines(
    outcomes_df: DataFrame, order_by: Sequence[str], whole: bool
) -> DataFrame:
    sliced_df = _count_within_slices(outcomes_df, order_by, whole)
    outcome_count = F.col("seen")
    streak = F.col("streak")
    if whole:
        return sliced_df.withColumn(
            "deaths_so_far", outcome_count - F.col("kills_so_far")
        ).drop("seen", SLICE)

    continues_streak = (streak == outcome_count) & (
        F.col("role") == F.col("carry.role")
    )
    kills = F.col("kills_so_far") + F.zeroifnull("carry.kills")
    running_totals = {
        "kills_so_far": kills,
        "deaths_so_far": outcome_count + F.zeroifnull("carry.seen") - kills,
        "streak": streak + F.when(continues_streak, F.col("carry.streak")).otherwise(0),
    }
    joined_df = with_carry(sliced_df, ["nick"], order_by, _state_before_slice)
    return joined_df.withColumns(running_totals).drop("carry", "seen")


def _count_within_slices(
    outcomes_df: DataFrame, order_by: Sequence[str], whole: bool
) -> DataFrame:
    """Add the running outcome count (``seen``), ``kills_so_far`` and ``streak`` per slice."""
    window = slice_window(["nick"], order_by)
    window_cols = {
        "seen": F.row_number().over(window).cast("bigint"),
        "kills_so_far": F.count_if(is_kill()).over(cumulative_frame(window)),
        "turned": F.col("role") != F.lag("role").over(window),
    }
    streak_start = F.max(F.when(F.col("turned"), F.col("seen")).otherwise(1)).over(
        cumulative_frame(window)
    )
    return (
        with_slice_id(outcomes_df, ["nick"], order_by, whole)
        .withColumns(window_cols)
        .withColumn("streak", F.col("seen") - streak_start + 1)
        .drop("turned")
    )


def _state_before_slice(
    slice_ends: DataFrame, cross_slice_window: WindowSpec
) -> DataFrame:
    """Add ``carry``, the player's totals and current streak before each slice.

    The streak may span multiple earlier slices.
    """
    outcome_count, streak, prior_count, prior_role = map(
        F.col, ("seen", "streak", "before", "open_role")
    )
    starts_new_streak = (streak < outcome_count) | ~F.col("role").eqNullSafe(prior_role)
    count_before_streak = F.when(
        starts_new_streak, prior_count + outcome_count - streak
    )
    state = F.struct(
        prior_count.alias("seen"),
        F.sum("kills_so_far").over(preceding_frame(cross_slice_window)).alias("kills"),
        prior_role.alias("role"),
        (
            prior_count
            - F.max(count_before_streak).over(preceding_frame(cross_slice_window))
        ).alias("streak"),
    )
    return (
        slice_ends.withColumn(
            "before",
            F.zeroifnull(
                F.sum(outcome_count).over(preceding_frame(cross_slice_window))
            ),
        )
        .withColumn("open_role", F.lag("role").over(cross_slice_window))
        .withColumn("carry", state)
    )
