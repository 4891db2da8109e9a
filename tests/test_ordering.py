"""Sliced operators must match plain window functions while splitting a hot key across tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fragledger.operators import ordering, ranges
from tests.support import collect_row_counts, collect_by_key, make_df, collect_rows


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(3)
    keys = ["hot"] * 12 + [None] * 6 + ["a", "z"]
    rows = [
        (rng.choice(keys), n, rng.randrange(-5, 50), n // 450 % 2) for n in range(1000)
    ]
    return make_df(spark, rows, "key STRING, n INT, value INT, phase INT")


def test_hot_key_is_split_into_balanced_slices(skewed):
    slice_counts_df = (
        ordering.with_slice_id(skewed, ["key"], ["n"]).groupBy(ordering.SLICE).count()
    )
    assert max(count for _, count in collect_rows(slice_counts_df)) < 330


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_sum_and_max_match_window_functions(skewed, keys):
    value = F.col("value")
    sparse_value = F.when(F.col("value") > 47, F.col("n") * 7 % 101)
    window = Window.partitionBy(*keys).orderBy(F.desc("n"))
    expected_df = skewed.select(
        "*", F.sum(value).over(window), F.max(sparse_value).over(window)
    )
    actual_df = ordering.with_running_aggregates(
        skewed, keys, [F.desc("n")], {"sum": value}, {"max": sparse_value}
    )
    assert collect_row_counts(actual_df) == collect_row_counts(expected_df)


@pytest.mark.parametrize("keys", [["key"], []])
def test_rows_are_numbered_across_slices(skewed, keys):
    order = [F.desc("phase"), "n"]
    expected_df = skewed.select(
        "*", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    assert collect_row_counts(
        ordering.number_rows(skewed, keys, order, "place")
    ) == collect_row_counts(expected_df)


@pytest.mark.parametrize("value", ["value", "phase"])
def test_runs_are_numbered_across_slices(skewed, value):
    window = Window.partitionBy("key").orderBy("n")
    flagged_df = skewed.withColumn(
        "opens", ~F.col(value).eqNullSafe(F.lag(value).over(window))
    )
    expected_df = flagged_df.withColumn("opens", F.count_if("opens").over(window))
    assert collect_row_counts(
        ordering.number_runs(skewed, ["key"], ["n"], value, "run")
    ) == collect_row_counts(expected_df)


def test_gap_equal_to_threshold_starts_new_session(spark):
    spans = [(0, 50), (10, 12), (59, 60), (70, 70), (79, 79)]
    df = make_df(
        spark, [(*span, "k") for span in spans], "first_ms INT, last_ms INT, key STRING"
    )
    actual_df = ordering.sessionize_spans(df, ["key"], 10).select(
        "first_ms", "chain_no", "chain_start_ms"
    )
    assert collect_by_key(actual_df) == {
        0: (1, 0),
        10: (1, 0),
        59: (1, 0),
        70: (2, 70),
        79: (2, 70),
    }


@pytest.mark.parametrize("broadcast_limit", [0, 1_000_000])
def test_range_join_with_and_without_broadcast(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(ranges, "_BROADCAST_BLOCKS", broadcast_limit)
    ids = [0, 1, 2**52 - 1, 2**52, 2**52 + 1, 2**60, 2**63 - 1]
    bounds = [(f"{low}:{high}", low, high) for low in [-1, *ids] for high in ids]
    ranges_df = make_df(
        spark, bounds, "name STRING, after_id BIGINT, through_id BIGINT"
    )
    joined_df = ranges.join_ranges(make_df(spark, zip(ids), "msg_id BIGINT"), ranges_df)
    assert sorted(collect_rows(joined_df)) == sorted(
        (msg_id, name)
        for msg_id in ids
        for name, low, high in bounds
        if low < msg_id <= high
    )


def test_period_bounds_cover_all_periods_and_skip_widest_gaps(spark):
    periods = {n * n for n in range(60)} | {2**19 - 1}
    ids = [
        (period << 44) + low
        for period in [*range(3600), 2**19 - 1]
        for low in (0, 2**44 - 1)
    ]
    bounds = ranges.period_bounds(periods)
    matched_ids = [
        msg_id for msg_id in ids if any(low <= msg_id <= high for low, high in bounds)
    ]
    matched_df = make_df(spark, zip(matched_ids), "msg_id BIGINT")
    counts = collect_row_counts(matched_df.select(ranges.id_period()))
    assert all(counts[(period,)] == 2 for period in periods)
    assert len(counts) < 1000
