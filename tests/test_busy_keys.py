"""Tests for skew handling: regular keys shuffle once, hot keys are split, and results match."""

import random

import pytest

from fragledger.models import profiles
from fragledger.operators import busy_keys, history, players, wars
from tests.support import MINUTE, collect_row_counts, events, make_df, get_executed_plan


@pytest.fixture
def fights(spark):
    rng = random.Random(4)
    player_pool = (
        ["A/hot"] * 12 + ["B/b0", "B/b1", "B/b2"] * 3 + ["C/c0", "C/b0", "D/d0", "D/d1"]
    )
    offsets_ms = [rng.randrange(30) * 5 * MINUTE for _ in range(300)]
    return events(
        spark,
        [
            (rng.choice(player_pool), rng.choice(player_pool[8:]), ms)
            for ms in offsets_ms
        ],
    )


def test_null_key_can_be_hot_key(spark, monkeypatch):
    monkeypatch.setattr(busy_keys, "ROWS_PER_TASK", 5)
    df = make_df(spark, [(None,)] * 40 + [("a",)] * 3, "key STRING")
    regular_df, hot_df, num_tasks = busy_keys.split_hot_keys(df, ["key"])
    assert (collect_row_counts(regular_df), collect_row_counts(hot_df), num_tasks) == (
        {("a",): 3},
        {(None,): 40},
        9,
    )


@pytest.mark.parametrize(
    "report",
    [
        wars.battle_scoreboards,
        players.kill_streak_runs,
        history.outcome_history,
        wars.clan_battles,
    ],
)
def test_regular_keys_shuffle_once_and_match_hot_key_results(
    fights, monkeypatch, report
):
    baseline_df = report(fights)
    assert get_executed_plan(baseline_df).count(
        "Exchange"
    ) == 1 and "Join" not in get_executed_plan(baseline_df)

    monkeypatch.setattr(busy_keys, "ROWS_PER_TASK", 60)
    split_df = report(fights)
    assert "Union" in get_executed_plan(split_df)
    assert (
        split_df.dtypes == baseline_df.dtypes
        and collect_row_counts(split_df) == collect_row_counts(baseline_df) != {}
    )


def test_play_style_partition_count_scales_with_row_count(spark, monkeypatch):
    materialize_measured = profiles.materialize_measured
    partition_counts = []

    def record_partition_count(counts_df, **metrics):
        partition_counts.append(counts_df.rdd.getNumPartitions())
        return materialize_measured(counts_df, **metrics)

    monkeypatch.setattr(profiles, "materialize_measured", record_partition_count)
    monkeypatch.setattr(busy_keys, "ROWS_PER_TASK", 10)
    styles_df = profiles.cluster_players(
        events(spark, [("hub", f"p{n}") for n in range(50)])
    )

    expected = {("hub", 50, 0, 1, 50): 1} | {
        (f"p{n}", 0, 1, 1, 1): 1 for n in range(50)
    }
    assert collect_row_counts(styles_df.drop("cluster")) == expected
    assert partition_counts[0] >= 10
