"""Test deduplication and player stats on a worked example and on generated fights."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fragledger.operators import stats
from fragledger.operators.envelopes import extract_delivered_kills
from fragledger.operators.events import dedup_events
from fragledger.operators.history import outcome_history
from fragledger.schemas import EVENT_SCHEMA, ID_ORDER, STATS_SCHEMA
from tests import worked_example
from tests.scorekeeper import compute_expected_stats
from tests.support import collect_by_key, event, events, make_df, records, collect_rows

SIDES = st.sampled_from(["Red/Ana", "Blue/Ana", "Blue/Bo", "Red/Cy"])
KILL_STREAKS = st.lists(
    st.tuples(SIDES, SIDES, st.sampled_from([1, 1, 2, 63, 64, 65, 200])), max_size=12
)


def test_worked_example(spark):
    deduped_df = dedup_events(
        extract_delivered_kills(records(spark, worked_example.PAYLOADS))
    )
    assert sorted(collect_rows(deduped_df.select("copies"))) == [(1,)] * 5 + [
        (2,),
        (4,),
    ]
    assert (
        collect_by_key(stats.player_stats(deduped_df)) == worked_example.EXPECTED_STATS
    )


def test_dedup_keeps_first_arrival_when_imputed_time_matches_explicit_time(spark):
    original = event(0, "Red/Ana", "Blue/Bo") | {"hora": None, "line_no": 9}
    duplicate = original | {
        "hora": "00:00",
        "cla_kill": "Aqua",
        "record_offset": 1,
        "line_no": 0,
    }
    deduped_df = dedup_events(
        make_df(spark, [duplicate, original, duplicate], EVENT_SCHEMA)
    )
    actual = collect_rows(deduped_df.select("hora", "cla_kill", "line_no", "copies"))
    assert actual == [("00:00", "Red", 9, 3)]


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(first_batch=KILL_STREAKS, second_batch=KILL_STREAKS)
def test_full_and_incremental_stats_match_brute_force(spark, first_batch, second_batch):
    fights = [
        (killer, victim)
        for killer, victim, n in first_batch + second_batch
        for _ in range(n)
    ]
    rows = [event(index, *fight) for index, fight in enumerate(fights)]
    split_index = sum(n for *_, n in first_batch)
    initial_stats = compute_expected_stats(rows[:split_index])
    stored_df = make_df(
        spark, [(nick, *values) for nick, values in initial_stats.items()], STATS_SCHEMA
    )

    full_df = stats.player_stats(make_df(spark, rows[::-1], EVENT_SCHEMA))
    updated_df = stats.compute_updated_stats(
        stored_df, make_df(spark, rows[split_index:], EVENT_SCHEMA), ID_ORDER
    )

    assert (
        collect_by_key(full_df)
        == initial_stats | collect_by_key(updated_df)
        == compute_expected_stats(rows)
    )


def test_stats_match_brute_force_when_slice_spans_multiple_chunks(spark, monkeypatch):
    monkeypatch.setattr(stats, "_STRETCH_BLOCKS", 2)
    fights = [("Ana", "Bo") if n * n % 211 > 3 else ("Bo", "Ana") for n in range(2000)]
    rows = [event(index, *fight) for index, fight in enumerate(fights)]
    assert collect_by_key(
        stats.player_stats(make_df(spark, rows, EVENT_SCHEMA))
    ) == compute_expected_stats(rows)


def test_streak_continues_across_slice_boundaries(spark):
    fights = [("Ana", "Bo")] * 700 + [("Ana", "Ana")] + [("Ana", "Bo")] * 2
    history_df = outcome_history(events(spark, fights)).filter("nick = 'Ana'")
    actual = sorted(
        collect_rows(history_df.select("kills_so_far", "deaths_so_far", "streak"))
    )
    assert actual == [(n, 0, n) for n in range(1, 702)] + [
        (701, 1, 1),
        (702, 1, 1),
        (703, 1, 2),
    ]
    assert collect_by_key(stats.player_stats(events(spark, fights)))["Ana"][4:] == (
        701,
        1,
        2,
        0,
    )


@pytest.mark.parametrize(
    "fight, streaks", [(("Ana", "Bo"), (8, 1, 8, 0)), (("Bo", "Ana"), (2, 5, 0, 5))]
)
def test_incremental_update_uses_inconsistent_stored_streaks_as_is(
    spark, fight, streaks
):
    stored_df = make_df(spark, [("Ana", None, 1, 1, 9.0, 2, 1, 7, 4)], STATS_SCHEMA)
    updated_df = stats.compute_updated_stats(
        stored_df, events(spark, [fight]), ID_ORDER
    )
    assert collect_by_key(updated_df)["Ana"][4:] == streaks
