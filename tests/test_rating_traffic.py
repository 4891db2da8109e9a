"""Iterative model fits must not shuffle the duel rows on every iteration."""

import random

import pytest

from fragledger import workspace
from fragledger.models import fixed_point, opponents, prediction, ratings
from tests.support import DAY, events, make_df, collect_rows, count_shuffled_rows

# 60 players in 1,770 duels.
ROUND_ROBIN_PAIRS = [(f"p{a}", f"p{b}") for a in range(60) for b in range(a)]


@pytest.fixture
def first_pass(monkeypatch):
    """Stop each fit after one iteration and record how many rows that iteration shuffled."""
    shuffle_counts = []

    def solve_one_iteration(start, step, tolerance):
        shuffle_counts.append(count_shuffled_rows(step(start)))
        return fixed_point.solve(start, step, float("inf"))

    monkeypatch.setattr(ratings, "solve", solve_one_iteration)
    return shuffle_counts


def test_strength_iteration_shuffles_players_not_duels(no_broadcasts, first_pass):
    ratings.player_strength(events(no_broadcasts, ROUND_ROBIN_PAIRS))
    assert 0 < first_pass[0] < 600


def test_high_degree_player_is_split_across_blocks_and_joins_all_opponents(
    spark, monkeypatch
):
    monkeypatch.setattr(opponents, "SIDES_PER_BLOCK", 24)
    rng = random.Random(2)
    nicks = [f"p{n}" for n in range(50)] + ["", "😀", "Ａ"]
    values = {nick: rng.random() for nick in [*nicks, "hub"]} | {"p0": None}
    edges = [("hub", nick, 1, n) for n, nick in enumerate(nicks)]
    edges += [(a, b, 2, 3) for a, b in zip(nicks[1:], ["hub", *nicks])]
    player_rows = [
        (nick, sum(edge[0] == nick for edge in edges), values[nick]) for nick in values
    ]
    players_df = make_df(
        spark, player_rows, "nick STRING, opponents BIGINT, value DOUBLE"
    )
    edges_df = make_df(
        spark, edges, "nick STRING, opponent STRING, wins BIGINT, losses BIGINT"
    )

    with opponents.opponent_lookup(edges_df, players_df) as look_up:
        actual_df = look_up(players_df).selectExpr(
            "nick",
            "wins",
            "losses",
            "own_value",
            "opponent_value",
            "spark_partition_id()",
        )
        rows = collect_rows(actual_df)

    expected = [(a, wins, losses, values[a], values[b]) for a, b, wins, losses in edges]
    assert sorted(row[:-1] for row in rows) == sorted(expected)
    assert len({row[-1] for row in rows if row[0] == "hub"}) > 1


def test_dominance_iteration_shuffles_players_not_duels(no_broadcasts, first_pass):
    ratings.dominance_rank(events(no_broadcasts, ROUND_ROBIN_PAIRS))
    assert 0 < first_pass[0] < 600


def test_solver_converges_beyond_precision_of_stored_history(spark):
    def step(state_df):
        return state_df.selectExpr(
            "*", "cos(value) AS proposal", "abs(cos(value) - value) AS error"
        )

    solution_df = fixed_point.solve(
        make_df(spark, [(0.7,)], "value DOUBLE"), step, tolerance=1e-13
    )
    assert solution_df.first().value == pytest.approx(0.7390851332151607, abs=1e-12)


def test_duel_model_training_shuffles_players_not_duels(no_broadcasts, first_pass):
    prediction.predict_duels(
        events(no_broadcasts, [*ROUND_ROBIN_PAIRS, ("p1", "p2", 30 * DAY)])
    )
    assert 0 < first_pass[0] < 600


def test_duel_model_does_not_materialize_raw_events(spark, monkeypatch):
    row_counts = []
    original_materialize = workspace.materialize

    def materialize_spy(df, **options):
        materialized_df = original_materialize(df, **options)
        row_counts.append(materialized_df.count())
        return materialized_df

    for module in (workspace, ratings):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    kills = [("a", "b", 0), ("b", "a", 0), ("a", "b", 30 * DAY)] * 100

    predictions_df, _ = prediction.predict_duels(events(spark, kills))

    assert collect_rows(predictions_df) == [("a", "b", 100, 0, pytest.approx(0.5))]
    assert max(row_counts) == 2


def test_blocks_in_same_task_share_shuffled_value_batches(no_broadcasts, monkeypatch):
    monkeypatch.setattr(opponents, "SIDES_PER_BLOCK", 480)
    num_tasks = no_broadcasts.sparkContext.defaultParallelism
    values = {f"p{n}": n / 7 for n in range(60)}
    edges = [(a, b, 1, 0) for a in values for b in values if a != b]
    player_rows = [(nick, 59, values[nick]) for nick in values]
    players_df = make_df(
        no_broadcasts, player_rows, "nick STRING, opponents BIGINT, value DOUBLE"
    )
    edges_df = make_df(
        no_broadcasts, edges, "nick STRING, opponent STRING, wins BIGINT, losses BIGINT"
    )

    with opponents.opponent_lookup(edges_df, players_df) as look_up:
        actual_df = look_up(players_df).selectExpr(
            "nick", "opponent_value", "spark_partition_id()"
        )
        shuffled_row_count = count_shuffled_rows(actual_df)
        rows = collect_rows(actual_df)

    assert sorted(row[:-1] for row in rows) == sorted(
        (a, values[b]) for a, b, *_ in edges
    )
    assert shuffled_row_count == len(values) + num_tasks * num_tasks
    assert len({row[-1] for row in rows}) == num_tasks
