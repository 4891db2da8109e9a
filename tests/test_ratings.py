"""Test ratings and network analyses against brute-force results on a small, skewed graph."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest

from fragledger.models import fixed_point, network, ratings, similarity
from fragledger.schemas import EVENT_SCHEMA
from tests.support import (
    DAY,
    MONDAY,
    collect_by_key,
    event,
    events,
    make_df,
    collect_rows,
)


def _make_skewed_fights():
    """Build a fight graph with a hub, an isolated pair, a directed chain and a lone self-kill."""
    rng = random.Random(5)
    players = [f"p{n}" for n in range(14)] + ["", "😀", "Ａ"]
    fights = [
        (rng.choice(players + ["hub"] * 9), rng.choice(players)) for _ in range(130)
    ]
    fights += [("left", "right")] * 40 + [
        ("right", "left"),
        ("p0", "hub"),
        ("solo", "solo"),
    ]
    return fights + [(f"rung{n}", f"rung{n + 1}") for n in range(4)] * 3


FIGHTS = _make_skewed_fights()
DUELS = [(killer, victim) for killer, victim in FIGHTS if killer != victim]
NICKS = sorted({nick for duel in DUELS for nick in duel})
KILLS, DEATHS = (Counter(side) for side in zip(*DUELS))


def test_dominance_rank_is_within_one_percent_of_exact_solution(spark):
    num_players = len(NICKS)
    transition_matrix = np.zeros((num_players, num_players))
    for killer, victim in DUELS:
        transition_matrix[NICKS.index(killer), NICKS.index(victim)] += (
            1 / DEATHS[victim]
        )
    transition_matrix[:, [not DEATHS[nick] for nick in NICKS]] = 1 / num_players
    exact_scores = np.linalg.solve(
        np.eye(num_players) - 0.85 * transition_matrix, np.full(num_players, 0.15)
    )

    assert collect_by_key(ratings.dominance_rank(events(spark, FIGHTS))) == {
        nick: (KILLS[nick], DEATHS[nick], pytest.approx(score, rel=0.01))
        for nick, score in zip(NICKS, exact_scores)
    }


def test_player_strength_expected_wins_match_observed_kills(spark):
    actual = collect_by_key(ratings.player_strength(events(spark, FIGHTS)))
    assert sorted(actual) == NICKS
    for nick, (kills, deaths, strength, expected_wins) in actual.items():
        opponent_strengths = [
            actual[b if a == nick else a][2] for a, b in DUELS if nick in (a, b)
        ] + [1, 1]
        assert (kills, deaths) == (KILLS[nick], DEATHS[nick])
        assert expected_wins == pytest.approx(
            sum(strength / (strength + s) for s in opponent_strengths)
        )
        assert expected_wins == pytest.approx(kills + 1, rel=0.01)


def test_solver_recovers_when_extrapolation_overshoots(spark):
    # Far from 3 the residuals are nearly constant, so extrapolation leaves the domain of step().
    def step(state_df):
        proposal_expr = "if(value > 0, value - tanh(value - 3), NULL) AS proposal"
        return state_df.selectExpr("*", proposal_expr, "abs(value - 3) AS error")

    solution_df = fixed_point.solve(
        make_df(spark, [(7.0,)], "value DOUBLE"), step, tolerance=1e-3
    )
    assert solution_df.first().value == pytest.approx(3, abs=1e-3)


def test_elo_updates_weekly_and_skips_kills_without_timestamp(spark):
    fights_by_week = {0: FIGHTS[::2], 1: FIGHTS[:20], 4: FIGHTS[1::2]}
    rows = []
    elo_by_nick = defaultdict(lambda: 1500.0)
    expected = {}
    for week, fights in fights_by_week.items():
        rows += [
            event(n, *fight, (7 * week + n % 7) * DAY) for n, fight in enumerate(fights)
        ]
        residuals_by_nick = defaultdict(list)
        for winner, loser in (fight for fight in fights if fight[0] != fight[1]):
            win_probability = 1 / (
                1 + 10 ** ((elo_by_nick[loser] - elo_by_nick[winner]) / 400)
            )
            residuals_by_nick[winner].append(1 - win_probability)
            residuals_by_nick[loser].append(win_probability - 1)
        for nick, residuals in residuals_by_nick.items():
            elo_by_nick[nick] += min(32, 700 / len(residuals)) * sum(residuals)
            record = (
                len(residuals),
                sum(r > 0 for r in residuals),
                pytest.approx(elo_by_nick[nick]),
            )
            expected[nick, MONDAY.date() + timedelta(weeks=week)] = record

    elo_df = ratings.weekly_elo(
        make_df(spark, [*rows, rows[0] | {"msg_id": 0}], EVENT_SCHEMA)
    )

    assert {row[:2]: row[2:] for row in collect_rows(elo_df)} == expected


def test_connected_components_handle_long_chains(spark):
    chain = [(f"c{n:03}", f"c{n + 1:03}") for n in range(200)]
    components = {nick: {nick} for fight in FIGHTS + chain for nick in fight}
    for killer, victim in FIGHTS + chain:
        merged = components[killer] | components[victim]
        components.update(dict.fromkeys(merged, merged))
    actual = collect_by_key(network.fight_components(events(spark, FIGHTS + chain)))
    assert actual == {
        nick: (min(members), len(members)) for nick, members in components.items()
    }


def test_clan_alliances_are_locally_optimal(spark):
    actual = collect_by_key(network.clan_alliances(events(spark, FIGHTS)))
    assert sorted(actual) == NICKS
    for clan, (fights, camp, cross_fights) in actual.items():
        cross_camp_flags = [
            actual[a][1] != actual[b][1] for a, b in DUELS if clan in (a, b)
        ]
        assert (fights, cross_fights) == (len(cross_camp_flags), sum(cross_camp_flags))
        assert camp in (0, 1) and 2 * cross_fights >= fights


@pytest.mark.parametrize("threshold, least, shard_size", [(0.5, 5, 4096), (0.3, 1, 2)])
def test_similar_players_match_brute_force(
    spark, monkeypatch, threshold, least, shard_size
):
    monkeypatch.setattr(similarity, "SHARD_SIZE", shard_size)
    opponents = {
        n: {a if b == n else b for a, b in DUELS if n in (a, b)} for n in NICKS
    }
    expected = []
    for a, b in combinations([n for n in NICKS if len(opponents[n]) >= least], 2):
        shared_count = len(opponents[a] & opponents[b])
        union_count = len(opponents[a] | opponents[b])
        if shared_count / union_count >= threshold:
            expected.append((a, b, shared_count, shared_count / union_count))

    pairs_df = similarity.similar_players(events(spark, FIGHTS), threshold, least)

    assert expected and sorted(collect_rows(pairs_df)) == expected


def test_similarity_prunes_pairs_sharing_only_high_degree_opponents(spark, monkeypatch):
    count_shared = similarity._count_shared
    candidate_counts = []

    def count_shared_spy(candidates_df, opponent_lists_df):
        candidate_counts.append(candidates_df.count())
        return count_shared(candidates_df, opponent_lists_df)

    monkeypatch.setattr(similarity, "_count_shared", count_shared_spy)
    fights = [
        (f"p{n}", opponent)
        for n in range(300)
        for opponent in ("X", "Y", "Z", f"a{n}", f"b{n}")
    ]

    pairs_df = similarity.similar_players(events(spark, fights))

    assert sorted(collect_rows(pairs_df)) == [
        (a, b, 300, 1.0) for a, b in combinations("XYZ", 2)
    ]
    assert candidate_counts == [3]


def test_low_degree_players_sharing_hubs_produce_few_candidate_pairs(
    spark, monkeypatch
):
    count_shared = similarity._count_shared
    candidate_counts = []

    def count_shared_spy(candidates_df, opponent_lists_df):
        candidate_counts.append(candidates_df.count())
        return count_shared(candidates_df, opponent_lists_df)

    monkeypatch.setattr(similarity, "_count_shared", count_shared_spy)
    rng = random.Random(1)
    nicks_by_subset = defaultdict(list)
    killers_by_nick = {
        f"p{n:05d}": sorted(rng.sample(range(200), 5)) for n in range(16_000)
    }
    for nick, killers in killers_by_nick.items():
        for killer_subset in combinations(killers, 4):
            nicks_by_subset[killer_subset].append(nick)
    fights = [
        (f"heavy{killer}", nick)
        for nick, killers in killers_by_nick.items()
        for killer in killers
    ]

    pairs_df = similarity.similar_players(events(spark, fights))

    expected = {
        pair for nicks in nicks_by_subset.values() for pair in combinations(nicks, 2)
    }
    assert {row[:2] for row in collect_rows(pairs_df)} == expected
    assert candidate_counts[0] < 200_000


@pytest.mark.parametrize("fit", [ratings.player_strength, network.fight_components])
def test_fit_cleans_up_intermediate_scratch_tables(spark, fit):
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(scratch_dir.glob("fragledger/*"))
    result_df = fit(
        events(spark, [("a", "b"), ("a", "b"), ("b", "c"), ("c", "d"), ("d", "e")])
    )
    assert (
        result_df.count() == 5
        and len(set(scratch_dir.glob("fragledger/*")) - existing_paths) == 1
    )


def test_candidates_and_opponent_lists_have_only_bigint_columns(spark, monkeypatch):
    count_shared = similarity._count_shared
    column_types = set()

    def count_shared_spy(candidates_df, opponent_lists_df):
        column_types.update(
            dtype for _, dtype in candidates_df.dtypes + opponent_lists_df.dtypes
        )
        return count_shared(candidates_df, opponent_lists_df)

    monkeypatch.setattr(similarity, "_count_shared", count_shared_spy)
    fights = [
        (nick, f"p{n}")
        for nick, degree in (("Ana", 6), ("Bo", 5))
        for n in range(degree)
    ]

    assert collect_rows(similarity.similar_players(events(spark, fights))) == [
        ("Ana", "Bo", 5, 5 / 6)
    ]
    assert column_types == {"bigint"}
