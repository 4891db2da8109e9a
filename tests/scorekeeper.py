"""Brute-force reference for player stats, computed from each player's full outcome history."""

from collections import defaultdict
from fractions import Fraction
from itertools import groupby


def compute_expected_stats(events):
    """Return the stats column values keyed by nick, given event dicts in processing order."""
    outcomes_by_nick = defaultdict(list)
    for event in events:
        for side in ("kill", "death"):
            outcomes_by_nick[event[f"nick_{side}"]].append((side, event[f"cla_{side}"]))
    return {
        nick: _compute_player_stats(outcomes)
        for nick, outcomes in outcomes_by_nick.items()
    }


def _compute_player_stats(outcomes):
    sides = [side for side, _ in outcomes]
    streaks = [(side, len(list(streak))) for side, streak in groupby(sides)]
    kills = sides.count("kill")
    deaths = sides.count("death")
    kd = int(Fraction(100 * kills, max(deaths, 1)) + Fraction(1, 2)) / 100
    max_streaks = [
        max((n for side, n in streaks if side == kind), default=0)
        for kind in ("kill", "death")
    ]
    current_streaks = [
        streaks[-1][1] if streaks[-1][0] == kind else 0 for kind in ("kill", "death")
    ]
    return (outcomes[-1][1], kills, deaths, kd, *max_streaks, *current_streaks)
