"""Test the control page and dashboard against manually calculated values."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from fragledger.functions.scores import clan_kd_label, player_kd, streak_tier
from fragledger.functions.times import duration_label
from fragledger.jobs import reports
from fragledger.operators import clans, logs, quality, sessions, timeline
from fragledger.operators.envelopes import extract_delivered_kills
from fragledger.operators.events import dedup_events
from fragledger.schemas import EVENT_SCHEMA, LOG_SCHEMA, SESSION_SCHEMA, STATS_SCHEMA
from fragledger.sources.store import Store
from fragledger.workspace import materialize
from tests import worked_example
from tests.support import MONDAY, collect_by_key, events, make_df, records, collect_rows

NOW = MONDAY + timedelta(hours=25, seconds=123)


@pytest.fixture(scope="module")
def stats(spark):
    return make_df(
        spark,
        [(nick, *row) for nick, row in worked_example.EXPECTED_STATS.items()],
        STATS_SCHEMA,
    )


@pytest.fixture(scope="module")
def accepted(spark):
    return materialize(
        dedup_events(extract_delivered_kills(records(spark, worked_example.PAYLOADS)))
    )


def make_session_df(spark, beyond_cursor):
    cursor = worked_example.MESSAGE_IDS[-1]
    rows = [(2, 0, 0, 5, None), (1, 0, cursor + beyond_cursor, 30, cursor)]
    return make_df(spark, rows, SESSION_SCHEMA)


def apply_column_function(spark, column_fn, values):
    df = make_df(spark, zip(values), "value BIGINT")
    return dict(collect_rows(df.select("value", column_fn(F.col("value")))))


def test_control_page(spark, accepted, stats, tmp_path):
    logs_df = make_df(
        spark, [(1, "consumer", "batch FAILED"), (2, "consumer", None)], LOG_SCHEMA
    )
    target_store = Store(spark, str(tmp_path))
    sessions_df = make_session_df(spark, beyond_cursor=1)

    page = reports.refresh_control_page(
        accepted, stats, sessions_df, logs_df, NOW, target_store
    )

    summary_df = page["summary"].drop("min_id", "max_id", "last_msg_id", "stop_label")
    assert collect_rows(summary_df) == [(4, 7, 3, 30, "STOPPED", "3m 00s", "Encerrada")]
    assert collect_by_key(page["clans"]) == {
        1: ("Red", 2, 5, 4, 1.25, "1.25"),
        2: ("Blue", 1, 1, 3, 0.33, "0.33"),
        3: ("Gold", 1, 1, 0, None, "∞"),
    }
    assert collect_by_key(page["minutes"]) == {
        "00:01": (1, 2, 3, 66),
        "18:13": (2, 2, 3, 66),
        "18:15": (3, 3, 3, 100),
    }
    victims = sorted(collect_rows(page["recent_kills"].select("place", "nick_death")))
    assert [nick for _, nick in victims] == ["Ana", "Cy", "Bo", "Ana", "Bo", "Cy", "Bo"]
    assert collect_by_key(page["logs"].select("from_end", "severity")) == {
        1: ("none",),
        2: ("err",),
    }


def test_session_is_live_while_ids_remain_before_stop_id(spark, accepted, stats):
    summary_df = sessions.control_summary(
        accepted, stats, make_session_df(spark, 2), NOW
    )
    assert collect_rows(summary_df)[0][-3:] == ("LIVE", "25h 02m 03s", "Em andamento")


def test_control_summary_handles_empty_tables(spark):
    empty_dfs = (
        make_df(spark, [], schema)
        for schema in (EVENT_SCHEMA, STATS_SCHEMA, SESSION_SCHEMA)
    )
    assert collect_rows(sessions.control_summary(*empty_dfs, NOW)) == [
        (0, 0, 0, None, None, None, None, "∞ (live)", "LIVE", "—", "Sem dados")
    ]


def test_dashboard_shows_zeros_for_unknown_clan(spark, stats, tmp_path):
    page = reports.refresh_versus_dashboard(
        stats, "Red", "red", Store(spark, str(tmp_path))
    )
    versus_df = page["versus"].select("side", "place", "nick", "tier", "clan_kills")
    assert sorted(collect_rows(versus_df)) == [
        ("left", 1, "Ana", "yellow", 5),
        ("left", 2, "Cy", "transparent", 5),
        ("right", 0, None, None, 0),
    ]
    assert collect_by_key(page["clan_choices"]) == {
        "Blue": (1,),
        "Gold": (2,),
        "Red": (3,),
    }


def test_clan_versus_allows_same_clan_on_both_sides(stats):
    sides = collect_by_key(clans.clan_versus(stats, "Red", "Red"))
    assert sides == {"left": ("Red", 2, 5, 4), "right": ("Red", 2, 5, 4)}


def test_clan_choices_are_sorted(stats):
    assert collect_rows(clans.distinct_clans(stats)) == [("Blue",), ("Gold",), ("Red",)]


def test_player_kd_rounds_exactly_and_clan_kd_uses_float_rounding(spark):
    pairs_df = spark.range(401 * 200).selectExpr(
        "id % 401 AS kills", "id DIV 401 + 1 AS deaths"
    )
    count_cols = F.col("kills"), F.col("deaths")
    ratios_df = pairs_df.select(
        *count_cols, player_kd(*count_cols), clan_kd_label(*count_cols)
    )
    for kills, deaths, player_ratio, clan_label in collect_rows(ratios_df):
        assert player_ratio == (200 * kills + deaths) // (2 * deaths) / 100
        assert clan_label == f"{kills / deaths:.2f}".removesuffix("0")


def test_percent_of_peak_is_truncated_after_float_division(spark):
    labels_df = make_df(spark, [("10:00",)] * 100 + [("99:99",)] * 29, "hora STRING")
    assert collect_by_key(timeline.kills_per_minute(labels_df))["99:99"] == (
        2,
        29,
        100,
        28,
    )


def test_duration_labels(spark):
    labels = {
        59_999: "0m 59s",
        3_723_000: "1h 02m 03s",
        90_000_000: "25h 00m 00s",
        None: None,
    }
    assert apply_column_function(spark, duration_label, labels) == labels


def test_streak_tiers(spark):
    tiers = {
        2: "transparent",
        3: "yellow",
        4: "yellow",
        5: "orange",
        9: "orange",
        10: "red",
    }
    assert apply_column_function(spark, streak_tier, tiers) == tiers


def test_severity_uses_first_matching_rule(spark):
    severities = {
        "batch FAILED": "err",
        "retry kill": "warn",
        "batch_sent": "ok",
        "idle": "none",
    }
    logs_df = make_df(spark, zip(severities), "line STRING")
    assert dict(collect_rows(logs.with_severity(logs_df))) == severities


def test_nick_variants_ignore_case_width_and_outer_spaces_but_not_accents(spark):
    decomposed = "Ze\N{COMBINING ACUTE ACCENT}"
    fights = [("Ana", "Ana"), (" ana ", "ＡNA"), ("Ána", "A na"), ("Zé", decomposed)]
    assert collect_by_key(quality.nick_variants(events(spark, fights))) == {
        "Ana": ("ana", 3, 2, "Ana"),
        " ana ": ("ana", 3, 1, "Ana"),
        "ＡNA": ("ana", 3, 1, "Ana"),
        "Zé": ("zé", 2, 1, decomposed),
        decomposed: ("zé", 2, 1, decomposed),
    }
