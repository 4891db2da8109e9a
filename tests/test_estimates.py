"""Tests for sketch-based reports against exact results on sample and edge-case data."""

from math import ceil, floor

import pytest

from fragledger.operators import estimates
from fragledger.plans import insights, insights_sql
from tests.support import collect_by_key, make_message_id, collect_rows, connect_duckdb


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_values(data_dir, statement):
    return dict(connect_duckdb(data_dir).execute(statement).fetchall())


def assert_percentiles(actual, values, probabilities):
    size = len(values)
    for value, probability in zip(actual, probabilities, strict=True):
        min_rank = floor((probability - 0.005) * size)
        max_rank = ceil((probability + 0.005) * size)
        assert value in sorted(values)[max(min_rank - 1, 0) : max_rank]


def test_active_players(spark, data_dir):
    nicks_by_day = query_exact_values(data_dir, insights_sql.NICKS_PER_DAY)
    actual = collect_by_key(insights.approx_active_players(spark, data_dir))
    assert actual.keys() == nicks_by_day.keys()
    for day, counts in actual.items():
        for window_days, count in zip((1, 7, 28), counts):
            nicks = set().union(
                *(
                    nicks_by_day[d]
                    for d in nicks_by_day
                    if 0 <= (day - d).days < window_days
                )
            )
            assert count == pytest.approx(len(nicks), rel=0.05, abs=2)


def test_kd_percentiles(spark, data_dir):
    ratios_by_week = query_exact_values(data_dir, insights_sql.RATIOS_PER_WEEK)
    actual = collect_by_key(insights.approx_kd_percentiles(spark, data_dir))
    assert actual.keys() == ratios_by_week.keys()
    for week, (num_players, *percentiles) in actual.items():
        assert num_players == len(ratios_by_week[week])
        assert_percentiles(percentiles, ratios_by_week[week], (0.5, 0.9, 0.99))


def test_heavy_killers(spark, data_dir):
    kill_counts_by_day = query_exact_values(data_dir, insights_sql.KILLERS_PER_DAY)
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(insights.approx_heavy_killers(spark, data_dir))
    }
    for day, counts in kill_counts_by_day.items():
        total = sum(counts.values())
        for nick, count in counts.items():
            if count >= 0.01 * total or (day, nick) in actual:
                assert actual.pop((day, nick)) == (
                    pytest.approx(count, abs=0.001 * total),
                    total,
                )
                assert count >= 0.009 * total
    assert not actual


def test_sketches_stay_accurate_at_high_cardinality(spark):
    killer_expr = "CASE WHEN id % 1000 < 10 THEN 'in' WHEN id % 1000 < 18 THEN 'out' ELSE string(id) END"
    events_df = spark.range(200_000).selectExpr(
        f"{make_message_id()} AS msg_id",
        f"{killer_expr} AS nick_kill",
        *(f"'' AS {name}" for name in ("nick_death", "cla_kill", "cla_death")),
    )
    heavy_hitters_df = estimates.heavy_killers(events_df).drop("day")
    assert collect_rows(heavy_hitters_df) == [
        ("in", pytest.approx(2000, abs=200), 200_000)
    ]
    assert estimates.active_players(events_df).first().players_1d == pytest.approx(
        196_403, rel=0.05
    )


def test_ingest_lag(spark, data_dir):
    lags_by_hour = query_exact_values(data_dir, insights_sql.LAGS_PER_HOUR)
    actual = collect_by_key(insights.approx_ingest_lag(spark, data_dir))
    assert actual.keys() == lags_by_hour.keys()
    for hour, (num_messages, max_lag, *percentiles) in actual.items():
        assert (num_messages, max_lag) == (
            len(lags_by_hour[hour]),
            max(lags_by_hour[hour]),
        )
        assert_percentiles(percentiles, lags_by_hour[hour], (0.5, 0.95, 0.99))


def test_batch_latency(spark, data_dir):
    latencies_by_day = query_exact_values(data_dir, insights_sql.BATCH_TIMES_PER_DAY)
    actual = collect_by_key(insights.approx_batch_latency(spark, data_dir))
    assert actual.keys() == latencies_by_day.keys()
    for day, (num_batches, num_overruns, *percentiles) in actual.items():
        assert (num_batches, num_overruns) == (
            len(latencies_by_day[day]),
            sum(ms > 10_000 for ms in latencies_by_day[day]),
        )
        assert_percentiles(percentiles, latencies_by_day[day], (0.5, 0.95, 0.99))
