"""Hot player keys must be detected without an extra scan and still be split across tasks."""

import random

import pytest
from pyspark.sql import DataFrameReader, Window
from pyspark.sql import functions as F

from fragledger.operators import busy_keys
from fragledger.operators.events import outcomes
from fragledger.operators.history import outcome_history
from fragledger.operators.stats import compute_updated_stats
from fragledger.schemas import ARRIVAL_ORDER, EVENT_SCHEMA, ID_ORDER, STATS_SCHEMA
from fragledger.streaming.player_views import PlayerStats
from fragledger.workspace import materialize_measured
from tests.scorekeeper import compute_expected_stats
from tests.support import (
    collect_row_counts,
    collect_by_key,
    event,
    make_df,
    collect_rows,
)


def fights(num_events, hot_share):
    """Generate events in which the player ``hot`` has roughly ``hot_share`` of the outcomes."""
    rng = random.Random(5)

    def pick_player():
        nick = "hot" if rng.random() < hot_share else f"p{rng.randrange(300)}"
        return f"C{rng.randrange(9)}/{nick}"

    return [event(i, pick_player(), pick_player()) for i in range(num_events)]


def make_edge_case_fights():
    """Generate events with a null nick as a hot key, other nulls, duplicates and large offset gaps."""
    rows = fights(600, 0.3)
    for i, row in enumerate(rows):
        # Adjacent offsets in the second half are indistinguishable at double precision.
        row["record_offset"] = i - 50 if i < 300 else 2**62 + 100 * i
        row |= {"nick_death": None} if i % 3 == 0 else {}
        row |= {"cla_kill": None} if i % 5 == 0 else {}
        row |= {"nick_kill": ""} if i % 11 == 0 else {}
        row |= {"record_offset": None, "line_no": i} if i % 7 == 0 else {}
    return rows + rows[::9]


@pytest.fixture
def rows_read(spark, monkeypatch):
    """Return an accumulator that counts the rows read by all Parquet scans."""
    counter = spark.sparkContext.accumulator(0)
    read_parquet = DataFrameReader.parquet
    count_udf = F.udf(lambda: counter.add(1) or True, "boolean").asNondeterministic()
    monkeypatch.setattr(
        DataFrameReader,
        "parquet",
        lambda *args: read_parquet(*args).filter(count_udf()),
    )
    return counter


def test_live_stats_scan_first_batch_once(spark, tmp_path, monkeypatch, rows_read):
    monkeypatch.setattr(busy_keys, "ROWS_PER_TASK", 200)
    rows = fights(1000, 0.3)
    batch_df = make_df(spark, rows, EVENT_SCHEMA)
    view = PlayerStats(batch_df, str(tmp_path))
    view.handle(batch_df, 0)
    assert rows_read.value == len(rows)
    assert collect_by_key(view.result()) == compute_expected_stats(rows)


@pytest.mark.parametrize("hot_share, passes", [(0, 1), (0.1, 2), (0.9, 3)])
def test_outcome_history_detects_hot_keys_without_extra_scan(
    spark, monkeypatch, hot_share, passes
):
    monkeypatch.setattr(busy_keys, "ROWS_PER_TASK", 100)
    counter = spark.sparkContext.accumulator(0)
    count_udf = F.udf(lambda: counter.add(1) or True, "boolean").asNondeterministic()
    monkeypatch.setattr(
        "fragledger.operators.history.outcomes",
        lambda df: outcomes(df.filter(count_udf())),
    )
    history_df = outcome_history(make_df(spark, fights(1000, hot_share), EVENT_SCHEMA))
    assert len(collect_rows(history_df)) == 2000
    assert counter.value == 1000 * passes


@pytest.mark.parametrize("rows_per_task", [20, 280, busy_keys.ROWS_PER_TASK])
@pytest.mark.parametrize("rows", [make_edge_case_fights(), []], ids=["odd", "empty"])
def test_outcome_history_matches_window_functions(
    spark, monkeypatch, rows, rows_per_task
):
    monkeypatch.setattr(busy_keys, "ROWS_PER_TASK", rows_per_task)
    events_df = make_df(spark, rows, EVENT_SCHEMA)
    player_window = Window.partitionBy("nick").orderBy(*ID_ORDER, "role")
    roles = F.collect_list("role").over(
        player_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    outcomes_df = outcomes(events_df).withColumn("roles", roles)
    expected_df = outcomes_df.selectExpr(
        "* EXCEPT (roles)",
        "size(array_remove(roles, 1)) AS kills_so_far",
        "size(array_remove(roles, 0)) AS deaths_so_far",
        "array_position(array_append(reverse(roles), 1 - role), 1 - role) - 1 AS streak",
    )
    assert collect_row_counts(
        outcome_history(events_df).select(expected_df.columns)
    ) == collect_row_counts(expected_df)
