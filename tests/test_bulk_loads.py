"""Tests that a bulk load stores the same events as a small batch, using a single shuffle."""

import pytest
from pyspark.sql import functions as F

from fragledger.jobs import serving
from fragledger.operators import busy_keys
from fragledger.operators.events import new_events_by_range
from fragledger.schemas import EVENT_SCHEMA
from fragledger.sources.store import Store
from tests.support import (
    collect_row_counts,
    event,
    make_df,
    get_executed_plan,
    collect_rows,
)

LINES = [event(n, f"p{n % 7}", f"p{n % 5}") for n in range(60)]
NULL_VICTIM_LINE = LINES[3] | {"nick_death": None}
STORED_EVENTS = [*LINES[:20], LINES[30] | {"hora": "00:00"}, NULL_VICTIM_LINE]
DUPLICATE_LINES = [
    LINES[n] | {"record_offset": 99 + c, "cla_kill": "X"}
    for n in (5, 40)
    for c in range(30)
]
KILLS = [
    *DUPLICATE_LINES,
    *LINES,
    LINES[30] | {"hora": None},
    LINES[31] | {"hora": None},
    NULL_VICTIM_LINE,
]


def test_new_events_by_range_uses_single_shuffle(spark):
    new_events_df = new_events_by_range(
        make_df(spark, KILLS, EVENT_SCHEMA), make_df(spark, STORED_EVENTS, EVENT_SCHEMA)
    )
    assert get_executed_plan(new_events_df).count("Exchange") == 1


@pytest.mark.parametrize("rows_per_task", [20, busy_keys.ROWS_PER_TASK])
def test_bulk_load_matches_small_batch(spark, tmp_path, monkeypatch, rows_per_task):
    store = Store(spark, str(tmp_path))
    kills_df = make_df(spark, KILLS, EVENT_SCHEMA)
    serving.import_tables(
        store, make_df(spark, STORED_EVENTS, EVENT_SCHEMA), stats=None
    )
    batch = serving.insert_events(store.begin(), kills_df)

    monkeypatch.setattr(serving, "BROADCAST_IDS", 0)
    monkeypatch.setattr(busy_keys, "ROWS_PER_TASK", rows_per_task)
    bulk = serving.insert_events(store.begin(), kills_df)

    assert bulk.size == 42 and collect_row_counts(bulk.rows) == collect_row_counts(
        batch.rows
    )
    grouped_by_file = bulk.rows.withColumn("file", F.input_file_name()).groupBy("file")
    id_ranges = sorted(
        collect_rows(grouped_by_file.agg(F.min("msg_id"), F.max("msg_id")).drop("file"))
    )
    assert len(id_ranges) > 1 and all(
        a[1] <= b[0] for a, b in zip(id_ranges, id_ranges[1:])
    )
