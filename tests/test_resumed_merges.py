"""Test that a merge interrupted after staging its events resumes without recomputing them."""

import pytest
from pyspark.sql import functions as F

from fragledger.files import HadoopDirectory
from fragledger.jobs import serving
from fragledger.jobs.drills import FaultInjectingStore, InjectedFailure
from fragledger.jobs.serving import EVENTS, STATS
from fragledger.plans.serving import publish_serving
from fragledger.schemas import EVENT_SCHEMA, KILL_COLUMNS
from fragledger.sources.store import Store
from tests.support import collect_row_counts, collect_by_key, event, make_df

# Synthetic kills with intentional duplicates and null values.
LINES = [event(n, f"p{n % 3}", f"p{n % 5}") for n in range(12)]
LINES_WITH_NULLS = [
    event(20 + n, "p1", "p2") | {column: None} for n, column in enumerate(LINES[0])
]
KILLS = [*LINES, *LINES_WITH_NULLS, *LINES[2:7], LINES_WITH_NULLS[3], event(40, "", "")]


def collect_tables(store):
    return collect_row_counts(store.read(EVENTS)), collect_row_counts(store.read(STATS))


@pytest.fixture
def kills(spark):
    return make_df(spark, KILLS, EVENT_SCHEMA)


@pytest.fixture
def stores(spark, tmp_path):
    """Return two identically seeded stores: one for the interrupted merge and one as a baseline."""
    seeded_stores = [
        Store(spark, f"{tmp_path}/{name}") for name in ("broken", "undisturbed")
    ]
    for store in seeded_stores:
        seed_df = make_df(spark, LINES[:4], EVENT_SCHEMA).select(*KILL_COLUMNS)
        serving.import_tables(store, seed_df, stats=None)
    return seeded_stores


def run_interrupted_merge(store, kills):
    failing_store = FaultInjectingStore(store.spark, store.files.root, fail_at=STATS)
    with pytest.raises(InjectedFailure):
        serving.merge_kills(failing_store, kills, load_id="day/1")


def test_recovery_drill_writes_new_events_once(spark, small_dir, tmp_path):
    results_by_stage = collect_by_key(publish_serving(spark, small_dir, str(tmp_path)))
    assert (
        results_by_stage["first"]
        == results_by_stage["broken"]
        != results_by_stage["retried"]
    )
    assert len(list((tmp_path / EVENTS.name).iterdir())) == 2


@pytest.mark.parametrize("max_segments", [1, 32])
def test_retry_completes_without_rereading_input(
    stores, kills, monkeypatch, max_segments
):
    monkeypatch.setattr("fragledger.sources.store.MAX_SEGMENTS", max_segments)
    store, baseline_store = stores
    run_interrupted_merge(store, kills)
    assert collect_tables(store) == collect_tables(baseline_store)

    unreadable_df = kills.filter(F.raise_error("the kills were read again").isNull())
    inserted_count = serving.merge_kills(store, unreadable_df, load_id="day/1")

    assert inserted_count == serving.merge_kills(baseline_store, kills) == 17
    assert collect_tables(store) == collect_tables(baseline_store)


def test_retry_after_intervening_commit_creates_no_duplicates(spark, stores, kills):
    run_interrupted_merge(stores[0], kills)
    for store in stores:
        serving.merge_kills(
            store, make_df(spark, LINES[:8], EVENT_SCHEMA), load_id="day/0"
        )
        assert serving.merge_kills(store, kills, load_id="day/1") == 13
    assert collect_tables(stores[0]) == collect_tables(stores[1])


def test_retry_recomputes_expired_staged_events(spark, stores, kills):
    store = stores[0]
    committed_segments = store.files.times("events/*")
    run_interrupted_merge(store, kills)
    (staged_segment,) = store.files.times("events/*").keys() - committed_segments
    HadoopDirectory(spark, store.files.path(f"events/{staged_segment}")).remove_all()

    assert serving.merge_kills(store, kills, load_id="day/1") == 17
    assert store.read(EVENTS).count() == 21


def test_empty_load_stages_nothing(spark, tmp_path, kills):
    store = Store(spark, str(tmp_path))
    assert serving.merge_kills(store, kills.limit(0), load_id="day/1") == 0
    assert not store.files.exists("_staged")
