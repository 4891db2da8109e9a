"""Tests for the producer and processor across restarts, crashes, rewinds and resets."""

import json
import logging
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from fragledger.feed import FeedPipeline
from fragledger.jobs import producer, serving
from fragledger.jobs.drills import FaultInjectingStore
from fragledger.jobs.serving import EVENTS, STATS
from fragledger.schemas import KILL_COLUMNS, MESSAGE_SCHEMA
from fragledger.sources.store import Store
from fragledger.sources.topics import FolderTopic
from fragledger.streaming.processor import QUARANTINE, Processor
from tests import worked_example
from tests.support import (
    MONDAY,
    collect_by_key,
    make_envelope,
    events,
    make_df,
    format_kill_line,
    records,
    collect_rows,
)


class FailingTopic:
    def publish(self, envelopes):
        raise ConnectionError


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, f"{tmp_path}/tables")


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, f"{tmp_path}/topic")


@pytest.fixture
def channel(spark):
    """Synthetic messages: Bo kills Ana, then Ana kills Bo three times; the last id is invalid."""
    rows = [("9", format_kill_line("B/Bo", "A/Ana"), None)]
    rows += [
        (raw_id, format_kill_line("A/Ana", "B/Bo"), None)
        for raw_id in ("20", "30", "40", "draft-1")
    ]
    return make_df(spark, rows, MESSAGE_SCHEMA)


def test_producer_resumes_from_cursor(channel, topic, store):
    stop_ids = [30, 30, 2**64, 0]
    counts = [
        producer.publish_channel(channel, topic, store, 9, stop_id)
        for stop_id in stop_ids
    ]
    assert counts == [1, 0, 2, 0]
    assert (topic.read().count(), store.snapshot().marks[producer.CURSOR_KEY]) == (
        3,
        40,
    )
    assert set(collect_by_key(store.read(producer.REJECTED_MESSAGES))) == {"draft-1"}


def test_cursor_does_not_advance_when_publish_fails(channel, store):
    with pytest.raises(ConnectionError):
        producer.publish_channel(channel, FailingTopic(), store, 0)
    assert producer.CURSOR_KEY not in store.snapshot().marks


def test_batch_sets_processed_at_quarantines_and_logs_metrics(
    spark, topic, store, tmp_path, caplog
):
    topic.append(records(spark, [*worked_example.PAYLOADS, b"\xff cut"]))
    with caplog.at_level(logging.INFO, "fragledger"):
        query = Processor(topic.stream(), store, f"{tmp_path}/checkpoint").start(
            "1 second"
        )
        query.processAllAvailable()
        query.stop()

    assert collect_by_key(store.read(STATS)) == worked_example.EXPECTED_STATS
    assert collect_rows(
        store.read(EVENTS).groupBy("processed_at").count().select("count")
    ) == [(7,)]
    assert collect_rows(store.read(QUARANTINE).drop("reason")) == [(5, b"\xff cut")]
    (logged_metrics,) = (
        json.loads(r.message) for r in caplog.records if r.name == "fragledger"
    )
    expected_metrics = {
        "messages": 6,
        "bad_records": 1,
        "kills_parsed": 11,
        "kills_new": 7,
    }
    assert logged_metrics.items() >= expected_metrics.items()


def test_batch_without_kills_writes_nothing(spark, topic, store, tmp_path):
    topic.append(records(spark, [make_envelope(1, "hello"), b"{}"]))
    Processor(topic.stream(), store, f"{tmp_path}/checkpoint").catch_up()
    assert not (tmp_path / "tables").exists()


def test_batch_writes_are_atomic_and_replay_is_idempotent(spark, topic, tmp_path):
    store = FaultInjectingStore(spark, f"{tmp_path}/tables", fail_at=STATS)
    processor = Processor(topic.stream(), store, f"{tmp_path}/checkpoint")
    topic.append(records(spark, worked_example.PAYLOADS))

    with pytest.raises(StreamingQueryException, match="planned failure"):
        processor.catch_up()
    assert (tmp_path / "tables/events").exists() and store.read(EVENTS).count() == 0

    processor.catch_up()
    version = store.snapshot().version
    Processor(topic.stream(), store, f"{tmp_path}/another-checkpoint").catch_up()
    assert (store.snapshot().version, store.read(EVENTS).count()) == (version, 7)
    assert collect_by_key(store.read(STATS)) == worked_example.EXPECTED_STATS


def test_migration_runs_once(spark, store):
    assert not serving.migrate_events(store, MONDAY)
    serving.import_tables(
        store, events(spark, [("Ana", "Bo")]).select(*KILL_COLUMNS), None
    )
    assert serving.migrate_events(store, MONDAY)
    assert not serving.migrate_events(store, MONDAY + timedelta(days=1))
    assert collect_rows(store.read(EVENTS).select("processed_at")) == [
        (MONDAY.replace(tzinfo=None),)
    ]


def test_merge_before_migration_leaves_no_null_processed_at(spark, store):
    kills_df = events(spark, [("Ana", "Bo"), ("Bo", "Ana")])
    serving.import_tables(
        store, kills_df.select(*KILL_COLUMNS).filter("nick_kill = 'Ana'"), None
    )
    assert serving.merge_kills(store, kills_df) == 1
    assert serving.migrate_events(store, MONDAY)
    assert store.read(EVENTS).filter("processed_at IS NOT NULL").count() == 2


def test_rewind_applies_older_events_last_and_reset_restores_order(channel, tmp_path):
    feed = FeedPipeline(channel.sparkSession, str(tmp_path))
    feed.configure(start_id=9)
    feed.sync(channel)
    assert collect_by_key(feed.store.read(STATS))["Ana"] == ("A", 3, 0, 3.0, 3, 0, 3, 0)

    for _ in range(2):
        feed.rewind(channel, start_id=0, stop_id=40)
        assert collect_by_key(feed.store.read(STATS))["Ana"] == (
            "A",
            3,
            1,
            3.0,
            3,
            1,
            0,
            1,
        )
        assert feed.store.read(EVENTS).count() == 4

    for _ in range(2):
        feed.reset(channel)
        assert collect_by_key(feed.store.read(STATS))["Ana"] == (
            "A",
            2,
            1,
            2.0,
            2,
            1,
            2,
            0,
        )
        assert (feed.store.read(EVENTS).count(), feed.topic().read().count()) == (3, 3)
    assert collect_rows(feed.session().drop("session_id")) == [(0, 40, 30, 30)]
