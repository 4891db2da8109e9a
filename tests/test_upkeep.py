"""Test batch I/O: deduplication lookups, backlogs, retractions and the topic archive."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from fragledger.jobs import serving
from fragledger.jobs.drills import FaultInjectingStore, InjectedFailure
from fragledger.jobs.serving import EVENTS, STATS
from fragledger.schemas import MESSAGE_SCHEMA, RECORD_SCHEMA
from fragledger.sources.archive import TopicArchive
from fragledger.sources.store import Store
from fragledger.sources.topics import FolderTopic
from fragledger.streaming.processor import Processor
from tests.support import (
    DAY,
    HOUR,
    MONDAY,
    collect_row_counts,
    collect_by_key,
    make_envelope,
    events,
    make_df,
    make_message_id,
    format_kill_line,
    records,
)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, f"{tmp_path}/tables")


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, f"{tmp_path}/topic")


def rows_scanned(df):
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_dedup_lookup_scans_only_files_for_incoming_hour(
    spark, store, topic, monkeypatch
):
    num_hours = 8 * 7 * 24
    serving.merge_kills(
        store, events(spark, [("a", "b", hour * HOUR) for hour in range(num_hours)])
    )
    transaction_type = type(store.begin())
    lookup_dfs = []
    read_within = transaction_type.read_within

    def read_within_spy(*args):
        lookup_dfs.append(read_within(*args))
        return lookup_dfs[-1]

    monkeypatch.setattr(transaction_type, "read_within", read_within_spy)
    duplicate_and_new = [
        make_envelope(make_message_id(5 * HOUR, n), format_kill_line("a/a", "b/b"))
        for n in (5, 6)
    ]
    topic.append(records(spark, duplicate_and_new))
    Processor(topic.stream(), store, store.files.path("checkpoint")).catch_up()
    for offset_ms in (50 * DAY, 90 * DAY):
        assert serving.merge_kills(store, events(spark, [("a", "b", offset_ms)])) == 1

    stream_scanned, late_scanned, newest_scanned = map(rows_scanned, lookup_dfs)
    assert (
        0 < stream_scanned < num_hours / 3
        and 0 < late_scanned < num_hours / 3
        and newest_scanned == 0
    )
    assert store.read(EVENTS).count() == num_hours + 3


def test_backlog_commits_in_ordered_micro_batches(spark, store, topic, monkeypatch):
    monkeypatch.setattr("fragledger.sources.topics.RECORDS_PER_FILE", 1)
    for msg_ids in (range(8, 0, -1), range(9, 13)):
        fights_by_id = {
            n: (f"C{n}/Ana", "B/Bo")[:: -1 if n in (3, 11) else 1] for n in msg_ids
        }
        envelopes = [
            (n, make_envelope(n, format_kill_line(*fights_by_id[n]))) for n in msg_ids
        ]
        topic.publish(make_df(spark, envelopes, "msg_id BIGINT, payload BINARY"))

    Processor(
        topic.stream(batch_records=5), store, store.files.path("checkpoint")
    ).catch_up()

    assert store.snapshot().version == 3
    assert collect_by_key(store.read(STATS))["Ana"] == ("C12", 10, 2, 5.0, 7, 1, 1, 0)


def test_retraction_is_atomic_and_idempotent(spark, store):
    serving.merge_kills(
        store, events(spark, [("a", "b"), ("a", "b"), ("a", "c"), ("a", "b")] * 2)
    )
    messages_df = make_df(
        spark,
        [(str(make_message_id(n, n)), None, None) for n in (1, 3, 5)],
        MESSAGE_SCHEMA,
    )
    with pytest.raises(InjectedFailure):
        serving.retract_deleted(
            FaultInjectingStore(spark, store.files.root, fail_at=STATS), messages_df
        )
    assert store.read(EVENTS).count() == 8

    retracted_df = serving.retract_deleted(store, messages_df)
    assert collect_by_key(retracted_df) == {"a": (2, 0), "b": (0, 1), "c": (0, 1)}
    assert set(collect_by_key(store.read(EVENTS).select("record_offset"))) == {
        0,
        1,
        3,
        5,
        6,
        7,
    }
    assert collect_by_key(store.read(STATS))["a"] == ("a", 6, 0, 6.0, 6, 0, 6, 0)
    version = store.snapshot().version
    assert (
        serving.retract_deleted(store, messages_df).isEmpty()
        and store.snapshot().version == version
    )


def test_archive_preserves_raw_records_and_supports_replay(
    spark, store, topic, tmp_path
):
    # Synthetic payloads, including a null and two intentionally malformed values.
    payloads = [make_envelope(1, format_kill_line("A/Ana", "B/Bo")), None, b"", b"\xff"]
    payloads += [make_envelope(2, format_kill_line("C/Cy", "B/Bo"))]
    rows = [
        (n, MONDAY + timedelta(hours=8 * n), payload)
        for n, payload in enumerate(payloads)
    ]
    archive = TopicArchive(spark, f"{tmp_path}/archive")
    for batch in (rows[:2], [], rows[2:]):
        topic.append(make_df(spark, batch, RECORD_SCHEMA))
        archive.keep(topic.stream(), f"{tmp_path}/progress", None).awaitTermination()

    tuesday = MONDAY.date() + timedelta(days=1)
    assert collect_row_counts(archive.read().drop("day")) == collect_row_counts(
        topic.read()
    )
    assert len(pq.read_table(f"{tmp_path}/archive/day={tuesday}")) == 2
    Processor(
        archive.stream([tuesday]), store, store.files.path("checkpoint")
    ).catch_up()
    assert set(collect_by_key(store.read(STATS))) == {"Cy", "Bo"}
