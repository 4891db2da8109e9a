"""Test the store, topics, page archives and scratch directory."""

import json
import re
from pathlib import Path
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fragledger import workspace
from fragledger.schemas import MESSAGE_SCHEMA
from fragledger.sources import pages
from fragledger.sources.store import Store, Table
from fragledger.sources.topics import FolderTopic, KafkaTopic
from tests.support import MONDAY, collect_by_key, make_df, collect_rows

PAIR_SCHEMA = "name STRING, n BIGINT"
APPEND_TABLE = Table("log", PAIR_SCHEMA)
UPSERT_TABLE = Table("latest", PAIR_SCHEMA, key=("name",))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


def commit(store, *rows):
    with store.transaction() as transaction:
        for table in (APPEND_TABLE, UPSERT_TABLE):
            transaction.write(table, make_df(store.spark, rows, PAIR_SCHEMA))


def test_keyed_table_upserts_and_snapshots_are_isolated(store):
    commit(store, ("a", 5), ("b", 2))
    previous_snapshot = store.snapshot()
    commit(store, ("a", None))
    assert collect_by_key(store.read(UPSERT_TABLE)) == {"a": (None,), "b": (2,)}
    assert store.read(APPEND_TABLE).count() == 3
    assert collect_by_key(previous_snapshot.read(UPSERT_TABLE)) == {
        "a": (5,),
        "b": (2,),
    }


def test_failed_transaction_rolls_back(spark, store):
    with pytest.raises(KeyError), store.transaction() as transaction:
        transaction.write(APPEND_TABLE, make_df(spark, [("a", 1)], PAIR_SCHEMA))
        transaction.marks["cursor"] = 1
        raise KeyError
    assert (store.read(APPEND_TABLE).count(), store.snapshot().marks) == (0, {})


def test_second_concurrent_commit_is_rejected(store):
    first_transaction = store.begin()
    second_transaction = store.begin()
    first_transaction.commit()
    with pytest.raises(FileExistsError):
        second_transaction.commit()


def test_snapshot_resolves_latest_version(store):
    for version in range(1, 12):
        store.begin().commit()
        assert store.snapshot().version == version


def test_compaction_merges_only_small_segments(store, monkeypatch):
    monkeypatch.setattr("fragledger.sources.store.MAX_SEGMENTS", 3)
    commit(store, *((f"old{n}", n) for n in range(50)))
    base_files = set(store.read(UPSERT_TABLE).inputFiles())
    for n in range(5):
        previous_snapshot = store.snapshot()
        commit(store, ("old0", -n), (f"new{n}", n))
        for table in (APPEND_TABLE, UPSERT_TABLE):
            changes = collect_by_key(
                store.snapshot().changes(table, since=previous_snapshot)
            )
            assert changes == {"old0": (-n,), f"new{n}": (n,)}

    current_files = set(store.read(UPSERT_TABLE).inputFiles())
    assert (
        base_files < current_files
        and len({Path(file).parent for file in current_files}) <= 3
    )
    latest_rows = collect_by_key(store.read(UPSERT_TABLE))
    assert (
        len(latest_rows),
        latest_rows["old0"],
        store.read(APPEND_TABLE).count(),
    ) == (55, (-4,), 60)


def test_schema_evolution_allows_new_columns_and_rejects_type_changes(spark, store):
    commit(store, ("a", 1))
    transaction = store.begin()
    transaction.write(
        APPEND_TABLE, make_df(spark, [("b", True)], "name STRING, flag BOOLEAN")
    )
    assert collect_by_key(transaction.read(APPEND_TABLE)) == {
        "a": (1, None),
        "b": (None, True),
    }
    with pytest.raises(ValueError, match="n:string"):
        transaction.write(APPEND_TABLE, make_df(spark, [("x",)], "n STRING"))


def test_folder_topic_orders_by_publish_batch_then_message_id(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    for msg_ids in (range(150, 100, -1), [], [9, 10, 2]):
        envelopes = [(msg_id, str(msg_id).encode()) for msg_id in msg_ids]
        topic.publish(make_df(spark, envelopes, "msg_id BIGINT, payload BINARY"))
    published = sorted(
        collect_by_key(topic.read().select("record_offset", "payload")).items()
    )
    assert [int(payload) for _, (payload,) in published] == [*range(101, 151), 2, 9, 10]


def test_kafka_partition_offsets_map_to_global_offsets(spark):
    # The broker address is a placeholder; no connection is made.
    rows = [
        (partition, offset, MONDAY, b"{}") for partition in (0, 1) for offset in (0, 7)
    ]
    kafka_df = make_df(
        spark, rows, "partition INT, offset BIGINT, timestamp TIMESTAMP, value BINARY"
    )
    topic = KafkaTopic(spark, "broker.invalid:9092", "kills", partitions=2)
    assert set(collect_by_key(topic.as_records(kafka_df))) == {0, 1, 14, 15}
    with pytest.raises(PySparkException, match="more than 1 partition"):
        KafkaTopic(spark, "broker.invalid:9092", "kills").as_records(kafka_df).collect()


def test_kafka_publish_requires_unordered_opt_in(spark):
    # The broker address is a placeholder; no connection is made.
    envelopes_df = make_df(spark, [(1, b"{}")], "msg_id BIGINT, payload BINARY")
    with pytest.raises(ValueError, match="unordered"):
        KafkaTopic(spark, "broker.invalid:9092", "kills").publish(envelopes_df)


def test_page_archive_round_trip_preserves_messages(spark, tmp_path):
    # Synthetic messages with characters that could break JSON parsing or line splitting.
    embeds = [
        None,
        {"title": "", "fields": [None, {"name": "😀\N{LINE SEPARATOR}\x85"}]},
    ]
    bodies = [(None, None), ("", []), ('"\\\r\n\x00', embeds)]
    messages_df = make_df(
        spark, [(str(n), *bodies[n % 3]) for n in range(450)], MESSAGE_SCHEMA
    )

    pages.write_pages(messages_df, f"{tmp_path}/archive")
    loaded_df = pages.load_pages(spark, f"{tmp_path}/archive", f"{tmp_path}/table")

    saved_pages = [
        json.loads(page)
        for (page,) in collect_rows(spark.read.text(f"{tmp_path}/archive"))
    ]
    assert max(map(len, saved_pages)) == 100
    assert all(None not in message.values() for page in saved_pages for message in page)
    assert collect_by_key(loaded_df.drop("msg_id")) == collect_by_key(messages_df)


def test_read_pages_parses_multiline_json_and_rejects_truncated_json(spark, tmp_path):
    page = json.dumps([{"id": "1", "author": {"name": "bot"}}, {"id": "2"}], indent=2)
    (tmp_path / "whole.json").write_text(page)
    (tmp_path / "cut.json").write_text(page[:-9])
    assert set(
        collect_by_key(pages.read_pages(spark, f"{tmp_path}/whole.json", True))
    ) == {"1", "2"}
    with pytest.raises((PySparkException, Py4JJavaError)):
        pages.read_pages(spark, f"{tmp_path}/cut.json", True).collect()


def test_materialize_uses_checkpoint_dir_and_temporary_tables_are_removed(spark):
    retained_df, metrics = workspace.materialize_measured(
        spark.range(5), total=F.sum("id")
    )
    with workspace.temporary_tables(spark):
        temp_df = workspace.materialize(spark.range(5))
    retained_file, temp_file = (
        Path(urlparse(df.inputFiles()[0]).path) for df in (retained_df, temp_df)
    )
    assert metrics == {"total": 10}
    assert retained_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert retained_file.exists() and not temp_file.exists()
