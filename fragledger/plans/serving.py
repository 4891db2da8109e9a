"""Queries that load parsed kill lines into the serving tables."""

import uuid
from contextlib import suppress
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fragledger.jobs import serving
from fragledger.jobs.drills import FaultInjectingStore, InjectedFailure
from fragledger.jobs.serving import EVENTS, STATS
from fragledger.operators import events
from fragledger.operators.sessions import serving_totals
from fragledger.operators.stats import compare_stats
from fragledger.plans.defaults import AS_OF
from fragledger.plans.inputs import history
from fragledger.schemas import ARRIVAL_ORDER, ID_ORDER, KILL_COLUMNS
from fragledger.sources import tables
from fragledger.sources.store import Store
from fragledger.workspace import materialize, make_scratch_path


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate kill lines by event key, keeping the first arrival and counting occurrences."""
    return events.dedup_events(tables.kill_lines(spark, data_dir))


def new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events a merge would insert into the stored table, without writing anything."""
    return events.filter_new_events(
        history(spark, data_dir), tables.stored_events(spark, data_dir)
    )


def merge_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge kill lines into a copy of the stored events twice to demonstrate idempotency."""
    store = Store(spark, output or make_scratch_path(spark, "serving"))
    serving.import_tables(store, tables.stored_events(spark, data_dir), stats=None)
    for _ in range(2):
        with store.transaction() as transaction:
            serving.insert_events(transaction, tables.kill_lines(spark, data_dir))
    merged = serving.read_events(store).select(*KILL_COLUMNS, *ARRIVAL_ORDER)
    return merged.withColumn("inserted", F.col("record_offset").isNotNull())


def upsert_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert stats from new events into a copy of the stored stats and report per-row changes."""
    store = Store(spark, output or make_scratch_path(spark, "serving"))
    previous_stats = tables.stored_stats(spark, data_dir)
    serving.import_tables(store, events=None, stats=previous_stats)
    with store.transaction() as transaction:
        serving.update_stats(
            transaction, materialize(new_events(spark, data_dir)), ID_ORDER
        )
    return compare_stats(previous_stats, store.read(STATS)).drop("new_outcomes")


def migrate_events_schema(
    spark: SparkSession, data_dir: str, output: str | None = None, now: datetime = AS_OF
) -> DataFrame:
    """Add ``processed_at`` to the legacy event table, append rows, then migrate again (a no-op)."""
    store = Store(spark, output or make_scratch_path(spark, "serving"))
    serving.import_tables(store, tables.stored_events(spark, data_dir), stats=None)
    serving.migrate_events(store, now)
    with store.transaction() as transaction:
        serving.insert_events(transaction, tables.kill_lines(spark, data_dir))
    serving.migrate_events(store, now + timedelta(days=1))
    return store.read(EVENTS).select(*KILL_COLUMNS, "processed_at")


def publish_serving(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the totals visible to readers after a publish, an injected failure and a retry."""
    root = output or make_scratch_path(spark, "drill")
    store = Store(spark, root)
    kills = tables.kill_lines(spark, data_dir)

    def read_totals(stage: str) -> DataFrame:
        snapshot = store.snapshot()
        totals = serving_totals(snapshot.read(EVENTS), snapshot.read(STATS))
        return totals.select(F.lit(stage).alias("stage"), "*").drop("min_id", "max_id")

    stored_tables = tables.stored_events(spark, data_dir), tables.stored_stats(
        spark, data_dir
    )
    serving.import_tables(store, *stored_tables)
    initial_totals = read_totals("first")
    load_id = uuid.uuid4().hex
    with suppress(InjectedFailure):
        serving.merge_kills(
            FaultInjectingStore(spark, root, fail_at=STATS), kills, load_id=load_id
        )
    totals_after_failure = read_totals("broken")
    serving.merge_kills(store, kills, load_id=load_id)
    return initial_totals.union(totals_after_failure).union(read_totals("retried"))


def retract_deleted_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Retract deleted messages' kills from copies of the stored tables and return the stats."""
    store = Store(spark, output or make_scratch_path(spark, "serving"))
    stored_tables = tables.stored_events(spark, data_dir), tables.stored_stats(
        spark, data_dir
    )
    serving.import_tables(store, *stored_tables)
    count_columns = ["retracted_kills", "retracted_deaths"]
    retracted = serving.retract_deleted(store, tables.chat_messages(spark, data_dir))
    stats = store.read(STATS).join(
        retracted.toDF("nick", *count_columns), "nick", "left"
    )
    return stats.fillna(0, count_columns)
