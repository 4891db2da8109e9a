"""Maintain the two serving tables: deduplicated events and per-player stats."""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fragledger.operators.activity import Activity
from fragledger.operators.events import (
    dedup_events,
    new_events_by_range,
    distinct_players,
    filter_new_events,
)
from fragledger.operators.joins import BROADCAST_IDS
from fragledger.operators.messages import valid_messages
from fragledger.operators.ranges import id_period, period_bounds
from fragledger.operators.stats import (
    compute_updated_stats,
    outcome_counts,
    subtract_counts,
)
from fragledger.schemas import EVENT_KEY, EVENT_SCHEMA, ID_ORDER, STATS_SCHEMA
from fragledger.sources.store import Store, Table, Transaction, WriteResult
from fragledger.workspace import materialize_measured

EVENTS = Table("events", EVENT_SCHEMA, sort_by=EVENT_KEY)
STATS = Table("stats", STATS_SCHEMA, key=("nick",))


class BatchBounds(NamedTuple):
    """The id periods covered by a batch of kills and an upper bound on its message count."""

    periods: list[int]
    messages: int


def import_tables(
    store: Store, events: DataFrame | None, stats: DataFrame | None
) -> None:
    """Import existing serving tables unchanged, in a single commit."""
    with store.transaction() as transaction:
        for table, df in ((EVENTS, events), (STATS, stats)):
            if df is not None:
                transaction.replace(table, df)


def read_events(store: Store) -> DataFrame:
    """Read the event table with the current schema, filling missing columns with nulls."""
    return store.read(EVENTS).to(StructType.fromDDL(EVENTS.schema))


def migrate_events(store: Store, processed_at: datetime) -> bool:
    """Add and backfill ``processed_at`` if it is missing. Return whether the table was migrated."""
    transaction = store.begin()
    events = transaction.read(EVENTS)
    if "processed_at" in events.columns:
        return False
    transaction.replace(EVENTS, events.withColumn("processed_at", F.lit(processed_at)))
    transaction.commit()
    return True


def insert_events(
    transaction: Transaction, kills: DataFrame, reach: BatchBounds | None = None
) -> WriteResult:
    """Insert the earliest-arriving record for each new event key. Existing rows are never updated.

    Deduplication cost scales with the batch, not the table: segments and files from other periods
    are pruned, and for small batches a broadcast semi join on message id filters the rest before
    any shuffle. Passing precomputed bounds as ``reach`` saves a scan of the batch's ids. A bulk
    load is shuffled only once, directly into the table's sort order.
    """
    reach = reach or BatchBounds(
        *kills.agg(F.collect_set(id_period()), F.count("*")).first()
    )
    existing = transaction.read_within(EVENTS, period_bounds(reach.periods))
    if "processed_at" not in existing.columns:
        # Only the migration may add this column, because it also backfills existing rows.
        kills = kills.drop("processed_at")
    if reach.messages > BROADCAST_IDS:
        return transaction.write(
            EVENTS, new_events_by_range(kills, existing), in_ranges=True
        )
    existing = existing.join(
        F.broadcast(kills.select("msg_id").distinct()), "msg_id", "left_semi"
    )
    return transaction.write(
        EVENTS, filter_new_events(dedup_events(kills).drop("copies"), existing)
    )


def update_stats(
    transaction: Transaction,
    events: DataFrame,
    order_by: Sequence[str],
    activity: Activity | None = None,
) -> WriteResult:
    """Apply new events to the existing stats, upserting only the affected players' rows."""
    existing_stats = transaction.read(STATS, matching=distinct_players(events))
    return transaction.write(
        STATS, compute_updated_stats(existing_stats, events, order_by, activity)
    )


def merge_kills(
    store: Store,
    kills: DataFrame,
    order_by: Sequence[str] = ID_ORDER,
    load_id: str | None = None,
) -> int:
    """Insert new events and update stats in a single commit. Return the number of new events.

    Columns outside the event schema are dropped, and ``processed_at`` defaults to the current time.

    A ``load_id`` must uniquely identify this batch. A retry with the same id reuses the events
    staged by the failed attempt, or recomputes them if another commit has happened since.
    """
    processed_at = F.coalesce("processed_at", F.current_timestamp())
    events = kills.to(StructType.fromDDL(EVENTS.schema)).withColumn(
        "processed_at", processed_at
    )
    with store.transaction() as transaction:
        inserted = transaction.resume(load_id, EVENTS) if load_id else None
        if inserted is None:
            inserted = insert_events(transaction, events)
            if load_id and inserted.size:
                transaction.stage(load_id, inserted)
        if inserted.size:
            update_stats(transaction, inserted.rows, order_by)
    return inserted.size


def retract_deleted(store: Store, raw_messages: DataFrame) -> DataFrame:
    """Atomically retract kills whose messages are missing from the archive ``raw_messages``.

    Deletions can only be detected between the archive's minimum and maximum ids. Returns the
    retracted ``kills`` and ``deaths`` per ``nick``.
    """
    ids = valid_messages(raw_messages).select("msg_id")
    min_id, max_id = ids.agg(F.min("msg_id"), F.max("msg_id")).first()
    id_ranges = [] if min_id is None else [(min_id, max_id)]
    transaction = store.begin()
    deleted_events, metrics = materialize_measured(
        transaction.read_within(EVENTS, id_ranges).join(ids, "msg_id", "left_anti"),
        periods=F.collect_set(id_period()),
    )
    retracted_counts = outcome_counts(deleted_events)
    if periods := metrics["periods"]:
        transaction.remove(
            EVENTS, deleted_events.select("msg_id").distinct(), period_bounds(periods)
        )
        existing_stats = transaction.read(
            STATS, matching=distinct_players(deleted_events)
        )
        transaction.write(STATS, subtract_counts(existing_stats, retracted_counts))
        transaction.commit()
    return retracted_counts
