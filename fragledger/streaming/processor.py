"""Stream processor that loads topic records into the event (silver) and player (gold) tables."""

import time
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fragledger.functions.grammar import Grammar, kills_in
from fragledger.jobs.serving import (
    BatchBounds,
    insert_events,
    migrate_events,
    update_stats,
)
from fragledger.operators.envelopes import decode_envelopes
from fragledger.operators.ranges import id_period
from fragledger.reporting import report
from fragledger.schemas import ARRIVAL_ORDER, KILL_COLUMNS
from fragledger.sources.store import Store, Table, Transaction
from fragledger.streaming.base import DEFAULT_TRIGGER, StreamJob
from fragledger.workspace import materialize_measured

QUARANTINE = Table(
    "quarantine",
    "record_offset BIGINT, payload BINARY, reason STRING",
    key=("record_offset",),
)


def quarantine(transaction: Transaction, decoded: DataFrame) -> None:
    """Write invalid records to the quarantine table with their offsets and raw payloads."""
    bad_records = decoded.filter(~F.col("good")).select(
        "record_offset", "payload", "reason"
    )
    transaction.write(QUARANTINE, bad_records)


class Processor(StreamJob):
    """Counts each kill in a topic exactly once, in arrival order.

    Events are deduplicated against the event table, which is committed atomically with the stats.
    A failed batch therefore commits nothing, and replaying the topic is idempotent, even with a
    new checkpoint.
    """

    def __init__(
        self,
        source: DataFrame,
        store: Store,
        checkpoint: str,
        grammar: Grammar = Grammar.DEFAULT,
    ):
        super().__init__(source, checkpoint)
        self.store = store
        self.grammar = grammar

    def start(self, trigger: str | None = DEFAULT_TRIGGER) -> StreamingQuery:
        """Migrate the event table if it has the legacy schema, then start the streaming query."""
        migrate_events(self.store, datetime.now(timezone.utc))
        return super().start(trigger)

    def transform(self) -> DataFrame:
        """Return one row per record, with its parsed kills if valid or its payload if invalid."""
        return decode_envelopes(self.source).select(
            "record_offset",
            "msg_id",
            kills_in(F.col("content"), self.grammar).alias("kills"),
            F.current_timestamp().alias("processed_at"),
            "good",
            "reason",
            "payload",
        )

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """Commit the batch's bad records, new events and stats, then log its metrics."""
        start_time = time.monotonic()
        kill_count = F.array_size("kills")
        records, metrics = materialize_measured(
            batch,
            self.store.spark,
            messages=F.count("*"),
            bad_records=F.count_if(~F.col("good")),
            kills_parsed=F.zeroifnull(F.sum(kill_count)),
            periods=F.collect_set(F.when(kill_count > 0, id_period())),
        )
        periods, kills_new = metrics.pop("periods"), 0

        transaction = self.store.begin()
        if metrics["bad_records"]:
            quarantine(transaction, records)
        if metrics["kills_parsed"]:
            kills_new = _ingest_kills(
                transaction, records, BatchBounds(periods, metrics["messages"])
            )
        if metrics["bad_records"] or kills_new:
            transaction.commit()

        event = "batch_processed" if metrics["kills_parsed"] else "batch_empty"
        total_ms = int((time.monotonic() - start_time) * 1000)
        report(
            event, batch_id=batch_id, **metrics, kills_new=kills_new, total_ms=total_ms
        )


def _ingest_kills(
    transaction: Transaction, records: DataFrame, bounds: BatchBounds
) -> int:
    """Insert the batch's new events, update the stats and return the number of events inserted."""
    kills = records.select("record_offset", "msg_id", "processed_at", F.inline("kills"))
    kills = kills.select(*KILL_COLUMNS, *ARRIVAL_ORDER, "processed_at")
    inserted = insert_events(transaction, kills, bounds)
    if inserted.size:
        update_stats(transaction, inserted.rows, ARRIVAL_ORDER)
    return inserted.size
