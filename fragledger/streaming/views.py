"""Materialized views maintained from a stream, with each micro-batch applied exactly once."""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fragledger.operators.envelopes import extract_delivered_kills
from fragledger.reporting import report
from fragledger.sources.store import Store, Table, Transaction
from fragledger.streaming.base import StreamJob
from fragledger.streaming.dedup import deduplicate_events
from fragledger.workspace import materialize_measured

_LAST_BATCH_ID_KEY = "batch_id"


class LiveView(StreamJob):
    """An incrementally updated table, stored in one directory with its streaming checkpoint.

    Each commit records its batch id, so a batch that Spark replays after a crash is skipped.
    To consume updates, read ``changes`` since the previous snapshot from each new store snapshot.
    """

    table: Table

    def __init__(self, source: DataFrame, root: str):
        self.store = Store(source.sparkSession, root)
        super().__init__(source, self.store.files.path("checkpoint"))

    def transform(self) -> DataFrame:
        """Return deduplicated events from a stream of topic records or parsed kill lines."""
        is_topic = "payload" in self.source.columns
        return deduplicate_events(
            extract_delivered_kills(self.source) if is_topic else self.source
        )

    def measures(self) -> dict[str, Column]:
        """Return aggregates to observe as a batch is written. ``apply`` gets them as kwargs."""
        return {}

    @abstractmethod
    def apply(self, transaction: Transaction, changes: DataFrame) -> None:
        """Write the table rows affected by a non-empty batch."""

    def result(self) -> DataFrame:
        """Return the table as of the latest batch."""
        return self.store.read(self.table)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        # A skipped batch must still be executed so that Spark commits its own state store.
        changes, metrics = materialize_measured(
            batch, self.store.spark, rows=F.count("*"), **self.measures()
        )
        transaction = self.store.begin()
        row_count = metrics.pop("rows")
        if row_count and batch_id != transaction.marks.get(_LAST_BATCH_ID_KEY):
            self.apply(transaction, changes, **metrics)
            transaction.marks[_LAST_BATCH_ID_KEY] = batch_id
            transaction.commit()
            report(
                "view_updated", table=self.table.name, batch_id=batch_id, rows=row_count
            )

    def add_to_totals(self, transaction: Transaction, increments: DataFrame) -> None:
        """Merge ``increments`` into the table by key, summing every non-key column."""
        key = self.table.key
        sums = [
            F.sum(name).alias(name) for name in increments.columns if name not in key
        ]
        stored = transaction.read(
            self.table, matching=increments.select(*key).distinct()
        )
        transaction.write(
            self.table, stored.unionByName(increments).groupBy(*key).agg(*sums)
        )
