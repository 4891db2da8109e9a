"""Fault injection for testing mid-transaction crash recovery on a given cluster and file system."""

from pyspark.sql import DataFrame, SparkSession

from fragledger.sources.store import Store, Table, Transaction, WriteResult


class InjectedFailure(RuntimeError):
    """Raised to simulate a crash during a recovery test."""


class FaultInjectingStore(Store):
    """A store whose first write to ``fail_at`` fails, after the transaction's earlier writes."""

    def __init__(self, spark: SparkSession, root: str, fail_at: Table):
        super().__init__(spark, root)
        self.fail_at = fail_at
        self.has_crashed = False

    def begin(self) -> Transaction:
        return _FaultInjectingTransaction(self)


class _FaultInjectingTransaction(Transaction):
    def __init__(self, store: FaultInjectingStore):
        super().__init__(store.spark, store.files, store.snapshot().version)
        self._store = store

    def write(
        self, table: Table, df: DataFrame, in_ranges: bool = False
    ) -> WriteResult:
        if table == self._store.fail_at and not self._store.has_crashed:
            self._store.has_crashed = True
            raise InjectedFailure(f"planned failure before writing {table.name}")
        return super().write(table, df, in_ranges)
