"""A live view of service logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fragledger.operators.logs import error_windows
from fragledger.sources.store import Table, Transaction
from fragledger.streaming.views import LiveView


class ErrorBursts(LiveView):
    """Five-minute windows, sliding by one minute, where a service reached the error threshold."""

    min_errors = 5
    table = Table(
        "bursts",
        "service STRING, window_start TIMESTAMP, errors BIGINT, lines BIGINT",
        key=("service", "window_start"),
    )

    def transform(self) -> DataFrame:
        """Return new or updated bursts. Counts only increase, so no burst is ever retracted."""
        return error_windows(self.source).filter(F.col("errors") >= self.min_errors)

    def apply(self, transaction: Transaction, changes: DataFrame) -> None:
        transaction.write(self.table, changes)
