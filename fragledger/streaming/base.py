"""Shared checkpoint, trigger and micro-batch handling for streaming jobs."""

from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fragledger.workspace import temporary_tables

DEFAULT_TRIGGER = "10 seconds"


def build_trigger_options(trigger: str | None) -> dict:
    """Return ``processingTime`` trigger options for an interval, or ``availableNow`` for None."""
    return {"processingTime": trigger} if trigger else {"availableNow": True}


class StreamJob(ABC):
    """Base class for jobs that incrementally update tables from the ``source`` stream."""

    def __init__(self, source: DataFrame, checkpoint: str):
        self.source = source
        self.checkpoint = checkpoint

    @abstractmethod
    def transform(self) -> DataFrame:
        """Build the streaming plan. Its stateful operators emit the rows updated by each batch."""

    @abstractmethod
    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Called again with the same batch after a failure."""

    def start(self, trigger: str | None = DEFAULT_TRIGGER) -> StreamingQuery:
        """Resume from the checkpoint with a batch every ``trigger``, or ``availableNow`` if None."""
        return (
            self._plan.writeStream.outputMode("update")
            .foreachBatch(self._handle_and_tidy)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**build_trigger_options(trigger))
            .start()
        )

    def catch_up(self) -> None:
        """Process everything that has arrived since the checkpoint, then return."""
        self.start(trigger=None).awaitTermination()

    @cached_property
    def _plan(self) -> DataFrame:
        return self.transform()

    def _handle_and_tidy(self, batch: DataFrame, batch_id: int) -> None:
        with temporary_tables(self.source.sparkSession):
            self.handle(batch, batch_id)
