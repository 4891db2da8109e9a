"""End-to-end feed pipeline with its session config, topic, checkpoint and tables under one root."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fragledger.functions.ids import BEFORE_ALL_IDS, NO_STOP
from fragledger.jobs.producer import CURSOR_KEY, clamp_id_range, publish_channel
from fragledger.jobs.serving import EVENTS, STATS
from fragledger.sources.store import Store
from fragledger.sources.topics import FolderTopic
from fragledger.streaming.processor import QUARANTINE, Processor

DEFAULT_POLL_SECONDS = 30

_DEFAULT_STATE = {
    "start_id": BEFORE_ALL_IDS,
    "stop_id": NO_STOP,
    "poll_interval": DEFAULT_POLL_SECONDS,
    "generation": 0,
}


class FeedPipeline:
    """Ingests a channel into the serving tables, with support for rewinds and resets.

    The topic and the streaming checkpoint are versioned by *generation*. A reset increments the
    generation in the same commit that truncates the tables, so all layers stay consistent.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.store = Store(spark, root)

    def configure(
        self, start_id: int, stop_id: int = NO_STOP, poll_interval: int | None = None
    ) -> None:
        """Save the session's id range (both bounds exclusive) without moving the cursor."""
        with self.store.transaction() as transaction:
            state = transaction.marks
            state["start_id"], state["stop_id"] = clamp_id_range(start_id, stop_id)
            if poll_interval is not None:
                state["poll_interval"] = poll_interval

    def sync(self, raw_messages: DataFrame) -> None:
        """Publish the channel's messages after the cursor, then process all pending records."""
        state, topic = self._marks(), self.topic()
        publish_channel(
            raw_messages, topic, self.store, state["start_id"], state["stop_id"]
        )
        Processor(
            topic.stream(), self.store, self._generation_path("checkpoint")
        ).catch_up()

    def rewind(
        self, raw_messages: DataFrame, start_id: int, stop_id: int = NO_STOP
    ) -> None:
        """Reprocess an id range, preserving existing data and applying only new events."""
        self.configure(start_id, stop_id)
        with self.store.transaction() as transaction:
            transaction.marks[CURSOR_KEY] = transaction.marks["start_id"]
        self.sync(raw_messages)

    def reset(self, raw_messages: DataFrame) -> None:
        """Truncate the tables and rebuild from ``start_id`` with a new topic and checkpoint."""
        with self.store.transaction() as transaction:
            state = _DEFAULT_STATE | transaction.marks
            for table in (EVENTS, STATS, QUARANTINE):
                transaction.truncate(table)
            transaction.marks["generation"] = state["generation"] + 1
            transaction.marks[CURSOR_KEY] = state["start_id"]
        self.sync(raw_messages)

    def topic(self) -> FolderTopic:
        """Return the topic containing the envelopes published since the last reset."""
        return FolderTopic(self.store.spark, self._generation_path("topic"))

    def session(self) -> DataFrame:
        """Return the id range and cursor as a single-row session table for the control page."""
        state = self._marks()
        return self.store.spark.range(1, numPartitions=1).select(
            F.lit(state["generation"]).cast("bigint").alias("session_id"),
            *(
                F.lit(state[name]).cast("bigint").alias(name)
                for name in ("start_id", "stop_id")
            ),
            F.lit(state["poll_interval"]).alias("poll_interval"),
            F.lit(state.get(CURSOR_KEY)).cast("bigint").alias(CURSOR_KEY),
        )

    def _marks(self) -> dict:
        return _DEFAULT_STATE | self.store.snapshot().marks

    def _generation_path(self, name: str) -> str:
        return self.store.files.path(f"generation-{self._marks()['generation']}/{name}")
