"""Append-only record logs backed by a Parquet directory or a Kafka topic."""

import re
import time
import uuid
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fragledger.files import HadoopDirectory
from fragledger.operators.ordering import with_position
from fragledger.schemas import RECORD_SCHEMA

BATCH_RECORDS = 10_000_000
RECORDS_PER_FILE = 50_000

_PART_FILE_PATTERN = re.compile(r"part-(\d+)-.*[-.]c(\d+)\.")
_TICK_MS = 1000


class PublishResult(NamedTuple):
    """The number of messages published and their highest id."""

    messages: int
    last_id: int | None


class Topic(Protocol):
    """Interface for a topic that the producer writes to and the processor reads from."""

    def publish(self, envelopes: DataFrame) -> PublishResult:
        """Append ``(msg_id, payload)`` rows, oldest message first."""

    def stream(self, batch_records: int = BATCH_RECORDS) -> DataFrame:
        """Stream ``record_offset``, ``appended_at`` and ``payload`` from the earliest offset.

        A backlog is read in order, in micro-batches of at most ``batch_records``.
        """


class FolderLog:
    """A file-based log ordered by an increasing ``position`` column. Appends are atomic."""

    def __init__(self, spark: SparkSession, root: str, schema: str, position: str):
        self._spark = spark
        self._schema = schema
        self._position = position
        self._files = HadoopDirectory(spark, root)
        self._files.make_folder("segments")

    def append(self, df: DataFrame, rows_per_file: int = 0) -> None:
        """Append rows positioned after all existing ones. ``rows_per_file=0`` means no limit."""
        staging_dir = f"_drafts/{uuid.uuid4().hex}"
        observation = Observation()
        observed = df.observe(observation, F.max(self._position).alias("last"))
        observed.write.option("maxRecordsPerFile", rows_per_file).parquet(
            self._files.path(staging_dir)
        )
        if (max_position := observation.get["last"]) is not None:
            self._reveal(staging_dir, max_position)

    def last_position(self) -> int | None:
        """Return the highest position written, parsed from the latest segment's name."""
        name = self._files.last_match("segments/*")
        return None if name is None else int(name)

    def read(self) -> DataFrame:
        """Read all rows appended so far."""
        reader = self._spark.read.schema(self._schema)
        return reader.parquet(self._files.path("segments"), recursiveFileLookup=True)

    def stream(self) -> DataFrame:
        """Stream the log. Micro-batches contain whole appends, preserving order across batches."""
        return self._stream()

    def _stream(self, **options: int) -> DataFrame:
        reader = self._spark.readStream.schema(self._schema).options(**options)
        return reader.parquet(self._files.path("segments"), recursiveFileLookup=True)

    def _reveal(self, staging_dir: str, max_position: int) -> None:
        self._files.reveal(staging_dir, _segment_name(max_position))


class FolderTopic(FolderLog):
    """A totally ordered topic that any number of tasks can write and read in parallel."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, RECORD_SCHEMA, "record_offset")

    def publish(self, envelopes: DataFrame) -> PublishResult:
        """Append the envelopes with offsets that increase in message id order and may have gaps."""
        offset = F.col("position") + (self.last_position() or 0) + 1
        ordered, observation = _observe_publish_metrics(
            with_position(envelopes, [], ["msg_id"])
        )
        records = ordered.select(
            offset.alias("record_offset"),
            F.current_timestamp().alias("appended_at"),
            "payload",
        )
        self.append(records, RECORDS_PER_FILE)
        return PublishResult(**observation.get)

    def stream(self, batch_records: int = BATCH_RECORDS) -> DataFrame:
        """Stream records in order, at most ``batch_records`` per batch but at least one file."""
        return self._stream(
            maxFilesPerTrigger=max(1, batch_records // RECORDS_PER_FILE)
        )

    def _reveal(self, staging_dir: str, max_position: int) -> None:
        """Set file mtimes in offset order before publishing, since Spark orders files by mtime."""
        latest_mtimes = self._files.times(
            f"{_segment_name(self.last_position() or 0)}/part-*"
        )
        start_ms = max([int(time.time() * 1000), *latest_mtimes.values()])
        file_names = sorted(
            self._files.times(f"{staging_dir}/part-*"), key=_part_file_sort_key
        )
        for index, file_name in enumerate(file_names, start=1):
            self._files.set_time(
                f"{staging_dir}/{file_name}", start_ms + index * _TICK_MS
            )
        super()._reveal(staging_dir, max_position)


class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka`` package on the classpath.

    Kafka does not guarantee ordering across writer tasks. Totals are order-independent, but streaks
    and latest clans are not, so publishing fails unless the topic is declared ``unordered``.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        name: str,
        partitions: int = 1,
        unordered: bool = False,
    ):
        self._spark = spark
        self._name = name
        self._partitions = partitions
        self._unordered = unordered
        self._connection = {"kafka.bootstrap.servers": bootstrap_servers}

    def publish(self, envelopes: DataFrame) -> PublishResult:
        """Publish the envelopes in any order and wait for acks from all in-sync replicas."""
        if not self._unordered:
            raise ValueError(
                "Kafka would mix up the messages; use a folder, or allow unordered"
            )
        options = self._connection | {"topic": self._name, "kafka.acks": "all"}
        df, observation = _observe_publish_metrics(envelopes)
        df.select(F.col("payload").alias("value")).write.format("kafka").options(
            **options
        ).save()
        return PublishResult(**observation.get)

    def stream(self, batch_records: int = BATCH_RECORDS) -> DataFrame:
        """Stream from the earliest offset. Records lost to retention do not fail the query."""
        options = self._connection | {
            "subscribe": self._name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            "maxOffsetsPerTrigger": str(batch_records),
            "minPartitions": str(self._spark.sparkContext.defaultParallelism),
        }
        return self.as_records(
            self._spark.readStream.format("kafka").options(**options).load()
        )

    def as_records(self, kafka_df: DataFrame) -> DataFrame:
        """Convert Kafka rows to records, interleaving per-partition offsets into one sequence."""
        offset = F.col("offset") * self._partitions + F.col("partition")
        error = F.raise_error(
            f"{self._name} has more than {self._partitions} partition(s)"
        )
        validated_offset = F.when(
            F.col("partition") < self._partitions, offset
        ).otherwise(error)
        return kafka_df.select(
            validated_offset.alias("record_offset"),
            F.col("timestamp").alias("appended_at"),
            F.col("value").alias("payload"),
        )


def _observe_publish_metrics(envelopes: DataFrame) -> tuple[DataFrame, Observation]:
    observation = Observation()
    metrics = F.count("*").alias("messages"), F.max("msg_id").alias("last_id")
    return envelopes.observe(observation, *metrics), observation


def _segment_name(last_position: int) -> str:
    return f"segments/{last_position:020d}"


def _part_file_sort_key(file_name: str) -> tuple[int, ...]:
    """Parse the task number and per-task file counter from a part file's name."""
    return tuple(map(int, _PART_FILE_PATTERN.match(file_name).groups()))
