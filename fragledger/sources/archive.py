"""Durable archive of raw topic records, which the broker retains for only about a day."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fragledger.files import HadoopDirectory
from fragledger.functions.ids import MISSING_ID
from fragledger.functions.times import utc_day
from fragledger.operators.envelopes import decode_envelopes
from fragledger.schemas import RECORD_SCHEMA
from fragledger.streaming.base import DEFAULT_TRIGGER, build_trigger_options

_SCHEMA = f"{RECORD_SCHEMA}, day DATE"


class TopicArchive:
    """A Parquet archive partitioned by UTC arrival date, written by Spark's exactly-once sink."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root
        HadoopDirectory(spark, root).make_folder("")

    def keep(
        self, source: DataFrame, checkpoint: str, trigger: str | None = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        """Archive a stream's records unchanged. An archive must always use the same checkpoint."""
        return (
            source.withColumn("day", utc_day(F.unix_millis("appended_at")))
            .writeStream.trigger(**build_trigger_options(trigger))
            .start(
                self._root, "parquet", partitionBy="day", checkpointLocation=checkpoint
            )
        )

    def read(self) -> DataFrame:
        """Read the records with their ``day`` column; filtering on it prunes partitions."""
        return self._spark.read.schema(_SCHEMA).parquet(self._root)

    def stream(self, days: Collection[date] = ()) -> DataFrame:
        """Replay the archive as a stream in place of the topic, optionally limited to ``days``."""
        records = self._spark.readStream.schema(_SCHEMA).parquet(self._root)
        return (records.filter(F.col("day").isin(*days)) if days else records).drop(
            "day"
        )

    def index(self) -> DataFrame:
        """Return each day's size, offset range and message id range, to select days to replay."""
        records = self.read().withColumn("size", F.zeroifnull(F.length("payload")))
        known_id = F.nullif("msg_id", F.lit(MISSING_ID))
        return (
            decode_envelopes(records)
            .groupBy("day")
            .agg(
                F.count("*").alias("records"),
                F.count_if(~F.col("good")).alias("bad_records"),
                F.sum("size").alias("payload_bytes"),
                F.min("record_offset").alias("first_offset"),
                F.max("record_offset").alias("last_offset"),
                F.min(known_id).alias("min_msg_id"),
                F.max(known_id).alias("max_msg_id"),
            )
        )
