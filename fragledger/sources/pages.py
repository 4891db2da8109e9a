"""Read and write paginated chat history archives. Each page is a JSON array of messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fragledger.functions.times import floor_div
from fragledger.operators.messages import with_message_id
from fragledger.schemas import MESSAGE_SCHEMA, PAGE_SIZE


def write_pages(messages: DataFrame, path: str, page_size: int = PAGE_SIZE) -> None:
    """Write messages as one page per line, omitting null fields. ``path`` must not exist."""
    # Sort first so that row numbers are deterministic across task retries.
    numbered = messages.sortWithinPartitions("id").withColumn(
        "number", F.monotonically_increasing_id()
    )
    page = floor_div(F.col("number"), page_size)
    (
        numbered.select(
            page.alias("page"), F.struct("id", "content", "embeds").alias("message")
        )
        .groupBy("page")
        .agg(
            F.to_json(F.collect_list("message"), {"ignoreNullFields": "true"}).alias(
                "value"
            )
        )
        .select("value")
        .write.text(path)
    )


def read_pages(
    spark: SparkSession, path: str, file_per_page: bool = False
) -> DataFrame:
    """Read messages from an archive with one page per line or, if pretty-printed, per file.

    A malformed page fails the job rather than silently dropping its messages.
    """
    return spark.read.json(
        path, MESSAGE_SCHEMA, mode="FAILFAST", multiLine=file_per_page
    )


def load_pages(
    spark: SparkSession,
    archive_path: str,
    target_path: str,
    file_per_page: bool = False,
) -> DataFrame:
    """Load an archive into a new Parquet table and return it.

    The table includes the numeric ``msg_id`` to enable predicate pushdown on id ranges.
    """
    messages = with_message_id(read_pages(spark, archive_path, file_per_page))
    messages.sortWithinPartitions("msg_id").write.parquet(target_path)
    return read_messages(spark, target_path)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet message table with the declared schema, including ``msg_id`` if present."""
    has_msg_id = "msg_id" in spark.read.parquet(path).columns
    schema = f"{MESSAGE_SCHEMA}, msg_id BIGINT" if has_msg_id else MESSAGE_SCHEMA
    return spark.read.schema(schema).parquet(path)
