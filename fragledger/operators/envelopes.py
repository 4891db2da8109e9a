"""The topic's wire format: one UTF-8 JSON object ``{"id": ..., "content": ...}`` per message."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fragledger.functions.grammar import Grammar
from fragledger.functions.ids import MISSING_ID, parse_id
from fragledger.functions.json_members import (
    MAX_NAME_LENGTH,
    MAX_VARIANT_BYTES,
    parse_json_object,
    extract_string,
)
from fragledger.operators.messages import extract_kills
from fragledger.schemas import ARRIVAL_ORDER, KILL_COLUMNS


def encode_envelopes(messages: DataFrame) -> DataFrame:
    """Return each message's ``msg_id`` and JSON ``payload``.

    IDs are serialized as strings because they exceed the precision of a double.
    """
    envelope = F.struct(F.col("msg_id").cast("string").alias("id"), "content")
    return messages.select(
        "msg_id", F.to_json(envelope).cast("binary").alias("payload")
    )


def decode_envelopes(records: DataFrame) -> DataFrame:
    """Parse payloads into ``msg_id`` and ``content``, flagging valid records as ``good``.

    A missing or empty ID defaults to 0 and missing content to an empty string. A malformed record
    never fails the job: it keeps its payload and gets a ``reason``. So does one that exceeds
    Spark's limits, with content over 128 MiB or a field name over 50,000 characters.
    """
    text = F.col("payload").cast("string")

    def extract_fields(envelope: Column) -> list[Column]:
        raw_id, body = envelope["id"], envelope["content"]
        # The field is also null if parsing failed, which must not be treated as empty content.
        is_missing = body.isNull() & F.get_json_object(text, "$.content").isNull()
        content = F.when(is_missing | F.is_variant_null(body), "").otherwise(
            extract_string(body)
        )
        return [
            F.is_valid_utf8(text).alias("_readable"),
            F.when(raw_id != "", parse_id(raw_id))
            .otherwise(MISSING_ID)
            .alias("msg_id"),
            content.alias("content"),
        ]

    reason_sql = f"""CASE
        WHEN payload IS NULL THEN 'no payload'
        WHEN length(payload) > {MAX_VARIANT_BYTES} AND nullif(content, '') IS NULL
            THEN 'too large to read'
        WHEN length(payload) > {MAX_NAME_LENGTH} AND _readable IS NULL
            THEN 'not one UTF-8 JSON object, or a member name is too long to read'
        WHEN _readable IS NOT TRUE THEN 'not one UTF-8 JSON object'
        WHEN msg_id IS NULL THEN 'invalid id'
        WHEN content IS NULL THEN 'content is not a string' END"""
    return (
        records.select(
            "*", parse_json_object(text, "id: STRING, content: VARIANT", extract_fields)
        )
        .withColumn("reason", F.expr(reason_sql))
        .selectExpr(
            "* EXCEPT (payload, _readable, msg_id, content)",
            "reason IS NULL AS good",
            "if(reason IS NULL, msg_id, NULL) AS msg_id",
            "if(reason IS NULL, content, NULL) AS content",
            "if(reason IS NULL, NULL, payload) AS payload",
        )
    )


def valid_deliveries(records: DataFrame) -> DataFrame:
    """Return valid records, with the payload replaced by ``msg_id`` and ``content``."""
    return decode_envelopes(records).filter("good").drop("payload", "good", "reason")


def extract_delivered_kills(
    records: DataFrame, grammar: Grammar = Grammar.DEFAULT
) -> DataFrame:
    """Extract kill lines and their arrival order from valid records, in batch or streaming mode."""
    return extract_kills(valid_deliveries(records), grammar).select(
        *KILL_COLUMNS, *ARRIVAL_ORDER
    )
