"""Helpers for snowflake message ids: 64-bit integers with a timestamp in the upper bits."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Id layout: milliseconds since 2015-01-01 UTC, followed by 22 non-timestamp bits.
ID_EPOCH_MS = 1420070400000
ID_TIME_SHIFT = 22

MAX_ID = 2**63 - 1
MISSING_ID = 0
BEFORE_ALL_IDS = -1
NO_STOP = 0

_PLAIN_DECIMAL = r"\A(?:0|[1-9][0-9]*)\z"


def parse_id(text: Column) -> Column:
    """Parse a decimal id as a BIGINT, returning null on non-digits, leading zeros or overflow."""
    return F.when(text.rlike(_PLAIN_DECIMAL), text.try_cast("bigint"))


def message_ms(msg_id: Column | str = "msg_id") -> Column:
    """Return the message's creation time in Unix milliseconds."""
    return F.shiftright(msg_id, ID_TIME_SHIFT) + ID_EPOCH_MS


def message_time(msg_id: Column | str = "msg_id") -> Column:
    """Return the message's creation time as a timestamp."""
    return F.timestamp_millis(message_ms(msg_id))


def before_stop(msg_id: Column, stop_id: Column) -> Column:
    """Return whether the id is below ``stop_id``. A ``stop_id`` of 0 means no upper bound."""
    return (stop_id == NO_STOP) | (msg_id < stop_id)
