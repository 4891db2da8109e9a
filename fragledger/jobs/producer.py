"""Producer that incrementally publishes channel messages to a topic, tracked by a saved cursor."""

from pyspark.sql import DataFrame

from fragledger.functions.ids import MAX_ID, NO_STOP
from fragledger.operators.envelopes import encode_envelopes
from fragledger.operators.messages import (
    filter_id_range,
    invalid_messages,
    valid_messages,
)
from fragledger.reporting import report
from fragledger.schemas import MESSAGE_SCHEMA
from fragledger.sources.store import Store, Table
from fragledger.sources.topics import Topic

CURSOR_KEY = "last_msg_id"
REJECTED_MESSAGES = Table("rejected_messages", MESSAGE_SCHEMA)


def publish_channel(
    raw_messages: DataFrame,
    topic: Topic,
    store: Store,
    start_id: int,
    stop_id: int = NO_STOP,
) -> int:
    """Publish the messages between the cursor and ``stop_id`` and return their count.

    The cursor is persisted in ``store`` and defaults to ``start_id``. It is saved only after the
    envelopes are written, which gives at-least-once delivery across crashes. Messages with an
    invalid id are quarantined in the store's ``rejected_messages`` table.
    """
    start_id, stop_id = clamp_id_range(start_id, stop_id)
    cursor = store.snapshot().marks.get(CURSOR_KEY, start_id)
    pending = filter_id_range(valid_messages(raw_messages), cursor, stop_id)
    count, last_id = topic.publish(encode_envelopes(pending))
    if count:
        cursor = last_id

    with store.transaction() as transaction:
        rejected = invalid_messages(raw_messages).subtract(
            transaction.read(REJECTED_MESSAGES)
        )
        transaction.write(REJECTED_MESSAGES, rejected)
        transaction.marks[CURSOR_KEY] = cursor
    report("batch_sent" if count else "idle", count=count, last_id=cursor)
    return count


def clamp_id_range(start_id: int, stop_id: int) -> tuple[int, int]:
    """Replace bounds above ``MAX_ID`` with in-range values that select the same ids."""
    return min(start_id, MAX_ID), NO_STOP if stop_id > MAX_ID else stop_id
