"""Hash-partition a corpus into blocks of a few megabytes, for operators with many keys per document.

One Spark row per key would cost far more than the key itself, so blocks exchange batched messages:
one row per destination block, with the values packed in arrays. The texts are shuffled once, and
every pass over the blocks within one job reuses that shuffle.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fragledger.llm.arrays import (
    flatten_lists,
    lists,
    sizes_to_parent_indices,
    find_run_starts,
)
from fragledger.llm.floods import collapse_heavy_duplicates, split_heavy_duplicates
from fragledger.llm.frames import shuffle_partitions
from fragledger.llm.workers import ship_package

BLOCK_BYTES = 4 * 2**20
MESSAGE_HEADER_SCHEMA = "block LONG, sender LONG"

_SPLITS_PER_BLOCK = 8


class Block(NamedTuple):
    """One of ``count`` corpus blocks, with ``docs`` sorted by id, nulls last."""

    number: int
    count: int
    docs: pa.Table

    def address_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the number of the block that owns each uniformly distributed 64-bit key."""
        return ((keys >> 32) * np.uint64(self.count) >> 32).astype(np.int64)

    def read_census(
        self, messages: pa.Table, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the corpus-wide count and first-occurrence label of each of this block's keys.

        Both depend only on the key. Keys are truncated for the shuffle, so collisions may inflate a
        count but never lower it. Keys that occur once have the label -1.
        """
        tags, sizes = flatten_lists(messages["tags"])
        duplicate_keys = _pack_keys(
            np.repeat(np.asarray(messages["sender"]), sizes), tags
        )
        matches = pc.index_in(
            _pack_keys(self.address_of(keys), keys), pa.array(duplicate_keys)
        )
        indices = np.asarray(matches.fill_null(len(duplicate_keys)))
        counts = flatten_lists(messages["counts"])[0]
        labels = flatten_lists(messages["leaders"])[0]
        return np.append(counts, 1)[indices], np.append(labels, -1)[indices]


class DocumentBlocks:
    """The ``doc_id``, ``text`` and ``text_hash`` of all documents, hash-partitioned into blocks.

    To avoid skew, heavily duplicated rows are shuffled as several splits, each with a copy count,
    and are expanded back into rows only within their blocks.
    """

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES):
        ship_package(docs.sparkSession)
        split_bytes = -(-block_bytes // _SPLITS_PER_BLOCK)
        counted_docs, total_bytes = collapse_heavy_duplicates(docs, split_bytes)
        self._count = max(
            shuffle_partitions(docs.sparkSession), -(-total_bytes // block_bytes)
        )
        self._rows = (
            split_heavy_duplicates(counted_docs, split_bytes)
            .withColumns(
                {
                    "doc_id": F.col("doc_id").cast("long"),
                    "text_hash": F.xxhash64("text"),
                }
            )
            .withColumn(
                "block", F.pmod(F.xxhash64("doc_id", "text_hash", "share"), self._count)
            )
            .drop("doc", "share")
        )

    def deliver(
        self,
        messages: DataFrame,
        func: Callable[[Block, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup each block with its incoming messages and apply ``func`` to the pair."""
        num_blocks = self._count

        def process_block(
            key: tuple, docs: pa.Table, block_messages: pa.Table
        ) -> pa.Table:
            return func(_block(key, num_blocks, docs), block_messages)

        cogrouped = self._rows.groupBy("block").cogroup(messages.groupBy("block"))
        return cogrouped.applyInArrow(process_block, schema)

    def census(
        self, extract_keys: Callable[[Block], tuple[np.ndarray, np.ndarray]]
    ) -> DataFrame:
        """Count keys across the corpus and return messages for :meth:`Block.read_census`.

        ``extract_keys`` returns a block's keys and the row index of each. Counts are pre-aggregated
        per block, so even a key present in every document is shuffled only once per block.
        """
        num_blocks = self._count

        def count_block_keys(key: tuple, docs: pa.Table) -> pa.Table:
            block = _block(key, num_blocks, docs)
            keys, row_indices = extract_keys(block)
            packed_keys = _pack_keys(block.address_of(keys), keys)
            order = np.argsort(packed_keys)
            starts = find_run_starts(packed_keys[order])
            distinct_keys = packed_keys[order[starts]]
            return build_messages(
                distinct_keys >> 32,
                block.number,
                tags=distinct_keys.astype(np.int32),
                counts=np.diff(starts, append=len(packed_keys)).astype(np.int32),
                rows=np.minimum.reduceat(row_indices[order], starts).astype(np.int16),
            )

        partial_schema = f"{MESSAGE_HEADER_SCHEMA}, tags ARRAY<INT>, counts ARRAY<INT>, rows ARRAY<SHORT>"
        output_schema = f"{MESSAGE_HEADER_SCHEMA}, tags ARRAY<INT>, counts ARRAY<LONG>, leaders ARRAY<LONG>"
        partial_counts = self._rows.groupBy("block").applyInArrow(
            count_block_keys, partial_schema
        )
        return partial_counts.groupBy("block").applyInArrow(
            _find_duplicate_keys, output_schema
        )


def build_messages(
    destinations: np.ndarray, sender: int, **values: np.ndarray
) -> pa.Table:
    """Group ``values`` into one message per destination block, preserving their input order."""
    order = np.argsort(destinations, kind="stable")
    starts = find_run_starts(destinations[order])
    offsets = np.append(starts, len(order))
    header = {
        "block": destinations[order[starts]],
        "sender": np.full(len(starts), sender, np.int64),
    }
    return pa.table(
        header | {name: lists(array[order], offsets) for name, array in values.items()}
    )


def _block(key: tuple, num_blocks: int, docs: pa.Table) -> Block:
    order = np.asarray(
        pc.sort_indices(docs, [("doc_id", "ascending"), ("text_hash", "ascending")])
    )
    row_indices = np.repeat(order, np.asarray(docs["copies"])[order])
    return Block(
        key[0].as_py(), num_blocks, docs.drop_columns("copies").take(row_indices)
    )


def _pack_keys(block_numbers: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return block_numbers << 32 | keys.astype(np.uint32)


def _find_duplicate_keys(key: tuple, reports: pa.Table) -> pa.Table:
    """Merge partial counts and reply to each sender with its keys that occur more than once."""
    tags, sizes = flatten_lists(reports["tags"])
    order = np.argsort(tags)
    tags = tags[order]
    senders = np.repeat(np.asarray(reports["sender"]), sizes)[order]
    counts, row_indices = (
        flatten_lists(reports[name])[0][order] for name in ("counts", "rows")
    )
    starts = find_run_starts(tags)
    totals = np.add.reduceat(counts, starts, dtype=np.int64)
    first_occurrences = np.minimum.reduceat(
        senders << 16 | row_indices.astype(np.uint16), starts
    )
    group_indices = sizes_to_parent_indices(np.diff(starts, append=len(tags)))
    is_duplicate = totals[group_indices] > 1
    group_indices = group_indices[is_duplicate]
    return build_messages(
        senders[is_duplicate],
        key[0].as_py(),
        tags=tags[is_duplicate],
        counts=totals[group_indices],
        leaders=first_occurrences[group_indices],
    )
