"""Deduplicate exact substrings across documents using longest previous factors.

Only suffixes that share their first ``min_bytes`` matter, so the suffix array is built in
independent partitions. Such a prefix is a *window*, and its *anchor* (minimizer) is the minimum
hash of its substrings of about half its length. Equal windows have equal anchors, and adjacent
windows usually share one, so they are shuffled together as one *piece* of text. The passes are:

1. Count the anchors. A window whose anchor occurs once has no match and is skipped.
2. Shuffle the remaining pieces to blocks by anchor. Each block sorts its suffixes and computes
   longest previous factors from the bytes, so hash collisions cannot cause false matches.
3. Return the windows with a full-length factor to their source block, and remove them.

A very frequent anchor would cause skew. Its windows are first matched within their source
block, and the unmatched ones are repartitioned by the hash of the whole window.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from fragledger.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    lists,
    mix64,
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
)
from fragledger.llm.blocks import (
    BLOCK_BYTES,
    MESSAGE_HEADER_SCHEMA,
    Block,
    DocumentBlocks,
    build_messages,
)
from fragledger.llm.suffix_arrays import longest_previous_factors

_WORD_BYTES = 8
_WINDOWS_PER_STEP = 2**16
# Each block sorts its suffixes in this many independent buckets (lanes) to keep each sort small.
_LANES = 32
_MAX_DOC_ID = 2**63 - 1

_PIECES_SCHEMA = (
    f"{MESSAGE_HEADER_SCHEMA}, starts ARRAY<INT>, sizes ARRAY<SHORT>, lanes ARRAY<BYTE>, "
    "doc_ids ARRAY<LONG>, text BINARY"
)
_MATCHES_SCHEMA = f"{MESSAGE_HEADER_SCHEMA}, starts ARRAY<INT>, sizes ARRAY<INT>"
_RESULT_SCHEMA = "doc_id LONG, n_bytes LONG, removed ARRAY<STRUCT<start: LONG, length: LONG>>, kept BINARY"
_ALREADY_MATCHED = -1


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 50,
    block_bytes: int = BLOCK_BYTES,
    frequent: int = 4096,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` that occurs in a document with a smaller ``doc_id``.

    Returns ``doc_id``, ``n_bytes``, the maximal ``removed`` byte spans and the ``kept`` bytes for
    each row. ``kept`` may end mid-character. Matches are computed on the original input and never
    cross document boundaries. Null text is treated as empty, and texts are never truncated. Rows
    with equal ids are not deduplicated against each other, null ids sort last, and empty input
    produces empty output. ``block_bytes`` and ``frequent`` (the anchor count above which skew
    handling applies) only affect performance.
    """
    if not _WORD_BYTES <= min_bytes < 2**15:
        raise ValueError(f"min_bytes must be from {_WORD_BYTES} to {2**15 - 1}")

    def extract_anchors(block: Block) -> tuple[np.ndarray, np.ndarray]:
        keys = _group_windows_by_anchor(
            *flatten_bytes(block.docs["text"]), min_bytes
        ).keys
        return keys, np.zeros(len(keys), np.int16)

    blocks = DocumentBlocks(docs, block_bytes)
    pieces = blocks.deliver(
        blocks.census(extract_anchors),
        partial(_route_candidate_pieces, min_bytes, frequent),
        _PIECES_SCHEMA,
    )
    matches = pieces.groupBy("block").applyInArrow(
        lambda messages: _find_repeated_windows(min_bytes, messages), _MATCHES_SCHEMA
    )
    return blocks.deliver(
        matches, partial(_remove_matched_spans, min_bytes), _RESULT_SCHEMA
    )


class _Pieces(NamedTuple):
    """Runs of ``sizes`` consecutive windows from ``starts``, each with its partition key."""

    starts: np.ndarray
    sizes: np.ndarray
    keys: np.ndarray

    def only(self, mask: np.ndarray) -> "_Pieces":
        return _Pieces(*(column[mask] for column in self))

    @staticmethod
    def joined(parts: list["_Pieces"]) -> "_Pieces":
        empty = _Pieces(
            np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
        )
        return _Pieces(*map(np.concatenate, zip(empty, *parts)))


def _group_windows_by_anchor(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> _Pieces:
    """Group all windows of a block's texts into runs that share one occurrence of an anchor."""
    anchor_bytes = _WORD_BYTES * max(1, length // (2 * _WORD_BYTES))
    parts = []
    for batch_start in range(0, len(data) - length + 1, _WINDOWS_PER_STEP):
        words = _sliding_uint64_view(
            data[batch_start : batch_start + _WINDOWS_PER_STEP + length - 1]
        ).copy()
        n_hashes = len(words) - anchor_bytes + _WORD_BYTES
        hashes = _hash_words(
            [
                words[shift : shift + n_hashes]
                for shift in range(0, anchor_bytes, _WORD_BYTES)
            ]
        )
        min_hashes = _sliding_minimum(hashes, length - anchor_bytes + 1)

        is_run_start = np.ones(len(min_hashes), bool)
        is_run_start[1:] = (min_hashes[1:] != min_hashes[:-1]) | (
            hashes[: len(min_hashes) - 1] == min_hashes[:-1]
        )
        is_run_start[
            offsets[
                (offsets >= batch_start) & (offsets < batch_start + len(is_run_start))
            ]
            - batch_start
        ] = True
        starts = np.flatnonzero(is_run_start) + batch_start
        text_ends = offsets[np.searchsorted(offsets, starts, "right")]
        ends = np.minimum(
            np.append(starts[1:], batch_start + len(is_run_start)),
            text_ends - length + 1,
        )
        parts.append(
            _Pieces(starts, ends - starts, mix64(min_hashes[is_run_start])).only(
                ends > starts
            )
        )
    return _Pieces.joined(parts)


def _route_candidate_pieces(
    length: int, frequent: int, block: Block, anchor_counts: pa.Table
) -> pa.Table:
    """Route candidate pieces to their target blocks. Local matches pass through without text."""
    data, offsets = flatten_bytes(block.docs["text"])
    doc_ids = np.asarray(block.docs["doc_id"].fill_null(_MAX_DOC_ID))

    def get_doc_ids(starts: np.ndarray) -> np.ndarray:
        return doc_ids[np.searchsorted(offsets, starts, "right") - 1]

    all_pieces = _group_windows_by_anchor(data, offsets, length)
    counts, _ = block.read_census(anchor_counts, all_pieces.keys)
    regular_pieces = all_pieces.only((counts > 1) & (counts <= frequent))
    skewed_pieces = all_pieces.only(counts > frequent)
    windows = concat_ranges(skewed_pieces.starts, skewed_pieces.sizes)
    is_matched = (
        longest_previous_factors(data, windows, get_doc_ids(windows), length) == length
    )
    shifts = [*range(0, length - _WORD_BYTES, _WORD_BYTES), length - _WORD_BYTES]
    window_keys = mix64(
        _hash_words([_sliding_uint64_view(data)[windows + shift] for shift in shifts])
    )

    pieces = _Pieces.joined(
        [regular_pieces, _Pieces(windows, np.ones_like(windows), window_keys)]
    )
    is_matched = np.append(np.zeros(len(regular_pieces.keys), bool), is_matched)
    messages = build_messages(
        np.where(is_matched, block.number, block.address_of(pieces.keys)),
        block.number,
        starts=pieces.starts.astype(np.int32),
        sizes=pieces.sizes.astype(np.int16),
        lanes=np.where(
            is_matched, _ALREADY_MATCHED, (pieces.keys % _LANES).astype(np.int8)
        ),
        doc_ids=get_doc_ids(pieces.starts),
    )
    return messages.append_column("text", _compress_piece_texts(data, messages, length))


def _compress_piece_texts(
    data: np.ndarray, messages: pa.Table, length: int
) -> pa.Array:
    """Concatenate and compress the bytes of each message's pieces."""
    starts, piece_counts = flatten_lists(messages["starts"])
    byte_lengths = _piece_byte_lengths(messages, length)
    bounds = sizes_to_offsets(piece_counts)
    compress = zstandard.ZstdCompressor(level=1).compress
    slices = map(slice, bounds, bounds[1:])
    return pa.array(
        [compress(data[concat_ranges(starts[s], byte_lengths[s])]) for s in slices],
        pa.binary(),
    )


def _piece_byte_lengths(messages: pa.Table, length: int) -> np.ndarray:
    """Return the size in bytes of each piece's text payload."""
    sizes = flatten_lists(messages["sizes"])[0]
    lanes = flatten_lists(messages["lanes"])[0]
    return np.where(lanes == _ALREADY_MATCHED, 0, sizes.astype(np.int64) + length - 1)


def _find_repeated_windows(length: int, messages: pa.Table) -> pa.Table:
    """Find windows with a full-length previous factor and route them to their source blocks."""
    data = np.frombuffer(
        b"".join(map(zstandard.decompress, messages["text"].to_pylist())), np.uint8
    )
    piece_offsets = sizes_to_offsets(_piece_byte_lengths(messages, length))
    starts, piece_counts = flatten_lists(messages["starts"])
    sizes, lanes, doc_ids = (
        flatten_lists(messages[name])[0] for name in ("sizes", "lanes", "doc_ids")
    )
    source_positions = (
        np.repeat(np.asarray(messages["sender"]), piece_counts) << 32 | starts
    )

    matches = [source_positions[lanes == _ALREADY_MATCHED]]
    for lane in range(_LANES):
        pieces = np.flatnonzero(lanes == lane)
        suffixes = concat_ranges(piece_offsets[pieces], sizes[pieces])
        suffix_doc_ids = np.repeat(doc_ids[pieces], sizes[pieces])
        factors = longest_previous_factors(data, suffixes, suffix_doc_ids, length)
        matches.append(
            concat_ranges(source_positions[pieces], sizes[pieces])[factors == length]
        )
    windows = np.concatenate(matches)
    run_starts, run_ends = _union(windows, windows + 1)
    return build_messages(
        run_starts >> 32,
        messages["block"][0].as_py(),
        starts=run_starts.astype(np.int32),
        sizes=(run_ends - run_starts).astype(np.int32),
    )


def _remove_matched_spans(length: int, block: Block, matches: pa.Table) -> pa.Table:
    data, offsets = flatten_bytes(block.docs["text"])
    starts = flatten_lists(matches["starts"])[0]
    sizes = flatten_lists(matches["sizes"])[0]
    # A one-byte gap between texts prevents spans in adjacent texts from merging.
    rows = np.searchsorted(offsets, starts, "right") - 1
    span_starts, span_ends = _union(starts + rows, starts + rows + sizes + length - 1)
    bounds = np.searchsorted(span_starts, offsets + np.arange(len(offsets)))
    rows = sizes_to_parent_indices(np.diff(bounds))
    lengths = span_ends - span_starts
    span_starts = span_starts - rows

    keep_mask = np.ones(len(data), bool)
    keep_mask[concat_ranges(span_starts, lengths)] = False
    spans = pa.StructArray.from_arrays(
        [span_starts - offsets[rows], lengths], ["start", "length"]
    )
    return pa.table(
        {
            "doc_id": block.docs["doc_id"],
            "n_bytes": np.diff(offsets),
            "removed": lists(spans, bounds),
            "kept": to_binary_array(
                data[keep_mask], offsets - sizes_to_offsets(lengths)[bounds]
            ).cast(pa.binary()),
        }
    )


def _union(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals."""
    starts, ends = np.sort(starts), np.sort(ends)
    has_gap = starts[1:] > ends[:-1]
    return np.append(starts[:1], starts[1:][has_gap]), np.append(
        ends[:-1][has_gap], ends[-1:]
    )


def _sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of the eight bytes at each offset as a little-endian uint64."""
    return np.ndarray(max(len(data) - _WORD_BYTES + 1, 0), "<u8", data, strides=(1,))


def _hash_words(words: list[np.ndarray]) -> np.ndarray:
    hashes = np.zeros(len(words[0]), np.uint64)
    for word in words:
        hashes ^= hashes >> 32
        hashes += word
        hashes *= GOLDEN_RATIO_64
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
