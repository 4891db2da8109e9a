"""Byte-level BPE for DataFrames: encoding, decoding and incremental re-encoding after edits.

Output matches ``tiktoken`` without special tokens. Null text is treated as empty and yields no ids.
Texts of any length are encoded in linear time, without truncation. Rows are processed independently,
so duplicate rows, nulls in other columns and empty DataFrames need no special handling.
"""

from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from fragledger.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    lists,
    sizes_to_offsets,
)
from fragledger.llm.frames import text_or_empty
from fragledger.llm.prefix_bpe import PrefixEncoder
from fragledger.llm.segments import (
    SPLIT_PATTERN,
    SegmentCache,
    find_segment_boundaries,
    is_one_word,
    pack_ids,
    segment_texts,
)
from fragledger.llm.vocabularies import load_ranks
from fragledger.llm.workers import with_computed_columns

_CHUNK_BYTES = 3 * 2**20
# This regex engine uses the same Unicode tables as tiktoken; the regex module matches newer letters.
_SPLITTER = pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated")


def encode(docs: DataFrame, ranks_path: str, round_trip: bool = False) -> DataFrame:
    """Add each text's token ``ids`` and, if ``round_trip``, the bytes ``decoded`` from them."""
    codec = _broadcast_codec(docs, ranks_path)

    def encode_chunk(texts: pa.Array) -> list[pa.Array]:
        ids = codec.value.encode(texts)
        return [ids, codec.value.decode(ids)] if round_trip else [ids]

    schema = "ids ARRAY<INT>, decoded BINARY" if round_trip else "ids ARRAY<INT>"
    return with_computed_columns(
        docs, text_or_empty(), encode_chunk, schema, _CHUNK_BYTES
    )


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add the bytes ``decoded`` from ``ids``: empty for a null array, U+FFFD for an unknown id."""
    codec = _broadcast_codec(encoded, ranks_path)
    ids = F.coalesce(F.col("ids"), F.array()).cast("ARRAY<LONG>")
    return with_computed_columns(
        encoded,
        ids,
        lambda chunk: [codec.value.decode(chunk)],
        "decoded BINARY",
        _CHUNK_BYTES,
    )


def with_prefix_tables(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``last_tokens``: for each byte, the last token of the pre-token prefix ending there."""
    codec = _broadcast_codec(docs, ranks_path)
    return with_computed_columns(
        docs,
        text_or_empty(),
        lambda texts: [codec.value.prefix_tables(texts)],
        "last_tokens ARRAY<INT>",
        _CHUNK_BYTES,
    )


def apply_edits(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Replace the code point range ``[start, stop)`` of each text with ``replacement``.

    ``docs`` is the output of :func:`with_prefix_tables` or an earlier edit. ``text``, ``last_tokens``
    and ``ids`` are updated, recomputing prefix table entries only for the words around the edit.
    A null position means the end of the text, so a null ``start`` and ``stop`` append. A null
    ``replacement`` deletes the range. If ``last_tokens`` is null, it is computed first.
    """
    codec = _broadcast_codec(docs, ranks_path)
    text_length = F.length(text_or_empty())
    start = F.greatest(F.least("start", text_length), F.lit(0))
    edits = F.struct(
        text_or_empty().alias("text"),
        F.col("last_tokens").alias("table"),
        start.alias("start"),
        F.greatest(F.least("stop", text_length), start).alias("stop"),
        text_or_empty("replacement").alias("replacement"),
    )
    return with_computed_columns(
        docs,
        edits,
        lambda chunk: list(
            zip(*(codec.value.edit(**edit) for edit in chunk.to_pylist()))
        ),
        "text STRING, last_tokens ARRAY<INT>, ids ARRAY<INT>",
        _CHUNK_BYTES,
    )


class BpeCodec:
    """Batch encoder and decoder for one set of BPE merge ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self._encoder = PrefixEncoder(ranks)
        self._cache: SegmentCache[bytes] = SegmentCache()
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._unknown = max(tokens_by_rank) + 1
        self._spellings = pa.array(
            [
                tokens_by_rank.get(rank, "�".encode())
                for rank in range(self._unknown + 1)
            ]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        segments = segment_texts(texts)
        return lists(
            *segments.concatenate(
                self._cache.look_up(segments.distinct, self._pack_ids)
            )
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        flat_ids, sizes = flatten_lists(ids)
        lookup_ids = np.where(
            (flat_ids >= 0) & (flat_ids < self._unknown), flat_ids, self._unknown
        )
        data, offsets = flatten_bytes(
            self._spellings.take(lookup_ids.astype(np.int32, copy=False))
        )
        return to_binary_array(data, offsets[sizes_to_offsets(sizes)])

    def prefix_tables(self, texts: pa.Array) -> pa.Array:
        """Return the concatenated prefix tables of each text's pre-tokens."""
        segments = segment_texts(texts)
        tables = self._encoder.tables(_pre_tokenize_batch(segments.distinct)[0])
        offsets = sizes_to_offsets([len(text.encode()) for text in segments.distinct])
        return lists(*segments.concatenate(pack_ids(tables, offsets)))

    def edit(
        self,
        text: str,
        table: list[int] | None,
        start: int,
        stop: int,
        replacement: str,
    ) -> tuple[str, list[int], list[int]]:
        """Apply one edit and return the updated text, prefix tables and token ids."""
        table = table or self._encoder.tables(_pre_tokenize(text)).tolist()
        prefix = text[:start].encode()
        suffix = text[stop:].encode()
        # Segment boundaries in unedited text are pre-token boundaries before and after the edit.
        left = _find_boundaries(prefix)[-2] if prefix else 0
        right = _find_boundaries(suffix)[1] if suffix else 0
        before = prefix[left:].decode()
        after = suffix[:right].decode()
        old_pre_tokens = dict(
            _pre_tokenize_with_offsets(before + text[start:stop] + after, left)
        )
        new_table = table[:left]
        for pos, pre_token in _pre_tokenize_with_offsets(
            before + replacement + after, left
        ):
            reuse_end = min(
                len(prefix),
                pos + len(pre_token),
                pos + len(old_pre_tokens.get(pos, b"")),
            )
            new_table += self._encoder.extend(table[pos:reuse_end], pre_token)
        new_table += table[len(table) - len(suffix) + right :]

        new_text = text[:start] + replacement + text[stop:]
        return (
            new_text,
            new_table,
            self._encoder.tokens(_pre_tokenize(new_text), new_table)[0].tolist(),
        )

    def _pack_ids(self, segments: list[str]) -> list[bytes]:
        pre_tokens, segment_offsets = _pre_tokenize_batch(segments)
        ids, id_offsets = self._encoder.tokens(
            pre_tokens, self._encoder.tables(pre_tokens)
        )
        return pack_ids(ids, id_offsets[segment_offsets])


def _broadcast_codec(df: DataFrame, ranks_path: str) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(BpeCodec(load_ranks(ranks_path)))


def _pre_tokenize(text: str) -> list[bytes]:
    """Split ``text`` into UTF-8 pre-tokens using the split pattern."""
    if is_one_word(text):
        return [text.encode()]
    return [match.encode() for match, _ in _SPLITTER.pre_tokenize_str(text)]


def _pre_tokenize_with_offsets(text: str, base_offset: int) -> list[tuple[int, bytes]]:
    """Return (byte offset, pre-token) pairs for a text that starts at ``base_offset``."""
    pre_tokens = _pre_tokenize(text)
    return list(zip(accumulate(map(len, pre_tokens), initial=base_offset), pre_tokens))


def _pre_tokenize_batch(texts: list[str]) -> tuple[list[bytes], np.ndarray]:
    """Return a flat list of all pre-tokens and each text's offset into it."""
    pre_tokens = list(map(_pre_tokenize, texts))
    return list(chain.from_iterable(pre_tokens)), sizes_to_offsets(
        list(map(len, pre_tokens))
    )


def _find_boundaries(data: bytes) -> np.ndarray:
    return find_segment_boundaries(
        np.frombuffer(data, np.uint8), np.array([0, len(data)])
    )
