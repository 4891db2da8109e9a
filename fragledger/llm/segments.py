"""Split texts into segments so that each distinct word is tokenized only once.

The byte-level BPE split pattern always starts a match at a space or line feed before a word, and at
a punctuation mark after one. Texts are split at these boundaries in a vectorized pass. The resulting
*segments* tokenize the same in isolation as in context, and most of them are cache hits.
"""

import string
from collections.abc import Callable, Sequence
from typing import Generic, NamedTuple, TypeVar

import numpy as np
import pyarrow as pa

from fragledger.llm.arrays import to_binary_array, flatten_bytes

# Matches contractions, then letters, digits or symbols after an optional space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CHUNK_BYTES = 6 * 2**20

_MAX_CACHE_CHARS = 12_000_000
_ENTRY_OVERHEAD_CHARS = 10

T = TypeVar("T")


def _build_byte_mask(members: bytes) -> bytes:
    return bytes(value in members for value in range(256))


_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
# In UTF-8, all non-ASCII whitespace starts with one of these bytes.
_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_WORD_START_MASK = _build_byte_mask(
    _ALPHANUMERIC + bytes(range(0xC2, 0xF5)).translate(None, _WHITESPACE_LEAD_BYTES)
)
_WORD_END_MASK = _build_byte_mask(_ALPHANUMERIC)
_PUNCTUATION_MASK = _build_byte_mask(b".,;:!?\"'()*#$%&/-")


class Segments(NamedTuple):
    """Text ``i`` consists of the ``distinct`` segments at ``index[offsets[i]:offsets[i + 1]]``."""

    distinct: list[str]
    index: np.ndarray
    offsets: np.ndarray

    def concatenate(self, packed_ids: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and offsets for all texts, given each distinct segment's int32 ids."""
        data, starts = flatten_bytes(
            pa.array(packed_ids, pa.large_binary()).take(self.index)
        )
        return data.view(np.int32), starts[self.offsets] // 4


def is_one_word(text: str) -> bool:
    """Check whether a segment is only letters after an optional space, and so a single pre-token."""
    return text.removeprefix(" ").isalpha()


def pack_ids(ids: Sequence[int], offsets: np.ndarray) -> list[bytes]:
    """Pack the ids between consecutive offsets into int32 byte strings."""
    data = np.asarray(ids, np.int32).tobytes()
    byte_offsets = (4 * offsets).tolist()
    return [data[start:end] for start, end in zip(byte_offsets, byte_offsets[1:])]


def find_segment_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the segment boundaries in concatenated texts, including both ends."""
    raw = data.tobytes()

    def match_bytes(byte_mask: bytes) -> np.ndarray:
        return np.frombuffer(raw.translate(byte_mask), bool)

    is_boundary = np.zeros(len(raw) + 1, bool)
    precedes_word = match_bytes(_WORD_START_MASK)[1:]
    newline_before_word = (data[:-1] == ord("\n")) & precedes_word
    is_boundary[:-2] = (data[:-1] == ord(" ")) & precedes_word | newline_before_word
    is_boundary[offsets[1:] - 1] = False
    is_boundary[1:-1] |= (
        match_bytes(_WORD_END_MASK)[:-1] & match_bytes(_PUNCTUATION_MASK)[1:]
        | newline_before_word
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def segment_texts(texts: pa.Array, split: bool = True) -> Segments:
    """Split non-null texts into segments. If ``split`` is false, each text is a single segment."""
    data, offsets = flatten_bytes(texts)
    boundaries = find_segment_boundaries(data, offsets) if split else np.unique(offsets)
    encoded = to_binary_array(data, boundaries).dictionary_encode()
    distinct = (
        encoded.dictionary.cast(pa.large_string())
        .to_numpy(zero_copy_only=False)
        .tolist()
    )
    return Segments(
        distinct, np.asarray(encoded.indices), np.searchsorted(boundaries, offsets)
    )


class SegmentCache(Generic[T]):
    """Size-bounded cache of per-segment results that is cleared when full."""

    def __init__(self) -> None:
        self._known: dict[str, T] = {}
        self._characters = 0

    def look_up(
        self, segments: list[str], compute: Callable[[list[str]], Sequence[T]]
    ) -> list[T]:
        """Return each distinct segment's result, passing cache misses to ``compute`` in one batch."""
        if self._characters > _MAX_CACHE_CHARS:
            self._known, self._characters = {}, 0
        results = list(map(self._known.get, segments))
        miss_indices = [i for i, result in enumerate(results) if result is None]
        misses = [segments[i] for i in miss_indices]
        for i, text, result in zip(
            miss_indices, misses, compute(misses) if misses else ()
        ):
            results[i] = self._known[text] = result
        self._characters += sum(map(len, misses)) + _ENTRY_OVERHEAD_CHARS * len(misses)
        return results
