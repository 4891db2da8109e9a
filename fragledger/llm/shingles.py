"""Word shingle sets, with a 64-bit hash per shingle and a 128-bit digest per set."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fragledger.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    sizes_to_offsets,
    concat_ranges,
)


class ShingleSets(NamedTuple):
    """A batch of sorted sets, stored as a flat array of members and the size of each set."""

    members: np.ndarray
    sizes: np.ndarray

    def digests(self) -> list[bytes | None]:
        """Return a content digest for each set, or None for an empty set."""
        sets = np.split(self.members, np.cumsum(self.sizes)[:-1])
        return [
            xxhash.xxh3_128_digest(members) if len(members) else None
            for members in sets
        ]


def build_shingle_sets(texts: pa.Array | pa.ChunkedArray, width: int) -> ShingleSets:
    """Return the distinct hashed shingles of ``width`` words for each text.

    A text with at least one word but fewer than ``width`` yields a single shingle. Words are split
    on ASCII whitespace, and only A to Z are lowercased.
    """
    word_hashes, word_counts = _hash_words(texts)
    text_starts = sizes_to_offsets(word_counts)[:-1]
    padded = np.pad(word_hashes, (0, width))
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
    )
    hashes = np.zeros(len(word_hashes), np.uint64)
    for i in range(width):
        finished = text_starts[(word_counts > 0) & (word_counts <= i)]
        extended = (hashes ^ (hashes >> 32)) * GOLDEN_RATIO_64 + padded[
            i : i + len(word_hashes)
        ]
        extended[finished] = hashes[finished]
        hashes = extended

    shingles = mix64(hashes[concat_ranges(text_starts, shingle_counts)])
    offsets = sizes_to_offsets(shingle_counts)
    for members in np.split(shingles, offsets[1:-1]):
        members.sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return ShingleSets(
        shingles[is_first[:-1]], np.diff(sizes_to_offsets(is_first)[offsets])
    )


def _hash_words(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words in order and the word count of each text."""
    word_lists = pa.chunked_array(
        pc.ascii_split_whitespace(pc.ascii_lower(texts))
    ).combine_chunks()
    words = word_lists.flatten().cast(pa.binary())
    non_empty = np.asarray(pc.binary_length(words)) > 0
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    counts = np.bincount(
        np.asarray(word_lists.value_parent_indices())[non_empty],
        minlength=len(word_lists),
    )
    return hashes[np.asarray(encoded.indices)[non_empty]], counts
