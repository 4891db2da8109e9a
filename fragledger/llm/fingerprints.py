"""Document fingerprints based on polynomial prefix hashes.

For each prime p and its base b, a text's prefix array holds the cumulative sums of
(code point + 1) * b^position mod p. The difference of two entries hashes the span between them, so
any two spans can be compared in constant time, and binary search finds the longest common extension
of two positions. Three primes give 96 bits, which guards against accidental collisions but not
adversarial ones.

All operators treat null text as empty and hash texts without truncation. Rows are processed
independently, so duplicate rows, null ids and empty DataFrames need no special handling.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fragledger.llm.arrays import flatten_code_points
from fragledger.llm.frames import text_or_empty
from fragledger.llm.workers import with_computed_columns

# The three largest 32-bit primes, and an arbitrary base for each.
_PRIMES = np.array([[4294967291], [4294967279], [4294967231]], np.uint64)
_BASES = np.array([[2654435769], [3141592653], [2718281828]], np.uint64)
_CHUNK_BYTES = 2**20


def fingerprint(docs: DataFrame) -> DataFrame:
    """Add ``fingerprint``: the text's hex-encoded length and hashes, identical for equal texts."""
    return compare_texts(docs, {})


def compare_texts(docs: DataFrame, columns_by_label: Mapping[str, str]) -> DataFrame:
    """Fingerprint ``text`` and compare it with each text column in ``columns_by_label``.

    Adds ``fingerprint``, plus ``<label>_fingerprint`` and a ``near_<label>`` similarity per column.
    Similarity is the fraction of the longer text covered by the common prefix and suffix. It is 1
    only for equal texts, including two empty ones.
    """
    powers = _PowerTable()

    def compare_chunk(chunk: pa.StructArray) -> list:
        reference, *others = (PrefixHashes(texts, powers) for texts in chunk.flatten())
        columns = [reference.fingerprints()]
        for other in others:
            columns += [
                other.fingerprints(),
                _prefix_suffix_similarity(reference, other),
            ]
        return columns

    text_cols = ["text", *columns_by_label.values()]
    source = F.struct(
        *(text_or_empty(name).alias(f"text{i}") for i, name in enumerate(text_cols))
    )
    fields = [
        f"{label}_fingerprint STRING, near_{label} DOUBLE" for label in columns_by_label
    ]
    schema = ", ".join(["fingerprint STRING", *fields])
    return with_computed_columns(docs, source, compare_chunk, schema, _CHUNK_BYTES)


def with_common_extensions(pairs: DataFrame) -> DataFrame:
    """Add ``extensions``: the longest common extension of ``text`` and ``other`` at each probe.

    ``probes`` is an array of structs with zero-based ``start`` and ``other_start`` positions.
    Extensions are measured in code points. Two spans are equal if and only if the extension at their
    starts is at least their length. A null or out-of-bounds start yields 0, and null ``probes``
    yields an empty array.
    """
    powers = _PowerTable()

    def compute_extensions(chunk: pa.StructArray) -> list[pa.Array]:
        texts, other_texts, probes = chunk.flatten()
        sizes = np.asarray(probes.value_lengths())
        row_indices = np.repeat(np.arange(len(chunk)), sizes)
        positions, limits = [], []
        for column, starts in zip(
            (texts, other_texts), map(np.asarray, probes.flatten().flatten())
        ):
            hashes = PrefixHashes(column, powers)
            lengths = hashes.lengths[row_indices]
            starts = np.where(starts < 0, lengths, np.minimum(starts, lengths))
            positions.append(
                _TextPositions(hashes, hashes.starts[row_indices] + starts)
            )
            limits.append(lengths - starts)
        return [
            np.split(
                _longest_common_extension(*positions, np.minimum(*limits)),
                np.cumsum(sizes)[:-1],
            )
        ]

    probes = F.transform(
        "probes",
        lambda probe: F.struct(
            *(
                F.coalesce(probe[name], F.lit(-1)).alias(name)
                for name in ("start", "other_start")
            )
        ),
    )
    source = F.struct(
        text_or_empty().alias("text"),
        text_or_empty("other").alias("other"),
        F.coalesce(probes, F.array()).alias("probes"),
    )
    return with_computed_columns(
        pairs, source, compute_extensions, "extensions ARRAY<LONG>", _CHUNK_BYTES
    )


class _PowerTable:
    """Cache of modular powers of the hash bases that doubles in size on demand."""

    def __init__(self) -> None:
        self._table = np.ones((len(_PRIMES), 1), np.uint32)

    def first(self, count: int) -> np.ndarray:
        while self._table.shape[1] < count:
            factor = self._table[:, -1:] * _BASES % _PRIMES
            self._table = np.hstack(
                [self._table, (self._table * factor % _PRIMES).astype(np.uint32)]
            )
        return self._table[:, :count]


class PrefixHashes:
    """Prefix hash arrays for a concatenated batch of texts."""

    def __init__(self, texts: pa.Array, powers: _PowerTable):
        code_points, offsets = flatten_code_points(texts.to_pylist())
        self.starts = offsets[:-1]
        self.ends = offsets[1:]
        self.lengths = np.diff(offsets)
        self.powers = powers.first(len(code_points) + 1)
        self._sums = np.zeros(self.powers.shape, np.uint64)
        coefficients = code_points + np.uint64(1)
        for sums, weights, (prime,) in zip(self._sums, self.powers, _PRIMES):
            terms = coefficients * weights[:-1]
            np.cumsum(terms - terms // prime * prime, out=sums[1:])

    def spans(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return unnormalized span hashes, each still scaled by ``base ** start``."""
        return (self._sums[:, starts + lengths] - self._sums[:, starts]) % _PRIMES

    def fingerprints(self) -> list[str]:
        """Return each text's length and hashes as a hex string."""
        inverses = [
            [pow(power, -1, prime) for power in powers]
            for powers, (prime,) in zip(
                self.powers[:, self.starts].tolist(), _PRIMES.tolist()
            )
        ]
        hashes = (
            self.spans(self.starts, self.lengths)
            * np.array(inverses, np.uint64)
            % _PRIMES
        )
        packed = np.vstack([self.lengths.astype(np.uint64), hashes]).T.astype(">u4")
        return [row.tobytes().hex() for row in packed]


class _TextPositions(NamedTuple):
    hashes: PrefixHashes
    positions: np.ndarray


def _spans_equal(
    left: _TextPositions, right: _TextPositions, lengths: np.ndarray, backwards: bool
) -> np.ndarray:
    """Compare by hash the spans that start at the positions, or end there if ``backwards``."""
    left_starts, right_starts = (
        side.positions - lengths * backwards for side in (left, right)
    )
    left_hashes = (
        left.hashes.spans(left_starts, lengths) * right.hashes.powers[:, right_starts]
    )
    right_hashes = (
        right.hashes.spans(right_starts, lengths) * left.hashes.powers[:, left_starts]
    )
    return (left_hashes % _PRIMES == right_hashes % _PRIMES).all(axis=0)


def _longest_common_extension(
    left: _TextPositions,
    right: _TextPositions,
    limits: np.ndarray,
    backwards: bool = False,
) -> np.ndarray:
    """Find the longest match length for each pair of positions by vectorized binary search."""
    low, high = np.zeros_like(limits), limits
    while (low < high).any():
        mid = (low + high + 1) // 2
        is_equal = _spans_equal(left, right, mid, backwards)
        low = np.where(is_equal, mid, low)
        high = np.where(is_equal, high, mid - 1)
    return low


def _prefix_suffix_similarity(left: PrefixHashes, right: PrefixHashes) -> np.ndarray:
    min_len, max_len = np.sort([left.lengths, right.lengths], axis=0)
    prefix_len = _longest_common_extension(
        _TextPositions(left, left.starts), _TextPositions(right, right.starts), min_len
    )
    suffix_len = _longest_common_extension(
        _TextPositions(left, left.ends),
        _TextPositions(right, right.ends),
        min_len - prefix_len,
        backwards=True,
    )
    return np.where(
        max_len > 0, (prefix_len + suffix_len) / np.maximum(max_len, 1), 1.0
    )
