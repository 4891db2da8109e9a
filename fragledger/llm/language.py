"""Language identification using a string kernel.

The blended-spectrum presence kernel counts the character n-grams, up to a maximum length, that two
texts share, normalized so that self-similarity is 1. A one-vs-rest ridge regression is fitted for
each language in the span of a few landmark texts (the Nyström method).

With presence matrices X for texts and L for landmarks, the outputs are (X Lᵀ) A. The model stores
Lᵀ A, so scoring a batch takes one matrix product regardless of the number of landmarks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fragledger.llm.arrays import (
    iter_chunks,
    flatten_code_points,
    lists,
    sizes_to_offsets,
    find_run_starts,
)
from fragledger.llm.frames import text_or_empty
from fragledger.llm.workers import with_computed_columns
from fragledger.workspace import discard, materialize

UNDETERMINED = "und"

# N-grams are hashed into this many bits, which bounds the model size.
_GRAM_BITS = 20
_GRAM_MULTIPLIER = np.uint32(0x9E3779B1)
_MAX_LANGUAGES = 1000
_FIT_TASKS = 8
_BATCH_BYTES, _BATCH_ROWS = 2**18, 64
_BLOCK_GRAMS = 4096
_SPACE = ord(" ")


@dataclass(frozen=True)
class NgramVocabulary:
    """The landmarks' n-grams of 1 to ``longest`` characters; only these add to the kernel."""

    longest: int
    grams: np.ndarray

    def presence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalized text-by-n-gram presence matrix and distinct n-gram count per text."""
        rows, ngrams = _distinct_grams(texts, self.longest)
        counts = np.bincount(rows, minlength=len(texts))
        matrix = np.zeros((len(texts), len(self.grams) + 1), np.float32)
        matrix[rows, self._columns[ngrams]] = np.repeat(
            np.maximum(counts, 1) ** -0.5, counts
        )
        return matrix[:, :-1], counts

    @cached_property
    def _columns(self) -> np.ndarray:
        columns = np.full(2**_GRAM_BITS, len(self.grams), np.int32)
        columns[self.grams] = np.arange(len(self.grams))
        return columns


@dataclass(frozen=True)
class LanguageModel:
    """Linear classifier whose ``weights`` have one row per n-gram and one column per language."""

    languages: tuple[str, ...]
    spectrum: NgramVocabulary
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted language and its fraction of the total positive output."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        presence, ngram_counts = self.spectrum.presence(texts)
        outputs = (presence @ self.weights).astype(np.float64)
        positive_outputs = np.maximum(outputs, 0)
        scores = positive_outputs.max(axis=1) / np.maximum(
            positive_outputs.sum(axis=1), 1e-12
        )
        predictions = np.array(self.languages, object)[outputs.argmax(axis=1)]
        return np.where(ngram_counts > 0, predictions, UNDETERMINED), scores.round(4)


def fit_language_model(
    labelled_docs: DataFrame,
    max_samples: int = 8000,
    num_landmarks: int = 384,
    max_ngram_size: int = 4,
    ridge_alpha: float = 0.05,
) -> LanguageModel:
    """Fit a classifier on the ``text`` and ``lang`` of at most ``max_samples`` distinct rows.

    Rows are sampled by text hash, stratified with an equal quota per language. Rows with a null
    label or no letters are dropped; if none remain, the model has no languages.
    """
    sample = _balanced_sample(labelled_docs, max_samples)
    languages = tuple(
        sorted(row.lang for row in sample.select("lang").distinct().collect())
    )
    vocab = NgramVocabulary(max_ngram_size, np.zeros(0, np.int32))
    weights = np.zeros((0, 0), np.float32)
    if languages:
        landmarks = sample.orderBy("priority", "lang").limit(num_landmarks)
        basis = _LandmarkMatrix(
            _collect_grams(landmarks, max_ngram_size), max_ngram_size
        )
        moments = _kernel_moments(sample, basis, languages)
        vocab = basis.spectrum
        weights = basis.gram_weights(_solve_ridge(basis, moments, ridge_alpha))
    discard(sample)
    return LanguageModel(languages, vocab, weights)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, based only on each row's full text.

    Null text and text without letters are labelled ``und`` with score 0, as is every text if the
    model has no languages. Ties go to the language that sorts first. Rows are scored independently,
    so duplicate rows, null ids and empty DataFrames need no special handling.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_computed_columns(
        docs,
        text_or_empty(),
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred STRING, score DOUBLE",
        _BATCH_BYTES,
        _BATCH_ROWS,
    )


class _LandmarkMatrix:
    """Bit-packed landmark presence matrix, unpacked one block of n-grams at a time."""

    def __init__(self, ngram_sets: list[np.ndarray], max_ngram_size: int):
        self.count = len(ngram_sets)
        self.spectrum = NgramVocabulary(
            max_ngram_size, np.unique(np.concatenate(ngram_sets))
        )
        self._scales = np.array(
            [max(len(ngrams), 1) ** -0.5 for ngrams in ngram_sets], np.float32
        )
        self._bits = np.zeros((len(self.spectrum.grams), -(-self.count // 8)), np.uint8)
        for i, ngrams in enumerate(ngram_sets):
            vocab_indices = np.searchsorted(self.spectrum.grams, ngrams)
            self._bits[vocab_indices, i // 8] |= 128 >> i % 8

    def kernel(self, texts: pa.Array) -> np.ndarray:
        presence, _ = self.spectrum.presence(texts)
        return sum(
            presence[:, vocab_slice] @ block for vocab_slice, block in self._blocks()
        )

    def own_kernel(self) -> np.ndarray:
        return sum(block.T.astype(np.float64) @ block for _, block in self._blocks())

    def gram_weights(self, coefficients: np.ndarray) -> np.ndarray:
        return np.vstack(
            [block @ coefficients for _, block in self._blocks()], dtype=np.float32
        )

    def _blocks(self) -> Iterator[tuple[slice, np.ndarray]]:
        for start in range(0, len(self._bits), _BLOCK_GRAMS):
            vocab_slice = slice(start, start + _BLOCK_GRAMS)
            yield vocab_slice, np.unpackbits(
                self._bits[vocab_slice], axis=1, count=self.count
            ) * self._scales


def _balanced_sample(labelled_docs: DataFrame, limit: int) -> DataFrame:
    docs = labelled_docs.select(
        text_or_empty().alias("text"), F.col("lang").cast("string")
    ).dropna()
    text_hash = F.xxhash64("text")
    counts = dict(
        docs.groupBy("lang")
        .agg(F.approx_count_distinct(text_hash))
        .take(_MAX_LANGUAGES + 1)
    )
    if len(counts) > _MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {_MAX_LANGUAGES} values; is it a language column?"
        )
    count_by_lang = F.map_from_arrays(F.lit(list(counts)), F.lit(list(counts.values())))
    # About n texts of each language get a priority below n.
    priority = (text_hash / 2.0**64 + 0.5) * count_by_lang.cast("MAP<STRING, LONG>")[
        F.col("lang")
    ]
    return materialize(
        docs.withColumn("priority", priority)
        .filter(
            (F.col("priority") <= limit / max(len(counts), 1))
            & F.col("text").rlike(r"\p{L}")
        )
        .distinct()
        .orderBy("priority", "lang")
        .limit(limit)
        .repartition(_FIT_TASKS)
    )


def _collect_grams(landmarks: DataFrame, max_ngram_size: int) -> list[np.ndarray]:
    def extract_ngrams(texts: pa.Array) -> list[pa.Array]:
        rows, ngrams = _distinct_grams(texts, max_ngram_size)
        return [
            lists(
                ngrams.astype(np.int32),
                sizes_to_offsets(np.bincount(rows, minlength=len(texts))),
            )
        ]

    landmark_ngrams = with_computed_columns(
        landmarks,
        F.col("text"),
        extract_ngrams,
        "grams ARRAY<INT>",
        _BATCH_BYTES,
        _BATCH_ROWS,
    )
    return [
        np.array(row.grams, np.int32)
        for row in landmark_ngrams.select("grams").collect()
    ]


def _kernel_moments(
    sample: DataFrame, basis: _LandmarkMatrix, languages: tuple[str, ...]
) -> np.ndarray:
    """Compute Kᵀ [K Y] for the sample-by-landmark kernel matrix K and one-hot labels Y."""
    broadcast_basis = sample.sparkSession.sparkContext.broadcast(basis)
    shape = basis.count, basis.count + len(languages)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for chunk in iter_chunks(batch, _BATCH_BYTES, _BATCH_ROWS):
                kernel = broadcast_basis.value.kernel(chunk["text"]).astype(np.float64)
                labels = np.asarray(chunk["lang"])[:, None] == np.array(
                    languages, object
                )
                total += kernel.T @ np.hstack([kernel, labels])
        yield pa.record_batch({"total": [total.tobytes()]})

    partial_sums = (
        sample.coalesce(_FIT_TASKS).mapInArrow(sum_partition, "total BINARY").collect()
    )
    return sum(np.frombuffer(row.total).reshape(shape) for row in partial_sums)


def _solve_ridge(
    basis: _LandmarkMatrix, moments: np.ndarray, ridge_alpha: float
) -> np.ndarray:
    """Solve ridge regression on Nyström features for the landmark-by-language coefficients."""
    eigenvalues, eigenvectors = np.linalg.eigh(basis.own_kernel())
    above_tolerance = eigenvalues > 1e-8 * eigenvalues[-1]
    projection = eigenvectors[:, above_tolerance] / np.sqrt(
        eigenvalues[above_tolerance]
    )
    kernel_moments, label_moments = np.hsplit(projection.T @ moments, [basis.count])
    penalty = ridge_alpha * np.eye(len(kernel_moments))
    return projection @ np.linalg.solve(
        kernel_moments @ projection + penalty, label_moments
    )


def _distinct_grams(
    texts: pa.Array, max_ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (row index, n-gram hash) pairs as two arrays.

    Text is lowercased, and each run of non-letters is replaced with a single space.
    """
    code_points, offsets = flatten_code_points(
        [f" {text.lower()} " for text in texts.to_pylist()]
    )
    is_letter = _build_letter_mask()[code_points]
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = True
    code_points = np.where(is_letter, code_points, _SPACE)[keep_mask]
    row_bits = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << _GRAM_BITS, np.diff(offsets)
    )[keep_mask]

    keys = []
    hashes = np.zeros(len(code_points), np.uint32)
    for shift in range(min(max_ngram_size, len(code_points))):
        count = len(code_points) - shift
        hashes = hashes[:count]
        hashes = ((hashes ^ (hashes >> 15)) + code_points[shift:]) * _GRAM_MULTIPLIER
        is_valid = (
            row_bits[:count] == row_bits[shift:] if shift else code_points != _SPACE
        )
        keys.append((row_bits[:count] | (hashes >> (32 - _GRAM_BITS)))[is_valid])
    keys = np.sort(np.concatenate(keys))
    keys = keys[find_run_starts(keys)]
    return keys >> _GRAM_BITS, keys & (2**_GRAM_BITS - 1)


@cache
def _build_letter_mask() -> np.ndarray:
    return np.char.isalpha(np.arange(0x110000, dtype=np.uint32).view("U1"))
