"""Exact token counts with a fast path for pre-tokens that encode to a single token.

A vocabulary string does not always encode to one token, since the merges may never produce it.
Every vocabulary string is therefore encoded once before the job starts. Pre-tokens known to encode
to a single token count as one; only the rest go through the merges.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from fragledger.llm.arrays import flatten_bytes, sizes_to_offsets
from fragledger.llm.frames import text_or_empty
from fragledger.llm.segments import CHUNK_BYTES, SegmentCache, segment_texts
from fragledger.llm.vocabularies import PreTokenizer, load_tokenizer
from fragledger.llm.workers import with_computed_columns


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` for each text, without truncation.

    Counts match the ``tokenizers`` library with ``add_special_tokens=False``; a special token
    appearing in a text counts as one. Both columns are 0 for a null or empty text. Rows are counted
    independently, so duplicate rows, null ids and empty tables need no special handling.
    """
    counter = docs.sparkSession.sparkContext.broadcast(
        TokenCounter(load_tokenizer(tokenizer_path))
    )

    def count_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return np.diff(flatten_bytes(texts)[1]), counter.value.count(texts)

    return with_computed_columns(
        docs, text_or_empty(), count_batch, "n_bytes LONG, n_tokens LONG", CHUNK_BYTES
    )


def find_single_token_strings(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the vocabulary strings that the model encodes as a single token in isolation."""
    tokenize = tokenizer.model.tokenize
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    word_suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
    candidates = {string.removesuffix(word_suffix) for string in vocabulary}
    return frozenset(string for string in candidates if len(tokenize(string)) == 1)


class TokenCounter:
    """Counts the tokens in batches of texts."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._whole = find_single_token_strings(tokenizer)
        self._splitter = PreTokenizer(tokenizer)
        self._cache: SegmentCache[int] = SegmentCache()

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        segments = segment_texts(texts, self._splitter.cut)
        counts = np.array(
            self._cache.look_up(segments.distinct, self._count_each), np.int64
        )
        return np.diff(sizes_to_offsets(counts[segments.index])[segments.offsets])

    def _count_each(self, segments: list[str]) -> list[int]:
        pre_tokenize = self._splitter.split
        single_tokens = self._whole
        tokenize = self._tokenizer.model.tokenize

        def count_segment_tokens(text: str) -> int:
            if (pieces := pre_tokenize(text)) is None:
                return len(self._tokenizer.encode(text, add_special_tokens=False))
            return sum(
                [
                    1 if piece in single_tokens else len(tokenize(piece))
                    for piece in pieces
                ]
            )

        return list(map(count_segment_tokens, segments))
