"""Locate and load tokenizer files. Jobs read them once and broadcast them."""

import base64
import os
import re
from codecs import charmap_decode
from itertools import count
from pathlib import Path

import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from fragledger.llm.segments import is_one_word, segment_texts


def vocabulary_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


def load_ranks(path: str) -> dict[bytes, int]:
    """Load token ranks from a file with one base64-encoded token and its rank per line."""
    lines = filter(None, Path(path).read_bytes().splitlines())
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer from a JSON file, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class PreTokenizer:
    """Splits texts into pre-tokens for a tokenizer's model.

    ``cut`` indicates whether texts can safely be split into segments first.
    """

    def __init__(self, tokenizer: Tokenizer):
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self.cut = _splits_at_segments(tokenizer)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._added = re.compile(
            "|".join(re.escape(token.content) for token in added_tokens) or "(?!)"
        )
        self._byte_letters = _byte_letters()

    def split(self, text: str) -> list[str] | None:
        """Return the pre-tokens, or None if an added token requires the full tokenizer pipeline."""
        normalized = self._normalizer.normalize_str(text) if self._normalizer else text
        if (
            self._added.search(text)
            or normalized is not text
            and self._added.search(normalized)
        ):
            return None
        if self.cut and is_one_word(text):
            return [charmap_decode(text.encode(), "strict", self._byte_letters)[0]]
        if self._splitter is None:
            return [normalized]
        return [piece for piece, _ in self._splitter.pre_tokenize_str(normalized)]


def _byte_letters() -> str:
    """Return the byte-to-Unicode table: visible bytes map to themselves, others to U+0100 and up."""
    substitutes = map(chr, count(256))
    return "".join(
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    )


def _splits_at_segments(tokenizer: Tokenizer) -> bool:
    """Return whether tokenizing by segment is guaranteed to match tokenizing the whole text."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    probe_texts = [
        prefix + token.content for token in added_tokens for prefix in ("a", "  ")
    ]
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and len(segment_texts(pa.array(probe_texts, pa.string())).index)
        == len(probe_texts)
    )
