"""Test phrase search and benchmark overlap against brute-force reference implementations."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from fragledger.llm import queries
from fragledger.llm.decontamination import find_contamination
from fragledger.llm.phrase_index import build_index, search
from tests.llm.corpus import (
    sort_rows,
    make_documents_df,
    make_edge_case_rows,
    read_sample_rows,
    with_conflicting_columns,
)


def tokenize(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def compute_expected_overlaps(docs, items, ngram_size):
    """Yield ``(doc_id, n_words, n_hit, item_ids)`` for each document."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        tokens = tokenize(text)
        for start in range(max(len(tokens) - ngram_size + 1, 1) if tokens else 0):
            ngram_index[tokens[start : start + ngram_size]].add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, text in docs:
        tokens, hit_positions, matched_ids = tokenize(text), set(), set()
        for start, length in (
            (s, n) for n in lengths for s in range(len(tokens) - n + 1)
        ):
            if item_ids := ngram_index.get(tokens[start : start + length]):
                hit_positions.update(range(start, start + length))
                matched_ids |= item_ids
        yield doc_id, len(tokens), len(hit_positions), sorted(
            map(str, matched_ids - {None})
        )


def find_phrase_matches(tokens, phrase, slop):
    for start in (n for n, token in enumerate(tokens) if token == phrase[0]):
        positions = iter(range(start, min(len(tokens), start + len(phrase) + slop)))
        matches = [
            next((n for n in positions if tokens[n] == word), None) for word in phrase
        ]
        if None not in matches:
            yield start, matches[-1]


@pytest.mark.parametrize(("slop", "broadcast_bytes"), [(0, 0), (2, 10**6)])
def test_search_finds_every_occurrence(spark, slop, broadcast_bytes):
    rng = random.Random(slop)
    docs = [
        (n, " ".join(rng.choices("aaabbcde", k=rng.randint(0, 40)))) for n in range(40)
    ]
    phrases = {tuple(rng.choices("aabcdez", k=rng.randint(1, 5))) for _ in range(40)}
    phrase_rows = [(list(phrase),) for phrase in phrases] * 2 + [(None,), ([],)]
    phrases_df = spark.createDataFrame(phrase_rows, "phrase ARRAY<STRING>")
    actual = search(
        build_index(make_documents_df(spark, docs)), phrases_df, slop, broadcast_bytes
    )
    assert sort_rows(
        (m.doc_id, tuple(m.phrase), m.start, m.end) for m in actual.collect()
    ) == sort_rows(
        (doc_id, phrase, *span)
        for doc_id, text in docs
        for phrase in phrases
        for span in find_phrase_matches(text.split(), phrase, slop)
    )


def test_find_contamination_handles_edge_cases(spark):
    items = [
        (9, "One two, three FOUR five"),
        (10, "two three four"),
        (10, "ÉCOLE straße"),
    ]
    items += [
        (None, "word"),
        (11, None),
        (12, "..."),
        (13, "école"),
        (14, "same"),
        (14, "same"),
    ]
    docs = make_edge_case_rows() + [
        (50, "ONE-two_three"),
        (None, "x two three four five five"),
    ]
    docs += [(51, "one two")]
    benchmark = spark.createDataFrame(items, "item_id LONG, text STRING")
    docs_df = with_conflicting_columns(
        make_documents_df(spark, docs), "doc", "spans", "n_words", "column0", "_key"
    )
    rows = find_contamination(
        docs_df, with_conflicting_columns(benchmark, "phrase"), window=3
    ).collect()
    actual = [(row.doc_id, row.n_words, row.n_hit, row.item_ids) for row in rows]
    assert sort_rows(actual) == sort_rows(compute_expected_overlaps(docs, items, 3))
    assert (None, 6, 4, ["10", "9"]) in actual
    assert all(
        row.contaminated == (row.n_hit > 0) and row.doc == "extra" for row in rows
    )


def test_benchmark_overlap_matches_brute_force_on_sample(spark, medium_dir):
    overlaps = compute_expected_overlaps(
        read_sample_rows(medium_dir), read_sample_rows(medium_dir, "benchmark"), 10
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, ids in overlaps
    ]
    assert any(row[-1] for row in expected)
    assert sort_rows(
        queries.benchmark_overlap(spark, medium_dir).collect()
    ) == sort_rows(expected)
