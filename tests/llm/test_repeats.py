"""Tests for repeated-passage removal against a brute-force reference."""

import hashlib
import random
import re
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fragledger.llm import queries
from fragledger.llm.repeats import remove_repeats
from fragledger.llm.suffix_arrays import longest_previous_factors, previous_smaller
from tests.llm.corpus import (
    sort_rows,
    make_documents_df,
    make_edge_case_rows,
    read_sample_rows,
    with_conflicting_columns,
    words,
)


def compute_expected_repeats(rows, min_length):
    """Yield the expected (doc_id, n_bytes, removed spans, retained bytes) for each row."""
    docs = [
        (doc_id, 2**63 if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_seen_rank = {}
    for _, rank, data in sorted(docs, key=lambda doc: doc[1]):
        for start in range(len(data) - min_length + 1):
            first_seen_rank.setdefault(data[start : start + min_length], rank)
    for doc_id, rank, data in docs:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if first_seen_rank[data[start : start + min_length]] < rank:
                removal_mask[start : start + min_length] = b"\1" * min_length
        spans = [
            (run.start(), len(run[0])) for run in re.finditer(b"\1+", removal_mask)
        ]
        yield doc_id, len(data), spans, bytes(
            b for b, is_removed in zip(data, removal_mask) if not is_removed
        )


def make_repeated_passage_corpus():
    """Build documents that share passages of varying length, including one common to most."""
    rng = random.Random(2)
    source = " ".join(words(rng, 400))
    common_passage = " ".join(words(rng, 15))
    rows = []
    for doc_id in rng.sample(range(100, 400), 150):
        spans = [
            (rng.randrange(len(source)), rng.randint(5, 90))
            for _ in range(rng.randint(0, 4))
        ]
        parts = [source[start : start + size] for start, size in spans] + words(rng, 3)
        parts += [common_passage] * rng.randint(0, 2)
        rows.append((doc_id, "".join(rng.sample(parts, len(parts)))))
    rows += [(500 + n, "ab" * 40 + "a" * (45 + n)) for n in range(10)]
    duplicate_text = " ".join(words(rng, 30))
    return rows + [
        (600, duplicate_text),
        (600, duplicate_text),
        (None, source),
        (None, source),
        *make_edge_case_rows(),
    ]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 6), max_size=70))
def test_previous_smaller_returns_nearest_index(values):
    expected = [
        max((j for j in range(i) if values[j] < v), default=-1)
        for i, v in enumerate(values)
    ]
    assert previous_smaller(np.array(values, np.int64)).tolist() == expected


@settings(max_examples=100, deadline=None)
@given(st.text("ab\0", min_size=6, max_size=50))
def test_factors_are_longest_matches_in_earlier_documents(text):
    starts = np.arange(len(text) - 5)
    prefixes = [text[start : start + 6] for start in starts]
    expected = [
        max(
            (
                len(commonprefix([prefix, earlier]))
                for earlier in prefixes[: n // 4 * 4]
            ),
            default=0,
        )
        for n, prefix in enumerate(prefixes)
    ]
    data = np.frombuffer(text.encode(), np.uint8)
    assert longest_previous_factors(data, starts, starts // 4, 6).tolist() == expected


@pytest.mark.parametrize(("length", "frequent"), [(50, 10**6), (50, 5), (9, 40)])
def test_removes_repeats_and_keeps_first_occurrence(spark, length, frequent):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, make_repeated_passage_corpus()),
        "block",
        "kept",
        "text_hash",
    )
    result = remove_repeats(
        docs_df, length, block_bytes=50_000, frequent=frequent
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), row.kept)
        for row in result
    ]
    assert sort_rows(actual) == sort_rows(
        compute_expected_repeats(make_repeated_passage_corpus(), length)
    )


def test_report_matches_brute_force_and_shuffles_texts_once(spark, small_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in compute_expected_repeats(
            read_sample_rows(small_dir), 50
        )
    ]
    report_df = queries.repeated_passages(spark, small_dir)
    assert sort_rows(report_df.collect()) == sort_rows(expected)
    assert (
        report_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ReusedExchange")
        == 2
    )
