"""Test prefix hashing against direct character comparison."""

import random
from os.path import commonprefix

from fragledger.llm.fingerprints import (
    with_common_extensions,
    compare_texts,
    fingerprint,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)


def compute_similarity(left, right):
    prefix_len = len(commonprefix([left, right]))
    suffix_len = len(commonprefix([left[prefix_len:][::-1], right[prefix_len:][::-1]]))
    return (
        (prefix_len + suffix_len) / max(len(left), len(right)) if left or right else 1
    )


def test_fingerprints_match_iff_texts_are_equal(spark):
    rows = make_edge_case_rows() * 2 + [
        (0, "\x00"),
        (0, "\x00\x00"),
        (0, "ab"),
        (0, "ba"),
    ]
    result = fingerprint(
        with_conflicting_columns(make_documents_df(spark, rows), "fingerprint")
    ).collect()
    pairs = {(row.text or "", row.fingerprint) for row in result}
    assert len(result) == len(rows)
    assert len(pairs) == len(dict(pairs)) == len({text_hash for _, text_hash in pairs})


def test_similarity_is_common_prefix_and_suffix_ratio(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 1500 + "b" + "a" * 1000,
        "wörd",
        "words",
        "x" * 2_000_000 + "d",
    ]
    pairs = [(left, right) for left in texts[:-1] for right in texts[:-1]] + [
        (texts[-1], "xxd")
    ]
    docs = spark.createDataFrame(pairs, "text STRING, rival STRING")
    for row in compare_texts(docs, {"other": "rival"}).collect():
        assert row.near_other == compute_similarity(row.text or "", row.rival or "")
        assert (row.near_other == 1) == (row.fingerprint == row.other_fingerprint)


def test_common_extensions_at_arbitrary_offsets(spark):
    def compute_extension(text, other, start, other_start):
        if None in (text, other, start, other_start) or min(start, other_start) < 0:
            return 0
        return len(commonprefix([text[start:], other[other_start:]]))

    rng = random.Random(1)
    probes = [(rng.randint(-1, 42), rng.randint(-1, 42)) for _ in range(60)] + [
        (None, 0)
    ]
    texts = [
        "".join(rng.choices("aaaa😀", k=rng.randint(0, 40))) for _ in range(20)
    ] + [None]
    rows = [(left, right, probes) for left, right in zip(texts, texts[1:])] + [
        ("a", "a", None)
    ]
    schema = (
        "text STRING, other STRING, probes ARRAY<STRUCT<start: INT, other_start: INT>>"
    )
    for row in with_common_extensions(spark.createDataFrame(rows, schema)).collect():
        assert row.extensions == [
            compute_extension(row.text, row.other, *probe) for probe in row.probes or ()
        ]
