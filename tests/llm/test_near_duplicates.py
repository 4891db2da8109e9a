"""Tests for the Jaccard join and near-duplicate groups against an all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from fragledger.llm import queries
from fragledger.llm.components import find_component_roots
from fragledger.llm.near_duplicates import (
    drop_near_duplicates,
    jaccard_join,
    near_duplicate_groups,
)
from fragledger.llm.part_enum import PartEnum
from fragledger.llm.shingles import ShingleSets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_rows,
    make_documents_df,
    read_sample_rows,
    with_conflicting_columns,
    words,
)


def shingles(text, width):
    tokens = (text or "").encode().lower().split()
    starts = range(max(len(tokens) - width + 1, 1) if tokens else 0)
    return frozenset(tuple(tokens[start : start + width]) for start in starts)


def links(shingle_sets, threshold_percent):
    return [
        (i, j)
        for (i, left), (j, right) in combinations(sorted(shingle_sets.items()), 2)
        if left and 100 * len(left & right) >= threshold_percent * len(left | right)
    ]


def groups(rows, width, threshold_percent):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for i, j in links(shingle_sets, threshold_percent):
        merged = components[i] | components[j]
        components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingle_sets[doc_id]), min(components[doc_id]))
        for doc_id in shingle_sets
    ]


def make_near_duplicate_corpus():
    """Build a corpus of near duplicates around the similarity threshold.

    Also includes a chain of overlapping texts, exact duplicates, boilerplate and edge cases.
    """
    rng = random.Random(3)
    texts = [*EDGE_CASE_TEXTS, "A", "a b", "A\tB ", "É", "é", "a b c d", "a b c"]
    for size, num_copies in [(8, 10), (30, 25), (100, 120), (900, 6), (20_000, 2)]:
        original = words(rng, size)
        for _ in range(num_copies):
            variant = original[: size - rng.randint(0, size // 10 + 1)]
            for _ in range(rng.randint(0, 1 + size // 60)):
                variant[rng.randrange(len(variant))] = rng.choice(["x", "y"])
            texts.append(" ".join(variant))
    chain_words = words(rng, 400)
    footer = words(rng, 25)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 7)]
    texts += [" ".join(words(rng, rng.randint(0, 12)) + footer) for _ in range(40)]
    texts += texts[40:42] * 15
    return list(zip(rng.sample(range(-50, 5000), len(texts)), texts))


@pytest.mark.parametrize("percent", [50, 80, 85, 100])
def test_similar_sets_share_required_signature_at_every_size(percent):
    rng = np.random.default_rng(percent)
    shingle_sets = []
    for union_size in range(1, 400):
        hashes = rng.integers(0, 2**64, union_size, np.uint64)
        hamming_distance = union_size * (100 - percent) // 100
        num_right_only = rng.integers(0, hamming_distance + 1)
        shingle_sets += [
            hashes[num_right_only:],
            hashes[: union_size - hamming_distance + num_right_only],
        ]
    signatures = PartEnum(Fraction(percent, 100)).sign(
        ShingleSets(
            np.concatenate(shingle_sets), np.array(list(map(len, shingle_sets)))
        )
    )
    _, inverse, counts = np.unique(
        signatures.values, return_inverse=True, return_counts=True
    )
    for extra_counts in (0, rng.integers(0, 4, len(counts))):
        required = signatures.needed((counts + extra_counts)[inverse])
        values = signatures.values[required]
        set_ids = signatures.holders()[required]
        for left_id in range(0, len(shingle_sets), 2):
            assert np.intersect1d(
                values[set_ids == left_id], values[set_ids == left_id + 1]
            ).size


def test_shared_footer_signatures_are_pruned():
    rng = np.random.default_rng(0)
    footer = rng.integers(0, 2**64, 30, np.uint64)
    shingle_sets = [
        np.append(footer, rng.integers(0, 2**64, 70, np.uint64)) for _ in range(2000)
    ]
    signatures = PartEnum(Fraction(4, 5)).sign(
        ShingleSets(np.concatenate(shingle_sets), np.full(2000, 100))
    )
    _, inverse, counts = np.unique(
        signatures.values, return_inverse=True, return_counts=True
    )
    assert counts.max() > 100 and len(signatures.needed(counts[inverse])) < 10


@pytest.mark.parametrize(
    ("width", "percent", "tile_weight"), [(4, 85, 8000), (5, 80, 500_000)]
)
def test_groups_match_brute_force(spark, width, percent, tile_weight):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, make_near_duplicate_corpus()),
        "digest",
        "component_id",
        "block",
    )
    groups_df = near_duplicate_groups(docs_df, width, percent / 100, tile_weight)
    rows = groups_df.select("doc_id", "n_shingles", "component_id").collect()
    assert sort_rows(rows) == sort_rows(
        groups(make_near_duplicate_corpus(), width, percent)
    )


def test_jaccard_join_finds_all_similar_pairs(spark):
    shingle_sets = {
        doc_id: shingles(text, 4) for doc_id, text in make_near_duplicate_corpus()
    }
    canonical_ids = {
        i: (
            min(j for j in shingle_sets if shingle_sets[j] == doc_shingles)
            if doc_shingles
            else i
        )
        for i, doc_shingles in shingle_sets.items()
    }
    expected_pairs = links(shingle_sets, 85)
    members_df, pairs_df = jaccard_join(
        make_documents_df(spark, make_near_duplicate_corpus()),
        4,
        0.85,
        tile_weight=30_000,
    )
    assert sort_rows(members_df.collect()) == sort_rows(
        (
            i,
            len(shingle_sets[i]),
            canonical_ids[i],
            sum(i in pair for pair in expected_pairs),
        )
        for i in shingle_sets
    )
    assert sort_rows(pairs_df.collect()) == sort_rows(
        (
            i,
            j,
            len(shingle_sets[i] & shingle_sets[j])
            / len(shingle_sets[i] | shingle_sets[j]),
        )
        for i, j in expected_pairs
        if (canonical_ids[i], canonical_ids[j]) == (i, j)
    )


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    rows = [(1, "a b"), (1, "a b"), (2, "A B"), (None, "a b"), (None, "c")]
    rows += [(2, "d"), (3, None), (4, "")]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, rows), "key", "row")
    )
    expected = [(1, "a b"), (None, "c"), (2, "d"), (3, None), (4, "")]
    assert sort_rows(deduplicated_df.collect()) == sort_rows(
        (*row, "extra", "extra", "extra") for row in expected
    )


def test_long_chain_forms_one_connected_component(spark):
    edges_df = (
        spark.range(1, 600)
        .selectExpr("id AS node", "id - 1 AS root")
        .filter("node != 400")
    )
    expected = [(node, 400 * (node > 400)) for node in range(1, 600) if node != 400]
    assert sort_rows(find_component_roots(edges_df).collect()) == sort_rows(expected)


def test_report_matches_brute_force_on_sample_data(spark, small_dir):
    expected = groups(read_sample_rows(small_dir), 4, 85)
    assert sort_rows(queries.jaccard_groups(spark, small_dir).collect()) == sort_rows(
        expected
    )
