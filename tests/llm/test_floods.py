"""Test skewed corpora dominated by duplicate (id, text) rows. All texts are synthetic."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from fragledger.llm.blocks import MESSAGE_HEADER_SCHEMA, DocumentBlocks
from fragledger.llm.decontamination import find_contamination
from fragledger.llm.near_duplicates import near_duplicate_groups
from fragledger.llm.phrase_index import build_index
from fragledger.llm.repeats import remove_repeats
from fragledger.workspace import materialize
from tests.llm.corpus import make_documents_df, words

TEXT, OTHER = (" ".join(words(random.Random(seed), 100)) for seed in (1, 2))
DUPLICATE_COUNTS = {(5, TEXT): 2001, (None, None): 5003, (9, TEXT): 2, (7, OTHER): 1}


@pytest.fixture(scope="module")
def docs(spark):
    return materialize(
        make_documents_df(spark, list(Counter(DUPLICATE_COUNTS).elements()))
    )


def count_row_occurrences(df, *columns):
    return Counter(map(tuple, df.select(*columns).collect()))


def test_skewed_rows_are_distributed_across_blocks(spark, docs):
    def measure_block(block, _):
        return pa.table({"rows": [len(block.docs)], "size": [block.docs.nbytes]})

    empty_messages = spark.createDataFrame([], MESSAGE_HEADER_SCHEMA)
    blocks = (
        DocumentBlocks(docs, 100_000)
        .deliver(empty_messages, measure_block, "rows LONG, size LONG")
        .collect()
    )
    assert sum(block.rows for block in blocks) == sum(DUPLICATE_COUNTS.values())
    assert max(block.size for block in blocks) < 200_000


def test_repeat_removal_and_grouping_preserve_duplicate_rows(docs):
    assert count_row_occurrences(remove_repeats(docs), "doc_id", "kept") == {
        (5, TEXT.encode()): 2001,
        (None, b""): 5003,
        (9, b""): 2,
        (7, OTHER.encode()): 1,
    }
    groups = count_row_occurrences(
        near_duplicate_groups(docs), "doc_id", "component_id"
    )
    assert groups == {(5, 5): 2001, (None, None): 5003, (9, 5): 2, (7, 7): 1}


def test_duplicates_are_indexed_once_and_all_checked_for_contamination(spark, docs):
    assert build_index(docs).postings.count() == 4 * 100
    benchmark = spark.createDataFrame([(1, TEXT)], "item_id LONG, text STRING")
    hits = count_row_occurrences(find_contamination(docs, benchmark), "doc_id", "n_hit")
    assert hits == {(5, 100): 2001, (None, 0): 5003, (9, 100): 2, (7, 0): 1}
