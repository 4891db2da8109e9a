"""End-to-end tests for the corpus pipeline. The texts and the email address are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from fragledger.llm import bpe, queries, tables
from fragledger.llm.vocabularies import vocabulary_path
from fragledger.workspace import materialize
from tests.llm.corpus import with_conflicting_columns, words

REPORTS = [
    queries.language_id,
    queries.token_counts,
    queries.repeated_passages,
    queries.page_texts,
    queries.token_file_index,
    corpus_pipeline.run,
]


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(4)
    first_text, second_text, long_text, benchmark_text = (
        " ".join(words(rng, size)) for size in (80, 80, 30_000, 12)
    )
    texts = [
        first_text,
        None,
        "123 456",
        first_text + " more",
        first_text,
        f"{second_text} {benchmark_text}",
        long_text,
    ]
    texts += [f"{second_text[:200]} write to jo.doe@example.com today"]
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "xx",
            "source": None,
            "n_chars": len(text or ""),
        }
        for doc_id, text in enumerate(texts)
    ]
    pq.write_table(
        pa.Table.from_pylist(rows + rows[:1]), tmp_path / "documents.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )

    docs_df = with_conflicting_columns(
        tables.documents(spark, str(tmp_path)), "score", "spans", "n_replaced"
    )
    input_dtypes = docs_df.dtypes
    doc_ids_per_stage = []
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        doc_ids_per_stage.append(sorted(row.doc_id for row in docs_df.collect()))
        assert name == "bpe" or docs_df.dtypes == input_dtypes
    assert doc_ids_per_stage == [
        [0, 0, 3, 4, 5, 6, 7],
        [0, 5, 6, 7],
        [0, 6, 7],
        [0, 6, 7],
        [0, 6, 7],
    ]

    result = (
        bpe.decode(docs_df, vocabulary_path(queries.RANKS_FILE))
        .orderBy("doc_id")
        .collect()
    )
    assert all(row.lossless and row.n_tokens == len(row.ids) for row in result)
    decoded_first, decoded_long, redacted = (row.decoded.decode() for row in result)
    assert (decoded_first, decoded_long) == (first_text, long_text)
    assert (
        redacted.startswith(second_text[:200])
        and "@" in redacted
        and "jo.doe" not in redacted
    )


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.__name__)
def test_empty_tables_produce_empty_results(spark, small_dir, tmp_path, report):
    for name in ("documents", "pages", "benchmark"):
        empty_table = pq.read_schema(f"{small_dir}/{name}.parquet").empty_table()
        pq.write_table(empty_table, tmp_path / f"{name}.parquet")
    assert report(spark, str(tmp_path)).collect() == []
