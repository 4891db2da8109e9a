"""Test corpus reports against their reference SQL on sample data and synthetic edge cases."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fragledger.llm import queries, queries_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, sort_rows

REPORTS = [
    (queries.repeated_passages, queries_sql.REPEATED_PASSAGES),
    (queries.jaccard_groups, queries_sql.JACCARD_GROUPS),
    (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP),
]


@pytest.fixture(scope="module")
def mixed_dir(small_dir, tmp_path_factory):
    """The sample data plus each edge-case text under a duplicated id, a second id and a null id."""
    data_dir = tmp_path_factory.mktemp("mixed")
    for name, id_column in (("documents", "doc_id"), ("benchmark", "item_id")):
        sample = pq.read_table(
            f"{small_dir}/{name}.parquet", columns=[id_column, "text"]
        )
        id_a, id_b = sample[id_column][:2].to_pylist()
        edge_cases = [
            {id_column: n, "text": text}
            for text in EDGE_CASE_TEXTS
            for n in (id_a, id_a, id_b, None)
        ]
        combined = pa.concat_tables(
            [sample, pa.Table.from_pylist(edge_cases, sample.schema)]
        )
        pq.write_table(combined, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    ("report", "sql"), REPORTS, ids=[report.__name__ for report, _ in REPORTS]
)
def test_report_matches_reference_sql(spark, mixed_dir, report, sql):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(f"{mixed_dir}/{name}.parquet").create_view(name)
    actual = report(spark, mixed_dir)
    expected = connection.sql(sql)
    assert actual.columns == expected.columns
    assert sort_rows(actual.collect()) == sort_rows(expected.fetchall())
