"""Small test corpora and helpers. All texts here are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a",
    "\n\n \t",
    "12345 !!! ...",
    "it's  we'll've 'S ''s 'tis a.b,c",
    "trailing spaces  ",
    "word",
    "a  b  c 　\u0085d \x1c e \x00",
    "naïve café ÉCOLE straße İstanbul ǅ",
    "Привет, мир! Γειά σου 你好，世界 مرحبا ١٢٣ 😀👩‍👩‍👧 \U00010940࢏",
    "before<|endoftext|>after  <|endoftext|> \n<|endoftext|",
    "a" * 3000,
    "=" * 200 + " " * 200 + "x",
]


def words(rng: random.Random, count: int) -> list[str]:
    """Generate ``count`` random, mostly distinct words."""
    return [
        "".join(rng.choices("abcdefghijklmnopé", k=rng.randint(2, 8)))
        for _ in range(count)
    ]


def make_edge_case_rows() -> list[tuple]:
    """Build rows with edge-case texts, a very long text, and null, duplicate and extreme ids."""
    long_text = " ".join(words(random.Random(0), 60_000))
    text_cases = list(enumerate([*EDGE_CASE_TEXTS, long_text]))
    id_cases = [
        (None, "no id"),
        (3, "a"),
        (3, "same id"),
        (-(2**62), "low"),
        (2**62, "high"),
    ]
    return text_cases + id_cases


def make_documents_df(spark, rows, num_partitions: int = 3):
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(num_partitions)


def with_conflicting_columns(df, *names: str):
    """Add columns whose names collide with an operator's own, plus one that needs quoting."""
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in (*names, "odd.`name"))
    )


def read_sample_rows(
    data_dir: str, table: str = "documents", *columns: str
) -> list[tuple]:
    """Read the given columns of a sample table as tuples, defaulting to the first two."""
    data = pq.read_table(f"{data_dir}/{table}.parquet")
    return list(zip(*data.select(columns or (0, 1)).to_pydict().values()))


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)
