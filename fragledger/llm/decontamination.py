"""Detect benchmark contamination in a training corpus using only built-in DataFrame functions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fragledger.llm.frames import columns_except, document_key, freeing_shuffles
from fragledger.llm.phrase_index import build_index, search, word_count, words
from fragledger.operators.joins import look_up
from fragledger.workspace import discard

_OUTPUT_COLUMNS = ("n_words", "n_hit", "spans", "item_ids", "contaminated")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Annotate each document with the ``benchmark`` items (``item_id``, ``text``) it overlaps.

    Searches for each item's n-grams of ``window`` words, or the whole item if it is shorter,
    allowing up to ``slop`` intervening words. Adds ``n_words``, ``spans`` (word spans of all
    matches), ``n_hit`` (number of words they cover), ``item_ids`` (sorted, as strings) and
    ``contaminated``.

    Texts are searched without truncation, and null text has no words. Duplicate rows and rows with
    duplicate or null ids are each matched on their own text. Item ids are deduplicated, and items
    with a null id still match. If the benchmark is empty, no document is contaminated.
    """
    ngrams = _extract_benchmark_ngrams(benchmark, window)
    with freeing_shuffles(docs.sparkSession):
        index = build_index(docs, benchmark.select(F.explode(words()).alias("term")))
        matches = search(index, ngrams, slop)
    discard(index.postings)

    matches_by_doc = (
        matches.join(ngrams, "phrase")
        .groupBy("doc_id", "doc")
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    passthrough_cols = columns_except(docs, _OUTPUT_COLUMNS)
    keyed_docs = docs.select(
        "doc_id",
        document_key().alias("doc"),
        word_count().alias("n_words"),
        *(F.col(name).alias(f"column{i}") for i, name in enumerate(passthrough_cols)),
    )
    spans = F.coalesce("spans", F.array())
    hit_positions = F.array_distinct(
        F.flatten(F.transform(spans, lambda s: F.sequence(s.start, s.end)))
    )
    return (
        look_up(keyed_docs, matches_by_doc, ["doc_id", "doc"], "left")
        .select(
            *(f"column{i}" for i in range(len(passthrough_cols))),
            "n_words",
            F.size(hit_positions).cast("long"),
            spans,
            F.coalesce("item_ids", F.array()),
            F.col("spans").isNotNull(),
        )
        .toDF(*docs.select(*passthrough_cols).columns, *_OUTPUT_COLUMNS)
    )


def _extract_benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return each benchmark item's distinct word n-grams as ``phrase``."""
    items = benchmark.select(F.col("item_id").cast("string"), words().alias("words"))
    start_positions = F.sequence(
        F.lit(1), F.greatest(F.size("words") - ngram_size + 1, F.lit(1))
    )
    return (
        items.withColumn("first", F.explode(start_positions))
        .select("item_id", F.slice("words", "first", ngram_size).alias("phrase"))
        .distinct()
    )
