"""Convert raw documents to training tokens: filter, deduplicate, decontaminate, anonymise, encode.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Results are materialized as Parquet, so losing an executor never recomputes an earlier stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fragledger.llm import bpe, tables
from fragledger.llm.decontamination import find_contamination
from fragledger.llm.language import UNDETERMINED, fit_language_model, identify_language
from fragledger.llm.near_duplicates import drop_near_duplicates
from fragledger.llm.pii.surrogates import replace_personal_data
from fragledger.llm.queries import RANKS_FILE, get_surrogate_key
from fragledger.llm.vocabularies import vocabulary_path
from fragledger.session import build_session
from fragledger.workspace import discard, materialize, temporary_tables

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or has no known majority language.

    The model is trained on the input's ``lang`` column, so fully unlabelled input yields no rows.
    """
    predictions = identify_language(
        _mask_passthrough_columns(docs), fit_language_model(docs)
    )
    is_known = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return _restore_input_columns(predictions.filter(is_known), docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping the smallest id per cluster."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item."""
    flagged = find_contamination(
        _mask_passthrough_columns(docs), tables.benchmark(spark, sf_dir), window=10
    )
    return _restore_input_columns(flagged.filter("NOT contaminated"), docs)


def anonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars`` where the text changed."""
    anonymised = replace_personal_data(
        _mask_passthrough_columns(docs), get_surrogate_key(spark)
    )
    n_chars = F.when(F.col("n_replaced") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return _restore_input_columns(anonymised.withColumn("n_chars", n_chars), docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as BPE token ``ids`` and flag whether the round trip is lossless."""
    encoded = bpe.encode(docs, vocabulary_path(RANKS_FILE), round_trip=True)
    is_lossless = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    n_tokens = F.size("ids").cast("long")
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        "ids",
        n_tokens.alias("n_tokens"),
        is_lossless.alias("lossless"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("pii", anonymise),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = tables.documents(spark, sf_dir)
    for _, stage in STAGES:
        result = materialize(stage(spark, docs, sf_dir))
        discard(docs)
        docs = result
    return docs


def main() -> None:
    """Run the pipeline from the command line and clean up its temporary tables."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data", help="folder with the tables documents and benchmark")
    parser.add_argument("target", help="new folder for the encoded documents")
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    with temporary_tables(spark):
        run(spark, args.data).write.parquet(args.target)


def _mask_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Rename passthrough columns so that an operator's output columns cannot overwrite them."""
    used_cols = ("doc_id", "text", "n_chars")
    return docs.toDF(
        *(
            name if name in used_cols else f"kept{i}"
            for i, name in enumerate(docs.columns)
        )
    )


def _restore_input_columns(result: DataFrame, docs: DataFrame) -> DataFrame:
    return result.select(*_mask_passthrough_columns(docs).columns).toDF(*docs.columns)


if __name__ == "__main__":
    main()
