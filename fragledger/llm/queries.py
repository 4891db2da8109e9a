"""Predefined corpus reports. Each applies one operator to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fragledger.llm import bpe, tables
from fragledger.llm.decontamination import find_contamination
from fragledger.llm.language import fit_language_model, identify_language
from fragledger.llm.main_text import extract_main_text
from fragledger.llm.near_duplicates import near_duplicate_groups
from fragledger.llm.pii.surrogates import replace_personal_data
from fragledger.llm.repeats import remove_repeats
from fragledger.llm.token_counts import count_tokens
from fragledger.llm.token_files import read_token_files, write_token_files
from fragledger.llm.vocabularies import vocabulary_path
from fragledger.workspace import make_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
TOKEN_LIMIT = 512
END_ID = 2

_SURROGATE_KEY_CONF = "spark.fragledger.surrogate.secret"
_DEFAULT_SURROGATE_KEY = "public key for trial runs"


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter from training to measure accuracy."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = tables.documents(spark, data_dir).withColumn("held_out", held_out)
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context limit."""
    counts = count_tokens(
        tables.documents(spark, data_dir), vocabulary_path(TOKENIZER_FILE)
    )
    over_limit = F.col("n_tokens") > TOKEN_LIMIT
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 50+ bytes found in earlier documents and summarize the result per document."""
    return remove_repeats(tables.documents(spark, data_dir), min_bytes=50).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        _count("removed").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity >= 0.85 over four-word shingles."""
    groups = near_duplicate_groups(
        tables.documents(spark, data_dir), width=4, threshold=0.85
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    extracted = extract_main_text(tables.pages(spark, data_dir))
    n_chars = F.length("text").cast("long")
    return extracted.select("page_id", "url", "text", n_chars.alias("n_chars"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's BPE token ids and decoded bytes."""
    docs = tables.documents(spark, data_dir)
    return bpe.encode(docs, vocabulary_path(RANKS_FILE), round_trip=True).select(
        "doc_id",
        _count("ids").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text and its replacement spans."""
    pseudonymized = replace_personal_data(
        tables.documents(spark, data_dir), get_surrogate_key(spark)
    )
    return pseudonymized.select("doc_id", "text", "n_replaced", "replacements")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, and read back each document's offset and checksum."""
    docs = tables.documents(spark, data_dir)
    output_dir = make_scratch_path(spark, "tokens")
    write_token_files(docs, output_dir, vocabulary_path(TOKENIZER_FILE), END_ID)
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("packed_ids").alias("ids_crc32")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contaminated word count and matching benchmark items, by 10-grams."""
    docs = tables.documents(spark, data_dir)
    items = tables.benchmark(spark, data_dir)
    return find_contamination(docs, items, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        _count("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's surrogate key. The default is public and allows dictionary attacks."""
    return spark.conf.get(_SURROGATE_KEY_CONF, _DEFAULT_SURROGATE_KEY)


def _count(array_column: str) -> Column:
    return F.size(array_column).cast("long")
