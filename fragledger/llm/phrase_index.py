"""A positional inverted index for exact phrase and proximity search, using only built-in functions.

Postings are a materialized table of term, document and position. A search shifts the postings of
each phrase's two rarest terms back by their offset in the phrase and intersects them, which leaves
few candidate start positions. Only those are verified against the document's words. Frequent terms
are never shuffled, and shuffles are partitioned by document, so no term becomes a hot key.
"""

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fragledger.llm.floods import collapse_heavy_duplicates
from fragledger.llm.frames import (
    BROADCAST_THRESHOLD_BYTES,
    LookupTable,
    text_or_empty,
    with_struct_fields,
)
from fragledger.operators.joins import look_up
from fragledger.workspace import discard, materialize

# A word is a run of anything but ASCII punctuation, control characters and whitespace. They are
# listed individually because Java uses a lookup table for those, but tests ranges sequentially.
_WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)
_MAX_PROBE_TERMS = 2
_WORD_OVERHEAD_BYTES = 16


def words() -> Column:
    """Tokenize ``text`` into words, lowercasing ASCII letters only."""
    text = text_or_empty()
    lowered = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return F.regexp_extract_all(lowered, F.lit(_WORD_PATTERN), 0)


def word_count() -> Column:
    """Count the words in ``text``."""
    return F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN)).cast("long")


class PhraseIndex(NamedTuple):
    """``postings`` has ``term``, ``doc`` and ``position``; ``docs`` has the indexed texts."""

    postings: DataFrame
    docs: DataFrame


def build_index(
    docs: DataFrame,
    vocabulary: DataFrame | None = None,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> PhraseIndex:
    """Build and materialize the postings for all documents; a null text has none.

    If the query terms are known in advance, pass them as ``vocabulary`` to index only those.
    Heavily duplicated rows are indexed once.
    """
    collapsed_docs = collapse_heavy_duplicates(docs).rows.drop("copies")
    postings = collapsed_docs.select(
        "doc", F.posexplode(words()).alias("position", "term")
    )
    if vocabulary is None:
        return PhraseIndex(materialize(postings), collapsed_docs)
    terms = LookupTable(
        vocabulary.select("term").distinct(), F.octet_length("term"), broadcast_bytes
    )
    filtered_postings = materialize(postings.join(terms.side, "term", "left_semi"))
    discard(terms.table)
    return PhraseIndex(filtered_postings, collapsed_docs)


def search(
    index: PhraseIndex,
    phrases: DataFrame,
    slop: int = 0,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Find every in-order occurrence of each ``phrase``, an array of words.

    Up to ``slop`` intervening words are allowed in total. Returns ``doc_id``, ``doc``, ``phrase``
    and the zero-based positions ``start`` and ``end`` of the first and last word, with the earliest
    end for each start. Null and empty phrases match nothing, and phrases are deduplicated.
    """
    distinct_phrases = phrases.select("phrase").filter(F.size("phrase") > 0).distinct()
    numbered_phrases = distinct_phrases.withColumn(
        "phrase_no", F.monotonically_increasing_id()
    )
    phrase_bytes = F.octet_length(
        F.array_join("phrase", "")
    ) + _WORD_OVERHEAD_BYTES * F.size("phrase")
    queries = LookupTable(numbered_phrases, phrase_bytes, broadcast_bytes)
    rarest_terms = _select_rarest_terms(index.postings, queries.table)
    probes = LookupTable(rarest_terms, F.octet_length("term"), broadcast_bytes)
    # Candidates grow with the corpus, so always join them to the texts with a shuffle.
    candidates = (
        _intersect_postings(index.postings, probes.side, slop)
        .join(queries.side, "phrase_no")
        .groupBy("doc")
        .agg(F.collect_list(F.struct("phrase", "start")).alias("candidates"))
    )
    candidate_docs = index.docs.join(candidates, "doc").dropDuplicates(
        ["doc", "doc_id"]
    )
    spans = F.transform(
        "candidates",
        lambda span: span.withField(
            "end", _find_phrase_end(span.phrase, span.start, slop)
        ),
    )
    matches = materialize(
        with_struct_fields(candidate_docs, F.struct(words()), ["words"]).select(
            "doc_id",
            "doc",
            F.inline(F.filter(spans, lambda span: span.end.isNotNull())),
        )
    )
    discard(queries.table, probes.table)
    return matches


def _select_rarest_terms(postings: DataFrame, phrases: DataFrame) -> DataFrame:
    """Select each phrase's rarest terms as probes, dropping phrases with an unindexed term."""
    terms = phrases.select(
        "phrase_no",
        F.least(F.size("phrase"), F.lit(_MAX_PROBE_TERMS)).alias("lists"),
        F.posexplode("phrase").alias("offset", "term"),
    )
    rarest_first = Window.partitionBy("phrase_no").orderBy(
        F.asc_nulls_first("count"), "offset"
    )
    return (
        look_up(terms, postings.groupBy("term").count(), ["term"], "left")
        .withColumn("rank", F.row_number().over(rarest_first))
        .withColumn("fewest", F.first("count").over(rarest_first))
        .filter("rank <= lists AND fewest > 0")
        .select(
            "term",
            "phrase_no",
            "offset",
            "lists",
            F.expr("shiftleft(1, rank) AS list_bit"),
        )
    )


def _intersect_postings(postings: DataFrame, probes: DataFrame, slop: int) -> DataFrame:
    """Intersect each phrase's offset-adjusted posting lists to get candidate start positions."""
    latest_start = F.col("position") - F.col("offset")
    earliest_start = latest_start - F.when(F.col("offset") > 0, slop).otherwise(0)
    return (
        postings.join(probes, "term", "left_semi")
        .repartition("doc")
        .join(probes, "term")
        .withColumn("start", F.explode(F.sequence(earliest_start, latest_start)))
        .groupBy("doc", "phrase_no", "start", "lists")
        .agg(F.bit_count(F.bit_or("list_bit")).alias("agreeing"))
        .filter("agreeing = lists AND start >= 0")
    )


def _find_phrase_end(phrase: Column, start: Column, slop: int) -> Column:
    """Return the end position of a match at ``start`` in the ``words`` column, or null if none."""

    def advance(state: Column, word: Column) -> Column:
        expected_word = F.get(phrase, state[0])
        next_state = F.array(
            state[0] + (word == expected_word).cast("int"), state[1] + 1
        )
        return F.when(expected_word.isNull(), state).otherwise(next_state)

    def finish(state: Column) -> Column:
        return F.when(state[0] == F.size(phrase), start + state[1] - 1)

    # The state is [phrase words matched, document words consumed].
    search_window = F.slice("words", start + 1, F.size(phrase) + slop)
    end = F.aggregate(search_window, F.array(F.lit(0), F.lit(0)), advance, finish)
    return F.when(F.get("words", start) == F.get(phrase, 0), end)
