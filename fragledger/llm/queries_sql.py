"""Brute-force DuckDB reference queries for cross-checking some corpus reports on samples."""

import string

_LOWERCASE_TEXT = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"

# Bytes are represented as pairs of hex digits. Texts are split into overlapping chunks first,
# because the cost of substr is linear in its offset.
REPEATED_PASSAGES = """
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, rank() OVER (ORDER BY doc_id NULLS LAST) AS place,
        doc_id, hex(encode(coalesce(text, ''))) AS digits, strlen(coalesce(text, '')) AS n_bytes
    FROM documents),
pieces AS MATERIALIZED (
    SELECT row_no, place, base, substr(digits, 2 * base + 1, 2 * (256 + 49)) AS piece
    FROM (SELECT *, unnest(range(0, n_bytes - 49, 256)) AS base FROM docs)),
repeated AS (
    SELECT row_no, base + shift AS start
    FROM (SELECT *, unnest(range(strlen(piece) // 2 - 49)) AS shift FROM pieces)
    QUALIFY place > min(place) OVER (PARTITION BY substr(piece, 2 * shift + 1, 100))),
kept AS (
    SELECT row_no, lag(start + 50, 1, 0) OVER in_text AS low, start AS high
    FROM (SELECT * FROM repeated UNION ALL SELECT row_no, n_bytes FROM docs)
    WINDOW in_text AS (PARTITION BY row_no ORDER BY start)
    QUALIFY low = 0 OR low < high)
SELECT doc_id, n_bytes, (n_bytes - sum(high - low))::BIGINT AS n_removed,
    count(*) FILTER (high < n_bytes) AS n_spans,
    sha256(unhex(string_agg(substr(digits, 2 * low + 1, 2 * (high - low)), '' ORDER BY high)))
        AS kept_sha256
FROM docs JOIN kept USING (row_no)
GROUP BY row_no, doc_id, n_bytes
"""


def _word_ngrams_sql(table: str, width: int) -> str:
    """Build a subquery with the n-gram (``run``) at each position (``start``) of ``words``."""
    lead_exprs = ", ".join(
        f"lead(word, {offset}) OVER in_text" for offset in range(width)
    )
    return f"""(
    SELECT row_no, n_words, start, [{lead_exprs}] AS run
    FROM (
        SELECT row_no, len(words) AS n_words, unnest(range(len(words))) AS start,
            unnest(words) AS word
        FROM {table})
    WINDOW in_text AS (PARTITION BY row_no ORDER BY start))"""


JACCARD_GROUPS = rf"""
WITH RECURSIVE docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
        regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
members AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY row_no) AS size
    FROM (
        SELECT DISTINCT row_no, array_to_string(run, ' ') AS shingle
        FROM {_word_ngrams_sql("docs", 4)} WHERE start = 0 OR start + 4 <= n_words)),
links AS MATERIALIZED (
    SELECT one.row_no, other.row_no AS linked
    FROM members one JOIN members other USING (shingle)
    GROUP BY one.row_no, other.row_no, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))),
reached AS (
    SELECT row_no, doc_id AS origin FROM docs
    UNION
    SELECT linked, origin FROM reached JOIN links USING (row_no))
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id
FROM docs JOIN (SELECT row_no, min(origin) AS component_id FROM reached GROUP BY ALL) USING (row_no)
    LEFT JOIN (SELECT DISTINCT row_no, size FROM members) USING (row_no)
"""

_BENCHMARK_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, {_BENCHMARK_WORDS} AS words FROM documents),
items AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, item_id::VARCHAR AS item_id, {_BENCHMARK_WORDS} AS words
    FROM benchmark),
windows AS MATERIALIZED (
    SELECT item_id, least(n_words, 10) AS size, array_to_string(run, ' ') AS phrase
    FROM {_word_ngrams_sql("items", 10)} JOIN items USING (row_no)
    WHERE start = 0 OR start + 10 <= n_words),
stretches AS (
    SELECT row_no, size, start, array_to_string(run[1:size], ' ') AS phrase
    FROM {_word_ngrams_sql("docs", 10)}, (SELECT DISTINCT size FROM windows)
    WHERE start + size <= n_words),
hits AS (
    SELECT row_no, item_id, unnest(range(start, start + size)) AS word_no
    FROM stretches JOIN windows USING (phrase, size))
SELECT doc_id, n_words, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM (SELECT row_no, doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (row_no)
GROUP BY row_no, doc_id, n_words
"""
