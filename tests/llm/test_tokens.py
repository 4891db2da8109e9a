"""Tests for token counts, BPE and token files against the reference libraries."""

import hashlib
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from fragledger.llm import bpe, queries
from fragledger.llm.prefix_bpe import PrefixEncoder
from fragledger.llm.segments import SPLIT_PATTERN
from fragledger.llm.token_counts import (
    TokenCounter,
    count_tokens,
    find_single_token_strings,
)
from fragledger.llm.token_files import (
    TokenSequences,
    read_token_files,
    write_token_files,
)
from fragledger.llm.vocabularies import load_ranks, load_tokenizer, vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_rows,
    make_documents_df,
    make_edge_case_rows,
    read_sample_rows,
    with_conflicting_columns,
)

TOKENIZER = vocabulary_path(queries.TOKENIZER_FILE)
RANKS = vocabulary_path(queries.RANKS_FILE)
BYTE_RANKS = {bytes([value]): value for value in range(256)}
FRAGMENTS = [*" \n\t  \x1c'.,-!ast1é世", "  ", "the", "'ll", "<|endoftext|>"]
edge_case_text = st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join)


def make_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def tokenize():
    tokenizer = load_tokenizer(TOKENIZER)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def by_ranks():
    reference = make_tiktoken_encoding(load_ranks(RANKS))
    return lambda text: reference.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def codec():
    return bpe.BpeCodec(load_ranks(RANKS))


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(load_tokenizer(TOKENIZER))


def test_edge_case_token_counts_match_reference(spark, tokenize):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_rows()), "N_Tokens"
    )
    counts_df = count_tokens(docs_df, TOKENIZER)
    assert counts_df.columns == ["doc_id", "text", "odd.`name", "n_bytes", "n_tokens"]
    expected = [
        (doc_id, len((text or "").encode()), len(tokenize(text)))
        for doc_id, text in make_edge_case_rows()
    ]
    assert sort_rows(
        counts_df.select("doc_id", "n_bytes", "n_tokens").collect()
    ) == sort_rows(expected)


def test_single_token_fast_path_excludes_unreachable_vocabulary_entries():
    vocabulary = {
        token: n for n, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    assert find_single_token_strings(tokenizer) == {"a", "b", "c", "bc", "ab"}
    assert TokenCounter(tokenizer).count(pa.array(["abc ab", ""])).tolist() == [3, 0]


def test_token_counts_match_normalizing_tokenizer():
    tokenizer = load_tokenizer(vocabulary_path("word_bpe_49k.json"))
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    expected = [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]
    assert TokenCounter(tokenizer).count(pa.array(texts)).tolist() == expected


@settings(max_examples=400, deadline=None)
@given(st.lists(edge_case_text | st.text(max_size=8), min_size=1, max_size=4))
def test_segmentation_preserves_tokens(counter, codec, tokenize, by_ranks, texts):
    assert counter.count(pa.array(texts)).tolist() == [
        len(tokenize(text)) for text in texts
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == list(map(by_ranks, texts))


def test_edge_case_encodings_match_reference_and_round_trip(spark, by_ranks):
    encoded_df = bpe.encode(
        with_conflicting_columns(
            make_documents_df(spark, make_edge_case_rows()), "ids", "decoded"
        ),
        RANKS,
    )
    rows = bpe.decode(encoded_df, RANKS).collect()
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        assert (row.ids, row.decoded) == (by_ranks(row.text), (row.text or "").encode())


def test_unknown_and_null_ids_decode_to_replacement_character(spark, by_ranks):
    rows = [(None,), ([],), ([*by_ranks("a"), -1, None, 10**6],)]
    decoded_df = bpe.decode(
        spark.createDataFrame(rows, "ids ARRAY<INT>").coalesce(1), RANKS
    )
    assert [row.decoded.decode() for row in decoded_df.collect()] == ["", "", "a���"]


@pytest.mark.parametrize("seed", range(5))
def test_prefix_encodings_match_reference_with_dense_merges(seed):
    rng, ranks = random.Random(seed), dict(BYTE_RANKS)
    while len(ranks) < 256 + 30:
        reference = make_tiktoken_encoding(ranks)
        tokens = reference.encode_ordinary("".join(rng.choices("ab", k=40)))
        ranks.setdefault(reference.decode_bytes(tokens[2:4]), len(ranks))
    encoder = PrefixEncoder(ranks)
    reference = make_tiktoken_encoding(ranks)
    piece = "".join(rng.choices("aab", k=300)).encode()
    table = encoder.extend(encoder.extend([], piece[:100]), piece)
    prefixes = [piece[:end] for end in range(1, len(piece) + 1)]
    tables = encoder.tables(prefixes)
    assert tables.tolist() == [
        token for prefix in prefixes for token in table[: len(prefix)]
    ]
    ids, offsets = encoder.tokens(prefixes, tables)
    for prefix, prefix_ids in zip(prefixes, np.split(ids, offsets[1:])):
        assert prefix_ids.tolist() == reference.encode_ordinary(prefix.decode())


def test_rejects_ranks_with_invalid_merge_order():
    with pytest.raises(ValueError, match="ranked before"):
        PrefixEncoder(BYTE_RANKS | {b"abc": 256, b"ab": 257})


@settings(max_examples=400, deadline=None)
@given(edge_case_text, edge_case_text, edge_case_text, edge_case_text)
def test_incremental_edit_matches_full_reencoding(
    codec, by_ranks, prefix, removed, suffix, replacement
):
    old_text = prefix + removed + suffix
    new_text = prefix + replacement + suffix
    old_table, new_table = codec.prefix_tables(
        pa.array([old_text, new_text])
    ).to_pylist()
    for table in (old_table, None):
        edited = codec.edit(
            old_text, table, len(prefix), len(prefix + removed), replacement
        )
        assert edited == (new_text, new_table, by_ranks(new_text))


def test_prefix_tables_support_edits_and_appends(spark, by_ranks):
    edits = [
        ("the naïve fox", 4, 9, "quick", "the quick fox"),
        ("it", None, None, "'s here", "it's here"),
        ("delete this", 6, 99, None, "delete"),
        (None, -5, -9, "new", "new"),
    ]
    schema = "text STRING, start INT, stop INT, replacement STRING, expected STRING"
    prefix_tables_df = bpe.with_prefix_tables(
        spark.createDataFrame(edits, schema).coalesce(1), RANKS
    )
    for row in bpe.apply_edits(prefix_tables_df, RANKS).collect():
        assert (row.text, row.ids) == (row.expected, by_ranks(row.expected))


def test_token_files_store_edge_cases_in_order_and_support_random_access(
    spark, tokenize, tmp_path
):
    output_dir = str(tmp_path / "tokens")
    docs_df = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_rows()), "start", "shard"
    )
    write_token_files(
        docs_df, output_dir, TOKENIZER, end_id=2, sequence_length=64, batch_sequences=8
    )
    sorted_rows = sorted(
        make_edge_case_rows(), key=lambda row: (row[0] is not None, row[0], row[1])
    )
    expected, token_stream = [], []
    for doc_id, text in sorted_rows:
        ids = [*tokenize(text), 2]
        expected.append(
            (doc_id, len(token_stream), len(ids), np.array(ids, "<u4").tobytes())
        )
        token_stream += ids
    shards = sorted(Path(output_dir).glob("*.arrow"))
    # Simulate a partially written shard left by a lost executor.
    (Path(output_dir) / "shard-000000-lost.arrow").write_bytes(b"ARROW1")
    assert (
        list(map(tuple, read_token_files(spark, output_dir).orderBy("start").collect()))
        == expected
    )

    sequences = TokenSequences(output_dir)
    allocated_before = pa.total_allocated_bytes()
    pairs = list(sequences)
    assert pa.total_allocated_bytes() <= allocated_before
    assert {(len(ids), len(mask)) for ids, mask in pairs} == {(64, 64)}
    assert [
        token_id for ids, mask in pairs for token_id in ids.filter(mask).to_pylist()
    ] == token_stream
    shard_tables = [
        pa.ipc.open_stream(shard.read_bytes()[8:]).read_all() for shard in shards
    ]
    assert len(shards) > 1 and sum(map(len, shard_tables)) == len(sequences)


def test_shards_and_manifest_share_output_directory(spark, tokenize, tmp_path):
    output_dir = tmp_path / "données 100% #1"
    write_token_files(
        make_documents_df(spark, [(1, "a b")], 1),
        f"file:{output_dir}",
        TOKENIZER,
        end_id=2,
    )
    assert (output_dir / "manifest").is_dir() and len(
        list(output_dir.glob("*.arrow"))
    ) == 1
    assert (
        read_token_files(spark, f"file:{output_dir}").first().n_tokens
        == len(tokenize("a b")) + 1
    )


def test_reports_match_reference_on_sample_data(spark, small_dir, tokenize, by_ranks):
    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected_counts = []
    expected_round_trips = []
    expected_index = []
    offset = 0
    for doc_id, text in sorted(read_sample_rows(small_dir)):
        ids, tiktoken_ids = tokenize(text), by_ranks(text)
        expected_counts.append((doc_id, len(text.encode()), len(ids), len(ids) > 512))
        expected_round_trips.append(
            (
                doc_id,
                len(tiktoken_ids),
                hash_text(",".join(map(str, tiktoken_ids))),
                hash_text(text),
            )
        )
        expected_index.append(
            (doc_id, offset, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4")))
        )
        offset += len(ids) + 1
    assert sort_rows(queries.token_counts(spark, small_dir).collect()) == sort_rows(
        expected_counts
    )
    assert sort_rows(queries.bpe_round_trip(spark, small_dir).collect()) == sort_rows(
        expected_round_trips
    )
    assert sort_rows(queries.token_file_index(spark, small_dir).collect()) == sort_rows(
        expected_index
    )
