"""Tests for parsing ids, kill lines, embeds and envelopes. All chat messages are synthetic."""

import json
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from fragledger.functions.grammar import Grammar
from fragledger.functions.ids import parse_id
from fragledger.operators import envelopes, messages
from fragledger.schemas import KILL_COLUMNS, MESSAGE_SCHEMA
from tests.support import (
    HOUR,
    MINUTE,
    MONDAY,
    collect_by_key,
    make_envelope,
    make_df,
    make_message_id,
    format_kill_line,
    records,
    collect_rows,
)

TEXT_SCHEMA = "msg_id BIGINT, content STRING"
MSG_ID_AT_21_12 = make_message_id(21 * HOUR + 12 * MINUTE + 59_999)
STANDARD_LINE = format_kill_line("Red/Ana", "Blue/Bo")
MINIMAL_LINE = format_kill_line("Red/Ana", "Blue/Bo", hora=None, emojis=0)
ANA_KILLS_BO = ("Red", "Ana", "Blue", "Bo")
UNICODE_WHITESPACE = "\N{NO-BREAK SPACE}\x1c\N{LINE SEPARATOR}\x85"

LINE_CASES = [
    (STANDARD_LINE, "strict", ("18:17", *ANA_KILLS_BO)),
    (
        format_kill_line("Red/Ana", "Blue/Bo", None, emojis=2),
        "default",
        ("21:12", *ANA_KILLS_BO),
    ),
    (
        format_kill_line("Red/Ana", "Blue/Bo", emojis=0),
        "default",
        ("18:17", *ANA_KILLS_BO),
    ),
    (
        format_kill_line("Red/Ana", "Blue/Bo", emojis=20_000),
        "default",
        ("18:17", *ANA_KILLS_BO),
    ),
    (
        f"gg {format_kill_line('Red/Ana', 'Blue/Bo', '99:99')} wp",
        "strict",
        ("99:99", *ANA_KILLS_BO),
    ),
    (
        format_kill_line("Red/Ana", "Blue/Bo", "١٢:٣٤"),
        "strict",
        ("١٢:٣٤", *ANA_KILLS_BO),
    ),
    (
        STANDARD_LINE.replace(" ", UNICODE_WHITESPACE),
        "strict",
        ("18:17", *ANA_KILLS_BO),
    ),
    (
        format_kill_line("a]b/*A*", f"$1\\/{UNICODE_WHITESPACE}"),
        "strict",
        ("18:17", "a]b", "*A*", "$1\\", UNICODE_WHITESPACE),
    ),
    (
        f"{MINIMAL_LINE} {format_kill_line('Red/Ana', 'Blue/Cy', None, 0)}",
        "default",
        ("21:12", *ANA_KILLS_BO),
    ),
    (format_kill_line("/Ana", "Blue/Bo"), "near_miss", None),
    (format_kill_line("Red/Ana", "Blue/Bo", "8:17"), "near_miss", None),
    (STANDARD_LINE.replace("matou", "MATOU"), "near_miss", None),
    (STANDARD_LINE.replace("`**Ana", "` **Ana"), "near_miss", None),
    (STANDARD_LINE.replace(" ", "\N{ZERO WIDTH SPACE}"), "near_miss", None),
    (STANDARD_LINE.upper(), "other", None),
    (" ", "other", None),
    ("", "empty", None),
]

# Synthetic payloads, some deliberately malformed; an expected value of None means quarantined.
PAYLOAD_CASES = [
    (b"{}", (0, "")),
    (b' {"id": "", "content": null} ', (0, "")),
    (
        json.dumps({"content": "é😀", "id": None}, ensure_ascii=True).encode(),
        (0, "é😀"),
    ),
    (b'{"id": 9223372036854775807, "content": "x"}', (2**63 - 1, "x")),
    (b'{"meta": {"id": "x", "id": 2}, "id": "12", "ID": 5}', (12, "")),
    (b'{"id": "1", "content": "7"}', (1, "7")),
    (None, None),
    (b"", None),
    (b"null", None),
    (b'[{"id": "1"}]', None),
    (b'{"id": "1", "content": "cut', None),
    (b'{"id": "1"} trailing', None),
    (b'{"id": "1"}, {"id": "2"}', None),
    (b'{"id": "1"}]', None),
    (b"{'id': '1'}", None),
    (b'{"id": "1", "content": "\xff"}', None),
    (b'{"id": 9223372036854775808}', None),
    (b'{"id": 12.0}', None),
    (b'{"id": 1e3}', None),
    (b'{"id": -1}', None),
    (b'{"id": true}', None),
    (b'{"id": []}', None),
    (b'{"id": "1", "content": 7}', None),
    (b'{"id": "1", "content": ["x"]}', None),
    (b'{"id": "1", "content": {"a": 1, "a": 2}}', None),
]


@pytest.fixture(scope="module")
def posts(spark):
    return make_df(
        spark,
        [(MSG_ID_AT_21_12 + n, line) for n, (line, *_) in enumerate(LINE_CASES)],
        TEXT_SCHEMA,
    )


def test_lines_are_classified(posts):
    actual = collect_by_key(messages.classify_lines(posts).select("msg_id", "kind"))
    assert actual == {
        MSG_ID_AT_21_12 + n: (kind,) for n, (_, kind, _) in enumerate(LINE_CASES)
    }


@pytest.mark.parametrize(
    "grammar, kinds",
    [(Grammar.DEFAULT, {"strict", "default"}), (Grammar.STRICT, {"strict"})],
)
def test_kill_fields_are_extracted_verbatim(posts, grammar, kinds):
    actual = collect_by_key(
        messages.extract_kills(posts, grammar).select(*KILL_COLUMNS)
    )
    assert actual == {
        MSG_ID_AT_21_12 + n: kill
        for n, (_, kind, kill) in enumerate(LINE_CASES)
        if kind in kinds
    }


def test_consecutive_line_breaks_are_one_separator(spark):
    messages_df = make_df(
        spark,
        enumerate(["a\r\n\nb", "\na\n", "", UNICODE_WHITESPACE, "a\n\nb"]),
        TEXT_SCHEMA,
    )
    assert sorted(collect_rows(messages.split_lines(messages_df))) == [
        (msg_id, line_no, line)
        for msg_id, lines in enumerate(
            [["a", "b"], ["", "a", ""], [""], [UNICODE_WHITESPACE], ["a", "b"]]
        )
        for line_no, line in enumerate(lines)
    ]


def test_parse_id_accepts_only_canonical_decimal_bigints(spark):
    valid = ["0", "12", str(2**63 - 1)]
    invalid = ["", "007", "+1", "-1", " 1", "1\n", "1.0", "1e3", "١٢", str(2**63)]
    ids_df = make_df(spark, zip(valid + invalid), "id STRING")
    actual = collect_by_key(ids_df.select("id", parse_id(F.col("id"))))
    assert actual == {text: (int(text),) for text in valid} | dict.fromkeys(
        invalid, (None,)
    )


def test_event_time_is_derived_from_message_id(spark):
    actual_df = messages.with_message_time(
        make_df(spark, [(make_message_id(0, 2**22 - 1), "")], TEXT_SCHEMA)
    )
    assert collect_rows(actual_df.select("event_time")) == [
        (MONDAY.replace(tzinfo=None),)
    ]


def test_id_range_bounds_are_exclusive(spark):
    messages_df = make_df(
        spark, [(msg_id, "") for msg_id in (10, 11, 12, 13)], TEXT_SCHEMA
    )
    assert set(collect_by_key(messages.filter_id_range(messages_df, 10, 13))) == {
        11,
        12,
    }
    assert set(collect_by_key(messages.filter_id_range(messages_df, 10))) == {
        11,
        12,
        13,
    }


def test_embeds_are_flattened_in_order(spark):
    embed = {
        "title": "t",
        "description": "",
        "fields": [{"name": "n", "value": "v"}, None, {}],
    }
    rows = [
        ("1", "a", [None, {}, embed]),
        ("2", None, None),
        ("x", "", [{"description": " d "}]),
    ]
    assert collect_by_key(
        messages.flatten_embeds(make_df(spark, rows, MESSAGE_SCHEMA))
    ) == {
        "1": (1, "a\nt\nn v\n "),
        "2": (2, ""),
        "x": (None, " d "),
    }


def test_malformed_payloads_are_retained_with_reason(spark):
    decoded_df = envelopes.decode_envelopes(
        records(spark, [payload for payload, _ in PAYLOAD_CASES])
    )
    columns = (
        "record_offset",
        "good",
        "msg_id",
        "content",
        "payload",
        F.length("reason") > 0,
    )
    assert collect_by_key(decoded_df.select(*columns)) == {
        offset: (
            (True, *message, None, None)
            if message
            else (False, None, None, payload, True)
        )
        for offset, (payload, message) in enumerate(PAYLOAD_CASES)
    }


def test_extracts_kill_at_end_of_large_message(spark):
    large_payload = make_envelope(
        7, *["x" * 1000] * 3000, "y" * 3_000_000 + STANDARD_LINE
    )
    kills_df = envelopes.extract_delivered_kills(records(spark, [large_payload]))
    assert collect_rows(kills_df.select("line_no", "nick_kill")) == [(3000, "Ana")]


def test_envelopes_encode_id_as_string_and_leave_unicode_unescaped(spark):
    content = 'Zé 😀 "q" \\ \n\x00'
    ((_, payload),) = collect_rows(
        envelopes.encode_envelopes(make_df(spark, [(2**62, content)], TEXT_SCHEMA))
    )
    assert json.loads(payload) == {"id": str(2**62), "content": content}
    assert "Zé 😀".encode() in payload


@pytest.mark.parametrize("grammar", Grammar)
def test_grammar_matches_lazy_reference_regex_on_fuzzed_lines(spark, grammar):
    optional, repeat = ("?", "*") if grammar is Grammar.DEFAULT else ("", "")
    player_pattern = rf"(?:<[^>]+>\s+){repeat}`\[(.+?)\]`\*\*(.+?)\*\*"
    reference_regex = re.compile(
        rf":crossed_swords:\s+(?:`(\d\d:\d\d)`\s+){optional}{player_pattern}\s+matou\s+{player_pattern}"
    )
    tokens = [
        ":crossed_swords: ",
        "`18:17` ",
        "<",
        "e",
        "> ",
        "`[",
        "a",
        "]`**",
        "b",
        "** matou ",
    ]
    tokens += ["<", "f", "> ", "`[", "c", "]`**", "d", "**"]
    rng, lines = random.Random(0), []
    for _ in range(20_000):
        line = list(tokens)
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(line) + 1)
            start = rng.randrange(len(tokens))
            source = rng.choice(
                [tokens, [token for token in tokens if token not in "<ef> "]]
            )
            line[pos : pos + rng.randint(0, 4)] = source[
                start : start + rng.choice([0, 1, 4, 18])
            ]
        lines.append("".join(line))

    kills_df = messages.extract_kills(
        make_df(spark, enumerate(lines), TEXT_SCHEMA), grammar
    )
    matches = enumerate(map(reference_regex.search, lines))
    expected = {n: match.groups("00:00") for n, match in matches if match}
    assert (
        1000 < len(expected) < 19_000
        and collect_by_key(kills_df.select(*KILL_COLUMNS)) == expected
    )


@pytest.mark.parametrize("grammar", Grammar)
def test_repeated_partial_matches_do_not_cause_catastrophic_backtracking(
    spark, grammar
):
    line = (
        ":crossed_swords: `18:17` <e> `[a " * 2000
        + "]`**b"
        + "** matou <e> `[c " * 2000
    )
    kills_df = messages.extract_kills(make_df(spark, [(1, line)], TEXT_SCHEMA), grammar)
    start_time = time.monotonic()
    assert not collect_rows(kills_df) and time.monotonic() - start_time < 10


def test_large_envelopes_are_decoded_or_rejected_with_accurate_reason(spark):
    payloads = [
        make_envelope(1, "x" * 21_000_000),
        b'{"id": "2", "n": %s, "deep": %s}' % (b"9" * 1200, b"[" * 1100 + b"]" * 1100),
        b'{"id": "3", "%s": 0}' % (b"n" * 60_000),
    ]
    decoded_df = envelopes.decode_envelopes(records(spark, payloads))
    assert collect_by_key(
        decoded_df.select("record_offset", "msg_id", F.length("content"), "reason")
    ) == {
        0: (1, 21_000_000, None),
        1: (2, 0, None),
        2: (
            None,
            None,
            "not one UTF-8 JSON object, or a member name is too long to read",
        ),
    }
