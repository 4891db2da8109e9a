"""Generates a small synthetic test dataset consisting mostly of edge cases.

Kills are skewed towards one player, many messages have no id, are duplicated or arrive late, names
differ only in case or Unicode form, and timestamps fall exactly on the reports' boundaries.
"""

import json
import random
from datetime import timedelta
from decimal import Decimal
from itertools import accumulate

import pyarrow.parquet as pq

from fragledger import schemas
from tests.support import (
    DAY,
    MINUTE,
    MONDAY,
    make_envelope,
    make_df,
    make_message_id,
    format_kill_line,
)

EDGE_CASE_NICKS = [
    "ana",
    " Ana",
    "Ａna",
    "Zé",
    "Ze\N{COMBINING ACUTE ACCENT}",
    "d'A\\b]",
    "😀",
    "Ｚ",
]
NICKS = ["Ana"] * 6 + ["Bo"] * 3 + EDGE_CASE_NICKS
CLANS = ["Brasalume"] * 3 + ["Corvalente"] * 3 + ["BRASALUME", "Clã X", "龍"]
HORAS = [None, None, "18:17", "18:17", "00:00", "23:59", "99:99", "١٢:٣٤"]
TIME_GAPS_MS = [0, 0, 1, MINUTE, DAY] + [
    n * MINUTE + offset for n in (5, 10, 30) for offset in (-1, 0, 1)
]
INVALID_PAYLOADS = [
    None,
    b"",
    b"\xff{}",
    b"[]",
    b'{"id": "1"',
    b'{"id": "007"}',
    b'{"id": 1.5}',
    b'{"id": "5", "content": 7}',
    b'{"id": "5"} {"id": "6"}',
]
EDGE_CASE_LOG_LINES = [
    None,
    "",
    "Traceback: RETRY",
    '{"ts": "2025-02-30T00:00:00Z", "event": "db_error"}',
    '{"ts": "2025-11-10 00:00:00", "event": "db_error"}',
    '{"ts": "2025-11-10T00:00:00Z", "event": 5}',
    '{"ts": "2025-11-10T00:00:00Z", "event": "db_error"} and more',
    '{"event": "aviso"}',
]
STORED_STATS_SCHEMA = schemas.STATS_SCHEMA.replace("BIGINT", "INT").replace(
    "DOUBLE", "DEC(6,2)"
)


def write_tables(spark, output_dir, seed=11):
    rng = random.Random(seed)
    times = accumulate(rng.choice(TIME_GAPS_MS) for _ in range(120))
    ids = [make_message_id(ms, sequence) for sequence, ms in enumerate(times)]
    kills = {
        msg_id: [_generate_kill(rng) for _ in range(rng.randrange(7))] for msg_id in ids
    }
    deliveries = _generate_deliveries(rng, kills)
    lines = _build_kill_lines(deliveries)
    tables = {
        "chat_messages": (_generate_chat_messages(rng, kills), schemas.MESSAGE_SCHEMA),
        "topic_records": (
            _generate_topic_records(rng, deliveries),
            f"{schemas.RECORD_SCHEMA}, batch_id BIGINT",
        ),
        "kill_lines": (lines + rng.choices(lines[:3], k=200), schemas.EVENT_SCHEMA),
        "stored_events": (_generate_stored_events(rng, lines), schemas.KILL_SCHEMA),
        "stored_stats": (_generate_stored_stats(rng), STORED_STATS_SCHEMA),
        "feed_sessions": (_generate_feed_sessions(rng, ids), schemas.SESSION_SCHEMA),
        "service_logs": (_generate_service_logs(rng, ids), schemas.LOG_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            make_df(spark, rows, schema).toArrow(), output_dir / f"{name}.parquet"
        )


def _generate_kill(rng):
    choices = HORAS, CLANS, NICKS, CLANS, NICKS[4:]
    return dict(zip(schemas.KILL_COLUMNS[1:], map(rng.choice, choices)))


def _generate_posts(rng, kills):
    lines = []
    for kill in kills:
        players = (
            f"{kill['cla_' + role]}/{kill['nick_' + role]}"
            for role in ("kill", "death")
        )
        lines.append(
            format_kill_line(*players, kill["hora"], rng.choice([0, 1, 1, 1, 2]))
        )
        lines += rng.choice(
            [[], [], [""], ["gg\r"], [lines[-1].upper()], [lines[-1][:-1]]]
        )
    return lines


def _generate_deliveries(rng, kills_by_id):
    """Return ``(offset, msg_id, kills)`` with duplicates, edits, missing ids and late arrivals."""
    queue = []
    for index, (msg_id, kills) in enumerate(kills_by_id.items()):
        queue.append(
            (index + rng.choice([0, 0, 0, 60]), rng.choice([msg_id] * 4 + [0]), kills)
        )
        if rng.random() < 0.3:
            edited = [_generate_kill(rng)] + [
                kill | {"cla_kill": "Edited"} for kill in kills
            ]
            queue.append(
                (index + rng.randrange(80), msg_id, rng.choice([kills, edited]))
            )
    queue.sort(key=lambda entry: entry[0])
    return [(n * 10**11, msg_id, kills) for n, (_, msg_id, kills) in enumerate(queue)]


def _build_kill_lines(deliveries):
    return [
        kill
        | {
            "msg_id": msg_id,
            "record_offset": offset,
            "line_no": n,
            "processed_at": MONDAY,
        }
        for offset, msg_id, kills in deliveries
        for n, kill in enumerate(kills)
    ]


def _generate_topic_records(rng, deliveries):
    payloads = [
        (offset, make_envelope(msg_id or "", *_generate_posts(rng, kills)))
        for offset, msg_id, kills in deliveries
    ]
    payloads += [
        (n * 10**12 + 1, payload)
        for n, payload in enumerate(INVALID_PAYLOADS + [b"{}"])
    ]
    return [
        (
            offset,
            MONDAY + timedelta(microseconds=offset // 777),
            payload,
            offset // 10**12,
        )
        for offset, payload in payloads
    ]


def _generate_chat_messages(rng, kills_by_id):
    edge_cases = {
        msg_id: [_generate_kill(rng)]
        for msg_id in ("0", "007", "-5", "1.0", "١٢", "12\n", str(2**63))
    }
    rows = []
    for msg_id, kills in (kills_by_id | edge_cases).items():
        content, title, value, *rest = _generate_posts(rng, kills) + [None] * 3
        fields = rng.choice([None, [None, {"name": None, "value": value}, {}]])
        embed = {
            "title": title,
            "description": "\r\n".join(filter(None, rest)),
            "fields": fields,
        }
        rows.append(
            (str(msg_id), content, rng.choice([None, [embed], [None, {}, embed]]))
        )
    return rows


def _generate_stored_events(rng, lines):
    sampled = rng.sample(
        [line for line in lines if line["hora"] and line["msg_id"]], 60
    )
    edits = [{}, {}, {"cla_kill": None}, {"cla_death": "?"}]
    edited = (line | rng.choice(edits) for line in sampled)
    return list(
        {tuple(row[name] for name in schemas.EVENT_KEY): row for row in edited}.values()
    )


def _generate_stored_stats(rng):
    """Generate stats rows that are inconsistent both internally and with the events."""
    rows = []
    for nick in sorted(set(NICKS) - {"Bo"} | {"Retired", "Idle"}):
        kills, deaths, *streaks = (rng.choice([0, 0, 3, 5, 10]) for _ in range(6))
        rows.append(
            (nick, rng.choice(CLANS + [None] * 2), kills, deaths, Decimal(1), *streaks)
        )
    return rows


def _generate_feed_sessions(rng, ids):
    ranges = [
        (ids[3], ids[-4]),
        (0, 0),
        (-1, ids[50]),
        (ids[90], 0),
        (ids[7], ids[7] + 1),
    ]
    ranges += [(2**63 - 1, 0)] + [tuple(rng.sample(ids, 2)) for _ in range(10)]
    cursors = [ids[10]] + [
        rng.choice([None, stop - 1, stop - 2, ids[5]]) for _, stop in ranges[1:]
    ]
    return [
        (n, *bounds, 30, cursor)
        for n, (bounds, cursor) in enumerate(zip(ranges, cursors))
    ]


def _generate_service_logs(rng, ids):
    events = [
        "db_error",
        "db_error",
        "db_unavailable",
        "DB_ERROR",
        "batch_processed",
        "idle",
        "",
    ]
    lines = list(EDGE_CASE_LOG_LINES)
    for second in accumulate(rng.choice([0, 0, 1, 59, 60, -30]) for _ in range(200)):
        msg_id = rng.choice(ids)
        entry = {
            "ts": (MONDAY + timedelta(seconds=second))
            .isoformat()
            .replace("+00:00", "Z"),
            "event": rng.choice(events),
            "msg_id": rng.choice(
                [msg_id, str(msg_id), float(msg_id), msg_id + 1, 0, None]
            ),
            "total_ms": rng.choice([3, 10_000, 10_001, -1, 2.5, "7", 2**63]),
        }
        lines.insert(rng.choice([len(lines)] * 9 + [0]), json.dumps(entry))
    return [
        (n * 10**9, rng.choice(["consumer", "producer"]), line)
        for n, line in enumerate(lines)
    ]
