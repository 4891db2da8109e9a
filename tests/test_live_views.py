"""Tests for live view results across micro-batches. The query restarts before every batch."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from fragledger.jobs.drills import FaultInjectingStore
from fragledger.sources.topics import FolderTopic
from fragledger.streaming import event_views, player_views
from tests.support import (
    DAY,
    MINUTE,
    MONDAY,
    collect_by_key,
    make_envelope,
    make_message_id,
    format_kill_line,
    records,
    collect_rows,
)

START = MONDAY.replace(tzinfo=None)


class LiveViewHarness:
    """Run a view on a topic, publishing one synthetic message per ``(killer, victim, ms)``."""

    def __init__(self, spark, folder, kind):
        self.spark, self.sent = spark, 0
        self.topic = FolderTopic(spark, f"{folder}/topic")
        self.view = kind(self.topic.stream(), f"{folder}/view")

    def send(self, *kills):
        payloads = [
            make_envelope(make_message_id(ms), format_kill_line(killer, victim))
            for killer, victim, ms in kills
        ]
        self.topic.append(records(self.spark, payloads, self.sent))
        self.sent += len(payloads)
        self.view.catch_up()
        return self.view.result()


class CrashAfterCommitStats(player_views.PlayerStats):
    has_crashed = False

    def handle(self, batch_df, batch_id):
        super().handle(batch_df, batch_id)
        if not self.has_crashed:
            self.has_crashed = True
            raise RuntimeError("planned failure after the commit")


def test_batch_replay_after_commit_is_idempotent(spark, tmp_path):
    harness = LiveViewHarness(spark, tmp_path, CrashAfterCommitStats)
    with pytest.raises(StreamingQueryException, match="planned failure"):
        harness.send(("A/Ana", "B/Bo", 0))
    stats_df = harness.send(("A/Ana", "B/Bo", 0), ("A/Ana", "B/Bo", 1))
    assert collect_by_key(stats_df)["Ana"] == ("A", 2, 0, 2.0, 2, 0, 2, 0)


def test_batch_that_fails_before_commit_is_reemitted(spark, tmp_path):
    harness = LiveViewHarness(spark, tmp_path, event_views.UniqueEvents)
    harness.view.store = FaultInjectingStore(
        spark, f"{tmp_path}/view", fail_at=harness.view.table
    )
    with pytest.raises(StreamingQueryException, match="planned failure"):
        harness.send(("First/Ana", "B/Bo", 0), ("Also/Ana", "B/Bo", 0))
    deduplicated_df = harness.send(("Again/Ana", "B/Bo", 0), ("New/Ana", "B/Bo", 1))
    assert collect_by_key(deduplicated_df.select("cla_kill", "record_offset")) == {
        "First": (0,),
        "New": (3,),
    }


def test_batch_emits_only_changed_players(spark, tmp_path):
    harness = LiveViewHarness(spark, tmp_path, player_views.PlayerStats)
    harness.send(("A/Ana", "B/Bo", 0))
    before = harness.view.store.snapshot()
    harness.send(("A/Ana", "B/Bo", 0), ("B/Bo", "C/Cy", 1))
    assert set(
        collect_by_key(
            harness.view.store.snapshot().changes(harness.view.table, before)
        )
    ) == {"Bo", "Cy"}


def test_late_kill_merges_two_sessions(spark, tmp_path):
    harness = LiveViewHarness(spark, tmp_path, player_views.PlaySessions)
    assert (
        harness.send(("A/Ana", "A/Ana", 0), ("A/Ana", "A/Ana", 30 * MINUTE)).count()
        == 2
    )
    sessions_df = harness.send(("A/Ana", "A/Ana", 1))
    assert collect_rows(sessions_df) == [
        ("Ana", START, START + timedelta(minutes=30), 3, 3)
    ]


def test_very_late_kill_updates_sessions_without_restoring_merged_ones(spark, tmp_path):
    harness = LiveViewHarness(spark, tmp_path, player_views.PlaySessions)
    long_session_times = range(40 * MINUTE, 400 * MINUTE, 20 * MINUTE)
    harness.send(*(("A/Ana", "A/Ana", ms) for ms in (0, *long_session_times, 50 * DAY)))
    harness.send(("A/Ana", "A/Ana", 20 * MINUTE))
    sessions_df = harness.send(("A/Ana", "A/Ana", 400 * MINUTE)).select(
        "started_at", "kills"
    )
    assert collect_by_key(sessions_df) == {
        START: (21,),
        START + timedelta(days=50): (1,),
    }


def test_revenge_is_detected_and_updated_when_avenged_kills_arrive_late(
    spark, tmp_path
):
    harness = LiveViewHarness(spark, tmp_path, event_views.RevengeKills)
    assert (
        harness.send(
            ("A/Ana", "B/Bo", 6 * MINUTE), ("B/Bo", "A/Ana", MINUTE - 1)
        ).count()
        == 0
    )
    for avenged_ms in (MINUTE, 6 * MINUTE - 1):
        actual_df = harness.send(("B/Bo", "A/Ana", avenged_ms)).select(
            "avenged_msg_id", "delay_ms"
        )
        assert collect_rows(actual_df) == [
            (make_message_id(avenged_ms), 6 * MINUTE - avenged_ms)
        ]


def test_clan_is_removed_when_last_member_leaves(spark, tmp_path):
    harness = LiveViewHarness(spark, tmp_path, player_views.ClanLeaderboard)
    assert collect_by_key(harness.send(("A/Ana", "B/Bo", 0))) == {
        "A": (1, 1, 0),
        "B": (1, 0, 1),
    }
    assert collect_by_key(harness.send(("B/Ana", "C/Cy", 1))) == {
        "B": (2, 2, 1),
        "C": (1, 0, 1),
    }
