"""Live views of players and clans. Each batch rewrites only the rows of the affected players."""

from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fragledger.functions.ids import message_ms
from fragledger.functions.scores import STREAK_TIERS, streak_tier
from fragledger.functions.times import MINUTE_MS, floor_div
from fragledger.jobs.serving import STATS, update_stats
from fragledger.operators.activity import Activity, measure_activity
from fragledger.operators.events import (
    is_kill,
    kills_and_deaths,
    outcomes,
    distinct_players,
)
from fragledger.operators.history import outcome_history
from fragledger.operators.ordering import sessionize_spans
from fragledger.operators.ranges import id_period, period_bounds
from fragledger.operators.stats import player_totals
from fragledger.schemas import ARRIVAL_ORDER
from fragledger.sources.store import Table, Transaction
from fragledger.streaming.views import LiveView
from fragledger.workspace import materialize


class PlayerStats(LiveView):
    """Per-player stats, with events applied in arrival order."""

    table = STATS

    def measures(self) -> dict[str, Column]:
        return measure_activity(self.store.spark, ARRIVAL_ORDER)

    def apply(
        self, transaction: Transaction, changes: DataFrame, **metrics: Any
    ) -> None:
        update_stats(transaction, changes, ARRIVAL_ORDER, Activity(**metrics))


class ClanLeaderboard(LiveView):
    """Members, kills and deaths per clan. A player's totals count towards their current clan."""

    table = Table(
        "clans", "clan STRING, members BIGINT, kills BIGINT, deaths BIGINT", ("clan",)
    )
    _players = Table(
        "players", "nick STRING, clan STRING, kills BIGINT, deaths BIGINT", ("nick",)
    )

    def apply(self, transaction: Transaction, changes: DataFrame) -> None:
        before = materialize(
            transaction.read(self._players, matching=distinct_players(changes))
        )
        old = before.selectExpr("nick", "kills AS old_kills", "deaths AS old_deaths")
        sums = {
            name: F.col(name) + F.zeroifnull(f"old_{name}")
            for name in ("kills", "deaths")
        }
        players = (
            player_totals(changes, ARRIVAL_ORDER)
            .join(old, "nick", "left")
            .withColumns(sums)
        )
        after = transaction.write(self._players, players.select(before.columns)).rows

        # Retract each updated player from the old clan and add them to the new (possibly same) one.
        additions = after.selectExpr("clan", "1L AS members", "kills", "deaths")
        retractions = before.selectExpr("clan", "-1L", "-kills", "-deaths")
        self.add_to_totals(transaction, additions.union(retractions))

    def result(self) -> DataFrame:
        return super().result().filter(F.col("members") > 0)


class StreakAlerts(LiveView):
    """Kills that bring a player's current streak to one of the dashboard's tiers."""

    table = Table(
        "alerts",
        "record_offset BIGINT, line_no INT, msg_id BIGINT, nick STRING, clan STRING, "
        "victim STRING, streak INT, tier STRING",
    )
    _streaks = Table("open_streaks", "nick STRING, open_streak BIGINT", key=("nick",))

    def apply(self, transaction: Transaction, changes: DataFrame) -> None:
        stored = materialize(
            transaction.read(self._streaks, matching=distinct_players(changes))
        )
        prior_streak = F.zeroifnull(
            F.when(F.col("deaths_so_far") == 0, F.col("open_streak"))
        )
        streak = F.col("streak")
        history = (
            outcome_history(changes, ARRIVAL_ORDER)
            .join(stored, "nick", "left")
            .withColumn("streak", F.when(is_kill(), streak + prior_streak).otherwise(0))
        )
        alerts = history.filter(streak.isin(*STREAK_TIERS)).select(
            *ARRIVAL_ORDER,
            "msg_id",
            "nick",
            "clan",
            F.col("opponent").alias("victim"),
            streak.cast("int"),
            streak_tier(streak).alias("tier"),
        )
        latest = F.max_by(streak, F.col("kills_so_far") + F.col("deaths_so_far"))
        transaction.write(self.table, alerts)
        transaction.write(
            self._streaks, history.groupBy("nick").agg(latest.alias("open_streak"))
        )


class PlaySessions(LiveView):
    """Play sessions per player. A late event can extend a session or merge two sessions."""

    pause_ms = 30 * MINUTE_MS
    table = Table(
        "spells",
        "nick STRING, first_ms BIGINT, last_ms BIGINT, kills BIGINT, deaths BIGINT",
        key=("nick", "first_ms"),
        sort_by=("last_ms", "nick"),
    )

    def apply(self, transaction: Transaction, changes: DataFrame) -> None:
        ms = message_ms()
        new_spans = (
            outcomes(changes)
            .groupBy("nick", floor_div(ms, self.pause_ms).alias("period"))
            .agg(
                F.min(ms).alias("first_ms"),
                F.max(ms).alias("last_ms"),
                *kills_and_deaths(),
            )
        )
        spans = new_spans.unionByName(
            self._near(transaction, changes), allowMissingColumns=True
        )
        sessionized = materialize(sessionize_spans(spans, ["nick"], self.pause_ms))

        is_new = F.col("period").isNotNull()
        session_start = F.col("chain_start_ms")
        upserts = (
            sessionized.groupBy("nick", session_start.alias("first_ms"))
            .agg(
                F.max("last_ms").alias("last_ms"),
                F.sum("kills").alias("kills"),
                F.sum("deaths").alias("deaths"),
                F.bool_or(is_new).alias("changed"),
            )
            .filter("changed")
            .drop("changed")
        )
        # A stored session merged into an earlier one is replaced by a tombstone (null counts).
        superseded = sessionized.filter(~is_new & (F.col("first_ms") > session_start))
        tombstones = superseded.select("nick", "first_ms", "last_ms")
        transaction.write(
            self.table, upserts.unionByName(tombstones, allowMissingColumns=True)
        )

    def _near(self, transaction: Transaction, changes: DataFrame) -> DataFrame:
        """Read the affected players' stored sessions within ``pause_ms`` of the batch's periods."""
        (periods,) = changes.agg(F.collect_set(id_period())).first()
        overlaps = (
            (F.col("last_ms") >= message_ms(F.lit(first_id)) - self.pause_ms)
            & (F.col("first_ms") <= message_ms(F.lit(last_id)) + self.pause_ms)
            for first_id, last_id in period_bounds(periods)
        )
        return transaction.read(
            self.table, distinct_players(changes), reduce(or_, overlaps)
        ).dropna()

    def result(self) -> DataFrame:
        sessions = super().result().dropna()
        return sessions.select(
            "nick",
            F.timestamp_millis("first_ms").alias("started_at"),
            F.timestamp_millis("last_ms").alias("ended_at"),
            "kills",
            "deaths",
        )
