"""Event-level live views: unique events, late events, revenge kills and a per-minute timeline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fragledger.functions.ids import MISSING_ID, message_ms
from fragledger.functions.times import MINUTE_MS, floor_div, period_start
from fragledger.operators.envelopes import extract_delivered_kills, valid_deliveries
from fragledger.operators.events import is_kill, outcomes, without_self_kills
from fragledger.operators.joins import look_up
from fragledger.operators.ordering import with_running_aggregates
from fragledger.operators.ranges import id_period, period_bounds
from fragledger.schemas import EVENT_KEY, KILL_SCHEMA
from fragledger.sources.store import Table, Transaction
from fragledger.streaming.dedup import deduplicate_stream
from fragledger.streaming.views import LiveView

_KEY_SCHEMA = "msg_id BIGINT, nick_kill STRING, nick_death STRING, hora STRING"


class UniqueEvents(LiveView):
    """Append-only deduplicated events, with the clans and position of their first occurrence."""

    table = Table("events", f"{KILL_SCHEMA}, record_offset BIGINT, line_no INT")

    def apply(self, transaction: Transaction, changes: DataFrame) -> None:
        transaction.write(self.table, changes)


class LateEvents(LiveView):
    """Accepted events whose message id is below the topic's high-water mark on arrival."""

    table = Table(
        "late_events",
        f"{_KEY_SCHEMA}, record_offset BIGINT, high_water_id BIGINT, behind_ms BIGINT",
    )

    def transform(self) -> DataFrame:
        """Return new events plus a row per valid record, as any can advance the high-water mark."""
        events = super().transform().select(*EVENT_KEY, "record_offset")
        records = valid_deliveries(self.source).select("msg_id", "record_offset")
        return events.unionByName(records, allowMissingColumns=True)

    def apply(self, transaction: Transaction, changes: DataFrame) -> None:
        msg_id = F.col("msg_id")
        high_water_id = F.col("high_water_id")
        max_id = F.greatest(
            msg_id, F.lit(transaction.marks.get("high_water_id", MISSING_ID))
        )
        late_events = (
            with_running_aggregates(
                changes, [], ["record_offset"], maxima={"high_water_id": max_id}
            )
            .filter(
                F.col("hora").isNotNull()
                & (msg_id != MISSING_ID)
                & (msg_id < high_water_id)
            )
            .withColumn("behind_ms", message_ms(high_water_id) - message_ms())
        )
        transaction.write(self.table, late_events)
        transaction.marks["high_water_id"] = changes.agg(F.max(max_id)).first()[0]


class MinuteTimeline(LiveView):
    """Kills and distinct players per UTC minute. Late events update their event-time minute."""

    table = Table(
        "minutes",
        "minute_start TIMESTAMP, kills BIGINT, players BIGINT",
        key=("minute_start",),
    )

    def transform(self) -> DataFrame:
        """Return one row per previously unseen event or (minute, player) pair."""
        dedup_keys = F.array(
            F.array("nick_kill", "nick_death", "hora", F.col("msg_id").cast("string")),
            F.array("nick_kill"),
            F.array("nick_death"),
        )
        minute = period_start(message_ms(), MINUTE_MS).alias("minute_start")
        rows = extract_delivered_kills(self.source).select(
            minute, F.explode(dedup_keys).alias("fact")
        )
        return deduplicate_stream(rows, rows.columns)

    def apply(self, transaction: Transaction, changes: DataFrame) -> None:
        is_player = (F.size("fact") == 1).cast("bigint")
        counts = {"kills": 1 - is_player, "players": is_player}
        self.add_to_totals(transaction, changes.withColumns(counts).drop("fact"))


class RevengeKills(LiveView):
    """Kills whose victim had killed the killer shortly before, regardless of arrival order."""

    window_ms = 5 * MINUTE_MS
    table = Table(
        "revenges",
        f"{_KEY_SCHEMA}, avenged_msg_id BIGINT, delay_ms BIGINT",
        key=EVENT_KEY,
    )
    _fights = Table("fights", KILL_SCHEMA, sort_by=("msg_id",))

    def apply(self, transaction: Transaction, changes: DataFrame) -> None:
        fights = without_self_kills(changes).drop("record_offset", "line_no")
        candidates = self._stored_nearby(transaction, changes).unionByName(fights)
        transaction.write(self.table, self._revenges(candidates))
        transaction.write(self._fights, fights)

    def _stored_nearby(self, transaction: Transaction, events: DataFrame) -> DataFrame:
        """Read stored fights for the same player pairs in the same or adjacent time windows.

        Whole windows are loaded, so a kill near the boundary matches either the latest preceding
        death or nothing, never an older death.
        """
        batch_periods = events.select(id_period()).distinct().collect()
        periods = {
            period + offset for (period,) in batch_periods for offset in (-1, 0, 1)
        }
        join_key = F.explode(F.array(*(self._scene(offset) for offset in (-1, 0, 1))))
        lookup_keys = events.select(join_key.alias("scene")).distinct()
        stored = transaction.read_within(self._fights, period_bounds(periods))
        return look_up(
            stored.withColumn("scene", self._scene(0)), lookup_keys, ["scene"]
        ).drop("scene")

    def _scene(self, window_offset: int) -> Column:
        return F.struct(
            F.least("nick_kill", "nick_death").alias("a"),
            F.greatest("nick_kill", "nick_death").alias("b"),
            (floor_div(message_ms(), self.window_ms) + window_offset).alias("window"),
        )

    def _revenges(self, fights: DataFrame) -> DataFrame:
        # Kills sort before deaths in the same millisecond, so a kill only matches earlier deaths.
        last_death = {"avenged_msg_id": F.when(~is_kill(), F.col("msg_id"))}
        rows = outcomes(fights).drop("clan").withColumn("ms", message_ms())
        return (
            with_running_aggregates(
                rows, ["nick", "opponent"], ["ms", "role", "msg_id"], maxima=last_death
            )
            .withColumn("delay_ms", F.col("ms") - message_ms("avenged_msg_id"))
            .filter(is_kill() & (F.col("delay_ms") <= self.window_ms))
            .withColumnsRenamed({"nick": "nick_kill", "opponent": "nick_death"})
            .select(*EVENT_KEY, "avenged_msg_id", "delay_ms")
        )
