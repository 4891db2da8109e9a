"""End-of-day snapshots of the clan standings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fragledger.functions.ids import message_ms
from fragledger.functions.times import utc_day
from fragledger.operators.events import kills_and_deaths, outcomes, with_known_time
from fragledger.operators.ordering import number_rows, cumulative_frame
from fragledger.schemas import ID_ORDER
from fragledger.workspace import materialize_measured

_TOTALS = ("members", "kills", "deaths")


def daily_standings(events: DataFrame) -> DataFrame:
    """Return the totals and ``place`` of every non-empty clan for each UTC day with an event.

    A player's cumulative totals are attributed to their latest clan as of that day. Only the
    days on which a player is active are processed; other days are forward-filled per clan. Events
    without a timestamp are excluded.
    """
    deltas, metrics = materialize_measured(_daily_deltas(events), last_day=F.max("day"))
    by_clan = Window.partitionBy("clan").orderBy("day")
    valid_to = F.coalesce(
        F.date_sub(F.lead("day").over(by_clan), 1), F.lit(metrics["last_day"])
    )
    standings = (
        deltas.withColumns(
            {name: F.sum(name).over(cumulative_frame(by_clan)) for name in _TOTALS}
        )
        .withColumn("until", valid_to)
        .filter(F.col("members") > 0)
        .select(F.explode(F.sequence("day", "until")).alias("day"), "clan", *_TOTALS)
        # Safe to broadcast: there is at most one row per calendar day.
        .join(F.broadcast(deltas.select("day").distinct()), "day", "left_semi")
    )
    return number_rows(standings, ["day"], [F.desc("kills"), "clan"], "place")


def _daily_deltas(events: DataFrame) -> DataFrame:
    """Compute the daily change in each clan's members, kills and deaths.

    Each active player's previous totals are subtracted from their previous clan, and their new
    totals are added to their current clan.
    """
    last_clan = F.max_by("clan", F.struct(*ID_ORDER, "role")).alias("clan")
    daily_totals = (
        outcomes(with_known_time(events))
        .groupBy("nick", utc_day(message_ms()).alias("day"))
        .agg(last_clan, *kills_and_deaths())
    )
    by_player = Window.partitionBy("nick").orderBy("day")
    running_totals = (
        F.sum(name).over(cumulative_frame(by_player)).alias(name)
        for name in ("kills", "deaths")
    )
    sign = 2 * F.col("is_new") - 1
    return (
        daily_totals.withColumn(
            "new", F.struct("clan", F.lit(1).alias("members"), *running_totals)
        )
        .withColumn("old", F.lag("new").over(by_player))
        .select("day", F.posexplode(F.array("old", "new")).alias("is_new", "record"))
        .filter(F.col("record").isNotNull())
        .groupBy("day", F.col("record.clan").alias("clan"))
        .agg(*(F.sum(sign * F.col(f"record.{name}")).alias(name) for name in _TOTALS))
    )
