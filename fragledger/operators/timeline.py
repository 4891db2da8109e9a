"""Views of the event table for the control page."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fragledger.operators.ordering import number_rows, top_rows
from fragledger.schemas import EVENT_KEY, ID_ORDER, KILL_COLUMNS

RECENT_KILLS = 30


def kills_per_minute(events: DataFrame) -> DataFrame:
    """Count kills per raw HH:MM label, with each count as a truncated percentage of the peak."""
    counts = events.groupBy("hora").agg(F.count("*").alias("kills"))
    labels = number_rows(counts, [], ["hora"], "place")
    return labels.withColumn("peak_kills", labels.agg(F.max("kills")).scalar()).select(
        "hora",
        F.col("place").cast("int"),
        "kills",
        "peak_kills",
        (F.col("kills") / F.col("peak_kills") * 100).cast("int").alias("pct"),
    )


def filter_latest_messages(kills: DataFrame, limit: int = RECENT_KILLS) -> DataFrame:
    """Return the kill lines of the latest ``limit`` messages, selected by id only.

    These lines always include the latest ``limit`` events.
    """
    latest_ids = kills.select("msg_id").distinct().orderBy(F.desc("msg_id")).take(limit)
    return (
        kills.filter(F.col("msg_id") >= latest_ids[-1].msg_id) if latest_ids else kills
    )


def recent_kills(events: DataFrame, limit: int = RECENT_KILLS) -> DataFrame:
    """Return the latest events by message id. Events stored without a position sort by key."""
    order = [
        F.desc(name)
        for name in dict.fromkeys(ID_ORDER + EVENT_KEY)
        if name in events.columns
    ]
    return top_rows(events, [], order, limit, "place").select("place", *KILL_COLUMNS)
