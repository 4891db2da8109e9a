"""Deduplicate kill lines into events and expand events into per-player outcomes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fragledger.functions.ids import MISSING_ID, message_ms
from fragledger.functions.times import clock_label
from fragledger.operators.busy_keys import split_hot_keys
from fragledger.schemas import ARRIVAL_ORDER, DEATH, EVENT_KEY, KILL

# The event key without the time, so filling in missing times preserves the partitioning.
_RANGE_KEY = EVENT_KEY[:-1]


def fill_hora(kills: DataFrame) -> DataFrame:
    """Fill null ``hora`` values with the message's UTC time as HH:MM."""
    return kills.withColumn("hora", F.coalesce("hora", clock_label(message_ms())))


def dedup_events(kills: DataFrame) -> DataFrame:
    """Deduplicate by event key, keeping the first arrival and counting occurrences in ``copies``.

    Missing times are filled first because the time is part of the key. Partial aggregation
    reduces heavily duplicated keys before the shuffle.
    """
    value_cols = [
        name for name in kills.columns if name not in EVENT_KEY + ARRIVAL_ORDER
    ]
    return (
        fill_hora(kills)
        .groupBy(*EVENT_KEY)
        .agg(
            F.min(F.struct(*ARRIVAL_ORDER, *value_cols)).alias("first"),
            F.count("*").alias("copies"),
        )
        .select(*EVENT_KEY, "first.*", "copies")
        .select(*kills.columns, "copies")
    )


def filter_new_events(
    events: DataFrame, stored_events: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Return events whose key is not in ``stored_events``.

    If ``num_partitions`` is set, range-partition by key and use a window instead of an anti join.
    """
    key_cols = list(EVENT_KEY)
    if not num_partitions:
        return events.join(
            stored_events.select(key_cols), key_cols, "left_anti"
        ).select(events.columns)
    stored_keys = (
        stored_events.select(key_cols).dropna().withColumn("_stored", F.lit(True))
    )
    return (
        events.unionByName(stored_keys, allowMissingColumns=True)
        .repartitionByRange(num_partitions, *_RANGE_KEY)
        .withColumn("_stored", F.max("_stored").over(Window.partitionBy(key_cols)))
        .filter(F.col("_stored").isNull())
        .select(events.columns)
    )


def new_events_by_range(kills: DataFrame, stored_events: DataFrame) -> DataFrame:
    """Return the first arrival of each key not in ``stored_events``, range-partitioned by key.

    Filtering, deduplication and ordering share one shuffle. Hot keys are deduplicated before it.
    """
    candidates, hot_key_rows, num_partitions = split_hot_keys(
        fill_hora(kills), _RANGE_KEY
    )
    if hot_key_rows is not None:
        candidates = candidates.unionByName(dedup_events(hot_key_rows).drop("copies"))
    return dedup_events(
        filter_new_events(candidates, stored_events, num_partitions)
    ).drop("copies")


def without_self_kills(events: DataFrame) -> DataFrame:
    """Keep events where the killer and victim are different players."""
    return events.filter(F.col("nick_kill") != F.col("nick_death"))


def with_known_time(events: DataFrame) -> DataFrame:
    """Keep events that have a message id, and therefore a known timestamp."""
    return events.filter(F.col("msg_id") != MISSING_ID)


def outcomes(events: DataFrame) -> DataFrame:
    """Explode each event into a kill row and a death row.

    Replaces the killer and victim columns with ``role``, ``nick``, ``clan`` and ``opponent``.
    """

    def select_by_role(kill_col: str, death_col: str) -> Column:
        return F.when(is_kill(), F.col(kill_col)).otherwise(F.col(death_col))

    player_cols = {
        "nick": select_by_role("nick_kill", "nick_death"),
        "clan": select_by_role("cla_kill", "cla_death"),
        "opponent": select_by_role("nick_death", "nick_kill"),
    }
    return (
        events.withColumn("role", F.explode(F.lit([KILL, DEATH])))
        .withColumns(player_cols)
        .drop("cla_kill", "nick_kill", "cla_death", "nick_death")
    )


def distinct_players(events: DataFrame) -> DataFrame:
    """Return the distinct nicks of all killers and victims."""
    return events.select(
        F.explode(F.array("nick_kill", "nick_death")).alias("nick")
    ).distinct()


def is_kill() -> Column:
    """Return a predicate that matches kill outcomes."""
    return F.col("role") == KILL


def kills_and_deaths() -> tuple[Column, Column]:
    """Return aggregate expressions that count ``kills`` and ``deaths`` over outcomes."""
    return F.count_if(is_kill()).alias("kills"), F.count_if(~is_kill()).alias("deaths")
