"""Data quality checks that find and explain mismatches between stored tables and the feed."""

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fragledger.functions.ids import NO_STOP, message_ms
from fragledger.functions.scores import player_kd
from fragledger.functions.times import MINUTES_PER_DAY, minute_of_day, utc_day
from fragledger.operators.events import dedup_events, is_kill, outcomes, with_known_time
from fragledger.operators.joins import look_up
from fragledger.operators.ordering import collapse_runs, number_runs
from fragledger.operators.stats import player_stats
from fragledger.schemas import ARRIVAL_ORDER, EVENT_KEY, ID_ORDER, STREAK_COLUMNS
from fragledger.workspace import materialize

_REAL_TIME = r"\A([01][0-9]|2[0-3]):[0-5][0-9]\z"


def reconcile_events(parsed: DataFrame, stored: DataFrame) -> DataFrame:
    """Count, per UTC day, event keys in only one table and those whose clans match or conflict."""
    clans = F.struct("cla_kill", "cla_death")
    joined = parsed.select(*EVENT_KEY, clans.alias("parsed")).join(
        stored.select(*EVENT_KEY, clans.alias("stored")), list(EVENT_KEY), "full"
    )
    parsed_clans = F.col("parsed")
    stored_clans = F.col("stored")
    return joined.groupBy(utc_day(message_ms()).alias("day")).agg(
        F.count_if(stored_clans.isNull()).alias("only_parsed"),
        F.count_if(parsed_clans.isNull()).alias("only_stored"),
        F.count_if(parsed_clans == stored_clans).alias("agreeing"),
        F.count_if(parsed_clans != stored_clans).alias("clan_conflicts"),
    )


def missing_id_ranges(parsed: DataFrame, stored: DataFrame) -> DataFrame:
    """Return an id range to replay for each run of consecutive messages with unstored events.

    As in a session, ``start_id`` and ``stop_id`` are both exclusive. Messages without an id
    cannot be replayed and are excluded.
    """
    join_keys = list(EVENT_KEY)
    messages = (
        with_known_time(parsed)
        .join(stored.select(*join_keys, F.lit(True).alias("stored")), join_keys, "left")
        .groupBy("msg_id")
        .agg(F.count_if(F.col("stored").isNull()).alias("missing_events"))
        .selectExpr(
            "msg_id - 1 AS start_id",
            f"coalesce(try_add(msg_id, 1), {NO_STOP}) AS stop_id",
            "1 AS messages",
            "missing_events",
            "missing_events > 0 AS incomplete",
        )
    )
    agg_exprs = (
        F.min("start_id").alias("start_id"),
        F.max_by("stop_id", "start_id").alias("stop_id"),
        F.sum("messages").alias("messages"),
        F.sum("missing_events").alias("missing_events"),
    )
    partial_runs = collapse_runs(messages, [], ["start_id"], "incomplete", *agg_exprs)
    runs = number_runs(partial_runs, [], ["position"], "incomplete", "run_no")
    return runs.where("incomplete").groupBy("run_no").agg(*agg_exprs).drop("run_no")


def audit_stats(stats: DataFrame, events: DataFrame) -> DataFrame:
    """Validate player stats against the events and for internal consistency.

    Returns one row per player and failed check, with the check's name in ``problem``.
    """
    event_counts = (
        outcomes(events)
        .groupBy("nick")
        .agg(
            F.count_if(is_kill()).alias("event_kills"),
            F.count_if(~is_kill()).alias("event_deaths"),
        )
    )

    def has_valid_streaks(kind: str) -> Column:
        longest = F.col(f"{kind}_streak")
        return F.col(f"cur_{kind}_streak").between(0, longest) & (
            longest <= F.col(f"{kind}s")
        )

    kills, deaths = F.col("kills"), F.col("deaths")
    checks = {
        "missing_row": kills.isNull(),
        "kills": kills != F.col("event_kills"),
        "deaths": deaths != F.col("event_deaths"),
        "kd": F.col("kd") != player_kd(kills, deaths),
        "open_streaks": (F.col("cur_kill_streak") > 0)
        == (F.col("cur_death_streak") > 0),
        "streak_bounds": ~(has_valid_streaks("kill") & has_valid_streaks("death")),
        "clan": kills.isNotNull() & F.col("clan").isNull(),
    }
    problems = F.array_compact(
        F.array(*(F.when(failed, name) for name, failed in checks.items()))
    )
    return (
        stats.join(event_counts, "nick", "full")
        .fillna(0, ["event_kills", "event_deaths"])
        .select(
            "nick", F.explode(problems).alias("problem"), "event_kills", "event_deaths"
        )
    )


def repair_late_streaks(events: DataFrame) -> DataFrame:
    """Return players whose clan or streaks differ between id order and arrival order.

    The arrival-order values are returned in the ``live_*`` columns.
    """
    columns = ("clan", *STREAK_COLUMNS)
    repaired = player_stats(events, ID_ORDER).select(
        "nick", F.struct(*columns).alias("repaired")
    )
    live = player_stats(events, ARRIVAL_ORDER).select(
        "nick", F.struct(*columns).alias("live")
    )
    live_columns = (F.col("live")[name].alias(f"live_{name}") for name in columns)
    return (
        repaired.join(live, "nick")
        .where(F.col("repaired") != F.col("live"))
        .select("nick", "repaired.*", *live_columns)
    )


def nick_variants(events: DataFrame) -> DataFrame:
    """Find nicks that differ only in case, leading or trailing spaces, or Unicode form.

    ``main_nick`` is the most active variant in each group.
    """

    # Spark has no Unicode normalisation. This runs once per distinct nick, not per event.
    @F.pandas_udf("string")
    def normalize_nicks(nicks: pd.Series) -> pd.Series:
        return nicks.map(
            lambda nick: unicodedata.normalize("NFKC", nick).lower().strip(" ")
        )

    counts = outcomes(events).groupBy("nick").agg(F.count("*").alias("outcomes"))
    nicks = materialize(counts.withColumn("folded", normalize_nicks("nick")))
    most_active = F.min_by("nick", F.struct(-F.col("outcomes"), "nick"))
    variant_groups = (
        nicks.groupBy("folded")
        .agg(F.count("*").alias("variants"), most_active.alias("main_nick"))
        .where(F.col("variants") > 1)
    )
    return look_up(nicks, variant_groups, ["folded"]).select(
        "nick", "folded", "variants", "outcomes", "main_nick"
    )


def posted_clock_offsets(kills: DataFrame) -> DataFrame:
    """Count events per UTC day and offset, in minutes, of the posted time from the message time.

    The offset is null for labels that are not valid times. ``kills`` must still have a null
    ``hora`` where no time was posted.
    """
    hora = F.col("hora")
    half_day = MINUTES_PER_DAY // 2
    posted_minute = hora.substr(1, 2).try_cast("int") * 60 + hora.substr(4, 2).try_cast(
        "int"
    )
    raw_offset = posted_minute - minute_of_day(message_ms())
    offset = (F.pmod(raw_offset + half_day, F.lit(MINUTES_PER_DAY)) - half_day).cast(
        "int"
    )
    return (
        dedup_events(kills.withColumn("time_posted", hora.isNotNull()))
        .where("time_posted")
        .groupBy(
            utc_day(message_ms()).alias("day"),
            F.when(hora.rlike(_REAL_TIME), offset).alias("offset_minutes"),
        )
        .agg(F.count("*").alias("events"))
        .withColumn(
            "share", F.col("events") / F.sum("events").over(Window.partitionBy("day"))
        )
    )
