"""Approximate reports using mergeable sketches, with fixed-size state per task and group."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fragledger.functions.ids import message_ms, message_time
from fragledger.functions.scores import player_kd
from fragledger.functions.times import (
    HOUR_MS,
    SECOND_MS,
    elapsed_ms,
    period_start,
    utc_day,
    utc_week,
)
from fragledger.operators.envelopes import valid_deliveries
from fragledger.operators.events import kills_and_deaths, outcomes, with_known_time
from fragledger.operators.logs import parse_logs

# 2^14 registers give distinct counts a standard error of 0.8%.
_HLL_BITS = 14
# The rank error of a percentile is at most 1/10,000 of the row count.
_PERCENTILE_ACCURACY = 10_000
# With this many counters, the error in a frequent item's count is below 0.03% of the row count.
_TRACKED_KILLERS = 10_000


def active_players(
    kills: DataFrame, window_days: tuple[int, ...] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct players over trailing calendar-day windows for each day with a kill."""
    # The sketch ignores empty strings, so hash first to count empty nicks too.
    daily_sketches = (
        outcomes(kills)
        .groupBy(utc_day(message_ms()).alias("day"))
        .agg(F.hll_sketch_agg(F.xxhash64("nick"), _HLL_BITS).alias("sketch"))
    )
    age = F.col("age")
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(F.when(age < days, F.col("sketch"))))
        for days in window_days
    )
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
        )
        .withColumn("day", F.date_add("day", age))
        .withColumn("has_kills", F.min(age).over(Window.partitionBy("day")) == 0)
        .filter("has_kills")
        .groupBy("day")
        .agg(
            *(
                estimate.alias(f"players_{days}d")
                for days, estimate in zip(window_days, estimates)
            )
        )
    )


def kd_percentiles(events: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of weekly player K/D for each week."""
    return (
        outcomes(events)
        .groupBy(utc_week(message_ms()).alias("week_start"), "nick")
        .agg(*kills_and_deaths())
        .withColumn("kd", player_kd(F.col("kills"), F.col("deaths")))
        .groupBy("week_start")
        .agg(F.count("*").alias("players"), *_percentiles("kd", "kd_p{}", 50, 90, 99))
    )


def heavy_killers(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find heavy hitters: players with at least ``min_share`` of a UTC day's kills.

    The threshold is lowered by 5%, which exceeds the sketch's error, to avoid false negatives.
    """
    threshold = 0.95 * min_share
    top_killers = F.expr(
        f"approx_top_k(nick_kill, {int(2 / threshold)}, {_TRACKED_KILLERS})"
    )
    return (
        events.groupBy(utc_day(message_ms()).alias("day"))
        .agg(F.count("*").alias("day_events"), top_killers.alias("leaders"))
        .select("day", F.inline("leaders").alias("nick", "kills"), "day_events")
        .filter(F.col("kills") >= threshold * F.col("day_events"))
    )


def ingest_lag(records: DataFrame) -> DataFrame:
    """Summarize message lag from posting to first delivery, per UTC hour of arrival."""
    arrived_at = F.col("arrived_at")
    return (
        with_known_time(valid_deliveries(records))
        .groupBy("msg_id")
        .agg(F.min_by("appended_at", "record_offset").alias("arrived_at"))
        .withColumn("lag_ms", elapsed_ms(message_time(), arrived_at))
        .groupBy(period_start(F.unix_millis(arrived_at), HOUR_MS).alias("hour_start"))
        .agg(
            F.count("*").alias("messages"),
            F.max("lag_ms").alias("max_lag_ms"),
            *_percentiles("lag_ms", "lag_p{}_ms", 50, 95, 99),
        )
    )


def batch_latency(logs: DataFrame, trigger_ms: int = 10 * SECOND_MS) -> DataFrame:
    """Estimate batch duration percentiles and count trigger interval overruns per UTC day."""
    return (
        parse_logs(logs)
        .filter("event = 'batch_processed' AND total_ms IS NOT NULL")
        .groupBy(utc_day(F.unix_millis("ts")).alias("day"))
        .agg(
            F.count("*").alias("batches"),
            F.count_if(F.col("total_ms") > trigger_ms).alias("overruns"),
            *_percentiles("total_ms", "total_p{}_ms", 50, 95, 99),
        )
    )


def _percentiles(value_col: str, alias_template: str, *percents: int) -> list[Column]:
    """Build one aggregate per percentile. Spark computes them all from a single sketch."""
    estimates = F.percentile_approx(
        value_col, [p / 100 for p in percents], _PERCENTILE_ACCURACY
    )
    return [
        estimates[index].alias(alias_template.format(p))
        for index, p in enumerate(percents)
    ]
