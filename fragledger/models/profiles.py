"""Player profiling: play style clustering and outlier detection."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fragledger.functions.ids import message_ms
from fragledger.functions.times import HOUR_MS, floor_div, utc_day
from fragledger.operators.busy_keys import apply_per_key
from fragledger.operators.duels import aggregate_duels, unpivot_duels
from fragledger.operators.events import kills_and_deaths, outcomes, with_known_time
from fragledger.operators.ordering import number_rows
from fragledger.schemas import KILL_COLUMNS
from fragledger.workspace import discard, materialize, materialize_measured

STYLE_COUNTS = ("kills", "deaths", "active_days", "opponents")

# Maps each suspicion to its feature and the minimum spread assumed among legitimate players.
_SIGNALS = {
    "bot": ("hours_per_day", 0.5),
    "boosted": ("farmed_share", 0.03),
    "trader": ("traded_share", 0.03),
}
# Smoothing pseudo-counts that keep players with few events from appearing as outliers.
_PRIOR_FIGHTS, _PRIOR_DAYS = 40, 2


def cluster_players(
    events: DataFrame, num_clusters: int = 5, seed: int = 7
) -> DataFrame:
    """Return each player's activity counts and k-means ``cluster`` on standardised log counts."""
    opponent = F.when(F.col("opponent") != F.col("nick"), F.col("opponent"))
    day = utc_day(message_ms()).alias("day")
    activity = materialize(
        outcomes(events).select("nick", "role", day, opponent.alias("rival"))
    )
    counts = apply_per_key(activity, ["nick"], _activity_features)
    log_counts = [F.log1p(name) for name in STYLE_COUNTS]
    players, metrics = materialize_measured(
        counts,
        players=F.count("*"),
        means=F.array(*map(F.avg, log_counts)),
        spreads=F.array(*map(F.stddev_pop, log_counts)),
    )
    discard(activity)
    if not metrics["players"]:
        return players.withColumn("cluster", F.lit(0))

    standardised = (
        (value - mean) / (stddev or 1.0)
        for value, mean, stddev in zip(log_counts, metrics["means"], metrics["spreads"])
    )
    features_df = players.withColumn(
        "features", array_to_vector(F.array(*standardised))
    )
    # The block solver fails when there are fewer distinct points than clusters.
    model = KMeans(k=num_clusters, seed=seed, maxIter=100, tol=0.005, solver="row").fit(
        features_df
    )
    return model.setPredictionCol("cluster").transform(features_df).drop("features")


def _activity_features(activity: DataFrame, whole: bool) -> DataFrame:
    """Aggregate the activity counts, using ``collect_set`` only for players who fit in one task."""
    distinct_counts = (
        (
            F.size(F.collect_set(column)).cast("bigint")
            if whole
            else F.count_distinct(column)
        ).alias(name)
        for name, column in (("active_days", "day"), ("opponents", "rival"))
    )
    return activity.groupBy("nick").agg(*kills_and_deaths(), *distinct_counts)


def summarize_clusters(players: DataFrame) -> DataFrame:
    """Return each cluster's size and its centroid, converted from log scale back to counts."""
    centroid = (F.expm1(F.avg(F.log1p(name))).alias(name) for name in STYLE_COUNTS)
    return players.groupBy("cluster").agg(F.count("*").alias("players"), *centroid)


def rank_suspicious_players(events: DataFrame) -> DataFrame:
    """Rank all players by descending anomaly score, with their highest-scoring ``suspicion``.

    * ``bot``: active in many distinct ``hours_per_day``.
    * ``boosted``: a large ``farmed_share`` of their fights are net kills on one victim.
    * ``trader``: a large ``traded_share`` are kills exchanged one for one with one partner.

    Each feature's baseline is its median, and its spread is the distance to the 90th percentile;
    both are robust to outliers. ``score`` is the number of spreads above the median.
    ``partner`` is the other account involved in boosting or trading.
    """
    percentiles = {
        feature: F.percentile_approx(feature, [0.5, 0.9])
        for feature, _ in _SIGNALS.values()
    }
    players, metrics = materialize_measured(_behaviour_features(events), **percentiles)

    scores = []
    for suspicion, (feature, min_spread) in _SIGNALS.items():
        median, p90 = metrics[feature] or (0.0, 0.0)
        score = (F.col(feature) - median) / max(p90 - median, min_spread)
        scores.append(
            F.struct(score.alias("score"), F.lit(suspicion).alias("suspicion"))
        )
    partner = F.expr(
        "CASE suspicion WHEN 'boosted' THEN farmed WHEN 'trader' THEN traded END"
    )
    scored = players.withColumn("worst", F.greatest(*scores)).select("*", "worst.*")
    return number_rows(scored, [], [F.desc("score"), "nick"], "place").select(
        "place",
        "nick",
        "score",
        "suspicion",
        partner.alias("partner"),
        "kills",
        "deaths",
        *percentiles
    )


def _behaviour_features(events: DataFrame) -> DataFrame:
    """Compute features for :func:`rank_suspicious_players`, one row per player with an opponent."""
    fights = materialize(events.select(*KILL_COLUMNS))
    net_kills = F.greatest(F.col("wins") - F.col("losses"), F.lit(0))
    traded_kills = 2 * F.least("wins", "losses")
    smoothed_total = F.sum("wins") + F.sum("losses") + _PRIOR_FIGHTS
    duel_features = (
        unpivot_duels(aggregate_duels(fights))
        .groupBy("nick")
        .agg(
            F.sum("wins").alias("kills"),
            F.sum("losses").alias("deaths"),
            (F.max(net_kills) / smoothed_total).alias("farmed_share"),
            (F.max(traded_kills) / smoothed_total).alias("traded_share"),
            F.min_by("opponent", F.struct(-net_kills, "opponent")).alias("farmed"),
            F.min_by("opponent", F.struct(-traded_kills, "opponent")).alias("traded"),
        )
    )
    hour_of_day = F.pmod(floor_div(message_ms(), HOUR_MS), F.lit(24))
    active_hours = (
        outcomes(with_known_time(fights))
        .groupBy("nick", utc_day(message_ms()))
        .agg(F.count_distinct(hour_of_day).alias("hours"))
        .groupBy("nick")
        .agg((F.sum("hours") / (F.count("*") + _PRIOR_DAYS)).alias("hours_per_day"))
    )
    return duel_features.join(active_hours, "nick", "left").fillna(
        0.0, ["hours_per_day"]
    )
