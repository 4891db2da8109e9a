"""Predictive models trained on earlier events and evaluated on a holdout of the most recent days."""

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fragledger.functions.ids import message_ms
from fragledger.functions.scores import logistic
from fragledger.functions.times import DAY_MS, HOUR_MS, floor_div
from fragledger.models.ratings import player_strength
from fragledger.operators.duels import aggregate_duels, join_player_columns
from fragledger.operators.events import outcomes, with_known_time, without_self_kills
from fragledger.workspace import materialize_measured

_WEEK_DAYS, _DAY_HOURS = 7, 24
# Keeps predicted win probabilities at least this far from 0 and 1.
_MIN_PROBABILITY = 1e-6


class PredictionResult(NamedTuple):
    """Predictions with actual outcomes, and the evaluation score (None if it is undefined)."""

    predictions: DataFrame
    score: float | None


class ChurnPredictionResult(NamedTuple):
    """Like :class:`PredictionResult`, with the ``method`` that made the predictions."""

    predictions: DataFrame
    score: float | None
    method: str


def predict_duels(events: DataFrame, test_days: int = 7) -> PredictionResult:
    """Predict ``p_a``, the probability that ``nick_a`` wins, for each pair in the test period.

    Probabilities come from Bradley-Terry strengths fitted to earlier events, regularised towards
    the average to limit the effect of small samples. The score is the mean log loss per fight.

    ``events`` is scanned once for the cutoff and once per period, so it must be deterministic.
    It is not materialized, since only the per-pair aggregates are needed afterwards.
    """
    fights = without_self_kills(events).select("nick_kill", "nick_death", _day_number())
    cutoff = fights.agg(_test_start_day(test_days)).first()[0]
    strengths = player_strength(
        fights.filter(F.col("day") < cutoff), prior=3.0, tolerance=0.05
    )

    a, b = (F.coalesce(f"{side}_strength", F.lit(1.0)) for side in ("a", "b"))
    win_probability = _MIN_PROBABILITY + (1 - 2 * _MIN_PROBABILITY) * a / (a + b)
    test_pairs = join_player_columns(
        aggregate_duels(fights.filter(F.col("day") >= cutoff)), strengths, "strength"
    )
    results = test_pairs.select(
        F.col("a").alias("nick_a"),
        F.col("b").alias("nick_b"),
        "a_wins",
        "b_wins",
        win_probability.alias("p_a"),
    )
    log_loss = F.expr(
        "-sum(a_wins * ln(p_a) + b_wins * ln(1 - p_a)) / sum(a_wins + b_wins)"
    )
    predictions, metrics = materialize_measured(results, log_loss=log_loss)
    return PredictionResult(predictions, metrics["log_loss"])


def predict_churn(events: DataFrame, days: int = 14) -> ChurnPredictionResult:
    """Predict churn risk in the last ``days`` for players active in the preceding ``days``.

    A logistic regression is trained on examples from one period earlier, whose labels are known
    before the test period starts. If they have fewer than two classes, as in a history of two
    periods or less, the method falls back to ``recent_activity``: fewer recent outcomes mean a
    higher risk. The score is the area under the ROC curve.
    """
    activity = (
        outcomes(events)
        .groupBy("nick", _day_number())
        .agg(F.count("*").alias("outcomes"))
    )
    activity, cutoff = _materialize_with_cutoff(activity, days)
    num_classes = F.size(F.collect_set("churned"))
    train_df, metrics = materialize_measured(
        _build_churn_examples(activity, cutoff - days, days), n=num_classes
    )

    if metrics["n"] == 2:
        method = "logistic_regression"
        risk = _fit_churn_risk(train_df)
    else:
        method = "recent_activity"
        risk = 1 / (1 + F.col("recent_outcomes"))
    test_df = _build_churn_examples(activity, cutoff, days)
    results = test_df.select(
        "nick", "recent_outcomes", "churned", risk.alias("churn_risk")
    )
    predictions, metrics = materialize_measured(results, n=num_classes)
    if metrics["n"] < 2:
        return ChurnPredictionResult(predictions, None, method)
    labelled = predictions.withColumn("label", F.col("churned").cast("double"))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="churn_risk")
    return ChurnPredictionResult(predictions, evaluator.evaluate(labelled), method)


def forecast_hourly_kills(
    events: DataFrame, half_life_days: float = 28.0
) -> PredictionResult:
    """Return forecast and actual kills for each hour of the last week. The score is the RMSE.

    The forecast averages two estimates from earlier active days, weighted by exponential decay:
    the hour-of-week mean, which is precise but noisy, and a smoothed estimate that distributes the
    weekday mean over the overall hour-of-day profile.
    """
    hour = floor_div(message_ms(), HOUR_MS).alias("hour")
    hourly = (
        with_known_time(events)
        .groupBy(_day_number(), hour)
        .agg(F.count("*").alias("kills"))
    )
    hourly, cutoff = _materialize_with_cutoff(hourly, _WEEK_DAYS)

    week_hours = _WEEK_DAYS * _DAY_HOURS
    hour_of_week = F.pmod(F.col("hour") - cutoff * _DAY_HOURS, F.lit(week_hours)).alias(
        "slot"
    )
    weight = F.pow(0.5, (cutoff - F.col("day")) / half_life_days)
    train_df = hourly.filter(F.col("day") < cutoff)
    weighted_kills = train_df.groupBy(hour_of_week).agg(
        F.sum(weight * F.col("kills")).alias("mass")
    )
    weekday_weights = (
        train_df.select("day")
        .distinct()
        .groupBy(F.pmod(F.col("day") - cutoff, F.lit(_WEEK_DAYS)).alias("weekday"))
        .agg(F.sum(weight).alias("weight"))
    )
    actual = hourly.filter(F.col("day") >= cutoff).select(hour_of_week, "kills")

    # The windows below run over the 168 rows of the test week.
    kill_sum = F.sum("mass")
    week_window = Window.partitionBy()
    hourly_share = F.try_divide(
        kill_sum.over(Window.partitionBy("clock")), kill_sum.over(week_window)
    )
    daily_mean = F.coalesce(
        F.try_divide(kill_sum.over(Window.partitionBy("weekday")), "weight"),
        F.try_divide(
            _DAY_HOURS * kill_sum.over(week_window), F.sum("weight").over(week_window)
        ),
    )
    smoothed_mean = F.zeroifnull(daily_mean * hourly_share)
    hour_of_week_mean = F.coalesce(F.try_divide("mass", "weight"), smoothed_mean)
    results = (
        events.sparkSession.range(
            0 if hourly.isEmpty() else week_hours, numPartitions=1
        )
        .selectExpr(
            "id AS slot",
            f"id DIV {_DAY_HOURS} AS weekday",
            f"id % {_DAY_HOURS} AS clock",
        )
        .join(weighted_kills, "slot", "left")
        .join(weekday_weights, "weekday", "left")
        .join(actual, "slot", "left")
        .fillna(0, ["mass", "kills"])
        .select(
            F.timestamp_millis(cutoff * DAY_MS + F.col("slot") * HOUR_MS).alias(
                "hour_start"
            ),
            F.col("kills").alias("actual_kills"),
            ((smoothed_mean + hour_of_week_mean) / 2).alias("forecast_kills"),
        )
    )
    rmse = F.expr("sqrt(avg(pow(forecast_kills - actual_kills, 2)))")
    predictions, metrics = materialize_measured(results, error=rmse)
    return PredictionResult(predictions, metrics["error"])


def _day_number() -> Column:
    return floor_div(message_ms(), DAY_MS).alias("day")


def _test_start_day(test_days: int) -> Column:
    """Return an aggregate expression for the first ``day`` of the trailing test period."""
    return F.zeroifnull(F.max("day")) + 1 - test_days


def _materialize_with_cutoff(df: DataFrame, test_days: int) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with the first ``day`` of its trailing test period."""
    df, metrics = materialize_measured(df, cutoff=_test_start_day(test_days))
    return df, metrics["cutoff"]


def _build_churn_examples(activity: DataFrame, cutoff: int, days: int) -> DataFrame:
    """Build features and churn labels for players active in the period before ``cutoff``.

    A player has churned if they have no activity in the following period.
    """
    days_ago = cutoff - F.col("day")
    recent_outcomes = F.when(days_ago > 0, F.col("outcomes"))
    features = F.array(
        F.log1p(F.sum(recent_outcomes)),
        F.log1p(F.zeroifnull(F.sum(F.when(days_ago <= days // 2, recent_outcomes)))),
        F.log1p(F.count(recent_outcomes)),
        F.log1p(F.min(F.when(days_ago > 0, days_ago))),
    )
    return (
        activity.filter(days_ago.between(1 - days, days))
        .groupBy("nick")
        .agg(
            F.sum(recent_outcomes).alias("recent_outcomes"),
            F.bool_and(days_ago > 0).alias("churned"),
            features.alias("features"),
        )
        .filter(F.col("recent_outcomes") > 0)
    )


def _fit_churn_risk(train_df: DataFrame) -> Column:
    """Fit a logistic regression and return its probability as an expression on ``features``."""
    examples = train_df.select(
        array_to_vector(F.col("features")).alias("features"),
        F.col("churned").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.05, maxIter=30, tol=1e-4).fit(examples)
    terms = (
        F.col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    )
    return logistic(sum(terms, F.lit(model.intercept)))
