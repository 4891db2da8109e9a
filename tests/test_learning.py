"""Tests for the ML models against simple baselines on held-out days and on synthetic patterns."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fragledger.functions.ids import message_ms
from fragledger.models import prediction, profiles, templates
from fragledger.plans.inputs import history
from fragledger.workspace import materialize
from tests.support import (
    DAY,
    HOUR,
    collect_by_key,
    events,
    make_df,
    make_message_id,
    format_kill_line,
    collect_rows,
)


@pytest.fixture(scope="module")
def sample(spark, medium_dir):
    return materialize(history(spark, medium_dir))


@pytest.fixture(scope="module")
def table(sample):
    """The sample events in pandas, with their hour and ``age`` in days before the last day."""
    pdf = (
        sample.select("nick_kill", "nick_death", message_ms().alias("ms"))
        .toArrow()
        .to_pandas()
    )
    return pdf.assign(hour=pdf.ms // HOUR, age=pdf.ms.max() // DAY - pdf.ms // DAY)


def compute_roc_auc(risk, churned):
    differences = np.subtract.outer(risk[churned].to_numpy(), risk[~churned].to_numpy())
    return (np.sign(differences).mean() + 1) / 2


def test_duel_log_loss_is_comparable_to_smoothed_kd_baseline(sample, table):
    kills_pdf = table[table.nick_kill != table.nick_death]
    train_pdf = kills_pdf[kills_pdf.age >= 7]
    test_pdf = kills_pdf[kills_pdf.age < 7]
    winner_kd, loser_kd = (
        (nicks.map(train_pdf.nick_kill.value_counts()).fillna(0) + 2)
        / (nicks.map(train_pdf.nick_death.value_counts()).fillna(0) + 2)
        for nicks in (test_pdf.nick_kill, test_pdf.nick_death)
    )

    predictions_df, log_loss = prediction.predict_duels(sample)

    pdf = predictions_df.toArrow().to_pandas()
    losses = -pdf.a_wins * np.log(pdf.p_a) - pdf.b_wins * np.log(1 - pdf.p_a)
    assert (pdf.a_wins + pdf.b_wins).sum() == len(test_pdf)
    assert pdf.p_a.between(0, 1, inclusive="neither").all()
    assert log_loss == pytest.approx(losses.sum() / len(test_pdf))
    assert log_loss <= 1.03 * -np.log(winner_kd / (winner_kd + loser_kd)).mean()


def test_duel_model_does_not_train_on_test_week(spark):
    kills = [("a", "b", 0)] * 9 + [("b", "a", 7 * DAY)] * 99 + [("new", "newer", DAY)]
    predictions_df, _ = prediction.predict_duels(
        events(spark, kills + [("a", "a", 99 * DAY)])
    )
    actual = collect_by_key(predictions_df)
    assert actual["a"][:3] == ("b", 0, 99) and actual["a"][3] > 0.7
    assert actual["new"] == ("newer", 1, 0, pytest.approx(0.5))


def test_churn_auc_is_comparable_to_recent_activity_baseline(sample, table):
    activity_pdf = table.melt("age", ["nick_kill", "nick_death"], value_name="nick")

    predictions_df, auc, method = prediction.predict_churn(sample)
    assert method == "logistic_regression"

    pdf = predictions_df.toArrow().to_pandas().set_index("nick")
    recent_counts = activity_pdf[activity_pdf.age.between(14, 27)].nick.value_counts()
    assert pdf.recent_outcomes.to_dict() == recent_counts.to_dict()
    assert (
        pdf.churned == ~pdf.index.isin(activity_pdf[activity_pdf.age < 14].nick)
    ).all()
    assert auc == pytest.approx(compute_roc_auc(pdf.churn_risk, pdf.churned))
    assert auc >= compute_roc_auc(-pdf.recent_outcomes, pdf.churned) - 0.02


def test_churn_model_does_not_train_on_test_period(sample, table):
    before_test_period = message_ms() < int(table[table.age < 14].ms.min())
    downsampled_df = sample.where(before_test_period | (F.length("nick_kill") % 3 == 0))
    full_df, subset_df = (
        prediction.predict_churn(df).predictions for df in (sample, downsampled_df)
    )
    assert subset_df.where("churned").count() > full_df.where("churned").count()
    risks = [
        dict(collect_rows(df.select("nick", "churn_risk")))
        for df in (full_df, subset_df)
    ]
    assert risks[0] == pytest.approx(risks[1])


def test_churn_falls_back_to_recent_activity_without_training_data(spark):
    kills = [("a", "b", 0), ("a", "c", 0), ("a", "d", 14 * DAY)]
    predictions_df, _, method = prediction.predict_churn(events(spark, kills))
    actual = collect_by_key(predictions_df)
    assert method == "recent_activity"
    assert actual == {"a": (2, False, 1 / 3), "b": (1, True, 0.5), "c": (1, True, 0.5)}


def test_forecast_beats_weekly_seasonal_naive_baseline(sample, table):
    end = (table.hour.max() // 24 + 1) * 24
    counts = (
        table.hour.value_counts()
        .reindex(range(end - 336, end), fill_value=0)
        .to_numpy()
    )

    predictions_df, rmse = prediction.forecast_hourly_kills(sample)

    _, actual, forecast = map(np.array, zip(*sorted(collect_rows(predictions_df))))
    assert list(actual) == list(counts[168:]) and forecast.min() >= 0
    assert rmse == pytest.approx(np.sqrt(np.mean((forecast - actual) ** 2)))
    assert rmse <= np.sqrt(np.mean((counts[:168] - actual) ** 2))


def test_forecast_does_not_train_on_test_week(spark):
    train_kills = [
        ("a", "b", day * DAY + 20 * HOUR) for day in range(3) for _ in range(4)
    ]
    predictions_df, _ = prediction.forecast_hourly_kills(
        events(spark, train_kills + [("a", "b", 9 * DAY)])
    )
    forecast = [value for *_, value in sorted(collect_rows(predictions_df))]
    assert forecast == pytest.approx([4 * (hour % 24 == 20) for hour in range(168)])


def test_player_clusters_have_lower_inertia_than_activity_quintiles(sample):
    clusters_df = profiles.cluster_players(sample)

    pdf = clusters_df.toArrow().to_pandas()
    log_counts = np.log1p(pdf[list(profiles.STYLE_COUNTS)])
    features = (log_counts - log_counts.mean()) / log_counts.std(ddof=0)
    centroids = features.groupby(pdf.cluster).mean().to_numpy()
    nearest_cluster = (
        ((features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    )
    quintiles = ((pdf.kills + pdf.deaths).rank(method="first") - 1) * 5 // len(pdf)
    inertias = [
        ((features - features.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        for labels in (pdf.cluster, quintiles)
    ]
    assert len(centroids) == 5 and (nearest_cluster == pdf.cluster).mean() >= 0.95
    assert inertias[0] <= inertias[1]
    sizes_df = profiles.summarize_clusters(clusters_df).select("cluster", "players")
    assert dict(collect_rows(sizes_df)) == pdf.cluster.value_counts().to_dict()


def test_clustering_handles_fewer_players_than_clusters(spark):
    clusters_df = profiles.cluster_players(
        events(spark, [("a", "a", 0), ("a", "b", DAY), ("b", "a", DAY)])
    )
    assert collect_by_key(clusters_df.drop("cluster")) == {
        "a": (2, 2, 2, 1),
        "b": (1, 1, 1, 1),
    }
    assert clusters_df.where("cluster BETWEEN 0 AND 4").count() == 2


def test_injected_cheaters_rank_as_most_suspicious(spark):
    rng = random.Random(2)
    normal_players = [f"p{n}" for n in range(80)]

    def random_evening_ms():
        return rng.randrange(10) * DAY + rng.randrange(19, 22) * HOUR

    kills = [(*rng.sample(normal_players, 2), random_evening_ms()) for _ in range(3000)]
    kills += [
        ("sleepless", rng.choice(normal_players), hour * HOUR) for hour in range(240)
    ]
    kills += [
        (*pair, random_evening_ms())
        for pair in [("main", "mule"), ("x", "y"), ("y", "x")] * 60
    ]

    suspects_df = profiles.rank_suspicious_players(events(spark, kills))

    assert collect_by_key(
        suspects_df.where("place <= 4").select("nick", "suspicion", "partner")
    ) == {
        "sleepless": ("bot", None),
        "main": ("boosted", "mule"),
        "x": ("trader", "y"),
        "y": ("trader", "x"),
    }
    assert suspects_df.where("score > 5").count() == 4


def test_template_mining_separates_unknown_verb_and_groups_free_text(spark):
    # Synthetic messages: parseable kills, the same with a verb no grammar supports, and free text.
    kills = [
        format_kill_line(f"C{n}/a*{n}", f"龍/<b{n}>", f"1{n}:00") for n in range(10)
    ]
    free_text = [f"talk {'a' * n}" for n in range(50)]
    lines = (
        kills
        + [line.replace("matou", "slew") for line in kills]
        + free_text
        + ["Report", ""] * 5
    )
    rows = [(make_message_id(n), line) for n, line in enumerate(lines)]

    templates_df = templates.line_templates(
        make_df(spark, rows, "msg_id BIGINT, content STRING")
    )

    player_template = "{emoji} `[{clan}]`**{nick}**"
    assert collect_by_key(
        templates_df.select("template", "lines", "near_misses", "example")
    ) == {
        f":crossed_swords: `{{time}}` {player_template} slew {player_template}": (
            10,
            10,
            lines[10],
        ),
        "{text}": (50, 0, "talk "),
        "Report": (5, 0, "Report"),
    }
