"""Queries for player ratings, approximate aggregates and predictions."""

from pyspark.sql import DataFrame, SparkSession

from fragledger.models import network, prediction, profiles, ratings, similarity
from fragledger.operators import estimates
from fragledger.plans.inputs import history
from fragledger.reporting import report
from fragledger.sources import tables


def player_dominance_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank players by dominance, giving more weight to kills of strong opponents."""
    return ratings.dominance_rank(history(spark, data_dir))


def player_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each player's strength, an opponent-adjusted K/D, from pairwise kills."""
    return ratings.player_strength(history(spark, data_dir))


def weekly_elo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Elo ratings with weekly rating periods."""
    return ratings.weekly_elo(history(spark, data_dir))


def fight_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fight graph's connected components, within which rankings are comparable."""
    return network.fight_components(tables.kill_lines(spark, data_dir))


def clan_alliances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split clans into two opposing alliances to suggest sides for the versus view."""
    return network.clan_alliances(history(spark, data_dir))


def similar_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find player pairs with similar opponent sets, such as squad mates or alternate accounts."""
    return similarity.similar_players(tables.kill_lines(spark, data_dir))


def approx_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active players for each day."""
    return estimates.active_players(tables.kill_lines(spark, data_dir))


def approx_kd_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly K/D percentiles as benchmarks for average, good and exceptional play."""
    return estimates.kd_percentiles(history(spark, data_dir))


def approx_heavy_killers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters: players with at least one percent of a day's kills."""
    return estimates.heavy_killers(history(spark, data_dir))


def approx_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly ingestion lag, from message post time to topic append time."""
    return estimates.ingest_lag(tables.topic_records(spark, data_dir))


def approx_batch_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily batch latency percentiles from the logs, with trigger interval overruns."""
    return estimates.batch_latency(tables.service_logs(spark, data_dir))


def predict_duel_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the winner of each matchup in the last week and log the test log loss."""
    predictions, log_loss = prediction.predict_duels(history(spark, data_dir))
    report("duel_model_tested", log_loss=log_loss)
    return predictions


def predict_player_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict churn of active players in the last two weeks and log the method and ROC AUC."""
    predictions, roc_auc, method = prediction.predict_churn(history(spark, data_dir))
    report("churn_model_tested", method=method, roc_area=roc_auc)
    return predictions


def forecast_hourly_kills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and forecast hourly kills for the last week and log the test RMSE."""
    predictions, rmse = prediction.forecast_hourly_kills(history(spark, data_dir))
    report("forecast_tested", rmse=rmse)
    return predictions


def cluster_play_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster players into five play styles and log each cluster's size and centroid."""
    players = profiles.cluster_players(history(spark, data_dir))
    for cluster in profiles.summarize_clusters(players).collect():
        report("play_style_found", **cluster.asDict())
    return players


def score_suspicious_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank players by how closely they resemble bots, boosted accounts or kill traders."""
    return profiles.rank_suspicious_players(history(spark, data_dir))
