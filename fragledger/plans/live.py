"""Queries that replay stored data through a streaming view and return its final table."""

from pyspark.sql import DataFrame, SparkSession

from fragledger.sources import tables
from fragledger.streaming import event_views, log_views, player_views
from fragledger.streaming.replay import Replay
from fragledger.streaming.views import LiveView
from fragledger.workspace import make_scratch_path


def stream_dedup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the topic's event stream."""
    return _replay_stream(
        event_views.UniqueEvents, tables.topic_records(spark, data_dir), output
    )


def stream_late_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flag accepted kills from messages older than one already seen, without dropping them."""
    return _replay_stream(
        event_views.LateEvents, tables.topic_records(spark, data_dir), output
    )


def stream_kills_per_minute(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count kills and active players per event-time minute, including late messages."""
    return _replay_stream(
        event_views.MinuteTimeline, tables.topic_records(spark, data_dir), output
    )


def stream_revenge_kills(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find kills where the victim had killed the killer within the previous five minutes."""
    return _replay_stream(
        event_views.RevengeKills, tables.topic_records(spark, data_dir), output
    )


def stream_player_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update player stats from the parsed kill lines."""
    return _replay_stream(
        player_views.PlayerStats, tables.kill_lines(spark, data_dir), output
    )


def stream_clan_leaderboard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain clan totals, attributing all of a player's stats to their latest clan."""
    return _replay_stream(
        player_views.ClanLeaderboard, tables.topic_records(spark, data_dir), output
    )


def stream_streak_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an alert whenever a kill streak reaches a dashboard tier threshold."""
    return _replay_stream(
        player_views.StreakAlerts, tables.topic_records(spark, data_dir), output
    )


def stream_play_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group each player's kills and deaths into play sessions."""
    return _replay_stream(
        player_views.PlaySessions, tables.topic_records(spark, data_dir), output
    )


def stream_error_bursts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect error bursts per service over five-minute sliding windows."""
    return _replay_stream(
        log_views.ErrorBursts, tables.service_logs(spark, data_dir), output, "line_no"
    )


def _replay_stream(
    kind: type[LiveView],
    source: DataFrame,
    output: str | None,
    offset_col: str = "record_offset",
) -> DataFrame:
    root = output or make_scratch_path(source.sparkSession, "live")
    replay = Replay(source, f"{root}/source", offset_col)
    view = kind(replay.stream, f"{root}/view")
    replay.run(view.catch_up)
    return view.result()
