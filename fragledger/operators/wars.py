"""Stats for fights between clans, attributed to the clan tags recorded in each event."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fragledger.functions.ids import message_ms, message_time
from fragledger.functions.times import MINUTE_MS, floor_div, period_start
from fragledger.operators.busy_keys import apply_per_key
from fragledger.operators.clans import clan_rankings
from fragledger.operators.events import is_kill, kills_and_deaths, outcomes
from fragledger.operators.joins import broadcast_if_small
from fragledger.operators.ordering import sessionize_spans, with_running_aggregates
from fragledger.operators.stats import merge_segment_summaries, stretches
from fragledger.schemas import ID_ORDER
from fragledger.workspace import materialize

BATTLE_PAUSE_MS = 10 * MINUTE_MS

_PAIR = ("clan_a", "clan_b")
_BATTLE = (*_PAIR, "battle_no")
_SIDES = ("cla_kill", "nick_kill", "cla_death", "nick_death")


def clan_head_to_head(events: DataFrame) -> DataFrame:
    """Return the score, player count per side and last fight time for every pair of clans."""
    player_totals = (
        outcomes(_filter_inter_clan_events(events))
        .groupBy(*_PAIR, "clan", "nick")
        .agg(F.count_if(is_kill()).alias("kills"), F.max("msg_id").alias("last_id"))
    )
    return (
        player_totals.groupBy(*_PAIR)
        .agg(
            *_kills_by_side(),
            F.count_if(F.col("clan") == F.col("clan_a")).alias("a_players"),
            F.count_if(F.col("clan") == F.col("clan_b")).alias("b_players"),
            message_time(F.max("last_id")).alias("last_fight_at"),
        )
        .withColumn("leader", _leading_clan())
    )


def battle_scoreboards(events: DataFrame, gap_ms: int = BATTLE_PAUSE_MS) -> DataFrame:
    """Rank both sides' players in each battle, with streaks and K/D from that battle only."""
    side_keys = [*_BATTLE, "side"]

    def build_scoreboards(fights: DataFrame, whole: bool) -> DataFrame:
        outcome_rows = _battle_outcomes(fights, gap_ms, whole).withColumn(
            "side", F.col("clan")
        )
        stats = merge_segment_summaries(
            stretches(outcome_rows, ID_ORDER, side_keys, whole), by=side_keys
        )
        return clan_rankings(stats if whole else materialize(stats), _BATTLE, whole)

    return apply_per_key(_clan_fights(events, *ID_ORDER), _PAIR, build_scoreboards)


def clan_battles(events: DataFrame, gap_ms: int = BATTLE_PAUSE_MS) -> DataFrame:
    """Return one row per battle, with its id range, duration, score, player count and winner.

    Fights are sessionized per pair of clans: a gap of ``gap_ms`` or more starts a new battle.
    """

    def aggregate_battles(fights: DataFrame, whole: bool) -> DataFrame:
        return _battle_totals(_battle_outcomes(fights, gap_ms, whole))

    return apply_per_key(_clan_fights(events, "msg_id"), _PAIR, aggregate_battles)


def _battle_totals(outcome_rows: DataFrame) -> DataFrame:
    first_id = F.min("first_id")
    last_id = F.max("last_id")
    return (
        outcome_rows.groupBy(*_BATTLE, "clan", "nick")
        .agg(
            F.count_if(is_kill()).alias("kills"),
            F.min("msg_id").alias("first_id"),
            F.max("msg_id").alias("last_id"),
        )
        .groupBy(*_BATTLE)
        .agg(
            first_id.alias("first_msg_id"),
            last_id.alias("last_msg_id"),
            (message_ms(last_id) - message_ms(first_id)).alias("duration_ms"),
            *_kills_by_side(),
            F.count_distinct("nick").alias("players"),
        )
        .withColumn("winner", _leading_clan())
    )


def clan_credit_shift(events: DataFrame) -> DataFrame:
    """Compare the totals recorded under each clan's tag with the totals of its current members."""
    player_clan_totals = materialize(
        outcomes(events)
        .groupBy("nick", "clan")
        .agg(*kills_and_deaths(), F.max(F.struct(*ID_ORDER, "role")).alias("last_seen"))
    )
    player_totals = player_clan_totals.groupBy("nick").agg(
        F.max_by(F.struct("clan", "kills"), "last_seen").alias("current"),
        F.sum("kills").alias("kills"),
        F.sum("deaths").alias("deaths"),
    )
    credited_totals = player_totals.groupBy("current.clan").agg(
        F.count("*").alias("members"),
        F.sum("kills").alias("credited_kills"),
        F.sum("deaths").alias("credited_deaths"),
        F.sum("current.kills").alias("kills_kept"),
    )
    earned_totals = player_clan_totals.groupBy("clan").agg(
        F.sum("kills").alias("earned_kills"), F.sum("deaths").alias("earned_deaths")
    )
    joined = earned_totals.join(credited_totals, "clan", "left").fillna(0)
    return joined.selectExpr(
        "clan",
        "members",
        "earned_kills",
        "earned_deaths",
        "credited_kills",
        "credited_deaths",
        "credited_kills - kills_kept AS kills_brought",
        "earned_kills - kills_kept AS kills_lost",
    )


def messages_with_fights(kills: DataFrame, left: str, right: str) -> DataFrame:
    """Return all kill lines of the messages that contain a fight between the two clans.

    These lines are sufficient to deduplicate those fights.
    """
    ids = (
        kills.filter(_is_clan_win(left, right) | _is_clan_win(right, left))
        .select("msg_id")
        .distinct()
    )
    return kills.join(broadcast_if_small(ids), "msg_id", "left_semi")


def clan_versus_timeline(events: DataFrame, left: str, right: str) -> DataFrame:
    """Return the running score between two clans for each UTC minute in which they fought."""
    left_won = _is_clan_win(left, right)
    right_won = _is_clan_win(right, left)
    minute_counts = (
        events.filter(left_won | right_won)
        .groupBy(period_start(message_ms(), MINUTE_MS).alias("minute_start"))
        .agg(
            F.count_if(left_won).alias("left_kills"),
            F.count_if(right_won).alias("right_kills"),
        )
    )
    totals = {"left_total": F.col("left_kills"), "right_total": F.col("right_kills")}
    kill_diff = F.col("left_total") - F.col("right_total")
    leader = F.when(kill_diff > 0, "left").when(kill_diff < 0, "right").otherwise("tie")
    return with_running_aggregates(
        minute_counts, [], ["minute_start"], sums=totals
    ).withColumn("leader", leader)


def _is_clan_win(winner: str, loser: str) -> Column:
    return (F.col("cla_kill") == winner) & (F.col("cla_death") == loser)


def _clan_fights(events: DataFrame, *columns: str) -> DataFrame:
    """Return inter-clan fights with the killer, victim and given columns.

    The projection is materialized so that repeated reads are cheap.
    """
    return _filter_inter_clan_events(materialize(events.select(*columns, *_SIDES)))


def _battle_outcomes(fights: DataFrame, gap_ms: int, whole: bool) -> DataFrame:
    """Sessionize fights per pair of clans and return their outcomes with a ``battle_no``."""
    if whole:
        time_bounds = {"first_ms": message_ms(), "last_ms": message_ms()}
        sessionized = sessionize_spans(
            fights.dropna(subset="msg_id").withColumns(time_bounds), _PAIR, gap_ms
        )
        return outcomes(
            sessionized.select(*fights.columns, F.col("chain_no").alias("battle_no"))
        )
    fights = fights.withColumn("period", floor_div(message_ms(), gap_ms))
    spans = fights.groupBy(*_PAIR, "period").agg(
        message_ms(F.min("msg_id")).alias("first_ms"),
        message_ms(F.max("msg_id")).alias("last_ms"),
    )
    sessionized = sessionize_spans(spans, _PAIR, gap_ms).withColumnRenamed(
        "chain_no", "battle_no"
    )
    periods = materialize(sessionized.select(*_BATTLE, "period"))
    return outcomes(fights.join(periods, [*_PAIR, "period"]))


def _filter_inter_clan_events(events: DataFrame) -> DataFrame:
    """Keep events between different clans and add the sorted pair as ``clan_a`` and ``clan_b``."""
    clans = F.col("cla_kill"), F.col("cla_death")
    pair = {"clan_a": F.least(*clans), "clan_b": F.greatest(*clans)}
    return events.filter(clans[0] != clans[1]).withColumns(pair)


def _kills_by_side() -> list[Column]:
    return [
        F.expr(f"sum(if(clan = clan_{side}, kills, 0)) AS {side}_kills")
        for side in "ab"
    ]


def _leading_clan() -> Column:
    kill_diff = F.col("a_kills") - F.col("b_kills")
    return F.when(kill_diff > 0, F.col("clan_a")).when(kill_diff < 0, F.col("clan_b"))
