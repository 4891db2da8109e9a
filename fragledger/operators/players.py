"""Player reports built from deduplicated events or the stats table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fragledger.functions.ids import message_ms, message_time
from fragledger.functions.scores import STREAK_TIERS, player_kd, streak_tier
from fragledger.functions.times import utc_day, utc_week
from fragledger.operators.busy_keys import apply_per_key
from fragledger.operators.duels import aggregate_duels, unpivot_duels
from fragledger.operators.events import (
    is_kill,
    kills_and_deaths,
    outcomes,
    with_known_time,
)
from fragledger.operators.joins import look_up
from fragledger.operators.ordering import (
    collapse_runs,
    number_rows,
    number_runs,
    with_running_aggregates,
    top_rows,
)
from fragledger.operators.stats import merge_segment_summaries, stretches
from fragledger.schemas import ID_ORDER
from fragledger.workspace import materialize

_OUTCOME_ORDER = (*ID_ORDER, "role")


def streak_tiers(stats: DataFrame) -> DataFrame:
    """Assign each player a ``tier`` by best kill streak and count clan members in that tier."""
    tier = streak_tier(F.col("kill_streak")).alias("tier")
    player_tiers = stats.select("nick", "clan", "kill_streak", tier)
    peer_counts = player_tiers.groupBy("clan", "tier").agg(
        F.count("*").alias("clan_peers")
    )
    return look_up(player_tiers, peer_counts, ["clan", "tier"])


def kill_streak_runs(
    events: DataFrame, min_kills: int = min(STREAK_TIERS)
) -> DataFrame:
    """Return streaks of at least ``min_kills`` kills. ``ended_by`` is null for ongoing streaks."""
    outcomes_df = outcomes(materialize(events.drop("hora"))).select(
        "nick", "opponent", *_OUTCOME_ORDER
    )
    return apply_per_key(
        outcomes_df, ["nick"], lambda df, whole: _streak_runs(df, min_kills, whole)
    )


def _streak_runs(outcomes_df: DataFrame, min_kills: int, whole: bool) -> DataFrame:
    # The "life" column groups consecutive kills with the death that ends the streak.
    death_flag = (~is_kill()).cast("int")
    timelines = with_running_aggregates(
        outcomes_df,
        ["nick"],
        _OUTCOME_ORDER,
        sums={"deaths_so_far": death_flag},
        whole=whole,
    )
    opponent_stats = timelines.groupBy(
        "nick", (F.col("deaths_so_far") - death_flag).alias("life"), "role", "opponent"
    ).agg(
        F.count_if(is_kill()).alias("kills"),
        F.min(F.when(is_kill(), message_time())).alias("started_at"),
        F.max(F.when(is_kill(), message_time())).alias("last_kill_at"),
    )
    streaks = (
        opponent_stats.groupBy("nick", "life")
        .agg(
            F.sum("kills").alias("kills"),
            F.count_if(is_kill()).alias("victims"),
            F.min("started_at").alias("started_at"),
            F.max("last_kill_at").alias("last_kill_at"),
            F.max(F.when(~is_kill(), F.col("opponent"))).alias("ended_by"),
        )
        .filter(F.col("kills") >= min_kills)
    )
    streaks = streaks if whole else materialize(streaks)
    return number_rows(streaks, ["nick"], ["life"], "run_no", whole).select(
        "nick", "run_no", "kills", "victims", "started_at", "last_kill_at", "ended_by"
    )


def clan_membership_history(events: DataFrame) -> DataFrame:
    """Build each player's clan history (SCD Type 2). The current row has a null ``valid_to``."""
    first_msg_id = F.min("msg_id").alias("msg_id")
    segments = collapse_runs(
        outcomes(events),
        ["nick"],
        _OUTCOME_ORDER,
        "clan",
        first_msg_id,
        *kills_and_deaths()
    )
    memberships = (
        number_runs(segments, ["nick"], ["position"], "clan", "spell_no")
        .groupBy("nick", "spell_no", "clan")
        .agg(
            first_msg_id, F.sum("kills").alias("kills"), F.sum("deaths").alias("deaths")
        )
        .withColumn("valid_from", message_time())
    )
    end_times = memberships.selectExpr(
        "nick", "spell_no - 1 AS spell_no", "valid_from AS valid_to"
    )
    return memberships.join(end_times, ["nick", "spell_no"], "left").select(
        "nick", "spell_no", "clan", "valid_from", "valid_to", "kills", "deaths"
    )


def clan_transfers(memberships: DataFrame) -> DataFrame:
    """Count weekly transfers between clans and sum the kills from the preceding memberships."""
    previous_memberships = memberships.selectExpr(
        "nick", "spell_no + 1 AS spell_no", "clan AS from_clan", "kills AS kills_before"
    )
    week_start = utc_week(F.unix_millis("valid_from")).alias("week_start")
    return (
        memberships.join(previous_memberships, ["nick", "spell_no"])
        .groupBy(week_start, "from_clan", F.col("clan").alias("to_clan"))
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("nick").alias("players"),
            F.sum("kills_before").alias("kills_before"),
        )
    )


def player_rivals(events: DataFrame) -> DataFrame:
    """Return each player's most frequent victim and killer, breaking ties by ascending nick."""
    wins, losses = F.col("wins"), F.col("losses")
    victim_sort_key = F.struct((-wins).alias("rank"), "opponent", "wins")
    killer_sort_key = F.struct((-losses).alias("rank"), "opponent", "wins", "losses")
    return (
        unpivot_duels(aggregate_duels(events))
        .groupBy("nick")
        .agg(
            F.count("*").alias("opponents"),
            F.min(F.when(wins > 0, victim_sort_key)).alias("victim"),
            F.min(F.when(losses > 0, killer_sort_key)).alias("killer"),
        )
        .select(
            "nick",
            "opponents",
            F.col("victim.opponent").alias("top_victim"),
            F.zeroifnull("victim.wins").alias("top_victim_kills"),
            F.col("killer.opponent").alias("nemesis"),
            F.zeroifnull("killer.losses").alias("nemesis_kills"),
            F.zeroifnull("killer.wins").alias("kills_on_nemesis"),
        )
    )


def daily_top_killers(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` killers per UTC day, with stats that reset at midnight."""
    dated_events = events.withColumn("day", utc_day(message_ms()))
    group_cols = ["day", "place"]
    kill_counts = dated_events.groupBy("day", F.col("nick_kill").alias("nick")).count()
    ranked_df = top_rows(
        kill_counts, ["day"], [F.desc("count"), "nick"], limit, "place"
    ).drop("count")
    # Broadcast the top killers (at most ``limit`` per day) so only their outcomes need sorting.
    top_killers = F.broadcast(materialize(ranked_df))
    summaries = stretches(
        outcomes(dated_events).join(top_killers, ["day", "nick"]), ID_ORDER, group_cols
    )
    return merge_segment_summaries(summaries, group_cols).select(
        "day", "place", "nick", "clan", "kills", "deaths", "kd", "kill_streak"
    )


def rolling_player_form(events: DataFrame) -> DataFrame:
    """Compute rolling seven-calendar-day K/D and cumulative K/D per player and active day."""
    # Aggregation leaves one row per player and day, so the date range bounds the window size.
    cumulative_window = Window.partitionBy("nick").orderBy(F.unix_date("day"))
    rolling_window = cumulative_window.rangeBetween(-6, Window.currentRow)
    kills, deaths = F.sum("kills"), F.sum("deaths")
    return (
        outcomes(events)
        .groupBy("nick", utc_day(message_ms()).alias("day"))
        .agg(*kills_and_deaths())
        .withColumns(
            {
                "kills_7d": kills.over(rolling_window),
                "deaths_7d": deaths.over(rolling_window),
                "kd_7d": player_kd(
                    kills.over(rolling_window), deaths.over(rolling_window)
                ),
                "kd_to_date": player_kd(
                    kills.over(cumulative_window), deaths.over(cumulative_window)
                ),
            }
        )
    )


def kill_farming_pairs(
    events: DataFrame, min_kills: int = 10, min_ratio: int = 10
) -> DataFrame:
    """Find killer-victim pairs with at least ``min_kills`` kills in a UTC day.

    The kill count must also be at least ``min_ratio`` times the count in the opposite direction.
    """
    daily_duels = unpivot_duels(
        aggregate_duels(events.withColumn("day", utc_day(message_ms())), "day")
    )
    daily_totals = daily_duels.groupBy("day", "nick").agg(
        F.sum("wins").alias("day_kills")
    )
    wins, losses = F.col("wins"), F.col("losses")
    farming_pairs = daily_duels.filter(
        (wins >= min_kills) & (wins >= min_ratio * losses)
    )
    return look_up(farming_pairs, daily_totals, ["day", "nick"]).select(
        "day",
        F.col("nick").alias("nick_kill"),
        F.col("opponent").alias("nick_death"),
        wins.alias("kills"),
        losses.alias("kills_back"),
        (wins / F.col("day_kills")).alias("share_of_day"),
    )


def weekly_retention(kills: DataFrame) -> DataFrame:
    """Compute weekly cohort retention, grouping players by their first active week."""
    # The collected sets and window partitions each hold at most one entry per calendar week.
    player_weeks = (
        outcomes(with_known_time(kills))
        .groupBy("nick")
        .agg(F.collect_set(utc_week(message_ms())).alias("weeks"))
        .select(
            F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week")
        )
    )
    weeks_since = (F.datediff("week", "cohort_week") / 7).cast("int")
    return (
        player_weeks.groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(F.count("*").alias("active_players"))
        .withColumn(
            "cohort_size",
            F.max("active_players").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", F.col("active_players") / F.col("cohort_size"))
    )
