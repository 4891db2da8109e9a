"""Opponent-adjusted player ratings. Self-kills do not count as fights and are ignored.

Events are first aggregated to one row per pair, so an iteration scales with the number of pairs
rather than kills. Iterative fits leave the pairs in place and move only the per-player values. In
the Elo calculation, every join on a player is followed by a shuffle on another key, which lets
Spark split the skewed partition of a player with very many opponents.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fragledger.files import HadoopDirectory
from fragledger.functions.ids import message_ms
from fragledger.functions.scores import logistic
from fragledger.functions.times import utc_week
from fragledger.models.fixed_point import solve
from fragledger.models.opponents import opponent_lookup
from fragledger.operators.duels import (
    aggregate_duels,
    unpivot_duels,
    join_player_columns,
)
from fragledger.operators.events import with_known_time
from fragledger.workspace import discard, materialize, make_scratch_path

# Elo: the initial rating, the rating difference for 10:1 odds, and K = min(32, 700 / games).
ELO_START = 1500.0
ELO_SCALE = 400.0
ELO_MAX_K = 32.0
ELO_WEEKLY_STAKE = 700.0

_ELO_SCHEMA = "nick STRING, week_start DATE, games BIGINT, wins BIGINT, rating DOUBLE, next_week DATE"


def dominance_rank(
    events: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute PageRank, where each death passes a share of the victim's ``score`` to the killer.

    Scores average 1, and each is within ``tolerance`` (relative) of the exact solution.
    """
    pairs = materialize(aggregate_duels(events))
    wins = unpivot_duels(pairs).filter(F.col("wins") > 0)
    reset_prob = 1 - damping
    contribution = F.try_divide("value", "deaths").alias("value")
    inflow = F.sum(F.col("wins") * F.col("opponent_value")).alias("inflow")
    next_value = reset_prob + damping * F.zeroifnull("inflow")
    updates = {
        "proposal": next_value,
        "error": F.abs(next_value - F.col("value")) / reset_prob,
    }

    def step(players: DataFrame) -> DataFrame:
        inflows = (
            join_values(players.select("nick", contribution))
            .groupBy("nick")
            .agg(inflow)
        )
        return players.join(inflows, "nick", "left").withColumns(updates)

    # Redistributing the score of dangling nodes (players with no deaths) only scales the solution,
    # so the final normalisation covers it. Before normalisation, a residual of e * reset_prob
    # bounds every relative error by e.
    stats = _aggregate_duel_stats(pairs)
    initial = stats.drop("opponents").withColumn("value", F.lit(1.0))
    with opponent_lookup(wins, stats) as join_values:
        solution = solve(initial, step, tolerance / (2 + tolerance))
    discard(pairs, stats)
    score = F.col("proposal") / solution.agg(F.avg("proposal")).scalar()
    return solution.select("nick", "kills", "deaths", score.alias("score"))


def player_strength(
    events: DataFrame, prior: float = 1.0, tolerance: float = 0.009
) -> DataFrame:
    """Fit a Bradley-Terry model: ``strength`` s beats strength t with probability s / (s + t).

    Each player also gets ``prior`` virtual wins and as many losses against strength 1. Fitting ends
    when each player's ``expected_wins`` is within ``tolerance`` (relative) of kills plus ``prior``.
    """
    pairs = materialize(aggregate_duels(events))
    log_strength = F.col("value")
    log_odds = F.col("own_value") - F.col("opponent_value")
    # Compute both probabilities directly, since 1 - p loses precision when p is close to 1.
    upset_aggs = (
        F.sum(F.col("wins") * logistic(-log_odds)).alias("upsets"),
        F.sum(F.col("losses") * logistic(log_odds)).alias("slips"),
    )

    # Newman's update (2023) on log strengths balances unexpected wins against unexpected losses.
    # All players are updated simultaneously, so the step is damped to prevent oscillation.
    upset_wins = F.col("upsets") + prior * logistic(-log_strength)
    upset_losses = F.col("slips") + prior * logistic(log_strength)
    target = F.col("kills") + prior
    updates = {
        "proposal": log_strength + 0.8 * F.log(F.try_divide(upset_wins, upset_losses)),
        "expected_wins": target - upset_wins + upset_losses,
        "error": F.abs(upset_wins - upset_losses) / target,
    }

    def step(players: DataFrame) -> DataFrame:
        totals = join_values(players).groupBy("nick").agg(*upset_aggs)
        return players.join(totals, "nick").withColumns(updates).drop("upsets", "slips")

    stats = _aggregate_duel_stats(pairs)
    initial = stats.drop("opponents").withColumn(
        "value", F.log(target / (F.col("deaths") + prior))
    )
    with opponent_lookup(unpivot_duels(pairs), stats) as join_values:
        solution = solve(initial, step, tolerance)
    discard(pairs, stats)
    return solution.select(
        "nick",
        "kills",
        "deaths",
        F.exp(log_strength).alias("strength"),
        "expected_wins",
    )


def weekly_elo(events: DataFrame) -> DataFrame:
    """Compute each player's Elo ``rating`` after every active week; a week is one rating period.

    Ratings are partitioned by the player's next active week, so each iteration reads and writes
    only the rows of that week's players.
    """
    dated_events = with_known_time(events).withColumn(
        "week_start", utc_week(message_ms())
    )
    pairs = _materialize_by_week(aggregate_duels(dated_events, "week_start"))
    next_week = F.lead("week_start").over(
        Window.partitionBy("nick").orderBy("week_start")
    )
    active_weeks = unpivot_duels(pairs).select("nick", "week_start").distinct()
    player_weeks = _materialize_by_week(active_weeks.withColumn("next_week", next_week))
    # Weeks depend on earlier ratings, so they run sequentially; each reads only its own partition.
    weeks = sorted(
        row.week_start for row in pairs.select("week_start").distinct().collect()
    )

    a_rating, b_rating, rating = (
        F.coalesce(name, F.lit(ELO_START))
        for name in ("a_rating", "b_rating", "rating")
    )
    a_win_prob = 1 / (1 + F.pow(10.0, (b_rating - a_rating) / ELO_SCALE))
    fights = F.col("wins") + F.col("losses")
    week_totals = (
        F.sum(fights).alias("games"),
        F.sum("wins").alias("wins"),
        F.sum(fights * F.col("chance")).alias("expected"),
    )
    k_factor = F.least(F.lit(ELO_MAX_K), ELO_WEEKLY_STAKE / F.col("games"))
    new_rating = rating + k_factor * (F.col("wins") - F.col("expected"))

    spark = events.sparkSession
    path = make_scratch_path(events.sparkSession, "elo")
    HadoopDirectory(spark, path).make_folder("")
    for week in weeks:
        week_filter = F.col("week_start") == week
        history = spark.read.schema(_ELO_SCHEMA).parquet(path)
        previous = history.filter(F.col("next_week") == week).select("nick", "rating")
        rated = join_player_columns(pairs.filter(week_filter), previous, "rating")
        updated = (
            unpivot_duels(
                rated, chance=(a_win_prob, 1 - a_win_prob), rating=(a_rating, b_rating)
            )
            .groupBy("nick")
            .agg(*week_totals, F.max("rating").alias("rating"))
            .join(player_weeks.filter(week_filter), "nick")
            .withColumn("rating", new_rating)
        )
        updated.select(history.columns).write.parquet(
            path, mode="append", partitionBy="next_week"
        )
    ratings = materialize(
        spark.read.schema(_ELO_SCHEMA).parquet(path).drop("next_week")
    )
    HadoopDirectory(spark, path).remove_all()
    discard(pairs, player_weeks)
    return ratings


def _materialize_by_week(rows: DataFrame) -> DataFrame:
    return materialize(rows.hint("rebalance", "week_start"), "week_start")


def _aggregate_duel_stats(pairs: DataFrame) -> DataFrame:
    """Aggregate kills, deaths and opponent count for each player in ``pairs``."""
    totals = F.sum("wins").alias("kills"), F.sum("losses").alias("deaths")
    opponent_count = F.count("*").alias("opponents")
    return materialize(
        unpivot_duels(pairs).groupBy("nick").agg(*totals, opponent_count)
    )
