"""Events aggregated to one row per pair of opponents: the edges of the fight graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_duels(
    events: DataFrame,
    *group_cols: str,
    winner: str = "nick_kill",
    loser: str = "nick_death",
) -> DataFrame:
    """Count ``a_wins`` and ``b_wins`` for each pair of opponents, ordered so that ``a < b``."""
    killer, victim = F.col(winner), F.col(loser)
    return (
        events.filter(killer != victim)
        .groupBy(
            *group_cols,
            F.least(killer, victim).alias("a"),
            F.greatest(killer, victim).alias("b"),
        )
        .agg(
            F.count_if(killer < victim).alias("a_wins"),
            F.count_if(killer > victim).alias("b_wins"),
        )
    )


def unpivot_duels(
    pairs: DataFrame, **extra_columns: tuple[Column, Column]
) -> DataFrame:
    """Unpivot each duel into two rows with ``nick``, ``opponent``, ``wins`` and ``losses``.

    Each keyword adds a column, given as its value for side ``a`` and its value for side ``b``.
    """
    columns = {
        "nick": (F.col("a"), F.col("b")),
        "opponent": (F.col("b"), F.col("a")),
        "wins": (F.col("a_wins"), F.col("b_wins")),
        "losses": (F.col("b_wins"), F.col("a_wins")),
    } | extra_columns
    is_a = F.col("_is_a")
    return (
        pairs.withColumn("_is_a", F.explode(F.lit([True, False])))
        .withColumns(
            {name: F.when(is_a, a).otherwise(b) for name, (a, b) in columns.items()}
        )
        .drop("_is_a", "a", "b", "a_wins", "b_wins")
    )


def join_player_columns(
    pairs: DataFrame, players: DataFrame, *columns: str
) -> DataFrame:
    """Join both sides on ``nick``, adding ``a_<column>`` and ``b_<column>``; null if unmatched."""
    for side in ("a", "b"):
        lookup_df = players.select("nick", *columns).toDF(
            side, *(f"{side}_{c}" for c in columns)
        )
        pairs = pairs.join(lookup_df, side, "left")
    return pairs
