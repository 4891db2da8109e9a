"""Kill/death ratios, streak tiers and probabilities."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each minimum kill streak length to its dashboard colour.
STREAK_TIERS = {3: "yellow", 5: "orange", 10: "red"}
NO_TIER = "transparent"


def player_kd(kills: Column, deaths: Column) -> Column:
    """Return ``kills / max(deaths, 1)``, rounded half up to two places using decimal arithmetic."""
    return F.round(kills.cast("decimal(19,0)") / F.greatest(deaths, F.lit(1)), 2).cast(
        "double"
    )


def clan_kd_label(kills: Column, deaths: Column) -> Column:
    """Format a clan's K/D ratio with one or two decimals, or as ``∞`` if it has no deaths.

    Unlike the player ratio, this rounds the floating-point value: 1/8 is 0.12 and 107/40 is 2.67.
    That requires ``format_number``; ``round`` and ``bround`` use the shortest decimal form.
    """
    label = F.call_function("format_number", F.try_divide(kills, deaths), F.lit("0.0#"))
    return F.coalesce(label, F.lit("∞"))


def streak_tier(streak: Column) -> Column:
    """Return the highest tier the streak has reached, or null for a null streak."""
    tier = F.when(streak.isNotNull(), NO_TIER)
    for min_length, name in sorted(STREAK_TIERS.items()):
        tier = F.when(streak >= min_length, name).otherwise(tier)
    return tier


def logistic(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))
