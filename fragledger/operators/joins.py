"""Helpers for skewed joins and conditional broadcast joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fragledger.workspace import materialize_measured

BROADCAST_IDS = 2_000_000


def look_up(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per key, using null-safe key equality.

    Adaptive query execution splits a skewed partition only if neither of the join's shuffles is
    shared with another operator, such as an aggregate on the same keys. Joining on a struct of the
    keys prevents that sharing. A lookup table that is small at runtime is broadcast instead.
    """
    join_key = F.struct(*keys)
    keyed_lookup_df = lookup_df.withColumn("_key", join_key).drop(*keys)
    return (
        df.withColumn("_key", join_key).join(keyed_lookup_df, "_key", how).drop("_key")
    )


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Materialize ``ids`` and add a broadcast hint if it has at most ``BROADCAST_IDS`` rows.

    The threshold assumes narrow rows with only a few numeric columns.
    """
    materialized_ids, metrics = materialize_measured(ids, rows=F.count("*"))
    return (
        F.broadcast(materialized_ids)
        if metrics["rows"] <= BROADCAST_IDS
        else materialized_ids
    )
