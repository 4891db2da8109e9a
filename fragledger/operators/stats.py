"""Player stats: totals, K/D and streaks, computed in full or incrementally from stored rows.

Streaks depend on order, but a segment of consecutive outcomes affects them only through its
leading run, its longest later runs and its trailing run. Segments are summarised in parallel and
then merged per player. This limits skew: even for the most active player, the merge task processes
a few summaries instead of the full history.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fragledger.functions.scores import player_kd
from fragledger.operators.activity import PIECE, Activity, in_pieces
from fragledger.operators.events import kills_and_deaths, outcomes
from fragledger.operators.ordering import with_position
from fragledger.schemas import ID_ORDER, STATS_COLUMNS

# A segment ends at its slice boundary or after this many blocks (about two million outcomes).
_STRETCH_BLOCKS = 2**15

# Pack each outcome's role into the bit at its position. Then format the bits as a string, least
# significant first, trim it to this player's positions, and map 0 and 1 to K and D.
_BLOCK_LETTERS = """translate(substr(
    reverse(lpad(bin(bit_or(shiftleft(bigint(role), int(position % 64)))), 64, '0')),
    int(min(position) % 64) + 1, int(count(*))), '01', 'KD')"""

# Run-length summary of one letter in an outcome string. For K in KKDKKKDK: total=6,
# unbroken=false, opening=2, longest_later=3 and closing=1.
_RUNS = """struct(
    octet_length(replace(word, '{other}')) AS total,
    NOT contains(word, '{other}') AS unbroken,
    octet_length(substring_index(word, '{other}', 1)) AS opening,
    octet_length(array_max(split(trim(LEADING '{letter}' FROM word), '{other}'))) AS longest_later,
    octet_length(substring_index(word, '{other}', -1)) AS closing)"""

# Initial values for a player's kill or death accumulator, and the function that merges a segment
# into it. Zero-length runs never update the best streak.
_NO_TALLY = "struct(0L AS total, 0L AS best, 0L AS open)"
_STORED_TALLY = """struct(
    coalesce({kind}s, 0L) AS total,
    coalesce({kind}_streak, 0L) AS best,
    coalesce(cur_{kind}_streak, 0L) AS open)"""
_AFTER_STRETCH = """(tally, runs) -> struct(
    tally.total + runs.total AS total,
    greatest(tally.best, tally.open + nullif(runs.opening, 0), nullif(runs.longest_later, 0))
        AS best,
    if(runs.unbroken, tally.open, 0) + runs.closing AS open)"""


def player_totals(events: DataFrame, order: Sequence[str] = ID_ORDER) -> DataFrame:
    """Compute each player's latest ``clan``, ``kills`` and ``deaths`` in a single aggregation."""
    last_clan = F.max_by("clan", F.struct(*order, "role")).alias("clan")
    return outcomes(events).groupBy("nick").agg(last_clan, *kills_and_deaths())


def player_stats(events: DataFrame, order: Sequence[str] = ID_ORDER) -> DataFrame:
    """Compute player stats from scratch, applying events in ``order``, killer before victim."""
    return merge_segment_summaries(stretches(outcomes(events), order))


def compute_updated_stats(
    stored: DataFrame,
    events: DataFrame,
    order: Sequence[str],
    activity: Activity | None = None,
) -> DataFrame:
    """Return updated rows for the players in ``events``, continuing stored totals and streaks.

    Passing the events' precomputed ``activity`` avoids one scan and two shuffles.
    """
    outcome_rows = outcomes(events)
    if activity is None:
        summaries = stretches(outcome_rows, order)
    else:
        summaries = stretches(
            in_pieces(outcome_rows, order, activity), order, [PIECE], whole=True
        )
    return merge_segment_summaries(summaries, stored=stored)


def outcome_counts(events: DataFrame) -> DataFrame:
    """Count each player's ``kills`` and ``deaths``, which do not depend on event order."""
    return outcomes(events).groupBy("nick").agg(*kills_and_deaths())


def subtract_counts(stored: DataFrame, counts: DataFrame) -> DataFrame:
    """Return updated rows for the players in ``counts``, with those kills and deaths subtracted.

    Totals are floored at 0. Streaks cannot be recomputed from counts, so they are only clamped to
    the new totals.
    """
    rows = stored.join(counts.toDF("nick", "fewer_kills", "fewer_deaths"), "nick")
    for kind in ("kill", "death"):
        total = F.greatest(F.col(f"{kind}s") - F.col(f"fewer_{kind}s"), F.lit(0))
        best_streak = F.greatest(F.least(f"{kind}_streak", total), F.lit(0))
        current_streak = F.greatest(
            F.least(f"cur_{kind}_streak", best_streak), F.lit(0)
        )
        rows = rows.withColumns(
            {
                f"{kind}s": total,
                f"{kind}_streak": best_streak,
                f"cur_{kind}_streak": current_streak,
            }
        )
    return rows.withColumn("kd", player_kd(F.col("kills"), F.col("deaths"))).select(
        *STATS_COLUMNS
    )


def stretches(
    outcome_rows: DataFrame,
    order: Sequence[str],
    by: Sequence[str] = (),
    whole: bool = False,
) -> DataFrame:
    """Split each player's outcomes into consecutive segments, each summarised in ``stretch``.

    Outcomes are shuffled only once. Immediately after the sort they are bit-packed, 64 per row.
    Each segment is then encoded as a string like ``KKDK``, whose runs are the streaks.
    """
    keys = ["nick", *by]
    blocks = (
        with_position(outcome_rows, keys, [*order, "role"], whole)
        .groupBy(*keys, F.expr("position DIV 64").alias("block"))
        .agg(
            F.expr(_BLOCK_LETTERS).alias("letters"),
            F.max_by("clan", "position").alias("clan"),
        )
    )
    segments = blocks.groupBy(
        *keys, F.expr(f"block DIV {_STRETCH_BLOCKS}").alias("number")
    ).agg(
        F.expr("listagg(letters) WITHIN GROUP (ORDER BY block)").alias("word"),
        F.max_by("clan", "block").alias("clan"),
    )
    kill_runs = F.expr(_RUNS.format(letter="K", other="D")).alias("kill")
    death_runs = F.expr(_RUNS.format(letter="D", other="K")).alias("death")
    summary = F.struct(*by, "number", "clan", kill_runs, death_runs)
    return segments.select(*keys, summary.alias("stretch"))


def merge_segment_summaries(
    summaries: DataFrame, by: Sequence[str] = (), stored: DataFrame | None = None
) -> DataFrame:
    """Merge each player's segments in order, starting from their ``stored`` row or from zero."""
    # The collected lists stay small: about one entry per slice that contains the player's
    # outcomes, and a single entry for most players.
    players = summaries.groupBy(*by, "nick").agg(
        F.sort_array(F.collect_list("stretch")).alias("stretches")
    )
    initial_state = _NO_TALLY
    if stored is not None:
        players = players.join(stored.drop("clan"), "nick", "left")
        initial_state = _STORED_TALLY
    agg_template = (
        f"aggregate(stretches.{{kind}}, {initial_state}, {_AFTER_STRETCH}) AS {{kind}}"
    )
    return (
        players.selectExpr(
            "*", *(agg_template.format(kind=kind) for kind in ("kill", "death"))
        )
        .selectExpr(
            *by,
            "nick",
            "element_at(stretches, -1).clan AS clan",
            "kill.total AS kills",
            "death.total AS deaths",
            "kill.best AS kill_streak",
            "death.best AS death_streak",
            "kill.open AS cur_kill_streak",
            "death.open AS cur_death_streak",
        )
        .withColumn("kd", player_kd(F.col("kills"), F.col("deaths")))
        .selectExpr(*by, *STATS_COLUMNS)
    )


def compare_stats(before: DataFrame, after: DataFrame) -> DataFrame:
    """Add each player's ``new_outcomes`` and ``action`` (inserted, updated, kept) to ``after``."""
    total = F.col("kills") + F.col("deaths")
    new_outcomes = total - F.zeroifnull("_before")
    action = (
        F.when(F.col("_before").isNull(), "inserted")
        .when(new_outcomes > 0, "updated")
        .otherwise("kept")
    )
    return (
        after.join(before.select("nick", total.alias("_before")), "nick", "left")
        .withColumns({"new_outcomes": new_outcomes, "action": action})
        .drop("_before")
    )
