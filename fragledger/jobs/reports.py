"""Build the control page and versus dashboard tables. Each page is refreshed atomically."""

from datetime import datetime

from pyspark.sql import DataFrame

from fragledger.operators import clans, timeline
from fragledger.operators.logs import log_tail, with_severity
from fragledger.operators.sessions import control_summary
from fragledger.sources.store import Store, Table
from fragledger.workspace import temporary_tables


def refresh_control_page(
    events: DataFrame,
    stats: DataFrame,
    sessions: DataFrame,
    logs: DataFrame | None,
    now: datetime,
    target: Store,
) -> dict[str, DataFrame]:
    """Overwrite the control page's tables in ``target`` and return them keyed by name."""
    with temporary_tables(target.spark):
        tables = {
            "summary": control_summary(events, stats, sessions, now),
            "clans": clans.clan_leaderboard(stats),
            "minutes": timeline.kills_per_minute(events),
            "recent_kills": timeline.recent_kills(events),
        }
        if logs is not None:
            tables["logs"] = with_severity(log_tail(logs))
        return _overwrite_tables(tables, target)


def refresh_versus_dashboard(
    stats: DataFrame, left_clan: str, right_clan: str, target: Store
) -> dict[str, DataFrame]:
    """Overwrite the clan comparison tables in ``target`` and return them keyed by name."""
    with temporary_tables(target.spark):
        tables = {
            "clan_choices": clans.clan_choices(stats),
            "versus": clans.versus_dashboard(stats, left_clan, right_clan),
        }
        return _overwrite_tables(tables, target)


def _overwrite_tables(
    tables: dict[str, DataFrame], target: Store
) -> dict[str, DataFrame]:
    with target.transaction() as transaction:
        return {
            name: transaction.replace(Table(name, df.schema.toDDL()), df).rows
            for name, df in tables.items()
        }
