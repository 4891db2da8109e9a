"""Registry of ready-to-run queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fragledger.plans import (
    audits,
    clans,
    control,
    ingestion,
    insights,
    live,
    operations,
    parsing,
    players,
    serving,
)

_AREAS = (
    parsing,
    ingestion,
    serving,
    players,
    clans,
    control,
    audits,
    operations,
    live,
    insights,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _AREAS
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
