"""A Parquet store with atomic multi-table commits.

Every write goes to a new directory, a *segment*. A commit is a small JSON manifest that lists each
table's segments, plus metadata (*marks*) such as the producer's cursor. Readers use the latest
commit, so they never see uncommitted data. Files are never overwritten or deleted::

    <root>/_commits/000000000007.json
    <root>/_staged/000000000007-<name>.json
    <root>/events/<segment>/part-*.parquet
    <root>/stats/<segment>/part-*.parquet
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from typing import Any, NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from fragledger.files import HadoopDirectory

MAX_SEGMENTS = 32

_WRITE_SEQUENCE_COLUMN = "_write_no"

Bounds = Sequence[tuple[int, int]]


@dataclass(frozen=True)
class Table:
    """The definition of a table in a store.

    ``schema`` applies until the first write. If ``key`` is set, writes are upserts on that key.
    A segment's files are range-partitioned by ``sort_by``, whose first column is an integer, so
    filters on that column skip most files.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()


class WriteResult(NamedTuple):
    """The rows stored by a write and their count."""

    rows: DataFrame
    size: int


class Snapshot:
    """The tables and marks as of one commit, isolated from later commits."""

    def __init__(self, spark: SparkSession, files: HadoopDirectory, version: int):
        self.version = version
        self._spark = spark
        self._files = files
        self._commit: dict[str, Any] = {"marks": {}, "tables": {}, "writes": 0}
        if version:
            self._commit = json.loads(files.read_text(_commit_name(version)))

    @property
    def marks(self) -> dict[str, Any]:
        """Small metadata values committed atomically with the tables."""
        return self._commit["marks"]

    def has(self, table: Table) -> bool:
        """Return whether the table contains any rows."""
        return table.name in self._commit["tables"]

    def read(
        self,
        table: Table,
        matching: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Read the table, optionally semi-joined with ``matching`` on a subset of key columns.

        ``where`` is pushed down to the scan before deduplication, so if it matches an old version
        of a row, it must also match the newer versions.
        """
        return self._scan(table, self._segments(table), matching, where).drop(
            _WRITE_SEQUENCE_COLUMN
        )

    def read_within(self, table: Table, bounds: Bounds) -> DataFrame:
        """Read rows of a keyless table whose first sort column is within ``bounds`` (inclusive)."""
        column = table.sort_by[0]
        predicate = " OR ".join(
            f"{column} >= {low} AND {column} <= {high}" for low, high in bounds
        )
        df = self._scan(
            table, self._segments(table, bounds), where=F.expr(predicate or "false")
        )
        return df.drop(_WRITE_SEQUENCE_COLUMN)

    def changes(self, table: Table, since: "Snapshot") -> DataFrame:
        """Return the rows inserted or updated since an earlier snapshot."""
        is_newer = F.col(_WRITE_SEQUENCE_COLUMN) > since._commit["writes"]
        return self.read(table, where=is_newer)

    def _segments(self, table: Table, bounds: Bounds | None = None) -> list[dict]:
        """List the table's segments, pruning those that cannot overlap ``bounds`` if given."""
        segments = self._commit["tables"].get(table.name, {}).get("segments", [])
        return [
            segment
            for segment in segments
            if bounds is None or _overlaps(segment, bounds)
        ]

    def _scan(
        self,
        table: Table,
        segments: list[dict],
        matching: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Read the latest version of each row in ``segments``, with its write sequence number."""
        entry = self._commit["tables"].get(table.name)
        base_schema = (
            StructType.fromJson(entry["schema"])
            if entry
            else StructType.fromDDL(table.schema)
        )
        schema = base_schema.add(_WRITE_SEQUENCE_COLUMN, LongType())
        if not segments:
            return self._spark.createDataFrame([], schema).limit(0)
        paths = [self._files.path(segment["folder"]) for segment in segments]
        df = self._spark.read.schema(schema).parquet(*paths)
        if where is not None:
            df = df.filter(where)
        if matching is not None:
            df = df.join(matching, matching.columns, "left_semi")
        if table.key and len(paths) > 1:
            values = F.struct(*(name for name in schema.names if name not in table.key))
            latest = df.groupBy(*table.key).agg(
                F.max_by(values, _WRITE_SEQUENCE_COLUMN).alias("_latest")
            )
            df = latest.select(*table.key, "_latest.*")
        return df.select(schema.names)


class Transaction(Snapshot):
    """A writable snapshot. It reads its own writes; other readers see them only after commit."""

    def write(
        self, table: Table, df: DataFrame, in_ranges: bool = False
    ) -> WriteResult:
        """Append or upsert rows, which must be unique by table key. New columns extend the schema.

        Set ``in_ranges`` if ``df`` is already range-partitioned by ``sort_by``.
        """
        self._commit["writes"] += 1
        write_no = F.lit(self._commit["writes"]).cast("bigint")
        segment = self._write_segment(
            table, df.withColumn(_WRITE_SEQUENCE_COLUMN, write_no), in_ranges
        )
        if not segment["rows"]:
            return WriteResult(df.limit(0), 0)
        empty_entry = {"schema": StructType().jsonValue(), "segments": []}
        entry = self._commit["tables"].setdefault(table.name, empty_entry)
        entry["schema"] = _merge_schemas(
            StructType.fromJson(entry["schema"]), df.schema
        ).jsonValue()
        entry["segments"].append(segment)
        result = WriteResult(
            self._scan(table, [segment]).drop(_WRITE_SEQUENCE_COLUMN), segment["rows"]
        )
        if len(entry["segments"]) > MAX_SEGMENTS:
            self._merge_newest(table, entry["segments"])
        return result

    def remove(self, table: Table, matching: DataFrame, bounds: Bounds) -> None:
        """Delete matching rows from a keyless table, in segments that overlap ``bounds`` only."""
        affected = self._segments(table, bounds)
        remaining_df = self._scan(table, affected).join(
            matching, matching.columns, "left_anti"
        )
        segments = [
            segment for segment in self._segments(table) if segment not in affected
        ]
        if (rewritten := self._write_segment(table, remaining_df))["rows"]:
            segments.append(rewritten)
        if segments:
            self._commit["tables"][table.name]["segments"] = segments
        else:
            self.truncate(table)

    def truncate(self, table: Table) -> None:
        """Remove all rows from the table."""
        self._commit["tables"].pop(table.name, None)

    def replace(self, table: Table, df: DataFrame) -> WriteResult:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self.truncate(table)
        return self.write(table, df)

    def stage(self, name: str, last_write: WriteResult) -> None:
        """Save the transaction state so a retry can :meth:`resume`. No-op if already staged."""
        staged = {"commit": self._commit, "size": last_write.size}
        with suppress(FileExistsError):
            self._files.create_text(
                _staged_name(self.version, name), json.dumps(staged)
            )

    def resume(self, name: str, table: Table) -> WriteResult | None:
        """Restore a failed attempt's staged state and return its last write, made to ``table``.

        Returns None if nothing was staged on top of the same commit, or its segments are missing.
        """
        staged_path = _staged_name(self.version, name)
        if not self._files.exists(staged_path):
            return None
        staged = json.loads(self._files.read_text(staged_path))
        committed = self._segments(table)
        segments = staged["commit"]["tables"][table.name]["segments"]
        added = [segment for segment in segments if segment not in committed]
        if not all(self._files.exists(segment["folder"]) for segment in added):
            return None
        self._commit = staged["commit"]
        df = self._scan(
            table, added, where=F.col(_WRITE_SEQUENCE_COLUMN) == self._commit["writes"]
        )
        return WriteResult(df.drop(_WRITE_SEQUENCE_COLUMN), staged["size"])

    def commit(self) -> None:
        """Commit all writes and marks. Raises ``FileExistsError`` on a concurrent commit."""
        self._files.create_text(
            _commit_name(self.version + 1), json.dumps(self._commit)
        )

    def _write_segment(
        self, table: Table, df: DataFrame, in_ranges: bool = False
    ) -> dict:
        folder = f"{table.name}/{uuid.uuid4().hex}"
        observation = Observation()
        metrics = [F.count("*").alias("rows")]
        if table.sort_by:
            df = df if in_ranges else df.repartitionByRange(*table.sort_by)
            df = df.sortWithinPartitions(*table.sort_by)
            range_column = table.sort_by[0]
            metrics += [
                F.min(range_column).alias("low"),
                F.max(range_column).alias("high"),
            ]
        df.observe(observation, *metrics).write.parquet(self._files.path(folder))
        return {"folder": folder} | observation.get

    def _merge_newest(self, table: Table, segments: list[dict]) -> None:
        """Compact the newest segments, stopping at an older one larger than their combined size."""
        start = len(segments) - 2
        while start and segments[start - 1]["rows"] <= sum(
            s["rows"] for s in segments[start:]
        ):
            start -= 1
        segments[start:] = [
            self._write_segment(table, self._scan(table, segments[start:]))
        ]


class Store:
    """A directory of tables that supports a single writer and concurrent readers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.files = HadoopDirectory(spark, root)

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot. Use one snapshot for consistent reads across tables."""
        return Snapshot(self.spark, self.files, self._latest_version())

    def read(self, table: Table) -> DataFrame:
        """Read a table as of the latest commit."""
        return self.snapshot().read(table)

    def begin(self) -> Transaction:
        """Begin a transaction on top of the latest commit."""
        return Transaction(self.spark, self.files, self._latest_version())

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Yield a transaction and commit it if the block exits without an exception."""
        transaction = self.begin()
        yield transaction
        transaction.commit()

    def _latest_version(self) -> int:
        """Find the latest version by exponential search; contiguous versions need no listing."""
        version, step = 0, 1
        while step:
            if self.files.exists(_commit_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


def _commit_name(version: int) -> str:
    return f"_commits/{version:012d}.json"


def _staged_name(version: int, name: str) -> str:
    return f"_staged/{version:012d}-{quote(name, safe='')}.json"


def _overlaps(segment: dict, bounds: Bounds) -> bool:
    if segment.get("low") is None:
        return True
    return any(
        low <= segment["high"] and segment["low"] <= high for low, high in bounds
    )


def _merge_schemas(stored: StructType, incoming: StructType) -> StructType:
    """Add new columns from ``incoming`` to ``stored``. Column type changes are rejected."""
    for field in incoming:
        if field.name not in stored.names:
            stored.add(field.name, field.dataType)
        elif stored[field.name].simpleString() != field.simpleString():
            raise ValueError(
                f"cannot write {field.simpleString()} to {stored.simpleString()}"
            )
    return stored
