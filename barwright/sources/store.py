"""Partitioned Parquet tables with keyed, restartable upserts.

A table is a folder of Parquet files split into partition folders
(``timeframe=<tf>/period=<yyyy-MM>`` for bars, ``period=<yyyy-MM>`` for VWAP).
An upsert writes only its own rows, to a folder of their own below the table,
and then replaces the pointer file that names the folders of every partition.
Readers follow the pointer and take the newest arrival of each key, so they see
all of an upsert or nothing of it, and a stop at any point leaves the table as
it was before or as it is after. A partition with many small additions is
merged into one folder by a later upsert or by compaction.

A store has one writer at a time. Replaced folders stay, so running readers are
not disturbed; ``unused_folders`` lists what can be cleared.
"""

from __future__ import annotations

import contextlib
import json
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwright.functions.timecols import instant_lit, period_of, utc_period
from barwright.schema import BAR_KEY, BAR_SCHEMA, STORE_PARTITIONS, VWAP_KEY, VWAP_PARTITIONS, VWAP_SCHEMA
from barwright.sources import files

PROVENANCE = T.StructType(
    [
        T.StructField("landed_at", T.TimestampType(), True),
        T.StructField("request_id", T.LongType(), True),
    ]
)


@contextlib.contextmanager
def micros_timestamps(spark: SparkSession):
    """Write timestamps as TIMESTAMP_MICROS (INT96 gets no filter pushdown)."""
    key = "spark.sql.parquet.outputTimestampType"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "TIMESTAMP_MICROS")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


#: Provenance column of tables whose rows can be withdrawn: an arrival with true takes its key out of the table.
GONE = "gone"

#: Additions to a partition before an upsert merges them.
MERGE_AFTER = 8


class Snapshot(NamedTuple):
    """The table at one moment: the folders of each partition, oldest first, and the step that wrote last."""

    number: int
    folders: dict[tuple[str, ...], list[str]]
    step: str


@dataclass(frozen=True)
class PartitionedTable:
    """A keyed table stored as partitioned Parquet under ``root``.

    ``totals`` gives, for a table of running totals, the aggregate that combines
    each value column; all arrivals of a key then count, not only the newest.
    """

    root: str
    schema: T.StructType
    key: tuple[str, ...]
    partitions: tuple[str, ...]
    provenance: T.StructType = field(default_factory=lambda: T.StructType([]))
    sort_columns: tuple[str, ...] = ("symbol", "timestamp")
    totals: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)

    # -- layout -------------------------------------------------------------------

    @property
    def data_columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def file_schema(self) -> T.StructType:
        """Schema of the files plus partition columns, all typed explicitly."""
        stored = [f for f in self.schema.fields if f.name not in self.partitions]
        stored += list(self.provenance.fields)
        parts = [self._partition_field(p) for p in self.partitions]
        return T.StructType([T.StructField(f.name, f.dataType, True) for f in stored] + parts)

    def _partition_field(self, name: str) -> T.StructField:
        for f in self.schema.fields:
            if f.name == name:
                return T.StructField(name, f.dataType, True)
        return T.StructField(name, T.StringType(), True)

    @property
    def physical_columns(self) -> list[str]:
        return [f.name for f in self.file_schema.fields]

    def add_partition_columns(self, df: DataFrame) -> DataFrame:
        """Derive ``period`` (UTC month of ``timestamp``) when it is a partition column."""
        if "period" in self.partitions and "period" not in df.columns:
            df = df.withColumn("period", utc_period("timestamp"))
        for f in self.provenance.fields:
            if f.name not in df.columns:
                df = df.withColumn(f.name, F.lit(None).cast(f.dataType))
        return df.select(*self.physical_columns)

    # -- reading ------------------------------------------------------------------

    @property
    def _pointer(self) -> str:
        return f"{self.root}/_current.json"

    def exists(self, spark: SparkSession) -> bool:
        return files.exists(spark, self._pointer)

    def current(self, spark: SparkSession) -> Snapshot:
        """What the pointer file says; number 0 before the first write."""
        if not self.exists(spark):
            return Snapshot(0, {}, "")
        found = json.loads(files.read_text(spark, self._pointer))
        return Snapshot(found["number"], {tuple(values): folders for values, folders in found["folders"]}, found["step"])

    def read_physical(
        self,
        spark: SparkSession,
        parts: Iterable[tuple[str, ...]] | None = None,
        snapshot: Snapshot | None = None,
        keep: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        values: Sequence[str] | None = None,
    ) -> DataFrame:
        """The columns of the files of ``parts`` (all, if None), one row per key: the newest arrival.

        Only the folders of these partitions are listed. ``values`` names the
        columns wanted beside key and provenance (all, if None). ``keep`` leaves out keys
        that are not wanted before arrivals are compared; it must judge rows by
        their key alone.
        """
        present = (snapshot or self.current(spark)).folders
        folders = [present[tuple(p)] for p in (present if parts is None else parts) if tuple(p) in present]
        whole = [f[0] for f in folders if len(f) == 1 and _ADDED not in f[0]]
        added = [name for f in folders if len(f) > 1 or _ADDED in f[0] for name in f]
        schema = T.StructType([*self.file_schema.fields, T.StructField("version", T.StringType())])
        always = {*self.key, *self.partitions, *self.provenance.names}
        columns = [c for c in self.physical_columns if values is None or c in always or c in values]

        def rows(names: list[str]) -> DataFrame:
            return keep(spark.read.schema(schema).option("basePath", self.root).parquet(*(f"{self.root}/{n}" for n in names)))

        if not added:
            return (rows(whole) if whole else spark.createDataFrame([], self.file_schema)).select(*columns)
        latest = self._latest(rows(added), columns)
        return rows(whole).select(*columns).unionByName(latest) if whole else latest

    def _latest(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        """The newest arrival of each key: by provenance, then by the write that brought it; or its totals.

        Rows are gathered by key before they are sorted: a folder holds a key once,
        so sorting whole files first would take memory and reduce nothing. Filters
        on key and partition columns still reach the scan.
        """
        key = list(dict.fromkeys((*self.key, *self.partitions)))
        if self.totals:
            combined = [total(c).alias(c) for c, total in self.totals.items()]
            return rows.select(*key, *self.totals).repartition(*key).groupBy(*key).agg(*combined).select(*columns)
        arrival = [c for c in self.provenance.names if c != GONE]
        values = [c for c in columns if c not in (*key, *arrival)]
        written = F.substring("version", 1, 9).cast("int").alias("_written")
        newest = F.max(F.struct(*arrival, "_written", *values)).alias("_newest")
        latest = rows.select(*key, *arrival, written, *values).repartition(*key).groupBy(*key).agg(newest).select(*key, "_newest.*").select(*columns)
        return latest.where(~F.coalesce(GONE, F.lit(False))) if GONE in self.provenance.names else latest

    def read(
        self,
        spark: SparkSession,
        start: object | None = None,
        end: object | None = None,
        with_period: bool = False,
        values: Sequence[str] | None = None,
    ) -> DataFrame:
        """The table in its logical schema, or its key and the columns ``values`` only.

        ``start`` / ``end`` bound ``timestamp`` (both inclusive); they are also
        turned into predicates on ``period`` so only matching month folders are read.
        """
        snapshot, parts = self.current(spark), None
        if "period" in self.partitions:
            first = period_of(start) if start is not None else ""
            last = period_of(end) if end is not None else "9999-99"
            parts = [p for p in snapshot.folders if first <= p[self.partitions.index("period")] <= last]
        df = self.read_physical(spark, parts, snapshot, values=values)
        if start is not None:
            df = df.where(F.col("timestamp") >= instant_lit(start))
            if "period" in self.partitions:
                df = df.where(F.col("period") >= F.lit(period_of(start)))
        if end is not None:
            df = df.where(F.col("timestamp") <= instant_lit(end))
            if "period" in self.partitions:
                df = df.where(F.col("period") <= F.lit(period_of(end)))
        cols = [c for c in self.data_columns if values is None or c in self.key or c in values] + (["period"] if with_period and "period" in self.partitions else [])
        return df.select(*cols)

    def partition_values(self, spark: SparkSession) -> list[tuple[str, ...]]:
        """Partition value tuples of the current version."""
        return sorted(self.current(spark).folders)

    # -- writing ------------------------------------------------------------------

    def _ordered(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(*self.partitions, *self.sort_columns)

    def write_all(self, df: DataFrame, compression: str | None = None) -> None:
        """Create or replace the whole table from ``df`` (rows in logical schema)."""
        self.publish(df.sparkSession, lambda _: self._clustered(self.add_partition_columns(df)), None, "write", compression)

    def publish(
        self,
        spark: SparkSession,
        build: Callable[[Snapshot], DataFrame],
        parts: Iterable[tuple[str, ...]] | None,
        step: str,
        compression: str | None = None,
        on_written: Callable[[], None] = lambda: None,
        kind: str = "whole",
    ) -> list[tuple[str, ...]]:
        """Write what ``build`` makes, then point to it; returns the partitions written.

        It replaces ``parts`` (all, if None) and the partitions of the new rows; a
        replaced partition without new rows is gone. With kind ``added`` the new
        rows join those present instead, and no rows change nothing.
        """
        base = self.current(spark)
        version = f"version={base.number + 1:09d}-{kind}-{uuid.uuid4().hex[:8]}"
        self._write(build(base), f"{self.root}/{version}", "errorifexists", compression)
        on_written()
        new = {p: [folder] for p, folder in self._folders(spark, version).items()}
        if kind == "added":
            folders = base.folders | {p: [*base.folders.get(p, []), *f] for p, f in new.items()}
        else:
            replaced = set(base.folders if parts is None else parts)
            folders = {p: f for p, f in base.folders.items() if p not in replaced} | new
        if new or kind != "added":
            files.replace_text(spark, self._pointer, json.dumps({"number": base.number + 1, "step": step, "folders": sorted(folders.items())}))
        return sorted(new)

    def unused_folders(self, spark: SparkSession) -> list[str]:
        """Folders that the table no longer reads: replaced ones and remains of stopped writes."""
        used = {name.split("/")[0] for folders in self.current(spark).folders.values() for name in folders}
        return [f"{self.root}/{d}" for d in files.list_dirs(spark, self.root) if d.startswith("version=") and d not in used]

    def _folders(self, spark: SparkSession, version: str) -> dict[tuple[str, ...], str]:
        """The partitions that a version has written, from its folders."""
        found: dict[tuple[str, ...], str] = {(): version}
        for _ in self.partitions:
            found = {(*values, unquote(d.split("=", 1)[1])): f"{folder}/{d}" for values, folder in found.items() for d in files.list_dirs(spark, f"{self.root}/{folder}") if "=" in d}
        return found

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Range-partition by partition and sort columns so each folder gets a few
        contiguous, sorted files; a hot symbol is split by time, not kept in one task."""
        return self._ordered(df.repartitionByRange(*self.partitions, *self.sort_columns))

    def balanced(self, df: DataFrame) -> DataFrame:
        """Sorted rows, gathered by partition and split by size. Unlike ``_clustered`` it computes ``df`` only once."""
        return self._ordered(df.hint("rebalance", *self.partitions))

    def _write(self, df: DataFrame, path: str, mode: str, compression: str | None = None):
        spark = df.sparkSession
        writer = df.write.mode(mode).partitionBy(*self.partitions)
        if compression:
            writer = writer.option("compression", compression)
        with micros_timestamps(spark):
            writer.parquet(path)

    def merged(self, spark: SparkSession, incoming: DataFrame, parts, snapshot: Snapshot) -> DataFrame:
        """New contents of partitions ``parts``: the stored rows, replaced by those of ``incoming`` with their keys."""
        new = self.add_partition_columns(incoming)
        old = self.read_physical(spark, parts, snapshot).join(new.select(*self.key), list(self.key), "left_anti")
        return self._clustered(old.select(*self.physical_columns).unionByName(new))

    def touched_partitions(self, incoming: DataFrame) -> list[tuple[str, ...]]:
        """Distinct partition values of ``incoming``; one row per partition folder."""
        rows = self.add_partition_columns(incoming).select(*self.partitions).distinct().collect()
        return sorted(tuple(r) for r in rows)

    def upsert(
        self,
        incoming: DataFrame,
        journal: Journal,
        step: str,
        overwrite: bool = False,
    ) -> list[tuple[str, ...]]:
        """Upsert ``incoming`` (one row per key); returns the partitions written.

        Its rows are added and the newest arrival of a key counts, so the work
        follows the size of ``incoming``. With ``overwrite`` they replace stored
        rows whatever the arrival of those, and the partitions touched are rewritten.
        """
        spark = incoming.sparkSession
        if overwrite:
            return journal.run_step(step, self, lambda parts, base: self.merged(spark, incoming, parts, base), lambda: self.touched_partitions(incoming))
        written = journal.run_step(step, self, lambda parts, base: self.balanced(self.add_partition_columns(incoming)), kind="added")
        folders = self.current(spark).folders
        crowded = [p for p in written if len(folders[p]) > MERGE_AFTER]
        if crowded:
            self.publish(spark, lambda base: self._clustered(self.read_physical(spark, crowded, base)), crowded, "merge")
        return written

    def replace_partitions(
        self,
        build: Callable[[list[tuple[str, ...]], Snapshot], DataFrame],
        parts: list[tuple[str, ...]],
        journal: Journal,
        step: str,
        compression: str | None = None,
        kind: str = "whole",
    ) -> list[tuple[str, ...]]:
        """Replace partitions ``parts`` with ``build(parts, snapshot)`` (physical columns)."""
        return journal.run_step(step, self, build, lambda: parts, compression, kind)


#: Part of the name of folders that hold additions, whose keys may occur in other folders too.
_ADDED = "-added-"


class Journal:
    """Which steps of a batch are done.

    Markers lie in ``<table root>/_journal/<batch_id>``. A step that was stopped
    between its publication and its marker is known from the pointer file. Any other
    unfinished step is computed again, from the table as it is then.
    """

    def __init__(self, spark: SparkSession, root: str, batch_id: str, on_progress: Callable[[str], None] | None = None):
        self.spark = spark
        self.batch_id = batch_id
        self.path = f"{root.rstrip('/')}/_journal/{batch_id}"
        self.on_progress = on_progress

    def done(self, step: str) -> bool:
        return files.exists(self.spark, f"{self.path}/done-{step}")

    def mark(self, step: str) -> None:
        files.touch(self.spark, f"{self.path}/done-{step}")

    def _notify(self, event: str) -> None:
        if self.on_progress is not None:
            self.on_progress(event)

    def run_step(self, step, table: PartitionedTable, build, list_parts=lambda: None, compression=None, kind="whole"):
        """Publish ``build(parts, snapshot)`` once; returns the partitions it replaced or added to."""
        name = f"{self.batch_id}/{step}"
        if self.done(step) or table.current(self.spark).step == name:
            self.mark(step)
            self._notify(f"{step}:skipped")
            return []
        parts = list_parts()
        if parts or kind == "added":
            new = table.publish(self.spark, lambda base: build(parts, base), parts, name, compression, lambda: self._notify(f"{step}:staged"), kind)
            parts = new if kind == "added" else parts
            self._notify(f"{step}:published")
        self.mark(step)
        self._notify(f"{step}:done" if parts else f"{step}:empty")
        return parts


def bar_store(root: str) -> PartitionedTable:
    """The bar store: one row per (timestamp, symbol, timeframe), split by timeframe and month.

    Files also carry ``landed_at`` and ``request_id`` of the arrival that wrote a
    bar, so that a later upsert never lets an older arrival overwrite a newer one.
    """
    return PartitionedTable(root, BAR_SCHEMA, BAR_KEY, STORE_PARTITIONS, PROVENANCE)


def vwap_table(root: str) -> PartitionedTable:
    """The VWAP table: one row per (timestamp, symbol), split by UTC month."""
    return PartitionedTable(root, VWAP_SCHEMA, VWAP_KEY, VWAP_PARTITIONS, T.StructType([T.StructField(GONE, T.BooleanType(), True)]))
