"""Compaction of cold storage in the bar store.

A month partition is cold when every bar it can hold is older than
``as_of - age_days``. Cold partitions are rewritten range-partitioned by
series and time, sorted by symbol, timeframe and timestamp, with zstd
compression, so that each file covers few series and row-group statistics
skip well. Rows do not change; newer partitions are left as they are, and so are
those that have not changed since they were last compacted.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession

from barwright.functions.timecols import to_instant
from barwright.sources.store import Journal, PartitionedTable


#: Part of the name of the folders that compaction writes.
_COMPACTED = "compacted"


def _month_end(period: str) -> dt.datetime:
    year, month = (int(x) for x in period.split("-"))
    year, month = (year + 1, 1) if month == 12 else (year, month + 1)
    return dt.datetime(year, month, 1, tzinfo=dt.timezone.utc)


def cold_partitions(spark: SparkSession, store: PartitionedTable, as_of, age_days: int = 7) -> list[tuple[str, ...]]:
    """Partitions whose whole month lies before ``as_of - age_days``."""
    cutoff = to_instant(as_of) - dt.timedelta(days=age_days)
    idx = store.partitions.index("period")
    return [p for p in store.partition_values(spark) if _month_end(p[idx]) <= cutoff]


def compact_cold(
    spark: SparkSession, store: PartitionedTable, as_of, age_days: int = 7, batch_id: str | None = None
) -> list[tuple[str, ...]]:
    """Rewrite the cold partitions of ``store``; returns the partitions rewritten."""
    folders = store.current(spark).folders
    parts = [p for p in cold_partitions(spark, store, as_of, age_days) if len(folders[p]) > 1 or _COMPACTED not in folders[p][0]]
    journal = Journal(spark, store.root, batch_id or f"compact-{uuid.uuid4().hex[:12]}")

    def build(ps, snapshot):
        return store._clustered(store.read_physical(spark, ps, snapshot))

    return store.replace_partitions(build, parts, journal, "compact", compression="zstd", kind=_COMPACTED)
