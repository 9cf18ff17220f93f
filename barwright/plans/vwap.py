"""VWAP jobs: backfill the VWAP table from stored bars and refresh it after an ingest.

The cash index has no traded volume, so each index's VWAP is computed from the
1m bars of its ``volume_symbol`` (the index future), prices and volume both,
and stored under the index symbol.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.functions.timecols import instant_lit, local_date, to_instant
from barwright.operators.contracts import chained_bars, supply_spans
from barwright.operators.sessions import VWAP_COLUMNS, compute_session_vwap, vwap_input
from barwright.schema import VWAP_SCHEMA
from barwright.sources.store import Journal, PartitionedTable, bar_store, vwap_table


def index_volume_map(
    instruments: DataFrame, indices: Sequence[str] | None = None, volume_symbols: Mapping[str, str] | None = None
) -> DataFrame:
    """(index symbol, volume symbol) pairs of every index with a volume symbol.

    ``volume_symbols`` names another volume symbol for some indices.
    """
    source = F.col("volume_symbol")
    for index, chosen in (volume_symbols or {}).items():
        source = F.when(F.col("symbol") == index, F.lit(chosen)).otherwise(source)
    m = instruments.where(F.col("kind") == "index")
    if indices is not None:
        m = m.where(F.col("symbol").isin(list(indices)))
    return m.select(F.col("symbol").alias("_index"), source.alias("_source")).where("_source IS NOT NULL")


def index_vwap(
    bars: DataFrame,
    instruments: DataFrame,
    indices: Sequence[str] | None = None,
    volume_symbols: Mapping[str, str] | None = None,
) -> DataFrame:
    """Session VWAP rows of each index, computed from its volume symbol's bars."""
    pairs = index_volume_map(instruments, indices, volume_symbols)
    src = vwap_input(bars).join(pairs, F.col("symbol") == F.col("_source"), "inner")
    relabelled = src.withColumn("symbol", F.col("_index")).drop("_index", "_source")
    return compute_session_vwap(relabelled).select(*VWAP_COLUMNS)


def ensure_vwap_table(spark: SparkSession, root: str) -> PartitionedTable:
    """Create the typed, empty VWAP table when none exists."""
    table = vwap_table(root)
    if not table.exists(spark):
        table.write_all(spark.createDataFrame([], VWAP_SCHEMA))
    return table


def backfill_vwap(
    spark: SparkSession,
    bars: DataFrame,
    instruments: DataFrame,
    vwap_root: str,
    indices: Sequence[str] | None = None,
    batch_id: str | None = None,
    volume_symbols: Mapping[str, str] | None = None,
) -> PartitionedTable:
    """Compute VWAP over all 1m history of each index's volume symbol and upsert
    it on (timestamp, symbol); with no input rows nothing is written.
    ``volume_symbols`` names another volume symbol for some indices."""
    table = ensure_vwap_table(spark, vwap_root)
    rows = index_vwap(bars, instruments, indices, volume_symbols)
    journal = Journal(spark, vwap_root, batch_id or f"vwap-{uuid.uuid4().hex[:12]}")
    table.upsert(rows, journal, "vwap")
    return table


def backfill_vwap_across_rolls(
    spark: SparkSession,
    contract_bars: DataFrame,
    instruments: DataFrame,
    vwap_root: str,
    volume_symbols: Mapping[str, str] | None = None,
    batch_id: str | None = None,
) -> PartitionedTable:
    """Backfill each index's VWAP from the chain of its future's quarterly contracts.

    Prices stay as traded: contracts change between two UTC dates, and a session
    lies within one, so no session mixes two contracts. ``volume_symbols`` names
    another future for some indices; an index without contract bars gets no rows.
    """
    chain = chained_bars(contract_bars, supply_spans(contract_bars)).withColumn("timeframe", F.lit("1m"))
    return backfill_vwap(spark, chain, instruments, vwap_root, batch_id=batch_id, volume_symbols=volume_symbols)


def chart_feed(spark: SparkSession, store_root: str, vwap_root: str, instruments: DataFrame, as_of: str, days: int = 90) -> DataFrame:
    """Minute bars of every index of the last ``days`` days before ``as_of``, next to their stored VWAP and bands.

    Both maintained tables are read by path, and only the months of the window.
    Bars without a VWAP row get NULLs.
    """
    start = to_instant(as_of) - dt.timedelta(days=days)
    recent = F.col("timestamp") > instant_lit(start)
    indices = instruments.where("kind = 'index'").select("symbol").distinct()
    bars = bar_store(store_root).read(spark, start=start).where(recent & (F.col("timeframe") == "1m")).drop("timeframe")
    rows = vwap_table(vwap_root).read(spark, start=start).where(recent)
    return bars.join(indices, "symbol", "left_semi").join(rows, ["timestamp", "symbol"], "left")


def touched_sessions(changed: DataFrame) -> DataFrame:
    """(volume symbol, session date) pairs of changed 1m bars."""
    m = changed.where(F.col("timeframe") == "1m")
    return m.select(F.col("symbol"), local_date("timestamp").alias("session_date")).distinct()


def refresh_vwap(
    spark: SparkSession,
    bars: DataFrame,
    changed: DataFrame,
    instruments: DataFrame,
    vwap_root: str,
    batch_id: str | None = None,
) -> PartitionedTable:
    """Recompute the VWAP of the sessions touched by ``changed`` bars from the
    current ``bars`` and upsert it; untouched sessions keep their rows."""
    table = ensure_vwap_table(spark, vwap_root)
    sessions = touched_sessions(changed)
    source = vwap_input(bars).join(sessions, ["symbol", "session_date"], "left_semi")
    pairs = index_volume_map(instruments)
    src = source.join(pairs, F.col("symbol") == F.col("_source"), "inner")
    rows = compute_session_vwap(src.withColumn("symbol", F.col("_index")).drop("_index", "_source"))
    journal = Journal(spark, vwap_root, batch_id or f"vwap-refresh-{uuid.uuid4().hex[:12]}")
    table.upsert(rows.select(*VWAP_COLUMNS), journal, "vwap")
    return table
