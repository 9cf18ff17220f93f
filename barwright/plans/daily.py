"""The nightly run over the maintained store: load what has landed, refresh VWAP, report both tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.operators import landed as landed_ops
from barwright.plans import ingest, vwap
from barwright.sources.store import bar_store, vwap_table
from barwright.sources.tables import read_landed


def maintained_tables_report(spark: SparkSession, store_root: str, vwap_root: str) -> DataFrame:
    """Per table, symbol and timeframe: first and last timestamp, rows, and the close or VWAP at the last.

    Both tables are read by their paths. VWAP rows count as timeframe 1m.
    """
    bars = bar_store(store_root).read(spark, values=["close"]).select(F.lit("ohlc").alias("table_name"), "symbol", "timeframe", "timestamp", F.col("close").alias("value"))
    rows = vwap_table(vwap_root).read(spark, values=["vwap"]).select(F.lit("vwap").alias("table_name"), "symbol", F.lit("1m").alias("timeframe"), "timestamp", F.col("vwap").alias("value"))
    return bars.unionByName(rows).groupBy("table_name", "symbol", "timeframe").agg(
        F.min("timestamp").alias("earliest"), F.max("timestamp").alias("latest"), F.count(F.lit(1)).alias("row_count"), F.max_by("value", "timestamp").alias("last_value")
    )


def daily_update(spark: SparkSession, landed_path: str, instruments: DataFrame, store_root: str, vwap_root: str, batch_id: str | None = None) -> DataFrame:
    """Ingest the landed pages, recompute the VWAP of the sessions they touch, and return the report.

    Rejected rows are quarantined with their reason. Pass the same ``batch_id``
    to resume a stopped run; a second run on the same pages changes no row.
    """
    ingest.ingest_history(spark, landed_path, instruments, store_root, batch_id=batch_id)
    landed = landed_ops.normalize_bars(landed_ops.accepted(read_landed(spark, landed_path), instruments))
    vwap.refresh_vwap(spark, bar_store(store_root).read(spark), landed, instruments, vwap_root, batch_id=batch_id)
    return maintained_tables_report(spark, store_root, vwap_root)
