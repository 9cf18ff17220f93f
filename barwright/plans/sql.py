"""Caller-supplied, parameterised SQL over the bar and VWAP tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: What runs when the caller gives no text: one symbol's minute closes next to their session VWAP.
CLOSE_AND_VWAP_SQL = """
SELECT bars.symbol, bars.timestamp, bars.close, sessions.vwap, bars.close - sessions.vwap AS distance
FROM ohlc AS bars JOIN vwap AS sessions ON sessions.symbol = bars.symbol AND sessions.timestamp = bars.timestamp
WHERE bars.timeframe = '1m' AND bars.symbol = :symbol
"""


def run_sql(
    spark: SparkSession,
    text: str | None = None,
    args: dict | None = None,
    bars: DataFrame | None = None,
    vwap_rows: DataFrame | None = None,
) -> DataFrame:
    """Register ``bars`` as view ``ohlc`` and ``vwap_rows`` as ``vwap``, then run
    ``text`` with named parameters ``args`` (``:name`` markers, bound by Spark,
    never pasted into the text)."""
    if bars is not None:
        bars.createOrReplaceTempView("ohlc")
    if vwap_rows is not None:
        vwap_rows.createOrReplaceTempView("vwap")
    if text is None:
        text, args = CLOSE_AND_VWAP_SQL, (args or {"symbol": "FKVX"})
    return spark.sql(text, args=args or None)
