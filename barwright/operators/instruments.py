"""Instrument reference data: front contract months and bar enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.functions.timecols import front_month, utc_date


def front_months(bars: DataFrame, roll_day: int = 20) -> DataFrame:
    """Front quarterly contract month for every UTC date that has bars."""
    dates = bars.select(utc_date("timestamp").alias("date")).distinct()
    return dates.select("date", front_month("date", roll_day).alias("contract"))


def resolve_instruments(bars: DataFrame, instruments: DataFrame, roll_day: int = 20) -> DataFrame:
    """Enrich every bar with its instrument; an unknown symbol is an error.

    Symbols are looked up before the result is built, so that the error cannot
    be optimised away with an unused column.

    The instrument table is a dimension with one row per symbol; the planner
    broadcasts it when its measured size is under the broadcast threshold and
    falls back to a shuffle join otherwise.
    """
    unknown = bars.select("symbol").distinct().join(instruments, "symbol", "left_anti").orderBy("symbol").first()
    if unknown:
        raise ValueError(f"unknown instrument symbol: {unknown.symbol}")
    ref = instruments.select(F.col("symbol").alias("_sym"), "kind", "underlying", "exchange", "currency", "trading_class")
    joined = bars.join(ref, bars["symbol"] == ref["_sym"], "left")
    contract = F.when(F.col("kind") == "future", front_month(utc_date("timestamp"), roll_day))
    return joined.select(
        "timestamp",
        "symbol",
        "timeframe",
        "kind",
        "underlying",
        "exchange",
        "currency",
        "trading_class",
        contract.alias("contract_month"),
    )
