"""Plan what a collector has to fetch next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.functions.timecols import MICROS_PER_DAY, instant_lit, micros, utc_date


def _pages_back(latest: Column, as_of: Column, duration: Column) -> Column:
    """Fewest whole durations ('30 D', '2 W', '1 Y') from ``as_of`` back to ``latest`` or before."""
    count = F.regexp_extract(duration, "^([0-9]+)", 1).cast("int")
    unit = F.upper(F.regexp_extract(duration, "([A-Za-z])", 1))
    width = count * F.when(unit == "W", 7).otherwise(1) * F.lit(MICROS_PER_DAY)
    by_days = F.ceil((micros(as_of) - micros(latest)) / width)
    clock = F.pmod(micros(as_of), F.lit(MICROS_PER_DAY))

    def reached(k: Column) -> Column:
        day = F.add_months(utc_date(as_of), (-12 * k * count).cast("int"))
        return F.unix_date(day) * F.lit(MICROS_PER_DAY) + clock <= micros(latest)

    few = F.floor(F.greatest(F.year(utc_date(as_of)) - F.year(utc_date(latest)) - 1, F.lit(0)) / count)
    by_years = F.when(reached(few), few).when(reached(few + 1), few + 1).otherwise(few + 2)
    return F.greatest(F.when(unit == "Y", by_years).otherwise(by_days), F.lit(0)).cast("int")


def next_fetch_plan(bars: DataFrame, instruments: DataFrame, timeframes: DataFrame, as_of: str) -> DataFrame:
    """Pages that each series needs to reach its newest stored bar.

    Indices are collected in every timeframe the vendor delivers, futures as
    minutes. A series with nothing stored needs all its pages; ``hole_left``
    tells that even all pages do not reach back to the newest bar.
    """
    latest = bars.groupBy("symbol", "timeframe").agg(F.max("timestamp").alias("latest_stored"))
    fetched = timeframes.where(F.col("obtained").isin("paged", "single") & F.col("page_duration").isNotNull() & F.col("n_pages").isNotNull())
    wanted = (F.col("kind") == "index") | ((F.col("kind") == "future") & (F.col("timeframe") == "1m"))
    series = instruments.select("symbol", "kind").join(fetched, wanted)
    planned = series.join(latest, ["symbol", "timeframe"], "left")
    needed = _pages_back(F.col("latest_stored"), instant_lit(as_of), F.col("page_duration"))
    needed = F.when(F.col("latest_stored").isNotNull(), needed)
    return planned.select(
        "symbol", "timeframe", "bar_size", "page_duration", "latest_stored",
        F.least(needed, "n_pages").alias("pages"),
        F.coalesce(needed > F.col("n_pages"), F.lit(False)).alias("hole_left"),
    )
