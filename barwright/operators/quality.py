"""Coverage and data-quality operators over stored bars.

All of them are single aggregations (partial on the map side) or
column-wise projections; none brings a series to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.functions.prices import any_flag_false, range_pct, validity_flags
from barwright.functions.timecols import MICROS_PER_DAY, instant_lit, micros
from barwright.schema import BAR_KEY


def bar_validity(bars: DataFrame) -> DataFrame:
    """The five price-consistency flags and the range percentage of every bar."""
    flags = validity_flags()
    return bars.select(
        "timestamp", "symbol", "timeframe", *[c.alias(n) for n, c in flags.items()], range_pct().alias("range_pct")
    )


def invalid_bars(bars: DataFrame) -> DataFrame:
    """Bars with at least one false flag; NULL flags never count as false."""
    flags = validity_flags()
    out = bars.where(any_flag_false(flags))
    return out.select(
        "timestamp", "symbol", "timeframe", "open", "high", "low", "close", *[c.alias(n) for n, c in flags.items()]
    )


def null_counts(bars: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Exactly one row with the NULL count of each column (zeros on an empty table)."""
    columns = list(columns or bars.columns)
    return bars.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(f"null_{c}") for c in columns])


def coverage(bars: DataFrame, by: Sequence[str] = ("symbol", "timeframe")) -> DataFrame:
    """Earliest and latest bar and bar count per group, ordered by the group as text."""
    out = bars.groupBy(*by).agg(
        F.min("timestamp").alias("earliest"),
        F.max("timestamp").alias("latest"),
        F.count(F.lit(1)).alias("bar_count"),
    )
    return out.orderBy(*by)


def symbol_coverage(bars: DataFrame, symbol: str) -> DataFrame:
    return coverage(bars.where(F.col("symbol") == symbol), ("timeframe",))


def store_coverage(bars: DataFrame) -> DataFrame:
    return coverage(bars, ("symbol", "timeframe"))


def series_summary(bars: DataFrame) -> DataFrame:
    """Per series: bar count, first and last time, lowest low, highest high."""
    return bars.groupBy("symbol", "timeframe").agg(
        F.count(F.lit(1)).alias("bars"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.min("low").alias("lowest_low"),
        F.max("high").alias("highest_high"),
    )


def data_quality_report(bars: DataFrame) -> DataFrame:
    """Per series: bars, NULLs per value column, contradictory bars and zero lows."""
    invalid = any_flag_false(validity_flags())
    return bars.groupBy("symbol", "timeframe").agg(
        F.count(F.lit(1)).alias("bars"),
        *[F.count_if(F.col(c).isNull()).cast("long").alias(f"null_{c}") for c in ("open", "high", "low", "close", "volume")],
        F.count_if(invalid).cast("long").alias("invalid_bars"),
        F.count_if(F.coalesce(F.col("low") == 0, F.lit(False))).cast("long").alias("zero_low"),
    )


def latest_timestamp(bars: DataFrame, symbols: DataFrame, timeframes: Sequence[str]) -> DataFrame:
    """Newest bar time of every (symbol, timeframe) pair, NULL where there is none.

    ``symbols`` is a one-column frame of symbols; every one of them is paired
    with each timeframe label by exploding the label list (no cross join).
    """
    grid = symbols.select("symbol").distinct().select(
        "symbol", F.explode(F.array(*[F.lit(t) for t in timeframes])).alias("timeframe")
    )
    newest = bars.groupBy("symbol", "timeframe").agg(F.max("timestamp").alias("latest"))
    return grid.join(newest, ["symbol", "timeframe"], "left").select("symbol", "timeframe", "latest")


def bar_availability(bars: DataFrame, probes: dict[str, int], as_of) -> DataFrame:
    """For every stored symbol and each probed timeframe: bars in the recent window.

    ``probes`` maps a timeframe to its lookback in days; a bar counts when its
    timestamp is strictly after ``as_of - lookback``.
    """
    as_of_us = micros(instant_lit(as_of))
    lookback = F.create_map(*[x for tf, d in probes.items() for x in (F.lit(tf), F.lit(int(d)))])
    earliest = instant_lit(as_of) - F.make_dt_interval(F.lit(max(map(int, probes.values()))))  # reaches the scan
    recent = bars.where(F.col("timeframe").isin(list(probes)) & (F.col("timestamp") > earliest))
    recent = recent.where(
        micros("timestamp") > as_of_us - F.element_at(lookback, F.col("timeframe")).cast("long") * F.lit(MICROS_PER_DAY)
    )
    counts = recent.groupBy("symbol", "timeframe").agg(F.count(F.lit(1)).alias("bar_count"))
    grid = bars.select("symbol").distinct().select(
        "symbol", F.explode(F.array(*[F.lit(t) for t in probes])).alias("timeframe")
    )
    out = grid.join(counts, ["symbol", "timeframe"], "left")
    count = F.coalesce(F.col("bar_count"), F.lit(0)).cast("long")
    return out.select(
        "symbol",
        "timeframe",
        F.element_at(lookback, F.col("timeframe")).cast("int").alias("lookback_days"),
        count.alias("bar_count"),
        (count > 0).alias("available"),
    )


def approx_range_percentiles(bars: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the range percentage per series.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    n / accuracy), so a hot series never needs its values in one place.
    """
    vals = bars.select("symbol", "timeframe", range_pct().alias("rp")).where(F.col("rp").isNotNull())
    out = vals.groupBy("symbol", "timeframe").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("rp", [0.5, 0.9, 0.99], accuracy).alias("_p"),
    )
    return out.select(
        "symbol", "timeframe", "n",
        F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"), F.col("_p")[2].alias("p99"),
    )


def key_violations(bars: DataFrame, key: Sequence[str] = BAR_KEY) -> DataFrame:
    """Key values held by more than one row or with a NULL key column, with row counts."""
    null_key = F.lit(False)
    for k in key:
        null_key = null_key | F.col(k).isNull()
    out = bars.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
    return out.where((F.col("rows") > 1) | null_key).select(*key, "rows")
