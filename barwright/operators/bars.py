"""Bar-level operators: lookback filters, ranges, candles, top-k, returns and resampling.

Every operator takes a DataFrame of bars (``timestamp, symbol, timeframe,
open, high, low, close, volume``) for any number of series and returns a
DataFrame; ``symbol`` / ``timeframe`` arguments are optional filters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions.prices import bar_range, changed_columns, range_pct, two_decimals
from barwright.functions.timecols import MICROS_PER_DAY, MICROS_PER_SECOND, bucket_start, instant_lit, micros
from barwright.schema import DERIVED_TIMEFRAME, TIMEFRAME_SECONDS

BAR_COLUMNS = ["timestamp", "symbol", "timeframe", "open", "high", "low", "close", "volume"]


def select_series(bars: DataFrame, symbol: str | None = None, timeframe: str | None = None) -> DataFrame:
    if symbol is not None:
        bars = bars.where(F.col("symbol") == symbol)
    if timeframe is not None:
        bars = bars.where(F.col("timeframe") == timeframe)
    return bars


def lookback(bars: DataFrame, as_of, days: int) -> DataFrame:
    """Bars strictly after ``as_of - days``; no upper bound."""
    cutoff = F.timestamp_micros(micros(instant_lit(as_of)) - F.lit(days * MICROS_PER_DAY))
    return bars.where(F.col("timestamp") > cutoff)


def recent_bars(bars: DataFrame, as_of, days: int = 30, symbol=None, timeframe=None) -> DataFrame:
    """Every series' bars of the last ``days`` days before ``as_of``, oldest first."""
    out = lookback(select_series(bars, symbol, timeframe), as_of, days)
    return out.select(*BAR_COLUMNS).orderBy("symbol", "timeframe", "timestamp")


def all_timeframes(bars: DataFrame, as_of, days: int = 7, symbol=None) -> DataFrame:
    """Bars of every timeframe in the lookback, interleaved by time per symbol."""
    out = lookback(select_series(bars, symbol), as_of, days)
    cols = ["timestamp", "timeframe", "symbol", "open", "high", "low", "close", "volume"]
    return out.select(*cols).orderBy("symbol", "timestamp", "timeframe")


def bars_between(bars: DataFrame, start, end, symbol=None, timeframe=None) -> DataFrame:
    """Bars with ``start <= timestamp <= end``; a missing bound matches nothing."""
    out = select_series(bars, symbol, timeframe)
    if start is None or end is None:
        out = out.where(F.lit(False))
    else:
        out = out.where(F.col("timestamp").between(instant_lit(start), instant_lit(end)))
    return out.select(*BAR_COLUMNS).orderBy("symbol", "timeframe", "timestamp")


def with_range(bars: DataFrame) -> DataFrame:
    """Adds ``range`` (exact high - low) and ``range_pct`` (percent of the low)."""
    return bars.withColumns({"range": bar_range(), "range_pct": range_pct()})


def candle_features(bars: DataFrame) -> DataFrame:
    """Chart feed: candle colour and a two-decimal hover label per bar."""
    color = (
        F.when(F.col("open").isNull() | F.col("close").isNull(), F.lit(None))
        .when(F.col("close") < F.col("open"), F.lit("red"))
        .otherwise(F.lit("green"))
    )
    exact_pct = F.try_divide((F.col("high") - F.col("low")) * F.lit(100), F.col("low"))
    label = F.concat(
        F.lit("<b>Price Levels:</b><br>Open: "),
        two_decimals("open"),
        F.lit("<br>High: <b>"),
        two_decimals("high"),
        F.lit("</b><br>Low: <b>"),
        two_decimals("low"),
        F.lit("</b><br>Close: "),
        two_decimals("close"),
        F.lit("<br>Range: "),
        two_decimals(F.col("high") - F.col("low")),
        F.lit(" ("),
        two_decimals(exact_pct),
        F.lit("%)"),
    )
    return bars.select("timestamp", "symbol", "timeframe", "volume", color.alias("color"), label.alias("label"))


def edge_bars(bars: DataFrame, n: int = 5) -> DataFrame:
    """First and last ``n`` bars of every series, numbered oldest to newest per edge.

    Each edge is a per-series top-n, which Spark limits on the map side before
    the shuffle, so a long series never travels whole to one task.
    """
    series = Window.partitionBy("symbol", "timeframe")
    first = (
        bars.withColumn("_r", F.row_number().over(series.orderBy(F.col("timestamp").asc())))
        .where(F.col("_r") <= n)
        .withColumn("edge", F.lit("first"))
        .withColumn("position", F.col("_r").cast("int"))
    )
    last = (
        bars.withColumn("_r", F.row_number().over(series.orderBy(F.col("timestamp").desc())))
        .where(F.col("_r") <= n)
        .withColumn("edge", F.lit("last"))
    )
    last = last.withColumn(
        "position",
        F.row_number().over(Window.partitionBy("symbol", "timeframe").orderBy("timestamp")).cast("int"),
    )
    cols = ["symbol", "timeframe", "edge", "position", "timestamp", "open", "high", "low", "close", "volume"]
    return first.select(*cols).unionByName(last.select(*cols))


def top_ranges(bars: DataFrame, k: int = 10, per: Sequence[str] = ("symbol",)) -> DataFrame:
    """Per group, the ``k`` bars with the largest range percentage.

    Bars with a zero low are left out; a NULL range percentage ranks first and
    ties go to the earlier bar. ``rank`` is 1..k.
    """
    ranked = with_range(bars.where(~F.col("low").eqNullSafe(0)))
    w = Window.partitionBy(*per).orderBy(F.col("range_pct").desc_nulls_first(), F.col("timestamp").asc())
    return ranked.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def largest_moves(bars: DataFrame, timeframe: str = "1H", k: int = 10) -> DataFrame:
    out = top_ranges(select_series(bars, timeframe=timeframe), k)
    return out.select("symbol", "rank", "timestamp", "open", "high", "low", "close", "range", "range_pct")


def largest_daily_moves(bars: DataFrame, as_of, days: int = 730, k: int = 10) -> DataFrame:
    out = top_ranges(lookback(select_series(bars, timeframe="1D"), as_of, days), k)
    return out.select("symbol", "rank", "timestamp", "open", "high", "low", "close", "range_pct")


def daily_returns(bars: DataFrame, as_of, days: int = 30, timeframe: str = "1D") -> DataFrame:
    """Close-to-close returns in percent and cumulative return as a fraction.

    The lookback is applied first, so the base of the cumulative return is the
    first bar in the window (even when its close is NULL). Rows whose return is
    NULL are dropped: the first row, a NULL close and the row after it.
    """
    daily = lookback(select_series(bars, timeframe=timeframe), as_of, days)
    w = Window.partitionBy("symbol").orderBy("timestamp")
    prev = F.lag("close").over(w)
    first = F.first("close", ignorenulls=False).over(w.rowsBetween(Window.unboundedPreceding, 0))
    out = daily.select(
        "symbol",
        "timestamp",
        "close",
        (F.try_divide((F.col("close") - prev).cast("double"), prev.cast("double")) * F.lit(100.0)).alias("return"),
        (F.try_divide(F.col("close").cast("double"), first.cast("double")) - F.lit(1.0)).alias("cumulative_return"),
    )
    return out.where(F.col("return").isNotNull())


def _ohlcv_aggs(ts: str = "timestamp") -> list:
    return [
        F.min_by("open", ts).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", ts).alias("close"),
        F.sum("volume").alias("volume"),
    ]


def resample(bars: DataFrame, source: str, target: str, width_seconds: int | None = None) -> DataFrame:
    """Roll ``source`` bars into ``target`` buckets per symbol.

    First open, highest high, lowest low, last close, summed volume; buckets are
    aligned to 2000-01-03 00:00 UTC and stamped with their start. Partial
    buckets are kept; empty ones are not made. Aggregation is partial on the
    map side, so only one row per symbol and bucket per task is shuffled.
    """
    width = width_seconds or TIMEFRAME_SECONDS[target]
    src = bars.where(F.col("timeframe") == source).withColumn("_bucket", bucket_start("timestamp", width))
    out = src.groupBy("symbol", "_bucket").agg(*_ohlcv_aggs())
    return out.select(
        F.col("_bucket").alias("timestamp"), "symbol", F.lit(target).alias("timeframe"),
        "open", "high", "low", "close", "volume",
    )


LADDER_TARGETS = ("5m", "15m", "1H", "3H", "5H", "7D")


def resample_ladder(bars: DataFrame, source: str = "1m", targets: Sequence[str] = LADDER_TARGETS) -> DataFrame:
    """Several target widths from one scan and one shuffle: every source bar is
    tagged with its bucket in each target, then all targets aggregate together."""
    src = bars.where(F.col("timeframe") == source)
    tags = F.array(
        *[F.struct(F.lit(t).alias("tf"), bucket_start("timestamp", TIMEFRAME_SECONDS[t]).alias("bucket")) for t in targets]
    )
    tagged = src.select("*", F.inline(tags))
    out = tagged.groupBy("symbol", "tf", "bucket").agg(*_ohlcv_aggs())
    return out.select(
        F.col("bucket").alias("timestamp"), "symbol", F.col("tf").alias("timeframe"),
        "open", "high", "low", "close", "volume",
    )


def vendor_reconciliation(bars: DataFrame, vendor_timeframes: Sequence[str] = ("5m", "15m", "1H")) -> DataFrame:
    """Vendor bars that disagree with the same bucket rebuilt from 1m bars.

    A bar is compared only when the symbol's 1m bars cover the bucket's first and
    last minute. ``mismatch`` lists the differing columns (NULL equals NULL).
    """
    minutes = bars.where(F.col("timeframe") == "1m")
    tags = F.array(
        *[F.struct(F.lit(t).alias("tf"), bucket_start("timestamp", TIMEFRAME_SECONDS[t]).alias("bucket")) for t in vendor_timeframes]
    )
    rebuilt = (
        minutes.select("*", F.inline(tags))
        .groupBy("symbol", "tf", "bucket")
        .agg(*_ohlcv_aggs(), F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"))
    )
    width_us = F.element_at(
        F.create_map(*[x for t in vendor_timeframes for x in (F.lit(t), F.lit(TIMEFRAME_SECONDS[t] * 1_000_000))]),
        F.col("tf"),
    )
    rebuilt = rebuilt.where(
        (F.col("_first") <= F.col("bucket"))
        & (F.unix_micros("_last") >= F.unix_micros("bucket") + width_us - F.lit(60_000_000))
    ).select(
        "symbol",
        F.col("tf").alias("timeframe"),
        F.col("bucket").alias("timestamp"),
        *[F.col(c).alias(f"r_{c}") for c in ("open", "high", "low", "close", "volume")],
    )
    vendor = bars.where(F.col("timeframe").isin(list(vendor_timeframes)))
    joined = vendor.join(rebuilt, ["symbol", "timeframe", "timestamp"], "inner")
    mismatch = changed_columns([(c, F.col(c), F.col(f"r_{c}")) for c in ("open", "high", "low", "close", "volume")])
    return joined.withColumn("mismatch", mismatch).where(F.col("mismatch") != "").select(
        "timestamp",
        "symbol",
        "timeframe",
        F.col("close").alias("vendor_close"),
        F.col("r_close").alias("rebuilt_close"),
        F.col("volume").alias("vendor_volume"),
        F.col("r_volume").alias("rebuilt_volume"),
        "mismatch",
    )


def finished_context(bars: DataFrame, base: str = "15m", contexts: Sequence[str] = ("1H", "3H", "1D")) -> DataFrame:
    """For each ``base`` bar and context timeframe, the latest context bar finished by the end of the base bar.

    3H bars are built from the stored 1H ones. Bars are matched within their UTC
    day, and each day starts from the last context bar of the days before it,
    so a long series is never sorted in one task. Nothing that finishes later matters.
    """
    ends = lambda timeframe: micros("timestamp") + TIMEFRAME_SECONDS[timeframe] * MICROS_PER_SECOND
    prices = [F.col(c).alias(f"context_{c}") for c in ("open", "high", "low", "close")]
    found = F.struct(F.col("timestamp").alias("context_ts"), *prices)
    rows = bars.where(F.col("timeframe") == base).select("symbol", F.explode(F.array(*map(F.lit, contexts))).alias("context"), ends(base).alias("_end"), F.lit(1).alias("_base"), "timestamp", "close", F.lit(None).alias("_found"))
    for context in contexts:
        source = resample(bars, "1H", context) if context == DERIVED_TIMEFRAME else bars.where(F.col("timeframe") == context)
        rows = rows.unionByName(source.select("symbol", F.lit(context).alias("context"), ends(context).alias("_end"), F.lit(0).alias("_base"), "timestamp", "close", found.alias("_found")))
    rows = rows.withColumn("_day", F.floor(F.col("_end") / MICROS_PER_DAY))
    series = ["symbol", "context"]
    days = rows.groupBy(*series, "_day").agg(F.max_by("_found", F.when(F.col("_base") == 0, F.col("_end"))).alias("_last"))
    earlier = Window.partitionBy(*series).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(*series, "_day", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    so_far = Window.partitionBy(*series, "_day").orderBy("_end", "_base").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = rows.withColumn("_seen", F.last("_found", ignorenulls=True).over(so_far)).where("_base = 1").join(carried, [*series, "_day"])
    return seen.withColumn("_seen", F.coalesce("_seen", "_carried")).select("timestamp", *series, "close", "_seen.*")
