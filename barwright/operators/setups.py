"""Hand-labelled chart setups: the bars inside each setup's window, what they did, and the move that followed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions.timecols import MICROS_PER_HOUR, utc_date
from barwright.operators.bars import BAR_COLUMNS, resample
from barwright.schema import DERIVED_TIMEFRAME


def _window_days(start: F.Column, end: F.Column) -> F.Column:
    return F.sequence(utc_date(start), utc_date(end))


def _with_derived(bars: DataFrame) -> DataFrame:
    """Stored bars, with 3H bars built from the 1H ones."""
    stored = bars.where(F.col("timeframe") != DERIVED_TIMEFRAME)
    return stored.select(*BAR_COLUMNS).unionByName(resample(bars, "1H", DERIVED_TIMEFRAME).select(*BAR_COLUMNS))


def _inside_windows(setups: DataFrame, bars: DataFrame) -> DataFrame:
    """Each setup's columns with those of the bars inside its window.

    The range join is bucketed by UTC day: each setup is expanded to the days of
    its window and joined on (symbol, timeframe, day), so a bar meets only the
    setups whose window covers its day instead of every setup of its series.
    """
    valid = setups.where(F.col("end_ts").isNotNull() & (F.col("end_ts") >= F.col("start_ts")))
    days = valid.withColumn("_day", F.explode(_window_days(F.col("start_ts"), F.col("end_ts"))))
    joined = days.join(bars.withColumn("_day", utc_date("timestamp")), ["symbol", "timeframe", "_day"], "inner")
    return joined.where(F.col("timestamp").between(F.col("start_ts"), F.col("end_ts")))


def setup_window_bars(setups: DataFrame, bars: DataFrame) -> DataFrame:
    """Bars of each setup's symbol and timeframe with start_ts <= timestamp <= end_ts."""
    windows = setups.select("setup_id", "symbol", "timeframe", "start_ts", "end_ts")
    return _inside_windows(windows, _with_derived(bars)).select("setup_id", *BAR_COLUMNS)


def numbered_bars(bars: DataFrame) -> DataFrame:
    """Adds ``number``, the place of each bar in its series by time, from 1.

    Bars are numbered within their UTC day and moved by the count of all earlier
    days, so a long series is never sorted in one task.
    """
    series = ["symbol", "timeframe"]
    dated = bars.withColumn("_day", utc_date("timestamp"))
    earlier = Window.partitionBy(*series).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    counts = dated.groupBy(*series, "_day").agg(F.count(F.lit(1)).alias("_bars"))
    offsets = counts.select(*series, "_day", F.coalesce(F.sum("_bars").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy(*series, "_day").orderBy("timestamp"))
    numbered = dated.withColumn("_within", within).join(offsets, [*series, "_day"])
    return numbered.withColumn("number", F.col("_before") + F.col("_within")).drop("_day", "_before", "_within")


def forward_returns(setups: DataFrame, bars: DataFrame, horizon: int = 10) -> DataFrame:
    """Per setup, the percent move from its last bar to the ``horizon``-th bar after it.

    Bars without a close don't count. ``favourable_return`` has the sign of the
    setup's direction. With numbered bars, "the tenth bar after" is an equality
    join: a setup meets its exit bar and not the rest of its series.
    """
    closes = _with_derived(bars).where("close IS NOT NULL").select("symbol", "timeframe", "timestamp", F.col("close").cast("double").alias("close"))
    numbered = numbered_bars(closes)
    last = _inside_windows(setups.select("setup_id", "symbol", "timeframe", "start_ts", "end_ts", "direction", "outcome"), numbered)
    kept = ["setup_id", "symbol", "timeframe", "direction", "outcome"]
    entry = last.groupBy(*kept).agg(F.max(F.struct("timestamp", "number", "close")).alias("entry"))
    entry = entry.withColumn("number", F.col("entry.number") + horizon)
    exits = numbered.select("symbol", "timeframe", "number", F.col("timestamp").alias("exit_ts"), F.col("close").alias("_exit"))
    move = (F.try_divide("_exit", "entry.close") - 1) * 100
    side = F.lower(F.trim("direction"))
    favourable = F.when(side == "long", move).when(side == "short", -move)
    return entry.join(exits, ["symbol", "timeframe", "number"], "left").select(
        "setup_id", F.col("entry.timestamp").alias("entry_ts"), "exit_ts", move.alias("forward_return"), favourable.alias("favourable_return"), "outcome"
    )


def normalized_pattern(c: str = "pattern") -> F.Column:
    """Pattern text folded to one spelling: lower case, runs of spaces, dashes and
    underscores turned into one underscore, ends trimmed."""
    return F.regexp_replace(F.regexp_replace(F.lower(F.trim(F.col(c))), r"[\s_\-]+", "_"), r"^_+|_+$", "")


def window_features(setups: DataFrame, bars: DataFrame) -> DataFrame:
    """Per setup: bars in its window, the move from first open to last close in
    percent, and the window's high-low range as a percentage of its low.

    3H bars count once all their hours lie in the window, so nothing after it matters.
    """
    windows = setups.select("setup_id", "symbol", "timeframe", "start_ts", "end_ts")
    inside = _inside_windows(windows, _with_derived(bars))
    whole = F.unix_micros("timestamp") + 2 * MICROS_PER_HOUR <= F.unix_micros("end_ts")
    inside = inside.where((F.col("timeframe") != DERIVED_TIMEFRAME) | whole)
    agg = inside.groupBy("setup_id").agg(
        F.count(F.lit(1)).alias("window_bars"),
        F.min_by("open", "timestamp").alias("_first_open"),
        F.max_by("close", "timestamp").alias("_last_close"),
        F.max("high").alias("_high"),
        F.min("low").alias("_low"),
    )
    return agg.select(
        "setup_id",
        "window_bars",
        (F.try_divide((F.col("_last_close") - F.col("_first_open")).cast("double"), F.col("_first_open").cast("double"))
         * F.lit(100.0)).alias("window_move_pct"),
        (F.try_divide((F.col("_high") - F.col("_low")).cast("double"), F.col("_low").cast("double"))
         * F.lit(100.0)).alias("window_range_pct"),
    )
