"""Session-anchored VWAP and the session views of minute bars.

A session is a Europe/Berlin calendar date, from the 09:00 local open to
local midnight, with no holiday calendar. VWAP input bars are 1m bars with
positive volume in a session.

VWAP arithmetic is exact: with ``P = (high + low + close) * 10^5`` (an integer,
prices having five decimals) and integer volume ``v``, the running sums
``A = sum(P v)``, ``B = sum(P^2 v)`` and ``V = sum(v)`` are computed as
DECIMAL(38,0). Then ``vwap = A / (3V)`` and the volume-weighted population
deviation of the typical price is ``sqrt(B V - A^2) / (3V)`` (units of
10^-5). The deviation uses sums of ``P - P0``, ``P0`` being the session's first
price, which leaves it unchanged and keeps the products far from overflow.
A bar with a NULL price gets NULL outputs and adds nothing to any sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions.timecols import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    SESSION_OPEN_HOUR,
    SESSION_ZONE,
    local_date,
    local_hour,
    micros,
    wall_micros,
)

VWAP_COLUMNS = ["timestamp", "symbol", "session_date", "vwap", "upper_1", "lower_1", "upper_2", "lower_2"]
_UNIT = "0.00001"


def in_session(bars: DataFrame, zone: str = SESSION_ZONE, open_hour: int = SESSION_OPEN_HOUR) -> DataFrame:
    """1m bars from the local opening hour on, tagged with ``session_date``."""
    minutes = bars.where(F.col("timeframe") == "1m")
    return minutes.where(local_hour("timestamp", zone) >= open_hour).withColumn(
        "session_date", local_date("timestamp", zone)
    )


def vwap_input(bars: DataFrame, zone: str = SESSION_ZONE, open_hour: int = SESSION_OPEN_HOUR) -> DataFrame:
    """Session bars with positive volume: the bars VWAP is computed from."""
    return in_session(bars.where(F.col("volume") > 0), zone, open_hour)


def session_bars(bars: DataFrame, zone: str = SESSION_ZONE, open_hour: int = SESSION_OPEN_HOUR) -> DataFrame:
    """VWAP input bars with prices and volume as doubles."""
    return vwap_input(bars, zone, open_hour).select(
        "symbol",
        "timestamp",
        F.col("high").cast("double").alias("high"),
        F.col("low").cast("double").alias("low"),
        F.col("close").cast("double").alias("close"),
        F.col("volume").cast("double").alias("volume"),
        "session_date",
    )


def _session_window() -> Window:
    return (
        Window.partitionBy("symbol", "session_date")
        .orderBy("timestamp")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _scaled_price() -> Column:
    return ((F.col("high") + F.col("low") + F.col("close")) * F.lit(100000)).cast("decimal(38,0)")


def running_sums(inputs: DataFrame) -> DataFrame:
    """Adds exact running sums per session: ``_A``, ``_B``, ``_V`` (unshifted),
    ``_Ad``, ``_Bd`` (shifted by the session's first price) and ``_P``."""
    w = _session_window()
    v = F.col("volume").cast("decimal(20,0)")
    p = F.col("_P")
    d = p - F.col("_P0")
    return (
        inputs.withColumn("_P", _scaled_price())
        .withColumn("_P0", F.first("_P", ignorenulls=True).over(w))
        .withColumns(
            {
                "_A": F.sum(p * v).over(w),
                "_B": F.sum(p * p * v).over(w),
                "_V": F.sum(F.when(p.isNotNull(), v)).over(w),
                "_Ad": F.sum(d * v).over(w),
                "_Bd": F.sum(d * d * v).over(w),
            }
        )
    )


def session_running_sums(bars: DataFrame) -> DataFrame:
    """Running volume-weighted sums of typical price per session, as doubles."""
    sums = running_sums(vwap_input(bars))
    valid = F.col("_P").isNotNull()
    return sums.select(
        "symbol",
        "timestamp",
        "session_date",
        F.when(valid, F.col("_A").cast("double") / F.lit(3e5)).alias("cum_tp_vol"),
        F.when(valid, F.col("_B").cast("double") / F.lit(9e10)).alias("cum_tp2_vol"),
        F.when(valid, F.col("_V").cast("double")).alias("cum_vol"),
    )


def _units_to_price(units: Column) -> Column:
    return (units.cast("decimal(20,0)") * F.lit(_UNIT).cast("decimal(5,5)")).cast("decimal(18,5)")


def vwap_from_sums(sums: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """VWAP and one- and two-sigma bands, rounded half up to five decimals."""
    three_v = F.col("_V") * F.lit(3)
    # Exact half-up rounding of A / 3V to an integer number of 10^-5 units.
    q = F.expr("_A div (_V * 3)")
    r = F.col("_A") - q * three_v
    units = q + F.when(r * F.lit(2) >= three_v, F.lit(1)).otherwise(F.lit(0))
    var_num = F.col("_Bd") * F.col("_V") - F.col("_Ad") * F.col("_Ad")
    std_units = F.sqrt(var_num.cast("double")) / three_v.cast("double")
    vwap_units = F.col("_A").cast("double") / three_v.cast("double")

    def band(k: int) -> Column:
        moved = F.floor(vwap_units + F.lit(float(k)) * F.col("_std") + F.lit(0.5))
        return F.when(F.col("_var") == 0, F.col("_units")).otherwise(moved)

    valid = F.col("_P").isNotNull()
    out = sums.withColumns({"_units": units, "_var": var_num, "_std": std_units})
    return out.select(
        "timestamp",
        "symbol",
        "session_date",
        F.when(valid, _units_to_price(F.col("_units"))).alias("vwap"),
        F.when(valid, _units_to_price(band(1))).alias("upper_1"),
        F.when(valid, _units_to_price(band(-1))).alias("lower_1"),
        F.when(valid, _units_to_price(band(2))).alias("upper_2"),
        F.when(valid, _units_to_price(band(-2))).alias("lower_2"),
        *keep,
    )


def compute_session_vwap(inputs: DataFrame) -> DataFrame:
    """VWAP rows for already-selected input bars (``vwap_input``)."""
    return vwap_from_sums(running_sums(inputs))


def session_vwap(bars: DataFrame) -> DataFrame:
    """Session VWAP with bands at every qualifying minute bar of every symbol.

    One exchange on ``(symbol, session_date)``, one sort and one Window node;
    a session holds at most one bar per minute, so tasks stay bounded.
    """
    return compute_session_vwap(vwap_input(bars))


def session_final_vwap(bars: DataFrame) -> DataFrame:
    """Closing VWAP and bands of each session with its priced bar count and volume.

    The aggregate runs on the Window's own partitioning, so it adds no exchange.
    """
    priced = vwap_from_sums(running_sums(vwap_input(bars)), keep=("volume",)).where(F.col("vwap").isNotNull())
    bands = ["vwap", "upper_1", "lower_1", "upper_2", "lower_2"]
    final = priced.groupBy("symbol", "session_date").agg(
        F.max("timestamp").alias("last_ts"),
        F.max_by(F.struct(*bands), "timestamp").alias("_last"),
        F.count(F.lit(1)).alias("bars"),
        F.sum("volume").alias("volume"),
    )
    return final.select(
        "symbol", "session_date", "last_ts", *[F.col(f"_last.{b}").alias(b) for b in bands], "bars", "volume"
    )


def session_counts(bars: DataFrame) -> DataFrame:
    """Per symbol with 1m bars: qualifying VWAP input bars and distinct sessions,
    in one aggregation over all its minute bars (0 and 0 when none qualify)."""
    minutes = bars.where(F.col("timeframe") == "1m")
    qualifies = (F.col("volume") > 0) & (local_hour("timestamp") >= SESSION_OPEN_HOUR)
    return minutes.groupBy("symbol").agg(
        F.count_if(F.coalesce(qualifies, F.lit(False))).cast("long").alias("input_bars"),
        F.count_distinct(F.when(qualifies, local_date("timestamp"))).cast("long").alias("sessions"),
    )


def session_ohlcv(bars: DataFrame) -> DataFrame:
    """One bar per symbol and session from its 1m bars (no volume filter)."""
    s = in_session(bars)
    return s.groupBy("symbol", "session_date").agg(
        F.min_by("open", "timestamp").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "timestamp").alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("bars"),
    )


BANDS = ("upper_1", "lower_1", "upper_2", "lower_2")


def band_touches(bars: DataFrame) -> DataFrame:
    """Minutes at which a close moves out of a VWAP band or back in.

    Each bar is held against the bands of its own minute, and compared with the
    previous priced bar of the session; a session's first bar gives no row.
    Closes come along through the VWAP computation, so bars are read once.
    """
    priced = vwap_from_sums(running_sums(vwap_input(bars)), keep=("close",)).where(F.col("vwap").isNotNull())
    before = Window.partitionBy("symbol", "session_date").orderBy("timestamp")
    beyond = [F.col("close") > F.col(b) if b.startswith("upper") else F.col("close") < F.col(b) for b in BANDS]
    changes = [F.struct(F.lit(b).alias("band"), now.alias("now"), F.lag(now).over(before).alias("was")) for b, now in zip(BANDS, beyond)]
    rows = priced.select("symbol", "timestamp", "session_date", "close", F.array(*changes).alias("changes"))
    return rows.select("symbol", "timestamp", "session_date", "close", F.inline("changes")).where("now != was").select(
        "symbol", "timestamp", "session_date", "band", F.when(F.col("now"), "out").otherwise("in").alias("move"), "close"
    )


def session_gaps(series: DataFrame, zone: str = SESSION_ZONE, open_hour: int = SESSION_OPEN_HOUR) -> DataFrame:
    """Runs of minutes without a bar, from the session's opening to its last bar.

    ``series`` has (series, timestamp). A minute counts as present whatever its
    bar's values are. Windows hold one session of one series.
    """
    minute_us = 60 * MICROS_PER_SECOND
    found = series.where(local_hour("timestamp", zone) >= open_hour).withColumn("session_date", local_date("timestamp", zone))
    found = found.withColumn("_minute", F.floor(micros("timestamp") / minute_us))
    into_day = F.floor(F.pmod(wall_micros("timestamp", zone), F.lit(MICROS_PER_DAY)) / minute_us)
    before_open = F.col("_minute") - into_day + open_hour * 60 - 1
    session = Window.partitionBy("series", "session_date").orderBy("_minute")
    gaps = found.withColumn("_last", F.coalesce(F.lag("_minute").over(session), before_open))
    missing = F.col("_minute") - F.col("_last") - 1
    return gaps.where(missing > 0).select(
        "series", "session_date", F.timestamp_micros((F.col("_last") + 1) * minute_us).alias("gap_start"), missing.alias("missing_minutes")
    )
