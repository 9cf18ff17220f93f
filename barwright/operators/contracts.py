"""Single quarterly contracts of a future, and the continuous series they make up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions.timecols import instant_lit, utc_date

QUARTERLY = "^[0-9]{4}(03|06|09|12)$"
_CONTRACT = ["symbol", "contract_month"]


def roll_calendar(contract_bars: DataFrame, as_of: str, roll_day: int = 20) -> DataFrame:
    """When each contract stops being the front month, and its last bars.

    ``roll_date`` is the day after ``roll_day`` of the contract's month.
    ``last_front_bar`` is the latest bar before it, by UTC date. Contracts that
    roll after ``as_of`` and months outside the quarterly cycle are left out.
    Bars are reduced on the map side, one row per contract and task.
    """
    month = F.to_date(F.col("contract_month"), "yyyyMM")
    quarterly = contract_bars.where(F.col("contract_month").rlike(QUARTERLY))
    dated = quarterly.withColumn("roll_date", F.date_add(month, roll_day)).where(F.col("roll_date") <= utc_date(instant_lit(as_of)))
    return dated.groupBy("symbol", "contract_month", "roll_date").agg(
        F.max(F.when(utc_date("timestamp") < F.col("roll_date"), F.col("timestamp"))).alias("last_front_bar"),
        F.max("timestamp").alias("last_bar"),
        F.max_by("close", "timestamp").alias("last_close"),
    ).select(
        "symbol", "contract_month", F.date_format(F.add_months(month, 3), "yyyyMM").alias("next_contract"),
        "roll_date", "last_front_bar", "last_bar", "last_close",
    )


def supply_spans(contract_bars: DataFrame, roll_day: int = 20) -> DataFrame:
    """The dates for which each contract supplies the continuous series: one row
    (symbol, contract_month, after, cut, next_month) per supplying contract.

    A contract's ``cut`` is the date of its latest bar up to ``roll_day`` of its
    month. It supplies the days after ``after``, the latest cut of all earlier
    contracts, through its own cut; ``next_month`` is the contract that follows.
    Bars are counted down to one row per contract before any window runs.
    """
    dated = contract_bars.where(F.col("contract_month").rlike(QUARTERLY)).withColumn("_date", utc_date("timestamp"))
    last_day = F.date_add(F.to_date("contract_month", "yyyyMM"), roll_day - 1)
    cuts = dated.where(F.col("_date") <= last_day).groupBy(*_CONTRACT).agg(F.max("_date").alias("cut"))
    by_month = Window.partitionBy("symbol").orderBy("contract_month")
    earlier = by_month.rowsBetween(Window.unboundedPreceding, -1)
    spans = cuts.withColumn("after", F.max("cut").over(earlier)).where("after IS NULL OR cut > after")
    return spans.select(*_CONTRACT, "after", "cut", F.lead("contract_month").over(by_month).alias("next_month"))


def chained_bars(contract_bars: DataFrame, spans: DataFrame) -> DataFrame:
    """The bars of ``contract_bars`` that supply the continuous series, prices as traded."""
    day = utc_date("timestamp")
    joined = contract_bars.join(spans, _CONTRACT)
    return joined.where((day <= F.col("cut")) & (F.col("after").isNull() | (day > F.col("after"))))


def roll_adjustments(contract_bars: DataFrame, spans: DataFrame) -> DataFrame:
    """(symbol, contract_month, adjustment): what lifts a contract's prices to the newest one's level.

    The gap at a roll is the difference of both contracts' closes at the last
    minute, up to the older one's cut, at which both have one; 0 without such a
    minute. A contract's adjustment adds up the gaps of its own and all later rolls.
    """
    closes = contract_bars.where("close IS NOT NULL").select(*_CONTRACT, "timestamp", "close")
    rolls = spans.where("next_month IS NOT NULL").select(*_CONTRACT, "cut", "next_month")
    before = closes.join(rolls, _CONTRACT).where(utc_date("timestamp") <= F.col("cut"))
    following = closes.select("symbol", F.col("contract_month").alias("next_month"), "timestamp", F.col("close").alias("next_close"))
    both = before.join(following, ["symbol", "next_month", "timestamp"])
    gaps = both.groupBy(*_CONTRACT).agg(F.max_by(F.col("next_close") - F.col("close"), "timestamp").alias("gap"))
    later = Window.partitionBy("symbol").orderBy(F.desc("contract_month"))
    total = F.sum(F.coalesce("gap", F.lit(0))).over(later).cast("decimal(18,5)")
    return spans.select(*_CONTRACT).join(gaps, _CONTRACT, "left").select(*_CONTRACT, total.alias("adjustment"))


def continuous_series(contract_bars: DataFrame, roll_day: int = 20) -> DataFrame:
    """Every future's contracts joined into one minute series without jumps at the rolls.

    Prices are moved by ``adjustment`` to the level of the newest contract;
    NULL prices stay NULL and volumes are as traded.
    """
    spans = supply_spans(contract_bars, roll_day)
    bars = chained_bars(contract_bars, spans).join(roll_adjustments(contract_bars, spans), _CONTRACT)
    moved = [(F.col(c) + F.col("adjustment")).cast("decimal(18,5)").alias(c) for c in ("open", "high", "low", "close")]
    return bars.select("timestamp", *_CONTRACT, *moved, "volume", "adjustment")
