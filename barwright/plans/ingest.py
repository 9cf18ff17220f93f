"""Ingest jobs: landed vendor pages into the partitioned bar store.

The history ingest validates landed rows (exact instrument symbol, vendor
timeframe label), quarantines the rest with a reason, converts the accepted
rows to typed bars, keeps the last arrival per bar, upserts the winners into
the partitions they touch, and then re-derives the 3H bars of every month whose
1H bars changed. Every step is recorded in the batch journal, so a stopped
run started again with the same ``batch_id`` skips or safely redoes finished
work and ends with the same store as an uninterrupted run.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwright.functions.prices import changed_columns, differs
from barwright.functions.timecols import instant_lit, to_instant, utc_period
from barwright.operators import bars as bar_ops
from barwright.operators import landed as landed_ops
from barwright.operators.quality import key_violations, store_coverage
from barwright.schema import BAR_KEY, BAR_SCHEMA, DERIVED_TIMEFRAME, LANDED_SCHEMA, VENDOR_TIMEFRAMES
from barwright.sources import files
from barwright.sources.tables import read_landed
from barwright.sources.store import Journal, PartitionedTable, bar_store, micros_timestamps

OHLCV = ["open", "high", "low", "close", "volume"]


def quarantine_table(root: str) -> PartitionedTable:
    """Rejected landed rows with their reason, one partition per batch."""
    schema = T.StructType(list(LANDED_SCHEMA.fields) + [T.StructField("reason", T.StringType(), True)])
    return PartitionedTable(root, schema, ("request_id",), ("batch",), sort_columns=("symbol", "date"))


def seed_store(bars: DataFrame, store_root: str, check_keys: bool = True) -> PartitionedTable:
    """Create the bar store from a bar table; refuses a table with offending keys."""
    if check_keys:
        bad = key_violations(bars).limit(5).collect()
        if bad:
            raise ValueError(f"bar table key is not unique or has NULLs, e.g. {[tuple(r) for r in bad]}")
    store = bar_store(store_root)
    store.write_all(bars)
    return store


def ensure_bar_table(spark: SparkSession, store_root: str) -> PartitionedTable:
    """Create an empty, typed bar store when none exists."""
    store = bar_store(store_root)
    if not store.exists(spark):
        store.write_all(spark.createDataFrame([], BAR_SCHEMA))
    return store


def _staged(journal: Journal, name: str, build: Callable[[], DataFrame], schema: T.StructType) -> DataFrame:
    """Write ``build()`` once into the journal and read it back; a complete copy
    from an earlier attempt of the batch is reused. This also cuts the lineage."""
    spark = journal.spark
    for d in files.list_dirs(spark, journal.path):
        if d.startswith(f"{name}-") and files.exists(spark, f"{journal.path}/{d}/_SUCCESS"):
            return spark.read.schema(schema).parquet(f"{journal.path}/{d}")
    path = f"{journal.path}/{name}-{uuid.uuid4().hex[:8]}"
    with micros_timestamps(spark):
        build().write.mode("errorifexists").parquet(path)
    return spark.read.schema(schema).parquet(path)


WINNER_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("symbol", T.StringType(), True),
        T.StructField("timeframe", T.StringType(), True),
        T.StructField("open", T.DecimalType(18, 5), True),
        T.StructField("high", T.DecimalType(18, 5), True),
        T.StructField("low", T.DecimalType(18, 5), True),
        T.StructField("close", T.DecimalType(18, 5), True),
        T.StructField("volume", T.LongType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
        T.StructField("request_id", T.LongType(), True),
    ]
)


def derive_3h(store: PartitionedTable, periods: Sequence[str], journal: Journal, step: str = "derive-3H") -> None:
    """Rebuild the 3H partitions of ``periods`` from the store's 1H bars.

    A 3-hour bucket aligned to 00:00 UTC never crosses a month, so the 3H
    partition of a month depends on the 1H partition of the same month only.
    """
    spark = journal.spark
    parts = [(DERIVED_TIMEFRAME, p) for p in sorted(set(periods))]

    def build(ps, snapshot):
        hourly = store.read_physical(spark, [("1H", p[1]) for p in ps], snapshot)
        derived = bar_ops.resample(hourly, "1H", DERIVED_TIMEFRAME)
        return store.balanced(store.add_partition_columns(derived))

    store.replace_partitions(build, parts, journal, step)


def store_resampled(
    spark: SparkSession,
    store_root: str,
    source: str,
    target: str,
    batch_id: str,
    width_seconds: int | None = None,
    symbols: DataFrame | None = None,
) -> None:
    """Resample the store's ``source`` bars to ``target`` and upsert the result.

    Only new bars and those that differ from the stored ones are written, so a
    second run writes nothing. Other stored ``target`` bars stay. ``symbols``
    (a frame with that column) limits the series; ``width_seconds`` gives the
    width of a label the catalog lacks.
    """
    store = bar_store(store_root)
    bars = store.read(spark)
    sources = bars if symbols is None else bars.join(symbols.select("symbol").distinct(), "symbol", "left_semi")
    derived = bar_ops.resample(sources, source, target, width_seconds)
    present = bars.where(F.col("timeframe") == target).select(*BAR_KEY, F.struct(*OHLCV).alias("_stored"))
    same = F.col("_stored").isNotNull() & F.struct(*OHLCV).eqNullSafe(F.col("_stored"))
    changed = derived.join(present, list(BAR_KEY), "left").where(~same).drop("_stored")
    store.upsert(changed, Journal(spark, store_root, batch_id), f"resample-{source}-{target}", overwrite=True)


#: Source, target and width in seconds of the timeframes derived for series stored as minutes only.
MINUTE_LADDER = (("1m", "5m", 300), ("1m", "15m", 900), ("1m", "1H", 3600), ("1H", "3H", 10800))


def store_derived_timeframes(
    spark: SparkSession,
    store_root: str,
    symbols: DataFrame,
    ladder: Sequence[tuple[str, str, int]] = MINUTE_LADDER,
    batch_id: str | None = None,
) -> None:
    """Derive coarser timeframes of ``symbols`` step by step, each from the store as the step before left it."""
    batch = batch_id or f"derive-{uuid.uuid4().hex[:12]}"
    for source, target, width in ladder:
        store_resampled(spark, store_root, source, target, batch, width, symbols)


def trailing_bars(landed: DataFrame, durations: Mapping[str, str], as_of: str) -> DataFrame:
    """Landed rows later than ``as_of`` minus their timeframe's duration.

    Durations read ``N D`` (days), ``N W`` (weeks) or ``N Y`` (calendar years);
    timeframes without one are left out.
    """
    wanted = F.lit(False)
    for timeframe, duration in durations.items():
        found = re.fullmatch(r"\s*(\d+)\s*([DWY])\s*", duration)
        if not found:
            raise ValueError(f"duration of {timeframe} is not a number of days, weeks or years: {duration!r}")
        start = _years_before(to_instant(as_of), int(found[1])) if found[2] == "Y" else to_instant(as_of) - dt.timedelta(**{_UNITS[found[2]]: int(found[1])})
        wanted |= (F.col("timeframe") == timeframe) & (F.col("date") > instant_lit(start))
    return landed.where(wanted)


_UNITS = {"D": "days", "W": "weeks"}


def _years_before(instant: dt.datetime, years: int) -> dt.datetime:
    """The same date and time some years earlier; 29 February becomes the 28th."""
    try:
        return instant.replace(year=instant.year - years)
    except ValueError:
        return instant.replace(year=instant.year - years, day=28)


def ingest_trailing_history(
    spark: SparkSession,
    landed: DataFrame,
    instruments: DataFrame,
    store_root: str,
    durations: Mapping[str, str],
    as_of: str,
    batch_id: str | None = None,
) -> PartitionedTable:
    """Upsert only each timeframe's trailing history; older stored bars and series without landed rows stay as they are."""
    recent = trailing_bars(landed, durations, as_of)
    return upsert_landed(spark, recent, instruments, store_root, batch_id or f"trailing-{uuid.uuid4().hex[:12]}", derive=False)


def upsert_landed(
    spark: SparkSession,
    landed: DataFrame,
    instruments: DataFrame,
    store_root: str,
    batch_id: str,
    timeframes: Sequence[str] = VENDOR_TIMEFRAMES,
    derive: bool = True,
    quarantine_root: str | None = None,
    on_progress: Callable[[str], None] | None = None,
) -> PartitionedTable:
    """Validate, convert and upsert one batch of landed rows; see the module doc."""
    store = ensure_bar_table(spark, store_root)
    journal = Journal(spark, store_root, batch_id, on_progress)
    if quarantine_root is not None and not journal.done("quarantine"):
        rejected = landed_ops.with_reject_reason(landed, instruments, timeframes).where(F.col("reason").isNotNull())
        qt = quarantine_table(quarantine_root)
        qt.publish(spark, lambda _: rejected.withColumn("batch", F.lit(batch_id)), [(batch_id,)], batch_id)
        journal.mark("quarantine")
    accepted = landed_ops.accepted(landed, instruments)
    accepted = accepted.where(F.col("timeframe").isin(list(timeframes)))
    winners = _staged(
        journal,
        "winners",
        lambda: landed_ops.last_arrival(
            landed_ops.normalize_bars(accepted),
            ["timestamp", "symbol", "timeframe"],
            OHLCV + ["landed_at", "request_id"],
        ),
        WINNER_SCHEMA,
    )
    store.upsert(winners, journal, "bars")
    if derive:
        touched = winners.where(F.col("timeframe") == "1H").select(utc_period("timestamp").alias("p")).distinct()
        months = {r.p for r in touched.collect()}
        present = store.partition_values(spark)
        have_1h = {p for tf, p in present if tf == "1H"}
        have_3h = {p for tf, p in present if tf == DERIVED_TIMEFRAME}
        months |= have_1h - have_3h
        derive_3h(store, sorted(months), journal)
    return store


def ingest_history(
    spark: SparkSession,
    landed_path: str,
    instruments: DataFrame,
    store_root: str,
    symbols: Sequence[str] | None = None,
    batch_id: str | None = None,
    landed_format: str = "parquet",
    quarantine_root: str | None = None,
    on_progress: Callable[[str], None] | None = None,
) -> DataFrame:
    """Load every landed page under ``landed_path`` into the store at ``store_root``.

    Returns the store's coverage per series after the load. Pass the same
    ``batch_id`` to resume a stopped run.
    """
    landed = read_landed(spark, landed_path, landed_format)
    if symbols is not None:
        landed = landed.where(F.col("symbol").isin(list(symbols)))
    store = upsert_landed(
        spark,
        landed,
        instruments,
        store_root,
        batch_id or f"history-{uuid.uuid4().hex[:12]}",
        quarantine_root=quarantine_root if quarantine_root is not None else f"{store_root.rstrip('/')}/_quarantine",
        on_progress=on_progress,
    )
    return store_coverage(store.read(spark))


def ingest_futures_minutes(
    spark: SparkSession,
    landed: DataFrame,
    instruments: DataFrame,
    store_root: str,
    batch_id: str | None = None,
    on_progress: Callable[[str], None] | None = None,
) -> PartitionedTable:
    """Upsert landed 1m bars of futures only; other landed rows are ignored and
    only partitions holding futures minute bars are rewritten."""
    futures = instruments.where(F.col("kind") == "future")
    return upsert_landed(
        spark, landed, futures, store_root, batch_id or f"futures-{uuid.uuid4().hex[:12]}",
        timeframes=("1m",), derive=False, on_progress=on_progress,
    )


def ingest_changes(landed: DataFrame, stored: DataFrame, instruments: DataFrame) -> DataFrame:
    """Stored bars the next ingest would revise, with old and new values."""
    w = landed_ops.winners(landed, instruments).select(
        "timestamp", "symbol", "timeframe", *[F.col(c).alias(f"new_{c}") for c in OHLCV]
    )
    s = stored.select("timestamp", "symbol", "timeframe", *[F.col(c).alias(f"old_{c}") for c in OHLCV])
    joined = w.join(s, ["timestamp", "symbol", "timeframe"], "inner")
    changed = changed_columns([(c, F.col(f"old_{c}"), F.col(f"new_{c}")) for c in OHLCV])
    return joined.withColumn("changed", changed).where(F.col("changed") != "").select(
        "timestamp", "symbol", "timeframe", "old_close", "new_close", "old_volume", "new_volume", "changed"
    )


def ingest_run_summary(landed: DataFrame, stored: DataFrame, instruments: DataFrame) -> DataFrame:
    """Per landing run: rows landed and rejected, distinct bars, and the store
    bars it wins, inserts and revises."""
    key = ["timestamp", "symbol", "timeframe"]
    judged = landed_ops.with_reject_reason(landed, instruments)
    per_run = judged.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("landed_rows"),
        F.count_if(F.col("reason").isNotNull()).cast("long").alias("rejected_rows"),
    )
    valid = judged.where(F.col("reason").isNull())
    bars = (
        valid.select("run_id", F.col("date").alias("timestamp"), "symbol", "timeframe")
        .distinct()
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("bars"))
    )
    typed = landed_ops.normalize_bars(valid, ["run_id"])
    win = landed_ops.last_arrival(typed, key, OHLCV + ["landed_at", "request_id", "run_id"])
    old = stored.select(*key, *[F.col(c).alias(f"old_{c}") for c in OHLCV], F.lit(True).alias("_present"))
    flagged = win.join(old, key, "left")
    revised = F.col("_present").isNotNull()
    diff = F.lit(False)
    for c in OHLCV:
        diff = diff | differs(c, f"old_{c}")
    won = flagged.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("won"),
        F.count_if(F.col("_present").isNull()).cast("long").alias("inserted"),
        F.count_if(revised & diff).cast("long").alias("revised"),
    )
    out = per_run.join(bars, "run_id", "left").join(won, "run_id", "left")
    return out.select(
        "run_id",
        "landed_rows",
        "rejected_rows",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("bars", "won", "inserted", "revised")],
    )
