"""Structured Streaming jobs over landed bar files and the request log.

Sources are file streams with explicit schemas; every job keeps its progress
in a checkpoint folder. Jobs that maintain tables write each micro-batch with
``foreachBatch`` through the same journaled upserts as the batch jobs, keyed
by the checkpoint's own name and the micro-batch id: a batch replayed after a restart finds its finished
steps and changes nothing, and the last-arrival order stored with every bar
keeps an older arrival from overwriting a newer one, whatever the batch order.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwright.functions.timecols import bucket_start, local_date, utc_period
from barwright.operators import landed as landed_ops
from barwright.operators.bars import resample
from barwright.operators.sessions import VWAP_COLUMNS, compute_session_vwap, in_session
from barwright.plans.ingest import upsert_landed
from barwright.schema import FETCH_REQUESTS_SCHEMA, LANDED_SCHEMA
from barwright.sources import files
from barwright.sources.store import GONE, Journal, PartitionedTable, bar_store, vwap_table


def landed_stream(spark: SparkSession, landed_dir: str, max_files_per_trigger: int = 1, fmt: str = "parquet") -> DataFrame:
    """Landed files as a stream, with the raw schema."""
    reader = spark.readStream.schema(LANDED_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.format(fmt).load(landed_dir)


def request_stream(spark: SparkSession, requests_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    reader = spark.readStream.schema(FETCH_REQUESTS_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(requests_dir)


def stream_name(spark: SparkSession, checkpoint: str) -> str:
    """A name that lasts as long as the checkpoint, so that its batches are told from those of any other stream."""
    folder = f"{checkpoint.rstrip('/')}-name"
    if not files.list_files(spark, folder):
        files.touch(spark, f"{folder}/stream-{uuid.uuid4().hex[:12]}")
    return files.list_files(spark, folder)[0]


def _run(writer, available_now: bool = True, timeout_s: float | None = None):
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination(timeout_s)
    return query


def stream_ingest(
    spark: SparkSession,
    landed_dir: str,
    instruments: DataFrame,
    store_root: str,
    checkpoint: str,
    quarantine_root: str | None = None,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
):
    """Ingest landed files as they arrive: validate, quarantine, upsert, rebuild 3H."""

    name = stream_name(spark, checkpoint)

    def each(batch: DataFrame, batch_id: int) -> None:
        upsert_landed(
            batch.sparkSession, batch, instruments, store_root, f"{name}-{batch_id}",
            quarantine_root=quarantine_root,
        )

    writer = landed_stream(spark, landed_dir, max_files_per_trigger).writeStream.foreachBatch(each).option(
        "checkpointLocation", checkpoint
    )
    return _run(writer, available_now)


def stream_invalid_alerts(
    spark: SparkSession, landed_dir: str, sink_dir: str, checkpoint: str, max_files_per_trigger: int = 1,
    available_now: bool = True,
):
    """Append one alert per landed row with contradictory prices to a Parquet sink.

    The file sink commits each batch exactly once through its own log, so a
    restart repeats no alert.
    """
    alerts = landed_ops.invalid_landed_alerts(landed_stream(spark, landed_dir, max_files_per_trigger))
    writer = (
        alerts.writeStream.format("parquet")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _run(writer, available_now)


ALERT_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("timeframe", T.StringType()),
        T.StructField("date", T.TimestampType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("failed", T.StringType()),
    ]
)

LATEST_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("timeframe", T.StringType()),
        T.StructField("newest_bar", T.TimestampType()),
        T.StructField("last_arrival", T.TimestampType()),
        T.StructField("rows_seen", T.LongType()),
    ]
)


def latest_table(root: str) -> PartitionedTable:
    return PartitionedTable(root, LATEST_SCHEMA, ("symbol", "timeframe"), ("timeframe",), sort_columns=("symbol",))


def stream_latest_timestamps(
    spark: SparkSession, landed_dir: str, out_root: str, checkpoint: str, max_files_per_trigger: int = 1,
    available_now: bool = True,
):
    """Per series state (newest bar, latest arrival, rows seen) kept by Spark's
    streaming aggregation in the checkpoint; each batch's changed rows are
    upserted into a table keyed by series."""
    state = landed_stream(spark, landed_dir, max_files_per_trigger).groupBy("symbol", "timeframe").agg(
        F.max("date").alias("newest_bar"),
        F.max("landed_at").alias("last_arrival"),
        F.count(F.lit(1)).alias("rows_seen"),
    )
    table = latest_table(out_root)

    name = stream_name(spark, checkpoint)

    def each(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, Journal(batch.sparkSession, out_root, f"{name}-{batch_id}"), "latest")

    writer = state.writeStream.outputMode("update").foreachBatch(each).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def stream_resample_hourly(
    spark: SparkSession,
    landed_dir: str,
    instruments: DataFrame,
    out_root: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
):
    """Hourly bars from landed minutes, each bucket rebuilt when a late or
    corrected minute arrives. Winning minutes are kept in ``<out_root>/minutes``
    (last arrival wins); touched hours are re-aggregated from it and upserted
    into ``<out_root>/hourly``."""
    minutes = bar_store(f"{out_root}/minutes")
    hourly = bar_store(f"{out_root}/hourly")

    name = stream_name(spark, checkpoint)

    def each(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        upsert_landed(s, batch, instruments, minutes.root, f"{name}-{batch_id}", timeframes=("1m",), derive=False)
        journal = Journal(s, hourly.root, f"{name}-{batch_id}")
        if journal.done("hourly"):
            return
        typed = landed_ops.normalize_bars(landed_ops.accepted(batch, instruments).where(F.col("timeframe") == "1m"))
        touched = typed.select("symbol", bucket_start("timestamp", 3600).alias("_hour")).distinct()
        periods = [("1m", r.p) for r in touched.select(utc_period("_hour").alias("p")).distinct().collect()]
        current = minutes.read_physical(s, periods)
        current = current.withColumn("_hour", bucket_start("timestamp", 3600)).join(touched, ["symbol", "_hour"], "left_semi")
        rebuilt = resample(current, "1m", "1H", 3600)
        hourly.upsert(rebuilt, journal, "hourly")

    writer = landed_stream(spark, landed_dir, max_files_per_trigger).writeStream.foreachBatch(each).option(
        "checkpointLocation", checkpoint
    )
    return _run(writer, available_now)


def stream_session_vwap(
    spark: SparkSession,
    landed_dir: str,
    instruments: DataFrame,
    store_root: str,
    vwap_root: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
):
    """Keep futures session VWAP current as landed minutes stream in.

    Each batch upserts the futures' 1m winners into the store, then recomputes
    every session touched by a bar of the batch from the current store, so a
    corrected bar revises its own row and all later rows of its session. Minutes
    that no longer have volume lose their row.
    """
    futures = instruments.where(F.col("kind") == "future")
    store = bar_store(store_root)
    table = vwap_table(vwap_root)

    name = stream_name(spark, checkpoint)

    def each(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        upsert_landed(s, batch, futures, store_root, f"{name}-{batch_id}", timeframes=("1m",), derive=False)
        journal = Journal(s, vwap_root, f"{name}-{batch_id}")
        if journal.done("vwap"):
            return
        typed = landed_ops.normalize_bars(landed_ops.accepted(batch, futures).where(F.col("timeframe") == "1m"))
        sessions = typed.select("symbol", local_date("timestamp").alias("session_date")).distinct()
        # A session's bars (09:00 local onwards) all fall on its own UTC date.
        periods = sorted({r.p for r in sessions.select(F.date_format("session_date", "yyyy-MM").alias("p")).distinct().collect()})
        # One row per symbol and day is small enough to send everywhere, so bars of other sessions stay where they are.
        touched = F.broadcast(sessions)
        minutes = in_session(
            store.read_physical(
                s, [("1m", p) for p in periods],
                keep=lambda rows: in_session(rows).join(touched, ["symbol", "session_date"], "left_semi"),
            )
        )
        traded = F.coalesce(F.col("volume") > 0, F.lit(False))
        rows = compute_session_vwap(minutes.where(traded)).select(*VWAP_COLUMNS)
        silent = minutes.where(~traded).select("timestamp", "symbol", F.lit(True).alias(GONE))
        table.upsert(rows.unionByName(silent, allowMissingColumns=True), journal, "vwap")

    writer = landed_stream(spark, landed_dir, max_files_per_trigger).writeStream.foreachBatch(each).option(
        "checkpointLocation", checkpoint
    )
    return _run(writer, available_now)


DATE_STATS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("timeframe", T.StringType()),
        T.StructField("date", T.TimestampType()),
        T.StructField("_rows", T.LongType()),
        T.StructField("_min_page", T.IntegerType()),
        T.StructField("_max_page", T.IntegerType()),
    ]
)


def stream_paging_monitor(
    spark: SparkSession,
    requests_dir: str,
    landed_dir: str,
    out_root: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> Callable[[], DataFrame]:
    """Track paged downloads from both streams, in any relative order.

    Each batch adds its landed rows per (download, date), with the lowest and
    highest page, to the running totals in ``<out_root>/dates``, so its work
    follows its own size and not that of all dates seen before; requests are
    upserted by ``request_id`` into ``<out_root>/requests``. A folder inside
    ``checkpoint`` as ``out_root`` keeps this state and the progress together.
    Returns a function that builds the report from the two state tables.
    """
    dates = PartitionedTable(
        f"{out_root}/dates", DATE_STATS_SCHEMA, ("run_id", "symbol", "timeframe", "date"), ("timeframe",),
        sort_columns=("run_id", "symbol", "date"), totals={"_rows": F.sum, "_min_page": F.min, "_max_page": F.max},
    )
    requests = PartitionedTable(
        f"{out_root}/requests", FETCH_REQUESTS_SCHEMA, ("request_id",), ("timeframe",), sort_columns=("request_id",),
    )

    name = stream_name(spark, checkpoint)

    def each_dates(batch: DataFrame, batch_id: int) -> None:
        stats = landed_ops.landed_page_stats(batch)
        dates.upsert(stats, Journal(batch.sparkSession, dates.root, f"{name}-{batch_id}"), "dates")

    def each_requests(batch: DataFrame, batch_id: int) -> None:
        requests.upsert(batch, Journal(batch.sparkSession, requests.root, f"{name}-{batch_id}"), "requests")

    q1 = _run(
        landed_stream(spark, landed_dir, max_files_per_trigger).writeStream.foreachBatch(each_dates).option(
            "checkpointLocation", f"{checkpoint}/dates"
        ),
        available_now,
    )
    q2 = _run(
        request_stream(spark, requests_dir, max_files_per_trigger).writeStream.foreachBatch(each_requests).option(
            "checkpointLocation", f"{checkpoint}/requests"
        ),
        available_now,
    )

    def report() -> DataFrame:
        return landed_ops.paging_summary_from(requests.read(spark), dates.read(spark))

    report.queries = (q1, q2)
    return report
