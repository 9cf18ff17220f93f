"""Operators over landed vendor pages and the collector's request log.

Landed pages repeat bars: page boundaries, re-runs, restarts and late
correction files all deliver the same bar again. The rule everywhere is
"last arrival wins": per bar key the row with the latest ``landed_at`` and then
the larger ``request_id``. It is computed with ``max`` and ``max_by`` aggregations, which
combine on the map side, so a bar re-delivered by many runs never gathers its
copies in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions.prices import to_price, to_volume, validity_flags
from barwright.schema import PAGED_TIMEFRAMES, VENDOR_TIMEFRAMES

LANDED_VALUES = ["open", "high", "low", "close", "volume"]


def normalize_bars(landed: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Typed store rows from raw pages: prices to DECIMAL(18,5) half away from
    zero (NaN to NULL), volume truncated toward zero; repeats kept. ``extra``
    names further landed columns to carry."""
    return landed.select(
        F.col("date").alias("timestamp"),
        "symbol",
        "timeframe",
        *[to_price(c).alias(c) for c in ("open", "high", "low", "close")],
        to_volume("volume").alias("volume"),
        "landed_at",
        "request_id",
        *extra,
    )


def with_reject_reason(
    landed: DataFrame, instruments: DataFrame, timeframes: Sequence[str] = VENDOR_TIMEFRAMES
) -> DataFrame:
    """Adds ``reason``: 'unknown_symbol' when the symbol matches no instrument
    exactly, else 'unknown_timeframe' for a label outside ``timeframes``, else NULL."""
    known = instruments.select(F.col("symbol").alias("_known_symbol")).distinct()
    joined = landed.join(known, landed["symbol"] == known["_known_symbol"], "left")
    reason = (
        F.when(F.col("_known_symbol").isNull(), F.lit("unknown_symbol"))
        .when(~F.coalesce(F.col("timeframe").isin(list(timeframes)), F.lit(False)), F.lit("unknown_timeframe"))
    )
    return joined.withColumn("reason", reason).drop("_known_symbol")


def quarantine(landed: DataFrame, instruments: DataFrame) -> DataFrame:
    """Landed rows the ingest must not store, with the reason; repeats kept."""
    return with_reject_reason(landed, instruments).where(F.col("reason").isNotNull())


def accepted(landed: DataFrame, instruments: DataFrame) -> DataFrame:
    return with_reject_reason(landed, instruments).where(F.col("reason").isNull()).drop("reason")


def arrival_order(tiebreak: Sequence[str] = ()) -> F.Column:
    """Latest ``landed_at``, then larger ``request_id``; fully tied arrivals are
    ordered by their values (non-NULL first), so reruns always pick the same row."""
    return F.struct(F.col("landed_at"), F.col("request_id"), *[F.col(c) for c in tiebreak])


def last_arrival(rows: DataFrame, key: Sequence[str], carry: Sequence[str]) -> DataFrame:
    """Per key, the ``carry`` columns of the row with the latest ``landed_at``,
    then the larger ``request_id`` (then the largest values and run, for determinism).

    The order holds every column to carry, so rows travel and are sorted without a second copy of them."""
    tiebreak = ["volume", "open", "high", "low", "close"] + (["run_id"] if "run_id" in carry else [])
    picked = rows.groupBy(*key).agg(F.max(arrival_order(tiebreak)).alias("_w"))
    return picked.select(*key, *[F.col(f"_w.{c}").alias(c) for c in carry])


def winners(landed: DataFrame, instruments: DataFrame, keep_run: bool = False) -> DataFrame:
    """One typed bar per (timestamp, symbol, timeframe) from the accepted landed
    rows, the last arrival winning; carries ``landed_at`` and ``request_id``
    (and the winning ``run_id`` with ``keep_run``)."""
    extra = ["run_id"] if keep_run else []
    typed = normalize_bars(accepted(landed, instruments), extra)
    carry = ["open", "high", "low", "close", "volume", "landed_at", "request_id", *extra]
    return last_arrival(typed, ["timestamp", "symbol", "timeframe"], carry)


def bar_versions(landed: DataFrame, instruments: DataFrame) -> DataFrame:
    """Every version of each accepted landed bar, with the time it was valid.

    A version begins when an arrival changes any value (``known_from``) and ends
    when the next one begins (``known_until``, NULL for the current one). The rows
    valid at a moment are the bars as they were known then, without later
    corrections. Arrivals of one moment count as one, the largest ``request_id``.
    """
    key = ["timestamp", "symbol", "timeframe"]
    arrivals = last_arrival(normalize_bars(accepted(landed, instruments)), [*key, "landed_at"], [*LANDED_VALUES, "request_id"])
    by_arrival = Window.partitionBy(*key).orderBy("landed_at")
    values = F.struct(*LANDED_VALUES)
    changed = arrivals.withColumn("_same", values.eqNullSafe(F.lag(values).over(by_arrival))).where(~F.col("_same"))
    return changed.select(*key, *LANDED_VALUES, F.col("landed_at").alias("known_from"), F.lead("landed_at").over(by_arrival).alias("known_until"))


def latest_landed_bars(landed: DataFrame) -> DataFrame:
    """Last-arrived raw version of every landed bar, with copy count and first arrival."""
    order = arrival_order(["volume", "open", "high", "low", "close"])
    carry = F.struct(*[F.col(c) for c in LANDED_VALUES + ["landed_at", "request_id"]])
    out = landed.groupBy("symbol", "timeframe", "date").agg(
        F.max_by(carry, order).alias("_w"),
        F.count(F.lit(1)).alias("copies"),
        F.min("landed_at").alias("first_landed_at"),
    )
    return out.select(
        "symbol", "timeframe", "date",
        *[F.col(f"_w.{c}").alias(c) for c in LANDED_VALUES + ["landed_at", "request_id"]],
        "copies", "first_landed_at",
    )


def landed_revisions(landed: DataFrame) -> DataFrame:
    """Bars whose landed values differ between arrivals (NULL = NULL, NaN = NaN).

    Two aggregation levels: distinct versions per bar first, then per bar.
    """
    key = ["symbol", "timeframe", "date"]
    per_version = landed.groupBy(*key, *LANDED_VALUES).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("landed_at").alias("_first"),
        F.max("landed_at").alias("_last"),
    )
    per_bar = per_version.groupBy(*key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("_n").alias("arrivals"),
        F.min("_first").alias("first_landed_at"),
        F.max("_last").alias("last_landed_at"),
    ).where(F.col("versions") >= 2)
    runs = landed.select(*key, "run_id").distinct().groupBy(*key).agg(F.count("run_id").alias("runs"))
    return per_bar.join(runs, key, "left").select(
        *key, "versions", "arrivals", "first_landed_at", "last_landed_at",
        F.coalesce("runs", F.lit(0)).cast("long").alias("runs"),
    )


def approx_distinct_bars(landed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and an HyperLogLog estimate of distinct bar times per landed series."""
    return landed.groupBy("symbol", "timeframe").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("date", rsd).cast("long").alias("distinct_bars"),
    )


def failed_requests_summary(requests: DataFrame) -> DataFrame:
    """Per series: failed and empty requests and the latest problem's error text."""
    bad = requests.where(F.col("status").isin("failed", "empty"))
    order = F.struct(F.col("requested_at"), F.col("request_id"))
    return bad.groupBy("symbol", "timeframe").agg(
        F.count_if(F.col("status") == "failed").cast("long").alias("failed"),
        F.count_if(F.col("status") == "empty").cast("long").alias("empty"),
        F.max("requested_at").alias("last_problem_at"),
        F.max_by(F.col("error_text"), order).alias("last_error"),
    )


DOWNLOAD = ["run_id", "symbol", "timeframe"]


def landed_page_stats(landed: DataFrame) -> DataFrame:
    """Per download and date: rows and the lowest and highest page holding it."""
    paged = landed.where(F.col("timeframe").isin(list(PAGED_TIMEFRAMES)))
    return paged.groupBy(*DOWNLOAD, "date").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min("page").alias("_min_page"),
        F.max("page").alias("_max_page"),
    )


def paging_summary_from(requests: DataFrame, date_stats: DataFrame) -> DataFrame:
    """The paging report from request rows and per-date landed statistics."""
    req = requests.where(F.col("timeframe").isin(list(PAGED_TIMEFRAMES))).groupBy(*DOWNLOAD).agg(
        F.count(F.lit(1)).alias("pages_requested"),
        F.count_if((F.col("status") == "ok") & (F.col("bars_returned") > 0)).cast("long").alias("pages_ok"),
        F.max_by(F.col("status"), F.struct(F.col("page"), F.col("request_id"))).alias("_last_status"),
    )
    land = date_stats.groupBy(*DOWNLOAD).agg(
        F.sum("_rows").cast("long").alias("landed_rows"),
        F.min("date").alias("earliest_bar"),
        F.max("date").alias("latest_bar"),
        F.count_if(F.col("_min_page") < F.col("_max_page")).cast("long").alias("boundary_repeats"),
    )
    out = req.join(land, DOWNLOAD, "left")
    return out.select(
        *DOWNLOAD,
        "pages_requested",
        "pages_ok",
        F.when(F.col("_last_status") != "ok", F.col("_last_status")).otherwise(F.lit("complete")).alias("stop_reason"),
        F.coalesce("landed_rows", F.lit(0)).cast("long").alias("landed_rows"),
        "earliest_bar",
        "latest_bar",
        F.coalesce("boundary_repeats", F.lit(0)).cast("long").alias("boundary_repeats"),
    )


def paging_report(requests: DataFrame, landed: DataFrame) -> DataFrame:
    """Per paged download: pages asked and answered, stop reason, reach and repeats."""
    return paging_summary_from(requests, landed_page_stats(landed))


def chained_pages(requests: DataFrame, landed: DataFrame) -> DataFrame:
    """Pages of each paged download that follow the cursor chain from page 0.

    Page k+1 joins when its request is 'ok', its ``end_cursor`` equals the
    earliest bar of page k, and it landed rows; the chain stops at the first page
    that fails. Works on one row per landed page, so it is small.
    """
    paged = landed.where(F.col("timeframe").isin(list(PAGED_TIMEFRAMES)))
    pages = paged.groupBy(*DOWNLOAD, "page").agg(F.min("date").alias("earliest"))
    req = requests.where(F.col("status") == "ok").groupBy(*DOWNLOAD, "page").agg(
        F.collect_set("end_cursor").alias("_cursors")
    )
    w = Window.partitionBy(*DOWNLOAD).orderBy("page")
    linked = pages.join(req, [*DOWNLOAD, "page"], "left").withColumn("_prev_page", F.lag("page").over(w)).withColumn(
        "_prev_earliest", F.lag("earliest").over(w)
    )
    link_ok = (
        (F.col("page") == 0)
        | (
            (F.col("_prev_page") == F.col("page") - 1)
            & F.coalesce(F.array_contains(F.col("_cursors"), F.col("_prev_earliest")), F.lit(False))
        )
    )
    flagged = linked.withColumn("_ok", link_ok.cast("int"))
    running = flagged.withColumn("_chain", F.min("_ok").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    running = running.withColumn("_first_page", F.min("page").over(Window.partitionBy(*DOWNLOAD)))
    return running.where((F.col("_chain") == 1) & (F.col("_first_page") == 0)).select(*DOWNLOAD, "page")


def load_paged_bars(requests: DataFrame, landed: DataFrame) -> DataFrame:
    """Rebuilt paged downloads: one row per download and date over chained pages,
    values from the lowest page holding the date."""
    paged = landed.where(F.col("timeframe").isin(list(PAGED_TIMEFRAMES)))
    chain = chained_pages(requests, landed)
    rows = paged.join(chain, [*DOWNLOAD, "page"], "left_semi")
    out = rows.groupBy(*DOWNLOAD, "date").agg(
        F.min_by(F.struct(*[F.col(c) for c in LANDED_VALUES]), F.col("page")).alias("_v"),
        F.min("page").alias("first_page"),
        F.count_distinct("page").cast("int").alias("pages_holding"),
    )
    return out.select(
        *DOWNLOAD, "date", *[F.col(f"_v.{c}").alias(c) for c in LANDED_VALUES],
        F.col("first_page").cast("int").alias("first_page"), "pages_holding",
    )


def invalid_landed_alerts(landed: DataFrame) -> DataFrame:
    """Landed rows whose raw prices contradict each other, with the failing checks.

    A comparison with NULL or NaN is unknown and never fails.
    """
    names = {"valid_hl": "hl", "valid_ho": "ho", "valid_hc": "hc", "valid_lo": "lo", "valid_lc": "lc"}
    clean = {c: F.when(~F.isnan(c), F.col(c)) for c in ("open", "high", "low", "close")}
    flags = validity_flags(clean["open"], clean["high"], clean["low"], clean["close"])
    failed = F.concat_ws(",", *[F.when(~flags[k], F.lit(v)) for k, v in names.items()])
    out = landed.withColumn("failed", failed).where(F.col("failed") != "")
    return out.select("request_id", "symbol", "timeframe", "date", "open", "high", "low", "close", "landed_at", "failed")
