"""Caller SQL, latest arrivals, key checks, and a stream that is stopped and started again."""

import datetime as dt

from barwright.operators import landed as landed_ops
from barwright.operators.quality import key_violations
from barwright.plans import ingest
from barwright.plans.sql import run_sql
from barwright.schema import FETCH_REQUESTS_SCHEMA, LANDED_SCHEMA
from barwright.sources import files
from barwright.sources.store import bar_store
from barwright.streaming.landed import stream_ingest, stream_paging_monitor

UTC = dt.timezone.utc


def landed(spark, rows):
    """rows: (hour of the bar, close, hour of arrival, request_id)."""
    at = lambda day, hour: dt.datetime(2024, 1, day, hour, tzinfo=UTC)
    return spark.createDataFrame([(1, r, "A", "1H", 0, at(15, h), 1.0, 1.0, 1.0, c, 1.0, None, None, at(16, a), "made-up/file") for h, c, a, r in rows], LANDED_SCHEMA)


def test_sql_parameters_are_bound_and_not_pasted(spark):
    bars = spark.createDataFrame([("A", "1m", 1), ("B' OR '1'='1", "1m", 2)], "symbol string, timeframe string, close int")
    found = run_sql(spark, "SELECT close FROM ohlc WHERE symbol = :symbol", {"symbol": "B' OR '1'='1"}, bars=bars).collect()
    assert [r.close for r in found] == [2]


def test_latest_landed_bars_take_the_last_arrival(spark):
    rows = landed(spark, [(9, 1.0, 3, 1), (9, 2.0, 5, 2), (9, 3.0, 5, 3), (9, 4.0, 4, 9), (10, None, 1, 1)])
    found = {r.date.astimezone(UTC).hour: (r.close, r.copies, r.first_landed_at.astimezone(UTC).hour) for r in landed_ops.latest_landed_bars(rows).collect()}
    assert found == {9: (3.0, 4, 3), 10: (None, 1, 1)}


def test_key_check_reports_repeated_and_null_keys(spark):
    rows = [(1, "A", "1m"), (1, "A", "1m"), (2, "A", "1m"), (None, "A", "1m"), (1, None, "1m")]
    found = key_violations(spark.createDataFrame(rows, "timestamp int, symbol string, timeframe string")).collect()
    assert {tuple(r) for r in found} == {(1, "A", "1m", 2), (None, "A", "1m", 1), (1, None, "1m", 1)}


def test_a_restarted_stream_goes_on_where_it_stopped(spark):
    work = files.new_workspace(spark, "restarted")
    instruments = spark.createDataFrame([("A", "index")], "symbol string, kind string")
    batches = [[(9, 1.0, 1, 1), (10, 1.0, 1, 1)], [(9, 2.0, 2, 2)], [(10, 3.0, 3, 3), (9, 0.5, 0, 4), (11, 5.0, 3, 3)]]
    for k, rows in enumerate(batches):
        landed(spark, rows).coalesce(1).write.mode("append").parquet(f"{work}/landed")
        if k:
            stream_ingest(spark, f"{work}/landed", instruments, f"{work}/store", f"{work}/checkpoint")
    ingest.upsert_landed(spark, landed(spark, [r for rows in batches for r in rows]), instruments, f"{work}/batch", "all")
    streamed, whole = (sorted(map(tuple, bar_store(f"{work}/{name}").read(spark).collect())) for name in ("store", "batch"))
    assert streamed == whole and len(whole) == 4  # three hours and the bar derived from them


def test_a_restarted_monitor_adds_up_its_batches_without_holding_all_dates(spark):
    work = files.new_workspace(spark, "monitored")
    at = dt.datetime(2024, 1, 15, tzinfo=UTC)
    requests = [(k, 1, "A", "1m", "1 min", "1 D", k, None, at, "ok", 2, None) for k in (0, 1)]
    spark.createDataFrame(requests, FETCH_REQUESTS_SCHEMA).coalesce(1).write.parquet(f"{work}/requests")
    for page, minutes in [(0, (5, 6)), (1, (4, 5)), (1, (5,))]:  # made-up pages that share a minute
        rows = [(1, page, "A", "1m", page, at + dt.timedelta(minutes=m), *[1.0] * 6, None, at, "made-up/file") for m in minutes]
        spark.createDataFrame(rows, LANDED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{work}/landed")
        found = stream_paging_monitor(spark, f"{work}/requests", f"{work}/landed", f"{work}/checkpoint/state", f"{work}/checkpoint")().first()
    assert (found.pages_ok, found.landed_rows, found.boundary_repeats) == (2, 5, 1)
    assert (found.latest_bar - found.earliest_bar) == dt.timedelta(minutes=2)
    assert not files.exists(spark, f"{work}/checkpoint/dates/state")
