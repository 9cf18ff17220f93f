"""Store layout, keyed upserts, compaction, CSV export and plan shape."""

import datetime as dt
import re
import uuid
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from barwright.operators import landed as landed_ops
from barwright.plans import daily, ingest, jobs, vwap
from barwright.plans.compaction import compact_cold
from barwright.schema import BAR_SCHEMA, LANDED_SCHEMA, SETUPS_SCHEMA
from barwright.sources import files
from barwright.sources.export import export_csv, read_csv
from barwright.sources.store import MERGE_AFTER, Journal, bar_store, vwap_table
from barwright.streaming.landed import stream_name

UTC = dt.timezone.utc


def ts(s):
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def formatted_plan(df):
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def fresh(spark, name):
    return files.new_workspace(spark, name)


def stored(spark, rows):
    data = [(ts(t), s, "1H", None, None, None, None if c is None else D(c), 1) for t, s, c in rows]
    return spark.createDataFrame(data, BAR_SCHEMA)


def landed(spark, rows):
    """rows: (date, symbol, close, landed_at, request_id)."""
    data = [
        (1, rid, s, "1H", 0, ts(t), 1.0, 1.0, 1.0, c, 1.0, None, None, ts(la), "made-up/file")
        for t, s, c, la, rid in rows
    ]
    return spark.createDataFrame(data, LANDED_SCHEMA)


def test_upsert_last_arrival_wins_and_nulls_replace(spark):
    root = fresh(spark, "upsert") + "/store"
    store = ingest.seed_store(
        stored(spark, [("2024-01-15 09:00:00", "A", "100"), ("2024-01-15 10:00:00", "A", "101"),
                       ("2024-01-15 11:00:00", "A", "102"), ("2024-01-15 10:00:00", "B", "50")]),
        root,
    )
    incoming = landed(spark, [
        ("2024-01-15 10:00:00", "A", 105.0, "2024-01-16 00:00:00", 1),
        ("2024-01-15 10:00:00", "A", 106.0, "2024-01-16 00:00:01", 2),
        ("2024-01-15 11:00:00", "A", None, "2024-01-16 00:00:00", 3),
        ("2024-01-15 12:00:00", "A", 107.0, "2024-01-16 00:00:00", 4),
    ])
    instruments = spark.createDataFrame([("A", "index"), ("B", "index")], "symbol string, kind string")
    ingest.upsert_landed(spark, incoming, instruments, root, "b1", derive=False)
    got = {(r.symbol, r.timestamp.astimezone(UTC).hour): r.close for r in store.read(spark).collect()}
    assert got == {("A", 9): D("100.00000"), ("A", 10): D("106.00000"), ("A", 11): None,
                   ("A", 12): D("107.00000"), ("B", 10): D("50.00000")}
    # An older arrival landing later never overwrites the newer one.
    late = landed(spark, [("2024-01-15 10:00:00", "A", 1.0, "2024-01-15 23:00:00", 9)])
    ingest.upsert_landed(spark, late, instruments, root, "b2", derive=False)
    assert store.read(spark).where("symbol = 'A' and close = 106").count() == 1


def test_any_resampled_timeframe_can_be_stored(spark):
    root = fresh(spark, "resampled") + "/store"
    rows = [("2024-01-15 09:00:00", "A", "100"), ("2024-01-15 10:00:00", "A", "101"), ("2024-01-16 10:00:00", "A", "102")]
    store = ingest.seed_store(stored(spark, rows), root)
    ingest.store_resampled(spark, root, "1H", "1D", "first")
    later = landed(spark, [("2024-01-15 11:00:00", "A", 105.0, "2024-01-16 00:00:00", 1)])
    instruments = spark.createDataFrame([("A", "index")], "symbol string, kind string")
    ingest.upsert_landed(spark, later, instruments, root, "hours", derive=False)
    ingest.store_resampled(spark, root, "1H", "1D", "second")
    got = {(r.timeframe, r.timestamp.astimezone(UTC).day): (r.close, r.volume) for r in store.read(spark).where("timeframe = '1D'").collect()}
    assert got == {("1D", 15): (D("105.00000"), 3), ("1D", 16): (D("102.00000"), 1)}
    assert store.read(spark).where("timeframe = '1H'").count() == 4


def test_upsert_rewrites_only_touched_partitions(spark):
    root = fresh(spark, "touched") + "/store"
    base = stored(spark, [("2024-01-15 09:00:00", "A", "1"), ("2024-02-15 09:00:00", "A", "2")])
    store = ingest.seed_store(base, root)
    before = store.current(spark).folders
    incoming = landed(spark, [("2024-01-15 10:00:00", "A", 3.0, "2024-03-01 00:00:00", 1)])
    instruments = spark.createDataFrame([("A", "index")], "symbol string, kind string")
    ingest.upsert_landed(spark, incoming, instruments, root, "b1", derive=False)
    after = store.current(spark).folders
    assert after[("1H", "2024-02")] == before[("1H", "2024-02")] and after[("1H", "2024-01")] != before[("1H", "2024-01")]
    assert store.read(spark).count() == 3


def test_time_filter_prunes_period_folders(spark, sf001):
    store = bar_store(fresh(spark, "prune") + "/store")
    store.write_all(jobs._stored(spark, sf001))
    df = store.read(spark, start="2025-12-01", end="2025-12-16")
    plan = formatted_plan(df)
    filters = plan.split("PartitionFilters: ")[1].split("\n")[0]
    assert ">= 2025-12)" in filters and "<= 2025-12)" in filters and "period" in filters
    assert df.count() == jobs.bars_between(spark, sf001).count()


def test_partitioned_store_reads_back_text_timeframes(spark, sf001):
    out = jobs.partitioned_store(spark, sf001)
    assert dict(out.dtypes)["timeframe"] == "string"
    assert set(r.timeframe for r in out.select("timeframe").distinct().collect()) >= {"1D", "1H", "1m"}
    assert out.count() == jobs._stored(spark, sf001).count()


def test_compaction_keeps_rows_and_is_repeatable(spark, odd):
    store = bar_store(fresh(spark, "compact") + "/store")
    original = jobs._stored(spark, odd)
    store.write_all(original)
    done = compact_cold(spark, store, "2026-01-03", 7)
    assert done, "some partitions are cold"
    assert store.read(spark).exceptAll(original).count() == 0
    assert original.exceptAll(store.read(spark)).count() == 0
    compact_cold(spark, store, "2026-01-03", 7)
    assert store.read(spark).count() == original.count()


def test_journal_skips_finished_steps(spark):
    root = fresh(spark, "journal") + "/store"
    store = ingest.seed_store(stored(spark, [("2024-01-15 09:00:00", "A", "1")]), root)
    events = []
    j = Journal(spark, root, "same", events.append)
    incoming = store.add_partition_columns(stored(spark, [("2024-01-15 09:00:00", "A", "5")]))
    store.upsert(incoming, j, "bars")
    store.upsert(incoming, j, "bars")
    assert events[-1] == "bars:skipped"


class Stopped(RuntimeError):
    pass


def one_row_upsert(spark, root, day, batch, stop=None):
    def hook(seen):
        if seen == stop:
            raise Stopped(seen)

    store = bar_store(root)
    incoming = store.add_partition_columns(stored(spark, [(f"2024-01-{day} 09:00:00", "A", "5")]))
    store.upsert(incoming, Journal(spark, root, batch, hook), "bars")
    return sorted(r.timestamp.day for r in store.read(spark).collect())


@pytest.mark.parametrize("stop", ["bars:staged", "bars:published"])
@pytest.mark.parametrize("restart", ["same", "new"])
def test_a_stopped_upsert_loses_nothing_under_any_batch_name(spark, stop, restart):
    root = fresh(spark, "stops") + "/store"
    ingest.seed_store(stored(spark, [("2024-01-15 09:00:00", "A", "1")]), root)
    with pytest.raises(Stopped):
        one_row_upsert(spark, root, 16, "same", stop)
    assert 15 in [r.timestamp.day for r in bar_store(root).read(spark).collect()]
    assert one_row_upsert(spark, root, 16, restart) == [15, 16]


def test_an_old_batch_resumed_later_keeps_newer_rows(spark):
    root = fresh(spark, "old-batch") + "/store"
    ingest.seed_store(stored(spark, [("2024-01-15 09:00:00", "A", "1")]), root)
    with pytest.raises(Stopped):
        one_row_upsert(spark, root, 16, "a", "bars:staged")
    one_row_upsert(spark, root, 17, "b")
    assert one_row_upsert(spark, root, 16, "a") == [15, 16, 17]


def test_a_write_stopped_before_its_end_is_ignored_and_listed(spark):
    root = fresh(spark, "half") + "/store"
    store = ingest.seed_store(stored(spark, [("2024-01-15 09:00:00", "A", "1")]), root)
    assert store.unused_folders(spark) == []
    with pytest.raises(Stopped):
        one_row_upsert(spark, root, 16, "a", "bars:staged")
    files.touch(spark, f"{root}/_current.json.12345678")
    assert store.read(spark).count() == 1 and len(store.unused_folders(spark)) == 1
    assert one_row_upsert(spark, root, 17, "b") == [15, 17]


def test_an_upsert_adds_only_its_own_rows_and_many_are_merged(spark):
    root = fresh(spark, "added") + "/store"
    store = ingest.seed_store(stored(spark, [(f"2024-01-{d} 09:00:00", "A", "1") for d in range(10, 30)]), root)
    one_row_upsert(spark, root, 15, "first")
    _, added = store.current(spark).folders[("1H", "2024-01")]
    assert spark.read.parquet(f"{root}/{added}").count() == 1
    for k in range(MERGE_AFTER):
        days = one_row_upsert(spark, root, 16 + k, f"more-{k}")
    assert days == list(range(10, 30)) and len(store.current(spark).folders[("1H", "2024-01")]) <= 2
    assert store.read(spark).where("close = 5").count() == 1 + MERGE_AFTER


def added_twice(spark, name):
    store = ingest.seed_store(stored(spark, [("2024-01-15 09:00:00", "A", "1"), ("2024-01-15 09:00:00", "B", "2")]), fresh(spark, name) + "/store")
    one_row_upsert(spark, store.root, 16, "first")
    one_row_upsert(spark, store.root, 17, "second")
    return store


def test_additions_are_sorted_only_once_gathered_by_key(spark):
    plan = formatted_plan(added_twice(spark, "sorted-once").read(spark))
    assert len(re.findall(r"^\(\d+\) Sort$", plan, re.M)) == 1


def test_unwanted_keys_are_left_out_before_arrivals_are_compared(spark):
    store = added_twice(spark, "keep")
    wanted = spark.createDataFrame([("B",)], "symbol string")
    found = store.read_physical(spark, keep=lambda rows: rows.join(F.broadcast(wanted), "symbol", "left_semi"))
    assert [(r.symbol, r.close) for r in found.collect()] == [("B", D("2"))]
    plan = formatted_plan(found)
    assert re.search(r"BroadcastHashJoin LeftSemi.*\n(?s:.*?)Scan parquet", plan) and plan.index("Exchange") < plan.index("BroadcastHashJoin")


def test_the_nightly_report_reads_only_the_values_it_shows(spark):
    store = added_twice(spark, "report")
    table = vwap.ensure_vwap_table(spark, f"{store.root}-vwap")
    report = daily.maintained_tables_report(spark, store.root, table.root)
    assert {(r.symbol, r.row_count) for r in report.collect()} == {("A", 3), ("B", 1)}
    schemas = re.findall(r"ReadSchema: (.*)", formatted_plan(report))
    assert any("close" in s for s in schemas) and not any("open" in s or "upper_1" in s for s in schemas)


def test_the_last_arrival_is_found_without_a_second_copy_of_its_values(spark):
    rows = landed_ops.normalize_bars(landed(spark, [("2024-01-15 10:00:00", "A", 105.0, "2024-01-16 00:00:00", 1), ("2024-01-15 10:00:00", "A", None, "2024-01-16 00:00:00", 2)]))
    found = landed_ops.last_arrival(rows, ["timestamp", "symbol", "timeframe"], ["close", "request_id"])
    assert [(r.close, r.request_id) for r in found.collect()] == [(None, 2)]
    assert "max_by" not in formatted_plan(found)


def test_compaction_leaves_finished_months_alone(spark):
    root = fresh(spark, "cold") + "/store"
    store = ingest.seed_store(stored(spark, [("2024-01-15 09:00:00", "A", "1"), ("2024-02-15 09:00:00", "A", "1")]), root)
    assert compact_cold(spark, store, "2024-06-01") == [("1H", "2024-01"), ("1H", "2024-02")]
    assert compact_cold(spark, store, "2024-06-01") == []
    one_row_upsert(spark, root, 16, "late")
    assert compact_cold(spark, store, "2024-06-01") == [("1H", "2024-01")]
    assert store.read(spark).count() == 3 and len(store.unused_folders(spark)) >= 1


def test_withdrawn_vwap_rows_are_gone(spark):
    table = vwap_table(fresh(spark, "withdrawn") + "/vwap")
    rows = [(ts(f"2024-01-15 09:0{k}:00"), "A", dt.date(2024, 1, 15), D(k)) for k in range(3)]
    schema = "timestamp timestamp, symbol string, session_date date, vwap decimal(18,5)"
    full = spark.createDataFrame(rows, schema).selectExpr("*", *(f"vwap AS {c}" for c in ("upper_1", "lower_1", "upper_2", "lower_2")))
    table.write_all(full)
    table.upsert(full.where("vwap = 1").withColumn("gone", F.lit(True)), Journal(spark, table.root, "a"), "vwap")
    assert sorted(r.vwap for r in table.read(spark).collect()) == [0, 2]
    table.upsert(full.where("vwap = 1"), Journal(spark, table.root, "b"), "vwap")
    assert table.read(spark).count() == 3


def test_streams_have_names_of_their_own(spark):
    root = fresh(spark, "names")
    first = stream_name(spark, f"{root}/one")
    assert stream_name(spark, f"{root}/one") == first != stream_name(spark, f"{root}/two")


def test_export_csv_round_trip_with_awkward_text(spark):
    # Made-up labelled setups with commas, quotes, line breaks, spaces and NULL vs empty text.
    rows = [
        (1, "A", "1H", ts("2024-01-01 09:00:00"), ts("2024-01-01 12:00:00.123456"), " Double Bottom ", "long", 1,
         "ab", ts("2024-02-01 00:00:00"), 'says "hi", then\nleaves; ümlaut ⚠ '),
        (2, "A", "3H", ts("2024-01-02 09:00:00"), None, "", None, None, "cd", ts("2024-02-01 00:00:01"), None),
        (3, "A", "1D", ts("2024-01-03 00:00:00"), ts("2024-01-01 00:00:00"), "gap,fill", "Long", 0, "ef",
         ts("2024-02-01 00:00:02"), "\\ back\\slash \"\""),
    ]
    df = spark.createDataFrame(rows, SETUPS_SCHEMA)
    path = fresh(spark, "csv") + "/setups"
    assert export_csv(df, path)
    back = read_csv(spark, path, SETUPS_SCHEMA)
    assert sorted(back.collect()) == sorted(df.collect())
    empty = fresh(spark, "csv-empty") + "/none"
    assert not export_csv(spark.createDataFrame([], SETUPS_SCHEMA), empty)
    assert not files.exists(spark, empty)


def test_no_python_udfs_and_windows_are_partitioned(spark, sf001):
    for name in ["session_vwap", "session_final_vwap", "largest_moves", "edge_bars", "daily_returns", "resample_ladder",
                 "load_paged_bars", "vendor_bar_reconciliation", "setup_window_bars"]:
        plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
        assert "SinglePartition" not in plan, name


def test_top_k_is_limited_before_the_shuffle(spark, sf001):
    plan = jobs.largest_moves(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_scan_prunes_columns(spark, sf001):
    plan = formatted_plan(jobs.session_vwap(spark, sf001))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "open" not in read_schema and "volume" in read_schema
    assert "PushedFilters" in plan and "GreaterThan(volume,0)" in plan


def test_chart_feed_reads_only_the_months_of_its_window(spark, sf001):
    store = ingest.seed_store(jobs._stored(spark, sf001), fresh(spark, "feed") + "/store")
    instruments = spark.read.parquet(f"{sf001}/instruments.parquet")
    table = vwap.backfill_vwap(spark, store.read(spark), instruments, f"{store.root}-vwap")
    feed = vwap.chart_feed(spark, store.root, table.root, instruments, "2025-12-20", days=10)
    months = {period for f in feed.inputFiles() if "/version=" in f for period in re.findall("period=([0-9-]+)", f)}
    assert feed.count() > 0 and months == {"2025-12"}


def test_derived_timeframes_are_written_once(spark):
    minutes = [(ts(f"2024-01-15 09:{m:02d}:00"), s, "1m", D(m), D(m), D(m), D(m), 1) for m in range(12) for s in ("A", "B")]
    store = ingest.seed_store(spark.createDataFrame(minutes, BAR_SCHEMA), fresh(spark, "ladder") + "/store")
    only_a = spark.createDataFrame([("A",)], "symbol string")
    ladder = [("1m", "5m", 300), ("5m", "10m", 600)]
    ingest.store_derived_timeframes(spark, store.root, only_a, ladder)
    found = {(r.timeframe, r.timestamp.minute): (r.open, r.close, r.volume) for r in store.read(spark).where("timeframe != '1m'").collect()}
    assert found == {("5m", 0): (0, 4, 5), ("5m", 5): (5, 9, 5), ("5m", 10): (10, 11, 2), ("10m", 0): (0, 9, 10), ("10m", 10): (10, 11, 2)}
    before = store.current(spark)
    ingest.store_derived_timeframes(spark, store.root, only_a, ladder)
    assert store.current(spark) == before


def test_a_table_with_offending_keys_is_refused(spark):
    row = ("2024-01-15 09:00:00", "A", "1")
    with pytest.raises(ValueError, match="not unique"):
        ingest.seed_store(stored(spark, [row, row]), fresh(spark, "refused") + "/store")
