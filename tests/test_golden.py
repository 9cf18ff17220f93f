"""Small hand-built inputs with known answers, including NULLs, ties and clock changes."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from barwright.operators import bars as bar_ops
from barwright.operators import instruments as inst_ops
from barwright.operators import quality, sessions
from barwright.plans import vwap
from barwright.schema import BAR_SCHEMA

UTC = dt.timezone.utc


def ts(s):
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def bars(spark, rows):
    """rows: (timestamp text, symbol, timeframe, open, high, low, close, volume)."""
    data = [
        (ts(t), s, tf, *[None if v is None else D(str(v)) for v in (o, h, lo, c)], v)
        for t, s, tf, o, h, lo, c, v in rows
    ]
    return spark.createDataFrame(data, BAR_SCHEMA)


def test_resample_1h_to_3h(spark):
    hours = [
        ("2024-01-15 08:00:00", "A", "1H", 100, 102, 99, 101, 10),
        ("2024-01-15 09:00:00", "A", "1H", 101, 105, 100, 104, 20),
        ("2024-01-15 10:00:00", "A", "1H", 104, 106, 103, 103, 30),
        ("2024-01-15 11:00:00", "A", "1H", 103, 104, 98, 99, 40),
        ("2024-01-15 12:00:00", "A", "1H", 99, 100, 97, 98, 50),
    ]
    out = bar_ops.resample(bars(spark, hours), "1H", "3H").orderBy("timestamp").collect()
    got = [(r.timestamp.astimezone(UTC).hour, float(r.open), float(r.high), float(r.low), float(r.close), r.volume) for r in out]
    assert got == [(6, 100, 102, 99, 101, 10), (9, 101, 106, 98, 99, 90), (12, 99, 100, 97, 98, 50)]


def test_ladder_alignment_5h_and_7d(spark):
    one = bars(spark, [("2024-01-10 10:30:00", "A", "1m", 1, 1, 1, 1, 1)])
    out = {r.timeframe: r.timestamp.astimezone(UTC) for r in bar_ops.resample_ladder(one).collect()}
    assert out["5H"] == ts("2024-01-10 08:00:00")
    assert out["7D"] == ts("2024-01-08 00:00:00")
    assert out["3H"] == ts("2024-01-10 09:00:00")


def test_resample_keeps_null_first_open(spark):
    rows = [
        ("2024-01-15 09:00:00", "A", "1H", None, 105, 100, 104, None),
        ("2024-01-15 10:00:00", "A", "1H", 104, None, 103, None, None),
    ]
    r = bar_ops.resample(bars(spark, rows), "1H", "3H").collect()[0]
    assert r.open is None and r.close is None and float(r.high) == 105 and r.volume is None


def test_session_vwap_example_and_noise_rows(spark):
    rows = [
        ("2024-01-15 08:00:00", "F", "1m", 100, 101, 99, 100, 10),
        ("2024-01-15 08:01:00", "F", "1m", 100, 106, 101, 105, 30),
        ("2024-01-15 08:02:00", "F", "1m", 100, 100, 96, 98, 60),
        # Rows that must not change the session above: zero volume, NULL price,
        # another symbol and another day.
        ("2024-01-15 08:03:00", "F", "1m", 100, 500, 1, 7, 0),
        ("2024-01-15 08:04:00", "F", "1m", 100, None, 1, 7, 50),
        ("2024-01-15 08:01:00", "G", "1m", 9, 9, 9, 9, 5),
        ("2024-01-16 08:00:00", "F", "1m", 1, 2, 1, 1, 5),
    ]
    out = sessions.session_vwap(bars(spark, rows)).where(F.col("symbol") == "F").orderBy("timestamp").collect()
    first_day = [r for r in out if r.session_date == dt.date(2024, 1, 15)]
    assert [str(r.vwap) for r in first_day[:3]] == ["100.00000", "103.00000", "100.00000"]
    assert [str(r.upper_1) for r in first_day[:3]] == ["100.00000", "104.73205", "102.68328"]
    assert [str(r.lower_1) for r in first_day[:3]] == ["100.00000", "101.26795", "97.31672"]
    assert [str(r.upper_2) for r in first_day[:3]] == ["100.00000", "106.46410", "105.36656"]
    assert [str(r.lower_2) for r in first_day[:3]] == ["100.00000", "99.53590", "94.63344"]
    assert len(first_day) == 4  # zero volume dropped; NULL-price row kept with NULL outputs
    assert first_day[3].vwap is None and first_day[3].upper_2 is None


def test_session_boundaries_across_clock_changes(spark):
    cases = {
        "2024-03-29 07:59:00": None,
        "2024-03-29 08:00:00": dt.date(2024, 3, 29),
        "2024-04-02 06:59:00": None,
        "2024-04-02 07:00:00": dt.date(2024, 4, 2),
        "2024-10-28 07:00:00": None,
        "2024-01-15 22:59:00": dt.date(2024, 1, 15),
        "2024-01-15 23:00:00": None,
    }
    df = bars(spark, [(t, "F", "1m", 1, 1, 1, 1, 1) for t in cases])
    got = {r.timestamp.astimezone(UTC): r.session_date for r in sessions.session_bars(df).collect()}
    for t, want in cases.items():
        assert got.get(ts(t)) == want, t


def test_daily_returns_example(spark):
    rows = [(f"2024-01-{d:02d} 00:00:00", "A", "1D", 1, 1, 1, c, 0) for d, c in zip(range(2, 6), [100, 110, 99, 99])]
    out = bar_ops.daily_returns(bars(spark, rows), "2024-01-10", 30).orderBy("timestamp").collect()
    assert [round(r["return"], 9) for r in out] == [10.0, -10.0, 0.0]
    assert [round(r.cumulative_return, 9) for r in out] == [0.1, -0.01, -0.01]


def test_returns_null_close_drops_itself_and_next(spark):
    rows = [(f"2024-01-{d:02d} 00:00:00", "A", "1D", 1, 1, 1, c, 0) for d, c in zip(range(2, 7), [100, 110, None, 99, 98])]
    out = bar_ops.daily_returns(bars(spark, rows), "2024-01-10", 30).orderBy("timestamp").collect()
    assert [r.timestamp.astimezone(UTC).day for r in out] == [3, 6]


def test_validity_three_valued(spark):
    rows = [
        ("2024-01-01 00:00:00", "A", "1D", 10, 12, 9, 11, 0),
        ("2024-01-02 00:00:00", "A", "1D", 13, 12, 9, 11, 0),
        ("2024-01-03 00:00:00", "A", "1D", 10, 9, 12, 11, 0),
        ("2024-01-04 00:00:00", "A", "1D", None, 12, 9, 11, 0),
        ("2024-01-05 00:00:00", "A", "1D", None, 12, 9, 13, 0),
        ("2024-01-06 00:00:00", "A", "1D", 10, 10, 10, 10, 0),
    ]
    out = quality.invalid_bars(bars(spark, rows)).collect()
    assert sorted(r.timestamp.astimezone(UTC).day for r in out) == [2, 3, 5]
    report = quality.data_quality_report(bars(spark, rows)).collect()[0]
    assert report.invalid_bars == 3 and report.null_open == 2 and report.zero_low == 0


def test_front_month_examples(spark):
    days = ["2024-01-31", "2024-03-20", "2024-03-21", "2024-06-21", "2024-12-20", "2024-12-21"]
    df = bars(spark, [(f"{d} 00:00:00", "F", "1D", 1, 1, 1, 1, 1) for d in days])
    got = {r.date.isoformat(): r.contract for r in inst_ops.front_months(df).collect()}
    assert got == dict(zip(days, ["202403", "202403", "202406", "202409", "202412", "202503"]))


def test_range_pct_zero_low_is_null_and_top_k_skips_it(spark):
    rows = [
        ("2024-01-01 10:00:00", "A", "1H", 1, 2, 0, 1, 0),
        ("2024-01-01 11:00:00", "A", "1H", 1, None, 1, 1, 0),
        ("2024-01-01 12:00:00", "A", "1H", 10, 12, 10, 11, 0),
    ]
    df = bars(spark, rows)
    pct = {r.timestamp.astimezone(UTC).hour: r.range_pct for r in bar_ops.with_range(df).collect()}
    assert pct[10] is None and pct[11] is None and abs(pct[12] - 20.0) < 1e-12
    top = bar_ops.largest_moves(df, "1H", 10).orderBy("rank").collect()
    assert [r.timestamp.astimezone(UTC).hour for r in top] == [11, 12]


def test_candle_label_rounds_half_even(spark):
    rows = [("2024-01-01 10:00:00", "A", "1H", "1.125", "2.135", "1.00000", "1.115", 3)]
    data = [(ts(t), s, tf, *[D(x) for x in (o, h, lo, c)], v) for t, s, tf, o, h, lo, c, v in rows]
    r = bar_ops.candle_features(spark.createDataFrame(data, BAR_SCHEMA)).collect()[0]
    assert r.color == "red"
    assert r.label == (
        "<b>Price Levels:</b><br>Open: 1.12<br>High: <b>2.14</b><br>Low: <b>1.00</b>"
        "<br>Close: 1.12<br>Range: 1.14 (113.50%)"
    )


def test_edge_bars_short_series(spark):
    rows = [(f"2024-01-0{d} 00:00:00", "A", "1D", 1, 1, 1, d, 0) for d in range(1, 4)]
    out = bar_ops.edge_bars(bars(spark, rows), 5).collect()
    assert sorted((r.edge, r.position, float(r.close)) for r in out) == [
        ("first", 1, 1.0), ("first", 2, 2.0), ("first", 3, 3.0), ("last", 1, 1.0), ("last", 2, 2.0), ("last", 3, 3.0)
    ]


def test_null_counts_on_empty_table(spark):
    r = quality.null_counts(spark.createDataFrame([], BAR_SCHEMA)).collect()
    assert len(r) == 1 and all(v == 0 for v in r[0])


def test_index_vwap_from_a_chosen_volume_symbol(spark):
    instruments = spark.createDataFrame(
        [("IDX", "index", "FUT"), ("OTHER", "index", None), ("FUT", "future", None)], "symbol string, kind string, volume_symbol string"
    )
    pairs = {tuple(r) for r in vwap.index_volume_map(instruments).collect()}
    assert pairs == {("IDX", "FUT")}
    chosen = vwap.index_volume_map(instruments, volume_symbols={"IDX": "MICRO", "OTHER": "FUT"})
    assert {tuple(r) for r in chosen.collect()} == {("IDX", "MICRO"), ("OTHER", "FUT")}
