"""Contract chains, forward returns and trailing loads on small made-up tables."""

import datetime as dt
from decimal import Decimal as D

import pytest

from barwright.operators import contracts, setups
from barwright.plans import ingest, vwap
from barwright.schema import BAR_SCHEMA, CONTRACT_BARS_SCHEMA, LANDED_SCHEMA, SETUPS_SCHEMA
from barwright.sources import files
from barwright.sources.tables import read_landed

UTC = dt.timezone.utc


def ts(s):
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def contract_rows(spark, rows):
    """rows: (time, contract month, close, volume)."""
    price = lambda c: None if c is None else D(c)
    return spark.createDataFrame([(ts(t), "F", m, *[price(c)] * 4, v) for t, m, c, v in rows], CONTRACT_BARS_SCHEMA)


TWO_ROLLS = [
    ("2024-03-14 10:00", "202403", "100", 1), ("2024-03-15 10:00", "202403", "101", 2), ("2024-03-15 10:01", "202403", None, 2),
    ("2024-03-21 10:00", "202403", "999", 1),  # after the roll day
    ("2024-03-15 10:00", "202406", "111", 3), ("2024-03-15 10:01", "202406", "112", 3), ("2024-03-18 10:00", "202406", "113", 4),
    ("2024-06-20 10:00", "202406", "120", 5),
    ("2024-06-20 10:00", "202409", "117.5", 6), ("2024-06-21 10:00", "202409", "118", 7),
    ("2024-05-01 10:00", "202405", "1", 1),  # not a quarterly contract
    ("2024-12-30 10:00", "202412", "500", 1),  # recorded only after its roll day: supplies nothing
]


def test_continuous_series_over_two_rolls(spark):
    found = {r.timestamp.astimezone(UTC): (r.contract_month, r.close, r.volume, r.adjustment) for r in contracts.continuous_series(contract_rows(spark, TWO_ROLLS)).collect()}
    first, second = D("7.5"), D("-2.5")  # gaps of +10 and -2.5, added up from the newest contract back
    assert found == {
        ts("2024-03-14 10:00"): ("202403", 100 + first, 1, first),
        ts("2024-03-15 10:00"): ("202403", 101 + first, 2, first),
        ts("2024-03-15 10:01"): ("202403", None, 2, first),
        ts("2024-03-18 10:00"): ("202406", 113 + second, 4, second),
        ts("2024-06-20 10:00"): ("202406", 120 + second, 5, second),
        ts("2024-06-21 10:00"): ("202409", D("118"), 7, D(0)),
    }


def test_vwap_across_rolls_keeps_traded_prices_and_writes_nothing_without_input(spark):
    instruments = spark.createDataFrame([("I", "index", "F"), ("J", "index", "none"), ("F", "future", None)], "symbol string, kind string, volume_symbol string")
    recorded = contract_rows(spark, TWO_ROLLS)
    root = files.new_workspace(spark, "rolls")
    table = vwap.backfill_vwap_across_rolls(spark, recorded, instruments, f"{root}/vwap")
    rows = {r.timestamp.astimezone(UTC): (r.symbol, r.vwap) for r in table.read(spark).collect()}
    assert rows[ts("2024-03-15 10:00")] == ("I", 101) and rows[ts("2024-06-21 10:00")] == ("I", 118) and len(rows) == 6
    before = table.current(spark)
    vwap.backfill_vwap_across_rolls(spark, recorded.limit(0), instruments, table.root)
    assert table.current(spark) == before
    chosen = vwap.backfill_vwap_across_rolls(spark, recorded, instruments, f"{root}/chosen", volume_symbols={"J": "F", "I": "none"})
    assert {r.symbol for r in chosen.read(spark).collect()} == {"J"}


def test_forward_returns_count_bars_with_a_close(spark):
    day = dt.datetime(2024, 1, 1, tzinfo=UTC)
    closes = [100, 110, None, 120, 0, 130]
    bars = spark.createDataFrame([(day + dt.timedelta(days=k), "A", "1D", *[None] * 3, None if c is None else D(c), 1) for k, c in enumerate(closes)], BAR_SCHEMA)
    at = lambda k: day + dt.timedelta(days=k)
    # Made-up labels.
    rows = [(1, "A", "1D", at(0), at(2), "x", " Long", 1), (2, "A", "1D", at(1), at(1), "x", "short", 0), (3, "A", "1D", at(4), at(4), "x", None, None),
            (4, "A", "1D", at(5), at(5), "x", "long", 1), (5, "A", "1D", at(2), at(2), "x", "long", 1), (6, "A", "1D", at(3), at(1), "x", "long", 1), (7, "B", "1D", at(0), at(1), "x", "long", 1)]
    labelled = spark.createDataFrame([(*r, "me", day, None) for r in rows], SETUPS_SCHEMA)
    found = {r.setup_id: r for r in setups.forward_returns(labelled, bars, horizon=1).collect()}
    assert set(found) == {1, 2, 3, 4}
    assert found[1].forward_return == pytest.approx(100 / 11) == found[1].favourable_return == -found[2].favourable_return
    assert found[3].forward_return is None and found[3].exit_ts is not None
    assert found[4].exit_ts is None and found[4].outcome == 1


@pytest.mark.parametrize("form", ["json", "csv"])
def test_trailing_history_from_json_and_csv(spark, form):
    def row(date, timeframe):
        return (1, 1, "A", timeframe, 0, ts(date), 1.0, 2.0, 0.5, 1.25, 3.7, None, None, ts("2024-03-01 00:00"), "made-up/file")

    rows = [row("2024-02-19 00:00", "1m"), row("2024-02-19 00:01", "1m"), row("2023-02-28 00:00", "1D"), row("2023-03-01 00:00", "1D"), row("2024-02-28 00:00", "5m")]
    folder = files.new_workspace(spark, "landed") + "/pages"
    spark.createDataFrame(rows, LANDED_SCHEMA).write.option("header", True).format(form).save(folder)
    landed = read_landed(spark, folder, form)
    instruments = spark.createDataFrame([("A", "index")], "symbol string, kind string")
    root = files.new_workspace(spark, "trailing") + "/store"
    store = ingest.ingest_trailing_history(spark, landed, instruments, root, {"1m": "10 D", "1D": "1 Y", "15m": "2 W"}, "2024-02-29")
    assert {(r.timeframe, r.timestamp.astimezone(UTC), r.close, r.volume) for r in store.read(spark).collect()} == {
        ("1m", ts("2024-02-19 00:01"), D("1.25"), 3), ("1D", ts("2023-03-01 00:00"), D("1.25"), 3)}
    with pytest.raises(ValueError, match="not a number of days"):
        ingest.trailing_bars(landed, {"1m": "3 months"}, "2024-02-29")
