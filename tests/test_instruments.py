"""Unknown symbols and the shape of the quarantine."""

import datetime as dt

import pytest

from barwright.operators.instruments import resolve_instruments
from barwright.plans import jobs


def test_an_unknown_symbol_is_an_error_even_for_a_count(spark):
    bars = spark.createDataFrame([(dt.datetime(2024, 1, 15, 9), "A", "1H"), (dt.datetime(2024, 1, 15, 9), "Z", "1H")], "timestamp timestamp, symbol string, timeframe string")
    columns = "symbol string, kind string, underlying string, exchange string, currency string, trading_class string"
    known = spark.createDataFrame([("A", "index", None, "X", "EUR", None)], columns)
    assert resolve_instruments(bars.where("symbol = 'A'"), known).count() == 1
    with pytest.raises(ValueError, match="Z"):
        resolve_instruments(bars, known).count()


def test_quarantine_columns(spark, odd):
    assert len(jobs.quarantine_landed_bars(spark, odd).columns) == 14
