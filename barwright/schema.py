"""Schemas, keys and the timeframe catalog of the bar store.

Every table is read with one of the explicit schemas below; nothing is left to
schema inference (a lone ``timeframe=1D`` folder would otherwise be inferred as
the double 1.0).
"""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(18, 5)
PRICE_COLUMNS = ("open", "high", "low", "close")
OHLCV = ("open", "high", "low", "close", "volume")

BAR_KEY = ("timestamp", "symbol", "timeframe")
VWAP_KEY = ("timestamp", "symbol")

# Store layout: folders by timeframe and UTC month of the bar.
STORE_PARTITIONS = ("timeframe", "period")
VWAP_PARTITIONS = ("period",)

BAR_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType(), False),
        T.StructField("symbol", T.StringType(), False),
        T.StructField("timeframe", T.StringType(), False),
        T.StructField("open", PRICE, True),
        T.StructField("high", PRICE, True),
        T.StructField("low", PRICE, True),
        T.StructField("close", PRICE, True),
        T.StructField("volume", T.LongType(), True),
    ]
)

VWAP_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType(), False),
        T.StructField("symbol", T.StringType(), False),
        T.StructField("session_date", T.DateType(), False),
        T.StructField("vwap", PRICE, True),
        T.StructField("upper_1", PRICE, True),
        T.StructField("lower_1", PRICE, True),
        T.StructField("upper_2", PRICE, True),
        T.StructField("lower_2", PRICE, True),
    ]
)

# Raw pages as the collector lands them (vendor doubles plus collector tags).
LANDED_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType(), True),
        T.StructField("request_id", T.LongType(), True),
        T.StructField("symbol", T.StringType(), True),
        T.StructField("timeframe", T.StringType(), True),
        T.StructField("page", T.IntegerType(), True),
        T.StructField("date", T.TimestampType(), True),
        T.StructField("open", T.DoubleType(), True),
        T.StructField("high", T.DoubleType(), True),
        T.StructField("low", T.DoubleType(), True),
        T.StructField("close", T.DoubleType(), True),
        T.StructField("volume", T.DoubleType(), True),
        T.StructField("average", T.DoubleType(), True),
        T.StructField("bar_count", T.LongType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
        T.StructField("source_file", T.StringType(), True),
    ]
)

FETCH_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("run_id", T.LongType(), True),
        T.StructField("symbol", T.StringType(), True),
        T.StructField("timeframe", T.StringType(), True),
        T.StructField("bar_size", T.StringType(), True),
        T.StructField("duration", T.StringType(), True),
        T.StructField("page", T.IntegerType(), True),
        T.StructField("end_cursor", T.TimestampType(), True),
        T.StructField("requested_at", T.TimestampType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("bars_returned", T.IntegerType(), True),
        T.StructField("error_text", T.StringType(), True),
    ]
)

INSTRUMENTS_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType(), True),
        T.StructField("kind", T.StringType(), True),
        T.StructField("underlying", T.StringType(), True),
        T.StructField("exchange", T.StringType(), True),
        T.StructField("currency", T.StringType(), True),
        T.StructField("trading_class", T.StringType(), True),
        T.StructField("volume_symbol", T.StringType(), True),
    ]
)

SETUPS_SCHEMA = T.StructType(
    [
        T.StructField("setup_id", T.LongType(), True),
        T.StructField("symbol", T.StringType(), True),
        T.StructField("timeframe", T.StringType(), True),
        T.StructField("start_ts", T.TimestampType(), True),
        T.StructField("end_ts", T.TimestampType(), True),
        T.StructField("pattern", T.StringType(), True),
        T.StructField("direction", T.StringType(), True),
        T.StructField("outcome", T.IntegerType(), True),
        T.StructField("labelled_by", T.StringType(), True),
        T.StructField("labelled_at", T.TimestampType(), True),
        T.StructField("notes", T.StringType(), True),
    ]
)

TIMEFRAMES_SCHEMA = T.StructType(
    [
        T.StructField("timeframe", T.StringType(), True),
        T.StructField("bar_size", T.StringType(), True),
        T.StructField("bar_seconds", T.LongType(), True),
        T.StructField("obtained", T.StringType(), True),
        T.StructField("page_duration", T.StringType(), True),
        T.StructField("n_pages", T.IntegerType(), True),
        T.StructField("history", T.StringType(), True),
        T.StructField("resample_from", T.StringType(), True),
        T.StructField("probe_lookback_days", T.IntegerType(), True),
    ]
)

CONTRACT_BARS_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("symbol", T.StringType(), True),
        T.StructField("contract_month", T.StringType(), True),
        *[T.StructField(c, PRICE, True) for c in PRICE_COLUMNS],
        T.StructField("volume", T.LongType(), True),
    ]
)

TABLE_SCHEMAS = {
    "stored_bars": BAR_SCHEMA,
    "landed_bars": LANDED_SCHEMA,
    "fetch_requests": FETCH_REQUESTS_SCHEMA,
    "instruments": INSTRUMENTS_SCHEMA,
    "labelled_setups": SETUPS_SCHEMA,
    "timeframes": TIMEFRAMES_SCHEMA,
    "contract_bars": CONTRACT_BARS_SCHEMA,
}

# Timeframe labels the vendor delivers; 3H is derived from 1H by resampling.
VENDOR_TIMEFRAMES = ("1m", "5m", "15m", "1H", "1D")
PAGED_TIMEFRAMES = ("1m", "5m", "15m")
DERIVED_TIMEFRAME = "3H"

# Width in seconds of every timeframe label used by the store and the resampler.
TIMEFRAME_SECONDS = {
    "1m": 60,
    "5m": 300,
    "15m": 900,
    "1H": 3600,
    "3H": 10800,
    "5H": 18000,
    "1D": 86400,
    "7D": 604800,
}
