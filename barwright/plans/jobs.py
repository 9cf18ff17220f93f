"""Ready-to-run jobs over a folder of input tables.

Each job takes ``(spark, tables_dir)``: ``tables_dir`` holds the input tables as
``<name>.parquet`` (``stored_bars``, ``landed_bars``, ``fetch_requests``,
``instruments``, ``labelled_setups``, ``timeframes``, ``contract_bars``). Report jobs return a
lazy DataFrame. Jobs that maintain tables (ingest, VWAP, layout, compaction,
export) create a fresh store under the shared work folder
(``spark.checkpoint.dir``), seed it from ``stored_bars``, run, and return what
they wrote, read back with its explicit schema.

Default parameters (``as_of`` and windows) are those of the standard daily
reports; pass others as keyword arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.operators import bars as bar_ops
from barwright.operators import contracts, fetching
from barwright.operators import instruments as inst_ops
from barwright.operators import landed as landed_ops
from barwright.operators import quality, sessions, setup_model, setups
from barwright.plans import daily, ingest, vwap
from barwright.plans.compaction import compact_cold
from barwright.plans.sql import run_sql
from barwright.schema import SETUPS_SCHEMA, TIMEFRAME_SECONDS
from barwright.sources import files
from barwright.sources.export import export_csv, read_csv
from barwright.sources.store import bar_store
from barwright.sources.tables import read_table, table_path

STORE_AS_OF = "2026-01-03 00:00:00"
PROBE_AS_OF = "2025-12-17 00:00:00"


def _stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stored_bars")


def _seeded_store(spark: SparkSession, tables_dir: str, name: str):
    root = files.new_workspace(spark, name) + "/store"
    return ingest.seed_store(_stored(spark, tables_dir), root), root


# -- reads of the bar store ---------------------------------------------------------


def recent_bars(spark, tables_dir, as_of=STORE_AS_OF, days=30):
    """Every series' bars of the last ``days`` days before ``as_of``, oldest first."""
    return bar_ops.recent_bars(_stored(spark, tables_dir), as_of, days)


def all_timeframes(spark, tables_dir, as_of=PROBE_AS_OF, days=7):
    """Each symbol's bars of every timeframe in the lookback, interleaved by time."""
    return bar_ops.all_timeframes(_stored(spark, tables_dir), as_of, days)


def bars_between(spark, tables_dir, start="2025-12-01", end="2025-12-16"):
    """Bars of every series between two dates (midnight UTC), both included."""
    return bar_ops.bars_between(_stored(spark, tables_dir), start, end)


def bar_range(spark, tables_dir):
    """Each bar's high-low range and range as a percentage of the low."""
    out = bar_ops.with_range(_stored(spark, tables_dir))
    return out.select("timestamp", "symbol", "timeframe", "high", "low", "range", "range_pct")


def bar_validity(spark, tables_dir):
    return quality.bar_validity(_stored(spark, tables_dir))


def invalid_bars(spark, tables_dir):
    return quality.invalid_bars(_stored(spark, tables_dir))


def candle_features(spark, tables_dir):
    return bar_ops.candle_features(_stored(spark, tables_dir))


def edge_bars(spark, tables_dir, n=5):
    return bar_ops.edge_bars(_stored(spark, tables_dir), n)


def largest_moves(spark, tables_dir, timeframe="1H", k=10):
    return bar_ops.largest_moves(_stored(spark, tables_dir), timeframe, k)


def largest_daily_moves(spark, tables_dir, as_of=STORE_AS_OF, days=730, k=10):
    return bar_ops.largest_daily_moves(_stored(spark, tables_dir), as_of, days, k)


def daily_returns(spark, tables_dir, as_of=STORE_AS_OF, days=30):
    return bar_ops.daily_returns(_stored(spark, tables_dir), as_of, days)


def resample_bars(spark, tables_dir, source="1H", target="3H"):
    """Stored 1H bars rolled into 3H bars per symbol."""
    return bar_ops.resample(_stored(spark, tables_dir), source, target, TIMEFRAME_SECONDS[target])


def resample_ladder(spark, tables_dir):
    return bar_ops.resample_ladder(_stored(spark, tables_dir))


def vendor_bar_reconciliation(spark, tables_dir):
    return bar_ops.vendor_reconciliation(_stored(spark, tables_dir))


def timeframe_context(spark, tables_dir):
    """The hourly, three-hour and daily bar already finished at every 15-minute bar."""
    return bar_ops.finished_context(_stored(spark, tables_dir))


def symbol_coverage(spark, tables_dir, symbol="KVX"):
    return quality.symbol_coverage(_stored(spark, tables_dir), symbol)


def store_coverage(spark, tables_dir):
    return quality.store_coverage(_stored(spark, tables_dir))


def latest_timestamp(spark, tables_dir):
    """Newest bar of every instrument and catalog timeframe, NULL where none."""
    catalog = [r.timeframe for r in read_table(spark, tables_dir, "timeframes").select("timeframe").collect()]
    symbols = read_table(spark, tables_dir, "instruments").select("symbol")
    return quality.latest_timestamp(_stored(spark, tables_dir), symbols, catalog)


def null_counts(spark, tables_dir):
    return quality.null_counts(_stored(spark, tables_dir))


def series_summary(spark, tables_dir):
    return quality.series_summary(_stored(spark, tables_dir))


def data_quality_report(spark, tables_dir):
    return quality.data_quality_report(_stored(spark, tables_dir))


def bar_availability_report(spark, tables_dir, as_of=PROBE_AS_OF):
    """For every stored symbol and probed timeframe: bars in the recent window."""
    cat = read_table(spark, tables_dir, "timeframes").where(F.col("probe_lookback_days").isNotNull())
    probes = {r.timeframe: int(r.probe_lookback_days) for r in cat.select("timeframe", "probe_lookback_days").collect()}
    return quality.bar_availability(_stored(spark, tables_dir), probes, as_of)


def approx_range_percentiles(spark, tables_dir):
    return quality.approx_range_percentiles(_stored(spark, tables_dir))


def bar_table_key_check(spark, tables_dir):
    """Offending keys of the bar table (an empty result means it may be written)."""
    path = table_path(tables_dir, "stored_bars")
    if not files.exists(spark, path):
        store = ingest.ensure_bar_table(spark, files.new_workspace(spark, "bar-table") + "/store")
        return quality.key_violations(store.read(spark))
    return quality.key_violations(_stored(spark, tables_dir))


# -- sessions and VWAP ---------------------------------------------------------------


def session_bars(spark, tables_dir):
    return sessions.session_bars(_stored(spark, tables_dir))


def session_running_sums(spark, tables_dir):
    return sessions.session_running_sums(_stored(spark, tables_dir))


def session_vwap(spark, tables_dir):
    return sessions.session_vwap(_stored(spark, tables_dir))


def vwap_band_touches(spark, tables_dir):
    """Closes that cross a session VWAP band, as candidates for setup labelling."""
    return sessions.band_touches(_stored(spark, tables_dir))


def session_gaps(spark, tables_dir):
    """Missing minutes of every stored minute series and every recorded contract."""
    minutes = _stored(spark, tables_dir).where(F.col("timeframe") == "1m").select(F.col("symbol").alias("series"), "timestamp")
    recorded = read_table(spark, tables_dir, "contract_bars")
    named = recorded.select(F.concat("symbol", F.lit(" "), "contract_month").alias("series"), "timestamp")
    return sessions.session_gaps(minutes.unionByName(named))


def contract_roll_calendar(spark, tables_dir, as_of=STORE_AS_OF, roll_day=20):
    """Roll date and last bars of every contract that has rolled."""
    return contracts.roll_calendar(read_table(spark, tables_dir, "contract_bars"), as_of, roll_day)


def continuous_futures(spark, tables_dir, roll_day=20):
    """Each future's contracts stitched into one minute series, adjusted at every roll."""
    return contracts.continuous_series(read_table(spark, tables_dir, "contract_bars"), roll_day)


def next_fetch_plan(spark, tables_dir, as_of=STORE_AS_OF):
    """How many history pages the next collector run needs per series."""
    instruments, timeframes = (read_table(spark, tables_dir, t) for t in ("instruments", "timeframes"))
    return fetching.next_fetch_plan(_stored(spark, tables_dir), instruments, timeframes, as_of)


def session_final_vwap(spark, tables_dir):
    return sessions.session_final_vwap(_stored(spark, tables_dir))


def session_counts(spark, tables_dir):
    return sessions.session_counts(_stored(spark, tables_dir))


def session_ohlcv(spark, tables_dir):
    return sessions.session_ohlcv(_stored(spark, tables_dir))


def backfill_vwap(spark, tables_dir):
    """Backfill the VWAP table of every index from its volume future; returns the table."""
    root = files.new_workspace(spark, "vwap") + "/vwap"
    table = vwap.backfill_vwap(spark, _stored(spark, tables_dir), read_table(spark, tables_dir, "instruments"), root)
    return table.read(spark)


def backfill_vwap_across_rolls(spark, tables_dir, volume_symbols=None):
    """Backfill the VWAP table of every index from the contracts of its future; returns the table."""
    root = files.new_workspace(spark, "vwap-rolls") + "/vwap"
    recorded, instruments = (read_table(spark, tables_dir, t) for t in ("contract_bars", "instruments"))
    return vwap.backfill_vwap_across_rolls(spark, recorded, instruments, root, volume_symbols).read(spark)


def chart_feed_with_vwap(spark, tables_dir, as_of=STORE_AS_OF, days=90):
    """Fill a bar store and its VWAP table, then read the chart feed of all indices from them."""
    instruments = read_table(spark, tables_dir, "instruments")
    store, root = _seeded_store(spark, tables_dir, "charts")
    table = vwap.backfill_vwap(spark, store.read(spark), instruments, f"{root}-vwap")
    return vwap.chart_feed(spark, root, table.root, instruments, as_of, days)


def refresh_vwap_after_ingest(spark, tables_dir):
    """Backfill VWAP on the stored bars, ingest the landed futures minutes, then
    recompute the touched sessions and upsert them over the earlier table."""
    instruments = read_table(spark, tables_dir, "instruments")
    work = files.new_workspace(spark, "vwap-refresh")
    table = vwap.backfill_vwap(spark, _stored(spark, tables_dir), instruments, f"{work}/vwap")
    store = ingest.seed_store(_stored(spark, tables_dir), f"{work}/store")
    landed = read_table(spark, tables_dir, "landed_bars")
    ingest.ingest_futures_minutes(spark, landed, instruments, store.root, batch_id="futures")
    changed = landed_ops.winners(landed, instruments.where(F.col("kind") == "future")).where(
        F.col("timeframe") == "1m"
    )
    vwap.refresh_vwap(spark, store.read(spark), changed, instruments, table.root, batch_id="refresh")
    return table.read(spark)


# -- instruments -----------------------------------------------------------------------


def front_month(spark, tables_dir, roll_day=20):
    return inst_ops.front_months(_stored(spark, tables_dir), roll_day)


def resolve_instruments(spark, tables_dir):
    return inst_ops.resolve_instruments(_stored(spark, tables_dir), read_table(spark, tables_dir, "instruments"))


# -- landed pages and requests ---------------------------------------------------------


def _landed(spark, tables_dir):
    return read_table(spark, tables_dir, "landed_bars")


def normalize_bars(spark, tables_dir):
    return landed_ops.normalize_bars(_landed(spark, tables_dir))


def quarantine_landed_bars(spark, tables_dir):
    """Rejected landed rows with their reason, written to a quarantine folder."""
    root = files.new_workspace(spark, "quarantine") + "/quarantine"
    rejected = landed_ops.quarantine(_landed(spark, tables_dir), read_table(spark, tables_dir, "instruments"))
    table = ingest.quarantine_table(root)
    table.publish(spark, lambda _: rejected.withColumn("batch", F.lit("landed")), None, "landed")
    return table.read(spark).drop("average", "bar_count")


def latest_landed_bars(spark, tables_dir):
    return landed_ops.latest_landed_bars(_landed(spark, tables_dir))


def bars_as_known(spark, tables_dir):
    """Every version of each landed bar with the time it was valid."""
    return landed_ops.bar_versions(_landed(spark, tables_dir), read_table(spark, tables_dir, "instruments"))


def landed_revisions(spark, tables_dir):
    return landed_ops.landed_revisions(_landed(spark, tables_dir))


def approx_distinct_landed_bars(spark, tables_dir):
    return landed_ops.approx_distinct_bars(_landed(spark, tables_dir))


def failed_requests_summary(spark, tables_dir):
    return landed_ops.failed_requests_summary(read_table(spark, tables_dir, "fetch_requests"))


def paging_report(spark, tables_dir):
    return landed_ops.paging_report(read_table(spark, tables_dir, "fetch_requests"), _landed(spark, tables_dir))


def load_paged_bars(spark, tables_dir):
    return landed_ops.load_paged_bars(read_table(spark, tables_dir, "fetch_requests"), _landed(spark, tables_dir))


def ingest_changes(spark, tables_dir):
    return ingest.ingest_changes(
        _landed(spark, tables_dir), _stored(spark, tables_dir), read_table(spark, tables_dir, "instruments")
    )


def ingest_run_summary(spark, tables_dir):
    return ingest.ingest_run_summary(
        _landed(spark, tables_dir), _stored(spark, tables_dir), read_table(spark, tables_dir, "instruments")
    )


# -- jobs that maintain tables ----------------------------------------------------------


def ingest_history(spark, tables_dir, batch_id="history", on_progress=None, store_root=None):
    """Seed a store from ``stored_bars``, ingest all landed pages, derive 3H; returns the store.

    With ``store_root`` given, the seeded store there is reused (to resume a run).
    """
    instruments = read_table(spark, tables_dir, "instruments")
    if store_root is None:
        _, store_root = _seeded_store(spark, tables_dir, "ingest")
    ingest.ingest_history(
        spark, table_path(tables_dir, "landed_bars"), instruments, store_root, batch_id=batch_id,
        on_progress=on_progress,
    )
    return bar_store(store_root).read(spark)


def daily_update(spark, tables_dir):
    """Fill a bar store and its VWAP table, run the nightly update on them and return its report."""
    instruments = read_table(spark, tables_dir, "instruments")
    store, root = _seeded_store(spark, tables_dir, "daily")
    table = vwap.backfill_vwap(spark, store.read(spark), instruments, f"{root}-vwap")
    return daily.daily_update(spark, table_path(tables_dir, "landed_bars"), instruments, root, table.root)


def ingest_futures_minutes(spark, tables_dir):
    store, root = _seeded_store(spark, tables_dir, "futures")
    ingest.ingest_futures_minutes(
        spark, _landed(spark, tables_dir), read_table(spark, tables_dir, "instruments"), root, batch_id="futures"
    )
    return store.read(spark)


def ingest_trailing_history(spark, tables_dir, as_of=STORE_AS_OF, durations=None):
    """Load each timeframe's trailing history; by default as long as the timeframe catalog says."""
    if durations is None:
        catalog = read_table(spark, tables_dir, "timeframes").where("history IS NOT NULL")
        durations = {r.timeframe: r.history for r in catalog.select("timeframe", "history").collect()}
    store, root = _seeded_store(spark, tables_dir, "trailing")
    ingest.ingest_trailing_history(spark, _landed(spark, tables_dir), read_table(spark, tables_dir, "instruments"), root, durations, as_of)
    return store.read(spark)


def store_derived_timeframes(spark, tables_dir, ladder=ingest.MINUTE_LADDER):
    """Derive the coarser timeframes of all futures, which are stored as minutes only; returns the store."""
    store, root = _seeded_store(spark, tables_dir, "derived")
    futures = read_table(spark, tables_dir, "instruments").where("kind = 'future'")
    ingest.store_derived_timeframes(spark, root, futures, ladder)
    return store.read(spark)


def partitioned_store(spark, tables_dir):
    """Rewrite the bar store split by timeframe and month; returns it read back with ``period``."""
    store, _ = _seeded_store(spark, tables_dir, "layout")
    return store.read(spark, with_period=True)


def compact_cold_bars(spark, tables_dir, as_of=STORE_AS_OF, age_days=7):
    store, _ = _seeded_store(spark, tables_dir, "compact")
    compact_cold(spark, store, as_of, age_days)
    return store.read(spark)


def export_labelled_setups(spark, tables_dir):
    """Write the labelled setups to CSV (nothing when empty) and read them back."""
    path = files.new_workspace(spark, "setups-export") + "/labelled_setups.csv"
    wrote = export_csv(read_table(spark, tables_dir, "labelled_setups"), path)
    if not wrote:
        return spark.createDataFrame([], SETUPS_SCHEMA)
    return read_csv(spark, path, SETUPS_SCHEMA)


def setup_window_bars(spark, tables_dir):
    return setups.setup_window_bars(read_table(spark, tables_dir, "labelled_setups"), _stored(spark, tables_dir))


def setup_forward_returns(spark, tables_dir, horizon=10):
    """The price move after every labelled setup's window."""
    return setups.forward_returns(read_table(spark, tables_dir, "labelled_setups"), _stored(spark, tables_dir), horizon)


def setup_outcome_model(spark, tables_dir):
    """Score setups not judged yet by a model learned from the judged ones."""
    labelled = setup_model.described(read_table(spark, tables_dir, "labelled_setups"), _stored(spark, tables_dir))
    weights = setup_model.word_weights(labelled.where("outcome IN (0, 1)"))
    pending = labelled.where("outcome IS NULL")
    kept = ["setup_id", "symbol", "timeframe", "start_ts", "end_ts", "pattern", "direction", "window_bars", "window_move_pct", "window_range_pct"]
    return pending.select(*kept).join(setup_model.success_scores(pending, weights), "setup_id")


def setup_model_holdout(spark, tables_dir):
    """Check the setup model on the newest judged setups, which it has not seen."""
    return setup_model.holdout_scores(read_table(spark, tables_dir, "labelled_setups"), _stored(spark, tables_dir))


def sql_query(spark, tables_dir, text=None, args=None):
    """Run caller SQL over the views ``ohlc`` (bars) and ``vwap`` (session VWAP)."""
    bars = _stored(spark, tables_dir)
    return run_sql(spark, text, args, bars=bars, vwap_rows=sessions.session_vwap(bars))

