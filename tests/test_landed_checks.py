"""Approximate reports against their stated error bounds, and the paged-download
rebuild against a plain pandas walk of the page chain."""

import math

import pandas as pd

from barwright.plans import jobs
from tests.compare import duck


def test_approx_distinct_within_five_percent(spark, odd):
    got = {(r.symbol, r.timeframe): (r.rows, r.distinct_bars) for r in jobs.approx_distinct_landed_bars(spark, odd).collect()}
    exact = duck(odd, "SELECT symbol, timeframe, COUNT(*) AS n, COUNT(DISTINCT date) AS d FROM landed_bars GROUP BY ALL")
    assert len(got) == len(exact)
    for rec in exact.itertuples():
        rows, approx = got[(rec.symbol, rec.timeframe)]
        assert rows == rec.n
        assert abs(approx - rec.d) <= 0.05 * rec.d


def test_range_percentiles_rank_within_one_percent(spark, sf001):
    out = jobs.approx_range_percentiles(spark, sf001).collect()
    vals = duck(sf001, """SELECT symbol, timeframe, CAST(high - low AS DOUBLE) / CAST(low AS DOUBLE) * 100 AS v
                          FROM stored_bars WHERE high IS NOT NULL AND low IS NOT NULL AND low <> 0""")
    groups = {k: sorted(g.v) for k, g in vals.groupby(["symbol", "timeframe"])}
    assert len(out) == len(groups)
    for r in out:
        series = groups[(r.symbol, r.timeframe)]
        n = len(series)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(series) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def brute_paged(tables_dir):
    landed = duck(tables_dir, "SELECT * FROM landed_bars WHERE timeframe IN ('1m', '5m', '15m')")
    req = duck(tables_dir, "SELECT * FROM fetch_requests")
    out = {}
    for (run, sym, tf), g in landed.groupby(["run_id", "symbol", "timeframe"]):
        pages = {p: rows for p, rows in g.groupby("page")}
        if 0 not in pages:
            continue
        chain, k = [0], 0
        while k + 1 in pages:
            earliest = pages[k]["date"].min()
            r = req[(req.run_id == run) & (req.symbol == sym) & (req.timeframe == tf) & (req.page == k + 1) & (req.status == "ok")]
            if not (r.end_cursor == earliest).any():
                break
            k += 1
            chain.append(k)
        rows = pd.concat([pages[p] for p in chain])
        for date, d in rows.groupby("date"):
            out[(run, sym, tf, date.to_pydatetime().replace(tzinfo=None))] = (int(d.page.min()), d.page.nunique())
    return out


def test_load_paged_bars_matches_brute_force(spark, odd):
    expected = brute_paged(odd)
    got = {
        (r.run_id, r.symbol, r.timeframe, r.date.replace(tzinfo=None)): (r.first_page, r.pages_holding)
        for r in jobs.load_paged_bars(spark, odd).collect()
    }
    assert got == expected
