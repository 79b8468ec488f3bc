"""Curve repricing, streaming restart, approximate aggregates and cross-job invariants."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir
from deskbook.functions.cutoffs import Cutoffs, daily_local_cutoffs
from deskbook.operators import curves, positions
from deskbook.plans import curves as curve_jobs
from deskbook.plans import daily, market as market_jobs, positions as position_jobs, recon as recon_jobs
from deskbook.plans import trading as trading_jobs
from deskbook.sources.landed import curve_quotes
from deskbook.sources.reports import write_by_date
from deskbook.sources.tables import Tables, read_table


def test_bootstrapped_curves_reprice_every_quote(spark):
    d = data_dir("sf0.01")
    quotes = curve_quotes(read_table(spark, d, "landed_lines"))
    flows = curves.curve_cashflows(quotes).toPandas()
    nodes = curves.bootstrap_curves(curves.curve_cashflows(quotes), quotes).toPandas()
    assert len(nodes) > 0
    for (cid, as_of), g in nodes.groupby(["curve_id", "as_of"]):
        nt = np.array([(n - as_of).days / 360.0 for n in g["node_date"]])
        nz = g["zero_rate"].to_numpy()
        order = np.argsort(nt)
        f = flows[(flows.curve_id == cid) & (flows.as_of == as_of)]
        for _, q in f.groupby("quote_no"):
            t = np.array([(p - as_of).days / 360.0 for p in q["pay_date"]])
            pv = np.sum(q["amount"].to_numpy() * np.exp(-np.interp(t, nt[order], nz[order]) * t))
            assert abs(pv - 100.0) < 1e-8
    assert curve_jobs.curve_fit_failures(spark, d).count() == 0


def test_rate_grid_matches_numpy_interpolation(spark):
    d = data_dir("sf0.001")
    nodes = curve_jobs._nodes(Tables(spark, d)).toPandas()
    grid = curve_jobs.spot_rate_grid(spark, d).toPandas()
    assert len(grid) == 361 * nodes.groupby(["curve_id", "as_of"]).ngroups
    for (cid, as_of), g in nodes.groupby(["curve_id", "as_of"]):
        nt = np.array([(n - as_of).days / 360.0 for n in g["node_date"]])
        order = np.argsort(nt)
        sub = grid[(grid.curve_id == cid) & (grid.as_of == as_of)]
        for _, r in sub.iterrows():
            when = (pd.Timestamp(as_of) + pd.DateOffset(months=int(r.month))).date()
            t = (when - as_of).days / 360.0
            z = np.interp(t, nt[order], g["zero_rate"].to_numpy()[order])
            assert r.rate == pytest.approx(np.exp(z) - 1, abs=1e-12)


def test_multi_cutoff_run_equals_single_cutoff_runs(spark):
    d = data_dir("sf0.01")
    snaps = read_table(spark, d, "position_snapshots")
    inst = read_table(spark, d, "instruments")
    cuts = daily_local_cutoffs("2026-03-20", "2026-03-26")
    together = positions.open_positions(spark, snaps, inst, cuts).toPandas()
    parts = [positions.open_positions(spark, snaps, inst, Cutoffs((m,))).toPandas() for m in cuts.micros]
    separate = pd.concat(parts, ignore_index=True)
    assert len(together) > 0
    assert_same_rows(positions.open_positions(spark, snaps, inst, cuts), separate)


def test_included_plus_ignored_is_total(spark):
    rows = recon_jobs.included_ledger_rows(spark, data_dir("sf0.01")).collect()
    assert rows
    for r in rows:
        assert r.included + r.ignored == pytest.approx(r.total, rel=1e-9, abs=1e-6)


def test_approx_distinct_within_five_percent(spark):
    d = data_dir("sf0.01")
    approx = {r.as_of: r for r in trading_jobs.approx_distinct_clients(spark, d).collect()}
    fills = read_table(spark, d, "crypto_fills")
    exact = fills.groupBy("as_of").agg(F.countDistinct(F.trim("client")).alias("c"),
                                       F.countDistinct("account").alias("a"), F.countDistinct("trade_id").alias("t"))
    for r in exact.collect():
        got = approx[r.as_of]
        for g, e in ((got.clients, r.c), (got.accounts, r.a), (got.trades, r.t)):
            assert abs(g - e) <= 0.05 * e + 1


def test_tick_quantiles_within_rank_error(spark):
    d = data_dir("sf0.01")
    q = market_jobs.approx_tick_quantiles(spark, d).toPandas()
    ticks = read_table(spark, d, "ticks").where("kind = 'last'").select(
        "tick_id", F.upper("symbol").alias("symbol"), F.to_date("ts").alias("as_of"), "price").distinct().toPandas()
    groups = {k: np.sort(g["price"].to_numpy()) for k, g in ticks.groupby(["symbol", "as_of"])}
    for r in q.itertuples():
        prices = groups[(r.symbol, r.as_of)]
        n = len(prices)
        assert r.n == n
        for p, v in ((0.01, r.p01), (0.5, r.p50), (0.99, r.p99)):
            lo, hi = np.searchsorted(prices, v, "left"), np.searchsorted(prices, v, "right")
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_nav_backfill_restarts_from_first_missing_date(spark, tmp_path):
    d = data_dir("sf0.001")
    out = str(tmp_path / "nav")
    full = daily.nav_history_backfill(spark, d, out)
    n = full.count()
    last = full.agg(F.max("as_of")).first()[0]
    write_by_date(spark.createDataFrame([], full.schema), out + "/statement", dates=(last, last))  # the last date is lost
    assert 0 < spark.read.parquet(out + "/statement").count() < n
    again = daily.nav_history_backfill(spark, d, out)
    assert again.count() == n and n > 0
    from deskbook.plans import nav as nav_jobs
    assert_same_rows(again.select(*nav_jobs.daily_nav_statement(spark, d).columns),
                     nav_jobs.daily_nav_statement(spark, d).toPandas())


def test_futures_report_uses_smallest_lookback(spark):
    rep = position_jobs.futures_position_report(spark, data_dir("sf0.01")).toPandas()
    assert len(rep) > 0
    lag = (pd.to_datetime(rep["as_of"]) - pd.to_datetime(rep["cutoff"]).dt.tz_localize(None).dt.normalize()).dt.days
    assert lag.between(0, 6).all()
    assert rep.groupby("as_of")["cutoff"].nunique().max() == 1


def test_combined_book_has_all_three_books(spark):
    books = {r.book for r in daily.combined_book(spark, data_dir("sf0.01")).select("book").distinct().collect()}
    assert books == {"open_positions", "futures", "balances"}


def test_combined_book_of_one_day_equals_that_day_of_the_whole_book(spark):
    d = data_dir("sf0.01")
    whole = daily.combined_book(spark, d)
    last = whole.where("book = 'balances'").agg(F.max("as_of")).first()[0]
    assert_same_rows(daily.combined_book(spark, d, last, last), whole.where(F.col("as_of") == F.lit(last)).toPandas())


def test_dates_of_cutoffs_are_local_close():
    c = daily_local_cutoffs("2026-03-07", "2026-03-09").micros
    hours = [(dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=m)).hour for m in c]
    assert hours == [22, 21, 21]  # 16:00 Chicago; clocks move forward early on 2026-03-08


def test_nav_pack_rerun_replaces_only_its_dates(spark, tmp_path):
    d = data_dir("sf0.001")
    t = Tables(spark, d)
    out = str(tmp_path / "pack")
    paths = daily.write_nav_pack(spark, t, out)
    dates = sorted(r.as_of for r in spark.read.parquet(paths["statement"]).select("as_of").distinct().collect())
    assert len(dates) >= 2
    before = {r.as_of: r.n for r in spark.read.parquet(paths["assets"]).groupBy("as_of").agg(F.count("*").alias("n")).collect()}
    last = dates[-1].isoformat()
    daily.write_nav_pack(spark, t, out, last, last)
    after = {r.as_of: r.n for r in spark.read.parquet(paths["assets"]).groupBy("as_of").agg(F.count("*").alias("n")).collect()}
    assert after == before
    for name in ("statement", "assets", "loans", "marks"):
        assert spark.read.parquet(paths[name]).count() > 0


def test_raw_balance_rerun_replaces_only_its_dates(spark, tmp_path):
    from deskbook.functions.cutoffs import next_midnight_cutoffs
    from deskbook.plans import feeds as feed_jobs
    d = data_dir("sf0.01")
    out = str(tmp_path / "raw")
    feed_jobs.write_exchange_balance_snapshot(spark, d, out)
    full = {r.as_of: r.n for r in spark.read.parquet(out).groupBy("as_of").agg(F.count("*").alias("n")).collect()}
    assert len(full) >= 2
    last = max(full)
    feed_jobs.write_exchange_balance_snapshot(spark, d, out, next_midnight_cutoffs(last - dt.timedelta(days=1),
                                                                                     last - dt.timedelta(days=1)))
    again = {r.as_of: r.n for r in spark.read.parquet(out).groupBy("as_of").agg(F.count("*").alias("n")).collect()}
    assert again == full


def test_trading_reports_written_and_tables_rewritten(spark, tmp_path):
    from deskbook.plans import uploads as upload_jobs
    d = data_dir("sf0.01")
    paths = trading_jobs.write_trading_reports(spark, d, str(tmp_path / "trading"))
    n = trading_jobs.trading_reports(spark, d).count()
    assert n > 0 and spark.read.parquet(paths["client_summary"]).count() == n
    target = upload_jobs.run_delete_fills(spark, d, str(tmp_path / "tables"))
    assert spark.read.parquet(target).count() == upload_jobs.delete_fills_by_key(spark, d).count()
    target = upload_jobs.run_update_fills(spark, d, str(tmp_path / "tables"))
    assert spark.read.parquet(target).count() == read_table(spark, d, "crypto_fills").count()


def test_running_totals_match_brute_force_for_uneven_cutoffs(spark):
    from deskbook.functions.cutoffs import hourly_cutoffs
    from deskbook.operators import futures as futures_ops
    fills = read_table(spark, data_dir("sf0.01"), "futures_fills")
    hours = hourly_cutoffs("2026-03-10", "2026-03-11").micros
    cuts = Cutoffs.of(list(hours[::5]) + [hours[7] + 60_000_000])  # uneven spacing, one 1-minute gap
    got = futures_ops.futures_net_quantity(spark, fills, cuts).toPandas()
    rows = fills.select("account", F.upper("symbol").alias("symbol"), "ts",
                        F.when(F.upper("side") == "S", -F.col("quantity")).otherwise(F.col("quantity")).alias("q")).toPandas()
    rows["ts"] = pd.to_datetime(rows["ts"]).dt.tz_localize(None) if rows["ts"].dt.tz is None else rows["ts"].dt.tz_convert(None)
    expected = []
    for m in cuts.micros:
        c = pd.Timestamp(dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=m))
        seen = rows[rows["ts"] <= c].groupby(["account", "symbol"])["q"].sum().reset_index()
        seen.insert(0, "cutoff", c)
        expected.append(seen)
    want = pd.concat(expected, ignore_index=True).rename(columns={"q": "net_quantity"})
    assert_same_rows(futures_ops.futures_net_quantity(spark, fills, cuts), want)
    assert len(got) == len(want) > 0


def test_daily_report_set_matches_the_jobs(spark, tmp_path):
    from deskbook.plans import nav as nav_jobs
    d = data_dir("sf0.01")
    paths = daily.daily_summary_reports(spark, Tables(spark, d), str(tmp_path / "eod"))
    expected = {
        "open_positions": position_jobs.open_positions_report(spark, d),
        "futures_positions": position_jobs.futures_position_report(spark, d),
        "nav_statement": nav_jobs.daily_nav_statement(spark, d),
        "balance_detail": nav_jobs.balance_detail(spark, d),
        "combined_book": daily.combined_book(spark, d),
        "product_summary": trading_jobs.product_summary(spark, d),
        "client_summary": trading_jobs.client_summary(spark, d),
    }
    for name, df in expected.items():
        assert spark.read.parquet(paths[name]).count() == df.count(), name
