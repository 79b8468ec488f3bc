"""Physical-plan checks: the jobs stay on the JVM, prune their scans and never form a
Cartesian product of fact tables."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from conftest import data_dir
from deskbook.plans import curves, daily, feeds, market, nav, positions, recon, trading, uploads

JOBS = [
    nav.daily_nav_statement, nav.net_assets_by_endpoint, nav.valued_assets, trading.client_summary,
    trading.daily_fill_summary, trading.cumulative_fill_positions, trading.ledger_pivot, feeds.exchange_balance_snapshot,
    feeds.loan_balances_asof, market.last_tick_price, market.ohlc_bars, market.vol_surface,
    positions.open_positions_report, positions.futures_position_report, recon.ignored_ledger_rows,
    recon.nav_breakdowns,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_and_no_cartesian(spark, job):
    plan = plan_text(job(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "FlatMapGroupsInPandas"):
        assert bad not in plan, bad


def test_only_the_curve_solver_runs_python(spark):
    assert "FlatMapGroupsInPandas" in plan_text(curves.bootstrap_curves(spark, data_dir("sf0.001")))


def test_tick_scan_is_pruned_and_filtered(spark):
    df = market.last_tick_price(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(kind), IsNotNull(ts), EqualTo(kind,last)" in text
    assert "BroadcastHashJoin" in text


def test_fill_scan_reads_only_needed_columns(spark):
    df = trading.active_clients(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<as_of:date,client:string>" in text


def _scans_per_table(df) -> dict[str, int]:
    df.write.format("noop").mode("overwrite").save()
    return dict(Counter(re.findall(r"/(\w+)\.parquet", plan_text(df))))


def test_futures_report_reads_each_table_once(spark):
    scans = _scans_per_table(positions.futures_position_report(spark, data_dir("sf0.001")))
    assert scans == {"futures_fills": 1, "daily_marks": 1, "instruments": 1}


def test_cumulative_fill_positions_reads_fills_once(spark):
    scans = _scans_per_table(trading.cumulative_fill_positions(spark, data_dir("sf0.001")))
    assert scans["crypto_fills"] == 1 and scans["daily_marks"] == 1


def test_results_do_not_depend_on_the_session_time_zone(spark):
    d = data_dir("sf0.001")
    jobs = (market.first_settlement_print, market.settlement_or_tick, trading.eod_positions, uploads.normalize_upload_times,
            uploads.validate_uploads, uploads.fill_upload_load, uploads.update_fills_by_key, recon.position_breaks,
            feeds.feed_nav_by_cutoff, daily.report_readiness, daily.source_freshness)
    zone = spark.conf.get("spark.sql.session.timeZone")
    rows = {}
    try:
        for name in ("UTC", "America/Chicago"):
            spark.conf.set("spark.sql.session.timeZone", name)
            rows[name] = [sorted(map(str, job(spark, d).collect())) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert rows["UTC"] == rows["America/Chicago"] and all(rows["UTC"])
