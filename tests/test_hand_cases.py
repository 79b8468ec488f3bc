"""Hand-worked cases: small tables built here, expected values worked out by hand.

All names, accounts and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from deskbook.functions.cutoffs import Cutoffs, daily_local_cutoffs
from deskbook.operators import feeds, futures, market, marks, nav, positions, trading
from deskbook.sources import landed
from deskbook.sources.tables import SCHEMAS

UTC = dt.timezone.utc


def frame(spark, table, rows):
    schema = SCHEMAS[table]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def ts(h, m, s=0, day=15):
    return dt.datetime(2026, 1, day, h, m, s, tzinfo=UTC)


def cut(h, m, day=15):
    return Cutoffs.of([ts(h, m, day=day)])


def test_newest_wallet_balance_zero_hides_older(spark):
    rows = [dict(row_id=i, feed="spot_wallet", account=a, ts=t, asset="aaa", amount=Decimal(v), endpoint="EP")
            for i, (a, t, v) in enumerate([("A", ts(15, 0), 5), ("A", ts(16, 5), 7), ("A", ts(16, 6), 9),
                                           ("B", ts(15, 0), 3), ("B", ts(15, 30), 0), ("C", ts(12, 59), 1)])]
    out = feeds.latest_wallet_balance(spark, frame(spark, "balance_feed", rows), cut(16, 0)).collect()
    assert [(r.account, r.currency, float(r.amount)) for r in out] == [("A", "AAA", 7.0)]


def test_newest_batch_drops_missing_keys(spark):
    rows = [dict(row_id=1, feed="typed_batch", account="X", ts=ts(15, 0), asset="A", amount=Decimal(1)),
            dict(row_id=2, feed="typed_batch", account="X", ts=ts(15, 0), asset="B", amount=Decimal(2)),
            dict(row_id=3, feed="typed_batch", account="X", ts=ts(15, 30), asset="A", amount=Decimal(4))]
    out = feeds.latest_feed_batch(spark, frame(spark, "balance_feed", rows), cut(16, 0)).collect()
    assert [(r.currency, float(r.amount)) for r in out] == [("A", 4.0)]


def test_first_snapshot_is_earliest_not_nearest(spark):
    rows = [dict(snapshot_id=i, exchange="ep", account="acct", snapshot_time=t)
            for i, t in enumerate([ts(15, 54), ts(15, 56), ts(16, 0)])]
    out = positions.first_snapshot(spark, frame(spark, "position_snapshots", rows), cut(16, 0)).collect()
    assert [r.snapshot_id for r in out] == [1]


def test_broker_cash_carries_friday_over_weekend(spark):
    lines = []
    for day in ("20260108", "20260109"):  # Thursday and Friday
        path = f"landing/broker/PRM-X/statement_{day}.csv"
        lines += [(path, 1, "label,account,currency,total_equity,cash,margin_req"),
                  (path, 2, f"M,PRM-X,USD,{day[-2:]}.5,1,1")]
    df = spark.createDataFrame(lines, SCHEMAS["landed_lines"])
    out = {r.as_of: (r.total_equity, r.source_date)
           for r in landed.broker_cash_by_day(df, spark, "2026-01-08", "2026-01-12").collect()}
    friday = dt.date(2026, 1, 9)
    assert out[dt.date(2026, 1, 11)] == (9.5, friday)
    assert out[dt.date(2026, 1, 12)] == (9.5, friday)
    assert out[dt.date(2026, 1, 8)] == (8.5, dt.date(2026, 1, 8))


def test_primary_marks_win_fallback_fills_and_proxy_overwrites(spark):
    d = dt.date(2026, 1, 5)
    rows = [dict(mark_id=1, as_of=d, source="close", symbol="aaa", name="Aaa", price=10.0),
            dict(mark_id=2, as_of=d, source="close", symbol="WAAA", name="Wrapped", price=9.0),
            dict(mark_id=3, as_of=d, source="fallback", symbol="AAA", price=11.0),
            dict(mark_id=4, as_of=d, source="fallback", symbol="EUR", price=1.1)]
    m = marks.merged_marks(spark, frame(spark, "daily_marks", rows), proxies=[("WAAA", "AAA")])
    got = {r.currency: (r.mark, r.source) for r in m.collect()}
    assert got == {"AAA": (10.0, "close"), "WAAA": (10.0, "proxy"), "EUR": (1.1, "fallback")}


def _margin_case(spark):
    d = dt.date(2026, 1, 5)
    acc = frame(spark, "accounts", [dict(account_id=1, account="EP-MARGIN-1", endpoint="EP", account_type="Exchange",
                                         scope="both", statement_line="Exchange EP", line_order=1)])
    bal = [("2", "AAA", "Spot"), ("-1", "AAA", "Margin Loan"), ("-0.5", "AAA", "Unrealized"), ("4", "ZZZ", "Spot")]
    eod = frame(spark, "eod_balances", [
        dict(balance_id=i, as_of=d, account="EP-MARGIN-1", endpoint="EP", currency=c, balance_type=t,
             balance=Decimal(b), captured_at=dt.datetime(2026, 1, 5, 12, tzinfo=UTC), seconds_from_midnight=43200)
        for i, (b, c, t) in enumerate(bal)])
    mk = frame(spark, "daily_marks", [dict(mark_id=1, as_of=d, source="close", symbol="AAA", name="Aaa", price=10.0)])
    return eod, acc, marks.merged_marks(spark, mk)


def test_assets_and_loans_of_a_margin_account(spark):
    eod, acc, m = _margin_case(spark)
    assets = sorted(r.notional for r in nav.valued_assets(eod, acc, m).collect())
    loans = [r.notional for r in nav.valued_loans(eod, acc, m).collect()]
    assert assets == [-5.0, 0.0, 20.0]
    assert loans == [-10.0]


def test_statement_totals_of_the_margin_account(spark):
    eod, acc, m = _margin_case(spark)
    lines = nav.statement_lines(nav.valued_assets(eod, acc, m), nav.valued_loans(eod, acc, m), acc, eod)
    got = {(r.section, r.line): r.amount for r in nav.nav_statement(lines, acc).collect()}
    assert got[("assets", "Exchange EP")] == 15.0
    assert got[("loans", "Exchange EP")] == -10.0
    assert got[("totals", "NET ASSETS")] == 5.0


def test_accrued_interest_tenth_day(spark):
    dates = spark.createDataFrame([(dt.date(2026, 1, 10),)], "as_of date")
    out = nav.accrued_interest(spark, dates, [("B", "TOK", 100, 0.073, 365, "2026-01-01", 0.05),
                                               ("B", "TOK", 999, 0.5, 365, "2026-01-01", 0)]).collect()
    assert len(out) == 1 and out[0].accrued == pytest.approx(0.15, abs=1e-12)


def test_net_legs_long_and_short(spark):
    snap = frame(spark, "position_snapshots", [dict(
        snapshot_id=1, exchange="ep", account="acct", snapshot_time=ts(10, 0),
        long_positions='"X"=>"3", "Y"=>"1"', short_positions='"X"=>"-1","Y"=>"-1"',
        long_notional='"X"=>"300"', short_notional='"X"=>"-100"', long_pnl='"X"=>"5"', short_pnl='"X"=>"-2"',
        mark_prices='"X"=>"100"')])
    out = positions.net_positions(snap).collect()
    assert [(r.symbol, r.position, r.notional, r.pnl, r.mark) for r in out] == [("X", 2.0, 200.0, 3.0, 100.0)]


def test_map_text_parsing(spark):
    df = spark.createDataFrame([(1, '"A"=>"1", "B"=>"2","A"=>"3"'), (2, ""), (3, None), (4, ' "K" => "7" ,')],
                               "id long, t string")
    got = {r.id: r.m for r in df.select("id", positions.parse_map_text("t").alias("m")).collect()}
    assert got == {1: {"A": 3.0, "B": 2.0}, 2: {}, 3: {}, 4: {"K": 7.0}}


def test_futures_position_values(spark):
    d = dt.date(2026, 1, 15)
    c = daily_local_cutoffs(d, d).micros[0]
    before = dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(microseconds=c - 3_600_000_000)
    fills = frame(spark, "futures_fills", [
        dict(fill_id=1, origin="live", ts=before, account="F1", symbol="BTCF6", side="B", quantity=3, price=100.0),
        dict(fill_id=2, origin="backfill", ts=before, account="F1", symbol="BTCF6", side="s", quantity=1, price=110.0)])
    dm = frame(spark, "daily_marks", [dict(mark_id=1, as_of=d, source="settlement", symbol="BTCF6", price=120.0)])
    inst = frame(spark, "instruments", [dict(instrument_id=1, symbol="BTCF6", venue_symbol="BTCF6", exchange="X",
                                             endpoint="HXF", instrument_type="future")])
    out = futures.futures_positions(spark, fills, dm, inst, d, d).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.position, r.notional, r.unrealized_pnl, r.entry_cost, r.underlying) == (2, 1200.0, 250.0, 950.0, "BTC")


def test_daily_fill_summary_signed_average(spark):
    d = dt.date(2026, 1, 5)
    fills = frame(spark, "crypto_fills", [
        dict(trade_id=1, origin="live", as_of=d, ts=ts(1, 0), client="C1 ", account="A", symbol="S", side="B",
             quantity=3_000_000_000, price=100.0),
        dict(trade_id=2, origin="live", as_of=d, ts=ts(2, 0), client="C1", account="A", symbol="S", side="S",
             quantity=1_000_000_000, price=110.0)])
    r = trading.daily_fill_summary(fills).collect()[0]
    assert (r.client, r.quantity, r.notional, r.avg_price) == ("C1", 2.0, 190.0, 95.0)


def test_range_volatility_two_bars(spark):
    bars = spark.createDataFrame([("S", ts(h, 0), 100.0, 110.0, 90.0, 105.0) for h in (1, 2)],
                                 "symbol string, bucket_start timestamp, open double, high double, low double, close double")
    r = market.range_volatility(bars).collect()[0]
    assert r.bars == 2
    assert r.reference_vol == pytest.approx(0.141083, abs=1e-6)
    assert r.garman_klass == pytest.approx(0.138617, abs=1e-6)


def test_exposure_buckets_add_up(spark):
    df = spark.createDataFrame([(1, "Unrealized", Decimal("-1"), -3.0), (2, "Spot", Decimal("2"), 4.0),
                                (3, None, Decimal("-5"), -6.0), (4, "unrealized", Decimal("1"), 1.0)],
                               "balance_id long, balance_type string, balance decimal(38,9), notional double")
    got = {r.balance_id: (r.unrealized, r.loans, r.assets) for r in nav.exposure_split(df).collect()}
    assert got == {1: (-3.0, 0.0, 0.0), 2: (0.0, 0.0, 4.0), 3: (0.0, -6.0, 0.0), 4: (0.0, 0.0, 1.0)}
    for r in nav.exposure_split(df).collect():
        assert r.unrealized + r.loans + r.assets == r.notional


def test_managed_book_net_after_loan(spark):
    """M-4 is no member on that date; M-1 also owes money."""
    d = dt.date(2026, 1, 10)
    rows = "as_of date, account string, notional double"
    assets = spark.createDataFrame([(d, "M-1", 1000.5), (d, "M-2", 201.5), (d, "M-4", 7.0)], rows)
    loans = spark.createDataFrame([(d, "M-1", -99.5), (d, "M-4", -7.0)], rows)
    members = spark.createDataFrame([(d, "M-3", None), (d, "M-2", 2), (d, "M-1", 1)], "as_of date, account string, member_order int")
    marks_df = spark.createDataFrame([(d, "TOK", 10.0)], "as_of date, currency string, mark double")
    accrued = nav.accrued_interest(spark, assets, [("BOOK", "TOK", 100, 0.073, 365, "2026-01-01", 0.05)])
    got = nav.managed_book_nav(assets, loans, marks_df, accrued, members, assets, "BOOK", "TOK", 100).orderBy("line_order").collect()
    assert [(r.line, r.line_order) for r in got] == [("M-1", 1), ("M-2", 2), ("M-3", 3), ("TOTAL", 4), ("LOAN", 5), ("NET", 6)]
    assert [r.amount for r in got] == pytest.approx([900.0, 202.0, 0.0, 1102.0, 1001.5, 100.5])


def test_enriched_ledger_uses_the_close_of_its_own_day(spark):
    day = [dt.date(2026, 1, 1), dt.date(2026, 1, 2)]
    ledger = spark.createDataFrame(
        [(i, day[i % 2], "t", "c", "V", "A", "X-USD", "spot", "BALANCE", Decimal(v)) for i, v in enumerate(["2", "3", "0"])],
        SCHEMAS["ledger"])
    ledger = ledger.union(spark.createDataFrame(
        [(9, day[0], "t", "c", "V", "TINY", "X-USD", "spot", "BALANCE", Decimal("0.000000001"))], SCHEMAS["ledger"]))
    empty = {n: spark.createDataFrame([], SCHEMAS[n]) for n in ("crypto_fills", "instruments")}
    marks = spark.createDataFrame([(day[0], "SPOT", 10.0, "close"), (day[1], "SPOT", 20.0, "close")],
                                  "as_of date, symbol string, price double, source string")
    got = trading.enriched_ledger(ledger, empty["crypto_fills"], empty["instruments"], marks).collect()
    assert sorted((r.as_of, r.mean_close, r.notional) for r in got) == [(day[0], 10.0, 20.0), (day[1], 20.0, 60.0)]


def test_statement_has_all_totals_without_loans(spark):
    accounts = spark.createDataFrame([(1, "A", "Exchange", "V", "asset", "L1", 1)],
                                     "account_id long, account string, account_type string, endpoint string, "
                                     "scope string, statement_line string, line_order int")
    lines = spark.createDataFrame([(dt.date(2026, 1, 1), "assets", "L1", 1, 5.0)],
                                  "as_of date, section string, line string, line_order int, amount double")
    got = {r.line: r.amount for r in nav.nav_statement(lines, accounts).collect()}
    assert got == {"L1": 5.0, "TOTAL ASSETS": 5.0, "TOTAL LOANS": 0.0, "NET ASSETS": 5.0}


def test_full_statement_by_hand(spark):
    day = dt.date(2026, 1, 2)
    accounts = spark.createDataFrame(
        [(1, "EX", "Exchange", "V", "both", "L", 1), (2, "WA", "Wallet", "V", "asset", "L", 1), (3, "ME", "Custody", "V", "both", None, 1),
         (4, "NO", "Exchange", "V", "both", None, 1), (5, "BA", "Bank", "V", "both", "L", 1)],
        "account_id long, account string, account_type string, endpoint string, scope string, statement_line string, line_order int")
    rows = "as_of date, account string, notional double"
    assets = spark.createDataFrame([(day, "EX", 100.0), (day, "WA", 40.0), (day, "ME", 200.5), (day, "NO", 7.0), (day, "BA", 9.0)], rows)
    loans = spark.createDataFrame([(day, "EX", -30.0), (day, "ME", -10.0)], rows)
    members = spark.createDataFrame([(day, "ME")], "as_of date, account string")
    cash = spark.createDataFrame([(day, "BROKER CASH", 60.0), (day, "BANK CASH", 90.0), (day, "MANUAL COLLATERAL", 10.0)],
                                 "as_of date, line string, amount double")
    owed = spark.createDataFrame([(day, 50.0)], "as_of date, owed double")
    got = nav.full_nav_statement(assets, loans, accounts, assets, members, cash, owed).orderBy("line_order").collect()
    assert [(r.line, r.amount) for r in got] == list(zip(nav.FULL_LINES, [100.0, 60.0, 90.0, 40.0, 10.0, 300.0, -30.0, 140.0, 410.0]))
