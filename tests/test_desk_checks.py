"""Hand-worked cases of the desk's checks: balance rules, stress tests, breaks between sources and price bands.

All accounts, trades and prices are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from deskbook.functions.cutoffs import Cutoffs, report_cutoffs
from deskbook.operators import feeds as feed_ops
from deskbook.operators import nav, trading
from deskbook.operators.ranks import order_statistics
from deskbook.plans import daily, feeds
from deskbook.plans import nav as nav_jobs
from deskbook.plans import positions as position_jobs
from deskbook.plans import recon as recon_jobs
from deskbook.sources.tables import SCHEMAS

DAY = dt.date(2026, 1, 5)


def table(spark, name: str, *rows: dict):
    """A source table with the given fields; all others are NULL."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema) for row in rows], schema)


def entry(entry_id, endpoint, account, value, entry_type="BALANCE", symbol="BTC", day=DAY):
    return {"entry_id": entry_id, "as_of": day, "endpoint": endpoint, "account": account, "symbol": symbol,
            "entry_type": entry_type, "value": Decimal(value), "client": "c", "product": "spot"}


def test_ledger_pivot_needs_a_live_account_or_a_listed_endpoint(spark):
    ledger = table(spark, "ledger", entry(1, "ARB", "alive", "5"), entry(2, "ARB", "dead", "5"), entry(3, "FEE", "dead", "5"),
                   entry(4, "ARB", "alive", "0.00000001", symbol="ETH"), entry(5, "FEE", "other", "1", "PNL"))
    balances = table(spark, "eod_balances", {"as_of": DAY, "account": "alive", "balance": Decimal(1)},
                     {"as_of": DAY, "account": "dead", "balance": Decimal(0)})
    got = {(r.endpoint, r.account, r.symbol) for r in trading.ledger_pivot(ledger, balances).collect()}
    assert got == {("ARB", "alive", "BTC"), ("FEE", "dead", "BTC")}


def test_first_matching_rule_drops_a_balance(spark):
    """Rules overlap; those that see the stored account come first, whatever their number."""
    rules = (nav.BalanceRule(1, "after", "K", ("Spot",)), nav.BalanceRule(9, "before", "KST-1", ("Spot", "Cash")),
             nav.BalanceRule(2, "after", "", ("Unrealized",), negate=True, sign="negative"))
    rows = [("KST-1", "Spot", 1), ("KST-2", "Spot", 1), ("KST-2", "Cash", -1), ("KST-2", "Cash", 0), ("X", "Unrealized", -1), ("X", "Spot", -1)]
    balances = spark.createDataFrame(rows, "account string, balance_type string, balance int")
    renames = spark.createDataFrame([("KST-1", "vault"), ("KST-2", "KEEP"), ("KEEP", "never")], "account string, new_name string")
    got = nav.apply_balance_rules(balances, renames, rules).collect()
    assert sorted((r.account, r.balance_type, r.balance, r.dropped_by) for r in got) == sorted([
        ("vault", "Spot", 1, 9), ("KEEP", "Spot", 1, 1), ("KEEP", "Cash", -1, 2), ("KEEP", "Cash", 0, None),
        ("X", "Unrealized", -1, None), ("X", "Spot", -1, 2)])


def test_valued_assets_can_take_the_rules(spark):
    accounts = table(spark, "accounts", {"account_id": 1, "account": "ARB-1", "account_type": "Exchange", "scope": "asset"},
                     {"account_id": 2, "account": "KST-1", "account_type": "Custody", "scope": "both", "endpoint": "KST "})
    balances = table(spark, "eod_balances", *[
        {"balance_id": i, "as_of": DAY, "account": a, "currency": "btc", "balance_type": kind, "balance": Decimal(b), "seconds_from_midnight": 1}
        for i, (a, kind, b) in enumerate([("ARB-1", "Unrealized", "-1"), ("ARB-1", "Spot", "2"), ("KST-1", "Unrealized", "-3"), ("KST-1", "Spot", "-4")])])
    marks = spark.createDataFrame([(DAY, "BTC", 10.0)], "as_of date, currency string, mark double")
    got = nav.valued_assets(balances, accounts, marks, rules=nav.ASSET_RULES).collect()
    assert sorted((r.account, r.notional) for r in got) == [("ARB-1", 20.0), ("KST", -30.0)]


def fill(trade_id, origin, price=10.0, side="B", day=DAY, quantity=10**9):
    return {"trade_id": trade_id, "origin": origin, "as_of": day, "account": "a", "symbol": "BTC/USD", "side": side,
            "quantity": quantity, "price": price, "ts": dt.datetime(2026, 1, 5, 12)}


def test_records_of_both_origins(spark):
    """Trade 3 differs in price; trade 4 only in the case of its side; trade 2 is repeated a day later."""
    fills = table(spark, "crypto_fills", fill(1, "live"), fill(2, "backfill"), fill(2, "backfill", day=DAY + dt.timedelta(days=1)),
                  fill(3, "live"), fill(3, "backfill", price=12.0), fill(4, "live", side="S"), fill(4, "backfill", side="s"))
    row, = trading.fill_origin_reconciliation(fills).collect()
    assert tuple(row) == (DAY, 4, 1, 1, 1, 1, 3, 30.0)
    assert sorted((r.trade_id, r.origin, r.price) for r in trading.conflicting_fill_records(fills).collect()) == [
        (3, "backfill", 12.0), (3, "live", 10.0)]


def test_order_statistics_equal_a_full_sort(spark):
    """One group holds most rows; values lie close together, far apart, repeat, or are all the same."""
    rng = random.Random(1)
    groups = {"hot": [rng.choice([1.0, 1.0 + 2**-50, rng.random(), rng.random() * 1e-12, 1e300, -1e308]) for _ in range(6000)],
              "same": [3.5] * 50, "one": [0.0], "few": [2.0, -0.5, 7.25]}
    rows = [(g, v) for g, values in groups.items() for v in values] + [("few", None), ("few", float("nan"))]
    rng.shuffle(rows)
    ranks = {"low": F.ceil(F.col("n") / 100), "middle": F.ceil(F.col("n") / 2), "high": F.ceil(F.col("n") * 99 / 100)}
    got = order_statistics(spark.createDataFrame(rows, "g string, v double").repartition(9), ["g"], "v", ranks).collect()
    at = lambda v, p: sorted(v)[-(-len(v) * p // 100) - 1]
    assert {r.g: tuple(r)[1:] for r in got} == {g: (len(v), at(v, 1), at(v, 50), at(v, 99)) for g, v in groups.items()}


def test_cutoffs_across_both_clock_changes(spark):
    """Chicago is 6 hours behind UTC in winter and 5 in summer."""
    for start, end, hours in (("2026-03-07", "2026-03-08", (22, 21)), ("2026-10-31", "2026-11-01", (21, 22))):
        rows = report_cutoffs(spark, start, end).select("*", F.unix_micros("position_cutoff").alias("us")).orderBy("as_of").collect()
        assert tuple(r.us // 3_600_000_000 % 24 for r in rows) == hours
        assert tuple(int(r.nav_cutoff_local[11:13]) for r in rows) == tuple(24 - (h - 16) for h in hours)


@pytest.mark.parametrize("pick", [0, -1])
def test_a_cutoff_gives_the_same_rows_alone_and_among_others(spark, pick):
    d = data_dir("sf0.001")
    every = feeds.six_hour_cutoffs(feeds.Tables(spark, d).balance_feed)
    instant = every.micros[pick]
    together = feeds.feed_nav_by_cutoff(spark, d, every).where(F.unix_micros("cutoff") == instant)
    rounded = lambda df: sorted(str([round(v, 4) if isinstance(v, float) else v for v in r]) for r in df.collect())
    assert rounded(together) == rounded(feeds.feed_nav_by_cutoff(spark, d, Cutoffs((instant,))))


def test_managed_net_is_that_of_the_full_statement(spark):
    d = data_dir("odd")
    full = {r.as_of: r.amount for r in nav_jobs.full_nav_statement(spark, d).where("line = 'MANAGED NET'").collect()}
    own = {r.as_of: r.amount for r in nav_jobs.managed_book_nav(spark, d).where("line = 'NET'").collect()}
    assert own == pytest.approx(full) and any(full.values())


def test_feed_specifications_give_the_same_balances_as_the_report(spark):
    """The raw-balance report's own measures, written as specifications, for the feeds that aren't summed."""
    spec = feed_ops.FeedSpec
    specs = [spec("spot_wallet", None, "amount", "", "latest"), spec("spot_wallet", None, "locked", "", "latest"),
             spec("margin_wallet", None, "amount", "", "latest"), spec("futures_wallet", None, "amount", "", "latest"),
             spec("futures_wallet", None, "unrealized", "Unrealized", "latest"), spec("typed_batch", "exchange", "amount", "", "batch"),
             spec("typed_batch", "margin", "amount", "margin", "batch"), spec("typed_batch", "funding", "amount", "funding", "batch")]
    feed = feeds.Tables(spark, data_dir("sf0.01")).balance_feed
    cutoffs = feeds.default_cutoffs()
    totals = lambda df, kind, amount: {tuple(r)[:-1]: r[-1] for r in df.groupBy("cutoff", "account", "currency", "feed", kind).agg(
        F.sum(amount)).collect() if r[-1]}
    report = feed_ops.exchange_balances(spark, feed, cutoffs).withColumnRenamed("source", "feed").where("feed != 'vault'")
    got = totals(feed_ops.feed_measures(spark, feed, cutoffs, specs), "bucket", "amount")
    assert got == totals(report, "balance_type", "balance") and got
    missing = feed_ops.uncovered_feeds(feed, [s for s in specs if s.wallet_type != "funding"]).collect()
    assert {(r.feed, r.wallet_type) for r in missing} == {("vault", None), ("typed_batch", "funding")}


def test_views_of_the_ledger_reconciliation_add_up(spark):
    d = data_dir("odd")
    rows = recon_jobs.ledger_reconciliation(spark, d).collect()
    by_venue = {}
    for r in rows:
        assert r.net == pytest.approx(r.assets + r.loans + r.unrealized)
        if r.level == "endpoint":
            by_venue[r["view"], r.as_of] = by_venue.get((r["view"], r.as_of), 0.0) + r.net
    assert by_venue == pytest.approx({(r["view"], r.as_of): r.net for r in rows if r.level == "date"})
    ledger = {r.as_of: r.n for r in nav_jobs.mark_to_market(spark, d).groupBy("as_of").agg(F.sum("notional").alias("n")).collect()}
    assert {day: net for (view, day), net in by_venue.items() if view == "ledger"} == pytest.approx(ledger)
    assert {view for view, _ in by_venue} == {"report", "report_rows", "ledger", "feeds"}


def test_the_reloaded_position_report_equals_the_book(spark):
    d = data_dir("sf0.001")
    got = {(r.as_of, r.instrument): (r.accounts, r.notional) for r in daily.position_report_recon(spark, d).where("book = 'open_positions'")
           .withColumnRenamed("rows", "accounts").collect()}
    book = position_jobs.open_positions_report(spark, d).groupBy(F.to_date(F.from_utc_timestamp("cutoff", "America/Chicago")).alias("as_of"), "instrument") \
        .agg(F.count("*").alias("n"), F.sum("notional").alias("notional")).collect()
    assert got and {k: n for k, (n, _) in got.items()} == {(r.as_of, r.instrument): r.n for r in book}
    assert {k: v for k, (_, v) in got.items()} == pytest.approx({(r.as_of, r.instrument): r.notional for r in book})
