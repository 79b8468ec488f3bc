"""Exchange wallet feeds: balances as of each cut-off.

The feed table holds every snapshot of every wallet. A cut-off sees the snapshots
in its window (which reaches a few minutes past the cut-off); per key the newest
one wins. Feeds differ only in their measures and selection mode:

* ranked feeds (spot, margin, futures wallets) - newest row per key, ties to the
  larger row_id; a zero winner hides older non-zero rows;
* batch feeds (typed wallets) - every row of an account's newest batch; keys missing
  from that batch vanish;
* summed feeds (custody vault) - sub-accounts summed per snapshot time first.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskbook.functions.columns import upper_trim, utc_date
from deskbook.functions.cutoffs import Cutoffs
from deskbook.operators.nav import account_dim
from deskbook.operators.marks import mark_to_market
from deskbook.operators.pointintime import (attach_cutoffs, cumulative_at_cutoffs, keep_extreme_ties, newest_in_window,
                                            pick_max)


class FeedSpec(NamedTuple):
    """A measure of the wallet feeds: the column of a feed (and wallet type, if given) that counts for a bucket.

    Of an account's rows in the window, ``latest`` takes the newest per asset, ``sum`` all with that newest
    time, and ``batch`` all with the account's newest time, so that assets missing from a batch vanish."""

    feed: str
    wallet_type: str | None
    column: str
    bucket: str
    mode: str


LIQUIDITY_SPECS = (
    FeedSpec("spot_wallet", None, "amount", "free", "latest"),
    FeedSpec("spot_wallet", None, "locked", "locked", "latest"),
    FeedSpec("margin_wallet", None, "amount", "margin", "latest"),
    FeedSpec("futures_wallet", None, "amount", "margin", "latest"),
    FeedSpec("futures_wallet", None, "unrealized", "unrealized", "latest"),
    FeedSpec("vault", None, "amount", "custody", "sum"),
    FeedSpec("typed_batch", "exchange", "amount", "free", "batch"),
    FeedSpec("typed_batch", "funding", "amount", "free", "batch"),
    FeedSpec("typed_batch", "margin", "amount", "margin", "batch"),
)
WALLET_FEEDS = ("spot_wallet", "margin_wallet", "futures_wallet")
BEFORE = dt.timedelta(minutes=180)
AFTER = dt.timedelta(minutes=5)
DEC = "decimal(38,9)"


def latest_wallet_balance(spark: SparkSession, feed: DataFrame, cutoffs: Cutoffs,
                          before: dt.timedelta = BEFORE, after: dt.timedelta = AFTER) -> DataFrame:
    """Newest wallet amount per (cut-off, account, currency) over the ranked wallet feeds;
    dropped when that newest amount is zero."""
    rows = feed.where(F.col("feed").isin(*WALLET_FEEDS)).select(
        "row_id", "feed", "account", "ts", upper_trim("asset").alias("currency"), "amount")
    best = newest_in_window(spark, rows, "ts", cutoffs, before, after, ["account", "currency"], "row_id",
                            ["feed", "amount"])
    return best.where(F.col("amount") != 0).select(
        "cutoff", "account", "currency", "feed", F.col("amount").cast(DEC).alias("amount"), "ts", "row_id")


def _newest_batches(spark: SparkSession, feed: DataFrame, cutoffs: Cutoffs, before: dt.timedelta,
                    after: dt.timedelta) -> DataFrame:
    rows = feed.where(F.col("feed") == "typed_batch").select(
        "row_id", "endpoint", "account", "ts", upper_trim("asset").alias("currency"), "wallet_type", "amount")
    seen = attach_cutoffs(spark, rows, "ts", cutoffs, before, after)
    return keep_extreme_ties(seen, ["cutoff", "account"], "ts", smallest=False)


def latest_feed_batch(spark: SparkSession, feed: DataFrame, cutoffs: Cutoffs,
                      before: dt.timedelta = BEFORE, after: dt.timedelta = AFTER) -> DataFrame:
    """Every row of each account's newest typed batch in the window of each cut-off."""
    return _newest_batches(spark, feed, cutoffs, before, after).select(
        "cutoff", "account", "ts", "row_id", "currency", "wallet_type", F.col("amount").cast(DEC).alias("amount"))


def latest_feed_row(feed: DataFrame) -> DataFrame:
    """The newest row of each account over the whole feed, ignoring any cut-off."""
    rows = feed.select("account", "row_id", "ts", "feed", upper_trim("asset").alias("currency"), "amount")
    best = pick_max(rows, ["account"], ["ts", "row_id"], ["feed", "currency", "amount"])
    return best.select("account", "row_id", "ts", "feed", "currency", F.col("amount").cast(DEC).alias("amount"))


def vault_sums(feed: DataFrame) -> DataFrame:
    """Custody vault amounts summed over sub-accounts per (account, currency, snapshot time)."""
    return (feed.where(F.col("feed") == "vault")
            .groupBy("account", upper_trim("asset").alias("currency"), "ts")
            .agg(F.sum("amount").cast(DEC).alias("amount"), F.max("endpoint").alias("endpoint"),
                 F.max("row_id").alias("row_id")))


def latest_vault_sum(spark: SparkSession, feed: DataFrame, cutoffs: Cutoffs,
                     before: dt.timedelta = BEFORE, after: dt.timedelta = AFTER) -> DataFrame:
    """Newest vault sum per (cut-off, account, currency); dropped when it is zero."""
    best = newest_in_window(spark, vault_sums(feed), "ts", cutoffs, before, after, ["account", "currency"],
                            "row_id", ["amount"])
    return best.where(F.col("amount") != 0).select("cutoff", "account", "currency", "ts", "amount")


def exchange_balances(spark: SparkSession, feed: DataFrame, cutoffs: Cutoffs,
                      before: dt.timedelta = BEFORE, after: dt.timedelta = AFTER) -> DataFrame:
    """Raw exchange balance rows per cut-off from all wallet feeds.

    Measures become rows with ``unpivot``-style stacking in one scan: spot free + locked,
    margin net asset, futures wallet balance and unrealized P&L ('Unrealized'), vault sums
    (blank type); ranked per (cut-off, account, currency, measure). Typed batches give all
    rows of the newest batch with the wallet type as balance type ('' for 'exchange').
    Zero (or missing) winners are dropped afterwards and identical rows collapse.
    """
    base = feed.select("row_id", "feed", "endpoint", "account", "ts", upper_trim("asset").alias("currency"),
                       "amount", "locked", "unrealized", "wallet_type")
    ranked_rows = base.where(F.col("feed").isin(*WALLET_FEEDS)).select(
        "row_id", "feed", "endpoint", "account", "ts", "currency",
        F.explode(F.array(
            F.struct(F.lit("").alias("balance_type"),
                     F.when(F.col("feed") == "spot_wallet", F.col("amount") + F.coalesce("locked", F.lit(0)))
                     .otherwise(F.col("amount")).cast(DEC).alias("balance")),
            F.struct(F.lit("Unrealized").alias("balance_type"),
                     F.when(F.col("feed") == "futures_wallet", F.col("unrealized").cast(DEC)).alias("balance")),
        )).alias("m"))
    ranked_rows = (ranked_rows.where((F.col("feed") == "futures_wallet") | (F.col("m.balance_type") == ""))
                   .select("row_id", "feed", "endpoint", "account", "ts", "currency",
                           "m.balance_type", "m.balance"))
    vault = vault_sums(feed).select("row_id", F.lit("vault").alias("feed"), "endpoint", "account", "ts", "currency",
                                    F.lit("").alias("balance_type"), F.col("amount").alias("balance"))
    ranked = newest_in_window(spark, ranked_rows.unionByName(vault), "ts", cutoffs, before, after,
                              ["account", "currency", "feed", "balance_type"], "row_id", ["endpoint", "balance"])
    batch_rows = _newest_batches(spark, feed, cutoffs, before, after).select(
        "cutoff", "account", "currency", F.lit("typed_batch").alias("feed"),
        F.when(F.col("wallet_type") == "exchange", F.lit("")).otherwise(F.col("wallet_type")).alias("balance_type"),
        "ts", "endpoint", F.col("amount").alias("balance"))
    cols = ["cutoff", "endpoint", "account", "currency", "balance_type", "balance", "captured_at", "source"]
    out = (ranked.select("cutoff", "account", "currency", "feed", "balance_type", "ts", "endpoint", "balance")
           .unionByName(batch_rows)
           .where(F.col("balance") != 0)
           .select("cutoff", "endpoint", "account", "currency", "balance_type", F.col("balance").cast(DEC).alias("balance"),
                   F.col("ts").alias("captured_at"), F.col("feed").alias("source")))
    return out.select(*cols).distinct()


def loan_balances_asof(eod_balances: DataFrame, accounts: DataFrame, start: str = "2026-01-02",
                       end: str = "2026-04-01", loan_type: str = "Loan",
                       excluded_type: str = "Margin Loan") -> DataFrame:
    """Newest non-margin-loan balance of each loan account, currency and type strictly before
    each date D in [start, end], stamped D; dropped when that balance is zero.

    Each day's best row is valid for the dates after it up to and including the next day
    with a row, so rows are expanded only over the dates they answer - no join of every
    balance with every date."""
    loans = account_dim(accounts).where(F.col("account_type") == loan_type).select("account")
    rows = (eod_balances.join(loans, "account", "left_semi")
            .select("as_of", "account", upper_trim("currency").alias("currency"),
                    F.coalesce("balance_type", F.lit("")).alias("balance_type"), "balance", "captured_at",
                    "balance_id")
            .where(F.col("balance_type") != excluded_type))
    keys = ["account", "currency", "balance_type"]
    daily = pick_max(rows, [*keys, "as_of"], ["captured_at", "balance_id"], ["balance"])
    w = Window.partitionBy(*keys).orderBy("as_of")
    first, last = F.lit(start).cast("date"), F.lit(end).cast("date")
    valid = daily.withColumn("_next", F.lead("as_of").over(w))
    lo = F.greatest(F.date_add("as_of", 1), first)
    hi = F.least(F.coalesce("_next", last), last)
    return (valid.where(lo <= hi).where(F.col("balance") != 0)
            .select(F.explode(F.sequence(lo, hi)).alias("as_of"), *keys,
                    F.col("balance").cast(DEC).alias("balance"), F.col("as_of").alias("source_date")))


def stale_wallet_feeds(spark: SparkSession, feed: DataFrame, cutoffs: Cutoffs, limit: dt.timedelta = BEFORE,
                       after: dt.timedelta = AFTER) -> DataFrame:
    """Per cut-off, the (account, feed) pairs whose newest snapshot is more than ``limit`` old.

    Snapshots up to ``after`` past the cut-off count, as in the balance report. Pairs without any
    snapshot up to then are not listed."""
    seen = cumulative_at_cutoffs(spark, feed.withColumn("_seen", F.col("ts") - F.expr(f"INTERVAL {int(after.total_seconds())} SECOND")),
                                 "_seen", cutoffs, ["account", "feed"], sums={}, maxes={"last_ts": F.col("ts")})
    age = F.unix_micros("cutoff") - F.unix_micros("last_ts")
    return seen.where(age > int(limit.total_seconds() * 1_000_000)).select(
        "cutoff", "account", "feed", "last_ts", (age / F.lit(60_000_000)).alias("age_minutes"))


def nav_by_cutoff(balances: DataFrame, marks: DataFrame, reported: DataFrame) -> DataFrame:
    """Value of the raw exchange balances per cut-off and venue beside the latest finished report.

    ``balances`` are those of ``exchange_balances`` and ``reported`` the valued end-of-day balances.
    The report counts exactly the accounts that the feeds saw at that cut-off and venue, so the two
    totals can be compared. Marks are those of the business date that the cut-off falls in."""
    day = utc_date(F.col("cutoff") - F.expr("INTERVAL 1 MICROSECOND"))
    rows = balances.select("cutoff", F.trim("endpoint").alias("endpoint"), "account", "currency", "balance", day.alias("as_of"))
    valued = mark_to_market(rows, marks)
    per_account = valued.groupBy("cutoff", "endpoint", "account", "as_of").agg(
        F.sum("notional").alias("nav"), F.count_if(~F.col("is_priced")).alias("unpriced")) \
        .withColumn("report_date", F.date_sub(utc_date("cutoff"), 1))
    totals = reported.groupBy(F.col("as_of").alias("report_date"), "account").agg(F.sum("notional").alias("report_nav"))
    return per_account.join(totals, ["report_date", "account"], "left").groupBy("cutoff", "endpoint").agg(
        F.max("as_of").alias("business_date"), F.count(F.lit(1)).alias("accounts"), F.sum("unpriced").alias("unpriced"),
        F.sum("nav").alias("nav"), F.max("report_date").alias("report_date"), F.sum("report_nav").alias("report_nav")) \
        .withColumn("difference", F.col("nav") - F.col("report_nav"))


def _covers(spec: FeedSpec) -> Column:
    own = F.col("feed") == spec.feed
    return own if spec.wallet_type is None else own & (F.col("wallet_type") == spec.wallet_type)


def feed_measures(spark: SparkSession, feed: DataFrame, cutoffs: Cutoffs, specs: Sequence[FeedSpec],
                  before: dt.timedelta = BEFORE, after: dt.timedelta = AFTER) -> DataFrame:
    """The measures of all feeds at each cut-off, as the specifications select them, in one scan.

    A new feed needs a specification and no code. Rows that differ only in row_id count once; a missing
    amount is 0. The rows of an account within one window are as many as it delivers in that time."""
    facts = ["feed", "endpoint", "account", "ts", "currency", "wallet_type", "sub_account", "amount", "locked", "unrealized"]
    rows = feed.withColumn("currency", upper_trim("asset")).groupBy("asset", *facts).agg(F.max("row_id").alias("row_id"))
    seen = attach_cutoffs(spark, rows, "ts", cutoffs, before, after)
    account = Window.partitionBy("cutoff", "account", "feed")
    asset = Window.partitionBy("cutoff", "account", "feed", "currency")
    seen = seen.withColumn("_batch", F.max("ts").over(account)).withColumn("_top", F.max(F.struct("ts", "row_id")).over(asset))
    taken = {"latest": F.struct("ts", "row_id") == F.col("_top"), "sum": F.col("ts") == F.col("_top.ts"), "batch": F.col("ts") == F.col("_batch")}
    measures = [F.when(_covers(s) & taken[s.mode], F.struct(F.lit(s.bucket).alias("bucket"), F.coalesce(s.column, F.lit(0)).cast(DEC).alias("amount")))
                for s in specs]
    return seen.select("cutoff", "endpoint", "account", "currency", "feed", "ts", F.explode(F.array_compact(F.array(*measures))).alias("m")) \
        .select("cutoff", "endpoint", "account", "currency", "feed", "ts", "m.*")


def uncovered_feeds(feed: DataFrame, specs: Sequence[FeedSpec] = LIQUIDITY_SPECS) -> DataFrame:
    """Feeds and wallet types that no specification covers, with their rows and newest time."""
    covered = F.coalesce(*[F.when(_covers(s), True) for s in specs], F.lit(False))
    return feed.where(~covered).groupBy("feed", "wallet_type").agg(F.count(F.lit(1)).alias("rows"), F.max("ts").alias("last_ts"))


def venue_liquidity(measures: DataFrame, marks: DataFrame) -> DataFrame:
    """Value of each bucket per cut-off and venue, at the marks of the business date the cut-off falls in."""
    day = utc_date(F.col("cutoff") - F.expr("INTERVAL 1 MICROSECOND"))
    m = marks.select("as_of", "currency", "mark")
    value = F.col("amount").cast("double") * F.coalesce("mark", F.lit(0.0))
    return measures.withColumn("as_of", day).join(m, ["as_of", "currency"], "left") \
        .groupBy("cutoff", F.trim("endpoint").alias("endpoint"), "bucket").agg(F.sum(value).alias("amount_usd"))
