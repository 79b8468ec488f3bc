"""Derivative positions from venue snapshots, instruments, and the combined position book.

Snapshots carry their positions as map text (``"sym"=>"1.5", ...``). The text is
parsed with built-in array, higher-order and map functions on the JVM; no Python
runs per row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskbook.functions.columns import CHICAGO, local_date
from deskbook.functions.cutoffs import Cutoffs
from deskbook.operators.pointintime import attach_cutoffs, keep_extreme_ties, newest_in_window, pick_min

MAP_COLUMNS = ("long_positions", "short_positions", "long_notional", "short_notional", "mark_prices",
               "long_pnl", "short_pnl")
SNAPSHOT_BEFORE = dt.timedelta(minutes=5)
SNAPSHOT_AFTER = dt.timedelta(minutes=10)
MIN_POSITION = 1e-6


def map_entries(text) -> Column:
    """``"k"=>"v", ...`` text as an array of (k, v) text pairs, in order.

    Entries split on commas; key and value are stripped of blanks and double quotes;
    entries that are blank after stripping are skipped; NULL or '' gives no entries."""
    raw = F.split(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), ",")
    kv = F.transform(raw, lambda e: F.struct(
        F.btrim(F.split_part(e, F.lit("=>"), F.lit(1)), F.lit(' "')).alias("k"),
        F.btrim(F.split_part(e, F.lit("=>"), F.lit(2)), F.lit(' "')).alias("v"),
        F.btrim(e, F.lit(' "')).alias("e")))
    return F.filter(kv, lambda x: x["e"] != "")


def entries_to_map(entries) -> Column:
    """Entries as map<string, double>; a repeated key keeps its last entry; values that are
    not numbers become NULL. ``entries`` should be a column, not an expression, so that the
    array is built once per row."""
    e = F.col(entries) if isinstance(entries, str) else entries
    keys_reversed = F.reverse(F.transform(e, lambda x: x["k"]))
    n = F.size(e)
    last = F.filter(e, lambda x, i: F.array_position(keys_reversed, x["k"]) == n - i)
    return F.map_from_entries(F.transform(last, lambda x: F.struct(x["k"], x["v"].try_cast("double"))))


def parse_map_text(text) -> Column:
    """``"k"=>"v", ...`` text as map<string, double> (see ``map_entries`` and ``entries_to_map``)."""
    return entries_to_map(map_entries(text))


def parse_position_maps(snapshots: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per snapshot with its seven map texts parsed.

    The entries are split in one projection and turned into maps in the next, so each
    text is split once however often the de-duplication refers to it."""
    entries = snapshots.select("snapshot_id", *keep, *[map_entries(c).alias(c) for c in MAP_COLUMNS])
    return entries.select("snapshot_id", *keep, *[entries_to_map(c).alias(c) for c in MAP_COLUMNS])


def position_legs(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per (snapshot, venue symbol, side) from the keys of the side's position map.

    Notional and P&L come from the same side's maps and the mark from mark_prices (NULL
    when missing). Account and exchange are upper-cased; symbols keep their case."""
    base = ["snapshot_id", *keep, F.upper("exchange").alias("exchange"), F.upper("account").alias("account"),
            "snapshot_time"]

    def legs(side: str) -> Column:
        return F.transform(F.map_entries(f"{side}_positions"), lambda e: F.struct(
            F.lit(side).alias("side"), e["key"].alias("symbol"), e["value"].alias("quantity")))

    def of_side(measure: str) -> Column:
        return F.when(F.col("side") == "long", F.try_element_at(f"long_{measure}", F.col("symbol"))) \
            .otherwise(F.try_element_at(f"short_{measure}", F.col("symbol")))

    rows = parsed.select(*base, F.explode(F.concat(legs("long"), legs("short"))).alias("_leg"),
                         "long_notional", "short_notional", "long_pnl", "short_pnl", "mark_prices")
    return (rows.select("*", "_leg.*")
            .select("snapshot_id", *keep, "exchange", "account", "snapshot_time", "symbol", "side", "quantity",
                    of_side("notional").alias("notional"), of_side("pnl").alias("pnl"),
                    F.try_element_at("mark_prices", F.col("symbol")).alias("mark")))


def net_legs(legs: DataFrame, keys: Sequence[str], min_position: float = MIN_POSITION) -> DataFrame:
    """position = sum|long| - sum|short|, likewise notional (missing 0); P&L summed over
    both sides (missing 0); mark = max mark. Flat positions (|position| < min) drop."""
    long_ = F.col("side") == "long"

    def signed_abs(c: str) -> Column:
        v = F.abs(F.coalesce(F.col(c), F.lit(0.0)))
        return F.when(long_, v).otherwise(-v)

    agg = legs.groupBy(*keys).agg(
        F.sum(signed_abs("quantity")).alias("position"), F.sum(signed_abs("notional")).alias("notional"),
        F.sum(F.coalesce("pnl", F.lit(0.0))).alias("pnl"), F.max("mark").alias("mark"),
        F.max("exchange").alias("exchange"))
    return agg.where(F.abs("position") >= min_position)


def net_positions(snapshots: DataFrame) -> DataFrame:
    """Net position, notional and P&L per (snapshot_time, account, symbol)."""
    legs = position_legs(parse_position_maps(snapshots, ["exchange", "account", "snapshot_time"]))
    return net_legs(legs, ["snapshot_time", "account", "symbol"]).select(
        "snapshot_time", "account", "symbol", "position", "notional", "pnl", "mark")


def first_snapshot(spark: SparkSession, snapshots: DataFrame, cutoffs: Cutoffs, account_key=None,
                   before: dt.timedelta = SNAPSHOT_BEFORE, after: dt.timedelta = SNAPSHOT_AFTER) -> DataFrame:
    """Per (cut-off, account key) every snapshot at the earliest time in the window (ties kept).
    The key defaults to the account exactly as stored."""
    key = F.col("account") if account_key is None else account_key
    seen = attach_cutoffs(spark, snapshots.withColumn("_key", key), "snapshot_time", cutoffs, before, after)
    return keep_extreme_ties(seen, ["cutoff", "_key"], "snapshot_time", smallest=True).drop("_key")


def active_contracts(spark: SparkSession, instruments: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    """Swaps and futures with a house symbol alive at each cut-off (NULL expiry drops out);
    underlying = position currency if linear, else settlement currency, upper-cased."""
    inst = instruments.where(F.col("instrument_type").isin("swap", "future") & F.col("symbol").isNotNull())
    cuts = cutoffs.frame(spark)
    j = inst.join(cuts, F.col("expiration_time") >= F.col("cutoff"))
    return j.select("cutoff", "instrument_id", "endpoint", "venue_symbol", F.col("symbol").alias("house_symbol"),
                    "instrument_type", "expiration_time", "is_linear",
                    F.upper(F.when(F.col("is_linear"), F.col("currency_position"))
                            .otherwise(F.col("currency_settlement"))).alias("underlying"))


def open_positions(spark: SparkSession, snapshots: DataFrame, instruments: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    """Net derivative positions per (cut-off, account, contract) from the first snapshot of
    each upper-cased account in the window, with the attributes of the live contract.

    The contract is the swap or future with endpoint = exchange and venue symbol =
    instrument that has not expired at the cut-off (smallest instrument_id); unmatched
    positions keep NULL attributes."""
    first = first_snapshot(spark, snapshots, cutoffs, F.upper("account"))
    legs = position_legs(parse_position_maps(first, ["cutoff", "exchange", "account", "snapshot_time"]), ["cutoff"])
    net = net_legs(legs, ["cutoff", "account", "symbol"]).withColumnRenamed("symbol", "instrument")
    inst = instruments.where(F.col("instrument_type").isin("swap", "future") & F.col("symbol").isNotNull()).select(
        "instrument_id", F.col("endpoint").alias("_ep"), F.col("venue_symbol").alias("_vs"),
        F.col("symbol").alias("house_symbol"), "instrument_type", "expiration_time", "is_linear",
        F.when(F.col("is_linear"), F.col("currency_position")).otherwise(F.col("currency_settlement")).alias("underlying"))
    cond = ((net.exchange == inst._ep) & (net.instrument == inst._vs) & (inst.expiration_time >= net.cutoff))
    joined = net.join(inst, cond, "left")
    keys = ["cutoff", "account", "instrument"]
    attrs = ["house_symbol", "instrument_type", "expiration_time", "is_linear", "underlying"]
    best = pick_min(joined, keys, ["instrument_id"],
                    ["exchange", "position", "notional", "mark", "pnl", *attrs])
    return best.select("cutoff", "exchange", "account", "instrument", "position", "notional",
                       F.col("mark").alias("mark_price"), F.col("pnl").alias("unrealized_pnl"), *attrs)


def instrument_marks(book: DataFrame) -> DataFrame:
    """Unweighted mean mark and total unrealized P&L per (cut-off, instrument)."""
    return book.groupBy("cutoff", "instrument").agg(
        F.avg("mark_price").alias("mean_mark"), F.sum("unrealized_pnl").alias("total_pnl"),
        F.count("*").alias("accounts"))


def account_exposure(book: DataFrame) -> DataFrame:
    """Notional and position per (cut-off, exchange, account, instrument)."""
    return book.groupBy("cutoff", "exchange", "account", "instrument").agg(
        F.sum("notional").alias("notional"), F.sum("position").alias("position"))


def book_reference_rates(spark: SparkSession, book: DataFrame, ticks: DataFrame, cutoffs: Cutoffs,
                         lookback: dt.timedelta = dt.timedelta(days=2)) -> DataFrame:
    """Last-trade prints over the look-back before each cut-off for the held house symbols."""
    held = book.where(F.col("house_symbol").isNotNull()).select(
        "cutoff", F.col("house_symbol").alias("symbol")).distinct()
    last = (ticks.where(F.col("kind") == "last").select("tick_id", F.upper("symbol").alias("symbol"), "ts", "price")
            .join(held.select("symbol").distinct(), "symbol", "left_semi"))
    seen = attach_cutoffs(spark, last, "ts", cutoffs, lookback, dt.timedelta(0))
    kept = seen.join(held, ["cutoff", "symbol"], "left_semi")
    return kept.groupBy("cutoff", "tick_id").agg(F.max("symbol").alias("symbol"), F.max("ts").alias("ts"),
                                                 F.max("price").alias("price")).select(
        "cutoff", "symbol", "tick_id", "ts", "price")


def mark_check(spark: SparkSession, book: DataFrame, ticks: DataFrame, cutoffs: Cutoffs,
               lookback: dt.timedelta = dt.timedelta(days=2)) -> DataFrame:
    """Mean mark of every held contract per cut-off beside its latest reference rate.

    The rate is the newest last-trade print above 0 of the contract's house symbol within the
    look-back; contracts without one stay, with a NULL rate and deviation."""
    marks = book.groupBy("cutoff", "instrument").agg(
        F.avg("mark_price").alias("mean_mark"), F.sum(F.abs("notional")).alias("exposure"),
        F.min("house_symbol").alias("house_symbol")).withColumn("symbol", F.upper("house_symbol"))
    prints = (ticks.where((F.col("kind") == "last") & (F.col("price") > 0))
              .select("tick_id", F.upper("symbol").alias("symbol"), "ts", "price")
              .join(book.select(F.upper("house_symbol").alias("symbol")).distinct(), "symbol", "left_semi"))
    rates = newest_in_window(spark, prints, "ts", cutoffs, lookback, dt.timedelta(0), ["symbol"], "tick_id", ["price"])
    return marks.join(rates.select("cutoff", "symbol", F.col("price").alias("reference_rate"), F.col("ts").alias("rate_ts")),
                      ["cutoff", "symbol"], "left").select(
        "cutoff", "instrument", "house_symbol", "mean_mark", "exposure", "reference_rate", "rate_ts",
        (F.col("mean_mark") / F.col("reference_rate") - 1).alias("deviation"))


def endpoint_names(instruments: DataFrame) -> DataFrame:
    """Display name per venue code, from the instrument master (one per endpoint)."""
    return instruments.groupBy(F.trim("endpoint").alias("endpoint")).agg(F.min("exchange").alias("exchange"))


def balances_as_positions(classified: DataFrame, endpoints: DataFrame, pnl_label: str = "unrealized") -> DataFrame:
    """Balance detail rows restated as position rows.

    mark = notional / balance; linear; underlying = currency; expiry = capture time.
    Type, first match: 'UNREALIZED' (type Unrealized); 'MARGINLOAN' (a margin loan of an
    account not starting 'LEND'); 'ASSET' (a positive balance of a loan account); else the
    upper-cased account type. Unrealized P&L is the notional of rows whose balance type
    equals ``pnl_label`` exactly - lower case by default, as the desk's report has it, so
    it stays 0 unless the label is corrected to 'Unrealized'."""
    j = classified.join(endpoints, "endpoint", "left")
    kind = (F.when(F.col("balance_type") == "Unrealized", F.lit("UNREALIZED"))
            .when((F.col("balance_type") == "Margin Loan") & ~F.col("account").startswith("LEND"), F.lit("MARGINLOAN"))
            .when((F.col("balance") > 0) & (F.col("account_type") == "Loan"), F.lit("ASSET"))
            .otherwise(F.upper("account_type")))
    return j.select(
        "as_of", F.col("captured_at").alias("utc_timestamp"), F.coalesce("exchange", "endpoint").alias("exchange"),
        "account", F.col("currency").alias("instrument"), F.col("balance").alias("position"), "notional",
        F.try_divide("notional", "balance").alias("mark_price"),
        F.when(F.col("balance_type") == pnl_label, F.col("notional")).otherwise(F.lit(0.0)).alias("unrealized_pnl"),
        kind.alias("instrument_type"), F.col("captured_at").alias("expiration_time"),
        F.lit(True).alias("is_linear"), F.col("currency").alias("underlying"))


BOOK_COLUMNS = ["as_of", "book", "utc_timestamp", "exchange", "account", "instrument", "position", "notional",
                "mark_price", "unrealized_pnl", "instrument_type", "expiration_time", "is_linear", "underlying"]


def combined_book(open_book: DataFrame, futures: DataFrame, balance_rows: DataFrame,
                  zero_futures_pnl: bool = True, zone: str = CHICAGO) -> DataFrame:
    """Open derivative positions, futures positions and balances as one table of position rows.

    Futures P&L is zeroed by default, as the desk's combined report does."""
    o = open_book.select(
        local_date("cutoff", zone).alias("as_of"), F.lit("open_positions").alias("book"),
        F.col("cutoff").alias("utc_timestamp"), "exchange", "account", "instrument", "position", "notional",
        "mark_price", "unrealized_pnl", "instrument_type", "expiration_time", "is_linear", "underlying")
    f = futures.select(
        "as_of", F.lit("futures").alias("book"), F.col("cutoff").alias("utc_timestamp"),
        F.lit("HXF").alias("exchange"), "account", F.col("symbol").alias("instrument"),
        F.col("position").cast("double").alias("position"), "notional", F.col("settle_price").alias("mark_price"),
        (F.lit(0.0) if zero_futures_pnl else F.col("unrealized_pnl")).alias("unrealized_pnl"),
        F.lit("future").alias("instrument_type"), "expiration_time", F.lit(True).alias("is_linear"), "underlying")
    b = balance_rows.withColumn("book", F.lit("balances"))
    return o.select(*BOOK_COLUMNS).unionByName(f.select(*BOOK_COLUMNS)).unionByName(b.select(*BOOK_COLUMNS))
