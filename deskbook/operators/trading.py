"""Client trading reports, fill summaries and the key/value ledger.

Aggregations group by the report keys directly, so Spark aggregates partially in
every task before the shuffle; a client or symbol that carries a third of all fills
is reduced map-side instead of landing whole on one reducer. Report pivots use a
fixed product list, so the output schema never depends on the data and no extra
job is spent discovering pivot values.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskbook.functions.columns import is_sell, signed, upper_trim, utc_date, utc_midnight
from deskbook.operators.pointintime import pick_min
from deskbook.operators.ranks import order_statistics

PRODUCTS = ("spot", "perp", "future", "basis")
LEDGER_TYPES = {
    "balance": "BALANCE", "pnl": "PNL", "fee": "FEE", "delta_offset": "DELTA_OFFSET",
    "funding": "FUNDING", "qty_x_price": "QTY_X_PRICE", "qty_div_price": "QTY_DIV_PRICE",
}
# Endpoints whose ledger groups are reported even when the account holds no balance.
LISTED_ENDPOINTS = ("FEE", "FUND", "LEND", "REBATE", "REWARD", "YIELD", "HXF")
POSITION_KEYS = ["as_of", "client", "endpoint", "account", "symbol", "product"]
DEC = "decimal(38,9)"


def active_clients(crypto_fills: DataFrame) -> DataFrame:
    """Distinct (as_of, trimmed client) over fills of both origins; NULL clients skipped."""
    return (crypto_fills.select("as_of", F.trim("client").alias("client"))
            .where(F.col("client").isNotNull()).distinct())


def active_accounts(crypto_fills: DataFrame, eod_balances: DataFrame, always: Sequence[str] = ()) -> DataFrame:
    """Accounts with a fill or a balance row on a date, plus ``always`` on every such date."""
    seen = (crypto_fills.select("as_of", "account")
            .unionByName(eod_balances.select("as_of", "account")))
    out = seen
    if always:
        dates = seen.select("as_of").distinct()
        out = out.unionByName(dates.select("as_of", F.explode(F.array(*[F.lit(a) for a in always])).alias("account")))
    return out.distinct()


def trading_eod_balances(ledger: DataFrame) -> DataFrame:
    """POSITION entries summed over traders per date, client, venue, account, symbol and
    product (NULL product is a group of its own); zero sums dropped."""
    return (ledger.where(F.col("entry_type") == "POSITION").groupBy(*POSITION_KEYS)
            .agg(F.sum("value").cast(DEC).alias("position")).where(F.col("position") != 0))


def reportable_balances(balances: DataFrame, clients: DataFrame, accounts: DataFrame, prefix: str = "") -> DataFrame:
    """Balances of active clients and active accounts whose client starts with ``prefix``."""
    out = (balances.join(clients.select("as_of", "client"), ["as_of", "client"], "left_semi")
           .join(accounts.select("as_of", "account"), ["as_of", "account"], "left_semi"))
    if prefix:
        out = out.where(F.col("client").startswith(prefix))
    return out.select(*balances.columns)


def inactive_entities(balances: DataFrame, clients: DataFrame, accounts: DataFrame) -> DataFrame:
    """Clients and accounts holding a position on a date without activity that day."""
    c = (balances.select("as_of", "client").distinct()
         .join(clients.select("as_of", "client"), ["as_of", "client"], "left_anti")
         .select("as_of", F.lit("client").alias("kind"), F.col("client").alias("name")))
    a = (balances.select("as_of", "account").distinct()
         .join(accounts.select("as_of", "account"), ["as_of", "account"], "left_anti")
         .select("as_of", F.lit("account").alias("kind"), F.col("account").alias("name")))
    return c.unionByName(a)


def product_summary(reportable: DataFrame) -> DataFrame:
    """Position per date, product, symbol, venue and account, summed over clients."""
    return reportable.groupBy("as_of", "product", "symbol", "endpoint", "account").agg(
        F.sum("position").cast(DEC).alias("position"))


def by_product(df: DataFrame, keys: Sequence[str], value: str = "position",
               products: Sequence[str] = PRODUCTS) -> DataFrame:
    """One zero-filled column per product per ``keys``, and 'other' for all that is not listed, NULL included."""
    listed = F.coalesce(F.col("product").isin(list(products)), F.lit(False))
    cols = [F.coalesce(F.sum(F.when(F.col("product") == p, F.col(value))), F.lit(0)).cast(DEC).alias(p)
            for p in products]
    cols.append(F.coalesce(F.sum(F.when(~listed, F.col(value))), F.lit(0)).cast(DEC).alias("other"))
    return df.groupBy(*keys).agg(*cols)


def product_total(products: Sequence[str] = PRODUCTS):
    total = F.col("other")
    for p in products:
        total = total + F.col(p)
    return total.cast(DEC)


def client_summary(reportable: DataFrame) -> DataFrame:
    return by_product(reportable, ["as_of", "client", "symbol"])


def symbol_exposure(summary: DataFrame, text: str = "BTC") -> DataFrame:
    """Client summary rows whose symbol contains ``text`` in any case, with the net over products."""
    return (summary.where(F.upper("symbol").contains(text.upper()))
            .withColumn("net", product_total()))


def client_balances(ledger: DataFrame, clients: Sequence[str] | None = None,
                    accounts: Sequence[str] | None = None) -> DataFrame:
    """POSITION entries for chosen clients and accounts summed per (as_of, client, endpoint,
    account, symbol); zero sums kept."""
    rows = ledger.where(F.col("entry_type") == "POSITION")
    if clients is not None:
        rows = rows.where(F.col("client").isin(list(clients)))
    if accounts is not None:
        rows = rows.where(F.col("account").isin(list(accounts)))
    return rows.groupBy("as_of", "client", "endpoint", "account", "symbol").agg(
        F.sum("value").cast(DEC).alias("position"))


def daily_fill_summary(crypto_fills: DataFrame, by: str = "client") -> DataFrame:
    """Per (as_of, client or account, symbol): signed quantity in units, signed notional, average price.

    Clients are trimmed, accounts taken as stored. Flat groups drop out. Quantities are summed as
    decimals, so large books can't overflow."""
    who = F.trim("client") if by == "client" else F.col(by)
    rows = crypto_fills.select("as_of", who.alias(by), "symbol", signed("side", "quantity").alias("q"), "price")
    agg = rows.groupBy("as_of", by, "symbol").agg(
        F.sum(F.col("q").cast("decimal(28,0)")).alias("_q"),
        F.sum(F.col("q") / F.lit(1e9) * F.col("price")).alias("notional"))
    out = agg.where(F.col("_q") != 0).select(
        "as_of", by, "symbol", (F.col("_q").cast("double") / F.lit(1e9)).alias("quantity"), "notional")
    return out.withColumn("avg_price", F.coalesce(F.try_divide("notional", "quantity"), F.lit(0.0)))


def daily_trade_activity(crypto_fills: DataFrame) -> DataFrame:
    """Distinct trades, sold (negative) and bought quantity per day, client, account, venue, symbol."""
    sell, quantity = is_sell("side"), F.col("quantity").cast("decimal(28,0)")
    return crypto_fills.groupBy("as_of", "client", "account", "endpoint", "symbol").agg(
        F.count_distinct("trade_id").alias("trades"),
        (-F.coalesce(F.sum(F.when(sell, quantity)), F.lit(0)) / F.lit(1e9)).alias("sold"),
        (F.coalesce(F.sum(F.when(~sell, quantity)), F.lit(0)) / F.lit(1e9)).alias("bought"))


def house_instrument(instruments: DataFrame) -> DataFrame:
    """One instrument per (endpoint, house symbol): the smallest instrument_id."""
    cols = [c for c in instruments.columns if c not in ("endpoint", "symbol", "instrument_id")]
    return pick_min(instruments.where(F.col("symbol").isNotNull()), ["endpoint", "symbol"], ["instrument_id"], cols)


def cumulative_fill_positions(spark: SparkSession, crypto_fills: DataFrame, instruments: DataFrame,
                              marks: DataFrame, start: str = "2026-01-01", end: str = "2026-03-31") -> DataFrame:
    """Net quantity to date per (date, endpoint, symbol), carried over days without fills,
    with the day's mark of the instrument's position currency when there is one.

    Fills are first summed per (endpoint, symbol, day) - before the range start they are
    folded into the first day - then accumulated by a running window over each key's fill
    days and spread over the days until the next fill day.
    """
    first, last = F.lit(start).cast("date"), F.lit(end).cast("date")
    daily = (crypto_fills.where(F.col("as_of") <= last)
             .select(F.greatest("as_of", first).alias("as_of"), "endpoint", "symbol",
                     signed("side", "quantity").cast("decimal(28,0)").alias("q"))
             .groupBy("endpoint", "symbol", "as_of").agg(F.sum("q").alias("q")))
    # Running total over each key's fill days (at most one row per day), then each total is
    # repeated over the days up to the key's next fill day - one pass over the fills, and
    # NULL keys stay a group of their own.
    w = Window.partitionBy("endpoint", "symbol").orderBy("as_of")
    totals = daily.select("endpoint", "symbol", "as_of", F.lead("as_of").over(w).alias("_next"),
                          F.sum("q").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("q"))
    running = totals.select(
        F.explode(F.sequence("as_of", F.coalesce(F.date_sub("_next", 1), last))).alias("as_of"),
        "endpoint", "symbol", (F.col("q") / F.lit(1e9)).alias("net_quantity"))
    inst = house_instrument(instruments).select("endpoint", "symbol", upper_trim("currency_position").alias("currency"))
    m = marks.select("as_of", "currency", "mark")
    return (running.join(inst, ["endpoint", "symbol"], "left").join(m, ["as_of", "currency"], "left")
            .select("as_of", "endpoint", "symbol", "net_quantity", "mark"))


def ledger_columns(ledger: DataFrame) -> DataFrame:
    """One row per (as_of, client, endpoint, account, symbol, product) with a column per entry
    type, NULL when the type is absent."""
    return ledger.groupBy(*POSITION_KEYS).agg(
        *[F.sum(F.when(F.col("entry_type") == t, F.col("value"))).cast(DEC).alias(c) for c, t in LEDGER_TYPES.items()])


def ledger_pivot(ledger: DataFrame, eod_balances: DataFrame, listed_endpoints: Sequence[str] = LISTED_ENDPOINTS) -> DataFrame:
    """Ledger groups with |balance| > 1e-8 whose account holds a non-zero end-of-day balance on
    that date, or whose endpoint is listed: those book fees, funding and the like without one."""
    live = (eod_balances.where(F.col("balance") != 0).select("as_of", "account").distinct()
            .withColumn("_live", F.lit(True)))
    material = ledger_columns(ledger).where(F.abs("balance") > F.lit(1e-8))
    keep = F.col("_live").isNotNull() | F.coalesce(F.col("endpoint").isin(list(listed_endpoints)), F.lit(False))
    return material.join(live, ["as_of", "account"], "left").where(keep).select(*POSITION_KEYS, *LEDGER_TYPES)


def underlying_of(position_col: str = "currency_position", settlement_col: str = "currency_settlement"):
    """Position currency, or the settlement currency when the former is blank or NULL."""
    pos = F.col(position_col)
    return F.when(pos.isNull() | (F.trim(pos) == ""), F.col(settlement_col)).otherwise(pos)


def eod_positions(ledger: DataFrame, instruments: DataFrame, kind: str = "all") -> DataFrame:
    """End-of-day positions in contract units per (as_of, endpoint, symbol).

    ``kind`` is 'spot', 'derivative' (swap or future) or 'all'; only 'all' keeps ledger rows
    without an instrument (multiplier 1). Rows of instruments expired before the day drop.
    """
    inst = house_instrument(instruments).select(
        "endpoint", "symbol", "instrument_type", "expiration_time", "qty_multiplier",
        underlying_of().alias("underlying"))
    rows = ledger.where(F.col("entry_type") == "POSITION").join(
        inst, ["endpoint", "symbol"], "left" if kind == "all" else "inner")
    if kind == "spot":
        rows = rows.where(F.col("instrument_type") == "spot")
    elif kind == "derivative":
        rows = rows.where(F.col("instrument_type").isin("swap", "future"))
    rows = rows.where(F.col("expiration_time").isNull()
                      | (F.col("expiration_time") >= utc_midnight("as_of")))
    mult = F.coalesce("qty_multiplier", F.lit(1.0))
    agg = rows.groupBy("as_of", "endpoint", "symbol").agg(  # one instrument each, so exact sums are divided once
        F.try_divide(F.sum("value").cast("double"), F.max(mult)).alias("position"), F.max("underlying").alias("underlying"))
    return agg.where(F.col("position") != 0).select(
        "as_of", "endpoint", "symbol", "position", "underlying",
        F.lit(0.0).alias("notional"), F.lit(0.0).alias("mark"), F.lit(0.0).alias("pnl"))


def backtest_universe(ledger: DataFrame, instruments: DataFrame, alive_on: str = "2026-04-01") -> DataFrame:
    """(endpoint, symbol) pairs with a non-zero net ledger position and an instrument that is
    alive on ``alive_on`` (or never expires), with instrument attributes."""
    net = (ledger.where(F.col("entry_type") == "POSITION").groupBy("endpoint", "symbol")
           .agg(F.sum("value").cast(DEC).alias("net_position")).where(F.col("net_position") != 0))
    inst = instruments.where(F.col("symbol").isNotNull() & (
        F.col("expiration_time").isNull() | (F.col("expiration_time") >= utc_midnight(F.lit(alive_on).cast("date")))))
    return net.join(inst.select("endpoint", "symbol", "instrument_id", "instrument_type", "symbol_root",
                                "contract_size"), ["endpoint", "symbol"])


def backtest_marks(universe: DataFrame, marks: DataFrame, start=None, end=None) -> DataFrame:
    """Daily mark history of each universe pair, priced by its instrument's root symbol."""
    m = marks
    if start is not None:
        m = m.where(F.col("as_of") >= F.lit(str(start)).cast("date"))
    if end is not None:
        m = m.where(F.col("as_of") <= F.lit(str(end)).cast("date"))
    u = universe.select("endpoint", "symbol", upper_trim("symbol_root").alias("currency")).distinct()
    return (u.join(m.select("as_of", "currency", F.col("mark").alias("close")), "currency")
            .select("as_of", "endpoint", "symbol", "close").distinct())


def traded_security_master(ledger: DataFrame, instruments: DataFrame) -> DataFrame:
    """Distinct active securities held in each day's ledger; futures must not have expired."""
    held = ledger.select("as_of", "endpoint", "symbol").distinct()
    inst = instruments.where(F.col("is_active")).select("endpoint", "symbol", "instrument_type", "expiration_time")
    j = held.join(inst, ["endpoint", "symbol"])
    ok = (F.col("instrument_type") != "future") | (F.col("expiration_time") >= utc_midnight("as_of"))
    return j.where(ok).select("as_of", "endpoint", "symbol", "instrument_type").distinct()


def enriched_ledger(ledger: DataFrame, crypto_fills: DataFrame, instruments: DataFrame,
                    daily_marks: DataFrame) -> DataFrame:
    """Ledger pivot of material balances with the day's trade activity, instrument attributes
    and the symbol's mean close of the same day. Currency: the instrument's position currency,
    then its root symbol, then the ledger product. ``notional = coalesce(mean close, 1) *
    balance``. Missing balances, balances up to 1e-8 and instruments expired before the day
    drop out. Each side is aggregated to its join key before joining."""
    piv = ledger_columns(ledger).where(F.abs("balance") > F.lit(1e-8))
    act = daily_trade_activity(crypto_fills)
    inst = house_instrument(instruments).select(
        "endpoint", "symbol", "instrument_type", "expiration_time", "contract_size", "currency_position",
        "symbol_root")
    closes = (daily_marks.where(F.col("source") == "close").groupBy("as_of", upper_trim("symbol").alias("currency"))
              .agg(F.avg("price").alias("mean_close")))
    out = (piv.join(act, ["as_of", "client", "account", "endpoint", "symbol"], "left")
           .join(inst, ["endpoint", "symbol"], "left"))
    out = out.where(F.col("expiration_time").isNull() | (F.col("expiration_time") >= utc_midnight("as_of")))
    out = out.withColumn("currency", F.coalesce(F.upper("currency_position"), F.upper("symbol_root"), F.upper("product")))
    out = out.join(closes, ["as_of", "currency"], "left")
    return out.withColumn("notional", F.coalesce("mean_close", F.lit(1.0)) * F.col("balance").cast("double"))


def approx_distinct_activity(crypto_fills: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct clients, accounts and trades per business date (HyperLogLog++).

    rsd 0.02 selects 4,096 registers (standard error about 1.6%), so a 5% error bound is about
    three standard errors; the sketches are merged map-side like any partial aggregate."""
    return crypto_fills.groupBy("as_of").agg(
        F.approx_count_distinct(F.trim("client"), rsd).alias("clients"),
        F.approx_count_distinct("account", rsd).alias("accounts"),
        F.approx_count_distinct("trade_id", rsd).alias("trades"))


def _records(crypto_fills: DataFrame) -> DataFrame:
    """Fills with the fields in which two records of a trade must agree, as one struct."""
    sign = F.when(is_sell("side"), F.lit(-1)).otherwise(F.lit(1))
    return crypto_fills.withColumn("_record", F.struct("account", "symbol", sign.alias("sign"), "quantity", "price"))


def reconciled_trades(crypto_fills: DataFrame) -> DataFrame:
    """One row per trade over its live and backfill records: first date, which sides recorded it,
    whether all records agree, the number of records, and their notional beyond the largest one.

    Smallest and greatest record are equal only if all are, so one aggregate with partial sums
    finds the conflicts, however often a trade is repeated."""
    notional = F.abs(F.col("quantity") / F.lit(1e9) * F.col("price"))
    live = F.coalesce(F.col("origin") == "live", F.lit(False))
    return _records(crypto_fills).groupBy("trade_id").agg(
        F.min("as_of").alias("as_of"), F.max(live).alias("live"), F.max(~live).alias("backfill"),
        F.min("_record").eqNullSafe(F.max("_record")).alias("agrees"), F.count(F.lit(1)).alias("records"),
        (F.sum(notional) - F.max(notional)).alias("extra_notional"))


def fill_origin_reconciliation(crypto_fills: DataFrame) -> DataFrame:
    """Per date: trades recorded live only, backfilled only, and on both sides in agreement or
    not, and how much a summary that counts every record overstates."""
    both = F.col("live") & F.col("backfill")
    return reconciled_trades(crypto_fills).groupBy("as_of").agg(
        F.count(F.lit(1)).alias("trades"), F.count_if(~F.col("backfill")).alias("live_only"),
        F.count_if(~F.col("live")).alias("backfill_only"), F.count_if(both & F.col("agrees")).alias("agreeing"),
        F.count_if(both & ~F.col("agrees")).alias("conflicting"),
        (F.sum("records") - F.count(F.lit(1))).alias("extra_rows"),
        F.coalesce(F.sum("extra_notional"), F.lit(0.0)).alias("extra_notional"))


def conflicting_fill_records(crypto_fills: DataFrame) -> DataFrame:
    """Every distinct record of the trades whose live and backfill records disagree."""
    conflicts = reconciled_trades(crypto_fills).where("live AND backfill AND NOT agrees").select("trade_id")
    return crypto_fills.join(conflicts, "trade_id", "left_semi").distinct()


def fill_price_outliers(spark: SparkSession, crypto_fills: DataFrame, ticks: DataFrame, low: int = 1, high: int = 99) -> DataFrame:
    """Fills priced outside the band between two percentiles of the day's last-trade prices.

    The band belongs to the upper-cased symbol and the UTC date. Of n prices in rising order, the
    percentile p is number ceil(p * n / 100). Repeated ticks and repeated fill rows count once."""
    keys = ["symbol", "day"]
    prices = (ticks.where(F.col("kind") == "last").dropDuplicates(["tick_id"])
              .select(F.upper("symbol").alias("symbol"), utc_date("ts").alias("day"), "price"))
    ranks = {name: F.ceil(F.col("n") * p / 100) for name, p in (("low", low), ("high", high))}
    bands = order_statistics(prices, keys, "price", ranks).withColumnRenamed("n", "ticks")
    fills = (crypto_fills.dropDuplicates(["trade_id", "origin"])
             .select("trade_id", "origin", "ts", F.upper("symbol").alias("symbol"), "price", utc_date("ts").alias("day")))
    reason = F.when(F.col("price") < F.col("low"), "below").when(F.col("price") > F.col("high"), "above")
    return fills.join(bands, keys).withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "trade_id", "origin", "ts", "symbol", "price", "low", "high", "ticks", "reason")


def final_records(crypto_fills: DataFrame) -> DataFrame:
    """One record per trade: the latest booked (a missing time is the earliest), then the smallest origin.
    ``q`` is the signed quantity in units."""
    latest_first = F.coalesce(-F.unix_micros("booked_at"), F.lit((1 << 63) - 1)).alias("_booked")
    fields = [c for c in crypto_fills.columns if c not in ("trade_id", "origin")]
    best = crypto_fills.groupBy("trade_id").agg(F.min(F.struct(latest_first, "origin", *fields)).alias("_r"))
    q = (signed("_r.side", "_r.quantity").cast("decimal(28,0)") / F.lit(1_000_000_000).cast("decimal(10,0)")).cast(DEC)
    return best.select("trade_id", "_r.*", q.alias("q")).drop("_booked")


def daily_trading_pnl(crypto_fills: DataFrame, marks: DataFrame) -> DataFrame:
    """Profit and loss per date, account and underlying, from the first trade on, at the day's or the latest mark.

    Trades are summed per day before any running total, so each account and underlying has at most a row per day."""
    trades = final_records(crypto_fills)
    underlying = F.upper(F.regexp_extract("symbol", r"^[^/-]*", 0)).alias("underlying")
    daily = trades.select("as_of", "account", underlying, "q", (F.col("q").cast("double") * F.col("price")).alias("cash")) \
        .groupBy("account", "underlying", "as_of").agg(F.sum("q").alias("q"), F.sum("cash").alias("cash"))
    last = F.lit(crypto_fills.agg(F.max("as_of")).first()[0]).cast("date")
    by_day = Window.partitionBy("account", "underlying").orderBy("as_of")
    whole = by_day.rowsBetween(Window.unboundedPreceding, 0)
    held = daily.select("account", "underlying", "as_of", F.lead("as_of").over(by_day).alias("_next"), "q", "cash",
                        F.sum("q").over(whole).cast(DEC).alias("position"), F.sum("cash").over(whole).alias("paid"))
    days = F.explode(F.sequence("as_of", F.coalesce(F.date_sub("_next", 1), last)))
    rows = held.select(F.col("as_of").alias("_traded"), "account", "underlying", "q", "cash", "position", "paid", days.alias("as_of"))

    next_mark = F.lead("as_of").over(Window.partitionBy("currency").orderBy("as_of"))
    until = F.greatest(F.least(F.coalesce(F.date_sub(next_mark, 1), last), last), F.col("as_of"))
    carried = marks.withColumn("_until", until).select(F.col("currency").alias("underlying"), "mark", F.explode(F.sequence("as_of", "_until")).alias("as_of"))
    valued = rows.join(carried, ["as_of", "underlying"], "left").withColumn("total_pnl", F.col("position").cast("double") * F.col("mark") - F.col("paid"))
    own = F.when(F.col("as_of") == F.col("_traded"), F.col("q").cast("double") * F.col("mark") - F.col("cash")).otherwise(F.col("mark") * 0)
    return valued.select("as_of", "account", "underlying", "position", "total_pnl",
                         (F.col("total_pnl") - F.coalesce(F.lag("total_pnl").over(by_day), F.lit(0.0))).alias("pnl"), own.alias("trading_pnl"))


def execution_cost(crypto_fills: DataFrame, ticks: DataFrame, lookback: dt.timedelta = dt.timedelta(minutes=65)) -> DataFrame:
    """What trades cost against the last market price before each, per date, client and symbol.

    Time is cut into spans as long as the look-back. A trade's reference lies in its own span or the one
    before, so ticks stand in two spans, and each (symbol, span) is searched for itself: a symbol with a
    tenth of all ticks spreads over as many tasks as there are spans."""
    width = int(lookback.total_seconds() * 1_000_000)
    span = F.floor(F.unix_micros("ts") / F.lit(width)).cast("long")
    prints = ticks.where((F.col("kind") == "last") & (F.col("price") > 0)).select(
        F.upper("symbol").alias("symbol"), "ts", F.col("tick_id").alias("_order"), F.struct("ts", "price").alias("_tick"),
        F.explode(F.array(span, span + 1)).alias("_span"))
    trades = final_records(crypto_fills).select("as_of", F.trim("client").alias("client"), F.upper("symbol").alias("symbol"), "ts", "q", "price",
                                                F.lit((1 << 63) - 1).alias("_order"), span.alias("_span"))
    earlier = Window.partitionBy("symbol", "_span").orderBy("ts", "_order").rowsBetween(Window.unboundedPreceding, 0)
    found = trades.unionByName(prints, allowMissingColumns=True).withColumn("_ref", F.last("_tick", ignorenulls=True).over(earlier)).where("q IS NOT NULL")
    recent = F.unix_micros("ts") - F.unix_micros("_ref.ts") <= width
    q, reference = F.col("q").cast("double"), F.when(recent, F.col("_ref.price"))
    return found.withColumn("_p", reference).groupBy("as_of", "client", "symbol").agg(
        F.count(F.lit(1)).alias("trades"), F.count("_p").alias("priced"), F.sum(F.abs(q) * F.col("_p")).alias("market_value"),
        F.sum(F.when(F.col("_p").isNotNull(), q * (F.col("price") - F.col("_p")))).alias("cost")) \
        .withColumn("cost_bps", F.try_divide(F.lit(10_000.0) * F.col("cost"), F.col("market_value")))
