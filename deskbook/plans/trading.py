"""Client report, fill and ledger jobs over a data folder, with their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskbook.operators import marks as mk
from deskbook.operators import trading as tr
from deskbook.plans.sqlparts import MERGED_MARKS_CTE
from deskbook.sources.freshness import book_days
from deskbook.sources.reports import write_by_date
from deskbook.sources.tables import Tables


def _activity(t: Tables):
    return tr.active_clients(t.crypto_fills), tr.active_accounts(t.crypto_fills, t.eod_balances)


def active_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients that traded on each business date."""
    return tr.active_clients(Tables(spark, data_dir).crypto_fills)


ACTIVE_CLIENTS_SQL = "SELECT DISTINCT as_of, trim(client) AS client FROM crypto_fills WHERE client IS NOT NULL"


def active_accounts(spark: SparkSession, data_dir: str, always=()) -> DataFrame:
    """Accounts with fills or a balance on each date."""
    t = Tables(spark, data_dir)
    return tr.active_accounts(t.crypto_fills, t.eod_balances, always)


ACTIVE_ACCOUNTS_SQL = """
SELECT as_of, account FROM crypto_fills UNION SELECT as_of, account FROM eod_balances"""


def trading_eod_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger positions per date and book, summed over traders; zero sums dropped."""
    return tr.trading_eod_balances(Tables(spark, data_dir).ledger)


POSITIONS_CTE = """
pos AS (
  SELECT as_of, client, endpoint, account, symbol, product, CAST(sum(value) AS DECIMAL(38,9)) AS position
  FROM ledger WHERE entry_type = 'POSITION'
  GROUP BY as_of, client, endpoint, account, symbol, product
  HAVING sum(value) <> 0)"""

TRADING_EOD_BALANCES_SQL = f"WITH {POSITIONS_CTE} SELECT * FROM pos"

REPORTABLE_CTE = f"""
{POSITIONS_CTE},
clients AS (SELECT DISTINCT as_of, trim(client) AS client FROM crypto_fills WHERE client IS NOT NULL),
accts AS (SELECT as_of, account FROM crypto_fills UNION SELECT as_of, account FROM eod_balances),
rep AS (
  SELECT * FROM pos p
  WHERE EXISTS (SELECT 1 FROM clients c WHERE c.as_of = p.as_of AND c.client = p.client)
    AND EXISTS (SELECT 1 FROM accts a WHERE a.as_of = p.as_of AND a.account = p.account))"""


def _reportable(t: Tables, prefix: str = "") -> DataFrame:
    clients, accounts = _activity(t)
    return tr.reportable_balances(tr.trading_eod_balances(t.ledger), clients, accounts, prefix)


def reportable_balances(spark: SparkSession, data_dir: str, prefix: str = "") -> DataFrame:
    """Trading positions of active clients and accounts."""
    return _reportable(Tables(spark, data_dir), prefix)


REPORTABLE_BALANCES_SQL = f"WITH {REPORTABLE_CTE} SELECT * FROM rep"


def inactive_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients and accounts holding a position without activity that day."""
    t = Tables(spark, data_dir)
    clients, accounts = _activity(t)
    return tr.inactive_entities(tr.trading_eod_balances(t.ledger), clients, accounts)


INACTIVE_ENTITIES_SQL = f"""
WITH {REPORTABLE_CTE}
SELECT DISTINCT as_of, 'client' AS kind, client AS name FROM pos p
WHERE NOT EXISTS (SELECT 1 FROM clients c WHERE c.as_of = p.as_of AND c.client = p.client)
UNION ALL
SELECT DISTINCT as_of, 'account', account FROM pos p
WHERE NOT EXISTS (SELECT 1 FROM accts a WHERE a.as_of = p.as_of AND a.account = p.account)"""


def product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reportable positions per date, product, symbol, venue and account."""
    return tr.product_summary(_reportable(Tables(spark, data_dir)))


PRODUCT_SUMMARY_SQL = f"""
WITH {REPORTABLE_CTE}
SELECT as_of, product, symbol, endpoint, account, CAST(sum(position) AS DECIMAL(38,9)) AS position
FROM rep GROUP BY as_of, product, symbol, endpoint, account"""


def client_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reportable positions per date, client and symbol, one column per product."""
    return tr.client_summary(_reportable(Tables(spark, data_dir)))


PIVOT_COLUMNS_SQL = """
CAST(coalesce(sum(CASE WHEN product = 'spot' THEN position END), 0) AS DECIMAL(38,9)) AS spot,
CAST(coalesce(sum(CASE WHEN product = 'perp' THEN position END), 0) AS DECIMAL(38,9)) AS perp,
CAST(coalesce(sum(CASE WHEN product = 'future' THEN position END), 0) AS DECIMAL(38,9)) AS future,
CAST(coalesce(sum(CASE WHEN product = 'basis' THEN position END), 0) AS DECIMAL(38,9)) AS basis,
CAST(coalesce(sum(CASE WHEN coalesce(product, '') NOT IN ('spot', 'perp', 'future', 'basis') THEN position END), 0) AS DECIMAL(38,9)) AS other"""

CLIENT_SUMMARY_SQL = f"""
WITH {REPORTABLE_CTE}
SELECT as_of, client, symbol, {PIVOT_COLUMNS_SQL} FROM rep GROUP BY as_of, client, symbol"""


def symbol_exposure(spark: SparkSession, data_dir: str, text: str = "BTC") -> DataFrame:
    """Client summary for symbols containing a text, with the net over products."""
    return tr.symbol_exposure(client_summary(spark, data_dir), text)


SYMBOL_EXPOSURE_SQL = f"""
WITH {REPORTABLE_CTE},
cs AS (SELECT as_of, client, symbol, {PIVOT_COLUMNS_SQL} FROM rep GROUP BY as_of, client, symbol)
SELECT *, CAST(spot + perp + future + basis + other AS DECIMAL(38,9)) AS net FROM cs
WHERE contains(upper(symbol), 'BTC')"""


def client_balances(spark: SparkSession, data_dir: str, clients=None, accounts=None) -> DataFrame:
    """Ledger positions for chosen clients and accounts per date and book."""
    return tr.client_balances(Tables(spark, data_dir).ledger, clients, accounts)


CLIENT_BALANCES_SQL = """
SELECT as_of, client, endpoint, account, symbol, CAST(sum(value) AS DECIMAL(38,9)) AS position
FROM ledger WHERE entry_type = 'POSITION' GROUP BY as_of, client, endpoint, account, symbol"""


def _client_report(positions: DataFrame) -> DataFrame:
    return tr.by_product(positions, ["as_of", "client", "symbol"]).withColumn("total", tr.product_total())


def trading_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reportable positions per (as_of, client, symbol), pivoted by product, with a total."""
    return _client_report(_reportable(Tables(spark, data_dir)))


def write_trading_reports(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write the product summary and the client summary of the trading reports per date."""
    kept = _reportable(Tables(spark, data_dir))
    reports = {"product_summary": tr.product_summary(kept), "client_summary": _client_report(kept)}
    paths = {}
    for name, df in reports.items():
        paths[name] = f"{out_dir.rstrip('/')}/{name}"
        write_by_date(df, paths[name], dates=book_days(Tables(spark, data_dir)))
    return paths


TRADING_REPORTS_SQL = f"""
WITH {REPORTABLE_CTE},
s AS (SELECT as_of, client, symbol, {PIVOT_COLUMNS_SQL} FROM rep GROUP BY as_of, client, symbol)
SELECT *, CAST(spot + perp + future + basis + other AS DECIMAL(38,9)) AS total FROM s"""


def daily_fill_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed quantity, notional and average price per date, client and symbol."""
    return tr.daily_fill_summary(Tables(spark, data_dir).crypto_fills)


SIGNED_QTY_SQL = "CASE WHEN upper(side) = 'S' THEN -quantity ELSE quantity END"

DAILY_FILL_SUMMARY_SQL = f"""
WITH g AS (
  SELECT as_of, trim(client) AS client, symbol, sum({SIGNED_QTY_SQL}) AS q,
         sum(CAST({SIGNED_QTY_SQL} AS DOUBLE) / 1e9 * price) AS notional
  FROM crypto_fills GROUP BY as_of, trim(client), symbol)
SELECT as_of, client, symbol, CAST(q AS DOUBLE) / 1e9 AS quantity, notional,
       notional / (CAST(q AS DOUBLE) / 1e9) AS avg_price
FROM g WHERE q <> 0"""


def daily_trade_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade count, sold and bought quantity per date, client, account, venue and symbol."""
    return tr.daily_trade_activity(Tables(spark, data_dir).crypto_fills)


DAILY_TRADE_ACTIVITY_SQL = """
SELECT as_of, client, account, endpoint, symbol, count(DISTINCT trade_id) AS trades,
       -CAST(coalesce(sum(CASE WHEN upper(side) = 'S' THEN quantity END), 0) AS DOUBLE) / 1e9 AS sold,
       CAST(coalesce(sum(CASE WHEN upper(side) = 'S' THEN NULL ELSE quantity END), 0) AS DOUBLE) / 1e9 AS bought
FROM crypto_fills GROUP BY as_of, client, account, endpoint, symbol"""


def cumulative_fill_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net quantity to date per venue and symbol for each business date, with the mark."""
    t = Tables(spark, data_dir)
    return tr.cumulative_fill_positions(spark, t.crypto_fills, t.instruments, mk.merged_marks(spark, t.daily_marks))


CUMULATIVE_FILL_POSITIONS_SQL = f"""
WITH {MERGED_MARKS_CTE},
days AS (SELECT CAST(d AS DATE) AS as_of FROM range(DATE '2026-01-01', DATE '2026-04-01', INTERVAL 1 DAY) t(d)),
keys AS (SELECT endpoint, symbol, min(as_of) AS first_day FROM crypto_fills WHERE as_of <= DATE '2026-03-31'
         GROUP BY endpoint, symbol),
inst AS (
  SELECT endpoint, symbol, upper(trim(currency_position)) AS currency FROM (
    SELECT *, row_number() OVER (PARTITION BY endpoint, symbol ORDER BY instrument_id) AS rn
    FROM instruments WHERE symbol IS NOT NULL) x WHERE rn = 1),
net AS (
  SELECT d.as_of, k.endpoint, k.symbol,
         (SELECT CAST(sum({SIGNED_QTY_SQL}) AS DOUBLE) FROM crypto_fills f
          WHERE f.endpoint IS NOT DISTINCT FROM k.endpoint AND f.symbol = k.symbol AND f.as_of <= d.as_of) / 1e9
           AS net_quantity
  FROM keys k JOIN days d ON d.as_of >= k.first_day)
SELECT n.as_of, n.endpoint, n.symbol, n.net_quantity, m.mark
FROM net n LEFT JOIN inst i ON i.endpoint = n.endpoint AND i.symbol = n.symbol
LEFT JOIN merged m ON m.as_of = n.as_of AND m.currency = i.currency"""


def ledger_pivot(spark: SparkSession, data_dir: str, listed_endpoints=tr.LISTED_ENDPOINTS) -> DataFrame:
    """The key/value ledger with one column per entry type, for live accounts and listed endpoints."""
    t = Tables(spark, data_dir)
    return tr.ledger_pivot(t.ledger, t.eod_balances, listed_endpoints)


LEDGER_PIVOT_SQL = """
WITH p AS (
  SELECT as_of, client, endpoint, account, symbol, product,
    CAST(sum(CASE WHEN entry_type = 'BALANCE' THEN value END) AS DECIMAL(38,9)) AS balance,
    CAST(sum(CASE WHEN entry_type = 'PNL' THEN value END) AS DECIMAL(38,9)) AS pnl,
    CAST(sum(CASE WHEN entry_type = 'FEE' THEN value END) AS DECIMAL(38,9)) AS fee,
    CAST(sum(CASE WHEN entry_type = 'DELTA_OFFSET' THEN value END) AS DECIMAL(38,9)) AS delta_offset,
    CAST(sum(CASE WHEN entry_type = 'FUNDING' THEN value END) AS DECIMAL(38,9)) AS funding,
    CAST(sum(CASE WHEN entry_type = 'QTY_X_PRICE' THEN value END) AS DECIMAL(38,9)) AS qty_x_price,
    CAST(sum(CASE WHEN entry_type = 'QTY_DIV_PRICE' THEN value END) AS DECIMAL(38,9)) AS qty_div_price
  FROM ledger GROUP BY as_of, client, endpoint, account, symbol, product)
SELECT * FROM p
WHERE abs(balance) > 1e-8
  AND (EXISTS (SELECT 1 FROM eod_balances e WHERE e.balance <> 0 AND e.as_of = p.as_of AND e.account = p.account)
       OR endpoint IN ('FEE', 'FUND', 'LEND', 'REBATE', 'REWARD', 'YIELD', 'HXF'))"""


def eod_positions(spark: SparkSession, data_dir: str, kind: str = "all") -> DataFrame:
    """End-of-day positions in contract units per venue and contract."""
    t = Tables(spark, data_dir)
    return tr.eod_positions(t.ledger, t.instruments, kind)


EOD_POSITIONS_SQL = """
WITH inst AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY endpoint, symbol ORDER BY instrument_id) AS rn
    FROM instruments WHERE symbol IS NOT NULL) x WHERE rn = 1),
r AS (
  SELECT l.as_of, l.endpoint, l.symbol, CAST(l.value AS DOUBLE) / coalesce(i.qty_multiplier, 1.0) AS v,
         CASE WHEN i.currency_position IS NULL OR trim(i.currency_position) = '' THEN i.currency_settlement
              ELSE i.currency_position END AS underlying
  FROM ledger l LEFT JOIN inst i ON i.endpoint = l.endpoint AND i.symbol = l.symbol
  WHERE l.entry_type = 'POSITION'
    AND (i.expiration_time IS NULL OR i.expiration_time >= CAST(l.as_of AS TIMESTAMPTZ)))
SELECT as_of, endpoint, symbol, sum(v) AS position, max(underlying) AS underlying,
       0.0 AS notional, 0.0 AS mark, 0.0 AS pnl
FROM r GROUP BY as_of, endpoint, symbol HAVING sum(v) <> 0"""


def _universe(t: Tables) -> DataFrame:
    return tr.backtest_universe(t.ledger, t.instruments)


def backtest_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unexpired venue and symbol pairs with a non-zero net ledger position."""
    return _universe(Tables(spark, data_dir))


BACKTEST_UNIVERSE_CTE = """
uni AS (
  SELECT n.endpoint, n.symbol, n.net_position, i.instrument_id, i.instrument_type, i.symbol_root, i.contract_size
  FROM (SELECT endpoint, symbol, CAST(sum(value) AS DECIMAL(38,9)) AS net_position FROM ledger
        WHERE entry_type = 'POSITION' GROUP BY endpoint, symbol HAVING sum(value) <> 0) n
  JOIN instruments i ON i.endpoint = n.endpoint AND i.symbol = n.symbol
  WHERE i.expiration_time IS NULL OR i.expiration_time >= TIMESTAMPTZ '2026-04-01 00:00:00+00')"""

BACKTEST_UNIVERSE_SQL = f"WITH {BACKTEST_UNIVERSE_CTE} SELECT * FROM uni"


def backtest_marks(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Daily mark history of the back-test universe."""
    t = Tables(spark, data_dir)
    return tr.backtest_marks(_universe(t), mk.merged_marks(spark, t.daily_marks), start, end)


BACKTEST_MARKS_SQL = f"""
WITH {MERGED_MARKS_CTE}, {BACKTEST_UNIVERSE_CTE}
SELECT DISTINCT m.as_of, u.endpoint, u.symbol, m.mark AS close
FROM uni u JOIN merged m ON m.currency = upper(trim(u.symbol_root))"""


def traded_security_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active securities held in each day's ledger."""
    t = Tables(spark, data_dir)
    return tr.traded_security_master(t.ledger, t.instruments)


TRADED_SECURITY_MASTER_SQL = """
SELECT DISTINCT l.as_of, l.endpoint, l.symbol, i.instrument_type
FROM (SELECT DISTINCT as_of, endpoint, symbol FROM ledger) l
JOIN instruments i ON i.endpoint = l.endpoint AND i.symbol = l.symbol AND i.is_active
WHERE i.instrument_type <> 'future' OR i.expiration_time >= CAST(l.as_of AS TIMESTAMPTZ)"""


def enriched_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger pivot with trade activity, instrument attributes, mean close and USD notional."""
    t = Tables(spark, data_dir)
    return tr.enriched_ledger(t.ledger, t.crypto_fills, t.instruments, t.daily_marks)


def approx_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct clients, accounts and trades per business date."""
    return tr.approx_distinct_activity(Tables(spark, data_dir).crypto_fills)


def account_fill_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed quantity, notional and average price of each day's fills per account and symbol."""
    return tr.daily_fill_summary(Tables(spark, data_dir).crypto_fills, by="account")


ACCOUNT_FILL_SUMMARY_SQL = """
WITH f AS (SELECT as_of, account, symbol, price,
                  CASE WHEN upper(side) = 'S' THEN -quantity ELSE quantity END AS q FROM crypto_fills)
SELECT as_of, account, symbol, sum(q)::DOUBLE / 1e9 AS quantity, sum(q / 1e9 * price) AS notional,
       sum(q / 1e9 * price) / (sum(q)::DOUBLE / 1e9) AS avg_price
FROM f GROUP BY as_of, account, symbol HAVING sum(q) <> 0"""


def fill_origin_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live against backfill records of crypto trades per day, and what counting both overstates."""
    return tr.fill_origin_reconciliation(Tables(spark, data_dir).crypto_fills)


TRADES_CTE = """
r AS (SELECT *, abs(CAST(quantity AS DOUBLE) / 1e9 * price) AS notional,
             CASE WHEN upper(side) = 'S' THEN -1 ELSE 1 END AS sign FROM crypto_fills),
v AS (SELECT trade_id, count(*) AS versions
      FROM (SELECT DISTINCT trade_id, account, symbol, sign, quantity, price FROM r) x GROUP BY trade_id),
trades AS (
  SELECT r.trade_id, min(as_of) AS as_of, bool_or(origin = 'live') AS live, bool_or(origin <> 'live') AS backfill,
         max(versions) = 1 AS agrees, count(*) AS records, sum(notional) - max(notional) AS extra
  FROM r JOIN v ON v.trade_id = r.trade_id GROUP BY r.trade_id)"""

FILL_ORIGIN_RECONCILIATION_SQL = f"""
WITH {TRADES_CTE}
SELECT as_of, count(*) AS trades, count(*) FILTER (NOT backfill) AS live_only, count(*) FILTER (NOT live) AS backfill_only,
       count(*) FILTER (live AND backfill AND agrees) AS agreeing,
       count(*) FILTER (live AND backfill AND NOT agrees) AS conflicting,
       CAST(sum(records) - count(*) AS BIGINT) AS extra_rows, sum(extra) AS extra_notional
FROM trades GROUP BY as_of"""


def conflicting_fill_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the trades whose live and backfill records disagree, for correction by hand."""
    return tr.conflicting_fill_records(Tables(spark, data_dir).crypto_fills)


CONFLICTING_FILL_RECORDS_SQL = f"""
WITH {TRADES_CTE}
SELECT DISTINCT * FROM crypto_fills WHERE trade_id IN (SELECT trade_id FROM trades WHERE live AND backfill AND NOT agrees)"""


def fill_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fills priced outside the day's 1st to 99th percentile band of last-trade prices."""
    t = Tables(spark, data_dir)
    return tr.fill_price_outliers(spark, t.crypto_fills, t.ticks)


FILL_PRICE_OUTLIERS_SQL = """
WITH p AS (SELECT DISTINCT tick_id, upper(symbol) AS symbol, CAST(timezone('UTC', ts) AS DATE) AS day, price
           FROM ticks WHERE kind = 'last'),
o AS (SELECT symbol, day, price, row_number() OVER (PARTITION BY symbol, day ORDER BY price) AS rn,
             count(*) OVER (PARTITION BY symbol, day) AS n FROM p),
band AS (SELECT symbol, day, max(n) AS ticks, max(price) FILTER (rn = (n + 99) // 100) AS low,
                max(price) FILTER (rn = (99 * n + 99) // 100) AS high FROM o GROUP BY symbol, day),
f AS (SELECT DISTINCT ON (trade_id, origin) trade_id, origin, ts, upper(symbol) AS symbol, price FROM crypto_fills)
SELECT f.*, low, high, ticks, CASE WHEN price < low THEN 'below' ELSE 'above' END AS reason
FROM f JOIN band b ON b.symbol = f.symbol AND b.day = CAST(timezone('UTC', f.ts) AS DATE)
WHERE price < low OR price > high"""


FINAL_RECORDS_CTE = """
t AS (SELECT *, CAST(CAST(CASE WHEN upper(side) = 'S' THEN -quantity ELSE quantity END AS DECIMAL(28,0)) / 1e9 AS DOUBLE) AS q FROM (
        SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY booked_at DESC NULLS LAST, origin) AS rn FROM crypto_fills) x
      WHERE rn = 1)"""


def daily_trading_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit and loss of crypto trading per date, account and underlying, and the part of that day's trades."""
    t = Tables(spark, data_dir)
    return tr.daily_trading_pnl(t.crypto_fills, mk.merged_marks(spark, t.daily_marks))


DAILY_TRADING_PNL_SQL = f"""
WITH {MERGED_MARKS_CTE}, {FINAL_RECORDS_CTE},
u AS (SELECT as_of AS day, account, upper(regexp_extract(symbol, '^[^/-]*')) AS underlying, q, price FROM t),
days AS (SELECT CAST(unnest(generate_series(min(as_of), max(as_of), INTERVAL 1 DAY)) AS DATE) AS as_of FROM crypto_fills),
g AS (SELECT d.as_of, u.account, u.underlying, sum(q) AS position, sum(q * price) AS paid, coalesce(sum(q) FILTER (day = d.as_of), 0) AS q,
             coalesce(sum(q * price) FILTER (day = d.as_of), 0) AS cash
      FROM days d JOIN u ON u.day <= d.as_of GROUP BY d.as_of, u.account, u.underlying),
v AS (SELECT g.*, m.mark, position * m.mark - paid AS total_pnl FROM g ASOF LEFT JOIN merged m ON m.currency = g.underlying AND m.as_of <= g.as_of)
SELECT as_of, account, underlying, CAST(position AS DECIMAL(38,9)) AS position, total_pnl,
       total_pnl - coalesce(lag(total_pnl) OVER (PARTITION BY account, underlying ORDER BY as_of), 0) AS pnl, q * mark - cash AS trading_pnl
FROM v"""


def execution_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """What clients' trades cost against the last market price before each trade."""
    t = Tables(spark, data_dir)
    return tr.execution_cost(t.crypto_fills, t.ticks)


EXECUTION_COST_SQL = f"""
WITH {FINAL_RECORDS_CTE},
k AS (SELECT upper(symbol) AS symbol, ts, tick_id, price FROM ticks WHERE kind = 'last' AND price > 0),
r AS (SELECT t.as_of, trim(t.client) AS client, upper(t.symbol) AS symbol, t.q, t.price,
             (SELECT max(struct_pack(ts := k.ts, id := k.tick_id, price := k.price)) FROM k
              WHERE k.symbol = upper(t.symbol) AND k.ts BETWEEN t.ts - INTERVAL 65 MINUTE AND t.ts).price AS ref FROM t)
SELECT as_of, client, symbol, count(*) AS trades, count(ref) AS priced, sum(abs(q) * ref) AS market_value, sum(q * (price - ref)) AS cost,
       CASE WHEN sum(abs(q) * ref) <> 0 THEN 10000 * sum(q * (price - ref)) / sum(abs(q) * ref) END AS cost_bps
FROM r GROUP BY as_of, client, symbol"""
