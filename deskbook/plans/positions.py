"""Position-snapshot, futures and instrument jobs over a data folder, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskbook.functions.cutoffs import Cutoffs, daily_local_cutoffs, hourly_cutoffs
from deskbook.operators import futures
from deskbook.operators import positions as ps
from deskbook.sources.tables import Tables

START, END = "2026-01-01", "2026-03-31"


def close_cutoffs(start=START, end=END) -> Cutoffs:
    return daily_local_cutoffs(start, end, "16:00", "America/Chicago")


CLOSE_CUTOFFS_CTE = """
cut AS (
  SELECT timezone('America/Chicago', CAST(d AS TIMESTAMP) + INTERVAL 16 HOUR) AS cutoff
  FROM range(DATE '2026-01-01', DATE '2026-04-01', INTERVAL 1 DAY) t(d))"""

HOURLY_CUTOFFS_CTE = """
cut AS (
  SELECT timezone('UTC', d) AS cutoff
  FROM range(TIMESTAMP '2026-01-01 00:00:00', TIMESTAMP '2026-04-01 00:00:00', INTERVAL 1 HOUR) t(d))"""


def _kv_cte(source: str) -> str:
    """Parsed map entries (snapshot_id, map name m, key k, value v) of the snapshots in ``source``."""
    return f"""
u AS (UNPIVOT (SELECT snapshot_id, long_positions, short_positions, long_notional, short_notional, mark_prices,
                      long_pnl, short_pnl FROM {source})
      ON long_positions, short_positions, long_notional, short_notional, mark_prices, long_pnl, short_pnl
      INTO NAME m VALUE txt),
e AS (SELECT snapshot_id, m, unnest(string_split(txt, ',')) AS entry,
             generate_subscripts(string_split(txt, ','), 1) AS pos FROM u),
kv0 AS (SELECT snapshot_id, m, pos, trim(split_part(entry, '=>', 1), ' "') AS k,
               TRY_CAST(trim(split_part(entry, '=>', 2), ' "') AS DOUBLE) AS v
        FROM e WHERE trim(entry, ' "') <> ''),
kv AS (SELECT snapshot_id, m, k, v FROM (
         SELECT *, row_number() OVER (PARTITION BY snapshot_id, m, k ORDER BY pos DESC) AS rn FROM kv0) x
       WHERE rn = 1)"""


def _legs_cte(source: str, extra: str = "") -> str:
    """Legs of the snapshots in ``source``; ``extra`` lists more source columns to carry."""
    sides = []
    for side in ("long", "short"):
        sides.append(f"""
  SELECT p.snapshot_id{extra}, upper(s.exchange) AS exchange, upper(s.account) AS account, s.snapshot_time,
         p.k AS symbol, '{side}' AS side, p.v AS quantity, n.v AS notional, l.v AS pnl, mk.v AS mark
  FROM kv p JOIN {source} s ON s.snapshot_id = p.snapshot_id
  LEFT JOIN kv n ON n.snapshot_id = p.snapshot_id AND n.m = '{side}_notional' AND n.k = p.k
  LEFT JOIN kv l ON l.snapshot_id = p.snapshot_id AND l.m = '{side}_pnl' AND l.k = p.k
  LEFT JOIN kv mk ON mk.snapshot_id = p.snapshot_id AND mk.m = 'mark_prices' AND mk.k = p.k
  WHERE p.m = '{side}_positions'""")
    return "legs AS (" + "\n  UNION ALL".join(sides) + ")"


NET_COLUMNS_SQL = """
  sum(CASE WHEN side = 'long' THEN abs(coalesce(quantity, 0)) ELSE -abs(coalesce(quantity, 0)) END) AS position,
  sum(CASE WHEN side = 'long' THEN abs(coalesce(notional, 0)) ELSE -abs(coalesce(notional, 0)) END) AS notional,
  sum(coalesce(pnl, 0)) AS pnl, max(mark) AS mark"""


def parse_position_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each snapshot's seven map texts parsed into maps."""
    return ps.parse_position_maps(Tables(spark, data_dir).position_snapshots)


def position_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per snapshot, venue symbol and side."""
    parsed = ps.parse_position_maps(Tables(spark, data_dir).position_snapshots,
                                    ["exchange", "account", "snapshot_time"])
    return ps.position_legs(parsed)


POSITION_LEGS_SQL = f"WITH {_kv_cte('position_snapshots')}, {_legs_cte('position_snapshots')} SELECT * FROM legs"


def net_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net position, notional and P&L per snapshot time, account and symbol."""
    return ps.net_positions(Tables(spark, data_dir).position_snapshots)


NET_POSITIONS_SQL = f"""
WITH {_kv_cte('position_snapshots')}, {_legs_cte('position_snapshots')}
SELECT snapshot_time, account, symbol, {NET_COLUMNS_SQL}
FROM legs GROUP BY snapshot_time, account, symbol HAVING abs(position) >= 1e-6"""


def first_position_snapshot(spark: SparkSession, data_dir: str, cutoffs: Cutoffs | None = None) -> DataFrame:
    """Earliest snapshot per account in each cut-off's window (ties kept)."""
    snaps = Tables(spark, data_dir).position_snapshots
    return ps.first_snapshot(spark, snaps, cutoffs or close_cutoffs()).select(
        "cutoff", "snapshot_id", "account", "exchange", "snapshot_time")


FIRST_POSITION_SNAPSHOT_SQL = f"""
WITH {CLOSE_CUTOFFS_CTE},
w AS (SELECT c.cutoff, s.snapshot_id, s.account, s.exchange, s.snapshot_time,
             min(s.snapshot_time) OVER (PARTITION BY c.cutoff, s.account) AS first_time
      FROM position_snapshots s JOIN cut c
        ON s.snapshot_time BETWEEN c.cutoff - INTERVAL 5 MINUTE AND c.cutoff + INTERVAL 10 MINUTE)
SELECT cutoff, snapshot_id, account, exchange, snapshot_time FROM w WHERE snapshot_time = first_time"""


def _open_positions_sql(cutoffs_cte: str) -> str:
    return f"""
WITH {cutoffs_cte},
w AS (SELECT c.cutoff, s.*, min(s.snapshot_time) OVER (PARTITION BY c.cutoff, upper(s.account)) AS first_time
      FROM position_snapshots s JOIN cut c
        ON s.snapshot_time BETWEEN c.cutoff - INTERVAL 5 MINUTE AND c.cutoff + INTERVAL 10 MINUTE),
f AS (SELECT * EXCLUDE (first_time) FROM w WHERE snapshot_time = first_time),
{_kv_cte('position_snapshots')}, {_legs_cte('f', ', s.cutoff')},
net AS (SELECT cutoff, account, symbol AS instrument, max(exchange) AS exchange, {NET_COLUMNS_SQL}
        FROM legs GROUP BY cutoff, account, symbol HAVING abs(position) >= 1e-6),
j AS (SELECT n.*, i.instrument_id, i.symbol AS house_symbol, i.instrument_type, i.expiration_time, i.is_linear,
             CASE WHEN i.is_linear THEN i.currency_position ELSE i.currency_settlement END AS underlying,
             row_number() OVER (PARTITION BY n.cutoff, n.account, n.instrument ORDER BY i.instrument_id) AS rn
      FROM net n LEFT JOIN instruments i
        ON i.endpoint = n.exchange AND i.venue_symbol = n.instrument AND i.instrument_type IN ('swap', 'future')
       AND i.symbol IS NOT NULL AND i.expiration_time >= n.cutoff),
book AS (SELECT cutoff, exchange, account, instrument, position, notional, mark AS mark_price, pnl AS unrealized_pnl,
                house_symbol, instrument_type, expiration_time, is_linear, underlying FROM j WHERE rn = 1)"""


OPEN_POSITIONS_CTE = _open_positions_sql(CLOSE_CUTOFFS_CTE)


def _open_book(spark: SparkSession, t: Tables, cutoffs: Cutoffs | None = None) -> DataFrame:
    return ps.open_positions(spark, t.position_snapshots, t.instruments, cutoffs or close_cutoffs())


def open_positions_report(spark: SparkSession, data_dir: str, cutoffs: Cutoffs | None = None) -> DataFrame:
    """Net derivative positions per cut-off, account and contract with attributes."""
    return _open_book(spark, Tables(spark, data_dir), cutoffs)


OPEN_POSITIONS_REPORT_SQL = OPEN_POSITIONS_CTE + "\nSELECT * FROM book"


def multi_date_open_positions_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The open-positions report for every full UTC hour of the quarter, in one job."""
    return _open_book(spark, Tables(spark, data_dir), hourly_cutoffs(START, END))


MULTI_DATE_OPEN_POSITIONS_HISTORY_SQL = _open_positions_sql(HOURLY_CUTOFFS_CTE) + "\nSELECT * FROM book"


def instrument_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean mark and total unrealized P&L per cut-off and instrument."""
    return ps.instrument_marks(open_positions_report(spark, data_dir))


INSTRUMENT_MARKS_SQL = OPEN_POSITIONS_CTE + """
SELECT cutoff, instrument, avg(mark_price) AS mean_mark, sum(unrealized_pnl) AS total_pnl, count(*) AS accounts
FROM book GROUP BY cutoff, instrument"""


def account_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notional and position per cut-off, exchange, account and instrument."""
    return ps.account_exposure(open_positions_report(spark, data_dir))


ACCOUNT_EXPOSURE_SQL = OPEN_POSITIONS_CTE + """
SELECT cutoff, exchange, account, instrument, sum(notional) AS notional, sum(position) AS position
FROM book GROUP BY cutoff, exchange, account, instrument"""


def book_reference_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last-trade prints over the look-back for the held contracts."""
    t = Tables(spark, data_dir)
    return ps.book_reference_rates(spark, _open_book(spark, t), t.ticks, close_cutoffs())


BOOK_REFERENCE_RATES_SQL = OPEN_POSITIONS_CTE + """,
held AS (SELECT DISTINCT cutoff, house_symbol AS symbol FROM book WHERE house_symbol IS NOT NULL)
SELECT DISTINCT h.cutoff, upper(t.symbol) AS symbol, t.tick_id, t.ts, t.price
FROM ticks t JOIN held h ON upper(t.symbol) = h.symbol
 AND t.ts BETWEEN h.cutoff - INTERVAL 2 DAY AND h.cutoff
WHERE t.kind = 'last'"""


def position_mark_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mark of every held contract against its latest reference rate."""
    t = Tables(spark, data_dir)
    return ps.mark_check(spark, _open_book(spark, t), t.ticks, close_cutoffs())


POSITION_MARK_CHECK_SQL = OPEN_POSITIONS_CTE + """,
m AS (SELECT cutoff, instrument, min(house_symbol) AS house_symbol, avg(mark_price) AS mean_mark,
             sum(abs(notional)) AS exposure FROM book GROUP BY cutoff, instrument),
r AS (SELECT m.cutoff, m.instrument, t.price, t.ts,
             row_number() OVER (PARTITION BY m.cutoff, m.instrument ORDER BY t.ts DESC, t.tick_id DESC) AS rn
      FROM m JOIN ticks t ON t.kind = 'last' AND t.price > 0 AND upper(t.symbol) = upper(m.house_symbol)
       AND t.ts BETWEEN m.cutoff - INTERVAL 2 DAY AND m.cutoff)
SELECT m.cutoff, m.instrument, m.house_symbol, m.mean_mark, m.exposure, r.price AS reference_rate, r.ts AS rate_ts,
       m.mean_mark / r.price - 1 AS deviation
FROM m LEFT JOIN r ON r.cutoff = m.cutoff AND r.instrument = m.instrument AND r.rn = 1"""


def active_contracts(spark: SparkSession, data_dir: str, cutoffs: Cutoffs | None = None) -> DataFrame:
    """Swaps and futures alive at each cut-off with their underlying."""
    return ps.active_contracts(spark, Tables(spark, data_dir).instruments, cutoffs or close_cutoffs())


ACTIVE_CONTRACTS_SQL = f"""
WITH {CLOSE_CUTOFFS_CTE}
SELECT c.cutoff, i.instrument_id, i.endpoint, i.venue_symbol, i.symbol AS house_symbol, i.instrument_type,
       i.expiration_time, i.is_linear,
       upper(CASE WHEN i.is_linear THEN i.currency_position ELSE i.currency_settlement END) AS underlying
FROM instruments i JOIN cut c ON i.expiration_time >= c.cutoff
WHERE i.instrument_type IN ('swap', 'future') AND i.symbol IS NOT NULL"""


def spot_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instruments with a house symbol that are neither swaps nor futures."""
    inst = Tables(spark, data_dir).instruments
    return inst.where(F.col("symbol").isNotNull() & ~F.col("instrument_type").isin("swap", "future")).select(
        "instrument_id", "endpoint", "venue_symbol", F.col("symbol").alias("house_symbol"), "currency_position",
        "currency_quote", "is_active")


SPOT_CONTRACTS_SQL = """
SELECT instrument_id, endpoint, venue_symbol, symbol AS house_symbol, currency_position, currency_quote, is_active
FROM instruments WHERE symbol IS NOT NULL AND instrument_type NOT IN ('swap', 'future')"""


def instrument_details(spark: SparkSession, data_dir: str, house_symbols=None, exchanges=None,
                       instrument_types=None) -> DataFrame:
    """Active instrument details for chosen symbols, exchanges and types."""
    inst = Tables(spark, data_dir).instruments.where(F.col("is_active"))
    for col, values in (("symbol", house_symbols), ("exchange", exchanges), ("instrument_type", instrument_types)):
        if values is not None:
            inst = inst.where(F.col(col).isin(list(values)))
    return inst.select(
        "instrument_id", F.col("symbol").alias("house_symbol"), "exchange", "instrument_type", "expiration_time",
        "contract_size", "tick_size",
        F.upper(F.when(F.col("is_linear"), F.col("currency_position"))
                .otherwise(F.col("currency_settlement"))).alias("underlying"))


INSTRUMENT_DETAILS_SQL = """
SELECT instrument_id, symbol AS house_symbol, exchange, instrument_type, expiration_time, contract_size, tick_size,
       upper(CASE WHEN is_linear THEN currency_position ELSE currency_settlement END) AS underlying
FROM instruments WHERE is_active"""


def futures_position_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Futures positions per date, moving back up to six days when none settle."""
    t = Tables(spark, data_dir)
    return futures.futures_positions(spark, t.futures_fills, t.daily_marks, t.instruments, START, END)


FUTURES_COMMON_CTE = """
st AS (SELECT symbol, as_of, price FROM (
         SELECT *, row_number() OVER (PARTITION BY symbol, as_of ORDER BY mark_id DESC) AS rn
         FROM daily_marks WHERE source = 'settlement') x WHERE rn = 1),
inst AS (SELECT symbol, expiration_time FROM (
           SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY instrument_id) AS rn
           FROM instruments WHERE symbol IS NOT NULL) x WHERE rn = 1),
fx AS (SELECT *, CASE WHEN upper(side) = 'S' THEN -quantity ELSE quantity END AS sq FROM futures_fills)"""

SIZE_SQL = "CASE WHEN starts_with(symbol, 'ETH') THEN 50 WHEN starts_with(symbol, 'BTC') THEN 5 ELSE 1 END"

FUTURES_POSITION_REPORT_SQL = f"""
WITH {FUTURES_COMMON_CTE},
days AS (SELECT CAST(d AS DATE) AS d FROM range(DATE '2026-01-01', DATE '2026-04-01', INTERVAL 1 DAY) t(d)),
req AS (SELECT days.d AS as_of, k.k,
               timezone('America/Chicago', CAST(days.d AS TIMESTAMP) + INTERVAL 16 HOUR) - to_days(CAST(k.k AS INTEGER))
                 AS cutoff,
               CAST(days.d - CAST(k.k AS INTEGER) AS DATE) AS settle_date
        FROM days CROSS JOIN range(0, 7) k(k)),
pos AS (SELECT r.as_of, r.k, r.cutoff, r.settle_date, f.account, f.symbol, CAST(sum(f.sq) AS BIGINT) AS position,
               sum(CAST(f.sq AS DOUBLE) * f.price) AS cost, max(f.ts) AS last_fill
        FROM req r JOIN fx f ON f.ts <= r.cutoff
        GROUP BY r.as_of, r.k, r.cutoff, r.settle_date, f.account, f.symbol HAVING sum(f.sq) <> 0),
cand AS (SELECT p.*, st.price AS settle_price, inst.expiration_time FROM pos p
         JOIN st ON st.symbol = p.symbol AND st.as_of = p.settle_date JOIN inst ON inst.symbol = p.symbol),
best AS (SELECT as_of, min(k) AS k FROM cand GROUP BY as_of)
SELECT c.as_of, c.cutoff, c.account, c.symbol, c.position, c.settle_price,
       c.position * c.settle_price * {SIZE_SQL} AS notional,
       (c.position * c.settle_price - c.cost) * {SIZE_SQL} AS unrealized_pnl,
       c.cost * {SIZE_SQL} AS entry_cost, c.last_fill, c.expiration_time, left(c.symbol, 3) AS underlying
FROM cand c JOIN best b ON b.as_of = c.as_of AND b.k = c.k"""


def futures_gross_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Futures positions at each strict cut-off with long and short quantity."""
    t = Tables(spark, data_dir)
    return futures.futures_gross_positions(spark, t.futures_fills, t.daily_marks, t.instruments, START, END)


FUTURES_GROSS_POSITIONS_SQL = f"""
WITH {FUTURES_COMMON_CTE},
req AS (SELECT CAST(d AS DATE) AS as_of, timezone('America/Chicago', CAST(d AS TIMESTAMP) + INTERVAL 16 HOUR) AS cutoff
        FROM range(DATE '2026-01-01', DATE '2026-04-01', INTERVAL 1 DAY) t(d)),
pos AS (SELECT r.as_of, r.cutoff, f.account, f.symbol, CAST(sum(f.sq) AS BIGINT) AS position,
               CAST(sum(CASE WHEN upper(f.side) = 'S' THEN 0 ELSE f.quantity END) AS BIGINT) AS long_qty,
               CAST(sum(CASE WHEN upper(f.side) = 'S' THEN f.quantity ELSE 0 END) AS BIGINT) AS short_qty,
               sum(CAST(f.sq AS DOUBLE) * f.price) AS cost
        FROM req r JOIN fx f ON f.ts < r.cutoff GROUP BY r.as_of, r.cutoff, f.account, f.symbol)
SELECT p.as_of, p.account, p.symbol, p.position, p.long_qty, p.short_qty, st.price AS settle_price,
       p.position * st.price * {SIZE_SQL.replace('symbol', 'p.symbol')} AS notional,
       (p.position * st.price - p.cost) * {SIZE_SQL.replace('symbol', 'p.symbol')} AS unrealized_pnl,
       p.cost * {SIZE_SQL.replace('symbol', 'p.symbol')} AS entry_cost
FROM pos p JOIN st ON st.symbol = p.symbol AND st.as_of = p.as_of
WHERE EXISTS (SELECT 1 FROM instruments i WHERE i.symbol = p.symbol AND i.expiration_time >= p.cutoff)"""


def futures_net_quantity(spark: SparkSession, data_dir: str, cutoffs: Cutoffs | None = None) -> DataFrame:
    """Net futures quantity per account and symbol at each cut-off."""
    return futures.futures_net_quantity(spark, Tables(spark, data_dir).futures_fills, cutoffs or close_cutoffs())


FUTURES_NET_QUANTITY_SQL = f"""
WITH {CLOSE_CUTOFFS_CTE}
SELECT c.cutoff, f.account, upper(f.symbol) AS symbol,
       CAST(sum(CASE WHEN upper(f.side) = 'S' THEN -f.quantity ELSE f.quantity END) AS BIGINT) AS net_quantity
FROM cut c JOIN futures_fills f ON f.ts <= c.cutoff
GROUP BY c.cutoff, f.account, upper(f.symbol)"""
