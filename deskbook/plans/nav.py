"""NAV jobs over a data folder: marks, valuation, statement lines and the daily statement.

Each job takes ``(spark, data_dir)`` and returns a lazy DataFrame. The SQL constants
beside them state the same results in DuckDB SQL over the source tables and are
used by the tests as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskbook.functions.columns import endpoint_from_account as endpoint_expr
from deskbook.operators import marks as mk
from deskbook.operators import nav
from deskbook.plans.sqlparts import (ACCOUNT_DIM_CTE, ASSETS_LOANS_CTE, ENDPOINT_FROM_ACCOUNT_EXPR,
                                     MERGED_MARKS_CTE, NONZERO_CTE, VALUED_CTE)
from deskbook.plans.feeds import BROKER_CASH_CTE
from deskbook.sources.freshness import book_days
from deskbook.sources.landed import broker_cash_by_day as broker_cash_rows
from deskbook.sources.tables import Tables

# Default terms of the managed book's loan: (book, token, principal, rate, basis, start, paid).
DEFAULT_LOAN_TERMS = (("MANAGED", "BTC", 100.0, 0.073, 365, "2026-01-01", 0.0),)
# Default manual collateral schedule: (account, amount, valid_from, valid_to).
DEFAULT_MANUAL_SCHEDULE = (("MANUAL-COLLATERAL", "0", "2026-01-01", None),)


def _marks(spark: SparkSession, t: Tables) -> DataFrame:
    return mk.merged_marks(spark, t.daily_marks)


def primary_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily closes with a token name (blocklisted names removed)."""
    return mk.primary_marks(Tables(spark, data_dir).daily_marks)


PRIMARY_MARKS_SQL = """
SELECT as_of, symbol, name, price, mark_id FROM daily_marks
WHERE source = 'close' AND name IS NOT NULL"""


def merged_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One USD mark per date and currency: close first, then fallback."""
    return _marks(spark, Tables(spark, data_dir))


MERGED_MARKS_SQL = f"WITH {MERGED_MARKS_CTE} SELECT as_of, currency, mark, source FROM merged"


def mark_to_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every end-of-day balance valued at the day's mark; unpriced currencies are worth 0."""
    t = Tables(spark, data_dir)
    return mk.valued_balances(spark, t.eod_balances, t.daily_marks).select(
        "balance_id", "as_of", "account", "currency", "balance_type", "balance", "mark", "is_priced", "notional")


MARK_TO_MARKET_SQL = f"""
WITH {MERGED_MARKS_CTE}, {VALUED_CTE}
SELECT balance_id, as_of, account, currency, balance_type, balance, mark, is_priced, notional FROM valued"""


def canonical_names(spark: SparkSession, data_dir: str, account_aliases=(), currency_aliases=()) -> DataFrame:
    """Balances with account and currency names replaced by their canonical names."""
    t = Tables(spark, data_dir)
    return mk.canonical_names(spark, t.eod_balances, account_aliases, currency_aliases).select(
        "balance_id", "account", "currency")


CANONICAL_NAMES_SQL = "SELECT balance_id, account, upper(trim(currency)) AS currency FROM eod_balances"


def endpoint_from_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's venue code derived from its name, and whether it matches the stored venue."""
    acc = Tables(spark, data_dir).accounts
    derived = endpoint_expr("account")
    return acc.select("account_id", "account", derived.alias("derived_endpoint"),
                      F.coalesce(derived == F.trim("endpoint"), F.lit(False)).alias("matches"))


ENDPOINT_FROM_ACCOUNT_SQL = f"""
SELECT account_id, account, {ENDPOINT_FROM_ACCOUNT_EXPR} AS derived_endpoint,
       coalesce({ENDPOINT_FROM_ACCOUNT_EXPR} = trim(endpoint), false) AS matches
FROM accounts"""


def nonzero_eod_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero balances with canonical currency and the account type as source."""
    t = Tables(spark, data_dir)
    return nav.nonzero_eod_balances(t.eod_balances, t.accounts).drop("seconds_from_midnight")


NONZERO_EOD_BALANCES_SQL = f"""
WITH {ACCOUNT_DIM_CTE}, {NONZERO_CTE}
SELECT balance_id, as_of, account, endpoint, currency, balance_type, balance, captured_at, source FROM nz"""


def _assets_loans(spark: SparkSession, t: Tables):
    marks = _marks(spark, t)
    return (nav.valued_assets(t.eod_balances, t.accounts, marks),
            nav.valued_loans(t.eod_balances, t.accounts, marks), marks)


def valued_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Asset balances in scope, valued in USD, custody rows consolidated."""
    return _assets_loans(spark, Tables(spark, data_dir))[0]


VALUED_ASSETS_SQL = f"""
WITH {MERGED_MARKS_CTE}, {ACCOUNT_DIM_CTE}, {NONZERO_CTE}, {ASSETS_LOANS_CTE}
SELECT * FROM assets"""


def valued_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin-loan balances of loan-scope accounts valued in USD."""
    return _assets_loans(spark, Tables(spark, data_dir))[1].select(
        "balance_id", "as_of", "account", "currency", "balance", "mark", "notional")


VALUED_LOANS_SQL = f"""
WITH {MERGED_MARKS_CTE}, {ACCOUNT_DIM_CTE}, {NONZERO_CTE}, {ASSETS_LOANS_CTE}
SELECT balance_id, as_of, account, currency, balance, mark, notional FROM loans"""


def bank_cash(spark: SparkSession, data_dir: str, anchor_bank: str = "BNKA") -> DataFrame:
    """Bank cash lines per date, plus the anchor bank's USD and EUR lines."""
    t = Tables(spark, data_dir)
    return nav.bank_cash(t.eod_balances, t.accounts, _marks(spark, t), anchor_bank)


BANK_CASH_SQL = f"""
WITH {MERGED_MARKS_CTE}, {ACCOUNT_DIM_CTE},
rows AS (
  SELECT e.as_of, trim(a.endpoint) AS bank, upper(trim(e.currency)) AS currency, e.balance
  FROM eod_balances e JOIN acc a ON a.account = e.account AND a.account_type = 'Bank')
SELECT as_of, 'BANK ' || bank AS line, CAST(sum(balance) AS DOUBLE) AS amount FROM rows GROUP BY as_of, bank
UNION ALL
SELECT r.as_of, r.currency AS line,
       CASE WHEN r.currency = 'EUR' THEN CAST(sum(r.balance) AS DOUBLE) * coalesce(max(m.mark), 0.0)
            ELSE CAST(sum(r.balance) AS DOUBLE) END AS amount
FROM rows r LEFT JOIN merged m ON m.as_of = r.as_of AND m.currency = 'EUR' AND r.currency = 'EUR'
WHERE r.bank = 'BNKA' AND r.currency IN ('USD', 'EUR')
GROUP BY r.as_of, r.currency"""


def _statement_lines(spark: SparkSession, t: Tables) -> DataFrame:
    assets, loans, _ = _assets_loans(spark, t)
    return nav.statement_lines(assets, loans, t.accounts, t.eod_balances.select("as_of"))


def statement_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notional per statement line and date, every line on every date."""
    return _statement_lines(spark, Tables(spark, data_dir))


STATEMENT_LINES_CTE = f"""
{MERGED_MARKS_CTE}, {ACCOUNT_DIM_CTE}, {NONZERO_CTE}, {ASSETS_LOANS_CTE},
line_order_dim AS (
  SELECT statement_line AS line, min(line_order) AS line_order FROM acc
  WHERE statement_line IS NOT NULL GROUP BY statement_line),
line_dim AS (
  SELECT x.section, x.line, o.line_order FROM (
    SELECT DISTINCT 'assets' AS section, statement_line AS line FROM acc
    WHERE statement_line IS NOT NULL AND scope IN ('asset', 'both')
    UNION
    SELECT DISTINCT 'loans', statement_line FROM acc
    WHERE statement_line IS NOT NULL AND scope IN ('loan', 'both')) x
  JOIN line_order_dim o ON o.line = x.line),
amounts AS (
  SELECT r.as_of, r.section, a.statement_line AS line, sum(r.notional) AS amount FROM (
    SELECT as_of, account, notional, 'assets' AS section FROM assets
    UNION ALL SELECT as_of, account, notional, 'loans' FROM loans) r
  JOIN acc a ON a.account = r.account AND a.statement_line IS NOT NULL
  GROUP BY r.as_of, r.section, a.statement_line),
lines AS (
  SELECT d.as_of, l.section, l.line, l.line_order, coalesce(am.amount, 0.0) AS amount
  FROM (SELECT DISTINCT as_of FROM eod_balances) d CROSS JOIN line_dim l
  LEFT JOIN amounts am ON am.as_of = d.as_of AND am.section = l.section AND am.line = l.line)"""

STATEMENT_LINES_SQL = f"WITH {STATEMENT_LINES_CTE} SELECT * FROM lines"


def _statement(spark: SparkSession, t: Tables) -> DataFrame:
    return nav.nav_statement(_statement_lines(spark, t), t.accounts)


def daily_nav_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily NAV statement with section totals, previous day and change."""
    return _statement(spark, Tables(spark, data_dir))


STATEMENT_CTE = f"""
{STATEMENT_LINES_CTE},
body AS (
  SELECT as_of, section, line, amount FROM lines
  UNION ALL
  SELECT as_of, 'totals', 'TOTAL ASSETS', sum(CASE WHEN section = 'assets' THEN amount ELSE 0 END) FROM lines GROUP BY as_of
  UNION ALL
  SELECT as_of, 'totals', 'TOTAL LOANS', sum(CASE WHEN section = 'loans' THEN amount ELSE 0 END) FROM lines GROUP BY as_of
  UNION ALL
  SELECT as_of, 'totals', 'NET ASSETS', sum(CASE WHEN section = 'assets' THEN amount ELSE 0 END)
                                      + sum(CASE WHEN section = 'loans' THEN amount ELSE 0 END) FROM lines GROUP BY as_of),
ord AS (
  SELECT section, line, CAST(row_number() OVER (
           ORDER BY CASE section WHEN 'assets' THEN 0 WHEN 'loans' THEN 1 ELSE 2 END, lo NULLS LAST, line) AS INTEGER) AS line_order
  FROM (SELECT section, line, line_order AS lo FROM line_dim
        UNION ALL SELECT 'totals', 'TOTAL ASSETS', 1 UNION ALL SELECT 'totals', 'TOTAL LOANS', 2
        UNION ALL SELECT 'totals', 'NET ASSETS', 3) x),
statement AS (
  SELECT b.as_of, b.section, b.line, o.line_order, b.amount, p.amount AS previous, b.amount - p.amount AS change
  FROM body b JOIN ord o ON o.section = b.section AND o.line = b.line
  LEFT JOIN body p ON p.section = b.section AND p.line = b.line AND p.as_of = b.as_of - 1)"""

DAILY_NAV_STATEMENT_SQL = f"WITH {STATEMENT_CTE} SELECT * FROM statement"


def nav_day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each statement line today, on the previous calendar day, and the change."""
    return nav.day_over_day(daily_nav_statement(spark, data_dir))


NAV_DAY_OVER_DAY_SQL = f"""
WITH {STATEMENT_CTE}
SELECT as_of, section, line, amount AS today, previous, change FROM statement"""


def unchanged_lines(spark: SparkSession, data_dir: str, exempt=nav.TOTAL_LINES) -> DataFrame:
    """Statement lines that did not move from the previous day (stale-feed check)."""
    return nav.unchanged_lines(nav_day_over_day(spark, data_dir), exempt)


UNCHANGED_LINES_SQL = f"""
WITH {STATEMENT_CTE}
SELECT as_of, section, line, amount AS today FROM statement
WHERE change = 0 AND previous IS NOT NULL AND line NOT IN ('TOTAL ASSETS', 'TOTAL LOANS', 'NET ASSETS')"""


def accrued_interest(spark: SparkSession, data_dir: str, loan_terms=DEFAULT_LOAN_TERMS) -> DataFrame:
    """Interest accrued in tokens on each book's loan per date."""
    return nav.accrued_interest(spark, Tables(spark, data_dir).eod_balances, loan_terms)


ACCRUED_INTEREST_SQL = """
SELECT as_of, 'MANAGED' AS book, 'BTC' AS token,
       CAST((as_of - DATE '2026-01-01') + 1 AS DOUBLE) * 0.073 / 365 * 100.0 - 0.0 AS accrued
FROM (SELECT DISTINCT as_of FROM eod_balances) d WHERE as_of >= DATE '2026-01-01'"""


def manual_adjustments(spark: SparkSession, data_dir: str, schedule=DEFAULT_MANUAL_SCHEDULE) -> DataFrame:
    """Manual collateral per account and date from the schedule."""
    return nav.manual_adjustments(spark, Tables(spark, data_dir).eod_balances, schedule)


MANUAL_ADJUSTMENTS_SQL = """
SELECT as_of, 'MANUAL-COLLATERAL' AS account, CAST(0 AS DECIMAL(38,9)) AS amount
FROM (SELECT DISTINCT as_of FROM eod_balances) d WHERE as_of >= DATE '2026-01-01'"""


def _detail(spark: SparkSession, t: Tables, start="2026-01-01", end="2026-03-31") -> DataFrame:
    assets, loans, marks = _assets_loans(spark, t)
    banks = nav.bank_cash(t.eod_balances, t.accounts, marks)
    broker = broker_cash_rows(t.landed_lines, spark, start, end)
    manual = nav.manual_adjustments(spark, t.eod_balances, DEFAULT_MANUAL_SCHEDULE)
    return nav.balance_detail(assets, loans, banks, broker, manual)


def balance_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valued assets and loans plus synthetic rows for bank cash, broker cash and manual collateral."""
    return _detail(spark, Tables(spark, data_dir))


DETAIL_CTE = f"""
{MERGED_MARKS_CTE}, {ACCOUNT_DIM_CTE}, {NONZERO_CTE}, {ASSETS_LOANS_CTE}, {BROKER_CASH_CTE},
bank_rows AS (
  SELECT e.as_of, trim(a.endpoint) AS bank, upper(trim(e.currency)) AS currency, CAST(sum(e.balance) AS DOUBLE) AS amount
  FROM eod_balances e JOIN acc a ON a.account = e.account AND a.account_type = 'Bank' GROUP BY ALL),
synthetic AS (
  SELECT b.as_of, 'BANK CASH' AS account,
         sum(CASE WHEN bank IS DISTINCT FROM 'BNKA' OR b.currency = 'USD' THEN amount
                  WHEN b.currency = 'EUR' THEN amount * coalesce(m.mark, 0) END) AS balance
  FROM bank_rows b LEFT JOIN merged m ON m.as_of = b.as_of AND m.currency = b.currency GROUP BY b.as_of
  HAVING count(*) FILTER (bank <> 'BNKA' OR b.currency IN ('USD', 'EUR')) > 0
  UNION ALL SELECT as_of, account, total_equity FROM broker
  UNION ALL SELECT as_of, 'MANUAL-COLLATERAL', 0 FROM (SELECT DISTINCT as_of FROM eod_balances) x WHERE as_of >= DATE '2026-01-01'),
first_capture AS (SELECT as_of, min(captured_at) AS captured_at FROM assets GROUP BY as_of),
detail AS (
  SELECT as_of, 'asset' AS side, account, currency, balance_type, captured_at, CAST(balance AS DOUBLE) AS balance,
         mark, notional FROM assets
  UNION ALL
  SELECT as_of, 'loan', account, currency, balance_type, captured_at, CAST(balance AS DOUBLE), mark, notional FROM loans
  UNION ALL
  SELECT s.as_of, 'asset', s.account, 'USD', 'Cash', f.captured_at, s.balance, 1.0, s.balance
  FROM synthetic s LEFT JOIN first_capture f ON f.as_of = s.as_of)"""

BALANCE_DETAIL_SQL = f"WITH {DETAIL_CTE} SELECT * FROM detail"


def classify_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance detail with account type, venue and lookup keys."""
    t = Tables(spark, data_dir)
    return nav.classify_accounts(_detail(spark, t), t.accounts).select(
        "as_of", "account", "currency", "balance_type", "notional", "account_type", "endpoint",
        "key_full", "key_short")


CLASSIFY_ACCOUNTS_SQL = f"""
WITH {DETAIL_CTE},
c AS (
  SELECT d.as_of, d.account, d.currency, d.balance_type, d.notional,
         CASE WHEN a.account_type IS NULL THEN 'UNKNOWN' ELSE a.account_type END AS account_type,
         CASE WHEN a.account_type IS NULL THEN split_part(d.account, '-', 1) ELSE trim(a.endpoint) END AS endpoint
  FROM detail d LEFT JOIN acc a ON a.account = d.account)
SELECT *, account_type || '.' || endpoint || '.' || balance_type || '.' || currency AS key_full,
       account_type || '.' || endpoint AS key_short
FROM c"""


def unmapped_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts with balances that never reach the statement, and why."""
    t = Tables(spark, data_dir)
    return nav.unmapped_accounts(t.eod_balances, t.accounts)


UNMAPPED_ACCOUNTS_SQL = f"""
WITH {ACCOUNT_DIM_CTE}
SELECT s.account,
       CASE WHEN a.account_type IS NULL THEN 'no_mapping' ELSE 'no_line' END AS reason
FROM (SELECT DISTINCT account FROM eod_balances WHERE balance <> 0) s
LEFT JOIN acc a ON a.account = s.account
WHERE a.account_type IS NULL OR a.statement_line IS NULL OR a.scope IS NULL"""


def net_assets_by_endpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net assets per date and venue with the day-over-day change."""
    t = Tables(spark, data_dir)
    return nav.net_assets_by_endpoint(mk.valued_balances(spark, t.eod_balances, t.daily_marks))


NET_ASSETS_BY_ENDPOINT_SQL = f"""
WITH {MERGED_MARKS_CTE}, {VALUED_CTE},
b AS (
  SELECT as_of, {ENDPOINT_FROM_ACCOUNT_EXPR} AS endpoint,
         CASE WHEN balance_type = 'Unrealized' THEN notional ELSE 0 END AS unrealized,
         CASE WHEN balance_type IS DISTINCT FROM 'Unrealized' AND balance < 0 THEN notional ELSE 0 END AS loans,
         CASE WHEN balance_type IS DISTINCT FROM 'Unrealized' AND balance >= 0 THEN notional ELSE 0 END AS assets
  FROM valued WHERE balance <> 0),
g AS (
  SELECT as_of, endpoint, sum(assets) AS assets, sum(loans) AS loans, sum(unrealized) AS unrealized
  FROM b GROUP BY as_of, endpoint)
SELECT g.as_of, g.endpoint, g.assets, g.loans, g.unrealized, g.assets + g.loans + g.unrealized AS net,
       coalesce(p.assets + p.loans + p.unrealized, 0.0) AS previous_net,
       (g.assets + g.loans + g.unrealized) - coalesce(p.assets + p.loans + p.unrealized, 0.0) AS change
FROM g LEFT JOIN g p ON p.endpoint = g.endpoint AND p.as_of = g.as_of - 1"""


def bank_balance_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bank balances valued as 'Cash' balance rows."""
    t = Tables(spark, data_dir)
    return nav.bank_balance_rows(t.eod_balances, t.accounts, _marks(spark, t)).select(
        "balance_id", "as_of", "account", "currency", "balance_type", "balance", "mark", "is_priced", "notional")


BANK_BALANCE_ROWS_SQL = f"""
WITH {MERGED_MARKS_CTE}, {VALUED_CTE}, {ACCOUNT_DIM_CTE}
SELECT balance_id, as_of, account, currency, 'Cash' AS balance_type, balance, mark, is_priced, notional
FROM valued WHERE account IN (SELECT account FROM acc WHERE account_type = 'Bank')"""


def bank_cash_carry_forward(spark: SparkSession, data_dir: str, start=None, end=None,
                            anchor_bank: str = "BNKA", max_days: int | None = None) -> DataFrame:
    """Bank rows for every calendar date, falling back to the latest date the anchor bank reported."""
    t = Tables(spark, data_dir)
    first, last = book_days(t) if start is None or end is None else (start, end)
    return nav.bank_carry_forward(t.eod_balances, t.accounts, start or first, end or last, anchor_bank, max_days)


BANK_CASH_CARRY_FORWARD_SQL = f"""
WITH {ACCOUNT_DIM_CTE},
rows AS (SELECT e.as_of AS source_date, e.account, trim(a.endpoint) AS bank, upper(trim(e.currency)) AS currency,
                e.balance
         FROM eod_balances e JOIN acc a ON a.account = e.account AND a.account_type = 'Bank'),
anchor AS (SELECT DISTINCT source_date FROM rows WHERE bank = 'BNKA'),
days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS as_of FROM (
           SELECT as_of AS d FROM eod_balances UNION ALL SELECT as_of FROM ledger
           UNION ALL SELECT CAST(timezone('America/Chicago', snapshot_time) AS DATE) FROM position_snapshots
           UNION ALL SELECT CAST(timezone('America/Chicago', ts) AS DATE) FROM futures_fills) x),
pick AS (SELECT d.as_of, max(a.source_date) AS source_date FROM days d JOIN anchor a ON a.source_date <= d.as_of
         GROUP BY d.as_of)
SELECT p.as_of, p.source_date, r.account, r.bank, r.currency, r.balance
FROM pick p JOIN rows r ON r.source_date = p.source_date"""


def managed_book_nav(spark: SparkSession, data_dir: str, loan_terms=DEFAULT_LOAN_TERMS) -> DataFrame:
    """NAV of the managed book per date: its members' notionals, total, loan value and net, with change."""
    t = Tables(spark, data_dir)
    assets, loans, marks = _assets_loans(spark, t)
    book, token, principal = loan_terms[0][0], loan_terms[0][1], float(loan_terms[0][2])
    members = nav.managed_book_members(t.book_members, t.eod_balances, t.accounts).where(F.col("book") == book)
    accrued = nav.accrued_interest(spark, t.eod_balances, loan_terms)
    return nav.managed_book_nav(assets, loans, marks, accrued, members, t.eod_balances, book, token, principal)


def managed_book_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which accounts form each managed book on each date."""
    t = Tables(spark, data_dir)
    return nav.managed_book_members(t.book_members, t.eod_balances, t.accounts)


MEMBERS_CTE = """
members AS (
  SELECT d.as_of, b.book, trim(b.account) AS account, min(b.member_order) AS member_order
  FROM (SELECT DISTINCT as_of FROM eod_balances) d
  JOIN book_members b ON b.valid_from <= d.as_of AND (b.valid_to IS NULL OR b.valid_to > d.as_of)
  GROUP BY d.as_of, b.book, trim(b.account))"""

MANAGED_BOOK_MEMBERS_SQL = f"""
WITH {MEMBERS_CTE}
SELECT as_of, book, account, member_order,
       EXISTS (SELECT 1 FROM accounts a WHERE trim(a.account) = members.account) AS is_known
FROM members"""


def _full_statement(spark: SparkSession, t: Tables, start, end, loan_terms=DEFAULT_LOAN_TERMS,
                    schedule=DEFAULT_MANUAL_SCHEDULE, book: str = "MANAGED", anchor_bank: str = "BNKA") -> DataFrame:
    assets, loans, marks = _assets_loans(spark, t)
    members = nav.managed_book_members(t.book_members, t.eod_balances, t.accounts).where(F.col("book") == book)
    banks = nav.bank_cash(t.eod_balances, t.accounts, marks, anchor_bank).where(F.col("line") != f"BANK {anchor_bank}")
    cash = (banks.select("as_of", F.lit("BANK CASH").alias("line"), "amount")
            .unionByName(broker_cash_rows(t.landed_lines, spark, start, end).select(
                "as_of", F.lit("BROKER CASH").alias("line"), F.col("total_equity").alias("amount")))
            .unionByName(nav.manual_adjustments(spark, t.eod_balances, schedule).select(
                "as_of", F.lit("MANUAL COLLATERAL").alias("line"), F.col("amount").cast("double").alias("amount"))))
    token, principal = next((term[1], float(term[2])) for term in loan_terms if term[0] == book)
    owed = (nav.accrued_interest(spark, t.eod_balances, loan_terms).where(F.col("book") == book)
            .join(marks.where(F.col("currency") == token).select("as_of", "mark"), "as_of")
            .select("as_of", ((F.lit(principal) + F.col("accrued")) * F.col("mark")).alias("owed")))
    return nav.full_nav_statement(assets, loans, t.accounts, t.eod_balances, members, cash, owed)


def full_nav_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complete daily net asset value: exchanges, cash, wallets, collateral, loans and the managed book."""
    t = Tables(spark, data_dir)
    return _full_statement(spark, t, *book_days(t))


def balance_rule_trace(spark: SparkSession, data_dir: str, rules=nav.ASSET_RULES, renames: DataFrame | None = None) -> DataFrame:
    """Which rule keeps each asset balance out of the report, if any."""
    t = Tables(spark, data_dir)
    renames = nav.custody_names(t.accounts) if renames is None else renames
    traced = nav.apply_balance_rules(nav.reportable_assets(t.eod_balances, t.accounts), renames, rules)
    return mk.mark_to_market(traced, _marks(spark, t)).select("balance_id", "as_of", "account", "dropped_by", "notional")


BALANCE_RULE_TRACE_SQL = f"""
WITH {MERGED_MARKS_CTE}, {ACCOUNT_DIM_CTE}, {NONZERO_CTE}
SELECT n.balance_id, n.as_of, CASE WHEN a.account_type = 'Custody' THEN coalesce(trim(a.endpoint), n.account) ELSE n.account END AS account,
       CASE WHEN starts_with(n.account, 'ARB-') AND n.balance_type IN ('Margin Loan', 'Unrealized') THEN 1
            WHEN n.balance_type <> 'Unrealized' AND n.balance < 0 THEN 2 END AS dropped_by,
       CAST(n.balance AS DOUBLE) * coalesce(m.mark, 0.0) AS notional
FROM nz n JOIN acc a ON a.account = n.account AND a.scope IN ('asset', 'both')
LEFT JOIN merged m ON m.as_of = n.as_of AND m.currency = n.currency
WHERE n.currency NOT LIKE '%SWAP%' AND coalesce(n.seconds_from_midnight <= 79259, false)"""


def nav_change_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each day's change in net assets came from, per venue and currency."""
    t = Tables(spark, data_dir)
    return nav.change_attribution(mk.valued_balances(spark, t.eod_balances, t.daily_marks), _marks(spark, t))


NAV_CHANGE_ATTRIBUTION_SQL = f"""
WITH {MERGED_MARKS_CTE}, {VALUED_CTE},
h AS (SELECT as_of, {ENDPOINT_FROM_ACCOUNT_EXPR} AS endpoint, currency, CAST(sum(balance) AS DOUBLE) AS q FROM valued GROUP BY ALL),
k AS (SELECT as_of, endpoint, currency FROM h UNION SELECT CAST(as_of + 1 AS DATE), endpoint, currency FROM h),
r AS (SELECT k.*, coalesce(a.q, 0) AS q, coalesce(b.q, 0) AS q0, m.mark AS p, n.mark AS p0
      FROM k LEFT JOIN h a ON a.as_of = k.as_of AND a.endpoint = k.endpoint AND a.currency = k.currency
      LEFT JOIN h b ON b.as_of = k.as_of - 1 AND b.endpoint = k.endpoint AND b.currency = k.currency
      LEFT JOIN merged m ON m.as_of = k.as_of AND m.currency = k.currency
      LEFT JOIN merged n ON n.as_of = k.as_of - 1 AND n.currency = k.currency
      WHERE k.as_of IN (SELECT as_of FROM h) AND k.as_of - 1 IN (SELECT as_of FROM h)),
c AS (SELECT *, q0 * coalesce(p0, 0) AS previous, q * coalesce(p, 0) AS notional FROM r)
SELECT as_of, endpoint, currency, previous, notional, notional - previous AS change,
       CASE WHEN p IS NOT NULL AND p0 IS NOT NULL THEN q0 * (p - p0) ELSE 0 END AS price_effect,
       CASE WHEN p IS NOT NULL AND p0 IS NOT NULL THEN (q - q0) * p ELSE 0 END AS balance_effect,
       CASE WHEN p IS NOT NULL AND p0 IS NOT NULL THEN 0 ELSE notional - previous END AS mark_gap
FROM c"""
