"""Shared pieces of the reference SQL (DuckDB dialect) used to test the jobs.

Each job module keeps, beside the job, one SQL constant per job that states its
result over the source tables registered as views under their own names. These
fragments are the common table expressions those statements share.
"""

# One USD mark per (as_of, currency): closes with a token name first, then fallbacks;
# the smallest mark_id within a source.
MERGED_MARKS_CTE = """
merged AS (
  SELECT as_of, currency, mark, source FROM (
    SELECT as_of, upper(trim(symbol)) AS currency, price AS mark,
           CASE WHEN source = 'close' THEN 'close' ELSE 'fallback' END AS source,
           row_number() OVER (PARTITION BY as_of, upper(trim(symbol))
                              ORDER BY CASE WHEN source = 'close' THEN 0 ELSE 1 END, mark_id) AS rn
    FROM daily_marks
    WHERE (source = 'close' AND name IS NOT NULL) OR source = 'fallback') x
  WHERE rn = 1)"""

# Balances valued at the merged mark (0 when unpriced).
VALUED_CTE = """
valued AS (
  SELECT e.balance_id, e.as_of, e.account, e.endpoint, upper(trim(e.currency)) AS currency,
         e.balance_type, CAST(e.balance AS DECIMAL(38,9)) AS balance, e.captured_at,
         coalesce(m.mark, 0.0) AS mark, m.mark IS NOT NULL AS is_priced,
         CAST(e.balance AS DOUBLE) * coalesce(m.mark, 0.0) AS notional
  FROM eod_balances e
  LEFT JOIN merged m ON m.as_of = e.as_of AND m.currency = upper(trim(e.currency)))"""

# One row per account name, the smallest account_id.
ACCOUNT_DIM_CTE = """
acc AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY account ORDER BY account_id) AS rn FROM accounts) x
  WHERE rn = 1)"""

# Non-zero balances labelled with the account type.
NONZERO_CTE = """
nz AS (
  SELECT e.balance_id, e.as_of, e.account, e.endpoint, upper(trim(e.currency)) AS currency,
         coalesce(e.balance_type, '') AS balance_type, e.balance, e.captured_at,
         e.seconds_from_midnight, coalesce(a.account_type, '') AS source
  FROM eod_balances e LEFT JOIN acc a ON a.account = e.account
  WHERE e.balance <> 0)"""

# Valued asset rows (custody consolidated) and valued loan rows.
ASSETS_LOANS_CTE = """
asset_rows AS (
  SELECT n.*, coalesce(m.mark, 0.0) AS mark, CAST(n.balance AS DOUBLE) * coalesce(m.mark, 0.0) AS notional
  FROM nz n JOIN acc a ON a.account = n.account AND a.scope IN ('asset', 'both')
  LEFT JOIN merged m ON m.as_of = n.as_of AND m.currency = n.currency
  WHERE n.currency NOT LIKE '%SWAP%' AND coalesce(n.seconds_from_midnight <= 79259, false)
    AND n.balance_type <> 'Margin Loan' AND (n.balance >= 0 OR lower(n.balance_type) = 'unrealized')),
assets AS (
  SELECT as_of, account, currency, balance_type, captured_at, CAST(balance AS DECIMAL(38,9)) AS balance,
         mark, notional
  FROM asset_rows WHERE source <> 'Custody'
  UNION ALL
  SELECT as_of, account, currency, balance_type, captured_at, CAST(sum(balance) AS DECIMAL(38,9)),
         max(mark), sum(notional)
  FROM asset_rows WHERE source = 'Custody'
  GROUP BY as_of, account, currency, balance_type, captured_at),
loans AS (
  SELECT n.balance_id, n.as_of, n.account, n.currency, n.balance_type, n.captured_at,
         CAST(n.balance AS DECIMAL(38,9)) AS balance, coalesce(m.mark, 0.0) AS mark,
         CAST(n.balance AS DOUBLE) * coalesce(m.mark, 0.0) AS notional
  FROM nz n JOIN acc a ON a.account = n.account AND a.scope IN ('loan', 'both')
  LEFT JOIN merged m ON m.as_of = n.as_of AND m.currency = n.currency
  WHERE n.currency NOT LIKE '%SWAP%' AND lower(n.balance_type) <> 'unrealized'
    AND n.balance_type = 'Margin Loan' AND n.balance < 0)"""

ENDPOINT_FROM_ACCOUNT_EXPR = (
    "CASE WHEN contains(account, '-') AND split_part(account, '-', 1) = 'LEND' "
    "THEN split_part(account, '-', 2) ELSE split_part(account, '-', 1) END")
