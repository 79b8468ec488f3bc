"""Yield-curve jobs over a data folder: cash flows, bootstrapped nodes and the monthly rate grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskbook.operators import curves
from deskbook.sources.landed import curve_quotes
from deskbook.sources.tables import Tables


def _quotes(t: Tables) -> DataFrame:
    return curve_quotes(t.landed_lines)


def curve_cashflows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cash flows of the deposit and par-bond quotes of each curve file."""
    return curves.curve_cashflows(_quotes(Tables(spark, data_dir)))


CURVE_CASHFLOWS_SQL = r"""
WITH q AS (
  SELECT regexp_extract(file_path, '^landing/curves/([^/]+)/(\d{8})\.csv$', 1) AS curve_id,
         CAST(strptime(regexp_extract(file_path, '^landing/curves/([^/]+)/(\d{8})\.csv$', 2), '%Y%m%d') AS DATE) AS as_of,
         line_no AS quote_no, trim(split_part(line, ',', 1)) AS kind,
         CAST(trim(split_part(line, ',', 2)) AS DATE) AS maturity,
         TRY_CAST(trim(split_part(line, ',', 3)) AS DOUBLE) AS y
  FROM landed_lines
  WHERE regexp_matches(file_path, '^landing/curves/([^/]+)/(\d{8})\.csv$') AND line_no > 1),
dep AS (
  SELECT curve_id, as_of, quote_no, kind,
         CAST(CASE isodow(maturity) WHEN 6 THEN maturity + 2 WHEN 7 THEN maturity + 1 ELSE maturity END AS DATE) AS pay_date, y
  FROM q WHERE kind = 'Deposit'),
sched AS (
  SELECT curve_id, as_of, quote_no, kind, y, j.j,
         CAST(maturity - to_months(CAST(6 * j.j AS INTEGER)) AS DATE) AS d
  FROM q CROSS JOIN range(0, 400) j(j) WHERE kind = 'Bond'),
bond AS (
  SELECT curve_id, as_of, quote_no, kind, y, j,
         CAST(CASE isodow(d) WHEN 6 THEN d + 2 WHEN 7 THEN d + 1 ELSE d END AS DATE) AS pay_date
  FROM sched WHERE d > as_of)
SELECT curve_id, as_of, quote_no, kind, pay_date, 100 * (1 + y * (pay_date - as_of) / 360.0) AS amount FROM dep
UNION ALL
SELECT curve_id, as_of, quote_no, kind, pay_date,
       100 * y * (pay_date - coalesce(lag(pay_date) OVER (PARTITION BY curve_id, as_of, quote_no ORDER BY pay_date), as_of))
         / 360.0 + CASE WHEN j = 0 THEN 100 ELSE 0 END AS amount
FROM bond"""


def _nodes(t: Tables) -> DataFrame:
    quotes = _quotes(t)
    return curves.bootstrap_curves(curves.curve_cashflows(quotes), quotes)


def bootstrap_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-curve nodes per curve and date."""
    return _nodes(Tables(spark, data_dir)).select("curve_id", "as_of", "node_date", "zero_rate")


def curve_fit_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curves that do not reprice their quotes to 100 within 1e-8."""
    return curves.curve_failures(_nodes(Tables(spark, data_dir)))


def spot_rate_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly annually compounded zero rates off each curve."""
    return curves.spot_rate_grid(_nodes(Tables(spark, data_dir)))
