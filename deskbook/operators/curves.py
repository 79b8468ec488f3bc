"""Zero curves from landed deposit and par-bond quotes.

Cash flows are generated with Spark date functions; each (curve, date) is then an
independent group whose node rates are solved one quote at a time with a bracketed
root search. That solver is the one place where Python runs on the data: the groups
are small (one curve file each) and are processed in parallel by ``applyInPandas``.
The monthly rate grid is read off the node arrays with higher-order functions.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

DAY_COUNT = 360.0
FACE = 100.0
TOLERANCE = 1e-8


def following(d) -> F.Column:
    """Following business-day adjustment with Saturday and Sunday as the only holidays."""
    dow = F.dayofweek(d)  # 1 = Sunday, 7 = Saturday
    return F.when(dow == 7, F.date_add(d, 2)).when(dow == 1, F.date_add(d, 1)).otherwise(d)


def curve_cashflows(quotes: DataFrame) -> DataFrame:
    """Cash flows per quote: a deposit pays 100 * (1 + y * days / 360) at its adjusted maturity;
    a par bond (coupon = yield, semi-annual, dates stepped back from maturity) pays
    100 * y * days / 360 per period plus 100 at maturity (Actual/360, Following)."""
    dep = quotes.where(F.col("kind") == "Deposit").select(
        "curve_id", "as_of", "quote_no", "kind", following(F.col("maturity")).alias("pay_date"), "yield")
    dep = dep.select("curve_id", "as_of", "quote_no", "kind", "pay_date",
                     (FACE * (1 + F.col("yield") * F.datediff("pay_date", "as_of") / DAY_COUNT)).alias("amount"))
    periods = F.ceil(F.months_between("maturity", "as_of") / 6).cast("int") + 1
    bonds = (quotes.where(F.col("kind") == "Bond")
             .select("curve_id", "as_of", "quote_no", "kind", "maturity", "yield",
                     F.explode(F.sequence(F.lit(0), F.greatest(periods, F.lit(0)))).alias("j"))
             .withColumn("_d", F.add_months("maturity", -6 * F.col("j")))
             .where(F.col("_d") > F.col("as_of"))
             .withColumn("pay_date", following(F.col("_d"))))
    w = Window.partitionBy("curve_id", "as_of", "quote_no").orderBy("pay_date")
    prev = F.coalesce(F.lag("pay_date").over(w), F.col("as_of"))
    bonds = bonds.select("curve_id", "as_of", "quote_no", "kind", "pay_date",
                         (FACE * F.col("yield") * F.datediff("pay_date", prev) / DAY_COUNT
                          + F.when(F.col("j") == 0, F.lit(FACE)).otherwise(F.lit(0.0))).alias("amount"))
    return dep.unionByName(bonds)


NODE_SCHEMA = "curve_id string, as_of date, node_date date, zero_rate double, max_error double"


def _interp(t: np.ndarray, nt: list[float], nz: list[float]) -> np.ndarray:
    return np.interp(t, np.asarray(nt), np.asarray(nz))  # flat beyond both ends


def _pv(times, amounts, nt, nz) -> float:
    z = _interp(times, nt, nz)
    return float(np.sum(amounts * np.exp(-z * times)))


def _solve_group(pdf: pd.DataFrame) -> pd.DataFrame:
    """Bootstrap one curve: node t = 0 at the first deposit's yield, then one node per quote
    at its last pay date, each solved so that the quote's flows discount to 100."""
    curve_id, as_of = pdf["curve_id"].iloc[0], pdf["as_of"].iloc[0]
    pdf = pdf.assign(t=pdf["days"] / DAY_COUNT)
    deposits = pdf[pdf["kind"] == "Deposit"]
    first = deposits.sort_values("quote_no").iloc[0] if len(deposits) else pdf.sort_values("quote_no").iloc[0]
    nt, nz = [0.0], [float(first["yield"])]
    nd = [as_of]
    quotes = []
    for q, g in pdf.groupby("quote_no"):
        g = g.sort_values("t")
        quotes.append((float(g["t"].iloc[-1]), g["pay_date"].iloc[-1], g["t"].to_numpy(float), g["amount"].to_numpy(float)))
    quotes.sort(key=lambda x: x[0])
    for last_t, last_date, times, amounts in quotes:
        if last_t <= nt[-1]:
            continue

        def f(z: float) -> float:
            return _pv(times, amounts, nt + [last_t], nz + [z]) - FACE

        lo, hi = -1.0, 1.0
        flo = f(lo)
        for _ in range(200):
            mid = 0.5 * (lo + hi)
            fm = f(mid)
            if (fm > 0) == (flo > 0):
                lo, flo = mid, fm
            else:
                hi = mid
            if hi - lo < 1e-15:
                break
        nt.append(last_t)
        nz.append(0.5 * (lo + hi))
        nd.append(last_date)
    err = max((abs(_pv(times, amounts, nt, nz) - FACE) for _, _, times, amounts in quotes), default=0.0)
    return pd.DataFrame({"curve_id": curve_id, "as_of": as_of, "node_date": nd, "zero_rate": nz,
                         "max_error": err})


def bootstrap_curves(cashflows: DataFrame, quotes: DataFrame) -> DataFrame:
    """Node dates and zero rates per (curve_id, as_of), with the largest repricing error of
    the curve's quotes (``max_error``)."""
    flows = cashflows.join(quotes.select("curve_id", "as_of", "quote_no", "yield"), ["curve_id", "as_of", "quote_no"])
    flows = flows.withColumn("days", F.datediff("pay_date", "as_of"))
    return flows.groupBy("curve_id", "as_of").applyInPandas(_solve_group, NODE_SCHEMA)


def curve_failures(nodes: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Curves whose quotes do not reprice to 100 within the tolerance."""
    return nodes.where(F.col("max_error") > tolerance).select("curve_id", "as_of", "max_error").distinct()


def spot_rate_grid(nodes: DataFrame, months: int = 360) -> DataFrame:
    """Annually compounded zero rate for month 0..months after each curve date: z read off the
    curve by linear interpolation in t = days / 360 (flat beyond the nodes), rate = e^z - 1.

    Each curve's nodes (one per quote) are packed into a sorted array so every grid point
    is computed from its own row without a join."""
    packed = nodes.groupBy("curve_id", "as_of").agg(F.array_sort(F.collect_list(F.struct(
        (F.datediff("node_date", "as_of") / DAY_COUNT).alias("t"), F.col("zero_rate").alias("z")))).alias("n"))
    grid = packed.select("curve_id", "as_of", "n", F.explode(F.sequence(F.lit(0), F.lit(months))).alias("month"))
    grid = grid.withColumn("t", F.datediff(F.add_months("as_of", F.col("month")), "as_of") / DAY_COUNT)
    idx = F.size(F.filter("n", lambda x: x["t"] <= F.col("t")))
    size = F.size("n")
    left, right = F.element_at("n", F.greatest(idx, F.lit(1))), F.element_at("n", F.least(idx + 1, size))
    frac = F.try_divide(F.col("t") - left["t"], right["t"] - left["t"])
    z = (F.when(idx == 0, F.element_at("n", 1)["z"])
         .when(idx >= size, F.element_at("n", -1)["z"])
         .otherwise(left["z"] + F.coalesce(frac, F.lit(0.0)) * (right["z"] - left["z"])))
    return grid.select("curve_id", "as_of", F.col("month").cast("int").alias("month"), (F.exp(z) - 1).alias("rate"))

