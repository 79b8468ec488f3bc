"""Shared fixtures: one local Spark session and a DuckDB comparison helper.

Tests read the desk's tables from the folder named by TEST_DATA_DIR, which holds
the sf0.001, sf0.01 and sf0.1 sub-folders and the small ``odd`` copy.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from deskbook.session import build_session
from deskbook.sources.tables import SCHEMAS


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str = "sf0.001") -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="deskbook-tests-")
    session = build_session("local[4]", 4, "deskbook-tests",
                            {"spark.checkpoint.dir": scratch, "spark.sql.warehouse.dir": scratch + "/wh",
                             "spark.driver.memory": "4g"})
    yield session
    session.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]").astype("int64").where(s.notna(), None)
        elif s.dtype == object:
            out[c] = s.map(_scalar)
    return out


def _scalar(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_scalar(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _scalar(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (v - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
    if isinstance(v, dt.date):
        return (v - dt.date(1970, 1, 1)).days * 86_400_000_000
    if type(v).__name__ == "Decimal":
        return float(v)
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    norm = _normalise(df)
    rows = []
    for rec in norm.itertuples(index=False, name=None):
        rows.append(tuple(_scalar(v) for v in rec))
    return rows


def _close(a, b, tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) \
            and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 4)) if isinstance(v, float) else repr(v)) for v in row)


def assert_same_rows(spark_df, expected: pd.DataFrame, tol: float = 1e-6):
    """Spark result equals the expected rows as a multiset (columns by position)."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    g, e = sorted(rows_of(got), key=_key), sorted(rows_of(expected), key=_key)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    for i, (x, y) in enumerate(zip(g, e)):
        assert all(_close(a, b, tol) for a, b in zip(x, y)), f"row {i}: {x} != {y}"


def assert_matches_sql(spark_df, sql: str, folder: str, tol: float = 1e-6):
    expected = duck(folder).execute(sql).df()
    expected.columns = list(spark_df.columns)
    assert_same_rows(spark_df, expected, tol)
