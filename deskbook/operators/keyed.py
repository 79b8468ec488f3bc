"""Keyed table maintenance on immutable files: insert-missing, update, delete and count by key.

Plain Parquet has no row-level update, so each operation returns the new table as a
DataFrame for the caller to write to a new location. Every operation is one join on
the key (anti, semi or left), never a per-row lookup.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def insert_missing(target: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target plus the rows whose key is absent from it (repeats within ``rows`` all pass).

    The target is reduced to the keys in question before they are compared."""
    present = target.select(*keys).join(rows.select(*keys).distinct(), list(keys), "left_semi").distinct()
    new = rows.join(present, list(keys), "left_anti")
    return target.unionByName(new.select(*target.columns))


def update_by_key(target: DataFrame, rows: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Overwrite ``columns`` of target rows whose key matches a row of ``rows`` (one row per key);
    never inserts. A matched NULL is written as NULL."""
    upd = rows.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in columns]).withColumn("_hit", F.lit(True))
    j = target.join(upd, list(keys), "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    out = j.select(*[F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
                     for c in target.columns])
    return out


def delete_by_key(target: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key matches no row of ``rows``."""
    return target.join(rows.select(*keys).distinct(), list(keys), "left_anti")


def count_by_key(target: DataFrame, probes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per distinct probe key, the number of target rows carrying it (0 when none).

    The target is reduced to the probed keys with a semi-join before it is counted."""
    p = probes.select(*keys).distinct()
    counts = target.join(p, list(keys), "left_semi").groupBy(*keys).agg(F.count("*").alias("matches"))
    return p.join(counts, list(keys), "left").select(*keys, F.coalesce("matches", F.lit(0)).cast("long").alias("matches"))
