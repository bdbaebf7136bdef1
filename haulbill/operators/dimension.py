"""Joins of fact rows to dimension tables, broadcast only behind a size check.

A dimension is broadcast to every task when it provably holds at most
``max_rows`` rows; the check counts them where they are. A
larger dimension is joined with a shuffle, where adaptive execution may still
pick a broadcast from runtime statistics or split skewed partitions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

# Largest dimension, in rows, that a join broadcasts by default.
BROADCAST_ROW_LIMIT = 1_000_000


def fits_broadcast(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows."""
    return df.count() <= max_rows


def sized(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` with a broadcast hint when it fits, else unchanged."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def fits_all(dims: dict[str, DataFrame], max_rows: int) -> dict[str, bool]:
    """``fits_broadcast`` for several dimensions at once, in a single job."""
    if not dims:
        return {}
    parts = [
        df.groupBy().count().select(F.lit(name).alias("name"), F.col("count"))
        for name, df in dims.items()
    ]
    counts = {r["name"]: r["count"] for r in reduce(DataFrame.unionByName, parts).collect()}
    return {name: counts[name] <= max_rows for name in dims}


def hinted(dims: dict[str, DataFrame], max_rows: int) -> dict[str, DataFrame]:
    """Each dimension with a broadcast hint when it fits, checked in one job."""
    fits = fits_all(dims, max_rows)
    return {name: F.broadcast(df) if fits[name] else df for name, df in dims.items()}
