"""Surrogate keys that increase in arrival order, without a sort or a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def id_above(start: int, order_by: str, lowest: int) -> Column:
    """The key of a row: its distance from the batch's ``lowest`` arrival number, above ``start``."""
    return (F.col(order_by) - F.lit(lowest) + F.lit(start) + F.lit(1)).cast("bigint")


def lowest_of(df: DataFrame, order_by: str) -> int:
    """The least arrival number of a batch (0 when it is empty)."""
    return df.agg(F.min(order_by)).first()[0] or 0


def assign_ids(df: DataFrame, id_col: str, order_by: str, start: int) -> DataFrame:
    """Add ``id_col``: distinct values above ``start`` increasing with ``order_by``.

    ``order_by`` must be unique and non-NULL. Keys have the gaps that it has, so a
    row's key depends on nothing but its own number, and recomputed tasks agree.
    """
    return df.withColumn(id_col, id_above(start, order_by, lowest_of(df, order_by)))
