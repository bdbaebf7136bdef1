"""Column expressions over words, shared by the text operators.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text, in order; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def window_hashes(words_: Column, width: int) -> Column:
    """A 64-bit hash of every window of ``width`` words, in order; none for shorter texts."""
    one = lambda i: F.xxhash64(*[F.get(words_, i + j) for j in range(width)])
    return F.when(F.size(words_) >= width, F.transform(F.sequence(F.lit(0), F.size(words_) - width), one)).otherwise(
        F.array().cast("array<bigint>")
    )


def broadcast_if_small(frame: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """``frame`` marked for broadcast if it holds at most ``max_rows`` rows; for tables of a few short columns."""
    return F.broadcast(frame) if frame.count() <= max_rows else frame
