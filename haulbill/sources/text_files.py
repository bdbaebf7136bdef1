"""Exact text in CSV files.

A line break inside a quoted value would keep Spark from splitting a file, and
breaks the row when it does. So line breaks are written as ``\\n`` and ``\\r``,
and a backslash as two. NULL is written as ``\\N``, which no escaped text equals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

# No trimming, and empty text stays apart from NULL.
CSV_OPTIONS = {
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "nullValue": "\\N",
    "escape": '"',
}


def _escaped(text: Column) -> Column:
    for char, written in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        text = F.replace(text, F.lit(char), F.lit(written))
    return text


def _restored(text: Column) -> Column:
    def breaks(part: Column) -> Column:
        return F.replace(F.replace(part, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r"))

    return F.array_join(F.transform(F.split(text, r"\\\\"), breaks), "\\")


def _text_columns(df: DataFrame, change) -> DataFrame:
    return df.withColumns({f.name: change(F.col(f.name)) for f in df.schema.fields if f.dataType == T.StringType()})


def escape_text(df: DataFrame) -> DataFrame:
    """``df`` with every text column fit for one line of CSV."""
    return _text_columns(df, _escaped)


def restore_text(df: DataFrame) -> DataFrame:
    """Undo :func:`escape_text`."""
    return _text_columns(df, _restored)
