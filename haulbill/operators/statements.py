"""Earning statements: selection, numbered lines, headers and totals.

One job builds the statements of every recipient at once. The rows are priced and
stored once, then cut into sorted ranges. A small table of how many rows of each
statement stand in which range tells where its numbers go on from one range to the
next. So no task needs a whole statement, or even a whole delivery day of one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from haulbill.functions.dates import month_start, period_text
from haulbill.functions.money import fraction, money_total
from haulbill.operators.dimension import BROADCAST_ROW_LIMIT, sized
from haulbill.session import stored

LINE_COLUMNS = [
    "statement_recipient", "line_no", "delivery_date", "ticket_number", "truck", "material",
    "pick_up", "drop_off", "tons", "rate", "fsc_fraction", "subtotal", "fsc_amount",
]
HEADER_COLUMNS = [
    "statement_recipient", "header_name", "period", "line_count", "subtotal_total",
    "fsc_total", "dispatch_fee_total", "final_total",
]


def select_statement(
    st: DataFrame,
    recipient: str | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Rows of one recipient (exact) or all; the date range applies only when both ends are given."""
    rows = st
    if recipient is not None:
        rows = rows.where(F.col("statement_recipient") == F.lit(recipient))
    if start is not None and end is not None:
        rows = rows.where(F.col("statement_date").between(F.lit(start), F.lit(end)))
    return rows


def number_lines(rows: DataFrame, key: str = "statement_recipient", max_rows: int = BROADCAST_ROW_LIMIT,
                 from_files: bool = False) -> DataFrame:
    """Add ``line_no``: 1.. per ``key`` by delivery date, then ticket number (NULLs last)."""
    # Cutting into ranges reads the rows twice, so they are stored before, unless they come from files as they are.
    rows = rows if from_files else stored(rows, "statement_rows")
    # After the ticket number every other column, so that only identical rows can swap places.
    first = [key, "delivery_date", "ticket_number", "load_id"]
    order = [F.col(c).asc_nulls_last() for c in first + [c for c in rows.columns if c not in first]]
    # An id holds the number of the range above, and the place in it in the lower 33 bits.
    cut = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_id", F.monotonically_increasing_id())
    cut = stored(cut, "statement_rows").withColumn("_range", F.shiftright("_id", 33))
    parts = cut.groupBy("_range", key).agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    earlier = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(F.col("_range").alias("_r"), F.col(key).alias("_key"), "_first",
                          F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    joined = cut.join(sized(starts, max_rows), (F.col("_range") == F.col("_r")) & F.col(key).eqNullSafe(F.col("_key")))
    return joined.select(*rows.columns, (F.col("_before") + F.col("_id") - F.col("_first") + 1).cast("bigint").alias("line_no"))


def line_columns(truck_prefix: str = "") -> list[Column]:
    """What a statement line shows of a priced load."""
    return [
        F.col("delivery_date"), F.col("ticket_number"),
        F.concat(F.lit(truck_prefix), F.col("truck_number")).alias("truck"),
        *[F.col(c) for c in ("material", "pick_up", "drop_off", "tons", "rate")],
        fraction(F.col("active_fsc_rate")).alias("fsc_fraction"), F.col("subtotal"), F.col("fsc_amount"),
    ]


def statement_lines(
    st: DataFrame,
    truck_prefix: str = "",
    start: dt.date | None = None,
    end: dt.date | None = None,
    recipient: str | None = None,
    from_files: bool = False,
) -> DataFrame:
    """Numbered statement lines of every selected recipient; ``from_files`` says that ``st`` is stored already."""
    rows = select_statement(st, recipient, start, end).where(F.col("statement_recipient").isNotNull())
    lines = rows.select("statement_recipient", "load_id", *line_columns(truck_prefix))
    return number_lines(lines, from_files=from_files).select(*LINE_COLUMNS)


def _totals() -> list:
    return [
        F.count(F.lit(1)).alias("line_count"),
        money_total("subtotal").alias("subtotal_total"),
        money_total("fsc_amount").alias("fsc_total"),
        money_total("dispatch_fee_total").alias("dispatch_fee_total"),
        money_total("final_total").alias("final_total"),
    ]


def statement_headers(
    st: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
    recipient: str | None = None,
) -> DataFrame:
    """Per recipient: upper-cased name, period of the selected rows, line count and totals."""
    rows = select_statement(st, recipient, start, end).where(F.col("statement_recipient").isNotNull())
    agg = rows.groupBy("statement_recipient").agg(
        F.min("statement_date").alias("_first"), F.max("statement_date").alias("_last"), *_totals())
    return agg.select(
        "statement_recipient",
        F.upper("statement_recipient").alias("header_name"),
        period_text(F.col("_first"), F.col("_last")).alias("period"),
        *HEADER_COLUMNS[3:],
    )


def build_statements(
    st: DataFrame,
    recipient: str | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
    truck_prefix: str = "",
) -> tuple[DataFrame, DataFrame]:
    """Lines and headers of the requested statements, from priced rows that are stored, as both read them."""
    return (statement_lines(st, truck_prefix, start, end, recipient, from_files=True),
            statement_headers(st, start, end, recipient))


def recipient_monthly_statements(st: DataFrame) -> DataFrame:
    """One statement summary per recipient and statement month."""
    rows = st.where(F.col("statement_recipient").isNotNull() & F.col("statement_date").isNotNull())
    agg = rows.groupBy("statement_recipient", month_start("statement_date").alias("month")).agg(
        F.min("statement_date").alias("_first"), F.max("statement_date").alias("_last"), *_totals())
    return agg.select(
        "statement_recipient", "month", period_text(F.col("_first"), F.col("_last")).alias("period"),
        *HEADER_COLUMNS[3:],
    )


def recipient_running_balance(st: DataFrame) -> DataFrame:
    """Running earnings per recipient by delivery day."""
    days = st.where(F.col("statement_recipient").isNotNull()).groupBy(
        "statement_recipient", "delivery_date").agg(
        money_total(F.coalesce(F.col("final_total"), F.lit(0))).alias("day_total"))
    w = Window.partitionBy("statement_recipient").orderBy("delivery_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return days.withColumn("running_total", F.sum("day_total").over(w).cast("decimal(38,2)"))


# Reference SQL (DuckDB dialect) of the statement summaries over the plain SQL
# statements relation, with no date bounds.
def _over_statements(body: str) -> str:
    from haulbill.operators.pricing import PRICED_LOADS_SQL

    return f"WITH st AS ({PRICED_LOADS_SQL}) {body}"


_TOTALS_SQL = """count(*) AS line_count,
       CAST(coalesce(sum(subtotal), 0) AS DECIMAL(38,2)) AS subtotal_total,
       CAST(coalesce(sum(fsc_amount), 0) AS DECIMAL(38,2)) AS fsc_total,
       CAST(coalesce(sum(dispatch_fee_total), 0) AS DECIMAL(38,2)) AS dispatch_fee_total,
       CAST(coalesce(sum(final_total), 0) AS DECIMAL(38,2)) AS final_total"""

_PERIOD_SQL = "strftime(min(statement_date), '%m/%d/%Y') || ' to ' || strftime(max(statement_date), '%m/%d/%Y')"

STATEMENT_HEADERS_SQL = _over_statements(f"""
SELECT statement_recipient, upper(statement_recipient) AS header_name, {_PERIOD_SQL} AS period, {_TOTALS_SQL}
FROM st WHERE statement_recipient IS NOT NULL GROUP BY 1
""")

RECIPIENT_MONTHLY_STATEMENTS_SQL = _over_statements(f"""
SELECT statement_recipient, CAST(date_trunc('month', statement_date) AS DATE) AS month,
       {_PERIOD_SQL} AS period, {_TOTALS_SQL}
FROM st WHERE statement_recipient IS NOT NULL AND statement_date IS NOT NULL GROUP BY 1, 2
""")

RECIPIENT_RUNNING_BALANCE_SQL = _over_statements("""
, days AS (
    SELECT statement_recipient, delivery_date, CAST(sum(coalesce(final_total, 0)) AS DECIMAL(38,2)) AS day_total
    FROM st WHERE statement_recipient IS NOT NULL GROUP BY 1, 2
)
SELECT *, CAST(sum(day_total) OVER (PARTITION BY statement_recipient ORDER BY delivery_date
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2))
          AS running_total
FROM days
""")

# Statement lines without their number, whose order among equal rows is open.
STATEMENT_LINE_VALUES_SQL = _over_statements("""
SELECT statement_recipient, delivery_date, ticket_number, truck_number AS truck, material, pick_up, drop_off,
       tons, rate, CAST(active_fsc_rate * 0.01 AS DECIMAL(7,4)) AS fsc_fraction, subtotal, fsc_amount
FROM st WHERE statement_recipient IS NOT NULL
""")
