"""Statements on request: many recipients, each with dates of their own, in one job.

A request (``request_id``, ``statement_recipient``, ``start_date``, ``end_date``)
selects the statement rows of exactly its recipient. Its dates bound the statement
date, ends included, only when both are given; rows without a statement date then
drop out. Dates the wrong way round select nothing.

Totals come from running sums. Priced rows are added up once per recipient and day,
and the bounds of all requests take their places among these days. What a request
selects is then the difference of two running sums, however many requests there are
and however long their ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from haulbill.functions.dates import period_text
from haulbill.functions.money import money_total
from haulbill.operators.dimension import BROADCAST_ROW_LIMIT, sized
from haulbill.operators.statements import LINE_COLUMNS, line_columns, number_lines
from haulbill.schemas import SUM_MONEY

SUMS = {"subtotal_total": "subtotal", "fsc_total": "fsc_amount", "dispatch_fee_total": "dispatch_fee_total",
        "final_total": "final_total"}
ANSWER_COLUMNS = ["request_id", "header_name", "period", "line_count", *SUMS]
_KEY = ["statement_recipient", "_from", "_to"]


def _bounded(requests: DataFrame) -> DataFrame:
    """Requests with the bounds that apply: both or none."""
    both = F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
    return requests.select("request_id", "statement_recipient", F.when(both, F.col("start_date")).alias("_from"),
                           F.when(both, F.col("end_date")).alias("_to"))


def _range_totals(days: DataFrame, asked: DataFrame) -> DataFrame:
    """Count, sums and first and last day of each bounded selection in ``asked``."""
    counted = ["line_count", *SUMS]
    nothing = [F.lit(None).cast(days.schema[c].dataType).alias(c) for c in counted]
    place = lambda day, side: asked.select("statement_recipient", F.col(day).alias("day"), F.lit(side).alias("side"),
                                           *nothing, "_from", "_to")
    rows = days.where(F.col("day").isNotNull()).select(
        "statement_recipient", "day", F.lit(1).alias("side"), *counted,
        F.lit(None).cast("date").alias("_from"), F.lit(None).cast("date").alias("_to"))
    # A start stands before its day, an end after it.
    timeline = rows.unionAll(place("_from", 0)).unionAll(place("_to", 2))
    order = Window.partitionBy("statement_recipient").orderBy("day", "side")
    before = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    real = F.when(F.col("side") == 1, F.col("day"))
    running = timeline.select(
        "statement_recipient", "side", "_from", "_to", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in counted],
        F.max(real).over(before).alias("last"), F.min(real).over(after).alias("first")).where("side <> 1")
    sign = F.when(F.col("side") == 2, 1).otherwise(-1)
    return running.groupBy(*_KEY).agg(
        *[F.sum(F.col(c) * sign).alias(c) for c in counted],
        F.max(F.when(F.col("side") == 0, F.col("first"))).alias("first"),
        F.max(F.when(F.col("side") == 2, F.col("last"))).alias("last"))


def answer_requests(requests: DataFrame, st: DataFrame) -> DataFrame:
    """One row per request: header name, period of the selected rows, their number and totals.

    Requests that select nothing have no period, a count of 0 and zero totals.
    """
    asked = _bounded(requests)
    days = st.join(sized(asked.select("statement_recipient").distinct(), BROADCAST_ROW_LIMIT), "statement_recipient", "left_semi")
    days = days.groupBy("statement_recipient", F.col("statement_date").alias("day")).agg(
        F.count(F.lit(1)).alias("line_count"), *[money_total(c).alias(name) for name, c in SUMS.items()])
    bounded = asked.where("_from <= _to").select(*_KEY).distinct()
    whole = days.groupBy("statement_recipient").agg(
        *[F.sum(c).alias(c) for c in ("line_count", *SUMS)], F.min("day").alias("first"), F.max("day").alias("last"))
    empty = F.lit(None).cast("date")
    totals = whole.select("statement_recipient", empty.alias("_from"), empty.alias("_to"), *whole.columns[1:]).unionByName(
        _range_totals(days, bounded))
    same = [asked[c].eqNullSafe(totals[c]) for c in _KEY]
    some = F.col("line_count") > 0
    return asked.join(totals, same, "left").select(
        "request_id", F.upper(asked["statement_recipient"]).alias("header_name"),
        F.when(some, period_text(F.col("first"), F.col("last"))).alias("period"),
        F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"),
        *[F.coalesce(c, F.lit(0)).cast(SUM_MONEY).alias(c) for c in SUMS])


def requested_lines(requests: DataFrame, st: DataFrame, truck_prefix: str = "") -> DataFrame:
    """The numbered lines of every request, oldest delivery first."""
    asked = sized(_bounded(requests), BROADCAST_ROW_LIMIT)
    dated = F.col("_from").isNull() | F.col("statement_date").between(F.col("_from"), F.col("_to"))
    selected = st.join(asked, (st["statement_recipient"] == asked["statement_recipient"]) & dated).select(
        "request_id", st["statement_recipient"], "load_id", *line_columns(truck_prefix))
    return number_lines(selected, "request_id").select("request_id", "line_no", *[c for c in LINE_COLUMNS if c != "line_no"])


# Reference SQL (DuckDB dialect) of the answers: each request joined with the rows that it selects.
def _answers_sql() -> str:
    from haulbill.operators.pricing import PRICED_LOADS_SQL

    sums = ", ".join(f"CAST(coalesce(sum(s.{c}), 0) AS DECIMAL(38,2)) AS {name}" for name, c in SUMS.items())
    return f"""
SELECT q.request_id, upper(q.statement_recipient) AS header_name,
       strftime(min(s.statement_date), '%m/%d/%Y') || ' to ' || strftime(max(s.statement_date), '%m/%d/%Y') AS period,
       count(s.load_id) AS line_count, {sums}
FROM statement_requests q LEFT JOIN ({PRICED_LOADS_SQL}) s
  ON s.statement_recipient = q.statement_recipient
 AND (q.start_date IS NULL OR q.end_date IS NULL OR s.statement_date BETWEEN q.start_date AND q.end_date)
GROUP BY q.request_id, q.statement_recipient
"""


STATEMENT_ANSWERS_SQL = _answers_sql()
