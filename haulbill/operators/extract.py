"""A stored summary from which the dashboard's reports are read.

Priced rows are added up once by month, statement date, company, recipient and lane.
Every filter of the dashboard is a filter of these columns, and every report is a sum
over them, so the ledger isn't priced again for each.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

from haulbill.functions.dates import month_start
from haulbill.functions.money import money_total
from haulbill.operators.dashboard import margins, month_changes
from haulbill.operators.pricing import lane_key
from haulbill.operators.statements import select_statement

EXTRACT_KEYS = ["month", "statement_date", "company_name", "statement_recipient", "pick_up_key", "drop_off_key"]
EXTRACT_SUMS = {"tons": "tons", "subtotal_total": "subtotal", "fsc_total": "fsc_amount",
                "dispatch_fee_total": "dispatch_fee_total", "net_total": "final_total"}


def dashboard_extract(st: DataFrame) -> DataFrame:
    """Rows, tons and money for each combination of ``EXTRACT_KEYS``."""
    pk, dk = lane_key("pick_up", "drop_off")
    keyed = st.withColumns({"month": month_start("delivery_date"), "pick_up_key": pk, "drop_off_key": dk})
    return keyed.groupBy(*EXTRACT_KEYS).agg(
        F.count(F.lit(1)).alias("row_count"), *[money_total(c).alias(name) for name, c in EXTRACT_SUMS.items()])


def filter_extract(extract: DataFrame, companies: list[str] | None = None, recipient: str | None = None,
                   start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """The extract under the dashboard's filters, which select as they do on statement rows."""
    rows = select_statement(extract, recipient, start, end)
    return rows.where(F.col("company_name").isin(companies)) if companies else rows


def _sums(columns: list[str]) -> list:
    return [F.coalesce(F.sum(c), F.lit(0)).cast(SUM_MONEY).alias(c) for c in columns]


def _sums(columns: list[str]) -> list[Column]:
    return [money_total(c).alias(c) for c in columns]


def scorecard(extract: DataFrame) -> DataFrame:
    """Loads and money over all rows."""
    loads = F.coalesce(F.sum("row_count"), F.lit(0)).cast("long")
    return extract.agg(loads.alias("loads"), *_sums(["subtotal_total", "dispatch_fee_total", "fsc_total", "net_total"]))


def monthly_trend(extract: DataFrame) -> DataFrame:
    """Trips and money per month with the change from the month before."""
    money = ["subtotal_total", "fsc_total", "dispatch_fee_total", "net_total"]
    return month_changes(extract.groupBy("month").agg(F.sum("row_count").alias("trips"), *_sums(money)))


def lanes(extract: DataFrame) -> DataFrame:
    """Loads, tons and money per lane."""
    return extract.groupBy("pick_up_key", "drop_off_key").agg(
        F.sum("row_count").alias("loads"), *_sums(["tons", "subtotal_total", "net_total"]))


def margin_distribution(extract: DataFrame, by: str = "company_name") -> DataFrame:
    """Dispatcher margin and revenue share per company or recipient."""
    return margins(extract.groupBy(F.col(by).alias("group_value")).agg(
        money_total(F.col("subtotal_total") + F.col("fsc_total")).alias("gross"), money_total("dispatch_fee_total").alias("fee")))


REPORTS = {"scorecard": scorecard, "monthly_trend": monthly_trend, "lanes": lanes, "margins": margin_distribution}


# Reference SQL (DuckDB dialect) of the extract.
def _extract_sql() -> str:
    from haulbill.operators.pricing import PRICED_LOADS_SQL

    sums = ", ".join(f"CAST(coalesce(sum({c}), 0) AS DECIMAL(38,2)) AS {name}" for name, c in EXTRACT_SUMS.items())
    return f"""
SELECT CAST(date_trunc('month', delivery_date) AS DATE) AS month, statement_date, company_name, statement_recipient,
       lower(pick_up) AS pick_up_key, lower(drop_off) AS drop_off_key, count(*) AS row_count, {sums}
FROM ({PRICED_LOADS_SQL}) GROUP BY ALL
"""


DASHBOARD_EXTRACT_SQL = _extract_sql()
