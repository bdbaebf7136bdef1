"""Dashboard metrics over priced loads and the ledger.

All money sums are exact decimal(38,2). Aggregations are plain ``groupBy``
aggregates, which Spark combines map-side before the shuffle, so their shuffle
volume is bounded by the number of groups, not by the number of loads. Totals
over all groups are joined back on a constant key with a one-row broadcast, so
no step pulls every group into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from haulbill.functions.dates import month_start
from haulbill.functions.money import money_sum, money_total
from haulbill.operators.dimension import sized
from haulbill.operators.pricing import lane_key
from haulbill.schemas import SUM_MONEY
from haulbill.session import stored


def trimmed(c: str) -> Column:
    """Text with outer white space removed."""
    return F.regexp_replace(F.col(c), r"^\s+|\s+$", "")


def with_grand_total(groups: DataFrame, col: str, alias: str) -> DataFrame:
    """Add the sum of ``col`` over all rows of ``groups`` as ``alias``.

    The total is an uncorrelated scalar subquery: computed once from the
    per-group rows and read by every task, with no join.
    """
    total = groups.agg(F.sum(col))
    return groups.withColumn(alias, total.scalar())


def _lane(df: DataFrame) -> DataFrame:
    pk, dk = lane_key("pick_up", "drop_off")
    return df.withColumn("pick_up_key", pk).withColumn("drop_off_key", dk)


def dashboard_scorecard(st: DataFrame) -> DataFrame:
    """Loads and money over all priced rows."""
    return st.agg(
        F.count(F.lit(1)).alias("loads"),
        money_total("subtotal").alias("subtotal_total"),
        money_total("dispatch_fee_total").alias("dispatch_fee_total"),
        money_total("fsc_amount").alias("fsc_total"),
        money_total("final_total").alias("net_total"),
    )


def monthly_trend(st: DataFrame) -> DataFrame:
    """Trips and money per delivery month, gaps filled, with month-over-month change."""
    return month_changes(st.groupBy(month_start("delivery_date").alias("month")).agg(
        F.count(F.lit(1)).alias("trips"),
        money_total("subtotal").alias("subtotal_total"),
        money_total("fsc_amount").alias("fsc_total"),
        money_total("dispatch_fee_total").alias("dispatch_fee_total"),
        money_total("final_total").alias("net_total"),
    ))


def month_changes(months: DataFrame) -> DataFrame:
    """Monthly sums with rows of zeros for the months between, and each month's change from the one before."""
    # One row per calendar month, so the ordered windows are small.
    order = Window.orderBy("month")
    last_of_gap = F.coalesce(F.add_months(F.lead("month").over(order), -1), F.col("month"))
    spread = months.select("*", F.col("month").alias("_own"), last_of_gap.alias("_last")).withColumn(
        "month", F.explode(F.sequence("month", "_last", F.expr("INTERVAL 1 MONTH"))))
    own = F.col("month") == F.col("_own")
    filled = spread.select("month", *[F.when(own, F.col(c)).otherwise(F.lit(0)).cast(months.schema[c].dataType).alias(c)
                                      for c in months.columns if c != "month"])
    return filled.select(
        *filled.columns,
        (F.col("trips") - F.lag("trips").over(order)).alias("trips_change"),
        (F.col("net_total") - F.lag("net_total").over(order)).cast(SUM_MONEY).alias("net_change"),
    )


def route_performance(st: DataFrame, top_k: int = 10) -> DataFrame:
    """The ``top_k`` lanes by priced tonnage, heaviest first."""
    lanes = _lane(st).groupBy("pick_up_key", "drop_off_key").agg(
        F.count(F.lit(1)).alias("loads"),
        F.sum("tons").cast(SUM_MONEY).alias("tons"),
        money_total("subtotal").alias("subtotal_total"),
        money_total("final_total").alias("net_total"),
    )
    order = [F.col("tons").desc_nulls_last(), F.col("pick_up_key").asc(), F.col("drop_off_key").asc()]
    top = lanes.orderBy(*order).limit(top_k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def margin_distribution(st: DataFrame, by: str = "company_name") -> DataFrame:
    """Dispatcher margin and revenue share per company or recipient."""
    if by not in ("company_name", "statement_recipient"):
        raise ValueError("by must be company_name or statement_recipient")
    both = F.col("subtotal").isNotNull() & F.col("fsc_amount").isNotNull()
    return margins(st.groupBy(F.col(by).alias("group_value")).agg(
        money_total(F.when(both, F.col("subtotal") + F.col("fsc_amount"))).alias("gross"),
        money_total("dispatch_fee_total").alias("fee"),
    ))


def margins(groups: DataFrame) -> DataFrame:
    """Margin and share of revenue from each group's ``gross`` and ``fee``, which are stored as both read them."""
    with_total = with_grand_total(stored(groups, "margins"), "gross", "_gross_all")
    return with_total.select(
        "group_value", "gross", "fee",
        F.when(F.col("gross") != 0, F.col("fee").cast("double") / F.col("gross").cast("double")).alias("margin"),
        F.when(F.col("_gross_all") != 0,
               F.col("gross").cast("double") / F.col("_gross_all").cast("double")).alias("revenue_share"),
    )


def company_month_rollup(st: DataFrame) -> DataFrame:
    """Net revenue by company and month, with company subtotals and a grand total."""
    rolled = st.rollup("company_name", month_start("delivery_date").alias("month")).agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("row_count"),
        money_total("final_total").alias("net_total"),
    )
    level = F.when(F.col("_gid") == 0, "company_month").when(F.col("_gid") == 1, "company").otherwise("all")
    return rolled.select(level.alias("level"), "company_name", "month", "row_count", "net_total")


def lane_month_tonnage(loads: DataFrame) -> DataFrame:
    """Tonnage per lane and delivery month over all ledger loads, priced or not."""
    return _lane(loads).groupBy("pick_up_key", "drop_off_key", month_start("delivery_date").alias("month")).agg(
        F.count(F.lit(1)).alias("loads"), F.sum("tons").cast(SUM_MONEY).alias("tons"))


def fuel_surcharge_monthly(st: DataFrame) -> DataFrame:
    """Surcharge billed per month and its effective rate on surcharge-bearing freight."""
    rows = st.where((F.col("apply_fsc") == F.lit(True)) & F.col("subtotal").isNotNull())
    agg = rows.groupBy(month_start("delivery_date").alias("month")).agg(
        F.count(F.lit(1)).alias("row_count"),
        money_sum("subtotal").alias("base"),
        money_sum("fsc_amount").alias("fsc_total"),
    )
    pct = F.when(F.col("base") != 0, F.lit(100.0) * F.col("fsc_total").cast("double") / F.col("base").cast("double"))
    return agg.select("month", "row_count", "base", "fsc_total", pct.alias("effective_pct"))


def dispatch_commission_monthly(st: DataFrame) -> DataFrame:
    """Dispatcher commission and net per company and delivery month."""
    return st.groupBy("company_name", month_start("delivery_date").alias("month")).agg(
        F.count(F.lit(1)).alias("row_count"),
        money_total("dispatch_fee_total").alias("fee_total"),
        money_total("final_total").alias("net_total"),
    )


def material_mix_monthly(loads: DataFrame) -> DataFrame:
    """Loads and tons per material and delivery month; case and outer spaces ignored."""
    key = F.lower(trimmed("material"))
    key = F.when(key.isNull() | (key == ""), F.lit("unknown")).otherwise(key)
    return loads.groupBy(key.alias("material"), month_start("delivery_date").alias("month")).agg(
        F.count(F.lit(1)).alias("loads"), F.sum("tons").cast(SUM_MONEY).alias("tons"))


def driver_activity_summary(loads: DataFrame) -> DataFrame:
    """Per ledger driver name: first and last delivery, loads, tons and trucks used."""
    return loads.groupBy("driver_name").agg(
        F.min("delivery_date").alias("first_delivery"),
        F.max("delivery_date").alias("last_delivery"),
        F.count(F.lit(1)).alias("loads"),
        F.sum("tons").cast(SUM_MONEY).alias("tons"),
        F.countDistinct(trimmed("truck_number")).alias("trucks"),
    )


def truck_daily_utilization(loads: DataFrame) -> DataFrame:
    """Loads, tons and distinct drivers per truck and delivery day."""
    return loads.groupBy(trimmed("truck_number").alias("truck_key"), "delivery_date").agg(
        F.count(F.lit(1)).alias("loads"),
        F.sum("tons").cast(SUM_MONEY).alias("tons"),
        F.countDistinct("driver_name").alias("drivers"),
    )


def driver_earnings_ranking(st: DataFrame, top: int = 10) -> DataFrame:
    """Drivers ranked by monthly net earnings, ties sharing a rank, top ``top`` per month."""
    per = st.groupBy(month_start("delivery_date").alias("month"), "driver_name").agg(
        money_total("final_total").alias("net_total"), F.count(F.lit(1)).alias("loads"))
    w = Window.partitionBy("month").orderBy(F.col("net_total").desc())
    return per.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= top)


def top_lanes_per_company(st: DataFrame, top: int = 5) -> DataFrame:
    """Each company's ``top`` heaviest lanes by priced tonnage."""
    per = _lane(st).groupBy("company_name", "pick_up_key", "drop_off_key").agg(
        F.count(F.lit(1)).alias("loads"), F.sum("tons").cast(SUM_MONEY).alias("tons"))
    w = Window.partitionBy("company_name").orderBy(
        F.col("tons").desc_nulls_last(), F.col("pick_up_key").asc(), F.col("drop_off_key").asc())
    return per.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)


def missing_dispatch_rate(st: DataFrame) -> DataFrame:
    """Priced rows with no dispatch agreement, per company."""
    return st.where(F.col("active_dispatch_rate").isNull()).groupBy("company_name").agg(
        F.count(F.lit(1)).alias("row_count"), money_total("subtotal").alias("subtotal_sum"))


def double_billed_loads(st: DataFrame) -> DataFrame:
    """Loads the view emits more than once, with their row count and summed net."""
    return st.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("row_count"), money_sum("final_total").alias("final_total_sum")
    ).where(F.col("row_count") > 1)


def cent_drift_loads(st: DataFrame) -> DataFrame:
    """Rows whose net differs from subtotal plus surcharge minus fee by rounding."""
    parts = ("subtotal", "fsc_amount", "dispatch_fee_total", "final_total")
    complete = F.col(parts[0]).isNotNull()
    for p in parts[1:]:
        complete = complete & F.col(p).isNotNull()
    sum_parts = F.col("subtotal") + F.col("fsc_amount") - F.col("dispatch_fee_total")
    return st.where(complete & (F.col("final_total") != sum_parts)).select(
        "load_id", *parts, (F.col("final_total") - sum_parts).cast("decimal(18,2)").alias("drift"))


def inactive_driver_loads(st: DataFrame, drivers: DataFrame, max_rows: int) -> DataFrame:
    """Money still paid on loads of drivers marked inactive (NULL is not inactive)."""
    inactive = sized(drivers.where(F.col("is_active") == F.lit(False)).select(
        F.col("driver_id"), F.col("driver_name").alias("reg_driver_name"),
        F.lower("driver_name").alias("_key")), max_rows)
    joined = st.join(inactive, F.lower(F.col("driver_name")) == F.col("_key"))
    return joined.groupBy("driver_id", F.col("reg_driver_name").alias("driver_name")).agg(
        F.count(F.lit(1)).alias("row_count"),
        money_sum("final_total").alias("final_total_sum"),
    )


def filter_dashboard(
    st: DataFrame,
    companies: list[str] | tuple[str, ...] = (),
    recipient: str | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Statement rows passing the dashboard filters; shares the statement selection."""
    from haulbill.operators.statements import select_statement

    rows = select_statement(st, recipient, start, end)
    if companies:
        rows = rows.where(F.col("company_name").isin(list(companies)))
    return rows


def month_lane_metrics(st: DataFrame) -> DataFrame:
    """Rows, tons and money per delivery month and lane, the dashboard's live grain."""
    return _lane(st).groupBy(month_start("delivery_date").alias("month"), "pick_up_key", "drop_off_key").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("tons").cast(SUM_MONEY).alias("tons"),
        money_total("subtotal").alias("subtotal_total"),
        money_total("fsc_amount").alias("fsc_total"),
        money_total("dispatch_fee_total").alias("dispatch_fee_total"),
        money_total("final_total").alias("net_total"),
    )


# Reference SQL (DuckDB dialect) of the dashboard reports, each over the plain
# SQL statements relation of ``pricing.PRICED_LOADS_SQL`` or over the ledger.
# Tests compare the DataFrame operators with them.
def _over_statements(body: str) -> str:
    from haulbill.operators.pricing import PRICED_LOADS_SQL

    return f"WITH st AS ({PRICED_LOADS_SQL}) {body}"


SCORECARD_SQL = _over_statements("""
SELECT count(*) AS loads,
       CAST(coalesce(sum(subtotal), 0) AS DECIMAL(38,2)) AS subtotal_total,
       CAST(coalesce(sum(dispatch_fee_total), 0) AS DECIMAL(38,2)) AS dispatch_fee_total,
       CAST(coalesce(sum(fsc_amount), 0) AS DECIMAL(38,2)) AS fsc_total,
       CAST(coalesce(sum(final_total), 0) AS DECIMAL(38,2)) AS net_total
FROM st
""")

MONTHLY_TREND_SQL = _over_statements("""
, m AS (
    SELECT CAST(date_trunc('month', delivery_date) AS DATE) AS month, count(*) AS trips,
           sum(subtotal) AS s, sum(fsc_amount) AS f, sum(dispatch_fee_total) AS d, sum(final_total) AS n
    FROM st GROUP BY 1
),
months AS (
    SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM m
),
filled AS (
    SELECT months.month, coalesce(trips, 0) AS trips,
           CAST(coalesce(s, 0) AS DECIMAL(38,2)) AS subtotal_total,
           CAST(coalesce(f, 0) AS DECIMAL(38,2)) AS fsc_total,
           CAST(coalesce(d, 0) AS DECIMAL(38,2)) AS dispatch_fee_total,
           CAST(coalesce(n, 0) AS DECIMAL(38,2)) AS net_total
    FROM months LEFT JOIN m ON months.month = m.month
)
SELECT month, trips, subtotal_total, fsc_total, dispatch_fee_total, net_total,
       trips - lag(trips) OVER (ORDER BY month) AS trips_change,
       CAST(net_total - lag(net_total) OVER (ORDER BY month) AS DECIMAL(38,2)) AS net_change
FROM filled
""")

ROUTE_PERFORMANCE_SQL = _over_statements("""
, lanes AS (
    SELECT lower(pick_up) AS pick_up_key, lower(drop_off) AS drop_off_key, count(*) AS loads,
           CAST(sum(tons) AS DECIMAL(38,2)) AS tons,
           CAST(coalesce(sum(subtotal), 0) AS DECIMAL(38,2)) AS subtotal_total,
           CAST(coalesce(sum(final_total), 0) AS DECIMAL(38,2)) AS net_total
    FROM st GROUP BY 1, 2
)
SELECT *, CAST(row_number() OVER (ORDER BY tons DESC NULLS LAST, pick_up_key, drop_off_key) AS INTEGER) AS rank
FROM lanes
QUALIFY rank <= 10
""")

MARGIN_BY_COMPANY_SQL = _over_statements("""
, g AS (
    SELECT company_name AS group_value,
           CAST(coalesce(sum(CASE WHEN subtotal IS NOT NULL AND fsc_amount IS NOT NULL
                                  THEN subtotal + fsc_amount END), 0) AS DECIMAL(38,2)) AS gross,
           CAST(coalesce(sum(dispatch_fee_total), 0) AS DECIMAL(38,2)) AS fee
    FROM st GROUP BY 1
)
SELECT group_value, gross, fee,
       CASE WHEN gross <> 0 THEN CAST(fee AS DOUBLE) / CAST(gross AS DOUBLE) END AS margin,
       CASE WHEN sum(gross) OVER () <> 0
            THEN CAST(gross AS DOUBLE) / CAST(sum(gross) OVER () AS DOUBLE) END AS revenue_share
FROM g
""")

COMPANY_MONTH_ROLLUP_SQL = _over_statements("""
SELECT CASE grouping(company_name, month) WHEN 0 THEN 'company_month' WHEN 1 THEN 'company' ELSE 'all' END
           AS level,
       company_name, month, count(*) AS row_count,
       CAST(coalesce(sum(final_total), 0) AS DECIMAL(38,2)) AS net_total
FROM (SELECT *, CAST(date_trunc('month', delivery_date) AS DATE) AS month FROM st)
GROUP BY ROLLUP (company_name, month)
""")

FUEL_SURCHARGE_MONTHLY_SQL = _over_statements("""
SELECT CAST(date_trunc('month', delivery_date) AS DATE) AS month, count(*) AS row_count,
       CAST(sum(subtotal) AS DECIMAL(38,2)) AS base, CAST(sum(fsc_amount) AS DECIMAL(38,2)) AS fsc_total,
       CASE WHEN sum(subtotal) <> 0
            THEN 100.0 * CAST(sum(fsc_amount) AS DOUBLE) / CAST(sum(subtotal) AS DOUBLE) END AS effective_pct
FROM st WHERE apply_fsc = TRUE AND subtotal IS NOT NULL
GROUP BY 1
""")

DISPATCH_COMMISSION_MONTHLY_SQL = _over_statements("""
SELECT company_name, CAST(date_trunc('month', delivery_date) AS DATE) AS month, count(*) AS row_count,
       CAST(coalesce(sum(dispatch_fee_total), 0) AS DECIMAL(38,2)) AS fee_total,
       CAST(coalesce(sum(final_total), 0) AS DECIMAL(38,2)) AS net_total
FROM st GROUP BY 1, 2
""")

DRIVER_EARNINGS_RANKING_SQL = _over_statements("""
, per AS (
    SELECT CAST(date_trunc('month', delivery_date) AS DATE) AS month, driver_name,
           CAST(coalesce(sum(final_total), 0) AS DECIMAL(38,2)) AS net_total, count(*) AS loads
    FROM st GROUP BY 1, 2
)
SELECT *, CAST(rank() OVER (PARTITION BY month ORDER BY net_total DESC) AS INTEGER) AS rank
FROM per QUALIFY rank <= 10
""")

TOP_LANES_PER_COMPANY_SQL = _over_statements("""
, per AS (
    SELECT company_name, lower(pick_up) AS pick_up_key, lower(drop_off) AS drop_off_key, count(*) AS loads,
           CAST(sum(tons) AS DECIMAL(38,2)) AS tons
    FROM st GROUP BY 1, 2, 3
)
SELECT *, CAST(row_number() OVER (PARTITION BY company_name
                                  ORDER BY tons DESC NULLS LAST, pick_up_key, drop_off_key) AS INTEGER) AS rank
FROM per QUALIFY rank <= 5
""")

MISSING_DISPATCH_RATE_SQL = _over_statements("""
SELECT company_name, count(*) AS row_count, CAST(coalesce(sum(subtotal), 0) AS DECIMAL(38,2)) AS subtotal_sum
FROM st WHERE active_dispatch_rate IS NULL GROUP BY 1
""")

DOUBLE_BILLED_LOADS_SQL = _over_statements("""
SELECT load_id, count(*) AS row_count, CAST(sum(final_total) AS DECIMAL(38,2)) AS final_total_sum
FROM st GROUP BY 1 HAVING count(*) > 1
""")

CENT_DRIFT_LOADS_SQL = _over_statements("""
SELECT load_id, subtotal, fsc_amount, dispatch_fee_total, final_total,
       CAST(final_total - (subtotal + fsc_amount - dispatch_fee_total) AS DECIMAL(18,2)) AS drift
FROM st
WHERE subtotal IS NOT NULL AND fsc_amount IS NOT NULL AND dispatch_fee_total IS NOT NULL
  AND final_total IS NOT NULL AND final_total <> subtotal + fsc_amount - dispatch_fee_total
""")

INACTIVE_DRIVER_LOADS_SQL = _over_statements("""
SELECT d.driver_id, d.driver_name, count(*) AS row_count, CAST(sum(st.final_total) AS DECIMAL(38,2)) AS final_total_sum
FROM st JOIN drivers d ON d.is_active = FALSE AND lower(d.driver_name) = lower(st.driver_name)
GROUP BY 1, 2
""")

LANE_MONTH_TONNAGE_SQL = """
SELECT lower(pick_up) AS pick_up_key, lower(drop_off) AS drop_off_key,
       CAST(date_trunc('month', delivery_date) AS DATE) AS month, count(*) AS loads,
       CAST(sum(tons) AS DECIMAL(38,2)) AS tons
FROM loads GROUP BY 1, 2, 3
"""

MATERIAL_MIX_MONTHLY_SQL = """
SELECT CASE WHEN k IS NULL OR k = '' THEN 'unknown' ELSE k END AS material, month, count(*) AS loads,
       CAST(sum(tons) AS DECIMAL(38,2)) AS tons
FROM (SELECT lower(regexp_replace(material, '^\\s+|\\s+$', '', 'g')) AS k,
             CAST(date_trunc('month', delivery_date) AS DATE) AS month, tons FROM loads)
GROUP BY 1, 2
"""

DRIVER_ACTIVITY_SUMMARY_SQL = """
SELECT driver_name, min(delivery_date) AS first_delivery, max(delivery_date) AS last_delivery,
       count(*) AS loads, CAST(sum(tons) AS DECIMAL(38,2)) AS tons,
       count(DISTINCT regexp_replace(truck_number, '^\\s+|\\s+$', '', 'g')) AS trucks
FROM loads GROUP BY 1
"""

TRUCK_DAILY_UTILIZATION_SQL = """
SELECT regexp_replace(truck_number, '^\\s+|\\s+$', '', 'g') AS truck_key, delivery_date, count(*) AS loads,
       CAST(sum(tons) AS DECIMAL(38,2)) AS tons, count(DISTINCT driver_name) AS drivers
FROM loads GROUP BY 1, 2
"""

MONTH_LANE_METRICS_SQL = _over_statements("""
SELECT CAST(date_trunc('month', delivery_date) AS DATE) AS month, lower(pick_up) AS pick_up_key,
       lower(drop_off) AS drop_off_key, count(*) AS row_count, CAST(sum(tons) AS DECIMAL(38,2)) AS tons,
       CAST(coalesce(sum(subtotal), 0) AS DECIMAL(38,2)) AS subtotal_total,
       CAST(coalesce(sum(fsc_amount), 0) AS DECIMAL(38,2)) AS fsc_total,
       CAST(coalesce(sum(dispatch_fee_total), 0) AS DECIMAL(38,2)) AS dispatch_fee_total,
       CAST(coalesce(sum(final_total), 0) AS DECIMAL(38,2)) AS net_total
FROM st GROUP BY 1, 2, 3
""")
