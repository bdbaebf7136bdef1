"""Billing and dashboard jobs over the tables stored in one folder.

Each job takes a Spark session and the folder holding the tables as
``<table>.parquet`` and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from haulbill.config import BillingConfig
from haulbill.functions.dates import month_start
from haulbill.functions.money import money_sum
from haulbill.operators import dashboard, extract, pricing, sketches
from haulbill.operators.dimension import sized
from haulbill.session import job_dir
from haulbill.sources.tables import FreightTables, load_freight_tables, load_table

DEFAULT = BillingConfig()


def _st(spark: SparkSession, base_dir: str, config: BillingConfig = DEFAULT) -> DataFrame:
    return pricing.statements(load_freight_tables(spark, base_dir), config)


def statements_view(spark: SparkSession, base_dir: str, config: BillingConfig = DEFAULT) -> DataFrame:
    """Every ledger load priced: what each recipient is owed per load."""
    return _st(spark, base_dir, config)


def dashboard_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loads, subtotal, dispatch fees, surcharge and net over all priced rows."""
    return dashboard.dashboard_scorecard(_st(spark, base_dir))


def monthly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips and money per delivery month with the change from the month before."""
    return dashboard.monthly_trend(_st(spark, base_dir))


def route_performance(spark: SparkSession, base_dir: str, top_k: int = 10) -> DataFrame:
    """The heaviest lanes by priced tonnage."""
    return dashboard.route_performance(_st(spark, base_dir), top_k)


def margin_distribution(spark: SparkSession, base_dir: str, by: str = "company_name") -> DataFrame:
    """Dispatcher margin and revenue share per company (or per recipient)."""
    return dashboard.margin_distribution(_st(spark, base_dir), by)


def build_dashboard_extract(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the dashboard's summary table, answer its reports from it, and return the table."""
    out = out_dir or job_dir(spark, "dashboard_extract")
    extract.dashboard_extract(_st(spark, base_dir)).write.mode("overwrite").parquet(f"{out}/extract")
    summary = spark.read.parquet(f"{out}/extract")
    for name, report in extract.REPORTS.items():
        report(summary).write.mode("overwrite").parquet(f"{out}/reports/{name}")
    return summary


def company_month_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net revenue by company and month with company subtotals and a grand total."""
    return dashboard.company_month_rollup(_st(spark, base_dir))


def fuel_surcharge_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Surcharge billed per month and its effective rate."""
    return dashboard.fuel_surcharge_monthly(_st(spark, base_dir))


def dispatch_commission_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dispatcher commission per company and month."""
    return dashboard.dispatch_commission_monthly(_st(spark, base_dir))


def driver_earnings_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top ten drivers by net earnings each month."""
    return dashboard.driver_earnings_ranking(_st(spark, base_dir))


def top_lanes_per_company(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each company's five heaviest priced lanes."""
    return dashboard.top_lanes_per_company(_st(spark, base_dir))


def missing_dispatch_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Priced rows without a dispatch agreement, per company."""
    return dashboard.missing_dispatch_rate(_st(spark, base_dir))


def double_billed_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loads the pricing view emits more than once."""
    return dashboard.double_billed_loads(_st(spark, base_dir))


def cent_drift_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose net differs by rounding from subtotal plus surcharge minus fee."""
    return dashboard.cent_drift_loads(_st(spark, base_dir))


def inactive_driver_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Money still paid on loads of inactive drivers."""
    tables = load_freight_tables(spark, base_dir)
    return dashboard.inactive_driver_loads(pricing.statements(tables), tables.drivers, DEFAULT.broadcast_row_limit)


def filter_dashboard(
    spark: SparkSession,
    base_dir: str,
    companies: tuple[str, ...] = (),
    recipient: str | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Statement rows passing the dashboard's company, recipient and date filters."""
    return dashboard.filter_dashboard(_st(spark, base_dir), companies, recipient, start, end)


def lane_month_tonnage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tonnage per lane and month over the whole ledger."""
    return dashboard.lane_month_tonnage(load_table(spark, base_dir, "loads"))


def material_mix_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loads and tons per material and month over the whole ledger."""
    return dashboard.material_mix_monthly(load_table(spark, base_dir, "loads"))


def driver_activity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last delivery, loads, tons and trucks per ledger driver."""
    return dashboard.driver_activity_summary(load_table(spark, base_dir, "loads"))


def truck_daily_utilization(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loads, tons and drivers per truck and delivery day."""
    return dashboard.truck_daily_utilization(load_table(spark, base_dir, "loads"))


def unpriced_loads_of(tables: FreightTables, config: BillingConfig = DEFAULT) -> DataFrame:
    """Ledger loads that the statements relation leaves out, with the reason."""
    limit = config.broadcast_row_limit
    names = sized(pricing.registry_by_name(tables.drivers).select("_reg_key").distinct(), limit)
    rated = pricing.attach_rate(tables.loads, tables.rates, limit, keep_unpriced=True)
    flagged = rated.join(names.withColumn("_registered", F.lit(True)),
                         F.lower(F.col("driver_name")) == F.col("_reg_key"), "left")
    reason = F.when(F.col("_registered").isNull(), F.lit("no_driver")).when(
        F.col("rate_choice").isNull(), F.lit("no_rate"))
    return flagged.select("load_id", "ticket_number", reason.alias("reason")).where(F.col("reason").isNotNull())


def unpriced_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger loads that silently drop out of billing, with the reason."""
    return unpriced_loads_of(load_freight_tables(spark, base_dir))


def ledger_pricing_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivery month: ledger loads, priced loads, unpriced loads and view rows.

    Priced loads are counted on the ledger side (a load is priced when it has a
    rate and a registered driver), so no fact-sized distinct count is needed;
    view rows are counted on the priced rows with map-side partial counts.
    """
    tables = load_freight_tables(spark, base_dir)
    dims = pricing.PricingDimensions.of(tables, DEFAULT.broadcast_row_limit)
    names = dims.registry.select("_reg_key").distinct()
    rated = pricing.lookup_rate(tables.loads, dims.own_rates, dims.fallback_rates, keep_unpriced=True)
    flagged = rated.join(names.withColumn("_registered", F.lit(True)),
                         F.lower(F.col("driver_name")) == F.col("_reg_key"), "left")
    month = month_start("delivery_date").alias("month")
    priced = F.col("rate_choice").isNotNull() & F.col("_registered").isNotNull()
    ledger = flagged.groupBy(month).agg(
        F.count(F.lit(1)).alias("ledger_loads"), F.count(F.when(priced, 1)).alias("priced_loads"))
    view = pricing.price_rated_loads(rated.where(F.col("rate_choice").isNotNull()), dims, DEFAULT).groupBy(
        month_start("delivery_date").alias("month")).agg(F.count(F.lit(1)).alias("view_rows"))
    # One row per delivery month on each side: bounded by the date range, so broadcast.
    out = ledger.join(F.broadcast(view), "month", "left").fillna(0, subset=["view_rows"])
    return out.select(
        "month", "ledger_loads", "priced_loads",
        (F.col("ledger_loads") - F.col("priced_loads")).alias("unpriced_loads"), "view_rows")


def reprice_after_rate_edit_of(tables: FreightTables, edits: DataFrame, config: BillingConfig = DEFAULT) -> DataFrame:
    """Loads whose summed net changes when rate prices are edited.

    ``edits`` has columns rate_id and rate_per_ton (the new price). Editing a
    price never changes which rate wins, so only loads whose winning rate is
    edited can change; only those are priced twice.
    """
    limit = config.broadcast_row_limit
    new_price = sized(edits.select(F.col("rate_id").alias("_edit_id"),
                                   F.col("rate_per_ton").cast("decimal(10,2)").alias("_new_price")), limit)
    dims = pricing.PricingDimensions.of(tables, limit)
    rated = pricing.lookup_rate(tables.loads, dims.own_rates, dims.fallback_rates)
    touched = rated.join(new_price, F.col("rate_choice.rate_id") == F.col("_edit_id"))
    old_rows = pricing.price_rated_loads(touched.drop("_edit_id", "_new_price"), dims, config)
    edited = touched.withColumn("rate_choice", F.col("rate_choice").withField("rate_per_ton", F.col("_new_price")))
    new_rows = pricing.price_rated_loads(edited.drop("_edit_id", "_new_price"), dims, config)
    none = F.lit(None).cast("decimal(18,2)")
    both = old_rows.select("load_id", F.col("final_total").alias("_old"), none.alias("_new")).unionByName(
        new_rows.select("load_id", none.alias("_old"), F.col("final_total").alias("_new")))
    sums = both.groupBy("load_id").agg(
        money_sum("_old").alias("old_final_total"), money_sum("_new").alias("new_final_total"))
    return sums.where(~F.col("old_final_total").eqNullSafe(F.col("new_final_total")))


def reprice_after_rate_edit(spark: SparkSession, base_dir: str, edits: dict[int, str] | DataFrame) -> DataFrame:
    """Loads whose net changes under the given rate price edits (rate_id to new price)."""
    tables = load_freight_tables(spark, base_dir)
    if isinstance(edits, dict):
        edits = spark.createDataFrame([(int(k), str(v) if v is not None else None) for k, v in edits.items()],
                                      "rate_id bigint, rate_per_ton string")
    return reprice_after_rate_edit_of(tables, edits)


def approx_distinct_trucks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct trucks per company and month."""
    return sketches.approx_distinct_trucks(load_table(spark, base_dir, "loads"))


def approx_tons_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated tons quantiles per lane."""
    return sketches.approx_tons_quantiles(load_table(spark, base_dir, "loads"))


def approx_heavy_lanes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lanes carrying at least one percent of all loads."""
    return sketches.approx_heavy_lanes(load_table(spark, base_dir, "loads"))


# Reference SQL (DuckDB dialect) of the ledger reconciliation reports.
def _over_statements(body: str) -> str:
    return f"WITH st AS ({pricing.PRICED_LOADS_SQL}) {body}"


UNPRICED_LOADS_SQL = _over_statements("""
SELECT l.load_id, l.ticket_number,
       CASE WHEN NOT EXISTS (SELECT 1 FROM drivers d WHERE lower(d.driver_name) = lower(l.driver_name))
            THEN 'no_driver' ELSE 'no_rate' END AS reason
FROM loads l WHERE l.load_id NOT IN (SELECT load_id FROM st)
""")

LEDGER_PRICING_RECONCILIATION_SQL = _over_statements("""
, ledger AS (
    SELECT CAST(date_trunc('month', delivery_date) AS DATE) AS month, count(*) AS ledger_loads
    FROM loads GROUP BY 1
),
view AS (
    SELECT CAST(date_trunc('month', delivery_date) AS DATE) AS month, count(DISTINCT load_id) AS priced_loads,
           count(*) AS view_rows
    FROM st GROUP BY 1
)
SELECT l.month, l.ledger_loads, coalesce(v.priced_loads, 0) AS priced_loads,
       l.ledger_loads - coalesce(v.priced_loads, 0) AS unpriced_loads, coalesce(v.view_rows, 0) AS view_rows
FROM ledger l LEFT JOIN view v ON l.month = v.month
""")
