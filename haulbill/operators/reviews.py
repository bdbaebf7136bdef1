"""Checks of statements before and after they go out."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from haulbill.config import BillingConfig
from haulbill.functions.billing_rules import terms
from haulbill.functions.dates import month_start, utc_date
from haulbill.functions.money import money_sum, money_total
from haulbill.operators import pricing
from haulbill.operators.dimension import sized
from haulbill.session import stored
from haulbill.sources.tables import FreightTables


def restated_statements(tables: FreightTables, config: BillingConfig = BillingConfig()) -> DataFrame:
    """Statements that changed after their date, because loads were entered later, with the money added since."""
    rows = pricing.statements(tables, config, carry=("created_at",)).where("statement_recipient IS NOT NULL")
    late = F.coalesce(utc_date("created_at") > F.col("statement_date"), F.lit(False))
    when = lambda on, value: F.when(on, value)
    return rows.where("statement_date IS NOT NULL").groupBy("statement_recipient", "statement_date").agg(
        F.count_if(~late).alias("on_time_lines"), F.count_if(late).alias("late_lines"),
        money_total(when(~late, F.col("final_total"))).alias("on_time_total"),
        money_total(when(late, F.col("final_total"))).alias("late_total"),
        F.max(when(late, F.col("created_at"))).alias("last_entered_at")).where("late_lines > 0")


def release_check(tables: FreightTables, max_tons: float = 100.0, config: BillingConfig = BillingConfig()) -> DataFrame:
    """What speaks against releasing each recipient's statement of a month.

    Counts lines whose load is billed more than once anywhere, lines without a net, lines with an
    implausible weight, and loads of known drivers that no rate prices. ``ready`` needs none of them.
    """
    dims = pricing.PricingDimensions.of(tables, config.broadcast_row_limit)
    rated = pricing.lookup_rate(tables.loads, dims.own_rates, dims.fallback_rates, keep_unpriced=True)
    month = month_start("statement_date").alias("month")
    lines = stored(pricing.price_rated_loads(rated.where("rate_choice IS NOT NULL"), dims, config).select(
        "load_id", "statement_recipient", month, "tons", "final_total"), "release_check")
    again = lines.groupBy("load_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("load_id", F.lit(True).alias("_again"))
    counted = lines.join(sized(again, config.broadcast_row_limit), "load_id", "left").groupBy("statement_recipient", "month").agg(
        F.count(F.lit(1)).alias("lines"), F.count("_again").alias("repeated_lines"),
        F.count_if(F.col("final_total").isNull()).alias("no_net_lines"),
        F.count_if((F.col("tons") <= 0) | (F.col("tons") > max_tons)).alias("weight_lines"),
        money_total("final_total").alias("net_total"))
    recipient = F.expr(terms()["statement_recipient"]).alias("statement_recipient")
    missed = pricing.join_drivers(rated.where("rate_choice IS NULL"), dims.registry).withColumnRenamed(
        "_reg_statement_type", "statement_type").select("load_id", recipient, month).distinct()
    missed = missed.groupBy("statement_recipient", "month").agg(F.count(F.lit(1)).alias("unpriced_loads"))
    counts = ["lines", "repeated_lines", "no_net_lines", "weight_lines", "unpriced_loads"]
    both = counted.unionByName(missed, allowMissingColumns=True).groupBy("statement_recipient", "month").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in counts], money_total("net_total").alias("net_total"))
    problems = sum((F.col(c) for c in counts[1:]), F.lit(0))
    known = F.col("statement_recipient").isNotNull() & F.col("month").isNotNull()
    return both.withColumn("ready", known & (problems == 0))


def dropped_corrections(statuses: DataFrame, tables: FreightTables, config: BillingConfig = BillingConfig()) -> DataFrame:
    """What accepted tickets earn, and what they would with the last correction that was dropped as a duplicate.

    ``statuses`` are tickets with their resolved names and intake status. Only corrections
    with another weight or delivery date count.
    """
    last = statuses.where("status = 'duplicate'").groupBy("ticket_number").agg(
        F.max(F.struct("arrival_seq", "tons", "delivery_date")).alias("c"))
    changed = (F.col("c.tons") != F.col("tons")) | (F.col("c.delivery_date") != F.col("delivery_date"))
    pairs = stored(statuses.where("status = 'accepted'").join(last, "ticket_number").where(changed), "dropped_corrections")
    as_load = pairs.withColumn("load_id", F.col("arrival_seq"))
    versions = as_load.withColumn("_corrected", F.lit(False)).unionByName(
        as_load.withColumns({"tons": F.col("c.tons"), "delivery_date": F.col("c.delivery_date"), "_corrected": F.lit(True)}))
    priced = pricing.statements(tables.replace(loads=versions), config, carry=("_corrected",))
    nets = priced.groupBy("load_id").agg(
        money_sum(F.when(~F.col("_corrected"), F.col("final_total"))).alias("billed_net"),
        money_sum(F.when(F.col("_corrected"), F.col("final_total"))).alias("corrected_net"))
    return pairs.join(nets, F.col("arrival_seq") == nets["load_id"], "left").select(
        "arrival_seq", "ticket_number", F.col("c.arrival_seq").alias("correction_seq"),
        F.col("tons").alias("billed_tons"), F.col("c.tons").alias("corrected_tons"),
        F.col("delivery_date").alias("billed_delivery_date"), F.col("c.delivery_date").alias("corrected_delivery_date"),
        "billed_net", "corrected_net")


# Reference SQL (DuckDB dialect) of these checks.
RESTATED_STATEMENTS_SQL = f"""
SELECT statement_recipient, statement_date, count(*) FILTER (NOT late) AS on_time_lines, count(*) FILTER (late) AS late_lines,
       CAST(coalesce(sum(final_total) FILTER (NOT late), 0) AS DECIMAL(38,2)) AS on_time_total,
       CAST(coalesce(sum(final_total) FILTER (late), 0) AS DECIMAL(38,2)) AS late_total,
       max(created_at) FILTER (late) AS last_entered_at
FROM (SELECT s.*, l.created_at, coalesce(CAST(l.created_at AS DATE) > s.statement_date, FALSE) AS late
      FROM ({pricing.PRICED_LOADS_SQL}) s JOIN loads l USING (load_id))
WHERE statement_recipient IS NOT NULL AND statement_date IS NOT NULL
GROUP BY 1, 2 HAVING late_lines > 0
"""

RELEASE_CHECK_SQL = f"""
WITH st AS (SELECT *, count(*) OVER (PARTITION BY load_id) AS times FROM ({pricing.PRICED_LOADS_SQL})),
missed AS (
    SELECT DISTINCT l.load_id, if(p.statement_type = 'individual', l.driver_name, l.company_name) AS recipient, l.statement_date
    FROM loads l JOIN drivers p ON lower(p.driver_name) = lower(l.driver_name)
    WHERE NOT EXISTS (FROM rates r WHERE lower(r.pick_up) = lower(l.pick_up) AND lower(r.drop_off) = lower(l.drop_off)
                      AND (r.company_name IS NULL OR r.company_name = l.company_name)
                      AND l.delivery_date BETWEEN r.start_date AND r.end_date)
),
parts AS (
    SELECT statement_recipient, statement_date, 1 AS line, times > 1 AS again, final_total IS NULL AS no_net,
           tons <= 0 OR tons > 100 AS odd, 0 AS unpriced, final_total FROM st
    UNION ALL SELECT recipient, statement_date, 0, FALSE, FALSE, FALSE, 1, NULL FROM missed
)
SELECT statement_recipient, CAST(date_trunc('month', statement_date) AS DATE) AS month, CAST(sum(line) AS BIGINT) AS lines,
       count(*) FILTER (again) AS repeated_lines, count(*) FILTER (no_net) AS no_net_lines, count(*) FILTER (odd) AS weight_lines,
       CAST(sum(unpriced) AS BIGINT) AS unpriced_loads, CAST(coalesce(sum(final_total), 0) AS DECIMAL(38,2)) AS net_total,
       statement_recipient IS NOT NULL AND month IS NOT NULL
         AND repeated_lines + no_net_lines + weight_lines + unpriced_loads = 0 AS ready
FROM parts GROUP BY 1, 2
"""


def _dropped_corrections_sql() -> str:
    from haulbill.operators.cleaning import INTAKE_STATUS_SQL

    net = lambda loads: f"SELECT load_id, sum(final_total) AS net FROM ({pricing.PRICED_LOADS_SQL.replace(' loads l', f' {loads} l')}) GROUP BY 1"
    return f"""
WITH seen AS MATERIALIZED (
    SELECT t.* REPLACE (s.driver_name AS driver_name, s.company_name AS company_name), s.status, t.arrival_seq AS load_id
    FROM tickets t JOIN ({INTAKE_STATUS_SQL}) s USING (arrival_seq)
),
pairs AS MATERIALIZED (
    SELECT a.*, c.arrival_seq AS correction_seq, c.tons AS new_tons, c.delivery_date AS new_date
    FROM seen a JOIN seen c ON c.ticket_number = a.ticket_number AND a.status = 'accepted' AND c.status = 'duplicate'
    QUALIFY row_number() OVER (PARTITION BY a.arrival_seq ORDER BY c.arrival_seq DESC) = 1
),
corrected AS (SELECT * REPLACE (new_tons AS tons, new_date AS delivery_date) FROM pairs)
SELECT arrival_seq, ticket_number, correction_seq, tons AS billed_tons, new_tons AS corrected_tons,
       delivery_date AS billed_delivery_date, new_date AS corrected_delivery_date,
       CAST(b.net AS DECIMAL(38,2)) AS billed_net, CAST(c.net AS DECIMAL(38,2)) AS corrected_net
FROM pairs LEFT JOIN ({net('pairs')}) b ON b.load_id = arrival_seq LEFT JOIN ({net('corrected')}) c ON c.load_id = arrival_seq
WHERE tons <> new_tons OR delivery_date <> new_date
"""


DROPPED_CORRECTIONS_SQL = _dropped_corrections_sql()
