"""Where the money for a ticket went: payments on repeats, lost to spelling, or stopped on the way."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from haulbill.config import BillingConfig
from haulbill.functions.money import money_sum, money_total
from haulbill.functions.names import match_key
from haulbill.operators import pricing
from haulbill.operators.cleaning import INTAKE_STATUS_SQL
from haulbill.operators.dimension import BROADCAST_ROW_LIMIT, sized
from haulbill.session import stored
from haulbill.sources.tables import FreightTables


def loose_ticket_key(number: Column) -> Column:
    """A ticket number's letters and digits in lower case, without a leading ``tk``."""
    return F.regexp_replace(F.regexp_replace(F.lower(number), "[^a-z0-9]", ""), "^tk", "")


def double_paid_tickets(tables: FreightTables, config: BillingConfig = BillingConfig(),
                        max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Tickets that the ledger holds more than once under different spellings, and what the repeats were paid.

    The entry with the lowest ``load_id`` is the first. Only repeated tickets are priced, each
    entry by itself even if the ledger holds a row twice.
    """
    keyed = tables.loads.withColumn("ticket_key", loose_ticket_key(F.col("ticket_number"))).where("ticket_key <> ''")
    again = keyed.groupBy("ticket_key").agg(F.count(F.lit(1)).alias("entries")).where("entries > 1").select("ticket_key")
    entries = stored(keyed.join(sized(again, max_rows), "ticket_key", "left_semi").withColumn("_place", F.col("load_id"))
                     .withColumn("load_id", F.monotonically_increasing_id()), "repeated_tickets")
    nets = pricing.statements(tables.replace(loads=entries), config).groupBy("load_id").agg(
        money_total("final_total").alias("net"))
    what = F.struct("delivery_date", "tons")
    found = entries.join(nets, "load_id", "left").groupBy("ticket_key").agg(
        F.count(F.lit(1)).alias("entries"), F.sort_array(F.collect_set("ticket_number")).alias("ticket_numbers"),
        F.min(what).eqNullSafe(F.max(what)).alias("same_load"),
        F.min(F.struct("_place", "load_id", F.coalesce("net", F.lit(0)).cast("decimal(38,2)").alias("net")))["net"].alias("first_net"),
        money_total("net").alias("_all"))
    return found.select("ticket_key", "entries", "ticket_numbers", "same_load", "first_net",
                        (F.col("_all") - F.col("first_net")).cast("decimal(38,2)").alias("repeat_net"))


def _clean(name: str) -> Column:
    """Letters and digits in lower case; NULL, which equals nothing, if there are none."""
    return F.nullif(F.lower(match_key(F.col(name))), F.lit(""))


def with_clean_names(tables: FreightTables) -> FreightTables:
    """The tables with lanes and companies as clean keys, so that they are compared without regard to spelling.

    A rate whose company has no letter or digit belongs to nobody; it doesn't become a fallback for all.
    """
    lane = {c: _clean(c) for c in ("pick_up", "drop_off")}
    company = {"company_name": _clean("company_name")}
    rates = tables.rates.where(F.col("company_name").isNull() | _clean("company_name").isNotNull())
    return tables.replace(loads=tables.loads.withColumns(lane | company), rates=rates.withColumns(lane | company),
                          dispatch_rates=tables.dispatch_rates.withColumns(company))


def clean_name_repricing(tables: FreightTables, config: BillingConfig = BillingConfig()) -> DataFrame:
    """Loads that earn another net once stray spaces, accents and punctuation in lanes and companies are ignored."""
    nothing = F.lit(None).cast("decimal(18,2)")
    now = pricing.statements(tables, config).select("load_id", F.col("final_total").alias("now"), nothing.alias("clean"))
    clean = pricing.statements(with_clean_names(tables), config).select("load_id", nothing.alias("now"),
                                                                        F.col("final_total").alias("clean"))
    nets = now.unionAll(clean).groupBy("load_id").agg(money_sum("now").alias("current_net"),
                                                      money_sum("clean").alias("clean_net"))
    return nets.where(~F.col("current_net").eqNullSafe(F.col("clean_net")))


def payment_trace(deliveries: DataFrame, tickets: DataFrame, ledger: DataFrame, priced: DataFrame) -> DataFrame:
    """How far each ticket number came: delivered, submitted, accepted, priced, billed.

    ``deliveries`` are parsed webhook payloads and ``priced`` are the statement rows of ``ledger``. Each
    source adds its marks to a number, and one grouping gathers them. ``stage`` is ``billed`` when there
    is a net, ``no_net`` when the priced rows have none, ``unpriced`` when the ledger holds the number but
    no rate or driver fits, and else ``rejected``.
    """
    marks = {"deliveries": "bigint", "submissions": "bigint", "held": "boolean", "priced": "boolean",
             "recipient": "string", "final_total": "decimal(38,2)"}

    def marked(rows: DataFrame, **given: Column) -> DataFrame:
        columns = [given.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in marks.items()]
        return rows.where("ticket_number IS NOT NULL").select("ticket_number", *columns)

    once = deliveries.where("delivery_id IS NOT NULL").select("ticket_number", "delivery_id").distinct()
    seen = deliveries.where("delivery_id IS NULL")
    yes = F.lit(True)
    parts = (marked(once, deliveries=F.lit(1)).unionAll(marked(seen)).unionAll(marked(tickets, submissions=F.lit(1)))
             .unionAll(marked(ledger, held=yes))
             .unionAll(marked(priced, priced=yes, recipient=F.col("statement_recipient"), final_total=F.col("final_total"))))
    found = parts.groupBy("ticket_number").agg(
        F.coalesce(F.sum("deliveries"), F.lit(0)).alias("deliveries"),
        F.coalesce(F.sum("submissions"), F.lit(0)).alias("submissions"),
        F.sort_array(F.collect_set("recipient")).alias("recipients"), money_sum("final_total").alias("net"),
        F.max("priced").alias("priced"), F.max("held").alias("held"))
    stage = F.when(F.col("net").isNotNull(), "billed").when(F.col("priced"), "no_net").when(F.col("held"), "unpriced")
    return found.select("ticket_number", "deliveries", "submissions", "recipients", "net",
                        stage.otherwise("rejected").alias("stage"))


def _nets(loads: str, sql: str = pricing.PRICED_LOADS_SQL) -> str:
    return f"SELECT load_id, sum(final_total) AS net FROM ({sql.replace(' loads l', f' {loads} l')}) GROUP BY 1"


# Reference SQL (DuckDB dialect).
DOUBLE_PAID_TICKETS_SQL = f"""
WITH entries AS MATERIALIZED (
    SELECT * REPLACE (row_number() OVER (ORDER BY part, place) AS load_id),
           regexp_replace(regexp_replace(lower(ticket_number), '[^a-z0-9]', '', 'g'), '^tk', '') AS ticket_key
    FROM (SELECT 1 AS part, load_id AS place, * FROM loads
          UNION ALL BY NAME
          SELECT 2 AS part, arrival_seq AS place, arrival_seq AS load_id,
                 t.* EXCLUDE (arrival_seq) REPLACE (s.driver_name AS driver_name, s.company_name AS company_name)
          FROM tickets t JOIN ({INTAKE_STATUS_SQL}) s USING (arrival_seq) WHERE s.status = 'accepted')
)
SELECT ticket_key, count(*) AS entries, list_sort(list(DISTINCT ticket_number)) AS ticket_numbers,
       count(DISTINCT (delivery_date, tons)) = 1 AS same_load,
       CAST(coalesce(arg_min(coalesce(net, 0), load_id), 0) AS DECIMAL(38,2)) AS first_net,
       CAST(sum(coalesce(net, 0)) - arg_min(coalesce(net, 0), load_id) AS DECIMAL(38,2)) AS repeat_net
FROM entries LEFT JOIN ({_nets('entries')}) USING (load_id)
WHERE ticket_key <> '' GROUP BY 1 HAVING count(*) > 1
"""
