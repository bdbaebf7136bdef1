"""Follow-up jobs for money that is missing or was paid twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from haulbill.operators import ingest, pricing, tracing
from haulbill.plans.intake import ingest_batch_statuses
from haulbill.schemas import LEDGER_COLUMNS
from haulbill.session import stored
from haulbill.sources.payloads import parse_ticket_payloads
from haulbill.sources.tables import load_freight_tables, load_table
from haulbill.streaming.intake import with_arrival_order


def _accepted(statuses: DataFrame) -> DataFrame:
    return statuses.where("status = 'accepted'").select(*LEDGER_COLUMNS)


def _with_tickets(spark: SparkSession, base_dir: str, loads: DataFrame) -> DataFrame:
    """The ledger once the ticket feed is taken in."""
    return loads.select(*LEDGER_COLUMNS).unionByName(_accepted(ingest_batch_statuses(spark, base_dir)))


def find_double_paid_tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickets that entered the ledger again under another spelling, and what was paid on the repeats."""
    tables = load_freight_tables(spark, base_dir)
    ledger = stored(_with_tickets(spark, base_dir, tables.loads), "ledger")
    return tracing.double_paid_tickets(tables.replace(loads=ledger))


def reprice_with_clean_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loads that are unbilled or wrongly priced because of stray characters in lane and company names."""
    return tracing.clean_name_repricing(load_freight_tables(spark, base_dir))


def trace_ticket_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Follow every ticket number from webhook and feed through intake and pricing to its net."""
    tables, tickets = load_freight_tables(spark, base_dir), load_table(spark, base_dir, "tickets")
    deliveries = stored(parse_ticket_payloads(load_table(spark, base_dir, "ticket_payloads")), "deliveries")
    ledger = stored(_with_tickets(spark, base_dir, tables.loads), "ledger")
    arrived = with_arrival_order(deliveries.dropDuplicates(["delivery_id"]).where("NOT malformed")).withColumn(
        "created_at", F.col("sent_at"))
    late = stored(_accepted(ingest.ingest_tickets(arrived, tables.drivers, ledger)), "ledger")
    ledger = ledger.unionByName(late)
    return tracing.payment_trace(deliveries, tickets, ledger, pricing.statements(tables.replace(loads=ledger)))
