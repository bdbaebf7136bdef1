"""Intake jobs: name matching, duplicate guards, ingest batches and payloads.

Jobs that write (the ingest batches and their ledger) use a fresh folder under
the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from haulbill.functions.dates import month_start, utc_date
from haulbill.functions.names import match_key
from haulbill.operators import audit, cleaning, ingest
from haulbill.operators.aliases import alias_components as cluster_aliases
from haulbill.operators.ids import assign_ids
from haulbill.operators.similarity import suggest_drivers
from haulbill.session import job_dir
from haulbill.sources import ledger as ledger_io
from haulbill.sources import payloads
from haulbill.sources.tables import CAST_ERRORS, load_table, read_table, table_path


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return load_table(spark, base_dir, name)


def name_match_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Match keys of the typed driver and company names of every ticket."""
    tickets = _t(spark, base_dir, "tickets")
    return tickets.select("arrival_seq", match_key(F.col("driver_name")).alias("driver_key"),
                          match_key(F.col("company_name")).alias("company_key"))


def driver_match_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every registry driver containing what was typed, per distinct typed pair."""
    cand = cleaning.match_candidates(_t(spark, base_dir, "tickets"), _t(spark, base_dir, "drivers"))
    return cand.select("typed_driver_name", "typed_company_name", "driver_id", "exact")


def resolve_ticket_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The registry driver of every ticket, or Unknown."""
    out = cleaning.resolve_drivers(_t(spark, base_dir, "tickets"), _t(spark, base_dir, "drivers"))
    return out.select("arrival_seq", "driver_id", "driver_name", "company_name")


def drop_known_tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickets whose number the ledger does not hold yet."""
    kept = cleaning.drop_known_tickets(_t(spark, base_dir, "tickets"), _t(spark, base_dir, "loads"))
    return kept.select("arrival_seq", "ticket_number")


def first_ticket_wins(spark: SparkSession, base_dir: str) -> DataFrame:
    """The earliest complete submission of each ticket number."""
    return cleaning.first_ticket_wins(_t(spark, base_dir, "tickets")).select("ticket_number", "arrival_seq")


def assign_load_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """New load ids above the ledger's largest, increasing in arrival order."""
    tickets = _t(spark, base_dir, "tickets").select("arrival_seq")
    start = _t(spark, base_dir, "loads").agg(F.max("load_id")).first()[0] or 0
    return assign_ids(tickets, "load_id", "arrival_seq", start)


def ingest_batch_statuses(spark: SparkSession, base_dir: str, with_ids: bool = True) -> DataFrame:
    """Statuses of the whole ticket feed ingested as one batch against the ledger (nothing written)."""
    return ingest.ingest_tickets(_t(spark, base_dir, "tickets"), _t(spark, base_dir, "drivers"),
                                 _t(spark, base_dir, "loads"), with_ids=with_ids)


def _run_batch(spark: SparkSession, base_dir: str, work: str, batch_id: int) -> DataFrame:
    paths = ingest.IngestPaths(f"{work}/ledger", f"{work}/quarantine", f"{work}/status")
    tickets = read_table(spark, table_path(base_dir, "tickets"), "tickets", flag_errors=True)
    return ingest.run_ingest_batch(spark, tickets, _t(spark, base_dir, "drivers"), _t(spark, base_dir, "loads"), paths,
                                   batch_id, extra_columns=(CAST_ERRORS,))


def ingest_ticket_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest the ticket feed as one batch: ledger append, quarantine, and every ticket's status."""
    stored = _run_batch(spark, base_dir, job_dir(spark, "ingest_ticket_batch"), 1)
    return stored.select(*ingest.STATUS_COLUMNS)


def replay_ingest_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run batch 1, run it again as after a stop, and return the ledger."""
    work = job_dir(spark, "replay_ingest_batch")
    _run_batch(spark, base_dir, work, 1)
    _run_batch(spark, base_dir, work, 1)
    return ledger_io.read_ledger(spark, _t(spark, base_dir, "loads"), f"{work}/ledger")


def unknown_review_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loads billed to Unknown, from the ledger and from the ingested feed."""
    loads = _t(spark, base_dir, "loads")
    ledger_rows = cleaning.review_queue(loads).select(
        F.lit("ledger").alias("source"), "load_id", "ticket_number",
        F.lit(None).cast("string").alias("typed_driver_name"),
        F.lit(None).cast("string").alias("typed_company_name"), "delivery_date")
    batch = ingest_batch_statuses(spark, base_dir)
    batch_rows = batch.where((F.col("status") == "accepted") & (F.col("driver_name") == cleaning.UNKNOWN)).select(
        F.lit("batch").alias("source"), "load_id", "ticket_number", "typed_driver_name", "typed_company_name",
        "delivery_date")
    return ledger_rows.unionByName(batch_rows)


def duplicate_ticket_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticket numbers submitted more than once or already billed, and how the copies differ."""
    tickets = _t(spark, base_dir, "tickets").where(F.col("ticket_number").isNotNull())
    per = tickets.groupBy("ticket_number").agg(
        F.count(F.lit(1)).alias("submissions"),
        F.min("arrival_seq").alias("first_arrival_seq"),
        F.countDistinct("tons").alias("distinct_tons"),
        F.countDistinct("delivery_date").alias("distinct_delivery_dates"),
    )
    known = _t(spark, base_dir, "loads").select("ticket_number").where(
        F.col("ticket_number").isNotNull()).distinct().withColumn("in_ledger", F.lit(True))
    out = per.join(known, "ticket_number", "left").withColumn("in_ledger", F.coalesce("in_ledger", F.lit(False)))
    return out.where((F.col("submissions") > 1) | F.col("in_ledger")).select(
        "ticket_number", "submissions", "first_arrival_seq", "in_ledger", "distinct_tons", "distinct_delivery_dates")


def ticket_lateness(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many days after delivery tickets arrive, per submission month."""
    t = _t(spark, base_dir, "tickets").where(F.col("created_at").isNotNull() & F.col("delivery_date").isNotNull())
    days = F.datediff(utc_date("created_at"), F.col("delivery_date"))
    bucket = (F.when(days < 0, "future").when(days <= 2, "0-2").when(days <= 20, "3-20")
              .when(days <= 90, "21-90").otherwise("91+"))
    return t.groupBy(month_start(utc_date("created_at")).alias("month"), bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("tickets"))


def intake_status_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted, duplicate, rejected and unmatched tickets per day of arrival."""
    s = ingest_batch_statuses(spark, base_dir, with_ids=False)
    status = F.col("status")
    return s.groupBy(utc_date("created_at").alias("day")).agg(
        F.count(F.when(status == "accepted", 1)).alias("accepted"),
        F.count(F.when(status == "duplicate", 1)).alias("duplicate"),
        F.count(F.when(status == "rejected", 1)).alias("rejected"),
        F.count(F.when((status == "accepted") & (F.col("driver_name") == cleaning.UNKNOWN), 1)).alias("unknown_driver"),
    )


def similar_driver_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Likely registry drivers, by trigram similarity, for tickets that matched nobody."""
    drivers = _t(spark, base_dir, "drivers")
    resolved = cleaning.resolve_drivers(_t(spark, base_dir, "tickets"), drivers)
    unmatched = resolved.where(
        (F.col("driver_name") == cleaning.UNKNOWN) & F.col("typed_driver_name").rlike(r"[\p{L}\p{N}]"))
    return suggest_drivers(unmatched, drivers)


def alias_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clusters of typed driver spellings linked through shared ticket numbers."""
    return cluster_aliases(_t(spark, base_dir, "tickets"))


def parse_ticket_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Webhook payloads as typed ticket columns, malformed ones flagged."""
    return payloads.parse_ticket_payloads(_t(spark, base_dir, "ticket_payloads"))


def webhook_intake_audit(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Account for every webhook delivery; those not accepted go to a quarantine with their raw payload."""
    out = out_dir or job_dir(spark, "webhook_intake_audit")
    audit.audit_deliveries(_t(spark, base_dir, "ticket_payloads"), _t(spark, base_dir, "loads")).write.mode(
        "overwrite").parquet(f"{out}/deliveries")
    deliveries = spark.read.parquet(f"{out}/deliveries")
    deliveries.where("outcome <> 'accepted'").write.mode("overwrite").partitionBy("outcome").parquet(f"{out}/quarantine")
    return deliveries.select(*audit.AUDIT_COLUMNS)


def payload_field_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each form field is missing or unreadable, per form version."""
    return payloads.payload_field_profile(_t(spark, base_dir, "ticket_payloads"))



# Reference SQL (DuckDB dialect) of the ticket reports.
DUPLICATE_TICKET_REPORT_SQL = """
WITH per AS (
    SELECT ticket_number, count(*) AS submissions, min(arrival_seq) AS first_arrival_seq,
           count(DISTINCT tons) AS distinct_tons, count(DISTINCT delivery_date) AS distinct_delivery_dates
    FROM tickets WHERE ticket_number IS NOT NULL GROUP BY 1
)
SELECT ticket_number, submissions, first_arrival_seq,
       ticket_number IN (SELECT ticket_number FROM loads WHERE ticket_number IS NOT NULL) AS in_ledger,
       distinct_tons, distinct_delivery_dates
FROM per
WHERE submissions > 1 OR ticket_number IN (SELECT ticket_number FROM loads WHERE ticket_number IS NOT NULL)
"""

TICKET_LATENESS_SQL = """
SELECT CAST(date_trunc('month', CAST(created_at AS DATE)) AS DATE) AS month,
       CASE WHEN d < 0 THEN 'future' WHEN d <= 2 THEN '0-2' WHEN d <= 20 THEN '3-20'
            WHEN d <= 90 THEN '21-90' ELSE '91+' END AS bucket,
       count(*) AS tickets
FROM (SELECT created_at, CAST(created_at AS DATE) - delivery_date AS d FROM tickets
      WHERE created_at IS NOT NULL AND delivery_date IS NOT NULL)
GROUP BY 1, 2
"""
