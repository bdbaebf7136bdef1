"""Streaming jobs run over the stored tables until the feed is drained.

Each job reads its table as a file stream with an ``availableNow`` trigger,
keeps its checkpoint and outputs in a fresh folder under the shared folder,
and returns the final result read back from those outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from haulbill.operators import ingest
from haulbill.schemas import LOADS, TICKET_PAYLOADS, TICKETS
from haulbill.session import job_dir
from haulbill.sources.tables import load_freight_tables, load_table
from haulbill.streaming import intake, payload_metrics
from haulbill.streaming import pricing as live
from haulbill.streaming.common import drain_in_order, file_stream, run_to_end

#: Size of the files that one micro-batch takes. Each micro-batch has a fixed cost, so a backlog of
#: many small files is drained in few of them.
BATCH_BYTES = 512 << 20


def _stream(spark: SparkSession, base_dir: str, table: str, schema) -> DataFrame:
    """The table as a stream, whether it is one file or a folder of part files."""
    return file_stream(spark, f"{base_dir}/{table}.parquet*", schema, max_bytes_per_trigger=BATCH_BYTES)


def stream_ingest_tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The insert path run continuously over the ticket feed; every ticket's final status."""
    paths = intake.StreamPaths(job_dir(spark, "stream_ingest_tickets"))
    drivers, loads = load_table(spark, base_dir, "drivers"), load_table(spark, base_dir, "loads")
    drain_in_order(spark, f"{base_dir}/tickets.parquet*", TICKETS, ["arrival_seq"],
                   lambda tickets: intake.stream_ingest_tickets(tickets, drivers, loads, paths))
    return spark.read.parquet(paths.ingest.status).select(*ingest.STATUS_COLUMNS)


def _payload_intake(spark: SparkSession, base_dir: str, job: str) -> tuple[intake.StreamPaths, DataFrame]:
    paths = intake.StreamPaths(job_dir(spark, job))
    drivers, loads = load_table(spark, base_dir, "drivers"), load_table(spark, base_dir, "loads")
    drain_in_order(spark, f"{base_dir}/ticket_payloads.parquet*", TICKET_PAYLOADS, ["sent_at", "delivery_id"],
                   lambda payloads: intake.stream_ingest_payloads(payloads, drivers, loads, paths))
    return paths, spark.read.parquet(paths.ingest.status)


def stream_ingest_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Continuous intake of webhook payloads; one row per accepted payload."""
    _, status = _payload_intake(spark, base_dir, "stream_ingest_payloads")
    return status.where(F.col("status") == "accepted").select(
        "delivery_id", "ticket_number", "driver_name", "company_name", "delivery_date", "tons", "load_id")


def stream_review_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    """The review queue of streamed payloads that matched no registered driver."""
    paths, _ = _payload_intake(spark, base_dir, "stream_review_queue")
    return spark.read.parquet(paths.review).select(
        "delivery_id", "ticket_number", "typed_driver_name", "typed_company_name", "sent_at")


def stream_duplicate_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticket numbers delivered more than once on the webhook stream."""
    root = job_dir(spark, "stream_duplicate_alerts")
    q = payload_metrics.stream_duplicate_alerts(_stream(spark, base_dir, "ticket_payloads", TICKET_PAYLOADS),
                                                f"{root}/updates", f"{root}/checkpoint")
    run_to_end(q)
    return payload_metrics.duplicate_alerts(spark, f"{root}/updates")


def stream_intake_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly webhook intake counts, malformed payloads included."""
    root = job_dir(spark, "stream_intake_hourly")
    q = payload_metrics.stream_intake_hourly(_stream(spark, base_dir, "ticket_payloads", TICKET_PAYLOADS),
                                             f"{root}/updates", f"{root}/checkpoint")
    run_to_end(q)
    return payload_metrics.intake_hourly(spark, f"{root}/updates")


def _live(spark: SparkSession, base_dir: str, job: str) -> live.PricedPaths:
    paths = live.PricedPaths(job_dir(spark, job))

    def dimensions():
        return load_freight_tables(spark, base_dir)

    run_to_end(live.stream_priced_loads(_stream(spark, base_dir, "loads", LOADS), dimensions, paths))
    live.refresh(spark, dimensions, paths)
    return paths


def stream_priced_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger loads priced as they land, repriced when the rate tables change."""
    return live.priced_rows(spark, _live(spark, base_dir, "stream_priced_loads"))


def stream_dashboard_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month-and-lane dashboard metrics kept current as loads land."""
    return live.dashboard_metrics(spark, _live(spark, base_dir, "stream_dashboard_metrics"))


