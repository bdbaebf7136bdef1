"""Continuous intake of tickets and webhook payloads.

Each micro-batch runs the same insert path as a batch ingest inside
``foreachBatch``. The ledger is the deduplication state: a micro-batch is
checked against the base ledger plus every earlier micro-batch's accepted
loads, so a redelivered ticket is dropped however late it comes. The base
ledger's largest load_id is read once per stream, and its ticket numbers are kept
in an index that a small micro-batch looks up without reading it whole; each micro-batch scans only
the appended batches for newer ids. Every output
of micro-batch ``n`` goes to a ``batch_id=n`` folder that a replay of the same
batch replaces, and the checkpoint records progress, so stops and restarts
neither lose nor repeat rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from haulbill.operators import ingest
from haulbill.operators.cleaning import UNKNOWN
from haulbill.operators.dimension import BROADCAST_ROW_LIMIT, sized
from haulbill.sources import ledger as ledger_io
from haulbill.sources.payloads import parse_ticket_payloads


_DELIVERY = T.StructType([T.StructField("delivery_id", T.StringType(), True)])


@dataclass(frozen=True)
class StreamPaths:
    """Folders of a continuous intake: ledger batches, statuses, quarantine, review queue, checkpoint."""

    root: str

    @property
    def ingest(self) -> ingest.IngestPaths:
        return ingest.IngestPaths(f"{self.root}/ledger", f"{self.root}/quarantine", f"{self.root}/status")

    @property
    def malformed(self) -> str:
        return f"{self.root}/malformed"

    @property
    def review(self) -> str:
        return f"{self.root}/review_queue"

    @property
    def tickets(self) -> str:
        return f"{self.root}/base_tickets"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"


def stream_ingest_tickets(tickets: DataFrame, drivers: DataFrame, base_loads: DataFrame, paths: StreamPaths,
                          available_now: bool = True) -> StreamingQuery:
    """Run the insert path over a streaming ticket feed."""
    spark = tickets.sparkSession
    base_max = base_loads.agg(F.max("load_id")).first()[0] or 0
    known = ledger_io.index_tickets(base_loads, paths.tickets)

    def process(batch: DataFrame, batch_id: int) -> None:
        ingest.run_ingest_batch(spark, batch, drivers, base_loads, paths.ingest, batch_id, base_max_id=base_max,
                                base_tickets=known)

    writer = tickets.writeStream.foreachBatch(process).option("checkpointLocation", paths.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def with_arrival_order(payloads: DataFrame) -> DataFrame:
    """Add ``arrival_seq``: each payload's position by (sent_at, delivery_id), from 1.

    Payloads are numbered within their minute and shifted by the minutes before.
    """
    cut = payloads.withColumn("_minute", F.floor(F.unix_seconds("sent_at") / 60))
    before = Window.orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    # One row per minute: the ordered window over them is small.
    starts = cut.groupBy("_minute").agg(F.count(F.lit(1)).alias("_n")).select(
        "_minute", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy("_minute").orderBy("sent_at", "delivery_id"))
    return cut.join(starts, "_minute").withColumn("arrival_seq", F.col("_start") + inside).drop("_minute", "_start")


def stream_ingest_payloads(payloads: DataFrame, drivers: DataFrame, base_loads: DataFrame, paths: StreamPaths,
                           available_now: bool = True) -> StreamingQuery:
    """Parse, clean, deduplicate and append webhook payloads as they arrive."""
    spark = payloads.sparkSession
    base_max = base_loads.agg(F.max("load_id")).first()[0] or 0
    known = ledger_io.index_tickets(base_loads, paths.tickets)

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_ticket_payloads(batch).dropDuplicates(["delivery_id"])
        stored = [ledger_io.read_batches(spark, path, _DELIVERY) for path in (paths.ingest.status, paths.malformed)]
        history = stored[0].union(stored[1]).where(F.col(ledger_io.BATCH_COLUMN) != batch_id).select("delivery_id")
        # Only the deliveries of this batch are looked up in the history, map-side when they fit.
        ids = parsed.select("delivery_id").distinct()
        seen = history.join(sized(ids, BROADCAST_ROW_LIMIT), "delivery_id", "left_semi").distinct()
        fresh = parsed.join(seen, "delivery_id", "left_anti")
        ledger_io.write_batch(fresh.where(F.col("malformed")), paths.malformed, batch_id)
        tickets = with_arrival_order(fresh.where(~F.col("malformed"))).withColumn("created_at", F.col("sent_at"))
        stored = ingest.run_ingest_batch(spark, tickets, drivers, base_loads, paths.ingest, batch_id,
                                         extra_columns=("delivery_id", "sent_at"), base_max_id=base_max,
                                         base_tickets=known)
        review = stored.where((F.col("status") == "accepted") & (F.col("driver_name") == F.lit(UNKNOWN)))
        ledger_io.write_batch(review.select("delivery_id", "ticket_number", "typed_driver_name",
                                            "typed_company_name", "sent_at"), paths.review, batch_id)

    writer = payloads.writeStream.foreachBatch(process).option("checkpointLocation", paths.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
