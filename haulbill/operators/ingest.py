"""The insert path: from typed tickets to accepted ledger loads.

``ingest_tickets`` is a pure DataFrame function: it resolves typed names
against the registry, classifies every ticket as accepted, duplicate or
rejected against the ledger and within the batch, and numbers the accepted
loads above the ledger's largest ``load_id``. ``run_ingest_batch`` adds the
storage side: the classified batch is written once, and the ledger batch and
the quarantine are then written from that stored result, so every output comes
from the same computation even if tasks are retried.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from haulbill.operators.dimension import BROADCAST_ROW_LIMIT
from haulbill.operators.cleaning import classify_tickets, resolve_drivers
from haulbill.operators.ids import id_above, lowest_of
from haulbill.schemas import LEDGER_COLUMNS, LOADS, TICKETS
from haulbill.sources import ledger as ledger_io

STATUS_COLUMNS = [
    "arrival_seq", "ticket_number", "typed_driver_name", "typed_company_name",
    "driver_name", "company_name", "status", "load_id",
]


def ingest_tickets(
    tickets: DataFrame,
    drivers: DataFrame,
    ledger: DataFrame,
    max_rows: int = BROADCAST_ROW_LIMIT,
    start_id: int | None = None,
    with_ids: bool = True,
    fold_registry: bool = False,
) -> DataFrame:
    """Every ticket with its resolved names, status and (when accepted) new load_id.

    With ``with_ids=False`` the load_id column is left NULL, for reports that
    need statuses only.
    """
    resolved = resolve_drivers(tickets, drivers, max_rows, fold_registry)
    classified = classify_tickets(resolved, ledger, max_rows)
    if not with_ids:
        return classified.withColumn("load_id", F.lit(None).cast("bigint"))
    if start_id is None:
        start_id = ledger.agg(F.max("load_id")).first()[0] or 0
    number = id_above(start_id, "arrival_seq", lowest_of(tickets, "arrival_seq"))
    return classified.withColumn("load_id", F.when(F.col("status") == "accepted", number))


@dataclass(frozen=True)
class IngestPaths:
    """Where one intake writes: the ledger, the quarantine and the stored statuses."""

    ledger: str
    quarantine: str
    status: str


def run_ingest_batch(
    spark: SparkSession,
    tickets: DataFrame,
    drivers: DataFrame,
    base_loads: DataFrame,
    paths: IngestPaths,
    batch_id: int,
    max_rows: int = BROADCAST_ROW_LIMIT,
    extra_columns: tuple[str, ...] = (),
    base_max_id: int | None = None,
    base_tickets: DataFrame | None = None,
) -> DataFrame:
    """Ingest one batch and persist it; rerunning the same batch changes nothing.

    Returns the stored statuses of the batch (ticket columns plus typed names,
    status, load_id and any ``extra_columns`` of ``tickets``). ``base_max_id``
    is the largest load_id of ``base_loads`` when the caller already knows it
    (a stream computes it once), so only appended batches are scanned for ids.
    ``base_tickets`` are the ticket numbers of ``base_loads`` where they are indexed.
    """
    ledger = ledger_io.read_ledger(spark, base_loads, paths.ledger, exclude_batch=batch_id)
    if base_tickets is not None and base_max_id is not None:
        appended = ledger_io.read_ledger(spark, base_loads.limit(0), paths.ledger, exclude_batch=batch_id)
        ledger = base_tickets.select("ticket_number").unionAll(appended.select("ticket_number"))
    start_id = None
    if base_max_id is not None:
        appended = ledger_io.read_batches(spark, paths.ledger, LOADS).where(
            F.col(ledger_io.BATCH_COLUMN) != batch_id).agg(F.max("load_id")).first()[0]
        start_id = max(base_max_id, appended or 0)
    result = ingest_tickets(tickets, drivers, ledger, max_rows, start_id=start_id)
    keep = [f.name for f in TICKETS.fields] + ["typed_driver_name", "typed_company_name",
                                               "driver_id", "status", "load_id", *extra_columns]
    ledger_io.write_batch(result.select(*keep), paths.status, batch_id)
    stored = spark.read.parquet(f"{paths.status}/{ledger_io.BATCH_COLUMN}={batch_id}")
    ledger_io.append_loads(stored.where(F.col("status") == "accepted").select(*LEDGER_COLUMNS),
                           paths.ledger, batch_id)
    ledger_io.write_batch(stored.where(F.col("status") != "accepted"), paths.quarantine, batch_id)
    return stored
