"""Loads that were billed to Unknown move to their drivers once the registry has them.

What moves is stored first, one folder for each run. The ledger batches are then
brought in line with all stored moves, so a run that stops halfway is completed by
the next one, and a load that has moved once keeps its driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from haulbill.config import BillingConfig
from haulbill.functions.money import money_sum
from haulbill.operators import pricing
from haulbill.operators.cleaning import UNKNOWN, resolve_drivers, review_queue
from haulbill.operators.dimension import sized
from haulbill.operators.ingest import IngestPaths
from haulbill.schemas import LEDGER_COLUMNS, LOADS
from haulbill.session import stored
from haulbill.sources import ledger as ledger_io
from haulbill.sources.tables import FreightTables

_MOVED = T.StructType([T.StructField("arrival_seq", T.LongType()), *LOADS.fields])


def _correct_batches(spark: SparkSession, ledger_path: str, moves: DataFrame, max_rows: int) -> None:
    """Rewrite the ledger batches that still bill a moved load to Unknown; other batches aren't touched."""
    batch = ledger_io.BATCH_COLUMN
    ledger = ledger_io.read_batches(spark, ledger_path, LOADS)
    names = sized(moves.select("load_id", F.col("driver_name").alias("_driver"), F.col("company_name").alias("_company")), max_rows)
    stale = stored(review_queue(ledger).join(names, "load_id").select(batch).distinct(), "stale_batches")
    if stale.isEmpty():
        return
    rows = ledger.join(sized(stale, max_rows), batch, "left_semi").join(names, "load_id", "left")
    waits = (F.col("driver_name") == UNKNOWN) & F.col("_driver").isNotNull()
    named = {"driver_name": F.when(waits, F.col("_driver")).otherwise(F.col("driver_name")),
             "company_name": F.when(waits, F.col("_company")).otherwise(F.col("company_name"))}
    fixed = stored(rows.withColumns(named).select(*LEDGER_COLUMNS, batch), "corrected_batches")
    fixed.sortWithinPartitions(batch, "ticket_number").write.mode("overwrite").partitionBy(batch).options(
        partitionOverwriteMode="dynamic", **ledger_io.TICKET_FILTER).parquet(ledger_path)


def rebill_unknown_loads(spark: SparkSession, paths: IngestPaths, root: str, tables: FreightTables,
                         config: BillingConfig = BillingConfig()) -> DataFrame:
    """Match the typed names of Unknown loads with today's registry; return the loads that moved, and their nets.

    ``paths`` is where the intake keeps its ledger batches and statuses. ``root/moved`` collects the moves, and
    ``root/review_queue`` holds the loads that still wait for a driver. Load ids and statuses don't change.
    """
    limit = config.broadcast_row_limit
    earlier = ledger_io.read_batches(spark, f"{root}/moved", _MOVED)
    unknown = review_queue(spark.read.parquet(paths.status).where("status = 'accepted'"))
    waiting = unknown.join(earlier.select("load_id"), "load_id", "left_anti").select(
        "arrival_seq", *[c for c in LEDGER_COLUMNS if c not in ("driver_name", "company_name")],
        F.col("typed_driver_name").alias("driver_name"), F.col("typed_company_name").alias("company_name"))
    found = resolve_drivers(waiting, tables.drivers, limit).where(F.col("driver_name") != UNKNOWN)
    run = (earlier.agg(F.max(ledger_io.BATCH_COLUMN)).first()[0] or 0) + 1
    ledger_io.write_batch(found.select(*_MOVED.fieldNames()), f"{root}/moved", run)
    moves = ledger_io.read_batches(spark, f"{root}/moved", _MOVED)
    _correct_batches(spark, paths.ledger, moves, limit)
    review_queue(ledger_io.read_batches(spark, paths.ledger, LOADS)).write.mode("overwrite").parquet(f"{root}/review_queue")
    moved = moves.where(F.col(ledger_io.BATCH_COLUMN) == run)
    nets = pricing.statements(tables.replace(loads=moved), config).groupBy("load_id").agg(money_sum("final_total").alias("net"))
    return moved.join(nets, "load_id", "left").select("arrival_seq", "ticket_number", "driver_name", "company_name", "net")
