"""Live pricing of the growing ledger.

Loads are read as a stream; the registry and the rate tables are read fresh
for every micro-batch. Each micro-batch ``n`` stores its loads, its priced
rows, its month-and-lane metrics, an index of the lanes, companies and months in
it, and the fingerprint of the tables it was priced with, each in a
``batch_id=n`` folder that a replay replaces. A copy of those tables is kept once
for each fingerprint.

Because the statements relation is live, an edit of a rate table reprices past
loads. ``refresh`` compares the current tables with those that a batch was priced
with, finds through the index which batches hold loads that the difference can
affect, and prices only these loads again. Other batches aren't opened.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from haulbill.config import BillingConfig
from haulbill.functions.money import money_total
from haulbill.operators import edits, pricing
from haulbill.schemas import DISPATCH_RATES, DRIVERS, FSC_RATES, LEDGER_COLUMNS, LOADS, RATES, SUM_MONEY
from haulbill.session import stored
from haulbill.sources.ledger import BATCH_COLUMN, path_exists, read_batches, write_batch
from haulbill.sources.tables import FreightTables

Dimensions = Callable[[], FreightTables]

PRICE_TABLES = ("drivers", "rates", "fsc_rates", "dispatch_rates")
METRIC_KEYS = ["month", "pick_up_key", "drop_off_key"]
METRIC_SUMS = ["row_count", "tons", "subtotal_total", "fsc_total", "dispatch_fee_total", "net_total"]
_DYNAMIC = {"partitionOverwriteMode": "dynamic"}


@dataclass(frozen=True)
class PricedPaths:
    """Folders of a live pricing job."""

    root: str

    @property
    def loads(self) -> str:
        return f"{self.root}/loads"

    @property
    def priced(self) -> str:
        return f"{self.root}/priced"

    @property
    def metrics(self) -> str:
        return f"{self.root}/metrics"

    @property
    def index(self) -> str:
        return f"{self.root}/index"

    @property
    def tables(self) -> str:
        return f"{self.root}/tables"

    @property
    def versions(self) -> str:
        return f"{self.root}/versions"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"


def tables_fingerprint(tables: FreightTables) -> str:
    """Order-independent digest of the registry and rate tables."""
    parts = []
    for name in PRICE_TABLES:
        df = getattr(tables, name)
        row = df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()
        parts.append(f"{name}:{row[0]}:{row[1]}")
    return hashlib.sha256("|".join(parts).encode()).hexdigest()


def _keep_tables(tables: FreightTables, fingerprint: str, paths: PricedPaths) -> None:
    """Store the registry and rate tables under their fingerprint, unless they are there."""
    folder = f"{paths.tables}/{fingerprint}"
    spark = tables.rates.sparkSession
    for name in PRICE_TABLES:
        if not path_exists(spark, f"{folder}/{name}/_SUCCESS"):
            getattr(tables, name).write.mode("overwrite").parquet(f"{folder}/{name}")


def _kept_tables(tables: FreightTables, fingerprint: str, paths: PricedPaths) -> FreightTables:
    read = tables.rates.sparkSession.read
    return tables.replace(**{name: read.schema(getattr(tables, name).schema).parquet(f"{paths.tables}/{fingerprint}/{name}")
                             for name in PRICE_TABLES})


def metrics_by_batch(rows: DataFrame) -> DataFrame:
    """Month-and-lane sums of priced rows, per batch."""
    keyed = rows.withColumn("pick_up_key", F.lower("pick_up")).withColumn("drop_off_key", F.lower("drop_off"))
    return keyed.groupBy(BATCH_COLUMN, F.trunc("delivery_date", "month").alias("month"),
                         "pick_up_key", "drop_off_key").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("tons").cast(SUM_MONEY).alias("tons"),
        money_total("subtotal").alias("subtotal_total"),
        money_total("fsc_amount").alias("fsc_total"),
        money_total("dispatch_fee_total").alias("dispatch_fee_total"),
        money_total("final_total").alias("net_total"),
    )


def _replace(rows: DataFrame, path: str, batches: DataFrame) -> None:
    """Write ``rows`` over what ``batches`` held under ``path``; batches without rows become empty."""
    rows.write.mode("overwrite").options(**_DYNAMIC).partitionBy(BATCH_COLUMN).parquet(path)
    # Dynamic overwrite leaves the folders of batches without rows untouched.
    held = rows.select(F.col(BATCH_COLUMN).cast("long").alias(BATCH_COLUMN)).distinct()
    for row in batches.join(held, BATCH_COLUMN, "left_anti").collect():
        write_batch(rows.limit(0).drop(BATCH_COLUMN), path, row[0])


def _save(priced: DataFrame, paths: PricedPaths, batches: DataFrame) -> None:
    """Replace the priced rows and metrics of ``batches``."""
    rows = stored(priced, "priced_batches")
    _replace(rows, paths.priced, batches)
    _replace(stored(metrics_by_batch(rows), "priced_batches"), paths.metrics, batches)


def _mark(batches: DataFrame, fingerprint: str, paths: PricedPaths) -> None:
    """Note which tables the batches are now priced with."""
    versions = stored(batches.select(F.lit(fingerprint).alias("fingerprint"), BATCH_COLUMN), "priced_batches")
    versions.write.mode("overwrite").options(**_DYNAMIC).partitionBy(BATCH_COLUMN).parquet(paths.versions)


def price_batches(loads: DataFrame, tables: FreightTables, paths: PricedPaths, batches: DataFrame,
                  config: BillingConfig = BillingConfig()) -> None:
    """Price the stored ``loads`` of ``batches`` and replace only those batches' outputs."""
    fingerprint = tables_fingerprint(tables)
    _keep_tables(tables, fingerprint, paths)
    rows = pricing.statements(tables.replace(loads=loads.select(*LEDGER_COLUMNS, BATCH_COLUMN)), config,
                              carry=(BATCH_COLUMN,))
    _save(rows, paths, batches)
    _replace(stored(edits.batch_index(loads, BATCH_COLUMN), "priced_batches"), paths.index, batches)
    _mark(batches, fingerprint, paths)


def store_batches(loads: DataFrame, tables: FreightTables, paths: PricedPaths,
                  config: BillingConfig = BillingConfig()) -> None:
    """Take in and price ledger batches: ``loads`` with their ``batch_id``."""
    arrived = stored(loads.select(*LEDGER_COLUMNS, BATCH_COLUMN), "priced_batches")
    batches = stored(arrived.select(BATCH_COLUMN).distinct(), "priced_batches")
    _replace(arrived, paths.loads, batches)
    price_batches(arrived, tables, paths, batches, config)


def replace_batch(loads: DataFrame, batch_id: int, tables: FreightTables, paths: PricedPaths,
                  config: BillingConfig = BillingConfig()) -> None:
    """Take in a batch that is sent again: ``loads``, maybe none, replace all that it held."""
    arrived = stored(loads.select(*LEDGER_COLUMNS, F.lit(batch_id).cast("long").alias(BATCH_COLUMN)), "priced_batches")
    batches = loads.sparkSession.createDataFrame([(batch_id,)], f"{BATCH_COLUMN} long")
    _replace(arrived, paths.loads, batches)
    price_batches(arrived, tables, paths, batches, config)


def stream_priced_loads(loads: DataFrame, dimensions: Dimensions, paths: PricedPaths,
                        config: BillingConfig = BillingConfig(), available_now: bool = True,
                        ledger: str | None = None) -> StreamingQuery:
    """Price every micro-batch of new loads against the current tables.

    With ``ledger``, the folder of an append-only ledger, ``loads`` is that ledger's
    stream with its ``batch_id``. Outputs then go by ledger batch: a batch of which
    files arrive is read again as it stands and replaces what it gave before.
    """
    spark = loads.sparkSession

    def process(batch: DataFrame, micro_batch: int) -> None:
        if ledger is None:
            changed = [micro_batch]
            write_batch(batch.select(*LEDGER_COLUMNS), paths.loads, micro_batch)
        else:
            changed = [int(r[0]) for r in batch.select(BATCH_COLUMN).distinct().collect()]
            _copy_batches(spark, ledger, paths, changed)
        if changed:
            arrived = read_batches(spark, paths.loads, LOADS).where(F.col(BATCH_COLUMN).isin(changed))
            batches = spark.createDataFrame([(b,) for b in changed], f"{BATCH_COLUMN} long")
            price_batches(arrived, dimensions(), paths, batches, config)

    writer = loads.writeStream.foreachBatch(process).option("checkpointLocation", paths.checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _copy_batches(spark: SparkSession, ledger: str, paths: PricedPaths, batch_ids: list[int]) -> None:
    """Store the loads of some ledger batches as they stand now."""
    now = read_batches(spark, ledger, LOADS).where(F.col(BATCH_COLUMN).isin(batch_ids))
    now.write.mode("overwrite").options(**_DYNAMIC).partitionBy(BATCH_COLUMN).parquet(paths.loads)


def _drop_emptied(spark: SparkSession, ledger: str, paths: PricedPaths) -> None:
    """Empty the outputs of ledger batches that were rewritten without rows, which no stream reports."""
    held = read_batches(spark, ledger, LOADS).select(BATCH_COLUMN).distinct()
    priced = spark.read.parquet(paths.versions).select(F.col(BATCH_COLUMN).cast("bigint").alias(BATCH_COLUMN))
    for row in priced.join(held, BATCH_COLUMN, "left_anti").collect():
        for path in (paths.loads, paths.priced, paths.metrics):
            write_batch(spark.read.parquet(path).drop(BATCH_COLUMN).limit(0), path, row[0])


def refresh(spark: SparkSession, dimensions: Dimensions, paths: PricedPaths,
            config: BillingConfig = BillingConfig(), ledger: str | None = None) -> int:
    """Price the loads again that an edit of the tables can affect; return how many there were.

    A stop before the end leaves batches marked with their old tables, so the next
    call does their part again.
    """
    if not path_exists(spark, paths.versions):
        return 0
    if ledger is not None:
        _drop_emptied(spark, ledger, paths)
    tables = dimensions()
    current = tables_fingerprint(tables)
    versions = spark.read.schema(f"fingerprint string, {BATCH_COLUMN} long").parquet(paths.versions)
    stale = versions.where(F.col("fingerprint") != current)
    repriced = 0
    for row in stale.select("fingerprint").distinct().collect():
        batches = stored(stale.where(F.col("fingerprint") == row[0]).select(BATCH_COLUMN), "priced_batches")
        repriced += _reprice(spark, _kept_tables(tables, row[0], paths), tables, paths, batches, config)
        _keep_tables(tables, current, paths)
        _mark(batches, current, paths)
    return repriced


def _reprice(spark: SparkSession, before: FreightTables, after: FreightTables, paths: PricedPaths,
             batches: DataFrame, config: BillingConfig) -> int:
    """Price the loads of ``batches`` again that the change of tables can affect; return their number."""
    limit = config.broadcast_row_limit
    index = spark.read.schema(f"{', '.join(f'{k} string' for k in edits.INDEX_KEYS[:3])}, month date, {BATCH_COLUMN} long")
    held = index.parquet(paths.index).join(F.broadcast(batches), BATCH_COLUMN, "left_semi")
    opened = stored(edits.affected(held, before, after, [BATCH_COLUMN], limit), "priced_batches")
    loads = read_batches(spark, paths.loads, LOADS).join(F.broadcast(opened), BATCH_COLUMN, "left_semi")
    keys = stored(edits.affected(loads, before, after, [BATCH_COLUMN, "load_id"], limit), "priced_batches")
    count = keys.count()
    if count:
        opened = stored(keys.select(BATCH_COLUMN).distinct(), "priced_batches")
        again = loads.join(keys, [BATCH_COLUMN, "load_id"], "left_semi").select(*LEDGER_COLUMNS, BATCH_COLUMN)
        priced = pricing.statements(after.replace(loads=again), config, carry=(BATCH_COLUMN,))
        kept = spark.read.schema(priced.schema).parquet(paths.priced).join(
            F.broadcast(opened), BATCH_COLUMN, "left_semi").join(keys, [BATCH_COLUMN, "load_id"], "left_anti")
        _save(kept.unionByName(priced), paths, opened)
    return count


def priced_rows(spark: SparkSession, paths: PricedPaths) -> DataFrame:
    """All priced rows of the live job."""
    if not path_exists(spark, paths.priced):
        return spark.createDataFrame([], pricing_schema(spark))
    return spark.read.parquet(paths.priced).select(*pricing.STATEMENT_COLUMNS)


def pricing_schema(spark: SparkSession) -> T.StructType:
    """Schema of the statements relation."""
    empty = [spark.createDataFrame([], s) for s in (DRIVERS, RATES, FSC_RATES, DISPATCH_RATES, LOADS)]
    return pricing.statements(FreightTables(*empty)).schema


def dashboard_metrics(spark: SparkSession, paths: PricedPaths) -> DataFrame:
    """Current month-and-lane metrics: the per-batch sums added up."""
    metrics = spark.read.parquet(paths.metrics)
    return metrics.groupBy(*METRIC_KEYS).agg(
        F.sum("row_count").cast("bigint").alias("row_count"),
        *[F.sum(c).cast(SUM_MONEY).alias(c) for c in METRIC_SUMS[1:]])
