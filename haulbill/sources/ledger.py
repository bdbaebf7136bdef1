"""The append-only ledger of accepted loads and the intake quarantine.

The ledger is the base loads table plus one folder per ingest batch,
``<ledger>/batch_id=<n>/``. Writing a batch replaces that folder, so a retried
batch leaves the ledger as a single run would. When a batch is (re)computed,
its own folder is left out of the ledger it is checked against; otherwise a
retry would find its own rows as known tickets.

Ticket numbers are what the ledger is asked for most. Batches are written in their
order, with Bloom filters, and so is ``index_tickets``, a copy of a long history's
numbers. A question for a few numbers then skips nearly all of the files' row groups.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from haulbill.schemas import LEDGER_COLUMNS, LOADS

BATCH_COLUMN = "batch_id"
TICKET_FILTER = {"parquet.bloom.filter.enabled#ticket_number": "true"}
#: Numbers that a question may name for row groups to be skipped, and how many a filter of the reader takes.
FEW_NUMBERS, AT_ONCE = 1_000, 10


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def batch_schema(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(BATCH_COLUMN, T.LongType(), True)])


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All batch folders under ``path`` (empty when there are none yet)."""
    full = batch_schema(schema)
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


def read_ledger(
    spark: SparkSession,
    base_loads: DataFrame,
    ledger_path: str,
    exclude_batch: int | None = None,
) -> DataFrame:
    """Base loads plus every appended batch, optionally without one batch."""
    batches = read_batches(spark, ledger_path, LOADS)
    if exclude_batch is not None:
        batches = batches.where(F.col(BATCH_COLUMN) != F.lit(exclude_batch))
    return base_loads.select(*LEDGER_COLUMNS).unionByName(batches.select(*LEDGER_COLUMNS))


def index_tickets(ledger: DataFrame, path: str, row_group_bytes: int = 8 << 20) -> DataFrame:
    """The ledger's ticket numbers, sorted into files at ``path`` unless they are there already."""
    spark = ledger.sparkSession
    if not path_exists(spark, f"{path}/_SUCCESS"):
        numbers = ledger.select("ticket_number").where(F.col("ticket_number").isNotNull())
        numbers.repartitionByRange("ticket_number").sortWithinPartitions("ticket_number").write.mode("overwrite").options(
            **TICKET_FILTER, **{"parquet.block.size": str(row_group_bytes)}).parquet(path)
    return spark.read.schema("ticket_number string").parquet(path)


def holding(ledger: DataFrame, numbers: list[str]) -> DataFrame:
    """The rows of ``ledger`` with one of a few ticket numbers, asked for in a way that files can be skipped by."""
    few = [F.col("ticket_number").isin(numbers[i : i + AT_ONCE]) for i in range(0, len(numbers), AT_ONCE)]
    return ledger.where(reduce(Column.__or__, few, F.lit(False)))


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet",
                options: dict[str, str] | None = None) -> None:
    """Replace the folder of ``batch_id`` under ``path`` with ``df``."""
    df.write.mode("overwrite").options(**(options or {})).format(fmt).save(f"{path.rstrip('/')}/{BATCH_COLUMN}={batch_id}")


def append_loads(batch: DataFrame, ledger_path: str, batch_id: int) -> None:
    """Persist accepted loads as ledger batch ``batch_id``; a replay changes nothing."""
    write_batch(batch.select(*LEDGER_COLUMNS).sortWithinPartitions("ticket_number"), ledger_path, batch_id, options=TICKET_FILTER)
