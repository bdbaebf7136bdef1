"""A ledger of many small batches, rewritten into few files by delivery month.

Batches that are sent lie under ``open/<generation>``, each time as a new revision.
Compacting writes the ledger as it then reads to ``compacted/<generation + 1>`` and
so begins the next generation. A generation counts from the moment its files are
complete: a run that stops before that changes nothing, and is simply repeated.
Earlier generations are no longer read and stay until somebody removes them.
Sending and compacting take turns; they don't run at the same time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from haulbill.functions.dates import month_start
from haulbill.operators.dimension import BROADCAST_ROW_LIMIT, sized
from haulbill.schemas import LEDGER_COLUMNS, LOADS
from haulbill.sources.ledger import BATCH_COLUMN, path_exists

#: ``is_load`` is false in the one row that every revision has besides its loads, so that an emptied batch leaves a trace.
_STORED = T.StructType([*LOADS.fields, T.StructField("is_load", T.BooleanType()), T.StructField(BATCH_COLUMN, T.LongType()),
                        T.StructField("revision", T.LongType())])


def generation(spark: SparkSession, root: str) -> int:
    """The number of the latest complete compaction; 0 if there is none."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/compacted/*/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
    return max((int(f.getPath().getParent().getName()) for f in found or []), default=0)


def _stored(spark: SparkSession, path: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], _STORED)
    return spark.read.schema(_STORED).parquet(path).select(*_STORED.fieldNames())


def send_batches(loads: DataFrame, ids: DataFrame, root: str) -> None:
    """Store the batches named in ``ids``; each replaces what the ledger held of it, also if it has no loads now.

    Both have a column ``batch_id``.
    """
    spark = loads.sparkSession
    path = f"{root}/open/{generation(spark, root)}"
    revision = (_stored(spark, path).agg(F.max("revision")).first()[0] or 0) + 1
    rows = loads.select(*LEDGER_COLUMNS, F.lit(True).alias("is_load"), BATCH_COLUMN).unionByName(
        ids.select(BATCH_COLUMN).distinct().withColumn("is_load", F.lit(False)), allowMissingColumns=True)
    rows.withColumn("revision", F.lit(revision)).hint("rebalance", F.col(BATCH_COLUMN)).write.mode("append").partitionBy("revision", BATCH_COLUMN).parquet(path)


def _latest(spark: SparkSession, root: str) -> DataFrame:
    """Loads with their batch: of each batch its last revision. Compacted rows count as revision 0."""
    now = generation(spark, root)
    rows = _stored(spark, f"{root}/compacted/{now}").unionByName(_stored(spark, f"{root}/open/{now}"))
    last = _stored(spark, f"{root}/open/{now}").groupBy(F.col(BATCH_COLUMN).alias("_batch")).agg(F.max("revision").alias("_last"))
    kept = rows.join(sized(last, BROADCAST_ROW_LIMIT), F.col(BATCH_COLUMN) == F.col("_batch"), "left")
    return kept.where(F.col("is_load") & (F.col("revision") == F.coalesce("_last", F.lit(0)))).select(*LEDGER_COLUMNS, BATCH_COLUMN)


def read_compacted(spark: SparkSession, root: str) -> DataFrame:
    """The ledger: all compacted loads and all batches sent since."""
    return _latest(spark, root).select(*LEDGER_COLUMNS)


def compact(spark: SparkSession, root: str) -> None:
    """Rewrite the ledger into few files by delivery month; large months are split over several tasks."""
    rows = _latest(spark, root).withColumns(
        {"is_load": F.lit(True), "revision": F.lit(0).cast("bigint"), "delivery_month": month_start("delivery_date")})
    rows.hint("rebalance", F.col("delivery_month")).write.mode("overwrite").partitionBy("delivery_month").parquet(
        f"{root}/compacted/{generation(spark, root) + 1}")
