"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from haulbill.sources.ledger import BATCH_COLUMN, read_batches


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, name_glob: str = "*.parquet",
                max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of ``folder`` matching ``name_glob``, read as a stream in the order of their times.

    A micro-batch takes a number of files, or files up to a size in all, but not both.
    """
    # Files of any age count: a late one is never skipped.
    reader = spark.readStream.schema(schema).option("pathGlobFilter", name_glob).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(folder)


def arrival_groups(spark: SparkSession, folder: str, schema: T.StructType, order_by: list[str],
                   least_files: int = 8) -> Iterator[list[str]]:
    """Names of the files of ``folder``, in groups that follow each other in arrival order.

    Files whose ranges of ``order_by`` overlap stay together, so no row of a group arrived
    before a row of an earlier one. Groups have ``least_files`` files or more, but for the last.
    Only names and ranges of the files come to the driver.
    """
    key = F.struct(*order_by)
    files = spark.read.schema(schema).parquet(folder).groupBy(F.col("_metadata.file_name").alias("name")).agg(
        F.min(key).alias("first"), F.max(key).alias("last"))
    group, last = [], None
    for name, low, high in sorted((tuple(r) for r in files.collect()), key=lambda f: (f[1], f[2])):
        if len(group) >= least_files and low > last:
            yield group
            group, last = [], None
        group.append(name)
        last = high if last is None else max(last, high)
    if group:
        yield group


def drain_in_order(spark: SparkSession, folder: str, schema: T.StructType, order_by: list[str],
                   start: Callable[[DataFrame], StreamingQuery]) -> None:
    """Run a stream over all files of ``folder``, whatever their names and times, in arrival order.

    ``start`` starts the query, always with the same checkpoint. Each group of files is one
    micro-batch, so the result is that of one batch over all rows.
    """
    for names in arrival_groups(spark, folder, schema, order_by):
        run_to_end(start(file_stream(spark, folder, schema, "{" + ",".join(names) + "}")))


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def latest_per_key(spark: SparkSession, updates_path: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """From per-batch update folders, each key's row of the latest batch."""
    rows = read_batches(spark, updates_path, schema)
    value_cols = [c for c in schema.fieldNames() if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), F.col(BATCH_COLUMN)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])
