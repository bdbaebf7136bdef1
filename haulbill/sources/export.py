"""Statement files: one folder per recipient with its ordered lines and header.

Lines are range-partitioned by (recipient, line_no) and sorted within each
partition before a ``partitionBy`` write, so every file holds the lines of one
recipient in line order, and a recipient with many lines is spread over
several files instead of one task. Headers go to a sibling tree with the same
folder per recipient. Spark escapes characters such as '/' in folder names. The
names themselves are read from a column of the files, so empty ones stay exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from haulbill.schemas import FRACTION, MONEY, SUM_MONEY, TONS
from haulbill.session import stored
from haulbill.sources.text_files import CSV_OPTIONS, escape_text, restore_text

LINES_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("delivery_date", T.DateType()),
    T.StructField("ticket_number", T.StringType()),
    T.StructField("truck", T.StringType()),
    T.StructField("material", T.StringType()),
    T.StructField("pick_up", T.StringType()),
    T.StructField("drop_off", T.StringType()),
    T.StructField("tons", TONS),
    T.StructField("rate", T.DecimalType(10, 2)),
    T.StructField("fsc_fraction", FRACTION),
    T.StructField("subtotal", MONEY),
    T.StructField("fsc_amount", MONEY),
    T.StructField("statement_recipient", T.StringType()),
])

HEADERS_SCHEMA = T.StructType([
    T.StructField("header_name", T.StringType()),
    T.StructField("period", T.StringType()),
    T.StructField("line_count", T.LongType()),
    T.StructField("subtotal_total", SUM_MONEY),
    T.StructField("fsc_total", SUM_MONEY),
    T.StructField("dispatch_fee_total", SUM_MONEY),
    T.StructField("final_total", SUM_MONEY),
    T.StructField("statement_recipient", T.StringType()),
])


# The folder of a recipient. Its fixed start keeps the folder of an empty name apart from that of NULL.
FOLDER = "recipient_folder"
TASKS_A_CORE = 4


def _ready(df: DataFrame, schema: T.StructType, fmt: str) -> DataFrame:
    """The columns of ``schema`` as they stand in the files, and the folder of each row."""
    rows = df.select(*schema.fieldNames())
    folder = F.concat(F.lit("for "), F.col("statement_recipient")).alias(FOLDER)
    rows = rows.select("*", folder)
    return escape_text(rows) if fmt == "csv" else rows


def _write(df: DataFrame, path: str, fmt: str) -> None:
    writer = df.write.mode("overwrite").partitionBy(FOLDER).format(fmt)
    (writer.options(**CSV_OPTIONS) if fmt == "csv" else writer).save(path)


def export_statements(lines: DataFrame, headers: DataFrame, path: str, fmt: str = "csv",
                      partitions: int | None = None) -> None:
    """Write ``<path>/lines/recipient_folder=for <r>/`` and ``<path>/headers/...`` in ``fmt``.

    Most of the time goes into opening a file for each recipient, so the recipients of both
    trees are dealt out to several tasks for each core.
    """
    fmt = fmt.lower()
    n = partitions or TASKS_A_CORE * lines.sparkSession.sparkContext.defaultParallelism
    numbered = _ready(lines, LINES_SCHEMA, fmt)
    _write(numbered.repartitionByRange(n, FOLDER, "line_no").sortWithinPartitions(FOLDER, "line_no"), f"{path}/lines", fmt)
    _write(_ready(headers, HEADERS_SCHEMA, fmt).repartition(n, FOLDER), f"{path}/headers", fmt)


def export_answers(lines: DataFrame, answers: DataFrame, path: str) -> None:
    """Write the statements of ``requests``: ``<path>/lines/request_id=<n>/`` with ordered lines, ``<path>/headers``
    for requests that select rows, and ``<path>/empty`` for the others."""
    ordered = stored(lines, "statement_lines").repartitionByRange("request_id", "line_no").sortWithinPartitions("request_id", "line_no")
    ordered.write.mode("overwrite").partitionBy("request_id").parquet(f"{path}/lines")
    answers.where("line_count > 0").write.mode("overwrite").parquet(f"{path}/headers")
    answers.where("line_count = 0").write.mode("overwrite").parquet(f"{path}/empty")


def _read(spark: SparkSession, schema: T.StructType, path: str, fmt: str) -> DataFrame:
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        return restore_text(reader.options(**CSV_OPTIONS).load(path).select(*schema.fieldNames()))
    return reader.load(path).select(*schema.fieldNames())


def read_statement_lines(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Lines read back from an export, with their declared types."""
    return _read(spark, LINES_SCHEMA, f"{path}/lines", fmt.lower())


def read_statement_headers(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Headers read back from an export, with their declared types."""
    return _read(spark, HEADERS_SCHEMA, f"{path}/headers", fmt.lower())
