"""Take over a hosted billing database from text exports of its tables.

Every value arrives as text. A row is accepted if all of its values can be read as
declared, required ones are there, checked ones are on their list, no accepted row
with a smaller key has claimed its unique value, and its driver is an accepted one.
Accepted rows become typed tables. The others go to a quarantine as they came,
with every reason that applies.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from haulbill.operators.dimension import BROADCAST_ROW_LIMIT, sized
from haulbill.schemas import ALLOWED_VALUES, REQUIRED, ROW_KEY, SCHEMAS
from haulbill.sources.tables import FREIGHT_TABLES
from haulbill.sources.text_files import CSV_OPTIONS, escape_text, restore_text

#: The column of each table whose values accepted rows may not share.
UNIQUE = {"drivers": "driver_name", "loads": "ticket_number"}
EXACT_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def as_text(table: DataFrame) -> DataFrame:
    """Every column as text that reads back as the same value."""
    times = {f.name for f in table.schema.fields if f.dataType == T.TimestampType()}
    return table.select(*[(F.date_format(c, EXACT_TIME) if c in times else F.col(c).cast("string")).alias(c) for c in table.columns])


def write_text_export(table: DataFrame, path: str) -> None:
    """Write a table of text columns as CSV in which NULL and empty text, line breaks and outer spaces survive."""
    escape_text(table).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_text_export(spark: SparkSession, path: str) -> DataFrame:
    """The table that :func:`write_text_export` wrote."""
    return restore_text(spark.read.options(**CSV_OPTIONS).csv(path))


def _typed(name: str, kind: T.DataType) -> Column:
    """The value as declared; NULL if it can't be read, also where digits would be lost."""
    value = F.col(name).try_cast(kind)
    return F.when(F.col(name).try_cast("decimal(38,18)") == value, value) if isinstance(kind, T.DecimalType) else value


def _judged(raw: DataFrame, table: str) -> DataFrame:
    """Typed columns, the row as it came (``_raw``, JSON) and the reasons that the row itself gives (``_reasons``)."""
    fields = SCHEMAS[table].fields
    reasons = [F.when(F.col(f.name).isNotNull() & _typed(f.name, f.dataType).isNull(), f"type:{f.name}") for f in fields]
    reasons += [F.when(F.col(c).isNull(), f"null:{c}") for c in REQUIRED[table]]
    reasons += [F.when(~F.col(c).isin(*allowed), f"allowed:{c}") for (t, c), allowed in ALLOWED_VALUES.items() if t == table]
    row = F.to_json(F.struct(*SCHEMAS[table].fieldNames()), {"ignoreNullFields": "false"})
    return raw.select(*[_typed(f.name, f.dataType).alias(f.name) for f in fields], row.alias("_raw"),
                      F.array_compact(F.array(*reasons)).alias("_reasons"))


def _add_reason(rows: DataFrame, applies: Column, reason: str) -> DataFrame:
    more = F.when(applies, F.array_append("_reasons", F.lit(reason))).otherwise(F.col("_reasons"))
    return rows.withColumn("_reasons", more)


def _claimed_once(rows: DataFrame, table: str, max_rows: int) -> DataFrame:
    """Mark rows whose unique value belongs to an accepted row with a smaller key.

    Only values that occur more than once are looked up.
    """
    column, key = UNIQUE[table], ROW_KEY[table]
    owners = rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_value")).agg(
        F.count(F.lit(1)).alias("_n"), F.min(F.when(F.size("_reasons") == 0, F.col(key))).alias("_owner")).where(
        "_n > 1 AND _owner IS NOT NULL").drop("_n")
    joined = rows.join(sized(owners, max_rows), F.col(column) == F.col("_value"), "left")
    return _add_reason(joined, F.col("_owner") < F.col(key), f"unique:{column}").drop("_value", "_owner")


def import_tables(spark: SparkSession, export_dir: str, out_dir: str, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Import ``export_dir/<table>`` for the five tables; return the rejected rows with their reasons.

    Writes ``out_dir/<table>.parquet`` and ``out_dir/quarantine``. Drivers come first, since loads refer to them.
    """
    for table in FREIGHT_TABLES:
        rows = _judged(read_text_export(spark, f"{export_dir}/{table}"), table)
        if table == "loads":
            known = spark.read.parquet(f"{out_dir}/drivers.parquet").select(F.col("driver_name").alias("_known")).distinct()
            rows = rows.join(sized(known, max_rows), F.col("driver_name") == F.col("_known"), "left")
            stranger = F.col("driver_name").isNotNull() & F.col("_known").isNull()
            rows = _add_reason(rows, stranger, "foreign:driver_name").drop("_known")
        rows.write.mode("overwrite").parquet(f"{out_dir}/judged/{table}")
        rows = spark.read.parquet(f"{out_dir}/judged/{table}")
        if table in UNIQUE:
            rows = _claimed_once(rows, table, max_rows)
        rows.where(F.size("_reasons") == 0).select(*SCHEMAS[table].fieldNames()).write.mode("overwrite").parquet(
            f"{out_dir}/{table}.parquet")
        rejected = rows.where(F.size("_reasons") > 0).select(
            F.lit(table).alias("table_name"), F.col(ROW_KEY[table]).cast("bigint").alias("row_key"),
            F.array_sort("_reasons").alias("reasons"), F.col("_raw").alias("raw"))
        rejected.write.mode("overwrite").parquet(f"{out_dir}/quarantine/{table}")
    parts = [spark.read.parquet(f"{out_dir}/quarantine/{t}") for t in FREIGHT_TABLES]
    return reduce(DataFrame.unionByName, parts).select("table_name", "row_key", "reasons")
