"""Typed scans of the freight tables and conformance to the declared schema.

``read_table`` reads one table from Parquet, CSV or JSON. Parquet is read with
the declared schema, so only the needed columns are scanned and filters reach
the files. Text formats are read as strings and then conformed: every declared
column is cast with ``try_cast`` (a bad value becomes NULL and its column is
listed in ``cast_errors``), and a column absent from the input gets its
declared default. An explicit NULL stays NULL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from haulbill.schemas import DEFAULTS, SCHEMAS
from haulbill.sources.text_files import restore_text

FREIGHT_TABLES = ("drivers", "rates", "fsc_rates", "dispatch_rates", "loads")
CAST_ERRORS = "cast_errors"

# CSV read exactly: no trimming. An empty field is NULL unless ``nullValue`` names
# another token (such as \N), in which case empty text stays empty.
CSV_READ = {
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "nullValue": "",
    "escape": '"',
    "mode": "PERMISSIVE",
}


def table_path(base_dir: str, table: str) -> str:
    """Location of a table stored as ``<base_dir>/<table>.parquet``."""
    return f"{base_dir.rstrip('/')}/{table}.parquet"


def _default(table: str, name: str, dtype: T.DataType, cols: dict[str, Column]) -> Column:
    value = DEFAULTS.get(table, {}).get(name)
    if value is None:
        return F.lit(None).cast(dtype)
    if value == "now":
        return F.current_timestamp().cast(dtype)
    if isinstance(value, str) and value in cols:
        return cols[value].cast(dtype)
    return F.lit(value).cast(dtype)


def conform_table(df: DataFrame, table: str, flag_errors: bool = False) -> DataFrame:
    """Cast ``df`` to the declared schema of ``table`` and fill absent columns.

    Columns that are present are cast with ``try_cast``; with ``flag_errors`` an
    array column ``cast_errors`` names the columns whose non-NULL value failed
    its cast (empty when none). Absent columns take their declared default.
    Extra columns are dropped.
    """
    schema = SCHEMAS[table]
    present = set(df.columns)
    cols: dict[str, Column] = {}
    failed: list[Column] = []
    for field in schema.fields:
        if field.name in present:
            raw = F.col(field.name)
            typed = raw if df.schema[field.name].dataType == field.dataType else raw.try_cast(field.dataType)
            cols[field.name] = typed
            failed.append(F.when(raw.isNotNull() & typed.isNull(), F.lit(field.name)))
    for field in schema.fields:
        if field.name not in present:
            cols[field.name] = _default(table, field.name, field.dataType, cols)
    out = [cols[f.name].alias(f.name) for f in schema.fields]
    if flag_errors:
        errors = F.array_compact(F.array(*failed)) if failed else F.array().cast("array<string>")
        out.append(errors.alias(CAST_ERRORS))
    return df.select(*out)


def keep_flagged(df: DataFrame, path: str) -> None:
    """Write the rows of a flagged read that hold a value which failed its cast, with the columns' names."""
    df.where(F.size(CAST_ERRORS) > 0).write.mode("overwrite").parquet(path)


def read_table(
    spark: SparkSession,
    path: str,
    table: str,
    fmt: str = "parquet",
    flag_errors: bool = False,
    csv_options: dict[str, object] | None = None,
    escaped: bool = False,
) -> DataFrame:
    """Read one freight table at ``path`` in ``fmt`` (parquet, csv or json).

    ``csv_options`` override the CSV reader's settings (for example nullValue, or
    multiLine for quoted line breaks). ``escaped`` undoes ``text_files.escape_text``.
    """
    schema = SCHEMAS[table]
    fmt = fmt.lower()
    if fmt == "parquet":
        df = spark.read.parquet(path)
        stored = {f.name: f.dataType for f in df.schema.fields}
        if not flag_errors and all(stored.get(f.name) == f.dataType for f in schema.fields):
            return df.select(*schema.fieldNames())
        return conform_table(df, table, flag_errors)
    if fmt == "csv":
        opts = {**CSV_READ, **(csv_options or {})}
        header = spark.read.options(**opts).option("inferSchema", False).csv(path).columns
        as_text = T.StructType([T.StructField(c, T.StringType(), True) for c in header])
        df = spark.read.schema(as_text).options(**opts).csv(path)
        return conform_table(restore_text(df) if escaped else df, table, flag_errors)
    if fmt == "json":
        return _read_json_lines(spark, path, table, flag_errors)
    raise ValueError(f"unsupported format: {fmt}")


def _read_json_lines(spark: SparkSession, path: str, table: str, flag_errors: bool) -> DataFrame:
    """JSON lines, one object per line; a key missing from a row takes the column default.

    Lines are parsed once into a VARIANT, which tells a missing key (default)
    from an explicit null (stays NULL).
    """
    schema = SCHEMAS[table]
    lines = spark.read.text(path).select(F.try_parse_json("value").alias("_v"))
    subs = lines.select(*[F.try_variant_get("_v", f"$.{f.name}", "variant").alias(f"_s_{f.name}")
                          for f in schema.fields])
    cols: dict[str, Column] = {}
    raw: dict[str, Column] = {}
    for field in schema.fields:
        sub = F.col(f"_s_{field.name}")
        raw[field.name] = F.variant_get(sub, "$", "string")
        cols[field.name] = raw[field.name].try_cast(field.dataType)
    out = []
    for field in schema.fields:
        absent = F.col(f"_s_{field.name}").isNull()
        out.append(F.when(absent, _default(table, field.name, field.dataType, cols)).otherwise(
            cols[field.name]).alias(field.name))
    if flag_errors:
        failed = [F.when(raw[f.name].isNotNull() & cols[f.name].isNull(), F.lit(f.name)) for f in schema.fields]
        out.append(F.array_compact(F.array(*failed)).alias(CAST_ERRORS))
    return subs.select(*out)


@dataclass(frozen=True)
class FreightTables:
    """The five billing tables as DataFrames."""

    drivers: DataFrame
    rates: DataFrame
    fsc_rates: DataFrame
    dispatch_rates: DataFrame
    loads: DataFrame

    def replace(self, **changes: DataFrame) -> "FreightTables":
        values = {name: getattr(self, name) for name in FREIGHT_TABLES}
        values.update(changes)
        return FreightTables(**values)


def load_table(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Read ``<base_dir>/<table>.parquet`` with its declared schema."""
    return read_table(spark, table_path(base_dir, table), table)


def load_freight_tables(spark: SparkSession, base_dir: str) -> FreightTables:
    """Read the five billing tables stored under ``base_dir``."""
    return FreightTables(*(load_table(spark, base_dir, t) for t in FREIGHT_TABLES))
