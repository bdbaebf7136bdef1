"""Data-quality reports: the table constraints of the model, checked as jobs.

Each report returns the offending rows with the rule they break. Checks of one
table are single scans with map-side aggregation; reports over several tables
are unions of per-table checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from haulbill.functions.names import strip_key
from haulbill.operators.dimension import BROADCAST_ROW_LIMIT, sized
from haulbill.operators.pricing import lane_key
from haulbill.schemas import ALLOWED_VALUES, REQUIRED, ROW_KEY


def check_not_null(df: DataFrame, table: str, cols: tuple[str, ...] | None = None) -> DataFrame:
    """One row per (row, required column) whose value is NULL."""
    cols = cols or REQUIRED[table]
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]))
    return df.select(
        F.lit(table).alias("table_name"),
        F.col(ROW_KEY[table]).cast("bigint").alias("row_key"),
        F.explode(missing).alias("column_name"),
    )


def null_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Missing required values over every given table."""
    parts = [check_not_null(df, name) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_allowed_values(df: DataFrame, table: str, col: str, values: tuple[str, ...]) -> DataFrame:
    """Rows whose ``col`` is outside ``values``; exact comparison, NULL passes."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values))).select(
        F.lit(table).alias("table_name"),
        F.col(ROW_KEY[table]).cast("bigint").alias("row_key"),
        F.lit(col).alias("column_name"),
        F.col(col).cast("string").alias("value"),
    )


def allowed_value_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Off-list statement types and rate types."""
    parts = [check_allowed_values(tables[t], t, c, v) for (t, c), v in ALLOWED_VALUES.items() if t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_unique(df: DataFrame, table: str, col: str) -> DataFrame:
    """Values of ``col`` occurring more than once, compared exactly; NULLs ignored."""
    return df.where(F.col(col).isNotNull()).groupBy(F.col(col).cast("string").alias("value")).agg(
        F.count(F.lit(1)).alias("occurrences")
    ).where(F.col("occurrences") > 1).select(
        F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "value", "occurrences")


UNIQUE_COLUMNS = (
    ("drivers", "driver_id"), ("drivers", "driver_name"), ("rates", "rate_id"),
    ("fsc_rates", "id"), ("dispatch_rates", "id"), ("loads", "load_id"), ("loads", "ticket_number"),
)


def unique_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated keys, registry driver names and ledger ticket numbers."""
    parts = [check_unique(tables[t], t, c) for t, c in UNIQUE_COLUMNS if t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_foreign_key(child: DataFrame, parent: DataFrame, key: str, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Child rows whose non-NULL ``key`` equals no parent key exactly."""
    keys = sized(parent.select(key).where(F.col(key).isNotNull()).distinct(), max_rows)
    return child.where(F.col(key).isNotNull()).join(keys, key, "left_anti")


def unregistered_driver_loads(loads: DataFrame, drivers: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Ledger loads whose driver name is not in the registry (case-sensitive)."""
    return check_foreign_key(loads, drivers, "driver_name", max_rows).select("load_id", "driver_name")


def overlapping_rate_windows(rates: DataFrame) -> DataFrame:
    """Pairs of rate rows of one lane and company whose windows intersect."""
    pk, dk = lane_key("pick_up", "drop_off")
    r = rates.select("rate_id", pk.alias("pk"), dk.alias("dk"), "company_name", "start_date", "end_date").where(
        F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
    a, b = r.alias("a"), r.alias("b")
    pairs = a.join(
        b,
        (F.col("a.pk") == F.col("b.pk")) & (F.col("a.dk") == F.col("b.dk"))
        & F.col("a.company_name").eqNullSafe(F.col("b.company_name"))
        & (F.col("a.rate_id") < F.col("b.rate_id"))
        & (F.col("a.start_date") <= F.col("b.end_date")) & (F.col("b.start_date") <= F.col("a.end_date")),
    )
    return pairs.select(
        F.col("a.rate_id").alias("rate_id_a"), F.col("b.rate_id").alias("rate_id_b"),
        F.greatest("a.start_date", "b.start_date").alias("overlap_start"),
        F.least("a.end_date", "b.end_date").alias("overlap_end"),
    ).where(F.col("overlap_start") <= F.col("overlap_end"))


def fuel_index_coverage(fsc_rates: DataFrame) -> DataFrame:
    """Days between the first start and last end that no FSC window, or several, cover."""
    valid = fsc_rates.where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
    span = valid.agg(F.min("start_date").alias("lo"), F.max("end_date").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    covered = valid.where(F.col("start_date") <= F.col("end_date")).select(
        F.explode(F.sequence("start_date", "end_date")).alias("day")
    ).groupBy("day").agg(F.count(F.lit(1)).alias("windows"))
    out = days.join(covered, "day", "left").select("day", F.coalesce("windows", F.lit(0)).cast("bigint").alias("windows"))
    return out.where((F.col("windows") == 0) | (F.col("windows") >= 2))


def registry_case_collisions(drivers: DataFrame) -> DataFrame:
    """Registry names equal apart from case (exact repeats included)."""
    return drivers.where(F.col("driver_name").isNotNull()).groupBy(F.lower("driver_name").alias("name_key")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.array_sort(F.collect_list("driver_id")).alias("driver_ids"),
    ).where(F.col("row_count") >= 2)


def orphan_dispatch_overrides(dispatch_rates: DataFrame, drivers: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Driver-level dispatch rows whose driver is not registered at that company."""
    reg = sized(drivers.select("driver_name", "company_name").where(
        F.col("driver_name").isNotNull() & F.col("company_name").isNotNull()).distinct(), max_rows)
    return dispatch_rates.where(F.col("driver_name").isNotNull()).join(
        reg, ["driver_name", "company_name"], "left_anti").select("id", "company_name", "driver_name")


def _loose_name(c: str) -> F.Column:
    """Lower-cased text with only letters and digits kept."""
    return strip_key(F.lower(F.col(c)))


def unmatched_company_names(rates: DataFrame, dispatch_rates: DataFrame, drivers: DataFrame,
                            max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Price-table company names that equal no registry company exactly, with a likely match."""
    registry = drivers.select("company_name").where(F.col("company_name").isNotNull()).distinct()
    exact = sized(registry, max_rows)
    similar = sized(registry.groupBy(_loose_name("company_name").alias("_loose")).agg(
        F.min("company_name").alias("similar_registry_name")), max_rows)
    parts = []
    for name, df in (("rates", rates), ("dispatch_rates", dispatch_rates)):
        counts = df.where(F.col("company_name").isNotNull()).groupBy("company_name").agg(
            F.count(F.lit(1)).alias("row_count"))
        parts.append(counts.join(exact, "company_name", "left_anti").withColumn("table_name", F.lit(name)))
    unmatched = parts[0].unionByName(parts[1]).withColumn("_loose", _loose_name("company_name"))
    return unmatched.join(similar, "_loose", "left").select(
        "table_name", "company_name", "row_count", "similar_registry_name")


# Reference SQL (DuckDB dialect) of the data-quality reports; tests compare the
# DataFrame operators with them.
NULL_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, CAST({ROW_KEY[table]} AS BIGINT) AS row_key, '{col}' AS column_name "
    f"FROM {table} WHERE {col} IS NULL"
    for table in ("drivers", "rates", "fsc_rates", "dispatch_rates", "loads", "tickets")
    for col in REQUIRED[table]
)

ALLOWED_VALUE_VIOLATIONS_SQL = """
SELECT 'drivers' AS table_name, driver_id AS row_key, 'statement_type' AS column_name, statement_type AS value
FROM drivers WHERE statement_type IS NOT NULL AND statement_type NOT IN ('company', 'individual')
UNION ALL
SELECT 'rates', rate_id, 'rate_type', rate_type
FROM rates WHERE rate_type IS NOT NULL AND rate_type NOT IN ('per_ton', 'flat')
"""

UNIQUE_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{col}' AS column_name, CAST({col} AS VARCHAR) AS value, "
    f"count(*) AS occurrences FROM {table} WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1"
    for table, col in UNIQUE_COLUMNS
)

UNREGISTERED_DRIVER_LOADS_SQL = """
SELECT load_id, driver_name FROM loads
WHERE driver_name IS NOT NULL AND driver_name NOT IN (SELECT driver_name FROM drivers WHERE driver_name IS NOT NULL)
"""

OVERLAPPING_RATE_WINDOWS_SQL = """
SELECT a.rate_id AS rate_id_a, b.rate_id AS rate_id_b,
       greatest(a.start_date, b.start_date) AS overlap_start, least(a.end_date, b.end_date) AS overlap_end
FROM rates a JOIN rates b
  ON lower(a.pick_up) = lower(b.pick_up) AND lower(a.drop_off) = lower(b.drop_off)
 AND a.company_name IS NOT DISTINCT FROM b.company_name AND a.rate_id < b.rate_id
 AND a.start_date <= b.end_date AND b.start_date <= a.end_date
WHERE greatest(a.start_date, b.start_date) <= least(a.end_date, b.end_date)
"""

FUEL_INDEX_COVERAGE_SQL = """
WITH days AS (
    SELECT CAST(unnest(generate_series(min(start_date), max(end_date), INTERVAL 1 DAY)) AS DATE) AS day
    FROM fsc_rates
),
counted AS (
    SELECT d.day, count(f.id) AS windows
    FROM days d LEFT JOIN fsc_rates f ON d.day BETWEEN f.start_date AND f.end_date
    GROUP BY d.day
)
SELECT day, windows FROM counted WHERE windows = 0 OR windows >= 2
"""

REGISTRY_CASE_COLLISIONS_SQL = """
SELECT lower(driver_name) AS name_key, count(*) AS row_count, list_sort(list(driver_id)) AS driver_ids
FROM drivers WHERE driver_name IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""

ORPHAN_DISPATCH_OVERRIDES_SQL = """
SELECT id, company_name, driver_name FROM dispatch_rates r
WHERE driver_name IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM drivers d WHERE d.driver_name = r.driver_name AND d.company_name = r.company_name)
"""

UNMATCHED_COMPANY_NAMES_SQL = """
WITH registry AS (SELECT DISTINCT company_name FROM drivers WHERE company_name IS NOT NULL),
loose AS (
    SELECT regexp_replace(lower(company_name), '[^a-zA-Z0-9]', '', 'g') AS k, min(company_name) AS similar
    FROM registry GROUP BY 1
),
used AS (
    SELECT 'rates' AS table_name, company_name, count(*) AS row_count FROM rates
    WHERE company_name IS NOT NULL GROUP BY 2
    UNION ALL
    SELECT 'dispatch_rates', company_name, count(*) FROM dispatch_rates
    WHERE company_name IS NOT NULL GROUP BY 2
)
SELECT u.table_name, u.company_name, u.row_count, l.similar AS similar_registry_name
FROM used u LEFT JOIN loose l ON regexp_replace(lower(u.company_name), '[^a-zA-Z0-9]', '', 'g') = l.k
WHERE u.company_name NOT IN (SELECT company_name FROM registry)
"""
