"""Cleaning of typed tickets: match keys, registry matching and duplicate guards.

Registry matching is a containment search: a registry row is a candidate for a
typed (driver, company) pair when its driver key contains the typed driver key
and its company key contains the typed company key, ignoring case. Matching
runs on *distinct* typed pairs, so a driver who files a large share of all
tickets is one pair, not millions of rows. The containment join is made an
equi-join without losing candidates: a typed key ``t`` can only be inside a
registry key ``r`` if the first characters of ``t`` are a substring of ``r``.
So pairs join the registry's substrings of a few lengths on the longest such start
of ``t``, and the full containment test runs only on those candidates. The longest
length reaches past most first names, which many drivers share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from haulbill.functions.names import grams, match_key
from haulbill.operators.dimension import BROADCAST_ROW_LIMIT, fits_broadcast, sized
from haulbill.session import shared_dir
from haulbill.sources.ledger import FEW_NUMBERS, holding

UNKNOWN = "Unknown"
#: Lengths of the starts of typed names by which candidates are looked up; shorter names meet every driver.
BLOCK_LENGTHS = (2, 3, 8)
INTAKE_REQUIRED = ("delivery_date", "truck_number", "ticket_number", "pick_up", "drop_off", "tons")


def normalize_names(df: DataFrame, cols: dict[str, str], fold_accents: bool = True) -> DataFrame:
    """Add a match key column per ``{source column: key column}``."""
    for src, dst in cols.items():
        df = df.withColumn(dst, match_key(F.col(src), fold=fold_accents))
    return df


def registry_keys(drivers: DataFrame, fold_registry: bool = False) -> DataFrame:
    """Registry rows with their stripped keys and the grams used for blocking."""
    reg = drivers.select(
        "driver_id", "driver_name", "company_name",
        match_key(F.col("driver_name"), fold=fold_registry).alias("reg_driver_key"),
        match_key(F.col("company_name"), fold=fold_registry).alias("reg_company_key"),
    ).where(F.col("driver_name").isNotNull() & F.col("company_name").isNotNull())
    low = F.lower(F.col("reg_driver_key"))
    blocks = F.flatten(F.array(F.array(F.lit("")), *[grams(low, n) for n in BLOCK_LENGTHS]))
    return reg.withColumn("_block", F.explode(blocks))


def typed_block(key: Column) -> Column:
    """The longest start of a typed key that ``registry_keys`` has among its blocks."""
    block = F.lit("")
    for n in BLOCK_LENGTHS:
        block = F.when(F.length(key) >= n, F.substring(key, 1, n)).otherwise(block)
    return block


def typed_pairs(tickets: DataFrame) -> DataFrame:
    """Distinct (driver_name, company_name) pairs as typed, both non-NULL, with keys."""
    pairs = tickets.select(
        F.col("driver_name").alias("typed_driver_name"),
        F.col("company_name").alias("typed_company_name"),
    ).where(F.col("typed_driver_name").isNotNull() & F.col("typed_company_name").isNotNull()).distinct()
    # Both names are non-NULL here; keys made non-nullable keep the optimizer
    # from pushing inferred NULL checks on them below the distinct, which would
    # compute them once per ticket instead of once per pair.
    return pairs.select(
        "*",
        F.coalesce(match_key(F.col("typed_driver_name")), F.lit("")).alias("typed_driver_key"),
        F.coalesce(match_key(F.col("typed_company_name")), F.lit("")).alias("typed_company_key"),
    )


def match_candidates(tickets: DataFrame, drivers: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT,
                     fold_registry: bool = False) -> DataFrame:
    """Every registry driver whose keys contain the typed keys, per distinct typed pair.

    Columns: typed_driver_name, typed_company_name, driver_id, driver_name,
    company_name, exact (driver keys equal, case-sensitive).
    """
    pairs = typed_pairs(tickets)
    pairs = pairs.withColumn("_block", typed_block(F.lower("typed_driver_key")))
    reg = sized(registry_keys(drivers, fold_registry), max_rows)
    cand = pairs.join(reg, "_block").where(
        F.lower("reg_driver_key").contains(F.lower("typed_driver_key"))
        & F.lower("reg_company_key").contains(F.lower("typed_company_key"))
    )
    return cand.select(
        "typed_driver_name", "typed_company_name", "driver_id", "driver_name", "company_name",
        (F.col("reg_driver_key") == F.col("typed_driver_key")).alias("exact"),
    )


def resolve_pairs(tickets: DataFrame, drivers: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT,
                  fold_registry: bool = False) -> DataFrame:
    """The winning registry row per typed pair.

    Winner: equal driver keys (case-sensitive) first, then the shortest raw
    registry driver name, then the lowest driver_id.
    """
    cand = match_candidates(tickets, drivers, max_rows, fold_registry)
    best = F.min(F.struct(
        (~F.col("exact")).alias("inexact"), F.length("driver_name").alias("len"),
        "driver_id", "driver_name", "company_name"))
    won = cand.groupBy("typed_driver_name", "typed_company_name").agg(best.alias("w"))
    return won.select(
        "typed_driver_name", "typed_company_name",
        F.col("w.driver_id").alias("resolved_driver_id"),
        F.col("w.driver_name").alias("resolved_driver_name"),
        F.col("w.company_name").alias("resolved_company_name"),
    )


def resolve_drivers(tickets: DataFrame, drivers: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT,
                    fold_registry: bool = False) -> DataFrame:
    """Tickets with registry spellings of both names, or Unknown for both.

    Adds typed_driver_name and typed_company_name (the input as typed) and
    driver_id (NULL for Unknown), and overwrites driver_name and company_name.
    """
    # One row per distinct typed pair: written once so the size check and the join read it.
    shared_dir(tickets.sparkSession)
    resolved = resolve_pairs(tickets, drivers, max_rows, fold_registry).checkpoint(eager=True)
    keyed = tickets.withColumn("typed_driver_name", F.col("driver_name")).withColumn(
        "typed_company_name", F.col("company_name"))
    cond = ["typed_driver_name", "typed_company_name"]
    if fits_broadcast(resolved, max_rows):
        joined = keyed.join(F.broadcast(resolved), cond, "left")
    else:
        both = F.col("typed_driver_name").isNotNull() & F.col("typed_company_name").isNotNull()
        matched = keyed.where(both).join(resolved, cond, "left")
        joined = matched.unionByName(keyed.where(~both), allowMissingColumns=True)
    hit = F.col("resolved_driver_name").isNotNull()
    out = joined.withColumn("driver_id", F.col("resolved_driver_id")).withColumn(
        "driver_name", F.when(hit, F.col("resolved_driver_name")).otherwise(F.lit(UNKNOWN))
    ).withColumn(
        "company_name", F.when(hit, F.col("resolved_company_name")).otherwise(F.lit(UNKNOWN)))
    return out.drop("resolved_driver_id", "resolved_driver_name", "resolved_company_name")


def complete(df: DataFrame) -> F.Column:
    """True when every value the ledger requires at intake is present."""
    cond = F.lit(True)
    for c in INTAKE_REQUIRED:
        cond = cond & F.col(c).isNotNull()
    return cond


def ticket_key() -> F.Column:
    """Partitioning key of a ticket number; a NULL number gets a key of its own row.

    Rows without a ticket number never match anything, and a per-row key keeps
    them from all landing in one shuffle partition.
    """
    return F.coalesce(F.col("ticket_number"), F.concat(F.lit("\u0000"), F.col("arrival_seq").cast("string")))


def drop_known_tickets(batch: DataFrame, ledger: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Tickets whose number is NULL or not in the ledger, compared exactly."""
    keyed = batch.withColumn("_tk", ticket_key())
    return keyed.join(known_ticket_numbers(keyed, ledger, max_rows), "_tk", "left_anti").drop("_tk")


def first_ticket_wins(batch: DataFrame) -> DataFrame:
    """Per ticket number (exact), the earliest complete submission's arrival_seq."""
    return batch.where(complete(batch)).groupBy("ticket_number").agg(
        F.min("arrival_seq").alias("arrival_seq"))


def review_queue(loads: DataFrame) -> DataFrame:
    """Loads billed to the Unknown placeholder."""
    return loads.where(F.col("driver_name") == F.lit(UNKNOWN))


def known_ticket_numbers(batch_keys: DataFrame, ledger: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """The ledger's ticket numbers as distinct ``_tk`` values, with all those among ``batch_keys``.

    A few numbers are named to the reader, which skips the row groups without them.
    When the batch's numbers fit a broadcast, the ledger is filtered map-side by them
    and never shuffled. For a larger batch all of the ledger's numbers are returned: the
    caller's join meets them with the batch anyway, so looking them up before would do it twice.
    """
    wanted, numbers = batch_keys.select("_tk").distinct(), ledger.select("ticket_number")
    size = wanted.count()
    if size <= FEW_NUMBERS:
        return holding(numbers, [r[0] for r in wanted.collect()]).select(F.col("ticket_number").alias("_tk")).distinct()
    held = numbers.select(F.col("ticket_number").alias("_tk")).where(F.col("_tk").isNotNull())
    if size <= max_rows:
        return held.join(F.broadcast(wanted), "_tk", "left_semi").distinct()
    return held.distinct()


def classify_tickets(resolved: DataFrame, ledger: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Add ``status``: rejected, duplicate or accepted.

    Rejected when a required value is missing. Otherwise duplicate when the
    ledger holds the exact ticket number or an earlier complete row of the
    batch has it; otherwise accepted. Rejected rows claim no ticket number.
    """
    keyed = resolved.withColumn("_tk", ticket_key()).withColumn("_complete", complete(resolved))
    w = Window.partitionBy("_tk")
    keyed = keyed.withColumn("_first_ok", F.min(F.when(F.col("_complete"), F.col("arrival_seq"))).over(w))
    known = known_ticket_numbers(keyed.select("_tk"), ledger, max_rows)
    keyed = keyed.join(known.withColumn("_known", F.lit(True)), "_tk", "left")
    status = (
        F.when(~F.col("_complete"), F.lit("rejected"))
        .when(F.coalesce(F.col("_known"), F.lit(False)) | (F.col("_first_ok") < F.col("arrival_seq")),
              F.lit("duplicate"))
        .otherwise(F.lit("accepted"))
    )
    return keyed.withColumn("status", status).drop("_tk", "_complete", "_first_ok", "_known")


# Reference SQL (DuckDB dialect) of the matching and intake rules. DuckDB's
# strip_accents plus the letters it leaves alone stand in for accent folding.
def _duck_key(col: str, fold: bool = True) -> str:
    text = col
    if fold:
        text = f"strip_accents({col})"
        for ch, base in (("ø", "o"), ("Ø", "O"), ("ł", "l"), ("Ł", "L"), ("đ", "d"), ("Đ", "D"),
                         ("ß", "ss"), ("ẞ", "SS"), ("æ", "ae"), ("Æ", "AE"), ("œ", "oe"), ("Œ", "OE")):
            text = f"replace({text}, '{ch}', '{base}')"
    return f"regexp_replace({text}, '[^a-zA-Z0-9]', '', 'g')"


NAME_MATCH_KEYS_SQL = f"""
SELECT arrival_seq, {_duck_key('driver_name')} AS driver_key, {_duck_key('company_name')} AS company_key
FROM tickets
"""

_CANDIDATES_CTE = f"""
t AS (
    SELECT DISTINCT driver_name AS typed_driver_name, company_name AS typed_company_name,
           {_duck_key('driver_name')} AS tdk, {_duck_key('company_name')} AS tck
    FROM tickets WHERE driver_name IS NOT NULL AND company_name IS NOT NULL
),
r AS (
    SELECT driver_id, driver_name, company_name,
           {_duck_key('driver_name', False)} AS rdk, {_duck_key('company_name', False)} AS rck
    FROM drivers WHERE driver_name IS NOT NULL AND company_name IS NOT NULL
),
c AS (
    SELECT t.typed_driver_name, t.typed_company_name, r.driver_id, r.driver_name, r.company_name,
           r.rdk = t.tdk AS exact
    FROM t JOIN r ON contains(lower(r.rdk), lower(t.tdk)) AND contains(lower(r.rck), lower(t.tck))
)
"""

DRIVER_MATCH_CANDIDATES_SQL = f"""
WITH {_CANDIDATES_CTE}
SELECT typed_driver_name, typed_company_name, driver_id, exact FROM c
"""

_RESOLVED_CTE = f"""
{_CANDIDATES_CTE},
w AS (
    SELECT * FROM c
    QUALIFY row_number() OVER (PARTITION BY typed_driver_name, typed_company_name
                               ORDER BY exact DESC, length(driver_name), driver_id) = 1
),
resolved AS (
    SELECT x.*, w.driver_id AS resolved_id,
           coalesce(w.driver_name, 'Unknown') AS resolved_driver, coalesce(w.company_name, 'Unknown') AS resolved_company
    FROM tickets x LEFT JOIN w
      ON x.driver_name = w.typed_driver_name AND x.company_name = w.typed_company_name
)
"""

RESOLVE_TICKET_DRIVERS_SQL = f"""
WITH {_RESOLVED_CTE}
SELECT arrival_seq, resolved_id AS driver_id, resolved_driver AS driver_name, resolved_company AS company_name
FROM resolved
"""

DROP_KNOWN_TICKETS_SQL = """
SELECT arrival_seq, ticket_number FROM tickets
WHERE ticket_number IS NULL
   OR ticket_number NOT IN (SELECT ticket_number FROM loads WHERE ticket_number IS NOT NULL)
"""

FIRST_TICKET_WINS_SQL = """
SELECT ticket_number, min(arrival_seq) AS arrival_seq FROM tickets
WHERE delivery_date IS NOT NULL AND truck_number IS NOT NULL AND ticket_number IS NOT NULL
  AND pick_up IS NOT NULL AND drop_off IS NOT NULL AND tons IS NOT NULL
GROUP BY ticket_number
"""

# Every ticket's resolved names and status; load ids are left out because only
# their laws, not their values, are fixed.
INTAKE_STATUS_SQL = f"""
WITH {_RESOLVED_CTE},
flagged AS (
    SELECT *, (delivery_date IS NOT NULL AND truck_number IS NOT NULL AND ticket_number IS NOT NULL
               AND pick_up IS NOT NULL AND drop_off IS NOT NULL AND tons IS NOT NULL) AS complete
    FROM resolved
),
ranked AS (
    SELECT *, min(CASE WHEN complete THEN arrival_seq END) OVER (PARTITION BY ticket_number) AS first_ok
    FROM flagged
)
SELECT arrival_seq, ticket_number, driver_name AS typed_driver_name, company_name AS typed_company_name,
       resolved_driver AS driver_name, resolved_company AS company_name,
       CASE WHEN NOT complete THEN 'rejected'
            WHEN ticket_number IN (SELECT ticket_number FROM loads WHERE ticket_number IS NOT NULL)
                 OR first_ok < arrival_seq THEN 'duplicate'
            ELSE 'accepted' END AS status,
       created_at
FROM ranked
"""

INTAKE_STATUS_DAILY_SQL = f"""
WITH s AS ({INTAKE_STATUS_SQL})
SELECT CAST(created_at AS DATE) AS day,
       count(*) FILTER (WHERE status = 'accepted') AS accepted,
       count(*) FILTER (WHERE status = 'duplicate') AS duplicate,
       count(*) FILTER (WHERE status = 'rejected') AS rejected,
       count(*) FILTER (WHERE status = 'accepted' AND driver_name = 'Unknown') AS unknown_driver
FROM s GROUP BY 1
"""
