"""Publishing the tables and a live ``statements`` view to SQL users.

Table views are SQL text over their storage paths, and ``statements`` is SQL
text over those views, so every query reads the tables as they are: new ledger
files or edited rates show up without registering anything again, and Spark picks
the joins by the tables' current sizes. The money rules are those of
``functions.billing_rules``, which price DataFrames too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulbill.config import BillingConfig
from haulbill.functions.billing_rules import CHARGES, terms
from haulbill.operators.pricing import STATEMENT_COLUMNS
from haulbill.sources.tables import FREIGHT_TABLES, table_path

# What is found for each load: its price from the rate card (stretches of days with one rate
# each, by lane and company), its driver, and the fuel and dispatch percentages of its day.
FOUND_SQL = """
WITH contracts AS (
    SELECT lower(pick_up) AS lane_from, lower(drop_off) AS lane_to, company_name AS holder, start_date, end_date,
           struct(rate_id, rate_per_ton, rate_type, apply_fsc) AS price
    FROM rates WHERE start_date <= end_date
),
turns AS (
    SELECT DISTINCT lane_from, lane_to, holder, explode(array(start_date, date_add(end_date, 1))) AS day FROM contracts
),
stretches AS (
    SELECT *, date_sub(lead(day) OVER (PARTITION BY lane_from, lane_to, holder ORDER BY day), 1) AS until FROM turns
),
card AS (
    SELECT s.lane_from, s.lane_to, s.holder, s.day, s.until, min(c.price) AS price
    FROM stretches s JOIN contracts c
      ON c.lane_from = s.lane_from AND c.lane_to = s.lane_to AND c.holder <=> s.holder
     AND s.day >= c.start_date AND s.until <= c.end_date
    GROUP BY ALL
),
fuel AS (
    SELECT fsc_percentage, start_date, end_date,
           explode(sequence(trunc(start_date, 'MM'), trunc(end_date, 'MM'), INTERVAL 1 MONTH)) AS month
    FROM fsc_rates WHERE start_date <= end_date
)
SELECT l.*, coalesce(own.price, shared.price) AS price, registry.statement_type, fuel.fsc_percentage,
       personal.fee_percentage AS driver_fee, general.fee_percentage AS company_fee
FROM loads l
JOIN drivers registry ON lower(registry.driver_name) = lower(l.driver_name)
LEFT JOIN card own
  ON own.lane_from = lower(l.pick_up) AND own.lane_to = lower(l.drop_off) AND own.holder = l.company_name
 AND l.delivery_date BETWEEN own.day AND own.until
LEFT JOIN (SELECT * FROM card WHERE holder IS NULL) shared
  ON shared.lane_from = lower(l.pick_up) AND shared.lane_to = lower(l.drop_off)
 AND l.delivery_date BETWEEN shared.day AND shared.until
LEFT JOIN fuel ON fuel.month = trunc(l.delivery_date, 'MM') AND l.delivery_date BETWEEN fuel.start_date AND fuel.end_date
LEFT JOIN (SELECT * FROM dispatch_rates WHERE driver_name IS NOT NULL) personal
  ON personal.company_name = l.company_name AND personal.driver_name = l.driver_name
 AND l.delivery_date BETWEEN personal.start_date AND personal.end_date
LEFT JOIN (SELECT * FROM dispatch_rates WHERE driver_name IS NULL) general
  ON general.company_name = l.company_name AND l.delivery_date BETWEEN general.start_date AND general.end_date
WHERE own.price IS NOT NULL OR shared.price IS NOT NULL
"""


def statements_sql(config: BillingConfig = BillingConfig()) -> str:
    """SQL text of the statements view for ``config``."""
    rules = terms(config.exempt_companies) | {"tons": "cast(tons AS DECIMAL(10,2))"}
    staged = ", ".join(f"{rules.get(c, c)} AS {c}" for c in STATEMENT_COLUMNS if c not in CHARGES)
    charged = ", ".join(f"{CHARGES.get(c, c)} AS {c}" for c in STATEMENT_COLUMNS)
    return f"SELECT {charged} FROM (SELECT {staged} FROM ({FOUND_SQL}))"


def register_views(
    spark: SparkSession,
    base_dir: str | None = None,
    tables: dict[str, DataFrame] | None = None,
    config: BillingConfig = BillingConfig(),
) -> None:
    """Register the five table views and the live ``statements`` view.

    With ``base_dir`` each table view reads ``<base_dir>/<table>.parquet`` on
    every query; with ``tables`` the given DataFrames are published instead.
    """
    for name in FREIGHT_TABLES:
        if tables is not None and name in tables:
            tables[name].createOrReplaceTempView(name)
        elif base_dir is not None:
            path = table_path(base_dir, name).replace("`", "``")
            spark.sql(f"CREATE OR REPLACE TEMP VIEW {name} AS SELECT * FROM parquet.`{path}`")
        else:
            raise ValueError(f"no source for table {name}")
    spark.sql(f"CREATE OR REPLACE TEMP VIEW statements AS {statements_sql(config)}")
