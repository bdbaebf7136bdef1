"""Rate-table jobs: price history and quotes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from haulbill.operators.pricing import lane_key
from haulbill.sources.tables import load_table


def lane_rate_history_of(rates: DataFrame) -> DataFrame:
    """Each rate row with the previous price of its lane contract and the change."""
    pk, dk = lane_key("pick_up", "drop_off")
    keyed = rates.withColumn("pick_up_key", pk).withColumn("drop_off_key", dk)
    w = Window.partitionBy("pick_up_key", "drop_off_key", "company_name").orderBy("start_date", "rate_id")
    prev = F.lag("rate_per_ton").over(w)
    return keyed.select(
        "rate_id", "pick_up_key", "drop_off_key", "company_name", "start_date", "end_date", "rate_per_ton",
        prev.alias("prev_rate"),
        (F.col("rate_per_ton") - prev).cast("decimal(11,2)").alias("change"),
    )


def lane_rate_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price history of each lane contract with the change from the previous window."""
    return lane_rate_history_of(load_table(spark, base_dir, "rates"))


def rate_card_as_of_of(rates: DataFrame, as_of: dt.date | F.Column) -> DataFrame:
    """The rate each lane contract (fallback included) quotes on ``as_of``; lowest rate_id wins."""
    day = as_of if isinstance(as_of, F.Column) else F.lit(as_of)
    pk, dk = lane_key("pick_up", "drop_off")
    valid = rates.where((F.col("start_date") <= day) & (day <= F.col("end_date")))
    best = valid.groupBy(pk.alias("pick_up_key"), dk.alias("drop_off_key"), "company_name").agg(
        F.min(F.struct("rate_id", "rate_per_ton", "rate_type", "apply_fsc")).alias("w"))
    return best.select("pick_up_key", "drop_off_key", "company_name", "w.rate_id", "w.rate_per_ton",
                       "w.rate_type", "w.apply_fsc")


def rate_card_as_of(spark: SparkSession, base_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Rates quoted on ``as_of`` for every lane and company contract (today when not given)."""
    return rate_card_as_of_of(load_table(spark, base_dir, "rates"), as_of if as_of else F.current_date())


# Reference SQL (DuckDB dialect) of the rate reports.
LANE_RATE_HISTORY_SQL = """
SELECT rate_id, lower(pick_up) AS pick_up_key, lower(drop_off) AS drop_off_key, company_name, start_date,
       end_date, rate_per_ton,
       lag(rate_per_ton) OVER w AS prev_rate,
       CAST(rate_per_ton - lag(rate_per_ton) OVER w AS DECIMAL(11,2)) AS change
FROM rates
WINDOW w AS (PARTITION BY lower(pick_up), lower(drop_off), company_name ORDER BY start_date, rate_id)
"""

RATE_CARD_TODAY_SQL = """
SELECT lower(pick_up) AS pick_up_key, lower(drop_off) AS drop_off_key, company_name, rate_id, rate_per_ton,
       rate_type, apply_fsc
FROM rates WHERE start_date <= current_date AND current_date <= end_date
QUALIFY row_number() OVER (PARTITION BY lower(pick_up), lower(drop_off), company_name ORDER BY rate_id) = 1
"""
