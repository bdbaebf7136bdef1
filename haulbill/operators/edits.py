"""Which loads an edit of the billing tables can reprice.

An edit is the difference of two states of the tables: rows that only one of them
holds. Each such row reaches the loads that it could match when they are priced: a
rate those of its lane, its company (all, for a fallback rate) and its dates; a fuel
window those of its dates; a dispatch agreement those of its company, its driver if it
names one, and its dates; a registry row those of its driver. All other loads keep
their price.

The same rules find the stored batches worth opening, on an index that knows only
lane, company and month of a batch's loads.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from haulbill.functions.dates import month_start
from haulbill.operators.dimension import BROADCAST_ROW_LIMIT, hinted
from haulbill.operators.pricing import fsc_by_month, lane_key
from haulbill.sources.tables import FreightTables

INDEX_KEYS = ["pick_up_key", "drop_off_key", "company_name", "month"]


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows that only one of two states of a table holds, or holds more often."""
    after = after.select(*before.columns)
    return before.exceptAll(after).unionAll(after.exceptAll(before))


def batch_index(loads: DataFrame, batch: str) -> DataFrame:
    """The lanes, companies and months of each batch's loads."""
    pk, dk = lane_key("pick_up", "drop_off")
    return loads.select(batch, pk.alias("pick_up_key"), dk.alias("drop_off_key"), "company_name",
                        month_start("delivery_date").alias("month")).distinct()


def affected(rows: DataFrame, before: FreightTables, after: FreightTables, keys: list[str],
             max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """The ``keys`` of ``rows`` that the edit can reprice, once each.

    ``rows`` are loads, or rows of ``batch_index``, which stand for all loads that
    they can mean.
    """
    indexed = "month" in rows.columns
    pk, dk = lane_key("_pick_up", "_drop_off")
    edits = hinted({
        "rates": changed_rows(before.rates, after.rates).select(
            *[F.col(c).alias(f"_{c}") for c in ("pick_up", "drop_off", "company_name", "start_date", "end_date")]),
        "fsc": fsc_by_month(changed_rows(before.fsc_rates, after.fsc_rates)),
        "dispatch": changed_rows(before.dispatch_rates, after.dispatch_rates).select(
            *[F.col(c).alias(f"_{c}") for c in ("company_name", "driver_name", "start_date", "end_date")]),
        "drivers": changed_rows(before.drivers, after.drivers).select(F.lower("driver_name").alias("_driver_key")),
    }, max_rows)
    if indexed:
        rows = rows.withColumn("_first", F.col("month")).withColumn("_last", F.last_day("month"))
        any_driver = F.lit(True)
    else:
        key = lane_key("pick_up", "drop_off")
        rows = rows.withColumns({"pick_up_key": key[0], "drop_off_key": key[1], "month": month_start("delivery_date"),
                                 "_first": F.col("delivery_date"), "_last": F.col("delivery_date")})
        any_driver = F.col("_driver_name").isNull() | (F.col("_driver_name") == F.col("driver_name"))
    in_dates = (F.col("_start_date") <= F.col("_last")) & (F.col("_end_date") >= F.col("_first"))
    own = F.col("_company_name") == F.col("company_name")
    met = {
        "rates": (F.col("pick_up_key") == pk) & (F.col("drop_off_key") == dk) & in_dates
                 & (F.col("_company_name").isNull() | own),
        "fsc": (F.col("month") == F.col("_fsc_month")) & (F.col("_fsc_start") <= F.col("_last"))
               & (F.col("_fsc_end") >= F.col("_first")),
        "dispatch": own & in_dates & any_driver,
    }
    found = [rows.join(edits[name], condition, "left_semi").select(*keys) for name, condition in met.items()]
    if not indexed:
        found.append(rows.join(edits["drivers"], F.lower("driver_name") == F.col("_driver_key"), "left_semi").select(*keys))
    elif not edits["drivers"].isEmpty():
        # The index doesn't know drivers: any batch may hold loads of theirs.
        found.append(rows.select(*keys))
    return reduce(DataFrame.unionAll, found).distinct()
