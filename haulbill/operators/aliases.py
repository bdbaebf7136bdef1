"""Alias clusters of typed driver spellings, by transitive linking.

Two spellings are linked when they appear on tickets with the same ticket
number. Each ticket links its spellings to the smallest of them, so a number on
many tickets adds one link a spelling, and clusters are the connected components.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from haulbill.operators.components import connected_components


def name_key(c: str) -> F.Column:
    """Lower-cased, outer white space removed, inner runs of white space made one space."""
    return F.regexp_replace(F.regexp_replace(F.lower(F.col(c)), r"^\s+|\s+$", ""), r"\s+", " ")


def alias_components(tickets: DataFrame) -> DataFrame:
    """One row per spelling key: its component (smallest key of the cluster) and the cluster size."""
    keyed = tickets.select("ticket_number", name_key("driver_name").alias("name_key")).where(
        F.col("name_key").isNotNull() & (F.col("name_key") != "")).distinct()
    numbered = keyed.where(F.col("ticket_number").isNotNull())
    least = numbered.groupBy("ticket_number").agg(F.min("name_key").alias("least"))
    found = connected_components(numbered.join(least, "ticket_number").select("least", "name_key"))
    labels = keyed.select("name_key").distinct().join(found.withColumnRenamed("node", "name_key"), "name_key", "left")
    labels = labels.select("name_key", F.coalesce("component", "name_key").alias("component"))
    return labels.join(labels.groupBy("component").agg(F.count(F.lit(1)).alias("size")), "component").select(
        "name_key", "component", "size")
