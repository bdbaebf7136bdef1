"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbill.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) for every end of a link.

    ``links`` has two columns of one orderable type. In each pass every node
    points to its least neighbour, the pointers are followed to their ends by
    doubling, and the graph shrinks to those ends. Passes go on until no link
    joins two of them, which takes a number of them logarithmic in the size of
    the largest component.
    """
    a, b = links.columns
    ends = links.select(F.col(a).alias("a"), F.col(b).alias("b")).filter("a <> b")
    edges = stored(ends.unionAll(ends.select("b", "a")).distinct(), "components")
    found = None
    while True:
        roots = _follow(edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("root")))
        if found is None:
            found = roots.select(F.col("a").alias("node"), F.col("root").alias("component"))
        else:
            moved = roots.select(F.col("a").alias("component"), "root")
            found = found.join(moved, "component", "left").select(
                "node", F.coalesce("root", "component").alias("component")
            )
        left, right = roots.toDF("a", "root_a"), roots.toDF("b", "root_b")
        edges = stored(
            edges.join(left, "a")
            .join(right, "b")
            .filter("root_a <> root_b")
            .select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))
            .distinct(),
            "components",
        )
        if edges.isEmpty():
            return found
        found = stored(found, "components")


def _follow(pointers: DataFrame) -> DataFrame:
    """Replace each ``root`` by the end of its chain of pointers."""
    pointers = stored(pointers, "components")
    while True:
        further = pointers.toDF("root", "further")
        pointers = stored(
            pointers.join(further, "root").select(
                "a", F.col("further").alias("root"), (F.col("further") != F.col("root")).alias("moved")
            ),
            "components",
        )
        if pointers.filter("moved").isEmpty():
            return pointers.drop("moved")
        pointers = pointers.drop("moved")
