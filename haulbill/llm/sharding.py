"""Sharding by a hierarchical weighted hash tree.

A tree of regions, racks and shards says where rows may go. A row descends from
the root: at each level every child draws ``-ln(u) / weight``, where ``u`` is a
hash of the row's key and the child's name, and the least draw wins. A child
gets rows in proportion to its weight. When a weight changes, rows move only
into or out of the subtree that holds the change.

A cluster grows by hanging a new shard under a region of its own. No older
subtree changes its weight then, so the new shard takes rows only into itself.
Clusters too small for full regions are built of such shards alone; only when the
full regions are first filled do rows move between older shards.

Slots follow the order of ids within blocks of a shard; rows that share an id may
swap theirs.

NULL keys hash like any other value and repeated rows land together.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulbill.llm.text import bind

ROWS_PER_BLOCK = 200_000


@dataclass(frozen=True)
class Node:
    """A region, a rack or (without children) a shard."""

    name: str
    children: tuple[Node, ...] = ()
    capacity: float = 1.0
    shard: int = -1

    @property
    def weight(self) -> float:
        """A shard's capacity; above it, what the children hold."""
        return sum(c.weight for c in self.children) if self.children else self.capacity


def cluster(shards: int, regions: int = 3, racks: int = 2, per_rack: int = 4) -> Node:
    """``shards`` equal shards: the full regions if there are enough, and each other shard in a region of its own."""
    size, full = racks * per_rack, regions * racks * per_rack
    base = full if shards >= full else 0
    leaf = lambda i: Node(f"shard-{i}", shard=i)
    rack = lambda at: Node(f"rack-{at}", tuple(leaf(i) for i in range(at, min(at + per_rack, base))))
    region = lambda at: Node(f"region-{at}", tuple(rack(i) for i in range(at, min(at + size, base), per_rack)))
    grown = tuple(Node(f"region-{i}", (Node(f"rack-{i}", (leaf(i),)),)) for i in range(base, shards))
    return Node("cluster", tuple(region(at) for at in range(0, base, size)) + grown)


def _draw(key: Column, node: Node) -> Column:
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(node.name), key), 11) + 0.5) / float(2**53)
    return -F.log(uniform) / node.weight


def place(key: Column, node: Node) -> Column:
    """The shard that ``key`` reaches from ``node``."""
    if not node.children:
        return F.lit(node.shard)
    if len(node.children) == 1:
        return place(key, node.children[0])
    draws = F.array(*[F.struct(_draw(key, c).alias("draw"), F.lit(i).alias("child")) for i, c in enumerate(node.children)])

    def follow(chosen: Column) -> Column:
        down = F.when(chosen == 0, place(key, node.children[0]))
        for i, child in enumerate(node.children[1:], 1):
            down = down.when(chosen == i, place(key, child))
        return down

    return bind(F.array_min(draws)["child"], follow)


def with_slots(placed: DataFrame, shard: str, order: str) -> DataFrame:
    """Add ``slot``: the row's position in its shard, gapless from 0.

    A shard is cut into blocks by a hash of ``order``; rows are numbered inside
    a block and shifted by the rows of the blocks before it, so no task sorts a
    whole shard.
    """
    blocks = 1 + placed.count() // ROWS_PER_BLOCK
    cut = placed.withColumn("_block", F.pmod(F.xxhash64(F.lit("block"), order), F.lit(blocks)).cast("int"))
    before = Window.partitionBy(shard).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        cut.groupBy(shard, "_block")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select(shard, "_block", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    )
    inside = F.row_number().over(Window.partitionBy(shard, "_block").orderBy(order))
    return (
        cut.join(starts, [shard, "_block"])
        .withColumn("slot", (F.col("_start") + inside - 1).cast("long"))
        .drop("_block", "_start")
    )


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Shard and slot of every document, and its shard if the cluster had one more.

    ``size`` is the text's UTF-8 bytes plus 8; a NULL text has none and the checksum 0.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("key").alias("law"),
        place(F.col("doc_id"), cluster(shards)).alias("shard"),
        place(F.col("doc_id"), cluster(shards + 1)).alias("grown_shard"),
    )
    return with_slots(placed, "shard", "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
