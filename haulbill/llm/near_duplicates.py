"""Near-duplicate documents by min-max hashing.

A document is the set of its distinct word shingles; documents are linked when
the Jaccard similarity of their sets reaches the threshold, and linked documents
form groups. Each of 48 random orders of all shingles gives two signature values,
the least and the greatest shingle of the set. Both agree between two sets with a
probability equal to their similarity, so half the hash evaluations do. The 96
values are cut into 24 bands of four. A pair at similarity 0.8 shares a band in
all but three of a million cases, and is then compared on its full sets.

Copies are grouped first, by a digest of the set, and are one node from then on.
Within a band's bucket every node is compared with the least one only, which joins
a group of thousands at one comparison a node. Buckets that this leaves in several
groups are compared across them, but only where a pair can still reach the threshold:
how many shingles few or no others have bounds the similarity before any two sets are
read. Documents that share a long passage, or copies that drifted too far from the rest
of their group, drop out there. No link is lost.

Words are split at ASCII white space and A-Z are lower-cased. A text with fewer
words than a shingle is one shingle. NULL and empty texts, and rows without an
id, are linked with nothing. Rows that share an id count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbill.llm.text import broadcast_if_small
from haulbill.operators.components import connected_components
from haulbill.session import stored

#: Random orders, and values a band.
ORDERS, ROWS = 48, 4
#: Comparisons with one hub that a task takes at a time.
HUB_SHARE = 256
#: Sets that have a rare shingle at most, and cells in which frequent ones are counted.
RARE, CELLS = 8, 32
_RANDOM = np.random.Generator(np.random.PCG64(2024))
MULTIPLIERS = _RANDOM.integers(0, 2**31, ORDERS, np.uint32) * np.uint32(2) + np.uint32(1)
WEIGHTS = _RANDOM.integers(0, 2**63, 32, np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles."""
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    if not width:
        return hashes
    joined = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        joined += hashes[i : len(words) - width + 1 + i] * WEIGHTS[i]
    return np.unique(_mix(joined))


def band_keys(hashes: np.ndarray) -> np.ndarray:
    """The bands of a set's min-max signature, one 64-bit key each."""
    high = (hashes >> np.uint64(32)).astype(np.uint32)
    least, greatest = np.full(ORDERS, 2**32 - 1, np.uint32), np.zeros(ORDERS, np.uint32)
    for at in range(0, len(high), 1024):
        drawn = MULTIPLIERS[:, None] * high[at : at + 1024]
        np.minimum(least, drawn.min(axis=1), out=least)
        np.maximum(greatest, drawn.max(axis=1), out=greatest)
    values = np.concatenate((least, greatest)).reshape(-1, ROWS).astype(np.uint64)
    place = np.arange(1, len(values) + 1, dtype=np.uint64) * WEIGHTS[-1]
    return _mix((values * WEIGHTS[:ROWS]).sum(axis=1, dtype=np.uint64) + place)


def _signatures(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``digest`` of the set and its ``bands``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = (shingles(t.as_py(), width) for t in batch.column(1))
            rows = [(len(s), xxhash.xxh3_128_digest(s.tobytes()), band_keys(s).view(np.int64)) if len(s) else (0, None, None) for s in sets]
            sizes, digests, bands = zip(*rows, strict=True) if rows else ((), (), ())
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "digest", "bands"])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(sign, "doc_id long, n_shingles long, digest binary, bands array<long>")


def _sets(docs: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """``node`` and ``hashes``, the full shingle set, of the documents in ``nodes``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                sets = pa.array([shingles(t.as_py(), width).view(np.int64) for t in part.column(1)], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([part.column(0), sets], ["node", "hashes"])

    rows = docs.select(F.col("doc_id").cast("long").alias("node"), "text")
    return rows.join(broadcast_if_small(nodes, 4_000_000), "node", "left_semi").mapInArrow(cut, "node long, hashes array<long>")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``hub``, ``node``) whose full sets are similar enough.

    A hub that meets many nodes gets one copy of its set for every ``HUB_SHARE`` of them.
    """
    share = F.pmod(F.xxhash64("node"), F.col("shares")).alias("share")
    hubs = stored(pairs.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / HUB_SHARE).alias("shares")), "near_duplicates")
    copies = sets.toDF("hub", "hub_hashes").join(hubs, "hub").select("hub", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"), "hub_hashes")
    shared = F.size(F.array_intersect("hashes", "hub_hashes"))
    met = pairs.join(hubs, "hub").select("hub", "node", share).join(sets, "node").join(copies, ["hub", "share"])
    compared = met.select("hub", "node", shared.alias("shared"), (F.size("hashes") + F.size("hub_hashes")).alias("both"))
    return compared.filter(100 * F.col("shared") >= percent * (F.col("both") - F.col("shared"))).select("hub", "node")


def _still_apart(slots: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (``hub``, ``node``) of different groups that could be similar enough.

    Only nodes in buckets (``band``, ``node``) of several groups are looked at. A pair
    needs (100 + percent) * shared >= percent * (sum of both sizes). Either its sets share
    a rare shingle, one that at most ``RARE`` of the nodes have; these pairs meet on it.
    Or all that they share is frequent. Then they meet in their bucket, where frequent
    shingles counted in ``CELLS`` cells tell how many they share at most.
    """
    own = groups.select("node", F.col("component").alias("own"))
    grouped = slots.select("band", "node").join(own, "node", "left").withColumn("own", F.coalesce("own", "node"))
    several = grouped.groupBy("band").agg(F.min("own").alias("a"), F.max("own").alias("b")).filter("a < b").select("band")
    apart = stored(grouped.join(several, "band"), "near_duplicates")
    held = sets.join(apart.select("node", "own").distinct(), "node").select("node", "own", F.size("hashes").alias("size"), F.explode("hashes").alias("hash"))
    holders = held.groupBy("hash").agg(F.count(F.lit(1)).alias("holders")).filter("holders > 1")
    held = stored(held.join(holders, "hash"), "near_duplicates")

    room = lambda shared: F.floor((100 + percent) * shared / percent) - F.col("size")
    frequent, cell = F.col("holders") > RARE, F.pmod("hash", F.lit(CELLS))
    nodes = stored(
        held.groupBy("node", "own", "size").agg(
            room(F.count(F.lit(1))).alias("room"),
            room(F.count_if(frequent)).alias("frequent_room"),
            F.array(*[F.count_if(frequent & (cell == i)).cast("int") for i in range(CELLS)]).alias("cells"),
        ),
        "near_duplicates",
    )

    def met(rows: DataFrame, key: str, room: str) -> DataFrame:
        other = rows.select(*[F.col(c).alias(c if c == key else f"other_{c}") for c in rows.columns])
        fits = (F.col("own") < F.col("other_own")) & (F.col(room) >= F.col("other_size")) & (F.col(f"other_{room}") >= F.col("size"))
        if "cells" in rows.columns:
            shared = F.aggregate(F.zip_with("cells", "other_cells", lambda a, b: F.least(a, b)), F.lit(0), lambda a, b: a + b)
            fits = fits & ((100 + percent) * shared >= percent * (F.col("size") + F.col("other_size")))
        pairs = rows.join(other, (rows[key] == other[key]) & fits)
        return pairs.select(F.least("node", "other_node").alias("hub"), F.greatest("node", "other_node").alias("node"))

    rare = held.filter(~frequent).select("hash", "node").join(nodes.select("node", "own", "size", "room"), "node")
    in_bucket = apart.select("band", "node").join(nodes.drop("room"), "node")
    least = nodes.join(apart.select("band", "node"), "node").groupBy("band").agg(F.min("size").alias("least"))
    able = in_bucket.join(least, "band").filter("frequent_room >= least").drop("least")
    return met(rare, "hash", "room").union(met(able, "band", "frequent_room")).distinct()


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Each document's group: ``doc_id``, ``n_shingles``, ``component_id`` (least id of the group) and ``kept``.

    ``kept`` marks the one document of each group that stands for it. Rows without
    an id have no ``component_id`` and are kept.
    """
    signed = stored(_signatures(docs, width), "near_duplicates")
    known = signed.filter("n_shingles > 0 and doc_id is not null")
    nodes = known.groupBy("digest").agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"), F.count(F.lit(1)).alias("copies"))
    copied = broadcast_if_small(nodes.filter("copies > 1").select("digest", "node"))
    copies = known.select("digest", "doc_id").join(copied, "digest").filter("doc_id <> node")
    slots = nodes.select("node", F.explode("bands").alias("band")).distinct()
    buckets = slots.groupBy("band").agg(F.count(F.lit(1)).alias("size"), F.min("node").alias("hub")).filter("size > 1")
    members = stored(slots.join(buckets, "band").filter("node <> hub").select("band", "hub", "node"), "near_duplicates")
    pairs = stored(members.select("hub", "node").distinct(), "near_duplicates")
    sets = stored(_sets(docs, pairs.select("node").union(pairs.select("hub")).distinct(), width), "near_duplicates")
    links = stored(_linked(pairs, sets, percent), "near_duplicates")
    more = stored(_still_apart(members, connected_components(links), sets, percent), "near_duplicates")
    links = links.union(_linked(more, sets, percent))
    groups = connected_components(links.union(copies.select("node", "doc_id")))
    component = F.coalesce("component", "doc_id")
    return signed.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group, with all its columns; repeated rows count once."""
    dropped = near_duplicates(docs).filter("not kept").select(F.col("doc_id").alias("_dropped")).distinct()
    kept = docs.join(dropped, docs["doc_id"] == dropped["_dropped"], "left_anti")
    ids = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select(F.col("doc_id").alias("_again"))
    if ids.isEmpty():
        return kept
    # Only rows that share their id are compared by text.
    again = kept["doc_id"].eqNullSafe(ids["_again"])
    return kept.join(ids, again, "left_anti").unionByName(kept.join(ids, again, "left_semi").dropDuplicates(["doc_id", "text"]))
