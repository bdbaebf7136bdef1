"""Benchmark decontamination: short test items found inside long documents.

Texts are lower-cased and cut into shingles of five words. An item counts as
leaked into a document that holds at least 80 % of its distinct shingles. An item
of one to four words is a single shingle, looked up among the document's windows
of the same width.

The search compares the long side with small sketches of the short side. Items
are partitioned by size. Those of up to ``SKETCH`` shingles keep all of them;
larger ones keep the ``SKETCH`` shingles with the least hashes, the MinHash
sample. The partition also sets how many sketch shingles a document must hold to
become a candidate, so that an item held to 80 % is missed with a probability
under one in a million. Candidates are then verified on the whole shingle sets.

Containment doesn't depend on the length of a document, so books are searched
as reliably as notes. NULL and empty texts hold nothing and match nothing.
Documents are told apart by id and text, so rows without an id are judged too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbill.llm.text import bind, broadcast_if_small, window_hashes, words

WIDTH = 5
THRESHOLD_PCT = 80
SKETCH = 16
LARGE_ITEM_HITS = 4


def _shingles(text: Column, widths: list[int]) -> Column:
    """Hashes of a text's windows of each width, repeats included."""
    return bind(words(F.lower(text)), lambda w: F.concat(*[window_hashes(w, n) for n in widths]))


def _item_shingles(text: Column, widths: list[int]) -> Column:
    """Hashes of an item's five-word windows, or of the whole item if it is shorter."""

    def cut(words_: Column) -> Column:
        hashes = window_hashes(words_, WIDTH)
        for n in widths:
            if n < WIDTH:
                hashes = F.when(F.size(words_) == n, window_hashes(words_, n)).otherwise(hashes)
        return hashes

    return bind(words(F.lower(text)), cut)


def _needed(size: Column) -> Column:
    """The fewest shingles that make up the threshold."""
    return F.ceil(size * THRESHOLD_PCT / 100)


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and an item leaked into it: ``doc_id``, ``text_hash``, ``item_id``,
    ``n_item_shingles`` and ``n_shared``."""
    sizes = benchmark.select(F.size(words(F.lower(F.col("text")))).alias("n")).filter(F.col("n").between(1, WIDTH - 1))
    widths = [WIDTH, *sorted(r.n for r in sizes.distinct().collect())]
    items = (
        benchmark.select("item_id", F.array_distinct(_item_shingles(F.col("text"), widths)).alias("all"))
        .filter(F.size("all") > 0)
        .select("item_id", "all", F.size("all").alias("n_item_shingles"))
        .distinct()
    )
    small = F.col("n_item_shingles") <= SKETCH
    sketches = items.select(
        "item_id",
        F.when(small, _needed(F.col("n_item_shingles"))).otherwise(F.lit(LARGE_ITEM_HITS)).alias("hits_needed"),
        F.explode(F.slice(F.sort_array("all"), 1, SKETCH)).alias("shingle"),
    )
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    held = texts.select("doc_id", "text_hash", F.explode(F.array_distinct(_shingles(F.col("text"), widths))).alias("shingle"))
    suspects = (
        held.join(broadcast_if_small(sketches), "shingle")
        .groupBy("doc_id", "text_hash", "item_id")
        .agg(F.count_distinct("shingle").alias("hits"), F.max("hits_needed").alias("hits_needed"))
        .filter("hits >= hits_needed")
        .select(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash"))
    )
    whole = items.select("item_id", "n_item_shingles", F.explode("all").alias("shingle"))
    same = texts["doc_id"].eqNullSafe(F.col("_doc")) & (texts["text_hash"] == F.col("_hash"))
    again = texts.join(suspects, same, "left_semi")
    return (
        again.select("doc_id", "text_hash", F.explode(F.array_distinct(_shingles(F.col("text"), widths))).alias("shingle"))
        .join(broadcast_if_small(whole), "shingle")
        .groupBy("doc_id", "text_hash", "item_id", "n_item_shingles")
        .agg(F.count_distinct("shingle").alias("n_shared"))
        .filter(F.col("n_shared") >= _needed(F.col("n_item_shingles")))
    )


def drop_leaked(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents into which no item leaked, with all their columns."""
    found = leaks(docs, benchmark).select(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash")).distinct()
    same = docs["doc_id"].eqNullSafe(found["_doc"]) & (F.xxhash64(docs["text"]) == found["_hash"])
    return docs.join(found, same, "left_anti")
