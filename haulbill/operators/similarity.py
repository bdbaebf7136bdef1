"""Trigram similarity suggestions for tickets that matched no registry driver.

Similarity of two names is shared trigrams over all distinct trigrams of both
(Jaccard). Most names share a trigram with a good part of the registry, so the
pairs are never rows of their own: distinct typed names and the registry are dealt
into blocks, a task counts the shared trigrams of one block of names with one block
of drivers, and only the best drivers of each name leave it.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from haulbill.functions.names import trigrams
from haulbill.operators.cleaning import UNKNOWN
from haulbill.operators.dimension import BROADCAST_ROW_LIMIT, sized
from haulbill.session import stored

#: Typed names and registry drivers that one task compares.
NAMES_AT_ONCE, DRIVERS_AT_ONCE = 40_000, 100_000


def search_block(threshold: float, top: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A task's work: each name's ``top`` drivers of a block at ``threshold`` or more; ties go to the lower id."""

    def lists(column: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
        held = column.combine_chunks()
        return pc.list_value_length(held).to_numpy(zero_copy_only=False), pc.list_flatten(held)

    def search(names: pa.Table, drivers: pa.Table) -> pa.Table:
        rows, found, scores = ([np.empty(0, t)] for t in (np.int64, np.int64, np.float64))
        if names.num_rows and drivers.num_rows:
            drivers = drivers.sort_by("driver_id")
            ids = drivers["driver_id"].to_numpy()
            n_driver, grams = lists(drivers["grams"])
            known = pc.unique(grams)
            # Drivers by trigram: those of trigram g are holders[first[g] : first[g + 1]].
            gram = pc.index_in(grams, value_set=known).to_numpy(zero_copy_only=False)
            holders = np.repeat(np.arange(len(ids)), n_driver)[np.argsort(gram, kind="stable")]
            first = np.concatenate([[0], np.cumsum(np.bincount(gram, minlength=len(known)))])
            n_name, grams = lists(names["grams"])
            gram = pc.fill_null(pc.index_in(grams, value_set=known), -1).to_numpy(zero_copy_only=False)
            for i, (end, n) in enumerate(zip(np.cumsum(n_name).tolist(), n_name.tolist())):
                held = [holders[first[g] : first[g + 1]] for g in gram[end - n : end].tolist() if g >= 0]
                if not held:
                    continue
                shared = np.bincount(np.concatenate(held))
                # Both names together have at least the n trigrams of this one.
                near = np.flatnonzero(shared >= max(threshold * n - 1e-6, 1))
                score = shared[near] / (n + n_driver[near] - shared[near])
                near, score = near[score >= threshold], score[score >= threshold]
                best = np.argsort(-score, kind="stable")[:top]
                rows.append(np.full(len(best), i))
                found.append(ids[near[best]])
                scores.append(score[best])
        typed = names["typed_driver_name"].take(np.concatenate(rows)) if names.num_rows else pa.array([], pa.string())
        return pa.table({"typed_driver_name": typed, "driver_id": np.concatenate(found), "similarity": np.concatenate(scores)})

    return search


def _every(blocks: int) -> Column:
    """One row for each of ``blocks``."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))


def suggest_drivers(unmatched: DataFrame, drivers: DataFrame, threshold: float = 0.3, top: int = 3,
                    max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Per unmatched ticket (arrival_seq, typed_driver_name): up to ``top`` registry drivers."""
    asked = stored(unmatched.select("arrival_seq", "typed_driver_name"), "similar_drivers")
    names = asked.select("typed_driver_name").distinct()
    reg = drivers.where(F.col("driver_name").isNotNull() & (F.col("driver_name") != F.lit(UNKNOWN)))
    name_blocks, reg_blocks = 1 + names.count() // NAMES_AT_ONCE, 1 + reg.count() // DRIVERS_AT_ONCE

    left = names.select("typed_driver_name", trigrams(F.col("typed_driver_name")).alias("grams"),
                        F.pmod(F.xxhash64("typed_driver_name"), F.lit(name_blocks)).alias("name_block"),
                        _every(reg_blocks).alias("reg_block"))
    right = reg.select("driver_id", trigrams(F.col("driver_name")).alias("grams"),
                       F.pmod(F.xxhash64("driver_id"), F.lit(reg_blocks)).alias("reg_block"),
                       _every(name_blocks).alias("name_block"))
    keys = ["name_block", "reg_block"]
    best = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        search_block(threshold, top), "typed_driver_name string, driver_id long, similarity double")
    w = Window.partitionBy("typed_driver_name").orderBy(F.col("similarity").desc(), F.col("driver_id").asc())
    ranked = best.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
    return asked.join(sized(stored(ranked, "similar_drivers"), max_rows), "typed_driver_name").select(
        "arrival_seq", "rank", "driver_id", "similarity")
