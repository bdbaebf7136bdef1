"""Compacting the ledger loses nothing, and batches can still be sent again."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from haulbill.sources import compaction
from haulbill.sources.tables import load_table
from tests.conftest import as_bag


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_compaction_keeps_every_load_and_resent_batches_safe(spark, request, folder, tmp_path):
    loads = load_table(spark, request.getfixturevalue(folder), "loads").withColumn(
        "batch_id", F.coalesce(F.pmod("load_id", F.lit(40)), F.lit(-1)).cast("long"))
    rows = [tuple(r) for r in loads.collect()]
    store, files = str(tmp_path), lambda part: len(list(Path(tmp_path, part).rglob("*.parquet")))
    read = lambda: as_bag(compaction.read_compacted(spark, store).collect())
    without = lambda gone: as_bag(r[:-1] for r in rows if r[-1] not in gone)
    compaction.send_batches(loads, loads, store)
    assert read() == without([])
    compaction.compact(spark, store)
    months = {(r[4].year, r[4].month) if r[4] else None for r in rows}
    assert read() == without([]) and files("compacted/1") <= len(months)
    empty = lambda batch: (loads.limit(0), loads.where(F.col("batch_id") == batch))
    for _ in range(2):
        compaction.send_batches(*empty(3), store)
        assert read() == without([3])
    # A compaction that stopped halfway has files, but was never completed.
    loads.write.parquet(f"{store}/compacted/2")
    Path(store, "compacted/2/_SUCCESS").unlink()
    assert read() == without([3])
    for _ in range(2):
        compaction.compact(spark, store)
        assert read() == without([3])
    compaction.send_batches(*empty(4), store)
    compaction.send_batches(loads.where("batch_id = 3"), loads.where("batch_id = 3"), store)
    assert read() == without([4])
