"""Text exports become typed tables and a quarantine; Unknown loads move to newly registered drivers."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from haulbill.operators import ingest
from haulbill.operators.cleaning import resolve_drivers
from haulbill.schemas import ALLOWED_VALUES, REQUIRED, ROW_KEY
from haulbill.sources import migration
from haulbill.sources.ledger import read_ledger
from haulbill.sources.tables import FREIGHT_TABLES, load_freight_tables, load_table
from tests.conftest import assert_same_rows


def _expected(tables, faults):
    """Reasons of every row by plain Python, rows taken in the order of their keys, and the accepted rows."""
    rejected, accepted = [], {}
    for table in FREIGHT_TABLES:
        key, owners, kept = ROW_KEY[table], {}, []
        column = migration.UNIQUE.get(table)
        for row in sorted(tables[table], key=lambda r: r[key]):
            reasons = [f"type:{c}" for c in faults(table, row)]
            reasons += [f"null:{c}" for c in REQUIRED[table] if row[c] is None and f"type:{c}" not in reasons]
            reasons += [f"allowed:{c}" for (t, c), ok in ALLOWED_VALUES.items() if t == table and row[c] is not None and row[c] not in ok]
            if table == "loads" and row["driver_name"] is not None and row["driver_name"] not in accepted["names"]:
                reasons.append("foreign:driver_name")
            if column and owners.get(row[column], row[key]) < row[key]:
                reasons.append(f"unique:{column}")
            if reasons:
                rejected.append((table, row[key], sorted(reasons)))
            else:
                kept.append(tuple(row))
                owners.setdefault(row[column] if column else None, row[key])
        accepted[table] = kept
        if table == "drivers":
            accepted["names"] = set(owners)
    return rejected, accepted


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_import_keeps_sound_rows_exactly_and_names_every_fault(spark, request, folder, tmp_path):
    tables = load_freight_tables(spark, request.getfixturevalue(folder))
    # Made-up faults: a weight with a comma, and text that an export must not change.
    odd_text = F.when(F.col("load_id") % 7 == 0, F.lit(' "a, \\n\n\r\\N ')).when(F.col("load_id") % 7 == 1, "").otherwise(F.col("material"))
    loads = tables.loads.where("load_id IS NOT NULL").withColumn("material", odd_text)
    rows = {t: getattr(tables, t).where(F.col(ROW_KEY[t]).isNotNull()) for t in FREIGHT_TABLES} | {"loads": loads}
    for table, frame in rows.items():
        text = migration.as_text(frame)
        if table == "loads":
            text = text.withColumn("tons", F.when(F.col("load_id") % 9 == 0, "12,5").otherwise(F.col("tons")))
        migration.write_text_export(text, f"{tmp_path}/export/{table}")
    bad = lambda table, row: ["tons"] if table == "loads" and row["load_id"] % 9 == 0 else []
    rejected, accepted = _expected({t: f.collect() for t, f in rows.items()}, bad)
    out = f"{tmp_path}/out"
    got = migration.import_tables(spark, f"{tmp_path}/export", out)
    assert rejected
    assert_same_rows(got, rejected)
    for table in FREIGHT_TABLES:
        assert_same_rows(load_table(spark, out, table), accepted[table])
    raw = [json.loads(r["raw"]) for r in spark.read.parquet(f"{out}/quarantine/loads").collect()]
    assert {r["tons"] for r in raw if int(r["load_id"]) % 9 == 0} == {"12,5"}
