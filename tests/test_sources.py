"""Typed reads, defaults for absent columns, flagged casts and live SQL views."""

from __future__ import annotations

import datetime as dt
import os
import shutil
from decimal import Decimal

from pyspark.sql import functions as F

from haulbill.plans import statements
from haulbill.sources import export
from haulbill.sources.tables import conform_table, read_table

from tests.conftest import assert_same_rows


def test_csv_defaults_fill_absent_columns_only(spark, tmp_path):
    # A made-up ledger export without statement_date and created_at.
    path = tmp_path / "loads.csv"
    path.write_text(
        "load_id,company_name,driver_name,delivery_date,truck_number,ticket_number,material,pick_up,drop_off,tons\n"
        '1,Acme,Dee,2025-03-01,7, T-1 ,"",Pit 1 ,Site 1,12.50\n'
        "2,\\N,Dee,2025-03-02,7,T-2,\\N,Pit 1,Site 1,oops\n")
    rows = {r["load_id"]: r for r in read_table(spark, str(path), "loads", "csv", flag_errors=True,
                                                csv_options={"nullValue": "\\N"}).collect()}
    assert rows[1]["statement_date"] == dt.date(2025, 3, 1) and rows[2]["statement_date"] == dt.date(2025, 3, 2)
    assert rows[1]["created_at"] is not None
    assert rows[1]["ticket_number"] == " T-1 " and rows[1]["pick_up"] == "Pit 1 " and rows[1]["material"] == ""
    assert rows[2]["material"] is None and rows[2]["company_name"] is None
    assert rows[1]["tons"] == Decimal("12.50") and rows[1]["cast_errors"] == []
    assert rows[2]["tons"] is None and rows[2]["cast_errors"] == ["tons"]


def test_json_and_explicit_nulls(spark, tmp_path):
    # Made-up rate rows: the first lacks apply_fsc and dates, the second has them NULL.
    path = tmp_path / "rates.json"
    path.write_text('{"rate_id": 1, "pick_up": "P", "drop_off": "D", "rate_per_ton": 9.5}\n'
                    '{"rate_id": 2, "pick_up": "P", "drop_off": "D", "apply_fsc": null, "start_date": null}\n')
    rows = {r["rate_id"]: r for r in read_table(spark, str(path), "rates", "json").collect()}
    assert rows[1]["apply_fsc"] is True and rows[1]["rate_type"] == "per_ton"
    assert rows[1]["end_date"] == dt.date(2099, 12, 31)
    assert rows[2]["apply_fsc"] is None and rows[2]["start_date"] is None


def test_conform_casts_declared_types(spark):
    df = spark.createDataFrame([("3", "8.5", "2025-01-01", "2025-12-31")],
                               "id string, fsc_percentage string, start_date string, end_date string")
    (row,) = conform_table(df, "fsc_rates").collect()
    assert (row["id"], row["fsc_percentage"], row["start_date"]) == (3, Decimal("8.50"), dt.date(2025, 1, 1))


def test_statement_files_keep_every_text(spark, tmp_path):
    # Made-up statements: an empty name, a path, digits, and text with line breaks and backslashes.
    names = ["", "a/b", "007", " x ", "N\\A"]
    texts = ["two\nlines", "\\N", None, "", 'back\\nslash "\r\\\n']
    rows = [(i + 1, n, t) for n in names for i, t in enumerate(texts)]
    lines = spark.createDataFrame(rows, "line_no long, statement_recipient string, material string")
    headers = spark.createDataFrame([(n, n) for n in names], "statement_recipient string, header_name string")
    fill = lambda df, schema: df.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in schema if f.name not in df.columns])
    for fmt in ("csv", "json", "parquet"):
        out = str(tmp_path / fmt)
        export.export_statements(fill(lines, export.LINES_SCHEMA), fill(headers, export.HEADERS_SCHEMA), out, fmt)
        assert_same_rows(export.read_statement_lines(spark, out, fmt).select(*lines.columns), rows)
        assert_same_rows(export.read_statement_headers(spark, out, fmt).select(*headers.columns), [(n, n) for n in names])
