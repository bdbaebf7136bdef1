"""Statements on request against plain SQL, and numbers over many small ranges."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from haulbill.operators import requests, statements

D = dt.date


def test_repeated_one_sided_reversed_and_empty_requests(spark):
    money = "subtotal decimal(18,2), fsc_amount decimal(18,2), dispatch_fee_total decimal(18,2), final_total decimal(18,2)"
    from decimal import Decimal as M

    st = spark.createDataFrame(
        [("A", D(2025, 1, d), M(d), M(0), None, M(1)) for d in (5, 10, 10, 20)] + [("A", None, M(100), M(0), None, None)],
        f"statement_recipient string, statement_date date, {money}")
    asked = spark.createDataFrame(
        [(1, "A", D(2025, 1, 6), D(2025, 1, 10)), (2, "A", D(2025, 1, 6), D(2025, 1, 10)), (3, "A", D(2025, 1, 6), None),
         (4, "A", None, None), (5, "A", D(2025, 1, 10), D(2025, 1, 6)), (6, "a", None, None), (7, "A", D(2025, 1, 11), D(2025, 1, 19))],
        "request_id long, statement_recipient string, start_date date, end_date date")
    got = {r.request_id: (r.header_name, r.period, r.line_count, r.subtotal_total, r.final_total)
           for r in requests.answer_requests(asked, st).collect()}
    every, none = ("A", "01/05/2025 to 01/20/2025", 5, M(145), M(4)), ("A", None, 0, M(0), M(0))
    assert got == {1: ("A", "01/10/2025 to 01/10/2025", 2, M(20), M(2)), 2: got[1], 3: every, 4: every, 5: none, 6: none, 7: none}


def test_one_day_is_numbered_over_many_ranges(spark):
    rows = spark.range(5_000).select(F.lit("A").alias("statement_recipient"), F.lit(D(2025, 1, 1)).alias("delivery_date"),
                                     F.format_string("T%05d", "id").alias("ticket_number"), F.col("id").alias("load_id"))
    numbered = statements.number_lines(rows.repartition(9))
    assert numbered.where("line_no <> load_id + 1").isEmpty() and numbered.count() == 5_000
    assert statements.number_lines(rows.limit(0)).isEmpty()
