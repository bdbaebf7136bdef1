"""Properties of the insert path and of the statement totals.

Ticket batches here are made up by hypothesis for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from haulbill.operators.cleaning import classify_tickets
from haulbill.operators.ingest import ingest_tickets
from haulbill.plans import billing, statements
from haulbill.schemas import DRIVERS, LOADS, TICKETS

from tests.conftest import duck

REQUIRED = ("delivery_date", "truck_number", "ticket_number", "pick_up", "drop_off", "tons")

ticket = st.tuples(
    st.sampled_from(["A", "a", "B", "C", None]),   # ticket number
    st.booleans(),                                  # tons present
    st.booleans(),                                  # truck present
)


def _expected(rows, ledger_numbers):
    """Python statement of the statuses, in arrival order."""
    claimed, out = set(ledger_numbers), {}
    for seq, (tn, has_tons, has_truck) in enumerate(rows):
        if tn is None or not has_tons or not has_truck:
            out[seq] = "rejected"
        elif tn in claimed:
            out[seq] = "duplicate"
        else:
            out[seq] = "accepted"
            claimed.add(tn)
    return out


def _batch(spark, rows, offset=0):
    data = [(offset + seq, None, "Co", "Dee", dt.date(2025, 3, 1), None, "7" if truck else None, tn, "Sand",
             "P", "D", Decimal("1.00") if tons else None, None)
            for seq, (tn, tons, truck) in enumerate(rows)]
    return spark.createDataFrame(data, TICKETS)


def _ledger(spark, numbers):
    return spark.createDataFrame(
        [(i + 1, None, "Co", "Dee", dt.date(2025, 1, 1), None, "7", tn, None, "P", "D", Decimal("1.00"), None)
         for i, tn in enumerate(numbers)], LOADS)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ticket, min_size=1, max_size=12), known=st.lists(st.sampled_from(["A", "B", "x"]), max_size=2))
def test_statuses_follow_the_rules(spark, rows, known):
    resolved = _batch(spark, rows)
    got = {r["arrival_seq"]: r["status"] for r in classify_tickets(resolved, _ledger(spark, known)).collect()}
    assert got == _expected(rows, known)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ticket, min_size=2, max_size=10), cut=st.integers(min_value=1, max_value=9))
def test_splitting_in_arrival_order_changes_nothing(spark, rows, cut):
    cut = min(cut, len(rows) - 1)
    drivers = spark.createDataFrame([(1, "Co", "Dee", "7", True, "company")], DRIVERS)
    ledger = _ledger(spark, [])
    whole = {r["arrival_seq"]: r["status"] for r in ingest_tickets(_batch(spark, rows), drivers, ledger).collect()}
    first = ingest_tickets(_batch(spark, rows[:cut]), drivers, ledger)
    first_rows = first.collect()
    accepted = [r for r in first_rows if r["status"] == "accepted"]
    grown = ledger.unionByName(spark.createDataFrame(
        [(r["load_id"], None, "Co", "Dee", dt.date(2025, 1, 1), None, "7", r["ticket_number"], None, "P", "D",
          Decimal("1.00"), None) for r in accepted], LOADS))
    second = ingest_tickets(_batch(spark, rows[cut:], offset=cut), drivers, grown).collect()
    split = {r["arrival_seq"]: r["status"] for r in first_rows + second}
    assert split == whole
    assert sum(1 for v in whole.values() if v in ("accepted", "duplicate", "rejected")) == len(rows)


def test_scorecard_equals_header_totals(spark, sf_medium):
    (card,) = billing.dashboard_scorecard(spark, sf_medium).collect()
    heads = statements.statement_headers(spark, sf_medium).agg(
        F.sum("line_count"), F.sum("subtotal_total"), F.sum("fsc_total"), F.sum("dispatch_fee_total"),
        F.sum("final_total")).first()
    orphan = billing.statements_view(spark, sf_medium).where(F.col("statement_recipient").isNull()).agg(
        F.count(F.lit(1)), F.coalesce(F.sum("subtotal"), F.lit(0)), F.coalesce(F.sum("fsc_amount"), F.lit(0)),
        F.coalesce(F.sum("dispatch_fee_total"), F.lit(0)), F.coalesce(F.sum("final_total"), F.lit(0))).first()
    assert card["loads"] == heads[0] + orphan[0]
    assert card["subtotal_total"] == heads[1] + orphan[1]
    assert card["fsc_total"] == heads[2] + orphan[2]
    assert card["dispatch_fee_total"] == heads[3] + orphan[3]
    assert card["net_total"] == heads[4] + orphan[4]


def test_results_do_not_depend_on_partitioning(spark, sf_small):
    before = duck(sf_small).execute("SELECT count(*) FROM loads").fetchone()[0]
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        a = sorted(statements.statement_lines(spark, sf_small).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    b = sorted(statements.statement_lines(spark, sf_small).collect())
    assert before > 0 and [r["line_no"] for r in a] == [r["line_no"] for r in b]
