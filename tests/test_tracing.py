"""Double payments, nets with clean names, and the way of every ticket."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest
from haulbill.operators import tracing as ops
from haulbill.plans import intake, streams, tracing
from haulbill.sources.tables import load_table
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
def test_double_paid_tickets_match_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    expected = duck(base).execute(ops.DOUBLE_PAID_TICKETS_SQL).fetchall()
    assert expected
    assert_same_rows(tracing.find_double_paid_tickets(spark, base), expected)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_every_ticket_number_is_traced(spark, request, folder):
    base = request.getfixturevalue(folder)
    found = {r["ticket_number"]: r for r in tracing.trace_ticket_payments(spark, base).collect()}
    deliveries, submissions, held = defaultdict(set), defaultdict(int), set()
    for r in intake.parse_ticket_payloads(spark, base).collect():
        deliveries[r["ticket_number"]].add(r["delivery_id"])
    for r in load_table(spark, base, "tickets").select("ticket_number").collect():
        submissions[r[0]] += 1
    held |= {r[0] for r in load_table(spark, base, "loads").select("ticket_number").collect()}
    numbers = (set(deliveries) | set(submissions) | held) - {None}
    assert set(found) == numbers
    accepted = {r["ticket_number"] for r in intake.ingest_batch_statuses(spark, base, False).where("status = 'accepted'").collect()}
    streamed = {r["ticket_number"] for r in streams.stream_ingest_payloads(spark, base).collect()}
    for number, row in found.items():
        assert (row["deliveries"], row["submissions"]) == (len(deliveries[number] - {None}), submissions[number])
        assert (row["stage"] == "rejected") == (number not in held | accepted | streamed)
        assert (row["stage"] == "billed") == (row["net"] is not None)
        assert row["recipients"] == sorted(row["recipients"])
