"""The account of webhook deliveries, flagged casts at intake, and the dashboard's stored summary."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from haulbill.operators import dashboard, extract, ingest
from haulbill.plans import billing, intake
from haulbill.sources.tables import CAST_ERRORS, load_table, read_table
from tests.conftest import assert_same_rows, duck
from tests.payload_rules import parse

REQUIRED = ("delivery_date", "truck_number", "ticket_number", "pick_up", "drop_off", "tons")


@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
def test_every_delivery_is_accounted_for(spark, request, tmp_path, folder):
    base = request.getfixturevalue(folder)
    known = {r[0] for r in load_table(spark, base, "loads").select("ticket_number").collect()}
    once = {r["delivery_id"]: r for r in load_table(spark, base, "ticket_payloads").collect()}
    expected, first = [], {}
    for r in sorted(once.values(), key=lambda r: (r["sent_at"], r["delivery_id"].encode())):
        malformed, values, bad, missing = parse(r["payload"])
        number, of = values["ticket_number"], None
        if malformed:
            outcome, bad, missing = "malformed", [], []
        elif any(values[c] is None for c in REQUIRED):
            outcome = "rejected"
        elif number in known or number in first:
            outcome, of = "duplicate", None if number in known else first[number]
        else:
            outcome, first[number] = "accepted", r["delivery_id"]
        expected.append((r["delivery_id"], outcome, number, sorted(set(missing) & set(REQUIRED)), sorted(bad), of))
    out = str(tmp_path / "audit")
    assert_same_rows(intake.webhook_intake_audit(spark, base, out), expected)
    kept = spark.read.parquet(f"{out}/quarantine")
    assert_same_rows(kept, [(e[0], once[e[0]]["payload"]) for e in expected if e[1] != "accepted"], ["delivery_id", "payload"])


def test_a_ticket_with_an_unreadable_weight_is_quarantined_with_the_reason(spark, sf_small, tmp_path):
    # Made-up feed: one good ticket, one with a weight that is no number.
    lines = ["arrival_seq,created_at,company_name,driver_name,delivery_date,truck_number,ticket_number,pick_up,drop_off,tons",
             "1,2026-01-01 00:00:00,Co,Dee,2026-01-01,7,NEW-1,A,B,12.5", "2,2026-01-01 00:00:00,Co,Dee,2026-01-01,7,NEW-2,A,B,heavy"]
    (tmp_path / "feed.csv").write_text("\n".join(lines) + "\n")
    tickets = read_table(spark, str(tmp_path / "feed.csv"), "tickets", "csv", flag_errors=True)
    paths = ingest.IngestPaths(*(str(tmp_path / n) for n in ("ledger", "quarantine", "status")))
    ingest.run_ingest_batch(spark, tickets, load_table(spark, sf_small, "drivers"), load_table(spark, sf_small, "loads"), paths, 1,
                            extra_columns=(CAST_ERRORS,))
    held = spark.read.parquet(paths.quarantine).select("arrival_seq", "status", CAST_ERRORS).collect()
    assert [tuple(r) for r in held] == [(2, "rejected", ["tons"])]


@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
def test_extract_answers_filters_and_reports(spark, request, tmp_path, folder):
    base, out = request.getfixturevalue(folder), str(tmp_path / "out")
    con = duck(base)
    stored = billing.build_dashboard_extract(spark, base, out)
    assert_same_rows(stored, con.execute(extract.DASHBOARD_EXTRACT_SQL).fetchall())
    for name, sql in (("scorecard", dashboard.SCORECARD_SQL), ("monthly_trend", dashboard.MONTHLY_TREND_SQL),
                      ("margins", dashboard.MARGIN_BY_COMPANY_SQL)):
        assert_same_rows(spark.read.parquet(f"{out}/reports/{name}"), con.execute(sql).fetchall())
    company, recipient = stored.where("company_name IS NOT NULL AND statement_recipient IS NOT NULL").orderBy(
        F.desc("row_count"), "company_name", "statement_recipient").select("company_name", "statement_recipient").first()
    year = {"start": dt.date(2025, 1, 1), "end": dt.date(2025, 12, 31)}
    for chosen in ({"companies": [company]}, {"recipient": recipient}, year, {"start": dt.date(2025, 1, 1)},
                   {"companies": [company], "recipient": recipient, **year}):
        rows = billing.filter_dashboard(spark, base, **chosen)
        assert_same_rows(extract.scorecard(extract.filter_extract(stored, **chosen)), dashboard.dashboard_scorecard(rows).collect())
    by = dashboard.margin_distribution(billing.statements_view(spark, base), "statement_recipient")
    assert_same_rows(extract.margin_distribution(stored, "statement_recipient"), by.collect())
