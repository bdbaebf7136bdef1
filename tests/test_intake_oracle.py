"""Name matching and intake rules equal their reference SQL run by DuckDB."""

import pytest
from pyspark.sql import functions as F

from haulbill.operators import cleaning
from haulbill.plans import intake

from tests.conftest import assert_same_rows, duck

CASES = {
    "name_match_keys": (intake.name_match_keys, cleaning.NAME_MATCH_KEYS_SQL),
    "driver_match_candidates": (intake.driver_match_candidates, cleaning.DRIVER_MATCH_CANDIDATES_SQL),
    "resolve_ticket_drivers": (intake.resolve_ticket_drivers, cleaning.RESOLVE_TICKET_DRIVERS_SQL),
    "drop_known_tickets": (intake.drop_known_tickets, cleaning.DROP_KNOWN_TICKETS_SQL),
    "first_ticket_wins": (intake.first_ticket_wins, cleaning.FIRST_TICKET_WINS_SQL),
    "intake_status_daily": (intake.intake_status_daily, cleaning.INTAKE_STATUS_DAILY_SQL),
    "duplicate_ticket_report": (intake.duplicate_ticket_report, intake.DUPLICATE_TICKET_REPORT_SQL),
    "ticket_lateness": (intake.ticket_lateness, intake.TICKET_LATENESS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
def test_matches_sql(spark, request, name, folder):
    base = request.getfixturevalue(folder)
    job, sql = CASES[name]
    got = job(spark, base)
    rel = duck(base).execute(sql)
    assert [d[0] for d in rel.description] == got.columns
    assert_same_rows(got, rel.fetchall())


@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
def test_ingest_statuses_and_id_laws(spark, request, folder):
    base = request.getfixturevalue(folder)
    got = intake.ingest_ticket_batch(spark, base)
    cols = ["arrival_seq", "ticket_number", "typed_driver_name", "typed_company_name",
            "driver_name", "company_name", "status"]
    exp = duck(base).execute(f"SELECT {', '.join(cols)} FROM ({cleaning.INTAKE_STATUS_SQL})").fetchall()
    assert_same_rows(got, exp, cols)
    rows = got.collect()
    max_loads = duck(base).execute("SELECT max(load_id) FROM loads").fetchone()[0]
    accepted = sorted((r["arrival_seq"], r["load_id"]) for r in rows if r["status"] == "accepted")
    ids = [i for _, i in accepted]
    assert all(i is not None and i > max_loads for i in ids)
    assert ids == sorted(ids) and len(set(ids)) == len(ids)
    assert all(r["load_id"] is None for r in rows if r["status"] != "accepted")


def test_assign_ids_laws(spark, sf_medium):
    got = intake.assign_load_ids(spark, sf_medium).orderBy("arrival_seq").collect()
    max_loads = duck(sf_medium).execute("SELECT max(load_id) FROM loads").fetchone()[0]
    ids = [r["load_id"] for r in got]
    assert len(got) == duck(sf_medium).execute("SELECT count(*) FROM tickets").fetchone()[0]
    assert ids[0] > max_loads and all(a < b for a, b in zip(ids, ids[1:]))


def test_ingesting_twice_accepts_nothing_new(spark, sf_medium):
    ledger = intake.replay_ingest_batch(spark, sf_medium)
    loads = duck(sf_medium).execute("SELECT count(*) FROM loads").fetchone()[0]
    accepted = intake.ingest_batch_statuses(spark, sf_medium).where(F.col("status") == "accepted").count()
    assert ledger.count() == loads + accepted
    assert ledger.select("load_id").distinct().count() == ledger.count()
