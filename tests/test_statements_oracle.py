"""Statements, reconciliation, published views and exports against reference SQL."""

from collections import defaultdict

import pytest

from haulbill.operators import statements as ops
from haulbill.plans import statements
from haulbill.sources import export

from tests.conftest import as_bag, assert_same_rows, duck


def _check_lines(lines_rows, expected_values):
    """Lines hold the expected values, and line_no orders each recipient's lines from 1."""
    cols = ["statement_recipient", "delivery_date", "ticket_number", "truck", "material", "pick_up",
            "drop_off", "tons", "rate", "fsc_fraction", "subtotal", "fsc_amount"]
    assert as_bag([tuple(r[c] for c in cols) for r in lines_rows]) == as_bag(expected_values)
    per = defaultdict(list)
    for r in lines_rows:
        per[r["statement_recipient"]].append(r)
    for rows in per.values():
        rows.sort(key=lambda r: r["line_no"])
        assert [r["line_no"] for r in rows] == list(range(1, len(rows) + 1))
        keys = [(r["delivery_date"], r["ticket_number"] is None, r["ticket_number"] or "") for r in rows]
        assert keys == sorted(keys)


@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
def test_statement_lines(spark, request, folder):
    base = request.getfixturevalue(folder)
    expected = duck(base).execute(ops.STATEMENT_LINE_VALUES_SQL).fetchall()
    _check_lines(statements.statement_lines(spark, base).collect(), expected)


@pytest.mark.parametrize("fmt", ["csv", "json", "parquet"])
def test_export_reads_back_equal(spark, sf_small, fmt, tmp_path):
    expected = duck(sf_small).execute(ops.STATEMENT_LINE_VALUES_SQL).fetchall()
    out = str(tmp_path / fmt)
    back = statements.export_statement_files(spark, sf_small, out_dir=out, fmt=fmt).collect()
    _check_lines(back, expected)
    assert_same_rows(statements.statement_lines(spark, sf_small), [tuple(r) for r in back])


def test_billing_cycle_headers_match_sql(spark, sf_medium):
    from haulbill.operators.cleaning import INTAKE_STATUS_SQL

    con = duck(sf_medium)
    con.execute(f"""CREATE VIEW ledger_all AS
        SELECT * FROM loads
        UNION ALL
        SELECT (SELECT max(load_id) FROM loads) + row_number() OVER (ORDER BY t.arrival_seq) AS load_id,
               t.created_at, s.company_name, s.driver_name, t.delivery_date, t.statement_date, t.truck_number,
               t.ticket_number, t.material, t.pick_up, t.drop_off, t.tons, t.ticket_image_url
        FROM tickets t JOIN ({INTAKE_STATUS_SQL}) s USING (arrival_seq)
        WHERE s.status = 'accepted'""")
    sql = ops.STATEMENT_HEADERS_SQL.replace(" loads l", " ledger_all l")
    assert sql.count("ledger_all") == 2
    assert_same_rows(statements.billing_cycle_run(spark, sf_medium), con.execute(sql).fetchall())


def test_exported_lines_are_stored_once_on_their_way(spark, sf_small, tmp_path, monkeypatch):
    jobs = []
    for module in (ops, export):
        keep = module.stored
        monkeypatch.setattr(module, "stored", lambda frame, job, keep=keep: jobs.append(job) or keep(frame, job))
    lines = statements.export_statement_files(spark, sf_small, str(tmp_path / "out"), "parquet")
    assert jobs == ["statement_rows"] and lines.count() == statements.publish_sql_views(spark, sf_small).where(
        "statement_recipient IS NOT NULL").count()
