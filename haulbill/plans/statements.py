"""Statement jobs: requested statements, all recipients' lines and headers, files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from haulbill.config import BillingConfig
from haulbill.operators import cleaning, dashboard, ingest, pricing, requests, reviews, statements
from haulbill.plans.intake import ingest_batch_statuses
from haulbill.schemas import LEDGER_COLUMNS
from haulbill.session import job_dir, stored
from haulbill.sources import export, ledger as ledger_io
from haulbill.sources.tables import load_freight_tables, load_table
from haulbill.sources.views import register_views

DEFAULT = BillingConfig()


def _st(spark: SparkSession, base_dir: str) -> DataFrame:
    return pricing.statements(load_freight_tables(spark, base_dir), DEFAULT)


def recipient_statement_request(
    spark: SparkSession,
    base_dir: str,
    recipient: str | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
    truck_prefix: str = "",
) -> DataFrame:
    """One recipient's numbered statement lines (every recipient when none is named)."""
    return statements.statement_lines(_st(spark, base_dir), truck_prefix, start, end, recipient)


def statement_lines(spark: SparkSession, base_dir: str, start: dt.date | None = None,
                    end: dt.date | None = None, truck_prefix: str = "") -> DataFrame:
    """Numbered statement lines of every recipient, oldest delivery first."""
    return statements.statement_lines(_st(spark, base_dir), truck_prefix, start, end)


def statement_headers(spark: SparkSession, base_dir: str, start: dt.date | None = None,
                      end: dt.date | None = None) -> DataFrame:
    """Each recipient's statement header: name, period, line count and totals."""
    return statements.statement_headers(_st(spark, base_dir), start, end)


def recipient_monthly_statements(spark: SparkSession, base_dir: str) -> DataFrame:
    """One statement summary per recipient and statement month."""
    return statements.recipient_monthly_statements(_st(spark, base_dir))


def recipient_running_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running earnings per recipient by delivery day."""
    return statements.recipient_running_balance(_st(spark, base_dir))


def export_statement_files(spark: SparkSession, base_dir: str, out_dir: str | None = None, fmt: str = "csv",
                           start: dt.date | None = None, end: dt.date | None = None,
                           truck_prefix: str = "") -> DataFrame:
    """Write every recipient's statement files and return the lines read back from them."""
    st = stored(_st(spark, base_dir), "priced_loads")
    lines, headers = statements.build_statements(st, None, start, end, truck_prefix)
    out = out_dir or job_dir(spark, "export_statement_files")
    export.export_statements(lines, headers, out, fmt)
    back = export.read_statement_lines(spark, out, fmt)
    return back.select(*statements.LINE_COLUMNS)


def answer_statement_requests(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                              truck_prefix: str = "") -> DataFrame:
    """Answer every stored statement request: write its statement, and return one row of totals for each."""
    asked, st = load_table(spark, base_dir, "statement_requests"), stored(_st(spark, base_dir), "priced_loads")
    answers = stored(requests.answer_requests(asked, st), "statement_answers")
    export.export_answers(requests.requested_lines(asked, st, truck_prefix), answers,
                          out_dir or job_dir(spark, "answer_statement_requests"))
    return answers


def statement_lines_bounded(spark: SparkSession, base_dir: str, truck_prefix: str = "") -> DataFrame:
    """The numbered lines of every stored statement request, within its own dates."""
    return requests.requested_lines(load_table(spark, base_dir, "statement_requests"), _st(spark, base_dir), truck_prefix)


def statement_release_check(spark: SparkSession, base_dir: str, max_tons: float = 100.0) -> DataFrame:
    """What speaks against releasing each recipient's statement of a month."""
    return reviews.release_check(load_freight_tables(spark, base_dir), max_tons, DEFAULT)


def restated_statements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statements that changed after their date, with the money added since."""
    return reviews.restated_statements(load_freight_tables(spark, base_dir), DEFAULT)


def dropped_correction_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """What accepted tickets earn, and what they would with their last correction."""
    return reviews.dropped_corrections(ingest_batch_statuses(spark, base_dir, with_ids=False),
                                       load_freight_tables(spark, base_dir), DEFAULT)


def publish_sql_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register the table views and the live statements view; return SELECT * FROM statements."""
    register_views(spark, base_dir)
    return spark.sql("SELECT * FROM statements")


def billing_cycle_run(spark: SparkSession, base_dir: str, config: BillingConfig = DEFAULT) -> DataFrame:
    """Ingest the ticket feed, price the grown ledger and return every recipient's header.

    Along the way it appends the accepted tickets to the ledger, writes the
    review queue of Unknown loads, one statement file set per recipient, and
    the month-and-lane dashboard metrics, all under one run folder.
    """
    work = job_dir(spark, "billing_cycle_run")
    tables = load_freight_tables(spark, base_dir)
    paths = ingest.IngestPaths(f"{work}/ledger", f"{work}/quarantine", f"{work}/status")
    ingest.run_ingest_batch(spark, load_table(spark, base_dir, "tickets"), tables.drivers, tables.loads, paths, 1)
    ledger = ledger_io.read_ledger(spark, tables.loads, paths.ledger).select(*LEDGER_COLUMNS)
    priced_tables = tables.replace(loads=ledger)
    st = stored(pricing.statements(priced_tables, config), "priced_loads")
    cleaning.review_queue(ledger).write.mode("overwrite").parquet(f"{work}/review_queue")
    lines, headers = statements.build_statements(st, truck_prefix=config.truck_prefix)
    export.export_statements(lines, headers, f"{work}/statements", "parquet")
    dashboard.month_lane_metrics(st).write.mode("overwrite").parquet(f"{work}/dashboard")
    return export.read_statement_headers(spark, f"{work}/statements", "parquet").select(*statements.HEADER_COLUMNS)


def _billing_cycle_headers_sql() -> str:
    from haulbill.operators.cleaning import INTAKE_STATUS_SQL

    ledger = f"""
        SELECT * FROM loads
        UNION ALL
        SELECT (SELECT max(load_id) FROM loads) + row_number() OVER (ORDER BY t.arrival_seq) AS load_id,
               t.created_at, s.company_name, s.driver_name, t.delivery_date, t.statement_date, t.truck_number,
               t.ticket_number, t.material, t.pick_up, t.drop_off, t.tons, t.ticket_image_url
        FROM tickets t JOIN ({INTAKE_STATUS_SQL}) s USING (arrival_seq)
        WHERE s.status = 'accepted'"""
    headers = statements.STATEMENT_HEADERS_SQL.replace(" loads l", " ledger_all l")
    return f"WITH ledger_all AS ({ledger}) SELECT * FROM ({headers})"


# Reference SQL (DuckDB dialect): the headers after the ticket feed joins the
# ledger. New loads get surrogate ids in arrival order, as the ingest does.
BILLING_CYCLE_HEADERS_SQL = _billing_cycle_headers_sql()
