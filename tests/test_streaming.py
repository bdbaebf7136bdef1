"""Streaming jobs equal their batch counterparts across micro-batches, stops, restarts and replays."""

from __future__ import annotations

import os
import shutil

import duckdb
import pytest
from pyspark.sql import functions as F

from haulbill.operators import dashboard, ingest
from haulbill.plans import intake, streams
from haulbill.schemas import  TICKETS
from haulbill.sources.ledger import append_loads, read_batches
from haulbill.sources.tables import load_freight_tables, load_table
from haulbill.streaming import intake as live_intake, payload_metrics
from haulbill.streaming.common import arrival_groups, drain_in_order, file_stream, run_to_end

from tests.conftest import assert_same_rows


def _split(base: str, table: str, order: str, parts: int, out: str) -> list[str]:
    """Write ``table`` as ``parts`` files in ``order`` order; return their paths."""
    os.makedirs(out, exist_ok=True)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    n = con.execute(f"SELECT count(*) FROM '{base}/{table}.parquet'").fetchone()[0]
    paths = []
    for i in range(parts):
        path = f"{out}/{table}-{i}.parquet"
        con.execute(f"""COPY (SELECT * EXCLUDE (_rn) FROM (
            SELECT *, row_number() OVER (ORDER BY {order}) AS _rn FROM '{base}/{table}.parquet')
            WHERE _rn > {n * i // parts} AND _rn <= {n * (i + 1) // parts}) TO '{path}' (FORMAT PARQUET)""")
        paths.append(path)
    return paths


def _stage(paths: list[str], staged: str, upto: int) -> None:
    """Make the first ``upto`` split files visible to the stream, oldest first."""
    os.makedirs(staged, exist_ok=True)
    for p in paths[:upto]:
        target = f"{staged}/{os.path.basename(p)}"
        if not os.path.exists(target):
            shutil.copyfile(p, target)


def test_ticket_stream_equals_batch_after_restart_and_replay(spark, sf_medium, tmp_path):
    tables = load_freight_tables(spark, sf_medium)
    files = _split(sf_medium, "tickets", "arrival_seq", 4, str(tmp_path / "split"))
    staged = str(tmp_path / "feed")
    paths = live_intake.StreamPaths(str(tmp_path / "run"))

    def run():
        stream = file_stream(spark, staged, TICKETS, "tickets-*.parquet", max_files_per_trigger=1)
        run_to_end(live_intake.stream_ingest_tickets(stream, tables.drivers, tables.loads, paths))

    _stage(files, staged, 2)
    run()
    # A stop right after batch 1 wrote its output but before it was committed: it is replayed.
    for name in ("1", ".1.crc"):
        if os.path.exists(f"{paths.checkpoint}/commits/{name}"):
            os.remove(f"{paths.checkpoint}/commits/{name}")
    _stage(files, staged, 4)
    run()
    got = spark.read.parquet(paths.ingest.status)
    batch = intake.ingest_batch_statuses(spark, sf_medium)
    cols = ["arrival_seq", "ticket_number", "typed_driver_name", "typed_company_name", "driver_name",
            "company_name", "status"]
    assert_same_rows(got, batch.select(*cols).collect(), cols)
    rows = sorted((r["arrival_seq"], r["load_id"]) for r in got.where("status = 'accepted'").collect())
    ids = [i for _, i in rows]
    assert ids == sorted(ids) and len(set(ids)) == len(ids)
    ledger = spark.read.parquet(paths.ingest.ledger)
    assert ledger.count() == len(ids)


def test_files_in_any_order_give_the_batch_result(spark, sf_medium, tmp_path):
    folder = str(tmp_path / "tables")
    for table, parts in (("tickets", 9), ("ticket_payloads", 3)):
        load_table(spark, sf_medium, table).repartition(parts).write.parquet(f"{folder}/{table}.parquet")
    for table in ("drivers", "loads"):
        shutil.copyfile(f"{sf_medium}/{table}.parquet", f"{folder}/{table}.parquet")
    # Consecutive rows in files whose names and times run backwards.
    backwards = _split(sf_medium, "tickets", "arrival_seq", 20, str(tmp_path / "split"))
    os.makedirs(tmp_path / "late")
    for i, path in enumerate(reversed(backwards)):
        shutil.copyfile(path, tmp_path / "late" / f"{i:02d}.parquet")
        os.utime(tmp_path / "late" / f"{i:02d}.parquet", (1_600_000_000 + i * 86_400,) * 2)
    groups = list(arrival_groups(spark, str(tmp_path / "late"), TICKETS, ["arrival_seq"]))
    assert [len(g) for g in groups] == [8, 8, 4] and groups[0][0] == "19.parquet"
    columns = [c for c in ingest.STATUS_COLUMNS if c != "load_id"]
    expected = intake.ingest_batch_statuses(spark, sf_medium).select(*columns).collect()
    tables, paths = load_freight_tables(spark, sf_medium), live_intake.StreamPaths(str(tmp_path / "run"))
    drain_in_order(spark, str(tmp_path / "late"), TICKETS, ["arrival_seq"],
                   lambda t: live_intake.stream_ingest_tickets(t, tables.drivers, tables.loads, paths))
    for got in (streams.stream_ingest_tickets(spark, folder), spark.read.parquet(paths.ingest.status)):
        assert_same_rows(got, expected, columns)
        ids = [r[0] for r in got.where("status = 'accepted'").orderBy("arrival_seq").select("load_id").collect()]
        assert ids == sorted(set(ids))
    columns = ["delivery_id", "ticket_number", "driver_name", "company_name", "delivery_date", "tons"]
    one_file = streams.stream_ingest_payloads(spark, sf_medium)
    assert_same_rows(streams.stream_ingest_payloads(spark, folder), one_file.select(*columns).collect(), columns)
    waiting = one_file.where("driver_name = 'Unknown'").select("delivery_id", "ticket_number")
    assert_same_rows(streams.stream_review_queue(spark, folder), waiting.collect(), waiting.columns)
    assert not waiting.isEmpty()


def test_registered_streams_match_sql(spark, sf_medium):
    from tests.conftest import duck

    con = duck(sf_medium)
    assert_same_rows(streams.stream_duplicate_alerts(spark, sf_medium),
                     con.execute(payload_metrics.DUPLICATE_ALERTS_SQL).fetchall())
    hourly = con.execute(payload_metrics.INTAKE_HOURLY_SQL).fetchall()
    assert_same_rows(streams.stream_intake_hourly(spark, sf_medium),
                     [(h.replace(tzinfo=None) if h.tzinfo is None else h, d, m) for h, d, m in hourly])
    assert_same_rows(streams.stream_dashboard_metrics(spark, sf_medium),
                     con.execute(dashboard.MONTH_LANE_METRICS_SQL).fetchall(),
                     ["month", "pick_up_key", "drop_off_key", "row_count", "tons", "subtotal_total", "fsc_total",
                      "dispatch_fee_total", "net_total"])


def test_arrival_order_has_no_limit_per_instant(spark):
    # Made-up deliveries: 2,000 in one instant and more in the next microsecond.
    rows = spark.range(2_100).select(
        F.format_string("%05d", "id").alias("delivery_id"),
        F.timestamp_micros(F.lit(1_775_000_000_000_000) + F.when(F.col("id") < 2_000, 0).otherwise(1)).alias("sent_at"))
    got = live_intake.with_arrival_order(rows).orderBy("arrival_seq").collect()
    assert [r["arrival_seq"] for r in got] == list(range(1, 2_101))
    assert [r["delivery_id"] for r in got] == [f"{i:05d}" for i in range(2_100)]


def test_hourly_counts_are_the_same_for_one_file_and_for_a_folder(spark, sf_small, tmp_path):
    folder = str(tmp_path / "tables")
    load_table(spark, sf_small, "ticket_payloads").repartition(3).write.parquet(f"{folder}/ticket_payloads.parquet")
    assert_same_rows(streams.stream_intake_hourly(spark, folder), streams.stream_intake_hourly(spark, sf_small).collect())


def test_a_backlog_of_small_files_is_one_micro_batch(spark, sf_small, tmp_path, monkeypatch):
    folder, runs = str(tmp_path / "tables"), []
    load_table(spark, sf_small, "ticket_payloads").repartition(6).write.parquet(f"{folder}/ticket_payloads.parquet")

    def watched(query):
        run_to_end(query)
        runs.append([p["batchId"] for p in query.recentProgress if p["numInputRows"]])

    monkeypatch.setattr(streams, "run_to_end", watched)
    expected = streams.stream_duplicate_alerts(spark, folder).collect()
    monkeypatch.setattr(streams, "BATCH_BYTES", 1)
    assert_same_rows(streams.stream_duplicate_alerts(spark, folder), expected)
    assert runs == [[0], [0, 1, 2, 3, 4, 5]]


@pytest.mark.parametrize("job, table", [
    ("stream_intake_hourly", "ticket_payloads"),
    ("stream_priced_loads", "loads"),
    ("stream_dashboard_metrics", "loads"),
])
def test_small_files_share_a_micro_batch(spark, sf_small, tmp_path, monkeypatch, job, table):
    folder, runs = tmp_path / "tables", []
    load_table(spark, sf_small, table).repartition(4).write.parquet(f"{folder}/{table}.parquet")
    for other in {"drivers", "rates", "fsc_rates", "dispatch_rates", "loads"} - {table}:
        shutil.copyfile(f"{sf_small}/{other}.parquet", folder / f"{other}.parquet")

    def watched(query):
        run_to_end(query)
        runs.append([p["batchId"] for p in query.recentProgress if p["numInputRows"]])

    expected = getattr(streams, job)(spark, sf_small).collect()
    monkeypatch.setattr(streams, "run_to_end", watched)
    assert_same_rows(getattr(streams, job)(spark, str(folder)), expected)
    assert runs == [[0]]
