"""A few ticket numbers are found without reading the whole history."""

from __future__ import annotations

from pyspark.sql import functions as F

from haulbill.operators.cleaning import classify_tickets, known_ticket_numbers
from haulbill.schemas import TICKETS
from haulbill.sources import ledger


def _rows_read(frame) -> int:
    """Rows that the plan's file scan gave in the last run of ``frame``."""
    execution = frame._jdf.queryExecution()
    execution.executedPlan().executeCollect()
    return execution.executedPlan().collectLeaves().apply(0).metrics().apply("numOutputRows").value()


def test_small_questions_skip_most_row_groups(spark, tmp_path):
    history = spark.range(200_000).select(F.concat(F.lit("T"), F.xxhash64("id").cast("string")).alias("ticket_number"))
    index = ledger.index_tickets(history.unionAll(spark.sql("SELECT CAST(NULL AS STRING)")), str(tmp_path / "index"), 64 << 10)
    some = [r[0] for r in history.limit(12).collect()]
    found = ledger.holding(index, [*some, "T1", "none"])
    assert sorted(r[0] for r in found.collect()) == sorted(some)
    assert _rows_read(found) < 100_000 and index.count() == 200_000
    assert ledger.holding(index, []).isEmpty()
    batch = spark.createDataFrame([(n,) for n in [*some, *some, "new", "\u0000 7"]], "_tk string")
    assert sorted(r[0] for r in known_ticket_numbers(batch, index).collect()) == sorted(some)


def test_large_batch_meets_the_ledger_once(spark):
    values = {"arrival_seq": "id", "ticket_number": "'T' || id % 1500", "delivery_date": "DATE'2026-01-05'", "tons": "20",
              "truck_number": "'7'", "pick_up": "'Pit'", "drop_off": "'Yard'"}
    batch = spark.range(3_000).selectExpr(*[f"CAST({values.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS {f.name}"
                                            for f in TICKETS.fields])
    history = spark.range(1_000, 2_000).selectExpr("'T' || id AS ticket_number")
    found = classify_tickets(batch, history.unionAll(history), max_rows=100)
    assert {r.arrival_seq for r in found.where("status = 'accepted'").collect()} == set(range(1_000))
    assert found.where("status = 'duplicate'").count() == 2_000
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
