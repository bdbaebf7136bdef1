"""Hand-derived cases: name matching, money rules, duplicates, windows and statements.

All names, companies, lanes and tickets here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from haulbill.operators import cleaning, statements
from haulbill.operators.ingest import ingest_tickets
from haulbill.schemas import DISPATCH_RATES, DRIVERS, FSC_RATES, LOADS, RATES, TICKETS
from haulbill.sources.tables import FreightTables

D = dt.date
OPEN_END = D(2099, 12, 31)


def _df(spark, schema, rows):
    return spark.createDataFrame(rows, schema)


def _registry(spark):
    return _df(spark, DRIVERS, [
        (1, "R.K. Hauling", "Ana Lopez", "1", True, "company"),
        (2, "R.K. Hauling", "Ana Lopez Jr.", "2", True, "company"),
        (3, "Delta Freight", "José Ruiz", "3", True, "company"),
        (4, "Delta Freight", "Al Ray", "4", True, "company"),
        (5, "Delta Freight", "A. L. Ray", "5", True, "company"),
    ])


NAME_CASES = [
    ("Ána López", "RK", 1),
    ("ana.lopez", "rk hauling", 1),
    ("Lopez Jr", "hauling", 2),
    ("AL Ray", "Delta", 5),
    ("al ray", "Delta", 4),
    ("...", "Delta", 4),
    ("Anna Lopez", "RK", None),
    ("Ana Lopez", "R.K. Hauling LLC", None),
    ("Ana Lopez", None, None),
    ("José Ruiz", "Delta", None),
]


def _tickets(spark, rows):
    """Tickets from (arrival_seq, ticket_number, driver, company, tons, delivery_date)."""
    full = [(seq, None, company, driver, day, None, "T1", tn, "Sand", "Pit 1", "Site 1", tons, None)
            for seq, tn, driver, company, tons, day in rows]
    return _df(spark, TICKETS, full)


def test_name_matching_cases(spark):
    rows = [(i, f"N{i}", d, c, Decimal("10.00"), D(2025, 3, 1)) for i, (d, c, _) in enumerate(NAME_CASES)]
    got = {r["arrival_seq"]: r for r in cleaning.resolve_drivers(_tickets(spark, rows), _registry(spark)).collect()}
    for i, (d, c, want) in enumerate(NAME_CASES):
        r = got[i]
        assert r["driver_id"] == want, (d, c, r["driver_id"])
        if want is None:
            assert (r["driver_name"], r["company_name"]) == ("Unknown", "Unknown")
        assert (r["typed_driver_name"], r["typed_company_name"]) == (d, c)


def test_match_keys_fold_and_strip(spark):
    df = spark.createDataFrame([("Søren Æbelø-Łukasz Đurić Straße Œuvre",), ("...",), (None,)], "n string")
    keys = [r[0] for r in df.select(cleaning.match_key(F.col("n"))).collect()]
    assert keys == ["SorenAEbeloLukaszDuricStrasseOEuvre", "", None]


def _tables(spark, rate_rows, fsc_rows, dispatch_rows, load_rows, drivers=None):
    drivers = drivers or [(1, "Acme", "Dee Driver", "1", True, "company")]
    return FreightTables(
        _df(spark, DRIVERS, drivers), _df(spark, RATES, rate_rows), _df(spark, FSC_RATES, fsc_rows),
        _df(spark, DISPATCH_RATES, dispatch_rows), _df(spark, LOADS, load_rows))


def _load(load_id, tons, company="Acme", day=D(2025, 3, 10), lane=("Pit 1", "Site 1"), driver="Dee Driver"):
    return (load_id, None, company, driver, day, day, "9", f"T{load_id}", "Sand", lane[0], lane[1],
            Decimal(tons), None)


MONEY_CASES = [
    # tons, price, type, apply_fsc, index %, dispatch %, company, driver override, expected
    ("20.00", "10.00", "per_ton", True, "10.00", "8.00", "Acme", None,
     ("200.00", "10.00", "20.00", "17.60", "202.40")),
    ("10.05", "10.10", "per_ton", True, None, "8.00", "Acme", None, ("101.51", "0.00", "0.00", "8.12", "93.39")),
    ("5.00", "100.05", "flat", True, "10.00", "8.00", "Acme", None, ("100.05", "10.00", "10.01", "8.80", "101.25")),
    ("20.00", "350.00", "flat", False, "10.00", "8.00", "Acme", None, ("350.00", "0.00", "0.00", "28.00", "322.00")),
    ("20.00", "10.00", "per_ton", True, "10.00", "8.00", "House", None, ("200.00", "0.00", "0.00", "16.00", "184.00")),
    ("20.00", "10.00", "per_ton", True, "10.00", "8.00", "Acme", "6.25", ("200.00", "10.00", "20.00", "13.75", "206.25")),
    ("20.00", "10.00", "per_ton", True, "10.00", None, "Acme", None, ("200.00", "10.00", "20.00", None, None)),
    ("20.00", "10.00", "per_ton", None, "10.00", "8.00", "Acme", None, ("200.00", "10.00", "0.00", "16.00", "184.00")),
    ("20.00", None, "per_ton", True, "10.00", "8.00", "Acme", None, (None, "10.00", None, None, None)),
]


def test_duplicates_and_rejections(spark):
    registry = _registry(spark)
    ledger = _df(spark, LOADS, [_load(100, "1.00")[:7] + ("KNOWN",) + _load(100, "1.00")[8:]])
    rows = [
        (1, "T1", "Al Ray", "Delta", Decimal("10.00"), D(2025, 3, 1)),
        (2, "T1", "Al Ray", "Delta", Decimal("12.00"), D(2025, 3, 1)),   # later copy: duplicate
        (3, "t1", "Al Ray", "Delta", Decimal("10.00"), D(2025, 3, 1)),   # other case: kept
        (4, "T2", "Al Ray", "Delta", None, D(2025, 3, 1)),               # no tons: rejected
        (5, "T2", "Al Ray", "Delta", Decimal("10.00"), D(2025, 3, 1)),   # next valid copy: accepted
        (6, "KNOWN", "Al Ray", "Delta", Decimal("10.00"), D(2025, 3, 1)),  # already billed
        (7, None, "Al Ray", "Delta", Decimal("10.00"), D(2025, 3, 1)),   # no ticket number: rejected
    ]
    got = {r["arrival_seq"]: r for r in ingest_tickets(_tickets(spark, rows), registry, ledger).collect()}
    status = {k: v["status"] for k, v in got.items()}
    assert status == {1: "accepted", 2: "duplicate", 3: "accepted", 4: "rejected", 5: "accepted",
                      6: "duplicate", 7: "rejected"}
    ids = [got[k]["load_id"] for k in (1, 3, 5)]
    assert ids[0] > 100 and ids == sorted(ids) and len(set(ids)) == 3


def test_statement_selection_and_period(spark):
    st = spark.createDataFrame(
        [("Acme", D(2025, 3, 7), D(2025, 3, 7), "B", Decimal("1.00")),
         ("Acme", D(2025, 3, 21), D(2025, 3, 21), "A", Decimal("2.00")),
         ("Acme", D(2025, 4, 2), D(2025, 4, 2), "C", Decimal("4.00"))],
        "statement_recipient string, delivery_date date, statement_date date, ticket_number string, subtotal decimal(18,2)")
    st = st.select("*", F.lit(None).cast("decimal(18,2)").alias("fsc_amount"),
                   F.lit(None).cast("decimal(18,2)").alias("dispatch_fee_total"),
                   F.col("subtotal").alias("final_total"))
    (h,) = statements.statement_headers(st, D(2025, 3, 1), D(2025, 3, 31)).collect()
    assert (h["header_name"], h["period"], h["line_count"]) == ("ACME", "03/07/2025 to 03/21/2025", 2)
    assert h["fsc_total"] == Decimal("0.00") and h["subtotal_total"] == Decimal("3.00")
    # A single bound is ignored.
    (h,) = statements.statement_headers(st, D(2025, 3, 1), None).collect()
    assert h["line_count"] == 3


def test_registry_folding_is_opt_in(spark):
    rows = [(0, "N0", "José Ruiz", "Delta", Decimal("10.00"), D(2025, 3, 1))]
    plain = cleaning.resolve_drivers(_tickets(spark, rows), _registry(spark)).first()
    folded = cleaning.resolve_drivers(_tickets(spark, rows), _registry(spark), fold_registry=True).first()
    assert plain["driver_id"] is None and folded["driver_id"] == 3
