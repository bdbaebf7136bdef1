"""Alias clusters and trigram suggestions against brute-force Python versions."""

from __future__ import annotations

import regex
from pyspark.sql import functions as F

from haulbill.operators import cleaning, similarity
from haulbill.operators.aliases import alias_components
from haulbill.plans import intake
from haulbill.sources.tables import load_table

from tests.conftest import assert_same_rows, duck


def _key(name):
    if name is None:
        return None
    k = regex.sub(r"\s+", " ", regex.sub(r"^\s+|\s+$", "", name.lower()))
    return k or None


def test_alias_components_match_union_find(spark, sf_medium):
    rows = duck(sf_medium).execute("SELECT ticket_number, driver_name FROM tickets").fetchall()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_ticket = {}
    for ticket, name in rows:
        k = _key(name)
        if k is None:
            continue
        parent.setdefault(k, k)
        if ticket is not None:
            by_ticket.setdefault(ticket, []).append(k)
    for keys in by_ticket.values():
        for other in keys[1:]:
            a, b = find(keys[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for k in parent:
        members.setdefault(find(k), []).append(k)
    expected = {k: (min(ms), len(ms)) for ms in members.values() for k in ms}
    got = {r["name_key"]: (r["component"], r["size"]) for r in intake.alias_components(spark, sf_medium).collect()}
    assert got == expected


def _trigrams(text):
    words = [w for w in regex.split(r"[^\p{L}\p{N}]+", text.lower()) if w]
    out = set()
    for w in words:
        p = f"  {w} "
        out.update(p[i:i + 3] for i in range(len(p) - 2))
    return out


def test_similar_driver_suggestions_match_brute_force(spark, sf_medium):
    resolved = {r["arrival_seq"]: r for r in intake.resolve_ticket_drivers(spark, sf_medium).collect()}
    tickets = {r["arrival_seq"]: r["driver_name"] for r in load_table(spark, sf_medium, "tickets").collect()}
    registry = [(r["driver_id"], r["driver_name"]) for r in load_table(spark, sf_medium, "drivers").collect()
                if r["driver_name"] is not None and r["driver_name"] != "Unknown"]
    expected = set()
    for seq, r in resolved.items():
        typed = tickets[seq]
        if r["driver_name"] != "Unknown" or typed is None or not regex.search(r"[\p{L}\p{N}]", typed):
            continue
        a = _trigrams(typed)
        scored = []
        for driver_id, name in registry:
            b = _trigrams(name)
            sim = len(a & b) / len(a | b) if a | b else 0.0
            if sim >= 0.3:
                scored.append((-sim, driver_id))
        for rank, (neg, driver_id) in enumerate(sorted(scored)[:3], start=1):
            expected.add((seq, rank, driver_id, round(-neg, 9)))
    got = {(r["arrival_seq"], r["rank"], r["driver_id"], round(r["similarity"], 9))
           for r in intake.similar_driver_suggestions(spark, sf_medium).collect()}
    assert got == expected


def test_a_long_chain_of_spellings_is_one_cluster(spark):
    # Made-up tickets: each links two neighbours of a chain, in shuffled name order.
    names = [f"driver {i * 37 % 300:03d}" for i in range(300)]
    rows = [(f"T{i}", name) for i in range(299) for name in names[i : i + 2]] + [("T-x", "alone"), (None, "unnumbered")]
    got = alias_components(spark.createDataFrame(rows, "ticket_number string, driver_name string")).collect()
    assert {(r["component"], r["size"]) for r in got} == {("driver 000", 300), ("alone", 1), ("unnumbered", 1)}


def test_suggestions_are_the_same_however_names_and_drivers_are_dealt(spark, sf_small, monkeypatch):
    whole = intake.similar_driver_suggestions(spark, sf_small).collect()
    monkeypatch.setattr(similarity, "NAMES_AT_ONCE", 50)
    monkeypatch.setattr(similarity, "DRIVERS_AT_ONCE", 20)
    assert whole
    assert_same_rows(intake.similar_driver_suggestions(spark, sf_small), whole)


def test_full_names_meet_few_drivers_who_share_the_first_name(spark):
    # Made-up drivers.
    names = [f"Marlo {a}{b}{a}dale" for a in "bcdfghklmn" for b in "aeiou"]
    drivers = spark.createDataFrame([(i, n, "Ridge") for i, n in enumerate(names)],
                                    "driver_id long, driver_name string, company_name string")
    pairs = cleaning.typed_pairs(drivers).withColumn("_block", cleaning.typed_block(F.lower("typed_driver_key")))
    assert pairs.join(cleaning.registry_keys(drivers), "_block").count() == len(names)
    assert cleaning.match_candidates(drivers, drivers).where("exact").count() == len(names)
