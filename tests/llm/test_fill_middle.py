"""Fill-in-the-middle examples against plain string slices, and their exact way back."""

from __future__ import annotations

import hashlib

from haulbill.llm import fill_middle


def _expected(doc_id: int | None, text: str | None):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    n = len(text)
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_and_restored_texts(spark):
    texts = ["a", "ab", "naïve 😀 text\n", "<", "<P", "S>x<M", "has <S> inside", "", None, "é" * 50, "word " * 40_000]
    rows = [(i, texts[i % len(texts)], "clash") for i in range(400)] + [(None, "no id", ""), (3, "again", ""), (3, "again", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(5)
    made = fill_middle.restore(fill_middle.fill_in_middle(docs)).collect()
    got = sorted(((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.example, r.restored) for r in made), key=repr)
    assert got == sorted(((i, *_expected(i, t), t or "") for i, t, _ in rows), key=repr)
    assert {r.form for r in made} == {"plain", "psm", "spm"}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert fill_middle.fill_in_middle_report(docs).count() == 0
