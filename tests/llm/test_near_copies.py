"""Groups of near copies against all pairs compared one by one."""

from __future__ import annotations

import random

from haulbill.llm import near_duplicates


def _groups(texts: dict[int, str], width: int) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        words = text.lower().split()
        sets[i] = {tuple(words[j : j + width]) for j in range(max(1, len(words) - width + 1))} if words else set()
    root = {i: i for i in texts}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(texts)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: find(i) for i in ids}


def test_drifted_copies_shared_passages_and_repeats(spark):
    draw = random.Random(4)
    word = lambda: f"w{draw.randrange(3_000)}"
    base, passage = [word() for _ in range(160)], " ".join(word() for _ in range(80))
    texts = {}
    for i in range(500):
        words = list(base)
        for _ in range(draw.randrange(12)):
            at = draw.randrange(len(words))
            # Replaced, dropped or doubled words, so that similarities reach from 0.4 to 1.
            words[at : at + 1] = draw.choice(([word()], [], [words[at]] * 2))
        texts[i] = " ".join(words)
    for i in range(500, 700):
        texts[i] = f"{passage} {' '.join(word() for _ in range(draw.choice((5, 18, 22, 60))))}"
    texts |= {700: "", 701: " \n", 702: "one two", 703: "One\ttwo", 704: texts[3]}
    docs = spark.createDataFrame([(i, t, "clash") for i, t in texts.items()], "doc_id long, text string, node string")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs.repartition(6), width=4).collect()}
    expected = _groups(texts, 4)
    assert found == expected and 20 < len(set(expected.values())) < 650


def test_dropping_keeps_one_of_each_group_and_rows_without_id(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(1, text, 0), (2, text, 0), (3, "other", 0), (3, "other", 0), (3, "third", 0), (None, text, 0), (None, text, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, hub int")
    kept = sorted((r.doc_id or 0, r.text) for r in near_duplicates.drop_near_duplicates(docs).collect())
    assert kept == [(0, text), (1, text), (3, "other"), (3, "third")]
