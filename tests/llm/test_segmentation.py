"""Sampled segmentations of short words against all segmentations there are."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from haulbill.llm import segmentation

MODEL = "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def _all_ways(lattice: segmentation.Lattice, state: int) -> dict[tuple[int, ...], float]:
    """Every segmentation from a state on, with its probability."""
    if state < 0:
        return {(): 1.0}
    found = {}
    for option in range(*lattice.first[state : state + 2]):
        for rest, p in _all_ways(lattice, int(lattice.next[option])).items():
            found[(int(lattice.piece[option]), *rest)] = float(lattice.share[option]) * p
    return found


def test_lattice_probabilities_follow_the_scores(model_path):
    model = segmentation.Model(open(model_path, "rb").read())
    lattice = segmentation.Lattice(model)
    lattice.find(["▁of"])
    lattice.find(["▁the", "▁of", "▁then", "▁of"])
    ways = _all_ways(lattice, lattice.states["▁the"])
    spelled = {tuple(model.written[i].decode() for i in way) for way in ways}
    assert ("▁the",) in spelled and ("▁", "t", "h", "e") in spelled and {"".join(w) for w in spelled} == {"▁the"}
    score = {int(i): s for _, ids, scores in model.tables for i, s in zip(ids, scores, strict=True)}
    weight = {way: math.exp(sum(score[i] for i in way)) for way in ways}
    for way, p in ways.items():
        assert p == pytest.approx(weight[way] / sum(weight.values()), abs=1e-5)


def test_samples_follow_their_probabilities_without_replacement(spark, model_path):
    text, n, k = "then", 20_000, 3
    docs = spark.range(n).selectExpr("id AS doc_id", f"'{text}' AS text")
    rows = segmentation.sample_segmentations(docs, model_path, k=k, seed=3).collect()
    by_doc = defaultdict(dict)
    for r in rows:
        by_doc[r.doc_id][r.sample] = r
    lattice = segmentation.Lattice(segmentation.Model(open(model_path, "rb").read()))
    lattice.find(["▁then"])
    p = {np.array(way, "<i4").tobytes(): q for way, q in _all_ways(lattice, lattice.states["▁then"]).items()}
    first = Counter(d[1].ids for d in by_doc.values())
    second = Counter((d[1].ids, d[2].ids) for d in by_doc.values())
    assert all(len({bytes(r.ids) for r in d.values()}) == k for d in by_doc.values())
    for way, q in p.items():
        assert first[way] / n == pytest.approx(q, abs=5 * math.sqrt(q / n) + 1e-4)
        for other, r in p.items():
            both = q * r / (1 - q) if other != way else 0
            assert second[way, other] / n == pytest.approx(both, abs=5 * math.sqrt(both / n) + 1e-4)
    # Weighted by its chance of inclusion, the sample counts each segmentation once on average.
    for way, q in p.items():
        if q > 0.01:
            weighted = sum(math.exp(-r.log_inclusion) for d in by_doc.values() for r in d.values() if r.ids == way) / n
            assert weighted == pytest.approx(1, abs=0.15)


def test_texts_with_fewer_ways_and_very_long_ones(spark, model_path):
    long = "many words and then some\n" * 20_000
    docs = spark.createDataFrame([(1, "", 0), (2, None, 0), (3, "ab", 0), (4, long, 0), (4, long, 0), (None, "😀", 0)], "doc_id long, text string, sample int")
    rows = segmentation.sample_segmentations(docs, model_path, k=4).collect()
    found = Counter(r.doc_id for r in rows)
    lattice = segmentation.Lattice(segmentation.Model(open(model_path, "rb").read()))
    ways = sum(p > 0 for p in _all_ways(lattice, int(lattice.find(["▁ab"])[0])).values())
    assert found[1] == found[2] == 1 and found[4] == 8 and found[3] == min(4, ways) and all(r.exact for r in rows)
    assert len({bytes(r.ids) for r in rows if r.doc_id == 4}) == 4


def test_words_that_end_alike_share_their_states(model_path):
    lattice = segmentation.Lattice(segmentation.Model(open(model_path, "rb").read()))
    words = ["▁nation", "▁station", "▁stations", "▁on"]
    lattice.find(words)
    assert len(lattice.first) - 1 == len({w[i:] for w in words for i in range(len(w))})
    for word in words:
        alone = segmentation.Lattice(lattice.model)
        assert _all_ways(lattice, lattice.states[word]) == _all_ways(alone, int(alone.find([word])[0]))


def test_different_words_of_equal_hash_stay_apart(spark, model_path):
    # Made up for the test: the Thue-Morse word and its opposite, whose polynomial hashes are equal modulo 2**64.
    words = ["".join(letters[i.bit_count() % 2] for i in range(2048)) for letters in ("ab", "ba")]
    docs = spark.createDataFrame([(1, words[0]), (2, words[1])], "doc_id long, text string").coalesce(1)
    rows = segmentation.sample_segmentations(docs, model_path).collect()
    assert len(rows) == 4 and all(r.exact for r in rows)


def test_words_begin_at_runs_of_spaces():
    texts = ["  a b\nc ", "", " ", "é▁x", "", "d"]
    words, sizes = segmentation.split_words(texts)
    assert words.to_pylist() == ["▁▁▁a", "▁b\nc", "▁", "▁▁", "▁é", "▁x", "▁d"]
    assert sizes.tolist() == [3, 0, 1, 2, 0, 1]
    assert len(segmentation.split_words(["", ""])[0]) == 0


def test_empty_texts_alone(spark, model_path):
    docs = spark.createDataFrame([(1, ""), (2, None)], "doc_id long, text string").coalesce(1)
    rows = segmentation.sample_segmentations(docs, model_path).collect()
    assert sorted((r.doc_id, r.sample, bytes(r.ids), r.exact) for r in rows) == [(1, 1, b"", True), (2, 1, b"", True)]
