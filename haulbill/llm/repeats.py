"""Removal of repeated passages: every 100-byte string stays only where it first occurs.

All 100-byte strings of all texts can't be moved, so each first names an anchor:
of the 50-byte strings inside it, the one with the least hash. Equal strings name
equal anchors, and neighbouring strings share theirs, so there are about 25 times
fewer anchors than bytes. They are judged in two exchanges:

1. Each anchor is sent with a hash of its surroundings, all strings that can name
   it. If the same surroundings occur earlier, all of it is repeated. If the anchor
   has no other surroundings, nothing else is.
2. Where an anchor has several surroundings, at the edges of copied passages and
   around edits, its strings are sent one by one.

An exchange packs the hashes of a block of documents into one row for each
receiving task, which answers with one code a hash. No text moves beyond its
block, a frequent passage is spread over the tasks by its anchors, and the cost
grows with the text. Equality is judged by 64-bit hashes.

Order is by ``doc_id`` and position; rows without an id come last, and rows that
share one follow each other. NULL texts are empty, and texts under 100 bytes stay
whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbill.llm.language_model import pack, unpack
from haulbill.session import shared_dir

LENGTH, ANCHOR = 100, 50
SLACK = LENGTH - ANCHOR
BLOCK_BYTES = 4 << 20
#: A hash was seen earlier; or it is the first of its kind but its anchor has other surroundings.
REPEATED, SEVERAL = 1, 2
BASE = 0x9E3779B97F4A7C15
_RANDOM = np.random.Generator(np.random.PCG64(99))
BYTE_VALUES = _RANDOM.integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
LAST = np.iinfo(np.int64).max
_powers = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """Powers of ``base`` modulo 2^64, kept and extended as longer texts come."""
    known = _powers.get(base, np.ones(1, np.uint64))
    if len(known) < size:
        steps = np.full(max(size, 2 * len(known)), base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.cumprod(steps)
    return known[:size]


class Passage:
    """One text's anchors, and hashes of any of its parts."""

    def __init__(self, text: str | None) -> None:
        self.bytes = (text or "").encode()
        self.size = n = len(self.bytes)
        if n < LENGTH:
            self.anchors = self.named = np.empty(0, np.int64)
            return
        values = BYTE_VALUES[np.frombuffer(self.bytes, np.uint8)] * _power_table(BASE, n)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values)))
        self.back = _power_table(pow(BASE, -1, 2**64), n + 1)
        at = np.arange(n - ANCHOR + 1)
        ranked = (self.hashes(at, at + ANCHOR) & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
        least = self._least(ranked, SLACK + 1) & np.uint64(0xFFFFFFFF)
        new = np.concatenate(([True], least[1:] != least[:-1]))
        self.anchors = least[new].astype(np.int64)
        #: The number of the anchor that the string starting at each byte names.
        self.named = np.cumsum(new) - 1
        self.low, self.high = np.maximum(self.anchors - SLACK, 0), np.minimum(self.anchors + LENGTH, n)

    @staticmethod
    def _least(values: np.ndarray, width: int) -> np.ndarray:
        """The least of every ``width`` values in a row."""
        rows = -(-len(values) // width)
        padded = np.full((rows, width), np.iinfo(np.uint64).max, np.uint64)
        padded.ravel()[: len(values)] = values
        after = np.minimum.accumulate(padded, axis=1).ravel()
        before = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
        count = len(values) - width + 1
        return np.minimum(before[:count], after[width - 1 : width - 1 + count])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the bytes from ``start`` to ``end``."""
        h = (self.sums[end] - self.sums[start]) * self.back[start]
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
        return h ^ (h >> np.uint64(29))

    def surroundings(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the anchors, and of all that surrounds each, its place in there included."""
        place = (self.anchors - self.low).astype(np.uint64) * np.uint64(BASE)
        return self.hashes(self.anchors, self.anchors + ANCHOR), self.hashes(self.low, self.high) + place

    def unsettled(self, codes: np.ndarray) -> np.ndarray:
        """Starts of the strings that an anchor with several surroundings names."""
        return np.flatnonzero(codes[self.named] == SEVERAL)

    def removed(self, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Which bytes repeated surroundings or strings cover."""
        edges = np.zeros(self.size + 1, np.int64)
        whole = codes == REPEATED
        np.add.at(edges, self.low[whole], 1)
        np.add.at(edges, self.high[whole], -1)
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + LENGTH, -1)
        return np.cumsum(edges[:-1]) > 0


SENT = "part long, block long, docs binary, sizes binary, anchors binary, hashes binary"
ANSWER = "block long, part long, codes binary"


def _send(block: int, parts: int, docs: list[int], anchors: list[np.ndarray], hashes: list[np.ndarray]) -> pa.Table:
    """One row for each receiving task, with hashes in order of document and position."""
    doc = np.repeat(np.array(docs, np.int64), [len(h) for h in hashes])
    anchor, hash_ = (np.concatenate(x) if x else np.empty(0, np.uint64) for x in (anchors, hashes))
    part = anchor % np.uint64(parts)
    rows = []
    for p in np.unique(part):
        here = part == p
        ids, sizes = np.unique(doc[here], return_counts=True)
        same = anchor is hash_ or np.array_equal(anchor[here], hash_[here])
        rows.append((int(p), block, pack(ids.view(np.uint64)), pack(sizes), None if same else pack(anchor[here]), pack(hash_[here])))
    names = ("part", "block", "docs", "sizes", "anchors", "hashes")
    types = [pa.int64()] * 2 + [pa.binary()] * 4
    return pa.table({k: pa.array(c, t) for k, c, t in zip(names, zip(*rows, strict=True) if rows else [[]] * 6, types, strict=True)})


def _judge(part: pa.Table) -> pa.Table:
    """A code for every hash that a task received."""
    rows = sorted(part.to_pylist(), key=lambda r: r["block"])
    hashes = [unpack(r["hashes"]) for r in rows]
    anchors = np.concatenate([unpack(r["anchors"]) if r["anchors"] else h for r, h in zip(rows, hashes, strict=True)])
    doc = np.concatenate([np.repeat(unpack(r["docs"]).view(np.int64), unpack(r["sizes"]).astype(np.int64)) for r in rows])
    order = np.argsort(doc, kind="stable")
    _, first, kind = np.unique(np.concatenate(hashes)[order], return_index=True, return_inverse=True)
    codes = np.full(len(doc), REPEATED, np.uint8)
    _, of = np.unique(anchors[order][first], return_inverse=True)
    codes[first] = np.where(np.bincount(of)[of] > 1, SEVERAL, 0)
    back = np.empty_like(codes)
    back[order] = codes
    answers = np.split(back, np.cumsum([len(h) for h in hashes])[:-1])
    return pa.table({"block": [r["block"] for r in rows], "part": [r["part"] for r in rows], "codes": pa.array(map(pack, answers), pa.binary())})


def _answers(told: pa.Table, parts: int, anchors: list[np.ndarray]) -> list[np.ndarray]:
    """The codes for the hashes that a block sent, by document."""
    all_ = np.concatenate(anchors) % np.uint64(parts) if anchors else np.empty(0, np.uint64)
    codes = np.zeros(len(all_), np.uint8)
    for part, packed in zip(told.column("part").to_pylist(), told.column("codes").to_pylist(), strict=True):
        codes[all_ == part] = unpack(packed)
    return np.split(codes, np.cumsum([len(a) for a in anchors])[:-1]) if anchors else []


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What removing repeated passages leaves of each document.

    ``n_bytes`` before, ``n_removed``, ``n_spans`` (maximal removed runs),
    ``kept_sha256`` of the remaining bytes, and these as ``kept``.
    """
    shared_dir(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    parts = 1 + blocks // 8
    dealt = docs.select(
        F.col("doc_id").cast("long"), "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block")
    )

    def ordered(block: pa.Table) -> Iterator[tuple[int | None, Passage]]:
        ids = [LAST if i is None else i for i in block.column("doc_id").to_pylist()]
        for i in np.argsort(np.array(ids, np.int64), kind="stable").tolist():
            yield ids[i], Passage(block.column("text")[i].as_py())

    def number(block: pa.Table) -> int:
        return block.column("block")[0].as_py()

    def send_anchors(block: pa.Table) -> pa.Table:
        sent = [(i, *p.surroundings()) for i, p in ordered(block) if len(p.anchors)]
        return _send(number(block), parts, *map(list, zip(*sent, strict=True))) if sent else _send(0, parts, [], [], [])

    def settle(texts: list[tuple[int, Passage]], told: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
        """By document: the codes of its anchors and the starts of its unsettled strings."""
        nothing = np.empty(0, np.uint64)
        codes = _answers(told, parts, [p.surroundings()[0] if len(p.anchors) else nothing for _, p in texts])
        return [(c, p.unsettled(c) if len(c) else nothing.astype(np.int64)) for (_, p), c in zip(texts, codes, strict=True)]

    def send_strings(block: pa.Table, told: pa.Table) -> pa.Table:
        texts = list(ordered(block))
        sent = [(i, p.hashes(s, s + LENGTH)) for (i, p), (_, s) in zip(texts, settle(texts, told), strict=True) if len(s)]
        hashes = [h for _, h in sent]
        return _send(number(block), parts, [i for i, _ in sent], hashes, hashes) if sent else _send(0, parts, [], [], [])

    def finish(block: pa.Table, told: pa.Table) -> pa.Table:
        second = told.column("second").to_numpy(zero_copy_only=False).astype(bool)
        first, later = told.filter(pa.array(~second)), told.filter(pa.array(second))
        texts = list(ordered(block))
        settled = settle(texts, first)
        asked = [p.hashes(s, s + LENGTH) if len(s) else s.astype(np.uint64) for (_, p), (_, s) in zip(texts, settled, strict=True)]
        rows = []
        for (i, p), (codes, starts), again in zip(texts, settled, _answers(later, parts, asked), strict=True):
            gone = p.removed(codes, starts[again == REPEATED]) if len(codes) else np.zeros(p.size, bool)
            kept = np.frombuffer(p.bytes, np.uint8)[~gone].tobytes()
            runs = int(gone[:1].sum()) + int((gone[1:] & ~gone[:-1]).sum())
            rows.append((None if i == LAST else i, p.size, int(gone.sum()), runs, hashlib.sha256(kept).hexdigest(), kept))
        names = ("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept")
        types = [pa.int64()] * 4 + [pa.string(), pa.binary()]
        return pa.table({k: pa.array(c, t) for k, c, t in zip(names, zip(*rows, strict=True) if rows else [[]] * 6, types, strict=True)})

    by_block = dealt.groupBy("block")
    anchors = by_block.applyInArrow(send_anchors, SENT).groupBy("part").applyInArrow(_judge, ANSWER).checkpoint()
    strings = by_block.cogroup(anchors.groupBy("block")).applyInArrow(send_strings, SENT)
    answers = anchors.withColumn("second", F.lit(False)).union(
        strings.groupBy("part").applyInArrow(_judge, ANSWER).withColumn("second", F.lit(True))
    )
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        finish, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )
