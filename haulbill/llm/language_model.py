"""A bigram language model with deleted interpolation, learned and applied with Spark.

The probability of a token is a mixture of its maximum-likelihood estimates from
two tokens, from one token and from none. The weights depend on how often the
context was seen: contexts are put into buckets by the logarithm of their count,
and each bucket gets its weights by expectation-maximisation on a seventh of the
training documents, with the counts of these documents deleted.

Documents are dealt into blocks of about ``BLOCK_BYTES``. Each block sends every
distinct n-gram once, as a packed array of hashes, to the task that totals it; the
totals come back as packed arrays in the same order, and the block scores its
documents. So frequent n-grams are summed before they move, no key gathers more
than one entry a block, and no table of n-grams has to fit one machine.

A-Z are lower-cased. Tokens are the words and one end after each text; a text's
first word follows an end. NULL and empty texts are just an end. Rows without an
id are learned from.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbill.session import shared_dir

FOLDS, SCORED_FOLD, TUNING_FOLD = 7, 2, 3
BLOCK_BYTES = 8 << 20
END = np.uint64(0x9E3779B97F4A7C14)
_A, _B, _ONE = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB), np.uint64(1)
RESULT = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
)


def pack(values: np.ndarray) -> bytes:
    """Whole numbers as compressed bytes."""
    return len(values).to_bytes(8, "little") + pa.compress(values.astype(np.uint64).tobytes(), "zstd", asbytes=True)


def unpack(packed: bytes) -> np.ndarray:
    """Undo :func:`pack`."""
    size = 8 * int.from_bytes(packed[:8], "little")
    return np.frombuffer(pa.decompress(packed[8:], size, "zstd", asbytes=True), np.uint64)


def _tokens(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of all tokens: their text's number, the key of the token and the key of the bigram. Bigram keys are odd."""
    lengths, parts = [], []
    for text in texts:
        words = (text.as_py() or "").encode().lower().split()
        parts += [np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)), [END]]
        lengths.append(len(words) + 1)
    one = np.concatenate(parts).astype(np.uint64) & ~_ONE
    two = (np.concatenate(([END], one[:-1])) * _A) ^ (one * _B)
    two = (two ^ (two >> np.uint64(32))) * _A | _ONE
    return np.repeat(np.arange(len(lengths)), lengths), one, two


def _estimates(keys: np.ndarray, counts: np.ndarray, one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, ...]:
    """Counts of each token, its bigram and its context."""
    token = counts[np.searchsorted(keys, one)]
    start = counts[np.searchsorted(keys, [END])] if len(one) else token
    return token, counts[np.searchsorted(keys, two)], np.concatenate((start, token[:-1]))


def _mixture(token: np.ndarray, pair: np.ndarray, context: np.ndarray, n: int, v: int) -> tuple[np.ndarray, np.ndarray]:
    """Each token's bucket and its estimates from two, one and no tokens."""
    seen = np.maximum(context, 1)
    bucket = np.where(context > 0, 1 + np.log2(seen).astype(int), 0)
    return bucket, np.stack((pair / seen, token / max(n, 1), np.full(len(token), 1 / (v + 1))), axis=1)


def learn_weights(bins: list[tuple[int, float, float, int]], v: int) -> np.ndarray:
    """Mixture weights by bucket, from held-out tokens as (bucket, estimate from two, from one, how many)."""
    weights = np.tile([0.0, 0.5, 0.5], (64, 1))
    if not bins:
        return weights
    bucket, two, one, n = map(np.array, zip(*bins, strict=True))
    estimates = np.stack((two, one, np.full(len(two), 1 / (v + 1))), axis=1)
    for b in np.unique(bucket):
        e, k = estimates[bucket == b], n[bucket == b]
        w = np.array([0.4, 0.4, 0.2]) if b else np.array([0.0, 0.6, 0.4])
        for _ in range(60):
            part = e * w
            w = (part / part.sum(axis=1, keepdims=True) * k[:, None]).sum(axis=0) / k.sum()
        weights[b] = 0.999 * w + (0.001 * np.array([0.0, 0.5, 0.5]))
    return weights


def score_documents(docs: DataFrame) -> DataFrame:
    """Each text's log10 probability (``score``), and that of a smoothed unigram model (``base_score``).

    ``held_out`` documents, a seventh by checksum of the id, aren't learned from.
    """
    shared_dir(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = 1 + size // BLOCK_BYTES
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS, F.lit(0))
    role = F.when(fold == SCORED_FOLD, 2).when(fold == TUNING_FOLD, 1).otherwise(0)
    dealt = docs.select(
        F.col("doc_id").cast("long"),
        "text",
        (F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)) * 3 + role).alias("block"),
    )

    def distinct(one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(np.concatenate((one, two, [END])), return_counts=True)

    def send(block: pa.Table) -> pa.Table:
        at = block.column("block")[0].as_py()
        _, one, two = _tokens(block.column("text"))
        keys, counts = distinct(one, two)
        counts[np.searchsorted(keys, END)] -= 1
        part = keys % np.uint64(n_blocks)
        rows = [(int(p), at, pack(keys[part == p]), pack(counts[part == p])) for p in np.unique(part)]
        return pa.table(dict(zip(("part", "block", "keys", "counts"), map(list, zip(*rows, strict=True)), strict=True)))

    def total(part: pa.Table) -> pa.Table:
        blocks = part.column("block").to_pylist()
        sent = [unpack(k) for k in part.column("keys").to_pylist()]
        keys, place = np.unique(np.concatenate(sent), return_inverse=True)
        learned, tuning = np.zeros(len(keys), np.uint64), np.zeros(len(keys), np.uint64)
        ends = np.cumsum([len(s) for s in sent])
        places = np.split(place, ends[:-1])
        for block, at, counts in zip(blocks, places, part.column("counts").to_pylist(), strict=True):
            if block % 3 < 2:
                learned[at] += unpack(counts)
            if block % 3 == 1:
                tuning[at] += unpack(counts)
        words = (keys & _ONE) == 0
        kept = lambda counts: (int((counts[words] > 0).sum()), int(counts[words].sum()))
        (v, n), (tv, tn) = kept(learned), kept(learned - tuning)
        rows = [(b, part.column("part")[0].as_py(), pack(learned[at]), pack(tuning[at]) if b % 3 == 1 else None, 0, 0, 0, 0) for b, at in zip(blocks, places, strict=True)]
        rows.append((-1, 0, None, None, v, n, tv, tn))
        names = ("block", "part", "learned", "tuning", "v", "n", "tv", "tn")
        return pa.table({k: pa.array(c, t) for k, c, t in zip(names, zip(*rows, strict=True), [pa.int64()] * 2 + [pa.binary()] * 2 + [pa.int64()] * 4, strict=True)})

    sent = dealt.groupBy("block").applyInArrow(send, "part long, block long, keys binary, counts binary")
    totals = sent.groupBy("part").applyInArrow(
        total, "block long, part long, learned binary, tuning binary, v long, n long, tv long, tn long"
    ).checkpoint()
    v, n, tv, tn = (x or 0 for x in totals.filter("block < 0").agg(*[F.sum(c) for c in ("v", "n", "tv", "tn")]).first())

    def counted(keys: np.ndarray, told: pa.Table, column: str) -> np.ndarray:
        counts, part = np.zeros(len(keys), np.int64), keys % np.uint64(n_blocks)
        for p, packed in zip(told.column("part").to_pylist(), told.column(column).to_pylist(), strict=True):
            counts[part == p] = unpack(packed)
        return counts

    def tune(block: pa.Table, told: pa.Table) -> pa.Table:
        _, one, two = _tokens(block.column("text"))
        keys, _ = distinct(one, two)
        counts = counted(keys, told, "learned") - counted(keys, told, "tuning")
        bucket, estimates = _mixture(*_estimates(keys, counts, one, two), tn, tv)
        with np.errstate(divide="ignore"):
            steps = np.maximum(np.round(4 * np.log2(estimates[:, :2])), -999).astype(int)
        bins, times = np.unique(np.column_stack((bucket, steps)), axis=0, return_counts=True)
        return pa.table({"bucket": bins[:, 0], "two": bins[:, 1], "one": bins[:, 2], "times": times})

    held = dealt.filter("block % 3 = 1").groupBy("block").cogroup(totals.filter("block % 3 = 1").groupBy("block"))
    bins = held.applyInArrow(tune, "bucket long, two long, one long, times long").groupBy("bucket", "two", "one").agg(F.sum("times"))
    estimate = lambda step: 2.0 ** (step / 4) if step > -999 else 0.0
    weights = learn_weights([(b, estimate(two), estimate(one), k) for b, two, one, k in bins.collect()], tv)

    def score(block: pa.Table, told: pa.Table) -> pa.Table:
        text, one, two = _tokens(block.column("text"))
        keys, _ = distinct(one, two)
        token, pair, context = _estimates(keys, counted(keys, told, "learned"), one, two)
        bucket, estimates = _mixture(token, pair, context, n, v)
        add = lambda values: np.bincount(text, values, block.num_rows)
        rows = block.num_rows
        return pa.table(
            {
                "doc_id": block.column("doc_id"),
                "held_out": np.full(rows, block.column("block")[0].as_py() % 3 == 2),
                "n_tokens": np.bincount(text, minlength=rows),
                "n_known": add(token > 0).astype(np.int64),
                "train_tokens": np.full(rows, n, np.int64),
                "base_score": add(np.log10((token + 1) / (n + v + 1))),
                "score": add(np.log10((weights[bucket] * estimates).sum(axis=1))),
            }
        )

    asked = totals.filter("block >= 0").groupBy("block")
    return dealt.groupBy("block").cogroup(asked).applyInArrow(score, RESULT)
