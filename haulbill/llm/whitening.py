"""Whitening of embeddings by spectral divide and conquer.

Whitened vectors have uncorrelated components of variance 1, strongest first. The
components are eigenvectors of the covariance, found by splitting space in two until
single directions remain: the polar factor of the covariance, less a shift, has the
eigenvalues 1 and -1, so it gives the projector onto all directions stronger than the
shift. Polar factors come from the QDWH iteration (dynamically weighted Halley, with
QR decompositions only). Halves that hold no wanted component are left alone.

Entries are put on a grid of 1/1024 first. Sums and products of such whole numbers
are exact, whatever the order in which tasks deliver them, so the covariance is
centred without any rounding and a lost task changes nothing. Each task sends one
matrix, and a few tasks add them up before the driver sees them; all the driver
handles grows with the dimensions, not with the rows. The components are small and
go back to every task.

Vectors that are NULL, or that hold a NULL, a non-finite entry or one beyond
2**20, are dropped, and so are those of another length than most. Repeated rows
count as often as they occur. Directions without variance give no component.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRID, OFFSET = 1024, 100_000
LARGEST = 2.0**20
#: Tasks that add up the matrices of all others.
ADDERS = 16
EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by the QDWH iteration."""
    n = len(a)
    x, low = a / np.abs(a).sum(axis=0).max(), EPS
    for _ in range(20):
        d = np.cbrt(4 * (1 - low**2) / low**4)
        root = np.sqrt(1 + d)
        weight = root + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * root)) / 2
        b = (weight - 1) ** 2 / 4
        c = weight + b - 1
        q = np.linalg.qr(np.vstack((np.sqrt(c) * x, np.eye(n))))[0]
        after = b / c * x + (weight - b / c) / np.sqrt(c) * q[:n] @ q[n:].T
        low = min(1.0, low * (weight + b * low**2) / (1 + c * low**2))
        moved, x = np.linalg.norm(after - x), (after + after.T) / 2
        if 1 - low < 10 * EPS and moved < EPS ** (1 / 3):
            break
    return x


def _halves(a: np.ndarray, shift: float) -> tuple[np.ndarray, int] | None:
    """An orthogonal basis and how many of its first columns span the directions above ``shift``."""
    n = len(a)
    projector = (polar_factor(a - shift * np.eye(n)) + np.eye(n)) / 2
    above = round(float(np.trace(projector)))
    if not 0 < above < n:
        return None
    start = np.random.Generator(np.random.PCG64(n)).standard_normal((n, above))
    for _ in range(2):
        start = projector @ np.linalg.qr(start)[0]
    basis = np.linalg.qr(start, mode="complete")[0]
    return basis, above


def components(a: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` greatest eigenvalues of a symmetric matrix and their unit eigenvectors, as columns."""
    return _split(a, wanted, len(a) * EPS * max(float(np.linalg.norm(a)), np.finfo(float).tiny))


def _split(a: np.ndarray, wanted: int, noise: float) -> tuple[np.ndarray, np.ndarray]:
    n, diagonal = len(a), np.diag(a)
    best = None
    if n > 1 and np.linalg.norm(a - np.diag(diagonal)) > noise:
        centre, spread = float(np.trace(a)) / n, np.sqrt(max(np.linalg.norm(a) ** 2 / n - (np.trace(a) / n) ** 2, 0.0))
        for shift in (float(np.median(diagonal)), centre, centre + spread / 3, centre - spread / 3):
            found = _halves(a, shift)
            if found is not None:
                basis, above = found
                turned = basis.T @ a @ basis
                left = float(np.linalg.norm(turned[:above, above:]))
                if best is None or left < best[0]:
                    best = left, basis, above, turned
                if left <= noise:
                    break
    if best is None:
        order = np.argsort(-diagonal, kind="stable")[:wanted]
        return diagonal[order], np.eye(n)[:, order]
    _, basis, above, turned = best
    turned = (turned + turned.T) / 2
    values, vectors = _split(turned[:above, :above], wanted, noise)
    vectors = basis[:, :above] @ vectors
    if wanted > above:
        more, rest = _split(turned[above:, above:], wanted - above, noise)
        values, vectors = np.concatenate((values, more)), np.hstack((vectors, basis[:, above:] @ rest))
    return values, vectors


def _grid(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of vectors: the places of the usable ones, and their entries as whole numbers."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    entries = pc.cast(column.flatten(), pa.float64()).to_numpy(zero_copy_only=False)
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == length)
        values = entries[starts[rows, None] + np.arange(length)]
        usable = (np.abs(values) < LARGEST).all(axis=1)
        yield rows[usable], np.floor(GRID * values[usable])


def _products(y: np.ndarray) -> np.ndarray:
    """``y.T @ y`` in whole numbers; slices are short enough for sums to be exact in doubles."""
    step = max(1, int(2**53 / max(1.0, float(np.abs(y).max(initial=0))) ** 2))
    if step < 64 and len(y) > 1:
        exact = y.astype(np.int64).astype(object)
        return exact.T @ exact
    parts = (y[i : i + step] for i in range(0, len(y), step))
    return sum(((p.T @ p).astype(np.int64).astype(object) for p in parts), np.zeros((y.shape[1],) * 2, object))


_SUMS = "length long, n long, sums array<decimal(38,0)>, products array<decimal(38,0)>"
_SUM_FIELDS = pa.schema([("length", pa.int64()), ("n", pa.int64()), ("sums", pa.list_(pa.decimal128(38, 0))), ("products", pa.list_(pa.decimal128(38, 0)))])


def _add(parts: Iterator[tuple[int, int, np.ndarray, np.ndarray]]) -> dict[int, tuple[int, np.ndarray, np.ndarray]]:
    total: dict[int, tuple[int, np.ndarray, np.ndarray]] = {}
    for length, *part in parts:
        total[length] = tuple(a + b for a, b in zip(total[length], part, strict=True)) if length in total else tuple(part)
    return total


def _rows(total: dict[int, tuple[int, np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    for length, (n, sums, products) in total.items():
        whole = [[Decimal(int(v)) for v in x.ravel()] for x in (sums, products)]
        yield pa.RecordBatch.from_pydict({"length": [length], "n": [n], "sums": whole[:1], "products": whole[1:]}, schema=_SUM_FIELDS)


def _read(row: dict) -> tuple[int, int, np.ndarray, np.ndarray]:
    length = row["length"]
    sums, products = (np.array([int(v) for v in row[c]], object) for c in ("sums", "products"))
    return length, row["n"], sums, products.reshape(length, length)


@dataclass(frozen=True)
class Whitening:
    """What a fit found: the rows, their exact sums, and the components with their share of the variance."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray

    @property
    def length(self) -> int:
        return len(self.sums)


def fit(vectors: DataFrame, column: str = "embedding", wanted: int = 8) -> Whitening | None:
    """Mean and strongest components of all usable vectors; None without any."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            (y.shape[1], len(y), y.astype(np.int64).sum(axis=0).astype(object), _products(y))
            for batch in batches
            for _, y in _grid(batch.column(0))
            if len(y)
        )
        yield from _rows(_add(parts))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _rows(_add(_read(row) for batch in batches for row in batch.to_pylist()))

    sums = vectors.select(column).mapInArrow(partial, _SUMS).repartition(ADDERS).mapInArrow(add, _SUMS)
    total = _add(_read(row.asDict()) for row in sums.collect())
    if not total:
        return None
    n, sums, products = total[max(total, key=lambda length: (total[length][0], length))]
    covariance = ((n * products - np.outer(sums, sums)) / n**2).astype(float)
    values, found = components(covariance, wanted)
    trace = float(np.trace(covariance))
    some = values > len(sums) * EPS * trace
    return Whitening(n, sums, values[some], found[:, some], values[some] / trace if trace else values[some])


def whiten(vectors: DataFrame, model: Whitening, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """``vec_id``, the exact squared ``deviation`` from the mean (times n squared) and ``whitened`` of each usable vector."""
    mean = (model.sums / model.n).astype(float)
    turn = model.vectors / np.sqrt(model.variances)
    whole = np.array(model.sums, object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, y in _grid(batch.column(1)):
                if y.shape[1] != model.length or not len(y):
                    continue
                if (np.abs(y).max() * model.n + float(np.abs(whole).max())) ** 2 * model.length < 2.0**62:
                    away = (y.astype(np.int64) * model.n - whole.astype(np.int64)) ** 2
                else:
                    away = (y.astype(np.int64).astype(object) * model.n - whole) ** 2
                squares = pa.array([Decimal(int(v)) for v in away.sum(axis=1)], pa.decimal128(38, 0))
                white = (y - mean) @ turn
                lists = pa.array(list(white), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), squares, lists], ["vec_id", "deviation", "whitened"])

    rows = vectors.select(F.col(key).cast("long"), column)
    return rows.mapInArrow(run, "vec_id long, deviation decimal(38,0), whitened array<double>")


def identity_error(white: DataFrame, n: int, size: int) -> float:
    """How far the covariance of ``whitened`` is from the identity: the largest difference of an entry."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            w = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
            w = np.hstack((w, np.ones((len(w), 1))))
            total += w.T @ w
        yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "value": total.ravel()})

    sums = white.select("whitened").mapInArrow(partial, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
    total = np.zeros((size + 1) ** 2)
    for row in sums.collect():
        total[row["place"]] = row["value"]
    total = total.reshape(size + 1, size + 1) / n
    return float(np.abs(total[:size, :size] - np.outer(total[:size, size], total[:size, size]) - np.eye(size)).max())


def whitening_report(vectors: DataFrame, wanted: int = 8) -> DataFrame:
    """One row for each usable vector and component, with the figures of the fit."""
    model = fit(vectors, wanted=wanted)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None or not len(model.variances):
        return vectors.sparkSession.createDataFrame([], schema)
    white = whiten(vectors, model)
    error = identity_error(white, model.n, len(model.variances))
    shares = F.array(*[F.lit(float(v)) for v in model.explained])
    return white.select("vec_id", F.col("deviation").try_cast("long").alias("deviation"), F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
