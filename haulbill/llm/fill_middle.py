"""Fill-in-the-middle examples: texts with their middle moved to the end.

A text is cut at two places into prefix, middle and suffix, each part gets a
sentinel in front, and a model then learns to write the middle last. The order is
prefix, suffix, middle (``psm``) or suffix, prefix, middle (``spm``); some texts
stay ``plain``.

The work happens in one buffer a text. The sentinels are inserted at the cuts, and
two neighbouring blocks change places by three reversals: each block, then both
together. The same rotation undoes it, so ``restore`` gives the exact text again.

Cuts and forms follow from a hash of the row's id, so a repeated task and repeated
rows give the same examples. Texts that hold a sentinel stay plain, as do empty
ones; NULL counts as empty. A row without an id draws as if its id were empty text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARK = len(PREFIX)
#: Rows handed on at a time.
SLICE = 256


def rotate(data: bytearray, start: int, cut: int, end: int) -> None:
    """Let ``data[start:cut]`` and ``data[cut:end]`` change places."""
    for a, b in ((start, cut), (cut, end), (start, end)):
        data[a:b] = data[a:b][::-1]


def rearrange(text: str, draws: tuple[int, ...], plain: int, spm: int) -> tuple[str, int | None, int | None, bytes]:
    """Form, characters of prefix and middle, and the example that ``draws`` make of a text."""
    data = bytearray(text.encode())
    if not text or draws[2] % 100 >= 100 - plain or any(mark in data for mark in (PREFIX, SUFFIX, MIDDLE)):
        return "plain", None, None, bytes(data)
    first, second = sorted(draw % (len(text) + 1) for draw in draws[:2])
    before = len(text[:first].encode())
    after = before + len(text[first:second].encode())
    data[after:after] = SUFFIX
    data[before:before] = MIDDLE
    data[0:0] = PREFIX
    middle, suffix = before + MARK, after + 2 * MARK
    form = "spm" if draws[3] % 100 < spm else "psm"
    rotate(data, 0 if form == "spm" else middle, suffix, len(data))
    return form, first, second - first, bytes(data)


def original(example: bytes, form: str) -> bytes:
    """The text that an example was made from."""
    if form == "plain":
        return example
    data = bytearray(example)
    if form == "spm":
        cut = data.index(PREFIX)
        rotate(data, 0, cut, len(data))
        middle, suffix = data.index(MIDDLE), len(data) - cut
    else:
        middle = data.index(SUFFIX)
        cut = data.index(MIDDLE, middle)
        rotate(data, middle, cut, len(data))
        suffix = middle + len(data) - cut
    for at in (suffix, middle, 0):
        del data[at : at + MARK]
    return bytes(data)


def _draws(key: int | None) -> tuple[int, ...]:
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).digest()
    return tuple(int.from_bytes(digest[i : i + 4]) for i in range(0, 16, 4))


def fill_in_middle(docs: DataFrame, plain: int = 10, spm: int = 20) -> DataFrame:
    """An example of each document: ``doc_id``, ``n`` characters, ``form``, ``prefix_chars``, ``middle_chars``, ``example``.

    ``plain`` percent of the texts stay as they are; ``spm`` percent of the others
    put the suffix first. The two counts are NULL for plain texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                texts = [t or "" for t in part.column(1).to_pylist()]
                made = [rearrange(t, _draws(k), plain, spm) for k, t in zip(part.column(0).to_pylist(), texts, strict=True)]
                form, prefix, middle, example = zip(*made, strict=True)
                columns = [part.column(0), pa.array(map(len, texts), pa.int64()), pa.array(form, pa.string())]
                columns += [pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()), pa.array(example, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "form", "prefix_chars", "middle_chars", "example"])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, example string")


def restore(examples: DataFrame) -> DataFrame:
    """Add ``restored``, the text before the transformation, from ``example`` and ``form`` alone."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                made = part.column("example").cast(pa.binary()).to_pylist()
                texts = map(original, made, part.column("form").to_pylist())
                yield part.append_column("restored", pa.array(texts, pa.binary()).cast(pa.string()))

    kept = examples.drop("restored")
    return kept.mapInArrow(run, T.StructType([*kept.schema, T.StructField("restored", T.StringType())]))


def fill_in_middle_report(docs: DataFrame) -> DataFrame:
    """Every document's example and its restored text, as digests."""
    return restore(fill_in_middle(docs)).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("example", 256).alias("output_sha256"),
        F.sha2("restored", 256).alias("restored_sha256"),
    )
