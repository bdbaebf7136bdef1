"""Token counts of a byte-level BPE tokenizer, by way of pre-token lengths.

Byte-level BPE cuts a text into pre-tokens and encodes each on its own, so a
text's count is the sum over its pre-tokens. Few pre-tokens make up most of any
corpus. Their lengths stand in a compact table that goes to every task; what the
table lacks is encoded by the tokenizer and remembered in the worker. No
pre-token is ever shuffled. The table is built from a bounded sample and only
saves time: the counts don't depend on what it holds.

Texts that hold one of the tokenizer's special strings, or a character that
only recent Unicode tables know, are encoded whole by the tokenizer. NULL and empty texts have no
tokens.
"""

from __future__ import annotations

import json
import unicodedata
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: How byte-level BPE cuts a text into pre-tokens.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: The printable characters that stand for bytes in the vocabulary: most bytes for themselves, the rest from U+0100 on.
_PLAIN = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_CHARS = {b: 0x100 + i for i, b in enumerate(sorted({*range(256)} - {*_PLAIN}))}
SAMPLE_ROWS = 2_000
TABLE_SIZE = 20_000
CACHE_SIZE = 500_000
LIMIT = 512


class Lengths(dict):
    """Token counts by pre-token; what is missing is encoded and remembered."""

    def __init__(self, tokenizer: Tokenizer, known: dict[str, int]) -> None:
        super().__init__(known)
        self.pieces, self.known = tokenizer.model.tokenize, known

    def __missing__(self, pre_token: str) -> int:
        n = len(self.pieces(pre_token.encode().decode("latin-1").translate(BYTE_CHARS)))
        if len(pre_token) < 64:
            if len(self) >= CACHE_SIZE:
                self.clear()
                self.update(self.known)
            self[pre_token] = n
        return n


def check_definition(definition: str) -> None:
    """Raise an error unless the tokenizer cuts texts as ``PRE_TOKEN`` does."""
    told = json.loads(definition)
    cut = told["pre_tokenizer"] or {}
    plain = cut.get("type") == "ByteLevel" and cut.get("use_regex", True) and not cut.get("add_prefix_space", True)
    if told["model"].get("type", "BPE") != "BPE" or told["normalizer"] or not plain:
        raise ValueError("only byte-level BPE with its default pattern, no normalizer and no prefix space can be counted")


def load(definition: str) -> Tokenizer:
    """The tokenizer of a JSON definition, without truncation or padding."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class Recent(dict):
    """Whether Python's Unicode table lacks a character, so that newer tables may not agree on it; looked up once."""

    def __missing__(self, char: str) -> bool:
        self[char] = unicodedata.category(char) == "Cn"
        return self[char]


def counter(definition: str, known: dict[str, int]):
    """A function from a text to its number of tokens."""
    tokenizer = load(definition)
    recent = Recent().__getitem__
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    lengths = Lengths(tokenizer, known).__getitem__

    def count(text: str | None) -> int:
        if not text:
            return 0
        if any(s in text for s in special) or not text.isascii() and any(map(recent, set(text))):
            return len(tokenizer.encode(text, add_special_tokens=False).ids)
        return sum(map(lengths, PRE_TOKEN.findall(text)))

    return count


def frequent_lengths(docs: DataFrame, definition: str) -> dict[str, int]:
    """Token counts of the pre-tokens most frequent in about ``SAMPLE_ROWS`` rows.

    Every task tallies its part of the sample; together the tallies hold no more than the sample's pre-tokens.
    """
    share = min(1.0, SAMPLE_ROWS / max(1, docs.count()))

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen.update(PRE_TOKEN.findall(text or ""))
        top = seen.most_common(TABLE_SIZE)
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], ["p", "n"])

    tallies = docs.select("text").sample(share, seed=11).mapInArrow(tally, "p string, n long").toArrow()
    total = tallies.group_by("p").aggregate([("n", "sum")]).sort_by([("n_sum", "descending"), ("p", "ascending")])
    lengths = Lengths(load(definition), {})
    return {p: lengths[p] for p in total.column("p")[:TABLE_SIZE].to_pylist()}


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = LIMIT) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` of every document.

    ``tokenizer_path`` is read here and its content sent to the workers.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    check_definition(definition)
    shared = docs.sparkSession.sparkContext.broadcast((definition, frequent_lengths(docs, definition)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_tokens = counter(*shared.value)
        for batch in batches:
            counts = np.fromiter(map(n_tokens, batch.column("text").to_pylist()), np.int64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts)], ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col("text"), F.lit(""))
    told = docs.select(F.col("doc_id").cast("long"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    counted = told.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
