"""Quality rules as a short-circuit cascade.

Each rule says when a text is rejected. The cascade first runs every rule alone
over a small sample, which gives the share it rejects and the time it takes, and
then tries the rules in order of rejections per second. A text leaves at the
first rule that rejects it, so later and dearer rules see fewer texts. The order
changes the cost only: a text is kept if no rule rejects it.

NULL and empty texts have no words and are rejected. Repeated rows are judged
alike, an empty table gives an empty result, and other columns pass through.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbill.llm.text import bind, window_hashes, words

WINDOW = 5
MIN_WORDS = 10
SAMPLE_ROWS = 2_000


def word_chars(text: Column) -> Column:
    """Code points inside words."""
    return F.length(F.array_join(words(text), "")).cast("long")


def symbols(text: Column) -> Column:
    """Characters that markup and broken tables leave behind."""
    return F.coalesce(F.regexp_count(text, F.lit("[#*$%&|<>]")), F.lit(0)).cast("long")


def _lines(text: Column) -> Column:
    """Lines with a word."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    return bind(_lines(text), lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def _made_of_repeats(lines: Column) -> Column:
    """More than 30 % of the characters are in lines that equal an earlier line.

    Lines count by their length, so a short line that comes twice doesn't weigh against a long text.
    """
    chars = lambda x: F.length(F.array_join(x, ""))
    return 10 * (chars(lines) - chars(F.array_distinct(lines))) > 3 * chars(lines)


def repeated_words(text: Column) -> Column:
    """Words inside windows of five words that the text holds twice or more, the first included."""
    return bind(words(text), _repeated).cast("long")


def _repeated(words_: Column) -> Column:
    """As :func:`repeated_words`, for an array of words."""

    def covered(starts: Column) -> Column:
        step = lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - at, F.lit(WINDOW)))
        return F.aggregate(F.transform(starts, step), F.lit(0), lambda a, x: a + x)

    def twins(sorted_: Column) -> Column:
        same = lambda x, i: (x["h"] == F.get(sorted_, i - 1)["h"]) | (x["h"] == F.get(sorted_, i + 1)["h"])
        return F.sort_array(F.transform(F.filter(sorted_, same), lambda x: x["at"]))

    def count(hashes: Column) -> Column:
        marked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            bind(bind(marked, twins), covered)
        )

    return bind(window_hashes(words_, WINDOW), count)


def _shouted(text: Column) -> Column:
    """More than half of the letters are capitals."""
    return 2 * F.regexp_count(text, F.lit(r"\p{Lu}")) > F.regexp_count(text, F.lit(r"\p{L}"))


#: When a text is rejected, by the name of the rule.
RULES: dict[str, Callable[[Column], Column]] = {
    "few_words": lambda t: F.size(words(t)) < MIN_WORDS,
    "repeated_words": lambda t: bind(words(t), lambda w: 100 * _repeated(w) > 20 * F.size(w)),
    "symbols": lambda t: 5 * symbols(t) > F.size(words(t)),
    "repeated_lines": lambda t: bind(_lines(t), _made_of_repeats),
    "long_words": lambda t: word_chars(t) > 15 * F.size(words(t)),
    "shouted": _shouted,
}


def cascade_order(docs: DataFrame, rules: dict[str, Callable[[Column], Column]] = RULES, text: str = "text") -> list[str]:
    """Rule names, most rejections per second first, measured on about ``SAMPLE_ROWS`` rows."""
    share = min(1.0, SAMPLE_ROWS / max(1, docs.count()))
    sample = docs.select(F.col(text).alias("text")).sample(share, seed=7).persist()
    try:
        sample.count()
        gain = {}
        for name, rule in rules.items():
            began = time.perf_counter()
            rejected = sample.filter(F.coalesce(rule(F.col("text")), F.lit(True))).count()
            gain[name] = rejected / (time.perf_counter() - began)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda name: -gain[name])


def passes(text: Column, order: list[str], rules: dict[str, Callable[[Column], Column]] = RULES) -> Column:
    """True if no rule rejects the text; rules after the first that does aren't evaluated."""
    verdict = F.when(text.isNull(), F.lit(False))
    for name in order:
        verdict = verdict.when(rules[name](text), F.lit(False))
    return verdict.otherwise(F.lit(True))


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows whose text passes every rule."""
    return docs.filter(passes(F.col(text), cascade_order(docs, text=text)))


def quality_report(docs: DataFrame) -> DataFrame:
    """Each document's measures, whether it fails the two basic rules, and the verdict of the cascade.

    The basic rules are part of the cascade; here they are read off the measures,
    and the remaining rules run only on documents that pass them.
    """
    rest = {k: v for k, v in RULES.items() if k not in ("few_words", "repeated_words")}
    order = cascade_order(docs, rest)
    text = F.coalesce(F.col("text"), F.lit(""))
    counted = bind(
        words(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeated(w).cast("long").alias("n_repeat_words"),
        ),
    )
    failed = (F.col("m.n_words") < MIN_WORDS) | (100 * F.col("m.n_repeat_words") > 20 * F.col("m.n_words"))
    return (
        docs.select("doc_id", text.alias("text"), counted.alias("m"))
        .select(
            "doc_id",
            "m.n_words",
            "m.word_chars",
            symbols(F.col("text")).alias("n_symbols"),
            repeated_lines(F.col("text")).alias("n_dup_lines"),
            "m.n_repeat_words",
            failed.alias("base_failed"),
            F.when(failed, F.lit(False)).otherwise(passes(F.col("text"), order, rest)).alias("kept"),
        )
    )
