"""Name match keys and trigrams.

A match key folds accented Latin letters to their base letters and then keeps
only ASCII letters and digits, with case kept. Folding uses one ``translate``
over a table built from Unicode decompositions (every Latin letter whose
canonical decomposition is an ASCII letter plus combining marks), followed by
``replace`` for the letters that fold to two characters.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column, functions as F

# Letters without a Unicode decomposition that still fold to a base letter.
SINGLE_FOLDS = {"ø": "o", "Ø": "O", "ł": "l", "Ł": "L", "đ": "d", "Đ": "D"}
# Letters that fold to two letters.
DOUBLE_FOLDS = {"ß": "ss", "ẞ": "SS", "æ": "ae", "Æ": "AE", "œ": "oe", "Œ": "OE"}

# Latin letter blocks searched for decomposable letters.
_LATIN_BLOCKS = ((0x00C0, 0x024F), (0x1E00, 0x1EFF))


@lru_cache(maxsize=1)
def fold_table() -> tuple[str, str]:
    """(accented letters, base letters) for ``translate``, one to one."""
    src, dst = [], []
    for lo, hi in _LATIN_BLOCKS:
        for cp in range(lo, hi + 1):
            ch = chr(cp)
            parts = unicodedata.normalize("NFD", ch)
            base = parts[0]
            if len(parts) > 1 and base.isascii() and base.isalpha() and all(
                unicodedata.combining(p) for p in parts[1:]
            ):
                src.append(ch)
                dst.append(base)
    for ch, base in SINGLE_FOLDS.items():
        src.append(ch)
        dst.append(base)
    return "".join(src), "".join(dst)


def fold_accents(c: Column) -> Column:
    """Accented Latin letters replaced by their base letters; case kept."""
    src, dst = fold_table()
    out = F.translate(c, src, dst)
    for ch, base in DOUBLE_FOLDS.items():
        out = F.replace(out, F.lit(ch), F.lit(base))
    return out


def strip_key(c: Column) -> Column:
    """Only the ASCII letters and digits of a text, case kept."""
    return F.regexp_replace(c, "[^a-zA-Z0-9]", "")


def match_key(c: Column, fold: bool = True) -> Column:
    """Match key of a typed name (folded) or of a registry name (``fold=False``)."""
    return strip_key(fold_accents(c) if fold else c)


def fold_text(text: str) -> str:
    """Python form of ``fold_accents`` for small helpers and checks."""
    src, dst = fold_table()
    out = text.translate(str.maketrans(src, dst))
    for ch, base in DOUBLE_FOLDS.items():
        out = out.replace(ch, base)
    return out


def grams(key: Column, n: int) -> Column:
    """Distinct substrings of length ``n`` of ``key`` (empty when shorter)."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(key) - F.lit(n - 1), F.lit(1)))
    subs = F.transform(starts, lambda i: F.substring(key, i, n))
    return F.array_distinct(F.filter(subs, lambda g: F.length(g) == n))


def trigrams(text: Column) -> Column:
    """Trigram set of a text: lower-cased words padded with two spaces before and one after."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: F.length(w) > 0)
    padded = F.transform(words, lambda w: F.concat(F.lit("  "), w, F.lit(" ")))
    per_word = F.transform(padded, lambda w: grams(w, 3))
    return F.array_distinct(F.flatten(per_word))
