"""Personal data: regular expressions propose spans, checksums confirm them, context words adjust the score.

Six kinds are searched, each from left to right without overlaps: e-mail
addresses, IPv4 addresses, payment cards (Luhn), phone numbers, bank accounts
(IBAN, mod-97) and social security numbers. A match that fails its check is
dropped. The score starts at 0.5; a passed checksum adds 0.4 and a context word
in the 40 characters before the span adds 0.3, also if other matches stand
between them, as in a list. Bank accounts and social security numbers count from
a score of 0.8 on, so the latter need a context word.

Each pattern starts only where a match can start and never gives characters
back, so the time is linear in the text even for long runs of digits or letters.
NULL and empty texts hold no spans.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbill.llm.text import bind

#: Set around matches before the text is split at them.
MARK = "\x01"
#: Noncharacters, which no text should hold. Where a text holds the mark, the first one that it lacks takes its place meanwhile.
SPARES = [chr(c) for c in range(0xFDD0, 0xFDF0)]
CONTEXT_CHARS = 40
CHUNK = 512
#: Characters of an IBAN without spaces, by country code.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """True if a string of digits has a right Luhn check digit."""

    def add(total: Column, i: Column) -> Column:
        d = F.substr(digits, -i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + F.when(d > 9, d - 9).otherwise(d)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def mod97(account: Column) -> Column:
    """True if an IBAN without spaces has right check digits."""
    turned = F.concat(F.substr(account, F.lit(5)), F.substring(account, 1, 4))

    def add(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code <= 57, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.aggregate(F.filter(F.split(turned, ""), lambda c: c != ""), F.lit(0), add) == 1


#: An account ends where its country's length is reached, whatever words or numbers follow.
_ACCOUNT = "|".join(
    rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}" for length, codes in IBAN_LENGTHS.items()
)
_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


@dataclass(frozen=True)
class Kind:
    """What one kind of personal data looks like. ``check`` gets the match."""

    name: str
    pattern: str
    context: str
    check: Callable[[Column], Column] | None = None
    checksum: bool = False
    min_score: float = 0.0


KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "mail|contact|write",
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        r"\bip\b|address|server|host",
        lambda v: v.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"),
    ),
    Kind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        "card|visa|credit|paid",
        lambda v: bind(_digits(v), lambda d: F.length(d).between(13, 19) & luhn(d)),
        checksum=True,
    ),
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        "phone|call|mobile|tel",
        lambda v: F.length(_digits(v)).between(9, 15),
    ),
    Kind(
        "iban",
        rf"(?<![A-Za-z0-9])(?:{_ACCOUNT})(?![A-Za-z0-9])",
        "iban|account|bank",
        lambda v: mod97(F.replace(v, F.lit(" "), F.lit(""))),
        checksum=True,
        min_score=0.8,
    ),
    Kind(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        r"\bssn\b|social security",
        min_score=0.8,
    ),
)
#: The kinds that count whatever their score.
BASE_KINDS = tuple(k.name for k in KINDS if not k.min_score)


def _spare(text: Column) -> Column:
    """The first spare character that the text lacks; the last one if it lacks none."""
    free = F.filter(F.array(*map(F.lit, SPARES)), lambda c: ~F.contains(text, c))
    return F.coalesce(F.get(free, F.lit(0)), F.lit(SPARES[-1]))


def _pieces(text: Column, kind: Kind) -> Column:
    """The text cut at the matches: matches stand at the odd positions."""
    free = F.when(F.contains(text, F.lit(MARK)), F.replace(text, F.lit(MARK), _spare(text))).otherwise(text)
    return F.split(F.regexp_replace(free, kind.pattern, f"{MARK}$0{MARK}"), MARK)


def _tail(text: Column) -> Column:
    return F.substring(text, -CONTEXT_CHARS, CONTEXT_CHARS)


def _before(tails: Column, i: Column) -> Column:
    """The text before piece ``i``, as far as context counts, from the tails of all pieces.

    A match has two characters at least, so ``CONTEXT_CHARS`` pieces always reach far enough.
    """
    first = F.greatest(i - CONTEXT_CHARS + 1, F.lit(1))
    return _tail(F.array_join(F.slice(tails, first, F.least(i, F.lit(CONTEXT_CHARS))), ""))


def _score(kind: Kind, before: Column) -> Column:
    near = F.lower(before).rlike(kind.context)
    return F.lit(0.9 if kind.checksum else 0.5) + F.when(near, 0.3).otherwise(0.0)


def _holds(kind: Kind, value: Column, before: Column) -> Column:
    """Whether a match counts."""
    checked = kind.check(value) if kind.check else F.lit(True)
    return checked & (_score(kind, before) >= kind.min_score) if kind.min_score else checked


def _starts(lengths: Column) -> Column:
    """Running sums of all lengths before each one, by way of sums over chunks."""
    zero = F.lit(0)
    add = lambda a, x: a + x
    chunks = F.transform(
        F.sequence(zero, F.floor(F.size(lengths) / CHUNK).cast("int")),
        lambda c: F.aggregate(F.slice(lengths, c * CHUNK + 1, F.lit(CHUNK)), zero, add),
    )

    def before(sums: Column) -> Column:
        def at(_: Column, i: Column) -> Column:
            chunk = F.floor(i / CHUNK).cast("int")
            return F.aggregate(F.slice(sums, F.lit(1), chunk), zero, add) + F.aggregate(
                F.slice(lengths, chunk * CHUNK + 1, i % CHUNK), zero, add
            )

        return F.transform(lengths, at)

    return bind(chunks, before)


def spans(text: Column, kind: Kind) -> Column:
    """Array of (start, end, score) of one kind, in code points, the end exclusive."""

    def found(pieces: Column) -> Column:
        def listed(starts: Column, tails: Column) -> Column:
            one = lambda i: F.when(
                _holds(kind, F.get(pieces, i), _before(tails, i)),
                F.struct(
                    F.get(starts, i).alias("start"),
                    (F.get(starts, i) + F.length(F.get(pieces, i))).alias("end"),
                    _score(kind, _before(tails, i)).alias("score"),
                ),
            )
            return F.filter(F.transform(F.sequence(F.lit(1), F.size(pieces) - 2, F.lit(2)), one), lambda s: s.isNotNull())

        none = F.array().cast("array<struct<start:int,end:int,score:double>>")
        starts = bind(F.transform(pieces, F.length), _starts)
        return F.when(F.size(pieces) < 3, none).otherwise(
            bind(F.transform(pieces, _tail), lambda tails: bind(starts, lambda s: listed(s, tails)))
        )

    return bind(_pieces(text, kind), found)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every document.

    ``n_*`` count the four basic kinds and ``base_sha256`` digests their spans as
    ``kind:start:end``, by kind and start, joined by commas. ``spans`` lists the
    spans of all kinds in that form and ``scores`` their scores in the same order.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.select("doc_id", *[spans(text, k).alias(k.name) for k in KINDS])
    return found.select(
        "doc_id",
        *[F.size(k).cast("long").alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(F.array_join(F.concat(*map(_listed, BASE_KINDS)), ","), 256).alias("base_sha256"),
        F.array_join(F.concat(*[_listed(k.name) for k in KINDS]), ",").alias("spans"),
        F.concat(*[F.col(k.name)["score"] for k in KINDS]).alias("scores"),
    )


def _redactor(kind: Kind) -> Callable[[Column], Column]:
    """What replaces the spans of one kind in a text."""

    def hide(pieces: Column) -> Column:
        def hidden(tails: Column) -> Column:
            counts = lambda p, i: (i % 2 == 1) & _holds(kind, p, _before(tails, i))
            return F.transform(pieces, lambda p, i: F.when(counts(p, i), F.lit(f"[{kind.name.upper()}]")).otherwise(p))

        return bind(F.transform(pieces, _tail), hidden)

    def replaced(text: Column) -> Column:
        joined = F.array_join(bind(_pieces(text, kind), hide), "")
        return F.when(F.contains(text, F.lit(MARK)), F.replace(joined, _spare(text), F.lit(MARK))).otherwise(joined)

    return replaced


def _listed(kind: str) -> Column:
    """Spans as ``kind:start:end``."""
    return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))


def redact(text: Column) -> Column:
    """The text with each span of personal data replaced by its kind, such as ``[EMAIL]``; NULL stays NULL."""
    for kind in KINDS:
        text = bind(text, _redactor(kind))
    return text


def redact_documents(docs: DataFrame) -> DataFrame:
    """All documents and columns, with personal data in ``text`` replaced."""
    return docs.withColumn("text", redact(F.col("text")))
