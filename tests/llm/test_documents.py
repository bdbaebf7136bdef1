"""Text operators on small made-up rows, against plain Python versions."""

from __future__ import annotations

import hashlib
import json
import math
import os
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from haulbill.llm import (
    decontaminate,
    language_model,
    near_duplicates,
    pii,
    quality,
    queries,
    repeats,
    segmentation,
    sharding,
    token_counts,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = " ".join(f"word{i * i % 97} of" for i in range(60))
NEAR = PROSE.replace("word49 of", "changed of", 1)
PASSAGE = "The quarry opens at six and trucks queue along the north road until the scale house calls them in."
# Made-up rows: copies, near copies, ties, repeated rows, odd white space, long words, and texts without words.
ROWS = [
    (1, PROSE), (2, PROSE), (3, NEAR), (4, PROSE.upper()), (5, None), (6, ""), (7, " \t\n"), (8, "two words"),
    (9, "Two Words 'tis 2nd"), (10, PASSAGE + " " + PROSE[:200]), (11, "x" * 3000), (12, (PASSAGE + "\n") * 9),
    (13, "é ü 漢字 \U0001f600 <|endoftext|> " * 9), (14, "two words"), (14, "two words"), (None, PASSAGE),
]


@pytest.fixture(scope="module")
def docs(spark):
    """The rows, with columns whose names the operators use inside."""
    rows = spark.createDataFrame(ROWS, "doc_id long, text string")
    return rows.withColumns({c: F.lit(1) for c in ("node", "band", "block", "_block", "shard", "shingle", "m", "digest")})


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shingles(text, width):
    words = WORD.findall((text or "").lower())
    width = min(width, len(words))
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if words else set()


def test_near_duplicates_are_the_components_of_similar_sets(docs, empty):
    got = {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs, 4).collect()}
    sets = {i: shingles(t, 4) for i, t in ROWS if i}
    group = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    assert got == {(i, len(sets[i]), group[i], group[i] == i) for i in sets} | {(None, len(shingles(PASSAGE, 4)), None, True)}
    assert near_duplicates.near_duplicates(empty).count() == 0
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([1, 5, 6, 7, 8, 9, 10, 11, 12, 13, None])


def test_shards_are_gapless_and_growth_moves_rows_only_to_the_new_shard(spark, docs, empty):
    ids = spark.range(6_000).select(F.col("id").alias("doc_id"), F.lit("a").alias("text"))
    rows = sharding.shard_documents(ids).collect()
    assert all(r.grown_shard in (r.shard, 24) for r in rows) and any(r.grown_shard == 24 for r in rows)
    counts = Counter(r.shard for r in rows)
    assert len(counts) == 24 and max(counts.values()) < 330 and min(counts.values()) > 180
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in counts.items())
    got = Counter((r.doc_id, r.size, r.text_crc32) for r in sharding.shard_documents(docs).collect())
    assert got == Counter((i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in ROWS)
    assert sharding.shard_documents(empty).count() == 0


@pytest.mark.parametrize("shards", [1, 2, 10, 22, 24, 30])
def test_one_more_shard_takes_rows_only_into_itself(spark, shards):
    ids = spark.range(3_000).select(F.col("id").alias("doc_id"), F.lit("a").alias("text"))
    rows = sharding.shard_documents(ids, shards).collect()
    assert all(r.grown_shard in (r.shard, shards) for r in rows) and any(r.grown_shard == shards for r in rows)
    grown = {r.doc_id: r.shard for r in sharding.shard_documents(ids, shards + 1).collect()}
    assert all(grown[r.doc_id] == r.grown_shard for r in rows)


def test_more_weight_in_a_rack_moves_rows_only_into_its_region(spark):
    def tree(capacity):
        shard = lambda i, c=1.0: sharding.Node(f"s{i}", capacity=c, shard=i)
        racks = [sharding.Node(f"r{i}", (shard(2 * i, capacity if i == 0 else 1.0), shard(2 * i + 1))) for i in range(4)]
        return sharding.Node("all", (sharding.Node("a", tuple(racks[:2])), sharding.Node("b", tuple(racks[2:]))))

    key = F.col("id")
    moved = spark.range(4_000).select(sharding.place(key, tree(1.0)).alias("old"), sharding.place(key, tree(3.0)).alias("new"))
    moves = {(r.old, r.new) for r in moved.filter("old <> new").collect()}
    assert moves and all(new < 4 for _, new in moves) and not any(old == 0 for old, _ in moves)


def test_language_model_counts_and_beats_its_base_on_held_out_text(spark, docs, empty):
    made = spark.range(400).select(
        F.col("id").alias("doc_id"),
        F.concat_ws(" ", F.transform(F.sequence(F.lit(0), F.lit(30)), lambda i: F.concat(F.lit("w"), (F.col("id") + i) % 50))).alias("text"),
    )
    every = docs.select("doc_id", "text").union(made)
    rows = language_model.score_documents(every).collect()
    texts = Counter((r.doc_id, r.text) for r in every.collect())
    split = lambda t: (t or "").encode().lower().split() + [None]
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2
    counts = Counter(w for (i, t), n in texts.items() if not held(i) for w in split(t) * n)
    total, kinds = sum(counts.values()), len(counts)
    base = lambda t: sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in split(t))
    want = Counter((i, held(i), len(split(t)), sum(counts[w] > 0 for w in split(t)), total, round(base(t), 6)) for i, t in texts.elements())
    assert Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in rows) == want
    assert sum(r.score for r in rows if r.held_out) > sum(r.base_score for r in rows if r.held_out) / 2
    assert all(r.score < 0 for r in rows)
    assert language_model.score_documents(empty).count() == 0


def test_short_items_are_found_inside_long_documents(spark, docs, empty):
    items = spark.createDataFrame([(1, PASSAGE), (2, "not in any of these documents at all"), (3, "two words"), (4, None)], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontaminate.leaks(docs, items).collect()}
    assert got == {(10, 1), (12, 1), (None, 1), (8, 3), (14, 3)}
    clean = decontaminate.drop_leaked(docs, items)
    assert clean.columns == docs.columns and clean.count() == len(ROWS) - 6
    assert decontaminate.leaks(empty, items).count() == 0 and decontaminate.leaks(docs, items.limit(0)).count() == 0


def test_every_long_string_stays_where_it_first_occurs(docs, empty):
    got = Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeats.remove_repeats(docs).collect())
    seen, want = set(), Counter()
    for i, text in sorted(ROWS, key=lambda r: (r[0] is None, r[0])):
        data = (text or "").encode()
        gone = set()
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone |= set(range(at, at + 100))
            seen.add(data[at : at + 100])
        kept = bytes(c for at, c in enumerate(data) if at not in gone)
        want[i, len(data), len(gone), sum(at - 1 not in gone for at in gone), hashlib.sha256(kept).hexdigest()] += 1
    assert got == want
    assert repeats.remove_repeats(empty).count() == 0


def test_token_counts_equal_the_library(docs, empty):
    path = tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    size = lambda t: len(library.encode(t or "", add_special_tokens=False).ids)
    got = Counter((r.doc_id, r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.count_tokens(docs, path).collect())
    assert got == Counter((i, len((t or "").encode()), size(t), size(t) > 512) for i, t in ROWS)
    assert token_counts.count_tokens(empty, path).count() == 0


def test_personal_data_is_confirmed_and_redacted(spark, empty):
    # Made-up contact data; the card and account numbers are well-known test values.
    text = ("Mail a@b.com_x@y.org, call +1 (555) 123-4567, card 4111 1111 1111 1111 not 4111 1111 1111 1112, host 10.0.0.1 "
            "not 10.0.0.999; iban GB82 WEST 1234 5698 7654 32; ssn 123-45-6789, part 123-45-6789 \x01")
    rows = spark.createDataFrame([(1, text), (2, None), (3, "9" * 20_000), (4, "a." * 20_000)], "doc_id long, text string")
    got = {r.doc_id: r for r in pii.find_personal_data(rows).collect()}
    one = got[1]
    assert (one.n_email, one.n_ip, one.n_card, one.n_phone) == (2, 1, 1, 1)
    found = [s.split(":") for s in one.spans.split(",")]
    said = [(k, text[int(a) : int(b)]) for k, a, b in found]
    assert said == [("email", "a@b.com"), ("email", "_x@y.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"),
                    ("phone", "+1 (555) 123-4567"), ("iban", "GB82 WEST 1234 5698 7654 32"), ("ssn", "123-45-6789"), ("ssn", "123-45-6789")]
    assert one.base_sha256 == hashlib.sha256(",".join(one.spans.split(",")[:5]).encode()).hexdigest()
    assert len(one.scores) == len(found) and all(got[i].spans == "" for i in (2, 3, 4))
    clean = {r.doc_id: r.text for r in pii.redact_documents(rows).collect()}
    assert clean[1].startswith("Mail [EMAIL][EMAIL], call [PHONE], card [CARD] not 4111") and clean[1].endswith("\x01")
    assert clean[2] is None and clean[3] == "9" * 20_000
    assert pii.find_personal_data(empty).count() == 0


def test_segmentations_are_distinct_exact_and_repeatable(docs, empty):
    path = tokenizer("piece_bpe_32k.model")
    rows = segmentation.segmentation_report(docs, path).collect()
    assert all(r.exact and r.log_prob <= 0 and r.log_inclusion <= 0 for r in rows)
    by_doc = Counter((r.doc_id, r.ids_sha256) for r in rows if r.doc_id != 14)
    assert set(by_doc.values()) == {1} and {r.doc_id for r in rows if r.sample == 2} >= {1, 2, 3, 4, 8, 9, 10, 12, 13}
    again = segmentation.segmentation_report(docs.repartition(5), path).collect()
    assert Counter(map(str, rows)) == Counter(map(str, again))
    assert segmentation.segmentation_report(empty, path).count() == 0


def test_quality_measures_and_verdicts(docs, empty):
    for r in quality.quality_report(docs.filter("doc_id <> 14")).collect():
        text = dict(ROWS)[r.doc_id] or ""
        words = WORD.findall(text)
        grams = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        again = {i + j for i in range(len(words) - 4) if grams[tuple(words[i : i + 5])] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(words) < 10 or 5 * len(again) > len(words))
        assert not (r.kept and r.base_failed)
    good = quality.keep_good(docs)
    assert good.columns == docs.columns and {r.doc_id for r in good.collect()} >= {10, None}
    assert quality.quality_report(empty).count() == 0


def test_a_short_line_that_comes_twice_does_not_reject_a_long_text(spark):
    # Made-up texts: the second consists of one short line over and over.
    prose = " ".join(f"load{i} left" for i in range(60))
    rows = [(1, f"Haul notes\n{prose}\nHaul notes"), (2, "\n".join(["Haul notes"] * 9 + [prose[:60]]))]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    broken = {r.doc_id: r.broken for r in texts.select("doc_id", quality.RULES["repeated_lines"](F.col("text")).alias("broken")).collect()}
    assert broken == {1: False, 2: True}
    assert [r.doc_id for r in quality.keep_good(texts).collect()] == [1]
    assert {r.doc_id: r.kept for r in quality.quality_report(texts).collect()} == {1: True, 2: False}


def test_accounts_are_found_whatever_follows_them(spark):
    # Well-known example accounts in made-up sentences.
    accounts = ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32", "NO93 8601 1117 947", "FR1420041010050500013M02606"]
    texts = [f"{a}{after}" for a in accounts for after in (" BIC: COBADEFF", " 2500 EUR", " " + accounts[0], ".", "")]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in pii.find_personal_data(rows).collect():
        account = accounts[r.doc_id // 5]
        want = [f"iban:0:{len(account)}"] + [f"iban:{len(account) + 1}:{len(account) + 23}"] * (r.doc_id % 5 == 2)
        assert [s for s in r.spans.split(",") if s.startswith("iban")] == want
    clean = {r.doc_id: r.text for r in pii.redact_documents(rows.filter("doc_id < 3")).collect()}
    assert clean == {0: "[IBAN] BIC: COBADEFF", 1: "[IBAN] 2500 EUR", 2: "[IBAN] [IBAN]"}


def test_context_reaches_across_earlier_matches(spark):
    # Made-up numbers. The last one stands too far from the word that gives the context.
    text = "ssn 123-45-6789, 987-65-4321,555-44-3333; " + "x" * 20 + " 222-33-4444"
    rows = spark.createDataFrame([(1, text), (2, "987-65-4321, 123-45-6789")], "doc_id long, text string")
    got = {r.doc_id: r.spans for r in pii.find_personal_data(rows).collect()}
    assert got == {1: "ssn:4:15,ssn:17:28,ssn:29:40", 2: ""}
    clean = {r.doc_id: r.text for r in pii.redact_documents(rows).collect()}
    assert clean == {1: "ssn [SSN], [SSN],[SSN]; " + "x" * 20 + " 222-33-4444", 2: "987-65-4321, 123-45-6789"}


def test_encoding_gives_several_weighted_samples(docs):
    rows = queries.encode_documents(docs.filter("doc_id in (1, 10)")).collect()
    assert sorted((r.doc_id, r.sample) for r in rows) == [(1, 1), (1, 2), (10, 1), (10, 2)]
    assert len({r.piece_ids for r in rows}) == 4 and all(r.exact and r.log_inclusion <= 0 for r in rows)


def test_items_of_one_to_four_words_are_found(spark):
    texts = spark.createDataFrame([(1, "the scale house opens at six"), (2, "The house scale"), (3, "Scale"), (4, None)], "doc_id long, text string")
    items = spark.createDataFrame(
        [(1, "scale"), (2, "Scale house"), (3, "the scale house"), (4, "house opens at six"), (5, "opens at seven"), (6, "")], "item_id long, text string"
    )
    got = sorted((r.doc_id, r.item_id, r.n_item_shingles, r.n_shared) for r in decontaminate.leaks(texts, items).collect())
    assert got == [(1, 1, 1, 1), (1, 2, 1, 1), (1, 3, 1, 1), (1, 4, 1, 1), (2, 1, 1, 1), (3, 1, 1, 1)]


def test_control_and_noncharacters_survive_redaction(spark):
    # Made-up address between characters that redaction uses itself.
    texts = ["\x01\ufdd0 mail a@b.cc \x01", "\ufdd0 a@b.cc \ufdd1", "\x01\ufdd0\ufdd1 no address", "\x01"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in pii.redact_documents(rows).collect()}
    assert got == {i: t.replace("a@b.cc", "[EMAIL]") for i, t in enumerate(texts)}


def test_tokenizers_that_cut_texts_otherwise_are_refused():
    with open(tokenizer("byte_bpe_50k.json"), encoding="utf-8") as file:
        told = json.load(file)
    token_counts.check_definition(json.dumps(told))
    for change in ({"normalizer": {"type": "NFC"}}, {"pre_tokenizer": {"type": "Whitespace"}}, {"pre_tokenizer": None}):
        with pytest.raises(ValueError):
            token_counts.check_definition(json.dumps(told | change))
