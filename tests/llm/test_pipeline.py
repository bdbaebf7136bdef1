"""The corpus pipeline over made-up documents: each stage's decision takes effect."""

from __future__ import annotations

import os

import corpus_pipeline
from haulbill.llm import queries, segmentation


def _prose(start: int, n: int = 60) -> str:
    return " ".join(f"{w} item{start * 977 + i * i % 389} went" for i, w in enumerate(["then", "and", "later", "so"] * (n // 4)))


def test_stages_decide_in_turn(spark, tmp_path):
    item = " ".join(f"question{i * 7} asks" for i in range(12))
    texts = {
        1: _prose(1),
        2: _prose(1),  # an exact copy
        3: _prose(1) + " end",  # a near copy
        4: "too short",
        5: f"{_prose(5)} {item} {_prose(6)}",  # holds a benchmark item
        6: f"{_prose(7)} write to jane.roe@example.com today",
        7: None,
        8: _prose(8, 400),
    }
    rows = [(i, t, "en", "made up", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    encoded = corpus_pipeline.run(spark, str(tmp_path)).collect()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        written = segmentation.Model(file.read()).written
    decoded = {(r.doc_id, segmentation.decode(r.piece_ids, written)) for r in encoded}
    assert decoded == {(1, texts[1]), (6, texts[6].replace("jane.roe@example.com", "[EMAIL]")), (8, texts[8])}
    assert all(r.exact for r in encoded) and len(encoded) == 6
    assert [name for name, _ in corpus_pipeline.STAGES][1] == "near duplicates" and queries.encode_documents


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
