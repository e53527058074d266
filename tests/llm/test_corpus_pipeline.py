"""The corpus pipeline as a whole, on made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline


def test_pipeline_keeps_clean_documents_only(spark, tmp_path):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(2000)]
    texts = {i: " ".join(rng.choices(words, k=60)) for i in range(40)}
    # Made-up faults: a copy, a near copy, a text without enough words, an empty and a missing one.
    texts |= {100: texts[3], 101: texts[4] + " more", 102: "too short", 103: "", 104: None}
    rows = [(i, text, "en", "web", len(text or "")) for i, text in texts.items()]
    (spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
     .write.parquet(f"{tmp_path}/documents.parquet"))
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for (_, stage), kept in zip(corpus_pipeline.STAGES, (42, 40, 40)):
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == list(corpus_pipeline.COLUMNS) and docs.count() == kept
    encoded = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in encoded} <= set(range(40)) and len(encoded) >= 30
    assert all(r["ids"] and r["decodes"] for r in encoded)
