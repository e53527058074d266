"""The per-document reports of secrets, quality and the source mixture, by value."""

from __future__ import annotations

from hashlib import sha256

from salesledger.llm import credentials, mixing, quality

SCHEMA = "doc_id bigint, text string, source string"
# Made-up texts; the values in them are not real credentials.
ROWS = [
    (1, 'é password: hunter22 and db_pwd = "Xk29dkslQ2"', "a"),
    (2, " ".join(f"word{i}" for i in range(30)), "a"),
    (3, "one two three four five six seven eight " * 4, "b"),
    (4, None, None),
    (5, "", "b"),
]


def _tables(spark, tmp_path) -> str:
    spark.createDataFrame(ROWS, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


def test_secret_report(spark, tmp_path):
    found = {r["doc_id"]: r for r in credentials.secret_spans(spark, _tables(spark, tmp_path)).collect()}
    assert sorted(found) == [1, 2, 3, 4, 5]
    assert (found[1]["n_assign"], found[1]["n_access"], found[1]["n_hex"]) == (1, 0, 0)
    assert found[1]["spans"] == "assign:2:20,literal:35:45"
    assert found[1]["base_sha256"] == sha256(b"assign:2:20").hexdigest()
    assert (found[4]["spans"], found[4]["base_sha256"]) == ("", sha256(b"").hexdigest())


def test_quality_report(spark, tmp_path):
    found = {r["doc_id"]: r for r in quality.document_quality(spark, _tables(spark, tmp_path)).collect()}
    assert {key: (r["n_words"], r["n_repeat_words"], r["base_failed"], r["kept"]) for key, r in found.items()} == {
        1: (7, 0, True, False), 2: (30, 0, False, True), 3: (32, 32, True, False),
        4: (0, 0, True, False), 5: (0, 0, True, False)}


def test_mixture_report(spark, tmp_path):
    found = {r["doc_id"]: r for r in mixing.mixed_source_words(spark, _tables(spark, tmp_path)).collect()}
    assert {key: (r["size"], r["source_size"]) for key, r in found.items()} == {
        1: (7, 37), 2: (30, 37), 3: (32, 32), 4: (0, 0), 5: (0, 32)}
    # 69 words by weights 1 and 2; the source without words gives none.
    assert [round(found[key]["target"], 6) for key in (1, 3, 4)] == [23.0, 46.0, 0.0]
    assert all(r["taken"] <= 3 * r["size"] for r in found.values())
