"""Segmentations and token counts against an exhaustive search, and exact decoding."""

from __future__ import annotations

import os
import random

import pytest

from salesledger.llm.pieces import Pieces, read_model
from salesledger.llm.segmentation import encode_documents, segmentations
from salesledger.llm.token_counts import count_tokens

TEXTS = [None, "", " ", "  two  spaces ", "line\nbreak\n\n", "a\tb\x00c", "▁ literal ▁mark", "emoji 🙂 日本語", "x" * 3000,
         "Hello world", "Hello world", "unbelievable internationalization"]


@pytest.fixture(scope="module")
def model() -> bytes:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return read_model()


def all_scores(pieces: Pieces, text: str) -> list[float]:
    """Scores of every segmentation of a text, best first."""
    ways = [[0.0]]
    for end in range(1, len(text) + 1):
        ways.append([score + pieces.scores[text[start:end]] for start in range(end) if text[start:end] in pieces.scores
                     for score in ways[start]])
    return sorted(ways[-1], reverse=True)


def test_n_best_are_the_best(model):
    pieces = Pieces(model)
    for word in ("", " the", " internation", "alization", "   a", "thndhain", " ouing."):
        expected = all_scores(pieces, word)[:5]
        found = segmentations(pieces, word, 5)
        assert [s for s, _ in found] == pytest.approx(expected)
        assert len({ids for _, ids in found}) == len(found)
        assert all(b"".join(map(pieces.bytes_of.get, ids)).decode() == word for _, ids in found)


def test_text_n_best_follow_from_whole_text_search(spark, model):
    pieces = Pieces(model)
    rng = random.Random(4)
    texts = [" ".join(rng.choice(["the", "ouing", "anea", "of"]) for _ in range(rng.randint(1, 3))) for _ in range(20)]
    rows = encode_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), model, 3).collect()
    for row in rows:
        expected = all_scores(pieces, " " + texts[row["doc_id"]])[:3]
        assert [row["score"], *(n["score"] for n in row["next_best"])] == pytest.approx(expected)
        for other in row["next_best"]:
            ids = list(row["ids"])
            for edit in reversed(other["edits"]):
                ids[edit["at"]:edit["at"] + edit["removed"]] = edit["ids"]
            assert pieces.decode(ids) == texts[row["doc_id"]]


def test_round_trip_and_counts(spark, model):
    df = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(TEXTS)], "doc_id bigint, text string, ids string")
    encoded = {r["doc_id"]: r for r in encode_documents(df, model).collect()}
    counts = {r["doc_id"]: r["n_tokens"] for r in count_tokens(df, model).collect()}
    pieces = Pieces(model)
    for doc, text in enumerate(TEXTS):
        assert encoded[doc]["decodes"] and pieces.decode(encoded[doc]["ids"]) == (text or "")
        assert len(encoded[doc]["ids"]) == counts[doc]


def test_empty_tables(spark, model):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert encode_documents(empty, model).count() == count_tokens(empty, model).count() == 0
