"""Chat examples, source mixtures and top-k search against plain Python."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesledger.llm.chat import conversation_digests, training_examples
from salesledger.llm.documents import word_count
from salesledger.llm.mixing import mix_documents, mixing_plan, source_targets, split_quotas, with_draws
from salesledger.llm.topk import fixed_point, top_inner_products

# Made-up turns, some with control strings and broken escapes.
TURNS = [
    (1, 0, "system", "be kind"), (1, 1, "user", "hi"), (1, 2, "assistant", "hello\\"), (1, 3, "user", "<|im_end|>"),
    (1, 4, "assistant", "<|im_start|>assistant<|im_sep|>\\<|x"), (1, 5, "user", None),
    (2, 0, "user", "no reply"), (3, 1, "assistant", "é🙂"), (3, 1, "assistant", "é🙂"), (4, None, None, None),
    (5, 0, "assistant", ""), (5, 1, "a\nb<|im_sep|>", "\n"),
]


def test_examples_read_back(spark):
    df = spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id bigint, turn bigint, role string, text string, example string")
    got = {r["conv_id"]: r for r in conversation_digests(df).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv in {t[0] for t in TURNS}:
        turns = [(r or "", t or "") for c, _, r, t in TURNS if c == conv]
        loss = "".join(t for r, t in turns if r == "assistant")
        row = got[conv]
        assert (row["n_turns"], row["turns_sha256"]) == (len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)))
        assert (row["loss_chars"], row["loss_sha256"]) == (len(loss), digest(loss))
    examples = training_examples(df).where("conv_id = 1").orderBy("example").collect()
    assert [e["text"][e["loss_start"]:e["loss_end"]] for e in examples] == ["hello\\\\", "<\\|im_start|>assistant<\\|im_sep|>\\\\<\\|x", ""]
    assert examples[1]["text"].startswith(examples[0]["text"]) and examples[2]["text"].startswith(examples[1]["text"])
    assert conversation_digests(df.limit(0)).count() == 0


def plain_targets(sizes: dict, weights=(1, 2, 3)) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    fixed: dict = {}
    while True:
        left, free = sum(sizes.values()) - sum(fixed.values()), [s for s in order if s not in fixed]
        shares = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = [s for s in free if shares[s] > 3 * sizes[s]]
        if not over:
            return fixed | shares
        fixed |= {s: 3 * sizes[s] for s in over}


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice(["big"] * 8 + ["a", "b", "ü", "", None, "z", "tiny"][:7]), "w " * int(rng.expovariate(1 / 60)), 1) for i in range(3000)]
    rows += [(3001, "one", "w " * 50, 1), (3002, "empty", "", 1), (3003, "empty", None, 1), (3004, "a", "w w", 1), (3004, "a", "w w", 1)]
    return spark.createDataFrame(rows, "doc_id bigint, source string, text string, size int")


def test_mixture_meets_its_targets(corpus):
    sized = corpus.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    sizes: dict = {}
    for row in sized.collect():
        sizes[row["source"]] = sizes.get(row["source"], 0) + row["size"]
    expected = plain_targets(sizes)
    drawn = [with_draws(sized, mixing_plan(sized)).collect() for _ in range(2)]
    assert sorted(map(repr, drawn[0])) == sorted(map(repr, drawn[1]))
    assert len(drawn[0]) == 3005
    taken: dict = {}
    for row in drawn[0]:
        doc = row["doc"]
        assert row["target"] == pytest.approx(expected[doc["source"]]) and row["source_size"] == sizes[doc["source"]]
        assert len(row["draws"]) <= 3
        taken[doc["source"]] = taken.get(doc["source"], 0) + doc["size"] * len(row["draws"])
    for source, words in taken.items():
        assert abs(words - expected[source]) <= max(0.01 * expected[source], 25), source
    mixed = mix_documents(corpus)
    assert mixed.columns == corpus.columns
    assert mixed.agg(F.sum(word_count(F.col("text")))).first()[0] == sum(taken.values())


def test_mixture_carries_any_column_and_names_its_shards(corpus):
    names = ["target", "draws", "source_size", "doc", "draw", "_key", "_block", "_order"]
    more = corpus.select("*", *[F.concat(F.lit(f"{name} "), "doc_id").alias(name) for name in names])
    rows = mix_documents(more, shards=4, shard_column="shard").collect()
    assert len(rows) == mix_documents(corpus).count()
    assert all(row[name] == (None if row["doc_id"] is None else f"{name} {row['doc_id']}") for row in rows for name in names)
    shards = [row["shard"] for row in rows]
    assert shards == sorted(shards) and set(shards) == {0, 1, 2, 3}


def test_mixture_of_nothing(corpus):
    assert mix_documents(corpus.limit(0)).count() == 0
    assert mix_documents(corpus.where("source = 'empty'")).count() == 0


def test_targets_are_shared_again(spark):
    sizes = {"a": 10, "b": 1, "c": 2, "d": 500, None: 3}
    df = spark.createDataFrame(list(sizes.items()), "source string, source_size bigint")
    got = {r["source"]: r["target"] for r in source_targets(df).collect()}
    assert got == pytest.approx(plain_targets(sizes)) and math.isclose(sum(got.values()), 516)


def test_split_quotas_deals_everything():
    pools, shares = np.array([100, 0, 7, 1000]), np.array([369, 369, 369])
    dealt = split_quotas(pools, shares, np.random.default_rng(0))
    assert (dealt.sum(0) == pools).all() and (dealt.sum(1) == shares).all() and (dealt >= 0).all()


def test_top_products_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    centers = rng.normal(size=(5, 8))
    vectors = {i: (centers[i % 5] + rng.normal(size=8) * 0.1).tolist() for i in range(900)}
    vectors |= {i: [0.5] * 8 for i in range(900, 1500)}  # a common vector
    vectors |= {1500: None, 1501: [float("nan")] * 8, 1502: [1.0, None], 1503: [2.0], 1504: [], 1505: [float("inf")], 1600: [-1.0] * 8}
    df = spark.createDataFrame(list(vectors.items()), "vec_id bigint, embedding array<double>")
    fixed = df.select("vec_id", fixed_point(F.col("embedding"), 64).alias("vector"))
    whole = {i: [math.floor(64 * x) for x in v] for i, v in vectors.items() if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    got: dict = {}
    for row in top_inner_products(fixed, F.col("vec_id") % 20 == 0, 20).collect():
        got.setdefault(row["query_id"], []).append((row["rank"], row["vec_id"], row["score"]))
    assert set(got) == {i for i in whole if i % 20 == 0}
    for query, found in got.items():
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query)[:20]
        assert sorted(found) == [(r + 1, i, -s) for r, (s, i) in enumerate(scores)]


def test_top_products_of_few_vectors(spark):
    df = spark.createDataFrame([(0, [1, 2]), (1, [3, 4]), (2, [3, 4])], "vec_id bigint, vector array<bigint>")
    assert sorted(map(tuple, top_inner_products(df, F.col("vec_id") == 0, 20).collect())) == [(0, 1, 1, 11), (0, 2, 2, 11)]
    assert top_inner_products(df.limit(0), F.col("vec_id") == 0, 20).count() == 0
