"""Near duplicates against a comparison of all pairs."""

from __future__ import annotations

import random
import re

from salesledger.llm.components import connected_components
from salesledger.llm.near_duplicates import drop_near_duplicates, near_duplicates


def brute_force(docs: dict[int, str | None], width: int) -> dict[int, tuple[int, int]]:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for doc, text in docs.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
        sets[doc] = {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    group = {doc: doc for doc in docs}
    for a in sorted(docs):
        for b in sorted(docs):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = sorted((group[a], group[b]))[::-1]
                group = {d: new if g == old else g for d, g in group.items()}
    return {doc: (len(sets[doc]), group[doc]) for doc in docs}


def made_up_documents() -> dict[int, str | None]:
    rng = random.Random(8)
    words = [f"w{i}" for i in range(400)] + ["Ä", "the", "The"]
    text = lambda n: [rng.choice(words) for _ in range(n)]
    docs: dict[int, str | None] = {0: None, 1: "", 2: " \n", 3: "one", 4: "ONE", 5: "one two", 6: "Ä", 7: "ä"}
    for base in range(12):
        original = text(rng.choice([30, 80, 200]))
        for _ in range(rng.randint(1, 12)):
            copy = list(original)
            for _ in range(rng.randint(0, len(copy) // 14)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            docs[len(docs)] = " ".join(copy)
            if rng.random() < 0.3:
                original = copy  # chains of copies of copies
    order = list(docs.values())
    rng.shuffle(order)
    return dict(enumerate(order))


def test_same_groups_as_all_pairs(spark):
    docs = made_up_documents()
    df = spark.createDataFrame([(d, t, 0) for d, t in docs.items()], "doc_id bigint, text string, size int")
    for width in (2, 5):
        expected = brute_force(docs, width)
        got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(df, width).collect()}
        assert got == expected
    kept = sorted(r["doc_id"] for r in drop_near_duplicates(df).collect())
    assert kept == sorted(d for d, (_, g) in expected.items() if d == g)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 102), (102, 101), (7, 7)]
    got = dict(connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100, 102: 100}
