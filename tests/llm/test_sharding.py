"""Shards of nearly equal bytes, counted one by one."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

from salesledger.llm.sharding import shard_documents, shards_for

SCHEMA = "doc_id bigint, text string, lang string, source string, score double, shard string, slot string"


def made_up_documents(count: int) -> list[tuple]:
    rng = random.Random(3)
    rows = []
    for doc in range(count):
        text = rng.choice([None, "", "ä" * rng.randint(1, 60), "x" * rng.randint(1, 200), "same text"])
        source = rng.choice(["web", "web", "web", "news", None])
        score = rng.choice([None, float("nan"), float("inf"), -1.0, rng.random()])
        rows.append((doc, text, rng.choice(["en", "de", None]), source, score, "clash", None))
    return rows + [rows[5], rows[5]]


def test_shards_are_equal_and_whole(spark):
    rows = made_up_documents(600)
    docs = spark.createDataFrame(rows, SCHEMA)
    sizes = {doc: len((text or "").encode()) + 1 for doc, text, *_ in rows}
    for shards, axes in ((8, ("source", "lang", "size")), (5, ("score", "source")), (1, ("size",))):
        got = shard_documents(docs, shards, axes).collect()
        assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
        held, slots = defaultdict(int), defaultdict(list)
        for r in got:
            assert r.size == sizes[r.doc_id]
            assert r.text_crc32 == zlib.crc32((rows[r.doc_id][1] or "").encode())
            held[r.shard] += r.size
            slots[r.shard].append(r.slot)
        assert sorted(held) == list(range(shards))
        assert max(held.values()) - min(held.values()) <= 2 * max(sizes.values())
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_one_source_in_one_shard_if_it_fits(spark):
    docs = spark.createDataFrame([(i, "x" * 99, "en", "abcd"[i % 4], None, "", "") for i in range(80)], SCHEMA)
    shards = defaultdict(set)
    for r in shard_documents(docs, 4, ("source",)).collect():
        shards[r.doc_id % 4].add(r.shard)
    assert all(len(s) == 1 for s in shards.values()) and set.union(*shards.values()) == {0, 1, 2, 3}


def test_few_or_no_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert shard_documents(none, 8).count() == 0
    assert shards_for(none, 100) == 1
    few = spark.createDataFrame([(i, "same", "en", "web", 1.0, "", "") for i in range(3)], SCHEMA)
    assert len({r.shard for r in shard_documents(few, 8).collect()}) == 3
    assert shards_for(few, 5) == 3
