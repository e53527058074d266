"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random
import re
from collections import Counter

from salesledger.llm import spelling


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(texts: list[str | None]) -> set[tuple]:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)))
    n = {w: c for w, c in runs.items() if len(w) >= 7 and c >= 2}
    near = {w: [x for x in n if one_edit_apart(w, x)] for w in n}
    form = {}
    for word in n:
        best = min(near[word], key=lambda x: (-n[x], x), default=None)
        form[word] = best if best and n[best] >= 10 * n[word] else None
    result = set()
    for word in n:
        root = word
        while form[root]:
            root = form[root]
        result.add((word, form[word], root, n[word], len(near[word]), n.get(form[word])))
    return result


def made_up_texts() -> list[str | None]:
    """Made-up words and misspellings of them, the more wrong the rarer."""
    rng = random.Random(5)
    letters = "abcdeéöüÀß"
    texts: list[str | None] = [None, "", " .,;", "Ab" * 3000 + " " + "ab" * 3000, "ab" * 3000 + "b", "ab" * 3000 + "b"]
    for _ in range(25):
        word = "".join(rng.choice(letters) for _ in range(rng.randint(6, 10)))
        for count in (300, 25, 2, 2):
            texts += [rng.choice([word, word.capitalize(), f"({word})"])] * count
            place = rng.randrange(len(word))
            word = word[:place] + rng.choice(["", rng.choice(letters), rng.choice(letters) + word[place]]) + word[place + 1:]
    return texts


def test_same_variants_as_all_pairs(spark, monkeypatch):
    texts = made_up_texts()
    docs = spark.createDataFrame([(t, "extra") for t in texts], "text string, word string")
    expected = brute_force(texts)
    assert sum(form is not None for _, form, *_ in expected) > 20
    assert {tuple(r) for r in spelling.spelling_variants(docs).collect()} == expected
    # Blocks in parts give the same.
    monkeypatch.setattr(spelling, "PART_CHARS", 20)
    assert {tuple(r) for r in spelling.spelling_variants(docs).collect()} == expected


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
