"""Spelling variants: words that differ by one letter from a far more frequent word.

Near words are found by letter counts.  In a block of words, one product of the matrix of their
letter counts with itself gives all squared distances between counts.  Words that differ by one
inserted, deleted or replaced letter have a distance of two at most and adjacent lengths; pairs
within that are then verified letter by letter.

Blocks stay small because one edit leaves half a word alone: a block holds the words of two
adjacent lengths that share their first or their last half.  A block of many characters is cut
into parts, and every two parts meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesledger.llm.documents import stored

#: Latin letters of words, with those from A with grave to y with diaeresis.
LETTERS = r"[A-Za-zÀ-ÿ]"
LEAST_LETTERS, LEAST_COUNT = 7, 2
#: How many times as frequent as a variant its form is at least.
FORM_RATIO = 10
#: Characters of a block that one task compares with as many others.
PART_CHARS = 200_000
_CELLS = 1 << 22

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_NEAR = "word string, near string, near_n bigint"


def letter_runs(text: Column, least: int = LEAST_LETTERS) -> Column:
    """All runs of at least ``least`` letters of a text; null for a null text."""
    return F.regexp_extract_all(text, F.lit(f"{LETTERS}{{{least},}}"), F.lit(0))


def ascii_lower(word: Column) -> Column:
    """``word`` with A-Z lower-cased; most words have no capitals and are not rewritten."""
    return F.when(F.lower(word) == word, word).otherwise(F.translate(word, _UPPER, _UPPER.lower()))


def count_words(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and its occurrences ``n`` in the ``text`` of all documents, A-Z lower-cased."""
    runs = docs.select(F.explode(letter_runs(F.col("text"), least_letters)).alias("run"))
    return runs.groupBy(ascii_lower(F.col("run")).alias("word")).agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def _blocks(words: DataFrame) -> DataFrame:
    """Rows of every block that a word is in.

    ``base`` is the smaller length of the block, ``longer`` whether the word has one letter more,
    ``last`` whether the block shares last halves.  In a block of two parts, only words of
    different ``part`` are compared.
    """
    half = F.floor(F.col("base") / 2).cast("int")
    halves = F.array(F.struct(F.lit(False).alias("last"), F.left("word", half).alias("half")),
                     F.struct(F.lit(True).alias("last"), F.right("word", F.col("base") - half).alias("half")))
    sized = words.withColumn("longer", F.explode(F.array(F.lit(False), F.lit(True)))).withColumn(
        "base", F.length("word") - F.col("longer").cast("int")).where("base > 0")
    rows = sized.select("*", F.inline(halves)).withColumn("block", F.xxhash64("base", "last", "half")).drop("half")
    large = stored(rows.groupBy("block").agg(F.sum(F.length("word")).alias("_chars"))
                   .where(F.col("_chars") > PART_CHARS)
                   .select("block", F.ceil(F.col("_chars") / PART_CHARS).alias("_parts")))
    dealt = rows.join(large, "block", "left").withColumn(
        "part", F.when(F.col("_parts").isNotNull(), F.pmod(F.xxhash64("word"), "_parts")).otherwise(0))
    other = F.explode(F.when(F.col("_parts").isNull(), F.array(F.lit(0).cast("bigint")))
                      .otherwise(F.sequence(F.lit(0).cast("bigint"), F.col("_parts") - 1)))
    return dealt.withColumn("_other", other).select(
        "word", "n", "base", "longer", "last", "part", (F.col("part") != F.col("_other")).alias("mixed"),
        F.when(F.col("_parts").isNull(), F.col("block")).otherwise(
            F.xxhash64("block", F.least("part", "_other"), F.greatest("part", "_other"))).alias("block"))


class _Words:
    """Words of one length, in the order of their blocks."""

    def __init__(self, rows: pa.Table, length: int):
        self.word, self.n = rows["word"].combine_chunks(), rows["n"].to_numpy()
        self.block, self.part = rows["block"].to_numpy(), rows["part"].to_numpy()
        self.last, self.mixed = (rows[c].to_numpy(zero_copy_only=False) for c in ("last", "mixed"))
        text = "".join(self.word.to_pylist())
        self.codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).reshape(-1, length)
        # ASCII letters and those up to U+00FF have counters of their own; others share them.
        letter = np.where(self.codes < 128, self.codes & 31, 32 + (self.codes & 63)).astype(np.int64)
        places = np.arange(len(letter))[:, None] * 96 + letter
        counts = np.bincount(places.reshape(-1), minlength=len(letter) * 96).reshape(-1, 96)
        self.counts = counts.astype(np.float32 if length < 4096 else np.float64)
        self.squares = (self.counts ** 2).sum(1)


def _near_pairs(a: _Words, b: _Words, length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in ``a`` and ``b`` of near words; ``b`` is ``a`` or holds words one letter longer."""
    starts, ends = np.searchsorted(b.block, a.block), np.searchsorted(b.block, a.block, "right")
    at = 0
    while at < len(a.block):
        first = at + 1 if a is b else starts[at]
        fits = np.arange(1, 257)[:len(a.block) - at] * (ends[at:at + 256] - first) <= _CELLS
        upto = at + max(1, int(fits.sum()))
        stop = ends[upto - 1]
        if stop > first:
            apart = a.counts[at:upto] @ b.counts[first:stop].T
            apart = a.squares[at:upto, None] + b.squares[first:stop] - 2 * apart
            i, j = np.nonzero(apart <= 2)
            i, j = i + at, j + first
            keep = (a.block[i] == b.block[j]) & (~a.mixed[i] | (a.part[i] != b.part[j]))
            if a is b:
                keep &= i < j
            i, j = i[keep], j[keep]
            step = max(1, _CELLS // length)
            for k in range(0, len(i), step):
                yield _verified(a, b, i[k:k + step], j[k:k + step], length)
        at = upto


def _verified(a: _Words, b: _Words, i: np.ndarray, j: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs that are one edit apart, without those that a block of first halves has too."""
    left, right = a.codes[i], b.codes[j]
    head = left == right[:, :length]
    if a is b:
        near = head.sum(1) == length - 1
    else:
        tail = (left == right[:, 1:])[:, ::-1]
        alike = [np.where(same.all(1), length, same.argmin(1)) for same in (head, tail)]
        near = alike[0] + alike[1] >= length
    near &= ~(a.last[i] & head[:, :length // 2].all(1))
    return i[near], j[near]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words, in both directions, of rows that come in the order of base and block."""
    def near(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        base, longer = rows["base"][0].as_py(), rows["longer"]
        own = pc.invert(longer)
        short, long = _Words(rows.filter(own), base), _Words(rows.filter(longer), base + 1)
        for other in (short, long):
            for i, j in _near_pairs(short, other, base):
                if len(i):
                    a, b = short.word.take(pa.array(i)), other.word.take(pa.array(j))
                    yield pa.RecordBatch.from_arrays([a, b, pa.array(other.n[j])], ["word", "near", "near_n"])
                    yield pa.RecordBatch.from_arrays([b, a, pa.array(short.n[i])], ["word", "near", "near_n"])

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        waiting.append(batch)
        # A block is compared when its last row has come, which a row of another block shows.
        rows = pa.Table.from_batches(waiting)
        key = rows["block"].to_numpy()
        done = int(np.flatnonzero(key != key[-1])[-1]) + 1 if key[0] != key[-1] else 0
        for part in _by_base(rows.slice(0, done)):
            yield from near(part)
        waiting = rows.slice(done).to_batches()
    if waiting:
        for part in _by_base(pa.Table.from_batches(waiting)):
            yield from near(part)


def _by_base(rows: pa.Table) -> Iterator[pa.Table]:
    bounds = np.flatnonzero(np.diff(rows["base"].to_numpy())) + 1
    for start, end in zip([0, *bounds], [*bounds, rows.num_rows]):
        if end > start:
            yield rows.slice(start, end - start)


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every two of ``words`` that are one edit apart.

    ``words`` has distinct ``word`` and its count ``n``.  Each pair gives two rows.
    """
    rows = _blocks(words)
    return rows.repartition("block").sortWithinPartitions("base", "block").mapInArrow(_compare, _NEAR)


def spelling_variants(docs: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """Every word of the documents with the form that it is probably a variant of.

    A word's ``form`` is its most frequent near word (ties: the first in code-point order) if
    that is at least ``ratio`` times as frequent, else null; ``root`` is the last form in the
    chain of forms from the word on, or the word itself.  ``n``, ``n_near`` and ``form_n`` count
    its occurrences, its near words and its form's occurrences.  Only ``text`` is read; null and
    empty texts have no words, and repeated rows count as often as they occur.
    """
    words = stored(count_words(docs))
    found = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.max("near_n").alias("form_n"),
        F.min_by("near", F.struct(-F.col("near_n"), F.col("near"))).alias("form"))
    frequent = F.col("form_n") >= F.col("n") * ratio
    judged = stored(words.join(found, "word", "left").select(
        "word", F.when(frequent, F.col("form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.when(frequent, F.col("form_n")).alias("form_n")))
    roots = _last_forms(judged.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _last_forms(forms: DataFrame) -> DataFrame:
    """``root`` moved to the end of its chain; each round doubles how far a word looks ahead."""
    while True:
        ahead = forms.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        moved = stored(forms.join(ahead, "root", "left").select(
            "word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")))
        forms = moved.drop("_moved")
        if moved.where("_moved").isEmpty():
            return forms
