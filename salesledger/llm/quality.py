"""Quality rules as a short-circuit cascade.

Each rule rejects a document by one measure of its text.  A bounded sample tells what a
measure costs and how many documents its rule rejects; the rules then run by rejections per
cost, and a document that one rule rejects is not measured by later ones.  The order changes
the work, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesledger.llm.documents import map_text, read_table

SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
#: Bytes that continue a UTF-8 character.
CONTINUING = bytes(range(0x80, 0xC0))
#: Words in a window when looking for text that a document repeats.
WINDOW = 8
#: Slices of text, and their size, in the sample that orders the rules.  It affects speed only.
SAMPLE_SLICES = 32
SAMPLE_BYTES = 64 << 10

Texts = list[bytes]


def count_words(texts: Texts) -> np.ndarray:
    return np.fromiter((len(t.split()) for t in texts), np.int64, len(texts))


def count_word_chars(texts: Texts) -> np.ndarray:
    return np.fromiter((len(t.translate(None, SPACES + CONTINUING)) for t in texts), np.int64, len(texts))


def count_symbols(texts: Texts) -> np.ndarray:
    return np.fromiter((len(t) - len(t.translate(None, SYMBOLS)) for t in texts), np.int64, len(texts))


def count_repeated_lines(texts: Texts) -> np.ndarray:
    """Lines with a word that equal an earlier line of the text."""
    def count(text: bytes) -> int:
        lines = text.split(b"\n")
        if len(lines) == len(set(lines)):
            return 0
        lines = [line for line in lines if line.strip(SPACES)]
        return len(lines) - len(set(lines))
    return np.fromiter(map(count, texts), np.int64, len(texts))


def count_repeated_words(texts: Texts) -> np.ndarray:
    """Words inside any window of WINDOW words that the text holds at least twice."""
    words = [t.split() for t in texts]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    total = int(sizes.sum())
    if total < WINDOW:
        return np.zeros(len(texts), np.int64)
    hashes = np.fromiter((hash(w) for ws in words for w in ws), np.int64, total).view(np.uint64)
    doc = np.repeat(np.arange(len(texts)), sizes)
    starts = np.flatnonzero(doc[:total - WINDOW + 1] == doc[WINDOW - 1:])
    mixed = doc[starts].astype(np.uint64)
    for place in range(WINDOW):
        mixed = (mixed ^ hashes[starts + place]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(31)
    order = np.argsort(mixed)
    same = mixed[order[1:]] == mixed[order[:-1]]
    twice = starts[order[np.append(same, False) | np.append(False, same)]]
    change = np.zeros(total + 1, np.int64)
    np.add.at(change, twice, 1)
    np.add.at(change, twice + WINDOW, -1)
    return np.bincount(doc[np.cumsum(change[:-1]) > 0], minlength=len(texts)).astype(np.int64)


MEASURES: dict[str, Callable[[Texts], np.ndarray]] = {
    "n_words": count_words,
    "word_chars": count_word_chars,
    "n_symbols": count_symbols,
    "n_dup_lines": count_repeated_lines,
    "n_repeat_words": count_repeated_words,
}


@dataclass(frozen=True)
class Rule:
    """Rejects the documents for which ``rejects`` holds; it gets the named measures."""

    name: str
    needs: tuple[str, ...]
    rejects: Callable[..., np.ndarray]


RULES = (
    Rule("few_words", ("n_words",), lambda words: words < 20),
    Rule("repeated_words", ("n_repeat_words", "n_words"), lambda repeated, words: 100 * repeated > 30 * words),
    Rule("symbols", ("n_symbols", "n_words"), lambda symbols, words: 2 * symbols > words),
    Rule("repeated_lines", ("n_dup_lines", "n_words"), lambda lines, words: 4 * lines > words),
    Rule("word_length", ("word_chars", "n_words"), lambda chars, words: (chars < 2 * words) | (chars > 25 * words)),
)


class _Measured:
    """The measures of some texts, each taken at most once per text."""

    def __init__(self, texts: Texts):
        self.texts = texts
        self.values = {name: np.full(len(texts), -1, np.int64) for name in MEASURES}

    def get(self, name: str, rows: np.ndarray) -> np.ndarray:
        values = self.values[name]
        missing = rows[values[rows] < 0]
        if len(missing):
            values[missing] = MEASURES[name]([self.texts[i] for i in missing])
        return values[rows]


def _cascade(measured: _Measured, rules: Sequence[Rule]) -> np.ndarray:
    alive = np.arange(len(measured.texts))
    for rule in rules:
        if len(alive):
            alive = alive[~rule.rejects(*[measured.get(n, alive) for n in rule.needs])]
    kept = np.zeros(len(measured.texts), bool)
    kept[alive] = True
    return kept


def _texts(batch: pa.RecordBatch, column: str) -> Texts:
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]


def rules_by_worth(docs: DataFrame, rules: Sequence[Rule] = RULES) -> list[Rule]:
    """The rules ordered by rejections per second on a sample of ``docs``.

    The texts are measured where they are read: Spark runs the first partition, and further
    ones only if it gives too few slices, and the driver gets a few numbers of each slice.
    """
    def start() -> Callable[[pa.RecordBatch], pa.RecordBatch]:
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts, rows = _texts(batch, "text"), []
            for place, rule in enumerate(rules):
                began = time.perf_counter()
                rejected = rule.rejects(*[MEASURES[n](texts) for n in rule.needs]).sum()
                rows.append((place, float(rejected), time.perf_counter() - began))
            return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["rule", "rejected", "seconds"])
        return work

    seen = map_text(docs.select("text"), "text", "rule bigint, rejected double, seconds double", start, SAMPLE_BYTES)
    rejected, seconds = np.zeros(len(rules)), np.full(len(rules), 1e-9)
    for row in seen.take(SAMPLE_SLICES * len(rules)):
        rejected[row["rule"]] += row["rejected"]
        seconds[row["rule"]] += row["seconds"]
    return [rules[place] for place in np.argsort(-rejected / seconds, kind="stable")]


def quality_measures(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``doc_id``, every measure, and ``kept``: the cascade's verdict.

    A null text has no words.  After the verdict the measures that the cascade skipped are
    taken too, so the report is complete; :func:`keep_good_documents` does without.
    """
    ordered = rules_by_worth(docs, rules)

    def start() -> Callable[[pa.RecordBatch], pa.RecordBatch]:
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            measured = _Measured(_texts(batch, "text"))
            kept, rows = _cascade(measured, ordered), np.arange(batch.num_rows)
            return pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(measured.get(n, rows)) for n in MEASURES], pa.array(kept)],
                ["doc_id", *MEASURES, "kept"])
        return work

    rows = docs.select("doc_id", "text")
    return map_text(rows, "text", f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, "
                    + ", ".join(f"{n} bigint" for n in MEASURES) + ", kept boolean", start)


def keep_good_documents(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with all their columns.

    A null or empty text has too few words and goes.
    """
    ordered = rules_by_worth(docs, rules)

    def start() -> Callable[[pa.RecordBatch], pa.RecordBatch]:
        return lambda batch: batch.filter(pa.array(_cascade(_Measured(_texts(batch, "text")), ordered)))
    return map_text(docs, "text", docs.schema, start)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    measured = quality_measures(read_table(spark, tables_dir, "documents", "doc_id", "text"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return measured.select("doc_id", *MEASURES, failed.alias("base_failed"), "kept")
