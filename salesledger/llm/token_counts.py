"""Token counts without encoding: one dynamic program over the trie of distinct words.

The distinct pre-tokens of a slice of texts are put in a trie.  Sorted, they are its leaves
from left to right, so the walk needs only the current branch: what two neighbours share is
scored once, and every end of a pre-token stores its count of tokens.  Texts then add up the
counts of their pre-tokens.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from salesledger.llm.documents import map_text, read_table
from salesledger.llm.pieces import NO_TAIL, Pieces, read_model


def count_in_trie(pieces: Pieces, tokens: Iterable[str]) -> dict[str, int]:
    """Tokens in the best unigram segmentation of each distinct pre-token.

    Of equal scores the one with fewer tokens counts.
    """
    scores, tails = pieces.scores, pieces.tails
    best, count = [0.0], [0]  # by depth, along the current branch
    counts: dict[str, int] = {}
    before = ""
    for token in sorted(tokens):
        shared = len(commonprefix((before, token)))
        del best[shared + 1:], count[shared + 1:]
        for end in range(shared + 1, len(token) + 1):
            alone = scores.get(token[end - 1])
            if alone is None:
                size = len(token[end - 1].encode())
                top, tokens_to = best[end - 1] + size * pieces.byte_score, count[end - 1] + size
            else:
                top, tokens_to = best[end - 1] + alone, count[end - 1] + 1
            for start in range(end - 2, -1, -1):
                score = tails.get(token[start:end], NO_TAIL)
                if score is None:
                    continue
                if score == NO_TAIL:
                    break
                score += best[start]
                if score > top or score == top and count[start] + 1 < tokens_to:
                    top, tokens_to = score, count[start] + 1
            best.append(top)
            count.append(tokens_to)
        counts[token] = count[-1]
        before = token
    return counts


def count_tokens(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every row; a null or empty text has 0."""
    def start() -> Callable[[pa.RecordBatch], pa.RecordBatch]:
        pieces = Pieces(model)

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = [pieces.pre_tokens(t or "") for t in batch.column("text").to_pylist()]
            counts = count_in_trie(pieces, set().union(*texts))
            totals = np.fromiter((sum(map(counts.__getitem__, t)) for t in texts), np.int64, len(texts))
            return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(totals)], ["doc_id", "n_tokens"])
        return work

    rows = docs.select("doc_id", "text")
    return map_text(rows, "text", f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_tokens bigint", start)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many tokens every document has."""
    return count_tokens(read_table(spark, tables_dir, "documents", "doc_id", "text"), read_model())
