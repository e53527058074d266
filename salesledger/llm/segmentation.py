"""N-best encoding with a SentencePiece vocabulary, and exact decoding.

For each distinct pre-token a forward Viterbi pass gives the best score of every prefix.
Those scores are exact heuristics for an A* search that runs backward over the piece
lattice, so it pops complete segmentations best first and expands little else.  A text's
best segmentations follow from those of its pre-tokens: only the few places where the second
choice costs least can change in the n best.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from heapq import heappop, heappush
from itertools import pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesledger.llm.documents import map_text, read_table
from salesledger.llm.pieces import Pieces, read_model

N_BEST = 3
#: Distinct pre-tokens a task remembers before it starts anew.
REMEMBERED = 500_000

Ids = tuple[int, ...]
#: Words segmented together, and the longest of them; a step per character serves them all.
TOGETHER, LONGEST = 20_000, 100
#: Scores that agree to so many digits after the point are equal to the search.
TIE_DIGITS = 6
#: Below every score.
NOTHING = float("-inf")


Edge = tuple[int, tuple[int, float, int]]


def edges_of(pieces: Pieces, text: str) -> list[Edge]:
    """The piece lattice as (last character, (length, score, id)), by last character.

    A character without a piece of its own also has an edge for its bytes; its id is the
    complement of its code point.
    """
    edges = [(last, pieces.known[own]) for last, own in pieces.finder.iter(text)]
    if not pieces.single.issuperset(text):
        edges += [(at, (1, pieces.byte_score * len(char.encode()), ~ord(char)))
                  for at, char in enumerate(text) if char not in pieces.single]
        edges.sort(key=itemgetter(0))
    return edges


def forward_scores(edges: list[Edge], size: int) -> list[float]:
    """The best score of every prefix (Viterbi)."""
    best = [0.0] + [NOTHING] * size
    for last, (length, score, _) in edges:
        score += best[last + 1 - length]
        if score > best[last + 1]:
            best[last + 1] = score
    return best


def best_segmentation(pieces: Pieces, text: str) -> tuple[Ids, float, float]:
    """Ids and score of the best segmentation, and how much the second best scores less.

    This is the search's first walk back.  The second best leaves the best path once and
    then goes the best way, so the least loss at any edge not taken is its distance.
    """
    edges = edges_of(pieces, text)
    best = forward_scores(edges, len(text))
    at, gap, least, start, piece = len(text), -NOTHING, -NOTHING, 0, 0
    ids = []
    for last, (length, score, own) in reversed(edges):
        if last + 1 > at:
            continue
        if last + 1 < at:
            if last + 1 > start:
                continue
            at, least = start, -NOTHING
            ids.append(piece)
        loss = best[at] - score - best[at - length]
        if loss < least:
            least, loss, start, piece = loss, least, at - length, own
        if loss < gap:
            gap = loss
    if text:
        ids.append(piece)
    return pieces.spelled_out(ids[::-1]), best[-1], gap


def best_segmentations(pieces: Pieces, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """:func:`best_segmentation` of many words at once: all ids, and per word how many, score and gap.

    The words' lattices lie behind each other.  The forward pass takes the edges that end at the
    first character of any word, then those that end at the second, and so on.
    """
    text = "\n".join(words)  # no piece holds a line break
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    begins = np.cumsum(sizes + 1) - sizes - 1
    word = np.repeat(np.arange(len(words)), sizes + 1)
    chars = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
    spelled = ~pieces.has_piece[chars]
    spelled[begins[1:] - 1] = False
    spelled = np.flatnonzero(spelled)
    ends, own = pieces.find_all(chars)
    ends, own = np.concatenate([ends, spelled + 1]), np.concatenate([own, ~chars[spelled]])
    order = np.argsort(ends, kind="stable")
    step = (ends - begins[word[ends]]).astype(np.uint8)
    order = order[np.argsort(step[order], kind="stable")]
    ends, own, step = ends[order], own[order], step[order]
    bytes_of = np.where(own < 0, 1 + (~own >= 0x80) + (~own >= 0x800) + (~own >= 0x10000), 0)
    starts = ends - np.where(own < 0, 1, pieces.lengths[own])
    scores = np.where(own < 0, pieces.byte_score * bytes_of, pieces.score_of[own])

    best, into = np.zeros(len(word)), np.zeros(len(word), np.int64)
    for low, high in pairwise(np.searchsorted(step, np.arange(1, sizes.max() + 2)).tolist()):
        end, score = ends[low:high], scores[low:high] + best[starts[low:high]]
        first = np.flatnonzero(np.diff(end, prepend=-1))
        best[end[first]] = np.maximum.reduceat(score, first)
        top = np.flatnonzero(score == best[end])[::-1]
        into[end[top]] = low + top

    passed, opening = np.zeros((2, len(word)), bool)
    opening[begins] = True
    at = begins + sizes
    while len(at):
        passed[at] = True
        at = starts[into[at]]
        at = at[~opening[at]]
    taken = into[passed]
    left = passed[ends]
    left[taken] = False
    gaps = np.full(len(words), -NOTHING)
    np.minimum.at(gaps, word[ends[left]], (best[ends] - scores - best[starts])[left])

    ids, widths = own[taken], np.maximum(1, bytes_of[taken])
    raw = "".join(map(chr, (~ids[ids < 0]).tolist())).encode()
    every = np.repeat(ids, widths)
    every[every < 0] = np.array(pieces.byte_ids)[np.frombuffer(raw, np.uint8)]
    counts = np.bincount(word[passed], widths, len(words)).astype(np.int64)
    return every, counts, best[begins + sizes], gaps


def segmentations(pieces: Pieces, text: str, n: int) -> list[tuple[float, Ids]]:
    """The ``n`` best segmentations of a pre-token with their scores, best first (A*).

    Of equally good ways the one that got furthest goes on, so ties don't widen the search.
    """
    edges = edges_of(pieces, text)
    best = forward_scores(edges, len(text))
    into: dict[int, list[tuple[int, float, int]]] = {}
    for last, (length, score, own) in edges:
        into.setdefault(last + 1, []).append((last + 1 - length, score, own))
    found: list[tuple[float, Ids]] = []
    heap: list = [(round(-best[-1], TIE_DIGITS), len(text), 0, 0.0, None)]
    pushed = 0
    while heap and len(found) < n:
        _, at, _, behind, path = heappop(heap)
        if at:
            for start, score, own in into[at]:
                pushed += 1
                heappush(heap, (round(-(behind + score + best[start]), TIE_DIGITS), start, pushed, behind + score, (own, path)))
            continue
        ids = []
        while path:
            own, path = path
            ids.append(own)
        found.append((behind, pieces.spelled_out(ids)))
    return found


class Encoder:
    """Encodes texts, remembering the pre-tokens it has seen.

    A seen pre-token is a number: its place in the arrays of sizes, scores and gaps, and of
    where its ids begin in ``ids``.
    """

    def __init__(self, pieces: Pieces, n: int = N_BEST):
        self.pieces, self.n = pieces, n
        self._forget()

    def _forget(self) -> None:
        self.seen: dict[str, int] = {}
        self.words: list[str] = []
        self.choices: dict[int, list[tuple[float, Ids]]] = {}
        self.sizes, self.begins = np.empty(0, np.int64), np.empty(0, np.int64)
        self.scores, self.gaps = np.empty(0), np.empty(0)
        self.ids = np.empty(0, np.int32)

    def _learn(self, tokens: list[str]) -> None:
        tokens.sort(key=len)
        short = bisect_right(tokens, LONGEST, key=len)
        for at in range(0, short, TOGETHER):
            some = tokens[at:min(short, at + TOGETHER)]
            self._remember(some, *best_segmentations(self.pieces, some))
        if long := tokens[short:]:
            ids, scores, gaps = zip(*(best_segmentation(self.pieces, token) for token in long))
            self._remember(long, np.concatenate(ids), np.array([*map(len, ids)]), np.array(scores), np.array(gaps))

    def _remember(self, tokens: list[str], ids: np.ndarray, sizes: np.ndarray, scores: np.ndarray, gaps: np.ndarray) -> None:
        self.seen.update(zip(tokens, range(len(self.seen), len(self.seen) + len(tokens))))
        self.words += tokens
        self.begins = np.append(self.begins, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.append(self.sizes, sizes)
        self.scores = np.append(self.scores, scores)
        self.gaps = np.append(self.gaps, gaps)
        self.ids = np.append(self.ids, ids.astype(np.int32))

    def _others(self, code: int) -> list[tuple[float, Ids]]:
        """The second to n-th segmentation of a pre-token and what each loses."""
        if code not in self.choices:
            best = tuple(self.ids[self.begins[code]:self.begins[code] + self.sizes[code]].tolist())
            others = [(max(0.0, float(self.scores[code]) - score), ids)
                      for score, ids in segmentations(self.pieces, self.words[code], self.n) if ids != best]
            self.choices[code] = others[:self.n - 1]
        return self.choices[code]

    def encode(self, texts: Iterable[str]) -> Iterator[tuple[np.ndarray, float, list[dict]]]:
        """Per text the ids and score of the best segmentation, and the next best as edits.

        An edit replaces ``removed`` ids from position ``at`` of the best by ``ids``.
        """
        tokens, counts = self.pieces.all_pre_tokens(list(texts))
        tokens = tokens.dictionary_encode()
        distinct = tokens.dictionary.to_pylist()
        if len(self.seen) > REMEMBERED:
            self._forget()
        self._learn([token for token in distinct if token not in self.seen])
        codes = np.fromiter(map(self.seen.__getitem__, distinct), np.int64, len(distinct))[tokens.indices.to_numpy()]
        return map(self._encode, np.split(codes, np.cumsum(counts)[:-1]))

    def _encode(self, codes: np.ndarray) -> tuple[np.ndarray, float, list[dict]]:
        sizes = self.sizes[codes]
        starts = np.cumsum(sizes) - sizes
        ids = self.ids[np.repeat(self.begins[codes] - starts, sizes) + np.arange(sizes.sum())]
        score = float(self.scores[codes].sum())
        if self.n == 1 or not len(codes):
            return ids, score, []
        gaps = self.gaps[codes]
        places = np.argpartition(gaps, self.n - 2)[:self.n - 1] if len(gaps) >= self.n else np.arange(len(gaps))
        ways: list[tuple[float, tuple]] = [(0.0, ())]
        for place in sorted(places.tolist()):
            ways = sorted(ways + [(gap + more, (*edits, (place, other))) for gap, edits in ways
                                  for more, other in self._others(int(codes[place]))], key=itemgetter(0))[:self.n]
        return ids, score, [
            {"score": score - gap, "edits": [{"at": int(starts[p]), "removed": int(sizes[p]), "ids": list(o)}
                                             for p, o in edits]} for gap, edits in ways[1:]]


NEXT = "array<struct<score:double,edits:array<struct<at:int,removed:int,ids:array<int>>>>>"
_EDIT = pa.struct([("at", pa.int32()), ("removed", pa.int32()), ("ids", pa.list_(pa.int32()))])
_NEXT = pa.list_(pa.struct([("score", pa.float64()), ("edits", pa.list_(_EDIT))]))


def encode_documents(docs: DataFrame, model: bytes, n: int = N_BEST) -> DataFrame:
    """``doc_id``, ``ids``, ``score``, ``next_best`` and ``decodes`` of every row.

    ``decodes`` tells whether the ids give back the text.  A null or empty text has no ids.
    Equal rows give equal results.
    """
    def start() -> Callable[[pa.RecordBatch], pa.RecordBatch]:
        pieces = Pieces(model)
        encoder = Encoder(pieces, n)

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            ids, scores, others, decodes = [], [], [], []
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for text, (found, score, more) in zip(texts, encoder.encode(texts)):
                ids.append(found)
                scores.append(score)
                others.append(more)
                decodes.append(pieces.decode(found.tolist()) == text)
            offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            flat = pa.array(np.concatenate(ids) if ids else np.empty(0, np.int32))
            return pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets), flat), pa.array(scores, pa.float64()),
                 pa.array(others, _NEXT), pa.array(decodes, pa.bool_())],
                ["doc_id", "ids", "score", "next_best", "decodes"])
        return work

    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return map_text(rows, "text", f"doc_id {kind}, ids array<int>, score double, next_best {NEXT}, decodes boolean", start)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token ids, the next best segmentations, and whether it decodes."""
    encoded = encode_documents(read_table(spark, tables_dir, "documents", "doc_id", "text"), read_model())
    return encoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), "score", "ids", "next_best", "decodes")
