"""The vocabulary of a SentencePiece model as a lattice of scored pieces.

Spaces are kept as spaces (a model file writes them as U+2581), and a character without a
piece is spelled with the model's byte pieces, so every text has a segmentation and decodes
to itself.  No piece has a space after another character, and none has a line break, so a
text falls apart into pre-tokens (spaces and the word after them) whose segmentations are
independent.
"""

from __future__ import annotations

import math
import os
import re
import sys

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
PRE_TOKEN = re.compile(r"\n| *[^ \n]+| +")
#: Marks what ends no piece; scores of pieces are never above 0.
NO_TAIL = 1.0
#: A byte piece scores this much below the least likely piece.
BYTE_PENALTY = 10.0


def read_model(path: str | None = None) -> bytes:
    """The model file, by default the one in the folder that TOKENIZER_DIR names.

    It is read once, where the job is planned; tasks get its bytes.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


class Pieces:
    """``scores`` and ``ids`` by piece, and the text of every id.

    A unigram model's scores are log-probabilities and are used as they are.  A BPE model
    only ranks its pieces; rank r then scores -log(r + 2), as by Zipf's law.
    """

    def __init__(self, model: bytes):
        read = sentencepiece.SentencePieceProcessor(model_proto=model)
        every = range(read.get_piece_size())
        self.byte_ids = [read.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        plain = [i for i in every if not (read.is_byte(i) or read.is_control(i) or read.is_unknown(i) or read.is_unused(i))]
        ranked = all(read.get_score(i) == int(read.get_score(i)) for i in plain)
        self.ids = {read.id_to_piece(i).replace(SPACE, " "): i for i in plain}
        self.scores = {p: -math.log(2 - read.get_score(i)) if ranked else read.get_score(i)
                       for p, i in self.ids.items()}
        if any(" " in p.lstrip(" ") or "\n" in p for p in self.ids):
            raise ValueError("the model has pieces that reach over pre-tokens")
        self.byte_score = min(self.scores.values()) - BYTE_PENALTY
        #: Scores of pieces, and None for what only ends a piece; anything else ends none.
        self.tails = {p[i:]: None for p in self.ids for i in range(1, len(p))} | self.scores
        #: Length, score and id by id, once as tuples and once as arrays.
        self.known = {i: (len(p), self.scores[p], i) for p, i in self.ids.items()}
        self.lengths, self.score_of = np.zeros(len(every), np.int64), np.zeros(len(every))
        for i, (length, score, _) in self.known.items():
            self.lengths[i], self.score_of[i] = length, score
        #: Reports the pieces in a text as (last character, id), by last character.
        self.finder = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.finder.add_word(piece, i)
        self.finder.make_automaton()
        self.single = {p for p in self.ids if len(p) == 1}
        #: Whether a code point has a piece of its own.
        self.has_piece = np.zeros(sys.maxunicode + 1, bool)
        self.has_piece[[*map(ord, self.single)]] = True
        #: The trie of pieces: children by (node, character) in order, and the piece at each node or -1.
        nodes = {"": 0}
        for piece in sorted(self.ids):
            for end in range(1, len(piece) + 1):
                nodes.setdefault(piece[:end], len(nodes))
        steps = sorted((nodes[p[:-1]] << 21 | ord(p[-1]), node) for p, node in nodes.items() if p)
        self.steps, self.children = np.array(steps, np.int64).T.copy()
        self.piece_at = np.array([self.ids.get(p, -1) for p in nodes])
        self.bytes_of = {i: p.encode() for p, i in self.ids.items()} | {
            i: bytes([b]) for b, i in enumerate(self.byte_ids)}

    def pre_tokens(self, text: str) -> list[str]:
        """The parts of a text that are segmented alone; a text starts as after a space."""
        return PRE_TOKEN.findall(" " + text) if text else []

    def all_pre_tokens(self, texts: list[str]) -> tuple[pa.StringArray, np.ndarray]:
        """:meth:`pre_tokens` of all texts in one array, and how many each text has."""
        raw = [f" {text}".encode() if text else b"" for text in texts]
        data, ends = b"".join(raw), np.cumsum([0, *map(len, raw)])
        chars = np.frombuffer(data, np.uint8)
        space, line = chars == ord(" "), chars == ord("\n")
        opens = np.ones(len(chars) + 1, bool)
        opens[1:-1] = space[1:] & ~space[:-1] | line[1:] | line[:-1]
        opens[ends] = True
        starts = np.flatnonzero(opens)
        tokens = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data))
        return tokens, np.diff(np.searchsorted(starts, ends))

    def find_all(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the pieces in a text of code points end (exclusive), and their ids.

        All places walk down the trie together; each round drops those with no way on.
        """
        at, node = np.arange(len(chars)), np.zeros(len(chars), np.int64)
        ends, ids = [at[:0]], [at[:0]]
        while len(at):
            step = node << 21 | chars[at]
            place = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
            on = self.steps[place] == step
            at, node = at[on] + 1, self.children[place[on]]
            piece = self.piece_at[node]
            ends.append(at[piece >= 0])
            ids.append(piece[piece >= 0])
            inside = at < len(chars)
            at, node = at[inside], node[inside]
        return np.concatenate(ends), np.concatenate(ids)

    def spelled_out(self, ids: list[int]) -> tuple[int, ...]:
        """Ids in which a character without a piece stands as the complement of its code point."""
        if min(ids, default=0) >= 0:
            return tuple(ids)
        return tuple(i for id_ in ids for i in ([id_] if id_ >= 0 else [self.byte_ids[b] for b in chr(~id_).encode()]))

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode()[1:]

