"""Secrets in texts, found by reading them as source code and configuration.

The scan lexes every ``name = literal`` and ``name: literal`` pair, quoted or as an unquoted
value (.env, INI, properties, YAML, options and URL parameters), follows names that are assigned
from other names, whichever comes first, and scores each literal by how sensitive its target name is.  Three fixed rules run on the same lexed text: a value
after a secret's name (``assign``), access key ids (``access``) and long hexadecimal runs
(``hex``).  ``literal`` marks what only the scored pairs find.  Spans are in code points, end
exclusive.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesledger.llm.documents import map_text, read_table
from salesledger.llm.pii import joined_spans

KINDS = ("assign", "access", "hex", "literal")
BASE_KINDS = KINDS[:3]

ASSIGN = re.compile(
    rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I)
ASSIGN_NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]{24,}")

#: A whole name and the sign after it.
PAIR = re.compile(rb"""(?<![A-Za-z0-9_.-])([A-Za-z0-9_.-]++)["'\]]{0,2}+[\x20\t]*+[=:]""")
#: A quoted string with its escapes, or another name that ends the statement.
VALUE_AFTER = re.compile(
    rb"""[=>]?[\x20\t]*+(?:"((?:[^"\\\n]|\\.)++)"|'((?:[^'\\\n]|\\.)++)'|([A-Za-z_][A-Za-z0-9_.]*+)(?=[\x20\t]*+(?:[;,)\n]|$)))""")
#: An unquoted value that fills its line up to a comment.
BARE_VALUE = re.compile(rb"""[\x20\t]*+(?!(?<=\s)#)(\S++)(?=[\x20\t\r]*+(?:\n|$|[#;]|//))""")
#: One of several unquoted values in a line: an option or a URL's parameter, or an entry between braces.
INNER_VALUE = re.compile(rb"""(?:(?<==)|\x20++)([^\s&,;(){}\[\]"'=]++)(?=[\s&]|$|\x20*+[,}])""")
#: A name that ends like a statement, a call or a subscript: code, not a configuration value.
EXPRESSION = re.compile(rb"""[A-Za-z_.]++(?:[;,)]+|[(\[](?:["'A-Za-z_].*)?[)\]][;,]?)""")
NAME_WORDS = re.compile(rb"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")

#: How sensitive the words of a target name are.
NAME_SCORES = {b"password": 3, b"passwd": 3, b"passphrase": 3, b"pwd": 3, b"pass": 2, b"secret": 3,
               b"token": 3, b"credential": 3, b"credentials": 3, b"private": 1, b"auth": 2,
               b"access": 1, b"api": 1, b"key": 1, b"signing": 1, b"encryption": 1}
#: Literals that, as a whole, stand for a value given elsewhere.
PLACEHOLDER = re.compile(
    rb"<.*>|\$?\{.*\}|\$\(.*\)|\$(?:[A-Z0-9_]+|[a-z_]+)|%.*%|(?i:x+|\*+|changeme|(?:example|your)[a-z_.-]*|none|null|true|false)")
#: A passphrase: four or more plain words.
PASSPHRASE = re.compile(rb"[a-z]+(?: [a-z]+){3,}")
LEAST_SCORE = 4


def name_score(name: bytes) -> int:
    return sum(NAME_SCORES.get(word.lower(), 0) for word in NAME_WORDS.findall(name))


def literal_score(value: bytes) -> int:
    """0 for what cannot be a secret, else 1 to 3 by length and mix of characters."""
    if len(value) < 6 or PLACEHOLDER.fullmatch(value):
        return 0
    if b" " in value:
        return int(PASSPHRASE.fullmatch(value) is not None)
    return 1 + _mixed(value) + (len(value) >= 16)


def _mixed(value: bytes) -> bool:
    return any(48 <= c < 58 for c in value) and any(c >= 65 for c in value)


def name_literal_pairs(text: bytes) -> Iterator[tuple[bytes, int, int]]:
    """(name, start, end) of the literal each name gets, in one pass over the text.

    A name assigned from another name gets that one's latest literal, or its first one where the
    text defines it later.  In ``name: type = value`` and ``key: NAME=value`` both names count.
    """
    constants: dict[bytes, tuple[int, int]] = {}
    waiting: dict[bytes, list[tuple[bytes, bytes, tuple[int, int] | None]]] = {}
    replaced: set[tuple[int, int] | None] = set()
    line_end = last_end = 0
    outer = b""

    def settle(name: bytes, target: bytes, span: tuple[int, int]) -> Iterator[tuple[bytes, int, int]]:
        """Give ``name`` a literal, and all names that wait for it."""
        given = [(name, target, None)]
        while given:
            name, target, own = given.pop()
            replaced.add(own)
            constants[name] = span
            yield target, *span
            given += waiting.pop(name, [])

    for pair in PAIR.finditer(text):
        name, at = pair[1].lstrip(b"0123456789.-"), pair.end()
        first = at > line_end
        if first:
            line_end = text.find(b"\n", at) % (len(text) + 1)
        target = outer + b" " + name if outer and not text[last_end:pair.start()].strip(b" \t") else name
        outer, last_end = (name if text[at - 1:at] == b":" else b""), at

        value, span, source = VALUE_AFTER.match(text, at), None, None
        if value and value[3]:
            source = value[3]
        elif value:
            span = value.span(1 if value[1] else 2)
        if not span and source not in constants:
            if first and (bare := BARE_VALUE.match(text, at)) and not EXPRESSION.fullmatch(bare[1]):
                source, span = bare[1], bare.span(1)
            elif (inner := INNER_VALUE.match(text, at)) and _mixed(inner[1]):
                source, span = inner[1], inner.span(1)
        span = constants.get(source, span)
        if span and (source is None or source in constants):
            yield from settle(name, target, span)
        elif source:
            waiting.setdefault(source, []).append((name, target, span))
    # What no name explains is an unquoted literal; the names that wait for its name come after it.
    names = {entry[0] for entries in waiting.values() for entry in entries}
    rest = [(source in names, *entry) for source, entries in waiting.items() for entry in entries]
    for _, name, target, span in sorted(rest, key=lambda entry: entry[0]):
        if span and span not in replaced:
            yield from settle(name, target, span)


def _assigned(text: bytes) -> Iterator[tuple[str, int, int]]:
    lower, starts = text.lower(), set()
    for name in ASSIGN_NAMES:
        at = lower.find(name)
        while at >= 0:
            starts.add(at)
            at = lower.find(name, at + 1)
    end = 0
    for at in sorted(starts):
        if at >= end and (m := ASSIGN.match(text, at)):
            end = m.end()
            if len(m[1]) >= 6:
                yield "assign", at, end


def find_secrets(text: bytes) -> list[tuple[str, int, int]]:
    """Spans of a UTF-8 text, ordered by start, then kind.

    Per kind the leftmost match wins and matches do not overlap; matches that are too short
    are dropped with the text they cover.
    """
    spans = list(_assigned(text))
    if b"AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    spans.sort(key=lambda s: s[1])
    starts, ends = [s[1] for s in spans], list(accumulate((s[2] for s in spans), max))
    seen = set()
    for name, start, end in name_literal_pairs(text):
        if (start, end) not in seen and (score := name_score(name)):
            value, before = literal_score(text[start:end]), bisect_right(starts, start)
            if value and score + value >= LEAST_SCORE and not (before and ends[before - 1] >= end):
                seen.add((start, end))
    spans += [("literal", *span) for span in seen]
    spans.sort(key=lambda s: (s[1], KINDS.index(s[0])))
    if text.isascii():
        return spans
    points, last = {0: 0}, 0
    for at in sorted({at for span in spans for at in span[1:]}):
        points[at] = points[last] + len(text[last:at].decode("utf-8", "ignore"))
        last = at
    return [(kind, points[start], points[end]) for kind, start, end in spans]


def secrets(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key`` and ``spans`` (kind, start, end) of every row; a null text has none."""
    def start() -> Callable[[pa.RecordBatch], pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = [[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t)] if t else []
                     for t in batch.column("_text").to_pylist()]
            return pa.RecordBatch.from_arrays([batch.column("_key"), pa.array(found, kind)],
                                              ["_key", "spans"])
        return work

    rows = docs.select(F.col(key).alias("_key"), F.col(text).cast("binary").alias("_text"))
    kind = rows.schema["_key"].dataType.simpleString()
    return map_text(rows, "_text", f"_key {kind}, spans array<struct<kind:string,start:bigint,end:bigint>>",
                    start).withColumnRenamed("_key", key)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents: counts per fixed rule, all spans, and a digest of the
    fixed rules' spans."""
    found = secrets(read_table(spark, tables_dir, "documents", "doc_id", "text"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in BASE_KINDS],
                        F.sha2(joined_spans(base), 256).alias("base_sha256"),
                        joined_spans(F.col("spans")).alias("spans"))
