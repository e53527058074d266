"""Personal data in texts, found by anchor expansion.

One Aho-Corasick pass over a text reports its anchors: at-signs, plus signs, digits, URL
schemes and words that announce an account number.  Small local parsers then expand each
anchor to the span it belongs to and validate it.  Text without anchors costs one pass.

Kinds: ``email``, ``ip`` (four parts up to 255), ``card`` (16 to 19 digits passing Luhn),
``phone`` (a plus sign and 8 to 15 digits), ``account`` (a number announced as an account,
identity or passport number; an IBAN must pass its checksum) and ``login`` (user and password
in a URL).  Spans are in code points, end exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesledger.llm.documents import map_text, read_table

KINDS = ("email", "ip", "card", "phone", "account", "login")
BASE_KINDS = KINDS[:4]
#: Words that announce a personal identifier.
CUES = ("account", "acct", "iban", "passport", "ssn", "konto", "cuenta", "compte")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOGIN = re.compile(r"://([^\s/@:?#]++:[^\s/@?#]++)@")
NUMBER_AFTER_CUE = re.compile(
    r"(?:\x20?(?i:no\.?|nr\.?|number|id))?[\x20:#=]{1,4}"
    r"([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}|[0-9](?:[\x20-]?[0-9]){5,})(?![A-Za-z0-9])")
#: Characters of an IBAN by country.
IBAN_SIZES = {country: size for size, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}

Span = tuple[str, int, int]


def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for sign in "@+0123456789":
        automaton.add_word(sign, ("digit" if sign.isdigit() else sign, 1))
    automaton.add_word("://", ("login", 3))
    for cue in CUES:
        for form in {cue, cue.upper(), cue.capitalize()}:
            automaton.add_word(form, ("cue", len(form)))
    automaton.make_automaton()
    return automaton


def passes_luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def passes_iban(text: str) -> bool:
    plain = text.replace(" ", "").upper()
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def leading_iban(run: str) -> str:
    """The IBAN that groups of capitals and digits start with, or an empty text.

    Its country sets where it ends; for other countries the longest that passes counts.
    """
    groups = run.split(" ")
    for count in range(len(groups), 0, -1):
        size = sum(map(len, groups[:count]))
        iban = " ".join(groups[:count])
        if size >= 15 and size == IBAN_SIZES.get(run[:2], size) and passes_iban(iban):
            return iban
    return ""


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def span_finder() -> Callable[[str], list[Span]]:
    """A function from a text to its spans, ordered by kind and start.

    Per kind the leftmost match wins and matches do not overlap; a match that fails its
    validation is dropped together with the text it covers.
    """
    anchors = _anchors()

    def find(text: str) -> list[Span]:
        spans: list[Span] = []
        done = dict.fromkeys(("email", "ip", "card", "phone", "digit"), 0)
        for last, (anchor, length) in anchors.iter(text):
            at = last - length + 1
            if anchor == "digit":
                if at < done["digit"]:
                    continue
                run = at + 1
                while run < len(text) and "0" <= text[run] <= "9":
                    run += 1
                done["digit"] = run
                if at >= done["ip"] and (m := IP.match(text, at)):
                    done["ip"] = m.end()
                    if all(len(p) <= 3 and int(p or 0) <= 255
                           for p in (part.lstrip("0") for part in m[0].split("."))):
                        spans.append(("ip", at, m.end()))
                if at >= done["card"] and (m := CARD.match(text, at)):
                    done["card"] = m.end()
                    digits = _digits(m[0])
                    if 16 <= len(digits) <= 19 and passes_luhn(digits):
                        spans.append(("card", at, m.end()))
            elif anchor == "@":
                start = at
                while start > done["email"] and text[start - 1] in LOCAL_PART:
                    start -= 1
                if start < at and (m := DOMAIN.match(text, at + 1)):
                    done["email"] = m.end()
                    spans.append(("email", start, m.end()))
            elif anchor == "+":
                if at >= done["phone"] and (m := PHONE.match(text, at)):
                    done["phone"] = m.end()
                    if 8 <= len(_digits(m[0])) <= 15:
                        spans.append(("phone", at, m.end()))
            elif anchor == "login":
                if m := LOGIN.match(text, at):
                    spans.append(("login", *m.span(1)))
            elif not text[at - 1:at].isalnum() and (m := NUMBER_AFTER_CUE.match(text, last + 1)):
                if number := m[1] if m[1][0].isdigit() else leading_iban(m[1]):
                    spans.append(("account", m.start(1), m.start(1) + len(number)))
        return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])) if len(spans) > 1 else spans
    return find


def mask(text: str, spans: list[Span]) -> str:
    """Replace each span by its kind in brackets; overlapping spans become one."""
    parts, end = [], 0
    for kind, start, stop in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= end:
            parts += [text[end:start], f"[{kind}]"]
        end = max(end, stop)
    return "".join([*parts, text[end:]])


def personal_data(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key`` and ``spans`` (kind, start, end) of every row; a null text has none."""
    def start() -> Callable[[pa.RecordBatch], pa.RecordBatch]:
        find = span_finder()
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = [[dict(zip(("kind", "start", "end"), s)) for s in find(t)] if t else []
                     for t in batch.column("_text").to_pylist()]
            return pa.RecordBatch.from_arrays([batch.column("_key"), pa.array(found, kind)],
                                              ["_key", "spans"])
        return work

    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    kind = rows.schema["_key"].dataType.simpleString()
    return map_text(rows, "_text", f"_key {kind}, spans array<struct<kind:string,start:bigint,end:bigint>>",
                    start).withColumnRenamed("_key", key)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` masked and ``n_chars`` counted anew.

    All rows and columns stay; a null text stays null and keeps its ``n_chars``.
    """
    def start() -> Callable[[pa.RecordBatch], pa.RecordBatch]:
        find = span_finder()

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = [mask(t, found) if t and (found := find(t)) else t
                     for t in batch.column("text").to_pylist()]
            return batch.set_column(batch.schema.get_field_index("text"), "text",
                                    pa.array(texts, batch.schema.field("text").type))
        return work

    masked = map_text(docs, "text", docs.schema, start)
    if "n_chars" not in docs.columns:
        return masked
    length = F.coalesce(F.length("text"), F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return masked.withColumn("n_chars", length)


def joined_spans(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all documents: counts per kind, all spans, and a digest of the
    e-mail, IP, card and phone spans."""
    found = personal_data(read_table(spark, tables_dir, "documents", "doc_id", "text"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in BASE_KINDS],
                        F.sha2(joined_spans(base), 256).alias("base_sha256"),
                        joined_spans(F.col("spans")).alias("spans"))
