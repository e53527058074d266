"""Repairs the turns of damaged conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn and then pairs of a user and an
assistant turn.  A repair is a derivation in a weighted hypergraph.  Its items are the edits of
single turns (axioms) and the repaired beginnings of the conversation; a deduction joins a
beginning with an edit of the next turn, or with an inserted turn, to a longer beginning.  Every
deduction adds to the cost and to the end of the audit, the string of the edits' initials, so no
derivation is lighter than its parts.  The agenda can therefore take items in the order of (cost,
audit), as Knuth's generalisation of Dijkstra's algorithm does: what it takes is final, and the
first whole conversation it takes is the best repair.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
#: What a turn that breaks off adds if it stays.
BROKEN_OFF = 3
_BLANK, _ENDS = " \t\n\v\f\r", ".!?"
#: After nothing, a system, a user or an assistant turn: what may come next, and what is then last.
_NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
_WHOLE = ("", "a")
#: Turns that one agenda repairs; longer conversations are joined from such spans.
SPAN = 64

_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
_RESULT = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
           "audit string, turns array<struct<role:string,text:string>>")


def _faults(turns: list[tuple[str, str]]) -> Iterator[str]:
    """The first fault of each turn, or an empty string."""
    seen = set()
    for turn in turns:
        said = turn[1].rstrip(_BLANK)
        yield ("blank" if not said else "duplicate" if turn in seen
               else "truncated" if said[-1] not in _ENDS else "")
        seen.add(turn)


def _edits(role: str, fault: str) -> list[tuple[str, int, str]]:
    """Edits of one turn: the initial of the role it then has (none if deleted), cost, initial."""
    edits = [("", COSTS[DELETE], DELETE)]
    if fault not in ("blank", "duplicate"):
        more = BROKEN_OFF if fault == "truncated" else 0
        edits.append((role[:1] or "?", COSTS[KEEP] + more, KEEP))
        edits += [(new, COSTS[REROLE] + more, REROLE) for new in "ua" if new != role[:1]]
    return edits


def _lightest(edits: list[list[tuple[str, int, str]]], start: str, last: bool) -> dict[str, tuple[int, str]]:
    """The lightest (cost, audit) of a span of turns that follow ``start``, by the last role's initial.

    In the conversation's last span only the best whole conversation counts.
    """
    agenda: list[tuple] = [(0, "", 0, start, "")]
    for place, choices in enumerate(edits):
        for role, cost, initial in choices:
            heappush(agenda, (cost, initial, place, role, initial))
    begun: dict[int, dict[str, tuple[int, str]]] = {place: {} for place in range(len(edits) + 1)}
    edited: dict[int, set] = {place: set() for place in range(len(edits))}
    ends = begun[len(edits)]

    def join(cost: int, audit: str, place: int, after: str, role: str, edit: tuple[int, str], step: int) -> None:
        then = _NEXT[after].get(role) if role else after
        if then is not None and then not in begun[place + step]:
            heappush(agenda, (cost + edit[0], audit + edit[1], place + step, then, ""))

    while agenda:
        cost, audit, place, role, initial = heappop(agenda)
        if initial:
            edited[place].add((role, cost, initial))
            for after, (paid, so_far) in begun[place].items():
                join(paid, so_far, place, after, role, (cost, initial), 1)
        elif role not in begun[place]:
            begun[place][role] = (cost, audit)
            if place == len(edits) and (last and role in _WHOLE or len(ends) == len(_NEXT)):
                return {role: (cost, audit)} if last else ends
            for new, paid, by in edited.get(place, ()):
                join(cost, audit, place, role, new, (paid, by), 1)
            for new in "ua":
                join(cost, audit, place, role, new, (COSTS[INSERT], INSERT), 0)
    return ends


def cheapest_repair(turns: list[tuple[str, str]], faults: list[str]) -> tuple[int, str, list[tuple[str, str]]]:
    """Cost, audit and repaired turns of one conversation.

    Of repairs of equal cost the one with the first audit in ASCII order is taken.  Two such
    audits never begin with one another, as that would take an insertion more, so their order
    stays the same whatever follows and spans can be repaired one after another.
    """
    best = {"": (0, "")}
    for start in range(0, max(1, len(turns)), SPAN):
        edits = [_edits(role, fault) for (role, _), fault in zip(turns[start:start + SPAN], faults[start:start + SPAN])]
        ways: dict[str, tuple[int, str]] = {}
        for after, (cost, audit) in best.items():
            for end, (more, by) in _lightest(edits, after, start + SPAN >= len(turns)).items():
                ways[end] = min(ways.get(end, (cost + more, audit + by)), (cost + more, audit + by))
        best = ways
    cost, audit = min(best.values())

    repaired, given = [], iter(turns)
    for initial in audit:
        role, text = next(given) if initial != INSERT else ("", "")
        if initial != DELETE:
            needed = "assistant" if repaired and repaired[-1][0][:1] == "u" else "user"
            repaired.append((role if initial == KEEP else needed, text))
    return cost, audit, repaired


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repair conversations whose turns come one after another."""
    def result(conv: int | None, numbers: set[int], turns: list[tuple[str, str]]) -> tuple:
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        faults = list(_faults(turns))
        initials = [role[:1] for role, _ in turns]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        cost, audit, repaired = cheapest_repair(turns, faults)
        return (conv, gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit,
                [{"role": role, "text": text} for role, text in repaired])

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        names = [c.split()[0] for c in _RESULT.split(", ")]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 7 + [pa.string(), _TURNS])], names)

    conv, numbers, turns, done, held = None, set(), [], [], 0
    for batch in batches:
        for row, number, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if turns and row != conv:
                done.append(result(conv, numbers, turns))
                numbers, turns = set(), []
                if held > 1 << 22 or len(done) == 10_000:
                    yield batch_of(done)
                    done, held = [], 0
            conv = row
            turns.append((role, text))
            if number is not None:
                numbers.add(number)
            held += len(text)
    if turns:
        done.append(result(conv, numbers, turns))
    if done:
        yield batch_of(done)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation with its faults, the cheapest repair and the repaired ``turns``.

    ``turns`` has a row per turn: ``conv_id``, ``turn``, ``role``, ``text``; other columns are not
    read.  Turns are taken by number, nulls first, ties by role and text.  A null role or text
    counts as empty, and rows without a ``conv_id`` are one conversation.  The counts are ``gaps``
    (missing numbers between the first and the last turn), ``blank``, ``duplicate`` and
    ``truncated`` (by each turn's first fault) and ``illegal`` (neighbours whose roles can't follow
    one another).  Blank and duplicate turns are always deleted.  An empty table gives no rows.

    One task repairs a conversation, so its text must fit a task's memory, as it must fit a row.
    """
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    return rows.repartition("conv_id").sortWithinPartitions(*rows.columns).mapInArrow(_repair, _RESULT)


def conversation_repairs(turns: DataFrame) -> DataFrame:
    """The repairs with a digest of each repaired conversation in place of its turns."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    return repair_conversations(turns).withColumn("repaired_sha256", F.sha2(said, 256)).drop("turns")
