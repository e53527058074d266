"""Conversation repairs against all edits tried turn by turn.  All turns are made up."""

from __future__ import annotations

import hashlib
import random
import re

from salesledger.llm.turn_repair import cheapest_repair, conversation_repairs, repair_conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, cost string"
AFTER = {"": "su", "s": "u", "u": "a", "a": "u"}


def first_faults(turns: list[tuple[str, str]]) -> list[str]:
    faults = []
    for place, (role, text) in enumerate(turns):
        said = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not said else "duplicate" if (role, text) in turns[:place]
                      else "truncated" if said[-1] not in ".!?" else "")
    return faults


def all_edits(turns: list[tuple[str, str]], faults: list[str]) -> tuple[int, str]:
    """The least (cost, audit) by the role that the repaired turns so far end with."""
    def inserted(ways: dict) -> dict:
        for _ in range(3):
            for last, (cost, audit) in list(ways.items()):
                for role in set(AFTER[last]) - {"s"}:
                    ways[role] = min(ways.get(role, (10 ** 9, "")), (cost + 3, audit + "I"))
        return ways

    ways = inserted({"": (0, "")})
    for (role, _), fault in zip(turns, faults):
        then: dict = {}
        for last, (cost, audit) in ways.items():
            options = [(last, 4, "D")]
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                options += [(new, paid + more, by) for new, paid, by in ((role[:1] or "?", 0, "K"), ("u", 3, "R"), ("a", 3, "R"))
                            if new in AFTER[last]]
            for new, paid, by in options:
                then[new] = min(then.get(new, (10 ** 9, "")), (cost + paid, audit + by))
        ways = inserted(then)
    return min(way for last, way in ways.items() if last in ("", "a"))


def made_up_turns(rng: random.Random, count: int) -> list[tuple[str, str]]:
    return [(rng.choice(["user", "user", "assistant", "assistant", "system", "", "tool"]),
             rng.choice(["", " \n", "yes.", "no", f"{rng.random()}!", f"{rng.random()}?", f"{rng.random()}"])) for _ in range(count)]


def test_same_repair_as_all_edits():
    rng = random.Random(2)
    for _ in range(600):
        turns = made_up_turns(rng, rng.choice([0, 1, 2, 3, 4, 6, 9, 63, 64, 65, 150]))
        faults = first_faults(turns)
        cost, audit, repaired = cheapest_repair(turns, faults)
        assert (cost, audit) == all_edits(turns, faults)
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in repaired))


def test_rows_of_odd_conversations(spark):
    rng = random.Random(4)
    expected, rows = {}, []
    for conv in [None, *range(40)]:
        turns = made_up_turns(rng, rng.randint(1, 7))
        numbers = [None if rng.random() < 0.1 else place * rng.choice([1, 2]) for place in range(len(turns))]
        own = sorted(zip(numbers, turns), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
        rows += [(conv, number, role or None, text or None, "extra") for number, (role, text) in own]
        known, turns = {n for n in numbers if n is not None}, [turn for _, turn in own]
        faults = first_faults(turns)
        cost, audit, repaired = cheapest_repair(turns, faults)
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:])]
        expected[conv] = (max(known) - min(known) + 1 - len(known) if known else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
                          sum(p not in ("su", "ua", "au") for p in pairs), cost, audit,
                          hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest())
    rng.shuffle(rows)
    got = conversation_repairs(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == expected
    assert len(got) == len(expected)


def test_repaired_turns(spark):
    rows = [(1, 0, "user", "Hello.", ""), (1, 1, "user", "Hello.", ""), (1, 4, "assistant", "Good day.", ""), (1, 5, "user", "And you?", "")]
    result = repair_conversations(spark.createDataFrame(rows, SCHEMA)).first()
    assert (result.gaps, result.duplicate, result.cost, result.audit) == (2, 1, 7, "KDKKI")
    assert [tuple(t) for t in result.turns] == [("user", "Hello."), ("assistant", "Good day."), ("user", "And you?"), ("assistant", "")]
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
