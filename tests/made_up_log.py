"""A made-up change log and a plain replay of it, for tests of order state."""

from __future__ import annotations

import datetime as dt
import json
import random

from salesledger import schemas

START = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
FIELDS = ("sales_rep", "region", "product", "amount", "order_date")


def made_up_changes(count: int, orders: int, seed: int = 1) -> list[dict]:
    """Creates, repeated creates, changes and deletes of a few orders, with nulls and bad amounts."""
    rng = random.Random(seed)
    rows: dict[int, dict] = {}
    changes = []
    for offset in range(count):
        order = rng.randrange(orders) * 7
        op = rng.choice("rccuuudd")
        if op != "d" and (order not in rows or rng.random() < 0.7):
            rows[order] = {"order_id": order, "sales_rep": rng.choice(["Ana", "ana", "Bo", None]), "region": rng.choice(["East", "West", None]),
                           "product": "Desk", "amount": rng.choice([0, 0.1, 0.2, 0.7, 100.25, 1e300, -1, None]),
                           "order_date": rng.choice(["2024-06-01", "2024-06-02 10:00:00", "soon", None])}
        changes.append({"partition": order % 2, "offset": offset, "at": START + dt.timedelta(hours=offset - rng.choice([0, 0, 5])),
                        "op": op, "order_id": order, "row": None if op == "d" else dict(rows[order])})
    return changes


def change_log(spark, changes: list[dict]):
    """The changes as the records of a topic, with a broken message among them."""
    records = [(None, bytearray(b"<html>"), "orders", 0, -1, START, 0)]
    for c in changes:
        event = {"before": {"order_id": c["order_id"]} if c["op"] == "d" else None, "after": c["row"], "op": c["op"]}
        records.append((None, bytearray(json.dumps(event).encode()), "orders", c["partition"], c["offset"], c["at"], 0))
    return spark.createDataFrame(records, schemas.CHANGE_LOG)


def read_row(row: dict) -> tuple:
    """The five fields of an order as the library reads them."""
    day = None if row["order_date"] in (None, "soon") else dt.date.fromisoformat(row["order_date"][:10])
    amount = None if row["amount"] is None else float(row["amount"])
    return row["sales_rep"], row["region"], row["product"], amount, day


def replay(changes: list[dict]) -> dict[int, tuple]:
    """The orders that exist after all changes."""
    orders: dict[int, tuple] = {}
    for c in changes:
        orders.pop(c["order_id"], None)
        if c["row"]:
            orders[c["order_id"]] = read_row(c["row"])
    return orders
