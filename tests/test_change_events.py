"""Decoding change events: every record gets one disposition and typed fields.

A plain-Python decoder written straight from the disposition rules is the brute-force
reference; the Spark decoder must agree with it record by record.
"""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from salesledger import schemas
from salesledger.functions.events import accepted_rows, decode_change_log
from salesledger.sources.tables import read_change_log


def _reject_constant(name):
    raise ValueError(name)


def _is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool)


def _is_number(v) -> bool:
    return (_is_int(v) or isinstance(v, float))


def python_disposition(value: bytes | None) -> tuple[str | None, str]:
    """(op, disposition) of one message, judged by the rules in plain Python."""
    if value is None or len(value) == 0:
        return None, "tombstone"
    try:
        obj = json.loads(bytes(value).decode("utf-8"), parse_constant=_reject_constant)
    except (UnicodeDecodeError, ValueError):
        return None, "malformed"
    if not isinstance(obj, dict):
        return None, "malformed"
    event = obj["payload"] if "payload" in obj else obj
    if not isinstance(event, dict):
        return None, "malformed"
    op = event.get("op") if isinstance(event.get("op"), str) else None
    if op not in ("c", "r"):
        return op, "skipped_op"
    after = event.get("after")
    if not isinstance(after, dict) or not after:
        return op, "no_row"
    if "order_id" in after and not (after["order_id"] is None or _is_int(after["order_id"])):
        return op, "bad_type"
    if "amount" in after and not (after["amount"] is None or _is_number(after["amount"])):
        return op, "bad_type"
    if "order_date" in after and not (after["order_date"] is None
                                      or isinstance(after["order_date"], str)):
        return op, "bad_type"
    if after.get("amount") is None or after["amount"] < 0:
        return op, "rejected"
    return op, "accepted"


# Made-up messages for the test: every disposition, wrapped and bare, and broken bytes.
MESSAGES = [
    None,
    b"",
    b"\xff\xfe{}",
    b'{"op": "c", "after": {"order_id": 1',
    b"[1]",
    b"<html>503</html>",
    b'{"payload": null, "schema": {}}',
    b'{"payload": [1, 2]}',
    b'{"op": "u", "after": {"order_id": 2, "amount": 5.0}}',
    b'{"op": "d", "before": {"order_id": 3}, "after": null}',
    b'{"after": {"order_id": 4, "amount": 5.0}}',
    b'{"op": 1, "after": {"order_id": 4, "amount": 5.0}}',
    b'{"op": "c", "after": null}',
    b'{"op": "c", "after": {}}',
    b'{"op": "c", "after": "text"}',
    b'{"op": "c"}',
    b'{"op": "c", "after": {"order_id": "5", "amount": 5.0}}',
    b'{"op": "c", "after": {"order_id": 1.5, "amount": 5.0}}',
    b'{"op": "c", "after": {"order_id": 6, "amount": "AMNP"}}',
    b'{"op": "c", "after": {"order_id": 7, "amount": 5.0, "order_date": 19797}}',
    b'{"op": "c", "after": {"order_id": 8, "amount": null}}',
    b'{"op": "c", "after": {"order_id": 9}}',
    b'{"op": "c", "after": {"order_id": 10, "amount": -0.01}}',
    b'{"op": "c", "after": {"order_id": 11, "amount": 0}}',
    b'{"op": "r", "after": {"order_id": 12, "amount": 10, "order_date": "2024-03-14"}}',
    b'{"schema": {}, "payload": {"op": "c", "after": {"order_id": 13, "amount": 2.5,'
    b' "sales_rep": "Ana", "region": "East", "product": "P", "order_date": "2024-03-14 10:00:00",'
    b' "coupon_code": "X1"}}}',
    b'{"op": "c", "after": {"order_id": null, "amount": 1.0, "order_date": null}}',
    '{"op": "c", "after": {"order_id": 14, "amount": 3.0, "region": "Süd"}}'.encode(),
]


def _log(spark, messages):
    rows = [(None, m, "orders", 0, i, None, 0) for i, m in enumerate(messages)]
    return spark.createDataFrame(rows, schemas.CHANGE_LOG).withColumn(
        "timestamp", F.lit("2024-03-15 00:00:00").cast("timestamp"))


def test_made_up_messages_match_python_rules(spark):
    decoded = decode_change_log(_log(spark, MESSAGES))
    got = {r["offset"]: (r["op"], r["disposition"]) for r in decoded.collect()}
    assert got == {i: python_disposition(m) for i, m in enumerate(MESSAGES)}


def test_every_disposition_occurs_in_made_up_messages():
    seen = {python_disposition(m)[1] for m in MESSAGES}
    assert seen == {"tombstone", "malformed", "skipped_op", "no_row", "bad_type", "rejected",
                    "accepted"}


def test_accepted_rows_are_typed(spark):
    rows = {r["order_id"]: r for r in accepted_rows(decode_change_log(_log(spark, MESSAGES)))
            .collect()}
    assert rows[13]["amount"] == 2.5 and rows[13]["sales_rep"] == "Ana"
    assert str(rows[13]["order_date"]) == "2024-03-14"
    assert rows[13]["order_date_text"] == "2024-03-14 10:00:00"
    assert rows[11]["amount"] == 0.0
    assert rows[14]["region"] == "Süd"
    assert None in rows and rows[None]["order_date"] is None


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_stored_change_log_matches_python_rules(spark, data_dir, folder):
    path = os.path.join(data_dir, folder, "order_changes.parquet")
    log = read_change_log(spark, path)
    decoded = {(r["partition"], r["offset"]): (r["op"], r["disposition"])
               for r in decode_change_log(log).collect()}
    expected = {(r["partition"], r["offset"]): python_disposition(r["value"])
                for r in log.select("partition", "offset", "value").collect()}
    assert decoded == expected
