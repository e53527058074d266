"""Current orders, first deliveries and late events, each against a brute-force answer
computed in plain Python from the same records."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from salesledger.functions.dates import order_day
from salesledger.plans import change_feed, inputs
from tests.test_change_events import python_disposition

FOLDERS = ["odd", "sf0.001"]


def _event(value: bytes) -> dict:
    obj = json.loads(bytes(value).decode("utf-8"))
    return obj["payload"] if "payload" in obj else obj


def _python_day(text):
    import re
    if text is None:
        return None
    for pattern, fmt in ((r"[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"),
                         (r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
                          "%Y-%m-%d %H:%M:%S")):
        if re.fullmatch(pattern, text):
            try:
                return dt.datetime.strptime(text, fmt).date()
            except ValueError:
                return None
    return None


def _records(spark, tables):
    log = inputs.decoded_changes(spark, tables).select("partition", "offset", "value")
    return [(r["partition"], r["offset"], r["value"]) for r in log.collect()]


def _python_current_orders(records):
    newest = {}
    for partition, offset, value in records:
        op, disposition = python_disposition(value)
        if disposition in ("tombstone", "malformed") or op not in ("c", "r", "u", "d"):
            continue
        event = _event(value)
        after = event.get("after") if isinstance(event.get("after"), dict) else None
        oid = after.get("order_id") if after else None
        if op == "d" and oid is None and isinstance(event.get("before"), dict):
            oid = event["before"].get("order_id")
        if not isinstance(oid, int) or isinstance(oid, bool):
            continue
        if oid not in newest or (offset, partition) > newest[oid][0]:
            newest[oid] = ((offset, partition), op, after)
    out = []
    for oid, (_, op, after) in newest.items():
        if op == "d" or not after:
            continue
        amount = after.get("amount")
        amount = float(amount) if isinstance(amount, (int, float)) and not isinstance(
            amount, bool) else None
        date = after.get("order_date")
        if isinstance(date, str):
            day = _python_day(date)
        elif isinstance(date, int) and not isinstance(date, bool):
            day = dt.date(1970, 1, 1) + dt.timedelta(days=date)
        else:
            day = None
        text = [after.get(k) if isinstance(after.get(k), str) else None
                for k in ("sales_rep", "region", "product")]
        out.append((oid, *text, amount, day))
    return sorted(out, key=lambda r: r[0])


@pytest.mark.parametrize("folder", FOLDERS)
def test_current_orders_match_brute_force(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    got = sorted((tuple(r) for r in change_feed.apply_updates_deletes(spark, tables).collect()),
                 key=lambda r: r[0])
    assert got == _python_current_orders(_records(spark, tables))


def test_replayed_changes_leave_current_orders_unchanged(spark, data_dir, tmp_path):
    tables = os.path.join(data_dir, "odd")
    path = str(tmp_path / "current_orders")
    changes = inputs.decoded_changes(spark, tables)
    change_feed.merge_into_current_orders(spark, changes, path, buckets=4)
    once = sorted(tuple(r) for r in change_feed.read_current_orders(spark, path).collect())
    change_feed.merge_into_current_orders(spark, changes, path, buckets=4)
    twice = sorted(tuple(r) for r in change_feed.read_current_orders(spark, path).collect())
    assert once == twice


def test_merge_in_two_halves_equals_one_merge(spark, data_dir, tmp_path):
    tables = os.path.join(data_dir, "sf0.001")
    changes = inputs.decoded_changes(spark, tables)
    split = 500
    # Apply the later half first: an older record arriving after a newer one changes nothing.
    path = str(tmp_path / "halves")
    change_feed.merge_into_current_orders(spark, changes.where(f"offset >= {split}"), path, 4)
    change_feed.merge_into_current_orders(spark, changes.where(f"offset < {split}"), path, 4)
    halves = sorted(tuple(r) for r in change_feed.read_current_orders(spark, path).collect())
    whole = sorted(tuple(r) for r in change_feed.apply_updates_deletes(spark, tables).collect())
    assert halves == whole


@pytest.mark.parametrize("folder", FOLDERS)
def test_skip_loaded_orders_match_brute_force(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    staged = {r[0] for r in inputs.staged_orders(spark, tables).select("order_id").collect()}
    first, no_id = {}, []
    for partition, offset, value in _records(spark, tables):
        if python_disposition(value)[1] != "accepted":
            continue
        oid = _event(value)["after"].get("order_id")
        if oid is None:
            no_id.append((partition, offset, None))
        elif oid not in first or offset < first[oid][1]:
            first[oid] = (partition, offset, oid)
    expected = sorted([r for oid, r in first.items() if oid not in staged] + no_id,
                      key=lambda r: (r[0], r[1]))
    got = sorted((tuple(r) for r in change_feed.skip_loaded_orders(spark, tables).collect()),
                 key=lambda r: (r[0], r[1]))
    assert got == expected


def test_late_events_are_dated_before_their_message(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    rows = change_feed.late_change_events(spark, tables).collect()
    assert rows
    for r in rows:
        assert r["order_day"] < r["message_day"]
        assert r["days_late"] == (r["message_day"] - r["order_day"]).days


def test_order_day_rule(spark):
    # Made-up date texts covering every accepted and rejected layout.
    texts = ["2024-03-14", "2024-03-14 17:00:00", "2024-03-14T09:12:00Z", "", "N/A", "tbd",
             "31/01/2024", "2024-13-45", "2024-02-30", "2024-02-29", " 2024-03-14",
             "2024-03-14 ", "2024-3-14", "2024-03-14 25:00:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "order_date string")
    got = [r[0] for r in df.select(order_day(df["order_date"])).collect()]
    assert got == [_python_day(t) for t in texts]
    assert got[0] == got[1] == dt.date(2024, 3, 14) and got[9] == dt.date(2024, 2, 29)
