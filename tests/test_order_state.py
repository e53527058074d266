"""Order versions, the range table and the live facts against a plain replay of a made-up log."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import defaultdict

from pyspark.sql import functions as F

from salesledger import schemas
from salesledger.functions.events import decode_change_log
from salesledger.operators.upsert import change_records, newest_per_order
from salesledger.operators.versions import order_versions, orders_as_of
from salesledger.plans import change_feed
from salesledger.sinks.order_ranges import OrderRanges, merge_report
from salesledger.streaming.live_facts import LiveFactTables, run_live_facts, write_live_batch
from tests.made_up_log import START, change_log, made_up_changes, read_row, replay


def _records(spark, changes):
    return change_records(decode_change_log(change_log(spark, changes)))


def _orders(df) -> dict[int, tuple]:
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def _files(folder: str) -> dict[str, int]:
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{folder}/*/*.parquet")}


def test_versions_match_a_replay(spark):
    changes = made_up_changes(400, 30)
    expected, open_version = [], {}
    for c in changes:
        order, fields = c["order_id"], read_row(c["row"]) if c["row"] else None
        last = open_version.get(order)
        if last and last["to"] is None:
            if fields == last["fields"]:
                continue
            last["to"] = c["at"]
        if fields:
            open_version[order] = {"order": order, "version": last["version"] + 1 if last else 1,
                                   "fields": fields, "from": c["at"], "to": None}
            expected.append(open_version[order])
    versions = order_versions(_records(spark, changes)).cache()
    got = {tuple(r)[:7] + (r.valid_from.astimezone(dt.timezone.utc), r.valid_to and r.valid_to.astimezone(dt.timezone.utc))
           for r in versions.collect()}
    assert got == {(v["order"], v["version"], *v["fields"], v["from"], v["to"]) for v in expected}
    assert _orders(versions.where("valid_to IS NULL").drop("version", "valid_from", "valid_to")) == replay(changes)
    moment = START + dt.timedelta(hours=200)
    assert _orders(orders_as_of(versions, moment)) == {
        v["order"]: v["fields"] for v in expected if v["from"] <= moment and (v["to"] is None or v["to"] > moment)}


def test_open_versions_are_the_current_orders(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    versions = change_feed.order_version_history(spark, tables)
    now = versions.where("valid_to IS NULL").drop("version", "valid_from", "valid_to")
    assert _orders(now) == _orders(change_feed.apply_updates_deletes(spark, tables))


def test_merge_rewrites_only_ranges_with_a_changed_order(spark, tmp_path):
    first, second = made_up_changes(300, 40), made_up_changes(340, 40)[300:]
    # The later changes reach only the lower half of the ids, and one higher order stays as it is.
    second = [c for c in second if c["order_id"] < 100]
    before, after = replay(first), replay(first + second)
    same = max(o for o in before if o > 200)
    again = [c for c in first if c["order_id"] == same][-1] | {"offset": 999}
    table = OrderRanges(str(tmp_path / "orders"), range_ids=50)
    table.merge(_records(spark, first))
    assert _orders(table.orders(spark)) == before
    files = _files(table.path)
    report = merge_report(table, table.merge(_records(spark, second + [again]))).collect()
    assert _orders(table.orders(spark)) == after

    changed = {o for o in before.keys() | after.keys() if before.get(o) != after.get(o)}
    ranges = {o - o % 50 for o in changed}
    assert ranges and 200 not in ranges
    assert {r.order_id for r in report} == before.keys() | after.keys()
    for r in report:
        old, new = before.get(r.order_id), after.get(r.order_id)
        kind = "inserted" if old is None else "deleted" if new is None else "updated" if old != new else "unchanged"
        assert (r.change, r.range_start, r.rewritten) == (kind, r.order_id - r.order_id % 50, r.range_start in ranges)
        assert tuple(r)[1:6] == (new or (None,) * 5)
    kept = {f: t for f, t in files.items() if int(f.split("range_start=")[1].split("/")[0]) not in ranges}
    assert kept and kept.items() <= _files(table.path).items()

    # Neither the same records again nor older ones change anything.
    files = _files(table.path)
    for records in (second + [again], first):
        assert table.merge(_records(spark, records)).where("changed").count() == 0
    assert _files(table.path) == files


def test_a_merge_shuffles_its_orders_once(spark, tmp_path, capsys):
    table = OrderRanges(str(tmp_path / "orders"), range_ids=50)
    changes = _records(spark, made_up_changes(300, 40))
    table.merge(changes)
    assert len(_files(table.path)) == len(glob.glob(f"{table.path}/range_start=*"))
    compared = table.compare(newest_per_order(changes).localCheckpoint())
    capsys.readouterr()
    compared.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Join" not in plan


def _expected_facts(changes) -> dict[tuple, tuple]:
    facts = defaultdict(list)
    for rep, region, _, amount, day in replay(changes).values():
        if None not in (rep, region, day, amount) and amount >= 0:
            facts[rep, region, day].append(amount)
    return {key: (round(sum(amounts), 9), len(amounts)) for key, amounts in facts.items()}


def _facts(spark, tables: LiveFactTables) -> dict[tuple, tuple]:
    rows = tables.read_facts(spark).collect()
    assert len({tuple(r)[:3] for r in rows}) == len(rows)
    return {tuple(r)[:3]: (round(r.total_amount, 9), r.order_count) for r in rows}


def test_live_facts_over_batches_and_a_restart(spark, tmp_path):
    changes, source = made_up_changes(240, 25, seed=6), str(tmp_path / "log")
    tables = LiveFactTables(str(tmp_path / "live"))
    for upto in (0, 80, 160):
        change_log(spark, changes[upto:upto + 80]).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(schemas.CHANGE_LOG).option("maxFilesPerTrigger", 1).parquet(source)
        run_live_facts(stream, tables)
        assert _facts(spark, tables) == _expected_facts(changes[:upto + 80])


def test_a_repeated_batch_counts_once(spark, tmp_path, monkeypatch):
    changes = made_up_changes(150, 20, seed=9)
    tables = LiveFactTables(str(tmp_path))
    write_live_batch(change_log(spark, changes[:100]), 0, tables)
    last = change_log(spark, changes[100:])

    # The batch stops after it replaced the orders but before it replaced the facts.
    with monkeypatch.context() as broken:
        def stop(*_, **__):
            raise RuntimeError("stopped")
        broken.setattr("salesledger.streaming.live_facts.replace_partitions", stop)
        try:
            write_live_batch(last, 1, tables)
        except RuntimeError:
            pass
    assert _orders(tables.orders.orders(spark)) == replay(changes)
    for _ in range(2):
        write_live_batch(last, 1, tables)
        assert _facts(spark, tables) == _expected_facts(changes)
    assert tables.read_totals(spark).where(F.col("order_count") < 0).count() == 0
