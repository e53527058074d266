"""Recovery jobs on made-up orders: reloaded days, replayed dead letters, merged and replaced tables."""

from __future__ import annotations

import base64
import datetime as dt
import glob
import json
import os
from collections import Counter

from pyspark.sql import functions as F

from salesledger import schemas
from salesledger.functions.dates import with_order_day
from salesledger.functions.events import decode_change_log
from salesledger.operators.reconcile import day_differences, last_loads
from salesledger.plans import change_feed, recovery
from salesledger.sinks.day_warehouse import DayWarehouse
from salesledger.sinks.store import Store
from salesledger.sinks.versioned import VersionedTable
from salesledger.streaming.consumer import ConsumerTables, write_consumer_batch
from salesledger.streaming.dead_letters import replay_dead_letters, waiting_dead_letters
from salesledger.workspace import cut_lineage

NAN = float("nan")
AT = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
DAY = dt.date(2024, 1, 1)


def _orders(spark, rows):
    return with_order_day(spark.createDataFrame(rows, schemas.SOURCE_ORDERS))


def _staged(spark, rows):
    return with_order_day(spark.createDataFrame(rows, schemas.STAGED_ORDERS))


def _day(number: int) -> dt.date:
    return dt.date(2024, 1, number)


def test_reload_touches_only_changed_days(spark, tmp_path):
    def row(order, day, amount=1.0, rep="Ana", at=""):
        return order, rep, "East", None, amount, f"2024-01-{day:02d}{at}"
    hour, later = AT - dt.timedelta(hours=2), AT - dt.timedelta(hours=1)
    loaded = [
        # Day 1 is as loaded, and its earlier load doesn't count.
        *[(*row(i, 1), later, "b") for i in range(3)], (*row(9, 1, 99.0), hour, "z"),
        (*row(10, 2), hour, "c"), (*row(11, 2), hour, "c"),     # one amount changes
        (*row(20, 3), hour, "d"), (*row(20, 3), hour, "d"),     # a repeated row goes
        (*row(30, 4), hour, "e"),                               # all rows go
        (*row(40, 6), hour, "f"),                               # the rep's name goes
        (*row(None, 7, NAN), hour, "g"), (*row(50, 1)[:5], "soon", hour, "g"),
    ]
    source = [*[row(i, 1) for i in range(3)], row(10, 2), row(11, 2, 5.0), row(20, 3), row(25, 5), row(25, 5, at=" 10:00:00"),
              row(40, 6, rep=None), row(None, 7, NAN), (1, "Ana", "East", None, 1.0, "soon")]
    orders, staged = _orders(spark, source), _staged(spark, loaded)
    store, warehouse = Store(str(tmp_path)), DayWarehouse(str(tmp_path))
    warehouse.load_days(_staged(spark, [r for r in loaded if r[-1] in "bcdef"]))
    before = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{tmp_path}/warehouse/*/*=2024-01-0[1457]/*.parquet")}

    outcomes = recovery.reload_days(orders, staged, store, warehouse, AT)
    assert {tuple(r) for r in outcomes.collect()} == {
        (_day(1), 3, 3, 0, 0, "current"), (_day(2), 2, 2, 1, 1, "reloaded"), (_day(3), 1, 2, 0, 1, "reloaded"),
        (_day(4), 0, 1, 0, 1, "rejected"), (_day(5), 2, 0, 2, 0, "rejected"), (_day(6), 1, 1, 1, 1, "reloaded"),
        (_day(7), 1, 1, 0, 0, "current")}
    again = store.read_staging(spark)
    assert Counter(r[0] for r in again.select("_load_id").collect()) == {
        f"reload-20240301T000000-2024-01-0{day}": rows for day, rows in {2: 2, 3: 1, 5: 2, 6: 1}.items()}
    facts = {r.order_date: (r.total_amount, r.order_count) for r in warehouse.read_facts(spark).collect()}
    assert facts == {_day(1): (3.0, 3), _day(2): (6.0, 2), _day(3): (1.0, 1), _day(4): (1.0, 1)}
    kpis = {r.report_date: r.active_reps for r in warehouse.read_kpis(spark).collect()}
    assert kpis == {_day(1): 1, _day(2): 1, _day(3): 1, _day(4): 1, _day(6): 0}
    after = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{tmp_path}/warehouse/*/*=2024-01-0[1457]/*.parquet")}
    assert before and after == before

    # With the new loads in staging, nothing is left to reload.
    both = staged.unionByName(with_order_day(again))
    kinds = {r.order_day: r.outcome for r in recovery.reload_days(orders, both, store, warehouse, AT).collect()}
    assert set(kinds.values()) == {"current", "rejected"} and kinds[_day(4)] == "rejected"


def _message(offset: int, **after):
    value = json.dumps({"op": "c", "after": {"sales_rep": "Ana", "region": "East", "product": None} | after})
    return None, bytearray(value.encode()), "orders", 0, offset, AT, 0


def test_dead_letters_load_once(spark, tmp_path):
    money = base64.b64encode((1999).to_bytes(2, "big")).decode()
    debt = base64.b64encode((-5).to_bytes(1, "big", signed=True)).decode()
    log = [_message(0, order_id=1, amount=5, order_date="2024-01-01"), _message(1, order_id=2, amount=money, order_date=19723),
           _message(2, order_id=None, amount=0, order_date=19723), _message(3, order_id=4, amount=debt, order_date=None),
           _message(4, order_id=5, amount="?", order_date="soon"), _message(5, order_id=6, amount=-1), _message(6, order_id="7", amount=money),
           (None, bytearray(b"[1]"), "orders", 0, 7, AT, 0), _message(8, order_id=2, amount=money, order_date="soon")]
    tables = ConsumerTables(str(tmp_path))
    write_consumer_batch(spark.createDataFrame(log, schemas.CHANGE_LOG), 0, tables, "stream", "loader")
    got = {r.offset: tuple(r)[2:] for r in replay_dead_letters(spark, tables).collect()}
    failed = (False, *[None] * 6)
    assert got == {
        1: ("bad_type", True, 2, "Ana", "East", None, 19.99, DAY), 2: ("bad_type", True, None, "Ana", "East", None, 0.0, DAY),
        3: ("bad_type", *failed), 4: ("bad_type", *failed), 5: ("rejected", *failed), 6: ("bad_type", *failed),
        7: ("malformed", *failed), 8: ("bad_type", True, 2, "Ana", "East", None, 19.99, None)}
    staged = sorted((r._offset, r.order_date) for r in tables.read_staging(spark).collect())
    assert staged == [(0, "2024-01-01"), (1, "2024-01-01"), (2, "2024-01-01"), (8, "soon")]
    waiting = {r.offset: bytes(r.value) for r in waiting_dead_letters(spark, tables).collect()}
    assert waiting == {o: bytes(log[o][1]) for o in (3, 4, 5, 6, 7)}

    # A second replay finds only what fails, and loads nothing.
    assert {r.offset for r in replay_dead_letters(spark, tables).collect() if not r.loaded} == set(waiting)
    assert sorted((r._offset, r.order_date) for r in tables.read_staging(spark).collect()) == staged
    assert tables.read(spark, "warehouse/daily_kpis").count() == 4


def test_a_replay_reads_the_dead_letters_once(spark, tmp_path, monkeypatch, capsys):
    plans = []

    def explained(df):
        capsys.readouterr()
        df.explain()
        plans.append(capsys.readouterr().out)
        return cut_lineage(df)
    monkeypatch.setattr("salesledger.streaming.dead_letters.cut_lineage", explained)
    log = [_message(0, order_id=1, amount=5, order_date=19723), _message(1, order_id=None, amount=None, order_date=19723),
           _message(2, order_id=3, amount=-1)]
    tables = ConsumerTables(str(tmp_path))
    write_consumer_batch(spark.createDataFrame(log, schemas.CHANGE_LOG), 0, tables, "stream", "loader")
    assert {r.offset: r.loaded for r in replay_dead_letters(spark, tables).collect()} == {0: True, 1: False, 2: False}
    assert sum(plan.count("FileScan") for plan in plans) == 1


def test_each_order_counts_once_over_both_modes(spark):
    staged = spark.createDataFrame([
        (1, "Ana", "East", None, 10.0, "2024-01-01", AT, "a"), (2, "Ana", "East", None, 5.0, "2024-01-01", AT, "a"),
        (1, "Ana", "East", None, 11.0, "2024-01-01", AT, "b"),                                    # the rerun counts
        (3, "Bo", "West", None, 7.0, "2024-01-02", AT, "c"),
        (3, "Bo", "West", None, 8.0, "2024-01-02", AT, "d"), (3, "Bo", "West", None, 8.0, "2024-01-02", AT, "d"),  # fails
    ], schemas.STAGED_ORDERS)
    current = spark.createDataFrame([
        (1, "Ana", "East", None, 99.0, DAY), (8, "Ana", "East", None, 1.0, DAY), (9, "Ana", "East", None, -1.0, DAY),
        (10, "Ana", "East", None, None, DAY), (2, "Ana", "East", None, 2.0, DAY),
    ], "order_id bigint, sales_rep string, region string, product string, amount double, order_date date")
    rows = {tuple(r) for r in recovery.all_orders(staged, current).collect()}
    # Order 2 is only in the replaced load, so its streamed state counts.
    assert rows == {(1, "Ana", "East", 11.0, DAY), (3, "Bo", "West", 7.0, _day(2)), (8, "Ana", "East", 1.0, DAY), (2, "Ana", "East", 2.0, DAY)}


def test_a_replaced_table_keeps_nothing(spark, tmp_path):
    table = VersionedTable(str(tmp_path / "orders"))
    assert not table.exists(spark)
    table.replace(spark.createDataFrame([(1, "old"), (2, "old")], "order_id bigint, note string"))
    reader = table.read(spark)
    new = spark.createDataFrame([(1, NAN), (1, NAN), (None, None)], "order_id bigint, amount double")
    for _ in range(2):
        table.replace(new)
        assert table.read(spark).columns == ["order_id", "amount"]
        assert sorted(map(str, table.read(spark).collect())) == sorted(map(str, new.collect()))
    assert reader.count() == 2
    # New rows may come from the table itself.
    table.replace(table.read(spark).where("order_id = 1"))
    assert table.read(spark).count() == 2


def test_reloads_do_not_shuffle_the_tables_by_day(spark, capsys):
    source = _orders(spark, [(1, "Ana", "East", None, 1.0, "2024-01-01"), (2, "Ana", "East", None, 1.0, "2024-01-02")])
    staged = _staged(spark, [(1, "Ana", "East", None, 2.0, "2024-01-01", AT, "a"), (3, "Ana", "East", None, 2.0, "2024-01-03", AT, "a")])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")    # as for large tables
    try:
        differences = day_differences(source, last_loads(staged))
        assert {tuple(r) for r in differences.collect()} == {(_day(1), 1, 1, 1, 1), (_day(2), 1, 0, 1, 0), (_day(3), 0, 1, 0, 1)}
        last_loads(staged).explain()
        assert "SortMergeJoin" not in capsys.readouterr().out
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_large_buckets_of_current_orders_are_written_by_several_tasks(spark, tmp_path):
    # Made-up creates of orders that all fall into one bucket.
    event = F.format_string('{"op": "c", "after": {"order_id": %d, "amount": 1, "product": "%s"}}', "id", F.sha2(F.col("id").cast("string"), 512))
    log = spark.range(0, 20000, 1, 4).select(
        F.lit(None).cast("binary").alias("key"), event.cast("binary").alias("value"), F.lit("orders").alias("topic"), F.lit(0).alias("partition"),
        F.col("id").alias("offset"), F.lit(AT).cast("timestamp").alias("timestamp"), F.lit(0).alias("timestampType"))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "200k")
    try:
        change_feed.merge_into_current_orders(spark, decode_change_log(log), str(tmp_path / "orders"), buckets=1)
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert change_feed.read_current_orders(spark, str(tmp_path / "orders")).count() == 20000
    assert len(glob.glob(f"{tmp_path}/orders/_bucket=0/*.parquet")) > 1
