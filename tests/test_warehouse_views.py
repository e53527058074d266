"""Listings, named tables, the sales cube and reruns of a night, on made-up orders."""

from __future__ import annotations

import itertools

import pytest

from salesledger.functions.events import decode_change_log
from salesledger.functions.money import decimal_from_base64
from salesledger.operators.checks import region_aliases
from salesledger.plans import nightly, warehouse_views
from salesledger.schemas import CHANGE_LOG, SOURCE_ORDERS, STAGED_ORDERS
from salesledger.sinks.store import Store
from salesledger.sources.change_stream import kafka_starting_offsets
from salesledger.streaming.incremental_kpis import IncrementalKpiTables

ORDERS = [
    (1, "Ann", "East", "pen", 10.0, "2024-03-14"), (2, "Bob", "East", "ink", 5.0, "2024-03-14 10:00:00"),
    (3, "Ann", None, "pen", float("nan"), "2024-02-01"), (4, None, "West", None, 2.5, "tbd"),
]


@pytest.fixture
def tables(spark, tmp_path):
    from datetime import datetime
    spark.createDataFrame(ORDERS, SOURCE_ORDERS).write.parquet(f"{tmp_path}/source_orders.parquet")
    staged = [(*row, datetime(2024, 3, 15), load) for load, rows in (("a", ORDERS[:2]), ("b", ORDERS[1:2]), ("failed", ORDERS[2:3]))
              for row in rows]
    spark.createDataFrame(staged, STAGED_ORDERS).write.parquet(f"{tmp_path}/staged_orders.parquet")
    return str(tmp_path)


def test_listings(spark, tables):
    facts = warehouse_views.facts_newest_first(spark, tables).orderBy("position").collect()
    assert [r["position"] for r in facts] == [1, 2, 3] and {r["_load_id"] for r in facts} == {"a", "b"}
    quick = warehouse_views.newest_facts(nightly.warehouse_facts_from_staging(spark, tables), 2).orderBy("position").collect()
    assert [r.asDict() for r in quick] == [r.asDict() for r in facts[:2]]
    kpis = warehouse_views.kpis_newest_first(spark, tables).orderBy("position").collect()
    assert [(r["position"], r["total_revenue"]) for r in kpis] == [(1, 5.0), (2, 15.0)]


def test_named_tables(spark, tables):
    for _ in range(2):  # publishing again replaces the tables
        rows = {(r[0], r[1]): (r[2], r[3]) for r in warehouse_views.named_layer_tables(spark, tables).collect()}
        assert rows == {("source_sys", "sales"): (4, 17.5), ("staging", "raw_sales"): (4, 20.0),
                        ("warehouse", "fact_sales_by_rep"): (3, 20.0), ("warehouse", "daily_kpis"): (2, 20.0)}
    assert spark.sql("SELECT max(total_revenue) FROM warehouse.daily_kpis").first()[0] == 15.0


def test_cube(spark, tables):
    got = {tuple(map(str, r[:4])): tuple(r[4:]) for r in warehouse_views.sales_cube(spark, tables).collect()}
    keys = {1: ("2024-03-01", "East", "pen"), 2: ("2024-03-01", "East", "ink"), 3: ("2024-02-01", "None", "pen"), 4: ("None", "West", "None")}
    expected: dict = {}
    for used in itertools.product((True, False), repeat=3):
        for row in ORDERS:
            key = (",".join(itertools.compress(warehouse_views.CUBE, used)), *(k if u else "None" for k, u in zip(keys[row[0]], used)))
            revenue, orders, reps = expected.get(key, (0.0, 0, set()))
            expected[key] = (revenue + (row[4] if row[4] == row[4] else 0), orders + 1, reps | ({row[1]} - {None}))
    assert got == {k: (a, b, len(c)) for k, (a, b, c) in expected.items()}


def test_rerun_replaces_everything_a_load_wrote(spark, tmp_path):
    store = Store(str(tmp_path))
    run = lambda rows, day="2024-03-15": nightly.run_nightly(spark, spark.createDataFrame(rows, SOURCE_ORDERS), store, day)
    other = run([(9, "Eve", "West", "cup", 1.0, "2024-03-13")], "2024-03-14")
    assert (run(ORDERS).fact_rows, store.read_facts(spark).count(), store.read_kpis(spark).count()) == (2, 3, 2)
    failed = run([(1, "Ann", "East", "pen", -1.0, "2024-03-14")])
    assert not failed.passed and store.read_staging(spark, failed.load_id).count() == 1
    for table in (store.read_facts(spark), store.read_kpis(spark)):
        assert [r["_load_id"] for r in table.collect()] == [other.load_id]
    assert spark.read.option("header", True).csv(f"{store.reports}/{nightly.sales_report_name(failed.run_date)}").count() == 0
    run(ORDERS)
    empty = run([])
    assert (empty.rows_extracted, empty.rows_staged) == (0, 0) and store.read_staging(spark, empty.load_id).count() == 0
    assert store.read_facts(spark, empty.load_id).count() == 0 and store.read_facts(spark, other.load_id).count() == 1


def test_long_wire_amounts(spark):
    import base64
    numbers = [49999, -100, 2 ** 70, -2 ** 70, 0]
    texts = [(base64.b64encode(n.to_bytes(size, "big", signed=True)).decode(), n / 100) for n in numbers for size in (9, 12)]
    rows = spark.createDataFrame(texts, "text string, amount double").select(decimal_from_base64("text"), "amount").collect()
    assert all(r[0] == pytest.approx(r[1]) for r in rows)


def test_only_single_json_values_are_events(spark):
    good = '{"op": "c", "after": {"order_id": 1, "amount": 2.0}}'
    twice = '{"op": "u", "op": "c", "after": {"order_id": 1, "amount": 1.0, "amount": 2.0}}'
    # Made-up broken messages around a valid event.
    texts = [good, f" {good}\n", twice, good + " trailing", good + good, good + "]", good + "}", f"{good},{good}", "1", good + '],[{"a":1}']
    log = spark.createDataFrame([(None, bytearray(t.encode()), "t", 0, i, None, 0) for i, t in enumerate(texts)], CHANGE_LOG)
    got = [r["disposition"] for r in decode_change_log(log).orderBy("offset").collect()]
    assert got == ["accepted"] * 3 + ["malformed"] * 7


def test_regions_match_whatever_their_accents(spark):
    orders = spark.createDataFrame([(i, "A", r, "p", 1.0, "") for i, r in enumerate(["Cēntral", "Centrál", " CENTRAL ", "Center"])], SOURCE_ORDERS)
    roster = spark.createDataFrame([("A", "Central")], "sales_rep string, home_region string")
    got = {r["region"]: r["canonical_region"] for r in region_aliases(orders, roster).collect()}
    assert got == {"Cēntral": "Central", "Centrál": "Central", " CENTRAL ": "Central", "Center": None}


def test_uncommitted_partitions_start_at_the_earliest_offset(spark):
    positions = spark.createDataFrame([(0, 7), (2, 9)], "partition int, committed_offset bigint")
    assert kafka_starting_offsets(positions, "orders", 4) == '{"orders": {"0": 7, "1": -2, "2": 9, "3": -2}}'


def test_no_kpis_before_the_first_event(spark, tmp_path):
    assert IncrementalKpiTables(str(tmp_path)).read_kpis(spark).count() == 0
