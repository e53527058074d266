"""Values of the loading jobs and of the change stream's rows, worked out by hand or in plain Python."""

from __future__ import annotations

import csv
import datetime as dt
from pathlib import Path

import pytest

from salesledger.plans import change_feed, nightly, source_reports
from salesledger.schemas import SOURCE_ORDERS, STAGED_ORDERS
from salesledger.sinks.store import Store
from tests.made_up_log import change_log, made_up_changes, read_row

NIGHT = dt.date(2024, 3, 14)
# Made-up orders: two of one night, one without a region or amount, one without a rep or date.
ORDERS = [
    (1, "Ann", "East", "pen", 10.0, "2024-03-14"), (2, "Bob", "East", "ink", 25.5, "2024-03-14 10:00:00"),
    (3, "Ann", None, "pen", None, "2024-02-01"), (4, None, "West", None, 2.5, "tbd"),
]
FACTS = [("Bob", "East", NIGHT, 25.5, 1), ("Ann", "East", NIGHT, 10.0, 1)]


@pytest.fixture
def tables(spark, tmp_path):
    spark.createDataFrame(ORDERS, SOURCE_ORDERS).write.parquet(f"{tmp_path}/source_orders.parquet")
    staged = [(*ORDERS[0], dt.datetime(2024, 3, 10), "older"), (*ORDERS[0], dt.datetime(2024, 3, 10), "older")]
    spark.createDataFrame(staged, STAGED_ORDERS).write.parquet(f"{tmp_path}/staged_orders.parquet")
    return str(tmp_path)


def test_both_warehouse_tables(spark, tables):
    rows = source_reports.warehouse_tables(spark, tables).collect()
    facts = [tuple(r[c] for c in ("sales_rep", "region", "order_date", "total_amount", "order_count"))
             for r in rows if r["table"] == "fact_sales_by_rep"]
    kpis = [tuple(r[c] for c in ("report_date", "total_revenue", "total_orders", "avg_order_value", "active_reps", "top_region"))
            for r in rows if r["table"] == "daily_kpis"]
    assert sorted(facts) == sorted(FACTS)
    assert kpis == [(NIGHT, 38.0, 4, pytest.approx(38 / 3), 2, "East")] and len(rows) == 3


def test_audit_counts_every_stage(spark, tables):
    assert list(map(tuple, nightly.run_audit_counts(spark, tables).collect())) == [
        ("extracted", 2), ("staged", 2), ("passed", 2), ("fact_sales_by_rep", 2), ("daily_kpis", 1)]


def test_audit_of_a_rejected_night(spark, tmp_path):
    bad = spark.createDataFrame([ORDERS[0], ORDERS[0]], SOURCE_ORDERS)  # one order id twice
    run = nightly.run_nightly(spark, bad, Store(str(tmp_path)), "2024-03-15")
    assert list(map(tuple, run.audit(spark).collect())) == [
        ("extracted", 2), ("staged", 2), ("passed", 0), ("fact_sales_by_rep", 0), ("daily_kpis", 0)]


def test_staging_keeps_older_loads(spark, tables):
    rows = nightly.staging_append(spark, tables).collect()
    assert sorted((r["_load_id"], r["order_id"], r["amount"], r["order_date"]) for r in rows) == [
        ("nightly-2024-03-15-1", 1, 10.0, "2024-03-14"), ("nightly-2024-03-15-1", 2, 25.5, "2024-03-14 10:00:00"),
        ("older", 1, 10.0, "2024-03-14"), ("older", 1, 10.0, "2024-03-14")]


def test_report_files(spark, tmp_path):
    run = nightly.run_nightly(spark, spark.createDataFrame(ORDERS, SOURCE_ORDERS), Store(str(tmp_path)), "2024-03-15")
    lines = []
    for report in run.reports:
        path = Path(report)
        files = [path] if path.is_file() else sorted(path.glob("*.csv"))
        lines.append([row for file in files for row in csv.reader(file.open())])
    assert lines == [
        [["sales_rep", "region", "order_date", "total_amount", "order_count"],
         ["Bob", "East", "2024-03-14", "25.5", "1"], ["Ann", "East", "2024-03-14", "10.0", "1"]],
        [["report_date", "total_revenue", "total_orders", "avg_order_value", "active_reps", "top_region"],
         ["2024-03-14", "35.5", "2", "17.75", "2", "East"]]]


def test_rows_of_the_change_stream(spark, tmp_path):
    changes = made_up_changes(300, 40)
    change_log(spark, changes).write.parquet(f"{tmp_path}/order_changes.parquet")
    facts, kpis, totals = [], [], {}
    for c in changes:
        if c["op"] not in "cr" or c["row"]["amount"] is None or c["row"]["amount"] < 0:
            continue
        rep, region, _, amount, day = read_row(c["row"])
        kpis.append((c["partition"], c["offset"], day, amount, 1, amount, int(rep is not None), region))
        if None not in (rep, region, day):
            facts.append((c["partition"], c["offset"], rep, region, day, amount, 1))
            total, count = totals.get((rep, region, day), (0.0, 0))
            totals[rep, region, day] = total + amount, count + 1
    assert facts and len(kpis) > len(facts) > len(totals)
    assert sorted(map(tuple, change_feed.cdc_fact_rows(spark, str(tmp_path)).collect())) == sorted(facts)
    got = sorted(map(tuple, change_feed.cdc_kpi_rows(spark, str(tmp_path)).collect()), key=lambda r: r[:2])
    assert got == sorted(kpis, key=lambda r: r[:2])
    rolled = {tuple(r[:3]): tuple(r[3:]) for r in change_feed.stream_facts_rollup(spark, str(tmp_path)).collect()}
    assert rolled == {k: (pytest.approx(a), n) for k, (a, n) in totals.items()}
