"""The nightly job, its gate, its reports and its reruns, on small made-up order tables."""

from __future__ import annotations

import csv
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from salesledger import schemas
from salesledger.operators import kpis, quality
from salesledger.plans import nightly
from salesledger.sinks.store import Store

RUN_DATE = "2024-03-15"
LOADED_AT = dt.datetime(2024, 3, 15, 2, tzinfo=dt.timezone.utc)

# Made-up orders: the night's rows (with a time of day and a name variant), a row of
# the run day itself and rows that can never be dated.
GOOD_NIGHT = [
    (1, "Ana Lima", "East", "Widget", 100.0, "2024-03-14"),
    (2, "Ana Lima", "East", "Widget", 50.0, "2024-03-14 17:00:00"),
    (3, "ana lima", "east", "Gadget, large", 0.0, "2024-03-14"),
    (4, "Bo Chen", "West", 'Say "hi"', 70.0, "2024-03-14"),
    (5, None, "West", "Widget", 30.0, "2024-03-14"),
    (6, "Bo Chen", None, "Widget", 20.0, "2024-03-14"),
    (7, "Bo Chen", "West", "Widget", 999.0, "2024-03-15"),
    (8, "Bo Chen", "West", "Widget", 999.0, "2024-03-14T09:12:00Z"),
    (9, "Bo Chen", "West", "Widget", 999.0, "14/03/2024"),
]


def _source(spark, rows):
    return spark.createDataFrame(rows, schemas.SOURCE_ORDERS)


def _run(spark, rows, root, attempt=1):
    store = Store(str(root))
    return store, nightly.run_nightly(spark, _source(spark, rows), store, RUN_DATE,
                                      loaded_at=LOADED_AT, attempt=attempt)


def test_passing_night_loads_facts_kpis_and_reports(spark, tmp_path):
    store, run = _run(spark, GOOD_NIGHT, tmp_path)
    assert (run.rows_extracted, run.rows_staged, run.passed, run.problems) == (6, 6, True, None)
    staged = store.read_staging(spark, run.load_id)
    assert sorted(r["order_id"] for r in staged.collect()) == [1, 2, 3, 4, 5, 6]
    assert {r["_loaded_at"] for r in staged.collect()} == {LOADED_AT.replace(tzinfo=None)}
    facts = {(r["sales_rep"], r["region"]): (r["total_amount"], r["order_count"])
             for r in store.read_facts(spark, run.load_id).collect()}
    assert facts == {("Ana Lima", "East"): (150.0, 2), ("ana lima", "east"): (0.0, 1),
                     ("Bo Chen", "West"): (70.0, 1)}
    assert run.fact_rows == 3 and run.kpi_rows == 1
    kpi = store.read_kpis(spark, run.load_id).first()
    assert kpi["report_date"] == dt.date(2024, 3, 14)
    assert kpi["total_revenue"] == 270.0 and kpi["total_orders"] == 6
    assert kpi["avg_order_value"] == pytest.approx(45.0)
    assert kpi["active_reps"] == 3 and kpi["top_region"] == "East"
    sales, ceo = run.reports
    assert os.path.basename(sales) == "sales_report_2024-03-15.csv"
    assert os.path.basename(ceo) == "ceo_dashboard_2024-03-15.csv"
    with open(sales, newline="", encoding="utf-8") as f:
        lines = list(csv.reader(f))
    assert lines[0] == schemas.FACT_COLUMNS
    assert [line[0] for line in lines[1:]] == ["Ana Lima", "Bo Chen", "ana lima"]
    with open(ceo, newline="", encoding="utf-8") as f:
        dash = list(csv.reader(f))
    assert dash[0] == schemas.KPI_COLUMNS and dash[1][0] == "2024-03-14"


def test_failed_gate_stages_but_loads_nothing(spark, tmp_path):
    rows = GOOD_NIGHT + [(1, "Bo Chen", "West", "Widget", float("nan"), "2024-03-14"),
                         (None, "Bo Chen", "West", "Widget", -0.01, "2024-03-14")]
    store, run = _run(spark, rows, tmp_path)
    assert run.passed is False and run.rows_staged == 8
    assert run.problems == ("null values in amount; negative values in amount; "
                            "duplicate order_id values")
    assert (run.fact_rows, run.kpi_rows, run.reports) == (0, 0, ())
    assert store.read_facts(spark).count() == 0
    assert not os.path.exists(os.path.join(store.reports, "sales_report_2024-03-15.csv"))


def test_empty_night_writes_nothing(spark, tmp_path):
    store, run = _run(spark, [(1, "A", "East", "W", 1.0, "2024-01-01")], tmp_path)
    assert (run.rows_extracted, run.passed, run.problems) == (0, False, "no rows to validate")
    assert store.read_staging(spark).count() == 0


def test_rerun_replaces_its_own_rows_only(spark, tmp_path):
    store, _ = _run(spark, GOOD_NIGHT, tmp_path)
    other = nightly.run_nightly(spark, _source(spark, [
        (20, "Cy Diaz", "North", "W", 5.0, "2024-03-15")]), store, "2024-03-16",
        loaded_at=LOADED_AT)
    _run(spark, GOOD_NIGHT, tmp_path)
    staged = store.read_staging(spark)
    assert staged.count() == 7
    assert store.read_facts(spark).count() == 4
    assert store.read_kpis(spark).count() == 2
    assert other.passed


def test_gate_counts_nan_null_ids_and_empty_input(spark):
    # Made-up rows: a NaN amount, two null ids, a negative refund and a free order.
    rows = [(None, "A", "East", "W", 1.0, "2024-01-01"),
            (None, "A", "East", "W", float("nan"), "2024-01-01"),
            (2, "A", "East", "W", -0.01, "2024-01-01"),
            (3, "A", "East", "W", 0.0, "2024-01-01")]
    g = quality.gate(_source(spark, rows)).first()
    assert (g["row_count"], g["null_amounts"], g["negative_amounts"], g["duplicate_ids"]) == \
        (4, 1, 1, 1)
    empty = quality.gate(_source(spark, [])).first()
    assert (empty["row_count"], empty["passed"], empty["problems"]) == \
        (0, False, "no rows to validate")


def test_top_region_tie_goes_to_first_in_code_point_order(spark):
    rows = [(1, "A", "east", "W", 10.0, "2024-01-01"),
            (2, "A", "East", "W", 10.0, "2024-01-01"),
            (3, "A", "Éast", "W", 10.0, "2024-01-01"),
            (4, "A", None, "W", 50.0, "2024-01-01")]
    dated = _source(spark, rows).withColumn("order_day", F.to_date("order_date"))
    assert kpis.daily_kpis(dated).first()["top_region"] == "East"
    assert kpis.daily_kpis(dated.where("region IS NULL")).first()["top_region"] is None


def test_backfill_leaves_out_failing_days(spark):
    rows = [(1, "A", "East", "W", 5.0, "2024-01-01"), (2, "A", "East", "W", 7.0, "2024-01-02"),
            (2, "B", "West", "W", 9.0, "2024-01-02"), (3, "A", "East", "W", 1.0, "2024-07-01")]
    dated = _source(spark, rows).withColumn("order_day", F.to_date("order_date"))
    out = nightly.backfill_kpis(dated, "2024-01-01", "2024-06-30").collect()
    assert [(r["report_date"], r["total_revenue"]) for r in out] == [(dt.date(2024, 1, 1), 5.0)]
