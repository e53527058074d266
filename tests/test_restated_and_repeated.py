"""Restated figures, repeats on the live stream, the daily KPI summary and salvaged days, on made-up orders."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from salesledger import schemas
from salesledger.functions.dates import with_order_day
from salesledger.functions.events import decode_change_log
from salesledger.operators.restatements import kpi_restatements
from salesledger.operators.upsert import change_records
from salesledger.plans import change_feed, recovery, streams
from salesledger.sinks.day_warehouse import DayWarehouse
from salesledger.sinks.kpi_summary import KpiSummary
from salesledger.streaming.live_repeats import LiveRepeatTables, judge_repeats, with_time, write_repeats_batch
from salesledger.workspace import cut_lineage
from tests.conftest import assert_same_rows
from tests.made_up_log import START, change_log, made_up_changes, replay


@pytest.mark.parametrize("seed", [1, 2])
def test_restatements_equal_a_replay_of_each_day(spark, seed):
    changes = made_up_changes(300, 25, seed)
    log = change_log(spark, changes)
    dates = {c["at"].date() for c in changes} | {START.date()}
    expected = []
    for known_on in dates:
        figures = defaultdict(lambda: [0.0, 0])
        for *_, amount, day in replay([c for c in changes if c["at"].date() <= known_on]).values():
            if day:
                figures[day][0] += amount or 0
                figures[day][1] += 1
        expected += [(day, known_on, *figure) for day, figure in figures.items()]
    found = kpi_restatements(change_records(decode_change_log(log)), log.select(F.to_date("timestamp").alias("known_on")).distinct())
    assert_same_rows([tuple(r) for r in found.collect()], expected)


def test_restatements_of_an_empty_log(spark):
    log = spark.createDataFrame([], schemas.CHANGE_LOG)
    assert kpi_restatements(change_records(decode_change_log(log)), log.select(F.to_date("timestamp").alias("known_on"))).isEmpty()


def test_last_restatement_is_the_current_state(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    restated = change_feed.kpi_restatements(spark, tables).collect()
    last = max(r.known_on for r in restated)
    current = change_feed.current_daily_kpis(spark, tables).select("report_date", "total_revenue", "total_orders").collect()
    assert_same_rows([(r.order_date, r.total_revenue, r.total_orders) for r in restated if r.known_on == last],
                     [tuple(r) for r in current])


def _sent_again(count: int, seed: int) -> list[dict]:
    """Made-up creates of a few orders over two months, many of them sent again, some without an id."""
    rng, at, changes = random.Random(seed), START, []
    for offset in range(count):
        at += dt.timedelta(hours=rng.choice([0, 1, 12, 24]))
        order = rng.choice([None, *range(12)])
        row = {"order_id": order, "sales_rep": "Ana", "region": None, "product": "Desk", "amount": rng.choice([1, 2, 2, -1]), "order_date": "soon"}
        changes.append({"partition": (order or 0) % 3, "offset": offset, "at": at - dt.timedelta(hours=rng.choice([0, 0, 200])),
                        "op": "c", "order_id": order, "row": row})
    return changes


def _judged(changes: list[dict]) -> list[tuple]:
    clocks, last, judged = {}, {}, []
    for c in changes:
        if c["row"]["amount"] < 0:
            continue
        now = clocks[c["partition"]] = max(c["at"], clocks.get(c["partition"], c["at"]))
        offset, since = last.get(c["order_id"], (None, None))
        loaded = c["order_id"] is None or since is None or now - since >= dt.timedelta(days=7)
        if loaded:
            last[c["order_id"]] = c["offset"], now
        judged.append((c["partition"], c["offset"], c["order_id"], loaded, None if loaded else offset))
    return judged


def _found(spark, tables: LiveRepeatTables) -> list[tuple]:
    loaded = [(r.partition, r.offset, r.order_id, True, None) for r in tables.loaded(spark).collect()]
    return loaded + [(r.partition, r.offset, r.order_id, False, r.repeat_of) for r in tables.repeats(spark).collect()]


@pytest.mark.parametrize("ends", [[160], [40, 41, 120, 160]])
def test_live_repeats_however_they_are_batched(spark, tmp_path, ends):
    changes = _sent_again(160, 3)
    tables, start = LiveRepeatTables(str(tmp_path)), 0
    for number, end in enumerate(ends):
        batch = change_log(spark, changes[start:end])
        write_repeats_batch(batch, number, tables)
        if number == 2:     # As after a stop before the batch was noted as done.
            write_repeats_batch(batch, number, tables)
        start = end
    expected = _judged(changes)
    assert sum(not e[3] for e in expected) > 30
    assert_same_rows(_found(spark, tables), expected)


def test_live_repeats_send_no_records_through_the_driver(spark, capsys):
    # Few and small as they are here, Spark would broadcast them if it could choose.
    records = spark.createDataFrame([(0, 1, 7, START), (0, 2, 7, START)], "partition int, offset bigint, order_id bigint, timestamp timestamp")
    clocks = spark.createDataFrame([], "partition int, time timestamp")
    timed = with_time(records, clocks)
    judged = judge_repeats(timed, spark.createDataFrame([], "partition int, order_id bigint, offset bigint, time timestamp"))
    assert {r.offset: r.repeat_of for r in judged.collect()} == {1: None, 2: 1}
    capsys.readouterr()
    judged.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "BuildLeft" not in plan
    assert plan.count("BroadcastHashJoin") <= 1     # of the partitions' clocks


def test_only_records_after_a_load_are_judged_again(spark, monkeypatch):
    passed_on = []

    def counted(df):
        passed_on.append(df.count())
        return cut_lineage(df)
    monkeypatch.setattr("salesledger.streaming.live_repeats.cut_lineage", counted)
    sent = [(order, 0) for order in (1, 2, 3, None, None, 7)] + [(7, 1), (7, 8), (7, 9)]
    records = spark.createDataFrame([(0, offset, order, START + dt.timedelta(days=days)) for offset, (order, days) in enumerate(sent)],
                                    "partition int, offset bigint, order_id bigint, time timestamp")
    known = spark.createDataFrame([(0, 3, -5, START - dt.timedelta(days=1))], "partition int, order_id bigint, offset bigint, time timestamp")
    judged = {r.offset: r.repeat_of for r in judge_repeats(records, known).collect()}
    assert judged == {0: None, 1: None, 2: -5, 3: None, 4: None, 5: None, 6: 5, 7: None, 8: 7}
    assert passed_on == [4, 1]


def test_live_repeats_judge_every_accepted_record(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    rows = streams.drop_live_repeats(spark, tables).collect()
    accepted = change_feed.cdc_dispositions(spark, tables).where("disposition = 'accepted'").collect()
    assert sorted((r.partition, r.offset) for r in rows) == sorted((r.partition, r.offset) for r in accepted)
    assert any(not r.loaded for r in rows)


def test_kpi_summary_counts_reps_once_and_takes_days_again(spark, tmp_path):
    def orders(*rows):
        return with_order_day(spark.createDataFrame(
            [(1, rep, region, None, amount, f"2024-03-{day:02d}") for rep, region, amount, day in rows], schemas.SOURCE_ORDERS))
    summary = KpiSummary(str(tmp_path))
    summary.put_days(orders(("Ana", "East", 1.0, 1), ("Bo", None, 2.0, 1), ("Ana", "East", 4.0, 2), ("Cy", "West", 9.0, 3)))
    summary.put_days(orders(("Ana", "East", 1.0, 2), ("Di", "West", float("nan"), 2), (None, None, 7.0, 3)))
    periods = spark.createDataFrame([("all", dt.date(2024, 3, 1), dt.date(2024, 3, 9)), ("third", dt.date(2024, 3, 3), dt.date(2024, 3, 3)),
                                     ("none", dt.date(2024, 4, 1), dt.date(2024, 4, 2))], "period string, period_start date, period_end date")
    rows = {r.period: tuple(r)[3:] for r in summary.kpis(periods).collect()}
    assert rows == {"all": (11.0, 5, 2.75, 3, "East"), "third": (7.0, 1, 7.0, 0, None)}


def test_salvage_leaves_other_days_and_adds_nothing_twice(spark, tmp_path):
    at = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)

    def staged(*rows, later=0):
        return with_order_day(spark.createDataFrame(
            [(order, "Ana", "East", None, amount, f"2024-01-{day:02d}", at + dt.timedelta(days=later), f"load-{day}-{later}")
             for order, amount, day in rows], schemas.STAGED_ORDERS))
    first = staged((1, 1.0, 1), (2, 1.0, 2), (2, 1.0, 2), (3, None, 2), (4, 5.0, 3), (None, -2.0, 3), (None, 2.0, 3), (5, -1.0, 4))
    warehouse = DayWarehouse(str(tmp_path))
    warehouse.load_days(first.where("order_id = 1"))
    for _ in range(2):
        rows = recovery.salvage_days(first, warehouse, f"{tmp_path}/quarantine")
        assert {(r.order_id, r.amount): (r.copies, r.problems) for r in rows.collect()} == {
            (2, 1.0): (2, None), (3, None): (1, "null values in amount"), (4, 5.0): (1, None), (5, -1.0): (1, "negative values in amount"),
            (None, -2.0): (1, "negative values in amount; duplicate order_id values"), (None, 2.0): (1, "duplicate order_id values")}
        assert spark.read.parquet(f"{tmp_path}/quarantine").count() == 4
        facts = {r.order_date.day: (r.total_amount, r.order_count) for r in warehouse.read_facts(spark).collect()}
        assert facts == {1: (1.0, 1), 2: (1.0, 1), 3: (5.0, 1)}
    # A later load of a salvaged day without any good row takes the day's facts and KPIs away.
    recovery.salvage_days(first.unionByName(staged((4, None, 3), later=1)), warehouse, f"{tmp_path}/quarantine")
    assert {r.report_date.day for r in warehouse.read_kpis(spark).collect()} == {1, 2}
