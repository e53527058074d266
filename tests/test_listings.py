"""Ordered listings, snapshot events and report files."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from salesledger import schemas
from salesledger.functions.events import accepted_rows, decode_change_log
from salesledger.operators.ordering import first_k, with_positions
from salesledger.operators.snapshot import as_change_log, snapshot_events
from salesledger.plans import inputs, nightly, source_reports
from salesledger.sinks.reports import read_report_csv, write_single_csv


def test_positions_follow_a_total_order(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") % 97).alias("k"), F.col("id"))
    got = [(r["position"], r["k"], r["id"]) for r in
           with_positions(df, [F.col("k").desc(), F.col("id").asc()]).collect()]
    expected = sorted(((r["k"], r["id"]) for r in df.collect()), key=lambda t: (-t[0], t[1]))
    assert sorted(got) == [(i + 1, k, v) for i, (k, v) in enumerate(expected)]


def test_fact_by_amount_numbers_report_order(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    rows = source_reports.fact_by_amount(spark, tables).orderBy("position").collect()
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(-r["total_amount"], r["sales_rep"].encode(), r["region"].encode(), r["order_date"])
            for r in rows]
    assert keys == sorted(keys)


def test_first_k_puts_null_ids_first(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    staged = inputs.staged_orders(spark, tables)
    got = [r["order_id"] for r in nightly.latest_staged_rows(spark, tables)
           .orderBy("position").collect()]
    ids = [r["order_id"] for r in staged.collect()]
    expected = sorted(ids, key=lambda v: (v is not None, -(v or 0)))[:5]
    assert got == expected
    assert [r["position"] for r in first_k(staged, [F.col("order_id").desc()], 3)
            .collect()] == [1, 2, 3]


def test_snapshot_events_round_trip(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    source = inputs.source_orders(spark, tables)
    log = as_change_log(snapshot_events(source), "orders", 6)
    back = accepted_rows(decode_change_log(log)).select(
        "order_id", "sales_rep", "region", "product", "amount",
        F.col("order_date_text").alias("order_date"))

    def clean(rows):
        return sorted((tuple(None if isinstance(v, float) and math.isnan(v) else v for v in r)
                       for r in rows), key=repr)

    # Rows without a usable amount are rejected by the row gate, as any stream consumer
    # would reject them; everything else comes back unchanged.
    kept = source.where(F.col("amount").isNotNull() & ~F.isnan("amount") & (F.col("amount") >= 0))
    assert clean(back.collect()) == clean(kept.collect())


def test_report_file_round_trip(spark, tmp_path):
    # Made-up rows with commas, quotes, a line break, spaces and non-Latin text.
    rows = [("Ana, Lima", "East", None, 1.5, 2), ('Bo "B" Chen', " West ", None, 2.0, 1),
            ("Line\nbreak", "Süd", None, 3.0, 1), ("李", "東", None, 4.0, 0)]
    df = spark.createDataFrame(rows, schemas.FACT_TABLE_SCHEMA)
    path = write_single_csv(df, str(tmp_path), "r.csv", order_by=[F.col("total_amount").desc()])
    back = read_report_csv(spark, path, schemas.FACT_TABLE_SCHEMA, position="position")
    got = [tuple(r)[1:] for r in back.orderBy("position").collect()]
    assert got == sorted(rows, key=lambda r: -r[3])
    # Only the report is left; the local file system may keep its checksum beside it.
    assert [n for n in os.listdir(tmp_path) if not n.endswith(".crc")] == ["r.csv"]
