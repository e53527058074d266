"""The streaming jobs against batch answers over the same change log.

The log is mirrored as Parquet files and streamed with a small number of files per
micro-batch, so every job is checked across several batches, out-of-order days and a
restart from its checkpoint.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from salesledger import schemas
from salesledger.functions.events import accepted_rows, decode_change_log
from salesledger.operators import kpis
from salesledger.plans import inputs, streams
from salesledger.sources.change_stream import committed_positions, read_change_stream
from salesledger.sources.tables import read_change_log
from salesledger.streaming.consumer import ConsumerTables, write_consumer_batch
from salesledger.streaming.incremental_kpis import IncrementalKpiTables, run_incremental_kpis

ROW = ["partition", "offset", "order_id", "sales_rep", "region", "product", "amount",
       "order_date"]


def _rows(df, columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def _batch_accepted(spark, tables):
    return accepted_rows(inputs.decoded_changes(spark, tables))


def _mirror_in_parts(spark, tables, folder, parts, newest_first=False):
    """Write the log as ``parts`` files, split by offset, oldest or newest part first."""
    log = read_change_log(spark, inputs.change_log_path(tables))
    bounds = log.approxQuantile("offset", [i / parts for i in range(1, parts)], 0.0)
    edges = [float("-inf"), *bounds, float("inf")]
    order = range(parts - 1, -1, -1) if newest_first else range(parts)
    for n, i in enumerate(order):
        part = log.where((F.col("offset") > edges[i]) & (F.col("offset") <= edges[i + 1]))
        part.coalesce(1).write.parquet(f"{folder}/part={n:03d}")
        # File streams list files by modification time; keep the intended order.
        os.utime(folder, None)
    return folder


def _stream(spark, folder):
    return (spark.readStream.schema(schemas.CHANGE_LOG).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


def test_consumer_stages_every_accepted_record(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    got = streams.cdc_stream_consumer(spark, tables)
    assert _rows(got, ROW) == _rows(_batch_accepted(spark, tables), ROW)


def test_dead_letter_holds_failed_records(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    got = streams.dead_letter_events(spark, tables)
    decoded = inputs.decoded_changes(spark, tables)
    expected = decoded.where(F.col("disposition").isin("malformed", "bad_type", "rejected"))
    columns = ["partition", "offset", "disposition", "value"]
    assert _rows(got, columns) == _rows(expected, columns)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_resume_reads_from_committed_offsets(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    positions = {r["partition"]: r["committed_offset"] for r in committed_positions(
        inputs.consumer_offsets(spark, tables), "orders-loader").collect()}
    got = streams.cdc_resume_after_stop(spark, tables)
    expected = [r for r in _rows(_batch_accepted(spark, tables), ROW)
                if r[1] >= positions.get(r[0], -1)]
    assert _rows(got, ROW) == expected


def _batch_daily_kpis(spark, tables):
    rows = _batch_accepted(spark, tables).where(F.col("order_date").isNotNull())
    return (kpis.daily_kpis(rows, day="order_date", keys=["order_date"])
            .drop("report_date").withColumnRenamed("order_date", "report_date"))


def _close(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[0] == y[0] and x[2:3] == y[2:3] and x[4:] == y[4:], (x, y)
        assert x[1] == pytest.approx(y[1]) and (x[3] == y[3] or x[3] == pytest.approx(y[3]))


def test_incremental_kpis_equal_batch_kpis(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    got = _rows(streams.incremental_daily_kpis(spark, tables), schemas.KPI_COLUMNS)
    _close(got, _rows(_batch_daily_kpis(spark, tables), schemas.KPI_COLUMNS))


def test_incremental_kpis_do_not_depend_on_arrival_order(spark, data_dir, tmp_path):
    tables = os.path.join(data_dir, "sf0.001")
    folder = _mirror_in_parts(spark, tables, str(tmp_path / "log"), 3, newest_first=True)
    out = IncrementalKpiTables(str(tmp_path / "kpis"))
    run_incremental_kpis(_stream(spark, folder), out)
    got = _rows(out.read_kpis(spark), schemas.KPI_COLUMNS)
    _close(got, _rows(_batch_daily_kpis(spark, tables), schemas.KPI_COLUMNS))


def test_change_stream_read_returns_every_record(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    got = streams.change_stream_read(spark, tables)
    log = read_change_log(spark, inputs.change_log_path(tables))
    assert _rows(got, ["partition", "offset"]) == _rows(log, ["partition", "offset"])


def test_stream_reader_reads_a_single_file(spark, data_dir):
    path = os.path.join(data_dir, "odd", "order_changes.parquet")
    assert read_change_stream(spark, path).isStreaming
    assert decode_change_log(read_change_stream(spark, path)).isStreaming


def test_consumer_caches_orders_and_not_their_messages(spark, tmp_path, monkeypatch):
    # A made-up order in a message with a long schema part, as connectors send it.
    message = '{"schema": "%s", "payload": {"after": {"order_id": 1, "amount": %s}, "op": "c"}}'
    rows = [(None, bytearray((message % ("s" * 5000, amount)).encode()), "orders", 0, offset, dt.datetime(2024, 1, 1), 0)
            for offset, amount in enumerate([5, -5, 7])]
    cached = []
    frame = type(spark.range(1))
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda df, *level: cached.append(df) or persist(df, *level))
    tables = ConsumerTables(str(tmp_path))
    write_consumer_batch(spark.createDataFrame(rows, schemas.CHANGE_LOG), 0, tables, "t", "g")
    assert [sum(len(str(v)) for v in r) > 5000 for r in cached[0].orderBy("offset").collect()] == [False, True, False]
    assert [bytes(r.value) for r in tables.read(spark, "staging/dead_letter").collect()] == [bytes(rows[1][1])]
