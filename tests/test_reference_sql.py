"""Each source-table report against its reference SQL, run by DuckDB on the same files."""

from __future__ import annotations

import os

import duckdb
import pytest

from salesledger.plans import change_feed, nightly, recovery, source_reports
from salesledger.plans.sql import names, statement
from tests.conftest import assert_same_rows

TABLES = ["source_orders", "staged_orders", "rep_roster", "order_changes", "consumer_offsets"]
FOLDERS = ["odd", "sf0.001", "sf0.01"]
QUERIES = {
    "source_scan": source_reports.source_scan,
    "normalize_order_dates": source_reports.normalize_order_dates,
    "quality_gate": source_reports.quality_gate,
    "daily_quality_verdicts": source_reports.daily_quality_verdicts,
    "fact_sales_by_rep": source_reports.fact_sales_by_rep,
    "fact_by_amount": source_reports.fact_by_amount,
    "daily_kpis": source_reports.daily_kpis,
    "revenue_by_region": source_reports.revenue_by_region,
    "duplicate_order_ids": source_reports.duplicate_order_ids,
    "referential_rep_check": source_reports.referential_rep_check,
    "amount_range_check": source_reports.amount_range_check,
    "row_count_change_check": source_reports.row_count_change_check,
    "unparseable_order_dates": source_reports.unparseable_order_dates,
    "fact_revenue_gap": source_reports.fact_revenue_gap,
    "staging_duplicate_loads": nightly.staging_duplicate_loads,
    "ingest_previous_day": nightly.ingest_previous_day_rows,
    "backfill_date_range": nightly.backfill_date_range,
    "kpis_per_load": nightly.kpis_per_load,
    "warehouse_facts_from_staging": nightly.warehouse_facts_from_staging,
    "late_rows_missed_by_nightly": nightly.late_rows_missed_by_nightly,
    "sales_outside_employment": source_reports.sales_outside_employment,
    "amount_corrections": nightly.amount_corrections,
    "region_alias_report": source_reports.region_alias_report,
    "consumer_lag": change_feed.consumer_lag,
    "kpis_over_periods": source_reports.kpis_over_periods,
    "rep_scorecard": source_reports.rep_scorecard,
    "salvage_rejected_days": recovery.salvage_rejected_days,
}


def _duckdb_rows(folder: str, name: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for table in TABLES:
        path = os.path.join(folder, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    cursor = con.execute(statement(name))
    columns = [d[0] for d in cursor.description]
    return columns, [tuple(r) for r in cursor.fetchall()]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", names())
def test_report_matches_reference_sql(spark, data_dir, folder, name):
    tables = os.path.join(data_dir, folder)
    result = QUERIES[name](spark, tables)
    columns, expected = _duckdb_rows(tables, name)
    assert result.columns == columns
    assert_same_rows([tuple(r) for r in result.collect()], expected)
