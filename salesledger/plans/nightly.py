"""The nightly batch job and the jobs built on it: ingest, staging, backfill, reports.

A nightly run on ``run_date`` extracts the orders dated the day before, appends them
to staging under one load time and load id, judges the staged rows with the quality
gate and, on a pass, loads rep facts and one KPI row into the warehouse and writes the
two dated CSV reports.  Everything after the extract reads the rows back from the
staging partition just written, so the source is scanned once and later steps do not
depend on the source staying unchanged.  Every table write replaces only its own load
id, so running the same night again is harmless.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesledger.functions.dates import day_range_filter, with_order_day
from salesledger.operators import checks, facts, kpis, quality
from salesledger.operators.extract import (
    as_date, extract_previous_day, nightly_load_id, stamp_load,
)
from salesledger.operators.ordering import first_k
from salesledger.plans import inputs
from salesledger.schemas import (
    FACT_COLUMNS, FACT_TABLE_SCHEMA, KPI_COLUMNS, KPI_TABLE_SCHEMA, ORDER_COLUMNS,
)
from salesledger.sinks import hadoop_fs
from salesledger.sinks.reports import read_report_csv, write_single_csv
from salesledger.sinks.store import LOAD_ID, Store
from salesledger.workspace import new_run_folder

# The example night the report and audit jobs run, and the hour the schedule starts it.
EXAMPLE_RUN_DATE = "2024-03-15"
SCHEDULED_HOUR_UTC = 2
# The span of the order data, the default range of a backfill.
BACKFILL_FIRST_DAY = "2024-01-01"
BACKFILL_LAST_DAY = "2024-06-30"
# How many staged rows the newest-rows listing shows.
LATEST_ROWS = 5

NIGHTLY_RESULT = T.StructType([
    T.StructField("run_date", T.DateType()),
    T.StructField("rows_extracted", T.LongType()),
    T.StructField("rows_staged", T.LongType()),
    T.StructField("passed", T.BooleanType()),
    T.StructField("problems", T.StringType()),
    T.StructField("fact_rows", T.LongType()),
    T.StructField("kpi_rows", T.LongType()),
])
AUDIT_RESULT = T.StructType([T.StructField("stage", T.StringType()),
                             T.StructField("rows", T.LongType())])


def scheduled_load_time(run_date: str | dt.date) -> dt.datetime:
    """The load time of a scheduled run: the run date at the scheduled hour, UTC."""
    day = as_date(run_date)
    return dt.datetime(day.year, day.month, day.day, SCHEDULED_HOUR_UTC, tzinfo=dt.timezone.utc)


def sales_report_name(run_date: str | dt.date) -> str:
    return f"sales_report_{as_date(run_date).isoformat()}.csv"


def ceo_dashboard_name(run_date: str | dt.date) -> str:
    return f"ceo_dashboard_{as_date(run_date).isoformat()}.csv"


@dataclass(frozen=True)
class NightlyRun:
    """What one nightly run did, counted from the rows it wrote."""

    run_date: dt.date
    load_id: str
    rows_extracted: int
    rows_staged: int
    passed: bool
    problems: str | None
    fact_rows: int
    kpi_rows: int
    reports: tuple[str, ...]

    def summary(self, spark: SparkSession) -> DataFrame:
        row = (self.run_date, self.rows_extracted, self.rows_staged, self.passed,
               self.problems, self.fact_rows, self.kpi_rows)
        return spark.createDataFrame([row], NIGHTLY_RESULT)

    def audit(self, spark: SparkSession) -> DataFrame:
        """Rows per stage: extracted, staged, passed and loaded into each table."""
        rows = [("extracted", self.rows_extracted), ("staged", self.rows_staged),
                ("passed", self.rows_staged if self.passed else 0),
                ("fact_sales_by_rep", self.fact_rows), ("daily_kpis", self.kpi_rows)]
        return spark.createDataFrame(rows, AUDIT_RESULT)


def ingest_previous_day(spark: SparkSession, source: DataFrame, store: Store,
                        run_date: str | dt.date, loaded_at: dt.datetime | None = None,
                        attempt: int = 1) -> tuple[str, int]:
    """Stage the extract of ``run_date`` under one load time and load id.

    Returns the load id and the number of extracted rows.  The count is observed while
    the rows are written, so the source is read once.  An empty extract writes no rows.
    """
    store.create(spark)
    load_id = nightly_load_id(run_date, attempt)
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc)
    seen = Observation("extract")
    extract = extract_previous_day(source, run_date).observe(seen, F.count(F.lit(1)).alias("rows"))
    store.replace_staged_load(stamp_load(extract, loaded_at, load_id), load_id)
    return load_id, int(seen.get["rows"])


def run_nightly(spark: SparkSession, source: DataFrame, store: Store, run_date: str | dt.date,
                loaded_at: dt.datetime | None = None, attempt: int = 1) -> NightlyRun:
    """Extract, stage, gate, load and report one night; a failed gate is not an error."""
    run_day = as_date(run_date)
    load_id, extracted = ingest_previous_day(spark, source, store, run_day, loaded_at, attempt)
    staged = store.read_staging(spark, load_id).select(*ORDER_COLUMNS)
    # One aggregation over the staged rows; only the verdict row reaches the driver.
    verdict = quality.gate(staged).first()
    passed = bool(verdict["passed"])
    if not passed:
        _withdraw(spark, store, run_day, load_id)
        return NightlyRun(run_day, load_id, extracted, int(verdict["row_count"]), False,
                          verdict["problems"], 0, 0, ())
    dated = with_order_day(staged)
    # Rows loaded are counted while they are written, not by reading the tables again.
    fact_seen, kpi_seen = Observation("facts"), Observation("kpis")
    store.replace_loaded(
        facts.fact_sales_by_rep(dated).observe(fact_seen, F.count(F.lit(1)).alias("rows")),
        kpis.daily_kpis(dated).observe(kpi_seen, F.count(F.lit(1)).alias("rows")), load_id)
    loaded_facts = store.read_facts(spark, load_id)
    loaded_kpis = store.read_kpis(spark, load_id)
    sales = write_single_csv(loaded_facts.select(*FACT_COLUMNS), store.reports,
                             sales_report_name(run_day), order_by=facts.report_order())
    ceo = write_single_csv(loaded_kpis.select(*KPI_COLUMNS), store.reports,
                           ceo_dashboard_name(run_day))
    return NightlyRun(run_day, load_id, extracted, int(verdict["row_count"]), True, None,
                      int(fact_seen.get["rows"]), int(kpi_seen.get["rows"]), (sales, ceo))


def _withdraw(spark: SparkSession, store: Store, run_day: dt.date, load_id: str) -> None:
    """Take back what an earlier run of the same load put into the warehouse and reports.

    Reports that exist are replaced by ones without rows; other loads are left alone.
    """
    for path in (store.facts, store.kpis):
        if hadoop_fs.exists(spark, f"{path}/{LOAD_ID}={load_id}"):
            store.replace_loaded(spark.createDataFrame([], FACT_TABLE_SCHEMA),
                                 spark.createDataFrame([], KPI_TABLE_SCHEMA), load_id)
            break
    for name, schema in ((sales_report_name(run_day), FACT_TABLE_SCHEMA), (ceo_dashboard_name(run_day), KPI_TABLE_SCHEMA)):
        if hadoop_fs.exists(spark, f"{store.reports}/{name}"):
            write_single_csv(spark.createDataFrame([], schema), store.reports, name)


def backfill_kpis(dated: DataFrame, first_day: str | dt.date, last_day: str | dt.date,
                  day: str = "order_day") -> DataFrame:
    """The KPI row every nightly run of the range would load, computed in one job.

    Each order day is judged by the gate on its own rows; failing days give no row.
    The gate and the KPIs both group by day, so the per-day work spreads over the
    cluster and only the one-row-per-day verdicts meet the KPI rows in the join.
    """
    first, last = as_date(first_day), as_date(last_day)
    rows = (dated.where(day_range_filter(first.isoformat(),
                                         (last + dt.timedelta(days=1)).isoformat()))
            .where(F.col(day).between(F.lit(first), F.lit(last))))
    passing = quality.passing_groups(quality.gate(rows, keys=[day]), [day])
    return (kpis.daily_kpis(rows, day=day, keys=[day])
            .join(passing, day, "left_semi")
            .select(*KPI_COLUMNS))


def _example_night(spark: SparkSession, tables_dir: str, name: str) -> tuple[Store, NightlyRun]:
    store = Store(new_run_folder(spark, name))
    run = run_nightly(spark, inputs.source_orders(spark, tables_dir), store, EXAMPLE_RUN_DATE,
                      loaded_at=scheduled_load_time(EXAMPLE_RUN_DATE))
    return store, run


def nightly_batch_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The example night's summary row: counts, verdict and rows loaded."""
    return _example_night(spark, tables_dir, "nightly")[1].summary(spark)


def run_audit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _example_night(spark, tables_dir, "nightly-audit")[1].audit(spark)


def ingest_previous_day_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The example night's extract, as staged, without the load stamps."""
    store = Store(new_run_folder(spark, "ingest"))
    load_id, _ = ingest_previous_day(spark, inputs.source_orders(spark, tables_dir), store,
                                     EXAMPLE_RUN_DATE, scheduled_load_time(EXAMPLE_RUN_DATE))
    return store.read_staging(spark, load_id).select(*ORDER_COLUMNS)


def staging_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staging table after the example night's load is appended to the given one.

    The given staging table is first written into the store's load-id layout, then the
    load is appended; rows of other loads are never rewritten by the append.
    """
    store = Store(new_run_folder(spark, "staging")).create(spark)
    store.write_staging(inputs.staged_orders(spark, tables_dir))
    ingest_previous_day(spark, inputs.source_orders(spark, tables_dir), store,
                        EXAMPLE_RUN_DATE, scheduled_load_time(EXAMPLE_RUN_DATE))
    return store.read_staging(spark)


def backfill_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backfill_kpis(inputs.dated_orders(spark, tables_dir),
                         BACKFILL_FIRST_DAY, BACKFILL_LAST_DAY)


def sales_report_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The example night's sales report, read back from the written file in line order."""
    store, run = _example_night(spark, tables_dir, "sales-report")
    if not run.passed:
        return spark.createDataFrame([], T.StructType(
            [T.StructField("position", T.LongType())] + FACT_TABLE_SCHEMA.fields))
    return read_report_csv(spark, run.reports[0], FACT_TABLE_SCHEMA, position="position")


def ceo_dashboard_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The example night's dashboard row, read back from the written file."""
    store, run = _example_night(spark, tables_dir, "ceo-dashboard")
    if not run.passed:
        return spark.createDataFrame([], KPI_TABLE_SCHEMA)
    return read_report_csv(spark, run.reports[1], KPI_TABLE_SCHEMA)


def latest_staged_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest staged orders: the first five by order id, highest (and null) first."""
    return first_k(inputs.staged_orders(spark, tables_dir),
                   [F.col("order_id").desc_nulls_first()], LATEST_ROWS)


def _staged_loads(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Staged rows with their order day, and the load ids that pass the gate."""
    staged = inputs.staged_orders(spark, tables_dir)
    passing = quality.passing_groups(quality.gate(staged, keys=[LOAD_ID]), [LOAD_ID])
    return with_order_day(staged), passing


def warehouse_facts_from_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rep facts rebuilt per passing load, written to a warehouse table by load id."""
    dated, passing = _staged_loads(spark, tables_dir)
    rebuilt = (facts.fact_sales_by_rep(dated, keys=[LOAD_ID])
               .join(passing, LOAD_ID, "left_semi"))
    store = Store(new_run_folder(spark, "rebuild-facts")).create(spark)
    store.write_facts(rebuilt)
    return store.read_facts(spark).select(LOAD_ID, *FACT_COLUMNS)


def kpis_per_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One KPI row per passing load of the staging table."""
    dated, passing = _staged_loads(spark, tables_dir)
    return (kpis.daily_kpis(dated, keys=[LOAD_ID])
            .join(passing, LOAD_ID, "left_semi"))


def staging_duplicate_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.orders_in_several_loads(inputs.staged_orders(spark, tables_dir))


def late_rows_missed_by_nightly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order day the nightly loads covered, source rows they missed and their revenue.

    Rows entered after a day's nightly run carry that day's date but were never
    extracted, so the loaded facts and KPI row of that day understate it.  Of a day whose
    loads all failed the gate nothing was loaded, so all its rows are missed.
    """
    staged, passing = _staged_loads(spark, tables_dir)
    return checks.rows_missing_from_staging(
        inputs.dated_orders(spark, tables_dir), staged, staged.join(passing, LOAD_ID, "left_semi"))


def amount_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows whose amount was corrected at the source after they were loaded."""
    return checks.amount_corrections(
        inputs.dated_orders(spark, tables_dir), with_order_day(inputs.staged_orders(spark, tables_dir)))
