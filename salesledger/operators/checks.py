"""Data checks beyond the gate: repeats, roster, ranges, volumes and unreadable dates.

Each returns only the offending groups, so a clean table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesledger.functions.money import amount_or_null
from salesledger.schemas import ORDER_COLUMNS

# Allowed order amounts, inclusive.
AMOUNT_MIN = 0.0
AMOUNT_MAX = 1_000_000.0


def duplicate_order_ids(orders: DataFrame) -> DataFrame:
    """Order ids held by two or more rows, null counting as one id.

    ``copies`` counts rows and ``distinct_rows`` distinct whole rows (null equals null
    and NaN equals NaN, as Spark groups them).  Whole rows are counted first, with a
    partial count per task, so exact repeats collapse before any shuffle of ids.
    """
    whole = orders.groupBy(*ORDER_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return (whole.groupBy("order_id")
            .agg(F.sum("_n").cast("bigint").alias("copies"),
                 F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("copies") >= 2))


def unknown_reps(orders: DataFrame, roster: DataFrame) -> DataFrame:
    """Non-null reps on orders that match no roster name exactly, with their row counts.

    Orders are counted per rep first, so the anti-join sees one row per rep name.
    """
    per_rep = (orders.where(F.col("sales_rep").isNotNull())
               .groupBy("sales_rep").agg(F.count(F.lit(1)).alias("orders")))
    return per_rep.join(roster.select("sales_rep"), "sales_rep", "left_anti")


def amounts_out_of_range(dated: DataFrame, low: float = AMOUNT_MIN,
                         high: float = AMOUNT_MAX, day: str = "order_day") -> DataFrame:
    """Per order day (null for undated rows), counts of amounts below ``low`` and above
    ``high``; days with none are omitted.  Null and NaN amounts are not counted."""
    amount = amount_or_null(F.col("amount"))
    return (dated.groupBy(F.col(day).alias("order_day"))
            .agg(F.count_if(amount < low).alias("below"), F.count_if(amount > high).alias("above"))
            .where((F.col("below") > 0) | (F.col("above") > 0)))


def row_count_changes(dated: DataFrame, day: str = "order_day") -> DataFrame:
    """Each order day's row count beside the count of the calendar day before.

    The per-day counts are joined to themselves shifted by one day; both sides hold one
    row per day, so the join is between two small aggregates.
    """
    counts = (dated.where(F.col(day).isNotNull())
              .groupBy(F.col(day).alias("order_day")).agg(F.count(F.lit(1)).alias("rows")))
    before = counts.select(F.date_add("order_day", 1).alias("order_day"),
                           F.col("rows").alias("prev_rows"))
    return (counts.join(before, "order_day", "left")
            .select("order_day", "rows", "prev_rows",
                    (F.col("rows") / F.col("prev_rows") - 1).alias("change")))


def unreadable_dates(dated: DataFrame, day: str = "order_day") -> DataFrame:
    """Distinct non-null order-date texts that give no day, with their row counts."""
    return (dated.where(F.col("order_date").isNotNull() & F.col(day).isNull())
            .groupBy("order_date").agg(F.count(F.lit(1)).alias("rows")))


def fact_revenue_gap(dated: DataFrame, day: str = "order_day") -> DataFrame:
    """Per order day, revenue the rep facts miss because the rep or region is null."""
    amount = amount_or_null(F.col("amount"))
    keyed = F.col("sales_rep").isNotNull() & F.col("region").isNotNull()
    return (dated.where(F.col(day).isNotNull())
            .groupBy(F.col(day).alias("order_day"))
            .agg(F.coalesce(F.sum(amount), F.lit(0.0)).alias("total_revenue"),
                 F.coalesce(F.sum(F.when(keyed, amount)), F.lit(0.0)).alias("fact_revenue"),
                 F.count_if(~keyed).alias("excluded_rows"))
            .withColumn("gap", F.col("total_revenue") - F.col("fact_revenue")))


def orders_in_several_loads(staged: DataFrame) -> DataFrame:
    """Order ids staged under two or more load ids, as reruns leave them."""
    return (staged.where(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(F.count_distinct("_load_id").alias("loads"), F.count(F.lit(1)).alias("rows"))
            .where(F.col("loads") >= 2))


def rows_missing_from_staging(dated: DataFrame, staged_dated: DataFrame, loaded: DataFrame,
                              day: str = "order_day") -> DataFrame:
    """Per order day that staging holds, the source rows that were never loaded.

    ``loaded`` has the staged rows of the loads that passed their gate.  A source row is
    missed when its order id does not occur among the loaded rows of the same order day,
    as happens to rows entered after that day's nightly run, or when nothing of its day
    was loaded.  Rows with a null id cannot be matched and count only in the latter case.  Both sides are reduced
    to distinct (day, id) keys or per-day counts before they are joined, and the join is
    on the day and the id, so a busy day is spread over many tasks.
    """
    staged_rows = staged_dated.where(F.col(day).isNotNull())
    staged_days = staged_rows.select(F.col(day).alias("order_day")).distinct()
    loaded_rows = loaded.where(F.col(day).isNotNull()).select(F.col(day).alias("order_day"), "order_id")
    loaded_days = loaded_rows.select("order_day", F.lit(True).alias("_loaded")).distinct()
    staged_keys = loaded_rows.where(F.col("order_id").isNotNull()).distinct()
    source = (dated.where(F.col(day).isNotNull())
              .select(F.col(day).alias("order_day"), "order_id",
                      amount_or_null(F.col("amount")).alias("amount"))
              .join(staged_days, "order_day", "left_semi"))
    per_day = source.groupBy("order_day").agg(F.count(F.lit(1)).alias("source_rows"))
    missed = (source.join(loaded_days, "order_day", "left")
              .where(F.col("order_id").isNotNull() | F.col("_loaded").isNull())
              .join(staged_keys, ["order_day", "order_id"], "left_anti")
              .groupBy("order_day")
              .agg(F.count(F.lit(1)).alias("missed_rows"),
                   F.coalesce(F.sum("amount"), F.lit(0.0)).alias("missed_revenue")))
    return (staged_days.join(per_day, "order_day", "left").join(missed, "order_day", "left")
            .select("order_day",
                    F.coalesce("source_rows", F.lit(0)).cast("bigint").alias("source_rows"),
                    F.coalesce("missed_rows", F.lit(0)).cast("bigint").alias("missed_rows"),
                    F.coalesce("missed_revenue", F.lit(0.0)).alias("missed_revenue")))


def sales_outside_employment(dated: DataFrame, roster: DataFrame,
                             day: str = "order_day") -> DataFrame:
    """Per rep and order day, orders booked before the rep's start or after their leaving.

    Reps match the roster exactly; reps missing from it are the referential check's
    concern.  Orders are first counted per rep and day, so the join with the roster sees
    one row per rep and day, whatever the rep's share of the orders.
    """
    amount = amount_or_null(F.col("amount"))
    per_day = (dated.where(F.col("sales_rep").isNotNull() & F.col(day).isNotNull())
               .groupBy("sales_rep", F.col(day).alias("order_day"))
               .agg(F.count(F.lit(1)).alias("orders"),
                    F.coalesce(F.sum(amount), F.lit(0.0)).alias("revenue")))
    spans = roster.select("sales_rep", "hired_on", "left_on")
    outside = (F.col("order_day") < F.col("hired_on")) | (
        F.col("left_on").isNotNull() & (F.col("order_day") > F.col("left_on")))
    return (per_day.join(spans, "sales_rep").where(outside)
            .select("sales_rep", "order_day", "hired_on", "left_on", "orders", "revenue"))


def amount_corrections(dated: DataFrame, staged_dated: DataFrame,
                       day: str = "order_day") -> DataFrame:
    """Staged rows whose amount no source row of the same order id and day still has.

    Such rows were corrected at the source after their load.  Each is listed with its
    load id, the number of source rows of that id and day, and the smallest and largest
    of their amounts (NaN left out).  Null amounts match null and NaN matches NaN.  Rows
    whose id and day no longer occur in the source are not listed.  Both sides are
    joined on the order day and id, so no id's rows are gathered in one place.
    """
    source = (dated.where(F.col("order_id").isNotNull() & F.col(day).isNotNull())
              .select(F.col(day).alias("order_day"), "order_id", "amount"))
    per_key = source.groupBy("order_day", "order_id").agg(
        F.count(F.lit(1)).alias("source_rows"),
        F.min(amount_or_null(F.col("amount"))).alias("source_min_amount"),
        F.max(amount_or_null(F.col("amount"))).alias("source_max_amount"))
    amounts = source.select("order_day", "order_id", F.col("amount").alias("_source_amount")) \
        .distinct()
    staged = (staged_dated.where(F.col("order_id").isNotNull() & F.col(day).isNotNull())
              .select("_load_id", F.col(day).alias("order_day"), "order_id",
                      F.col("amount").alias("staged_amount")))
    same = ((staged["order_day"] == amounts["order_day"])
            & (staged["order_id"] == amounts["order_id"])
            & staged["staged_amount"].eqNullSafe(amounts["_source_amount"]))
    changed = staged.join(amounts, same, "left_anti")
    return (changed.join(per_key, ["order_day", "order_id"])
            .select("_load_id", "order_id", "order_day", "staged_amount", "source_rows",
                    "source_min_amount", "source_max_amount"))


def name_key(text: Column) -> Column:
    """A loose matching key for a name, equal whatever the case, accents and surrounding
    spaces: ``" East"``, ``"EAST"`` and ``"Éast"`` share one."""
    return F.collate(F.trim(text), "UNICODE_CI_AI")


def region_aliases(orders: DataFrame, roster: DataFrame) -> DataFrame:
    """Each region text on orders beside the roster region it loosely matches.

    The canonical names are the roster's home regions.  ``canonical_region`` is null
    when no home region shares the text's key; ``is_variant`` marks texts that differ
    from their canonical name.  Orders are summed per region text first, so the join
    with the few canonical names sees one row per text.
    """
    per_text = (orders.where(F.col("region").isNotNull())
                .groupBy("region")
                .agg(F.count(F.lit(1)).alias("orders"),
                     F.coalesce(F.sum(amount_or_null(F.col("amount"))), F.lit(0.0))
                     .alias("revenue")))
    canonical = (roster.where(F.col("home_region").isNotNull())
                 .select(F.col("home_region").alias("canonical_region")).distinct()
                 .select("canonical_region", name_key(F.col("canonical_region")).alias("_key")))
    keyed = per_text.select("*", name_key(F.col("region")).alias("_key"))
    return (keyed.join(canonical, "_key", "left")
            .select("region", "canonical_region",
                    F.coalesce(F.col("region") != F.col("canonical_region"), F.lit(True))
                    .alias("is_variant"),
                    "orders", "revenue"))
