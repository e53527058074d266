"""Staging against the source, day by day, and the load that counts for each day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesledger.operators.quality import DUPLICATE_ID_MESSAGE, NEGATIVE_AMOUNT_MESSAGE, NULL_AMOUNT_MESSAGE, gate
from salesledger.schemas import ORDER_COLUMNS


def last_loads(staged: DataFrame) -> DataFrame:
    """The rows of each order day's last load, by load time and then load id.

    ``staged`` has ``order_day``; rows without one are left out.
    """
    last = (staged.where(F.col("order_day").isNotNull()).groupBy("order_day")
            .agg(F.max(F.struct("_loaded_at", "_load_id")).alias("_last"))
            .select("order_day", F.col("_last._load_id").alias("_load_id")))
    # One row per calendar day; else the staged rows would be shuffled, a busy day to one task.
    return staged.join(F.broadcast(last), ["order_day", "_load_id"], "left_semi")


def day_differences(source: DataFrame, staged: DataFrame) -> DataFrame:
    """Per order day, the rows of each table and those without a counterpart in the other.

    Counterparts agree in all six order columns, nulls and NaN included, and pair one to one: of
    three equal rows on one side and two on the other, one is left over.  Only days that both tables
    have are compared row by row; equal rows are counted in each task before they are shuffled.
    """
    sides = source.select("order_day", *ORDER_COLUMNS, F.lit(1).alias("_source")).unionByName(
        staged.select("order_day", *ORDER_COLUMNS, F.lit(0).alias("_source")))
    counts = [F.sum("_source").alias("source_rows"), F.sum(1 - F.col("_source")).alias("staged_rows")]
    days = sides.where(F.col("order_day").isNotNull()).groupBy("order_day").agg(*counts)
    shared = F.broadcast(days.where("source_rows > 0 AND staged_rows > 0").select("order_day"))
    left_over = F.col("source_rows") - F.col("staged_rows")
    compared = sides.join(shared, "order_day", "left_semi").groupBy("order_day", *ORDER_COLUMNS).agg(*counts).groupBy("order_day").agg(
        F.sum(F.greatest(left_over, F.lit(0))).alias("_added"), F.sum(F.greatest(-left_over, F.lit(0))).alias("_removed"))
    return days.join(compared, "order_day", "left").select(
        "order_day", "source_rows", "staged_rows", F.coalesce("_added", "source_rows").alias("added_rows"),
        F.coalesce("_removed", "staged_rows").alias("removed_rows"))


def day_outcomes(source: DataFrame, staged: DataFrame) -> DataFrame:
    """Differences of the source and each day's last load, and what a recovery does about them.

    ``outcome`` is ``current``, ``reloaded`` or ``rejected``.  A changed day is reloaded if its source rows pass the quality gate; a day without any fails.
    """
    passed = gate(source.where(F.col("order_day").isNotNull()), ["order_day"]).select("order_day", "passed")
    same = (F.col("added_rows") == 0) & (F.col("removed_rows") == 0)
    outcome = F.when(same, "current").when(F.col("passed"), "reloaded").otherwise("rejected")
    return day_differences(source, last_loads(staged)).join(passed, "order_day", "left") \
        .withColumn("outcome", outcome).drop("passed")


def rejected_rows(staged: DataFrame) -> DataFrame:
    """The distinct rows of every day whose last load fails the quality gate, with their ``problems``.

    Rows are compared in the six order columns, nulls and NaN included; ``copies`` counts equal ones.
    Copies are no problem, as one of them is good; another row with the same order id is.  Rows
    without problems pass the gate together.
    """
    last = last_loads(staged)
    failed = gate(last, ["order_day"]).where("NOT passed").select("order_day")
    rows = last.join(failed, "order_day", "left_semi").groupBy("order_day", "_load_id", *ORDER_COLUMNS).agg(
        F.count("*").alias("copies"))
    shared = rows.groupBy("order_day", F.col("order_id").alias("_id")).agg(F.count("*").alias("_rows")).where("_rows > 1") \
        .withColumnRenamed("order_day", "_of")
    amount = F.col("amount")
    problems = F.concat_ws("; ", F.when(amount.isNull() | F.isnan(amount), NULL_AMOUNT_MESSAGE),
                           F.when(amount < 0, NEGATIVE_AMOUNT_MESSAGE), F.when(F.col("_rows").isNotNull(), DUPLICATE_ID_MESSAGE))
    same = (F.col("order_day") == F.col("_of")) & F.col("order_id").eqNullSafe(F.col("_id"))
    return rows.join(shared, same, "left").withColumn("problems", F.nullif(problems, F.lit(""))).drop("_of", "_id", "_rows")
