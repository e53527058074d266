"""The quality gate.

A load passes only when it has rows, no null or NaN amount, no amount below zero (zero
passes) and no order id twice, where two null ids count as a repeat.  The verdict comes
from one aggregation; only the verdict row ever reaches the driver.  With grouping keys
the same gate judges many loads or days in one job.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Messages of the failed rules, in the order they are reported.
NULL_AMOUNT_MESSAGE = "null values in amount"
NEGATIVE_AMOUNT_MESSAGE = "negative values in amount"
DUPLICATE_ID_MESSAGE = "duplicate order_id values"
EMPTY_MESSAGE = "no rows to validate"


@dataclass(frozen=True)
class Rule:
    """A named count of offending rows and the message shown when it is not zero."""

    name: str
    message: str
    count: Column


def default_rules() -> list[Rule]:
    amount = F.col("amount")
    return [
        Rule("null_amounts", NULL_AMOUNT_MESSAGE, F.count_if(amount.isNull() | F.isnan(amount))),
        Rule("negative_amounts", NEGATIVE_AMOUNT_MESSAGE, F.count_if(amount < 0)),
        # Wrapping the id in a struct makes null one more distinct value.
        Rule("duplicate_ids", DUPLICATE_ID_MESSAGE,
             F.count(F.lit(1)) - F.count_distinct(F.struct("order_id"))),
    ]


def row_passes(amount: Column) -> Column:
    """The gate applied to a single order: a present, non-NaN, non-negative amount.

    Used by the stream, which judges each event alone, so only the bad order is dropped.
    """
    return amount.isNotNull() & ~F.isnan(amount) & (amount >= 0)


def gate(df: DataFrame, keys: Sequence[str] = (), rules: Sequence[Rule] | None = None) -> DataFrame:
    """Counts, verdict and problems, for the whole input or per group of ``keys``.

    Columns: keys, ``row_count``, one count per rule, ``passed`` and ``problems`` (the
    failed rules' messages joined by ``'; '``, ``'no rows to validate'`` when empty,
    null on a pass).  Without keys the result is one row even for empty input.
    """
    rules = list(rules or default_rules())
    counts = [F.count(F.lit(1)).alias("row_count")] + [r.count.alias(r.name) for r in rules]
    agg = df.groupBy(*keys).agg(*counts) if keys else df.agg(*counts)
    failed = [F.when(F.col(r.name) > 0, F.lit(r.message)) for r in rules]
    passed = (F.col("row_count") > 0)
    for r in rules:
        passed = passed & (F.col(r.name) == 0)
    problems = (F.when(F.col("row_count") == 0, F.lit(EMPTY_MESSAGE))
                .when(~F.col("passed"), F.concat_ws("; ", *failed)))
    return (agg.withColumn("passed", passed).withColumn("problems", problems)
            .select(*keys, "row_count", *[r.name for r in rules], "passed", "problems"))


def passing_groups(verdicts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The keys of groups that passed, to semi-join their rows or results."""
    return verdicts.where(F.col("passed")).select(*keys)
