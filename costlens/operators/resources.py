"""How many resources run, and how many of them a commitment covers, over rolling windows.

Distinct counts of different days can't be added, so each day keeps a
mergeable sketch per account (HyperLogLog).  Any window is then the union of
its days' sketches: billing is read once, however many windows are wanted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.functions.columns import ratio_pct
from costlens.operators.filters import RI_DISCOUNTED, SP_COVERED, USAGE, usage_start_in

RESOURCE_COLUMNS = ["line_item_line_item_type", "line_item_usage_account_id", "line_item_usage_start_date",
                    "line_item_resource_id"]
#: Binary logarithm of a sketch's registers: at most 4 KB each, with a standard error of 1.6 %.
SKETCH_SIZE = 12


def daily_sketches(lines: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """``account_id, day, running, covered``: sketches of the resources with usage on each day."""
    resource, kind = F.col("line_item_resource_id"), F.col("line_item_line_item_type")
    return (usage_start_in(lines, start, end)
            .filter(kind.isin(USAGE, SP_COVERED, RI_DISCOUNTED) & (resource != "")
                    & F.col("line_item_usage_account_id").isNotNull())
            .groupBy(F.col("line_item_usage_account_id").alias("account_id"),
                     F.to_date("line_item_usage_start_date").alias("day"))
            .agg(F.hll_sketch_agg(resource, SKETCH_SIZE).alias("running"),
                 F.hll_sketch_agg(F.when(kind != USAGE, resource), SKETCH_SIZE).alias("covered")))


def rolling_coverage(daily: DataFrame, span: int, start: dt.date, end: dt.date) -> DataFrame:
    """Resources that ran, and that a commitment covered, in the ``span`` days up to each day of ``[start, end)``.

    One row per account and day whose window has any resource.  The counts are
    estimates.  A resource counts as covered if a Savings Plan or reservation
    paid for any of its usage in the window.
    """
    ends = F.explode(F.sequence("day", F.date_add("day", span - 1))).alias("window_end")
    # an account has one row a day by now: brought together once, its windows need no further shuffle
    return (daily.repartition("account_id").select("account_id", ends, "running", "covered")
            .filter(F.col("window_end").between(F.lit(start), F.lit(end - dt.timedelta(days=1))))
            .groupBy("account_id", "window_end")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("running")).alias("resources"),
                 F.hll_sketch_estimate(F.hll_union_agg("covered")).alias("_covered"))
            .withColumn("covered_resources", F.least("_covered", "resources"))
            .select("account_id", "window_end", "resources", "covered_resources",
                    ratio_pct("covered_resources", "resources").alias("covered_pct")))
