"""Reserved-instance coverage and utilization for RDS and ElastiCache.

Coverage counts instance hours: hours a reservation covered (description
"reserved instance applied") against on-demand instance hours.  A line
whose description matches both patterns counts on both sides, and on-demand
cost sums every matched line; both are part of the report's definition.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions.columns import coverage_pct, ratio_pct, round_half_away
from costlens.operators.filters import (
    RI_DISCOUNTED, RI_FEE, RI_SERVICE_PATTERNS, USAGE, closed_window, od_instance_hour,
    ri_applied, service_like, usage_start_in)

HOURS_COLUMNS = [
    "line_item_product_code", "line_item_usage_end_date", "line_item_usage_start_date",
    "line_item_line_item_description", "line_item_usage_amount", "line_item_unblended_cost",
    "product_region", "line_item_usage_account_id", "product_instance_type",
    "product_database_engine", "line_item_usage_type", "product_deployment_option",
]

DETAIL_KEYS = ["service", "month_label", "end_day", "region", "account_id", "instance_type",
               "database_engine", "usage_type", "deployment_option"]


def _service_lines(lines: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Matched lines tagged with the service pattern they match (a product
    code can match both patterns; it is then counted under each)."""
    return per_service(closed_window(lines, start, end).filter(ri_applied() | od_instance_hour()),
                       {p: F.lit(p) for p in RI_SERVICE_PATTERNS}, "service")


def per_service(lines: DataFrame, values: dict[str, Column], name: str) -> DataFrame:
    """Each line once per service pattern that its product code matches, with
    that pattern's value as ``name``; the lines are read once."""
    matches = [service_like(p) for p in values]
    found = F.array_compact(F.array(*[F.when(m, v) for m, v in zip(matches, values.values())]))
    return lines.filter(reduce(or_, matches)).withColumn(name, F.explode(found))


def _hour_measures() -> list:
    amount = F.col("line_item_usage_amount")
    return [
        F.sum(F.when(ri_applied(), amount).otherwise(F.lit(0.0))).alias("covered_hours"),
        F.sum(F.when(od_instance_hour(), amount).otherwise(F.lit(0.0))).alias("od_hours"),
        F.sum("line_item_unblended_cost").alias("od_cost"),
    ]


def ri_instance_hours(lines: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Covered and on-demand hours and cost at full detail (unrounded)."""
    tagged = _service_lines(lines, start, end)
    return tagged.groupBy(
        "service",
        F.date_format("line_item_usage_start_date", "MMMM yyyy").alias("month_label"),
        F.to_date("line_item_usage_end_date").alias("end_day"),
        F.col("product_region").alias("region"),
        F.col("line_item_usage_account_id").alias("account_id"),
        F.col("product_instance_type").alias("instance_type"),
        F.col("product_database_engine").alias("database_engine"),
        F.col("line_item_usage_type").alias("usage_type"),
        F.col("product_deployment_option").alias("deployment_option"),
    ).agg(*_hour_measures())


def ri_coverage(lines: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per (service, region, account): covered and on-demand hours, the
    whole-number coverage percent and the rounded on-demand cost.

    One aggregation straight to the reported grain: the detail rollup would
    only re-sum the same lines.
    """
    tagged = _service_lines(lines, start, end)
    rolled = tagged.groupBy(
        "service", F.col("product_region").alias("region"),
        F.col("line_item_usage_account_id").alias("account_id")).agg(*_hour_measures())
    return rolled.select(
        "service", "region", "account_id", "covered_hours", "od_hours",
        coverage_pct("covered_hours", "od_hours").alias("coverage_pct"),
        round_half_away("od_cost").alias("od_cost"))


def top_region(coverage: DataFrame) -> DataFrame:
    """One row per (service, account): the region with the most on-demand
    hours, ties to the smallest region name.

    A ``min`` over a struct whose leading fields encode the ranking is an
    ordinary aggregate (partial per task), so a hot account is never
    gathered into one window partition.
    """
    measures = ["region", "covered_hours", "od_hours", "coverage_pct", "od_cost"]
    ranking = F.struct(F.col("od_hours").isNull().alias("_no_hours"),
                       (-F.col("od_hours")).alias("_neg_hours"),
                       *[F.col(m) for m in measures])
    best = coverage.groupBy("service", "account_id").agg(F.min(ranking).alias("_b"))
    return best.select("service", "account_id", *[F.col(f"_b.{m}").alias(m) for m in measures])


def ri_coverage_by_type(lines: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Coverage of RDS and ElastiCache usage per account, region and instance
    type, from discounted usage against on-demand instance-hour usage."""
    kind = F.col("line_item_line_item_type")
    amount = F.col("line_item_usage_amount")
    code = F.col("line_item_product_code")
    windowed = usage_start_in(lines, start, end).filter(code.isin("AmazonRDS", "AmazonElastiCache"))
    od_line = (kind == USAGE) & od_instance_hour()
    relevant = windowed.filter((kind == RI_DISCOUNTED) | od_line)
    rolled = relevant.groupBy(
        code.alias("service"), F.col("line_item_usage_account_id").alias("account_id"),
        F.col("product_region").alias("region"),
        F.col("product_instance_type").alias("instance_type"),
    ).agg(F.sum(F.when(kind == RI_DISCOUNTED, amount).otherwise(F.lit(0.0))).alias("covered_hours"),
          F.sum(F.when(od_line, amount).otherwise(F.lit(0.0))).alias("od_hours"))
    return rolled.withColumn("coverage_pct", coverage_pct("covered_hours", "od_hours"))


def _reservation_lines(lines: DataFrame) -> DataFrame:
    arn = F.col("reservation_reservation_a_r_n")
    return lines.filter(arn.isNotNull() & (arn != "")).withColumn("arn", arn)


def ri_utilization_monthly(lines: DataFrame, start: dt.date, end: dt.date,
                           owner_filter=None) -> DataFrame:
    """Purchased reserved hours (fee lines) against hours used by discounted
    usage of the same ARN, per (service, owning account, month).

    ``owner_filter`` optionally restricts fee owners (listed accounts).
    One aggregation reduces the lines to (ARN, month, service, account); the
    hours used under an ARN are then summed over those few rows.
    """
    kind, amount = F.col("line_item_line_item_type"), F.col("line_item_usage_amount")
    rolled = (_reservation_lines(usage_start_in(lines, start, end)).filter(kind.isin(RI_FEE, RI_DISCOUNTED))
              .groupBy("arn", F.trunc(F.to_date("line_item_usage_start_date"), "month").alias("month"),
                       F.col("line_item_product_code").alias("service"),
                       F.col("line_item_usage_account_id").alias("account_id"))
              .agg(F.sum(F.when(kind == RI_FEE, amount)).alias("_purchased"),
                   F.sum(F.when(kind == RI_DISCOUNTED, amount)).alias("_used"),
                   F.max(kind == RI_FEE).alias("_owns")))
    owners = rolled.withColumn("_used", F.sum("_used").over(Window.partitionBy("arn", "month"))).filter("_owns")
    if owner_filter is not None:
        owners = owner_filter(owners)
    out = owners.groupBy("service", "account_id", "month").agg(
        F.sum("_purchased").alias("purchased_hours"),
        F.coalesce(F.sum("_used"), F.lit(0.0)).alias("used_hours"))
    return out.withColumn("utilization_pct", ratio_pct("used_hours", "purchased_hours")).select(
        "service", "account_id", "month", "purchased_hours", "used_hours", "utilization_pct")


def ri_utilization_by_subscription(lines: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per reservation ARN with fee lines in ``[start, end)``: service, owner,
    purchased hours, used hours and utilization."""
    windowed = _reservation_lines(usage_start_in(lines, start, end))
    kind = F.col("line_item_line_item_type")
    amount = F.col("line_item_usage_amount")
    per_arn = windowed.filter(kind.isin(RI_FEE, RI_DISCOUNTED)).groupBy("arn").agg(
        F.min(F.when(kind == RI_FEE, F.col("line_item_product_code"))).alias("service"),
        F.min(F.when(kind == RI_FEE, F.col("line_item_usage_account_id"))).alias("account_id"),
        F.sum(F.when(kind == RI_FEE, amount).otherwise(F.lit(0.0))).alias("purchased_hours"),
        F.sum(F.when(kind == RI_DISCOUNTED, amount).otherwise(F.lit(0.0))).alias("used_hours"),
        F.max((kind == RI_FEE).cast("int")).alias("_has_fee"))
    return (per_arn.filter(F.col("_has_fee") == 1)
            .withColumn("utilization_pct", ratio_pct("used_hours", "purchased_hours"))
            .select("arn", "service", "account_id", "purchased_hours", "used_hours",
                    "utilization_pct"))
