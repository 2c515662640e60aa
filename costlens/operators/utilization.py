"""Savings Plan utilization computed from the hourly recurring-fee lines.

Each 'SavingsPlanRecurringFee' line carries the hour's commitment
(``savings_plan_total_commitment_to_date``) and the part of it that usage
consumed (``savings_plan_used_commitment``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions.columns import is_set, ratio_pct
from costlens.operators.filters import RI_DISCOUNTED, RI_FEE, SP_FEE, usage_start_in

UTILIZATION_COLUMNS = [
    "line_item_line_item_type", "line_item_usage_account_id", "line_item_usage_start_date",
    "savings_plan_total_commitment_to_date", "savings_plan_used_commitment",
    "savings_plan_savings_plan_a_r_n",
]

UNUSED_COLUMNS = UTILIZATION_COLUMNS + [
    "reservation_reservation_a_r_n", "line_item_usage_amount", "line_item_unblended_cost"]


def _fee_lines(lines: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    return usage_start_in(lines, start, end).filter(F.col("line_item_line_item_type") == SP_FEE)


def _measures() -> list[Column]:
    return [F.sum("savings_plan_total_commitment_to_date").alias("total_commitment"),
            F.sum("savings_plan_used_commitment").alias("used_commitment")]


def _finish(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.select(
        *keys, "total_commitment", "used_commitment",
        (F.col("total_commitment") - F.col("used_commitment")).alias("unused_commitment"),
        ratio_pct("used_commitment", "total_commitment").alias("utilization_pct"))


def sp_utilization(lines: DataFrame, start: dt.date, end: dt.date, grain: str = "day") -> DataFrame:
    """Commitment, use and utilization per account and ``grain`` ('day' or
    'month' of usage start) over ``[start, end)``."""
    day = F.to_date("line_item_usage_start_date")
    bucket = day if grain == "day" else F.trunc(day, "month")
    rolled = _fee_lines(lines, start, end).groupBy(
        F.col("line_item_usage_account_id").alias("account_id"), bucket.alias(grain)).agg(*_measures())
    return _finish(rolled, ["account_id", grain])


def sp_utilization_by_plan(lines: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per Savings Plan ARN over ``[start, end)``: owner, distinct fee hours
    and commitment use."""
    arn = F.col("savings_plan_savings_plan_a_r_n")
    rolled = (_fee_lines(lines, start, end).filter(is_set(arn))
              .groupBy(arn.alias("arn")).agg(
                  F.min("line_item_usage_account_id").alias("account_id"),
                  F.countDistinct(F.date_trunc("hour", "line_item_usage_start_date")).alias("fee_hours"),
                  *_measures()))
    return _finish(rolled, ["arn", "account_id", "fee_hours"])


def unused_commitment_cost(lines: DataFrame) -> DataFrame:
    """Cost of commitment left unused, per owning account, month of usage
    start and purchase option, over the whole history.

    Savings Plans: the hourly fee lines carry the commitment and the part
    usage consumed, so unused = commitment - used.  Reservations: the fee
    lines carry purchased hours and their cost; hours used are the
    discounted-usage hours of the same ARN and month, and the unused share
    of the fee cost is (purchased - used) / purchased, never below zero.
    One aggregation reduces the lines to (ARN, month, account) before used
    hours meet the fees.
    """
    kind, arn = F.col("line_item_line_item_type"), F.col("reservation_reservation_a_r_n")
    plan_fee = kind == SP_FEE
    rolled = (lines.filter(plan_fee | (kind.isin(RI_FEE, RI_DISCOUNTED) & is_set(arn)))
              .groupBy(F.when(plan_fee, "SavingsPlan").otherwise("Reserved").alias("purchase_option"),
                       F.when(~plan_fee, arn).alias("arn"),
                       F.trunc(F.to_date("line_item_usage_start_date"), "month").alias("month"),
                       F.col("line_item_usage_account_id").alias("account_id"))
              .agg(F.sum(F.when(plan_fee, F.col("savings_plan_total_commitment_to_date"))
                         .when(kind == RI_FEE, F.col("line_item_unblended_cost"))).alias("_fee"),
                   F.sum(F.when(plan_fee, F.col("savings_plan_used_commitment"))).alias("_plan_used"),
                   F.sum(F.when(kind == RI_FEE, F.col("line_item_usage_amount"))).alias("_purchased"),
                   F.sum(F.when(kind == RI_DISCOUNTED, F.col("line_item_usage_amount"))).alias("_used"),
                   F.max(kind != RI_DISCOUNTED).alias("_owns")))
    hours = F.coalesce(F.sum("_used").over(Window.partitionBy("purchase_option", "arn", "month")), F.lit(0.0))
    unused_share = F.when(F.col("_purchased") > 0, F.greatest(F.col("_purchased") - F.col("_hours"), F.lit(0.0))
                          / F.col("_purchased")).otherwise(F.lit(0.0))
    used_cost = F.when(F.col("purchase_option") == "SavingsPlan", F.col("_plan_used")).otherwise(
        F.col("_fee") * (F.lit(1.0) - unused_share))
    both = (rolled.withColumn("_hours", hours).filter(F.col("_owns") & F.col("account_id").isNotNull())
            .groupBy("account_id", "month", "purchase_option")
            .agg(F.sum("_fee").alias("committed_cost"), F.sum(used_cost).alias("used_cost")))
    return both.select("account_id", "month", "purchase_option", "committed_cost", "used_cost",
                       (F.col("committed_cost") - F.col("used_cost")).alias("unused_cost"))
