"""Daily aggregates kept current by the billing stream.

Each aggregate is split into per-(billing period, payer, delivery)
contributions, which the stream recomputes for the partitions a micro-batch
touched, and a final roll-up over the contributions of current deliveries.
The roll-up gives exactly the batch result over the current lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.functions.columns import ratio_pct, split_spend
from costlens.operators.coverage import eligible_spend_lines
from costlens.operators.filters import SP_COVERED, SP_FEE, usage_start_in

OWNER = ["billing_period", "payer_id", "assembly_id"]


def daily_spend_contribution(window_start: dt.date):
    """Partial daily SP spend of one partition's current rows."""
    def contribution(lines: DataFrame) -> DataFrame:
        eligible = eligible_spend_lines(lines, window_start)
        cost = F.col("pricing_public_on_demand_cost")
        return eligible.groupBy(
            *OWNER, F.col("line_item_usage_account_id").alias("account_id"),
            F.col("product_servicecode").alias("service"),
            F.to_date("line_item_usage_end_date").alias("day"),
        ).agg(F.sum(F.when(F.col("line_item_line_item_type") == SP_COVERED, cost)).alias("covered_spend"),
              F.sum(cost).alias("eligible_spend"))
    return contribution


def daily_spend_rollup(contributions: DataFrame) -> DataFrame:
    """daily_sp_spend from current contributions."""
    daily = contributions.groupBy("account_id", "service", "day").agg(
        F.sum("covered_spend").alias("covered_spend"), F.sum("eligible_spend").alias("eligible_spend"))
    clamped, od = split_spend("eligible_spend", "covered_spend")
    return daily.select("account_id", "service", "day", "covered_spend", "eligible_spend",
                        clamped.alias("covered_clamped"), od.alias("od_spend"))


def utilization_contribution(start: dt.date, end: dt.date):
    """Partial daily Savings Plan commitment and use of one partition."""
    def contribution(lines: DataFrame) -> DataFrame:
        fees = usage_start_in(lines, start, end).filter(F.col("line_item_line_item_type") == SP_FEE)
        return fees.groupBy(
            *OWNER, F.col("line_item_usage_account_id").alias("account_id"),
            F.to_date("line_item_usage_start_date").alias("day"),
        ).agg(F.sum("savings_plan_total_commitment_to_date").alias("total_commitment"),
              F.sum("savings_plan_used_commitment").alias("used_commitment"))
    return contribution


def utilization_rollup(contributions: DataFrame, keep_accounts) -> DataFrame:
    """sp_utilization_daily from current contributions of listed accounts."""
    listed = keep_accounts(contributions, "account_id")
    daily = listed.groupBy("account_id", "day").agg(
        F.sum("total_commitment").alias("total_commitment"),
        F.sum("used_commitment").alias("used_commitment"))
    return daily.select(
        "account_id", "day", "total_commitment", "used_commitment",
        (F.col("total_commitment") - F.col("used_commitment")).alias("unused_commitment"),
        ratio_pct("used_commitment", "total_commitment").alias("utilization_pct"))
