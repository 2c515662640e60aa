"""The history of commitments, and how well purchases fitted the demand before them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions.columns import ratio_pct
from costlens.operators import classify as C
from costlens.operators.filters import FEE_TYPES, SP_FEE, USAGE, midnight, sp_eligible
from costlens.operators.recommend import instance_family, size_sp

LIFETIME_COLUMNS = list(dict.fromkeys(C.CLASSIFY_COLUMNS + [
    "bill_billing_period_start_date", "line_item_usage_account_id", "line_item_unblended_cost"]))
REVIEW_COLUMNS = [
    "line_item_line_item_type", "line_item_usage_account_id", "product_servicecode", "line_item_usage_type",
    "line_item_usage_start_date", "product_instance_type", "pricing_public_on_demand_cost", C.SP_ARN,
    "savings_plan_used_commitment", "savings_plan_total_commitment_to_date"]
#: Listed plan type -> discount of that kind of plan, and whether it covers one instance family only.
PLAN_KINDS = {"Compute": (25, False), "EC2Instance": (35, True)}


def commitment_lifetimes(lines: DataFrame) -> DataFrame:
    """Continuous periods in which each commitment was billed to one owner.

    A month without fee lines, or another owner, ends a period; ``gap_months``
    counts the months without fee lines before it.  Terms are the greatest
    non-empty values on the period's fee lines.  Lines are aggregated per
    commitment and month before anything is put in order.
    """
    month = F.trunc("bill_billing_period_start_date", "month")
    terms = ["term", "offering", "payment"]
    monthly = (lines.filter(F.col("line_item_line_item_type").isin(FEE_TYPES))
               .select(C.commitment_arn().alias("arn"), month.alias("month"), "line_item_usage_account_id",
                       "line_item_unblended_cost", *C.commitment_terms())
               .filter(F.col("arn") != "").groupBy("arn", "month")
               .agg(F.min("line_item_usage_account_id").alias("account_id"),
                    F.sum("line_item_unblended_cost").alias("fee_cost"),
                    *[F.max(F.when(F.col(t) != "", F.col(t))).alias(t) for t in terms]))
    by_month = Window.partitionBy("arn").orderBy("month")
    apart = F.months_between("month", F.lag("month").over(by_month)).cast("bigint") - 1
    same_owner = F.col("account_id").eqNullSafe(F.lag("account_id").over(by_month))
    periods = (monthly.withColumn("gap_months", apart)
               .withColumn("_new", F.when((F.col("gap_months") == 0) & same_owner, 0).otherwise(1))
               .withColumn("_period", F.sum("_new").over(by_month))
               .groupBy("arn", "_period")
               .agg(F.min("account_id").alias("account_id"), F.min("month").alias("first_month"),
                    F.max("month").alias("last_month"), F.count(F.lit(1)).alias("months"),
                    F.min_by("gap_months", "month").alias("gap_months"), *[F.max(t).alias(t) for t in terms],
                    F.sum("fee_cost").alias("fee_cost")))
    return periods.select("arn", "account_id", "first_month", "last_month", "months", "gap_months", *terms, "fee_cost")


def plan_purchase_review(plans: DataFrame, lines: DataFrame, history_start: dt.date, as_of: dt.date,
                         days: int = 60) -> DataFrame:
    """Each bought plan's commitment beside what the ``days`` before its start called for, and its use since.

    ``plans`` has one row per plan: ``arn, account_id, plan_type,
    instance_family, start_time, commitment``.  ``sized_commitment`` is NULL
    for plans that started before billing reaches back far enough, of kinds
    that are not sized, or without demand.  Plans that start on or after
    ``as_of`` are left out.
    """
    fee = F.col("line_item_line_item_type") == SP_FEE
    is_ec2 = F.col("product_servicecode") == "AmazonEC2"
    # one pass: demand per account, day and family, and use per plan
    rolled = (lines.filter((fee & (F.col("line_item_usage_start_date") < midnight(as_of)))
                           | ((F.col("line_item_line_item_type") == USAGE) & sp_eligible()
                              & F.col("line_item_usage_account_id").isNotNull()))
              .groupBy(F.when(fee, F.col(C.SP_ARN)).alias("arn"),
                       F.when(~fee, F.col("line_item_usage_account_id")).alias("account_id"),
                       F.when(~fee, F.to_date("line_item_usage_start_date")).alias("day"),
                       F.coalesce(~fee & is_ec2, F.lit(False)).alias("is_ec2"),
                       F.when(~fee & is_ec2, instance_family(F.col("product_instance_type"))).alias("family"))
              .agg(F.sum("pricing_public_on_demand_cost").alias("spend"),
                   F.sum("savings_plan_used_commitment").alias("used"),
                   F.sum("savings_plan_total_commitment_to_date").alias("total")))
    use = (rolled.filter("arn IS NOT NULL").groupBy("arn")
           .agg(ratio_pct(F.sum("used"), F.sum("total")).alias("utilization_pct")))
    plans = plans.filter(F.col("start_time") < midnight(as_of))
    start = F.to_date("start_time")
    sized = None
    for kind, (discount, one_family) in PLAN_KINDS.items():
        wanted = (plans.filter((F.col("plan_type") == kind)
                               & (start >= F.lit(str(history_start + dt.timedelta(days=days))).cast("date")))
                  .select("arn", "account_id", "instance_family", start.alias("start")))
        before = (F.col("day") >= F.date_sub("start", days)) & (F.col("day") < F.col("start"))
        if one_family:
            before &= F.col("is_ec2") & (F.col("family") == F.col("instance_family"))
        daily = (rolled.filter("day IS NOT NULL").drop("arn").join(wanted, "account_id").filter(before)
                 .groupBy("arn", "day").agg(F.sum("spend").alias("spend")))
        part = size_sp(daily.groupBy("arn").agg(F.collect_list("spend").alias("xs")), days, discount, 24)
        part = part.select("arn", F.col("hourly_commitment").alias("sized_commitment"))
        sized = part if sized is None else sized.unionByName(part)
    return (plans.join(sized, "arn", "left").join(use, "arn", "left")
            .select("arn", "account_id", "plan_type", "instance_family", "start_time",
                    F.col("commitment").alias("hourly_commitment"), "sized_commitment", "utilization_pct"))
