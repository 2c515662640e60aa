"""What commitments leave uncovered, who uses them and what buying or losing them would mean.

Every result starts from one aggregation of billing lines (partial per task);
what follows works on rows per commitment, account and hour at most.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions.columns import ratio_pct
from costlens.operators import classify as C
from costlens.operators.filters import (
    FEE_TYPES, RI_DISCOUNTED, RI_SERVICE_PATTERNS, SP_COVERED, USAGE, midnight, od_instance_hour,
    ri_applied, service_like, sp_eligible, usage_start_in)

_ARN_COLUMNS = [C.SP_ARN, C.RI_ARN, "line_item_line_item_type", "line_item_usage_account_id",
                "pricing_public_on_demand_cost"]
_END_COLUMNS = ["savings_plan_end_time", "reservation_end_time", "line_item_usage_start_date"]
GAP_COLUMNS = _ARN_COLUMNS + _END_COLUMNS + [
    "product_servicecode", "line_item_usage_type", "line_item_product_code", "line_item_line_item_description"]
ALLOCATION_COLUMNS = _ARN_COLUMNS + ["line_item_unblended_cost", "resource_tags_user_team"]
RENEWAL_COLUMNS = _ARN_COLUMNS + _END_COLUMNS + [
    "reservation_effective_cost", "savings_plan_savings_plan_effective_cost"]


def _or_zero(column: Column | str) -> Column:
    return F.coalesce(column, F.lit(0.0))


def team_name() -> Column:
    """The line's team tag without case and outer white space; '' without a team."""
    return F.coalesce(F.btrim(F.lower("resource_tags_user_team"), F.lit(" \t\r\n\v\f")), F.lit(""))


def coverage_gap(lines: DataFrame, start: dt.date, as_of: dt.date) -> DataFrame:
    """Per account and service: on-demand spend that commitments valid on ``as_of`` do not cover.

    That is plain usage, and covered usage whose commitment has ended by then.
    ``hourly_gap`` spreads the spend over all hours from ``start`` to ``as_of``.
    """
    kind = F.col("line_item_line_item_type")
    hours_line = ri_applied() | od_instance_hour()
    service = reduce(lambda found, p: found.when(service_like(p) & hours_line, F.lit(p)), RI_SERVICE_PATTERNS,
                     F.when(sp_eligible(), F.col("product_servicecode")))
    open_line = (kind == USAGE) | (kind.isin(SP_COVERED, RI_DISCOUNTED) & (C.commitment_end() < midnight(as_of)))
    hourly = (usage_start_in(lines, start, as_of).filter(open_line)
              .groupBy(F.col("line_item_usage_account_id").alias("account_id"), service.alias("service"),
                       F.date_trunc("hour", "line_item_usage_start_date").alias("hour"))
              .agg(F.sum(_or_zero("pricing_public_on_demand_cost")).alias("_spend")))
    return (hourly.filter(F.col("service").isNotNull()).groupBy("account_id", "service")
            .agg(F.sum("_spend").alias("od_spend"),
                 (F.sum("_spend") / ((as_of - start).days * 24)).alias("hourly_gap"),
                 F.count(F.lit(1)).alias("gap_hours"), F.max("_spend").alias("peak_hour_spend")))


def fee_allocation(lines: DataFrame) -> DataFrame:
    """Each commitment's fee per billing period, divided among the accounts and teams that used it.

    Shares follow the public on-demand cost of the covered usage.  Team tags
    count without case and outer white space.  A fee without such usage stays
    with its owner.
    """
    is_fee = F.col("line_item_line_item_type").isin(FEE_TYPES)
    weight = F.greatest(_or_zero("pricing_public_on_demand_cost"), F.lit(0.0))
    rolled = (lines.filter((is_fee | F.col("line_item_line_item_type").isin(SP_COVERED, RI_DISCOUNTED))
                           & (C.commitment_arn() != ""))
              .groupBy(C.commitment_arn().alias("arn"), F.col("bill_billing_period_start_date").alias("billing_period"),
                       F.col("line_item_usage_account_id").alias("account_id"),
                       F.when(is_fee, F.lit("")).otherwise(team_name()).alias("team"), is_fee.alias("_is_fee"))
              .agg(F.sum(F.when(is_fee, F.col("line_item_unblended_cost"))).alias("_fee"),
                   F.sum(F.when(is_fee, F.lit(0.0)).otherwise(weight)).alias("usage_cost")))
    commitment = Window.partitionBy("arn", "billing_period")
    shared = rolled.withColumns({
        "_fees": F.max("_is_fee").over(commitment), "_fee": F.sum("_fee").over(commitment),
        "_total": F.sum("usage_cost").over(commitment),
        "_owner": F.min(F.when(F.col("_is_fee"), F.col("account_id"))).over(commitment)})
    unused = F.col("_is_fee") & (F.col("_total") == 0) & F.col("account_id").eqNullSafe(F.col("_owner"))
    return shared.filter(F.col("_fees") & ((F.col("usage_cost") > 0) | unused)).select(
        "arn", "billing_period", "account_id", "team", "usage_cost",
        F.when(F.col("_total") == 0, F.col("_fee"))
        .otherwise(F.col("_fee") * F.col("usage_cost") / F.col("_total")).alias("allocated_cost"))


def renewal_impact(lines: DataFrame, start: dt.date, as_of: dt.date, within_days: int = 90) -> DataFrame:
    """Extra daily cost for each using account if commitments ending within ``within_days`` lapse.

    Usage is that of ``[start, as_of)``.  An unused commitment has one row
    without an account and without cost.
    """
    kind, begin = F.col("line_item_line_item_type"), F.col("line_item_usage_start_date")
    used = F.coalesce(kind.isin(SP_COVERED, RI_DISCOUNTED) & (begin >= midnight(start)) & (begin < midnight(as_of)),
                      F.lit(False))
    effective = F.when(kind == RI_DISCOUNTED, F.col("reservation_effective_cost")).otherwise(
        F.col("savings_plan_savings_plan_effective_cost"))
    rolled = (lines.filter(C.commitment_arn() != "")
              .groupBy(C.commitment_arn().alias("arn"),
                       F.when(used, F.col("line_item_usage_account_id")).alias("account_id"), used.alias("_used"))
              .agg(F.max(C.commitment_end()).alias("end_time"),
                   F.sum(F.when(used, _or_zero("pricing_public_on_demand_cost")).otherwise(0.0)).alias("on_demand_cost"),
                   F.sum(F.when(used, _or_zero(effective)).otherwise(0.0)).alias("effective_cost")))
    commitment = Window.partitionBy("arn")
    days_left = F.datediff(F.to_date("end_time"), F.lit(str(as_of)).cast("date"))
    return (rolled.withColumns({"end_time": F.max("end_time").over(commitment),
                                "_any": F.max("_used").over(commitment)})
            .filter(days_left.between(0, within_days) & (F.col("_used") == F.col("_any")))
            .select("arn", "account_id", "end_time", "on_demand_cost", "effective_cost",
                    ((F.col("on_demand_cost") - F.col("effective_cost")) / (as_of - start).days)
                    .alias("extra_daily_cost")))


def backtest(saved: DataFrame, hourly: DataFrame, hours: int, discount_pct: float = 25) -> DataFrame:
    """What each recommended Compute Savings Plan would have covered, cost and saved.

    ``saved`` has ``account_id, hourly_commitment, savings_amount``; ``hourly``
    has ``account_id, spend`` per hour with eligible usage.  A plan costs its
    commitment in each of ``hours`` and covers that much discounted spend.
    """
    keep = 1 - discount_pct / 100
    spend = F.greatest(_or_zero("spend"), F.lit(0.0))
    commitment = F.col("hourly_commitment")
    replayed = (saved.filter(commitment > 0).join(hourly.select("account_id", "spend"), "account_id", "left")
                .groupBy("account_id", "hourly_commitment", "savings_amount")
                .agg(F.sum(F.least(spend, commitment / keep)).alias("covered_spend"), F.sum(spend).alias("_demand"))
                .withColumn("commitment_cost", commitment * hours))
    return replayed.select(
        "account_id", "hourly_commitment", "covered_spend",
        (F.col("_demand") - F.col("covered_spend")).alias("remaining_spend"), "commitment_cost",
        (F.col("covered_spend") - F.col("commitment_cost")).alias("net_savings"),
        ratio_pct(F.col("covered_spend") * keep, "commitment_cost").alias("utilization_pct"),
        ratio_pct("covered_spend", "_demand").alias("coverage_pct"),
        F.col("savings_amount").alias("promised_savings"))


def chargeback_statement(lines: DataFrame) -> DataFrame:
    """Every month's bill, divided among the accounts and teams that caused it.

    Commitment fees go to those who used the commitment (:func:`fee_allocation`);
    every other line is charged where it stands.  A month whose statement does
    not add up to its bill is an error, not a result.
    """
    is_fee = F.col("line_item_line_item_type").isin(FEE_TYPES) & (C.commitment_arn() != "")
    keys = ["billing_period", "account_id", "team"]
    none = F.lit(0.0)
    charged = (lines.groupBy(F.col("bill_billing_period_start_date").alias("billing_period"),
                             F.col("line_item_usage_account_id").alias("account_id"), team_name().alias("team"))
               .agg(F.coalesce(F.sum(F.when(~is_fee, F.col("line_item_unblended_cost"))), none).alias("direct_cost"),
                    F.count_if(~is_fee).alias("_direct"), F.coalesce(F.sum("line_item_unblended_cost"), none).alias("_billed"))
               .withColumn("commitment_cost", none).withColumn("_fees", F.lit(0)))
    shared = fee_allocation(lines).select(
        *keys, none.alias("direct_cost"), F.lit(0).alias("_direct"), none.alias("_billed"),
        F.coalesce("allocated_cost", none).alias("commitment_cost"), F.lit(1).alias("_fees"))
    statement = charged.unionByName(shared).groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in ("direct_cost", "commitment_cost", "_billed")],
        (F.sum("_direct") + F.sum("_fees")).alias("_rows")).withColumn("total_cost", F.col("direct_cost") + F.col("commitment_cost"))
    bills = statement.groupBy("billing_period").agg(
        (F.abs(F.sum("total_cost") - F.sum("_billed"))
         <= 0.005 + 1e-9 * F.sum(F.abs("direct_cost") + F.abs("commitment_cost"))).alias("_complete"))
    message = F.concat(F.lit("the statement does not add up to the bill of "), F.col("billing_period").cast("string"))
    return (statement.filter("_rows > 0").join(bills, "billing_period")
            .filter(F.when(F.col("_complete"), True).otherwise(F.raise_error(message).cast("boolean")))
            .select(*keys, "direct_cost", "commitment_cost", "total_cost"))
