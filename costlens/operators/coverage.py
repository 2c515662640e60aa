"""Savings Plan coverage of eligible compute spend.

Spend is public on-demand cost.  Per (account, service, day of usage end)
the covered part is clamped at zero, so a day whose covered lines net
negative (credits) moves that amount into on-demand spend instead of
lowering coverage.  The clamp must stay at the daily grain.

Plan shape: one scan of the current lines, one aggregation to the daily
grain (partially aggregated per task, so a hot account does not skew the
shuffle), and a second tiny aggregation to the reported grain.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions.columns import coverage_pct, ratio_pct, round_half_away, split_spend
from costlens.operators.filters import SP_COVERED, USAGE, sp_eligible, trailing_window

SPEND_COLUMNS = [
    "bill_payer_account_id", "line_item_usage_account_id", "line_item_line_item_type",
    "product_servicecode", "line_item_usage_type", "line_item_usage_end_date",
    "pricing_public_on_demand_cost",
]


def eligible_spend_lines(lines: DataFrame, window_start: dt.date | None = None) -> DataFrame:
    """Covered and plain usage lines of SP-eligible compute with an account."""
    out = lines.filter(F.col("line_item_line_item_type").isin(SP_COVERED, USAGE)
                       & sp_eligible() & F.col("line_item_usage_account_id").isNotNull())
    if window_start is not None:
        out = trailing_window(out, window_start)
    return out


def daily_spend(eligible: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Daily covered and eligible spend with the clamp.

    Groups by ``keys`` (default account and service) plus ``day`` = date of
    usage end.  covered_spend is NULL on a day without covered lines.
    """
    keys = keys or ["account_id", "service"]
    named = eligible.select(
        F.col("bill_payer_account_id").alias("payer_id"),
        F.col("line_item_usage_account_id").alias("account_id"),
        F.col("product_servicecode").alias("service"),
        F.to_date("line_item_usage_end_date").alias("day"),
        (F.col("line_item_line_item_type") == SP_COVERED).alias("_covered"),
        F.col("pricing_public_on_demand_cost").alias("_cost"))
    daily = named.groupBy(*keys, "day").agg(
        F.sum(F.when(F.col("_covered"), F.col("_cost"))).alias("covered_spend"),
        F.sum("_cost").alias("eligible_spend"))
    clamped, od = split_spend("eligible_spend", "covered_spend")
    return daily.select("*", clamped.alias("covered_clamped"), od.alias("od_spend"))


def align_daily_spend(covered: DataFrame, total: DataFrame) -> DataFrame:
    """The unfused form of :func:`daily_spend`: daily covered sums and daily
    total sums (both keyed by account_id, service, day) aligned by a full
    outer join, then clamped.  Kept for cross-checking the fused plan."""
    keys = ["account_id", "service", "day"]
    joined = covered.join(total, keys, "full_outer")
    clamped = F.greatest(F.coalesce(F.col("covered_spend"), F.lit(0.0)), F.lit(0.0))
    return joined.select(*keys, "covered_spend", "eligible_spend",
                         clamped.alias("covered_clamped"),
                         (F.col("eligible_spend") - clamped).alias("od_spend"))


def daily_sp_spend(lines: DataFrame, window_start: dt.date) -> DataFrame:
    """Per (account, service, day): covered, eligible, clamped covered and
    on-demand spend over the trailing window, all accounts."""
    return daily_spend(eligible_spend_lines(lines, window_start)).select(
        "account_id", "service", "day", "covered_spend", "eligible_spend",
        "covered_clamped", "od_spend")


def _rounded_coverage(rolled: DataFrame) -> DataFrame:
    return rolled.select(
        *[c for c in rolled.columns if c not in ("_covered", "_od")],
        round_half_away("_covered").alias("covered_spend"),
        round_half_away("_od").alias("od_spend"),
        coverage_pct("_covered", "_od").alias("coverage_pct"))


def sp_coverage(lines: DataFrame, as_of: dt.date, window_start: dt.date) -> DataFrame:
    """Per account: rounded covered and on-demand spend and coverage percent
    over usage ending on or after ``window_start``.  ``lines`` should already
    be restricted to the accounts of interest."""
    daily = daily_spend(eligible_spend_lines(lines, window_start))
    rolled = daily.groupBy("account_id").agg(
        F.sum("covered_clamped").alias("_covered"), F.sum("od_spend").alias("_od"))
    out = _rounded_coverage(rolled)
    return out.select(F.lit(str(as_of)).cast("date").alias("as_of"),
                      F.lit(str(window_start)).cast("date").alias("window_start"),
                      "account_id", "covered_spend", "od_spend", "coverage_pct")


def sp_coverage_by_service(lines: DataFrame, window_start: dt.date) -> DataFrame:
    """As :func:`sp_coverage`, one row per account and service."""
    daily = daily_spend(eligible_spend_lines(lines, window_start))
    rolled = daily.groupBy("account_id", "service").agg(
        F.sum("covered_clamped").alias("_covered"), F.sum("od_spend").alias("_od"))
    return _rounded_coverage(rolled).select(
        "account_id", "service", "covered_spend", "od_spend", "coverage_pct")


def monthly_sp_coverage(lines: DataFrame) -> DataFrame:
    """Per account and month of the whole history, unrounded, with a double
    coverage percent (NULL when covered + on-demand is 0)."""
    daily = daily_spend(eligible_spend_lines(lines))
    rolled = daily.groupBy("account_id", F.trunc("day", "month").alias("month")).agg(
        F.sum("covered_clamped").alias("covered_spend"), F.sum("od_spend").alias("od_spend"))
    return rolled.withColumn(
        "coverage_pct", ratio_pct("covered_spend", F.col("covered_spend") + F.col("od_spend")))


def payer_sp_coverage(lines: DataFrame, window_start: dt.date) -> DataFrame:
    """Per payer over the trailing window, all linked accounts; the clamp
    applies per payer, account, service and day."""
    daily = daily_spend(eligible_spend_lines(lines, window_start),
                        ["payer_id", "account_id", "service"])
    rolled = daily.groupBy("payer_id").agg(
        F.countDistinct("account_id").alias("accounts"),
        F.sum("covered_clamped").alias("covered_spend"), F.sum("od_spend").alias("od_spend"))
    return rolled.withColumn(
        "coverage_pct", ratio_pct("covered_spend", F.col("covered_spend") + F.col("od_spend")))


def top_uncovered_accounts(coverage: DataFrame, accounts: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` accounts with the most on-demand spend (ties by id).

    A top-k over one row per account: ``orderBy().limit()`` plans a
    per-task top-k followed by a merge of at most ``limit`` rows per task.
    """
    top = (coverage.orderBy(F.col("od_spend").desc_nulls_last(), F.col("account_id").asc())
           .limit(limit))
    in_order = Window.orderBy(F.col("od_spend").desc_nulls_last(), F.col("account_id").asc())
    ranked = top.withColumn("position", F.row_number().over(in_order).cast("bigint"))
    return ranked.join(accounts.select("account_id", "account_name"), "account_id", "left").select(
        "position", "account_id", "account_name", "od_spend", "covered_spend", "coverage_pct")
