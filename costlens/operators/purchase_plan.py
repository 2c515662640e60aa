"""Savings Plans that an account should buy together.

EC2 Instance plans cover one instance family at the larger discount; a Compute
plan covers whatever they leave.  Sizing each kind alone would count the same
spend twice, so all levels of an account are chosen at once.  The savings are
concave in the levels together, with a kink wherever a day's spend meets a
level.  The search rounds the kinks off, climbs with Newton steps while the
rounding shrinks, and ends by moving each level to its best kink.

An account's demand is one number per day and family, however many lines it
has, so its levels are found in one place.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.operators.recommend import bucket_index, eligible_usage, instance_family

#: The last rounding of kinks, as a share of an average day's spend.
FINEST = 1e-8


def savings(spend: np.ndarray, other: np.ndarray, levels: np.ndarray, prices: np.ndarray) -> float:
    """Covered spend less cost, over all days.

    ``spend`` has a row per family and a column per day; ``other`` is daily
    spend that only the last plan covers.  A level is the spend a plan covers
    at most on a day, and costs its price every day.
    """
    left = other + np.maximum(spend - levels[:-1, None], 0).sum(0)
    covered = np.minimum(spend, levels[:-1, None]).sum() + np.minimum(left, levels[-1]).sum()
    return float(covered - spend.shape[1] * (levels @ prices))


def _rounded(spend, other, levels, prices, width):
    """Savings with rounded kinks and a barrier at zero: value, gradient and Hessian."""
    days = spend.shape[1]
    gap = spend - levels[:-1, None]
    root = np.sqrt(gap * gap + width * width)
    covered = (spend + levels[:-1, None] - root) / 2
    rise = np.vstack([(1 + gap / root) / 2, np.ones(days)])
    left = other + (spend - covered).sum(0)
    over = left - levels[-1]
    far = np.sqrt(over * over + width * width)
    open_ = (1 + over / far) / 2  # share of a day's next covered unit that the last plan would not have covered
    value = covered.sum() + (left + levels[-1] - far).sum() / 2 - days * (levels @ prices) + width * np.log(levels).sum()
    gradient = rise @ open_ - days * prices + width / levels
    bend = width * width / 2
    hessian = -(rise * (bend / far**3)) @ rise.T
    hessian[np.diag_indices_from(hessian)] -= width / levels**2 + np.append((bend / root**3) @ open_, 0)
    return value, gradient, hessian


def best_levels(spend: np.ndarray, other: np.ndarray, prices: np.ndarray) -> np.ndarray:
    """Levels with the largest :func:`savings`; the last is that of the plan that covers anything."""
    families, days = spend.shape
    scale = (spend.sum() + other.sum()) / days
    levels = np.zeros(families + 1)
    if scale <= 0:
        return levels
    x, y = spend / scale, other / scale
    levels += 1 / (families + 1)
    width = 1.0
    while width > FINEST:
        width *= 0.3
        for _ in range(40):
            value, gradient, hessian = _rounded(x, y, levels, prices, width)
            step = np.linalg.solve(hessian, -gradient)
            rise, length = gradient @ step, 1.0
            down = step < 0
            if down.any():
                length = min(length, 0.95 * float((levels[down] / -step[down]).min()))
            while length > 1e-12 and _rounded(x, y, levels + length * step, prices, width)[0] < value + 1e-4 * length * rise:
                length /= 2
            levels = levels + length * step
            if rise < 1e-3 * width:
                break
    best = savings(x, y, levels, prices)
    for _ in range(3):
        for plan in range(families, -1, -1):
            # kinks of one level: a day's own spend, or where a day's rest meets the last plan
            if plan == families:
                kinks = y + np.maximum(x - levels[:-1, None], 0).sum(0)
            else:
                rest = y + np.maximum(np.delete(x, plan, 0) - np.delete(levels[:-1], plan)[:, None], 0).sum(0)
                kinks = np.concatenate([x[plan], np.maximum(x[plan] + rest - levels[-1], 0)])
            for kink in np.unique(np.append(kinks, 0.0)):
                moved = levels.copy()
                moved[plan] = kink
                if (value := savings(x, y, moved, prices)) >= best:
                    if value > best or kink < levels[plan]:
                        best, levels = value, moved
    return levels * scale


def joint_purchase_plan(lines: DataFrame, start: dt.date, as_of: dt.date, family_discount_pct: float = 35,
                        compute_discount_pct: float = 25) -> DataFrame:
    """The Compute and EC2 Instance Savings Plans that together save each account most.

    Demand is the on-demand eligible spend of ``[start, as_of)`` per day and
    instance family; families without net spend on a day need nothing then.
    One row for each plan an account could buy, with commitment 0 where buying
    would not pay.  ``account_savings`` is the account's total.
    """
    days = (as_of - start).days
    keep = np.array([1 - family_discount_pct / 100, 1 - compute_discount_pct / 100])
    is_ec2 = F.col("product_servicecode") == "AmazonEC2"
    demand = (eligible_usage(lines, start, as_of)
              .groupBy(F.col("line_item_usage_account_id").alias("account_id"), is_ec2.alias("is_ec2"),
                       F.when(is_ec2, instance_family(F.col("product_instance_type"))).alias("instance_family"),
                       bucket_index(start, 24).alias("day"))
              .agg(F.greatest(F.coalesce(F.sum("pricing_public_on_demand_cost"), F.lit(0.0)), F.lit(0.0)).alias("spend")))

    def plan(account: pd.DataFrame) -> pd.DataFrame:
        ec2 = account[account["is_ec2"]]
        codes, families = pd.factorize(ec2["instance_family"], sort=True, use_na_sentinel=False)
        spend, other = np.zeros((len(families), days)), np.zeros(days)
        spend[codes, ec2["day"]] = ec2["spend"]
        rest = account[~account["is_ec2"]]
        other[rest["day"]] = rest["spend"]
        prices = np.append(np.full(len(families), keep[0]), keep[1])
        levels = best_levels(spend, other, prices)
        left = other + np.maximum(spend - levels[:-1, None], 0).sum(0)
        covered = np.append(np.minimum(spend, levels[:-1, None]).sum(1), np.minimum(left, levels[-1]).sum())
        return pd.DataFrame({
            "account_id": account["account_id"].iloc[0],
            "plan_type": ["EC2_INSTANCE_SP"] * len(families) + ["COMPUTE_SP"],
            "instance_family": [None if pd.isna(f) else f for f in families] + [None],
            "hourly_commitment": levels * prices / 24, "covered_spend": covered,
            "account_savings": savings(spend, other, levels, prices)})

    return demand.groupBy("account_id").applyInPandas(
        plan, "account_id string, plan_type string, instance_family string, hourly_commitment double, "
              "covered_spend double, account_savings double")
