"""Purchase recommendations sized from billing lines.

Demand is bucketed over the lookback: x_1..x_N are the bucket sums, empty
buckets counting 0.  Committing to a level L at discount d saves
S(L) = sum(min(x_i, L)) - N * L * (1 - d).  S is concave and peaks at the
j-th largest bucket with j = floor(N * (1 - d)) + 1, so the level is an
order statistic of the demand series.

Per key the series has at most N entries (N is fixed by the lookback and
the bucket width, not by the data volume), so each key's buckets are
gathered into one bounded array and the order statistic and savings are
evaluated with array functions in the same aggregation stage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.functions.columns import ratio_pct
from costlens.operators.filters import USAGE, midnight, od_instance_hour, service_like, sp_eligible, usage_start_in
from costlens.operators.reserved import per_service

HOURS_PER_MONTH = 730
RI_SERVICES = {"RDS": "product_database_engine", "AmazonElastiCache": "product_cache_engine"}

# What each kind of recommendation reads; short lists keep the shuffle of distinct lines small.
COMPUTE_COLUMNS = [
    "line_item_line_item_type", "line_item_usage_account_id", "product_servicecode",
    "line_item_usage_type", "line_item_usage_start_date", "pricing_public_on_demand_cost",
]
FAMILY_COLUMNS = COMPUTE_COLUMNS + ["product_instance_type"]
RI_COLUMNS = [
    "line_item_line_item_type", "line_item_usage_account_id", "line_item_usage_start_date",
    "product_instance_type", "line_item_product_code", "line_item_line_item_description",
    "product_region", "product_database_engine", "product_cache_engine",
    "line_item_usage_amount", "line_item_unblended_cost", "line_item_normalization_factor",
]
RECOMMEND_COLUMNS = list(dict.fromkeys(FAMILY_COLUMNS + RI_COLUMNS))


def bucket_count(days: int, bucket_hours: int) -> int:
    return days * 24 // bucket_hours


def rank_of_level(n: int, discount_pct: float) -> int:
    """j: the rank (from the top) of the bucket that maximises savings."""
    return int(n * (100 - discount_pct) // 100) + 1


def bucket_index(window_start: dt.date, bucket_hours: int) -> Column:
    """Bucket of a line's usage start: whole hours since the window start
    (wall-clock arithmetic, independent of the session zone) over the
    bucket width."""
    hours = F.timestamp_diff("HOUR", midnight(window_start), F.col("line_item_usage_start_date"))
    return F.floor(hours / bucket_hours).cast("int")


def _filled(values: Column, n: int) -> Column:
    """The N-bucket series: present bucket sums plus zeros for empty buckets."""
    missing = F.greatest(F.lit(n) - F.size(values), F.lit(0))
    return F.concat(values, F.array_repeat(F.lit(0.0), missing))


def _jth_largest(series: Column, j: int) -> Column:
    return F.element_at(F.sort_array(series, asc=False), j)


def _sum_min(series: Column, level: Column) -> Column:
    return F.aggregate(series, F.lit(0.0), lambda acc, x: acc + F.least(x, level))


def _sum(series: Column) -> Column:
    return F.aggregate(series, F.lit(0.0), lambda acc, x: acc + x)


def hourly_sp_eligible_spend(lines: DataFrame, window_start: dt.date, as_of: dt.date) -> DataFrame:
    """On-demand SP-eligible spend per account and hour of usage start."""
    usage = eligible_usage(lines, window_start, as_of)
    return usage.groupBy(
        F.col("line_item_usage_account_id").alias("account_id"),
        F.date_trunc("hour", "line_item_usage_start_date").cast("timestamp_ntz").alias("hour"),
    ).agg(F.sum("pricing_public_on_demand_cost").alias("spend"), F.count(F.lit(1)).alias("lines"))


def eligible_usage(lines: DataFrame, window_start: dt.date, as_of: dt.date) -> DataFrame:
    return usage_start_in(lines, window_start, as_of).filter(
        (F.col("line_item_line_item_type") == USAGE) & sp_eligible()
        & F.col("line_item_usage_account_id").isNotNull())


def _bucket_series(usage: DataFrame, keys: list[Column], value: Column,
                   window_start: dt.date, bucket_hours: int) -> DataFrame:
    """Per key: ``xs`` = array of non-empty bucket sums (at most N)."""
    buckets = usage.groupBy(*keys, bucket_index(window_start, bucket_hours).alias("_b")).agg(
        F.sum(value).alias("_x"))
    key_names = [k for k in buckets.columns if k not in ("_b", "_x")]
    return buckets.groupBy(*key_names).agg(F.collect_list("_x").alias("xs"))


def size_sp(series: DataFrame, n: int, discount_pct: float, bucket_hours: int) -> DataFrame:
    j = rank_of_level(n, discount_pct)
    keep = 1 - discount_pct / 100
    full = _filled(F.col("xs"), n)
    level = _jth_largest(full, j)
    sized = series.select("*", level.alias("_level"), _sum(full).alias("_total"))
    savings = _sum_min(_filled(F.col("xs"), n), F.col("_level")) - F.lit(n * keep) * F.col("_level")
    return (sized.filter(F.col("_level") > 0)
            .withColumn("hourly_commitment", F.col("_level") * keep / bucket_hours)
            .withColumn("savings_amount", savings)
            .withColumn("savings_pct", ratio_pct("savings_amount", "_total")))


def recommend_compute_sp(lines: DataFrame, as_of: dt.date, days: int = 60,
                         discount_pct: float = 25, bucket_hours: int = 24) -> DataFrame:
    """Hourly Compute Savings Plan commitment to buy per account."""
    window_start = as_of - dt.timedelta(days=days)
    usage = eligible_usage(lines, window_start, as_of)
    series = _bucket_series(usage, [F.col("line_item_usage_account_id").alias("account_id")],
                            F.col("pricing_public_on_demand_cost"), window_start, bucket_hours)
    n = bucket_count(days, bucket_hours)
    return size_sp(series, n, discount_pct, bucket_hours).select(
        "account_id", "hourly_commitment", "savings_amount", "savings_pct")


def instance_family(instance_type: Column) -> Column:
    """Instance type up to its last '.', e.g. 'm5.large' -> 'm5'."""
    return F.when(instance_type.contains("."),
                  F.regexp_extract(instance_type, r"^(.*)\.", 1)).otherwise(instance_type)


def _instance_usage() -> Column:
    """EC2 instance usage that is not Spot: what an EC2 Instance Savings Plan can cover."""
    utype = F.col("line_item_usage_type")
    return (F.col("product_servicecode") == "AmazonEC2") & utype.contains("Box") & ~utype.contains("Spot")


def recommend_family_sp(lines: DataFrame, as_of: dt.date, days: int = 60,
                        discount_pct: float = 35, bucket_hours: int = 24) -> DataFrame:
    """Hourly EC2 Instance Savings Plan commitment per account and family."""
    window_start = as_of - dt.timedelta(days=days)
    usage = usage_start_in(lines, window_start, as_of).filter(
        (F.col("line_item_line_item_type") == USAGE)
        & F.col("line_item_usage_account_id").isNotNull() & _instance_usage())
    keys = [F.col("line_item_usage_account_id").alias("account_id"),
            instance_family(F.col("product_instance_type")).alias("instance_family")]
    series = _bucket_series(usage, keys, F.col("pricing_public_on_demand_cost"),
                            window_start, bucket_hours)
    n = bucket_count(days, bucket_hours)
    return size_sp(series, n, discount_pct, bucket_hours).select(
        "account_id", "instance_family", "hourly_commitment", "savings_amount", "savings_pct")


def _reserved_measures(summin: Column, n: int, keep: float) -> dict[str, Column]:
    """What ``quantity`` reserved instances bring, from the instance-buckets that they would cover."""
    used = summin / (F.lit(n) * F.col("quantity"))
    rate = F.when(F.col("_hours") != 0, F.col("_cost") / F.col("_hours"))
    return {
        "utilization_pct": used * 100,
        "normalized_units": F.col("quantity") * F.col("_nf"),
        "monthly_savings": F.lit(HOURS_PER_MONTH) * rate * F.col("quantity") * (used - keep),
        "break_even_months": F.when(used != 0, F.lit(12 * keep) / used),
    }


def recommend_ri(lines: DataFrame, as_of: dt.date, days: int = 60,
                 discount_pct: float = 40, bucket_hours: int = 24) -> DataFrame:
    """Reserved instances to buy per (service, account, region, instance
    type, engine) for RDS and ElastiCache."""
    window_start = as_of - dt.timedelta(days=days)
    base = usage_start_in(lines, window_start, as_of).filter(
        (F.col("line_item_line_item_type") == USAGE)
        & F.col("line_item_usage_account_id").isNotNull() & od_instance_hour())
    engines = {p: F.struct(F.lit(p).alias("service"), F.col(c).alias("engine")) for p, c in RI_SERVICES.items()}
    usage = per_service(base, engines, "_match").select(
        "_match.service", F.col("line_item_usage_account_id").alias("account_id"),
        F.col("product_region").alias("region"), F.col("product_instance_type").alias("instance_type"),
        "_match.engine", "line_item_usage_start_date", "line_item_usage_amount", "line_item_unblended_cost",
        "line_item_normalization_factor")
    keys = ["service", "account_id", "region", "instance_type", "engine"]
    buckets = usage.groupBy(*keys, bucket_index(window_start, bucket_hours).alias("_b")).agg(
        (F.sum("line_item_usage_amount") / bucket_hours).alias("_x"),
        F.sum("line_item_usage_amount").alias("_hours"),
        F.sum("line_item_unblended_cost").alias("_cost"),
        F.max("line_item_normalization_factor").alias("_nf"))
    series = buckets.groupBy(*keys).agg(
        F.collect_list("_x").alias("xs"), F.sum("_hours").alias("_hours"),
        F.sum("_cost").alias("_cost"), F.max("_nf").alias("_nf"))
    n = bucket_count(days, bucket_hours)
    j = rank_of_level(n, discount_pct)
    keep = 1 - discount_pct / 100
    full = _filled(F.col("xs"), n)
    sized = series.withColumn("quantity", F.floor(_jth_largest(full, j)).cast("bigint")).filter(
        F.col("quantity") >= 1)
    covered = sized.withColumn("_summin", _sum_min(_filled(F.col("xs"), n), F.col("quantity").cast("double")))
    measures = _reserved_measures(F.col("_summin"), n, keep)
    return covered.select(*keys, "quantity", *[c.alias(name) for name, c in measures.items()])


def compute_sp_level(lines: DataFrame, as_of: dt.date, days: int = 60, discount_pct: float = 25) -> DataFrame:
    """Compute Savings Plan level of every account with eligible usage, on hourly buckets.

    Accounts whose level is 0 are kept.  An account has at most
    ``24 * days`` buckets, so its level is read from one bounded array
    without any rank error, and billing is read once.
    """
    window_start = as_of - dt.timedelta(days=days)
    n = bucket_count(days, 1)
    keep = 1 - discount_pct / 100
    series = _bucket_series(eligible_usage(lines, window_start, as_of),
                            [F.col("line_item_usage_account_id").alias("account_id")],
                            F.col("pricing_public_on_demand_cost"), window_start, 1)
    full = _filled(F.col("xs"), n)
    sized = series.select("account_id", "xs", _jth_largest(full, rank_of_level(n, discount_pct)).alias("level"))
    return sized.select(
        "account_id", "level", (F.col("level") * keep).alias("hourly_commitment"),
        (_sum_min(full, F.col("level")) - F.lit(n * keep) * F.col("level")).alias("savings_amount"),
        _sum(full).alias("_total")).select(
        "account_id", "level", "hourly_commitment", "savings_amount",
        ratio_pct("savings_amount", "_total").alias("savings_pct"))


COMPUTE, FAMILY, RESERVED = "COMPUTE_SP", "EC2_INSTANCE_SP", "RESERVED_INSTANCES"
_DEMAND_KEYS = ["recommendation_type", "service", "region", "instance_family", "instance_type", "engine"]


def _demand(kind: str, service: str, value: str, **keys: Column) -> Column:
    """What a line adds to one kind of recommendation: its keys, and the demand in ``value``."""
    keys |= {"recommendation_type": F.lit(kind), "service": F.lit(service)}
    return F.struct(*[keys.get(k, F.lit(None)).cast("string").alias(k) for k in _DEMAND_KEYS],
                    F.col(value).alias("_value"))


def provider_equivalent(lines: DataFrame, as_of: dt.date, days: int = 60,
                        sp_discount_pct: float = 25, family_discount_pct: float = 35,
                        ri_discount_pct: float = 40) -> DataFrame:
    """All three purchase recommendations in one table, sized on hourly
    buckets as the provider sizes its own: Compute Savings Plans per
    account, EC2 Instance Savings Plans per account and family, and
    reserved instances per account, region, type and engine.

    A line can count towards several of them.  It is tagged with each and all
    are summed together, so billing is read and shuffled once.
    """
    window_start = as_of - dt.timedelta(days=days)
    n = bucket_count(days, 1)
    cost, kind = "pricing_public_on_demand_cost", F.col("recommendation_type")
    instance_type = F.col("product_instance_type")
    demands = [
        F.when(sp_eligible(), _demand(COMPUTE, "ComputeSavingsPlans", cost)),
        F.when(_instance_usage(), _demand(FAMILY, "AmazonEC2", cost, instance_family=instance_family(instance_type))),
        *[F.when(od_instance_hour() & service_like(service), _demand(
            RESERVED, service, "line_item_usage_amount", region=F.col("product_region"),
            instance_type=instance_type, engine=F.col(engine))) for service, engine in RI_SERVICES.items()]]
    usage = (usage_start_in(lines, window_start, as_of)
             .filter((F.col("line_item_line_item_type") == USAGE) & F.col("line_item_usage_account_id").isNotNull())
             .select(F.col("line_item_usage_account_id").alias("account_id"), "line_item_usage_amount",
                     "line_item_unblended_cost", "line_item_normalization_factor",
                     bucket_index(window_start, 1).alias("_b"), F.inline(F.array_compact(F.array(*demands)))))
    keys = ["account_id", *_DEMAND_KEYS]
    series = (usage.groupBy(*keys, "_b")
              .agg(F.sum("_value").alias("_x"), F.sum("line_item_usage_amount").alias("_hours"),
                   F.sum("line_item_unblended_cost").alias("_cost"), F.max("line_item_normalization_factor").alias("_nf"))
              .groupBy(*keys)
              .agg(F.collect_list("_x").alias("xs"), F.sum("_hours").alias("_hours"),
                   F.sum("_cost").alias("_cost"), F.max("_nf").alias("_nf")))
    discounts = {COMPUTE: sp_discount_pct, FAMILY: family_discount_pct, RESERVED: ri_discount_pct}

    def by_kind(value) -> Column:
        return F.coalesce(*[F.when(kind == k, F.lit(value(d))) for k, d in discounts.items()])

    full, keep = _filled(F.col("xs"), n), by_kind(lambda d: 1 - d / 100)
    is_plan = kind != RESERVED
    level = _jth_largest(full, by_kind(lambda d: rank_of_level(n, d)))
    sized = (series.withColumn("_level", F.when(is_plan, level).otherwise(F.floor(level).cast("double")))
             .filter(F.col("_level") > 0)
             .withColumn("_summin", _sum_min(full, F.col("_level")))
             .withColumn("quantity", F.when(~is_plan, F.col("_level").cast("bigint")))
             .withColumn("savings_amount", F.when(is_plan, F.col("_summin") - n * keep * F.col("_level"))))
    measures = _reserved_measures(F.col("_summin"), n, 1 - ri_discount_pct / 100)
    return sized.select(
        "recommendation_type", "service", "account_id", "region", "instance_family", "instance_type", "engine",
        F.when(is_plan, F.col("_level") * keep).alias("hourly_commitment"), "quantity",
        measures["normalized_units"].alias("normalized_units"), "savings_amount",
        ratio_pct("savings_amount", _sum(full)).alias("savings_pct"),
        *[measures[m].alias(m) for m in ("monthly_savings", "utilization_pct", "break_even_months")])
