"""Savings Plan coverage: rounding, clamping, windows and eligibility."""

import datetime as dt

from pyspark.sql import functions as F

from costlens.operators import coverage
from tests.builders import billing

AS_OF = dt.date(2024, 6, 25)
START = dt.date(2024, 4, 26)
DAY1 = dt.datetime(2024, 6, 10, 5)
DAY2 = dt.datetime(2024, 6, 11, 5)


def covered(cost, end=DAY1, **kw):
    return dict(line_item_line_item_type="SavingsPlanCoveredUsage", pricing_public_on_demand_cost=cost,
                line_item_usage_start_date=end - dt.timedelta(hours=1), line_item_usage_end_date=end, **kw)


def usage(cost, end=DAY1, **kw):
    return dict(line_item_line_item_type="Usage", pricing_public_on_demand_cost=cost,
                line_item_usage_start_date=end - dt.timedelta(hours=1), line_item_usage_end_date=end, **kw)


def result(spark, rows):
    out = coverage.sp_coverage(billing(spark, rows), AS_OF, START).collect()
    return [(r.covered_spend, r.od_spend, r.coverage_pct) for r in out]


def test_rounds_half_away_from_zero_from_unrounded_sums(spark):
    assert result(spark, [covered(60.5), usage(30.0)]) == [(61, 30, 67)]


def test_only_plain_or_only_covered_usage(spark):
    assert result(spark, [usage(5.0)]) == [(0, 5, 0)]
    assert result(spark, [covered(5.0)]) == [(5, 0, 100)]


def test_spot_is_excluded_on_ec2_but_not_on_lambda(spark):
    ec2 = usage(5.0, line_item_usage_type="SpotBox")
    lam = usage(7.0, line_item_usage_type="SpotBox", product_servicecode="AWSLambda",
                line_item_product_code="AWSLambda", line_item_usage_account_id="000000000002")
    out = coverage.sp_coverage(billing(spark, [ec2, lam]), AS_OF, START).collect()
    assert [(r.account_id, r.od_spend) for r in out] == [("000000000002", 7)]


def test_negative_covered_day_is_clamped_per_day(spark):
    rows = [covered(-10.0, DAY1), usage(30.0, DAY1), covered(20.0, DAY2)]
    assert result(spark, rows) == [(20, 20, 50)]


def test_credits_that_cancel_give_null_coverage(spark):
    assert result(spark, [covered(10.0), usage(-10.0)]) == [(10, -10, None)]


def test_trailing_window_has_no_upper_bound(spark):
    ends = [dt.datetime(2024, 4, 26), dt.datetime(2024, 6, 25), dt.datetime(2024, 6, 25, 1),
            dt.datetime(2024, 4, 25, 23)]
    rows = [usage(1.0, e) for e in ends]
    assert result(spark, rows) == [(0, 3, 0)]


def test_fused_daily_plan_equals_outer_join_of_covered_and_total(spark):
    rows = [covered(4.0, DAY1), usage(6.0, DAY1), covered(-1.0, DAY2), usage(2.0, DAY2),
            usage(3.0, DAY2, product_servicecode="AmazonECS", line_item_usage_type="Fargate-vCPU")]
    lines = coverage.eligible_spend_lines(billing(spark, rows), START)
    keys = [F.col("line_item_usage_account_id").alias("a"), F.col("product_servicecode").alias("s"),
            F.to_date("line_item_usage_end_date").alias("d")]
    cov = (lines.filter(F.col("line_item_line_item_type") == "SavingsPlanCoveredUsage")
           .groupBy(*keys).agg(F.sum("pricing_public_on_demand_cost").alias("cov")))
    tot = lines.groupBy(*keys).agg(F.sum("pricing_public_on_demand_cost").alias("tot"))
    joined = cov.join(tot, ["a", "s", "d"], "full_outer").select(
        "a", F.greatest(F.coalesce("cov", F.lit(0.0)), F.lit(0.0)).alias("c"), "tot")
    by_join = joined.groupBy("a").agg(F.sum("c").alias("c"), F.sum(F.col("tot") - F.col("c")).alias("o"))
    fused = coverage.daily_spend(lines).groupBy("account_id").agg(
        F.sum("covered_clamped").alias("c"), F.sum("od_spend").alias("o"))
    assert sorted(map(tuple, by_join.collect())) == sorted(map(tuple, fused.collect()))


def test_by_service_sums_to_account_totals(spark):
    rows = [covered(4.0), usage(6.0),
            usage(3.0, product_servicecode="AmazonECS", line_item_usage_type="Fargate-vCPU"),
            covered(2.0, product_servicecode="AWSLambda", line_item_usage_type="Lambda-GB-Second")]
    df = billing(spark, rows)
    per_service = coverage.sp_coverage_by_service(df, START).collect()
    total = coverage.sp_coverage(df, AS_OF, START).collect()[0]
    assert sum(r.covered_spend for r in per_service) == total.covered_spend
    assert sum(r.od_spend for r in per_service) == total.od_spend


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from costlens import jobs
    from tests.frames import assert_same_rows, spark_rows
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append((spark_rows(jobs.sp_coverage(spark, sf001)),
                            spark_rows(jobs.sheet_sp_purchased(spark, sf001))))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(results[0][0], results[1][0])
    assert_same_rows(results[0][1], results[1][1])


def test_covered_plus_on_demand_equals_eligible_spend(spark, sf001):
    from costlens import jobs
    daily = jobs.daily_sp_spend(spark, sf001)
    bad = daily.filter(F.abs(F.col("covered_clamped") + F.col("od_spend") - F.col("eligible_spend")) > 1e-9)
    assert bad.count() == 0


def test_results_do_not_depend_on_the_session_time_zone(spark, sf001):
    from costlens import jobs
    from tests.frames import assert_same_rows, spark_rows
    names = ["commitment_inventory", "recommend_compute_sp", "hourly_sp_eligible_spend",
             "ri_instance_hours", "savings_plan_listing", "commitment_expiry_schedule"]
    before = spark.conf.get("spark.sql.session.timeZone")
    results = {}
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results[zone] = {n: spark_rows(getattr(jobs, n)(spark, sf001)) for n in names}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    for n in names:
        assert_same_rows(results["America/New_York"][n], results["UTC"][n])


def test_results_do_not_depend_on_ansi_mode(spark, sf001):
    from costlens import jobs
    from tests.frames import assert_same_rows, spark_rows
    names = ["sp_coverage", "commitment_inventory", "recommend_ri", "sp_recommendation_details",
             "account_list_load", "response_quarantine", "ri_utilization_by_subscription"]
    before = spark.conf.get("spark.sql.ansi.enabled")
    results = {}
    try:
        for ansi in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            results[ansi] = {n: spark_rows(getattr(jobs, n)(spark, sf001)) for n in names}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    for n in names:
        assert_same_rows(results["false"][n], results["true"][n])
