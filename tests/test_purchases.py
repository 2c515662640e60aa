"""Hand-computed cases of coverage gaps, fee allocation, renewals, backtests, restated coverage and result files."""

import datetime as dt

import pytest

from costlens.operators.purchases import backtest, coverage_gap, fee_allocation, renewal_impact
from costlens.operators.restatement import coverage_restatement
from costlens.plans.result_files import coverage_results, write_results
from tests.builders import billing

START, AS_OF = dt.date(2024, 6, 1), dt.date(2024, 6, 11)
PLAN = {"savings_plan_savings_plan_a_r_n": "plan", "line_item_line_item_type": "SavingsPlanCoveredUsage"}


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_gap_counts_usage_and_usage_of_ended_commitments(spark):
    lines = billing(spark, [
        {"pricing_public_on_demand_cost": 2.0},
        {"pricing_public_on_demand_cost": 1.0, "line_item_usage_start_date": dt.datetime(2024, 6, 2)},
        {**PLAN, "pricing_public_on_demand_cost": 4.0, "savings_plan_end_time": "2024-06-05T00:00:00Z"},
        {**PLAN, "pricing_public_on_demand_cost": 8.0, "savings_plan_end_time": "2025-06-05T00:00:00Z"},
        {**PLAN, "pricing_public_on_demand_cost": 16.0},
        {"product_servicecode": "AmazonS3", "line_item_product_code": "AmazonS3", "pricing_public_on_demand_cost": 32.0},
    ])
    assert rows(coverage_gap(lines, START, AS_OF)) == [("000000000001", "AmazonEC2", 7.0, 7 / 240, 2, 6.0)]


def test_fees_follow_use_and_unused_fees_stay_with_their_owner(spark):
    fee = {"line_item_line_item_type": "SavingsPlanRecurringFee", "line_item_unblended_cost": 6.0}
    lines = billing(spark, [
        {**PLAN, **fee}, {**PLAN, **fee, "savings_plan_savings_plan_a_r_n": "idle"},
        {**PLAN, "pricing_public_on_demand_cost": 1.0, "resource_tags_user_team": " Data\t"},
        {**PLAN, "pricing_public_on_demand_cost": 1.0, "resource_tags_user_team": "data"},
        {**PLAN, "pricing_public_on_demand_cost": 4.0, "line_item_usage_account_id": None},
        {**PLAN, "pricing_public_on_demand_cost": -5.0, "resource_tags_user_team": "refunds"},
    ])
    period = dt.datetime(2024, 6, 1)
    assert rows(fee_allocation(lines)) == [
        ("idle", period, "000000000001", "", 0.0, 6.0),
        ("plan", period, "000000000001", "data", 2.0, 2.0), ("plan", period, None, "", 4.0, 4.0)]


def test_renewals_price_the_use_of_commitments_about_to_end(spark):
    end = {"savings_plan_end_time": "2024-07-01T00:00:00Z"}
    lines = billing(spark, [
        {**PLAN, **end, "pricing_public_on_demand_cost": 30.0, "savings_plan_savings_plan_effective_cost": 10.0},
        {**PLAN, **end, "savings_plan_savings_plan_a_r_n": "idle", "line_item_line_item_type": "SavingsPlanRecurringFee"},
        {**PLAN, "savings_plan_savings_plan_a_r_n": "later", "savings_plan_end_time": "2026-07-01T00:00:00Z"}])
    ends = dt.datetime(2024, 7, 1)
    assert rows(renewal_impact(lines, START, AS_OF)) == [
        ("idle", None, ends, 0.0, 0.0, 0.0), ("plan", "000000000001", ends, 30.0, 10.0, 2.0)]


def test_backtest_never_carries_cover_over_to_another_hour(spark):
    saved = spark.createDataFrame([("a", 3.0, 9.0), ("idle", 3.0, 1.0), ("none", None, 1.0)],
                                  "account_id string, hourly_commitment double, savings_amount double")
    hourly = spark.createDataFrame([("a", 10.0), ("a", 2.0), ("a", -5.0)], "account_id string, spend double")
    assert rows(backtest(saved, hourly, 4)) == [
        ("a", 3.0, 6.0, 6.0, 12.0, -6.0, 37.5, 50.0, 9.0), ("idle", 3.0, 0.0, 0.0, 12.0, -12.0, 0.0, None, 1.0)]


def test_restated_coverage_shows_both_states_of_a_period(spark):
    early = {"assembly_id": "early", "delivered_at": dt.datetime(2024, 6, 8)}
    late = {"assembly_id": "late", "delivered_at": dt.datetime(2024, 6, 20)}
    midnight, after = dt.datetime(2024, 6, 11), dt.datetime(2024, 6, 11, 1)
    lines = billing(spark, [
        {**early, "pricing_public_on_demand_cost": 1.0}, {**late, "pricing_public_on_demand_cost": 2.0},
        {**late, **PLAN, "pricing_public_on_demand_cost": 6.0, "line_item_usage_end_date": midnight},
        {**late, "pricing_public_on_demand_cost": 9.0, "line_item_usage_end_date": after}])
    found = coverage_restatement(lines, lambda df: df, [AS_OF], 10)
    assert rows(found) == [(AS_OF, "000000000001", 0.0, 1.0, 0.0, 6.0, 2.0, 75.0)]


@pytest.mark.parametrize("region", [None, "", " eu \"west\", 1\nb"])
def test_result_files_keep_order_and_texts(spark, tmp_path, region):
    plans = spark.createDataFrame([("b", 1, 2, 33), ("a", 3, 4, 43)],
                                  "account_id string, covered_spend long, od_spend long, coverage_pct long")
    reserved = spark.createDataFrame(
        [("RDS", region, "a", 0.1, 2.0, 5, 7), ("RDS", "z", "a", 0.0, None, 0, None), ("RDS", "z", "b", 0.3, 1.0, 23, 1)],
        "service string, region string, account_id string, covered_hours double, od_hours double, "
        "coverage_pct long, od_cost long")
    found = write_results(coverage_results(plans, reserved), str(tmp_path / "results"))
    assert sorted((tuple(r) for r in found.collect()), key=lambda r: r[:2]) == [
        ("RDS", 1, "z", "b", 0.3, 1.0, 23, 1), ("RDS", 2, region, "a", 0.1, 2.0, 5, 7),
        ("RDS", 3, "z", "a", 0.0, None, 0, None),
        ("SavingsPlan", 1, None, "a", 3.0, 4.0, 43, None), ("SavingsPlan", 2, None, "b", 1.0, 2.0, 33, None)]
    assert len(list((tmp_path / "results" / "result=RDS").glob("*.csv"))) == 1
