"""Physical-plan properties: one billing scan for the flagship query,
filters and column pruning inside the Parquet scan, no Python UDFs, and no
cross products."""

import re

import pytest

from costlens import jobs

JOB_NAMES = [
    "sp_coverage", "sp_coverage_by_service", "monthly_sp_coverage", "payer_sp_coverage",
    "daily_sp_spend", "ri_coverage", "ri_instance_hours", "ri_coverage_by_type",
    "commitment_inventory", "commitment_expiry_schedule", "billing_quality_report",
    "delivery_restatement_diff", "billing_line_classification", "sp_utilization_daily",
    "recommend_compute_sp", "recommend_ri", "sheet_compute_sp", "sheet_sp_purchased",
]


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_reads_billing_once_with_pushed_filters_and_pruned_columns(spark, sf001):
    df = jobs.sp_coverage(spark, sf001)
    plan = executed_plan(df)
    billing_scans = re.findall(r"FileScan parquet [^\n]*billing_lines", plan)
    assert len(billing_scans) == 1
    formatted = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    scan = formatted[formatted.index("Scan parquet"):]
    pushed = scan[scan.index("PushedFilters"):scan.index("ReadSchema")]
    assert "In(assembly_id" in pushed
    assert "In(line_item_usage_account_id" in pushed
    assert "GreaterThanOrEqual(line_item_usage_end_date" in pushed
    schema = scan[scan.index("ReadSchema"):].split("\n")[0]
    assert "line_item_line_item_description" not in schema
    assert schema.count(":") <= 12


@pytest.mark.parametrize("name", ["ri_coverage", "ri_instance_hours", "recommend_ri", "commitment_inventory",
                                  "ri_utilization_monthly", "unused_commitment_cost", "approx_compute_sp_level",
                                  "provider_equivalent_recommendations", "report_display_tables"])
def test_billing_is_scanned_once(spark, sf001, name):
    plan = executed_plan(getattr(jobs, name)(spark, sf001))
    assert len(re.findall(r"FileScan parquet [^\n]*billing_lines", plan)) == 1


@pytest.mark.parametrize("name", ["recommend_compute_sp", "recommend_family_sp", "hourly_sp_eligible_spend"])
def test_descriptions_are_not_read_where_unused(spark, sf001, name):
    assert "line_item_line_item_description" not in executed_plan(getattr(jobs, name)(spark, sf001))


@pytest.mark.parametrize("name", JOB_NAMES)
def test_no_python_udf_or_cross_product(spark, sf001, name):
    plan = executed_plan(getattr(jobs, name)(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
                   "BroadcastNestedLoopJoin"):
        assert marker not in plan, marker


@pytest.mark.parametrize("name", ["sp_coverage", "ri_coverage", "recommend_compute_sp",
                                  "billing_quality_report", "commitment_fee_monthly"])
def test_aggregations_combine_per_task_before_shuffling(spark, sf001, name):
    """A hot account or a large group of copies is reduced inside each task
    before any shuffle, so no single task receives a third of the rows."""
    plan = executed_plan(getattr(jobs, name)(spark, sf001))
    assert "partial_" in plan or "HashAggregate(keys=" in plan
    for stage in plan.split("Exchange hashpartitioning")[1:]:
        head = stage.split("\n", 3)
        assert any("Aggregate" in line for line in head[1:3]), head[:3]
