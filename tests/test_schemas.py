"""Every job returns the columns and types it documents, on every folder."""

import os

import pytest

from costlens import jobs

SCHEMAS = {
    "sp_coverage": (
        "as_of date, window_start date, account_id string, covered_spend bigint, "
        "od_spend bigint, coverage_pct bigint"),
    "monthly_sp_coverage": (
        "account_id string, month date, covered_spend double, od_spend double, "
        "coverage_pct double"),
    "payer_sp_coverage": (
        "payer_id string, accounts bigint, covered_spend double, od_spend double, "
        "coverage_pct double"),
    "sp_coverage_by_service": (
        "account_id string, service string, covered_spend bigint, od_spend bigint, "
        "coverage_pct bigint"),
    "daily_sp_spend": (
        "account_id string, service string, day date, covered_spend double, "
        "eligible_spend double, covered_clamped double, od_spend double"),
    "top_uncovered_accounts": (
        "position bigint, account_id string, account_name string, od_spend bigint, "
        "covered_spend bigint, coverage_pct bigint"),
    "hourly_sp_eligible_spend": (
        "account_id string, hour timestamp_ntz, spend double, lines bigint"),
    "billing_current_view": (
        "identity_line_item_id string, identity_time_interval string, assembly_id string, "
        "delivered_at timestamp_ntz, bill_invoice_id string, bill_billing_entity string, "
        "bill_bill_type string, bill_payer_account_id string, "
        "bill_billing_period_start_date timestamp_ntz, "
        "bill_billing_period_end_date timestamp_ntz, line_item_usage_account_id string, "
        "line_item_line_item_type string, line_item_usage_start_date timestamp_ntz, "
        "line_item_usage_end_date timestamp_ntz, line_item_product_code string, "
        "line_item_usage_type string, line_item_operation string, "
        "line_item_availability_zone string, line_item_resource_id string, "
        "line_item_usage_amount double, line_item_normalization_factor double, "
        "line_item_unblended_rate string, line_item_unblended_cost double, "
        "line_item_blended_cost double, line_item_line_item_description string, "
        "line_item_currency_code string, pricing_public_on_demand_cost double, "
        "pricing_public_on_demand_rate string, pricing_term string, pricing_unit string, "
        "pricing_lease_contract_length string, pricing_offering_class string, "
        "pricing_purchase_option string, product_product_name string, "
        "product_servicecode string, product_region string, product_instance_type string, "
        "product_instance_type_family string, product_database_engine string, "
        "product_cache_engine string, product_deployment_option string, "
        "reservation_reservation_a_r_n string, reservation_start_time string, "
        "reservation_end_time string, reservation_number_of_reservations string, "
        "reservation_effective_cost double, savings_plan_savings_plan_a_r_n string, "
        "savings_plan_start_time string, savings_plan_end_time string, "
        "savings_plan_purchase_term string, savings_plan_offering_type string, "
        "savings_plan_payment_option string, savings_plan_savings_plan_effective_cost double, "
        "savings_plan_total_commitment_to_date double, savings_plan_used_commitment double, "
        "savings_plan_recurring_commitment_for_billing_period double, "
        "resource_tags_user_team string, resource_tags_user_environment string"),
    "billing_quarantine": (
        "identity_line_item_id string, identity_time_interval string, assembly_id string, "
        "bill_payer_account_id string, bill_billing_period_start_date timestamp_ntz, "
        "line_item_line_item_type string, reason string"),
    "billing_quality_report": (
        "assembly_id string, payer_id string, billing_period timestamp_ntz, "
        "delivered_at timestamp_ntz, row_count bigint, distinct_rows bigint, "
        "repeated_rows bigint, superseded boolean, null_account bigint, "
        "null_servicecode bigint, bad_end_time bigint, negative_cost bigint, "
        "before_period bigint"),
    "delivery_restatement_diff": (
        "payer_id string, billing_period timestamp_ntz, new_assembly_id string, "
        "old_assembly_id string, lines_added bigint, lines_dropped bigint, "
        "lines_changed bigint, cost_old double, cost_new double"),
    "billing_line_classification": (
        "identity_line_item_id string, identity_time_interval string, assembly_id string, "
        "purchase_option string, commitment_arn string, commitment_end timestamp_ntz, "
        "term string, offering string, payment string, service string, "
        "usage_instance_type string"),
    "billing_ingest": (
        "payer_id string, billing_period timestamp_ntz, assembly_id string, "
        "delivered_at timestamp_ntz, rows_delivered bigint, rows_loaded bigint, "
        "rows_quarantined bigint, unblended_cost double"),
    "billing_stream_ingest": (
        "payer_id string, billing_period timestamp_ntz, assembly_id string, "
        "delivered_at timestamp_ntz, rows_delivered bigint, rows_loaded bigint, "
        "rows_quarantined bigint, unblended_cost double"),
    "account_list_load": (
        "account_id string, account_name string, account_ordinal bigint"),
    "account_list_issues": (
        "line_no bigint, account_id string, reason string"),
    "ri_coverage": (
        "service string, region string, account_id string, covered_hours double, "
        "od_hours double, coverage_pct bigint, od_cost bigint"),
    "ri_instance_hours": (
        "service string, month_label string, end_day date, region string, account_id string, "
        "instance_type string, database_engine string, usage_type string, "
        "deployment_option string, covered_hours double, od_hours double, od_cost double"),
    "coverage_sheet_all_regions": (
        "service string, account_ordinal bigint, account_id string, account_name string, "
        "region string, covered_hours double, od_hours double, coverage_pct bigint, "
        "od_cost bigint"),
    "ri_coverage_by_type": (
        "service string, account_id string, region string, instance_type string, "
        "covered_hours double, od_hours double, coverage_pct bigint"),
    "ri_utilization_monthly": (
        "service string, account_id string, month date, purchased_hours double, "
        "used_hours double, utilization_pct double"),
    "ri_utilization_by_subscription": (
        "arn string, service string, account_id string, purchased_hours double, "
        "used_hours double, utilization_pct double"),
    "commitment_inventory": (
        "purchase_option string, label string, arn string, billing_period timestamp_ntz, "
        "payer_id string, account_id string, instance_type string, end_time timestamp_ntz, "
        "term string, offering string, payment string"),
    "commitment_expiry_schedule": (
        "arn string, purchase_option string, account_id string, end_time timestamp_ntz, "
        "days_left bigint, bucket string"),
    "commitment_fee_monthly": (
        "arn string, billing_period timestamp_ntz, purchase_option string, account_id string, "
        "fee_lines bigint, fee_cost double, usage_amount double"),
    "spend_by_purchase_option": (
        "account_id string, billing_period timestamp_ntz, purchase_option string, "
        "unblended_cost double, public_on_demand_cost double, lines bigint"),
    "realized_commitment_savings": (
        "account_id string, billing_period timestamp_ntz, purchase_option string, "
        "on_demand_cost double, effective_cost double, savings double"),
    "dimension_filtered_cost": (
        "account_id string, service string, month date, unblended_cost double, "
        "usage_amount double, line_count bigint"),
    "sp_utilization_daily": (
        "account_id string, day date, total_commitment double, used_commitment double, "
        "unused_commitment double, utilization_pct double"),
    "sp_utilization_monthly": (
        "account_id string, month date, total_commitment double, used_commitment double, "
        "unused_commitment double, utilization_pct double"),
    "sp_utilization_by_plan": (
        "arn string, account_id string, fee_hours bigint, total_commitment double, "
        "used_commitment double, unused_commitment double, utilization_pct double"),
    "unused_commitment_cost": (
        "account_id string, month date, purchase_option string, committed_cost double, "
        "used_cost double, unused_cost double"),
    "recommend_compute_sp": (
        "account_id string, hourly_commitment double, savings_amount double, savings_pct double"),
    "recommend_family_sp": (
        "account_id string, instance_family string, hourly_commitment double, "
        "savings_amount double, savings_pct double"),
    "recommend_ri": (
        "service string, account_id string, region string, instance_type string, "
        "engine string, quantity bigint, utilization_pct double, normalized_units double, "
        "monthly_savings double, break_even_months double"),
    "approx_compute_sp_level": (
        "account_id string, level double, hourly_commitment double, savings_amount double, "
        "savings_pct double"),
    "provider_equivalent_recommendations": (
        "recommendation_type string, service string, account_id string, region string, "
        "instance_family string, instance_type string, engine string, "
        "hourly_commitment double, quantity bigint, normalized_units double, "
        "savings_amount double, savings_pct double, monthly_savings double, "
        "utilization_pct double, break_even_months double"),
    "recommendation_vs_actual": (
        "account_id string, saved_commitment double, computed_commitment double, "
        "difference double"),
    "sp_recommendation_details": (
        "response_id bigint, recommendation_type string, generated_at timestamp_ntz, page int, "
        "detail_index int, account_id string, instance_family string, "
        "hourly_commitment double, savings_amount double, savings_pct double"),
    "ri_recommendation_details": (
        "response_id bigint, service string, page int, detail_index int, generated_at string, "
        "account_id string, instance_type string, engine string, average_utilization double, "
        "quantity double, normalized_units double, monthly_savings double, "
        "break_even_months double"),
    "ri_recommendation_all_terms": (
        "response_id bigint, service string, recommendation_index int, detail_index int, "
        "term string, payment string, account_id string, instance_type string, engine string, "
        "average_utilization double, quantity double, normalized_units double, "
        "monthly_savings double, break_even_months double"),
    "savings_plan_listing": (
        "response_id bigint, plan_index int, arn string, account_id string, commitment double, "
        "state string, plan_type string, payment_option string, start_time timestamp_ntz, "
        "end_time timestamp_ntz"),
    "sp_commitment_by_account": (
        "account_id string, plans bigint, total_hourly_commitment double"),
    "response_quarantine": (
        "source_table string, response_id bigint, reason string"),
    "sp_hourly_commitment": (
        "account_id string, day date, hourly_commitment double"),
    "sp_hourly_commitment_history": (
        "account_id string, day date, hourly_commitment double"),
    "report_account_roster": (
        "position bigint, account_id string, account_name string, source string"),
    "unlisted_recommendation_accounts": (
        "service string, account_id string, detail_rows bigint"),
    "sheet_compute_sp": (
        "position bigint, account_id string, account_name string, hourly_commitment double, "
        "covered_spend bigint, od_spend bigint, coverage_pct bigint, "
        "recommended_hourly_commitment double, savings_amount double, savings_pct double"),
    "sheet_family_sp": (
        "position bigint, account_id string, account_name string, instance_family string, "
        "recommended_hourly_commitment double, savings_amount double, savings_pct double"),
    "sheet_elasticache_ri": (
        "position bigint, generated_at string, account_id string, account_name string, "
        "average_utilization double, node_type string, quantity double, "
        "normalized_units double, product_description string, monthly_savings double, "
        "break_even_months double"),
    "sheet_rds_ri": (
        "position bigint, generated_at string, account_id string, account_name string, "
        "average_utilization double, engine string, quantity double, normalized_units double, "
        "instance_type string, monthly_savings double, break_even_months double"),
    "sheet_elasticache_coverage": (
        "position bigint, account_id string, account_name string, region string, "
        "covered_hours double, od_hours double, coverage_pct bigint, od_cost bigint"),
    "sheet_rds_coverage": (
        "position bigint, account_id string, account_name string, region string, "
        "covered_hours double, od_hours double, coverage_pct bigint, od_cost bigint"),
    "sheet_sp_purchased": (
        "position bigint, account_id string, account_name string, label string, arn string, "
        "end_time timestamp_ntz, instance_type string, term string, payment string"),
    "sheet_ri_purchased": (
        "position bigint, account_id string, account_name string, label string, arn string, "
        "end_time timestamp_ntz, instance_type string, term string, payment string"),
    "commitment_report": (
        "sheet string, row_count bigint"),
    "streaming_daily_sp_spend": (
        "account_id string, service string, day date, covered_spend double, "
        "eligible_spend double, covered_clamped double, od_spend double"),
    "streaming_sp_utilization_daily": (
        "account_id string, day date, total_commitment double, used_commitment double, "
        "unused_commitment double, utilization_pct double"),
}


@pytest.mark.parametrize("name", sorted(SCHEMAS))
def test_job_output_schema(spark, name):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    df = getattr(jobs, name)(spark, data_dir)
    got = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
    assert got == SCHEMAS[name]
