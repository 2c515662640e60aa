"""Explicit schemas and readers for the input tables.

Nothing is inferred: every table is read with the schema below, so a file
with a drifted column type fails loudly instead of silently changing results.
Paths are arguments; ``read_input(spark, data_dir, name)`` reads
``{data_dir}/{name}.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _schema(spec: str) -> T.StructType:
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(T.StructField(name, _TYPES[kind], True))
    return T.StructType(fields)


_TYPES = {
    "string": T.StringType(),
    "double": T.DoubleType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
}

# Billing export columns, in delivery order.
BILLING_SCHEMA = _schema(
    "identity_line_item_id string, identity_time_interval string, assembly_id string, "
    "delivered_at timestamp_ntz, bill_invoice_id string, bill_billing_entity string, "
    "bill_bill_type string, bill_payer_account_id string, "
    "bill_billing_period_start_date timestamp_ntz, bill_billing_period_end_date timestamp_ntz, "
    "line_item_usage_account_id string, line_item_line_item_type string, "
    "line_item_usage_start_date timestamp_ntz, line_item_usage_end_date timestamp_ntz, "
    "line_item_product_code string, line_item_usage_type string, line_item_operation string, "
    "line_item_availability_zone string, line_item_resource_id string, "
    "line_item_usage_amount double, line_item_normalization_factor double, "
    "line_item_unblended_rate string, line_item_unblended_cost double, "
    "line_item_blended_cost double, line_item_line_item_description string, "
    "line_item_currency_code string, pricing_public_on_demand_cost double, "
    "pricing_public_on_demand_rate string, pricing_term string, pricing_unit string, "
    "pricing_lease_contract_length string, pricing_offering_class string, "
    "pricing_purchase_option string, product_product_name string, product_servicecode string, "
    "product_region string, product_instance_type string, product_instance_type_family string, "
    "product_database_engine string, product_cache_engine string, "
    "product_deployment_option string, reservation_reservation_a_r_n string, "
    "reservation_start_time string, reservation_end_time string, "
    "reservation_number_of_reservations string, reservation_effective_cost double, "
    "savings_plan_savings_plan_a_r_n string, savings_plan_start_time string, "
    "savings_plan_end_time string, savings_plan_purchase_term string, "
    "savings_plan_offering_type string, savings_plan_payment_option string, "
    "savings_plan_savings_plan_effective_cost double, "
    "savings_plan_total_commitment_to_date double, savings_plan_used_commitment double, "
    "savings_plan_recurring_commitment_for_billing_period double, "
    "resource_tags_user_team string, resource_tags_user_environment string"
)

BILLING_COLUMNS = [f.name for f in BILLING_SCHEMA.fields]

# Columns that identify one delivered row; rows equal on them are copies.
LINE_KEY = ["assembly_id", "identity_line_item_id", "identity_time_interval"]

ACCOUNT_LIST_SCHEMA = _schema("line_no bigint, line string")

SP_UTILIZATION_SCHEMA = _schema(
    "response_id bigint, account_id string, period_start date, period_end date, "
    "requested_at timestamp_ntz, body string")

SP_RECOMMENDATION_SCHEMA = _schema(
    "response_id bigint, recommendation_type string, generated_at timestamp_ntz, "
    "page int, body string")

RI_RECOMMENDATION_SCHEMA = _schema(
    "response_id bigint, service string, generated_at timestamp_ntz, page int, body string")

SAVINGS_PLAN_SCHEMA = _schema(
    "response_id bigint, fetched_at timestamp_ntz, page int, body string")

SCHEMAS = {
    "billing_lines": BILLING_SCHEMA,
    "account_list_lines": ACCOUNT_LIST_SCHEMA,
    "sp_utilization_responses": SP_UTILIZATION_SCHEMA,
    "sp_recommendation_responses": SP_RECOMMENDATION_SCHEMA,
    "ri_recommendation_responses": RI_RECOMMENDATION_SCHEMA,
    "savings_plan_responses": SAVINGS_PLAN_SCHEMA,
}


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one input table (Parquet file or folder) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet`` with its declared schema."""
    return read_table(spark, f"{data_dir.rstrip('/')}/{name}.parquet", name)


def read_billing(spark: SparkSession, path: str) -> DataFrame:
    """Scan billing lines as delivered (every delivery, repeats included)."""
    return read_table(spark, path, "billing_lines")
