"""Small hand-built inputs for unit tests (all values are made up)."""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import DataFrame, SparkSession

from costlens.sources.tables import BILLING_SCHEMA, SCHEMAS

_ids = itertools.count(1)

BILLING_DEFAULTS = {
    "identity_time_interval": "2024-06-01T00:00:00Z/2024-07-01T00:00:00Z",
    "assembly_id": "asm-1",
    "delivered_at": dt.datetime(2024, 6, 20),
    "bill_billing_entity": "AWS",
    "bill_payer_account_id": "900000000001",
    "bill_billing_period_start_date": dt.datetime(2024, 6, 1),
    "bill_billing_period_end_date": dt.datetime(2024, 7, 1),
    "line_item_usage_account_id": "000000000001",
    "line_item_line_item_type": "Usage",
    "line_item_usage_start_date": dt.datetime(2024, 6, 1, 0),
    "line_item_usage_end_date": dt.datetime(2024, 6, 1, 1),
    "line_item_product_code": "AmazonEC2",
    "line_item_usage_type": "BoxUsage:m5.large",
    "line_item_usage_amount": 1.0,
    "line_item_unblended_cost": 0.0,
    "line_item_line_item_description": "usage",
    "line_item_currency_code": "USD",
    "pricing_public_on_demand_cost": 0.0,
    "product_servicecode": "AmazonEC2",
    "product_region": "us-east-1",
    "product_instance_type": "m5.large",
    "product_product_name": "Amazon Elastic Compute Cloud",
    "reservation_reservation_a_r_n": "",
    "reservation_end_time": "",
    "savings_plan_savings_plan_a_r_n": "",
    "savings_plan_end_time": "",
    "savings_plan_purchase_term": "",
    "savings_plan_offering_type": "",
    "savings_plan_payment_option": "",
    "pricing_lease_contract_length": "",
    "pricing_offering_class": "",
    "pricing_purchase_option": "",
}


def billing(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Billing lines with defaults for every column not given."""
    out = []
    for r in rows:
        row = dict(BILLING_DEFAULTS)
        row["identity_line_item_id"] = f"line-{next(_ids)}"
        row.update(r)
        out.append(tuple(row.get(f.name) for f in BILLING_SCHEMA.fields))
    return spark.createDataFrame(out, BILLING_SCHEMA)


def account_lines(spark: SparkSession, lines: list[str]) -> DataFrame:
    return spark.createDataFrame(list(enumerate(lines)), SCHEMAS["account_list_lines"])


def write_tables(base: str, tables: dict[str, DataFrame]) -> str:
    """Write each frame as ``{base}/{name}.parquet`` and return ``base``."""
    for name, df in tables.items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{base}/{name}.parquet")
    return base


def empty(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[name])
