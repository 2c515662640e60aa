"""Per-line classification: purchase option, commitment ARN, end time,
terms, service and instance type.  Pure Column expressions, no UDFs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.functions.columns import is_set, parse_iso_utc

SP_ARN = "savings_plan_savings_plan_a_r_n"
RI_ARN = "reservation_reservation_a_r_n"

SAVINGS_PLAN = "SavingsPlan"
RESERVED = "Reserved"
SPOT = "Spot"
ON_DEMAND = "OnDemand"

CLASSIFY_COLUMNS = [
    SP_ARN, RI_ARN, "savings_plan_end_time", "reservation_end_time",
    "savings_plan_purchase_term", "savings_plan_offering_type", "savings_plan_payment_option",
    "pricing_lease_contract_length", "pricing_offering_class", "pricing_purchase_option",
    "line_item_usage_type", "line_item_line_item_type", "line_item_product_code",
    "line_item_line_item_description", "product_instance_type", "product_product_name",
    "product_servicecode", "bill_billing_entity",
]


def is_sp() -> Column:
    return is_set(SP_ARN)


def is_ri() -> Column:
    return ~is_sp() & is_set(RI_ARN)


def purchase_option() -> Column:
    """SavingsPlan, Reserved, Spot (usage type contains 'Spot') or OnDemand."""
    return (F.when(is_sp(), F.lit(SAVINGS_PLAN))
            .when(is_set(RI_ARN), F.lit(RESERVED))
            .when(F.coalesce(F.col("line_item_usage_type").contains("Spot"), F.lit(False)), F.lit(SPOT))
            .otherwise(F.lit(ON_DEMAND)))


def commitment_arn() -> Column:
    """The plan ARN, else the reservation ARN, else ''."""
    return (F.when(is_sp(), F.col(SP_ARN))
            .when(is_set(RI_ARN), F.col(RI_ARN))
            .otherwise(F.lit("")))


def commitment_end() -> Column:
    """End time of the line's commitment as UTC; NULL when absent or unparseable."""
    return (F.when(is_sp(), parse_iso_utc("savings_plan_end_time"))
            .when(is_set(RI_ARN), parse_iso_utc("reservation_end_time")))


def _term(sp_col: str, ri_col: str) -> Column:
    return (F.when(is_sp(), F.col(sp_col))
            .when(is_set(RI_ARN), F.col(ri_col))
            .otherwise(F.lit("")))


def commitment_terms() -> list[Column]:
    """term, offering and payment from the plan or the pricing columns."""
    return [
        _term("savings_plan_purchase_term", "pricing_lease_contract_length").alias("term"),
        _term("savings_plan_offering_type", "pricing_offering_class").alias("offering"),
        _term("savings_plan_payment_option", "pricing_purchase_option").alias("payment"),
    ]


def service_name() -> Column:
    """Marketplace lines (other than discounts) by product name; lines with an
    empty service code by product code; otherwise the service code."""
    marketplace = ((F.col("bill_billing_entity") == "AWS Marketplace")
                   & ~F.col("line_item_line_item_type").contains("Discount"))
    return (F.when(marketplace, F.col("product_product_name"))
            .when(F.col("product_servicecode") == "", F.col("line_item_product_code"))
            .otherwise(F.col("product_servicecode")))


def fee_instance_type() -> Column:
    """Instance type of a fee line: for MediaLive the description after
    'reserved'; for plans the product instance type; otherwise the
    description after its first comma.  Untrimmed; NULL when absent."""
    desc = F.col("line_item_line_item_description")
    return (F.when(F.col("line_item_product_code") == "AWSElementalMediaLive",
                   F.get(F.split(desc, "reserved"), 1))
            .when(is_sp(), F.col("product_instance_type"))
            .otherwise(F.get(F.split(desc, ","), 1)))


def usage_instance_type() -> Column:
    """First word of the description on EC2 Spot usage lines, else the
    product instance type."""
    spot_usage = ((F.col("line_item_product_code") == "AmazonEC2")
                  & (F.col("line_item_line_item_type") == "Usage")
                  & F.col("line_item_usage_type").contains("Spot"))
    return (F.when(spot_usage, F.get(F.split(F.col("line_item_line_item_description"), " "), 0))
            .otherwise(F.col("product_instance_type")))


def commitment_label(option: Column, service: Column, offering: Column) -> Column:
    """'Reserved <service> <offering>' or 'SavingsPlan <offering>'; NULL if
    a part is NULL (plain concat)."""
    return (F.when(option == RESERVED, F.concat(option, F.lit(" "), service, F.lit(" "), offering))
            .when(option == SAVINGS_PLAN, F.concat(option, F.lit(" "), offering))
            .otherwise(F.lit("NA")))


def classify_lines(lines: DataFrame) -> DataFrame:
    """One row per line: its key plus purchase option, ARN, end time, terms,
    service and usage instance type."""
    return lines.select(
        "identity_line_item_id", "identity_time_interval", "assembly_id",
        purchase_option().alias("purchase_option"),
        commitment_arn().alias("commitment_arn"),
        commitment_end().alias("commitment_end"),
        *commitment_terms(),
        service_name().alias("service"),
        usage_instance_type().alias("usage_instance_type"))
