"""The eight report tables.

Each function takes already-computed inputs (listed accounts, coverage,
inventory, parsed recommendation details) and lays out one table: column
choice, names and a ``position`` column that states the row order
explicitly.  Inputs are small per-account aggregates, so these are small
joins; no billing line passes through here.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.operators.accounts import ROSTER_ORDER, name_listed
from costlens.operators.documents import last_detail, recommendation_roster
from costlens.operators.ordering import with_position
from costlens.operators.reserved import top_region

COMPUTE_SP = "COMPUTE_SP"
EC2_INSTANCE_SP = "EC2_INSTANCE_SP"

SHEET_NAMES = [
    "compute-sp-recommendation", "ec2_sp_recommendation", "elasticache-ri-recommendation",
    "rds-ri-recommendation", "ri-ec-coverage", "ri-rds-coverage", "sp-purchased", "ri-purchased",
]


# Display headers of the eight report tables, as the report has always
# shown them (typos included, since readers search for them), in column
# order after the leading position column.
SHEET_HEADERS = {
    "compute-sp-recommendation": [
        "Account ID", "Account Name", "Current totalHourly Commitment",
        "Current Sum of spend_covered_by_sp ($)(60days)", "Current Sum of od_cost ($)(60days)",
        "Current Sum of coverage (60days) (%)", "Recommand Hourly commitment to purchase (60days)",
        "Estimated monthly savings amount ($)", "Estimated savings percentage (%)"],
    "ec2_sp_recommendation": [
        "Account ID", "Account Name", "Instance Family", "Hourly Commitment to Purchase",
        "Estimated monthly savings amount", "Estimated monthly saving percentage"],
    "elasticache-ri-recommendation": [
        "Recommendation Date", "Account ID", "Account Name", "Projected RI Utilization(%)",
        "Node Type", "Recommended Instance Quantity Purchase",
        "Recommended Normalized Unit Quantity Purchase", "Cache Engine",
        "Estimated Monthly Savings ($)", "Break Even Months ($)"],
    "rds-ri-recommendation": [
        "Recommendation Date", "Account ID", "Account Name", "Projected RI Utilization(%)",
        "Database Engine", "Recommended Instance Quantity Purchase",
        "Recommended Normalized Unit Quantity Purchase", "Instance Type",
        "Estimated Monthly Savings ($)", "Break Even Months ($)"],
    "ri-ec-coverage": [
        "Account ID", "Account Name", "Product Region", "reservation_covered_hours",
        "On Demand Hours", "Coverage (%)", "On Demand Cost ($)"],
    "ri-rds-coverage": [
        "Account ID", "Account Name", "Product Region", "reservation_covered_hours",
        "On Demand Hours", "Coverage (%)", "On Demand Cost ($)"],
    "sp-purchased": [
        "Account ID", "Account Name", "RI/SP Type", "RI/SP resource arn", "RI/SP Expired Date",
        "Instance Type", "RI/SP Term", "RI/SP Payment"],
    "ri-purchased": [
        "Account ID", "Account Name", "RI/SP Type", "RI/SP resource arn", "RI/SP Expired Date",
        "Instance Type", "RI/SP Term", "RI/SP Payment"],
}

# Table columns behind each header, for the tables whose column set differs
# from the header list (the recommendation sheets carry extra columns).
SHEET_COLUMNS = {
    "compute-sp-recommendation": [
        "account_id", "account_name", "hourly_commitment", "covered_spend", "od_spend",
        "coverage_pct", "recommended_hourly_commitment", "savings_amount", "savings_pct"],
    "ec2_sp_recommendation": [
        "account_id", "account_name", "instance_family", "recommended_hourly_commitment",
        "savings_amount", "savings_pct"],
    "elasticache-ri-recommendation": [
        "generated_at", "account_id", "account_name", "average_utilization", "node_type",
        "quantity", "normalized_units", "product_description", "monthly_savings",
        "break_even_months"],
    "rds-ri-recommendation": [
        "generated_at", "account_id", "account_name", "average_utilization", "engine",
        "quantity", "normalized_units", "instance_type", "monthly_savings", "break_even_months"],
    "ri-ec-coverage": ["account_id", "account_name", "region", "covered_hours", "od_hours",
                       "coverage_pct", "od_cost"],
    "ri-rds-coverage": ["account_id", "account_name", "region", "covered_hours", "od_hours",
                        "coverage_pct", "od_cost"],
    "sp-purchased": ["account_id", "account_name", "label", "arn", "end_time", "instance_type",
                     "term", "payment"],
    "ri-purchased": ["account_id", "account_name", "label", "arn", "end_time", "instance_type",
                     "term", "payment"],
}


def report_layout(df: DataFrame, sheet: str) -> DataFrame:
    """A report table as displayed: position first, then its columns under
    their display headers."""
    pairs = zip(SHEET_COLUMNS[sheet], SHEET_HEADERS[sheet])
    return df.select(F.col("position").alias("#"), *[F.col(c).alias(h) for c, h in pairs])


def display_cells(tables: dict[str, DataFrame]) -> DataFrame:
    """Report tables as displayed, one row per cell: ``sheet, position, column_number, header, value`` (text)."""
    def cells(sheet: str) -> DataFrame:
        shown = report_layout(tables[sheet], sheet)
        pairs = F.array(*[F.struct(F.lit(h).alias("header"), F.col(f"`{h}`").cast("string").alias("value"))
                          for h in SHEET_HEADERS[sheet]])
        return (shown.select(F.lit(sheet).alias("sheet"), F.col("#").alias("position"), F.posexplode(pairs))
                .select("sheet", "position", (F.col("pos") + 1).alias("column_number"), "col.header", "col.value"))
    return reduce(DataFrame.unionByName, map(cells, tables))


def compute_sp_sheet(accounts: DataFrame, hourly: DataFrame, coverage: DataFrame,
                     sp_details: DataFrame) -> DataFrame:
    """compute-sp-recommendation: listed accounts, then unlisted accounts of
    Compute SP details; current hourly commitment, 60-day coverage and the
    last recommended purchase."""
    compute = sp_details.filter(F.col("recommendation_type") == COMPUTE_SP)
    roster = recommendation_roster(accounts, compute, [COMPUTE_SP])
    recs = last_detail(compute.filter(F.col("account_id").isNotNull()), ["account_id"],
                       ["hourly_commitment", "savings_amount", "savings_pct"]).select(
        "account_id", F.col("hourly_commitment").alias("recommended_hourly_commitment"),
        "savings_amount", "savings_pct")
    return (roster
            .join(hourly.select("account_id", "hourly_commitment"), "account_id", "left")
            .join(coverage.select("account_id", "covered_spend", "od_spend", "coverage_pct"),
                  "account_id", "left")
            .join(recs, "account_id", "left")
            .select("position", "account_id", "account_name", "hourly_commitment",
                    "covered_spend", "od_spend", "coverage_pct", "recommended_hourly_commitment",
                    "savings_amount", "savings_pct"))


def family_sp_sheet(accounts: DataFrame, sp_details: DataFrame) -> DataFrame:
    """ec2_sp_recommendation: the last EC2 Instance SP recommendation per
    account and family, in roster order then first-seen family order."""
    family = sp_details.filter((F.col("recommendation_type") == EC2_INSTANCE_SP)
                               & F.col("account_id").isNotNull()
                               & F.col("instance_family").isNotNull())
    roster = recommendation_roster(accounts, sp_details, [COMPUTE_SP, EC2_INSTANCE_SP],
                                   positioned=False)
    recs = last_detail(family, ["account_id", "instance_family"],
                       ["hourly_commitment", "savings_amount", "savings_pct"])
    rows = recs.join(roster, "account_id", "left")
    order = [F.col(c).asc() for c in ROSTER_ORDER] + [F.col("_first").asc(),
                                                       F.col("instance_family").asc()]
    ordered = with_position(rows, order)
    return ordered.select(
        "position", "account_id", "account_name", "instance_family",
        F.col("hourly_commitment").alias("recommended_hourly_commitment"),
        "savings_amount", "savings_pct")


def _ri_sheet(accounts: DataFrame, ri_details: DataFrame, service: str) -> DataFrame:
    rows = name_listed(ri_details.filter(F.col("service") == service), accounts)
    order = [F.col("response_generated_at").asc(), F.col("page").asc(),
             F.col("response_id").asc(), F.col("detail_index").asc()]
    return with_position(rows, order)


def elasticache_ri_sheet(accounts: DataFrame, ri_details: DataFrame) -> DataFrame:
    """elasticache-ri-recommendation: recommended reserved nodes of listed accounts."""
    return _ri_sheet(accounts, ri_details, "AmazonElastiCache").select(
        "position", "generated_at", "account_id", "account_name", "average_utilization",
        F.col("instance_type").alias("node_type"), "quantity", "normalized_units",
        F.col("engine").alias("product_description"), "monthly_savings", "break_even_months")


def rds_ri_sheet(accounts: DataFrame, ri_details: DataFrame) -> DataFrame:
    """rds-ri-recommendation: recommended reserved instances of listed accounts."""
    return _ri_sheet(accounts, ri_details, "AmazonRDS").select(
        "position", "generated_at", "account_id", "account_name", "average_utilization",
        "engine", "quantity", "normalized_units", "instance_type", "monthly_savings",
        "break_even_months")


def coverage_sheet(accounts: DataFrame, ri_coverage: DataFrame, service: str) -> DataFrame:
    """ri-ec-coverage / ri-rds-coverage: each listed account's region with
    the most on-demand hours; accounts without usage keep a row of NULLs."""
    best = top_region(ri_coverage.filter(F.col("service") == service)).drop("service")
    return accounts.join(best, "account_id", "left").select(
        F.col("account_ordinal").alias("position"), "account_id", "account_name", "region",
        "covered_hours", "od_hours", "coverage_pct", "od_cost")


def coverage_all_regions(accounts: DataFrame, ri_coverage: DataFrame, services: list[str]) -> DataFrame:
    """Every region of every listed account per service; an account without
    rows for a service gets one row of NULLs."""
    per_service = accounts.select("account_id", "account_name", "account_ordinal",
                                  F.explode(F.array(*[F.lit(s) for s in services])).alias("service"))
    return per_service.join(ri_coverage, ["service", "account_id"], "left").select(
        "service", "account_ordinal", "account_id", "account_name", "region", "covered_hours",
        "od_hours", "coverage_pct", "od_cost")


def purchased_sheet(accounts: DataFrame, inventory: DataFrame, option: str) -> DataFrame:
    """sp-purchased / ri-purchased: active commitments of listed accounts;
    period, payer and offering are dropped, so repeats stay."""
    rows = name_listed(inventory.filter(F.col("purchase_option") == option), accounts)
    order = [F.col(c).asc_nulls_last() for c in
             ["label", "arn", "end_time", "account_id", "instance_type", "term", "payment"]]
    return with_position(rows, order).select(
        "position", "account_id", "account_name", "label", "arn", "end_time", "instance_type",
        "term", "payment")
