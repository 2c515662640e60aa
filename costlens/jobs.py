"""Ready-to-run jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the input tables as
``{data_dir}/{table}.parquet``.  The report parameters default to the
standard report: as-of date 2024-06-25, a 60-day lookback and commitments
billed since 2023-10-01; every job accepts other values as keywords.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from costlens.operators import (
    checksums, classify, commitments, coverage, forecast, lifetimes, purchase_plan, purchases, quality, recommend, reserved,
    resources, restatement, utilization)
from costlens.operators.accounts import AccountFilter, account_filter, unlisted_accounts
from costlens.operators.costs import COST_COLUMNS, dimension_filtered_cost as cost_by_dimension
from costlens.operators.current import (
    CurrentSelector, billing_current_view as current_view, current_lines, current_selector)
from costlens.operators.documents import hourly_commitment, last_detail, month_starts
from costlens.operators.filters import RI_SERVICE_PATTERNS, days_before
from costlens.plans import ingest, result_files, sheets
from costlens.plans.report import write_report
from costlens.session import run_folder, stored, work_root
from costlens.sources import accounts as account_list
from costlens.sources import responses
from costlens.sources.sql import csv_result, run_billing_sql
from costlens.sources.tables import LINE_KEY, read_input
from costlens.streaming import aggregates, alerts
from costlens.streaming.billing import read_contributions, run_to_completion, start_billing_stream

AS_OF = dt.date(2024, 6, 25)
LOOKBACK_DAYS = 60
SINCE = dt.date(2023, 10, 1)
REPORT_DATES = [dt.date(2023, 12, 25), *[dt.date(2024, m, 25) for m in range(1, 7)]]


class Inputs:
    """Lazily read inputs of one data folder, shared by the jobs of a run.

    The newest-delivery selector, the account list and the parsed
    recommendation pages are resolved once per ``Inputs`` and reused by every
    query built from it.  Nothing outlives it, so new inputs are always read.
    """

    def __init__(self, spark: SparkSession, data_dir: str, billing_table: str | None = None):
        """``billing_table`` names a table root maintained by
        :func:`mirror_current_lines` (or the billing stream without
        validation); billing queries then read its current rows directly,
        with partition pruning and without the de-duplication shuffle."""
        self.spark = spark
        self.data_dir = data_dir
        self.billing_table = billing_table

    def table(self, name: str) -> DataFrame:
        return read_input(self.spark, self.data_dir, name)

    @cached_property
    def billing(self) -> DataFrame:
        if self.billing_table:
            return ingest.read_current_table(self.spark, self.billing_table)
        return self.table("billing_lines")

    @cached_property
    def selector(self) -> CurrentSelector:
        return current_selector(self.billing)

    def current(self, columns: list[str] | None = None, repeats: bool = False) -> DataFrame:
        if self.billing_table:
            return self.billing if columns is None else self.billing.select(
                *dict.fromkeys(LINE_KEY + ["bill_payer_account_id", "bill_billing_period_start_date"]
                               + list(columns)))
        return current_lines(self.billing, columns, self.selector, repeats)

    @cached_property
    def account_lines(self) -> DataFrame:
        return self.table("account_list_lines")

    @cached_property
    def accounts(self) -> DataFrame:
        """Listed accounts, parsed and numbered once."""
        return account_list.load_accounts(self.account_lines)

    @cached_property
    def listed(self) -> AccountFilter:
        ids = account_list.parse_lines(self.account_lines).select("account_id").distinct()
        return AccountFilter(ids, account_filter(ids).ids)

    @cached_property
    def sp_details(self) -> DataFrame:
        """Savings Plan recommendation details, one row per recommended purchase."""
        return responses.sp_recommendation_details(self.table("sp_recommendation_responses"))

    @cached_property
    def ri_details(self) -> DataFrame:
        """Reserved-instance recommendation details."""
        return responses.ri_recommendation_details(self.table("ri_recommendation_responses"))


def window_start(as_of: dt.date, days: int) -> dt.date:
    return days_before(as_of, days)


def _month_after(day: dt.date) -> dt.date:
    return (day.replace(day=28) + dt.timedelta(days=4)).replace(day=1)


def _inputs(spark: SparkSession, data_dir: str, inputs: Inputs | None) -> Inputs:
    return inputs or Inputs(spark, data_dir)


# ---------------------------------------------------------------- billing

def billing_current_view(spark, data_dir, inputs=None):
    """Each payer's newest delivery of every billing period, repeats removed."""
    inp = _inputs(spark, data_dir, inputs)
    return current_view(inp.billing, inp.selector)


def _side_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet side table and return it read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def billing_quarantine(spark, data_dir, side_table=None, inputs=None):
    """Current lines failing validation, with the first rule broken,
    written to a side table (a new folder under the work root by default)."""
    inp = _inputs(spark, data_dir, inputs)
    rejected = quality.billing_quarantine(
        inp.current(quality.QUARANTINE_COLUMNS + quality.VALIDATION_COLUMNS))
    return _side_table(rejected, side_table or run_folder(spark, "billing-quarantine"))


def billing_quality_report(spark, data_dir, inputs=None):
    """Quality counts for every delivery of billing lines."""
    return quality.billing_quality_report(_inputs(spark, data_dir, inputs).billing)


def delivery_fingerprints(spark, data_dir, inputs=None):
    """Rows and content checksum of every delivery of billing lines."""
    return checksums.delivery_fingerprints(_inputs(spark, data_dir, inputs).billing)


def delivery_restatement_diff(spark, data_dir, inputs=None):
    """What each period's newest delivery changed against the previous one."""
    return quality.delivery_restatement_diff(_inputs(spark, data_dir, inputs).billing)


def billing_line_classification(spark, data_dir, inputs=None):
    """Purchase option, commitment and terms of every current line."""
    inp = _inputs(spark, data_dir, inputs)
    return classify.classify_lines(inp.current(classify.CLASSIFY_COLUMNS))


PRODUCT_COSTS = """
SELECT line_item_usage_account_id AS account_id, product_product_name AS product,
       SUM(line_item_unblended_cost) AS cost, COUNT(*) AS line_count
FROM billing
WHERE bill_billing_entity = :entity AND line_item_usage_start_date >= :since
GROUP BY line_item_usage_account_id, product_product_name
"""


def billing_sql_report(spark, data_dir, statement=PRODUCT_COSTS, args=None, path=None, inputs=None):
    """Result of an analyst's own SQL over the current lines (table ``billing``), handed over as a CSV file.

    ``args`` are the values of the statement's named parameters; without any,
    they are those of the default statement, costs of marketplace products
    since 2024.
    """
    if args is None and statement is PRODUCT_COSTS:
        args = {"entity": "AWS Marketplace", "since": dt.datetime(2024, 1, 1)}
    result = run_billing_sql(spark, billing_current_view(spark, data_dir, inputs), statement, args)
    return csv_result(result, path or run_folder(spark, "sql-report"))


def billing_ingest(spark, data_dir, table_root=None):
    """Load the billing lines into a maintained, partitioned billing table."""
    root = table_root or run_folder(spark, "billing-ingest")
    return ingest.billing_ingest(spark, f"{data_dir.rstrip('/')}/billing_lines.parquet", root)


def mirror_current_lines(spark, data_dir, table_root):
    """Maintain a table of the current lines exactly as delivered (no
    validation) under ``table_root``; pass it as ``Inputs(...,
    billing_table=table_root)`` so billing queries skip re-resolving
    deliveries and de-duplicating on every run."""
    ingest.load_deliveries(read_input(spark, data_dir, "billing_lines"), table_root, validate=False)
    return ingest.read_current_table(spark, table_root)


def billing_stream_ingest(spark, data_dir, table_root=None, checkpoint=None):
    """Maintain the billing table from a stream of billing files."""
    root = table_root or run_folder(spark, "billing-stream")
    query = start_billing_stream(spark, f"{data_dir.rstrip('/')}/billing_lines.parquet", root,
                                 checkpoint or f"{root}/_checkpoint", validate=True)
    run_to_completion(query)
    return ingest.ingest_summary(spark, root)


# ---------------------------------------------------------------- accounts

def account_list_load(spark, data_dir, inputs=None):
    """The parsed account list: id, name and list position."""
    return _inputs(spark, data_dir, inputs).accounts


def account_list_issues(spark, data_dir, inputs=None):
    """Lines of the account list that are skipped or overridden."""
    return account_list.account_list_issues(_inputs(spark, data_dir, inputs).account_lines)


# ---------------------------------------------------------------- Savings Plan coverage

def _spend_lines(inp: Inputs) -> DataFrame:
    return inp.current(coverage.SPEND_COLUMNS)


def sp_coverage(spark, data_dir, as_of=AS_OF, days=LOOKBACK_DAYS, inputs=None):
    """Savings Plan coverage of each listed account over the trailing window."""
    inp = _inputs(spark, data_dir, inputs)
    return coverage.sp_coverage(inp.listed.keep(_spend_lines(inp)), as_of, window_start(as_of, days))


def sp_coverage_by_service(spark, data_dir, as_of=AS_OF, days=LOOKBACK_DAYS, inputs=None):
    """Savings Plan coverage per listed account and compute service."""
    inp = _inputs(spark, data_dir, inputs)
    return coverage.sp_coverage_by_service(inp.listed.keep(_spend_lines(inp)),
                                           window_start(as_of, days))


def monthly_sp_coverage(spark, data_dir, inputs=None):
    """Savings Plan coverage per account and month over the whole history."""
    return coverage.monthly_sp_coverage(_spend_lines(_inputs(spark, data_dir, inputs)))


def payer_sp_coverage(spark, data_dir, as_of=AS_OF, days=LOOKBACK_DAYS, inputs=None):
    """Savings Plan coverage per payer over the trailing window."""
    return coverage.payer_sp_coverage(_spend_lines(_inputs(spark, data_dir, inputs)),
                                      window_start(as_of, days))


def daily_sp_spend(spark, data_dir, as_of=AS_OF, days=LOOKBACK_DAYS, inputs=None):
    """Daily covered and eligible spend per account and service."""
    return coverage.daily_sp_spend(_spend_lines(_inputs(spark, data_dir, inputs)),
                                   window_start(as_of, days))


def top_uncovered_accounts(spark, data_dir, as_of=AS_OF, days=LOOKBACK_DAYS, inputs=None):
    """The ten listed accounts with the most on-demand eligible spend."""
    inp = _inputs(spark, data_dir, inputs)
    return coverage.top_uncovered_accounts(sp_coverage(spark, data_dir, as_of, days, inp), inp.accounts)


def hourly_sp_eligible_spend(spark, data_dir, as_of=AS_OF, days=LOOKBACK_DAYS, inputs=None):
    """Hourly on-demand eligible spend per account over the lookback."""
    inp = _inputs(spark, data_dir, inputs)
    return recommend.hourly_sp_eligible_spend(inp.current(recommend.COMPUTE_COLUMNS),
                                              window_start(as_of, days), as_of)


def coverage_restatement(spark, data_dir, dates=REPORT_DATES, days=LOOKBACK_DAYS, inputs=None):
    """Savings Plan coverage as known on each report date, beside what billing states now."""
    inp = _inputs(spark, data_dir, inputs)
    return restatement.coverage_restatement(inp.table("billing_lines"), inp.listed.keep, dates, days)


def coverage_result_files(spark, data_dir, as_of=AS_OF, days=LOOKBACK_DAYS, path=None, inputs=None):
    """Savings Plan and reserved coverage as one ordered CSV file each, read back."""
    inp = _inputs(spark, data_dir, inputs)
    results = result_files.coverage_results(sp_coverage(spark, data_dir, as_of, days, inp),
                                            ri_coverage(spark, data_dir, as_of, days, inp))
    return result_files.write_results(results, path or run_folder(spark, "coverage-results"))


# ---------------------------------------------------------------- reserved instances

def _ri_window(as_of: dt.date, days: int) -> tuple[dt.date, dt.date]:
    return window_start(as_of, days), as_of


def ri_coverage(spark, data_dir, as_of=AS_OF, days=LOOKBACK_DAYS, inputs=None):
    """Reserved coverage per service, region and listed account."""
    inp = _inputs(spark, data_dir, inputs)
    start, end = _ri_window(as_of, days)
    return reserved.ri_coverage(inp.listed.keep(inp.current(reserved.HOURS_COLUMNS)), start, end)


def ri_instance_hours(spark, data_dir, as_of=AS_OF, days=LOOKBACK_DAYS, inputs=None):
    """Reserved and on-demand instance hours at full detail."""
    inp = _inputs(spark, data_dir, inputs)
    start, end = _ri_window(as_of, days)
    return reserved.ri_instance_hours(inp.listed.keep(inp.current(reserved.HOURS_COLUMNS)), start, end)


def coverage_sheet_all_regions(spark, data_dir, as_of=AS_OF, days=LOOKBACK_DAYS, inputs=None):
    """Reserved coverage of every region per listed account and service."""
    inp = _inputs(spark, data_dir, inputs)
    return sheets.coverage_all_regions(inp.accounts, ri_coverage(spark, data_dir, as_of, days, inp),
                                       RI_SERVICE_PATTERNS)


def ri_coverage_by_type(spark, data_dir, as_of=AS_OF, days=LOOKBACK_DAYS, inputs=None):
    """Reserved coverage per listed account, region and instance type."""
    inp = _inputs(spark, data_dir, inputs)
    start, end = _ri_window(as_of, days)
    cols = reserved.HOURS_COLUMNS + ["line_item_line_item_type"]
    return reserved.ri_coverage_by_type(inp.listed.keep(inp.current(cols)), start, end)


_RI_UTIL_COLUMNS = ["reservation_reservation_a_r_n", "line_item_line_item_type",
                    "line_item_usage_start_date", "line_item_product_code",
                    "line_item_usage_account_id", "line_item_usage_amount"]


def ri_utilization_monthly(spark, data_dir, since=SINCE, as_of=AS_OF, inputs=None):
    """Reserved utilization per service, owning listed account and month."""
    inp = _inputs(spark, data_dir, inputs)
    return reserved.ri_utilization_monthly(
        inp.current(_RI_UTIL_COLUMNS), since, _month_after(as_of),
        owner_filter=lambda fees: inp.listed.keep(fees, "account_id"))


def ri_utilization_by_subscription(spark, data_dir, as_of=AS_OF, days=LOOKBACK_DAYS, inputs=None):
    """Reserved utilization per reservation over the lookback."""
    inp = _inputs(spark, data_dir, inputs)
    start, end = _ri_window(as_of, days)
    return reserved.ri_utilization_by_subscription(inp.current(_RI_UTIL_COLUMNS), start, end)


# ---------------------------------------------------------------- commitments

def commitment_inventory(spark, data_dir, as_of=AS_OF, since=SINCE, inputs=None):
    """Active commitments of listed accounts with their terms."""
    inp = _inputs(spark, data_dir, inputs)
    return commitments.commitment_inventory(
        inp.listed.keep(inp.current(commitments.INVENTORY_COLUMNS, repeats=True)), as_of, since)


def commitment_expiry_schedule(spark, data_dir, as_of=AS_OF, inputs=None):
    """Every commitment with its end time, days left and expiry bucket."""
    inp = _inputs(spark, data_dir, inputs)
    return commitments.commitment_expiry_schedule(
        inp.current(commitments.INVENTORY_COLUMNS, repeats=True), as_of)


def commitment_fee_monthly(spark, data_dir, inputs=None):
    """Fee cost of each commitment per billing period."""
    inp = _inputs(spark, data_dir, inputs)
    return commitments.commitment_fee_monthly(inp.current(
        commitments.INVENTORY_COLUMNS + ["line_item_unblended_cost", "line_item_usage_amount"]))


def spend_by_purchase_option(spark, data_dir, inputs=None):
    """Usage spend per account and billing period by purchase option."""
    inp = _inputs(spark, data_dir, inputs)
    return commitments.spend_by_purchase_option(inp.current(
        commitments.INVENTORY_COLUMNS + ["line_item_unblended_cost", "pricing_public_on_demand_cost"]))


def realized_commitment_savings(spark, data_dir, inputs=None):
    """What Savings Plans and reservations saved per account and period."""
    inp = _inputs(spark, data_dir, inputs)
    return commitments.realized_commitment_savings(inp.current([
        "line_item_line_item_type", "line_item_usage_account_id", "bill_billing_period_start_date",
        "pricing_public_on_demand_cost", "savings_plan_savings_plan_effective_cost",
        "reservation_effective_cost"]))


def dimension_filtered_cost(spark, data_dir, start=dt.date(2024, 1, 1), end=dt.date(2024, 7, 1),
                            services=("AmazonEC2", "AmazonRDS", "AmazonElastiCache"), inputs=None):
    """Monthly cost of listed accounts for the chosen services."""
    inp = _inputs(spark, data_dir, inputs)
    return cost_by_dimension(inp.listed.keep(inp.current(COST_COLUMNS)), None, list(services),
                             start, end)


def commitment_coverage_gap(spark, data_dir, as_of=AS_OF, days=LOOKBACK_DAYS, inputs=None):
    """Hourly on-demand spend per listed account and service that a purchase could still cover."""
    inp = _inputs(spark, data_dir, inputs)
    gap = purchases.coverage_gap(inp.listed.keep(inp.current(purchases.GAP_COLUMNS)), window_start(as_of, days), as_of)
    return gap.join(inp.accounts.select("account_id", "account_name"), "account_id").select(
        "account_id", "service", "account_name", "od_spend", "hourly_gap", "gap_hours", "peak_hour_spend")


def commitment_fee_allocation(spark, data_dir, inputs=None):
    """Commitment fees charged back to the accounts and teams that used them."""
    return purchases.fee_allocation(_inputs(spark, data_dir, inputs).current(purchases.ALLOCATION_COLUMNS))


def commitment_renewal_impact(spark, data_dir, as_of=AS_OF, days=LOOKBACK_DAYS, inputs=None):
    """Extra daily cost per using account if commitments ending within 90 days lapse."""
    return purchases.renewal_impact(_inputs(spark, data_dir, inputs).current(purchases.RENEWAL_COLUMNS),
                                    window_start(as_of, days), as_of)


def commitment_lifetimes(spark, data_dir, inputs=None):
    """Every commitment's history as continuous periods of being billed to one owner."""
    return lifetimes.commitment_lifetimes(_inputs(spark, data_dir, inputs).current(lifetimes.LIFETIME_COLUMNS))


def chargeback_statement(spark, data_dir, inputs=None):
    """Every month's bill, commitment fees included, by the accounts and teams that caused it."""
    return purchases.chargeback_statement(_inputs(spark, data_dir, inputs).current(purchases.ALLOCATION_COLUMNS))


# ---------------------------------------------------------------- utilization

def sp_utilization_daily(spark, data_dir, as_of=AS_OF, days=LOOKBACK_DAYS, inputs=None):
    """Savings Plan commitment use per listed account and day."""
    inp = _inputs(spark, data_dir, inputs)
    start, end = _ri_window(as_of, days)
    return utilization.sp_utilization(
        inp.listed.keep(inp.current(utilization.UTILIZATION_COLUMNS)), start, end, "day")


def sp_utilization_monthly(spark, data_dir, since=SINCE, as_of=AS_OF, inputs=None):
    """Savings Plan commitment use per listed account and month."""
    inp = _inputs(spark, data_dir, inputs)
    return utilization.sp_utilization(
        inp.listed.keep(inp.current(utilization.UTILIZATION_COLUMNS)), since,
        _month_after(as_of), "month")


def sp_utilization_by_plan(spark, data_dir, as_of=AS_OF, days=LOOKBACK_DAYS, inputs=None):
    """Commitment use of each Savings Plan over the lookback."""
    inp = _inputs(spark, data_dir, inputs)
    start, end = _ri_window(as_of, days)
    return utilization.sp_utilization_by_plan(inp.current(utilization.UTILIZATION_COLUMNS), start, end)


def unused_commitment_cost(spark, data_dir, inputs=None):
    """Cost of Savings Plan and reservation commitment left unused, per
    owning account and month."""
    inp = _inputs(spark, data_dir, inputs)
    return utilization.unused_commitment_cost(inp.current(utilization.UNUSED_COLUMNS))


def covered_resources_rolling(spark, data_dir, as_of=AS_OF, days=LOOKBACK_DAYS, span=30, inputs=None):
    """Resources that ran and that commitments covered, per account, in the ``span`` days up to each day."""
    inp = _inputs(spark, data_dir, inputs)
    start = window_start(as_of, days)
    daily = resources.daily_sketches(inp.current(resources.RESOURCE_COLUMNS, repeats=True),
                                     start - dt.timedelta(days=span - 1), as_of)
    return resources.rolling_coverage(daily, span, start, as_of)


# ---------------------------------------------------------------- recommendations

def recommend_compute_sp(spark, data_dir, as_of=AS_OF, days=LOOKBACK_DAYS, discount_pct=25,
                         bucket_hours=24, inputs=None):
    """Compute Savings Plan commitment to buy per account."""
    inp = _inputs(spark, data_dir, inputs)
    return recommend.recommend_compute_sp(inp.current(recommend.COMPUTE_COLUMNS), as_of, days,
                                          discount_pct, bucket_hours)


def recommend_family_sp(spark, data_dir, as_of=AS_OF, days=LOOKBACK_DAYS, discount_pct=35,
                        bucket_hours=24, inputs=None):
    """EC2 Instance Savings Plan commitment per account and family."""
    inp = _inputs(spark, data_dir, inputs)
    return recommend.recommend_family_sp(inp.current(recommend.FAMILY_COLUMNS), as_of, days,
                                         discount_pct, bucket_hours)


def joint_purchase_plan(spark, data_dir, as_of=AS_OF, days=LOOKBACK_DAYS, inputs=None):
    """Compute and EC2 Instance Savings Plans that each account should buy together."""
    return purchase_plan.joint_purchase_plan(_inputs(spark, data_dir, inputs).current(recommend.FAMILY_COLUMNS),
                                             window_start(as_of, days), as_of)


def plan_purchase_review(spark, data_dir, as_of=AS_OF, history_start=SINCE, inputs=None):
    """Every Savings Plan bought, beside the demand before its start and its use since."""
    inp = _inputs(spark, data_dir, inputs)
    return lifetimes.plan_purchase_review(responses.latest_plans(inp.table("savings_plan_responses")),
                                          inp.current(lifetimes.REVIEW_COLUMNS), history_start, as_of)


def demand_forecast(spark, data_dir, as_of=AS_OF, days=30, inputs=None):
    """Daily on-demand compute spend of the coming days, and a test of the forecast on known days."""
    return forecast.demand_forecast(_inputs(spark, data_dir, inputs).current(recommend.COMPUTE_COLUMNS),
                                    {as_of - dt.timedelta(days=days): True, as_of: False}, days)


def recommend_ri(spark, data_dir, as_of=AS_OF, days=LOOKBACK_DAYS, discount_pct=40,
                 bucket_hours=24, inputs=None):
    """Reserved instances to buy for RDS and ElastiCache."""
    inp = _inputs(spark, data_dir, inputs)
    return recommend.recommend_ri(inp.current(recommend.RI_COLUMNS), as_of, days,
                                  discount_pct, bucket_hours)


def approx_compute_sp_level(spark, data_dir, as_of=AS_OF, days=LOOKBACK_DAYS, discount_pct=25,
                            inputs=None):
    """Compute Savings Plan level of every account on hourly buckets."""
    inp = _inputs(spark, data_dir, inputs)
    return recommend.compute_sp_level(inp.current(recommend.COMPUTE_COLUMNS), as_of, days, discount_pct)


def provider_equivalent_recommendations(spark, data_dir, as_of=AS_OF, days=LOOKBACK_DAYS, inputs=None):
    """Savings Plan and reserved-instance purchase recommendations from
    billing lines alone, on hourly demand like the provider's own."""
    inp = _inputs(spark, data_dir, inputs)
    lines = inp.current(recommend.RECOMMEND_COLUMNS)
    return recommend.provider_equivalent(lines, as_of, days)


def recommendation_vs_actual(spark, data_dir, as_of=AS_OF, days=LOOKBACK_DAYS, inputs=None):
    """Saved Compute SP recommendation against the one computed from billing."""
    inp = _inputs(spark, data_dir, inputs)
    saved = _saved_compute_details(inp).select(
        "account_id", F.col("hourly_commitment").alias("saved_commitment"))
    computed = recommend_compute_sp(spark, data_dir, as_of, days, inputs=inp).select(
        "account_id", F.col("hourly_commitment").alias("computed_commitment"))
    both = saved.join(computed, "account_id", "full_outer")
    return both.select("account_id", "saved_commitment", "computed_commitment",
                       (F.col("computed_commitment") - F.col("saved_commitment")).alias("difference"))


def _saved_compute_details(inp: Inputs) -> DataFrame:
    """Each account's last saved Compute SP recommendation."""
    return last_detail(
        inp.sp_details.filter((F.col("recommendation_type") == sheets.COMPUTE_SP)
                              & F.col("account_id").isNotNull()),
        ["account_id"], ["hourly_commitment", "savings_amount"])


def recommendation_backtest(spark, data_dir, as_of=AS_OF, days=LOOKBACK_DAYS, discount_pct=25, inputs=None):
    """Saved Compute SP recommendations replayed against the lookback's hourly demand."""
    inp = _inputs(spark, data_dir, inputs)
    return purchases.backtest(_saved_compute_details(inp),
                              hourly_sp_eligible_spend(spark, data_dir, as_of, days, inp), days * 24, discount_pct)


# ---------------------------------------------------------------- saved responses

def sp_recommendation_details(spark, data_dir, inputs=None):
    """Saved Savings Plan recommendations, one row per detail."""
    return _inputs(spark, data_dir, inputs).sp_details


def ri_recommendation_details(spark, data_dir, inputs=None):
    """Saved reserved-instance recommendations (first term), one row per detail."""
    return _inputs(spark, data_dir, inputs).ri_details.drop("response_generated_at")


def ri_recommendation_all_terms(spark, data_dir, inputs=None):
    """Saved reserved-instance recommendations of every term."""
    inp = _inputs(spark, data_dir, inputs)
    return responses.ri_recommendation_all_terms(inp.table("ri_recommendation_responses"))


def savings_plan_listing(spark, data_dir, inputs=None):
    """Saved Savings Plans listing, one row per plan."""
    inp = _inputs(spark, data_dir, inputs)
    return responses.savings_plan_listing(inp.table("savings_plan_responses"))


def sp_commitment_by_account(spark, data_dir, inputs=None):
    """Active hourly Savings Plan commitment per owning account."""
    return responses.sp_commitment_by_account(savings_plan_listing(spark, data_dir, inputs))


RESPONSE_TABLES = ["sp_utilization_responses", "sp_recommendation_responses",
                   "ri_recommendation_responses", "savings_plan_responses"]


def response_quarantine(spark, data_dir, side_table=None, inputs=None):
    """Unusable saved responses with the reason, written to a side table."""
    inp = _inputs(spark, data_dir, inputs)
    rejected = responses.response_quarantine({t: inp.table(t) for t in RESPONSE_TABLES})
    return _side_table(rejected, side_table or run_folder(spark, "response-quarantine"))


def sp_hourly_commitment(spark, data_dir, as_of=AS_OF, inputs=None):
    """Each listed account's hourly commitment on the first of the as-of month."""
    inp = _inputs(spark, data_dir, inputs)
    totals = responses.sp_utilization_totals(inp.table("sp_utilization_responses"))
    return hourly_commitment(inp.accounts, totals, [as_of.replace(day=1)])


def sp_hourly_commitment_history(spark, data_dir, since=SINCE, as_of=AS_OF, inputs=None):
    """Hourly commitment of each listed account on the first of every month."""
    inp = _inputs(spark, data_dir, inputs)
    totals = responses.sp_utilization_totals(inp.table("sp_utilization_responses"))
    return hourly_commitment(inp.accounts, totals, month_starts(since, as_of))


def report_account_roster(spark, data_dir, inputs=None):
    """Listed accounts, then accounts first found in SP recommendations."""
    from costlens.operators.documents import recommendation_roster
    inp = _inputs(spark, data_dir, inputs)
    return recommendation_roster(inp.accounts, inp.sp_details,
                                 [sheets.COMPUTE_SP, sheets.EC2_INSTANCE_SP])


def unlisted_recommendation_accounts(spark, data_dir, inputs=None):
    """Accounts in RI recommendations that the account list lacks."""
    inp = _inputs(spark, data_dir, inputs)
    details = inp.ri_details.filter(F.col("account_id").isNotNull())
    return (unlisted_accounts(details, inp.accounts)
            .groupBy("service", "account_id").agg(F.count(F.lit(1)).alias("detail_rows")))


# ---------------------------------------------------------------- report tables

def sheet_compute_sp(spark, data_dir, as_of=AS_OF, days=LOOKBACK_DAYS, inputs=None):
    """Report table compute-sp-recommendation."""
    inp = _inputs(spark, data_dir, inputs)
    return sheets.compute_sp_sheet(inp.accounts, sp_hourly_commitment(spark, data_dir, as_of, inp),
                                   sp_coverage(spark, data_dir, as_of, days, inp), inp.sp_details)


def sheet_family_sp(spark, data_dir, inputs=None):
    """Report table ec2_sp_recommendation."""
    inp = _inputs(spark, data_dir, inputs)
    return sheets.family_sp_sheet(inp.accounts, inp.sp_details)


def sheet_elasticache_ri(spark, data_dir, inputs=None):
    """Report table elasticache-ri-recommendation."""
    inp = _inputs(spark, data_dir, inputs)
    return sheets.elasticache_ri_sheet(inp.accounts, inp.ri_details)


def sheet_rds_ri(spark, data_dir, inputs=None):
    """Report table rds-ri-recommendation."""
    inp = _inputs(spark, data_dir, inputs)
    return sheets.rds_ri_sheet(inp.accounts, inp.ri_details)


def sheet_elasticache_coverage(spark, data_dir, as_of=AS_OF, days=LOOKBACK_DAYS, inputs=None):
    """Report table ri-ec-coverage."""
    inp = _inputs(spark, data_dir, inputs)
    return sheets.coverage_sheet(inp.accounts, ri_coverage(spark, data_dir, as_of, days, inp),
                                 "AmazonElastiCache")


def sheet_rds_coverage(spark, data_dir, as_of=AS_OF, days=LOOKBACK_DAYS, inputs=None):
    """Report table ri-rds-coverage."""
    inp = _inputs(spark, data_dir, inputs)
    return sheets.coverage_sheet(inp.accounts, ri_coverage(spark, data_dir, as_of, days, inp), "RDS")


def sheet_sp_purchased(spark, data_dir, as_of=AS_OF, since=SINCE, inputs=None):
    """Report table sp-purchased."""
    inp = _inputs(spark, data_dir, inputs)
    return sheets.purchased_sheet(inp.accounts, commitment_inventory(spark, data_dir, as_of, since, inp),
                                  classify.SAVINGS_PLAN)


def sheet_ri_purchased(spark, data_dir, as_of=AS_OF, since=SINCE, inputs=None):
    """Report table ri-purchased."""
    inp = _inputs(spark, data_dir, inputs)
    return sheets.purchased_sheet(inp.accounts, commitment_inventory(spark, data_dir, as_of, since, inp),
                                  classify.RESERVED)


def report_tables(spark, data_dir, as_of=AS_OF, days=LOOKBACK_DAYS, since=SINCE,
                  inputs=None) -> dict[str, DataFrame]:
    """The eight report tables by name, sharing one account list parse,
    one newest-delivery resolution and one as-of date.  The reserved
    coverage and commitment inventory are computed once each and split by
    service and option."""
    inp = _inputs(spark, data_dir, inputs)
    ri_cov = ri_coverage(spark, data_dir, as_of, days, inp)
    inventory = commitment_inventory(spark, data_dir, as_of, since, inp)
    return _report_tables(inp, as_of, days, ri_cov, inventory)


def _report_tables(inp: Inputs, as_of, days, ri_cov: DataFrame, inventory: DataFrame) -> dict:
    spark, data_dir = inp.spark, inp.data_dir
    sp_det = inp.sp_details
    ri_det = inp.ri_details
    hourly = sp_hourly_commitment(spark, data_dir, as_of, inp)
    cov = sp_coverage(spark, data_dir, as_of, days, inp)
    return {
        "compute-sp-recommendation": sheets.compute_sp_sheet(inp.accounts, hourly, cov, sp_det),
        "ec2_sp_recommendation": sheets.family_sp_sheet(inp.accounts, sp_det),
        "elasticache-ri-recommendation": sheets.elasticache_ri_sheet(inp.accounts, ri_det),
        "rds-ri-recommendation": sheets.rds_ri_sheet(inp.accounts, ri_det),
        "ri-ec-coverage": sheets.coverage_sheet(inp.accounts, ri_cov, "AmazonElastiCache"),
        "ri-rds-coverage": sheets.coverage_sheet(inp.accounts, ri_cov, "RDS"),
        "sp-purchased": sheets.purchased_sheet(inp.accounts, inventory, classify.SAVINGS_PLAN),
        "ri-purchased": sheets.purchased_sheet(inp.accounts, inventory, classify.RESERVED),
    }


def commitment_report(spark, data_dir, as_of=AS_OF, days=LOOKBACK_DAYS, since=SINCE,
                      report_root=None):
    """Build and publish the eight-table report; returns rows per table."""
    root = report_root or f"{work_root(spark)}/reports"
    inp = Inputs(spark, data_dir)
    # The reserved coverage and the inventory feed two tables each: keep
    # these small aggregates in memory while the report is written.
    ri_cov = ri_coverage(spark, data_dir, as_of, days, inp).cache()
    inventory = commitment_inventory(spark, data_dir, as_of, since, inp).cache()
    try:
        tables = _report_tables(inp, as_of, days, ri_cov, inventory)
        return write_report(spark, tables, root, window_start(as_of, days), as_of)
    finally:
        ri_cov.unpersist()
        inventory.unpersist()


def report_display_tables(spark, data_dir, as_of=AS_OF, days=LOOKBACK_DAYS, since=SINCE, inputs=None):
    """Every cell of the eight report tables under its display header."""
    inp = _inputs(spark, data_dir, inputs)
    # two tables each show the reserved coverage and the inventory: both are small and computed once
    ri_cov = stored(ri_coverage(spark, data_dir, as_of, days, inp), "report-reserved-coverage")
    inventory = stored(commitment_inventory(spark, data_dir, as_of, since, inp), "report-inventory")
    return sheets.display_cells(_report_tables(inp, as_of, days, ri_cov, inventory))


# ---------------------------------------------------------------- streaming aggregates

def streaming_daily_sp_spend(spark, data_dir, as_of=AS_OF, days=LOOKBACK_DAYS, table_root=None):
    """daily_sp_spend kept current by the billing stream."""
    root = table_root or run_folder(spark, "stream-daily-spend")
    name = "daily_sp_spend"
    query = start_billing_stream(
        spark, f"{data_dir.rstrip('/')}/billing_lines.parquet", root, f"{root}/_checkpoint",
        validate=False,
        contributions={name: aggregates.daily_spend_contribution(window_start(as_of, days))})
    run_to_completion(query)
    return aggregates.daily_spend_rollup(read_contributions(spark, root, name))


def streaming_sp_utilization_daily(spark, data_dir, as_of=AS_OF, days=LOOKBACK_DAYS, table_root=None):
    """sp_utilization_daily kept current by the billing stream."""
    root = table_root or run_folder(spark, "stream-sp-utilization")
    name = "sp_utilization_daily"
    start, end = _ri_window(as_of, days)
    query = start_billing_stream(
        spark, f"{data_dir.rstrip('/')}/billing_lines.parquet", root, f"{root}/_checkpoint",
        validate=False, contributions={name: aggregates.utilization_contribution(start, end)})
    run_to_completion(query)
    inp = Inputs(spark, data_dir)
    return aggregates.utilization_rollup(read_contributions(spark, root, name), inp.listed.keep)


def coverage_drop_alerts(spark, data_dir, points=10, table_root=None):
    """Accounts whose Savings Plan coverage fell sharply against their month before, watched on the billing stream."""
    return alerts.watch_coverage(spark, f"{data_dir.rstrip('/')}/billing_lines.parquet",
                                 table_root or run_folder(spark, "coverage-alerts"), points)
