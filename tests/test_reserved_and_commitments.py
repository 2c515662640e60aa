"""Reserved coverage, region choice and the commitment inventory."""

import datetime as dt

from costlens.operators import reserved
from costlens.operators.classify import classify_lines
from costlens.plans import sheets
from costlens.sources.accounts import load_accounts
from tests.builders import account_lines, billing

START, END = dt.date(2024, 4, 26), dt.date(2024, 6, 25)


def rds(hours, cost, desc, end=dt.datetime(2024, 6, 1, 1), **kw):
    return dict(line_item_product_code="AmazonRDS", product_servicecode="AmazonRDS",
                line_item_usage_amount=hours, line_item_unblended_cost=cost,
                line_item_line_item_description=desc, line_item_usage_end_date=end,
                line_item_usage_start_date=end - dt.timedelta(hours=1), **kw)


def test_line_matching_both_phrases_counts_on_both_sides(spark):
    df = billing(spark, [rds(10.0, 3.0, "running, reserved instance applied")])
    r = reserved.ri_coverage(df, START, END).collect()
    assert [(x.service, x.covered_hours, x.od_hours, x.coverage_pct, x.od_cost) for x in r] == [
        ("RDS", 10.0, 10.0, 50, 3)]


def test_closed_window_stops_at_the_end_midnight(spark):
    ends = [dt.datetime(2024, 4, 26), dt.datetime(2024, 6, 25), dt.datetime(2024, 6, 25, 1)]
    df = billing(spark, [rds(1.0, 1.0, "per instance hour (or partial hour)", e) for e in ends])
    r = reserved.ri_coverage(df, START, END).collect()
    assert [x.od_hours for x in r] == [2.0]


def test_sheet_keeps_the_region_with_most_on_demand_hours(spark):
    rows = [rds(90.0, 1.0, "reserved instance applied", product_region="a-region"),
            rds(10.0, 1.0, "running", product_region="a-region"),
            rds(50.0, 1.0, "running", product_region="b-region")]
    accounts = load_accounts(account_lines(spark, ["000000000001,one", "000000000009,idle"]))
    cov = reserved.ri_coverage(billing(spark, rows), START, END)
    out = sorted(sheets.coverage_sheet(accounts, cov, "RDS").collect(), key=lambda r: r.position)
    assert [(r.account_id, r.region, r.coverage_pct) for r in out] == [
        ("000000000001", "b-region", 0), ("000000000009", None, None)]


def fee(desc, **kw):
    base = dict(line_item_line_item_type="RIFee", line_item_product_code="AmazonRDS",
                product_servicecode="AmazonRDS", line_item_line_item_description=desc,
                reservation_reservation_a_r_n="arn:aws:rds::000000000001:ri/1",
                reservation_end_time="2025-01-31T23:59:59.000Z",
                pricing_lease_contract_length="1yr", pricing_offering_class="standard",
                pricing_purchase_option="All Upfront")
    base.update(kw)
    return base


def test_classification_options(spark):
    rows = [dict(savings_plan_savings_plan_a_r_n="arn:sp", reservation_reservation_a_r_n="arn:ri"),
            dict(reservation_reservation_a_r_n="arn:ri"),
            dict(line_item_usage_type="SpotUsage:c5.xlarge"),
            dict(line_item_usage_type=None),
            dict()]
    out = classify_lines(billing(spark, rows)).select("purchase_option", "commitment_arn").collect()
    assert sorted(map(tuple, out)) == sorted([
        ("SavingsPlan", "arn:sp"), ("Reserved", "arn:ri"), ("Spot", ""), ("OnDemand", ""),
        ("OnDemand", "")])


def test_spot_usage_instance_type_is_first_word_of_description(spark):
    rows = [dict(line_item_usage_type="SpotUsage:c5.xlarge",
                 line_item_line_item_description="c5.xlarge Spot Instance-hour")]
    out = classify_lines(billing(spark, rows)).collect()
    assert out[0].usage_instance_type == "c5.xlarge"
