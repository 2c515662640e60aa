"""Account list parsing and saved-response readers."""

# Account ids, names, deliveries and API documents in this file are made up for the tests.

import json

from costlens.operators.documents import hourly_commitment, last_detail
from costlens.sources import responses
from costlens.sources.accounts import account_list_issues, load_accounts
from costlens.sources.tables import SCHEMAS
from tests.builders import account_lines

import datetime as dt


def test_account_list_quotes_blanks_and_repeats(spark):
    lines = ["\ufeff1,a", "", '2,"b, c"', "1,d\r", '3,"say ""hi""",x', "4"]
    got = sorted(map(tuple, load_accounts(account_lines(spark, lines)).collect()), key=lambda r: r[2])
    assert got == [("1", "d", 1), ("2", "b, c", 2), ("3", 'say "hi"', 3), ("4", "", 4)]


def test_account_ids_keep_leading_zeros_and_names_keep_inner_spaces(spark):
    got = load_accounts(account_lines(spark, ["000123, spaced name  "])).collect()
    assert [(r.account_id, r.account_name) for r in got] == [("000123", " spaced name")]


def test_account_list_issues_first_reason(spark):
    lines = ["\ufeff1,a", "   ", "2", "1,b", "3,c,extra", "4,d"]
    got = sorted(map(tuple, account_list_issues(account_lines(spark, lines)).collect()))
    assert got == [(0, "1", "had_bom"), (1, None, "blank"), (2, "2", "missing_name"),
                   (3, "1", "repeated_id"), (4, "3", "extra_fields")]


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def sp_doc(details, nested=True):
    if nested:
        return json.dumps({"SavingsPlansPurchaseRecommendation": {
            "SavingsPlansPurchaseRecommendationDetails": details}})
    return json.dumps({"SavingsPlansPurchaseRecommendationDetails": details})


def test_sp_details_read_only_the_nested_path(spark):
    detail = {"AccountId": "1", "HourlyCommitmentToPurchase": "0.5", "EstimatedSavingsAmount": "N/A",
              "EstimatedSavingsPercentage": ""}
    at = dt.datetime(2024, 6, 24)
    df = frame(spark, "sp_recommendation_responses", [
        (1, "COMPUTE_SP", at, 0, sp_doc([detail])), (2, "COMPUTE_SP", at, 1, sp_doc([detail], False)),
        (3, "COMPUTE_SP", at, 2, "not json")])
    out = responses.sp_recommendation_details(df).collect()
    assert [(r.response_id, r.hourly_commitment, r.savings_amount, r.savings_pct) for r in out] == [
        (1, 0.5, None, None)]


def test_ri_details_take_the_first_recommendation_only(spark):
    def rec(acct):
        return {"TermInYears": "ONE_YEAR", "RecommendationDetails": [{
            "AccountId": acct, "InstanceDetails": {"RDSInstanceDetails": {
                "InstanceType": "db.r5.large", "DatabaseEngine": "MySQL"}},
            "RecommendedNumberOfInstancesToPurchase": "2", "EstimatedBreakEvenInMonths": ""}]}
    body = json.dumps({"Metadata": {"GenerationTimestamp": "2024-06-24T00:00:00Z"},
                       "Recommendations": [rec("1"), rec("2")]})
    empty = json.dumps({"Recommendations": []})
    at = dt.datetime(2024, 6, 24)
    df = frame(spark, "ri_recommendation_responses", [(1, "AmazonRDS", at, 0, body),
                                                      (2, "AmazonRDS", at, 1, empty)])
    out = responses.ri_recommendation_details(df).collect()
    assert [(r.account_id, r.instance_type, r.engine, r.quantity, r.break_even_months) for r in out] == [
        ("1", "db.r5.large", "MySQL", 2.0, None)]
    all_terms = responses.ri_recommendation_all_terms(df).collect()
    assert sorted((r.recommendation_index, r.account_id) for r in all_terms) == [(0, "1"), (1, "2")]


def test_hourly_commitment_uses_latest_request_and_rounds_to_cents(spark):
    accounts = load_accounts(account_lines(spark, ["1,a", "2,b"]))
    day = dt.date(2024, 6, 1)

    def util(total):
        return json.dumps({"SavingsPlansUtilizationsByTime": [{"Utilization": {"TotalCommitment": total}}]})
    rows = [(1, "1", day, day, dt.datetime(2024, 6, 2), util("240")),
            (2, "1", day, day, dt.datetime(2024, 6, 3), util("100")),
            (3, "2", day, day, dt.datetime(2024, 6, 3), None)]
    totals = responses.sp_utilization_totals(frame(spark, "sp_utilization_responses", rows))
    got = dict(map(tuple, hourly_commitment(accounts, totals, [day]).select(
        "account_id", "hourly_commitment").collect()))
    assert got == {"1": 4.17, "2": None}


def test_last_detail_wins_and_keeps_nulls(spark):
    at = dt.datetime(2024, 6, 24)
    rows = [(1, "COMPUTE_SP", at, 0, 0, "1", None, 1.0, 2.0, 3.0),
            (1, "COMPUTE_SP", at, 0, 1, "1", None, None, 5.0, 6.0)]
    df = spark.createDataFrame(rows, "response_id bigint, recommendation_type string, "
                               "generated_at timestamp_ntz, page int, detail_index int, account_id string, "
                               "instance_family string, hourly_commitment double, savings_amount double, "
                               "savings_pct double")
    out = last_detail(df, ["account_id"], ["hourly_commitment", "savings_amount"]).collect()
    assert [(r.hourly_commitment, r.savings_amount) for r in out] == [(None, 5.0)]


def test_response_quarantine_reasons(spark):
    at = dt.datetime(2024, 6, 24)
    day = dt.date(2024, 6, 1)
    tables = {
        "sp_utilization_responses": frame(spark, "sp_utilization_responses", [
            (1, "1", day, day, at, None), (2, "1", day, day, at, "[1, 2]"),
            (3, "1", day, day, at, json.dumps({"SavingsPlansUtilizationsByTime": []})),
            (4, "1", day, day, at, json.dumps({"SavingsPlansUtilizationsByTime": [
                {"Utilization": {"TotalCommitment": "1"}}]}))]),
        "savings_plan_responses": frame(spark, "savings_plan_responses", [
            (1, at, 0, "{oops"), (2, at, 0, json.dumps({"savingsPlans": []}))]),
    }
    got = sorted(map(tuple, responses.response_quarantine(tables).collect()))
    assert got == [("savings_plan_responses", 1, "bad_json"),
                   ("sp_utilization_responses", 1, "null_body"),
                   ("sp_utilization_responses", 2, "bad_json"),
                   ("sp_utilization_responses", 3, "missing_path")]


def test_plan_listing_extracts_owner_and_counts_each_arn_once(spark):
    plan = {"savingsPlanArn": "arn:aws:savingsplans::000000000007:savingsplan/x", "commitment": "1.5",
            "state": "active", "start": "2024-01-01T00:00:00.000Z", "end": "2025-01-01T09:00:00+09:00"}
    body = json.dumps({"savingsPlans": [plan, dict(plan, savingsPlanArn="arn:aws:savingsplans::000000000007:savingsplan/y", commitment=None)]})
    df = frame(spark, "savings_plan_responses", [(1, dt.datetime(2024, 6, 1), 0, body),
                                                  (2, dt.datetime(2024, 6, 2), 0, body)])
    listing = responses.savings_plan_listing(df)
    assert listing.count() == 4
    first = listing.filter("plan_index = 0 and response_id = 1").collect()[0]
    assert first.account_id == "000000000007" and first.end_time == dt.datetime(2025, 1, 1)
    agg = responses.sp_commitment_by_account(listing).collect()
    assert [(r.account_id, r.plans, r.total_hourly_commitment) for r in agg] == [("000000000007", 2, 1.5)]
