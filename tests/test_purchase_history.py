"""Joint purchase plans, purchase reviews, forecasts, coverage alerts and delivery checksums on made-up lines."""

import datetime as dt
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from costlens import jobs
from costlens.operators import coverage, purchase_plan, recommend
from costlens.operators.checksums import delivery_fingerprints
from costlens.operators.forecast import demand_forecast
from costlens.operators.lifetimes import plan_purchase_review
from costlens.streaming import alerts
from tests.builders import billing

AS_OF = dt.date(2024, 6, 25)


def spend(day, cost, **more):
    start = dt.datetime.combine(day, dt.time(5))
    return {"line_item_usage_start_date": start, "line_item_usage_end_date": start + dt.timedelta(hours=1),
            "pricing_public_on_demand_cost": float(cost), **more}


def most_savings(x, other, prices, steps=40):
    """Best savings over a grid of family levels that holds every kink, with the best last level for each."""
    grids = [np.unique(np.concatenate([[0.0], row, np.linspace(0, row.max(initial=0), steps)])) for row in x]
    best = 0.0
    for levels in itertools.product(*grids):
        left = np.sort(other + sum(np.maximum(r - v, 0) for r, v in zip(x, levels)))[::-1]
        for last in (0.0, left[min(int(len(left) * (1 - prices[-1])), len(left) - 1)]):
            best = max(best, purchase_plan.savings(x, other, np.append(levels, last), prices))
    return best


@pytest.mark.parametrize("seed", range(12))
def test_joint_levels_save_what_a_search_of_all_levels_saves(seed):
    rng = np.random.default_rng(seed)
    families, days = seed % 3, int(rng.integers(3, 10))
    x = rng.gamma([0.3, 2, 20][seed % 3], 1, (families, days)) * (rng.random((families, days)) > 0.2)
    other = rng.gamma(2, 1, days) * (seed % 2)
    prices = np.append(np.full(families, 0.65), 0.75)
    found = purchase_plan.savings(x, other, purchase_plan.best_levels(x, other, prices), prices)
    assert found >= 0.9999 * most_savings(x, other, prices)


def test_joint_plan_covers_no_spend_twice(spark):
    days = [AS_OF - dt.timedelta(days=k) for k in range(1, 61)]
    lambda_line = {"product_servicecode": "AWSLambda", "product_instance_type": None}
    lines = billing(spark, [spend(d, 10) for d in days] + [spend(d, 4, **lambda_line) for d in days]
                    + [spend(d, -9, product_instance_type="c5.large") for d in days]
                    + [spend(days[0], 5, line_item_usage_account_id="000000000002")])
    got = {tuple(r)[:3]: tuple(r)[3:] for r in purchase_plan.joint_purchase_plan(
        lines, AS_OF - dt.timedelta(days=60), AS_OF).collect()}
    total = 600 * 0.35 + 240 * 0.25
    expected = {("000000000001", "EC2_INSTANCE_SP", "m5"): (10 * 0.65 / 24, 600, total),
                ("000000000001", "EC2_INSTANCE_SP", "c5"): (0, 0, total),
                ("000000000001", "COMPUTE_SP", None): (4 * 0.75 / 24, 240, total),
                ("000000000002", "EC2_INSTANCE_SP", "m5"): (0, 0, 0), ("000000000002", "COMPUTE_SP", None): (0, 0, 0)}
    assert got.keys() == expected.keys()
    for key, values in expected.items():
        assert got[key] == pytest.approx(values, rel=1e-6, abs=1e-9), key


def test_review_sizes_each_plan_as_of_its_own_start(spark):
    start = dt.date(2024, 3, 1)
    days = [start - dt.timedelta(days=k) for k in range(-20, 70)]  # spend grows by the day
    lines = billing(spark, [spend(d, (d - dt.date(2023, 10, 1)).days) for d in days] + [
        spend(start, 0, line_item_line_item_type="SavingsPlanRecurringFee", savings_plan_savings_plan_a_r_n="compute",
              savings_plan_used_commitment=used, savings_plan_total_commitment_to_date=4.0) for used in (1.0, 2.0)])
    plans = spark.createDataFrame(
        [(a, "000000000001", kind, family, dt.datetime.combine(day, dt.time(7)), 1.5) for a, kind, family, day in [
            ("compute", "Compute", None, start), ("family", "EC2Instance", "m5", start),
            ("no-demand", "EC2Instance", "c5", start), ("early", "Compute", None, dt.date(2023, 11, 29)),
            ("other", "SageMaker", None, start), ("later", "Compute", None, AS_OF)]],
        "arn string, account_id string, plan_type string, instance_family string, start_time timestamp_ntz, commitment double")
    got = {r.arn: (r.sized_commitment, r.utilization_pct)
           for r in plan_purchase_review(plans, lines, dt.date(2023, 10, 1), AS_OF).collect()}
    compute = recommend.recommend_compute_sp(lines, start).first().hourly_commitment
    family = recommend.recommend_family_sp(lines, start).first().hourly_commitment
    assert got == {"compute": (pytest.approx(compute), 37.5), "family": (pytest.approx(family), None),
                   "no-demand": (None, None), "early": (None, None), "other": (None, None)}


def test_forecast_follows_the_week_and_never_looks_ahead(spark):
    days = [AS_OF - dt.timedelta(days=k) for k in range(1, 71)]
    past = [spend(d, 10 if d.weekday() < 5 else 0) for d in days]
    run = lambda lines: {(r.cutoff, r.day): (r.forecast_spend, r.actual_spend) for r in demand_forecast(
        billing(spark, lines), {AS_OF: False, days[29]: True}).collect()}
    got, later = run(past), run(past + [spend(AS_OF, 999)])
    assert len(got) == 60 and got == later
    for (cutoff, day), (forecast, actual) in got.items():
        ago = range(1, 71 if cutoff == AS_OF else 41)
        weights = {k: 0.9 ** ((k - 1) // 7) for k in ago}
        busy = sum(w for k, w in weights.items() if (cutoff - dt.timedelta(days=k)).weekday() < 5)
        assert forecast == pytest.approx(0.3 * (10 if day.weekday() < 5 else 0) + 0.7 * 10 * busy / sum(weights.values()))
        assert actual == (None if cutoff == AS_OF else 10 if day.weekday() < 5 else 0)


def test_forecast_beats_repeating_the_last_week(spark, sf001):
    rows = [r for r in jobs.demand_forecast(spark, sf001).collect() if r.actual_spend is not None]
    cutoff = dt.date(2024, 5, 26)
    week = cutoff - dt.timedelta(days=7)
    known = {(r.account_id, r.day): r.spend or 0 for r in recommend.hourly_sp_eligible_spend(
        jobs.Inputs(spark, sf001).current(recommend.COMPUTE_COLUMNS), week, cutoff)
        .groupBy("account_id", F.to_date("hour").alias("day")).agg(F.sum("spend").alias("spend")).collect()}
    repeated = lambda r: known.get((r.account_id, week + dt.timedelta(days=(r.day - cutoff).days % 7)), 0)
    assert (sum((r.forecast_spend - r.actual_spend) ** 2 for r in rows)
            < 0.7 * sum((repeated(r) - r.actual_spend) ** 2 for r in rows))


def month_of(month, delivery, day, covered, plain):
    more = {"assembly_id": delivery, "delivered_at": dt.datetime(2024, month, day),
            "bill_billing_period_start_date": dt.datetime(2024, month, 1)}
    return [spend(dt.date(2024, month, 2), covered, line_item_line_item_type="SavingsPlanCoveredUsage", **more),
            spend(dt.date(2024, month, 2), plain, **more)]


def test_alerts_are_handed_over_once_and_withdrawn_by_later_deliveries(spark, tmp_path):
    source, root = tmp_path / "in", str(tmp_path / "table")
    steps = [(month_of(4, "apr", 20, 80, 20), []),
             (month_of(5, "may", 10, 10, 90), [(5, 10.0, 80.0, "raised")]),
             (month_of(6, "jun", 10, 5, 95), []),
             (month_of(5, "may-final", 20, 75, 25), [(5, 10.0, 80.0, "withdrawn"), (6, 5.0, 75.0, "raised")]),
             (month_of(4, "apr-early", 10, 0, 1), [])]  # an older delivery changes nothing
    before = set()
    for lines, expected in steps:
        billing(spark, lines).coalesce(1).write.mode("append").parquet(str(source))
        standing = alerts.watch_coverage(spark, str(source), root)  # each call is a restart
        changes = {(r.billing_period.month, r.level, r.previous_level, r.change, r._batch_id)
                   for r in alerts.alert_changes(spark, root).collect()}
        assert sorted(c[:4] for c in changes - before) == expected
        before = changes
    assert [(r.billing_period.month, r.level, r.previous_period.month) for r in standing.collect()] == [(6, 5.0, 5)]


def test_checksums_tell_content_apart_but_not_order(spark):
    rows = [spend(AS_OF, k, identity_line_item_id=str(k)) for k in range(5)]
    of = lambda lines: delivery_fingerprints(billing(spark, lines).repartition(3)).first()
    assert of(rows) == of(rows[::-1])
    changed = [*rows[:4], {**rows[4], "line_item_unblended_cost": 0.01}]
    assert len({of(v).checksum for v in (rows, changed, rows[:4], rows + rows[:1], [*rows[:4], rows[0]])}) == 5


def test_separately_summed_spend_aligns_to_the_same_days(spark, sf001):
    lines = coverage.eligible_spend_lines(jobs.Inputs(spark, sf001).current(coverage.SPEND_COLUMNS))
    keys = [F.col("line_item_usage_account_id").alias("account_id"), F.col("product_servicecode").alias("service"),
            F.to_date("line_item_usage_end_date").alias("day")]
    cost = F.sum("pricing_public_on_demand_cost")
    covered = lines.filter(F.col("line_item_line_item_type") == "SavingsPlanCoveredUsage").groupBy(*keys).agg(
        cost.alias("covered_spend"))
    aligned = coverage.align_daily_spend(covered, lines.groupBy(*keys).agg(cost.alias("eligible_spend")))
    read = lambda df: {tuple(r)[:3]: tuple(r)[3:] for r in df.select(*aligned.columns).collect()}
    got, expected = read(aligned), read(coverage.daily_spend(lines))
    assert got.keys() == expected.keys() and len(got) > 100
    assert all(got[k] == pytest.approx(expected[k], abs=1e-9) for k in got)
