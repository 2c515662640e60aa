"""Rolling counts of covered resources against exact counts."""

import datetime as dt
import random

from costlens import jobs
from costlens.operators import resources
from tests.builders import billing

START, END = dt.date(2024, 6, 1), dt.date(2024, 6, 11)


def exact(rows, span):
    """Account, window end -> resources that ran and resources covered, counted one by one."""
    out = {}
    for i in range((END - START).days):
        last = START + dt.timedelta(days=i)
        for account, day, kind, resource in rows:
            if resource and account and last - dt.timedelta(days=span - 1) <= day <= last:
                ran, covered = out.setdefault((account, last), (set(), set()))
                ran.add(resource)
                if kind != "Usage":
                    covered.add(resource)
    return {k: (len(a), len(b)) for k, (a, b) in out.items()}


def windows(df):
    return {(r.account_id, r.window_end): (r.resources, r.covered_resources) for r in df.collect()}


def test_small_windows_are_exact(spark):
    rng = random.Random(4)
    kinds = ["Usage", "SavingsPlanCoveredUsage", "DiscountedUsage"]
    rows = [(rng.choice(["a", "b", None]), START + dt.timedelta(days=rng.randint(-4, 9)), rng.choice(kinds),
             rng.choice(["", None, *[f"i-{n}" for n in range(40)]])) for _ in range(300)]
    rows += rows[:50] + [("c", START + dt.timedelta(days=9), "Usage", "i-1")]
    lines = billing(spark, [dict(line_item_usage_account_id=a, line_item_line_item_type=k, line_item_resource_id=r,
                                 line_item_usage_start_date=dt.datetime.combine(d, dt.time(5))) for a, d, k, r in rows])
    for span in (1, 3):
        daily = resources.daily_sketches(lines, START - dt.timedelta(days=span - 1), END)
        got = windows(resources.rolling_coverage(daily, span, START, END))
        assert got == exact(rows, span)
        assert got["c", END - dt.timedelta(days=1)] == (1, 0)


def test_large_windows_are_close(spark):
    ids = spark.range(60_000).selectExpr(
        "'a' AS line_item_usage_account_id", "concat('i-', id % 20000) AS line_item_resource_id",
        "timestamp_ntz'2024-06-01 00:00:00' + make_interval(0, 0, 0, CAST(id % 7 AS int)) AS line_item_usage_start_date",
        "if(id % 20000 < 5000, 'DiscountedUsage', 'Usage') AS line_item_line_item_type")
    daily = resources.daily_sketches(ids, START, END)
    got = windows(resources.rolling_coverage(daily, 7, START, END))["a", dt.date(2024, 6, 7)]
    assert abs(got[0] / 20_000 - 1) < 0.06 and abs(got[1] / 5_000 - 1) < 0.06


def test_windows_of_the_tables_have_resources(spark, sf0001):
    rows = jobs.covered_resources_rolling(spark, sf0001).collect()
    assert rows and all(0 <= r.covered_resources <= r.resources and r.resources > 0 for r in rows)
