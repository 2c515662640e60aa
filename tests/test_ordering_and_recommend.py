"""Distributed row numbering and recommendation sizing against brute force."""

import datetime as dt
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from costlens import jobs
from costlens.operators import recommend
from costlens.operators.ordering import with_position
from tests.builders import billing

AS_OF = dt.date(2024, 6, 25)
START = dt.datetime(2024, 4, 26)


def test_positions_are_a_dense_permutation_in_order(spark):
    rng = random.Random(7)
    rows = [(rng.randint(0, 50), rng.choice(["a", "b", None]), i) for i in range(500)]
    df = spark.createDataFrame(rows, "k int, s string, i int").repartition(7)
    out = with_position(df, [F.col("k").asc(), F.col("s").asc_nulls_last(), F.col("i").asc()],
                        partitions=5).collect()
    got = sorted((r.position, r.k, r.s, r.i) for r in out)
    assert [g[0] for g in got] == list(range(1, 501))
    expected = sorted(rows, key=lambda r: (r[0], r[1] is None, r[1] or "", r[2]))
    assert [g[1:] for g in got] == expected


def brute_force_level(buckets, n, discount_pct):
    """Best level among all bucket values by direct evaluation of savings."""
    xs = list(buckets) + [0.0] * (n - len(buckets))
    keep = 1 - discount_pct / 100
    best = max(sorted(set(xs)), key=lambda level: (sum(min(x, level) for x in xs) - n * level * keep, -level))
    return best, sum(min(x, best) for x in xs) - n * best * keep


def usage_rows(spend_by_day):
    rows = []
    for day, costs in spend_by_day.items():
        for c in costs:
            start = START + dt.timedelta(days=day, hours=3)
            rows.append(dict(line_item_usage_start_date=start, line_item_usage_end_date=start + dt.timedelta(hours=1),
                             pricing_public_on_demand_cost=c))
    return rows


@settings(max_examples=8, deadline=None)
@given(st.dictionaries(st.integers(0, 59), st.lists(st.floats(0.01, 50, allow_nan=False), min_size=1, max_size=3),
                       min_size=1, max_size=60))
def test_compute_sp_level_matches_brute_force(spark, spend_by_day):
    out = recommend.recommend_compute_sp(billing(spark, usage_rows(spend_by_day)), AS_OF).collect()
    daily = [sum(v) for v in spend_by_day.values()]
    _, savings = brute_force_level(daily, 60, 25)
    j = recommend.rank_of_level(60, 25)
    jth = sorted(daily + [0.0] * (60 - len(daily)), reverse=True)[j - 1]
    if jth <= 0:
        assert out == []
        return
    assert abs(savings - (sum(min(x, jth) for x in daily) - 60 * jth * 0.75)) < 1e-6
    assert len(out) == 1
    assert abs(out[0].hourly_commitment - jth * 0.75 / 24) < 1e-9
    assert abs(out[0].savings_amount - savings) < 1e-6


def test_compute_level_is_the_wanted_hour(spark):
    rng = random.Random(3)
    rows = []
    for h in range(0, 1440, 2):
        start = START + dt.timedelta(hours=h)
        rows.append(dict(line_item_usage_start_date=start, line_item_usage_end_date=start + dt.timedelta(hours=1),
                         pricing_public_on_demand_cost=round(rng.uniform(0, 10), 3)))
    df = billing(spark, rows)
    out = recommend.compute_sp_level(df, AS_OF).collect()[0]
    xs = sorted([r["pricing_public_on_demand_cost"] for r in rows] + [0.0] * 720, reverse=True)
    assert out.level == xs[1081 - 1]
    exact = sum(min(x, out.level) for x in xs) - 1440 * out.level * 0.75
    assert abs(out.savings_amount - exact) < 1e-6


def test_reserved_quantity_and_break_even(spark):
    rows = []
    for day in range(60):
        start = START + dt.timedelta(days=day)
        rows.append(dict(line_item_product_code="AmazonRDS", product_servicecode="AmazonRDS",
                         line_item_line_item_description="per instance hour (or partial hour)",
                         product_database_engine="MySQL", line_item_usage_start_date=start,
                         line_item_usage_end_date=start + dt.timedelta(hours=1),
                         line_item_usage_amount=48.0 if day < 40 else 24.0, line_item_unblended_cost=9.6,
                         line_item_normalization_factor=4.0))
    out = recommend.recommend_ri(billing(spark, rows), AS_OF).collect()
    assert len(out) == 1
    r = out[0]
    assert r.quantity == 2 and r.normalized_units == 8.0
    u = (40 * 2 + 20 * 1) / (60 * 2)
    assert abs(r.utilization_pct - 100 * u) < 1e-9
    assert abs(r.break_even_months - 12 * 0.6 / u) < 1e-9
    rate = (60 * 9.6) / (40 * 48 + 20 * 24)
    assert abs(r.monthly_savings - 730 * rate * 2 * (u - 0.6)) < 1e-9


def steady_use(hours: int) -> list[dict]:
    """Made-up lines: one database engine and one compute instance in use for some hours."""
    rows = []
    for h in range(hours):
        when = dict(line_item_usage_start_date=START + dt.timedelta(hours=h),
                    line_item_usage_end_date=START + dt.timedelta(hours=h + 1))
        rows.append(when | dict(pricing_public_on_demand_cost=2.0 + h % 7))
        rows.append(when | dict(
            line_item_product_code="AmazonRDS", product_servicecode="AmazonRDS", product_database_engine="MySQL",
            line_item_line_item_description="per instance hour (or partial hour)", line_item_usage_amount=3.0 + h % 2,
            line_item_unblended_cost=0.7, line_item_normalization_factor=4.0))
    return rows


@pytest.mark.parametrize("source", ["made up", "sf001"])
def test_provider_equivalent_equals_the_single_recommendations(spark, source, request):
    if source == "made up":
        lines = billing(spark, steady_use(1400))
    else:
        lines = jobs.Inputs(spark, request.getfixturevalue(source)).current(recommend.RECOMMEND_COLUMNS)
    lines = lines.cache()
    combined = recommend.provider_equivalent(lines, AS_OF).cache()
    single = {
        "COMPUTE_SP": recommend.recommend_compute_sp(lines, AS_OF, 60, 25, bucket_hours=1),
        "EC2_INSTANCE_SP": recommend.recommend_family_sp(lines, AS_OF, 60, 35, bucket_hours=1),
        "RESERVED_INSTANCES": recommend.recommend_ri(lines, AS_OF, 60, 40, bucket_hours=1),
    }

    def rounded(df):
        return sorted([tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()], key=str)

    for kind, expected in single.items():
        got = rounded(combined.filter(F.col("recommendation_type") == kind).select(*expected.columns))
        assert got == rounded(expected), kind
        assert got or source != "made up"
    lines.unpersist()
    combined.unpersist()
