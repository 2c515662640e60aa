"""Billing ingest and the billing stream: replacement, repeats, quarantine,
idempotent re-runs and restarts."""

# Account ids, names, deliveries and API documents in this file are made up for the tests.

import datetime as dt
import glob
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from costlens.operators import coverage
from costlens.operators.current import billing_current_view, current_lines
from costlens.plans import ingest
from costlens.session import work_root
from costlens.streaming import aggregates
from costlens.streaming.billing import read_contributions, run_to_completion, start_billing_stream
from tests.builders import billing
from tests.frames import assert_same_rows, spark_rows

EARLY = dt.datetime(2024, 6, 15)
FINAL = dt.datetime(2024, 7, 3)


def deliveries(spark):
    """An early and a final delivery of one period, a repeat, a line the
    final delivery dropped, a bad row, and a second payer."""
    early = [dict(identity_line_item_id="l1", assembly_id="early", delivered_at=EARLY, line_item_unblended_cost=1.0),
             dict(identity_line_item_id="gone", assembly_id="early", delivered_at=EARLY, line_item_unblended_cost=5.0)]
    final = [dict(identity_line_item_id="l1", assembly_id="final", delivered_at=FINAL, line_item_unblended_cost=2.0),
             dict(identity_line_item_id="l1", assembly_id="final", delivered_at=FINAL, line_item_unblended_cost=2.0),
             dict(identity_line_item_id="l2", assembly_id="final", delivered_at=FINAL, line_item_unblended_cost=3.0),
             dict(identity_line_item_id="bad", assembly_id="final", delivered_at=FINAL,
                  line_item_usage_account_id=None, line_item_unblended_cost=7.0)]
    other = [dict(identity_line_item_id="o1", assembly_id="other", delivered_at=FINAL,
                  bill_payer_account_id="900000000002", line_item_unblended_cost=4.0)]
    return billing(spark, early), billing(spark, final), billing(spark, other)


def summary_rows(df):
    return sorted((r.payer_id, r.assembly_id, r.rows_delivered, r.rows_loaded, r.rows_quarantined,
                   r.unblended_cost) for r in df.collect())


EXPECTED = [("900000000001", "final", 4, 2, 1, 5.0), ("900000000002", "other", 1, 1, 0, 4.0)]


def test_current_view_keeps_newest_delivery_once(spark):
    early, final, other = deliveries(spark)
    view = billing_current_view(early.unionByName(final).unionByName(other))
    assert sorted((r.identity_line_item_id, r.assembly_id) for r in view.collect()) == [
        ("bad", "final"), ("l1", "final"), ("l2", "final"), ("o1", "other")]


def test_ingest_replaces_quarantines_and_reruns_as_no_op(spark):
    early, final, other = deliveries(spark)
    root = tempfile.mkdtemp(prefix="run-")
    ingest.apply_batch(early.unionByName(other), 0, root)
    ingest.apply_batch(final, 1, root)
    first = summary_rows(ingest.ingest_summary(spark, root))
    assert first == EXPECTED
    table = sorted(r.identity_line_item_id for r in ingest.read_current_table(spark, root).collect())
    assert table == ["l1", "l2", "o1"]
    assert [r.reason for r in ingest.read_quarantine(spark, root).collect()] == ["missing_account"]
    ingest.apply_batch(final, 1, root)
    assert summary_rows(ingest.ingest_summary(spark, root)) == first
    ingest.apply_batch(early, 2, root)
    assert summary_rows(ingest.ingest_summary(spark, root)) == first


def test_a_load_writes_the_lines_only_once(spark):
    work = work_root(spark).removeprefix("file:")
    columns = lambda: {f: pq.read_schema(f).names for f in glob.glob(f"{work}/**/*.parquet", recursive=True)}
    before, root = columns(), tempfile.mkdtemp(prefix="run-")
    ingest.apply_batch(deliveries(spark)[1], 0, root)
    new = [names for f, names in columns().items() if f not in before]
    assert new and not any("line_item_unblended_cost" in names for names in new)


def test_one_batch_load_equals_incremental_batches(spark):
    early, final, other = deliveries(spark)
    root = tempfile.mkdtemp(prefix="run-")
    ingest.apply_batch(early.unionByName(final).unionByName(other), 0, root)
    assert summary_rows(ingest.ingest_summary(spark, root)) == EXPECTED


def deliver(df, folder, name):
    """Drop one billing file into a landing folder."""
    os.makedirs(folder, exist_ok=True)
    kinds = {"string": pa.string(), "double": pa.float64(), "timestamp_ntz": pa.timestamp("us"),
             "bigint": pa.int64()}
    schema = pa.schema([(f.name, kinds[f.dataType.simpleString()]) for f in df.schema.fields])
    table = pa.Table.from_pandas(df.toPandas(), schema=schema, preserve_index=False)
    pq.write_table(table, f"{folder}/{name}.parquet", coerce_timestamps="us")


def test_stream_survives_restart_without_loss_or_double_counting(spark):
    early, final, other = deliveries(spark)
    halves = [final.filter("identity_line_item_id = 'l1'"), final.filter("identity_line_item_id <> 'l1'")]
    folder = tempfile.mkdtemp(prefix="run-")
    root, checkpoint = f"{folder}/table", f"{folder}/checkpoint"
    source = f"{folder}/landing"
    for i, df in enumerate([early, other, halves[0]]):
        deliver(df, source, f"part-{i}")
    run_to_completion(start_billing_stream(spark, source, root, checkpoint, max_files_per_trigger=1))
    for i, df in enumerate([halves[1], early], start=3):
        deliver(df, source, f"part-{i}")
    run_to_completion(start_billing_stream(spark, source, root, checkpoint, max_files_per_trigger=1))
    assert summary_rows(ingest.ingest_summary(spark, root)) == EXPECTED


def test_streaming_daily_spend_equals_batch(spark):
    day = dt.datetime(2024, 6, 10, 3)
    common = dict(line_item_usage_start_date=day, line_item_usage_end_date=day + dt.timedelta(hours=1))
    early = billing(spark, [dict(identity_line_item_id="u1", assembly_id="early", delivered_at=EARLY,
                                 pricing_public_on_demand_cost=9.0, **common)])
    final = billing(spark, [dict(identity_line_item_id="u1", assembly_id="final", delivered_at=FINAL,
                                 pricing_public_on_demand_cost=4.0, **common),
                            dict(identity_line_item_id="c1", assembly_id="final", delivered_at=FINAL,
                                 line_item_line_item_type="SavingsPlanCoveredUsage",
                                 pricing_public_on_demand_cost=-1.0, **common)])
    folder = tempfile.mkdtemp(prefix="run-")
    source = f"{folder}/landing"
    deliver(early, source, "part-0")
    deliver(final, source, "part-1")
    start = dt.date(2024, 4, 26)
    query = start_billing_stream(spark, source, f"{folder}/table", f"{folder}/ckpt", validate=False,
                                 contributions={"daily": aggregates.daily_spend_contribution(start)},
                                 max_files_per_trigger=1)
    run_to_completion(query)
    streamed = aggregates.daily_spend_rollup(read_contributions(spark, f"{folder}/table", "daily"))
    lines = current_lines(early.unionByName(final), coverage.SPEND_COLUMNS)
    assert_same_rows(spark_rows(streamed), spark_rows(coverage.daily_sp_spend(lines, start)))


def test_streamed_jobs_equal_batch_jobs_on_sample_tables(spark, sf001):
    from costlens import jobs
    pairs = [(jobs.streaming_daily_sp_spend, jobs.daily_sp_spend),
             (jobs.streaming_sp_utilization_daily, jobs.sp_utilization_daily),
             (jobs.billing_stream_ingest, jobs.billing_ingest)]
    for streamed, batch in pairs:
        assert_same_rows(spark_rows(streamed(spark, sf001)), spark_rows(batch(spark, sf001)))


def test_queries_over_mirrored_current_lines_equal_raw_billing(spark, odd):
    from costlens import jobs
    root = tempfile.mkdtemp(prefix="run-")
    jobs.mirror_current_lines(spark, odd, root)
    mirrored = jobs.Inputs(spark, odd, billing_table=root)
    raw = jobs.Inputs(spark, odd)
    for name in ["billing_current_view", "sp_coverage", "commitment_inventory", "ri_coverage",
                 "billing_quarantine", "recommend_compute_sp", "sp_utilization_daily"]:
        if name == "billing_quarantine":
            a = jobs.billing_quarantine(spark, odd, side_table=root + "/q1", inputs=mirrored)
            b = jobs.billing_quarantine(spark, odd, side_table=root + "/q2", inputs=raw)
        else:
            a = getattr(jobs, name)(spark, odd, inputs=mirrored)
            b = getattr(jobs, name)(spark, odd, inputs=raw)
        assert_same_rows(spark_rows(a), spark_rows(b))
