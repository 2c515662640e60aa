"""Repeated loads, mixed stream batches, row positions of larger tables, and texts that survive publishing."""

# Account ids, lines and deliveries in this file are made up for the tests.

import datetime as dt
import glob
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from costlens.functions.columns import parse_iso_utc
from costlens.operators.ordering import with_position
from costlens.plans import ingest
from costlens.sources.responses import response_quarantine
from tests.builders import billing


def delivery(spark, month, name, day, lines):
    start = dt.datetime(2024, month, 1)
    return billing(spark, [dict(identity_line_item_id=i, assembly_id=name, delivered_at=dt.datetime(2024, month, day),
                                bill_billing_period_start_date=start) for i in lines])


def loaded(spark, root):
    return sorted((r.billing_period.month, r.assembly_id, r.rows_delivered, r.rows_loaded)
                  for r in ingest.ingest_summary(spark, root).collect())


def test_loads_add_up_and_repeats_change_nothing(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    may, june = delivery(spark, 5, "may", 20, ["a", "b"]), delivery(spark, 6, "june", 20, ["c"])
    old = delivery(spark, 6, "june-early", 10, ["d"])
    for name, df in (("may", may), ("june", june), ("old", old)):
        df.write.parquet(f"{folder}/{name}")
    expected = [(5, "may", 2, 2), (6, "june", 1, 1)]
    for name in ("may", "june", "old", "june", "may", "old"):
        ingest.billing_ingest(spark, f"{folder}/{name}", f"{folder}/table")
    assert loaded(spark, f"{folder}/table") == expected
    assert sorted(r[0] for r in ingest.read_current_table(spark, f"{folder}/table")
                  .select("identity_line_item_id").collect()) == ["a", "b", "c"]


def test_further_and_corrected_files_of_a_delivery_count(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    files = {"one": delivery(spark, 5, "may", 20, ["a", "b"]), "two": delivery(spark, 5, "may", 20, ["c", "d"]),
             "corrected": delivery(spark, 5, "may", 22, ["a", "b"]).withColumn("line_item_unblended_cost", F.lit(7.0))}
    for name, df in files.items():
        df.write.parquet(f"{folder}/{name}")
    load = lambda name: ingest.billing_ingest(spark, f"{folder}/{name}", f"{folder}/table")
    for name, rows in (("one", 2), ("two", 4), ("one", 4), ("two", 4)):  # as many rows, other content
        load(name)
        assert loaded(spark, f"{folder}/table") == [(5, "may", rows, rows)]
    load("corrected")
    summary = load("one").collect()
    assert [(r.rows_delivered, r.rows_loaded, r.unblended_cost) for r in summary] == [(2, 2, 14.0)]


def test_a_rejected_delivery_leaves_no_older_rows(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    delivery(spark, 5, "early", 10, ["a"]).write.parquet(f"{folder}/early")
    (delivery(spark, 5, "final", 20, ["b", "c"]).withColumn("line_item_usage_account_id", F.lit(None).cast("string"))
     .write.parquet(f"{folder}/final"))
    for name in ("early", "final", "final"):
        summary = ingest.billing_ingest(spark, f"{folder}/{name}", f"{folder}/table").collect()
    assert [(r.assembly_id, r.rows_delivered, r.rows_loaded, r.rows_quarantined) for r in summary] == [("final", 2, 0, 2)]
    held = spark.read.parquet(f"{folder}/table/lines")
    assert held.filter("identity_line_item_id IS NOT NULL").isEmpty()
    assert ingest.read_current_table(spark, f"{folder}/table").isEmpty()


def test_one_batch_may_replace_a_period_and_extend_others(spark):
    root = tempfile.mkdtemp(prefix="run-")
    first = delivery(spark, 4, "apr", 20, ["a"]).unionByName(delivery(spark, 5, "may", 20, ["b"])).unionByName(
        delivery(spark, 6, "june-early", 10, ["old"]))
    mixed = delivery(spark, 4, "apr", 20, ["a2"]).unionByName(delivery(spark, 5, "may", 20, ["b2"])).unionByName(
        delivery(spark, 6, "june", 20, ["new"]))
    ingest.apply_batch(first, 0, root)
    for _ in range(2):  # a replay gives the same table and the same added rows
        added = ingest.apply_batch(mixed, 1, root)
        assert sorted(r.identity_line_item_id for r in added.collect()) == ["a2", "b2", "new"]
        assert loaded(spark, root) == [(4, "apr", 2, 2), (5, "may", 2, 2), (6, "june", 1, 1)]


def test_a_large_load_is_dealt_to_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(ingest, "ROWS_PER_SHARE", 20)
    root = tempfile.mkdtemp(prefix="run-")
    lines = delivery(spark, 5, "may", 20, [f"line {i}" for i in range(1000)])
    ingest.apply_batch(lines.unionByName(lines), 0, root)
    rows = [pq.ParquetFile(f).metadata.num_rows for f in glob.glob(f"{root}/lines/*/*/*.parquet")]
    assert sum(rows) == 1000 and max(rows) <= 100


def test_moved_lines_go_to_no_more_tasks_than_spark_serves_without_sorting(spark, monkeypatch):
    monkeypatch.setattr(ingest, "ROWS_PER_SHARE", 5)
    root = tempfile.mkdtemp(prefix="run-")
    lines = delivery(spark, 5, "may", 20, [f"line {i}" for i in range(1000)])
    ingest.apply_batch(lines.unionByName(lines), 0, root)
    rows = [pq.ParquetFile(f).metadata.num_rows for f in glob.glob(f"{root}/lines/*/*/*.parquet")]
    assert sum(rows) == 1000 and len(rows) <= 200 and max(rows) <= 25


def test_lines_without_repeats_are_written_where_they_are_read(spark, monkeypatch):
    monkeypatch.setattr(ingest, "ROWS_PER_SHARE", 20)
    folder = tempfile.mkdtemp(prefix="run-")
    lines = delivery(spark, 5, "may", 20, [f"line {i}" for i in range(500)]).unionByName(
        delivery(spark, 6, "june", 20, [f"line {i}" for i in range(500)]))
    lines.coalesce(1).write.parquet(f"{folder}/may-and-june")
    ingest.billing_ingest(spark, f"{folder}/may-and-june", f"{folder}/table")
    assert loaded(spark, f"{folder}/table") == [(5, "may", 500, 500), (6, "june", 500, 500)]
    assert len(glob.glob(f"{folder}/table/lines/*/*/*.parquet")) == 2


def test_repeats_go_however_many_there_are(spark, monkeypatch):
    lines = delivery(spark, 5, "may", 20, ["a", "b", "c"])
    corrected = lines.filter("identity_line_item_id = 'a'").withColumn("line_item_unblended_cost", F.lit(7.0))
    for keys_sent in (0, 2, 3):
        monkeypatch.setattr(ingest, "KEYS_SENT", keys_sent)
        root = tempfile.mkdtemp(prefix="run-")
        ingest.apply_batch(lines.unionByName(lines.filter("identity_line_item_id != 'c'")).unionByName(corrected), 0, root)
        held = ingest.read_current_table(spark, root).select("identity_line_item_id", "line_item_unblended_cost")
        assert sorted(map(tuple, held.collect())) == [("a", 0.0), ("a", 7.0), ("b", 0.0), ("c", 0.0)]


def test_positions_number_every_row_of_a_larger_table_once(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    rows = spark.range(60_000).select(F.xxhash64("id").alias("key"), F.repeat(F.lit("x"), 20).alias("more"))
    with_position(rows.repartition(7), [F.col("key").asc()], partitions=8).write.parquet(f"{folder}/out")
    out = spark.read.parquet(f"{folder}/out").orderBy("position").select("position", "key").collect()
    assert [r.position for r in out] == list(range(1, 60_001))
    assert [r.key for r in out] == sorted(r.key for r in out)


def test_times_and_documents_are_parsed_strictly(spark):
    times = ["12:30", "2024-06-01T00:00:00Z", "2024-06-01T09:00:00+09:00", "n/a", ""]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in times], "t string").select(parse_iso_utc("t")).collect()]
    assert got == [None, dt.datetime(2024, 6, 1), dt.datetime(2024, 6, 1), None, None]
    bodies = spark.createDataFrame([(1, '{"savingsPlans":[]} x'), (2, '{"savingsPlans":[]}')],
                                   "response_id bigint, body string")
    assert [r.reason for r in response_quarantine({"savings_plan_responses": bodies}).collect()] == ["bad_json"]
