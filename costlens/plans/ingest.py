"""Loading delivered billing lines into a maintained billing table.

Layout under one table root (any Hadoop-compatible URI):

* ``lines/``       the billing table: billing columns plus ``billing_period``
                   (date) and ``payer_id`` partition columns and the
                   ``_batch_id`` that wrote each row.
* ``quarantine/``  rows that failed validation, with their reason,
                   partitioned by ``_batch_id``.
* ``deliveries/``  one row per delivery seen in each batch (its
                   delivered_at and input/quarantined row counts),
                   partitioned by ``_batch_id``.
* ``files/``       row count and content checksum of each delivery's part in
                   every loaded file, partitioned by ``_batch_id``.

A batch of incoming rows is applied per (payer, billing period):

* a delivery newer than every delivery seen in earlier batches replaces the
  period's partition (dynamic partition overwrite);
* more rows of the already-applied delivery are appended, minus rows the
  table already holds (repeats, or rows a failed attempt of the same batch
  already wrote);
* rows of older deliveries are ignored.

Decisions depend only on batches with a smaller id, and every write of a
batch is keyed by its id, so re-running a batch (after a crash, or re-running
a load on the same input) reproduces the same table: loads are idempotent
and a restarted stream neither loses nor double counts rows.  A period whose
newest delivery has no valid row holds a single marker row without a line id,
which takes the place of the older rows and which readers leave out.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from costlens.operators.checksums import content_checksum
from costlens.operators.quality import QUARANTINE_COLUMNS, rejection_reason
from costlens.session import stored
from costlens.sources.tables import BILLING_COLUMNS, BILLING_SCHEMA, LINE_KEY

PARTITION_COLUMNS = ["billing_period", "payer_id"]
DELIVERY_COLUMNS = ["billing_period", "payer_id", "assembly_id"]

# Rows of one written file at most.
ROWS_PER_FILE = 5_000_000

# Rows with repeats that one task compares and writes, about.  A task holds its rows a few times
# over, at about 1 KB each: this many stay in memory.
ROWS_PER_SHARE = 100_000

# Tasks that rows are moved to, at most, as long as none gets over five shares.  Up to this many, Spark's
# default setting writes moved rows to a file per task as they come; with more, it first sorts them in memory.
TASKS_UNSORTED = 200

# Keys of repeated rows that are sent to every task, at most.  With more of them all rows are moved.
KEYS_SENT = 1_000_000

# Partitions that one task writes side by side.  Only rows of further ones are sorted first.
OPEN_PARTITIONS = 100


def _spread(df: DataFrame, partitions: list[str]) -> DataFrame:
    """Cluster rows by table partition; large partitions are split over tasks."""
    return df.hint("rebalance", *partitions)


def _tasks_for(rows: int) -> int:
    """Number of tasks that ``rows`` moved rows are dealt to."""
    shares = max(1, -(-rows // ROWS_PER_SHARE))
    return max(min(shares, TASKS_UNSORTED), -(-shares // 5))


def _with_partitions(df: DataFrame) -> DataFrame:
    return (df.withColumn("billing_period", F.to_date("bill_billing_period_start_date"))
              .withColumn("payer_id", F.col("bill_payer_account_id")))


LINES_SCHEMA = T.StructType(BILLING_SCHEMA.fields + [
    T.StructField("_batch_id", T.LongType()), T.StructField("billing_period", T.DateType()),
    T.StructField("payer_id", T.StringType())])

QUARANTINE_SCHEMA = T.StructType(
    [BILLING_SCHEMA[c] for c in QUARANTINE_COLUMNS]
    + [T.StructField("reason", T.StringType()), T.StructField("billing_period", T.DateType()),
       T.StructField("payer_id", T.StringType()), T.StructField("_batch_id", T.LongType())])

DELIVERIES_SCHEMA = T.StructType([
    T.StructField("billing_period", T.DateType()), T.StructField("payer_id", T.StringType()),
    T.StructField("assembly_id", T.StringType()), T.StructField("delivered_at", T.TimestampNTZType()),
    T.StructField("rows_in", T.LongType()), T.StructField("rows_quarantined", T.LongType()),
    T.StructField("_batch_id", T.LongType())])

FILES_SCHEMA = T.StructType([
    T.StructField("billing_period", T.DateType()), T.StructField("payer_id", T.StringType()),
    T.StructField("assembly_id", T.StringType()), T.StructField("rows", T.LongType()),
    T.StructField("checksum", T.StringType()), T.StructField("_batch_id", T.LongType())])

SCHEMAS = {"lines": LINES_SCHEMA, "quarantine": QUARANTINE_SCHEMA, "deliveries": DELIVERIES_SCHEMA,
           "files": FILES_SCHEMA}


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the file system Spark uses for it."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)


def _read(spark: SparkSession, root: str, part: str) -> DataFrame | None:
    """Read one part of the table root with its declared schema (partition
    values stay text-typed as declared: payer ids keep leading zeros);
    None while the part does not exist yet."""
    path = f"{root}/{part}"
    if not path_exists(spark, path):
        return None
    try:
        found = spark.read.schema(SCHEMAS[part]).option("basePath", path).parquet(path)
        return found.filter("identity_line_item_id IS NOT NULL") if part == "lines" else found
    except AnalysisException:
        return None


@contextmanager
def _side_by_side(spark: SparkSession) -> Iterator[None]:
    """Tasks write their rows to partitions as they come, without holding and sorting them by partition."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(OPEN_PARTITIONS))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _write_overwrite(df: DataFrame, path: str, partitions: list[str]) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", ROWS_PER_FILE).partitionBy(*partitions).parquet(path))


def _newest(df: DataFrame, keys: list[str]) -> DataFrame:
    return (df.groupBy(*keys).agg(F.max(F.struct("delivered_at", "assembly_id")).alias("_n"))
            .select(*keys, F.col("_n.delivered_at").alias("delivered_at"),
                    F.col("_n.assembly_id").alias("assembly_id")))


def applied_deliveries(spark: SparkSession, root: str, before_batch: int | None = None) -> DataFrame | None:
    """Newest delivery per (billing_period, payer_id) over batches with an id
    below ``before_batch`` (all batches when None)."""
    seen = _read(spark, root, "deliveries")
    if seen is None:
        return None
    if before_batch is not None:
        seen = seen.filter(F.col("_batch_id") < before_batch)
    return _newest(seen, PARTITION_COLUMNS)


def apply_batch(batch: DataFrame, batch_id: int, root: str, validate: bool = True) -> DataFrame:
    """Apply one batch of delivered billing rows to the table under ``root``.

    With ``validate`` rows failing the validation rules go to the
    quarantine instead of the table; without it the table mirrors the
    current lines as delivered.

    Returns the rows this batch adds to the table (with ``billing_period``,
    ``payer_id`` and ``_batch_id``), a lazy frame to be used before the next
    batch is applied.  Repeating the batch, also after a restart, gives the
    same rows.
    """
    spark = batch.sparkSession
    rows = _with_partitions(batch.select(*BILLING_COLUMNS)).withColumn(
        "_reason", rejection_reason() if validate else F.lit(None).cast("string"))
    stats = stored(rows.groupBy(*DELIVERY_COLUMNS).agg(
        F.max("delivered_at").alias("delivered_at"),
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(F.col("_reason").isNotNull()).alias("rows_quarantined")), "ingest-counts")
    newest_in_batch = _newest(stats, PARTITION_COLUMNS)
    applied = applied_deliveries(spark, root, before_batch=batch_id)
    if applied is None:
        decisions = newest_in_batch.withColumn("_mode", F.lit("replace"))
    else:
        prior = applied.select(*PARTITION_COLUMNS, F.struct("delivered_at", "assembly_id").alias("_prior"))
        mine = F.struct("delivered_at", "assembly_id")
        decisions = newest_in_batch.join(prior, PARTITION_COLUMNS, "left").withColumn(
            "_mode", F.when(F.col("_prior").isNull() | (mine > F.col("_prior")), "replace")
            .when(mine == F.col("_prior"), "extend")).drop("_prior")
    # one row per payer and billing period, fixed before anything of this batch is written
    sizes = stats.select(*DELIVERY_COLUMNS, (F.col("rows_in") == F.col("rows_quarantined")).alias("_rejected"))
    winners = stored(decisions.filter(F.col("_mode").isNotNull()).join(sizes, DELIVERY_COLUMNS, "left")
                     .select(*DELIVERY_COLUMNS, "_mode", "_rejected"), "ingest-decisions")
    lines_path = f"{root}/lines"
    chosen = (rows.filter(F.col("_reason").isNull()).join(winners.select(*DELIVERY_COLUMNS, "_mode"), DELIVERY_COLUMNS)
              .withColumn("_key", F.xxhash64(*LINE_KEY)))
    repeats = stored(chosen.groupBy("_key").agg(F.count(F.lit(1)).alias("_rows")).filter("_rows > 1"), "ingest-repeats")
    keys, moving = repeats.agg(F.count(F.lit(1)), F.sum("_rows")).first()
    sent = F.broadcast(repeats.select("_key")) if keys <= KEYS_SENT else None
    if sent is None:
        moving = stats.agg(F.sum("rows_in")).first()[0]
    tasks = _tasks_for(moving or 0)

    def valid(mode: str) -> DataFrame:
        """Distinct valid rows of the deliveries that replace or extend their period.

        Only rows whose key comes again are moved, to meet their repeats; all others are written by the task that
        reads them.  Different keys may share a hash: their rows are moved as well, and all of them stay.
        """
        mine = chosen.filter(F.col("_mode") == mode)
        moved = mine if sent is None else mine.join(sent, "_key", "left_semi")
        out = moved.select(*BILLING_COLUMNS, "_key").repartition(tasks, "_key").distinct().drop("_key")
        if sent is not None:
            out = out.unionByName(mine.join(sent, "_key", "left_anti").select(*BILLING_COLUMNS))
        return _with_partitions(out).withColumn("_batch_id", F.lit(batch_id).cast("bigint"))

    # where a newer delivery has no valid row, a marker replaces the period's older rows
    markers = (winners.filter("_rejected AND _mode = 'replace'")
               .select(*[F.col(f.name) if f.name in DELIVERY_COLUMNS
                         else F.lit(batch_id if f.name == "_batch_id" else None).cast(f.dataType).alias(f.name)
                         for f in LINES_SCHEMA]))

    extended = winners.filter(F.col("_mode") == "extend")

    def extension(again: bool) -> DataFrame:
        """Rows that extend periods; without those that this batch has written before unless ``again``."""
        new = valid("extend")
        existing = _read(spark, root, "lines")
        if existing is None:
            return new
        held = existing.select(*PARTITION_COLUMNS, *LINE_KEY, "_batch_id").join(
            extended, DELIVERY_COLUMNS, "left_semi")
        if again:
            held = held.filter(F.col("_batch_id") < batch_id)
        return new.join(held.drop("_batch_id"), PARTITION_COLUMNS + LINE_KEY, "left_anti")

    # Extensions read the table, so they go first: replacing removes files.
    extends = not extended.isEmpty()
    if extends:
        (_spread(extension(again=False), PARTITION_COLUMNS).write.mode("append")
         .option("maxRecordsPerFile", ROWS_PER_FILE).partitionBy(*PARTITION_COLUMNS).parquet(lines_path))
    with _side_by_side(spark):
        _write_overwrite(valid("replace").unionByName(markers), lines_path, PARTITION_COLUMNS)
    # replaced periods hold exactly this batch's rows, and markers where all rows were rejected
    replaced = winners.filter("_mode = 'replace' AND NOT _rejected")
    added = (_with_partitions(spark.read.schema(LINES_SCHEMA).parquet(lines_path).filter(F.col("_batch_id") == batch_id))
             .join(replaced, DELIVERY_COLUMNS, "left_semi").select(*BILLING_COLUMNS, *PARTITION_COLUMNS, "_batch_id"))
    if extends:
        added = added.unionByName(extension(again=True))

    quarantined = (rows.filter(F.col("_reason").isNotNull()).join(winners, DELIVERY_COLUMNS, "left_semi")
                   .select(*QUARANTINE_COLUMNS, F.col("_reason").alias("reason"),
                           *PARTITION_COLUMNS).distinct()
                   .withColumn("_batch_id", F.lit(batch_id).cast("bigint")))
    _write_overwrite(quarantined, f"{root}/quarantine", ["_batch_id"])
    _write_overwrite(stats.withColumn("_batch_id", F.lit(batch_id).cast("bigint")),
                     f"{root}/deliveries", ["_batch_id"])
    return added


def read_current_table(spark: SparkSession, root: str) -> DataFrame:
    """The maintained billing table: the newest delivery's rows per payer
    and billing period, with the original billing columns.

    Rows are distinct by construction, so no de-duplication is needed.  The
    applied deliveries (one per payer and month) are joined on the partition
    columns, so Spark prunes partitions of superseded rows at run time.
    """
    lines = _read(spark, root, "lines")
    applied = applied_deliveries(spark, root)
    if lines is None or applied is None:
        return spark.createDataFrame([], BILLING_SCHEMA)
    keep = applied.select(*DELIVERY_COLUMNS)
    return lines.join(keep, DELIVERY_COLUMNS, "left_semi").select(*BILLING_COLUMNS)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined rows of each period's newest delivery, with reason."""
    q = _read(spark, root, "quarantine")
    applied = applied_deliveries(spark, root)
    if q is None or applied is None:
        return spark.createDataFrame(
            [], "identity_line_item_id string, identity_time_interval string, assembly_id string, "
                "bill_payer_account_id string, bill_billing_period_start_date timestamp_ntz, "
                "line_item_line_item_type string, reason string")
    return (q.join(applied.select(*DELIVERY_COLUMNS), DELIVERY_COLUMNS, "left_semi")
            .select(*QUARANTINE_COLUMNS, "reason").distinct())


def ingest_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per loaded (payer, billing period): its newest delivery, rows
    delivered and quarantined (repeats included), rows loaded and their
    unblended cost."""
    seen = _read(spark, root, "deliveries")
    applied = applied_deliveries(spark, root)
    lines = _read(spark, root, "lines")
    if seen is None or applied is None:
        return spark.createDataFrame(
            [], "payer_id string, billing_period timestamp_ntz, assembly_id string, "
                "delivered_at timestamp_ntz, rows_delivered bigint, rows_loaded bigint, "
                "rows_quarantined bigint, unblended_cost double")
    counts = seen.join(applied, [*DELIVERY_COLUMNS, "delivered_at"], "left_semi").groupBy(
        *DELIVERY_COLUMNS).agg(F.sum("rows_in").alias("rows_delivered"),
                               F.sum("rows_quarantined").alias("rows_quarantined"))
    out = applied.join(counts, DELIVERY_COLUMNS, "left")
    if lines is not None:
        loaded = (lines.join(applied.select(*DELIVERY_COLUMNS), DELIVERY_COLUMNS, "left_semi")
                  .select(*PARTITION_COLUMNS, *LINE_KEY, "line_item_unblended_cost").distinct()
                  .groupBy(*PARTITION_COLUMNS).agg(
                      F.count(F.lit(1)).alias("rows_loaded"),
                      F.sum("line_item_unblended_cost").alias("unblended_cost")))
        out = out.join(loaded, PARTITION_COLUMNS, "left")
    else:
        out = out.withColumn("rows_loaded", F.lit(0)).withColumn("unblended_cost", F.lit(None))
    return out.select(
        "payer_id", F.col("billing_period").cast("timestamp_ntz").alias("billing_period"),
        "assembly_id", "delivered_at",
        F.col("rows_delivered").cast("bigint").alias("rows_delivered"),
        F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.col("rows_quarantined").cast("bigint").alias("rows_quarantined"),
        F.col("unblended_cost").cast("double").alias("unblended_cost"))


def load_deliveries(batch: DataFrame, root: str, validate: bool = True) -> None:
    """Apply one load of delivered files to the table under ``root``.

    ``batch`` holds the rows as read, so that each row's file is known.  What a
    file holds of a delivery is left out if an earlier load had a file with
    exactly that content: loading the same files again changes nothing, while
    further files of a delivery and corrected ones count.  Each load gets the
    next batch id, so it sees all earlier ones.  A load that broke off is
    repeated under the same id, as its deliveries are recorded last.
    """
    spark = batch.sparkSession
    seen, files = _read(spark, root, "deliveries"), _read(spark, root, "files")
    batch_id = 0 if seen is None else (seen.agg(F.max("_batch_id")).first()[0] or 0) + 1
    rows = _with_partitions(batch.withColumn("_file", F.input_file_name()))
    parts = rows.groupBy(*DELIVERY_COLUMNS, "_file").agg(
        F.count(F.lit(1)).alias("rows"), content_checksum(BILLING_COLUMNS).alias("checksum"))
    if files is not None:
        known = files.filter(F.col("_batch_id") < batch_id)
        parts = parts.join(known, [*DELIVERY_COLUMNS, "rows", "checksum"], "left_anti")
    fresh = stored(parts, "ingest-fresh")
    if fresh.isEmpty():
        return
    _write_overwrite(fresh.drop("_file").withColumn("_batch_id", F.lit(batch_id).cast("bigint")),
                     f"{root}/files", ["_batch_id"])
    new = rows.join(fresh.select(*DELIVERY_COLUMNS, "_file"), [*DELIVERY_COLUMNS, "_file"], "left_semi")
    apply_batch(new.select(*batch.columns), batch_id, root, validate=validate)


def billing_ingest(spark: SparkSession, source_path: str, root: str) -> DataFrame:
    """Load delivered billing files (Parquet, explicit schema) into the
    billing table under ``root`` and return the load summary.

    Each period gets its newest delivery over all loads so far, superseded
    and repeated rows are dropped, invalid rows are quarantined, and loading
    the same input again changes nothing.
    """
    batch = spark.read.schema(BILLING_SCHEMA).parquet(source_path)
    load_deliveries(batch, root, validate=True)
    return ingest_summary(spark, root)
