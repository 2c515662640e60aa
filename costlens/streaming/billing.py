"""Streaming maintenance of the billing table and of daily aggregates.

Billing lines are read as a file stream (explicit schema) and every
micro-batch is applied with :func:`costlens.plans.ingest.apply_batch`
inside ``foreachBatch``.  Progress is checkpointed by Structured
Streaming; a batch replayed after a restart is re-applied idempotently (the
apply step keys its decisions and writes by batch id), so nothing is lost
or counted twice.

Aggregates are kept as contribution tables: each batch stores the partial
aggregate of exactly the rows it added to the table, keyed by its batch id,
so the work per batch is proportional to the batch, not to the table.
Readers combine the contributions of each period's newest delivery only,
so a superseded delivery's contribution disappears as soon as a newer one
is applied, and late rows for old usage days land in the period they were
billed in.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from costlens.plans.ingest import DELIVERY_COLUMNS, apply_batch, applied_deliveries, path_exists
from costlens.sources.tables import BILLING_SCHEMA

Contribution = Callable[[DataFrame], DataFrame]


def stream_source_path(source: str) -> str:
    """The file-stream source watches a folder; a single local file is
    watched through a glob that matches only that file."""
    if os.path.isfile(source):
        return f"{source[:-1]}[{source[-1]}]"
    return source


def read_billing_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Billing lines as a stream of delivered Parquet files, in arrival order."""
    reader = spark.readStream.schema(BILLING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(source))


def write_contribution(added: DataFrame, batch_id: int, root: str, name: str,
                       contribution: Contribution) -> None:
    """Store the ``name`` contribution of the rows one batch added.

    ``contribution`` maps billing rows (with ``billing_period``,
    ``payer_id`` and ``assembly_id``) to partial aggregates that keep those
    three columns among their grouping keys.  The result is written under
    the batch id, so a replayed batch rewrites exactly its own part.
    """
    part = contribution(added).withColumn("_batch_id", F.lit(batch_id).cast("bigint"))
    (part.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("_batch_id").parquet(f"{root}/{name}"))


def read_contributions(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """Contributions of each period's newest delivery, over all batches."""
    path = f"{root}/{name}"
    if not path_exists(spark, path):
        return None
    try:
        parts = spark.read.parquet(path)
    except AnalysisException:
        return None
    applied = applied_deliveries(spark, root)
    return parts.join(applied.select(*DELIVERY_COLUMNS), DELIVERY_COLUMNS, "left_semi").drop("_batch_id")


def start_billing_stream(spark: SparkSession, source: str, root: str, checkpoint: str,
                         validate: bool = True,
                         contributions: dict[str, Contribution] | None = None,
                         after_batch: Callable[[SparkSession, int], None] | None = None,
                         available_now: bool = True, max_files_per_trigger: int | None = None,
                         processing_time: str | None = None):
    """Start the stream that maintains the billing table under ``root``.

    With ``available_now`` the query processes everything present and stops
    (scheduled runs); otherwise it runs continuously, triggering every
    ``processing_time``.  ``after_batch`` runs once a batch and its
    contributions are stored, and again if the batch is repeated.
    """
    contributions = contributions or {}

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        added = apply_batch(batch, batch_id, root, validate=validate)
        for name, fn in contributions.items():
            write_contribution(added, batch_id, root, name, fn)
        if after_batch:
            after_batch(batch.sparkSession, batch_id)

    writer = (read_billing_stream(spark, source, max_files_per_trigger).writeStream
              .foreachBatch(on_batch).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_to_completion(query) -> None:
    """Wait for an available-now stream to finish, however long it takes; surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
