"""Alerts on sharp falls of an account's Savings Plan coverage, raised while billing deliveries stream in.

Every micro-batch stores what it adds to each account's covered and eligible
spend.  The alerts that follow from all stored contributions are compared with
those handed over before, and only the changes are written, under the batch's
id.  A batch repeated after a stop rewrites its own changes, so no alert is
lost or handed over twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costlens.functions.columns import ratio_pct
from costlens.operators.coverage import eligible_spend_lines
from costlens.operators.filters import SP_COVERED
from costlens.plans.ingest import path_exists
from costlens.streaming.aggregates import OWNER
from costlens.streaming.billing import read_contributions, run_to_completion, start_billing_stream

LEVELS = "coverage_levels"
CHANGES = "coverage_alert_changes"
ALERT = "account_id string, billing_period date, level double, previous_period date, previous_level double"
VALUES = ["level", "previous_period", "previous_level"]


def spend_contribution(lines: DataFrame) -> DataFrame:
    """Covered and eligible spend per account that one batch adds to each delivery."""
    kind, cost = F.col("line_item_line_item_type"), F.col("pricing_public_on_demand_cost")
    return (eligible_spend_lines(lines)
            .groupBy(*OWNER, F.col("line_item_usage_account_id").alias("account_id"))
            .agg(F.sum(F.when(kind == SP_COVERED, cost)).alias("covered"), F.sum(cost).alias("eligible")))


def coverage_drops(contributions: DataFrame, points: float) -> DataFrame:
    """Periods whose coverage is at least ``points`` below the account's latest earlier period with a level."""
    levels = (contributions.groupBy("account_id", "billing_period")
              .agg(F.coalesce(F.sum("covered"), F.lit(0.0)).alias("covered"), F.sum("eligible").alias("eligible"))
              .filter("eligible > 0")
              .select("account_id", "billing_period", ratio_pct("covered", "eligible").alias("level")))
    by_period = Window.partitionBy("account_id").orderBy("billing_period")
    return (levels.withColumn("previous_period", F.lag("billing_period").over(by_period))
            .withColumn("previous_level", F.lag("level").over(by_period))
            .filter(F.col("level") <= F.col("previous_level") - points))


def alert_changes(spark: SparkSession, root: str) -> DataFrame:
    """All changes handed over so far: an alert's values, ``change`` and the batch that brought it."""
    schema = f"{ALERT}, change string, _batch_id bigint"
    path = f"{root}/{CHANGES}"
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def standing_alerts(changes: DataFrame) -> DataFrame:
    """The alerts that hold after ``changes``."""
    last = F.max_by(F.struct(*VALUES, "change"), "_batch_id")
    return (changes.groupBy("account_id", "billing_period").agg(last.alias("last"))
            .filter("last.change != 'withdrawn'").select("account_id", "billing_period", *[f"last.{v}" for v in VALUES]))


def _hand_over(root: str, points: float):
    def after_batch(spark: SparkSession, batch_id: int) -> None:
        now = coverage_drops(read_contributions(spark, root, LEVELS), points)
        before = standing_alerts(alert_changes(spark, root).filter(F.col("_batch_id") < batch_id))
        both = now.alias("now").join(before.alias("before"), ["account_id", "billing_period"], "full_outer")
        change = (F.when(F.col("before.level").isNull(), "raised").when(F.col("now.level").isNull(), "withdrawn")
                  .when(~F.struct("now.level", "now.previous_period", "now.previous_level").eqNullSafe(
                      F.struct("before.level", "before.previous_period", "before.previous_level")), "changed"))
        changes = both.select("account_id", "billing_period", *[F.coalesce(f"now.{v}", f"before.{v}").alias(v) for v in VALUES],
                              change.alias("change"), F.lit(batch_id).cast("bigint").alias("_batch_id"))
        (changes.filter("change IS NOT NULL").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("_batch_id").parquet(f"{root}/{CHANGES}"))
    return after_batch


def watch_coverage(spark: SparkSession, source: str, root: str, points: float = 10,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Read all billing files that have arrived and return the standing alerts.

    State and progress stay under ``root``: the next call goes on from there.
    """
    query = start_billing_stream(spark, source, root, f"{root}/_checkpoint", validate=False,
                                 contributions={LEVELS: spend_contribution}, after_batch=_hand_over(root, points),
                                 max_files_per_trigger=max_files_per_trigger)
    run_to_completion(query)
    return standing_alerts(alert_changes(spark, root)).select(
        "account_id", F.col("billing_period").cast("timestamp_ntz").alias("billing_period"), "level",
        F.col("previous_period").cast("timestamp_ntz").alias("previous_period"), "previous_level")
