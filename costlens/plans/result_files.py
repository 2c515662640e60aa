"""Coverage results as CSV files whose rows stand in report order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.operators.ordering import with_position

#: A NULL is written apart from an empty text, and texts keep spaces, quotes and line breaks.
CSV_OPTIONS = {"header": True, "nullValue": "\\N", "escape": '"', "ignoreLeadingWhiteSpace": False,
               "ignoreTrailingWhiteSpace": False}
SAVINGS_PLAN_RESULT = "SavingsPlan"
COLUMNS = ["position", "region", "account_id", "covered", "od", "coverage_pct", "od_cost"]


def coverage_results(sp_coverage: DataFrame, ri_coverage: DataFrame) -> DataFrame:
    """Both coverage results in one layout, numbered within each ``result``.

    Savings Plan rows go by account; reserved rows by on-demand hours, then
    region from the last to the first, then account.
    """
    plans = sp_coverage.select(
        F.lit(SAVINGS_PLAN_RESULT).alias("result"), F.lit(None).cast("string").alias("region"), "account_id",
        F.col("covered_spend").cast("double").alias("covered"), F.col("od_spend").cast("double").alias("od"),
        "coverage_pct", F.lit(None).cast("bigint").alias("od_cost"))
    reserved = ri_coverage.select(
        F.col("service").alias("result"), "region", "account_id", F.col("covered_hours").alias("covered"),
        F.col("od_hours").alias("od"), "coverage_pct", "od_cost")
    hours = F.when(F.col("result") != SAVINGS_PLAN_RESULT, F.round("od", 6))
    numbered = with_position(plans.unionByName(reserved), [
        F.col("result").asc(), hours.asc_nulls_last(), F.col("region").desc_nulls_first(), F.col("account_id").asc()])
    first = numbered.groupBy("result").agg(F.min("position").alias("_first"))
    return (numbered.join(first, "result")
            .withColumn("position", F.col("position") - F.col("_first") + 1).select("result", *COLUMNS))


def write_results(results: DataFrame, path: str) -> DataFrame:
    """Write one CSV file per result under ``path`` and return all of them read back.

    A result has a row per account and region, so one task can write its file.
    """
    (results.repartition("result").sortWithinPartitions("result", "position")
     .write.partitionBy("result").options(**CSV_OPTIONS).csv(path))
    return (results.sparkSession.read.schema(results.select(*COLUMNS, "result").schema)
            .options(**CSV_OPTIONS, enforceSchema=False, multiLine=True).csv(path).select("result", *COLUMNS))
