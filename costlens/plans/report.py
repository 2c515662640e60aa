"""Publishing the report: eight tables under one dated location.

Each table is written as Parquet (one folder per table) and read back with
its own schema to count what landed.  The location name carries
the window start and as-of dates; publishing again for the same dates
replaces the earlier report.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def report_location(root: str, window_start: dt.date, as_of: dt.date) -> str:
    return f"{root.rstrip('/')}/commitment-report_{window_start.isoformat()}_{as_of.isoformat()}"


def write_table(df: DataFrame, path: str) -> None:
    """Parquet keeps names, types, NULLs and every character of a text."""
    df.write.mode("overwrite").parquet(path)


def read_table(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a published table back with the schema it was written with."""
    return spark.read.schema(like.schema).parquet(path)


def write_report(spark: SparkSession, tables: dict[str, DataFrame], root: str,
                 window_start: dt.date, as_of: dt.date, parallelism: int = 4) -> DataFrame:
    """Write every table and return (sheet, row_count) of what was written.

    The tables are independent small jobs, so up to ``parallelism`` of them
    are submitted at once; the cluster schedules their tasks side by side.
    """
    location = report_location(root, window_start, as_of)

    def publish(item):
        name, df = item
        write_table(df, f"{location}/{name}")
        return name

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        list(pool.map(publish, tables.items()))
    counts = [read_table(spark, f"{location}/{name}", df).select(
        F.lit(name).alias("sheet"), F.count(F.lit(1)).alias("row_count"))
        for name, df in tables.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
