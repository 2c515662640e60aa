"""Distributed row numbering for ordered report tables.

A global ``row_number()`` with no ``PARTITION BY`` moves every row into one
task.  ``with_position`` numbers rows in a total order without that: rows
are range-partitioned on the order keys, sorted inside each range and
written to the shared work folder with their range and place in it.  Every
later step reads that one split, so the row counts of the ranges before a
row, added to its place, give its position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.session import stored

# monotonically_increasing_id puts the partition index above bit 33.
_RANGE_SHIFT = 33


def with_position(df: DataFrame, order: list[Column], name: str = "position",
                  partitions: int | None = None) -> DataFrame:
    """Add a 1-based bigint ``name`` numbering rows by ``order``.

    ``order`` should break every tie that matters; rows equal on all order
    keys receive consecutive positions in an unspecified order.
    """
    if partitions is None:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(df.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
                    .withColumn("_id", F.monotonically_increasing_id()), "positions")
    numbered = ranged.withColumns({
        "_range": F.shiftright("_id", _RANGE_SHIFT),
        "_local": F.col("_id").bitwiseAND(F.lit((1 << _RANGE_SHIFT) - 1))})
    # one row per range, at most as many as partitions
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = numbered.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).select(
        "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (numbered.join(F.broadcast(offsets), "_range")
            .withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("bigint"))
            .drop("_id", "_range", "_local", "_offset"))
