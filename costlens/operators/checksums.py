"""Checksums of table content that do not depend on the order of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.sources.tables import BILLING_COLUMNS


def content_checksum(columns: list[str]) -> Column:
    """Aggregate over rows: 32 hex digits that change with any value, and with how often a row occurs.

    It adds up both halves of each row's hash, so partial sums combine.
    """
    row = F.xxhash64(*columns)
    low, high = row.bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(row, 32)
    return F.lower(F.concat(*[F.lpad(F.hex(F.sum(half)), 16, "0") for half in (low, high)]))


def delivery_fingerprints(billing: DataFrame) -> DataFrame:
    """Rows and content checksum of every delivery, to tell whether two copies of a delivery are the same."""
    return (billing.groupBy(F.col("bill_payer_account_id").alias("payer_id"),
                            F.col("bill_billing_period_start_date").alias("billing_period"), "assembly_id")
            .agg(F.max("delivered_at").alias("delivered_at"), F.count(F.lit(1)).alias("rows_delivered"),
                 content_checksum(BILLING_COLUMNS).alias("checksum")))
