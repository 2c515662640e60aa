"""Cost and usage restricted by dimension values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.operators.filters import dimension_filter, usage_start_in

COST_COLUMNS = ["line_item_usage_account_id", "product_servicecode", "line_item_usage_start_date",
                "line_item_unblended_cost", "line_item_usage_amount"]


def dimension_filtered_cost(lines: DataFrame, accounts: list[str] | None, services: list[str],
                            start: dt.date, end: dt.date) -> DataFrame:
    """Monthly cost, usage and line count per (account, service) for lines
    whose account and service code are among the given values (exact text;
    NULL never matches) and whose usage starts in ``[start, end)``.
    ``accounts=None`` leaves the account dimension open (for callers that
    restricted accounts already)."""
    dims = {"product_servicecode": services}
    if accounts is not None:
        dims["line_item_usage_account_id"] = accounts
    scoped = dimension_filter(usage_start_in(lines, start, end), dims)
    return scoped.groupBy(
        F.col("line_item_usage_account_id").alias("account_id"),
        F.col("product_servicecode").alias("service"),
        F.trunc(F.to_date("line_item_usage_start_date"), "month").alias("month"),
    ).agg(F.sum("line_item_unblended_cost").alias("unblended_cost"),
          F.sum("line_item_usage_amount").alias("usage_amount"),
          F.count(F.lit(1)).alias("line_count"))
