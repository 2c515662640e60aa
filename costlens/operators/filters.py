"""Row filters over billing lines (date windows, eligibility, line types)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.functions.columns import contains_any

# Line item types.
USAGE = "Usage"
SP_COVERED = "SavingsPlanCoveredUsage"
SP_FEE = "SavingsPlanRecurringFee"
RI_FEE = "RIFee"
RI_DISCOUNTED = "DiscountedUsage"
FEE_TYPES = [RI_FEE, SP_FEE]

# Description phrases that mark reserved-instance hours: the first marks
# hours a reservation covered, the other two on-demand instance hours.
RI_APPLIED_PHRASE = "reserved instance applied"
OD_HOUR_PHRASES = ["instance hour (or partial hour)", "running"]

# Product-code patterns of the two reserved-instance services in the report.
ELASTICACHE_PATTERN = "AmazonElastiCache"
RDS_PATTERN = "RDS"
RI_SERVICE_PATTERNS = [ELASTICACHE_PATTERN, RDS_PATTERN]


def midnight(day: dt.date | str) -> Column:
    """A date as the timestamp_ntz of its midnight."""
    return F.lit(str(day)).cast("date").cast("timestamp_ntz")


def days_before(as_of: dt.date | str, days: int) -> dt.date:
    day = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    return day - dt.timedelta(days=days)


def sp_eligible() -> Column:
    """Savings Plan eligible compute: EC2 instance usage ('Box'), Fargate on
    ECS, neither Spot, or any Lambda line.  Case-sensitive."""
    code = F.col("product_servicecode")
    utype = F.col("line_item_usage_type")
    not_spot = ~utype.contains("Spot")
    return (((code == "AmazonEC2") & utype.contains("Box") & not_spot)
            | ((code == "AmazonECS") & utype.contains("Fargate") & not_spot)
            | (code == "AWSLambda"))


def trailing_window(df: DataFrame, window_start: dt.date) -> DataFrame:
    """Usage end on or after midnight of ``window_start``; no upper bound."""
    return df.filter(F.col("line_item_usage_end_date") >= midnight(window_start))


def closed_window(df: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Usage end between two midnights, both included."""
    return df.filter(F.col("line_item_usage_end_date").between(midnight(start), midnight(end)))


def usage_start_in(df: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Usage start in ``[start, end)`` midnights."""
    s = F.col("line_item_usage_start_date")
    return df.filter((s >= midnight(start)) & (s < midnight(end)))


def service_like(pattern: str) -> Column:
    """Product code contains the pattern."""
    return F.col("line_item_product_code").contains(pattern)


def ri_applied() -> Column:
    return F.col("line_item_line_item_description").contains(RI_APPLIED_PHRASE)


def od_instance_hour() -> Column:
    return contains_any("line_item_line_item_description", OD_HOUR_PHRASES)


def dimension_filter(df: DataFrame, dimensions: dict[str, list[str]]) -> DataFrame:
    """AND of "column is one of these values" over several dimensions."""
    cond = F.lit(True)
    for column, values in dimensions.items():
        cond = cond & F.col(column).isin(list(values))
    return df.filter(cond)
