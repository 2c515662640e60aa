"""Account-level views of the saved responses: current hourly commitment,
document order, last-detail-wins and the report roster."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.functions.columns import hourly_from_daily
from costlens.operators.accounts import extend_accounts

DOCUMENT_ORDER = ["generated_at", "page", "response_id", "detail_index"]


def latest_utilization(totals: DataFrame) -> DataFrame:
    """Per (account, period_start): the latest request (requested_at, then
    response_id) and its total commitment."""
    latest = F.max(F.struct("requested_at", "response_id", "total")).alias("_l")
    return (totals.groupBy("account_id", "period_start").agg(latest)
            .select("account_id", F.col("period_start").alias("day"), F.col("_l.total").alias("total")))


def hourly_commitment(accounts: DataFrame, totals: DataFrame, days: list[dt.date]) -> DataFrame:
    """Per listed account and each day in ``days``: the hourly commitment
    from the latest saved utilization response for that day (NULL when
    there is none or it is unusable)."""
    day_literals = F.array(*[F.lit(str(d)).cast("date") for d in days])
    grid = accounts.select("account_id", F.explode(day_literals).alias("day"))
    latest = latest_utilization(totals)
    return grid.join(latest, ["account_id", "day"], "left").select(
        "account_id", "day", hourly_from_daily("total").alias("hourly_commitment"))


def month_starts(first: dt.date, last: dt.date) -> list[dt.date]:
    """First days of the months from ``first``'s month to ``last``."""
    out, d = [], first.replace(day=1)
    while d <= last:
        out.append(d)
        d = (d.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return out


def last_detail(details: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Per key, the values of the last detail in document order, plus the
    document-order key of the key's first detail (``_first``).  NULL
    values of that last detail stay NULL.  Both are struct ``max``/``min``
    aggregates, so no window gathers a key's details."""
    order = [F.col(c) for c in DOCUMENT_ORDER]
    last = F.max(F.struct(*order, *[F.col(v) for v in values])).alias("_last")
    first = F.min(F.struct(*order)).alias("_first")
    agg = details.groupBy(*keys).agg(last, first)
    return agg.select(*keys, *[F.col(f"_last.{v}").alias(v) for v in values], "_first")


def recommendation_roster(accounts: DataFrame, sp_details: DataFrame,
                          types: list[str], positioned: bool = True) -> DataFrame:
    """Listed accounts, then accounts first seen in the Savings Plan details
    of each recommendation type in ``types``, in first-seen order."""
    with_account = sp_details.filter(F.col("account_id").isNotNull())
    discovered = [
        (t.lower(), with_account.filter(F.col("recommendation_type") == t)
         .select("account_id", F.struct(*DOCUMENT_ORDER).alias("seen")))
        for t in types]
    return extend_accounts(accounts, discovered, positioned)
