"""The current view of billing lines.

Each payer and billing period is delivered several times (an early
mid-month snapshot, then a final one); the newest delivery supersedes the
older ones and files are sometimes redelivered.  "Current lines" are the
distinct rows of each (payer, billing period)'s newest delivery.

Plan shape: the newest delivery per (payer, period) is a tiny aggregate of
four columns (partial aggregation map-side, one row per payer and month).
When it fits ``INLINE_LIMIT`` rows it becomes an ``assembly_id IN (...)``
predicate that Parquet pushes into the scan, so superseded deliveries are
skipped row group by row group and no join is needed; beyond the limit a
shuffle semi-join is used instead.  The final ``distinct`` is partially
aggregated per task, so even a huge group of repeated rows collapses before
it is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.sources.tables import BILLING_COLUMNS, LINE_KEY

DELIVERY_KEY = ["bill_payer_account_id", "bill_billing_period_start_date"]

# Largest number of deliveries turned into a literal scan predicate.
INLINE_LIMIT = 5000


def newest_deliveries(billing: DataFrame) -> DataFrame:
    """One row per (payer, billing period): the assembly_id and delivered_at
    of its newest delivery (latest delivered_at, then greatest assembly_id)."""
    newest = F.max(F.struct("delivered_at", "assembly_id")).alias("newest")
    return (billing.groupBy(*DELIVERY_KEY).agg(newest)
            .select(*DELIVERY_KEY, "newest.assembly_id", "newest.delivered_at"))


@dataclass
class CurrentSelector:
    """Keeps only rows of the newest delivery of each payer and period."""

    predicate: object = None
    newest: DataFrame | None = None

    def apply(self, df: DataFrame) -> DataFrame:
        if self.predicate is not None:
            return df.filter(self.predicate)
        keys = self.newest.select(*DELIVERY_KEY, "assembly_id")
        return df.join(keys, DELIVERY_KEY + ["assembly_id"], "left_semi").select(*df.columns)


def _delivery_token() -> "F.Column":
    return F.concat_ws("|", F.col(DELIVERY_KEY[0]), F.col(DELIVERY_KEY[1]).cast("string"),
                       F.col("assembly_id"))


def current_selector(billing: DataFrame, inline_limit: int = INLINE_LIMIT) -> CurrentSelector:
    """Resolve the newest deliveries once; reuse the selector for every
    query over the same billing lines.

    Only a bounded, checked number of delivery tokens (one per payer and
    billing month) reaches the Spark driver.
    """
    newest = newest_deliveries(billing)
    rows = (newest.select("assembly_id", _delivery_token().alias("token"))
            .limit(inline_limit + 1).collect())
    if len(rows) > inline_limit:
        return CurrentSelector(newest=newest)
    if not rows:
        return CurrentSelector(predicate=F.lit(False))
    assemblies = sorted({r["assembly_id"] for r in rows})
    tokens = sorted({r["token"] for r in rows})
    predicate = F.col("assembly_id").isin(assemblies) & _delivery_token().isin(tokens)
    return CurrentSelector(predicate=predicate)


def current_lines(billing: DataFrame, columns: list[str] | None = None,
                  selector: CurrentSelector | None = None, repeats: bool = False) -> DataFrame:
    """Distinct rows of the newest deliveries.

    With ``columns`` only those columns (plus the line key) are kept; rows
    equal on the line key are copies, so de-duplicating the projection gives
    exactly the projection of the distinct full rows while shuffling only
    the needed columns.  ``repeats`` leaves copies in and saves that shuffle,
    for results that copies cannot change (sets, least and greatest values).
    """
    selector = selector or current_selector(billing)
    if columns is None:
        keep = BILLING_COLUMNS
    else:
        keep = list(dict.fromkeys(LINE_KEY + DELIVERY_KEY + list(columns)))
    newest = selector.apply(billing.select(*keep))
    return newest if repeats else newest.distinct()


def billing_current_view(billing: DataFrame, selector: CurrentSelector | None = None) -> DataFrame:
    """Every column of the current lines, one row per distinct row."""
    return current_lines(billing, None, selector)
