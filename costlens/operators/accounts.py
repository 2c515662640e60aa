"""Joins between results and the account list.

The account list is the report's own input (hundreds of ids).  Its ids are
checked against ``INLINE_LIMIT`` and then applied as an ``IN`` predicate
that runs inside the billing scan; a longer list falls back to a semi-join.
Per-account results are small aggregates, so joining them to the list is a
small join that adaptive execution plans at run time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.operators.ordering import with_position

INLINE_LIMIT = 10000


@dataclass
class AccountFilter:
    accounts: DataFrame
    ids: list[str] | None

    def keep(self, df: DataFrame, column: str = "line_item_usage_account_id") -> DataFrame:
        """Rows whose ``column`` is a listed id (exact text)."""
        if self.ids is not None:
            return df.filter(F.col(column).isin(self.ids))
        ids = self.accounts.select(F.col("account_id").alias(column))
        return df.join(ids, column, "left_semi").select(*df.columns)


def account_filter(ids: DataFrame, accounts: DataFrame | None = None,
                   inline_limit: int = INLINE_LIMIT) -> AccountFilter:
    """Filter on the distinct ``account_id`` values of ``ids``; at most
    ``inline_limit`` ids are brought to the Spark driver, longer lists
    are applied as a semi-join."""
    accounts = ids if accounts is None else accounts
    rows = ids.select("account_id").limit(inline_limit + 1).collect()
    if len(rows) > inline_limit:
        return AccountFilter(accounts, None)
    return AccountFilter(accounts, sorted({r["account_id"] for r in rows}))


def name_listed(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """Rows of listed accounts only, with the listed name and ordinal."""
    return rows.join(accounts.select("account_id", "account_name", "account_ordinal"),
                     "account_id", "inner")


def unlisted_accounts(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """Rows whose account is not listed (anti-join)."""
    return rows.join(accounts.select("account_id"), "account_id", "left_anti")


ROSTER_ORDER = ["_rank", "_ordinal", "_seen", "account_id"]


def extend_accounts(accounts: DataFrame, discovered: list[tuple[str, DataFrame]],
                    positioned: bool = True) -> DataFrame:
    """Order-preserving union of listed and discovered accounts.

    ``discovered`` holds (source name, frame) pairs; each frame has
    ``account_id`` and an orderable first-seen key ``seen`` (the same type
    for every source).  Listed accounts come first in list order, then
    accounts of each source not seen before, in first-seen order.  Returns
    position, account_id, account_name, source; with ``positioned=False``
    the order keys ``ROSTER_ORDER`` come instead of the position, for callers
    that fold the roster order into a longer ordering.
    """
    parts = []
    seen_type = None
    for rank, (source, frame) in enumerate(discovered, start=1):
        seen_type = frame.schema["seen"].dataType.simpleString()
        parts.append(frame.filter(F.col("account_id").isNotNull()).groupBy("account_id").agg(
            F.min("seen").alias("_seen")).select(
            "account_id", F.lit("").alias("account_name"), F.lit(rank).alias("_rank"),
            F.lit(None).cast("bigint").alias("_ordinal"), "_seen", F.lit(source).alias("source")))
    listed = accounts.select(
        "account_id", "account_name", F.lit(0).alias("_rank"),
        F.col("account_ordinal").cast("bigint").alias("_ordinal"),
        F.lit(None).cast(seen_type or "bigint").alias("_seen"), F.lit("list").alias("source"))
    union = listed
    for p in parts:
        union = union.unionByName(p)
    best = union.groupBy("account_id").agg(
        F.min(F.struct("_rank", "_ordinal", "_seen", "account_name", "source")).alias("b"))
    flat = best.select("account_id", "b._rank", "b._ordinal", "b._seen", "b.account_name", "b.source")
    if not positioned:
        return flat
    order = [F.col(c).asc() for c in ROSTER_ORDER]
    return with_position(flat, order).select("position", "account_id", "account_name", "source")
