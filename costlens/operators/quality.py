"""Data-quality checks over delivered billing lines.

Every check is an aggregation keyed by delivery (assembly, payer, billing
period) or a row-level rule, so the work is one pass with partial
aggregation; nothing is gathered per delivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions.columns import is_set, parse_iso_utc
from costlens.operators.current import DELIVERY_KEY
from costlens.operators.classify import RI_ARN, SP_ARN
from costlens.sources.tables import LINE_KEY

QUARANTINE_COLUMNS = [
    "identity_line_item_id", "identity_time_interval", "assembly_id", "bill_payer_account_id",
    "bill_billing_period_start_date", "line_item_line_item_type",
]

VALIDATION_COLUMNS = [
    "line_item_usage_account_id", "line_item_usage_start_date", "line_item_usage_end_date",
    SP_ARN, "savings_plan_end_time", RI_ARN, "reservation_end_time",
]


def _bad_time(text: str) -> Column:
    """Non-empty text that is not an ISO-8601 timestamp."""
    c = F.col(text)
    return is_set(c) & parse_iso_utc(c).isNull()


def bad_end_time() -> Column:
    return ((is_set(SP_ARN) & _bad_time("savings_plan_end_time"))
            | (is_set(RI_ARN) & _bad_time("reservation_end_time")))


def rejection_reason() -> Column:
    """The first validation rule a billing line breaks, or NULL."""
    return (F.when(F.col("line_item_usage_account_id").isNull(), F.lit("missing_account"))
            .when(F.col("line_item_usage_end_date") < F.col("line_item_usage_start_date"),
                  F.lit("bad_interval"))
            .when(bad_end_time(), F.lit("bad_end_time")))


def billing_quarantine(current: DataFrame) -> DataFrame:
    """Current lines failing validation, with the first rule they break."""
    return (current.select(*QUARANTINE_COLUMNS, rejection_reason().alias("reason"))
            .filter(F.col("reason").isNotNull()))


# Largest number of compared deliveries turned into literal scan predicates.
INLINE_DELIVERIES = 10000


def _delivery_token() -> Column:
    return F.concat_ws("|", F.col(DELIVERY_KEY[0]), F.col(DELIVERY_KEY[1]).cast("string"),
                       F.col("assembly_id"))


def _delivery_rank(deliveries: DataFrame) -> DataFrame:
    """Rank the deliveries of each payer and period, newest first.

    ``deliveries`` has one row per delivery, so each window partition holds
    the handful of deliveries of one payer and month, never billing lines.
    """
    w = Window.partitionBy(*DELIVERY_KEY).orderBy(F.col("delivered_at").desc(),
                                                  F.col("assembly_id").desc())
    return deliveries.withColumn("_rank", F.row_number().over(w))


def billing_quality_report(billing: DataFrame) -> DataFrame:
    """Per delivery (assembly, payer, billing period): row counts, repeats,
    whether a newer delivery supersedes it, and issue counts over its
    distinct rows.

    One pass: rows are first collapsed to distinct rows with their copy
    count (partial aggregation per task absorbs large groups of copies),
    then rolled up per delivery.  Rows equal on the line key are copies, so
    de-duplicating the key plus the checked columns counts distinct rows
    without shuffling every column.
    """
    keys = ["assembly_id", "bill_payer_account_id", "bill_billing_period_start_date"]
    checked = list(dict.fromkeys(LINE_KEY + keys + [
        "line_item_usage_account_id", "product_servicecode", "line_item_unblended_cost",
        "line_item_usage_start_date"] + VALIDATION_COLUMNS))
    distinct_rows = billing.groupBy(*checked).agg(
        F.count(F.lit(1)).alias("_copies"), F.max("delivered_at").alias("_delivered_at"))
    period = F.col("bill_billing_period_start_date")
    per_delivery = distinct_rows.groupBy(*keys).agg(
        F.max("_delivered_at").alias("delivered_at"),
        F.sum("_copies").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("line_item_usage_account_id").isNull()).alias("null_account"),
        F.count_if(F.col("product_servicecode").isNull()).alias("null_servicecode"),
        F.count_if(F.coalesce(bad_end_time(), F.lit(False))).alias("bad_end_time"),
        F.count_if(F.col("line_item_unblended_cost") < 0).alias("negative_cost"),
        F.count_if(F.col("line_item_usage_start_date") < period).alias("before_period"))
    ranked = _delivery_rank(per_delivery)
    return ranked.select(
        "assembly_id", F.col("bill_payer_account_id").alias("payer_id"),
        period.alias("billing_period"), "delivered_at", "row_count", "distinct_rows",
        (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows"),
        (F.col("_rank") > 1).alias("superseded"), "null_account", "null_servicecode",
        "bad_end_time", "negative_cost", "before_period")


def delivery_restatement_diff(billing: DataFrame) -> DataFrame:
    """What the newest delivery of each payer and billing period changed
    against the delivery before it: lines added, dropped and changed in
    cost, and the cost of both deliveries.

    Deliveries are ranked per (payer, period) on a tiny per-delivery
    aggregate.  The two compared deliveries of every period (two per payer
    and month, checked against ``INLINE_DELIVERIES``) become literal
    predicates that select and tag their rows inside the scan; beyond the
    limit a shuffle join does it.  A single aggregation per line identity
    then compares the two sides.
    """
    deliveries = billing.groupBy(*DELIVERY_KEY, "assembly_id").agg(
        F.max("delivered_at").alias("delivered_at"))
    ranked = _delivery_rank(deliveries).filter(F.col("_rank") <= 2)
    pairs = ranked.groupBy(*DELIVERY_KEY).agg(
        F.max(F.when(F.col("_rank") == 1, F.col("assembly_id"))).alias("new_assembly_id"),
        F.max(F.when(F.col("_rank") == 2, F.col("assembly_id"))).alias("old_assembly_id")).filter(
        F.col("old_assembly_id").isNotNull())
    line = ["identity_line_item_id", "identity_time_interval"]
    rows = billing.select(*DELIVERY_KEY, "assembly_id", *line, "line_item_unblended_cost")
    compared = ranked.select("assembly_id", "_rank", _delivery_token().alias("_token")).limit(
        INLINE_DELIVERIES + 1).collect()
    if len(compared) <= INLINE_DELIVERIES:
        # One or two deliveries per payer and month: an assembly_id IN list
        # pushed into the scan selects their rows, a token list tags sides.
        assemblies = sorted({r["assembly_id"] for r in compared})
        tokens = sorted({r["_token"] for r in compared})
        newest = sorted({r["_token"] for r in compared if r["_rank"] == 1})
        rows = (rows.filter(F.col("assembly_id").isin(assemblies) & _delivery_token().isin(tokens))
                .withColumn("_is_new", _delivery_token().isin(newest)))
    else:
        sides = ranked.select(*DELIVERY_KEY, "assembly_id", (F.col("_rank") == 1).alias("_is_new"))
        rows = rows.join(sides, DELIVERY_KEY + ["assembly_id"], "inner")
    cost = F.col("line_item_unblended_cost")
    is_new = F.col("_is_new")
    per_line = rows.groupBy(*DELIVERY_KEY, *line).agg(
        F.max(is_new.cast("int")).alias("_in_new"),
        F.max((~is_new).cast("int")).alias("_in_old"),
        F.max(F.when(is_new, cost)).alias("_new_cost"),
        F.max(F.when(~is_new, cost)).alias("_old_cost"))
    in_new, in_old = F.col("_in_new") == 1, F.col("_in_old") == 1
    changed = in_new & in_old & ~F.col("_new_cost").eqNullSafe(F.col("_old_cost"))
    stats = per_line.groupBy(*DELIVERY_KEY).agg(
        F.count_if(in_new & ~in_old).alias("lines_added"),
        F.count_if(in_old & ~in_new).alias("lines_dropped"),
        F.count_if(changed).alias("lines_changed"),
        F.sum("_old_cost").alias("cost_old"),
        F.sum("_new_cost").alias("cost_new"))
    return pairs.join(stats, DELIVERY_KEY, "left").select(
        F.col("bill_payer_account_id").alias("payer_id"),
        F.col("bill_billing_period_start_date").alias("billing_period"),
        "new_assembly_id", "old_assembly_id",
        F.coalesce("lines_added", F.lit(0)).cast("bigint").alias("lines_added"),
        F.coalesce("lines_dropped", F.lit(0)).cast("bigint").alias("lines_dropped"),
        F.coalesce("lines_changed", F.lit(0)).cast("bigint").alias("lines_changed"),
        "cost_old", "cost_new")
