"""Savings Plan coverage as it was known on past report dates, beside what billing says now."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.functions.columns import ratio_pct, split_spend
from costlens.operators.coverage import SPEND_COLUMNS, eligible_spend_lines
from costlens.operators.current import DELIVERY_KEY
from costlens.operators.filters import SP_COVERED, closed_window
from costlens.sources.tables import LINE_KEY


def delivery_views(billing: DataFrame, dates: list[dt.date]) -> DataFrame:
    """The delivery that counts per payer, period and date: ``published`` (newest before the date) and ``restated``."""
    delivery = F.struct("delivered_at", "assembly_id")
    dated = billing.select(*DELIVERY_KEY, "assembly_id", "delivered_at").distinct().withColumn(
        "as_of", F.explode(F.array(*[F.lit(str(d)).cast("date") for d in dates])))
    newest = dated.groupBy(*DELIVERY_KEY, "as_of").agg(
        F.max(F.when(F.col("delivered_at") < F.col("as_of").cast("timestamp_ntz"), delivery)).alias("published"),
        F.max(delivery).alias("restated"))
    sides = F.array(*[F.struct(F.lit(s).alias("side"), F.col(s).alias("delivery")) for s in ("published", "restated")])
    return (newest.select(*DELIVERY_KEY, "as_of", F.inline(sides)).filter(F.col("delivery").isNotNull())
            .select(*DELIVERY_KEY, "as_of", "side", F.col("delivery.assembly_id").alias("assembly_id")))


def coverage_restatement(billing: DataFrame, keep_listed, dates: list[dt.date], days: int) -> DataFrame:
    """Covered and on-demand spend per report date and account, as published then and as restated since.

    Lines are reduced to daily sums per delivery once; the report dates and
    both sides share those sums.  ``keep_listed`` restricts lines to accounts.
    """
    window = dt.timedelta(days=days)
    lines = keep_listed(billing.select(*dict.fromkeys(LINE_KEY + DELIVERY_KEY + SPEND_COLUMNS)))
    lines = eligible_spend_lines(closed_window(lines, min(dates) - window, max(dates))).distinct()
    end, cost = F.col("line_item_usage_end_date"), F.col("pricing_public_on_demand_cost")
    daily = lines.groupBy(
        *DELIVERY_KEY, "assembly_id", F.col("line_item_usage_account_id").alias("account_id"),
        F.col("product_servicecode").alias("service"), F.to_date(end).alias("day"),
        (end == F.to_date(end).cast("timestamp_ntz")).alias("_midnight")).agg(
        F.sum(F.when(F.col("line_item_line_item_type") == SP_COVERED, cost)).alias("_covered"),
        F.sum(cost).alias("_eligible"))
    views = delivery_views(billing, dates).alias("v")
    same = [F.col(f"d.{c}").eqNullSafe(F.col(f"v.{c}")) for c in [*DELIVERY_KEY, "assembly_id"]]
    # the last moment of a window is the midnight that starts its report date
    inside = (F.col("day") >= F.date_sub("as_of", days)) & (
        (F.col("day") < F.col("as_of")) | ((F.col("day") == F.col("as_of")) & F.col("_midnight")))
    covered, od = split_spend("_eligible", "_covered")
    per_day = (daily.alias("d").join(views, same).filter(inside)
               .groupBy("as_of", "side", "account_id", "service", "day")
               .agg(F.sum("_covered").alias("_covered"), F.sum("_eligible").alias("_eligible"))
               .select("as_of", "side", "account_id", covered.alias("covered"), od.alias("od")))
    sums = [F.sum(F.when(F.col("side") == s, F.col(c))).alias(f"{s}_{c}")
            for s in ("published", "restated") for c in ("covered", "od")]
    out = per_day.groupBy("as_of", "account_id").agg(*sums)
    return out.select("as_of", "account_id", *[c for s in ("published", "restated") for c in (
        F.col(f"{s}_covered"), F.col(f"{s}_od"),
        ratio_pct(f"{s}_covered", F.col(f"{s}_covered") + F.col(f"{s}_od")).alias(f"{s}_pct"))])
