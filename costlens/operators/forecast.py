"""Daily demand forecasts with a weekly season."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.operators.filters import USAGE, midnight, sp_eligible

#: Weight of a week against the week after it.
WEEKLY_DECAY = 0.9
#: Share of the forecast that follows the same weekday; the rest follows all days alike.
WEEKDAY_SHARE = 0.3


def demand_forecast(lines: DataFrame, cutoffs: dict[dt.date, bool], days: int = 30) -> DataFrame:
    """On-demand eligible spend of each account on each of the ``days`` from each cutoff.

    The forecast is an exponentially weighted mean of the account's past weeks,
    partly of the same weekday and partly of all days, from its first day with
    usage on.  It learns only from usage that starts before the cutoff.
    ``cutoffs`` says for each whether its days are known already;
    ``actual_spend`` is NULL where they are not.
    """
    daily = (lines.filter((F.col("line_item_line_item_type") == USAGE) & sp_eligible()
                          & F.col("line_item_usage_account_id").isNotNull()
                          & (F.col("line_item_usage_start_date") < midnight(max(cutoffs) + dt.timedelta(days=days))))
             .groupBy(F.col("line_item_usage_account_id").alias("account_id"),
                      F.to_date("line_item_usage_start_date").alias("day"))
             .agg(F.coalesce(F.sum("pricing_public_on_demand_cost"), F.lit(0.0)).alias("spend")))
    dates = F.array(*[F.struct(F.lit(str(c)).cast("date").alias("cutoff"), F.lit(known).alias("known"))
                      for c, known in cutoffs.items()])
    back = F.date_diff("cutoff", "day")  # days before the cutoff, from 1
    week = F.floor((back - 1) / 7)
    weight = F.pow(F.lit(WEEKLY_DECAY), week)
    past = back > 0
    # per account and cutoff: weighted spend by weekday, and what the days from the cutoff on really brought
    summed = (daily.select("*", F.inline(dates))
              .filter(past | (F.col("known") & (back > -days)))
              .groupBy("cutoff", "account_id")
              .agg(F.max(F.when(past, back)).alias("known_days"),
                   *[F.sum(F.when(past & (F.pmod(-back, F.lit(7)) == i), weight * F.col("spend")).otherwise(0.0)).alias(f"d{i}")
                     for i in range(7)],
                   F.map_from_entries(F.collect_list(F.when(~past, F.struct("day", "spend")))).alias("actual"),
                   F.max("known").alias("known"))
              .filter("known_days IS NOT NULL"))
    # weight of all past days of a weekday, the days without lines among them
    weights = [(1 - F.pow(F.lit(WEEKLY_DECAY), F.floor((F.col("known_days") + i) / 7))) / (1 - WEEKLY_DECAY) for i in range(7)]
    by_weekday = F.array(*[F.when(w > 0, F.col(f"d{i}") / w).otherwise(0.0) for i, w in enumerate(weights)])
    level = sum(F.col(f"d{i}") for i in range(7)) / sum(weights)
    forecast = WEEKDAY_SHARE * F.get("weekdays", F.col("ahead") % 7) + (1 - WEEKDAY_SHARE) * F.col("level")
    return (summed.select("*", by_weekday.alias("weekdays"), level.alias("level"),
                          F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("ahead"))
            .withColumn("day", F.date_add("cutoff", F.col("ahead")))
            .select("cutoff", "account_id", "day", F.greatest(forecast, F.lit(0.0)).alias("forecast_spend"),
                    F.when(F.col("known"), F.coalesce(F.try_element_at("actual", F.col("day")), F.lit(0.0)))
                    .alias("actual_spend")))
