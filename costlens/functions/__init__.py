"""Column-level helpers shared by the operators."""

from costlens.functions.columns import (
    contains_any,
    coverage_pct,
    hourly_from_daily,
    is_set,
    parse_iso_utc,
    ratio_pct,
    round_half_away,
    split_spend,
)

__all__ = [
    "contains_any",
    "coverage_pct",
    "hourly_from_daily",
    "is_set",
    "parse_iso_utc",
    "ratio_pct",
    "round_half_away",
    "split_spend",
]
