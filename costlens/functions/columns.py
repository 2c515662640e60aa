"""Column expressions used across the operators.

All helpers return Spark Columns built from built-in functions, so they stay
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_set(c: Column | str) -> Column:
    """True when a text field holds a value: neither NULL nor ''."""
    c = col_(c)
    return c.isNotNull() & (c != F.lit(""))


def round_half_away(c: Column | str) -> Column:
    """Round to a whole number, halves away from zero, as bigint.

    ``round`` uses HALF_UP (away from zero); a plain cast would truncate.
    """
    return F.round(col_(c), 0).cast("bigint")


def coverage_pct(covered: Column | str, od: Column | str) -> Column:
    """Whole-number share of covered in covered + on-demand.

    The first rule that applies: 0 when nothing is covered, 100 when nothing
    is on demand, NULL when the two cancel out (credits), otherwise the
    rounded percentage.  Inputs are the unrounded sums.
    """
    covered, od = col_(covered), col_(od)
    total = covered + od
    return (F.when(covered == 0, F.lit(0).cast("bigint"))
            .when(od == 0, F.lit(100).cast("bigint"))
            .when(total == 0, F.lit(None).cast("bigint"))
            .otherwise(round_half_away(F.lit(100.0) * covered / total)))


def split_spend(total: Column | str, covered: Column | str) -> tuple[Column, Column]:
    """(covered, on-demand) of one day's spend: covered spend that is NULL
    or nets negative counts as 0, and on-demand is the rest of the total."""
    covered, total = col_(covered), col_(total)
    clamped = F.when(covered > 0, covered).otherwise(F.lit(0.0))
    return clamped, total - clamped


def ratio_pct(part: Column | str, whole: Column | str) -> Column:
    """100 * part / whole as a double, NULL when whole is 0 or NULL."""
    part, whole = col_(part), col_(whole)
    return F.when(whole != 0, F.lit(100.0) * part / whole)


def hourly_from_daily(daily_total: Column | str) -> Column:
    """Daily commitment to an hourly one, to the cent, halves rounded up."""
    return F.floor(col_(daily_total) / 24 * 100 + 0.5) / 100


# Dates, and date-times with an optional zone, as ISO-8601 writes them.
ISO_8601 = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$"


def parse_iso_utc(c: Column | str) -> Column:
    """Parse ISO-8601 text (``Z`` or ``+hh:mm`` offsets) to a UTC wall-clock
    ``timestamp_ntz``; '' and unparseable text give NULL.

    The zone-aware parse turns the text into an instant; rendering it as a
    wall-clock time and converting from the session zone to UTC gives the
    same result whatever the session zone is (text without a zone is read
    in the session zone).
    """
    c = col_(c)
    parsed = F.when(F.trim(c).rlike(ISO_8601), F.trim(c)).try_cast("timestamp")
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), parsed.cast("timestamp_ntz"))


def contains_any(c: Column | str, needles: list[str]) -> Column:
    """Case-sensitive substring test against several literals."""
    c = col_(c)
    out = None
    for n in needles:
        term = c.contains(n)
        out = term if out is None else (out | term)
    return out
