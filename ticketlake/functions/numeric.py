"""Null-safe arithmetic, bucketing, percentages and distances."""

from collections.abc import Sequence
from functools import reduce
from operator import add, sub

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    call_function,
    coalesce,
    cos,
    greatest,
    isnan,
    least,
    lit,
    radians,
    sin,
    sqrt,
    try_divide,
    when,
)

from ticketlake.functions.columns import ColumnOrName, as_column

# The Earth's radius in miles, and the conversion factor from miles to each supported unit.
EARTH_RADIUS_MI = 3961
UNITS_PER_MILE = {"mi": 1.0, "km": 1.60934}


def _coalesce_to_zero(columns: Sequence[ColumnOrName]) -> list[Column]:
    """Replace nulls with a ``bigint`` zero, which also widens 32-bit operands to prevent overflow."""
    zero = lit(0).cast("bigint")
    return [coalesce(as_column(column), zero) for column in columns]


def safe_add(columns: Sequence[ColumnOrName]) -> Column:
    """Sum the columns, treating null as 0."""
    return reduce(add, _coalesce_to_zero(columns))


def safe_subtract(columns: Sequence[ColumnOrName]) -> Column:
    """Subtract the remaining columns from the first, treating null as 0."""
    return reduce(sub, _coalesce_to_zero(columns))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide without truncating, returning null when the denominator is 0."""
    return try_divide(as_column(numerator), as_column(denominator))


def width_bucket(
    value: ColumnOrName, low: float, high: float, num_buckets: int
) -> Column:
    """Return the 1-based equal-width bucket (lower bound inclusive); 0 below range, ``num_buckets + 1`` above."""
    return F.width_bucket(as_column(value), lit(low), lit(high), num_buckets).cast(
        "int"
    )


def percentage(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return a count as a percentage of a total, rounded to one decimal place, or 0 if the total is 0.

    Integer division guarantees half-up rounding, which floating-point arithmetic does not.
    """
    part = as_column(part).cast("bigint")
    total = as_column(total).cast("bigint")
    tenths = call_function("div", 2000 * part + total, 2 * total)
    return when(total == 0, 0.0).otherwise(tenths / 10)


def haversine_distance(
    lat1: ColumnOrName,
    lon1: ColumnOrName,
    lat2: ColumnOrName,
    lon2: ColumnOrName,
    unit: str = "mi",
) -> Column:
    """Return the great-circle distance between two points in degrees; null unless all coordinates are finite."""
    if unit not in UNITS_PER_MILE:
        raise ValueError(f"Unknown unit {unit!r}; use one of {list(UNITS_PER_MILE)}")
    phi1, lambda1, phi2, lambda2 = (
        radians(as_column(angle)) for angle in (lat1, lon1, lat2, lon2)
    )
    haversine = (
        sin((phi2 - phi1) / 2) ** 2
        + cos(phi1) * cos(phi2) * sin((lambda2 - lambda1) / 2) ** 2
    )
    # Clamp to [0, 1]: floating-point error can push the value just outside it, where the arc is undefined.
    arc = 2 * asin(sqrt(least(greatest(haversine, lit(0.0)), lit(1.0))))
    return when(
        haversine.isNotNull() & ~isnan(haversine),
        arc * EARTH_RADIUS_MI * UNITS_PER_MILE[unit],
    )
