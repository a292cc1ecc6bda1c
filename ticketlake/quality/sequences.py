"""Checks that compare adjacent rows. They run in parallel even with a skewed group or no grouping keys."""

import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lag,
    lit,
    shiftright,
    struct,
)
from pyspark.sql.types import DateType, IntegralType

from ticketlake.functions import dates
from ticketlake.functions.columns import as_column, quoted
from ticketlake.operators.joins import join_summary
from ticketlake.operators.ordering import with_next, with_previous

# Required comparison between a range's upper bound and the next range's lower bound.
GAP_RULES = {
    "allowed": operator.le,
    "not_allowed": operator.eq,
    "required": operator.lt,
}

# Integers are compared in buckets of 2 ** BUCKET_BITS consecutive values.
BUCKET_BITS = 16


def check_sequential_values(
    rows: DataFrame,
    column: str,
    interval: int = 1,
    datepart: str | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return values that do not equal ``previous_value`` plus ``interval`` (in ``datepart`` units, if given).

    The first value in each group passes and nulls are ignored. Duplicates fail because their previous value
    is the same value; they are reported once, with their count in ``n_rows``.
    """
    value = as_column(column)
    step = lit(interval) if datepart is None else dates.interval(interval, datepart)
    values_df = rows.where(value.isNotNull()).select(*map(quoted, by), value)
    counts = values_df.groupBy(*map(quoted, by), value).agg(count("*").alias("_n"))
    gap_result = struct(
        col("_previous"), (value != col("_previous") + step).cast("bigint")
    )
    duplicate_result = struct(value.alias("_previous"), col("_n") - 1)
    results = inline(array(gap_result, duplicate_result)).alias(
        "previous_value", "n_rows"
    )
    value_type = values_df.schema[-1].dataType
    if isinstance(value_type, DateType):
        # Distinct dates per group have low cardinality, so a regular window is safe.
        lag_df = counts.withColumn(
            "_previous",
            lag(value).over(Window.partitionBy(*map(quoted, by)).orderBy(value)),
        )
    elif isinstance(value_type, IntegralType):
        lag_df = _find_gap_candidates(values_df, counts, by, value, step)
    else:
        lag_df = with_previous(counts, by, [column], _previous=column)
    return lag_df.select(*map(quoted, by), value, results).where("n_rows > 0")


def check_exclusive_ranges(
    rows: DataFrame,
    lower: str,
    upper: str,
    by: Sequence[str] = (),
    gaps: str = "allowed",
    zero_length_range_allowed: bool = False,
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Return rows whose range is invalid, overlaps the next range or violates the gap rule.

    ``valid_range`` and ``clear_of_next`` show which condition failed, and ``next_start`` is the next range's
    lower bound. ``gaps`` between consecutive ranges are ``allowed``, ``not_allowed`` or ``required``. A null
    bound fails every comparison that uses it.
    """
    if gaps not in GAP_RULES:
        raise ValueError(f"Unknown gap rule {gaps!r}; use one of {list(GAP_RULES)}")
    start, end = as_column(lower), as_column(upper)
    is_valid = start <= end if zero_length_range_allowed else start < end
    meets_gap_rule = col("_has_next").isNull() | GAP_RULES[gaps](end, col("next_start"))
    lead_df = with_next(
        rows, by, [lower, upper, *tie_breakers], next_start=lower, _has_next=lit(True)
    )
    flagged_df = lead_df.withColumns(
        {
            "valid_range": is_valid.eqNullSafe(True),
            "clear_of_next": meets_gap_rule.eqNullSafe(True),
        }
    )
    return flagged_df.where("NOT (valid_range AND clear_of_next)").drop("_has_next")


def _find_gap_candidates(
    values_df: DataFrame,
    counts: DataFrame,
    by: Sequence[str],
    value: Column,
    step: Column,
) -> DataFrame:
    """Return the rows of ``counts`` that may be gaps or duplicates, with their ``_previous`` value.

    Values are compared within their bucket, and those that pass are filtered out early. Each bucket's first
    value is paired with the previous bucket's maximum, joined from a summary table with one row per bucket.
    """
    keys = [*by, "_bucket"]
    bucket = shiftright(value.cast("bigint"), BUCKET_BITS)
    bucket_window = Window.partitionBy(*map(quoted, keys)).orderBy(value)
    lag_df = counts.withColumn("_bucket", bucket).withColumn(
        "_previous", lag(value).over(bucket_window)
    )
    candidates = lag_df.where(
        (col("_n") > 1) | ~value.eqNullSafe(col("_previous") + step)
    )
    bucket_max_df = (
        values_df.withColumn("_bucket", bucket)
        .groupBy(*map(quoted, keys))
        .agg(F.max(value).alias("_last"))
    )
    joined_df = join_summary(
        candidates,
        with_previous(bucket_max_df, by, ["_bucket"], _carried="_last"),
        keys,
    )
    return joined_df.withColumn("_previous", coalesce("_previous", "_carried"))
