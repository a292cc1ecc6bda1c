"""Sessionize events and merge overlapping periods."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit, to_date, when

from ticketlake.functions.dates import time_bucket


def sessionize_buckets(
    events: DataFrame,
    by: Sequence[str],
    time_column: str,
    gap: timedelta,
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Find each group's sessions of events at most ``gap`` apart, without sorting individual events.

    Time buckets are ``gap`` wide, so all events in a bucket belong to the same session and can be partially
    aggregated before the shuffle. Only the buckets are sorted, and their number is bounded by the time range
    regardless of skew. Returns each ``bucket`` with its event count ``n``, ``first_at``, ``last_at``, any
    additional aggregates, and the session ID ``run``, which is the number of the session's first bucket.
    """
    buckets = events.groupBy(*by, time_bucket(time_column, gap).alias("bucket")).agg(
        count("*").alias("n"),
        F.min(time_column).alias("first_at"),
        F.max(time_column).alias("last_at"),
        *aggregates
    )
    window = Window.partitionBy(*by).orderBy("bucket")
    is_same_session = (
        col("first_at") - lag("last_at").over(window) <= lit(gap)
    ).eqNullSafe(True)
    marked_df = buckets.withColumn("run", when(~is_same_session, col("bucket")))
    return marked_df.withColumn("run", F.max("run").over(window))


def merge_periods(periods: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge each group's overlapping ``start`` to ``end`` periods; ``n`` counts the periods merged.

    Periods with the same start are partially aggregated before the shuffle, then those starting on the same
    day are merged. For a skewed group, only the few remaining intervals are processed in a single task.
    """
    distinct_starts = periods.groupBy(*by, "start").agg(
        F.max("end").alias("end"), count("*").alias("n")
    )
    daily_periods = _merge_overlapping(
        distinct_starts.withColumn("_day", to_date("start")), [*by, "_day"]
    )
    return _merge_overlapping(daily_periods, by)


def _merge_overlapping(periods: DataFrame, by: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*by).orderBy("start")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_start = when(
        previous_max_end.isNull() | (col("start") > previous_max_end), col("start")
    )
    labelled_df = periods.withColumn("_opening", merged_start).withColumn(
        "start", F.max("_opening").over(window)
    )
    return labelled_df.groupBy(*by, "start").agg(
        F.max("end").alias("end"), F.sum("n").alias("n")
    )
