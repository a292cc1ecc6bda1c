"""Number series, date spines, zero-filled counts and histograms."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime, time
from math import prod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    map_from_entries,
    struct,
    when,
)

from ticketlake.functions.columns import index_in, literal_array
from ticketlake.functions.dates import (
    UNIT_DURATIONS,
    MONTHS_PER_UNIT,
    interval,
    timestamp_literal,
)
from ticketlake.functions.numeric import width_bucket

ROWS_PER_PARTITION = 5_000_000


def generate_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """Generate a ``generated_number`` column from 1 to ``upper_bound``, inclusive."""
    if upper_bound <= 0:
        raise ValueError("The upper bound of a series must be positive")
    return _partitioned_range(spark, upper_bound).select(
        (col("id") + 1).alias("generated_number")
    )


def date_spine(spark: SparkSession, datepart: str, start: date, end: date) -> DataFrame:
    """Generate one ``date_<datepart>`` row per ``datepart`` from ``start``, excluding the period of ``end``.

    The column is a date if ``start`` is a date and the step is in whole days, otherwise a timestamp.
    """
    step = interval(1, datepart)
    first, last = (
        bound if isinstance(bound, datetime) else datetime.combine(bound, time())
        for bound in (start, end)
    )
    num_periods = _period_number(last, datepart) - _period_number(first, datepart)
    spine_column = timestamp_literal(first) + step * col("id")
    if not isinstance(start, datetime) and datepart not in ("second", "minute", "hour"):
        spine_column = spine_column.cast("date")
    return _partitioned_range(spark, max(num_periods, 0)).select(
        spine_column.alias(f"date_{datepart}")
    )


def zero_filled_counts(
    df: DataFrame,
    by: Sequence[str],
    dimensions: Mapping[str, Sequence],
    weight: Column | None = None,
) -> DataFrame:
    """Count rows, or sum ``weight``, as ``n`` for every group and every combination of dimension values.

    ``dimensions`` maps each column to the values to count. Rows with any other value are not counted, but
    their group still gets a full zero-filled grid. The grid is a literal array exploded after aggregation,
    so no join is needed and each group's size is bounded by the size of the grid.
    """
    sizes = [len(values) for values in dimensions.values()]
    strides = {name: prod(sizes[index + 1 :]) for index, name in enumerate(dimensions)}
    cell_index = sum(
        index_in(name, values) * strides[name] for name, values in dimensions.items()
    )
    measure = count("*") if weight is None else F.sum(weight)
    counts = df.groupBy(*by, coalesce(cell_index, lit(-1)).alias("_cell")).agg(
        measure.alias("n")
    )
    count_maps = counts.groupBy(*by).agg(
        map_from_entries(collect_list(struct("_cell", "n"))).alias("_counts")
    )
    grid_df = count_maps.withColumn("_cell", explode(literal_array(range(prod(sizes)))))
    dimension_cols = [
        literal_array(values)[
            (col("_cell") / strides[name]).cast("int") % len(values)
        ].alias(name)
        for name, values in dimensions.items()
    ]
    return grid_df.select(
        *by, *dimension_cols, coalesce(col("_counts")[col("_cell")], lit(0)).alias("n")
    )


def histogram(
    df: DataFrame,
    column: str,
    low: float,
    high: float,
    num_buckets: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count each group's non-null values in equal-width buckets with ``lower`` and ``upper`` bounds.

    Empty buckets are included. Buckets 0 and ``num_buckets + 1`` hold underflow and overflow values.
    """
    bucket = col("bucket")
    bucketed_df = df.withColumn(
        "bucket", width_bucket(column, low, high, num_buckets)
    ).where(bucket.isNotNull())
    return zero_filled_counts(
        bucketed_df, by, {"bucket": range(num_buckets + 2)}
    ).select(
        *by,
        bucket,
        when(bucket > 0, low + (bucket - 1) * (high - low) / num_buckets).alias(
            "lower"
        ),
        when(bucket <= num_buckets, low + bucket * (high - low) / num_buckets).alias(
            "upper"
        ),
        "n",
    )


def _partitioned_range(spark: SparkSession, num_rows: int) -> DataFrame:
    return spark.range(num_rows, numPartitions=num_rows // ROWS_PER_PARTITION + 1)


def _period_number(timestamp: datetime, datepart: str) -> int:
    """Return the number of complete calendar periods before ``timestamp``. Weeks start on Monday."""
    if datepart in MONTHS_PER_UNIT:
        return (timestamp.year * 12 + timestamp.month - 1) // MONTHS_PER_UNIT[datepart]
    return (timestamp - datetime.min) // UNIT_DURATIONS[datepart]
