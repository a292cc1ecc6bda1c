"""Row numbering, lag/lead, pagination and top-k for data too large to sort in one task.

A window sorts each group in a single task, and an unpartitioned window sorts the whole table in one. Here
rows are range-partitioned on both the group keys and the sort keys instead, which spreads a skewed group
over as many partitions as it needs. Only the first and last row ID of each partition are collected.
"""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get,
    lead,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    when,
)

from ticketlake.functions.columns import ColumnOrName, as_column, literal_array, quoted
from ticketlake.operators.execution import checkpoint

# Pages that end within this many rows use a per-partition top-k, which avoids a global sort.
SHALLOW_PAGE_ROWS = 10_000


def to_sort_columns(order: Sequence[ColumnOrName]) -> list[Column]:
    """Convert column names to ascending, nulls-last sort expressions, as relational databases sort."""
    return [
        as_column(item).asc_nulls_last() if isinstance(item, str) else item
        for item in order
    ]


def with_row_number(
    rows: DataFrame, order: Sequence[ColumnOrName], name: str = "position"
) -> DataFrame:
    """Add a global row number starting at 1. ``order`` must not have ties."""
    sorted_df, partition_bounds = _sort_into_partitions(rows, order)
    offsets, next_position = {}, 1
    for partition_id, (first, last) in partition_bounds.items():
        offsets[partition_id] = next_position - first
        next_position += last - first + 1
    return sorted_df.withColumn(name, col("_row") + _lookup_by_partition(offsets)).drop(
        "_slice", "_row"
    )


def with_previous(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    **columns: ColumnOrName,
) -> DataFrame:
    """Add ``columns`` as evaluated on the preceding row of the same group, like ``lag``."""
    return _with_adjacent_row(rows, by, order, columns, step=-1)


def with_next(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    **columns: ColumnOrName,
) -> DataFrame:
    """Add ``columns`` as evaluated on the following row of the same group, like ``lead``."""
    return _with_adjacent_row(rows, by, order, columns, step=1)


def top_per_group(
    rows: DataFrame, by: Sequence[str], order: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group with their ``position``. The limit is applied before the shuffle."""
    window = Window.partitionBy(*map(quoted, by)).orderBy(*to_sort_columns(order))
    return rows.withColumn("position", row_number().over(window)).where(
        col("position") <= k
    )


def paginate(
    rows: DataFrame, order: Sequence[ColumnOrName], skip: int = 0, limit: int = 100
) -> DataFrame:
    """Return up to ``limit`` rows after the first ``skip``, each with its global ``position``.

    End ``order`` with a unique column, or consecutive pages may overlap.
    """
    if not order or skip < 0 or limit < 0:
        raise ValueError(
            "A page needs an order, and a skip and a limit that are not negative"
        )
    if skip + limit > SHALLOW_PAGE_ROWS:
        return with_row_number(rows, order).where(
            col("position").between(skip + 1, skip + limit)
        )
    page_df = rows.orderBy(*to_sort_columns(order)).offset(skip).limit(limit)
    page_row_number = row_number().over(Window.orderBy(*to_sort_columns(order)))
    return page_df.withColumn("position", page_row_number.cast("bigint") + skip)


def _sort_into_partitions(
    rows: DataFrame, order: Sequence[ColumnOrName]
) -> tuple[DataFrame, dict[int, tuple[int, int]]]:
    """Range-partition and sort the rows, adding a partition ID (``_slice``) and an increasing row ID (``_row``).

    Also returns the first and last row ID of each non-empty partition. Range boundaries are sampled, so
    the result is checkpointed: all downstream jobs, including retries, must see the same partitions.
    """
    order = to_sort_columns(order)
    id_columns = {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
    sorted_df = checkpoint(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(id_columns)
    )
    partition_bounds = (
        sorted_df.groupBy("_slice").agg(F.min("_row"), F.max("_row")).collect()
    )
    return sorted_df, {
        partition_id: (first, last)
        for partition_id, first, last in sorted(partition_bounds)
    }


def _lookup_by_partition(values: Mapping[int, int]) -> Column:
    """Look up a literal by the row's partition ID, returning null if the partition has no entry."""
    lookup = [
        values.get(partition_id) for partition_id in range(max(values, default=0) + 1)
    ]
    return get(literal_array(lookup, "bigint"), col("_slice"))


def _with_adjacent_row(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    columns: Mapping[str, ColumnOrName],
    step: int,
) -> DataFrame:
    """Compute lag or lead per partition, replicating each boundary row to the adjacent partition."""
    sorted_df, bounds = _sort_into_partitions(rows, [*by, *order])
    boundary_row = _lookup_by_partition(
        {pid: first if step > 0 else last for pid, (first, last) in bounds.items()}
    )
    adjacent_partition = _lookup_by_partition(
        dict(pairwise(sorted(bounds, reverse=step > 0)))
    )
    is_replicated = (col("_row") == boundary_row) & adjacent_partition.isNotNull()
    target_partitions = when(
        is_replicated, array("_slice", adjacent_partition)
    ).otherwise(array("_slice"))
    window = Window.partitionBy("_frame", *map(quoted, by)).orderBy("_row")
    return (
        sorted_df.withColumn("_frame", explode(target_partitions))
        .withColumns(
            {
                name: lead(as_column(column), step).over(window)
                for name, column in columns.items()
            }
        )
        .where("_frame = _slice")
        .drop("_slice", "_row", "_frame")
    )
