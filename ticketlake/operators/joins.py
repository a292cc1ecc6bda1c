"""Joins that tolerate skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ticketlake.functions.columns import all_of, as_column

# Maximum number of a batch's keys to collect and push down as a scan filter.
MAX_PUSHDOWN_KEYS = 2_000


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a per-key summary to ``df`` using null-safe equality on the join keys.

    This replaces a window partitioned by the key, which would sort a hot key in a single task. Adaptive query
    execution (AQE) broadcasts the summary if it is small at runtime, and otherwise splits the skewed partitions.
    AQE can only split a join that reads both sides directly from a shuffle. The null-safe condition ensures
    that, whereas plain equality would reuse the summary's own aggregation stage.
    """
    prefix, existing_names = "_summary_key_", [
        name.lower() for name in (*df.columns, *summary.columns)
    ]
    while any(name.startswith(prefix) for name in existing_names):
        prefix += "_"
    key_aliases = {key: f"{prefix}{index}" for index, key in enumerate(keys)}
    join_condition = all_of(
        [
            as_column(key).eqNullSafe(as_column(alias))
            for key, alias in key_aliases.items()
        ]
    )
    return df.join(summary.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def semi_join(table: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of a large table whose non-null key occurs in a batch.

    Prefiltering the table this way lets a small batch be looked up without shuffling the table.
    """
    has_key = all_of([as_column(key).isNotNull() for key in keys])
    return join_summary(
        table, batch.where(has_key).select(*keys).distinct(), keys, "left_semi"
    )


def semi_join_with_pushdown(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like ``semi_join``, but for streaming micro-batches, which are often too small to justify a full table scan.

    If the batch has few distinct values of the first key, they are pushed down as a filter so the scan can skip
    files and pages that contain none of them. Larger batches use the join alone.
    """
    key_values = [
        value
        for (value,) in batch.select(keys[0])
        .distinct()
        .limit(MAX_PUSHDOWN_KEYS + 1)
        .collect()
    ]
    candidates = (
        table.where(as_column(keys[0]).isin(key_values))
        if len(key_values) <= MAX_PUSHDOWN_KEYS
        else table
    )
    return semi_join(candidates, batch, keys)
