"""Deduplicate rows by key and upsert batches of updates into a table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, lit, max_by, row_number, struct, when
from pyspark.sql.types import StructType

from ticketlake.functions.columns import ColumnOrName, all_of, as_column, quoted
from ticketlake.operators.joins import semi_join
from ticketlake.operators.ordering import to_sort_columns


def deduplicate(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the first row of each group in the given order. Null keys form a group, and nulls never exclude a row.

    Spark limits each group to one row before the shuffle, so a hot key shuffles only one row per input partition.
    """
    window = Window.partitionBy(*map(quoted, partition_by)).orderBy(
        *to_sort_columns(order_by)
    )
    return (
        df.withColumn("_place", row_number().over(window))
        .where("_place = 1")
        .drop("_place")
    )


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Rows with a null key are dropped.

    If ``count_as`` is set, add a column of that name with the number of input rows for the key.
    """
    valid_df = df.where(all_of([as_column(key).isNotNull() for key in keys]))
    if count_as is None:
        return deduplicate(
            valid_df, keys, [as_column(name).desc_nulls_last() for name in order_by]
        )
    latest = max_by(struct("*"), struct(*map(quoted, order_by))).alias("_latest")
    grouped = valid_df.groupBy(*map(quoted, keys)).agg(
        latest, count("*").alias(count_as)
    )
    return grouped.select("_latest.*", count_as)


def conform_to_schema(
    df: DataFrame, schema: StructType, defaults: Mapping[str, Column] | None = None
) -> DataFrame:
    """Select exactly the columns of ``schema``, filling missing ones with their default or null."""
    input_columns, null = set(df.columns), lit(None)
    missing_columns = {
        field.name: (defaults or {})
        .get(field.name, null)
        .cast(field.dataType.simpleString())
        for field in schema
        if field.name not in input_columns
    }
    return df.withColumns(missing_columns).select(*map(quoted, schema.names))


def get_upserted_rows(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    defaults: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return the rows that ``upsert`` inserts or updates, with all of the target's columns."""
    update_columns = set(updates.columns)
    preserved_columns = [name for name in target.columns if name not in update_columns]
    if not preserved_columns:
        return conform_to_schema(updates, target.schema)
    existing_rows = semi_join(target, updates, keys).select(
        *keys, *map(quoted, preserved_columns), lit(True).alias("_stored")
    )
    insert_defaults = {
        name: when(col("_stored"), as_column(name)).otherwise(default)
        for name, default in (defaults or {}).items()
        if name in preserved_columns
    }
    return conform_to_schema(
        updates.join(existing_rows, list(keys), "left").withColumns(insert_defaults),
        target.schema,
    )


def upsert(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    defaults: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Merge ``updates``, which must have one row per key, into the target.

    Matched rows take every supplied value, including nulls, and keep their other columns. Inserted rows get
    ``defaults``, or null, in the columns that were not supplied.
    """
    return _get_unmatched_target_rows(target, updates, keys).unionByName(
        get_upserted_rows(target, updates, keys, defaults)
    )


def replace_by_key(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    defaults: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Like ``upsert``, but fully replace matched rows: columns missing from ``updates`` are reset to their defaults."""
    return _get_unmatched_target_rows(target, updates, keys).unionByName(
        conform_to_schema(updates, target.schema, defaults)
    )


def _get_unmatched_target_rows(
    target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return target.join(updates.select(*keys), list(keys), "left_anti").select(
        *map(quoted, target.columns)
    )
