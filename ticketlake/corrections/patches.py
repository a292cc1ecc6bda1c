"""Validate edits against the ticket table and apply them.

An edit's ``patch`` maps each changed ticket column to its new value as a string. A column that
is absent from the map is left unchanged, and one that maps to null is set to null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    length,
    lit,
    map_contains_key,
    map_filter,
    map_from_arrays,
    map_from_entries,
    map_keys,
    max_by,
    size,
    struct,
    when,
)

from ticketlake.corrections.changes import with_changes
from ticketlake.functions.columns import literal_array, literal_map
from ticketlake.functions.parsing import parse_timestamp
from ticketlake.operators.execution import checkpoint
from ticketlake.operators.joins import semi_join
from ticketlake.schema import (
    INTEGER_COLUMNS,
    TEXT_LIMITS,
    TICKET_COLUMNS,
    TICKET_KEY,
    TIMESTAMP_COLUMNS,
)
from ticketlake.sources.stored import StoredTable


def with_patch(edits: DataFrame, columns: Sequence[str] = TICKET_COLUMNS) -> DataFrame:
    """Add ``n_changes``, a ``patch`` limited to ``columns``, and ``bad_column``, the first invalid column.

    A new value is invalid if it cannot be cast to the column's type or exceeds its length limit. Null is always valid.
    """

    def is_invalid(field: Column, value: Column) -> Column:
        return value.isNotNull() & (
            when(field.isin(*INTEGER_COLUMNS), value.try_cast("int").isNull())
            .when(field.isin(*TIMESTAMP_COLUMNS), parse_timestamp(value).isNull())
            .otherwise(length(value) > literal_map(TEXT_LIMITS)[field])
        )

    new_values = map_from_arrays("changes.field", "changes.new_value")
    patch = map_filter(
        new_values, lambda field, _: array_contains(literal_array(columns), field)
    )
    parsed_edits = (
        with_changes(edits)
        .withColumns({"n_changes": size("changes"), "patch": patch})
        .drop("changes")
    )
    return parsed_edits.withColumn(
        "bad_column", get(map_keys(map_filter("patch", is_invalid)), 0)
    )


def validate_edits(edits: DataFrame, tickets: DataFrame, id_column: str) -> DataFrame:
    """Apply ``with_patch``, drop the row images, and flag unavailable new ticket numbers in ``bad_column``.

    A number is available if it is not null, not used by an existing ticket and not requested by another edit.
    """
    parsed_edits = checkpoint(with_patch(edits).drop("old_row", "new_row"))
    requested_keys = parsed_edits.select(
        id_column, col("patch")[TICKET_KEY].alias(TICKET_KEY)
    ).dropna()
    distinct_keys = requested_keys.groupBy(TICKET_KEY).agg(
        F.min(id_column).alias(id_column), (count("*") == 1).alias("is_free")
    )
    key_availability = distinct_keys.join(
        semi_join(tickets, requested_keys, [TICKET_KEY]), TICKET_KEY, "left_anti"
    ).drop(TICKET_KEY)
    is_key_unavailable = map_contains_key("patch", TICKET_KEY) & ~col(
        "is_free"
    ).eqNullSafe(True)
    bad_column = coalesce("bad_column", when(is_key_unavailable, TICKET_KEY))
    return (
        parsed_edits.join(key_availability, id_column, "left")
        .withColumn("bad_column", bad_column)
        .drop("is_free")
    )


def merge_patches(edits: DataFrame, id_column: str) -> DataFrame:
    """Merge edits into one patch per ticket, taking each field's value from the edit with the highest id."""
    field_updates = edits.select(
        TICKET_KEY, id_column, explode("patch").alias("field", "value")
    )
    latest_values = field_updates.groupBy(TICKET_KEY, "field").agg(
        max_by("value", id_column).alias("value")
    )
    # Deduplicating first bounds collect_list to one entry per column, however many edits a ticket has.
    patch = map_from_entries(collect_list(struct("field", "value")))
    return latest_values.groupBy(TICKET_KEY).agg(patch.alias("patch"))


def apply_patch(df: DataFrame, columns: Sequence[str] = TICKET_COLUMNS) -> DataFrame:
    """Apply each ticket row's ``patch``, if it has one. Old values are not checked."""
    column_types = dict(df.dtypes)
    new_values = {
        name: expr(
            f"if(map_contains_key(patch, '{name}'), cast(patch['{name}'] AS {column_types[name]}), {name})"
        )
        for name in columns
    }
    return df.withColumns(new_values).drop("patch")


def apply_edits(
    tickets: DataFrame,
    edits: DataFrame,
    id_column: str,
    columns: Sequence[str] = TICKET_COLUMNS,
) -> DataFrame:
    """Return all tickets with the given valid edits applied. Edits with no matching ticket are ignored."""
    return apply_patch(
        tickets.join(merge_patches(edits, id_column), TICKET_KEY, "left"), columns
    )


def upsert_patches(
    table: StoredTable,
    originals: DataFrame,
    patches: DataFrame,
    label: str,
    keys_to_delete: DataFrame | None = None,
) -> None:
    """Upsert only the patched tickets, deleting the old keys of renumbered tickets in the same write.

    ``keys_to_delete`` lists additional ticket numbers to delete.
    """
    is_removed = col("is_removed")
    is_renumbered = map_contains_key("patch", TICKET_KEY)
    # A renumbered ticket produces two rows: the patched row and a tombstone for its old key.
    delete_flags = when(is_renumbered, lit([False, True])).otherwise(lit([False]))
    flagged_df = originals.join(patches, TICKET_KEY).withColumn(
        "is_removed", explode(delete_flags)
    )
    upsert_df = apply_patch(
        flagged_df.withColumn("patch", when(~is_removed, col("patch")))
    )
    if keys_to_delete is not None:
        upsert_df = upsert_df.unionByName(
            keys_to_delete.withColumn("is_removed", lit(True)), allowMissingColumns=True
        )
    table.upsert(upsert_df, label, deleted=is_removed)
