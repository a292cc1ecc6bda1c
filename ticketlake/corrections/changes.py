"""Diff an edit's before and after JSON row images, ``old_row`` and ``new_row``.

Values are compared as strings, so 5 equals "5", and comparisons are null-safe. An image that is not a JSON
object is treated as empty. The three outputs differ in how they handle a key present in only one image.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    get,
    inline,
    map_contains_key,
    map_keys,
    map_values,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from ticketlake.functions.maps import json_object
from ticketlake.operators.execution import repartition_if_small, with_columns_once
from ticketlake.schema import TICKET_KEY

# Edit statuses. The inconsistent casing matches the values stored in the queue.
PENDING = "PENDING"
APPROVED = "approved"
REJECTED = "rejected"

# The editing UI stores internal metadata in keys with this prefix.
UI_FIELD_PREFIX = "__"
MISSING_TICKET_LABEL = "N/A"


def pending(queue: DataFrame) -> DataFrame:
    """Return the edits awaiting review."""
    return queue.where(col("status") == PENDING)


def with_changes(edits: DataFrame) -> DataFrame:
    """Add ``changes``, the diff of fields present in both images, and take the ticket number from ``old_row``."""
    old, new = col("_old"), col("_new")
    common_fields = F.filter(
        _exclude_ui_fields(_candidate_changed_keys(new, old)),
        lambda field: map_contains_key(old, field),
    )
    changes = _diff_fields(common_fields, lambda field: old[field])
    diff_df = with_columns_once(_with_row_images(edits), changes=changes)
    return diff_df.withColumn(TICKET_KEY, old[TICKET_KEY]).drop("_old", "_new")


def edit_changes(queue: DataFrame) -> DataFrame:
    """Return the audit trail: one row per edit and changed field, regardless of the edit's status."""
    changes = with_changes(queue).select("id", TICKET_KEY, "status", inline("changes"))
    return changes.select("id", "field", TICKET_KEY, "status", "old_value", "new_value")


def pending_changes(queue: DataFrame) -> DataFrame:
    """Return one row per pending field change. An added field's old value defaults to an empty string."""
    old, new = col("_old"), col("_new")
    fields = _exclude_ui_fields(_candidate_changed_keys(new, old))
    changes = _diff_fields(
        fields,
        lambda field: when(map_contains_key(old, field), old[field]).otherwise(""),
    )
    exploded_df = _with_row_images(pending(queue)).select(
        "id", "utilisateur", _display_ticket_number(), inline(changes)
    )
    return exploded_df.select(
        "id", "field", "utilisateur", TICKET_KEY, "old_value", "new_value"
    )


def edit_digest(queue: DataFrame) -> DataFrame:
    """Build the digest for approvers, one row per pending edit. A removed field's new value is null."""
    old, pending_edits = col("_old"), pending(queue)
    changes = _diff_fields(
        sort_array(_candidate_changed_keys(old, col("_new"))), lambda field: old[field]
    )
    return with_columns_once(_with_row_images(pending_edits), changes=changes).select(
        "id",
        "utilisateur",
        _display_ticket_number(),
        size("changes").alias("n_changes"),
        "changes",
        pending_edits.agg(count("*")).scalar().alias("n_pending"),
    )


def _with_row_images(edits: DataFrame) -> DataFrame:
    old, new = (
        coalesce(json_object(image), create_map()) for image in ("old_row", "new_row")
    )
    return with_columns_once(repartition_if_small(edits), _old=old, _new=new)


def _candidate_changed_keys(image: Column, other: Column) -> Column:
    """Return the keys whose values may differ. Most entries match by position, which avoids a map lookup for them."""

    def differs(key: Column, index: Column) -> Column:
        same_value = map_values(image)[index].eqNullSafe(get(map_values(other), index))
        return ~(key.eqNullSafe(get(map_keys(other), index)) & same_value)

    return F.filter(map_keys(image), differs)


def _exclude_ui_fields(keys: Column) -> Column:
    return F.filter(keys, lambda field: ~field.startswith(UI_FIELD_PREFIX))


def _diff_fields(fields: Column, get_old_value: Callable[[Column], Column]) -> Column:
    new = col("_new")
    return transform(
        F.filter(fields, lambda field: ~get_old_value(field).eqNullSafe(new[field])),
        lambda field: struct(
            field.alias("field"),
            get_old_value(field).alias("old_value"),
            new[field].alias("new_value"),
        ),
    )


def _display_ticket_number() -> Column:
    old = col("_old")
    return (
        when(map_contains_key(old, TICKET_KEY), old[TICKET_KEY])
        .otherwise(MISSING_TICKET_LABEL)
        .alias(TICKET_KEY)
    )
