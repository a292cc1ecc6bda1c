"""Audit which approved corrections the next upsert would overwrite. A resent ticket replaces the entire row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, when

from ticketlake.corrections.changes import APPROVED, edit_changes
from ticketlake.functions.columns import first_match, index_in
from ticketlake.functions.parsing import parse_timestamp
from ticketlake.ingest.batches import latest_versions
from ticketlake.ingest.cleaning import get_valid_versions
from ticketlake.operators.merge import latest_per_key
from ticketlake.rules import DEFAULT_RULES, Rules
from ticketlake.schema import (
    INTEGER_COLUMNS,
    TICKET_COLUMNS,
    TICKET_KEY,
    TIMESTAMP_COLUMNS,
)

_NON_KEY_COLUMNS = [name for name in TICKET_COLUMNS if name != TICKET_KEY]


def audit_overwrites(
    queue: DataFrame, updates: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the latest approved correction per ticket and field, with the incoming ``arrival`` and the outcome.

    ``fate`` is ``untouched`` if the ticket has no incoming version, ``kept`` if that version has the corrected
    value, ``reverted`` if it has the old value, and ``replaced`` otherwise. Values are compared in their column's type.
    """
    changes = edit_changes(queue.where(col("status") == APPROVED)).where(
        col("field").isin(_NON_KEY_COLUMNS)
    )
    field_values = array(
        *[col(name).cast("string") for name in _NON_KEY_COLUMNS]
    ).alias("cells")
    incoming = latest_versions(get_valid_versions(updates, rules)).select(
        TICKET_KEY, "arrival", field_values
    )
    outcome_conditions = {
        "untouched": col("arrival").isNull(),
        "kept": _incoming_equals("new_value"),
        "reverted": _incoming_equals("old_value"),
    }
    latest_changes = latest_per_key(changes, [TICKET_KEY, "field"], ["id"])
    # Force a sort-merge join: the optimizer sizes an array as one element, so it would broadcast a large feed.
    corrections = latest_changes.join(incoming.hint("merge"), TICKET_KEY, "left")
    outcome = first_match(outcome_conditions, default="replaced").alias("fate")
    return corrections.select(
        TICKET_KEY, "field", "id", "old_value", "new_value", "arrival", outcome
    )


def _incoming_equals(value_column: str) -> Column:
    """Check whether the incoming value equals ``value_column``. A string that fails to parse never matches."""
    raw_value = col(value_column)
    field = col("field")
    int_value = when(raw_value.rlike(r"\A[+-]?[0-9]+\z"), raw_value.try_cast("int"))
    normalized_value = (
        when(field.isin(*INTEGER_COLUMNS), int_value.cast("string"))
        .when(field.isin(*TIMESTAMP_COLUMNS), parse_timestamp(raw_value).cast("string"))
        .otherwise(raw_value)
    )
    incoming_value = col("cells")[index_in(field, _NON_KEY_COLUMNS)]
    return when(raw_value.isNull(), incoming_value.isNull()).otherwise(
        normalized_value == incoming_value
    )
