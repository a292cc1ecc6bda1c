"""Filter, cast and validate incoming ticket rows from any source."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from ticketlake.functions.columns import first_match
from ticketlake.functions.dates import timestamp_literal
from ticketlake.functions.parsing import (
    parse_integer,
    parse_number,
    parse_timestamp,
    whole_minutes,
    yes_no_flag,
)
from ticketlake.functions.tickets import is_closed
from ticketlake.operators.execution import with_columns_once
from ticketlake.operators.merge import conform_to_schema
from ticketlake.rules import DEFAULT_RULES, Rules
from ticketlake.schema import (
    DURATION_COLUMNS,
    INTEGER_COLUMNS,
    TEXT_LIMITS,
    TICKET_KEY,
    TICKET_SCHEMA,
    TIMESTAMP_COLUMNS,
)

# The parser for each non-string column.
COLUMN_PARSERS = (
    dict.fromkeys(TIMESTAMP_COLUMNS, parse_timestamp)
    | dict.fromkeys(INTEGER_COLUMNS, parse_integer)
    | dict.fromkeys(DURATION_COLUMNS, parse_number)
    | {"gtr_respectee": yes_no_flag}
)


def filter_closed_tickets(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep only closed versions. A reopened ticket therefore retains its last closed version in the table."""
    return df.where(is_closed(rules))


def cast_measures(df: DataFrame) -> DataFrame:
    """Parse string columns into timestamps, integers, the SLA compliance flag and fractional durations."""
    columns_to_parse = [
        name
        for name, data_type in df.dtypes
        if name in COLUMN_PARSERS and data_type == "string"
    ]
    return df.withColumns(
        {name: COLUMN_PARSERS[name](name) for name in columns_to_parse}
    )


def with_whole_minutes(df: DataFrame) -> DataFrame:
    """Round any duration columns to integer minutes to match the table schema."""
    return df.withColumns(
        {name: whole_minutes(name) for name in df.columns if name in DURATION_COLUMNS}
    )


def get_closed_versions(updates: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the closed versions with a ticket number from a typed feed, with durations in whole minutes."""
    return with_whole_minutes(
        filter_closed_tickets(updates, rules).where(col(TICKET_KEY).isNotNull())
    )


def with_reject_reason(df: DataFrame) -> DataFrame:
    """Add the rejection ``reason`` (null for valid rows) and the offending ``bad_column``.

    The reason is ``no_key`` for a missing ticket number, or ``too_long`` for text over its column's length limit.
    """
    too_long = {
        name: expr(f"length({name}) > {TEXT_LIMITS[name]}")
        for name in df.columns
        if name in TEXT_LIMITS
    }
    has_key = col(TICKET_KEY).isNotNull()
    # If a filter on this many columns is pushed below a projection, Spark's constraint inference takes minutes.
    checked_df = with_columns_once(df, bad_column=when(has_key, first_match(too_long)))
    reason = first_match(
        {"no_key": ~has_key, "too_long": col("bad_column").isNotNull()}
    )
    return checked_df.withColumn("reason", reason)


def get_valid_versions(updates: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the rows from ``get_closed_versions`` that pass validation."""
    return (
        with_reject_reason(get_closed_versions(updates, rules))
        .where("reason IS NULL")
        .drop("reason", "bad_column")
    )


def ticket_defaults(as_of: datetime | None = None) -> dict[str, Column]:
    """Return the non-null default values for columns missing from a new row."""
    return {"ingestion_timestamp": timestamp_literal(as_of)}


def conform_tickets(df: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Conform typed rows to the ticket schema. A missing ingestion timestamp defaults to ``as_of``, or now."""
    return conform_to_schema(
        with_whole_minutes(df), TICKET_SCHEMA, ticket_defaults(as_of)
    )
