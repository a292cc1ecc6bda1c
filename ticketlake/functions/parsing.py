"""Parse typed values from manually entered text. Invalid input returns null instead of raising an error."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_extract,
    rint,
    try_to_timestamp,
    when,
)

from ticketlake.functions.columns import ColumnOrName, as_column
from ticketlake.functions.dates import utc_wall_clock

# A plain cast would also accept "45356" as a year and "12d" or "NaN" as numbers.
ISO_TIMESTAMP = r"\A\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d+)?)?\z"
PADDED_NUMBER = (
    r"(?U)\A\s*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*+\z"
)


def parse_timestamp(text: ColumnOrName, formats: Sequence[str] = ()) -> Column:
    """Parse ``yyyy-MM-dd``, optionally followed by ``T`` or a space, ``HH:mm:ss`` and fractional seconds.

    Falls back to ``formats``, Spark datetime patterns such as ``dd/MM/yyyy HH:mm``, which are tried in order.
    """
    text = as_column(text)
    iso = regexp_extract(text, ISO_TIMESTAMP, 0).try_cast("timestamp_ntz")
    # Parse as UTC to avoid daylight-saving gaps in the session time zone.
    utc_fallbacks = [
        try_to_timestamp(concat(text, lit(" Z")), lit(f"{pattern} X"))
        for pattern in formats
    ]
    return coalesce(iso, *map(utc_wall_clock, utc_fallbacks)) if formats else iso


def parse_number(text: ColumnOrName) -> Column:
    """Parse a decimal number as a double, ignoring surrounding whitespace."""
    return regexp_extract(as_column(text), PADDED_NUMBER, 1).try_cast("double")


def parse_integer(text: ColumnOrName) -> Column:
    """Parse a number and truncate it to an integer, since spreadsheets write 2024 as ``2024.0``."""
    return parse_number(text).try_cast("int")


def whole_minutes(minutes: ColumnOrName) -> Column:
    """Round a duration to an integer using half-even rounding; NaN and overflow return null.

    Truncating instead would make a breach of 240.6 minutes appear to meet the SLA.
    """
    return rint(as_column(minutes)).try_cast("int")


def yes_no_flag(text: ColumnOrName, default: int | None = None) -> Column:
    """Parse ``Oui`` as 1, ``Non`` as 0 and numeric text as an integer; null input returns ``default``."""
    text = as_column(text)
    flag = when(text.isNull(), default).when(text == "Oui", 1).when(text == "Non", 0)
    return flag.otherwise(parse_integer(text))
