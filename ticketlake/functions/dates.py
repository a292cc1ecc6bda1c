"""Helpers for months, reporting periods and ``timestamp_ntz`` arithmetic.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session time zone and shift
timestamps that fall in a daylight-saving gap. These functions return the same result in every time zone.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    expr,
    flatten,
    floor,
    get,
    hour,
    lit,
    localtimestamp,
    lower,
    regexp_extract,
    size,
    substring_index,
    transform,
    translate,
    trunc,
    unix_micros,
    upper,
    when,
)

from ticketlake.functions.columns import (
    ColumnOrName,
    as_column,
    let,
    literal_array,
    literal_map,
)
from ticketlake.functions.text import fold_accents, fold_accents_str, strip

# Month names displayed in reports, followed by the aliases used in file names.
MONTH_NAMES = (
    "Janvier",
    "Février",
    "Mars",
    "Avril",
    "Mai",
    "Juin",
    "Juillet",
    "Août",
    "Septembre",
    "Octobre",
    "Novembre",
    "Décembre",
)
ENGLISH_MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
MONTH_ABBREVIATIONS = {
    "jan": 1,
    "fev": 2,
    "fevr": 2,
    "feb": 2,
    "mar": 3,
    "avr": 4,
    "apr": 4,
    "jun": 6,
    "jul": 7,
    "juil": 7,
    "aou": 8,
    "aug": 8,
    "sep": 9,
    "sept": 9,
    "oct": 10,
    "nov": 11,
    "dec": 12,
}
MONTH_NUMBER_BY_NAME = MONTH_ABBREVIATIONS | {
    fold_accents_str(name).lower(): month
    for names in (MONTH_NAMES, ENGLISH_MONTH_NAMES)
    for month, name in enumerate(names, 1)
}

# Months in each quarter and half-year. Only strict mode, used for browsing, has a named full-year period.
ALL_MONTHS = tuple(range(1, 13))
PERIODS = {
    "T1": (1, 2, 3),
    "T2": (4, 5, 6),
    "T3": (7, 8, 9),
    "T4": (10, 11, 12),
    "S1": (1, 2, 3, 4, 5, 6),
    "S2": (7, 8, 9, 10, 11, 12),
}
STRICT_PERIODS = PERIODS | {"Année": ALL_MONTHS}

# Sentinel year that makes month labels without a year sort after all dated labels.
UNDATED_YEAR = 2100

MONTHS_PER_UNIT = {"month": 1, "quarter": 3, "year": 12}
UNIT_DURATIONS = {
    "second": timedelta(seconds=1),
    "minute": timedelta(minutes=1),
    "hour": timedelta(hours=1),
    "day": timedelta(days=1),
    "week": timedelta(weeks=1),
}


def month_label(month_number: ColumnOrName) -> Column:
    """Return the French month name for a month number."""
    return get(literal_array(MONTH_NAMES), as_column(month_number) - 1)


def month_name(time: ColumnOrName) -> Column:
    """Return the French month name for a date or timestamp."""
    return month_label(F.month(as_column(time)))


def period_months(periods: Sequence[str], strict: bool = False) -> list[int]:
    """Return the months covered by the periods, in ascending order.

    The default mode (reports) ignores case, accents and padding, skips unknown periods and falls back to
    the full year. In ``strict`` mode (browsing), names must match exactly and unknown ones select nothing.
    """
    if strict and periods:
        return sorted(
            {month for period in periods for month in STRICT_PERIODS.get(period, ())}
        )
    names = [fold_accents_str(period.strip()).upper() for period in periods if period]
    return sorted(
        {month for name in names for month in PERIODS.get(name, ())} or ALL_MONTHS
    )


def period_months_column(periods: ColumnOrName, strict: bool = False) -> Column:
    """Apply the ``period_months`` logic to an array column of period names."""
    periods = coalesce(as_column(periods), array())
    months_by_period = literal_map(STRICT_PERIODS if strict else PERIODS, "array<int>")
    names = (
        periods
        if strict
        else transform(periods, lambda period: upper(fold_accents(strip(period))))
    )
    selected_months = flatten(
        transform(names, lambda name: coalesce(months_by_period[name], array()))
    )
    all_months = literal_array(ALL_MONTHS)
    return let(
        array_intersect(all_months, selected_months),
        lambda months: when(
            size(periods if strict else months) == 0, all_months
        ).otherwise(months),
    )


def in_periods(
    time: ColumnOrName, periods: Sequence[str], strict: bool = False
) -> Column:
    """Check whether ``time`` falls in any of the periods. Nulls match only in strict mode with no periods."""
    if strict and not periods:
        return lit(True)
    return F.month(as_column(time)).isin(period_months(periods, strict))


def month_key(label: ColumnOrName) -> Column:
    """Parse a label such as ``2024-03-15``, ``3/2024`` or ``Févr. 24`` to ``year * 100 + month``, or null."""

    def extract_int(text: Column, pattern: str, group: int) -> Column:
        return regexp_extract(text, pattern, group).try_cast("int")

    def parse_numeric_label(
        text: Column, pattern: str, year_group: int, month_group: int
    ) -> Column:
        month = extract_int(text, pattern, month_group)
        return when(
            month.between(1, 12), extract_int(text, pattern, year_group) * 100 + month
        )

    def parse_text_label(text: Column) -> Column:
        month_token = regexp_extract(
            text, rf"(?U)(?<!\S)({'|'.join(MONTH_NUMBER_BY_NAME)})(?!\S)", 1
        )
        year = extract_int(text, r"(?<!\w)(\d{2,4})(?!\w)", 1)
        full_year = (
            when(year >= 100, year).when(year > 0, year + 2000).otherwise(UNDATED_YEAR)
        )
        return full_year * 100 + literal_map(MONTH_NUMBER_BY_NAME)[month_token]

    trimmed = strip(label)
    return coalesce(
        parse_numeric_label(trimmed, r"\A(\d{4})[-/](\d{1,2})", 1, 2),
        parse_numeric_label(trimmed, r"\A(\d{1,2})[-/](\d{4})\z", 2, 1),
        let(translate(fold_accents(lower(trimmed)), "._-", "   "), parse_text_label),
    )


def timestamp_literal(value: datetime | None) -> Column:
    """Convert a wall-clock time to a ``timestamp_ntz`` literal; ``None`` returns the current time."""
    return (
        localtimestamp()
        if value is None
        else lit(value.isoformat()).cast("timestamp_ntz")
    )


def utc_wall_clock(instant: ColumnOrName) -> Column:
    """Convert an instant to a UTC ``timestamp_ntz``, which preserves order across daylight-saving changes."""
    since_epoch = unix_micros(as_column(instant)) * expr("INTERVAL 1 MICROSECOND")
    return timestamp_literal(datetime(1970, 1, 1)) + since_epoch


def interval(count: int, datepart: str) -> Column:
    """Build an interval of ``count`` seconds, minutes, hours, days, weeks, months, quarters or years."""
    if datepart in MONTHS_PER_UNIT:
        return expr(f"INTERVAL {int(count) * MONTHS_PER_UNIT[datepart]} MONTH")
    if datepart in UNIT_DURATIONS:
        return expr(f"INTERVAL {int(count)} {datepart}")
    raise ValueError(
        f"Unknown date part {datepart!r}; use one of {[*UNIT_DURATIONS, *MONTHS_PER_UNIT]}"
    )


def day_start(time: ColumnOrName) -> Column:
    """Truncate a date or timestamp to midnight."""
    return as_column(time).cast("date").cast("timestamp_ntz")


def hour_start(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return day_start(time) + hour(as_column(time)) * interval(1, "hour")


def month_start(time: ColumnOrName) -> Column:
    """Return the first day of the month as a date."""
    return trunc(as_column(time).cast("date"), "month")


def time_bucket(time: ColumnOrName, width: timedelta) -> Column:
    """Return the fixed-width bucket index, counted from ``datetime.min``. ``width`` must be whole seconds."""
    seconds = (as_column(time) - timestamp_literal(datetime.min)).cast("bigint")
    return floor(seconds / int(width.total_seconds()))


def compact_stamp(time: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyyMMdd_HHmmss``."""
    return translate(
        substring_index(as_column(time).cast("string"), ".", 1), " -:", "_"
    )
