"""Row-level checks. Any number of them can share a single scan, with no shuffle.

Each returns the failing rows, once per failed column or rule. As with a SQL ``CHECK`` constraint, a
condition that evaluates to null passes.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct, trim, when

from ticketlake.functions.columns import ColumnOrName, as_column, as_condition


@dataclass(frozen=True)
class Range:
    """A range of accepted values. Omitting a bound leaves that side unbounded."""

    min_value: Any = None
    max_value: Any = None
    inclusive: bool = True

    def too_low(self, value: Column) -> Column:
        """Return whether the value violates the lower bound."""
        if self.min_value is None:
            return lit(False)
        return value < self.min_value if self.inclusive else value <= self.min_value

    def too_high(self, value: Column) -> Column:
        """Return whether the value violates the upper bound."""
        if self.max_value is None:
            return lit(False)
        return value > self.max_value if self.inclusive else value >= self.max_value

    def excludes(self, column: ColumnOrName) -> Column:
        """Return whether the value violates either bound."""
        return self.too_low(as_column(column)) | self.too_high(as_column(column))


def is_empty_text(column: ColumnOrName, trim_whitespace: bool = True) -> Column:
    """Return whether a string is empty, trimming spaces first by default."""
    return (trim(as_column(column)) if trim_whitespace else as_column(column)) == ""


def find_violations(
    df: DataFrame, checks: Sequence[tuple[Column, Mapping[str, Any]]]
) -> DataFrame:
    """Return each row once per failed check. A check pairs a failure condition with metadata columns to add."""
    results = [
        struct(
            is_invalid.alias("_fails"),
            *[lit(value).alias(name) for name, value in metadata.items()]
        )
        for is_invalid, metadata in checks
    ]
    invalid_df = df.where(reduce(or_, [is_invalid for is_invalid, _ in checks]))
    return (
        invalid_df.select("*", inline(array(*results))).where("_fails").drop("_fails")
    )


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows with a null in any of ``columns``, identified by ``column_name``."""
    return find_violations(df, _null_tests(columns))


def check_not_empty_string(
    df: DataFrame, columns: Sequence[str], trim_whitespace: bool = True
) -> DataFrame:
    """Return rows with an empty string in any of ``columns``, identified by ``column_name``."""
    return find_violations(df, _empty_tests(columns, trim_whitespace))


def check_has_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Check for nulls and empty strings in a single scan, setting ``problem`` to ``null`` or ``empty``."""
    return find_violations(
        df, _null_tests(columns) + _empty_tests(columns, trim_whitespace=True)
    )


def check_accepted_range(df: DataFrame, ranges: Mapping[str, Range]) -> DataFrame:
    """Return rows with an out-of-range ``bad_value``, setting ``side`` to ``low`` or ``high``.

    Columns that are checked together must be coercible to a common type.
    """
    checks = []
    for name, accepted_range in ranges.items():
        value = as_column(name)
        side = when(accepted_range.too_low(value), "low").otherwise("high")
        checks.append(
            (
                accepted_range.excludes(value),
                {"column_name": name, "bad_value": value, "side": side},
            )
        )
    return find_violations(df, checks)


def check_expression(df: DataFrame, rules: Mapping[str, Column | str]) -> DataFrame:
    """Return rows for which a named ``rule``, given as a Column or SQL expression, is false."""
    return find_violations(
        df,
        [
            (~as_condition(predicate), {"rule": name})
            for name, predicate in rules.items()
        ],
    )


def _null_tests(columns: Sequence[str]) -> list[tuple[Column, dict[str, str]]]:
    return [
        (as_column(name).isNull(), {"column_name": name, "problem": "null"})
        for name in columns
    ]


def _empty_tests(
    columns: Sequence[str], trim_whitespace: bool
) -> list[tuple[Column, dict[str, str]]]:
    return [
        (
            is_empty_text(name, trim_whitespace),
            {"column_name": name, "problem": "empty"},
        )
        for name in columns
    ]
