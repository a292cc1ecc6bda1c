"""Aggregate checks on a column's values, optionally grouped by the ``by`` columns.

All checks use partial aggregation before the shuffle, so skewed groups or values add no extra cost.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, struct, try_divide

from ticketlake.functions.columns import as_column, first_match, quoted
from ticketlake.functions.dates import day_start, interval, timestamp_literal
from ticketlake.quality.rows import Range, find_violations


@dataclass(frozen=True)
class FreshnessRule:
    """Maximum age of the latest timestamp in ``column``, as ``count`` units of ``datepart``.

    Set ``ignore_time`` to compare dates only.
    """

    column: str
    count: int
    datepart: str
    ignore_time: bool = False


def check_unique(rows: DataFrame, column: str) -> DataFrame:
    """Return duplicate non-null values with their count ``n``."""
    return check_unique_combination(rows.where(as_column(column).isNotNull()), [column])


def check_unique_combination(
    rows: DataFrame, columns: Sequence[str], details: Sequence[Column] = ()
) -> DataFrame:
    """Return duplicate combinations with their count ``n`` and any ``details`` aggregates. Nulls compare equal."""
    counts = rows.groupBy(*map(quoted, columns)).agg(F.count("*").alias("_n"), *details)
    return counts.where("_n > 1").withColumnRenamed("_n", "n")


def check_listed_values(
    rows: DataFrame,
    accepted: Mapping[str, Sequence] | None = None,
    not_accepted: Mapping[str, Sequence] | None = None,
) -> DataFrame:
    """Return each non-null ``bad_value`` that violates a column's allowlist or denylist, with its count."""
    checks = []
    for rule, values_by_column in {
        "accepted": accepted or {},
        "not_accepted": not_accepted or {},
    }.items():
        for name, values in values_by_column.items():
            is_listed = as_column(name).isin(list(values))
            is_invalid = as_column(name).isNotNull() & (
                ~is_listed if rule == "accepted" else is_listed
            )
            checks.append(
                (
                    is_invalid,
                    {
                        "rule": rule,
                        "column_name": name,
                        "bad_value": as_column(name).cast("string"),
                    },
                )
            )
    return (
        find_violations(rows, checks)
        .groupBy("rule", "column_name", "bad_value")
        .agg(F.count("*").alias("n"))
    )


def check_accepted_values(rows: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Return the distinct values of a column that are not in ``values``."""
    return check_listed_values(rows, accepted={column: values})


def check_not_accepted_values(
    rows: DataFrame, column: str, values: Sequence
) -> DataFrame:
    """Return the distinct values of a column that are in ``values``."""
    return check_listed_values(rows, not_accepted={column: values})


def check_varied(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return groups in which a column is all null (``no_value``) or ``constant``, with their ``n_rows``.

    Constant columns are detected by comparing min and max, which avoids a distinct count.
    """

    def build_result(name: str) -> Column:
        value = as_column(name)
        problem = first_match(
            {"no_value": F.count(value) == 0, "constant": F.min(value) == F.max(value)}
        )
        return struct(
            lit(name).alias("column_name"),
            problem.alias("problem"),
            F.count("*").alias("n_rows"),
        )

    return _findings(rows, by, [build_result(name) for name in columns]).where(
        "problem IS NOT NULL"
    )


def check_at_least_one(
    rows: DataFrame, column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return groups with no non-null value. If ``by`` is empty, an empty table fails."""
    return check_varied(rows, [column], by).where("problem = 'no_value'")


def check_not_constant(
    rows: DataFrame, column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return groups with exactly one distinct non-null value."""
    return check_varied(rows, [column], by).where("problem = 'constant'")


def check_not_null_proportion(
    rows: DataFrame, ranges: Mapping[str, Range], by: Sequence[str] = ()
) -> DataFrame:
    """Return groups in which a column's non-null proportion (``filled_share``) is outside its accepted range."""

    def build_result(name: str, accepted: Range) -> Column:
        n_rows = F.count("*")
        n_non_null = F.count(as_column(name))
        proportion = try_divide(n_non_null, n_rows)
        return struct(
            lit(name).alias("column_name"),
            n_rows.alias("n_rows"),
            n_non_null.alias("n_filled"),
            proportion.alias("filled_share"),
            accepted.excludes(proportion).alias("_fails"),
        )

    return (
        _findings(rows, by, [build_result(*entry) for entry in ranges.items()])
        .where("_fails")
        .drop("_fails")
    )


def check_recency(
    rows: DataFrame,
    rules: Mapping[str, FreshnessRule],
    as_of: datetime | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return groups whose ``most_recent`` timestamp is before a ``rule``'s ``threshold``. All-null groups pass."""

    def build_result(name: str, rule: FreshnessRule) -> Column:
        latest = F.max(as_column(rule.column)).cast("timestamp_ntz")
        threshold = timestamp_literal(as_of) - interval(rule.count, rule.datepart)
        if rule.ignore_time:
            latest = day_start(latest)
            threshold = day_start(threshold)
        return struct(
            lit(name).alias("rule"),
            latest.alias("most_recent"),
            threshold.alias("threshold"),
        )

    return _findings(rows, by, [build_result(*entry) for entry in rules.items()]).where(
        "most_recent < threshold"
    )


def _findings(
    rows: DataFrame, by: Sequence[str], results: Sequence[Column]
) -> DataFrame:
    """Evaluate several aggregate checks in one pass, returning one row per group and check."""
    keys = [quoted(name) for name in by]
    return (
        rows.groupBy(*keys)
        .agg(array(*results).alias("_findings"))
        .select(*keys, inline("_findings"))
    )
