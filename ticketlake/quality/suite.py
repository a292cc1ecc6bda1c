"""Run declarative data quality checks on named tables and assign each check a status."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from ticketlake.functions.columns import as_column, as_condition, first_match
from ticketlake.operators.reshape import union_all
from ticketlake.quality import groups, sequences, tables
from ticketlake.quality.rows import Range, is_empty_text

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Check:
    """A data quality check on the rows matching ``where``; ``kind`` is a key of ``ROW_CHECKS`` or ``TABLE_CHECKS``.

    ``arguments`` are passed to the check function; the ``to`` argument is the name of a second table.
    A failure count above ``error_above`` is an error; otherwise, a count above ``warn_above`` is a warning.
    """

    name: str
    table: str
    kind: str
    arguments: Mapping[str, Any] = field(default_factory=dict)
    where: str | None = None
    warn_above: int = 0
    error_above: int = 0


def _with_failure_count(
    check_fn: Callable[..., DataFrame], count_expr: str = "count(*)"
) -> Callable[..., DataFrame]:
    """Wrap a check function so that its output is aggregated to a single row with a ``failures`` count."""
    return lambda rows, **kwargs: check_fn(rows, **kwargs).selectExpr(
        f"coalesce({count_expr}, 0) AS failures"
    )


def _check_proportion(
    rows: DataFrame,
    column: str,
    at_least: float,
    at_most: float = 1,
    by: Sequence[str] = (),
) -> DataFrame:
    return groups.check_not_null_proportion(
        rows, {column: Range(at_least, at_most)}, by
    )


def _check_recency(
    rows: DataFrame, as_of: datetime | None = None, by: Sequence[str] = (), **rule: Any
) -> DataFrame:
    return groups.check_recency(
        rows, {"recency": groups.FreshnessRule(**rule)}, as_of, by
    )


def _count_orphans(
    rows: DataFrame, column: str, from_condition: str | None = None, **parents: Any
) -> DataFrame:
    """Count orphan rows per key, aggregating before the join because only the counts are needed."""
    key_counts = (
        rows.where(as_condition(from_condition))
        .groupBy(as_column(column))
        .agg(count("*").alias("_rows"))
    )
    return tables.check_relationships(key_counts, column, **parents)


def _count_column_mismatches(
    rows: DataFrame, expected: Sequence[str] = (), to: DataFrame | None = None
) -> DataFrame:
    mismatched_columns = tables.check_columns(
        rows, expected if to is None else to.columns
    )
    return rows.sparkSession.range(1, numPartitions=1).select(
        lit(len(mismatched_columns)).alias("failures")
    )


# Row-level checks. Each returns a predicate that is true for failing rows.
ROW_CHECKS: dict[str, Callable[..., Column]] = {
    "not_null": lambda column: as_column(column).isNull(),
    "not_empty_string": is_empty_text,
    "accepted_range": lambda column, **bounds: Range(**bounds).excludes(column),
    "expression": lambda expression: ~as_condition(expression),
}

# Table-level checks, which cannot be evaluated row by row. The failure count for "equality" is the number of
# differing rows plus the absolute difference between the two tables' counts of such rows.
TABLE_CHECKS: dict[str, Callable[..., DataFrame]] = {
    "unique": _with_failure_count(groups.check_unique),
    "unique_combination": _with_failure_count(groups.check_unique_combination),
    "accepted_values": _with_failure_count(groups.check_accepted_values),
    "not_accepted_values": _with_failure_count(groups.check_not_accepted_values),
    "at_least_one": _with_failure_count(groups.check_at_least_one),
    "not_constant": _with_failure_count(groups.check_not_constant),
    "not_null_proportion": _with_failure_count(_check_proportion),
    "recency": _with_failure_count(_check_recency),
    "sequential_values": _with_failure_count(
        sequences.check_sequential_values, "sum(n_rows)"
    ),
    "exclusive_ranges": _with_failure_count(sequences.check_exclusive_ranges),
    "relationships": _with_failure_count(_count_orphans, "sum(_rows)"),
    "equal_rowcount": _with_failure_count(
        tables.check_equal_rowcount, "sum(diff_count)"
    ),
    "fewer_rows_than": _with_failure_count(
        tables.check_fewer_rows_than, "sum(row_count_delta)"
    ),
    "cardinality_equality": _with_failure_count(tables.check_cardinality_equality),
    "equality": _with_failure_count(
        tables.check_equality,
        "count(*) + abs(sum(if(which_diff = 'a_minus_b', 1, -1)))",
    ),
    "columns": _count_column_mismatches,
}


def run_checks(
    tables_by_name: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return one row per check: ``check_name``, ``table_name``, ``failures`` and ``status`` (pass, warn or error).

    All row-level checks on a table are evaluated in a single scan.
    """
    if not checks:
        raise ValueError("There are no checks to run")
    if unknown_kinds := {check.kind for check in checks} - {*ROW_CHECKS, *TABLE_CHECKS}:
        raise ValueError(f"Unknown kinds of check: {sorted(unknown_kinds)}")
    results = []
    for table_name in dict.fromkeys(
        check.table for check in checks if check.kind in ROW_CHECKS
    ):
        result_structs = [
            _build_check_result(
                check,
                count_if(
                    as_condition(check.where)
                    & ROW_CHECKS[check.kind](**check.arguments)
                ),
            )
            for check in checks
            if check.table == table_name and check.kind in ROW_CHECKS
        ]
        results.append(
            tables_by_name[table_name]
            .agg(array(*result_structs).alias("grades"))
            .select(inline("grades"))
        )
    for check in checks:
        if check.kind in TABLE_CHECKS:
            kwargs = {
                key: tables_by_name[value] if key == "to" else value
                for key, value in check.arguments.items()
            }
            count_df = TABLE_CHECKS[check.kind](
                tables_by_name[check.table].where(as_condition(check.where)), **kwargs
            )
            results.append(
                count_df.select(
                    _build_check_result(check, col("failures")).alias("grade")
                ).select("grade.*")
            )
    return union_all(results)


def report_failures(results: DataFrame) -> bool:
    """Log each check that did not pass and return whether the suite succeeded. Warnings do not fail the suite."""
    issues = results.where("status != 'pass'").collect()
    for issue in issues:
        log.log(
            logging.WARNING if issue.status == "warn" else logging.ERROR,
            "Data check: %s",
            issue.asDict(),
        )
    return all(issue.status == "warn" for issue in issues)


def _build_check_result(check: Check, failure_count: Column) -> Column:
    status = first_match(
        {
            "error": failure_count > check.error_above,
            "warn": failure_count > check.warn_above,
        },
        "pass",
    )
    return struct(
        lit(check.name).alias("check_name"),
        lit(check.table).alias("table_name"),
        failure_count.cast("bigint").alias("failures"),
        status.alias("status"),
    )
