"""Data quality checks that compare two tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.types import FractionalType

from ticketlake.functions.columns import as_column, as_condition, quoted
from ticketlake.operators.reshape import select_except


def check_relationships(
    rows: DataFrame,
    column: str,
    to: DataFrame,
    field: str,
    from_condition: Column | str | None = None,
    to_condition: Column | str | None = None,
) -> DataFrame:
    """Return rows whose non-null foreign key ``column`` has no matching ``field`` in ``to``, after filtering each side."""
    child_rows = rows.where(
        as_condition(from_condition) & as_column(column).isNotNull()
    )
    parent_keys = (
        to.where(as_condition(to_condition))
        .select(as_column(field).alias("_parent"))
        .distinct()
    )
    # Use a null-safe join, as in ``join_summary``, so that partitions with a skewed key can still be split.
    return child_rows.join(
        parent_keys, as_column(column).eqNullSafe(col("_parent")), "left_anti"
    )


def check_equal_rowcount(
    rows: DataFrame,
    to: DataFrame,
    by: Sequence[str] = (),
    missing_as_zero: bool = False,
) -> DataFrame:
    """Return ``count_a``, ``count_b`` and ``diff_count`` per group; the failure count is the sum of ``diff_count``.

    A group missing from one table gets a null count and therefore passes, unless ``missing_as_zero`` is set.
    """
    counts = _count_both_tables(rows, to, by, missing_as_zero)
    return counts.withColumn("diff_count", F.abs(col("count_a") - col("count_b")))


def check_fewer_rows_than(
    rows: DataFrame,
    to: DataFrame,
    by: Sequence[str] = (),
    missing_as_zero: bool = False,
) -> DataFrame:
    """Like ``check_equal_rowcount``, but ``row_count_delta`` is the first table's excess row count, or 1 for a tie."""
    excess = col("count_a") - col("count_b")
    delta = when(excess > 0, excess).when(excess == 0, 1).otherwise(0)
    return _count_both_tables(rows, to, by, missing_as_zero).withColumn(
        "row_count_delta", delta
    )


def check_cardinality_equality(
    rows: DataFrame, column: str, to: DataFrame, field: str
) -> DataFrame:
    """Return values whose frequency differs between the tables, with the count ``n`` for each ``side`` (a or b)."""
    counts = _count_both_tables(
        rows, to.select(as_column(field).alias(column)), [column], missing_as_zero=True
    )
    mismatches = counts.where("count_a != count_b")
    unpivoted = mismatches.selectExpr(
        quoted(column), "stack(2, 'a', count_a, 'b', count_b) AS (_side, _n)"
    )
    return unpivoted.where("_n > 0").toDF(column, "side", "n")


def check_equality(
    rows: DataFrame,
    to: DataFrame,
    compare_columns: Sequence[str] = (),
    exclude_columns: Sequence[str] = (),
    precision: int | None = None,
) -> DataFrame:
    """Return the distinct rows present in only one table; ``which_diff`` is ``a_minus_b`` or ``b_minus_a``.

    With a nonzero ``precision``, fractional columns are first rounded to that many decimal places. Both set
    differences are computed in one aggregation, because two ``EXCEPT`` queries would shuffle each table twice.
    """
    if compare_columns and exclude_columns:
        raise ValueError("Give the columns to compare or those to exclude, not both")

    def normalize(df: DataFrame) -> DataFrame:
        projected = select_except(
            df.select(*map(quoted, compare_columns or df.columns)), exclude_columns
        )
        fractional_columns = [
            field.name
            for field in projected.schema
            if precision and isinstance(field.dataType, FractionalType)
        ]
        return projected.withColumns(
            {name: F.round(as_column(name), precision) for name in fractional_columns}
        )

    df_a, df_b = normalize(rows), normalize(to)
    if mismatched_columns := check_columns(df_a, df_b.columns):
        raise ValueError(f"Only one of the tables has the columns {mismatched_columns}")
    counts = _count_both_tables(df_a, df_b, df_a.columns, missing_as_zero=True).where(
        "count_a = 0 OR count_b = 0"
    )
    which_diff = when(col("count_b") == 0, "a_minus_b").otherwise("b_minus_a")
    return counts.select(which_diff.alias("which_diff"), *map(quoted, df_a.columns))


def check_columns(rows: DataFrame, expected: Sequence[str]) -> list[str]:
    """Return the lowercased names of missing and unexpected columns."""
    return sorted(
        {name.lower() for name in rows.columns} ^ {name.lower() for name in expected}
    )


def _count_both_tables(
    df_a: DataFrame, df_b: DataFrame, by: Sequence[str], missing_as_zero: bool
) -> DataFrame:
    """Count both tables' rows per group in a single aggregation, treating null group keys as equal."""
    group_keys = [quoted(name) for name in by]
    unioned = df_a.select(*group_keys, lit(True).alias("_in_a")).union(
        df_b.select(*group_keys, lit(False))
    )
    count_exprs = {"count_a": count_if("_in_a"), "count_b": count_if(~col("_in_a"))}
    if by and not missing_as_zero:
        count_exprs = {
            name: when(count > 0, count) for name, count in count_exprs.items()
        }
    return unioned.groupBy(*group_keys).agg(
        *[count.alias(name) for name, count in count_exprs.items()]
    )
