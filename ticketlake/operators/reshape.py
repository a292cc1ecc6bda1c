"""Pivot, unpivot, union and projection helpers for DataFrames whose schema is only known at runtime."""

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, lit, when

from ticketlake.functions.columns import ColumnOrName, as_column, quoted
from ticketlake.functions.text import slugify
from ticketlake.operators.ordering import paginate, with_row_number

COMPARISON_OPERATORS = {
    "=": operator.eq,
    "!=": operator.ne,
    "<>": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "like": lambda column, pattern: column.like(pattern),
    "ilike": lambda column, pattern: column.ilike(pattern),
}


@dataclass(frozen=True)
class PivotColumns:
    """Pivot specification that produces one output column per value.

    Each column applies ``agg`` to ``then_value`` where ``column cmp value`` holds, and ``else_value`` otherwise.
    The defaults count matching rows. For a distinct count, pass ``agg=F.count_distinct``, a column as
    ``then_value`` and ``else_value=None``. Set ``slug`` to slugify the output column names.
    """

    column: ColumnOrName
    values: Sequence[Any]
    agg: Callable[[Column], Column] = F.sum
    cmp: str = "="
    prefix: str = ""
    suffix: str = ""
    then_value: Any = 1
    else_value: Any = 0
    slug: bool = False

    def aggregates(self) -> Iterable[Column]:
        """Yield an aliased aggregate expression for each pivot value."""
        for value in self.values:
            name = f"{self.prefix}{value}{self.suffix}"
            matches = COMPARISON_OPERATORS[self.cmp](as_column(self.column), value)
            agg_expr = self.agg(
                when(matches, self.then_value).otherwise(self.else_value)
            )
            yield agg_expr.alias(slugify(name) if self.slug else name)


def pivot(df: DataFrame, by: Sequence[str], *pivots: PivotColumns) -> DataFrame:
    """Return one wide row per group, computing all pivots in a single aggregation."""
    return df.groupBy(*map(quoted, by)).agg(
        *[agg_expr for spec in pivots for agg_expr in spec.aggregates()]
    )


def unpivot(
    df: DataFrame,
    cast_to: str = "string",
    exclude: Sequence[str] = (),
    remove: Sequence[str] = (),
    field_name: str = "field_name",
    value_name: str = "value",
) -> DataFrame:
    """Unpivot columns into name-value rows, keeping nulls.

    ``exclude`` columns are kept as identifiers and ``remove`` columns are dropped. Both match case-insensitively.
    """
    id_columns = [
        quoted(name) for name in df.columns if _contains_ignore_case(name, exclude)
    ]
    value_columns = [
        name
        for name in df.columns
        if not _contains_ignore_case(name, [*exclude, *remove])
    ]
    cast_df = df.select(
        *id_columns,
        *[as_column(name).cast(cast_to).alias(name) for name in value_columns],
    )
    return cast_df.unpivot(
        id_columns, [quoted(name) for name in value_columns], field_name, value_name
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_relations(
    relations: Mapping[str, DataFrame],
    column_override: Mapping[str, str] | None = None,
    include: Sequence[str] = (),
    exclude: Sequence[str] = (),
    source_column_name: str | None = "source_table",
    where: Column | str | None = None,
) -> DataFrame:
    """Union named tables with different schemas, recording each row's source table.

    Each column is cast to its type in ``column_override``, or else its type in the first table that has it.
    ``where`` filters each table before columns are selected. Column names match case-insensitively.
    """
    if include and exclude:
        raise ValueError("Give the columns to include or those to exclude, not both")
    if not relations:
        raise ValueError("There are no tables to stack")
    column_types = {
        name.lower(): data_type for name, data_type in (column_override or {}).items()
    }
    dfs = []
    for source, df in relations.items():
        columns = [lit(source).alias(source_column_name)] if source_column_name else []
        for name, dtype in df.dtypes:
            if _contains_ignore_case(
                name, include or [name]
            ) and not _contains_ignore_case(name, exclude):
                target_type = column_types.setdefault(name.lower(), dtype)
                columns.append(
                    quoted(name)
                    if target_type == dtype
                    else as_column(name).cast(target_type).alias(name)
                )
        dfs.append((df if where is None else df.where(where)).select(*columns))
    return union_all(dfs)


def select_except(
    df: DataFrame, exclude: Sequence[str] = (), prefix: str = "", suffix: str = ""
) -> DataFrame:
    """Select all columns not in ``exclude`` (case-insensitive), optionally adding a prefix or suffix."""
    selected_columns = [
        name for name in df.columns if not _contains_ignore_case(name, exclude)
    ]
    return df.select(*map(quoted, selected_columns)).toDF(
        *[f"{prefix}{name}{suffix}" for name in selected_columns]
    )


def blank_to_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace empty strings with null in the given string columns (default: all). Values are not trimmed."""
    string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
    target_cols = (
        string_cols
        if columns is None
        else [col for col in string_cols if _contains_ignore_case(col, columns)]
    )
    return df.withColumns(
        {
            name: expr(f"if({quoted(name)} = '', NULL, {quoted(name)})")
            for name in target_cols
        }
    )


def get_column_values(
    df: DataFrame,
    column: str,
    order_by: Sequence[ColumnOrName] | None = None,
    max_records: int | None = None,
    where: Column | str | None = None,
    measures: Sequence[Column] = (),
) -> DataFrame:
    """Return a column's distinct values, including null, with their count ``n`` and ``position``.

    Values are sorted by descending frequency unless ``order_by`` is given, which may also reference the
    aliased aggregates in ``measures``. Ties are broken by ascending value.
    """
    filtered_df = df if where is None else df.where(where)
    counts = filtered_df.groupBy(quoted(column)).agg(count("*").alias("n"), *measures)
    order = [*(order_by or [desc("n")]), column]
    return (
        with_row_number(counts, order)
        if max_records is None
        else paginate(counts, order, limit=max_records)
    )


def group_by_first(df: DataFrame, n: int, *aggregates: Column) -> DataFrame:
    """Aggregate by the first ``n`` columns, like SQL's ``GROUP BY 1, 2``."""
    return df.groupBy(*map(quoted, df.columns[:n])).agg(*aggregates)


def _contains_ignore_case(name: str, names: Sequence[str]) -> bool:
    return name.lower() in {other.lower() for other in names}
