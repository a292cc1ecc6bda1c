"""Helpers for building column expressions."""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    expr,
    from_json,
    lit,
    map_from_arrays,
    transform,
    when,
)

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats it literally, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def as_column(column: ColumnOrName) -> Column:
    """Convert a literal column name to a Column, or return an existing Column unchanged."""
    return col(quoted(column)) if isinstance(column, str) else column


def as_condition(condition: Column | str | None) -> Column:
    """Convert a Column or SQL string to a predicate; ``None`` evaluates to true."""
    if condition is None:
        return lit(True)
    return expr(condition) if isinstance(condition, str) else condition


def all_of(conditions: Sequence[Column]) -> Column:
    """Combine the conditions with AND; an empty sequence evaluates to true."""
    return reduce(and_, conditions) if conditions else lit(True)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive ``value`` once, no matter how many times ``body`` references it."""
    return transform(array(value), lambda x: body(x))[0]


def literal_array(values: Iterable, element_type: str | None = None) -> Column:
    """Build an array literal of strings, integers or ``element_type`` in one call, regardless of its length."""
    values = list(values)
    element_type = element_type or (
        "int" if all(isinstance(value, int) for value in values) else "string"
    )
    return from_json(
        lit(json.dumps(values, ensure_ascii=False)), f"array<{element_type}>"
    )


def literal_map(entries: Mapping, value_type: str | None = None) -> Column:
    """Build a map literal. Looking up a missing key returns null."""
    return map_from_arrays(
        literal_array(entries), literal_array(entries.values(), value_type)
    )


def index_in(column: ColumnOrName, values: Sequence) -> Column:
    """Return the zero-based index of the column's value in ``values``, or null if it is not found."""
    return literal_map({value: index for index, value in enumerate(values)})[
        as_column(column)
    ]


def first_match(cases: Mapping[str, Column], default: str | None = None) -> Column:
    """Return the label of the first true condition, or ``default`` if none is true."""
    (label, condition), *remaining_cases = cases.items()
    case_expr = when(condition, label)
    for label, condition in remaining_cases:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)
