"""Helpers for building test DataFrames and comparing results with null-safe and NaN-safe equality."""

import math
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa

from ticketlake.schema import TABLE_SCHEMAS
from ticketlake.sources.stored import StoredTable


def make_input_df(spark, table_name, *rows):
    """Create a DataFrame with the named input table's schema from dicts; omitted columns are null."""
    return spark.createDataFrame(list(rows), TABLE_SCHEMAS[table_name])


def make_tickets_df(spark, *rows, **defaults):
    """Create a DataFrame of tickets numbered T1, T2, etc. Values in a row override ``defaults``."""
    numbered_rows = [
        {"numero_ticket": f"T{number}", **defaults, **row}
        for number, row in enumerate(rows, 1)
    ]
    return make_input_df(spark, "tickets", *numbered_rows)


def collect_sorted_rows(df, *columns):
    """Collect the rows as a sorted list of tuples, with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        (tuple(row) for row in rows),
        key=lambda row: [(value is not None, value) for value in row],
    )


def evaluate_column_function(spark, function, values, data_type="string"):
    """Apply a column function to each value and return the results as a list."""
    df = spark.createDataFrame(
        [(value,) for value in values], f"value {data_type}"
    ).coalesce(1)
    return [row[0] for row in df.select(function("value")).collect()]


def get_physical_plan(df):
    """Return the physical plan as a string. After an action on ``df``, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def failing_write(table_name, after=0):
    """Make writes to the stored table in a directory named ``table_name`` fail, allowing the first ``after`` writes."""
    original_write = StoredTable._write
    attempts = count()

    def write_or_fail(table, *args):
        if table.path.endswith(f"/{table_name}") and next(attempts) >= after:
            raise OSError("The write failed on purpose")
        original_write(table, *args)

    with patch.object(StoredTable, "_write", write_or_fail):
        yield


def run_sql(statement, data_dir, **extra_tables):
    """Run a SQL statement in DuckDB against the Parquet tables in ``data_dir`` and any extra Arrow tables."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem not in extra_tables:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        for name, table in extra_tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(statement).arrow())


def assert_same_table(actual, expected):
    """Assert that two DataFrames or Arrow tables have the same columns, types and rows, ignoring row order."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        if actual_row != expected_row:
            differences = {
                name: (actual_row[name], expected_row[name])
                for name in actual_row
                if not _values_match(actual_row[name], expected_row[name])
            }
            assert not differences, f"{differences} in {actual_row}"


def _column_types(table):
    return [(field.name, _type_name(field.type)) for field in table.schema]


def _type_name(data_type):
    if pa.types.is_list(data_type):
        return [_type_name(data_type.value_type)]
    if pa.types.is_struct(data_type):
        return {field.name: _type_name(field.type) for field in data_type}
    return str(data_type)


def _sorted_rows(table):
    def sort_key(row):
        rounded_floats = [
            f"{value:.6e}" for value in row.values() if isinstance(value, float)
        ]
        return (
            repr(
                [None if isinstance(value, float) else value for value in row.values()]
            ),
            rounded_floats,
        )

    return sorted(table.to_pylist(), key=sort_key)


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
