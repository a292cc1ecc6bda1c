"""Static lookup tables, fully reloaded from a directory of CSV files."""

import csv
import re
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bool_and,
    col,
    concat,
    count,
    length,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    regexp_replace,
    struct,
    when,
)
from pyspark.sql.types import (
    DecimalType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from ticketlake.functions.columns import as_column, quoted
from ticketlake.operators.reshape import union_all
from ticketlake.session import run_in_parallel
from ticketlake.sources.folders import HadoopPath, escape_glob
from ticketlake.sources.stored import StoredTable

# Postal codes look like integers but must keep their leading zeros.
DEFAULT_TYPE_OVERRIDES = {"code_postal": "string"}

_CSV_OPTIONS = {"escape": '"', "multiLine": True, "lineSep": "\n"}
# Matches the first non-blank record after an optional byte order mark. Only quoted values can contain line breaks.
_HEADER_PATTERN = r'\A\uFEFF?(?:[ \t\r]*+\n)*+((?:"[^"]*+"|[^\r\n])*+)'
_BIGINT_DIGITS, _DECIMAL_DIGITS = 18, 38
_PROFILE_SCHEMA = (
    "table_name string, column_name string, position int, kind string, "
    "n_rows bigint, n_null bigint, n_distinct bigint"
)


def read_lookup(
    spark: SparkSession, path: str, column_types: Mapping[str, str] | None = None
) -> DataFrame:
    """Read a CSV file with a header row, treating empty values as null.

    Unless overridden in ``column_types``, a column's type is inferred as the first of integer, decimal, date
    and boolean that fits all its values, falling back to string. Values that cannot be cast to an override
    type raise an error, as do blank or duplicate header names. Numbers that exceed Spark's maximum precision
    are kept losslessly as strings.
    """
    raw_df = _read_csv_as_strings(spark, path)
    column_stats = raw_df.agg(
        *[_type_inference_stats(as_column(name)) for name in raw_df.columns]
    ).first()
    explicit_casts = {
        name: as_column(name).cast(dtype).alias(name)
        for name, dtype in (column_types or {}).items()
    }
    return raw_df.select(
        *[
            explicit_casts.get(name, _cast_to_inferred_type(name, stats))
            for name, stats in zip(raw_df.columns, column_stats)
        ]
    )


def refresh_lookups(
    spark: SparkSession,
    csv_folder: str,
    tables_folder: str,
    column_types: Mapping[str, str] = DEFAULT_TYPE_OVERRIDES,
) -> dict[str, DataFrame]:
    """Overwrite the stored table for each ``<name>.csv`` in the directory and return the tables by name.

    Type overrides are keyed by ``column`` (all tables) or ``table.column`` (one table).
    """

    def refresh_table(name: str) -> DataFrame:
        table_overrides = {
            key.removeprefix(f"{name}."): dtype
            for key, dtype in column_types.items()
            if key.startswith(f"{name}.")
        }
        table = StoredTable(spark, f"{tables_folder}/{name}")
        table.replace(
            read_lookup(
                spark, f"{csv_folder}/{name}.csv", {**column_types, **table_overrides}
            )
        )
        return table.read()

    source = HadoopPath(spark, csv_folder)
    if not source.is_folder():
        raise FileNotFoundError(f"There is no lookup folder {csv_folder}")
    names = [
        name.removesuffix(".csv")
        for name in source.names()
        if re.fullmatch(r"[^._].*\.csv", name)
    ]
    return dict(
        zip(
            names,
            run_in_parallel(spark, [partial(refresh_table, name) for name in names]),
        )
    )


def profile_lookups(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table column with its position, type category, and row, null and distinct counts."""
    if not tables:
        return spark.createDataFrame([], _PROFILE_SCHEMA)
    group_keys = ["table_name", "column_name", "position", "kind"]
    cells_df = union_all(_unpivot_cells(spark, name, df) for name, df in tables.items())
    value_counts_df = cells_df.groupBy(*group_keys, "value").agg(F.sum("n").alias("n"))
    return value_counts_df.groupBy(*group_keys).agg(
        F.sum("n").alias("n_rows"),
        F.sum(when(col("value").isNull(), col("n"))).alias("n_null"),
        count("value").alias("n_distinct"),
    )


def _read_csv_as_strings(spark: SparkSession, path: str) -> DataFrame:
    """Read all CSV columns as strings, allowing mixed line endings.

    Spark would apply the first line's ending to the whole file, so split on LF and strip any trailing CR.
    """
    header = (
        spark.read.text(escape_glob(path), wholetext=True)
        .select(regexp_extract("value", _HEADER_PATTERN, 1))
        .first()
    )
    names = next(csv.reader(header or [""])) or [""]
    if "" in names or len({name.lower() for name in names}) < len(names):
        raise ValueError(
            f"{path} needs a header whose names are not blank and differ in more than case: {names}"
        )
    schema = StructType([StructField(name, StringType()) for name in names])
    raw_df = spark.read.csv(escape_glob(path), schema, header=True, **_CSV_OPTIONS)
    first_column, last_column = names[0], names[-1]
    without_cr = nullif(regexp_replace(as_column(last_column), r"\r\z", ""), lit(""))
    return raw_df.where(~as_column(first_column).eqNullSafe("\r")).withColumn(
        last_column, without_cr
    )


def _type_inference_stats(text: Column) -> Column:
    """Aggregate type-match flags and maximum digit counts. The flags are null if the column has no values."""
    is_date = text.rlike(r"\A\d{4}-\d\d-\d\d\z") & (
        text.isNull() | text.try_cast("date").isNotNull()
    )
    return struct(
        bool_and(text.rlike(r"\A[+-]?\d+\z")).alias("integer"),
        bool_and(text.rlike(r"\A[+-]?(\d++\.?\d*|\.\d+)\z")).alias("decimal"),
        bool_and(is_date).alias("date"),
        bool_and(text.rlike(r"(?i)\A(true|false)\z")).alias("boolean"),
        F.max(length(regexp_extract(text, r"\A[+-]?(\d*)", 1))).alias("whole_digits"),
        F.max(length(regexp_extract(text, r"\.(\d*)", 1))).alias("decimals"),
    )


def _cast_to_inferred_type(name: str, stats: Row) -> Column:
    text = as_column(name)
    if stats.integer and stats.whole_digits <= _BIGINT_DIGITS:
        return text.cast("bigint").alias(name)
    if not stats.decimal:
        return text.cast(
            "date" if stats.date else "boolean" if stats.boolean else "string"
        ).alias(name)
    scale = 0 if stats.integer else max(stats.decimals, 1)
    if stats.whole_digits + scale <= _DECIMAL_DIGITS:
        return text.cast(DecimalType(stats.whole_digits + scale, scale)).alias(name)
    return _normalize_number(text).alias(
        name, metadata={"kind": "integer" if stats.integer else "decimal"}
    )


def _normalize_number(text: Column) -> Column:
    """Normalize a numeric string by removing the plus sign and redundant leading and trailing zeros."""
    integer_part = regexp_extract(text, r"\A[+-]?0*(\d*)", 1)
    fractional_part = regexp_extract(text, r"\.\d*[1-9]", 0)
    sign = regexp_extract(text, r"\A-(?=.*[1-9])", 0)
    return concat(
        sign, when(integer_part == "", "0").otherwise(integer_part), fractional_part
    )


def _get_column_kind(field: StructField) -> str:
    if "kind" in field.metadata:
        return field.metadata["kind"]
    data_type = field.dataType
    if isinstance(data_type, IntegralType) or (
        isinstance(data_type, DecimalType) and data_type.scale == 0
    ):
        return "integer"
    if isinstance(data_type, FractionalType):
        return "decimal"
    return "text" if isinstance(data_type, StringType) else data_type.simpleString()


def _unpivot_cells(spark: SparkSession, table_name: str, df: DataFrame) -> DataFrame:
    """Unpivot to one row per cell with ``n`` = 1, adding null cells with ``n`` = 0 so empty tables are profiled."""
    string_values = array(
        *[col(quoted(column)).cast("string") for column in df.columns]
    )
    null_values = array_repeat(lit(None).cast("string"), len(df.columns))
    weighted_df = df.select(string_values, lit(1)).union(
        spark.range(1, numPartitions=1).select(null_values, lit(0))
    )
    return (
        weighted_df.toDF("texts", "n")
        .select("n", posexplode("texts").alias("index", "value"))
        .select(
            lit(table_name).alias("table_name"),
            lit(df.columns)[col("index")].alias("column_name"),
            (col("index") + 1).alias("position"),
            lit([_get_column_kind(field) for field in df.schema])[col("index")].alias(
                "kind"
            ),
            "value",
            "n",
        )
    )
