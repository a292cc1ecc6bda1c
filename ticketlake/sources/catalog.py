"""Read related catalog tables, such as yearly shards, as a single DataFrame."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ticketlake.functions.columns import quoted
from ticketlake.operators.reshape import union_relations


def find_tables(
    spark: SparkSession, schema_pattern: str, table_pattern: str, exclude: str = ""
) -> list[tuple[str, str]]:
    """Return sorted ``(schema, table)`` pairs that match the case-insensitive ``LIKE`` patterns.

    To find tables by prefix, end the pattern with ``%``.
    """
    table_name = col("tableName")
    is_match = (
        table_name.ilike(table_pattern)
        & ~table_name.ilike(exclude)
        & ~col("isTemporary")
    )
    schemas_df = (
        spark.sql("SHOW SCHEMAS")
        .toDF("schema")
        .where(col("schema").ilike(schema_pattern))
    )
    return sorted(
        (schema, table.tableName)
        for (schema,) in schemas_df.collect()
        for table in spark.sql(f"SHOW TABLES IN {quoted(schema)}")
        .where(is_match)
        .collect()
    )


def union_by_pattern(
    spark: SparkSession, schema_pattern: str, table_pattern: str, exclude: str = ""
) -> DataFrame:
    """Union the matching tables by column name.

    ``source_table`` holds the table name, schema-qualified if the matches span multiple schemas.
    """
    tables = find_tables(spark, schema_pattern, table_pattern, exclude)
    if not tables:
        raise LookupError(f"No table matches {schema_pattern}.{table_pattern}")
    is_single_schema = len({schema for schema, _ in tables}) == 1
    return union_relations(
        {
            table if is_single_schema else f"{schema}.{table}": spark.table(
                f"{quoted(schema)}.{quoted(table)}"
            )
            for schema, table in tables
        }
    )
