"""Read and write bucketed Parquet directories, so that joins on the bucket keys avoid a shuffle.

Spark keeps bucketing metadata only in the catalog, so the directory is temporarily registered as an external table.
Dropping an external table does not delete its files.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ticketlake.functions.columns import quoted


def write_bucketed(
    df: DataFrame, path: str, keys: Sequence[str], num_buckets: int, **options: str
) -> None:
    """Write one file per bucket, sorted by the keys, to an absolute path."""
    writer = (
        df.repartition(num_buckets, *map(quoted, keys))
        .write.bucketBy(num_buckets, *keys)
        .sortBy(*keys)
    )
    with _temporary_table(df.sparkSession) as table_name:
        writer.saveAsTable(table_name, "parquet", path=path, **options)


def read_bucketed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    keys: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read the output of ``write_bucketed``. Filters on the keys prune buckets and Parquet pages."""
    columns_ddl = ", ".join(
        f"{quoted(field.name)} {field.dataType.simpleString()}" for field in schema
    )
    keys_sql = ", ".join(map(quoted, keys))
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table(spark) as table_name:
        bucket_spec = f"CLUSTERED BY ({keys_sql}) SORTED BY ({keys_sql}) INTO {num_buckets} BUCKETS"
        spark.sql(
            f"CREATE TABLE {table_name} ({columns_ddl}) USING parquet {bucket_spec} LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"ticketlake_buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
