"""Readers for input tables, where table ``name`` is the Parquet file or directory ``<data_dir>/<name>.parquet``."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ticketlake.schema import TABLE_SCHEMAS
from ticketlake.session import new_work_folder
from ticketlake.sources.folders import HadoopPath
from ticketlake.sources.stored import StoredTable, open_queue_table, ticket_table


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table. Known tables use their declared schema, which avoids a schema inference job."""
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )
    return reader.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream."""
    return stream_files(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def create_working_tickets(spark: SparkSession, data_dir: str) -> StoredTable:
    """Create a stored table in the shared work directory, initialized from the input tickets."""
    return ticket_table(spark, new_work_folder(spark, "tickets")).start_from(
        table_path(data_dir, "tickets")
    )


def create_working_queue(spark: SparkSession, data_dir: str) -> StoredTable:
    """Create a stored table in the shared work directory, initialized from the input edit queue."""
    return open_queue_table(spark, new_work_folder(spark, "queue")).start_from(
        table_path(data_dir, "edit_queue")
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a single file, or all existing and newly arriving files in a directory."""
    # By default Spark ignores a file that arrives with a modification time a week older than the newest.
    reader = (
        spark.readStream.format(file_format)
        .schema(schema)
        .option("maxFileAge", "36500d")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    source_path = HadoopPath(spark, path)
    if not source_path.exists():
        raise FileNotFoundError(f"There is nothing to stream at {path}")
    if source_path.is_folder():
        return reader.load(path)
    # The file stream source accepts only directories and globs, so pass a single file as a glob that matches it.
    return reader.load(re.sub(r"[^/]+$", r"{\g<0>}", path))
