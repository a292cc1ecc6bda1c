"""Helpers for controlling parallelism and avoiding recomputation in a query plan."""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, inline, octet_length, struct
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from ticketlake.functions.columns import as_column
from ticketlake.session import get_shared_folder, new_work_folder

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_CONF_LOCK = Lock()

# In a shuffled row, every column takes a fixed-width slot, and variable-length values also take their own length.
_SLOT_BYTES = 8
_VARIABLE_LENGTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    An input with at least one file per core, or more than one full split per core, is not shuffled. The check
    only inspects the query plan, so it does not trigger a job.
    """
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if rows.isStreaming or len(rows.inputFiles()) >= cores:
        return rows
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    return (
        rows
        if estimate_size_bytes(rows) > cores * split_bytes
        else rows.repartition(cores)
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is very large when no statistics are available."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def measure_size_bytes(rows: DataFrame) -> int:
    """Measure the approximate size of the rows in a shuffle or sort. This requires one full scan.

    ``estimate_size_bytes`` relies on file sizes, which for Parquet can be many times smaller than the decoded rows.
    """
    variable_length_columns = [
        as_column(field.name)
        for field in rows.schema
        if isinstance(field.dataType, _VARIABLE_LENGTH_TYPES)
    ]
    length_sums = [
        F.sum(octet_length(column.cast("string"))) for column in variable_length_columns
    ]
    n_rows, *totals = rows.agg(count("*"), *length_sums).first()
    return n_rows * len(rows.columns) * _SLOT_BYTES + sum(
        total or 0 for total in totals
    )


def with_columns_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each exactly once per row.

    With ``withColumns``, the optimizer would inline their expressions into every downstream filter on them.
    """
    record = struct(*[column.alias(name) for name, column in columns.items()])
    return rows.select("*", inline(array(record)))


def checkpoint(rows: DataFrame, free_shuffles: bool = False) -> DataFrame:
    """Eagerly checkpoint the rows to the shared folder, so they survive executor loss.

    Shuffle files normally remain until a later garbage collection. With ``free_shuffles``, Spark removes the
    upstream shuffle files immediately, so a chain of large steps only needs enough disk for the largest one.
    """
    spark = rows.sparkSession
    get_shared_folder(spark)
    if free_shuffles:
        # A DataFrame captures this setting when it is created.
        with _temporary_conf(spark, SHUFFLE_CLEANUP_KEY, "true"):
            rows = rows.select("*")
    return rows.checkpoint()


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Like ``checkpoint``, but write the rows as Parquet for compression and column pruning."""
    path = new_work_folder(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the rows for the writes inside the ``with`` block. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def _temporary_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    with _CONF_LOCK:
        previous_value = spark.conf.get(key)
        spark.conf.set(key, value)
        try:
            yield
        finally:
            spark.conf.set(key, previous_value)
