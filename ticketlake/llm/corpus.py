"""DataFrame and column helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    max_by,
    octet_length,
    regexp_extract_all,
    size,
    struct,
    to_json,
    xxhash64,
)

from ticketlake.functions.columns import ColumnOrName
from ticketlake.operators.components import connected_components
from ticketlake.operators.joins import join_summary

WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def extract_words(text: ColumnOrName) -> Column:
    """Split text into an array of whitespace-delimited words."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def extract_words_with_whitespace(text: ColumnOrName) -> Column:
    """Split text into words with their trailing whitespace, so that rejoining them preserves line breaks."""
    return regexp_extract_all(
        null_to_empty(text), lit(f"{WORD_PATTERN}[{WHITESPACE_CHARS}]*"), 0
    )


def word_count(text: ColumnOrName) -> Column:
    """Count the words in a text."""
    return size(extract_words(text)).cast("bigint")


def fingerprint(*columns: ColumnOrName) -> Column:
    """Compute a 128-bit hash to use as a grouping or join key, which avoids shuffling large values."""
    return array(*[xxhash64(lit(seed), *columns) for seed in range(2)])


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in UTF-8 bytes."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def has_duplicate_keys(df: DataFrame, key: str) -> bool:
    """Return whether any non-null value of ``key`` appears in more than one row."""
    return df.agg(count(key) > count_distinct(key)).first()[0]


def keep_max_per_key(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Keep the row with the greatest ``order_by`` value per ``key``, breaking ties on the other columns."""
    row = struct("*")
    return (
        df.groupBy(key)
        .agg(max_by(row, struct(order_by, to_json(row))).alias("row"))
        .select("row.*")
    )


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the greatest ``order_by`` value per key.

    Checks for duplicates first, to avoid shuffling a table whose keys are already unique.
    """
    df = df.where(col(key).isNotNull())
    return keep_max_per_key(df, key, order_by) if has_duplicate_keys(df, key) else df


def get_unique_id_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, deduplicated with ``deduplicate_by_key``."""
    return deduplicate_by_key(docs.select(col("doc_id").cast("bigint"), "text"))


def nest_row(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a ``row`` struct of all columns, avoiding name collisions with an operator's columns."""
    return docs.select("doc_id", struct("*").alias("row"))


def unnest_row(nested_df: DataFrame, **columns: Column) -> DataFrame:
    """Reverse ``nest_row``, adding ``columns`` or replacing existing columns of the same name."""
    names = [
        name.lower() if name.lower() in columns else name
        for name in nested_df.schema["row"].dataType.names
    ]
    output_columns = {name: col("row")[name] for name in names} | columns
    return nested_df.select(
        *[column.alias(name) for name, column in output_columns.items()]
    )


def with_component_id(df: DataFrame, key: str, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest id in the connected component of ``key``, including ``key`` itself.

    ``edges`` is a two-column edge list.
    """
    labels = connected_components(edges)
    min_ids = labels.groupBy("component").agg(F.min("node").alias("component_id"))
    component_ids = join_summary(labels, min_ids, ["component"]).select(
        col("node").alias(key), "component_id"
    )
    return join_summary(df, component_ids, [key]).withColumn(
        "component_id", coalesce("component_id", key)
    )
