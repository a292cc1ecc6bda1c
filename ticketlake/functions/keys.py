"""Hashed surrogate keys."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, md5

from ticketlake.functions.columns import ColumnOrName, as_column

# Placeholder for nulls in a key. Keys in existing warehouses hash this exact string, so it must not change.
NULL_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"


def surrogate_key(
    columns: Sequence[ColumnOrName], nulls_as_empty: bool = False
) -> Column:
    """Return the hex MD5 hash of the values, cast to strings and joined with ``-``.

    The separator is not escaped, so ``("a-b", "c")`` and ``("a", "b-c")`` produce the same key.
    """
    null_replacement = lit("" if nulls_as_empty else NULL_PLACEHOLDER)
    parts = [
        coalesce(as_column(column).cast("string"), null_replacement)
        for column in columns
    ]
    return md5(concat_ws("-", *parts))
