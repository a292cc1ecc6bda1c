"""Helpers for handling flat JSON objects as ``map<string,string>`` columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    btrim,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    map_from_arrays,
    map_from_entries,
    map_keys,
    map_values,
    md5,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)

from ticketlake.functions.columns import ColumnOrName, as_column, let, literal_array

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Spark's JSON parser reformats some numbers (240.50 as 240.5, 12345678.0 as 1.2345678E7), which would
# change a ticket number or hide an edit. If the input may contain one, quote its numbers before parsing.
_REFORMATTED_NUMBER_PATTERN = r":\s*+(?:-0|-?\d{8,}+\.|-?\d++(?:[eE]|\.\d[\deE]))"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?(?=[\s,}])"
_NEXT_NUMBER_PATTERN = rf'\G((?:{_STRING_PATTERN}|[^":]++|:(?!\s*+{_NUMBER_PATTERN}))*+:\s*+)({_NUMBER_PATTERN})'


def last_wins_map(keys: Column, values: Column) -> Column:
    """Build a map from parallel key and value arrays, keeping the last value for each duplicate key."""

    def build_map(names: Column) -> Column:
        entries = zip_with(
            names,
            values,
            lambda key, value: struct(key.alias("key"), value.alias("value")),
        )
        deduplicated = F.filter(
            entries,
            lambda entry, index: ~array_contains(
                F.slice(names, index + 2, size(names)), entry["key"]
            ),
        )
        all_distinct = size(array_distinct(names)) == size(names)
        return when(all_distinct, map_from_arrays(names, values)).otherwise(
            map_from_entries(deduplicated)
        )

    return let(keys, build_map)


def values_at(map_column: Column, keys: Sequence[str]) -> Column:
    """Return the map's values for ``keys`` as an array, or null if the map is null.

    Looking up dozens of keys individually would generate code that exceeds the JVM method size limit.
    """
    key_array = literal_array(keys)
    return let(
        map_column,
        lambda fields: when(
            fields.isNotNull(), transform(key_array, lambda key: fields[key])
        ),
    )


def json_entries(text: ColumnOrName) -> Column:
    """Parse a JSON object into a map, preserving field order and duplicate keys.

    Values are strings, and numbers and booleans keep their original formatting. Returns null unless the input
    is exactly one valid JSON object. To look up fields by name, use ``json_object``.
    """
    text = as_column(text)
    quoted_json = when(
        text.rlike(_REFORMATTED_NUMBER_PATTERN),
        regexp_replace(text, _NEXT_NUMBER_PATTERN, '$1"$2"'),
    ).otherwise(text)
    # The parser stops after one value, so append a sentinel that it must reach to detect trailing garbage.
    # The input cannot spoof the sentinel, because it is the input's own MD5 hash.
    wrapped = concat(lit("["), quoted_json, lit(',{"end":"'), md5(text), lit('"}]'))
    return let(
        from_json(wrapped, "array<map<string,string>>", _STRICT_JSON),
        lambda parsed: when(get(parsed, 1)["end"] == md5(text), get(parsed, 0)),
    )


def json_object(text: ColumnOrName) -> Column:
    """Parse a JSON object like ``json_entries``, but keep only the last value for each duplicate key."""
    return let(
        json_entries(text),
        lambda entries: last_wins_map(map_keys(entries), map_values(entries)),
    )


def drop_json_fields(text: ColumnOrName, prefix: str) -> Column:
    """Drop JSON fields whose names start with ``prefix``, preserving the type and formatting of other values."""

    def to_json_string(value: Column) -> Column:
        return btrim(to_json(array(value)), lit("[]"))

    def serialize_field(entry: Column, variant: Column) -> Column:
        is_string = schema_of_variant(variant) == "STRING"
        value = when(is_string, to_json_string(entry["value"])).otherwise(
            coalesce(entry["value"], lit("null"))
        )
        return when(
            ~entry["key"].startswith(prefix),
            concat(to_json_string(entry["key"]), lit(": "), value),
        )

    variant_values = map_values(from_json(as_column(text), "map<string,variant>"))
    serialized_fields = zip_with(
        map_entries(json_entries(text)), variant_values, serialize_field
    )
    return concat(lit("{"), array_join(serialized_fields, ", "), lit("}"))
