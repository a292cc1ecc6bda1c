"""Render rows as worksheet XML with Spark expressions, so Python only has to zip the output."""

from itertools import islice, product
from string import ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    format_string,
    isnan,
    lit,
    regexp_replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from ticketlake.functions.columns import as_column, literal_array
from ticketlake.functions.dates import timestamp_literal
from ticketlake.sources.xlsx import BOOLEAN, DATE, EPOCH_1900, NUMBER, TEXT

# For each cell type, the markup between the cell reference and the value, and the markup after the value.
_CELL_MARKUP = {
    TEXT: ('" t="inlineStr"><is><t xml:space="preserve">', "</t></is></c>"),
    NUMBER: ('"><v>', "</v></c>"),
    BOOLEAN: ('" t="b"><v>', "</v></c>"),
    DATE: ('" s="1"><v>', "</v></c>"),
}

# These characters are illegal in XML, so XLSX escapes them as _xHHHH_.
_ILLEGAL_XML_CHARS = r"[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]"
_RESERVED_XML_CHARS = r"[&<>\r]"


def header_xml(schema: StructType) -> Column:
    """Render the column names as the worksheet's header row."""
    return _row(literal_array(schema.names), [TEXT] * len(schema), lit(1))


def row_xml(schema: StructType, row_number: Column) -> Column:
    """Render the schema's columns as typed cells in worksheet row ``row_number``. Null and NaN are left empty."""
    cell_types, values = zip(*map(_to_cell_value, schema))
    return _row(array(*values), cell_types, row_number)


def _to_cell_value(field: StructField) -> tuple[str, Column]:
    value = as_column(field.name)
    if isinstance(field.dataType, NumericType):
        return NUMBER, when(~isnan(value - value), value.cast("string"))
    if isinstance(field.dataType, BooleanType):
        return BOOLEAN, value.cast("int").cast("string")
    if isinstance(field.dataType, (DateType, TimestampType, TimestampNTZType)):
        seconds = (value.cast("timestamp_ntz") - timestamp_literal(EPOCH_1900)).cast(
            "decimal(18,6)"
        )
        return DATE, (seconds.cast("double") / 86_400).cast("string")
    return TEXT, value.cast("string")


def _row(values: Column, cell_types: list[str], row_number: Column) -> Column:
    column_letters = (
        "".join(letters)
        for width in (1, 2, 3)
        for letters in product(ascii_uppercase, repeat=width)
    )
    prefixes = literal_array(
        f'<c r="{letters}' for letters in islice(column_letters, len(cell_types))
    )
    infixes, suffixes = (
        literal_array(part)
        for part in zip(*[_CELL_MARKUP[cell_type] for cell_type in cell_types])
    )
    row_ref = row_number.cast("string")
    cells = transform(
        values,
        lambda value, i: concat(
            prefixes[i], row_ref, infixes[i], _escape_xml(value), suffixes[i]
        ),
    )
    return concat(
        lit('<row r="'), row_ref, lit('">'), array_join(cells, ""), lit("</row>")
    )


def _escape_xml(text: Column) -> Column:
    def escape_char(char: Column) -> Column:
        code_point = F.ascii(char)
        when_illegal = when(
            char.rlike(_ILLEGAL_XML_CHARS), format_string("_x%04X_", code_point)
        )
        return when_illegal.when(
            char.rlike(_RESERVED_XML_CHARS), format_string("&#%d;", code_point)
        ).otherwise(char)

    underscores_escaped = regexp_replace(text, "_(?=x[0-9A-Fa-f]{4}_)", "_x005F_")
    escaped = array_join(transform(split(underscores_escaped, ""), escape_char), "")
    return when(
        text.rlike(f"[{_ILLEGAL_XML_CHARS}{_RESERVED_XML_CHARS}]")
        | text.contains("_x"),
        escaped,
    ).otherwise(text)
