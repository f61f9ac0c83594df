"""Strict JSON parsing with explicit schemas.

``from_json`` already converts a mistyped or overflowing number to null and keeps the other
fields. It is lenient in two ways that would let invalid documents through: it ignores anything
after the first value, and it accepts any value for a string field.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    inline_outer,
    lit,
    schema_of_variant,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from gavel.schemas import STRING, make_schema

# Declare string fields with this type and extract them with string_value.
JSON_VARIANT = VariantType()

_PARSER_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_KEY = "gavel_end_of_document"


def parse(json_col: Column | str, schema: DataType) -> Column:
    """Parse standard JSON with the given ``schema``."""
    return from_json(json_col, schema, _PARSER_OPTIONS)


def parse_to_columns(json_col: Column | str, schema: StructType) -> Column:
    """Parse JSON into one column per field of ``schema``, for use in a ``select``.

    Using a generator ensures that each string is parsed once. With a plain projection, Spark
    would inline the parse expression into every downstream filter on a field.
    """
    return inline_outer(array(parse(json_col, schema)))


def is_valid_json_object(json_col: str) -> Column:
    """Check whether the column holds exactly one well-formed JSON object; false for null.

    The text is parsed as the first element of an array whose second element is a sentinel. The
    parser reaches the sentinel only if the text is not truncated and has no trailing content.
    """
    wrapped = concat(lit("["), col(json_col), lit(f',{{"{_SENTINEL_KEY}":""}}]'))
    elements = parse(wrapped, ArrayType(make_schema(**{_SENTINEL_KEY: STRING})))
    is_sentinel = transform(
        elements, lambda e: when(e.isNotNull(), e[_SENTINEL_KEY].isNotNull())
    )
    return is_sentinel.eqNullSafe(lit([False, True]))


def is_string(value: Column) -> Column:
    """Check whether a ``JSON_VARIANT`` field holds a JSON string."""
    return schema_of_variant(value) == "STRING"


def string_value(field: str) -> Column:
    """Extract the string from a ``JSON_VARIANT`` field; null unless it holds a JSON string."""
    return when(is_string(col(field)), col(field).cast("string"))
