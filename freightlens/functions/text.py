"""Parsing of addresses and JSON text."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Spark's JSON parser accepts these two non-standard extensions by default.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Randomize the sentinel field name so it cannot collide with a field in the input.
_END_SENTINEL = f"end_{uuid.uuid4().hex}"


def address_part(address: Column | str, index: int) -> Column:
    """Return the trimmed comma-separated field at zero-based ``index``, or null if missing."""
    # Unlike ``split``, ``substring_index`` works on the raw bytes without allocating an array.
    prefix = F.substring_index(address, ",", index + 1)
    if not index:
        return F.trim(prefix)
    has_part = F.substring_index(address, ",", index) != prefix
    return F.when(has_part, F.trim(F.substring_index(prefix, ",", -1)))


def format_one_decimal(number: Column) -> Column:
    """Format a number as a string with one decimal place, e.g. ``3.0``."""
    return number.try_cast("decimal(38,1)").cast("string")


def format_message(template: str, *columns: str) -> Column:
    """Fill each ``%s`` in ``template`` from a string column, rendering nulls as "(unknown)"."""
    return F.format_string(
        template, *(F.coalesce(column, F.lit("(unknown)")) for column in columns)
    )


def parse_json_object(text: Column | str, schema: StructType) -> Column:
    """Parse text containing exactly one complete JSON object; return null for anything else.

    ``from_json`` alone partially parses truncated objects and ignores trailing content. To validate
    the syntax first, the text is wrapped in an array with a trailing sentinel that the parser only
    reaches after one well-formed object. Fields that do not match their schema type become null.
    """
    parsed_array = F.from_json(
        F.concat(F.lit("["), text, F.lit(f',{{"{_END_SENTINEL}":true}}]')),
        f"array<struct<{_END_SENTINEL}: boolean>>",
        STRICT_JSON_OPTIONS,
    )
    # An object without the sentinel field maps to false; any other element maps to null or true.
    sentinel_flags = F.transform(
        parsed_array,
        lambda item: F.when(item.isNotNull(), item[_END_SENTINEL].isNotNull()),
    )
    return F.when(
        sentinel_flags == F.lit([False, True]),
        F.from_json(text, schema, STRICT_JSON_OPTIONS),
    )
