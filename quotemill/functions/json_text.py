"""Strict, lossless parsing of JSON string columns.

By default, ``from_json`` accepts single quotes and ``NaN``, ignores trailing content after the first value, and parses
unquoted numbers as doubles. These expressions work around those limitations without leaving the JVM.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    lit,
    regexp_replace,
    rtrim,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"[0-9-][0-9.eE+-]*+"


def read_json(text: Column, schema: DataType | str) -> Column:
    """Parse ``text`` with ``schema``, disallowing non-standard JSON syntax."""
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def is_json_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one well-formed JSON object. The result is never null.

    The text is wrapped in an array and followed by a sentinel object containing its hash. The sentinel is parsed as
    the second element only if the parser consumed the entire text as a single value.
    """
    text_hash = xxhash64(text).cast("string")
    parsed = read_json(
        concat(lit("["), text, lit(',{"seal":"'), text_hash, lit('"}]')),
        "array<struct<seal:string>>",
    )
    hash_matches = transform(
        parsed,
        lambda element: when(
            element.isNotNull(), element["seal"].eqNullSafe(text_hash)
        ),
    )
    return hash_matches.eqNullSafe(array(lit(False), lit(True)))


def mark_values(text: Column) -> Column:
    """Add type markers to well-formed JSON: prefix strings and keys with ``s``, and quote numbers with an ``s`` suffix.

    When parsed as a string, a marked value keeps all its digits and its first character identifies its type.
    """
    return regexp_replace(text, f'"({_STRING_CONTENT})"|({_NUMBER})', '"$2s$1"')


def marked(key: str) -> str:
    """Return ``key`` with the prefix it has in marked JSON."""
    return f"s{key}"


def is_nested(value: Column) -> Column:
    """Check whether a value parsed as a string from marked JSON is an object or an array."""
    return value.startswith("{") | value.startswith("[")


def unmark_value(value: Column) -> Column:
    """Strip the type markers from a key or value parsed as a string from marked JSON.

    Return the content of a string, the literal of a number or boolean, or the JSON of an object or array with its
    original numeric literals preserved.
    """
    return (
        when(value.startswith("s"), substr(value, lit(2)))
        .when(
            is_nested(value),
            regexp_replace(value, f'(")s({_STRING_CONTENT}")|"({_NUMBER})s"', "$1$2$3"),
        )
        .otherwise(rtrim(value, lit("s")))
    )


def get_marked_type(value: Column) -> Column:
    """Return the JSON type of a value parsed as a string from marked JSON, based on its first character."""
    first_char = substring(value, 1, 1)
    return (
        when(value.isNull(), "null")
        .when(first_char == "s", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
