"""Strict JSON parsing that accepts exactly one well-formed value.

``from_json`` ignores content after the first value and coerces a single object to a one-element array. To reject both
cases, the input is parsed as the first element of a two-element array. The second element is a sentinel (``seal``)
derived from the input's hash, which is parsed in that position only if the input is exactly one complete value.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    coalesce,
    col,
    concat,
    exists,
    from_json,
    get,
    isnull,
    lit,
    map_keys,
    map_values,
    size,
    when,
    xxhash64,
)

from tablewatch.functions.extreme_json import sanitize_json
from tablewatch.functions.values import evaluate_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}


def parse_object(text: Column | str, fields_ddl: str) -> Column:
    """Parse a single JSON object into a struct with the given fields. Return null for any other input."""
    return _parse(text, f"struct<{fields_ddl}, seal string>")


def parse_objects(text: Column | str, fields_ddl: str) -> Column:
    """Parse a single JSON array of objects into structs with the given fields. Return null for any other input."""
    return _parse(text, f"array<struct<{fields_ddl}, seal string>>", listed=True)


def member_names(text: Column | str) -> Column:
    """Return the distinct top-level keys of a single JSON object, or null for any other input."""
    names = map_keys(_parse(text, "map<string, string>"))
    long_names = sanitize_json(_to_column(text))["long_names"]
    restored_names = concat(
        array_except(names, map_keys(long_names)), map_values(long_names)
    )
    return array_distinct(when(size(long_names) > 0, restored_names).otherwise(names))


def _to_column(text: Column | str) -> Column:
    return col(text) if isinstance(text, str) else text


def _parse(text: Column | str, schema: str, listed: bool = False) -> Column:
    sentinel = xxhash64(text).cast("string")
    text = coalesce(sanitize_json(_to_column(text))["text"], text)
    prefix, suffix = (',[{"seal":', "}]]") if listed else (',{"seal":', "}]")
    wrapped_json = concat(lit("["), text, lit(prefix), sentinel, lit(suffix))

    def validate_and_unwrap(pair: Column) -> Column:
        value, trailer = get(pair, 0), get(pair, 1)
        is_valid = (size(pair) == 2) & (
            (get(trailer, 0) if listed else trailer)["seal"] == sentinel
        )
        return when(is_valid & ~exists(value, isnull) if listed else is_valid, value)

    return evaluate_once(
        from_json(wrapped_json, f"array<{schema}>", _STRICT_JSON_OPTIONS),
        validate_and_unwrap,
    )
