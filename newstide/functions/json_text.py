"""Strict parsing of potentially malformed JSON, one nesting level at a time.

Spark can return array elements and object fields as text, but a JSON string is then
indistinguishable from another type with the same characters. To preserve the type, every string is
prefixed with a one-character tag before parsing. In this module, a *value* is the tagged content of
a string, the JSON text of any other type, or null. For duplicate object keys the last occurrence
is used, matching browser behavior. Parsing does not depend on session settings or size limits.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    format_string,
    from_json,
    get,
    lit,
    regexp_replace,
    struct,
    substr,
    when,
    xxhash64,
)

from newstide.functions.fields import let

_STRING_TAG = "s"
_STRING_TAIL_PATTERN = r'((?:[^"\\]++|\\.)*+"?)'
_UNLIMITED = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": _UNLIMITED,
    "maxNumLen": _UNLIMITED,
    "maxStringLen": _UNLIMITED,
}


def parse_json_value(text: Column) -> Column:
    """Parse text containing exactly one JSON value; return null for any other input."""
    # Spark's parser ignores trailing content after the first value. To detect it, wrap the text in
    # an array with its hash as a sentinel, which is the second element only if nothing trails.
    sentinel = xxhash64(text).cast("string")
    tagged = regexp_replace(text, f'"{_STRING_TAIL_PATTERN}', f'"{_STRING_TAG}$1')
    parsed = from_json(
        format_string("[%s,%s]", tagged, sentinel),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return let(
        parsed, lambda elements: when(get(elements, 1) == sentinel, get(elements, 0))
    )


def serialize_json_value(value: Column) -> Column:
    """Convert an array or object back to plain JSON by removing the string tags."""
    return regexp_replace(value, f'"{_STRING_TAG}?{_STRING_TAIL_PATTERN}', '"$1')


def json_elements(value: Column) -> Column:
    """Return the elements of a JSON array, or null for any other type."""
    return when(
        value.startswith("["), from_json(value, "array<string>", _STRICT_JSON_OPTIONS)
    )


def extract_json_fields(value: Column, *names: str) -> Column:
    """Extract the named fields of a JSON object as a struct; return null for any other type."""
    tagged_ddl, plain_ddl = (
        ",".join(f"`{tag}{name}`:string" for name in names) for tag in (_STRING_TAG, "")
    )
    fields = from_json(value, f"struct<{tagged_ddl}>", _STRICT_JSON_OPTIONS).cast(
        f"struct<{plain_ddl}>"
    )
    return when(value.startswith("{"), fields)


def extract_json_string(value: Column) -> Column:
    """Return the untagged content of a JSON string, or null for any other type."""
    return when(value.startswith(_STRING_TAG), substr(value, lit(len(_STRING_TAG) + 1)))


def list_entry(value: Column) -> Column:
    """Parse a stored list entry into a string ``topic`` and integer ``count``, null if invalid."""

    def parse_entry(entry: Column) -> Column:
        count = coalesce(extract_json_string(entry["count"]), entry["count"]).try_cast(
            "bigint"
        )
        return struct(
            extract_json_string(entry["topic"]).alias("topic"), count.alias("count")
        )

    return let(extract_json_fields(value, "topic", "count"), parse_entry)
