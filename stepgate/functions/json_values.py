"""Strict, type-aware parsing of JSON objects with Spark's built-in parser.

By default, `from_json` ignores trailing text and does not distinguish `12` from `"12"`, while
`parse_json` rejects duplicate keys. The input is therefore preprocessed in two ways. Every string
is prefixed with a marker to distinguish it from other types after parsing. A sentinel is also
appended after the object; the input cannot forge it because all input keys carry the marker.

In this module, a *member value* is a marker-prefixed string, the JSON text of any other value, or null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from stepgate.functions.columns import let, quote

_STRING_MARKER = "s"
_STRING_TOKEN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_ISO_SECONDS = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _parse_object(text: Column, object_type: str) -> Column:
    marked = F.regexp_replace(text, _STRING_TOKEN, f'"{_STRING_MARKER}$1')
    wrapped = F.concat(F.lit('{"items":['), marked, F.lit(',{"last":"yes"}]}'))
    parsed = F.from_json(
        wrapped, f"items ARRAY<{object_type}>, corrupt STRING", _STRICT_JSON_OPTIONS
    )

    def unwrap_if_valid(result: Column) -> Column:
        has_sentinel = F.get(result["items"], 1)["last"].isNotNull()
        return F.when(
            result["corrupt"].isNull() & has_sentinel, F.get(result["items"], 0)
        )

    return let(parsed, unwrap_if_valid)


def extract_members(text: Column, names: Sequence[str]) -> Column:
    """Return a struct of the named member values, or null if `text` is not a valid JSON object.

    Names must match exactly. For duplicate keys, the last value is used.
    """
    fields = ", ".join(f"{quote(_STRING_MARKER + name)}: STRING" for name in names)
    return let(
        _parse_object(text, f"STRUCT<{fields}, last: STRING>"),
        lambda parsed: F.when(
            parsed.isNotNull(),
            F.struct(*(parsed[_STRING_MARKER + name].alias(name) for name in names)),
        ),
    )


def extract_all_members(text: Column) -> Column:
    """Return all members as an array of (`name`, `value`) structs, or null if `text` is not a valid JSON object.

    Each `value` is a member value. For duplicate keys, the last value is used.
    """

    def deduplicate_members(entries: Column) -> Column:
        distinct = F.filter(
            entries,
            lambda entry, index: F.array_position(entries["key"], entry["key"])
            == index + 1,
        )
        return F.transform(
            distinct,
            lambda e: F.struct(
                as_string(e["key"]).alias("name"), e["value"].alias("value")
            ),
        )

    return let(
        F.reverse(F.map_entries(_parse_object(text, "MAP<STRING, STRING>"))),
        deduplicate_members,
    )


def is_json_null(text: Column) -> Column:
    return text.rlike(r"\A[ \t\r\n]*null[ \t\r\n]*\z")


def json_type(value: Column) -> Column:
    """Return 'null', 'string', 'array', 'object', 'boolean' or 'number' for a member value."""
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith(_STRING_MARKER), "string")
        .when(value.startswith("["), "array")
        .when(value.startswith("{"), "object")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def as_string(value: Column) -> Column:
    return F.when(
        value.startswith(_STRING_MARKER),
        F.substr(value, F.lit(len(_STRING_MARKER) + 1)),
    )


def as_integer(value: Column) -> Column:
    """Parse a 64-bit integer written without a fraction or exponent. Return null for any other value."""
    return value.try_cast("bigint")


def as_number(value: Column) -> Column:
    # The parser returns a number that overflows a double as "Infinity", including the quotes.
    return F.when(
        json_type(value) == "number", F.btrim(value, F.lit('"')).try_cast("double")
    )


def as_boolean(value: Column) -> Column:
    return F.when(value.isin("true", "false"), value == "true")


def as_timestamp(value: Column) -> Column:
    """Parse a timestamp string in the exact format 2025-01-31T08:15:00. Return null if it is invalid."""
    return F.when(
        value.rlike(rf"\A{_STRING_MARKER}{_ISO_SECONDS}"),
        as_string(value).try_cast("timestamp_ntz"),
    )


def parse_array_elements(value: Column) -> Column:
    """Return the elements of a JSON array as member values, or null if `value` is not an array."""
    return F.when(value.startswith("["), F.from_json(value, "ARRAY<STRING>"))
