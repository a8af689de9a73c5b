"""Strict JSON Lines parsing and helpers shared by all text formats."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITE_SPACE = " \t\n\v\f\r"

# Fast path: objects with only string values (nearly all messages) need no further validation.
_VALID_STRING = r'"(?:[^"\\\x00-\x1F]++|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+"'
_STRING_FIELD = f"{_VALID_STRING}: ?{_VALID_STRING}"
_OBJECT_OF_STRINGS = rf"\A\{{{_STRING_FIELD}(?:, ?{_STRING_FIELD})*+\}}\z"

_ANY_STRING = r'"([^"\\]*+(?:\\.[^"\\]*+)*+"?)'
_STRING_PREFIX = "s"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def decode(content: Column, encoding: str = "UTF-8") -> Column:
    """Decode bytes to a string. Invalid UTF-8 becomes U+FFFD, whereas `F.decode` would fail."""
    if encoding.upper() == "UTF-8":
        return F.make_valid_utf8(content.cast("string"))
    return F.decode(content, encoding)


def is_blank(text: Column | str) -> Column:
    """Check whether a string is empty or contains only ASCII whitespace."""
    return F.regexp_like(text, F.lit(rf"\A[{ASCII_WHITE_SPACE}]*+\z"))


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expression once per row, however often the resulting column is referenced.

    Catalyst inlines an expression into every filter it pushes down. It cannot push a filter
    through a generator, so expensive parsers are wrapped in a single-row generator.
    """
    return F.explode(F.array(expr))


def parse_json_strings(line: Column | str, field_names: Sequence[str]) -> Column:
    """Parse top-level string fields into a struct, or null if the line is not one JSON object.

    Missing and non-string fields are null. For duplicate keys, the last value is used. Lines that
    exceed the parser's limits (numbers over 1,000 digits, or nesting about 1,000 levels deep) also
    return null.
    """
    parsed = F.from_json(line, ", ".join(f"{name} string" for name in field_names))
    has_only_strings = F.regexp_like(line, F.lit(_OBJECT_OF_STRINGS))
    return F.when(has_only_strings, parsed).otherwise(
        _parse_json_strict(line, field_names)
    )


def parse_json_integer(line: Column | str, *path: str) -> Column:
    """Extract the JSON value at `path`, or null if it is not a 64-bit integer literal."""
    value = F.regexp_replace(line, _ANY_STRING, f'"{_STRING_PREFIX}$1')
    for name in path:
        prefixed_name = _STRING_PREFIX + name
        value = F.from_json(value, f"{prefixed_name} string", _STRICT_JSON_OPTIONS)[
            prefixed_name
        ]
    return F.regexp_substr(value, F.lit(r"\A-?[0-9]+\z")).try_cast("bigint")


def _parse_json_strict(line: Column | str, field_names: Sequence[str]) -> Column:
    """Parse JSON string fields without type coercion, rejecting trailing content.

    `from_json` alone coerces `5` to "5" and ignores anything after the first value. To detect both,
    every string (including keys) gets a prefix that no other value starts with, and an `end`
    sentinel is appended. The prefix also prevents the input from spoofing the sentinel.
    """
    prefixed = F.regexp_replace(line, _ANY_STRING, f'"{_STRING_PREFIX}$1')
    wrapped = F.concat(F.lit('{"items":['), prefixed, F.lit(',{"end":true}]}'))
    fields = ", ".join(f"{_STRING_PREFIX}{name}: string" for name in field_names)
    schema = f"items array<struct<{fields}, end: boolean>>, corrupt string"

    def strip_prefix(value: Column) -> Column:
        return F.when(value.startswith(_STRING_PREFIX), F.substr(value, F.lit(2)))

    def unwrap(parsed: Column) -> Column:
        item = F.get(parsed["items"], 0)
        sentinel = F.get(parsed["items"], 1)
        is_complete = parsed["corrupt"].isNull() & item.isNotNull() & sentinel["end"]
        strings = (
            strip_prefix(item[_STRING_PREFIX + name]).alias(name)
            for name in field_names
        )
        return F.when(is_complete, F.struct(*strings))

    return F.transform(
        F.array(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)), unwrap
    )[0]
