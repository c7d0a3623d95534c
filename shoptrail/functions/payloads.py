"""Wire format for clicks: one UTF-8 JSON object per message."""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    lit,
    octet_length,
    rtrim,
    struct,
    substring,
    to_json,
    translate,
    try_validate_utf8,
    when,
)

# Maps each click column to its JSON field name.
JSON_FIELD_NAMES = {
    "adjusted_timestamp": "adjustedTimestamp",
    "referrer": "referrer",
    "action": "action",
    "prev_page": "prevPage",
    "visitor": "visitor",
    "page": "page",
    "product": "product",
}

_TIMESTAMP_FIELD = JSON_FIELD_NAMES["adjusted_timestamp"]
_CLICK_JSON_SCHEMA = ", ".join(
    f"{field} {'bigint' if field == _TIMESTAMP_FIELD else 'string'}"
    for field in JSON_FIELD_NAMES.values()
)
# These names are randomized per application, so producers cannot spoof them in a message.
_SENTINEL_FIELD = f"end_{secrets.token_hex(12)}"
_CORRUPT_RECORD_FIELD = f"fault_{secrets.token_hex(12)}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_FIELD,
}
_JSON_WHITESPACE = " \t\r\n"


def encode_click() -> Column:
    """Serialize the click columns as a binary JSON message value."""
    fields = (col(column).alias(field) for column, field in JSON_FIELD_NAMES.items())
    return to_json(struct(*fields)).cast("binary")


def parse_value(value: Column, payload_schema: str = _CLICK_JSON_SCHEMA) -> Column:
    """Parse a message value without raising. Read the result with :func:`extract_click_columns`.

    ``from_json`` stops after the first object and ignores trailing content. To detect that, a
    sentinel field is inserted before the last brace. The parser reaches it only if that brace
    closes the first object.
    """
    text = value.cast("string")

    def strip_closing_brace(candidate: Column) -> Column:
        return when(
            candidate.endswith("}"), substring(value, 1, octet_length(candidate) - 1)
        )

    # Trimming scans the whole string, so it is only a fallback for the few values that need it.
    trimmed = rtrim(text, lit(_JSON_WHITESPACE))
    json_prefix = coalesce(
        strip_closing_brace(text), strip_closing_brace(trimmed)
    ).cast("string")
    with_sentinel = concat(json_prefix, lit(f',"{_SENTINEL_FIELD}":true}}'))
    schema = (
        f"{payload_schema}, {_SENTINEL_FIELD} boolean, {_CORRUPT_RECORD_FIELD} string"
    )
    return from_json(try_validate_utf8(with_sentinel), schema, _STRICT_JSON_OPTIONS)


def _is_well_formed(parsed: Column) -> Column:
    return parsed[_SENTINEL_FIELD] & parsed[_CORRUPT_RECORD_FIELD].isNull()


def extract_click_columns(parsed: Column) -> dict[str, Column]:
    """Extract click columns; all null unless the value is an object with an integer timestamp."""
    is_valid = _is_well_formed(parsed) & parsed[_TIMESTAMP_FIELD].isNotNull()
    return {
        column: when(is_valid, parsed[field])
        for column, field in JSON_FIELD_NAMES.items()
    }


def rejection_reason(value: Column) -> Column:
    """Return the rejection reason for a message value that is not a valid click."""
    is_nonempty_object = _is_well_formed(
        parse_value(value, f"{_TIMESTAMP_FIELD} string")
    )
    is_empty_object = translate(value.cast("string"), _JSON_WHITESPACE, "") == "{}"
    return (
        when(value.isNull(), "null_value")
        .when(is_nonempty_object | is_empty_object, "bad_timestamp")
        .otherwise("not_object")
    )
