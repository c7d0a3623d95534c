"""TSV format for clicks: seven tab-separated fields with no quoting or escaping."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    nullif,
    size,
    split,
    when,
)

from shoptrail.schemas import CLICK_FIELDS, CLICK_TEXT_FIELDS

SEPARATOR = "\t"
NULL_MARKER = "null"
STATUS_LOADED = "loaded"

# Up to 18 digits always fit in a bigint.
_TIME_PATTERN = r"\A-?[0-9]{1,18}\z"


def format_line() -> Column:
    """Format the click columns as a line, writing nulls as ``null`` to preserve field positions."""
    fields = (
        coalesce(col(name).cast("string"), lit(NULL_MARKER)) for name in CLICK_FIELDS
    )
    return concat_ws(SEPARATOR, *fields)


def split_line(line: Column | str) -> Column:
    """Split a line into fields, including empty and trailing ones."""
    return split(line, SEPARATOR, -1)


def get_line_status(fields: Column) -> Column:
    """Return ``loaded`` if a line's fields are valid, otherwise the first validation error."""
    return (
        when(size(fields) != len(CLICK_FIELDS), "field_count")
        .when(get(fields, 0).rlike(_TIME_PATTERN), STATUS_LOADED)
        .otherwise("bad_timestamp")
    )


def click_from_fields(fields: Column) -> dict[str, Column]:
    """Extract the click columns from the fields of a valid line."""
    text_columns = {
        name: nullif(get(fields, index), lit(NULL_MARKER))
        for index, name in enumerate(CLICK_TEXT_FIELDS, start=1)
    }
    return {"adjusted_timestamp": get(fields, 0).try_cast("bigint"), **text_columns}
