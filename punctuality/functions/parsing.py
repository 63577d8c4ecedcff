"""Lenient parsers for string columns: malformed input yields null instead of an error, regardless of ANSI mode.

A regex with many optional parts costs more than the cast it guards, so common formats are checked first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"^\s*[+-]?\d+\.\d*\s*$"
_BARE_FRACTION_PATTERN = r"^\s*[+-]?\.\d+\s*$"
_PLAIN_TIMESTAMP_PATTERN = r"^\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d\z"
_ISO_TIMESTAMP_PATTERN = r"^\s*\d{4}(?:-\d\d(?:-\d\d(?:[T ]\d\d(?::\d\d(?::\d\d(?:\.\d+)?(?:Z|[+-]\d\d(?::?\d\d)?)?)?)?)?)?)?\s*$"


def split_lines(text: Column | str) -> Column:
    """Split text on LF, CRLF or CR. Blank lines are preserved, but a trailing newline does not add one."""
    lines = F.split(text, r"\r\n|\n|\r")
    has_trailing_newline = (F.element_at(lines, -1) == "").cast("int")
    return F.slice(lines, 1, F.size(lines) - has_trailing_newline)


def parse_int(text: Column) -> Column:
    """Parse an int, truncating any fraction: ``12.7`` is 12 and ``.5`` is 0. Returns null on 32-bit overflow."""
    return (
        F.when(text == "", None)
        .when(~text.contains("."), text.try_cast("int"))
        .when(
            text.rlike(_DECIMAL_PATTERN),
            F.substring_index(text, ".", 1).try_cast("int"),
        )
        .when(text.rlike(_BARE_FRACTION_PATTERN), 0)
    )


def parse_time(text: Column) -> Column:
    """Parse an ISO timestamp with a ``T`` or space separator and optional fractional seconds and offset.

    Partial timestamps resolve to the start of their period. The regex rejects values that a plain cast would accept,
    such as ``12:30``, which would resolve to the current date.
    """
    return F.when(
        (text != "")
        & (text.rlike(_PLAIN_TIMESTAMP_PATTERN) | text.rlike(_ISO_TIMESTAMP_PATTERN)),
        F.try_to_timestamp(text),
    )


def parse_flag(text: Column) -> Column:
    """Parse ``1``/``true`` and ``0``/``false`` as booleans. Case-insensitive; whitespace is not trimmed."""
    lowercase_text = F.lower(text)
    return F.when(lowercase_text.isin("1", "true"), True).when(
        lowercase_text.isin("0", "false"), False
    )


def day_label(text: Column) -> Column:
    """Extract the ``yyyy-MM-dd`` part of a valid timestamp formatted exactly as ``yyyy-MM-dd HH:mm:ss``."""
    is_valid = (
        text.rlike(_PLAIN_TIMESTAMP_PATTERN) & F.try_to_timestamp(text).isNotNull()
    )
    return F.when(is_valid, F.substring_index(text, " ", 1))


def parse_as(text: Column, data_type: str) -> Column:
    """Parse text as one of the data types in the event schema."""
    if data_type == "string":
        return text
    return {"int": parse_int, "timestamp": parse_time, "boolean": parse_flag}[
        data_type
    ](text)
