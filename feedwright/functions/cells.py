"""Trim and cast string columns.

Each function tries a fast path for the most common format and falls back to slower, general
parsing for the remaining values.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedwright.functions.reuse import reusable

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Common placeholders for missing values.
MISSING_TOKENS = ("NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None")

INTEGER = r"[+-]?+[0-9]++"
DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
VALUE_LIMIT = 1e15


def matches(cell: Column, pattern: str) -> Column:
    """Check whether the entire cell matches a regex, ignoring surrounding whitespace."""
    return cell.rlike(rf"(?U)\A\s*+(?:{pattern})\s*+\z")


@reusable
def is_filled(cell: Column) -> Column:
    """Check whether the cell contains a non-whitespace character. Never returns null."""
    return cell.isNotNull() & cell.rlike(r"(?U)\S")


@reusable
def strip(cell: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(F.trim(cell), F.lit(WHITE_SPACE))


def null_if_missing(cell: Column, null_values: Sequence[str] = ()) -> Column:
    """Replace empty strings and any of ``null_values`` with null."""
    return F.when(~cell.isin("", *null_values), cell)


@reusable
def to_text(cell: Column) -> Column:
    """Trim whitespace, returning null if the result is empty."""
    trimmed = F.trim(cell)
    last_byte = F.substring(trimmed.cast("binary"), -1, 1)
    has_visible_ascii_ends = trimmed.between("!", "~") & last_byte.between(
        F.lit(b"!"), F.lit(b"~")
    )
    return F.when(has_visible_ascii_ends, trimmed).otherwise(
        null_if_missing(strip(cell))
    )


@reusable
def to_year(cell: Column) -> Column:
    """Parse a year of exactly four ASCII digits, returning null for any other input."""
    number = cell.try_cast("int")
    return F.when((F.octet_length(cell) == 4) & (number >= 1000), number).when(
        matches(cell, "[0-9]{4}"), strip(cell).cast("int")
    )


@reusable
def to_number(cell: Column) -> Column:
    """Parse an ASCII decimal number as a double, returning null if it is invalid or its magnitude is 1e15 or more.

    ``NaN`` and ``Infinity`` also become null: Spark sorts them highest, so they would rank first in every report.
    """
    number = strip(cell).cast("double")
    return F.when(
        F.trim(cell).rlike(r"\A-?+[0-9]{1,14}+(?:\.[0-9]*+)?+\z"), cell.cast("double")
    ).when(matches(cell, DECIMAL_PATTERN), F.when(F.abs(number) < VALUE_LIMIT, number))


@reusable
def to_whole_number(cell: Column) -> Column:
    """Parse an integer-valued number (``7``, ``7.0``, ``7e2``) as a bigint, or null if invalid or out of range."""
    # Check for a fractional part on the digit string, since any numeric cast would round a long fraction first.
    mantissa = F.regexp_extract(cell, "[0-9.]++", 0)
    exponent = F.when(
        cell.rlike("[eE]"),
        F.regexp_extract(cell, f"[eE]({INTEGER})", 1).try_cast("int"),
    ).otherwise(0)
    digits = F.rtrim(F.replace(mantissa, F.lit(".")), F.lit("0"))
    n_zeros = (
        exponent.cast("bigint")
        + F.length(F.substring_index(mantissa, ".", 1))
        - F.length(digits)
    )
    expanded = F.concat(
        F.regexp_extract(cell, "(-?)[0-9.]", 1),
        digits,
        F.repeat(F.lit("0"), n_zeros.cast("int")),
    )
    return F.when(cell.rlike(r"\A[0-9]{1,18}+\z"), cell.cast("bigint")).when(
        matches(cell, DECIMAL_PATTERN),
        F.when(digits == "", 0).when(
            n_zeros.between(0, 18), expanded.try_cast("bigint")
        ),
    )


def exact(value: Column, places: int = 15) -> Column:
    """Cast a cleaned value to decimal so that sums do not depend on row order.

    Decimal precision is capped at 38, and values have up to 15 integer digits. The default scale leaves 8 digits
    of headroom for large sums.
    """
    return value.cast(f"decimal({15 + places},{places})")


@reusable
def with_thousands(number: Column) -> Column:
    """Format a number as an integer with comma thousands separators, rounding half to even."""
    return F.format_number(number, 0)
