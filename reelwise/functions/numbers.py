"""Strict numeric parsing, and guards against NaN and infinity.

Spark's casts accept whitespace and suffixes such as ``4d``, so input is validated by regex first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, when

PLAIN_INTEGER = r"-?[0-9]+"
PLAIN_DECIMAL = r"-?[0-9]+(\.[0-9]+)?"

_SIGNED_INTEGER = r"[+-]?[0-9]+"
_ANY_NUMBER = r"\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)\s*"
_EPOCH_SECONDS = r"[0-9]{1,10}"

# Enough optional decimal places to format the smallest double without scientific notation.
_POSITIONAL_FORMAT = "0.0" + "#" * 330


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def _parse(text: Column, pattern: str, data_type: str) -> Column:
    return when(is_full_match(text, pattern), text.try_cast(data_type))


def signed_integer(text: Column) -> Column:
    """Parse a bigint, allowing a sign and leading zeros but no whitespace; null if invalid."""
    return _parse(text, _SIGNED_INTEGER, "bigint")


def any_number(text: Column) -> Column:
    """Parse a double, allowing surrounding whitespace, an exponent or NaN; null if invalid."""
    return _parse(text, _ANY_NUMBER, "double")


def plain_integer(text: Column) -> Column:
    """Parse a bigint from ASCII digits with an optional minus sign; null if invalid."""
    return _parse(text, PLAIN_INTEGER, "bigint")


def parse_decimal(text: Column) -> Column:
    """Parse a double from ASCII digits with an optional minus and fraction; null if invalid."""
    return _parse(text, PLAIN_DECIMAL, "double")


def parse_epoch_seconds(text: Column) -> Column:
    """Parse 1 to 10 ASCII digits, else null. Longer values are milliseconds sent by mistake."""
    return _parse(text, _EPOCH_SECONDS, "bigint")


def is_finite(col_name: str) -> Column:
    """Check whether the column is neither NaN nor infinite. Returns null for null input."""
    return F.abs(col_name) < float("inf")


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return when(is_finite(col_name), col(col_name))


def decimal_text(number: Column) -> Column:
    """Format as the shortest decimal with a fractional digit and no exponent: 4.0, 0.0001."""
    text = number.cast("string")
    positional = call_function("format_number", number, lit(_POSITIONAL_FORMAT))
    return when(text.contains("E"), positional).otherwise(text)


def single_bit_mask(bit_index: Column) -> Column:
    """Return a 64-bit mask with only the bit at ``bit_index`` (0 to 63) set."""
    return call_function("shiftleft", lit(1).cast("bigint"), bit_index.cast("int"))
