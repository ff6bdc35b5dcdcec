"""Numeric parsing of string columns. Invalid input returns null regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql.functions import substring_index, when

# Accepted formats. Patterns end in \z because Java's $ also matches before a trailing newline.
_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"^\s*[+-]?[0-9]+(?:\.[0-9]*)?\s*\z"
_BARE_FRACTION_PATTERN = r"^\s*[+-]?\.[0-9]*\s*\z"
_PRICE_PATTERN = r"^[0-9]{1,9}(?:\.[0-9]{1,2})?\z"


def strict_bigint(text: Column) -> Column:
    """Parse an optional sign and ASCII digits as a bigint, the format of CSV IDs and timestamps."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def lenient_int(text: Column, to: str = "bigint") -> Column:
    """Parse a decimal's integer part: ``' 12 '``, ``'+12'``, ``'012'`` and ``'12.7'`` return 12.

    Property values are entered manually, so padding and fractional parts are accepted. Values
    that overflow the integer type ``to`` return null.
    """
    integer_part = substring_index(text, ".", 1).try_cast(to)
    return when(text.rlike(_DECIMAL_PATTERN), integer_part).when(
        text.rlike(_BARE_FRACTION_PATTERN), 0
    )


def price_amount(text: Column) -> Column:
    """Parse a price with up to nine integer digits and two decimal places.

    Monetary values are validated strictly, so any other format returns null.
    """
    return when(text.rlike(_PRICE_PATTERN), text.try_cast("decimal(11,2)"))
