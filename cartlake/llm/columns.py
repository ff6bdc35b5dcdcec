"""Column expression helpers for processing long arrays and strings."""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    decode,
    encode,
    floor,
    lit,
    log2,
    make_valid_utf8,
    sequence,
    size,
    substring,
    transform,
    when,
)

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda reads it per element."""
    return transform(array(value), lambda x: func(x))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """Compute the inclusive prefix scan of an array under an associative operator (default: sum).

    Each pass doubles the stride. Appending to an accumulator array instead would copy it for every
    element, which takes quadratic time.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(initial: Column) -> Column:
        passes = sequence(lit(0), floor(log2(size(initial) + 0.5)))
        return aggregate(
            transform(passes, lambda n: F.pow(2, n).cast("int")), initial, scan_step
        )

    return let(values, scan)


def total(values: Column, zero: int | float = 0) -> Column:
    """Sum an array, using the type of ``zero`` for the result."""
    return aggregate(values, lit(zero), lambda acc, x: acc + x)


def extract_substrings(text: Column, spans: Column) -> Column:
    """Extract the substring ``[start, end)`` for each span, with offsets in code points.

    Slicing a fixed-width encoding avoids scanning from the start of the text for every span.
    """

    def extract_span(utf32: Column, span: Column) -> Column:
        span_bytes = substring(
            utf32, 4 * span["start"] + 1, 4 * (span["end"] - span["start"])
        )
        # The decoder strips one leading BOM, so prepend one to preserve any in the text itself.
        return decode(concat(lit(_BYTE_ORDER_MARK), span_bytes), "UTF-32")

    encoded = encode(text, "UTF-32")
    return let(
        encoded, lambda utf32: transform(spans, lambda span: extract_span(utf32, span))
    )


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit(""))
