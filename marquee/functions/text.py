"""Text rendering used by reports and ordering rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_decimal(value: str | Column, pattern: str = "0.00") -> Column:
    """Render a double with a fixed decimal pattern.

    ``format_number`` with a pattern string formats with Java's
    ``DecimalFormat``: half-even rounding on the exact binary value, '.' as the
    decimal point and no grouping unless the pattern asks for it, so 4.625
    renders as ``4.62`` and 4.405 as ``4.41``.
    """
    return F.call_function("format_number", _col(value), F.lit(pattern))


def text_key(value: str | Column, suffix: str = "") -> Column:
    """An ordering key that compares ids as decimal text (``10`` before ``2``)."""
    key = _col(value).cast("string")
    return F.concat(key, F.lit(suffix)) if suffix else key


def whole_number_text(value: str | Column) -> Column:
    """A double as text, with no fraction when it is whole (25.0 -> '25')."""
    c = _col(value)
    whole = (c == F.floor(c)) & (F.abs(c) < F.lit(1e15))
    return F.when(whole, c.cast("bigint").cast("string")).otherwise(c.cast("string"))
