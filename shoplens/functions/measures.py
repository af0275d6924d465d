"""Measure expressions: hour labels, checked 64-bit arithmetic and float rates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour_label(ts: Column | str) -> Column:
    """Two-digit hour of day, ``00`` to ``23``, of a wall-clock timestamp.

    ``hour`` of a ``timestamp_ntz`` involves no time zone; ``date_format`` is
    avoided because it goes through the session zone.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.lpad(F.hour(ts).cast("string"), 2, "0")


def checked_product(a: Column | str, b: Column | str) -> Column:
    """``a * b`` in 64 bits; null when either side is null; raises on overflow.

    The explicit check makes overflow fail whether or not ANSI mode is on.
    """
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    product = F.try_multiply(a, b)
    return F.when(
        product.isNull() & a.isNotNull() & b.isNotNull(),
        F.raise_error(F.lit("64-bit overflow in a product")),
    ).otherwise(product)


def checked_sum(value: Column | str) -> Column:
    """Aggregate: 64-bit sum of the non-null values, null when there are none.

    Raises instead of wrapping when the sum leaves the 64-bit range.  Both
    ``try_sum`` and ``count`` are partial aggregates, so the check adds no
    shuffle.
    """
    value = F.col(value) if isinstance(value, str) else value
    total = F.try_sum(value)
    return F.when(
        total.isNull() & (F.count(value) > 0),
        F.raise_error(F.lit("64-bit overflow in a sum")),
    ).otherwise(total)


def wrap_to_int32(total: Column | str) -> Column:
    """The signed 32-bit value congruent to ``total`` modulo 2^32, as a bigint.

    This is what a 32-bit accumulator prints: 3,000,000,000 becomes
    -1,294,967,296, and values already in range are unchanged.
    """
    total = F.col(total) if isinstance(total, str) else total
    return F.pmod(total + F.lit(2**31), F.lit(2**32)) - F.lit(2**31)


def rate_as_float(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` rounded to a 32-bit float, 1.0 when the denominator is 0.

    The quotient is computed in double precision and rounded once to float;
    for counts up to 2^24 that equals a true float32 division.
    """
    numerator = F.col(numerator) if isinstance(numerator, str) else numerator
    denominator = F.col(denominator) if isinstance(denominator, str) else denominator
    return (
        F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))
        .otherwise(F.lit(1.0))
        .cast("float")
    )
