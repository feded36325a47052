"""Decimal arithmetic that rounds once, half away from zero.

When a product or quotient needs more than 38 digits, Spark reduces its scale to as low as six. Rounding again to
a report's scale causes double-rounding errors near ties, so these functions keep intermediate results exact.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    floor,
    lit,
    pmod,
    signum,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

from quotemill.schemas import MONEY, PERCENT

_INTEGER_DECIMAL = DecimalType(31, 0)


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the quotient as a 64-bit integer, truncated towards zero."""
    return call_function("div", dividend, divisor)


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Return the quotient as a double, or null if the divisor is zero."""
    return try_divide(dividend.cast("double"), divisor.cast("double"))


def percent_change(value: Column, base: Column) -> Column:
    """Return the percentage change from ``base`` to ``value`` as a double, or null if ``base`` is zero."""
    return 100 * safe_divide(value - base, base)


def percent_of(part: Column, total: Column) -> Column:
    """Return ``100 * part / total`` rounded to two decimal places, or null if ``total`` is zero.

    Spark rounds the quotient of two monetary amounts to six decimal places. Dividing ``part`` by 100 first aligns
    those with the two decimal places of the percentage, so the result is rounded only once.
    """
    scaled_ratio = try_divide(
        part.cast(MONEY) * lit(Decimal("0.01")), total.cast(MONEY)
    )
    return (scaled_ratio.cast(DecimalType(PERCENT.precision, 6)) * 10_000).cast(PERCENT)


def exact_mean(value: Column, dtype: DecimalType) -> Column:
    """Aggregate a ``dtype`` column to the mean of its non-null values in the same type, or null if there are none.

    Spark rounds the quotient of a 38-digit decimal once, to the dividend's scale with a minimum of six. Types with a
    smaller scale are therefore rescaled to six, then scaled back in two parts to avoid precision loss.
    """
    total = F.sum(value).cast(DecimalType(38, dtype.scale))
    count = F.count(value)
    if dtype.scale >= 6:
        return try_divide(total, count).cast(dtype)
    factor = 10 ** (6 - dtype.scale)
    scaled_mean = try_divide(total * lit(1 / Decimal(factor)), count)
    return (floor(scaled_mean) * factor).cast(dtype) + (
        pmod(scaled_mean, lit(1)) * factor
    ).cast(dtype)


def _partial_products(price: Column, factor: Column) -> tuple[Column, Column]:
    """Return two exact partial products that sum to ``price * factor``, for values with eight decimal places.

    The full product needs 47 digits, so the price is split at 10^8. The high-order product is an integer, and the
    low-order product fits without precision loss.
    """
    low_part = (price % 100_000_000).cast(DecimalType(16, 8))
    high_part = (price - low_part).cast(DecimalType(20, 0))
    return (high_part * factor).cast(_INTEGER_DECIMAL), low_part * factor


def dollar_change(price: Column, change_pct: Column) -> Column:
    """Return ``price * change_pct / 100`` in dollars, rounded to the nearest cent."""
    high_cents, low_cents = _partial_products(price, change_pct)
    return (
        (high_cents + low_cents.cast(_INTEGER_DECIMAL)) * lit(Decimal("0.01"))
    ).cast(MONEY)


def compare_change(price: Column, base: Column, pct: Column) -> Column:
    """Return -1, 0 or 1 if the percentage change from ``base`` to ``price`` is below, equal to or above ``pct``.

    The result is null if ``base`` is zero. The comparison is exact for all prices, and for percentages below 10^11
    with up to eight decimal places.
    """
    scaled_change = (price - base) * lit(Decimal(100))
    high, low = _partial_products(base, pct.cast(DecimalType(19, 8)))
    integer_diff = floor(scaled_change) - high - floor(low)
    fractional_diff = pmod(scaled_change, 1) - pmod(low, 1)
    sign = when(integer_diff == 0, signum(fractional_diff)).otherwise(
        signum(integer_diff)
    )
    return when(base != 0, sign * signum(base)).cast("int")


def price_ratio_sort_key(price: Column, base: Column) -> Column:
    """Return a sort key for ``price / base``, accurate to 23 decimal places.

    Equal ratios produce equal keys. Requires ``0 < price <= base``.
    """
    unscaled_price = (price * 100_000_000).cast(DecimalType(28, 0))
    return unscaled_price * 1_000_000_000 / base
