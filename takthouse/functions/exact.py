"""Integer ratios with exact half-away-from-zero rounding.

Floating-point and decimal division already round the quotient, so rounding again can leave the last digit off by one.
To avoid double rounding, these functions truncate the quotient one digit past the target scale and round on that digit.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, nullif, when

MAX_BIGINT = 2**63 - 1


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Divide integers, decimals or intervals, discarding the remainder."""
    return call_function("div", dividend, divisor)


def widen_integer(number: Column) -> Column:
    """Cast an integer to decimal(19,0) to avoid 64-bit overflow in multiplication."""
    return number.cast("decimal(19,0)")


def exact_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Return `numerator / denominator` as decimal(18, scale), or null if the denominator is zero."""
    scaled_quotient = _truncated_divide(numerator, denominator, scale + 1)
    return (scaled_quotient * lit(Decimal(1).scaleb(-scale - 1))).cast(
        f"decimal(18,{scale})"
    )


def rounded_divide(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator` rounded to the nearest bigint, or null if the denominator is zero."""
    return integer_divide(
        F.round(_truncated_divide(numerator, denominator, 1), -1), lit(10)
    )


def exact_percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total` to two decimal places, or 0 if the total is zero."""
    return coalesce(
        exact_ratio(widen_integer(part) * 100, total, 2), lit(0).cast("decimal(18,2)")
    )


def _truncated_divide(numerator: Column, denominator: Column, scale: int) -> Column:
    dividend = numerator * lit(10**scale).cast("bigint")
    divisor = nullif(denominator, lit(0))
    # Decimal division is much slower, so use it only for the rare dividends that overflow a bigint.
    fast_path = when(
        F.abs(dividend) <= MAX_BIGINT, integer_divide(dividend.cast("bigint"), divisor)
    )
    return fast_path.otherwise(integer_divide(dividend, divisor))
