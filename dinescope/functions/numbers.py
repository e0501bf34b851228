"""Exact ratios.

`round(avg(x), 2)` rounds twice, because a decimal average is already rounded and a double average
depends on summation order. These expressions divide integer totals instead, so report results are
deterministic regardless of partitioning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for the product of a sum and a count over trillions of rows.
_EXACT_INTEGER_TYPE = "decimal(38,0)"


def to_exact_decimal(value: Column | str) -> Column:
    """Cast an integer to a decimal type wide enough to multiply without overflow."""
    return (F.col(value) if isinstance(value, str) else value).cast(_EXACT_INTEGER_TYPE)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide without converting to floating point, truncating towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def rounded_ratio(total: Column | str, count: Column | str, places: int) -> Column:
    """Return `total / count` rounded once, half away from zero; null if `count` is 0."""
    # Truncating after one extra digit preserves enough precision to round correctly.
    factor = 10 ** (places + 1)
    return (
        F.round(
            integer_divide(to_exact_decimal(total) * factor, F.nullifzero(count)), -1
        )
        / factor
    )


def rounded_ratio_half_even(
    total: Column | str, count: Column | str, places: int
) -> Column:
    """Return `total / count` rounded once, half to even; null if `count` is 0."""
    factor = 10**places
    scaled = to_exact_decimal(total) * factor
    count = F.nullifzero(to_exact_decimal(count))
    remainder = F.pmod(scaled, count)
    quotient = integer_divide(scaled - remainder, count)
    should_round_up = (remainder * 2 > count) | (
        (remainder * 2 == count) & (quotient % 2 != 0)
    )
    return (quotient + should_round_up.cast("bigint")) / factor
