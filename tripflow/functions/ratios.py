"""Ratios of exact totals, as doubles for reporting or exact keys for sorting and comparison."""

from pyspark.sql import Column
from pyspark.sql.functions import array, call_function, try_divide, when

_DIGIT_BLOCK = 10**18


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator` as a double, or null if the denominator is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def exact_average(total: Column, count: Column) -> Column:
    """Return an exact sort and comparison key for the monetary average `total / count`.

    Doubles are too imprecise: 0.3 / 3 differs from 0.1 / 1, and close averages of large groups
    compare equal. The key is the quotient in cents followed by 36 decimal places of long division,
    which distinguishes any two unequal averages of up to 10**18 rows. It is null if `total` is null.
    """
    dividend = (total * 100).cast("decimal(38,0)")
    digit_blocks = []
    for _ in range(3):
        digit_blocks.append(call_function("div", dividend, count))
        dividend = (dividend % count).cast("decimal(19,0)") * _DIGIT_BLOCK
    return when(total.isNotNull(), array(*digit_blocks))
