"""Floating-point comparisons with tolerance, and other numeric helpers."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from skytally.functions import ColumnOrName, as_column

# The last digits of a floating-point mean depend on summation order, which varies between runs.
# Differences below this tolerance are ignored to keep threshold checks deterministic.
TOLERANCE = 1e-9

Operand = Column | str | float


def _operand_to_column(value: Operand) -> Column:
    return as_column(value) if isinstance(value, Column | str) else F.lit(value)


def exceeds(value: Operand, threshold: Operand) -> Column:
    """Check whether `value` exceeds `threshold` by at least `TOLERANCE`; null if either is null."""
    return _operand_to_column(value) - _operand_to_column(threshold) >= TOLERANCE


def within(value: Operand, bounds: tuple[float, float]) -> Column:
    """Check whether `value` is within the inclusive `bounds`, allowing for `TOLERANCE`."""
    low, high = bounds
    return ~exceeds(low, value) & ~exceeds(value, high)


def clamp(value: Operand, low: Operand, high: Operand) -> Column:
    """Clamp `value` between `low` and `high`, preserving nulls."""
    value = _operand_to_column(value)
    low = _operand_to_column(low)
    high = _operand_to_column(high)
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def total(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the given columns."""
    return reduce(operator.add, terms)


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the true conditions in each row, treating null as false."""
    return total(F.when(condition, 1).otherwise(0) for condition in conditions)


def any_true(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, using SQL three-valued logic."""
    return reduce(operator.or_, conditions)


def bitset_agg(bit_index: Column) -> Column:
    """Aggregate values from 0 to 30, such as months or hours, into an integer bitset.

    This allows distinct counts without the second shuffle that `count_distinct` requires.
    """
    bit = F.call_function("shiftleft", F.lit(1), bit_index)
    return F.coalesce(F.bit_or(bit), F.lit(0))


def bitset_to_array(bits: ColumnOrName) -> Column:
    """Decode a `bitset_agg` result into an ascending array of its members."""
    bits = as_column(bits)
    members = F.filter(
        F.lit(list(range(31))), lambda index: F.bit_get(bits, index) == 1
    )
    # Fast path for the common single-bit case: its index equals the number of bits below it.
    return F.when(F.bit_count(bits) == 1, F.array(F.bit_count(bits - 1))).otherwise(
        members
    )


def middle_of_sorted(
    values: ColumnOrName, count: Column | None = None
) -> tuple[Column, Column]:
    """Return the middle pair of an array or its first `count` items; identical for an odd count."""
    count = F.array_size(values) if count is None else count
    return F.get(values, F.shiftright(count - 1, 1)), F.get(
        values, F.shiftright(count, 1)
    )


def median_of_sorted(values: ColumnOrName, count: Column | None = None) -> Column:
    """Return the median of a sorted array or its first `count` items; null if empty."""
    lower, upper = middle_of_sorted(values, count)
    return (lower + upper) / 2


def sum_squared_deviations(value: ColumnOrName) -> Column:
    """Aggregate the sum of squared deviations from the mean; 0 if there are no values."""
    return F.coalesce(F.var_pop(value) * F.count(value), F.lit(0.0))


def sample_stddev(sum_sq_dev: ColumnOrName, count: ColumnOrName) -> Column:
    """Compute sample standard deviation from summed squared deviations; null if `count` < 2."""
    count = as_column(count)
    return F.when(
        count > 1, F.sqrt(F.greatest(as_column(sum_sq_dev), F.lit(0.0)) / (count - 1))
    )
