"""Monetary arithmetic and ratios. Amounts stay decimal and are rounded once. Division by zero returns null."""

from decimal import Decimal

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column

MONEY = "decimal(38,2)"
UNROUNDED_MONEY = "decimal(38,10)"
GIB = 2**30

# When a decimal product or quotient needs more than 38 digits, Spark rounds it to scale 6, half away from zero.
# Double rounding could be off by one unit, so the helpers below shift the target digit to the sixth decimal place.
_WIDE_RESULT_SCALE = 6


def total(amount: ColumnOrName) -> Column:
    """Aggregate: return the sum rounded to cents, or null if there are no non-null values."""
    return F.sum(amount).cast(MONEY)


def sum_or_zero(amount: ColumnOrName, data_type: str = MONEY) -> Column:
    """Aggregate: return the sum, or 0 if there are no non-null values."""
    return or_zero(F.sum(amount)).cast(data_type)


def mean(amount: ColumnOrName) -> Column:
    """Aggregate: return the unrounded mean. Spark's ``avg`` only increases a decimal's scale by four."""
    return F.try_divide(F.sum(amount).cast("double"), F.count(amount))


def or_zero(value: ColumnOrName) -> Column:
    return F.coalesce(value, F.lit(0))


def pct(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as an unrounded percentage."""
    return F.try_divide(
        as_column(numerator).cast("double") * 100, as_column(denominator).cast("double")
    )


def pct_of_total_rows() -> Column:
    """Aggregate: return each group's percentage of the total row count.

    The window moves all groups to a single partition, so use it only with low-cardinality grouping keys.
    """
    return pct(F.count("*"), F.sum(F.count("*")).over(Window.partitionBy()))


def pct_change(value: ColumnOrName, base: ColumnOrName) -> Column:
    """Return the unrounded percentage change from ``base`` to ``value``."""
    return pct(as_column(value) - as_column(base), base)


def round_float_noise(value: Column) -> Column:
    """Round off floating-point error, so that a value equal to a threshold is never treated as crossing it."""
    return F.round(value, 9)


def exceeds(value: Column, threshold: Column) -> Column:
    """Check ``value > threshold``, tolerating floating-point error between doubles computed in different ways."""
    return round_float_noise(value - threshold) > 0


def rounded_pct(
    numerator: ColumnOrName, denominator: ColumnOrName, digits: int, precision: int = 38
) -> Column:
    """Return ``numerator / denominator`` as a percentage, rounded half away from zero to ``digits`` (at most 4)."""
    scale_factor = 10 ** (_WIDE_RESULT_SCALE - 2 - digits)
    divisor = (
        as_column(denominator)
        if scale_factor == 1
        else as_column(denominator) * scale_factor
    )
    ratio = F.try_divide(
        as_column(numerator).cast(UNROUNDED_MONEY), divisor.cast(UNROUNDED_MONEY)
    )
    return (ratio * (100 * scale_factor)).cast(f"decimal({precision},{digits})")


def value_in_cents(
    quantity: ColumnOrName, price: ColumnOrName, rate: ColumnOrName
) -> Column:
    """Return the exact product of three decimals, rounded once to cents."""
    scale_factor = 10 ** (_WIDE_RESULT_SCALE - 2)
    scaled_product = (
        as_column(quantity)
        * as_column(price)
        * (as_column(rate) * F.lit(Decimal(1) / scale_factor))
    )
    return (scaled_product * scale_factor).cast(MONEY)


def unrounded_difference(amount: ColumnOrName, deduction: ColumnOrName) -> Column:
    """Return ``amount - deduction`` at scale 10. Operands use precision 37 so that Spark doesn't reduce the scale."""
    return as_column(amount).cast("decimal(37,10)") - as_column(deduction).cast(
        "decimal(37,10)"
    )
