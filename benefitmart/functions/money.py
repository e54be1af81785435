"""Fixed-point monetary arithmetic, so totals do not depend on row order or partitioning.

Amounts have six decimal places, and totals are rounded once to cents, half away from zero. Individual payments
are represented as *micros* (integer millionths). Spark sums, hashes and sorts these as primitive longs, whereas
a decimal of this precision would require several allocations per row.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, when

from benefitmart.columns import AMOUNT_TYPE, MONEY_TYPE, TOTAL_TYPE
from benefitmart.functions.numbers import (
    ColumnOrName,
    as_column,
    branch_on_type,
    int_div,
    sum_or_zero,
)
from benefitmart.rules import DEFAULT_RULES, Rules

MICROS_PER_UNIT = 1_000_000

_AMOUNT_PATTERN = r"\A *-?0*[0-9]{1,12}(\.[0-9]+)? *\z"
_AMOUNT_LIMIT = 1e12
_ONE_MICRO = Decimal(1) / MICROS_PER_UNIT
# Below this magnitude, the gap between adjacent doubles is much smaller than one micro.
_DOUBLE_LIMIT = 1e9


def is_malformed_amount(value: ColumnOrName) -> Column:
    """Flag non-null values that are not plain numbers below 10^12 in magnitude, e.g. ``"600,00"``, ``""`` or NaN."""
    value = as_column(value)
    is_valid = branch_on_type(
        value,
        text=value.cast("string").rlike(_AMOUNT_PATTERN),
        number=F.abs(value.try_cast("double")) < _AMOUNT_LIMIT,
    )
    return is_valid.eqNullSafe(False)


def to_amount(value: ColumnOrName) -> Column:
    """Cast a number or string to a decimal with scale 6. Undefined where :func:`is_malformed_amount` is true."""
    return as_column(value).try_cast(AMOUNT_TYPE)


def to_micros(value: ColumnOrName) -> Column:
    """Convert an amount to micros, falling back to :func:`to_amount` only if it is very large or needs rounding."""
    double_value = as_column(value).try_cast("double")
    micros = rint(double_value * MICROS_PER_UNIT)
    is_exact = (F.abs(double_value) < _DOUBLE_LIMIT) & (
        micros / MICROS_PER_UNIT == double_value
    )
    return when(is_exact, micros.cast("bigint")).otherwise(
        (to_amount(value) * MICROS_PER_UNIT).try_cast("bigint")
    )


def from_micros(micros: ColumnOrName) -> Column:
    """Convert micros to a decimal amount with scale 6."""
    return (as_column(micros) * _ONE_MICRO).cast(AMOUNT_TYPE)


def exact_sum(micros: ColumnOrName) -> Column:
    """Sum micros into an unrounded decimal amount, or null if all inputs are null.

    Whole and fractional parts are summed separately to avoid overflow, supporting up to 9 * 10^18 units and
    9 * 10^12 rows per group.
    """
    micros = as_column(micros)
    return (
        F.sum(int_div(micros, lit(MICROS_PER_UNIT)))
        + F.sum(micros % MICROS_PER_UNIT) * _ONE_MICRO
    )


def to_money(amount: ColumnOrName) -> Column:
    """Round to cents by casting to the fact table's decimal type."""
    return as_column(amount).cast(MONEY_TYPE)


def to_total(amount: ColumnOrName) -> Column:
    """Round to cents by casting to the wider decimal type used in reports."""
    return as_column(amount).cast(TOTAL_TYPE)


def total_of(amount: ColumnOrName) -> Column:
    """Sum decimal amounts exactly, treating nulls as 0, and round the result to cents."""
    return to_total(sum_or_zero(amount))


def sum_micros(micros: ColumnOrName) -> Column:
    """Sum micros into a decimal total, with the same null handling and rounding as :func:`total_of`."""
    return to_total(coalesce(exact_sum(micros), lit(0)))


def apply_uplift(
    total: ColumnOrName, period: ColumnOrName, rules: Rules = DEFAULT_RULES
) -> Column:
    """Apply the uplift factor to totals from ``rules.uplift_since`` onwards and round to cents.

    Totals for earlier or null months are only rounded.
    """
    total = as_column(total)
    uplifted_total = to_money(total * lit(rules.uplift_factor))
    return when(as_column(period) >= rules.uplift_since, uplifted_total).otherwise(
        to_money(total)
    )
