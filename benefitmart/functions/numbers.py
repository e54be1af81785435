"""Numeric column helpers shared by the parsers and reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    get,
    lit,
    shiftright,
    sort_array,
    struct,
    try_divide,
    typeof,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def branch_on_type(value: Column, *, text: Column, number: Column) -> Column:
    """Return ``text`` if ``value`` is a string column, otherwise ``number``.

    ``typeof`` is constant-folded, so the optimizer prunes the unused branch and typed files skip string parsing.
    """
    return when(typeof(value) == "string", text).otherwise(number)


def is_integer_between(value: Column, low: int, high: int) -> Column:
    """Check whether a value of any numeric type is an integer in ``[low, high]``. Never returns null."""
    int_value = value.try_cast("int")
    return (
        int_value.isNotNull()
        & int_value.between(low, high)
        & (int_value == value.try_cast("double"))
    )


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles without rounding. Returns null if the denominator is null or 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def int_div(dividend: Column, divisor: Column) -> Column:
    """Perform exact integer division on integers or decimals; ``/`` would round."""
    return call_function("div", dividend, divisor)


def ceil_div(dividend: Column, divisor: Column) -> Column:
    """Divide positive numbers like :func:`int_div`, but round up."""
    return int_div(dividend, divisor) + (dividend % divisor > 0).cast("int")


def array_median(array: ColumnOrName) -> Column:
    """Return the median of an array without casting its elements, or null if it is empty."""
    sorted_array = sort_array(array)
    size = F.size(array)
    return (
        get(sorted_array, shiftright(size - 1, 1))
        + get(sorted_array, shiftright(size, 1))
    ) / 2


def weighted_median(items: Column) -> Column:
    """Return the lower weighted median of an array of ``(value, weight)`` structs, or null if it is empty."""
    half_weight = aggregate(items, lit(0.0), lambda acc, item: acc + item["weight"]) / 2

    def accumulate(acc: Column, item: Column) -> Column:
        updated = struct(
            (acc["left"] - item["weight"]).alias("left"), item["value"].alias("value")
        )
        return when(acc["left"] > 0, updated).otherwise(acc)

    initial = struct(half_weight.alias("left"), lit(None).cast("double").alias("value"))
    return aggregate(sort_array(items), initial, accumulate)["value"]


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(value), lit(0))


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Apply :func:`sum_or_zero` to the rows matching ``condition``."""
    return sum_or_zero(when(condition, as_column(value)))
