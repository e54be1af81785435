"""Validate and convert periods: months encoded as ``yyyymm`` integers, from 190001 to 299912."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    make_date,
    month,
    regexp_extract,
    substring_index,
    when,
    year,
)

from benefitmart.functions.numbers import (
    ColumnOrName,
    as_column,
    branch_on_type,
    is_integer_between,
)

MIN_PERIOD = 190001
MAX_PERIOD = 299912

_PERIOD_PATTERN = r"\A *(19|2[0-9])[0-9]{2}(0[1-9]|1[0-2]) *\z"
FILENAME_PERIOD_PATTERN = "[0-9]{6}"


def is_valid_period(period: int | None) -> bool:
    """Return whether a Python value is a valid period. See :func:`is_period` for the column equivalent."""
    return (
        period is not None
        and MIN_PERIOD <= period <= MAX_PERIOD
        and 1 <= period % 100 <= 12
    )


def is_period(value: ColumnOrName) -> Column:
    """Return whether a number, or an optionally space-padded string of six ASCII digits, is a valid period.

    The result is never null. There are 13,200 valid periods, which bounds the size of any list, window or
    broadcast with one entry per period.
    """
    value = as_column(value)
    return branch_on_type(
        value,
        text=value.isNotNull() & value.cast("string").rlike(_PERIOD_PATTERN),
        number=is_integer_between(value, MIN_PERIOD, MAX_PERIOD)
        & (value.try_cast("int") % 100).between(1, 12),
    )


def to_period(value: ColumnOrName) -> Column:
    """Cast a value to a ``yyyymm`` integer, or return null if it is not a valid period."""
    return when(is_period(value), as_column(value).try_cast("int"))


def in_periods(period: ColumnOrName, periods: Iterable[int | None]) -> Column:
    """Return whether ``period`` is in ``periods``, where ``None`` matches null."""
    period, periods = as_column(period), set(periods)
    is_listed = period.isin(sorted(periods - {None}))
    return is_listed | period.isNull() if None in periods else is_listed


def period_to_date(value: ColumnOrName) -> Column:
    """Return the first day of a period, or null if the period is invalid."""
    period = as_column(value).try_cast("int")
    return when(is_period(value), make_date(year_of(period), period % 100, lit(1)))


def date_to_period(date: ColumnOrName) -> Column:
    """Convert a date or timestamp to a ``yyyymm`` period."""
    return year(date) * 100 + month(date)


def period_from_name(path: ColumnOrName) -> Column:
    """Extract the first six consecutive digits from a path's file name, or null if there is no match.

    The result is not validated as a period.
    """
    return regexp_extract(
        substring_index(path, "/", -1), FILENAME_PERIOD_PATTERN, 0
    ).try_cast("int")


def year_of(period: ColumnOrName) -> Column:
    """Extract the year from a valid period."""
    return (as_column(period) / 100).cast("int")


def month_number(period: ColumnOrName) -> Column:
    """Convert a valid period to months since year 0, so December and the following January differ by one."""
    return year_of(period) * 12 + as_column(period) % 100 - 1


def number_to_period(month_index: ColumnOrName) -> Column:
    """Convert a month index back to a ``yyyymm`` period. The inverse of :func:`month_number`."""
    month_index = as_column(month_index)
    return (month_index / 12).cast("int") * 100 + month_index % 12 + 1
