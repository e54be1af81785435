"""Validate and normalise municipality codes, which arrive as integers or as strings with variable zero padding."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from benefitmart.functions.numbers import (
    ColumnOrName,
    as_column,
    branch_on_type,
    is_integer_between,
)

_CODE_PATTERN = r"\A *[0-9]{1,9} *\z"
_MAX_CODE = 999_999_999


def is_malformed_code(*candidates: ColumnOrName) -> Column:
    """Return whether the first non-null candidate is not one to nine digits. False if all candidates are null."""
    malformed_flags = [
        when(code.isNotNull(), ~_is_valid_code(code))
        for code in map(as_column, candidates)
    ]
    return coalesce(*malformed_flags, lit(False))


def municipality_key(*candidates: ColumnOrName) -> Column:
    """Cast the first non-null candidate to an integer, so ``"0643"`` and ``"643"`` produce the same key.

    Returns null if that candidate is malformed.
    """
    return when(
        ~is_malformed_code(*candidates), validated_municipality_key(*candidates)
    )


def validated_municipality_key(*candidates: ColumnOrName) -> Column:
    """Compute :func:`municipality_key` for already validated rows, skipping the redundant regex check."""
    return coalesce(*(as_column(code).try_cast("int") for code in candidates))


def _is_valid_code(code: Column) -> Column:
    return branch_on_type(
        code,
        text=code.cast("string").rlike(_CODE_PATTERN),
        number=is_integer_between(code, 0, _MAX_CODE),
    )
