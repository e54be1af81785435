"""Validate payment-level rows and cast them to their canonical types.

A row is *invalid* if its month is invalid or its municipality code or amount is malformed. Null codes and
amounts are allowed. Input columns may be typed or strings, and may use canonical names or aliases.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from benefitmart.columns import (
    AMOUNT,
    BENEFICIARY_ID,
    MUNICIPALITY_CODE,
    FILE_ID,
    FIRST_NAME,
    FULL_NAME,
    AMOUNT_MICROS,
    MONTH,
    MUNICIPALITY_NAME,
    STATE,
)
from benefitmart.functions.codes import is_malformed_code, validated_municipality_key
from benefitmart.functions.money import from_micros, is_malformed_amount, to_micros
from benefitmart.functions.months import is_period
from benefitmart.functions.names import first_token
from benefitmart.operators.headers import quoted, resolve_aliases

ERROR_FLAGS = ("bad_month", "bad_code", "bad_amount")
CANONICAL_COLUMNS = (
    MONTH,
    STATE,
    MUNICIPALITY_NAME,
    MUNICIPALITY_CODE,
    FIRST_NAME,
    BENEFICIARY_ID,
    AMOUNT_MICROS,
)


def is_invalid() -> Column:
    """Return whether any of the :data:`ERROR_FLAGS` columns is true."""
    return col("bad_month") | col("bad_code") | col("bad_amount")


def has_id() -> Column:
    """Return whether the beneficiary ID is neither null nor empty. The result is never null."""
    return col(BENEFICIARY_ID).isNotNull() & (col(BENEFICIARY_ID).cast("string") != "")


def flag_payments(payments: DataFrame) -> DataFrame:
    """Add the :data:`ERROR_FLAGS` columns, which are never null. Source values are unchanged."""
    error_conditions = (
        ~is_period(MONTH),
        is_malformed_code(MUNICIPALITY_CODE),
        is_malformed_amount(AMOUNT),
    )
    return resolve_aliases(payments).withColumns(
        dict(zip(ERROR_FLAGS, error_conditions, strict=True))
    )


def canonical_values() -> dict[str, Column]:
    """Return consistently typed :data:`CANONICAL_COLUMNS` expressions for valid rows from :func:`flag_payments`."""
    return {
        MONTH: col(MONTH).try_cast("int"),
        STATE: col(STATE).cast("string"),
        MUNICIPALITY_NAME: col(MUNICIPALITY_NAME).cast("string"),
        MUNICIPALITY_CODE: validated_municipality_key(MUNICIPALITY_CODE),
        FIRST_NAME: first_token(FULL_NAME),
        BENEFICIARY_ID: col(BENEFICIARY_ID).cast("string"),
        AMOUNT_MICROS: to_micros(AMOUNT),
    }


def nullify_invalid_rows(
    flagged_df: DataFrame, columns: Sequence[str] = (MONTH, MUNICIPALITY_CODE, AMOUNT)
) -> DataFrame:
    """Set ``columns`` to null in invalid rows so the rows can still be counted without failing casts."""
    is_valid = ~is_invalid()
    return flagged_df.withColumns({name: when(is_valid, col(name)) for name in columns})


def good_payments(payments: DataFrame) -> DataFrame:
    """Return valid rows with :func:`canonical_values` applied, passing through all other columns."""
    return (
        flag_payments(payments)
        .filter(~is_invalid())
        .withColumns(canonical_values())
        .drop(AMOUNT, *ERROR_FLAGS)
    )


def filter_identified_payments(payments: DataFrame) -> DataFrame:
    """Return the rows from :func:`good_payments` that have a beneficiary ID."""
    return good_payments(payments).filter(has_id())


def project_raw(payments: DataFrame, *extra_columns: str) -> DataFrame:
    """Project :func:`good_payments` to ``extra_columns`` and the seven columns used to build the fact table."""
    return good_payments(payments).select(*extra_columns, *CANONICAL_COLUMNS)


def with_decimal_amount(rows: DataFrame) -> DataFrame:
    """Replace the micros column with a decimal amount (scale 6) for user-facing output."""
    return rows.select(
        *(
            from_micros(name).alias(AMOUNT) if name == AMOUNT_MICROS else quoted(name)
            for name in rows.columns
        )
    )


def union_extracts(extracts: Sequence[DataFrame]) -> DataFrame:
    """Union the valid payments from extracts with different schemas, preserving each row's file ID."""
    return union_all([project_raw(extract, FILE_ID) for extract in extracts])


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
