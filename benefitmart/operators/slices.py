"""Conform slices (pre-aggregated deliveries) to the fact schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from benefitmart.columns import (
    MUNICIPALITY_CODE,
    MUNICIPALITY_CODE_ALIAS,
    DATE,
    FACT_COLUMNS,
    GENDER,
    BENEFICIARY_COUNT,
    MONEY_TYPE,
    MONTH,
    TOTAL_PAID,
    MUNICIPALITY_NAME,
    STATE,
    UPLIFTED_TOTAL,
)
from benefitmart.functions.codes import is_malformed_code, validated_municipality_key
from benefitmart.functions.money import (
    apply_uplift,
    is_malformed_amount,
    to_amount,
    to_money,
)
from benefitmart.functions.months import is_period, period_to_date
from benefitmart.operators.headers import resolve_aliases
from benefitmart.operators.payments import ERROR_FLAGS, is_invalid
from benefitmart.rules import DEFAULT_RULES, Rules

# When several files are combined, this column identifies rows whose source file lacks the optional columns.
LAYOUT = "layout"
MINIMAL = "minimal"


def flag_slices(slices: DataFrame) -> DataFrame:
    """Add the same error flag columns used for payments. Source values are unchanged.

    A non-integer count sets ``bad_amount``, and an unparseable date sets ``bad_month``. A total that already has
    the table's money type, as in exported slices, is valid regardless of magnitude.
    """
    slices = resolve_aliases(slices)
    count = col(BENEFICIARY_COUNT)
    bad_amount = count.isNotNull() & ~(
        count.try_cast("bigint") == count.try_cast("double")
    ).eqNullSafe(True)
    bad_month = ~is_period(MONTH)
    if DATE in slices.columns:
        bad_month |= col(DATE).isNotNull() & _parse_date().isNull()
    for name, dtype in slices.dtypes:
        if name in (TOTAL_PAID, UPLIFTED_TOTAL) and dtype != MONEY_TYPE:
            bad_amount |= is_malformed_amount(name)
    error_conditions = (
        bad_month,
        is_malformed_code(*_code_columns(slices)),
        bad_amount,
    )
    return slices.withColumns(dict(zip(ERROR_FLAGS, error_conditions, strict=True)))


def fact_values(slices: DataFrame, rules: Rules = DEFAULT_RULES) -> dict[str, Column]:
    """Return the nine fact column expressions for valid rows from :func:`flag_slices`.

    The date and uplifted total are derived only when the source file lacks the column. Supplied values are
    preserved, even if null or incorrect.
    """
    source_columns = slices.columns
    month = col(MONTH).try_cast("int")
    total_paid = to_money(to_amount(TOTAL_PAID))

    def derive_if_missing(name: str, supplied: Column, derived: Column) -> Column:
        if name not in source_columns:
            return derived
        return (
            when(col(LAYOUT) == MINIMAL, derived).otherwise(supplied)
            if LAYOUT in source_columns
            else supplied
        )

    return {
        DATE: derive_if_missing(DATE, _parse_date(), period_to_date(MONTH)),
        GENDER: col(GENDER).cast("string"),
        MONTH: month,
        MUNICIPALITY_NAME: col(MUNICIPALITY_NAME).cast("string"),
        MUNICIPALITY_CODE: validated_municipality_key(*_code_columns(slices)),
        BENEFICIARY_COUNT: col(BENEFICIARY_COUNT).try_cast("bigint"),
        STATE: col(STATE).cast("string"),
        TOTAL_PAID: total_paid,
        UPLIFTED_TOTAL: derive_if_missing(
            UPLIFTED_TOTAL,
            to_money(to_amount(UPLIFTED_TOTAL)),
            apply_uplift(total_paid, month, rules),
        ),
    }


def conform_reduced(
    slices: DataFrame, *extra_columns: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Project valid rows to ``extra_columns`` and the fact columns, without re-aggregating or deduplicating."""
    valid_df = flag_slices(slices).filter(~is_invalid())
    return valid_df.withColumns(fact_values(valid_df, rules)).select(
        *extra_columns, *FACT_COLUMNS
    )


def _parse_date() -> Column:
    return col(DATE).cast("string").try_cast("date")


def _code_columns(slices: DataFrame) -> list[str]:
    return [
        name
        for name in (MUNICIPALITY_CODE, MUNICIPALITY_CODE_ALIAS)
        if name in slices.columns
    ]
