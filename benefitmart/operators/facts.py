"""Build the monthly fact table: payment counts and totals by month, municipality and name-based gender."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc_nulls_last

from benefitmart.columns import (
    BENEFICIARY_ID,
    MUNICIPALITY_CODE,
    DATE,
    FACT_COLUMNS,
    FACT_GRAIN,
    FIRST_NAME,
    GENDER,
    BENEFICIARY_COUNT,
    AMOUNT_MICROS,
    MONTH,
    TOTAL_PAID,
    MUNICIPALITY_NAME,
    STATE,
    UPLIFTED_TOTAL,
)
from benefitmart.functions.money import (
    apply_uplift,
    exact_sum,
    to_money,
    to_total,
    total_of,
)
from benefitmart.functions.months import in_periods, is_period, period_to_date
from benefitmart.functions.names import gender_label
from benefitmart.rules import DEFAULT_RULES, Rules

EXACT_SUM = "exact_sum"
SLICE_ORDER = (STATE, MUNICIPALITY_NAME, GENDER, MONTH, MUNICIPALITY_CODE)


def group_payments(
    payments: DataFrame, *measures: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate typed payments, batch or streaming, by the ``by`` columns and the fact grain, without rounding.

    The beneficiary count is the number of payments with a non-null id, not of distinct people. Null keys form their
    own groups. Map-side partial aggregation keeps large municipalities from skewing the shuffle.
    """
    return (
        payments.withColumn(GENDER, gender_label(FIRST_NAME))
        .groupBy(*by, *FACT_GRAIN)
        .agg(
            count(BENEFICIARY_ID).alias(BENEFICIARY_COUNT),
            exact_sum(AMOUNT_MICROS).alias(EXACT_SUM),
            *measures,
        )
    )


def finalize_fact(
    groups: DataFrame, rules: Rules = DEFAULT_RULES, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert :func:`group_payments` output to fact rows: round each sum once, then uplift the rounded total."""
    total_paid = to_money(EXACT_SUM)
    derived = {
        DATE: period_to_date(MONTH),
        TOTAL_PAID: total_paid,
        UPLIFTED_TOTAL: apply_uplift(total_paid, MONTH, rules),
    }
    return groups.withColumns(derived).select(*keep, *FACT_COLUMNS)


def aggregate_monthly(
    payments: DataFrame, rules: Rules = DEFAULT_RULES, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate valid, typed payments into fact rows, using the ``by`` columns as additional grouping keys."""
    return finalize_fact(group_payments(payments, by=by), rules, keep=by)


def distinct_periods(df: DataFrame) -> DataFrame:
    """Return the distinct months in a batch, which are the months overwritten when it is loaded."""
    return df.select(MONTH).distinct()


def collect_valid_periods(df: DataFrame) -> list[int]:
    """Collect valid months into a sorted list. Unlike a join, filtering on it lets a scan skip files and row groups."""
    return sorted(
        period for (period,) in distinct_periods(df.filter(is_period(MONTH))).collect()
    )


def filter_periods(
    df: DataFrame, periods: Iterable[int | None], column: str = MONTH
) -> DataFrame:
    """Filter to the given months, with partition pruning on a partitioned table."""
    return df.filter(in_periods(column, periods))


def aggregate_by_municipality_month(
    fact: DataFrame, *measures: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate by valid month and non-null municipality code, summing ``total_paid`` across names and genders."""
    return (
        fact.filter(is_period(MONTH) & col(MUNICIPALITY_CODE).isNotNull())
        .groupBy(MONTH, *by, MUNICIPALITY_CODE)
        .agg(*measures, total_of(TOTAL_PAID).alias("total_paid"))
    )


def control_totals(fact: DataFrame, *measures: Column) -> DataFrame:
    """Return monthly row counts, payment counts and pre-uplift totals, newest first, to reconcile with the source."""
    return (
        fact.groupBy(MONTH)
        .agg(
            count("*").alias("total_linhas_agregadas"),
            F.sum(BENEFICIARY_COUNT).alias("soma_beneficiarios"),
            to_total(F.sum(TOTAL_PAID)).alias("soma_valor_pago"),
            *measures,
        )
        .orderBy(desc_nulls_last(MONTH))
    )


def ascending(columns: Sequence[str]) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [asc_nulls_last(name) for name in columns]


def sort_slice(fact: DataFrame) -> DataFrame:
    """Sort by state, municipality name and gender, breaking ties on the remaining grain columns."""
    return fact.orderBy(*ascending(SLICE_ORDER))


def preview(fact: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows, sorted by the grain and then the other columns for a deterministic result."""
    tiebreakers = [name for name in FACT_COLUMNS if name not in FACT_GRAIN]
    return fact.orderBy(*ascending([*FACT_GRAIN, *tiebreakers])).limit(n)
