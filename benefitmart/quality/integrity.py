"""Fact table integrity checks for duplicate payments, invalid rows and missing municipalities."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lag,
    lit,
)

from benefitmart.columns import (
    AMOUNT,
    MUNICIPALITY_CODE,
    DATE,
    FACT_GRAIN,
    FEMININE,
    FILE_ID,
    GENDER,
    INSTALMENT_KEY,
    MASCULINE,
    MONTH,
    TOTAL_PAID,
    MUNICIPALITY_NAME,
    STATE,
    UPLIFTED_TOTAL,
)
from benefitmart.functions.money import apply_uplift, to_total
from benefitmart.functions.months import (
    is_period,
    month_number,
    number_to_period,
    period_to_date,
)
from benefitmart.operators.payments import (
    filter_identified_payments,
    with_decimal_amount,
)
from benefitmart.rules import DEFAULT_RULES, Rules
from benefitmart.workspace import aggregate_in_small_tasks


def find_duplicates(payments: DataFrame) -> DataFrame:
    """Return duplicate instalments with their source file counts and overcounted amounts.

    The result is computed eagerly and materialized in the shared directory.
    """
    return aggregate_in_small_tasks(payments, _find_duplicate_instalments)


def _find_duplicate_instalments(payments: DataFrame) -> DataFrame:
    n_copies = col("n_copies")
    return (
        filter_identified_payments(payments)
        .groupBy(*INSTALMENT_KEY)
        .agg(count("*").alias("n_copies"), count_distinct(FILE_ID).alias("n_files"))
        .filter(n_copies > 1)
        .transform(with_decimal_amount)
        .withColumn("excess", to_total(col(AMOUNT) * (n_copies - 1)))
    )


def audit_fact(fact: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count duplicate-key rows and constraint violations per stored month, including invalid months."""
    violations = {
        "n_null_key": col(STATE).isNull()
        | col(MUNICIPALITY_NAME).isNull()
        | col(MUNICIPALITY_CODE).isNull()
        | col(GENDER).isNull(),
        "n_wrong_date": ~coalesce(col(DATE) == period_to_date(MONTH), lit(False)),
        "n_odd_gender": ~coalesce(col(GENDER).isin(FEMININE, MASCULINE), lit(False)),
        "n_negative": col(TOTAL_PAID) < 0,
        "n_wrong_uplift": ~col(UPLIFTED_TOTAL).eqNullSafe(
            apply_uplift(TOTAL_PAID, MONTH, rules)
        ),
    }
    return (
        fact.groupBy(*FACT_GRAIN)
        .agg(
            count("*").alias("n_rows"),
            *(
                count_if(condition).alias(name)
                for name, condition in violations.items()
            ),
        )
        .groupBy(MONTH)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum(col("n_rows") - 1).alias("n_surplus"),
            *(F.sum(name).alias(name) for name in violations),
        )
    )


def find_missing_months(fact: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Return the ranges of missing months for each registered municipality within the table's date range.

    Instead of generating a calendar, this adds sentinel months just before and after the date range for each
    municipality, then detects gaps between adjacent rows.
    """
    observed_months = fact.filter(is_period(MONTH)).select(
        MUNICIPALITY_CODE, month_number(MONTH).alias("month")
    )
    sentinel_months = observed_months.agg(
        array(F.min("month") - 1, F.max("month") + 1)
    ).scalar()
    registered_codes = municipalities.select(MUNICIPALITY_CODE)
    sentinel_rows = registered_codes.withColumn("month", sentinel_months).withColumn(
        "month", explode("month")
    )
    gap_start = col("previous") + 1
    gap_end = col("month") - 1
    return (
        observed_months.distinct()
        .join(registered_codes, MUNICIPALITY_CODE, "left_semi")
        .unionByName(sentinel_rows)
        .withColumn(
            "previous",
            lag("month").over(Window.partitionBy(MUNICIPALITY_CODE).orderBy("month")),
        )
        .filter(gap_start <= gap_end)
        .select(
            MUNICIPALITY_CODE,
            number_to_period(gap_start).alias("first_month"),
            number_to_period(gap_end).alias("last_month"),
            (gap_end - gap_start + 1).alias("n_months"),
        )
    )
