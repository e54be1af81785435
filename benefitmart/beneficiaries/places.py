"""Detect beneficiaries who move between municipalities or are paid in several for the same month."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    lag,
    size,
    sort_array,
    struct,
)

from benefitmart.columns import (
    BENEFICIARY_ID,
    MUNICIPALITY_CODE,
    AMOUNT_MICROS,
    MONTH,
    REFERENCE_MONTH,
)
from benefitmart.functions.money import sum_micros
from benefitmart.functions.months import is_period
from benefitmart.operators.payments import filter_identified_payments


def count_moves(payments: DataFrame) -> DataFrame:
    """Count IDs whose primary municipality changed, by month, origin and destination.

    An ID's primary municipality is the one with the most payments that month, with ties broken by the lowest code.
    It is selected by aggregation, so the window processes only one row per ID and month.
    """
    return (
        _payments_with_municipality(payments)
        .groupBy(BENEFICIARY_ID, MONTH, MUNICIPALITY_CODE)
        .count()
        .groupBy(BENEFICIARY_ID, MONTH)
        .agg(
            F.min(struct(-col("count"), MUNICIPALITY_CODE))[MUNICIPALITY_CODE].alias(
                "to_code"
            )
        )
        .withColumn(
            "from_code",
            lag("to_code").over(Window.partitionBy(BENEFICIARY_ID).orderBy(MONTH)),
        )
        .filter(col("from_code") != col("to_code"))
        .groupBy(MONTH, "from_code", "to_code")
        .agg(count("*").alias("n_moves"))
    )


def paid_in_several_places(payments: DataFrame) -> DataFrame:
    """Return IDs paid in multiple municipalities for the same reference month, with the municipality codes.

    Partial aggregation deduplicates the codes in each task before the single shuffle, so the collected set is
    bounded by an ID's distinct codes rather than by its number of payments.
    """
    return (
        _payments_with_municipality(payments)
        .filter(is_period(REFERENCE_MONTH))
        .groupBy(BENEFICIARY_ID, REFERENCE_MONTH)
        .agg(
            size(collect_set(MUNICIPALITY_CODE)).cast("bigint").alias("n_places"),
            collect_set(MUNICIPALITY_CODE).alias("codes"),
            count("*").alias("n_payments"),
            sum_micros(AMOUNT_MICROS).alias("total_paid"),
        )
        .filter(col("n_places") > 1)
        .withColumn("codes", array_join(sort_array("codes").cast("array<string>"), ","))
    )


def _payments_with_municipality(payments: DataFrame) -> DataFrame:
    return filter_identified_payments(payments).filter(
        col(MUNICIPALITY_CODE).isNotNull()
    )
