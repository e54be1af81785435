"""Distinct beneficiary counts.

The fact table's beneficiary count is a count of payments, and distinct counts are not additive across months.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from benefitmart.columns import (
    BENEFICIARY_ID,
    MUNICIPALITY_CODE,
    BENEFICIARY_COUNT,
    MONTH,
    STATE,
)
from benefitmart.functions.months import month_number
from benefitmart.functions.numbers import sum_where
from benefitmart.operators.payments import (
    good_payments,
    has_id,
    filter_identified_payments,
)
from benefitmart.tables.writes import write_partitions

# 2^15 registers: at most 32 KB per sketch, with a standard error of 0.6%.
_HLL_LG_CONFIG_K = 15


def count_beneficiaries(payments: DataFrame) -> DataFrame:
    """Count distinct beneficiaries, those paid more than once and payments with no ID, by month and municipality."""
    payment_count = col("count")
    return (
        good_payments(payments)
        .groupBy(MONTH, MUNICIPALITY_CODE, BENEFICIARY_ID)
        .count()
        .groupBy(MONTH, MUNICIPALITY_CODE)
        .agg(
            F.sum(payment_count).alias("n_payments"),
            sum_where(col(BENEFICIARY_ID).isNotNull(), payment_count).alias(
                BENEFICIARY_COUNT
            ),
            count_if(has_id()).alias("n_beneficiaries"),
            count_if(has_id() & (payment_count > 1)).alias("n_paid_repeatedly"),
            sum_where(~has_id(), payment_count).alias("n_without_id"),
        )
    )


def write_reach_sketches(payments: DataFrame, table: str) -> None:
    """Write a HyperLogLog sketch of beneficiary IDs per month and state, overwriting those months in ``table``."""
    sketches = (
        filter_identified_payments(payments)
        .groupBy(MONTH, STATE)
        .agg(
            count("*").alias("n_payments"),
            hll_sketch_agg(BENEFICIARY_ID, _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    write_partitions(sketches, table)


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate monthly, rolling three-month and cumulative distinct beneficiaries per state from the sketches."""
    state_window = Window.partitionBy(STATE).orderBy("month_number")

    def estimate_reach_since(start_offset: int) -> Column:
        return hll_sketch_estimate(
            hll_union_agg("sketch").over(state_window.rangeBetween(start_offset, 0))
        )

    return sketches.withColumn("month_number", month_number(MONTH)).select(
        MONTH,
        STATE,
        "n_payments",
        hll_sketch_estimate("sketch").alias("reach_month"),
        estimate_reach_since(-2).alias("reach_3_months"),
        estimate_reach_since(Window.unboundedPreceding).alias("reach_to_date"),
    )
