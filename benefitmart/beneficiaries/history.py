"""Beneficiary activity over time: inflows and outflows, cohort retention and benefit spells.

Payments are aggregated to one row per ID and month, or per ID and year, before any window function runs. This
avoids skewed window partitions, even if a single institution receives a third of all payments.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    explode,
    getbit,
    lit,
    row_number,
    sequence,
)

from benefitmart.columns import BENEFICIARY_ID, AMOUNT_MICROS, MONTH
from benefitmart.functions.money import exact_sum, total_of
from benefitmart.functions.months import month_number, number_to_period, year_of
from benefitmart.functions.numbers import safe_divide, sum_where
from benefitmart.operators.payments import filter_identified_payments


def active_months(payments: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate valid payments by ID and month, returning ``n_payments``, the given measures and ``month_number``."""
    return (
        filter_identified_payments(payments)
        .groupBy(BENEFICIARY_ID, MONTH)
        .agg(count("*").alias("n_payments"), *measures)
        .withColumn("month_number", month_number(MONTH))
    )


def beneficiary_window() -> WindowSpec:
    """Return a window over :func:`active_months`, partitioned by beneficiary ID and ordered by month."""
    return Window.partitionBy(BENEFICIARY_ID).orderBy("month_number")


def count_flows(payments: DataFrame) -> DataFrame:
    """Count new, continuing, returning (after a gap) and churned beneficiaries per month."""
    is_new = col(MONTH) == col("cohort_month")
    is_continuing = col("continues")
    is_active = col("months_later") == 0
    n_continuing = sum_where(is_active & is_continuing, "n_ids")
    return (
        _count_cohort_activity(payments)
        # Copy each count to the next month, where churn is the previous month's active IDs minus continuing IDs.
        .withColumn("months_later", explode(lit([0, 1])))
        .groupBy(
            number_to_period(month_number(MONTH) + col("months_later")).alias(MONTH)
        )
        .agg(
            sum_where(is_active, "n_ids").alias("n_active"),
            sum_where(is_active & is_new, "n_ids").alias("n_new"),
            n_continuing.alias("n_continuing"),
            sum_where(is_active & ~is_new & ~is_continuing, "n_ids").alias(
                "n_returning"
            ),
            (sum_where(~is_active, "n_ids") - n_continuing).alias("n_left"),
        )
        .filter(col("n_active") > 0)
    )


def cohort_retention(payments: DataFrame) -> DataFrame:
    """Compute monthly retention for each first-payment cohort, including IDs that return after a gap."""
    months_since = month_number(MONTH) - month_number("cohort_month")
    return (
        _count_cohort_activity(payments)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.sum("n_ids").alias("n_paid"))
        .withColumn(
            "cohort_size", F.max("n_paid").over(Window.partitionBy("cohort_month"))
        )
        .withColumn("retention", safe_divide("n_paid", "cohort_size"))
    )


def benefit_spells(payments: DataFrame) -> DataFrame:
    """Return one row per ID and spell (a run of consecutive paid months).

    Uses gaps and islands: the month number minus the row number is constant within a spell, so it serves as the
    grouping key. ``still_open`` marks spells that extend to the latest month in the data.
    """
    monthly_activity = active_months(payments, exact_sum(AMOUNT_MICROS).alias("paid"))
    latest_month = filter_identified_payments(payments).agg(F.max(MONTH)).scalar()
    return (
        monthly_activity.withColumn(
            "spell", col("month_number") - row_number().over(beneficiary_window())
        )
        .groupBy(BENEFICIARY_ID, "spell")
        .agg(
            F.min(MONTH).alias("first_month"),
            F.max(MONTH).alias("last_month"),
            count("*").cast("int").alias("n_months"),
            F.sum("n_payments").alias("n_payments"),
            total_of("paid").alias("total_paid"),
        )
        .withColumn("still_open", col("last_month") == latest_month)
        .drop("spell")
    )


def _count_cohort_activity(payments: DataFrame) -> DataFrame:
    """Return partial counts (``n_ids``) by month, ``cohort_month`` and ``continues`` (also paid the month before).

    Each ID's activity in a year is encoded as a bitmask: bits 1 to 12 are the months and bit 0 is the previous
    December. Only the first shuffle scales with the number of payments, and IDs with identical masks are
    aggregated before the masks are exploded into months.
    """
    year = col("year")
    activity_mask = col("calendar")
    month = col("month_of_year")
    id_window = Window.partitionBy(BENEFICIARY_ID).orderBy(year)
    prev_december_bit = F.max(getbit(activity_mask, lit(12))).over(
        id_window.rangeBetween(-1, -1)
    )
    month_bit = call_function("shiftleft", lit(1), col(MONTH) % 100)
    return (
        filter_identified_payments(payments)
        .groupBy(BENEFICIARY_ID, year_of(MONTH).alias("year"))
        .agg(bit_or(month_bit).alias("calendar"), F.min(MONTH).alias("first_month"))
        .select(
            year,
            (activity_mask + coalesce(prev_december_bit, lit(0))).alias("calendar"),
            F.min("first_month").over(id_window).alias("cohort_month"),
        )
        .groupBy(year, activity_mask, "cohort_month")
        .agg(count("*").alias("n_ids"))
        .withColumn("month_of_year", explode(sequence(lit(1), lit(12))))
        .filter(getbit(activity_mask, month) == 1)
        .select(
            (year * 100 + month).alias(MONTH),
            "cohort_month",
            (getbit(activity_mask, month - 1) == 1).alias("continues"),
            "n_ids",
        )
    )
