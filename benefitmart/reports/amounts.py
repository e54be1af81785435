"""Instalment-level reports: amount distributions, payment delays and uplift cost."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, percentile_approx, when

from benefitmart.columns import (
    FIRST_NAME,
    GENDER,
    AMOUNT_MICROS,
    MONTH,
    REFERENCE_MONTH,
    TOTAL_PAID,
    STATE,
    UPLIFTED_TOTAL,
)
from benefitmart.functions.money import (
    apply_uplift,
    from_micros,
    to_total,
    total_of,
    sum_micros,
)
from benefitmart.functions.months import month_number, to_period
from benefitmart.functions.names import gender_label
from benefitmart.functions.numbers import ceil_div, safe_divide
from benefitmart.operators.facts import finalize_fact, group_payments
from benefitmart.operators.payments import good_payments
from benefitmart.operators.ranking import running_totals
from benefitmart.rules import DEFAULT_RULES, Rules

_EXACT_PERCENTILES = (10, 50, 90, 99)
_ESTIMATED_PERCENTILES = (25, 50, 75, 99)


def amount_distribution(payments: DataFrame) -> DataFrame:
    """Compute the min, max, mean and exact percentiles (no interpolation) of instalments per month and state.

    Only the counts per distinct amount are shuffled, and they are ranked across tasks using range partitioning.
    """
    amount = from_micros(AMOUNT_MICROS)
    n = col("n")
    n_before = col("n_before")
    amount_counts = (
        good_payments(payments)
        .dropna(subset=AMOUNT_MICROS)
        .groupBy(MONTH, STATE, AMOUNT_MICROS)
        .agg(count("*").alias("n"))
    )

    def percentile(percent: int) -> Column:
        target_rank = ceil_div(col("n_overall") * percent, lit(100))
        return F.max(when(n_before < target_rank, amount)).alias(f"p{percent}")

    return (
        running_totals(amount_counts, [MONTH, STATE], col(AMOUNT_MICROS), ["n"])
        .groupBy(MONTH, STATE)
        .agg(
            F.sum(n).alias("n_payments"),
            F.min(amount).alias("lowest"),
            *map(percentile, _EXACT_PERCENTILES),
            F.max(amount).alias("highest"),
            safe_divide(F.sum(amount * n), F.sum(n)).alias("mean_amount"),
        )
    )


def estimate_amount_quantiles(payments: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate quartiles and p99 by month and gender, with a relative rank error of at most ``1 / accuracy``.

    Each task shuffles one sketch per group, regardless of the number of distinct amounts.
    """
    fractions = [percent / 100 for percent in _ESTIMATED_PERCENTILES]
    quantiles = percentile_approx(from_micros(AMOUNT_MICROS), fractions, accuracy)
    estimates = [
        quantiles[index].alias(f"p{percent}")
        for index, percent in enumerate(_ESTIMATED_PERCENTILES)
    ]
    return (
        good_payments(payments)
        .dropna(subset=AMOUNT_MICROS)
        .groupBy(MONTH, gender_label(FIRST_NAME).alias(GENDER))
        .agg(count("*").alias("n_payments"), *estimates)
    )


def split_by_lateness(payments: DataFrame) -> DataFrame:
    """Aggregate payments by month, state and the delay in months from the reference month to the booking month."""
    months_late = month_number(MONTH) - month_number(to_period(REFERENCE_MONTH))
    month_state_window = Window.partitionBy(MONTH, STATE)
    return (
        good_payments(payments)
        .groupBy(MONTH, STATE, months_late.alias("months_late"))
        .agg(
            count("*").alias("n_payments"),
            sum_micros(AMOUNT_MICROS).alias("total_paid"),
        )
        .withColumn(
            "share_of_payments",
            safe_divide("n_payments", F.sum("n_payments").over(month_state_window)),
        )
    )


def uplift_cost(payments: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute the uplift cost per month and state, and the rounding difference if applied per instalment instead."""
    eligible_payments = good_payments(payments).filter(col(MONTH) >= rules.uplift_since)
    groups = group_payments(
        eligible_payments,
        F.sum(apply_uplift(from_micros(AMOUNT_MICROS), MONTH, rules)).alias(
            "one_by_one"
        ),
    )
    base_total = total_of(TOTAL_PAID)
    uplifted_total = total_of(UPLIFTED_TOTAL)
    per_payment_total = total_of("one_by_one")
    return (
        finalize_fact(groups, rules, keep=["one_by_one"])
        .groupBy(MONTH, STATE)
        .agg(
            base_total.alias("base_total"),
            uplifted_total.alias("uplifted_total"),
            to_total(uplifted_total - base_total).alias("extra_cost"),
            per_payment_total.alias("per_payment_total"),
            to_total(per_payment_total - uplifted_total).alias("rounding_gap"),
        )
    )
