"""Reconcile counts and totals: payments vs. fact table, batch vs. fact table, and original vs. corrected delivery."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, zeroifnull

from benefitmart.columns import (
    BENEFICIARY_ID,
    MUNICIPALITY_CODE,
    FACT_GRAIN,
    BENEFICIARY_COUNT,
    AMOUNT_MICROS,
    MONTH,
    TOTAL_PAID,
)
from benefitmart.functions.money import exact_sum, to_total, total_of
from benefitmart.functions.numbers import ColumnOrName
from benefitmart.operators.facts import filter_periods, collect_valid_periods
from benefitmart.operators.payments import good_payments, filter_identified_payments
from benefitmart.operators.slices import conform_reduced
from benefitmart.workspace import materialize


def reconcile_payments(payments: DataFrame, fact: DataFrame) -> DataFrame:
    """Compare raw and stored counts and totals per municipality, for months present in both inputs."""
    keys = [MONTH, MUNICIPALITY_CODE]
    raw_totals = materialize(
        good_payments(payments)
        .groupBy(*keys)
        .agg(count(BENEFICIARY_ID).alias("n"), exact_sum(AMOUNT_MICROS).alias("sum"))
    )
    common_periods = collect_valid_periods(
        filter_periods(fact, collect_valid_periods(raw_totals))
    )
    return _compare_metrics(
        _select_metrics(
            filter_periods(fact, common_periods), keys, BENEFICIARY_COUNT, TOTAL_PAID
        ),
        _select_metrics(filter_periods(raw_totals, common_periods), keys, "n", "sum"),
    ).select(
        *keys,
        col("new_count").alias("raw_count"),
        col("new_total").alias("raw_total"),
        col("old_count").alias("stored_count"),
        col("old_total").alias("stored_total"),
        to_total(zeroifnull("new_total") - zeroifnull("old_total")).alias("gap"),
        _diff_status(
            only_new="raw_only",
            only_old="stored_only",
            same="equal",
            different="differs",
        ).alias("status"),
    )


def reload_impact(slices: DataFrame, fact: DataFrame) -> DataFrame:
    """Dry-run a load, counting the keys that the slices would add, remove or change in each month they cover."""
    batch = conform_reduced(slices)
    effects = {
        "only_new": "added",
        "only_old": "removed",
        "different": "changed",
        "same": "same",
    }
    return (
        _compare_metrics(
            _select_metrics(
                filter_periods(fact, collect_valid_periods(batch)),
                FACT_GRAIN,
                BENEFICIARY_COUNT,
                TOTAL_PAID,
            ),
            _select_metrics(batch, FACT_GRAIN, BENEFICIARY_COUNT, TOTAL_PAID),
        )
        .withColumn("effect", _diff_status(**effects))
        .groupBy(MONTH)
        .agg(
            *(
                count_if(col("effect") == effect).alias(f"keys_{effect}")
                for effect in effects.values()
            ),
            total_of("old_total").alias("total_before"),
            total_of("new_total").alias("total_after"),
        )
    )


def diff_resent_payments(payments: DataFrame, resent_payments: DataFrame) -> DataFrame:
    """Return beneficiaries whose payments a corrected delivery adds, drops or changes in the months it covers."""
    new = filter_identified_payments(resent_payments)
    old = filter_periods(
        filter_identified_payments(payments), collect_valid_periods(new)
    )
    keys = [MONTH, BENEFICIARY_ID]
    return (
        _compare_metrics(
            _select_metrics(old, keys, lit(1), AMOUNT_MICROS),
            _select_metrics(new, keys, lit(1), AMOUNT_MICROS),
            exact_sum,
        )
        .withColumn(
            "change_kind",
            _diff_status(
                only_new="added", only_old="dropped", same="same", different="changed"
            ),
        )
        .filter(col("change_kind") != "same")
        .select(
            *keys,
            *(
                zeroifnull(f"{side}_count").alias(f"{side}_payments")
                for side in ("old", "new")
            ),
            *(
                zeroifnull(f"{side}_total").alias(f"{side}_total")
                for side in ("old", "new")
            ),
            "change_kind",
        )
    )


def _select_metrics(
    df: DataFrame,
    keys: Sequence[str],
    count_col: ColumnOrName,
    amount_col: ColumnOrName,
) -> DataFrame:
    return df.select(
        *keys,
        zeroifnull(count_col).alias("count"),
        zeroifnull(amount_col).alias("total"),
    )


def _compare_metrics(
    old: DataFrame, new: DataFrame, sum_amounts: Callable[[str], Column] = F.sum
) -> DataFrame:
    """Sum two :func:`_select_metrics` outputs by key. A side's metrics are null if and only if it lacks the key.

    Uses a union and one aggregation instead of a full outer join. This needs a single shuffle, after partial
    aggregation, and matches null keys.
    """
    keys = old.columns[:-2]
    old = old.toDF(*keys, "old_count", "old_total")
    new = new.toDF(*keys, "new_count", "new_total")
    return (
        old.unionByName(new, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            *(F.sum(name).alias(name) for name in ("old_count", "new_count")),
            *(
                to_total(sum_amounts(name)).alias(name)
                for name in ("old_total", "new_total")
            ),
        )
    )


def _diff_status(*, only_new: str, only_old: str, same: str, different: str) -> Column:
    metrics_match = (col("old_count") == col("new_count")) & (
        col("old_total") == col("new_total")
    )
    return (
        when(col("old_count").isNull(), only_new)
        .when(col("new_count").isNull(), only_old)
        .when(metrics_match, same)
        .otherwise(different)
    )
