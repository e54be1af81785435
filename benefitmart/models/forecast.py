"""Forecast each municipality's spending one month ahead.

Log spending is modelled as a seasonal component common to all municipalities, plus a per-municipality level and
drift. Duplicate and partial loads leave spikes in the history, so each component is estimated from medians or from
months close to the median. All earlier months are used, with weights that decay with age.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    expm1,
    greatest,
    lit,
    log,
    min_by,
    percentile_approx,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from benefitmart.columns import MUNICIPALITY_CODE, MONTH
from benefitmart.functions.months import month_number
from benefitmart.functions.numbers import safe_divide, weighted_median
from benefitmart.reports.spending import monthly_series, trailing_months_window
from benefitmart.workspace import materialize

# Monthly weight decay factors for the level, the spike-detection median and the drift.
_LEVEL_DECAY = 0.6
_MEDIAN_DECAY = 0.75
_DRIFT_DECAY = 0.93
_SPIKE_TOLERANCE = 0.15
_DRIFT_SPAN = 6
_DRIFT_DAMPING = 0.85
# Time constant, in months, for the exponential decay of extrapolated drift.
_DRIFT_LIFE = 60
# Shrinkage prior: a common monthly change is halved when seen in this many municipalities beyond the first.
_PRIOR_MUNICIPALITIES = 1.0


def backtest_latest_month(fact: DataFrame) -> DataFrame:
    """Forecast the latest stored month from earlier months and return the forecast with the ``actual`` total."""
    series = materialize(monthly_series(fact))
    (latest_period,) = series.agg(F.max(MONTH)).first()
    actuals = series.filter(col(MONTH) == latest_period).select(
        MUNICIPALITY_CODE, col("total_paid").alias("actual")
    )
    comparison = forecast_spend(series, latest_period).join(
        actuals, MUNICIPALITY_CODE, "left"
    )
    return comparison.select(
        MUNICIPALITY_CODE, MONTH, "last_total", "actual", "forecast"
    )


def forecast_spend(series: DataFrame, period: int) -> DataFrame:
    """Return ``last_total`` and the ``forecast`` for ``period``, using earlier months of a :func:`monthly_series`.

    The forecast is 0 for a municipality that has never had a positive total.
    """
    target_period = lit(period).cast("int")
    history = series.withColumn(
        "age", month_number(target_period) - col("month_number")
    ).filter(col("age") > 0)
    history = history.withColumn("log_paid", log("total_paid"))

    # The common component has one row per month, so it is safe to broadcast.
    level = col("log_paid") + col("common_change")
    drift = (
        col("level")
        - F.max("level").over(trailing_months_window(_DRIFT_SPAN, _DRIFT_SPAN))
    ) / _DRIFT_SPAN
    weighted_drift = struct(
        col("drift").alias("value"),
        _decay_weight(_DRIFT_DECAY, col("age")).alias("weight"),
    )
    summaries = (
        history.join(broadcast(_estimate_common_change(history)), "age")
        .withColumn("level", level)
        .withColumn("drift", drift)
        .groupBy(MUNICIPALITY_CODE)
        .agg(
            min_by("total_paid", "age").alias("last_total"),
            collect_list(when(col("drift").isNotNull(), weighted_drift)).alias(
                "drifts"
            ),
            sort_array(
                collect_list(when(col("level").isNotNull(), struct("age", "level")))
            ).alias("months"),
        )
        .withColumn(
            "drift", zeroifnull(weighted_median(col("drifts"))) * _DRIFT_DAMPING
        )
    )
    return _with_expected_level(summaries).select(
        MUNICIPALITY_CODE,
        target_period.alias(MONTH),
        "last_total",
        coalesce(exp("expected"), lit(0.0)).alias("forecast"),
    )


def _estimate_common_change(history: DataFrame) -> DataFrame:
    """Estimate the change in log spending common to all municipalities, from each earlier month to the target month.

    The change into the target month is not yet observed, so it is estimated from the same calendar month of earlier
    years. Changes seen in fewer municipalities are shrunk more, down to zero for a single municipality.
    """
    log_change = col("log_paid") - F.max("log_paid").over(trailing_months_window(1, 1))
    effective_count = greatest(count("step") - 1, lit(0))
    shrunk_median = (
        percentile_approx("step", 0.5)
        * effective_count
        / (effective_count + _PRIOR_MUNICIPALITIES)
    )
    monthly_changes = (
        history.withColumn("step", log_change)
        .groupBy("age")
        .agg(shrunk_median.alias("step"))
    )
    age_window = Window.orderBy("age")
    cumulative = F.sum("step").over(
        age_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    seasonal = avg(when(col("age") % 12 == 0, col("step"))).over(
        age_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return monthly_changes.select(
        "age", (zeroifnull(cumulative) + zeroifnull(seasonal)).alias("common_change")
    )


def _with_expected_level(summaries: DataFrame) -> DataFrame:
    """Add ``expected``, the recency-weighted mean of drift-extrapolated levels, excluding those far from the median."""

    def extrapolate(month: Column) -> Column:
        return month["level"] - col("drift") * _DRIFT_LIFE * expm1(
            -month["age"] / _DRIFT_LIFE
        )

    def to_weighted_level(month: Column) -> Column:
        return struct(
            extrapolate(month).alias("value"),
            _decay_weight(_MEDIAN_DECAY, month["age"]).alias("weight"),
        )

    def weight(month: Column) -> Column:
        is_inlier = F.abs(extrapolate(month) - col("median")) <= _SPIKE_TOLERANCE
        return when(is_inlier, _decay_weight(_LEVEL_DECAY, month["age"])).otherwise(0.0)

    weighted_sum = aggregate(
        "months", lit(0.0), lambda acc, month: acc + weight(month) * extrapolate(month)
    )
    total_weight = aggregate("months", lit(0.0), lambda acc, month: acc + weight(month))
    with_median = summaries.withColumn(
        "median", weighted_median(transform("months", to_weighted_level))
    )
    return with_median.withColumn("expected", safe_divide(weighted_sum, total_weight))


def _decay_weight(decay: float, age: Column) -> Column:
    """Return an exponential decay weight, plus an epsilon so that it never underflows to 0."""
    return F.pow(decay, age) + 1e-300
