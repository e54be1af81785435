"""Municipal spending trends and comparisons across municipalities.

Windows run over one municipality's monthly totals, so a partition has at most one row per month regardless of
municipality size. Frames span calendar months rather than rows, so an older month never replaces a missing one.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    greatest,
    least,
    lit,
    row_number,
    size,
    when,
)

from benefitmart.columns import MUNICIPALITY_CODE, MONTH, STATE
from benefitmart.functions.money import to_total
from benefitmart.functions.months import month_number, year_of
from benefitmart.functions.numbers import array_median, ceil_div, safe_divide
from benefitmart.operators.facts import aggregate_by_municipality_month
from benefitmart.operators.ranking import running_totals


def trailing_months_window(max_lag: int, min_lag: int) -> WindowSpec:
    """Return a per-municipality window from ``max_lag`` to ``min_lag`` calendar months ago, inclusive."""
    return (
        Window.partitionBy(MUNICIPALITY_CODE)
        .orderBy("month_number")
        .rangeBetween(-max_lag, -min_lag)
    )


def monthly_series(fact: DataFrame) -> DataFrame:
    """Return monthly ``total_paid`` per municipality, with ``month_number`` for :func:`trailing_months_window`."""
    return aggregate_by_municipality_month(fact).withColumn(
        "month_number", month_number(MONTH)
    )


def period_over_period(fact: DataFrame) -> DataFrame:
    """Compare each month's spending with the previous month and the same month a year earlier, with growth rates."""
    lags = {"month": 1, "year": 12}
    prior_totals = {
        f"paid_prev_{unit}": F.max("total_paid").over(trailing_months_window(lag, lag))
        for unit, lag in lags.items()
    }
    growth_rates = {
        f"growth_{unit}": safe_divide(col("total_paid") - col(name), name)
        for unit, name in zip(lags, prior_totals)
    }
    return (
        monthly_series(fact)
        .withColumns(prior_totals)
        .withColumns(growth_rates)
        .drop("month_number")
    )


def running_spend(fact: DataFrame) -> DataFrame:
    """Return monthly spending with year-to-date and trailing 12-month totals."""
    trailing_window = trailing_months_window(11, 0)
    ytd_window = Window.partitionBy(MUNICIPALITY_CODE, year_of(MONTH)).orderBy(MONTH)
    return (
        monthly_series(fact)
        .withColumns(
            {
                "paid_12_months": to_total(F.sum("total_paid").over(trailing_window)),
                "months_present": count("*").over(trailing_window).cast("int"),
            }
        )
        .withColumn("paid_year_to_date", to_total(F.sum("total_paid").over(ytd_window)))
        .select(
            MONTH,
            MUNICIPALITY_CODE,
            "total_paid",
            "paid_year_to_date",
            "paid_12_months",
            "months_present",
        )
    )


def find_anomalies(
    fact: DataFrame, lookback: int = 6, min_months: int = 3
) -> DataFrame:
    """Find months above 1.5x or below 0.5x the median of prior months, a sign of a duplicate or partial load."""
    twice_paid = col("total_paid") * 2
    baseline = col("baseline")
    return (
        monthly_series(fact)
        .withColumn(
            "recent",
            collect_list("total_paid").over(trailing_months_window(lookback, 1)),
        )
        .select(
            *(MONTH, MUNICIPALITY_CODE, "total_paid"),
            array_median("recent").cast("decimal(29,3)").alias("baseline"),
            size("recent").alias("baseline_months"),
        )
        .withColumn(
            "direction",
            when(twice_paid > baseline * 3, "high").when(twice_paid < baseline, "low"),
        )
        .filter(
            (col("baseline_months") >= min_months)
            & (baseline > 0)
            & col("direction").isNotNull()
        )
    )


def top_municipalities(fact: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` municipalities by total paid per state and month, breaking ties by lowest code.

    Spark applies the rank limit in each task before the shuffle, so no task sorts a whole state.
    """
    totals = aggregate_by_municipality_month(
        fact.filter(col(STATE).isNotNull()), by=[STATE]
    )
    state_totals = totals.groupBy(MONTH, STATE).agg(
        F.sum("total_paid").alias("state_total")
    )
    rank = row_number().over(
        Window.partitionBy(MONTH, STATE).orderBy(desc("total_paid"), MUNICIPALITY_CODE)
    )
    return (
        totals.withColumn("place", rank)
        .filter(col("place") <= k)
        .join(state_totals, [MONTH, STATE])
        .select(
            MONTH,
            STATE,
            "place",
            MUNICIPALITY_CODE,
            "total_paid",
            safe_divide("total_paid", "state_total").alias("share_of_state"),
        )
    )


def spend_concentration(fact: DataFrame) -> DataFrame:
    """Measure monthly spending concentration across municipalities with a positive total.

    All three metrics are derived from ranks. Weighting each total by the number of smaller totals minus the number
    of larger ones gives the Gini index's sum of pairwise differences without a self-join.
    """
    amount_counts = (
        aggregate_by_municipality_month(fact)
        .filter(col("total_paid") > 0)
        .groupBy(MONTH, col("total_paid").alias("size"))
        .agg(count("*").alias("n"), F.sum("total_paid").alias("money"))
    )
    amount = col("size")
    n = col("n")
    n_before = col("n_before")
    n_overall = col("n_overall")
    n_after = n_overall - n_before - n
    n_in_top_decile = greatest(
        lit(0), least(n, ceil_div(n_overall, lit(10)) - n_before)
    )
    twice_gap_to_half = to_total("money_overall") - 2 * to_total("money_before")
    reaches_half = (twice_gap_to_half > 0) & (
        twice_gap_to_half <= 2 * to_total("money")
    )
    total = F.sum("money")
    return (
        running_totals(amount_counts, [MONTH], amount.desc(), ["n", "money"])
        .groupBy(MONTH)
        .agg(
            F.sum(n).alias("n_municipalities"),
            to_total(total).alias("total_paid"),
            safe_divide(F.sum(amount * n_in_top_decile), total).alias(
                "top_tenth_share"
            ),
            F.min(
                when(reaches_half, n_before + ceil_div(twice_gap_to_half, 2 * amount))
            ).alias("n_for_half"),
            (
                safe_divide(F.sum(amount * n * (n_after - n_before)), total) / F.sum(n)
            ).alias("gini"),
        )
    )
