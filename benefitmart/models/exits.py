"""Predict which beneficiaries will go unpaid next month, using logistic regression on their payment history.

Numeric features are bucketed on a log scale. This reduces the training set to one weighted row per feature
combination, so the cost of an optimizer iteration does not depend on the number of beneficiaries.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    greatest,
    lag,
    lead,
    lit,
    log2,
    row_number,
    trim,
    upper,
    when,
)

from benefitmart.beneficiaries.history import active_months, beneficiary_window
from benefitmart.columns import BENEFICIARY_ID, FULL_NAME, AMOUNT_MICROS, MONTH
from benefitmart.functions.money import MICROS_PER_UNIT
from benefitmart.functions.months import month_number
from benefitmart.functions.numbers import safe_divide
from benefitmart.operators.payments import filter_identified_payments
from benefitmart.workspace import materialize

_FEATURES = [
    "amount_band",
    "share_of_peak",
    "months_missed",
    "months_known",
    "instalments",
    "renamed",
]


def backtest_exits(payments: DataFrame) -> DataFrame:
    """Return the latest month's predicted ``p_unpaid`` and actual ``unpaid`` label for ids paid the month before.

    The model is trained only on outcomes known before the latest month.
    """
    first_month, latest_month = (
        filter_identified_payments(payments)
        .agg(month_number(F.min(MONTH)), month_number(F.max(MONTH)))
        .first()
    )
    months_before = lit(latest_month).cast("int") - col("month_number")
    # Only holdout rows keep their id, so one aggregation yields both the holdout set and the weighted training set.
    samples = materialize(
        build_monthly_features(payments, first_month)
        .filter(months_before >= 1)
        .groupBy(
            when(months_before == 1, col(BENEFICIARY_ID)).alias(BENEFICIARY_ID),
            *_FEATURES,
            "unpaid"
        )
        .agg(count("*").alias("weight"))
    )
    is_holdout = col(BENEFICIARY_ID).isNotNull()
    return predict_exits(
        samples.filter(~is_holdout), samples.filter(is_holdout)
    ).select(BENEFICIARY_ID, "unpaid", "p_unpaid")


def build_monthly_features(payments: DataFrame, first_month_number: int) -> DataFrame:
    """Return one row per id and paid month, with point-in-time features and the next month's ``unpaid`` label.

    Ids paid in the first month of the data have unknown tenure (left-censored), so they get a separate bucket.
    """
    window = beneficiary_window()
    tenure_months = col("month_number") - F.min("month_number").over(window)
    is_left_censored = F.min("month_number").over(window) == first_month_number
    next_paid_month = lead("month_number").over(window)
    amount = F.max(AMOUNT_MICROS) / MICROS_PER_UNIT
    name_hash = F.min(F.hash(upper(trim(FULL_NAME))))
    return active_months(
        payments, amount.alias("amount"), name_hash.alias("name")
    ).select(
        BENEFICIARY_ID,
        "month_number",
        (~next_paid_month.eqNullSafe(col("month_number") + 1)).alias("unpaid"),
        _log_bucket(col("amount"), per_doubling=3).alias("amount_band"),
        _log_bucket(
            5 * safe_divide("amount", F.max("amount").over(window)), per_doubling=5
        ).alias("share_of_peak"),
        _log_bucket(tenure_months + 1 - row_number().over(window)).alias(
            "months_missed"
        ),
        when(is_left_censored, -1)
        .otherwise(_log_bucket(tenure_months, per_doubling=1))
        .alias("months_known"),
        _log_bucket(col("n_payments")).alias("instalments"),
        (col("name") != lag("name").over(window)).eqNullSafe(True).alias("renamed"),
    )


def predict_exits(train_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Fit on :func:`build_monthly_features` rows with a ``weight`` column and add ``p_unpaid`` to ``scoring_df``.

    Falls back to the smoothed base rate unless ``train_df`` contains both classes.
    """
    class_counts = dict(train_df.groupBy("unpaid").sum("weight").collect())
    n_samples = sum(class_counts.values())
    if len(class_counts) < 2:
        return scoring_df.withColumn(
            "p_unpaid", lit((class_counts.get(True, 0) + 1) / (n_samples + 2))
        )
    hasher = FeatureHasher(
        numFeatures=4096,
        inputCols=_FEATURES,
        categoricalCols=_FEATURES,
        outputCol="features",
    )
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=2 / n_samples,
        standardization=False,
        maxIter=50,
        tol=1e-4,
    )
    model = estimator.fit(
        hasher.transform(train_df.withColumn("label", col("unpaid").cast("int")))
    )
    scored = model.transform(hasher.transform(scoring_df))
    return scored.select(
        *scoring_df.columns, vector_to_array("probability")[1].alias("p_unpaid")
    )


def _log_bucket(value: Column, per_doubling: int = 2) -> Column:
    """Return the log-scale bucket of a value, with no upper bound. Null and negative values map to bucket 0."""
    return floor(per_doubling * log2(1 + greatest(value, lit(0)))).cast("int")
