"""Cluster municipalities into peer groups, so that each can be benchmarked against similar ones."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, log, stddev_pop, struct

from benefitmart.columns import (
    MUNICIPALITY_CODE,
    FEMININE,
    GENDER,
    BENEFICIARY_COUNT,
    TOTAL_PAID,
)
from benefitmart.functions.numbers import safe_divide, sum_where
from benefitmart.operators.facts import aggregate_by_municipality_month
from benefitmart.workspace import materialize

FEATURES = ("log_size", "mean_amount", "feminine_share")


def build_municipality_features(fact: DataFrame) -> DataFrame:
    """Compute each municipality's log of payments per month, mean instalment and feminine share.

    Only fact rows with a positive count and total are used.
    """
    monthly_totals = aggregate_by_municipality_month(
        fact.filter((col(BENEFICIARY_COUNT) > 0) & (col(TOTAL_PAID) > 0)),
        F.sum(BENEFICIARY_COUNT).alias("n"),
        sum_where(col(GENDER) == FEMININE, BENEFICIARY_COUNT).alias("n_feminine"),
    )
    return monthly_totals.groupBy(MUNICIPALITY_CODE).agg(
        log(safe_divide(F.sum("n"), count("*"))).alias("log_size"),
        safe_divide(F.sum("total_paid"), F.sum("n")).alias("mean_amount"),
        safe_divide(F.sum("n_feminine"), F.sum("n")).alias("feminine_share"),
    )


def find_peer_groups(
    fact: DataFrame, n_groups: int = 4, restarts: int = 6
) -> DataFrame:
    """Return :func:`build_municipality_features` with a ``peer_group`` from k-means on the standardised features.

    K-means can converge to a poor local optimum, so several seeds are fitted in parallel and the lowest-cost model
    is used.
    """
    features = materialize(build_municipality_features(fact))
    stats = features.agg(
        *(struct(avg(name), stddev_pop(name)) for name in FEATURES)
    ).first()
    if not any(stddev for _, stddev in stats):
        return features.withColumn("peer_group", lit(0))
    scaled = [
        _standardize(name, *moments)
        for name, moments in zip(FEATURES, stats, strict=True)
    ]
    vectors = features.withColumn("features", array_to_vector(array(*scaled)))

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=n_groups, seed=seed, maxIter=50, tol=0.01, predictionCol="peer_group"
        ).fit(vectors)

    with ThreadPoolExecutor(restarts) as pool:
        best_model = min(
            pool.map(fit, range(restarts)), key=lambda model: model.summary.trainingCost
        )
    return best_model.transform(vectors).drop("features")


def _standardize(name: str, mean: float, stddev: float) -> Column:
    return (col(name) - mean) / stddev if stddev else lit(0.0)
