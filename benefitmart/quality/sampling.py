"""Stratified random sampling of payments for manual audit.

All randomness comes from hashing values, so the sample is independent of row order and task retries. Sampling
runs in two stages to avoid shuffling all payments: each stratum's sample size is first allocated to hash
buckets in proportion to their row counts, then only rows in buckets with a nonzero quota are ranked.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    explode,
    least,
    lit,
    log,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from benefitmart.columns import BENEFICIARY_ID, FILE_ID, AMOUNT_MICROS, MONTH, STATE
from benefitmart.functions.numbers import int_div, safe_divide
from benefitmart.operators.joins import lookup_join
from benefitmart.operators.payments import good_payments, with_decimal_amount
from benefitmart.workspace import materialize

_STRATUM = (MONTH, STATE)
_VALUES = (FILE_ID, BENEFICIARY_ID, AMOUNT_MICROS)
_BUCKETS = 1024


def draw_audit_sample(
    payments: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Sample ``sample_size`` valid payments per month and state with equal probability, or all if there are fewer.

    Duplicates count as separate rows. ``weight`` is the number of payments that each sampled row represents.
    """
    bucket = pmod(xxhash64(lit(seed), *_STRATUM, *_VALUES), _BUCKETS)
    bucketed = (
        good_payments(payments).select(*_STRATUM, *_VALUES).withColumn("bucket", bucket)
    )
    candidates = lookup_join(
        bucketed,
        materialize(_allocate_bucket_quotas(bucketed, sample_size, seed)),
        [*_STRATUM, "bucket"],
        "inner",
    )

    sort_keys = ("priority", *_VALUES)
    bucket_rank = row_number().over(
        Window.partitionBy(*_STRATUM, "bucket").orderBy(*sort_keys)
    )
    return (
        candidates.groupBy(*candidates.columns)
        .agg(count("*").alias("n_copies"))
        .withColumn("copy", explode(sequence(lit(1), least("n_copies", "quota"))))
        .withColumn("priority", _sampling_priority(seed))
        .withColumn("place", bucket_rank)
        # The constant rank limit lets each task keep only its top-ranked rows before the shuffle.
        .filter((col("place") <= sample_size) & (col("place") <= col("quota")))
        .select(
            *_STRATUM,
            row_number()
            .over(Window.partitionBy(*_STRATUM).orderBy(*sort_keys))
            .alias("draw_number"),
            "stratum_rows",
            safe_divide("stratum_rows", least("stratum_rows", lit(sample_size))).alias(
                "weight"
            ),
            *_VALUES,
        )
        .transform(with_decimal_amount)
    )


def _allocate_bucket_quotas(df: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Allocate each stratum's draws to buckets using systematic sampling with a random offset."""
    stratum_window = Window.partitionBy(*_STRATUM)
    n_rows = col("stratum_rows")
    offset = pmod(xxhash64(lit(seed), *_STRATUM), n_rows)

    def cumulative_quota(row_count: Column) -> Column:
        return int_div(row_count * least(n_rows, lit(sample_size)) + offset, n_rows)

    quota = cumulative_quota(col("through")) - cumulative_quota(
        col("through") - col("count")
    )
    return (
        df.groupBy(*_STRATUM, "bucket")
        .count()
        .withColumn("through", F.sum("count").over(stratum_window.orderBy("bucket")))
        .withColumn("stratum_rows", F.sum("count").over(stratum_window))
        .select(*_STRATUM, "bucket", "stratum_rows", quota.alias("quota"))
        .filter(col("quota") > 0)
    )


def _sampling_priority(seed: int) -> Column:
    """Return the ``copy``-th smallest of ``n_copies`` exponential draws without generating them all.

    Spacings between exponential order statistics are also exponential, divided by the number of remaining draws.
    """

    def add_spacing(acc: Column, rank: Column) -> Column:
        random_bits = shiftrightunsigned(
            xxhash64(lit(seed), rank, *_STRATUM, *_VALUES), 11
        )
        return acc - log((random_bits + 1) / 2**53) / (col("n_copies") - rank + 1)

    return aggregate(sequence(lit(1), "copy"), lit(0.0), add_spacing)
