"""Rank payments by their deviation from beneficiary and municipality baselines.

Amounts are compared on a signed log scale, so a tenfold payment is equally anomalous for small and large benefits.
Each outlier signal is expressed in standard deviations, and the score is the Euclidean norm of the signals.

Most beneficiaries receive the same amount in the same municipality every month, so payments are grouped by
beneficiary id, municipality code and amount, and each *payment group* is counted and scored once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    log,
    log1p,
    percentile,
    percentile_approx,
    rint,
    signum,
    sqrt,
    struct,
    try_divide,
    when,
)

from benefitmart.columns import (
    BENEFICIARY_ID,
    MUNICIPALITY_CODE,
    FILE_ID,
    AMOUNT_MICROS,
    MONTH,
)
from benefitmart.functions.money import MICROS_PER_UNIT
from benefitmart.operators.joins import lookup_join
from benefitmart.operators.payments import good_payments, has_id, with_decimal_amount
from benefitmart.operators.ranking import running_totals
from benefitmart.workspace import staged

PAYMENT_GROUP_KEY = (BENEFICIARY_ID, MUNICIPALITY_CODE, AMOUNT_MICROS)
OUTLIER_SIGNALS = (
    "own_deviation",
    "local_deviation",
    "away_from_home",
    "unregistered_place",
)

# Benefits are occasionally revised by about 20%, so the spread is floored at roughly that level.
_MIN_SPREAD = 0.25
_IQR_PER_STDDEV = 1.349
_UNREGISTERED_DEVIATIONS = 3.0


def rank_payment_outliers(
    payments: DataFrame, municipalities: DataFrame, threshold: float = 4.0
) -> DataFrame:
    """Score and rank valid payments (``rank`` 1 is highest), flagging scores above ``threshold`` as ``unusual``.

    Flagged payments get their strongest signal as the ``reason``. Duplicates are collapsed and counted in ``n_copies``.
    """
    dedup_key = [FILE_ID, MONTH, *PAYMENT_GROUP_KEY]
    valid_payments = good_payments(payments).select(*dedup_key)
    with staged(
        valid_payments.groupBy(*PAYMENT_GROUP_KEY).agg(count("*").alias("n"))
    ) as groups:
        deduplicated = valid_payments.groupBy(*dedup_key).agg(
            count("*").alias("n_copies"), lit(1).alias("finding")
        )
        with staged(
            lookup_join(
                deduplicated,
                score_payment_groups(groups, municipalities),
                PAYMENT_GROUP_KEY,
                "inner",
            )
        ) as scored:
            ranked = running_totals(
                scored, [], struct(-col("score"), *dedup_key), ["finding"]
            )
    top_signal = greatest(
        *(
            struct(col(signal).alias("size"), lit(signal).alias("sign"))
            for signal in OUTLIER_SIGNALS
        )
    )
    is_outlier = col("score") > threshold
    result_columns = (
        "score",
        is_outlier.alias("unusual"),
        when(is_outlier, top_signal["sign"]).alias("reason"),
    )
    rank = (col("finding_before") + 1).alias("rank")
    return with_decimal_amount(
        ranked.select(rank, *dedup_key, "n_copies", *result_columns, *OUTLIER_SIGNALS)
    )


def score_payment_groups(groups: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Compute :data:`OUTLIER_SIGNALS` and ``score`` per :data:`PAYMENT_GROUP_KEY`, given its payment count ``n``.

    The municipality baseline is the median and IQR over payment groups, so one high-volume id cannot dominate it.
    The beneficiary baseline uses the median of their payments and the nearer quartile, so a repeated outlier does
    not mask itself. Shorter histories are shrunk more towards the municipality baseline, fully for a single payment.
    """
    amount = col(AMOUNT_MICROS) / MICROS_PER_UNIT
    groups = groups.withColumn("level", signum(amount) * log1p(F.abs(amount)))

    municipality_q = col("quartiles")
    beneficiary_q = col("own_quartiles")
    municipality_spread = (municipality_q[2] - municipality_q[0]) / _IQR_PER_STDDEV
    beneficiary_spread = (
        2
        * least(
            beneficiary_q[2] - beneficiary_q[1], beneficiary_q[1] - beneficiary_q[0]
        )
        / _IQR_PER_STDDEV
    )

    def shrink(estimate: Column, prior: Column) -> Column:
        return estimate + try_divide(prior - estimate, "n_amounts")

    signals = {
        "own_deviation": _robust_z_score(
            shrink(beneficiary_q[1], municipality_q[1]),
            shrink(beneficiary_spread, municipality_spread),
        ),
        "local_deviation": _robust_z_score(municipality_q[1], municipality_spread),
        # The z-score at which the normal density, relative to its peak, equals n_here / n_at_home.
        "away_from_home": sqrt(2 * log(col("n_at_home") / col("n_here"))),
        "unregistered_place": when(
            col(MUNICIPALITY_CODE).isNotNull() & col("registered").isNull(),
            _UNREGISTERED_DEVIATIONS,
        ),
    }
    return (
        groups.transform(
            lookup_join,
            _beneficiary_baselines(groups),
            [BENEFICIARY_ID, MUNICIPALITY_CODE],
        )
        .transform(
            lookup_join,
            _municipality_baselines(groups, municipalities),
            [MUNICIPALITY_CODE],
        )
        .select(
            *PAYMENT_GROUP_KEY,
            *(_round_score(signals[signal]).alias(signal) for signal in OUTLIER_SIGNALS)
        )
        .withColumn(
            "score",
            _round_score(sqrt(sum(col(signal) ** 2 for signal in OUTLIER_SIGNALS))),
        )
    )


def _round_score(score: Column) -> Column:
    """Round to four decimals so that floating-point summation order does not affect ranks. Null becomes 0."""
    return coalesce(rint(score * 1e4) / 1e4, lit(0.0))


def _robust_z_score(centre: Column, spread: Column) -> Column:
    return F.abs(col("level") - centre) / greatest(spread, lit(_MIN_SPREAD))


def _beneficiary_baselines(groups: DataFrame) -> DataFrame:
    """Return the payment count per id and municipality, with the id's highest such count and overall quartiles.

    Log amounts are rounded to two decimals, limiting the exact percentile to a few thousand distinct values per id.
    """
    identified = groups.filter(has_id())
    n = col("n")
    log_amount = col("level")
    amounts_by_id = identified.filter(log_amount.isNotNull()).groupBy(BENEFICIARY_ID)
    quartiles = percentile(rint(log_amount * 100) / 100, [0.25, 0.5, 0.75], n).alias(
        "own_quartiles"
    )
    municipality_counts = identified.groupBy(BENEFICIARY_ID, MUNICIPALITY_CODE).agg(
        F.sum(n).alias("n_here")
    )
    max_counts = municipality_counts.groupBy(BENEFICIARY_ID).agg(
        F.max("n_here").alias("n_at_home")
    )
    baselines = max_counts.join(
        amounts_by_id.agg(F.sum(n).alias("n_amounts"), quartiles),
        BENEFICIARY_ID,
        "left",
    )
    return lookup_join(municipality_counts, baselines, [BENEFICIARY_ID])


def _municipality_baselines(groups: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Return the log-amount quartiles per municipality code, flagging codes found in the municipality register."""
    quartiles = groups.groupBy(MUNICIPALITY_CODE).agg(
        percentile_approx("level", [0.25, 0.5, 0.75], 1000).alias("quartiles")
    )
    return lookup_join(
        quartiles,
        municipalities.select(MUNICIPALITY_CODE, lit(True).alias("registered")),
        [MUNICIPALITY_CODE],
    )
