"""Infer gender from name tokens and their suffixes, improving on the fixed suffix rule.

The model is a table of counts for every suffix of every token, with first names counted separately from later tokens.
A token's estimate starts at the base rate over all tokens and is updated with successively longer suffixes, each
weighted by its count. Later tokens, mostly surnames, then adjust the first name's log-odds. Training and scoring use
aggregations and joins, so the vocabulary never has to fit on one machine.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exp,
    explode,
    length,
    lit,
    log,
    posexplode,
    right,
    sequence,
    sort_array,
    split,
    struct,
    trim,
    upper,
    when,
    xxhash64,
    zeroifnull,
)

from benefitmart.columns import DECLARED_GENDER, FEMININE, FULL_NAME, MASCULINE
from benefitmart.operators.joins import lookup_join

_TOKEN_KEY = ("is_first", "token")
_SUFFIX_KEY = ("is_first", "length", "ending")
# Prior weight, in pseudo-counts, of the estimate from shorter suffixes, for first and later tokens.
_FIRST_TOKEN_PRIOR = 1.0
_LATER_TOKEN_PRIOR = 50.0


def fit_name_model(answers: DataFrame) -> DataFrame:
    """Count the answers that declare one of the fact table's two genders, per suffix and per whole token.

    Suffixes are used to generalise to unseen names, so each distinct token counts once per suffix.
    """
    tokens = (
        answers.filter(col(DECLARED_GENDER).isin(FEMININE, MASCULINE))
        .select(DECLARED_GENDER, _name().alias("_name"))
        .transform(_with_tokens)
        .groupBy(*_TOKEN_KEY)
        .agg(
            count("*").alias("answers"),
            avg((col(DECLARED_GENDER) == FEMININE).cast("int")).alias("share"),
        )
    )
    weight = when(col("length") > length("token"), col("answers")).otherwise(1)
    by_suffix = _with_suffixes(tokens).groupBy(*_SUFFIX_KEY)
    return by_suffix.agg(
        F.sum(weight).alias("seen"), F.sum(weight * col("share")).alias("feminine")
    )


def predict_gender(df: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``p_feminine`` and the ``predicted`` gender based on the full name. Each distinct token is scored once."""
    df = df.withColumn("_name", _name())
    tokens = _with_tokens(df.select("_name").distinct())
    is_first = col("is_first")
    suffix_counts = sort_array(collect_list(struct("length", "seen", "feminine")))

    def update_estimate(estimate: Column, counts: Column) -> Column:
        prior = when(is_first, _FIRST_TOKEN_PRIOR).otherwise(_LATER_TOKEN_PRIOR)
        return coalesce(
            (counts["feminine"] + prior * estimate) / (counts["seen"] + prior), estimate
        )

    def log_odds(counts: Column) -> Column:
        return aggregate(
            counts,
            lit(0.5),
            update_estimate,
            lambda p: log((p + 1e-9) / (1 - p + 1e-9)),
        )

    # The first name's log-odds already include the base rate, so subtract it from later tokens.
    token_score = log_odds(suffix_counts) - when(is_first, 0.0).otherwise(
        log_odds(F.slice(suffix_counts, 1, 1))
    )
    suffixes = lookup_join(
        _with_suffixes(tokens.select(*_TOKEN_KEY).distinct()), model, _SUFFIX_KEY
    )
    token_scores = suffixes.groupBy(*_TOKEN_KEY).agg(token_score.alias("shift"))
    logit = F.sum(when(is_first, col("shift"))) + zeroifnull(
        avg(when(~is_first, col("shift")))
    )
    name_scores = (
        lookup_join(tokens, token_scores, _TOKEN_KEY)
        .groupBy("_name")
        .agg((1 / (1 + exp(-logit))).alias("p_feminine"))
    )
    return (
        lookup_join(df, name_scores, ["_name"])
        .withColumn(
            "predicted", when(col("p_feminine") >= 0.5, FEMININE).otherwise(MASCULINE)
        )
        .drop("_name")
    )


def _name() -> Column:
    return coalesce(upper(trim(FULL_NAME)), lit(""))


def _with_tokens(names: DataFrame) -> DataFrame:
    tokens = names.select(
        "*", posexplode(split("_name", " +")).alias("position", "token")
    )
    return tokens.withColumn("is_first", col("position") == 0)


def _with_suffixes(tokens: DataFrame) -> DataFrame:
    """Explode each token into hashed suffixes, from the empty suffix to the whole token with a leading space."""
    exploded = tokens.withColumn(
        "length", explode(sequence(lit(0), length("token") + 1))
    )
    return exploded.withColumn(
        "ending", xxhash64(right(concat(lit(" "), "token"), "length"))
    )
