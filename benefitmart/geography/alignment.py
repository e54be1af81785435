"""Validate locations against the municipality dimension and correct unambiguous errors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
    when,
    zeroifnull,
)

from benefitmart.columns import (
    MUNICIPALITY_CODE,
    GENDER,
    BENEFICIARY_COUNT,
    AMOUNT_MICROS,
    MONTH,
    TOTAL_PAID,
    MUNICIPALITY_NAME,
    REGION,
    STATE,
    IBGE_CODE,
)
from benefitmart.functions.codes import is_malformed_code
from benefitmart.functions.money import sum_micros
from benefitmart.functions.names import fold
from benefitmart.operators.facts import EXACT_SUM, finalize_fact, group_payments
from benefitmart.operators.fuzzy import fuzzy_join
from benefitmart.operators.headers import resolve_aliases
from benefitmart.operators.joins import lookup_join
from benefitmart.operators.payments import good_payments
from benefitmart.rules import DEFAULT_RULES, Rules
from benefitmart.workspace import materialize


def align_geography(
    fact: DataFrame, municipalities: DataFrame, states: DataFrame
) -> DataFrame:
    """Enrich each fact row with its municipality's official code, name, state and region, plus a match ``status``."""
    # Join the dimensions separately so each has its own size estimate; pre-joining them would multiply the estimates.
    enriched = lookup_join(
        fact, _select_official_columns(municipalities, IBGE_CODE), [MUNICIPALITY_CODE]
    )
    regions = states.select(col(STATE).alias("official_uf"), REGION)
    status = (
        _code_error_reason()
        .when(_differs_or_null(col(STATE), col("official_uf")), "uf_differs")
        .otherwise("aligned")
    )
    return lookup_join(enriched, regions, ["official_uf"]).select(
        *(MONTH, MUNICIPALITY_CODE, STATE, GENDER, BENEFICIARY_COUNT, TOTAL_PAID),
        *(IBGE_CODE, "official_name", "official_uf", REGION),
        status.alias("status"),
    )


def find_mismatches(payments: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Return payment locations that do not match the municipality dimension, ignoring accents and case.

    Payments are aggregated first, so text is normalised once per variant rather than once per payment.
    """
    variants = (
        good_payments(payments)
        .groupBy(MUNICIPALITY_CODE, STATE, MUNICIPALITY_NAME)
        .agg(
            count("*").alias("n_payments"),
            sum_micros(AMOUNT_MICROS).alias("total_paid"),
        )
    )
    reason = (
        _code_error_reason()
        .when(_differs_or_null(fold(STATE), fold("official_uf")), "uf_differs")
        .when(
            _differs_or_null(fold(MUNICIPALITY_NAME), fold("official_name")),
            "name_differs",
        )
    )
    # Drop matching rows with explode: a filter would be pushed below the projection and repeat the normalisation.
    return lookup_join(
        variants, _select_official_columns(municipalities), [MUNICIPALITY_CODE]
    ).select(
        MUNICIPALITY_CODE,
        STATE,
        MUNICIPALITY_NAME,
        explode(array_compact(array(reason))).alias("problem"),
        "n_payments",
        "total_paid",
    )


def recover_codes(payments: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Suggest replacements for missing or malformed codes by fuzzy matching municipality names within each state.

    The maximum edit distance is two, and no code is suggested if the best match is tied. Only names without an
    exact match in the municipality dimension go through the fuzzy join.
    """
    payments = resolve_aliases(payments)
    unresolved = materialize(
        payments.filter(
            col(MUNICIPALITY_CODE).isNull() | is_malformed_code(MUNICIPALITY_CODE)
        )
        .dropna(subset=[STATE, MUNICIPALITY_NAME])
        .groupBy(STATE, MUNICIPALITY_NAME)
        .agg(count("*").alias("n_payments"))
        .withColumns({"state": fold(STATE), "name": fold(MUNICIPALITY_NAME)})
    )
    code_lookup = materialize(
        municipalities.withColumns(
            {"state": fold(STATE), "name": fold(MUNICIPALITY_NAME)}
        )
        .groupBy("state", "name")
        .agg(count("*").alias("namesakes"), F.min(MUNICIPALITY_CODE).alias("code"))
    )
    unmatched = (
        unresolved.select("state", "name")
        .distinct()
        .join(code_lookup, ["state", "name"], "left_anti")
    )
    best_matches = (
        fuzzy_join(
            unmatched,
            "name",
            code_lookup.withColumnRenamed("name", "official"),
            "official",
            within=["state"],
        )
        .drop("official")
        .unionByName(code_lookup.withColumn("edit_distance", lit(0)))
        .groupBy("state", "name", "edit_distance")
        .agg(F.sum("namesakes").alias("n_nearest"), F.min("code").alias("code"))
        .groupBy("state", "name")
        .agg(F.min(struct("edit_distance", "n_nearest", "code")).alias("nearest"))
    )
    return lookup_join(unresolved, best_matches, ["state", "name"]).select(
        STATE,
        MUNICIPALITY_NAME,
        "n_payments",
        "nearest.edit_distance",
        zeroifnull("nearest.n_nearest").alias("n_nearest"),
        when(col("nearest.n_nearest") == 1, col("nearest.code")).alias(
            "recovered_code"
        ),
    )


def merge_name_variants(payments: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build the fact table using each code's most frequent state and name, so misspellings do not split groups.

    Payments are scanned once: both the frequencies and the merged totals come from unrounded per-variant aggregates.
    """
    payments_with_code = good_payments(payments).filter(
        col(MUNICIPALITY_CODE).isNotNull()
    )
    variants = materialize(
        group_payments(payments_with_code, count("*").alias("n_payments"))
    )
    canonical_names = (
        variants.dropna(subset=[STATE, MUNICIPALITY_NAME])
        .groupBy(MUNICIPALITY_CODE, STATE, MUNICIPALITY_NAME)
        .agg(F.sum("n_payments").alias("votes"))
        .groupBy(MUNICIPALITY_CODE)
        .agg(F.min(struct(-col("votes"), STATE, MUNICIPALITY_NAME)).alias("usual"))
        .select(MUNICIPALITY_CODE, f"usual.{STATE}", f"usual.{MUNICIPALITY_NAME}")
    )
    merged = variants.groupBy(MONTH, MUNICIPALITY_CODE, GENDER).agg(
        *(F.sum(name).alias(name) for name in (BENEFICIARY_COUNT, EXACT_SUM))
    )
    return finalize_fact(
        lookup_join(merged, canonical_names, [MUNICIPALITY_CODE]), rules
    )


def _select_official_columns(municipalities: DataFrame, *extra_cols: str) -> DataFrame:
    return municipalities.select(
        MUNICIPALITY_CODE,
        lit(True).alias("registered"),
        col(MUNICIPALITY_NAME).alias("official_name"),
        col(STATE).alias("official_uf"),
        *extra_cols,
    )


def _code_error_reason() -> Column:
    return when(col(MUNICIPALITY_CODE).isNull(), "no_code").when(
        col("registered").isNull(), "unknown_code"
    )


def _differs_or_null(actual: Column, expected: Column) -> Column:
    return coalesce(actual != expected, lit(True))
