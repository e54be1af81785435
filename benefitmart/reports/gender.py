"""Reports on the fact table's name-inferred gender and the accuracy of the inference rule."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lower,
    max_by,
    struct,
    trim,
    upper,
    when,
)

from benefitmart.columns import (
    BENEFICIARY_ID,
    DECLARED_GENDER,
    FEMININE,
    FIRST_NAME,
    FULL_NAME,
    GENDER,
    BENEFICIARY_COUNT,
    MASCULINE,
    AMOUNT_MICROS,
    MONTH,
    TOTAL_PAID,
    STATE,
)
from benefitmart.functions.money import exact_sum, to_total, total_of
from benefitmart.functions.months import is_period
from benefitmart.functions.names import first_token, gender_label
from benefitmart.functions.numbers import safe_divide, sum_where
from benefitmart.operators.joins import lookup_join
from benefitmart.operators.payments import has_id, filter_identified_payments


def gender_split(fact: DataFrame) -> DataFrame:
    """Pivot payment counts and totals by gender per month and state. Unrecognized and null labels count as other."""
    label = lower(trim(GENDER))
    category = when(label == FEMININE.lower(), "feminine").when(
        label == MASCULINE.lower(), "masculine"
    )
    conditions = {
        name: col("kind") == name for name in ("feminine", "masculine", "other")
    }
    return (
        fact.filter(is_period(MONTH))
        .withColumn("kind", category.otherwise("other"))
        .groupBy(MONTH, STATE)
        .agg(
            *(
                sum_where(condition, BENEFICIARY_COUNT).alias(f"n_{name}")
                for name, condition in conditions.items()
            ),
            *(
                to_total(sum_where(condition, TOTAL_PAID)).alias(f"paid_{name}")
                for name, condition in conditions.items()
            ),
        )
        .withColumn(
            "feminine_share",
            safe_divide("n_feminine", col("n_feminine") + col("n_masculine")),
        )
    )


def first_name_frequency(payments: DataFrame) -> DataFrame:
    """Return the inferred gender and the payment and beneficiary counts for each uppercased first name."""
    return (
        payments.groupBy(upper(first_token(FULL_NAME)).alias(FIRST_NAME))
        .agg(
            count("*").alias("n_payments"),
            count_distinct(when(has_id(), col(BENEFICIARY_ID))).alias(
                "n_beneficiaries"
            ),
        )
        .select(
            FIRST_NAME,
            gender_label(FIRST_NAME).alias(GENDER),
            "n_payments",
            "n_beneficiaries",
        )
    )


def get_latest_declarations(declarations: DataFrame) -> DataFrame:
    """Return the latest non-null ``declared`` gender for each beneficiary."""
    latest_gender = max_by(DECLARED_GENDER, struct("answered_at", "answer_id"))
    valid_declarations = declarations.filter(
        has_id() & col(DECLARED_GENDER).isNotNull()
    )
    return valid_declarations.groupBy(BENEFICIARY_ID).agg(
        latest_gender.alias("declared")
    )


def gender_rule_accuracy(payments: DataFrame, declarations: DataFrame) -> DataFrame:
    """Build a per-state confusion matrix of declared vs. inferred gender, in payments, beneficiaries and total paid."""
    beneficiary_totals = (
        filter_identified_payments(payments)
        .groupBy(BENEFICIARY_ID, STATE, gender_label(FIRST_NAME).alias("inferred"))
        .agg(count("*").alias("n_payments"), exact_sum(AMOUNT_MICROS).alias("paid"))
    )
    return (
        lookup_join(
            beneficiary_totals,
            get_latest_declarations(declarations),
            [BENEFICIARY_ID],
            "inner",
        )
        .groupBy(STATE, "declared", "inferred")
        .agg(
            F.sum("n_payments").alias("n_payments"),
            count("*").alias("n_beneficiaries"),
            total_of("paid").alias("total_paid"),
        )
    )
