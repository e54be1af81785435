"""Roll up the fact table by geographic level and successor municipality, and compute per-capita metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    get,
    grouping_id,
    lead,
    lit,
    struct,
    zeroifnull,
)

from benefitmart.columns import (
    MUNICIPALITY_CODE,
    BENEFICIARY_COUNT,
    MONTH,
    TOTAL_PAID,
    POPULATION,
    PUBLISHED_ON,
    REGION,
    STATE,
    IBGE_CODE,
    SUCCESSOR_CODE,
    UPLIFTED_TOTAL,
    YEAR,
)
from benefitmart.functions.money import total_of
from benefitmart.functions.months import is_period, year_of
from benefitmart.functions.numbers import safe_divide, sum_or_zero
from benefitmart.operators.facts import aggregate_by_municipality_month
from benefitmart.operators.graphs import resolve_chains
from benefitmart.operators.joins import lookup_join

_LEVELS = ["municipality", "state", "region", "country"]


def roll_up_geography(fact: DataFrame, states: DataFrame) -> DataFrame:
    """Aggregate each valid month by municipality, state, region and country; ``geo_level`` identifies the level."""
    grouping_sets = [
        [MONTH, REGION, STATE, MUNICIPALITY_CODE],
        [MONTH, REGION, STATE],
        [MONTH, REGION],
        [MONTH],
    ]
    return (
        lookup_join(
            fact.filter(is_period(MONTH)), states.select(STATE, REGION), [STATE]
        )
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            get(lit(_LEVELS), bit_count(grouping_id())).alias("geo_level"),
            sum_or_zero(BENEFICIARY_COUNT).alias("n_payments"),
            total_of(TOTAL_PAID).alias("total_paid"),
            total_of(UPLIFTED_TOTAL).alias("total_paid_new"),
        )
        .select(
            MONTH,
            "geo_level",
            REGION,
            STATE,
            MUNICIPALITY_CODE,
            "n_payments",
            "total_paid",
            "total_paid_new",
        )
    )


def roll_up_mergers(fact: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Return each municipality's final successor, its own spending, and the combined spending under that successor.

    If the successor chain contains a cycle, ``current_code``, ``hops`` and ``merged_total`` are null.
    """
    chains = resolve_chains(
        municipalities.select(
            col(MUNICIPALITY_CODE).alias("node"), col(SUCCESSOR_CODE).alias("successor")
        )
    )
    spending = fact.groupBy(col(MUNICIPALITY_CODE).alias("node")).agg(
        total_of(TOTAL_PAID).alias("own_total")
    )
    municipality_totals = chains.join(spending, "node", "left").select(
        col("node").alias(MUNICIPALITY_CODE),
        col("last").alias("current_code"),
        col("hops").cast("int"),
        zeroifnull("own_total").alias("own_total"),
    )
    resolved = municipality_totals.dropna(subset="current_code")
    merged_totals = resolved.groupBy("current_code").agg(
        total_of("own_total").alias("merged_total")
    )
    return lookup_join(municipality_totals, merged_totals, ["current_code"])


def coverage_per_capita(
    fact: DataFrame, municipalities: DataFrame, population: DataFrame
) -> DataFrame:
    """Compute per-capita payments and spending by month and municipality, using the population as of that year.

    Each year's latest revision is valid until the next year with an estimate, so a month matches at most one estimate.
    """
    estimates = (
        population.filter(col(POPULATION) > 0)
        .groupBy(IBGE_CODE, YEAR)
        .agg(F.max(struct(PUBLISHED_ON, POPULATION))[POPULATION].alias(POPULATION))
        .withColumn(
            "next_year", lead(YEAR).over(Window.partitionBy(IBGE_CODE).orderBy(YEAR))
        )
        .join(
            municipalities.select(
                IBGE_CODE, col(MUNICIPALITY_CODE).alias("estimated_code")
            ),
            IBGE_CODE,
        )
    )
    year = year_of(MONTH)
    in_effective_range = (col(YEAR) <= year) & (
        col("next_year").isNull() | (year < col("next_year"))
    )
    return (
        aggregate_by_municipality_month(
            fact, sum_or_zero(BENEFICIARY_COUNT).alias("n_payments")
        )
        .join(
            estimates,
            (col(MUNICIPALITY_CODE) == col("estimated_code")) & in_effective_range,
            "left",
        )
        .select(
            *(MONTH, MUNICIPALITY_CODE, "n_payments", "total_paid", YEAR, POPULATION),
            safe_divide(1000.0 * col("n_payments"), POPULATION).alias(
                "payments_per_1000"
            ),
            safe_divide("total_paid", POPULATION).alias("paid_per_capita"),
        )
    )
