"""Geography alignment and rollups against the municipality registry, with hand-computed expected results."""

from datetime import date

from benefitmart.columns import (
    BENEFICIARY_COUNT,
    MONTH,
    MUNICIPALITY_NAME,
    POPULATION,
    STATE,
)
from benefitmart.geography import alignment, rollups
from tests import samples
from tests.samples import FACT, MUNICIPALITIES, PAYMENTS, collect_sorted_rows


def test_recover_codes_requires_unique_closest_match_within_state(spark):
    names = {1: "São João", 2: "Gama", 3: "Gema"}
    municipalities_df = MUNICIPALITIES.frame(
        spark, *({"code": code, "place": name} for code, name in names.items())
    )
    locations = [("sp", "SAO JOAUM"), ("SP", "GAMA"), ("SP", "GIMA"), ("BA", "GAMA")]
    payments_df = PAYMENTS.frame(
        spark,
        {},
        *({"code": None, "state": state, "place": name} for state, name in locations)
    )
    assert collect_sorted_rows(
        alignment.recover_codes(payments_df, municipalities_df).drop("n_payments")
    ) == [
        ("BA", "GAMA", None, 0, None),
        ("SP", "GAMA", 0, 1, 2),
        ("SP", "GIMA", 1, 2, None),
        ("sp", "SAO JOAUM", 2, 1, 1),
    ]


def test_merge_name_variants_picks_most_frequent_complete_variant(spark):
    payments_df = PAYMENTS.frame(
        spark, {"place": "ALFO"}, {"place": "ALFO"}, {}, *[{"state": None}] * 3
    )
    assert collect_sorted_rows(
        alignment.merge_name_variants(payments_df),
        STATE,
        MUNICIPALITY_NAME,
        BENEFICIARY_COUNT,
    ) == [("SP", "ALFO", 6)]


def test_coverage_uses_latest_valid_population_as_of_year(spark):
    population_df = samples.POPULATION.frame(
        spark,
        {"year": 2024, "people": 900},
        {"year": 2024, "people": 500, "published": date(2026, 6, 1)},
        {"year": 2025, "people": 0},
        {"year": 2026, "people": 2000},
    )
    fact_df = FACT.frame(spark, {"month": 202312}, {"month": 202512}, {"month": 202601})
    coverage_df = rollups.coverage_per_capita(
        fact_df, MUNICIPALITIES.frame(spark, {}), population_df
    )
    expected = [(202312, None, None), (202512, 500, 2.0), (202601, 2000, 0.5)]
    assert (
        collect_sorted_rows(coverage_df, MONTH, POPULATION, "payments_per_1000")
        == expected
    )
