"""Data quality checks on deliveries and the fact table, with hand-computed expected results."""

from decimal import Decimal

from benefitmart.columns import BENEFICIARY_ID, MUNICIPALITY_CODE
from benefitmart.quality import integrity, reconcile
from tests.samples import (
    FACT,
    MUNICIPALITIES,
    PAYMENTS,
    RESENT,
    SLICES,
    collect_sorted_rows,
)


def test_finds_duplicates_across_files_and_value_variants(spark):
    duplicates = [
        {},
        {"code": "643", "name": "OUTRO"},
        {"file": 2, "amount": 600.0000004},
    ]
    payments_df = PAYMENTS.frame(
        spark, *duplicates, {"owed": 202606}, *[{"id": ""}] * 2
    )
    assert collect_sorted_rows(
        integrity.find_duplicates(payments_df), "n_copies", "n_files", "excess"
    ) == [(3, 2, 1200)]


def test_finds_missing_months_across_year_boundary_and_at_range_edges(spark):
    fact_df = FACT.frame(
        spark,
        {"month": 202511},
        {"month": 202602},
        {"month": 202603, "code": None},
        {"month": 202613},
    )
    gaps_df = integrity.find_missing_months(
        fact_df, MUNICIPALITIES.frame(spark, {}, {"code": 1})
    )
    assert collect_sorted_rows(gaps_df) == [
        (1, 202511, 202603, 5),
        (643, 202512, 202601, 2),
        (643, 202603, 202603, 1),
    ]


def test_reconciliation_covers_common_months_and_is_null_safe(spark):
    payments_df = PAYMENTS.frame(
        spark, {}, {"code": None, "amount": 100.0}, {"code": "1"}, {"month": 202608}
    )
    fact_df = FACT.frame(spark, {}, {"code": None}, {"code": 2}, {"month": 202606})
    assert collect_sorted_rows(
        reconcile.reconcile_payments(payments_df, fact_df),
        MUNICIPALITY_CODE,
        "gap",
        "status",
    ) == [
        (1, 600, "raw_only"),
        (2, -100, "stored_only"),
        (643, 500, "differs"),
        (None, 0, "equal"),
    ]


def test_reload_impact_counts_keys_by_change_type(spark):
    unchanged_measures = {"count": 2, "paid": Decimal(1000)}
    fact_df = FACT.frame(
        spark,
        {**unchanged_measures, "code": None},
        {},
        {"code": 1},
        {"code": 2},
        {"month": 202606},
    )
    impact_df = reconcile.reload_impact(
        SLICES.frame(spark, {"code": None}, {}, {"code": "3"}), fact_df
    )
    assert collect_sorted_rows(impact_df) == [(202607, 1, 2, 1, 1, 1300, 3000)]


def test_resent_payment_diff_covers_only_resent_months(spark):
    original_df = PAYMENTS.frame(
        spark,
        {"id": "same"},
        {"id": "gone"},
        {"id": "split"},
        {"id": "june", "month": 202606},
    )
    resent_df = RESENT.frame(
        spark, {"id": "same"}, {"id": "new"}, *[{"id": "split", "amount": "300"}] * 2
    )
    changes = collect_sorted_rows(
        reconcile.diff_resent_payments(original_df, resent_df),
        BENEFICIARY_ID,
        "change_kind",
    )
    assert changes == [("gone", "dropped"), ("new", "added"), ("split", "changed")]
