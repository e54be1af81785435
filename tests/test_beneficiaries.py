"""Test beneficiary histories against hand-computed results. All names and IDs are synthetic."""

from decimal import Decimal

from benefitmart.beneficiaries import history, identity, places, register
from benefitmart.columns import BENEFICIARY_ID, MUNICIPALITY_CODE, MONTH
from benefitmart.tables import logs
from benefitmart.tables.catalog import scan_table
from tests.samples import PAYMENTS, RESENT, get_input_files, collect_sorted_rows

# One ID is paid continuously across a year boundary, one returns after a one-month gap, and one after a full year.
PAID_MONTHS = {
    "stays": [202511, 202512, 202601],
    "pauses": [202511, 202601],
    "away": [202412, 202601],
}
PAYMENT_HISTORIES = [
    {"id": beneficiary_id, "month": month}
    for beneficiary_id, months in PAID_MONTHS.items()
    for month in months
]


def test_count_flows_treats_only_preceding_december_as_consecutive_with_january(spark):
    assert collect_sorted_rows(
        history.count_flows(
            PAYMENTS.frame(spark, *PAYMENT_HISTORIES, *PAYMENT_HISTORIES)
        )
    ) == [
        (202412, 1, 1, 0, 0, 0),
        (202511, 2, 2, 0, 0, 0),
        (202512, 1, 0, 1, 0, 1),
        (202601, 3, 0, 1, 2, 0),
    ]


def test_cohort_retention_counts_returning_beneficiaries(spark):
    assert collect_sorted_rows(
        history.cohort_retention(PAYMENTS.frame(spark, *PAYMENT_HISTORIES))
    ) == [
        (202412, 0, 1, 1, 1.0),
        (202412, 13, 1, 1, 1.0),
        (202511, 0, 2, 2, 1.0),
        (202511, 1, 1, 2, 0.5),
        (202511, 2, 2, 2, 1.0),
    ]


def test_arrears_do_not_fill_gap_between_benefit_spells(spark):
    rows = [{"month": 202512, "amount": 0.004}, {"month": 202601, "amount": 0.004}]
    rows += [{"month": 202603, "owed": 202602}, {"month": 202603, "amount": None}]
    assert collect_sorted_rows(
        history.benefit_spells(PAYMENTS.frame(spark, *rows))
    ) == [
        ("001", 202512, 202601, 2, 2, Decimal("0.01"), False),
        ("001", 202603, 202603, 1, 2, 600, True),
    ]


def test_count_moves_uses_most_frequent_municipality_and_spans_gaps(spark):
    codes_by_month = {
        202601: ["9", "9", "1"],
        202602: ["0009"],
        202605: ["9", "5", None, None],
    }
    payments_df = PAYMENTS.frame(
        spark,
        *(
            {"month": month, "code": code}
            for month in codes_by_month
            for code in codes_by_month[month]
        ),
    )
    assert collect_sorted_rows(places.count_moves(payments_df)) == [(202605, 9, 5, 1)]


def test_municipality_codes_are_deduplicated_and_sorted_numerically(spark):
    payments_df = PAYMENTS.frame(
        spark,
        {},
        {"code": "643"},
        {"code": "99", "month": 202608},
        *[{"id": "002"}] * 2,
    )
    assert collect_sorted_rows(places.paid_in_several_places(payments_df)) == [
        ("001", 202607, 2, "99,643", 3, 1800)
    ]


def test_link_ids_matches_across_name_changes_but_not_on_empty_values(spark):
    payments_df = PAYMENTS.frame(
        spark,
        {"id": "3", "name": " Ana Conceição"},
        {"id": "2", "name": "ANA CONCEICAO"},
        {"id": "2", "name": "ANA TESTE"},
        {"id": "10", "name": "ANA TESTE", "month": None},
        *({"id": beneficiary_id, "tax_number": ""} for beneficiary_id in "45"),
        *({"id": beneficiary_id, "name": "名"} for beneficiary_id in "67"),
    )
    expected_linked = [(beneficiary_id, "10", 3) for beneficiary_id in ("10", "2", "3")]
    assert collect_sorted_rows(identity.link_ids(payments_df)) == expected_linked + [
        (beneficiary_id, beneficiary_id, 1) for beneficiary_id in "4567"
    ]


def test_merge_upserts_corrections_unless_they_are_for_an_earlier_month(spark, table):
    register.build_register(
        PAYMENTS.frame(spark, {"id": "a"}, {"id": "a", "month": 202601}, {"id": "b"}),
        table,
    )
    corrections_df = RESENT.frame(
        spark, {"id": "a", "month": "202606"}, {"id": "b", "code": None}, {"id": "c"}
    )
    register.merge_into_register(corrections_df, table)
    assert collect_sorted_rows(
        register.read_register(spark, table),
        BENEFICIARY_ID,
        MONTH,
        MUNICIPALITY_CODE,
        "outcome",
    ) == [
        ("a", 202607, 643, "kept"),
        ("b", 202607, None, "updated"),
        ("c", 202607, 643, "inserted"),
    ]


def test_merge_preserves_base_files_until_register_is_compacted(
    spark, table, monkeypatch
):
    monkeypatch.setattr(logs, "SLOTS", 3)
    register.build_register(
        PAYMENTS.frame(spark, *({"id": str(i)} for i in range(200))), table
    )
    base_files = get_input_files(scan_table(spark, table))
    for merge_index in range(4):
        corrections_df = RESENT.frame(
            spark,
            *(
                {"id": str(150 + i), "code": str(merge_index)}
                for i in range(100 + merge_index)
            ),
        )
        register.merge_into_register(corrections_df, table)
        assert (base_files <= get_input_files(scan_table(spark, table))) == (
            merge_index < 2
        )
    outcome_counts_df = (
        register.read_register(spark, table)
        .groupBy("outcome", MUNICIPALITY_CODE)
        .count()
    )
    assert collect_sorted_rows(outcome_counts_df) == [
        ("inserted", 3, 1),
        ("kept", 643, 150),
        ("updated", 3, 102),
    ]
