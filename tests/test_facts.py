"""Test the monthly fact table built from payments and slices against hand-computed results."""

import json
from datetime import date
from decimal import Decimal

import pyarrow as pa

from benefitmart import Rules
from benefitmart.columns import (
    AMOUNT,
    MUNICIPALITY_CODE,
    DATE,
    FACT_SCHEMA,
    GENDER,
    BENEFICIARY_COUNT,
    MONTH,
    TOTAL_PAID,
    MUNICIPALITY_NAME,
    STATE,
    UPLIFTED_TOTAL,
)
from benefitmart.operators.batches import (
    get_accepted_rows,
    get_rejected_rows,
    build_batch,
)
from benefitmart.operators.facts import (
    aggregate_monthly,
    control_totals,
    preview,
    sort_slice,
)
from benefitmart.operators.local_formats import repair_payments
from benefitmart.operators.payments import ERROR_FLAGS, project_raw
from benefitmart.operators.slices import conform_reduced
from tests.samples import FACT, PAYMENTS, RESENT, SLICES, Shape, collect_sorted_rows

BETA = {"month": 202608, "state": "BA", "place": "BETA", "code": "3849"}
EDGE_CASE_PAYMENTS = [
    {"month": 202606},
    {},
    {"code": "643", "name": "ana teste", "id": "002", "amount": 650.5},
    {"name": "  LUCIA TESTE", "id": None, "amount": 100.0},
    {"name": "TAINÁ TESTE", "id": "003"},
    {"name": "TAINÁ TESTE", "id": "003"},
    {"name": None, "id": "004"},
    {"name": "", "id": "", "amount": 100.0},
    {**BETA, "name": "LUCA", "id": None, "amount": None},
    {**BETA, "name": "BEATRIZ TESTE", "amount": -50.0},
    {
        "month": 202608,
        "state": None,
        "place": None,
        "code": None,
        "name": "JOSE DA SILVA",
        "amount": 300.0,
    },
]
EXPECTED_EDGE_CASE_FACT = [
    (
        date(2026, 6, 1),
        "Feminino",
        202606,
        "ALFA",
        643,
        1,
        "SP",
        Decimal("600.00"),
        Decimal("600.00"),
    ),
    (
        date(2026, 7, 1),
        "Feminino",
        202607,
        "ALFA",
        643,
        2,
        "SP",
        Decimal("1350.50"),
        Decimal("1553.62"),
    ),
    (
        date(2026, 7, 1),
        "Masculino",
        202607,
        "ALFA",
        643,
        4,
        "SP",
        Decimal("1900.00"),
        Decimal("2185.76"),
    ),
    (date(2026, 8, 1), "Feminino", 202608, "BETA", 3849, 0, "BA", None, None),
    (
        date(2026, 8, 1),
        "Masculino",
        202608,
        "BETA",
        3849,
        1,
        "BA",
        Decimal("-50.00"),
        Decimal("-57.52"),
    ),
    (
        date(2026, 8, 1),
        "Masculino",
        202608,
        None,
        None,
        1,
        None,
        Decimal("300.00"),
        Decimal("345.12"),
    ),
]


def test_aggregate_monthly_handles_edge_case_payments(spark):
    fact_df = aggregate_monthly(project_raw(PAYMENTS.frame(spark, *EDGE_CASE_PAYMENTS)))
    assert fact_df.dtypes == list(FACT_SCHEMA.items())
    assert collect_sorted_rows(fact_df) == EXPECTED_EDGE_CASE_FACT


def test_raw_and_reduced_inputs_produce_same_fact_rows(spark):
    fact_from_raw_df = get_accepted_rows(
        build_batch([PAYMENTS.frame(spark, *EDGE_CASE_PAYMENTS)])
    )
    minimal_slice_df = fact_from_raw_df.drop(DATE, UPLIFTED_TOTAL).withColumnRenamed(
        MUNICIPALITY_CODE, "Código Município SIAFI"
    )
    assert (
        collect_sorted_rows(fact_from_raw_df)
        == collect_sorted_rows(get_accepted_rows(build_batch([minimal_slice_df])))
        == EXPECTED_EDGE_CASE_FACT
    )


def test_total_is_rounded_once_regardless_of_partitioning(spark):
    payments_df = PAYMENTS.frame(spark, *[{"amount": 0.004}] * 9).repartition(5)
    assert collect_sorted_rows(
        aggregate_monthly(project_raw(payments_df)), TOTAL_PAID, UPLIFTED_TOTAL
    ) == [(Decimal("0.04"), Decimal("0.05"))]


def test_build_batch_aggregates_typed_and_string_extracts_but_not_slices(spark):
    batch_df = build_batch(
        [
            PAYMENTS.frame(spark, {}),
            RESENT.frame(spark, {}),
            SLICES.frame(spark, {}, {}),
        ]
    )
    assert collect_sorted_rows(
        get_accepted_rows(batch_df), BENEFICIARY_COUNT, TOTAL_PAID
    ) == [(2, 1000), (2, 1000), (2, 1200)]


def test_rejected_rows_preserve_original_values_error_flags_and_duplicates(spark):
    # The malformed values are synthetic test data.
    input_dfs = [
        RESENT.frame(
            spark, {}, {"amount": "600,00"}, *[{"month": None, "code": "x"}] * 2
        )
    ]
    rejected_rows = collect_sorted_rows(
        get_rejected_rows(input_dfs), *ERROR_FLAGS, "original"
    )
    assert [row[:3] for row in rejected_rows] == [
        (False, False, True),
        (True, True, False),
        (True, True, False),
    ]
    assert json.loads(rejected_rows[0][3])[AMOUNT] == "600,00"
    assert collect_sorted_rows(
        get_accepted_rows(build_batch(input_dfs)), TOTAL_PAID
    ) == [(600,)]


def test_fully_invalid_extract_shuffles_only_row_counts(spark):
    # The amounts with decimal commas are synthetic test data.
    extract_df = RESENT.frame(
        spark, *({"id": str(number), "amount": f"{number},00"} for number in range(500))
    )
    assert collect_sorted_rows(build_batch([extract_df]), "n_rows") == [(500,)]


def test_unrepairable_row_is_rejected_with_original_values(spark):
    # The malformed values are synthetic test data.
    extract_df = RESENT.frame(spark, {"amount": "R$ 1.050,00", "code": "x"})
    (rejected_row,) = get_rejected_rows(
        [extract_df], Rules(repair_local_formats=True)
    ).collect()
    assert (
        json.loads(rejected_row.original)[AMOUNT],
        rejected_row.bad_amount,
        rejected_row.bad_code,
    ) == ("R$ 1.050,00", False, True)


def test_slice_row_with_unparseable_count_or_date_is_rejected(spark):
    # The malformed values are synthetic test data.
    string_schema = Shape(
        **{
            **SLICES.columns,
            "count": (BENEFICIARY_COUNT, pa.string(), " 2"),
            "date": (DATE, pa.string(), None),
        }
    )
    rows = (
        {},
        {"count": "1.234"},
        {"date": "julho"},
        {"count": None, "date": "2026-07-01"},
    )
    input_dfs = [string_schema.frame(spark, *rows)]
    assert collect_sorted_rows(get_rejected_rows(input_dfs), *ERROR_FLAGS) == [
        (False, False, True),
        (True, False, False),
    ]
    assert collect_sorted_rows(
        get_accepted_rows(build_batch(input_dfs)), BENEFICIARY_COUNT, DATE
    ) == [(2, None), (None, date(2026, 7, 1))]


def test_conform_reduced_preserves_source_values(spark):
    slices_df = SLICES.frame(
        spark,
        {"count": 1, "date": None, "uplifted": 7.005},
        {
            "count": 2,
            "date": None,
            "uplifted": None,
            "layout": "minimal",
            "paid": 0.035,
        },
        {"count": 3, "code": None, "other_code": "12"},
        {"count": 4, "code": "", "other_code": "12"},
    )
    assert collect_sorted_rows(
        conform_reduced(slices_df),
        BENEFICIARY_COUNT,
        DATE,
        MUNICIPALITY_CODE,
        UPLIFTED_TOTAL,
    ) == [
        (1, None, 643, Decimal("7.01")),
        (2, date(2026, 7, 1), 643, Decimal("0.05")),
        (3, date(2026, 7, 1), 12, Decimal("1150.40")),
    ]


def test_slices_and_previews_are_ordered_with_nulls_last(spark):
    fact_df = FACT.frame(
        spark,
        {"state": None},
        {"place": None},
        {"gender": "Masculino"},
        {},
        {"state": "BA"},
    )
    expected = [
        ("BA", "ALFA", "Feminino"),
        ("SP", "ALFA", "Feminino"),
        ("SP", "ALFA", "Masculino"),
        ("SP", None, "Feminino"),
        (None, "ALFA", "Feminino"),
    ]
    assert (
        sort_slice(fact_df).select(STATE, MUNICIPALITY_NAME, GENDER).collect()
        == expected
    )
    assert (
        preview(fact_df, 4).select(STATE, MUNICIPALITY_NAME, GENDER).collect()
        == expected[:4]
    )


def test_control_totals_are_ordered_by_month_descending(spark):
    fact_df = FACT.frame(
        spark, {"month": None}, {"month": 202512, "paid": None, "count": None}, {}, {}
    )
    assert control_totals(fact_df).collect() == [
        (202607, 2, 2, 200),
        (202512, 1, None, None),
        (None, 1, 1, 100),
    ]


def test_repair_payments_rewrites_only_unambiguous_values(spark):
    # The locale-formatted values are synthetic test data.
    raw_rows = [
        ("07/2026", "7.001", "R$ 1.050,00"),
        ("20260701", "643.0", "-600,50"),
        ("2607", "7.000", "1,234"),
    ]
    payments_df = RESENT.frame(
        spark,
        *(
            {"month": month, "code": code, "amount": amount}
            for month, code, amount in raw_rows
        ),
    )
    assert repair_payments(payments_df).select(
        MONTH, MUNICIPALITY_CODE, AMOUNT
    ).collect() == [
        ("202607", "7001", "1050.00"),
        ("202607", "643", "-600.50"),
        raw_rows[2],
    ]
