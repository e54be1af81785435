"""Reports on small inputs, with hand-computed expected results."""

from decimal import Decimal

import pytest

from benefitmart.columns import MUNICIPALITY_CODE, MONTH
from benefitmart.reports import amounts, spending
from tests.samples import FACT, PAYMENTS, collect_sorted_rows


def make_monthly_series(totals: dict[int, int | str], code: int = 643) -> list[dict]:
    return [
        {"month": month, "paid": Decimal(paid), "code": code}
        for month, paid in totals.items()
    ]


def test_period_over_period_returns_null_when_prior_period_is_missing(spark):
    fact_df = FACT.frame(
        spark, *make_monthly_series({202501: 50, 202512: 0, 202601: 75})
    )
    assert collect_sorted_rows(
        spending.period_over_period(fact_df).drop(MUNICIPALITY_CODE)
    ) == [
        (202501, 50, None, None, None, None),
        (202512, 0, None, None, None, None),
        (202601, 75, 0, 50, None, 0.5),
    ]


def test_year_to_date_resets_while_12_month_window_slides(spark):
    fact_df = FACT.frame(
        spark, *make_monthly_series({202501: 1, 202502: 10, 202601: 100})
    )
    expected = [
        (202501, 1, 1, 1, 1),
        (202502, 10, 11, 11, 2),
        (202601, 100, 100, 110, 2),
    ]
    assert (
        collect_sorted_rows(spending.running_spend(fact_df).drop(MUNICIPALITY_CODE))
        == expected
    )


def test_anomaly_thresholds_are_exclusive(spark):
    latest_totals = {1: "150.00", 2: "150.01", 3: "50.00", 4: "49.99"}
    monthly_series = [
        make_monthly_series({202601: 90, 202603: 100, 202606: 900, 202607: paid}, code)
        for code, paid in latest_totals.items()
    ]
    anomalies_df = spending.find_anomalies(
        FACT.frame(spark, *(row for series in monthly_series for row in series))
    )
    assert collect_sorted_rows(
        anomalies_df, MONTH, MUNICIPALITY_CODE, "baseline", "direction"
    ) == [(202607, 2, 100, "high"), (202607, 4, 100, "low")]


def test_concentration_counts_tied_totals_individually(spark):
    totals = [30, 30, 30, 10, 0, -5]
    fact_df = FACT.frame(
        spark,
        *({"code": code, "paid": Decimal(paid)} for code, paid in enumerate(totals))
    )
    assert collect_sorted_rows(spending.spend_concentration(fact_df)) == [
        (202607, 4, 100, pytest.approx(0.3), 2, pytest.approx(0.15))
    ]


def test_percentiles_are_not_interpolated(spark):
    payments_df = PAYMENTS.frame(
        spark, *({"amount": float(amount)} for amount in range(1, 31)), {"amount": None}
    )
    assert collect_sorted_rows(amounts.amount_distribution(payments_df)) == [
        (202607, "SP", 30, 1, 3, 15, 27, 30, 30, 15.5)
    ]


def test_per_payment_uplift_can_round_to_zero(spark):
    payments_df = PAYMENTS.frame(spark, *[{"amount": 0.03}] * 100, {"month": 202606})
    extra_cost = Decimal("0.45")
    assert collect_sorted_rows(amounts.uplift_cost(payments_df)) == [
        (202607, "SP", 3, 3 + extra_cost, extra_cost, 3, -extra_cost)
    ]
