"""Test that sketches stay within their error bounds and that audit sampling is unbiased and deterministic."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from benefitmart import sql
from benefitmart.beneficiaries.queries import beneficiary_reach
from benefitmart.columns import AMOUNT
from benefitmart.quality.queries import audit_sample
from benefitmart.quality.sampling import draw_audit_sample
from benefitmart.reports.queries import amount_quantile_estimates
from tests.compare import run_sql
from tests.samples import PAYMENTS, sort_rows, collect_sorted_rows


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(datasets, request):
    return datasets[request.param]


def test_beneficiary_reach_is_within_five_percent_of_exact_count(spark, data_dir):
    exact_sql = sql.build_statement("""
        SELECT now.mes_competencia, now.uf, count(*) FILTER (past.m = now.m),
            count(DISTINCT nis_favorecido) FILTER (past.m = now.m),
            count(DISTINCT nis_favorecido) FILTER (past.m >= now.m - 2), count(DISTINCT nis_favorecido)
        FROM (SELECT DISTINCT mes_competencia, m, uf FROM identified) AS now
        JOIN identified AS past ON past.uf IS NOT DISTINCT FROM now.uf AND past.m <= now.m GROUP BY ALL
    """)
    estimates = collect_sorted_rows(beneficiary_reach(spark, data_dir))
    for estimate, expected in zip(
        estimates, sort_rows(run_sql(exact_sql, data_dir)), strict=True
    ):
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.05)


def test_quantile_estimates_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    exact_sql = sql.build_statement("""
        SELECT mes_competencia, genero, list_sort(list(valor_parcela))
        FROM payments WHERE valor_parcela IS NOT NULL GROUP BY ALL ORDER BY 1, 2
    """)
    estimates = collect_sorted_rows(amount_quantile_estimates(spark, data_dir))
    for estimate, (month, gender, amounts) in zip(
        estimates, run_sql(exact_sql, data_dir), strict=True
    ):
        n = len(amounts)
        assert estimate[:3] == (month, gender, n)
        for quantile, amount in zip((0.25, 0.5, 0.75, 0.99), estimate[3:], strict=True):
            min_rank = bisect_left(amounts, amount) + 1
            max_rank = bisect_right(amounts, amount)
            tolerance = n / 1000 + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * n <= max_rank + tolerance


def test_audit_sample_draws_up_to_twenty_rows_from_each_stratum(spark, data_dir):
    strata = defaultdict(Counter)
    samples = defaultdict(list)
    valid_payments_sql = sql.build_statement(
        "SELECT mes_competencia, uf, file_id, nis_favorecido, valor_parcela FROM payments"
    )
    for row in run_sql(valid_payments_sql, data_dir):
        strata[row[:2]][row[2:]] += 1
    for row in collect_sorted_rows(audit_sample(spark, data_dir)):
        samples[row[:2]].append(row[2:])

    assert samples.keys() == strata.keys()
    for stratum, row_counts in strata.items():
        sample_size = min(20, row_counts.total())
        expected = [
            (i + 1, row_counts.total(), row_counts.total() / sample_size)
            for i in range(sample_size)
        ]
        assert [sampled_row[:3] for sampled_row in samples[stratum]] == expected
        assert (
            Counter(sampled_row[3:] for sampled_row in samples[stratum]) <= row_counts
        )


def test_duplicate_rows_are_sampled_at_same_rate_as_unique_rows(spark):
    stratum = [{"amount": 800.0}] * 30 + [{"id": str(i)} for i in range(60)]
    rows = [{**row, "state": f"S{state}"} for state in range(60) for row in stratum]
    sample_df = draw_audit_sample(PAYMENTS.frame(spark, *rows))
    amount_counts = Counter(collect_sorted_rows(sample_df, AMOUNT))
    assert amount_counts[(800,)] / amount_counts.total() == pytest.approx(
        1 / 3, abs=0.04
    )
    assert collect_sorted_rows(
        draw_audit_sample(PAYMENTS.frame(spark, *reversed(rows)).repartition(3))
    ) == collect_sorted_rows(sample_df)
