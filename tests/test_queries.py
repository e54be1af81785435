"""Compare each registered query with its reference SQL on sample, edge-case and empty datasets."""

import inspect
from functools import partial

import pytest

from benefitmart.registry import Query, all_queries
from tests.compare import assert_matches_sql, get_selected_cases, side_by_side

QUERIES = all_queries()

# These have no single correct result, or none expressible in SQL. Dedicated tests check their properties.
WITHOUT_SQL = {
    "quality.header_report",
    "quality.audit_sample",
    "reports.amount_quantile_estimates",
    "beneficiaries.beneficiary_reach",
    "models.learned_genders",
    "models.spend_forecast",
    "models.exit_predictions",
    "models.peer_groups",
    "models.unusual_payments",
}


def get_reference_sql(query: Query) -> str | None:
    """Return the reference SQL from the query's module, if any, e.g. ``MONTHLY_FACT_SQL`` for ``monthly_fact``."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)


@pytest.fixture(scope="module")
def comparisons(spark, datasets, request):
    def compare(name: str, data: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, datasets[data]),
            get_reference_sql(QUERIES[name]),
            datasets[data],
        )

    cases = {
        (case["name"], case["data"]): partial(compare, **case)
        for case in get_selected_cases(request)
    }
    with side_by_side(cases) as futures:
        yield futures


@pytest.mark.parametrize("data", ["sf0.001", "odd", "empty"])
@pytest.mark.parametrize("name", sorted(QUERIES.keys() - WITHOUT_SQL))
def test_query_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()


@pytest.mark.parametrize("name", sorted(WITHOUT_SQL))
def test_query_without_sql_returns_no_rows_for_empty_input(spark, datasets, name):
    assert get_reference_sql(QUERIES[name]) is None
    assert QUERIES[name](spark, datasets["empty"]).collect() == []
