"""Physical plan checks for the scans, shuffles and join strategies that determine whether a job scales."""

import re

import pytest

from benefitmart.operators.batches import build_batch
from benefitmart.registry import all_queries
from benefitmart.session import configured
from benefitmart.sources.datasets import Datasets
from tests.samples import get_input_files

QUERIES = all_queries()


@pytest.fixture
def plan_of(spark, datasets, capsys):
    """Return a function that captures a query's physical plan with auto-broadcast disabled to simulate large inputs."""

    def explain(query) -> str:
        conf_overrides = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
        with configured(spark, conf_overrides):
            query(spark, datasets["sf0.001"]).explain()
        return capsys.readouterr().out

    return explain


def test_monthly_fact_prunes_columns_and_shuffles_only_partial_aggregates(plan_of):
    plan = plan_of(QUERIES["operators.monthly_fact"])
    plan_nodes = re.findall(r"\w*Aggregate|Exchange|FileScan", plan)
    assert plan_nodes == ["HashAggregate", "Exchange", "HashAggregate", "FileScan"]
    assert len(re.search(r"ReadSchema: struct<(.*)>", plan)[1].split(",")) == 7
    assert "PushedFilters: [IsNotNull(mes_competencia)" in plan


def test_load_uses_single_scan_for_table_and_quarantine(plan_of):
    plan = plan_of(
        lambda spark, data_dir: build_batch([Datasets(spark, data_dir).payments()])
    )
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Python")) == (
        1,
        1,
        0,
    )


def test_uplift_month_filter_is_pushed_down(plan_of):
    assert "GreaterThanOrEqual(mes_competencia,202607)" in plan_of(
        QUERIES["reports.uplift_cost"]
    )


def test_chosen_months_prunes_partitions(spark, datasets):
    partition_dirs = {
        file.parent.name
        for file in get_input_files(
            QUERIES["tables.chosen_months"](spark, datasets["odd"])
        )
    }
    assert partition_dirs == {
        f"mes_competencia={period}" for period in (202505, 202512, 202607)
    }


def test_fact_joins_small_dimensions_without_shuffle(spark, datasets, capsys):
    QUERIES["geography.aligned_fact"](spark, datasets["sf0.1"]).explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_top_municipalities_applies_group_limit_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit .* 5, Partial",
        plan_of(QUERIES["reports.top_municipalities"]),
    )


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    [
        ("operators.all_extracts", 0),
        ("operators.conformed_slices", 0),
        ("quality.resent_payment_diff", 1),
        ("beneficiaries.paid_in_several_places", 1),
        ("reports.amount_quantile_estimates", 1),
        ("reports.running_spend", 2),
    ],
)
def test_plan_has_expected_shuffle_count(plan_of, name, n_shuffles):
    assert plan_of(QUERIES[name]).count("Exchange") == n_shuffles


@pytest.mark.parametrize(
    "name",
    [
        "geography.aligned_fact",
        "geography.coverage_per_capita",
        "geography.geography_mismatches",
        "geography.recovered_codes",
        "quality.delivery_conflicts",
        "quality.missing_municipality_months",
        "reports.gender_rule_accuracy",
        "reports.spend_concentration",
        "models.learned_genders",
    ],
)
def test_joins_avoid_cartesian_products_and_forced_broadcasts(plan_of, name):
    assert not re.search("Cartesian|Broadcast", plan_of(QUERIES[name]))
