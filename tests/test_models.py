"""Models beat their baselines on held-out data, avoid data leakage, and handle edge-case rows."""

import math
import shutil
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from benefitmart import sql
from benefitmart.columns import (
    BENEFICIARY_ID,
    MUNICIPALITY_CODE,
    DECLARED_GENDER,
    FULL_NAME,
    MONTH,
)
from benefitmart.models import queries
from benefitmart.models.exits import backtest_exits
from benefitmart.models.forecast import backtest_latest_month
from benefitmart.models.gender import fit_name_model, predict_gender
from benefitmart.models.outliers import rank_payment_outliers
from benefitmart.models.peers import FEATURES, find_peer_groups
from benefitmart.sources.datasets import Datasets
from tests.compare import run_sql
from tests.samples import ANSWERS, FACT, MUNICIPALITIES, PAYMENTS, collect_sorted_rows

SIZES = ["sf0.01", "sf0.1", "noisy"]


@pytest.fixture(scope="module")
def datasets(datasets, tmp_path_factory):
    """Add a dataset with synthetic noise: about 1 in 60 values set to null and 1 in 100 rows duplicated."""
    noisy_dir = tmp_path_factory.mktemp("noisy")
    rng = np.random.default_rng(0)
    for name in ("landing_files", "resent_payments", "reduced_slices"):
        shutil.copyfile(
            f"{datasets['sf0.001']}/{name}.parquet", noisy_dir / f"{name}.parquet"
        )
    for name in ("declared_genders", "fact_history", "benefit_payments"):
        arrow_table = pq.read_table(f"{datasets['sf0.1']}/{name}.parquet")
        arrow_table = pa.concat_tables(
            [arrow_table, arrow_table.filter(rng.random(len(arrow_table)) < 0.01)]
        )
        noisy_columns = [
            pc.if_else(rng.random(len(arrow_table)) < 1 / 60, None, column)
            for column in arrow_table.columns
        ]
        pq.write_table(
            pa.table(noisy_columns, schema=arrow_table.schema),
            noisy_dir / f"{name}.parquet",
        )
    return datasets | {"noisy": str(noisy_dir)}


@pytest.mark.parametrize("size", SIZES)
def test_gender_model_beats_suffix_rule(spark, datasets, size):
    predictions = queries.learned_genders(spark, datasets[size]).toPandas()
    labeled = predictions[predictions[DECLARED_GENDER].isin(["Feminino", "Masculino"])]
    model_accuracy, rule_accuracy = (
        (labeled[column] == labeled[DECLARED_GENDER]).mean()
        for column in ("predicted", "rule_gender")
    )
    assert model_accuracy >= 0.85
    assert model_accuracy > rule_accuracy


def test_predict_gender_scores_any_name_and_is_case_insensitive(spark):
    labels_by_name = {
        "BEATRIZ A": "Feminino",
        "LUCA B": "Masculino",
        "ALINE C": "Feminino",
        None: "Outro",
    }
    model = fit_name_model(
        ANSWERS.frame(
            spark,
            *(
                {"name": name, "gender": label}
                for name, label in labels_by_name.items()
            ),
        )
    )
    test_df = ANSWERS.frame(
        spark,
        *(
            {"name": name}
            for name in [" beatriz x", "BEATRIZ", "LUCA", "JAQUELINE", "", None]
        ),
    )
    p_feminine = dict(
        collect_sorted_rows(predict_gender(test_df, model), FULL_NAME, "p_feminine")
    )
    assert all(0 < value < 1 for value in p_feminine.values())
    assert p_feminine[" beatriz x"] == p_feminine["BEATRIZ"]
    assert (
        p_feminine["LUCA"] < 0.5 < min(p_feminine["BEATRIZ"], p_feminine["JAQUELINE"])
    )


@pytest.mark.parametrize("size", SIZES)
def test_forecast_beats_naive_last_month_baseline(spark, datasets, size):
    forecasts = (
        queries.spend_forecast(spark, datasets[size]).toPandas().dropna().astype(float)
    )
    assert (forecasts.forecast - forecasts.actual).abs().sum() < (
        forecasts.last_total - forecasts.actual
    ).abs().sum()


def test_forecast_ignores_spikes_and_target_month(spark):
    history = [
        {"month": month, "paid": Decimal(900 if month == 202606 else 100)}
        for month in range(202601, 202607)
    ]
    history += [
        {"code": 1, "month": 202401},
        {"code": 2, "month": 202606, "paid": Decimal(-5)},
    ]
    history += [{"code": 3, "month": 202606, "paid": None}]
    fact_df = FACT.frame(spark, *history, {"paid": Decimal(10**9)}, {"code": 4})
    forecasts = dict(
        collect_sorted_rows(
            backtest_latest_month(fact_df), MUNICIPALITY_CODE, "forecast"
        )
    )
    assert forecasts == pytest.approx({643: 100, 1: 100, 2: 0, 3: 0})


def test_seasonal_forecast_is_consistent_for_19_and_20_municipalities(spark):
    months = [*range(202501, 202513), *range(202601, 202608)]
    paid_by_month = {
        month: Decimal(200 if month % 100 == 7 else 100) for month in months
    }

    def run_forecast(n_codes: int) -> float:
        rows = (
            {"code": code, "month": month, "paid": paid_by_month[month]}
            for code in range(n_codes)
            for month in months
        )
        return backtest_latest_month(FACT.frame(spark, *rows)).first().forecast

    forecast_19 = run_forecast(19)
    assert forecast_19 == pytest.approx(run_forecast(20), rel=0.01)
    assert forecast_19 == pytest.approx(200, rel=0.05)


@pytest.mark.parametrize("size", SIZES)
def test_exit_predictions_meet_auc_threshold_and_are_calibrated(spark, datasets, size):
    predictions = queries.exit_predictions(spark, datasets[size]).toPandas()
    labels_sql = sql.build_statement("""
        SELECT nis_favorecido, min(age) = 1 FROM (SELECT *, max(m) OVER () - m AS age FROM identified)
        GROUP BY nis_favorecido HAVING bool_or(age = 1)
    """)
    assert sorted(
        zip(predictions[BENEFICIARY_ID], predictions.unpaid, strict=True)
    ) == sorted(run_sql(labels_sql, datasets[size]))

    n_unpaid = predictions.unpaid.sum()
    n_paid = (~predictions.unpaid).sum()
    roc_auc = (
        predictions.p_unpaid.rank()[predictions.unpaid].mean() - (n_unpaid + 1) / 2
    ) / n_paid
    assert roc_auc >= 0.6
    assert predictions.p_unpaid.mean() == pytest.approx(
        predictions.unpaid.mean(), abs=0.03
    )


def test_exit_predictions_have_no_target_month_leakage(spark, datasets):
    payments_df = (
        Datasets(spark, datasets["sf0.001"]).payments().where(col(MONTH) <= 202606)
    )
    all_exited_df = payments_df.where(col(MONTH) < 202606).unionByName(
        PAYMENTS.frame(spark, {"month": 202606})
    )
    original_scores, all_exited_scores = (
        dict(collect_sorted_rows(backtest_exits(df), BENEFICIARY_ID, "p_unpaid"))
        for df in (payments_df, all_exited_df)
    )
    assert original_scores == pytest.approx(all_exited_scores, abs=1e-4)


def test_exit_probability_defaults_to_half_without_history(spark):
    payments_df = PAYMENTS.frame(
        spark, {"month": 202606}, {"month": 202606, "id": "002", "amount": None}, {}
    )
    assert collect_sorted_rows(backtest_exits(payments_df)) == [
        ("001", False, 0.5),
        ("002", True, 0.5),
    ]


@pytest.mark.parametrize("size", SIZES)
def test_peer_group_inertia_is_close_to_best_kmeans_restart(spark, datasets, size):
    peer_groups = queries.peer_groups(spark, datasets[size]).toPandas()
    features = peer_groups[list(FEATURES)].to_numpy()
    points = (features - features.mean(axis=0)) / features.std(axis=0)

    def compute_squared_distances(labels: np.ndarray) -> np.ndarray:
        return np.stack(
            [
                ((points - points[labels == label].mean(axis=0)) ** 2).sum(axis=1)
                for label in np.unique(labels)
            ]
        )

    def compute_kmeans_inertia(seed: int) -> float:
        centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
        labels = ((points - centroids[:, None]) ** 2).sum(axis=2).argmin(axis=0)
        for _ in range(25):
            labels = compute_squared_distances(labels).argmin(axis=0)
        return compute_squared_distances(labels).min(axis=0).sum()

    model_labels = peer_groups.peer_group.to_numpy()
    assert set(model_labels) == {0, 1, 2, 3}
    assert (
        compute_squared_distances(model_labels).argmin(axis=0) == model_labels
    ).mean() >= 0.95
    assert np.choose(
        model_labels, compute_squared_distances(model_labels)
    ).sum() <= 1.1 * min(map(compute_kmeans_inertia, range(50)))


def test_identical_municipalities_form_one_peer_group(spark):
    assert collect_sorted_rows(
        find_peer_groups(FACT.frame(spark, {}, {"code": 1})), "peer_group"
    ) == [(0,), (0,)]


def test_injected_outliers_rank_first_with_no_false_positives(spark):
    inliers = [
        {"id": str(n), "month": month, "amount": 600.0 + n}
        for n in range(20)
        for month in range(202601, 202607)
    ]
    outliers = [{"id": "3", "amount": 60_000.0}, *[{"id": None, "amount": 6000.0}] * 2]
    ranked_df = rank_payment_outliers(
        PAYMENTS.frame(spark, *inliers, *outliers), MUNICIPALITIES.frame(spark, {})
    )
    expected = [(1, "3", 1, "own_deviation"), (2, None, 2, "local_deviation")]
    assert (
        collect_sorted_rows(
            ranked_df.where("unusual"), "rank", BENEFICIARY_ID, "n_copies", "reason"
        )
        == expected
    )
    assert collect_sorted_rows(ranked_df, "rank") == [
        (rank,) for rank in range(1, len(inliers) + 3)
    ]


def test_repeated_outlier_is_flagged_and_null_code_is_not(spark):
    # Both 100 and 2,000 are within the normal range for this municipality.
    other_payments = [{"id": str(n), "amount": 100.0 * 1.13**n} for n in range(30)]
    history = [
        {"month": month, "amount": 2000.0 if month > 202605 else 100.0}
        for month in range(202601, 202608)
    ]
    payments_df = PAYMENTS.frame(
        spark, *other_payments, *history, {"id": "x", "code": None}
    )
    ranked_df = rank_payment_outliers(payments_df, MUNICIPALITIES.frame(spark, {}))
    assert collect_sorted_rows(ranked_df.where("unusual"), BENEFICIARY_ID, MONTH) == [
        ("001", 202606),
        ("001", 202607),
    ]
    assert ranked_df.where("unregistered_place > 0").isEmpty()


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (queries.learned_genders, "p_feminine"),
        (queries.spend_forecast, "forecast"),
        (queries.peer_groups, "peer_group"),
        (queries.unusual_payments, "score"),
    ],
)
def test_edge_case_rows_produce_finite_results(spark, datasets, query, column):
    results = collect_sorted_rows(query(spark, datasets["odd"]), column)
    assert results
    assert all(math.isfinite(result) and result >= 0 for (result,) in results)
