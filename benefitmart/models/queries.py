"""Queries that run the models on a dataset directory. Predictions are made on data held out of training."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from benefitmart.columns import DECLARED_GENDER, FULL_NAME
from benefitmart.functions.names import first_token, gender_label
from benefitmart.models.exits import backtest_exits
from benefitmart.models.forecast import backtest_latest_month
from benefitmart.models.gender import fit_name_model, predict_gender
from benefitmart.models.outliers import rank_payment_outliers
from benefitmart.models.peers import find_peer_groups
from benefitmart.sources.datasets import Datasets

HELD_OUT_FROM = date(2026, 7, 1)


def learned_genders(
    spark: SparkSession, data_dir: str, held_out_from: date = HELD_OUT_FROM
) -> DataFrame:
    """Train on earlier answers and return the declared, rule-based and predicted gender for each held-out answer."""
    answers = Datasets(spark, data_dir).declared_genders()
    is_holdout = col("answered_at").cast("date") >= held_out_from
    scored = predict_gender(
        answers.filter(is_holdout), fit_name_model(answers.filter(~is_holdout))
    )
    rule_gender = gender_label(first_token(FULL_NAME))
    return scored.select(
        "answer_id",
        DECLARED_GENDER,
        rule_gender.alias("rule_gender"),
        "p_feminine",
        "predicted",
    )


def spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each municipality's spending in the latest stored month from earlier months."""
    return backtest_latest_month(Datasets(spark, data_dir).fact())


def exit_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each beneficiary's probability of going unpaid in the latest month from earlier months."""
    return backtest_exits(Datasets(spark, data_dir).payments())


def peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster municipalities into four peer groups by size, mean instalment and gender mix."""
    return find_peer_groups(Datasets(spark, data_dir).fact())


def unusual_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank payments for audit by their deviation from beneficiary and municipality baselines."""
    datasets = Datasets(spark, data_dir)
    return rank_payment_outliers(datasets.payments(), datasets.municipalities())
