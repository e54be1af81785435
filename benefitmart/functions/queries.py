"""Data profiling queries that list each distinct raw value with its parsed value and row count.

Use them to review a new source's formatting conventions before loading its data.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from benefitmart import sql
from benefitmart.columns import (
    AMOUNT,
    MUNICIPALITY_CODE,
    MUNICIPALITY_CODE_ALIAS,
    DATE,
    FIRST_NAME,
    FULL_NAME,
    GENDER,
    MONTH,
    REFERENCE_MONTH,
    TOTAL_PAID,
    UPLIFTED_TOTAL,
)
from benefitmart.functions.codes import is_malformed_code, municipality_key
from benefitmart.functions.money import (
    apply_uplift,
    is_malformed_amount,
    to_amount,
    to_money,
)
from benefitmart.functions.months import period_to_date
from benefitmart.functions.names import first_token, gender_label
from benefitmart.sources.datasets import Datasets


def _value_counts(df: DataFrame, *cols: Column | str) -> DataFrame:
    return df.groupBy(*cols).agg(count("*").alias("n_rows"))


def first_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct full name in the payments with its extracted first name."""
    name_counts = _value_counts(Datasets(spark, data_dir).payments(), FULL_NAME)
    return name_counts.withColumn(FIRST_NAME, first_token(FULL_NAME))


FIRST_NAMES_SQL = f"""
    SELECT nome_favorecido, count(*) AS n_rows, {sql.first_name("nome_favorecido")} AS primeiro_nome
    FROM benefit_payments GROUP BY nome_favorecido
"""


def gender_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw first name with its suffix-based gender label."""
    name_counts = _value_counts(
        Datasets(spark, data_dir).payments(), first_token(FULL_NAME).alias(FIRST_NAME)
    )
    return name_counts.withColumn(GENDER, gender_label(FIRST_NAME))


GENDER_LABELS_SQL = f"""
    SELECT primeiro_nome, sum(n_rows)::BIGINT AS n_rows, {sql.gender("primeiro_nome")} AS genero
    FROM ({FIRST_NAMES_SQL}) GROUP BY primeiro_nome
"""


def month_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw month in the typed and text extracts with its start date (null if invalid)."""
    datasets = Datasets(spark, data_dir)
    typed_counts, text_counts = (
        _value_counts(df, month_col).select(
            col(month_col).cast("string").alias("month_text"),
            "n_rows",
            period_to_date(month_col).alias(DATE),
        )
        for df, month_col in (
            (datasets.payments(), MONTH),
            (datasets.resent_payments(), REFERENCE_MONTH),
        )
    )
    return (
        typed_counts.unionByName(text_counts)
        .groupBy("month_text", DATE)
        .agg(F.sum("n_rows").alias("n_rows"))
    )


MONTH_SPELLINGS_SQL = sql.build_statement(f"""
    SELECT month_text, CASE WHEN NOT bad_month THEN {sql.first_day("mes_competencia")} END AS data, count(*) AS n_rows
    FROM flagged GROUP BY ALL
""")


def code_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct pair of code values in the slices with its municipality key (null if malformed)."""
    is_malformed = is_malformed_code(MUNICIPALITY_CODE, MUNICIPALITY_CODE_ALIAS)
    return _value_counts(
        Datasets(spark, data_dir).slices(), MUNICIPALITY_CODE, MUNICIPALITY_CODE_ALIAS
    ).withColumns(
        {
            "malformed": is_malformed,
            "municipality_key": municipality_key(
                MUNICIPALITY_CODE, MUNICIPALITY_CODE_ALIAS
            ),
        }
    )


CODE_SPELLINGS_SQL = f"""
    SELECT cod_municipio_siafi, codigo_municipio_siafi, n_rows, {sql.is_invalid_code("code_text")} AS malformed,
        CASE WHEN NOT malformed THEN code_text::INTEGER END AS municipality_key
    FROM (
        SELECT cod_municipio_siafi, codigo_municipio_siafi, count(*) AS n_rows,
            coalesce(cod_municipio_siafi, codigo_municipio_siafi) AS code_text
        FROM reduced_slices GROUP BY ALL
    )
"""


def amount_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw amount in the resent payments with its value rounded to cents (null if malformed)."""
    is_malformed = is_malformed_amount(AMOUNT)
    return _value_counts(
        Datasets(spark, data_dir).resent_payments(), AMOUNT
    ).withColumns(
        {
            "malformed": is_malformed,
            "money": when(~is_malformed, to_money(to_amount(AMOUNT))),
        }
    )


AMOUNT_SPELLINGS_SQL = f"""
    SELECT *, {sql.is_invalid_amount("valor_parcela")} AS malformed,
        CASE WHEN NOT malformed THEN round({sql.amount("valor_parcela")}, 2)::DECIMAL(18, 2) END AS money
    FROM (SELECT valor_parcela, count(*) AS n_rows FROM resent_payments GROUP BY ALL)
"""


def uplifts_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct stored (month, total, uplifted total) with the expected uplifted total."""
    totals = _value_counts(
        Datasets(spark, data_dir).fact(), MONTH, TOTAL_PAID, UPLIFTED_TOTAL
    )
    return totals.withColumn("due", apply_uplift(TOTAL_PAID, MONTH))


UPLIFTS_DUE_SQL = f"""
    SELECT mes_competencia, valor_total_pago, valor_total_pago_novo, count(*) AS n_rows,
        {sql.uplift("valor_total_pago")} AS due
    FROM fact_history GROUP BY ALL
"""
