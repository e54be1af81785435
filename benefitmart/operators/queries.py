"""Queries for the fact table and its intermediate stages, run against a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from benefitmart import sql
from benefitmart.columns import FILE_ID
from benefitmart.operators.batches import get_accepted_rows, build_batch
from benefitmart.operators.facts import (
    aggregate_monthly,
    control_totals,
    distinct_periods,
    preview,
    sort_slice,
)
from benefitmart.operators.headers import resolve_aliases
from benefitmart.operators.payments import (
    project_raw,
    union_extracts,
    with_decimal_amount,
)
from benefitmart.operators.slices import conform_reduced
from benefitmart.sources.datasets import Datasets


def monthly_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum valid payments by month, municipality and gender, with totals before and after the uplift."""
    return aggregate_monthly(project_raw(Datasets(spark, data_dir).payments()))


MONTHLY_FACT_SQL = sql.build_statement(sql.fact_query("payments"))


def fact_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic five-row preview of the monthly fact, for inspecting a batch before loading."""
    return preview(monthly_fact(spark, data_dir))


FACT_PREVIEW_SQL = f"""
    {MONTHLY_FACT_SQL} ORDER BY mes_competencia, uf, nome_municipio, cod_municipio_siafi, genero LIMIT 5
"""


def sorted_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly fact in slice file order: by state, municipality name and gender."""
    return sort_slice(monthly_fact(spark, data_dir))


SORTED_FACT_SQL = f"{MONTHLY_FACT_SQL} ORDER BY uf, nome_municipio, genero, mes_competencia, cod_municipio_siafi"


def canonical_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid payments projected to the seven typed columns used to build the fact table."""
    return with_decimal_amount(project_raw(Datasets(spark, data_dir).payments()))


CANONICAL_PAYMENTS_SQL = sql.build_statement(f"SELECT {sql.PAYMENT} FROM payments")


def canonical_resent_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corrected deliveries with canonical month and code column names. Values are unchanged."""
    return resolve_aliases(Datasets(spark, data_dir).resent_payments())


RESENT_UNDER_CANONICAL_NAMES_SQL = """
    SELECT * RENAME (mes_referencia AS mes_competencia, codigo_municipio_siafi AS cod_municipio_siafi)
    FROM resent_payments
"""


def all_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the valid rows of the typed and string-only extracts in the canonical schema."""
    return with_decimal_amount(union_extracts(Datasets(spark, data_dir).extracts()))


ALL_EXTRACTS_SQL = sql.build_statement(f"SELECT file_id, {sql.PAYMENT} FROM good_rows")


def fact_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each raw file, typed or string-only, into fact rows as if it were loaded on its own."""
    return aggregate_monthly(
        union_extracts(Datasets(spark, data_dir).extracts()), by=[FILE_ID]
    )


FACT_PER_FILE_SQL = sql.build_statement(sql.fact_query("good_rows", "file_id"))


def conformed_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform valid rows from both slice layouts to the fact schema without re-aggregating."""
    return conform_reduced(Datasets(spark, data_dir).slices(), FILE_ID)


CONFORMED_SLICES_SQL = sql.build_statement(f"SELECT file_id, {sql.FACT} FROM slices")


def fact_of_all_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows for all deliveries, detecting layouts from headers and aggregating only raw extracts."""
    return get_accepted_rows(build_batch(Datasets(spark, data_dir).deliveries()))


FACT_OF_ALL_DELIVERIES_SQL = sql.build_statement(
    f"{sql.fact_query('good_rows')} UNION ALL SELECT {sql.FACT} FROM slices"
)


def delivered_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months that loading all raw extracts would overwrite."""
    return distinct_periods(union_extracts(Datasets(spark, data_dir).extracts()))


DELIVERED_PERIODS_SQL = sql.build_statement(
    "SELECT DISTINCT mes_competencia FROM good_rows"
)


def stored_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly row counts, payment counts and amount totals for the stored fact table, newest first."""
    return control_totals(Datasets(spark, data_dir).fact())


STORED_TOTALS_SQL = sql.control_totals_query("FROM fact_history")


def stored_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic five-row preview of the stored fact table."""
    return preview(Datasets(spark, data_dir).fact())


STORED_PREVIEW_SQL = """
    SELECT * FROM fact_history
    ORDER BY mes_competencia, uf, nome_municipio, cod_municipio_siafi, genero,
        data, total_beneficiarios, valor_total_pago, valor_total_pago_novo
    LIMIT 5
"""
