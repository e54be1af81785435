"""Queries that load a dataset directory into scratch tables in the shared directory."""

from dataclasses import asdict
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from benefitmart import sql, workspace
from benefitmart.columns import FILE_ID, MONTH
from benefitmart.functions.months import in_periods
from benefitmart.operators.facts import control_totals
from benefitmart.plans.replay import replay_deliveries, upsert_slices
from benefitmart.plans.strict import load_all_or_nothing
from benefitmart.rules import Rules
from benefitmart.sources.datasets import Datasets
from benefitmart.tables.catalog import read_fact, scan_table
from benefitmart.tables.writes import create_scratch_copy

MIN_MONTH_SHARE = Decimal("0.8")

_OUTCOME_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "status": pa.string(),
        "n_rows": pa.int64(),
        "n_bad": pa.int64(),
        "table_rows": pa.int64(),
        "table_total": pa.decimal128(28, 2),
    }
)


FIRST_LOAD_SQL = sql.build_statement(
    sql.control_totals_query(sql.fact_query("payments"))
)


GUARDED_LOAD_SQL = sql.build_statement(f"""
    WITH verdicts AS (
        SELECT mes_competencia, coalesce(new.n < {MIN_MONTH_SHARE} * old.n, false) AS held_back
        FROM (SELECT mes_competencia, coalesce(sum(total_beneficiarios), 0) AS n FROM slices GROUP BY ALL) AS new
        LEFT JOIN (SELECT mes_competencia, coalesce(sum(total_beneficiarios), 0) AS n FROM stored GROUP BY ALL) AS old
            USING (mes_competencia)
    ),
    loaded AS (SELECT * FROM slices JOIN verdicts USING (mes_competencia) WHERE NOT held_back)
    SELECT * FROM ({sql.control_totals_query(sql.overwrite_months_query("FROM loaded"))}) JOIN verdicts USING (mes_competencia)
""")


def strict_load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each corrected delivery's all-or-nothing load status and the table totals after processing it."""
    datasets = Datasets(spark, data_dir)
    outcomes = load_all_or_nothing(
        datasets.resent_payments(), create_scratch_copy(datasets.fact())
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([asdict(outcome) for outcome in outcomes], _OUTCOME_SCHEMA)
    )


STRICT_LOAD_OUTCOMES_SQL = sql.build_statement(f"""
    WITH turns AS (
        SELECT file_id, count(*) AS n_rows, count(*) FILTER (bad) AS n_bad
        FROM flagged WHERE source_table = 'resent_payments' GROUP BY file_id
    ),
    versions AS (
        SELECT file_id AS source, mes_competencia, count(*) AS n, sum(valor_total_pago) AS paid
        FROM (
            {sql.fact_query("resent WHERE file_id IN (SELECT file_id FROM turns WHERE n_bad = 0)", "file_id")}
            UNION ALL BY NAME FROM fact_history
        )
        GROUP BY ALL
    ),
    current_versions AS (
        SELECT * FROM turns LEFT JOIN versions ON source IS NULL OR source <= file_id
        QUALIFY row_number() OVER (PARTITION BY file_id, mes_competencia ORDER BY source DESC NULLS LAST) = 1
    )
    SELECT file_id, if(n_bad > 0, 'refused', 'loaded') AS status, n_rows, n_bad,
        coalesce(sum(n), 0)::BIGINT AS table_rows, {sql.total("paid")} AS table_total
    FROM current_versions GROUP BY ALL
""")


def replayed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the fact table from all raw deliveries, using the latest delivery for each month."""
    datasets = Datasets(spark, data_dir)
    table = workspace.new_scratch_table_name(spark, "fact")
    replay_deliveries(datasets.extracts(), datasets.landing_files(), table)
    return read_fact(spark, table, FILE_ID)


REPLAYED_TABLE_SQL = sql.build_statement(f"""
    WITH winning AS (
        SELECT * FROM good_rows JOIN landing_files USING (file_id)
        QUALIFY rank() OVER (PARTITION BY mes_competencia ORDER BY arrived_at DESC, file_id DESC) = 1
    )
    SELECT {sql.FACT}, file_id FROM ({sql.fact_query("winning", "file_id")})
""")


def upserted_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the stored fact table with the slices upserted by month, municipality and gender."""
    datasets = Datasets(spark, data_dir)
    table = create_scratch_copy(datasets.fact())
    upsert_slices(datasets.slices(), datasets.landing_files(), table)
    return read_fact(spark, table, FILE_ID)


UPSERTED_TABLE_SQL = sql.build_statement(f"""
    WITH winning AS (
        SELECT {sql.FACT}, file_id FROM slices JOIN landing_files USING (file_id)
        QUALIFY 1 = rank() OVER (
            PARTITION BY mes_competencia, cod_municipio_siafi, genero ORDER BY arrived_at DESC, file_id DESC
        )
    )
    SELECT *, NULL AS file_id FROM fact_history AS old ANTI JOIN winning AS new
        ON old.mes_competencia = new.mes_competencia
        AND old.cod_municipio_siafi IS NOT DISTINCT FROM new.cod_municipio_siafi
        AND old.genero IS NOT DISTINCT FROM new.genero
    UNION ALL
    SELECT * FROM winning
""")
