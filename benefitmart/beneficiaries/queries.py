"""Beneficiary analytics queries that run against a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from benefitmart import sql, workspace
from benefitmart.beneficiaries import counts, history, identity, places, register
from benefitmart.sources.datasets import Datasets
from benefitmart.tables.catalog import scan_table


def distinct_beneficiaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct beneficiaries per month and municipality, alongside the fact table's payment count."""
    return counts.count_beneficiaries(Datasets(spark, data_dir).payments())


DISTINCT_BENEFICIARIES_SQL = sql.build_statement("""
    SELECT mes_competencia, cod_municipio_siafi, count(*) AS n_payments, count(nis_favorecido) AS total_beneficiarios,
        count(DISTINCT id) AS n_beneficiaries, count(DISTINCT id) FILTER (times > 1) AS n_paid_repeatedly,
        count(*) FILTER (id IS NULL) AS n_without_id
    FROM (
        SELECT *, nullif(nis_favorecido, '') AS id,
            count(*) OVER (PARTITION BY mes_competencia, cod_municipio_siafi, nis_favorecido) AS times
        FROM payments
    )
    GROUP BY ALL
""")


def beneficiary_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly, rolling three-month and cumulative distinct beneficiaries per state from stored sketches."""
    table = workspace.new_scratch_table_name(spark, "reach_sketches")
    counts.write_reach_sketches(Datasets(spark, data_dir).payments(), table)
    return counts.estimate_reach(scan_table(spark, table))


def beneficiary_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, continuing, returning and churned beneficiaries per month."""
    return history.count_flows(Datasets(spark, data_dir).payments())


BENEFICIARY_FLOWS_SQL = sql.build_statement("""
    WITH active AS (SELECT DISTINCT nis_favorecido AS id, mes_competencia, m FROM identified),
    judged AS (
        SELECT *, m = min(m) OVER (PARTITION BY id) AS is_new,
            EXISTS (FROM active AS past WHERE past.id = active.id AND past.m = active.m - 1) AS continues,
            NOT EXISTS (FROM active AS later WHERE later.id = active.id AND later.m = active.m + 1) AS leaves
        FROM active
    )
    SELECT mes_competencia, count(*) AS n_active, count(*) FILTER (is_new) AS n_new,
        count(*) FILTER (continues) AS n_continuing, count(*) FILTER (NOT is_new AND NOT continues) AS n_returning,
        (SELECT count(*) FROM judged AS past WHERE past.leaves AND past.m = judged.m - 1) AS n_left
    FROM judged GROUP BY mes_competencia, m
""")


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly retention rate for each cohort of new beneficiaries."""
    return history.cohort_retention(Datasets(spark, data_dir).payments())


COHORT_RETENTION_SQL = sql.build_statement("""
    WITH cohorts AS (
        SELECT nis_favorecido, min(mes_competencia) AS cohort_month, min(m) AS start,
            count(*) OVER (PARTITION BY min(m)) AS cohort_size
        FROM identified GROUP BY nis_favorecido
    )
    SELECT cohort_month, m - start AS months_since, count(DISTINCT nis_favorecido) AS n_paid, cohort_size,
        n_paid / cohort_size AS retention
    FROM identified JOIN cohorts USING (nis_favorecido) GROUP BY cohort_month, months_since, cohort_size
""")


def benefit_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each beneficiary's spells (runs of consecutive paid months)."""
    return history.benefit_spells(Datasets(spark, data_dir).payments())


BENEFIT_SPELLS_SQL = sql.build_statement(f"""
    SELECT nis_favorecido, min(mes_competencia) AS first_month, max(mes_competencia) AS last_month,
        count(DISTINCT m)::INTEGER AS n_months, count(*) AS n_payments, {sql.total("valor_parcela")} AS total_paid,
        max(m) = (SELECT max(m) FROM identified) AS still_open
    FROM (SELECT *, m - dense_rank() OVER (PARTITION BY nis_favorecido ORDER BY m) AS spell FROM identified)
    GROUP BY nis_favorecido, spell
""")


def beneficiary_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count beneficiary moves between municipalities by month, origin and destination."""
    return places.count_moves(Datasets(spark, data_dir).payments())


BENEFICIARY_MOVES_SQL = sql.build_statement("""
    WITH homes AS (
        SELECT nis_favorecido, mes_competencia, cod_municipio_siafi AS code FROM identified WHERE code IS NOT NULL
        GROUP BY nis_favorecido, mes_competencia, code
        QUALIFY row_number() OVER (PARTITION BY nis_favorecido, mes_competencia ORDER BY count(*) DESC, code) = 1
    )
    SELECT now.mes_competencia, past.code AS from_code, now.code AS to_code, count(*) AS n_moves
    FROM homes AS now ASOF JOIN homes AS past
        ON now.nis_favorecido = past.nis_favorecido AND now.mes_competencia > past.mes_competencia
    WHERE past.code <> now.code GROUP BY ALL
""")


def paid_in_several_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find beneficiaries paid in multiple municipalities for the same reference month."""
    return places.paid_in_several_places(Datasets(spark, data_dir).payments())


PAID_IN_SEVERAL_PLACES_SQL = sql.build_statement(f"""
    SELECT nis_favorecido, mes_referencia, count(DISTINCT cod_municipio_siafi) AS n_places,
        array_to_string(list_sort(list(DISTINCT cod_municipio_siafi)), ',') AS codes,
        count(*) AS n_payments, {sql.total("valor_parcela")} AS total_paid
    FROM identified WHERE cod_municipio_siafi IS NOT NULL AND {sql.is_valid_month("mes_referencia")}
    GROUP BY nis_favorecido, mes_referencia HAVING n_places > 1
""")


def linked_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each beneficiary ID to a person, accounting for re-registrations and name changes."""
    return identity.link_ids(Datasets(spark, data_dir).payments())


LINKED_IDS_SQL = f"""
    WITH RECURSIVE known_as AS (
        SELECT DISTINCT nis_favorecido AS id, nullif(cpf_favorecido, '') AS tax_number,
            nullif({sql.fold("nome_favorecido")}, '') AS name
        FROM benefit_payments WHERE nis_favorecido <> ''
    ),
    links AS (SELECT one.id AS a, other.id AS b FROM known_as AS one JOIN known_as AS other USING (tax_number, name)),
    reachable AS (SELECT id, id AS alias FROM known_as UNION SELECT id, b FROM reachable JOIN links ON alias = a)
    SELECT id AS nis_favorecido, min(alias) AS person_id, count(*) AS n_ids FROM reachable GROUP BY id
"""


def corrected_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current record for each beneficiary after upserting the corrected deliveries."""
    datasets = Datasets(spark, data_dir)
    table = workspace.new_scratch_table_name(spark, "beneficiaries")
    register.build_register(datasets.payments(), table)
    register.merge_into_register(datasets.resent_payments(), table)
    return register.read_register(spark, table)


CORRECTED_REGISTER_SQL = sql.build_statement("""
    SELECT nis_favorecido, mes_competencia, file_id, cod_municipio_siafi, nome_favorecido,
        CASE
            WHEN source_table = 'benefit_payments' THEN 'kept'
            WHEN nis_favorecido IN (SELECT nis_favorecido FROM identified) THEN 'updated'
            ELSE 'inserted'
        END AS outcome
    FROM good_rows WHERE nis_favorecido <> ''
    QUALIFY 1 = row_number() OVER (
        PARTITION BY nis_favorecido
        ORDER BY mes_competencia DESC, source_table = 'resent_payments' DESC,
            file_id DESC, cod_municipio_siafi DESC NULLS LAST, nome_favorecido DESC NULLS LAST
    )
""")
