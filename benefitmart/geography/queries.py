"""Geographic validation and rollup queries over a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from benefitmart import sql
from benefitmart.geography import alignment, rollups
from benefitmart.sources.datasets import Datasets


def aligned_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored fact row with its official geography and match status."""
    datasets = Datasets(spark, data_dir)
    return alignment.align_geography(
        datasets.fact(), datasets.municipalities(), datasets.states()
    )


ALIGNED_FACT_SQL = """
    SELECT mes_competencia, fact.cod_municipio_siafi, fact.uf, genero, total_beneficiarios, valor_total_pago,
        cod_ibge, official.nome_municipio AS official_name, official.uf AS official_uf, regiao,
        CASE
            WHEN fact.cod_municipio_siafi IS NULL THEN 'no_code'
            WHEN official.cod_municipio_siafi IS NULL THEN 'unknown_code'
            WHEN fact.uf = official.uf THEN 'aligned'
            ELSE 'uf_differs'
        END AS status
    FROM fact_history AS fact
    LEFT JOIN dim_municipalities AS official ON fact.cod_municipio_siafi = official.cod_municipio_siafi
    LEFT JOIN dim_states ON official.uf = dim_states.uf
"""


def geography_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw payment locations that do not match the municipality dimension, with the amounts affected."""
    datasets = Datasets(spark, data_dir)
    return alignment.find_mismatches(datasets.payments(), datasets.municipalities())


GEOGRAPHY_MISMATCHES_SQL = sql.build_statement(f"""
    SELECT payments.cod_municipio_siafi, payments.uf, payments.nome_municipio,
        CASE
            WHEN payments.cod_municipio_siafi IS NULL THEN 'no_code'
            WHEN official.cod_municipio_siafi IS NULL THEN 'unknown_code'
            WHEN {sql.fold("payments.uf")} IS DISTINCT FROM {sql.fold("official.uf")} THEN 'uf_differs'
            WHEN {sql.fold("payments.nome_municipio")} IS DISTINCT FROM {sql.fold("official.nome_municipio")}
                THEN 'name_differs'
        END AS problem,
        count(*) AS n_payments, {sql.total("valor_parcela")} AS total_paid
    FROM payments
    LEFT JOIN dim_municipalities AS official ON payments.cod_municipio_siafi = official.cod_municipio_siafi
    WHERE problem IS NOT NULL GROUP BY ALL
""")


def recovered_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover missing and malformed municipality codes by fuzzy matching names within each state."""
    datasets = Datasets(spark, data_dir)
    return alignment.recover_codes(datasets.payments(), datasets.municipalities())


RECOVERED_CODES_SQL = f"""
    WITH lost AS (
        SELECT uf, nome_municipio, count(*) AS n_payments FROM benefit_payments
        WHERE (cod_municipio_siafi IS NULL OR {sql.is_invalid_code("cod_municipio_siafi")})
            AND uf IS NOT NULL AND nome_municipio IS NOT NULL
        GROUP BY ALL
    ),
    register AS (
        SELECT cod_municipio_siafi AS code, {sql.fold("uf")} AS state, {sql.fold("nome_municipio")} AS name
        FROM dim_municipalities
    ),
    nearest AS (
        SELECT uf, nome_municipio, code, levenshtein({sql.fold("nome_municipio")}, name) AS distance
        FROM lost JOIN register ON {sql.fold("uf")} = state
        WHERE distance <= 2
        QUALIFY rank() OVER (PARTITION BY uf, nome_municipio ORDER BY distance) = 1
    )
    SELECT uf, nome_municipio, n_payments, min(distance)::INTEGER AS edit_distance, count(code) AS n_nearest,
        CASE WHEN count(code) = 1 THEN min(code) END AS recovered_code
    FROM lost LEFT JOIN nearest USING (uf, nome_municipio) GROUP BY ALL
"""


def fact_with_merged_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly fact table with one canonical state and name per municipality code."""
    return alignment.merge_name_variants(Datasets(spark, data_dir).payments())


FACT_WITH_MERGED_NAMES_SQL = sql.build_statement(f"""
    WITH usual AS (
        SELECT cod_municipio_siafi, uf, nome_municipio FROM payments
        WHERE uf IS NOT NULL AND nome_municipio IS NOT NULL
        GROUP BY cod_municipio_siafi, uf, nome_municipio
        QUALIFY row_number() OVER (PARTITION BY cod_municipio_siafi ORDER BY count(*) DESC, uf, nome_municipio) = 1
    ),
    renamed AS (
        SELECT payments.* EXCLUDE (uf, nome_municipio), usual.uf, usual.nome_municipio
        FROM payments LEFT JOIN usual USING (cod_municipio_siafi) WHERE cod_municipio_siafi IS NOT NULL
    )
    {sql.fact_query("renamed")}
""")


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals by municipality, state, region and country for a drill-down dashboard."""
    datasets = Datasets(spark, data_dir)
    return rollups.roll_up_geography(datasets.fact(), datasets.states())


GEOGRAPHY_ROLLUP_SQL = sql.build_statement(f"""
    SELECT mes_competencia,
        CASE grouping(regiao, uf, cod_municipio_siafi)
            WHEN 0 THEN 'municipality' WHEN 1 THEN 'state' WHEN 3 THEN 'region' ELSE 'country'
        END AS geo_level,
        regiao, uf, cod_municipio_siafi, coalesce(sum(total_beneficiarios), 0)::BIGINT AS n_payments,
        {sql.total("valor_total_pago")} AS total_paid, {sql.total("valor_total_pago_novo")} AS total_paid_new
    FROM stored LEFT JOIN dim_states USING (uf)
    GROUP BY mes_competencia, ROLLUP (regiao, uf, cod_municipio_siafi)
""")


def merged_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate historical spending under each municipality's final successor after mergers."""
    datasets = Datasets(spark, data_dir)
    return rollups.roll_up_mergers(datasets.fact(), datasets.municipalities())


MERGED_MUNICIPALITIES_SQL = f"""
    WITH RECURSIVE walk AS (
        SELECT cod_municipio_siafi AS start, cod_municipio_siafi AS here, cod_sucessor AS onward,
            [cod_municipio_siafi] AS visited
        FROM dim_municipalities
        UNION ALL
        SELECT start, cod_municipio_siafi, cod_sucessor, list_append(visited, cod_municipio_siafi)
        FROM walk JOIN dim_municipalities ON onward = cod_municipio_siafi
        WHERE NOT list_contains(visited, cod_municipio_siafi)
    ),
    ends AS (SELECT * FROM walk ANTI JOIN dim_municipalities ON onward = cod_municipio_siafi),
    members AS (
        SELECT cod_municipio_siafi, here AS current_code, (len(visited) - 1)::INTEGER AS hops,
            {sql.total("valor_total_pago")} AS own_total
        FROM dim_municipalities LEFT JOIN fact_history USING (cod_municipio_siafi)
        LEFT JOIN ends ON start = cod_municipio_siafi
        GROUP BY ALL
    )
    SELECT *,
        if(current_code IS NULL, NULL, sum(own_total) OVER (PARTITION BY current_code))::DECIMAL(28, 2) AS merged_total
    FROM members
"""


def coverage_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each municipality's monthly payments and spending relative to its population."""
    datasets = Datasets(spark, data_dir)
    return rollups.coverage_per_capita(
        datasets.fact(), datasets.municipalities(), datasets.population()
    )


COVERAGE_PER_CAPITA_SQL = sql.build_statement("""
    SELECT mes_competencia, cod_municipio_siafi, n_payments, total_paid, ano, populacao,
        1000 * n_payments / populacao AS payments_per_1000, total_paid::DOUBLE / populacao AS paid_per_capita
    FROM series LEFT JOIN dim_municipalities USING (cod_municipio_siafi)
    LEFT JOIN dim_population
        ON dim_municipalities.cod_ibge = dim_population.cod_ibge AND populacao > 0 AND ano <= mes_competencia // 100
    QUALIFY 1 = row_number() OVER (
        PARTITION BY mes_competencia, cod_municipio_siafi ORDER BY ano DESC, publicado_em DESC, populacao DESC
    )
""")
