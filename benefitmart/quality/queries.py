"""Data quality queries over a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from benefitmart import sql
from benefitmart.quality import deliveries, integrity, reconcile, repair, sampling
from benefitmart.sources.datasets import Datasets


def landing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landing file's row count and whether a load would read it, with the reason if it is skipped."""
    datasets = Datasets(spark, data_dir)
    return deliveries.landing_report(datasets.landing_files(), datasets.deliveries())


LANDING_REPORT_SQL = sql.build_statement("""
    SELECT file_id, file_path,
        CASE
            WHEN excluded THEN 'excluded'
            WHEN NOT parquet THEN 'not_parquet'
            WHEN file_id IN (SELECT file_id FROM selected) THEN 'selected'
            ELSE 'hidden'
        END AS verdict,
        name_period,
        (SELECT count(*) FROM raw_rows WHERE file_id = files.file_id)
            + (SELECT count(*) FROM reduced_slices WHERE file_id = files.file_id) AS n_rows
    FROM files
""")


def header_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landing file's normalized headers, name collisions and inferred layout."""
    return deliveries.check_headers(Datasets(spark, data_dir).landing_files())


def extract_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each extract's text columns: null, blank and distinct counts, and maximum length."""
    return deliveries.profile_extracts(Datasets(spark, data_dir).payments())


EXTRACT_PROFILE_SQL = f"""
    SELECT file_id, column_name, count(*) AS n_rows, count(*) FILTER (value IS NULL) AS n_null,
        count(*) FILTER (trim(value, ' ') = '') AS n_blank, count(DISTINCT value) AS n_distinct,
        max(length(value))::INTEGER AS max_length
    FROM benefit_payments UNPIVOT INCLUDE NULLS (value FOR column_name IN ({", ".join(deliveries.TEXT_COLUMNS)}))
    GROUP BY ALL
"""


def extract_period_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the months in each raw file's rows with the month in its file name."""
    datasets = Datasets(spark, data_dir)
    return deliveries.check_extract_periods(
        datasets.landing_files(), datasets.extracts()
    )


EXTRACT_PERIOD_CHECK_SQL = sql.build_statement("""
    SELECT file_id, row_month, name_period, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY file_id) AS share_of_file,
        coalesce(row_month = name_period, false) AS agrees
    FROM (
        SELECT file_id, if(bad_month, NULL, mes_competencia) AS row_month, count(*) AS n_rows FROM flagged GROUP BY ALL
    )
    LEFT JOIN files USING (file_id)
""")


def delivery_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each month would be loaded from one file, loaded from several, or missed."""
    datasets = Datasets(spark, data_dir)
    return deliveries.find_conflicts(
        datasets.landing_files(), datasets.extracts(), datasets.slices()
    )


DELIVERY_CONFLICTS_SQL = sql.build_statement("""
    WITH delivered AS (
        SELECT file_id, mes_competencia, file_id IN (SELECT file_id FROM selected) AS taken
        FROM (SELECT file_id, mes_competencia FROM good_rows UNION ALL SELECT file_id, mes_competencia FROM slices)
        SEMI JOIN candidates USING (file_id)
    )
    SELECT mes_competencia,
        count(DISTINCT file_id) FILTER (taken) AS selected_files,
        count(DISTINCT file_id) FILTER (NOT taken) AS hidden_files,
        count(*) FILTER (taken) AS selected_rows, count(*) FILTER (NOT taken) AS hidden_rows,
        CASE selected_files WHEN 0 THEN 'missed' WHEN 1 THEN 'single' ELSE 'several' END AS status
    FROM delivered GROUP BY mes_competencia
""")


def repairable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid rows in corrected deliveries and whether normalizing local formats makes them loadable."""
    return repair.repair_report(Datasets(spark, data_dir).resent_payments())


REPAIRABLE_ROWS_SQL = f"""
    WITH sent AS (
        SELECT file_id, mes_referencia AS sent_month, codigo_municipio_siafi AS sent_code, valor_parcela AS sent_amount,
            count(*) AS n_rows
        FROM resent_payments WHERE NOT {sql.is_valid_row("mes_referencia", "codigo_municipio_siafi", "valor_parcela")}
        GROUP BY ALL
    ),
    bare AS (
        SELECT *, trim(sent_month, ' ') AS m, trim(sent_code, ' ') AS c,
            if(sent_amount SIMILAR TO ' *R[$] *-?[0-9.]+[.,][0-9][0-9] *', trim(sent_amount, ' R$'), sent_amount)
                AS a
        FROM sent
    )
    SELECT * EXCLUDE (m, c, a),
        CASE
            WHEN m SIMILAR TO '[0-9]{{2}}/[0-9]{{4}}' THEN m[4:] || m[:2]
            WHEN m SIMILAR TO '[0-9]{{4}}-[0-9]{{2}}(-01)?|[0-9]{{6}}01' THEN replace(m, '-', '')[:6]
            ELSE sent_month
        END AS repaired_month,
        CASE
            WHEN c SIMILAR TO '[0-9]+[.]0' THEN split_part(c, '.', 1)
            WHEN c SIMILAR TO '[0-9]{{1,3}}[.][0-9]{{3}}' AND NOT suffix(c, '000') THEN replace(c, '.', '')
            ELSE sent_code
        END AS repaired_code,
        CASE
            WHEN a SIMILAR TO ' *-?([0-9]+|[0-9]{{1,3}}([.][0-9]{{3}})+),[0-9][0-9] *'
                THEN replace(replace(a, '.', ''), ',', '.')
            ELSE a
        END AS repaired_amount,
        {sql.is_valid_row("repaired_month", "repaired_code", "repaired_amount")} AS loadable
    FROM bare
"""


def reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw payments against the fact table by month and municipality."""
    datasets = Datasets(spark, data_dir)
    return reconcile.reconcile_payments(datasets.payments(), datasets.fact())


RECONCILIATION_SQL = sql.build_statement(f"""
    WITH paid AS (
        SELECT mes_competencia AS month, cod_municipio_siafi AS code, count(nis_favorecido) AS raw_count,
            {sql.total("valor_parcela")} AS raw_total
        FROM payments SEMI JOIN fact_history USING (mes_competencia) GROUP BY ALL
    ),
    kept AS (
        SELECT mes_competencia AS month, cod_municipio_siafi AS code,
            coalesce(sum(total_beneficiarios), 0)::BIGINT AS stored_count,
            {sql.total("valor_total_pago")} AS stored_total
        FROM fact_history SEMI JOIN payments USING (mes_competencia) GROUP BY ALL
    )
    SELECT coalesce(paid.month, kept.month) AS mes_competencia, coalesce(paid.code, kept.code) AS cod_municipio_siafi,
        raw_count, raw_total, stored_count, stored_total,
        (coalesce(raw_total, 0) - coalesce(stored_total, 0))::DECIMAL(28, 2) AS gap,
        CASE
            WHEN kept.month IS NULL THEN 'raw_only'
            WHEN paid.month IS NULL THEN 'stored_only'
            WHEN raw_count = stored_count AND gap = 0 THEN 'equal'
            ELSE 'differs'
        END AS status
    FROM paid FULL JOIN kept ON paid.month = kept.month AND paid.code IS NOT DISTINCT FROM kept.code
""")


def reload_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keys that loading all slices would add, remove or change per month, without writing anything."""
    datasets = Datasets(spark, data_dir)
    return reconcile.reload_impact(datasets.slices(), datasets.fact())


_KEY_FIGURES_SQL = f"""
    SELECT mes_competencia, [uf, nome_municipio, cod_municipio_siafi::VARCHAR, genero] AS key,
        coalesce(sum(total_beneficiarios), 0) AS n, {sql.total("valor_total_pago")} AS paid
"""

RELOAD_IMPACT_SQL = sql.build_statement(f"""
    WITH new AS ({_KEY_FIGURES_SQL} FROM slices GROUP BY ALL),
    old AS ({_KEY_FIGURES_SQL} FROM fact_history SEMI JOIN slices USING (mes_competencia) GROUP BY ALL)
    SELECT coalesce(old.mes_competencia, new.mes_competencia) AS mes_competencia,
        count(*) FILTER (old.n IS NULL) AS keys_added, count(*) FILTER (new.n IS NULL) AS keys_removed,
        count(*) FILTER (old.n <> new.n OR old.paid <> new.paid) AS keys_changed,
        count(*) FILTER (old.n = new.n AND old.paid = new.paid) AS keys_same,
        {sql.total("old.paid")} AS total_before, {sql.total("new.paid")} AS total_after
    FROM old FULL JOIN new ON old.mes_competencia = new.mes_competencia AND old.key IS NOT DISTINCT FROM new.key
    GROUP BY 1
""")


def resent_payment_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return beneficiaries whose payments are added, dropped or changed by the corrected deliveries."""
    datasets = Datasets(spark, data_dir)
    return reconcile.diff_resent_payments(
        datasets.payments(), datasets.resent_payments()
    )


RESENT_PAYMENT_DIFF_SQL = sql.build_statement(f"""
    WITH new AS (
        SELECT mes_competencia, nis_favorecido, count(*) AS n, {sql.total("valor_parcela")} AS paid
        FROM resent WHERE nis_favorecido <> '' GROUP BY ALL
    ),
    old AS (
        SELECT mes_competencia, nis_favorecido, count(*) AS n, {sql.total("valor_parcela")} AS paid
        FROM identified SEMI JOIN new USING (mes_competencia) GROUP BY ALL
    )
    SELECT mes_competencia, nis_favorecido, coalesce(old.n, 0) AS old_payments, coalesce(new.n, 0) AS new_payments,
        coalesce(old.paid, 0) AS old_total, coalesce(new.paid, 0) AS new_total,
        CASE WHEN old.n IS NULL THEN 'added' WHEN new.n IS NULL THEN 'dropped' ELSE 'changed' END AS change_kind
    FROM old FULL JOIN new USING (mes_competencia, nis_favorecido)
    WHERE old_payments <> new_payments OR old_total <> new_total
""")


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate instalments, which inflate the fact table's totals."""
    return integrity.find_duplicates(Datasets(spark, data_dir).payments())


DUPLICATE_PAYMENTS_SQL = sql.build_statement("""
    SELECT mes_competencia, mes_referencia, nis_favorecido, cod_municipio_siafi, valor_parcela,
        count(*) AS n_copies, count(DISTINCT file_id) AS n_files,
        round(sum(valor_parcela) - min(valor_parcela), 2)::DECIMAL(28, 2) AS excess
    FROM identified GROUP BY ALL HAVING count(*) > 1
""")


def fact_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each stored month for duplicate or null keys, negative totals, and invalid dates, labels or uplifts."""
    return integrity.audit_fact(Datasets(spark, data_dir).fact())


FACT_INTEGRITY_AUDIT_SQL = f"""
    SELECT mes_competencia, count(*) AS n_rows,
        count(*) - count(DISTINCT [uf, nome_municipio, cod_municipio_siafi::VARCHAR, genero]) AS n_surplus,
        count(*) FILTER ((uf || nome_municipio || cod_municipio_siafi || genero) IS NULL) AS n_null_key,
        count(*) FILTER ((data = {sql.first_day("mes_competencia")}) IS NOT TRUE) AS n_wrong_date,
        count(*) FILTER ((genero IN ('Feminino', 'Masculino')) IS NOT TRUE) AS n_odd_gender,
        count(*) FILTER (valor_total_pago < 0) AS n_negative,
        count(*) FILTER (valor_total_pago_novo IS DISTINCT FROM {sql.uplift("valor_total_pago")}) AS n_wrong_uplift
    FROM fact_history GROUP BY mes_competencia
"""


def missing_municipality_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive months in which a registered municipality has no fact rows."""
    datasets = Datasets(spark, data_dir)
    return integrity.find_missing_months(datasets.fact(), datasets.municipalities())


MISSING_MUNICIPALITY_MONTHS_SQL = sql.build_statement(f"""
    WITH span AS (SELECT {sql.month_number("mes_competencia")} AS m FROM stored),
    expected AS (
        SELECT cod_municipio_siafi, unnest((SELECT generate_series(min(m), max(m)) FROM span)) AS m
        FROM dim_municipalities
    ),
    missing AS (
        SELECT cod_municipio_siafi, (m // 12 * 100 + m % 12 + 1)::INTEGER AS month,
            m - row_number() OVER (PARTITION BY cod_municipio_siafi ORDER BY m) AS run
        FROM expected ANTI JOIN series USING (cod_municipio_siafi, m)
    )
    SELECT cod_municipio_siafi, min(month) AS first_month, max(month) AS last_month, count(*)::INTEGER AS n_months
    FROM missing GROUP BY cod_municipio_siafi, run
""")


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of 20 payments per month and state, with sampling weights."""
    return sampling.draw_audit_sample(Datasets(spark, data_dir).payments())
