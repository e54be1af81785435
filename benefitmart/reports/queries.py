"""Report queries over a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from benefitmart import sql
from benefitmart.reports import amounts, gender, spending
from benefitmart.sources.datasets import Datasets


def period_over_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each municipality's monthly spending month over month and year over year."""
    return spending.period_over_period(Datasets(spark, data_dir).fact())


PERIOD_OVER_PERIOD_SQL = sql.build_statement("""
    SELECT now.mes_competencia, now.cod_municipio_siafi, now.total_paid,
        month_ago.total_paid AS paid_prev_month, year_ago.total_paid AS paid_prev_year,
        (now.total_paid - paid_prev_month) / nullif(paid_prev_month, 0) AS growth_month,
        (now.total_paid - paid_prev_year) / nullif(paid_prev_year, 0) AS growth_year
    FROM series AS now
    LEFT JOIN series AS month_ago ON month_ago.cod_municipio_siafi = now.cod_municipio_siafi AND month_ago.m = now.m - 1
    LEFT JOIN series AS year_ago ON year_ago.cod_municipio_siafi = now.cod_municipio_siafi AND year_ago.m = now.m - 12
""")


def running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-to-date and trailing 12-month spending for each municipality."""
    return spending.running_spend(Datasets(spark, data_dir).fact())


RUNNING_SPEND_SQL = sql.build_statement(f"""
    SELECT now.mes_competencia, now.cod_municipio_siafi, now.total_paid,
        {sql.total("if(past.m // 12 = now.m // 12, past.total_paid, 0)")} AS paid_year_to_date,
        {sql.total("past.total_paid")} AS paid_12_months, count(*)::INTEGER AS months_present
    FROM series AS now
    JOIN series AS past ON past.cod_municipio_siafi = now.cod_municipio_siafi AND past.m BETWEEN now.m - 11 AND now.m
    GROUP BY ALL
""")


def municipality_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months in which a municipality's spending is an outlier against the median of the previous six months."""
    return spending.find_anomalies(Datasets(spark, data_dir).fact())


MUNICIPALITY_ANOMALIES_SQL = sql.build_statement("""
    SELECT *, if(total_paid > baseline, 'high', 'low') AS direction
    FROM (
        SELECT now.mes_competencia, now.cod_municipio_siafi, now.total_paid,
            median(past.total_paid::DECIMAL(29, 3)) AS baseline, count(*)::INTEGER AS baseline_months
        FROM series AS now JOIN series AS past
            ON past.cod_municipio_siafi = now.cod_municipio_siafi AND past.m BETWEEN now.m - 6 AND now.m - 1
        GROUP BY ALL
    )
    WHERE baseline_months >= 3 AND baseline > 0 AND total_paid NOT BETWEEN 0.5 * baseline AND 1.5 * baseline
""")


def top_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five municipalities by total paid for each state and month."""
    return spending.top_municipalities(Datasets(spark, data_dir).fact())


TOP_MUNICIPALITIES_SQL = sql.build_statement(f"""
    SELECT mes_competencia, uf,
        row_number() OVER (state ORDER BY total_paid DESC, cod_municipio_siafi)::INTEGER AS place,
        cod_municipio_siafi, total_paid, total_paid / nullif(sum(total_paid) OVER state, 0) AS share_of_state
    FROM (
        SELECT mes_competencia, uf, cod_municipio_siafi, {sql.total("valor_total_pago")} AS total_paid
        FROM stored WHERE uf IS NOT NULL AND cod_municipio_siafi IS NOT NULL GROUP BY ALL
    )
    WINDOW state AS (PARTITION BY mes_competencia, uf)
    QUALIFY place <= 5
""")


def spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's top-decile share, fewest municipalities covering half of spending, and Gini index."""
    return spending.spend_concentration(Datasets(spark, data_dir).fact())


SPEND_CONCENTRATION_SQL = sql.build_statement(f"""
    WITH ranked AS (
        SELECT mes_competencia, total_paid AS paid, row_number() OVER largest_first AS place,
            sum(total_paid) OVER largest_first AS reached, count(*) OVER month AS n, sum(total_paid) OVER month AS whole
        FROM series WHERE total_paid > 0
        WINDOW month AS (PARTITION BY mes_competencia),
            largest_first AS (PARTITION BY mes_competencia ORDER BY total_paid DESC, cod_municipio_siafi)
    ),
    differences AS (
        SELECT mes_competencia, sum(larger.paid - smaller.paid) AS difference
        FROM ranked AS larger JOIN ranked AS smaller USING (mes_competencia)
        WHERE larger.place <= smaller.place GROUP BY ALL
    )
    SELECT mes_competencia, n AS n_municipalities, {sql.total("paid")} AS total_paid,
        sum(paid) FILTER (place <= ceil(n / 10)) / whole AS top_tenth_share,
        min(place) FILTER (2 * reached >= whole) AS n_for_half, difference / whole / n AS gini
    FROM ranked JOIN differences USING (mes_competencia) GROUP BY mes_competencia, n, whole, difference
""")


def amount_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize instalment amounts per month and state, with exact percentiles."""
    return amounts.amount_distribution(Datasets(spark, data_dir).payments())


AMOUNT_DISTRIBUTION_SQL = sql.build_statement("""
    SELECT mes_competencia, uf, n AS n_payments, sizes[1] AS lowest,
        sizes[(10 * n + 99) // 100] AS p10, sizes[(50 * n + 99) // 100] AS p50,
        sizes[(90 * n + 99) // 100] AS p90, sizes[(99 * n + 99) // 100] AS p99,
        sizes[n] AS highest, paid / n AS mean_amount
    FROM (
        SELECT mes_competencia, uf, count(*) AS n, list_sort(list(valor_parcela)) AS sizes, sum(valor_parcela) AS paid
        FROM payments WHERE valor_parcela IS NOT NULL GROUP BY ALL
    )
""")


def amount_quantile_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of instalment amounts per month and gender."""
    return amounts.estimate_amount_quantiles(Datasets(spark, data_dir).payments())


def retroactive_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly spending by payment delay to distinguish arrears from regular instalments."""
    return amounts.split_by_lateness(Datasets(spark, data_dir).payments())


RETROACTIVE_PAYMENTS_SQL = sql.build_statement(f"""
    SELECT *, n_payments / sum(n_payments) OVER (PARTITION BY mes_competencia, uf) AS share_of_payments
    FROM (
        SELECT mes_competencia, uf,
            date_diff('month', {sql.first_day("mes_referencia")}, {sql.first_day("mes_competencia")})::INTEGER
                AS months_late,
            count(*) AS n_payments, {sql.total("valor_parcela")} AS total_paid
        FROM payments GROUP BY ALL
    )
""")


def uplift_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the uplift cost by month and state, applied both to group totals and per instalment."""
    return amounts.uplift_cost(Datasets(spark, data_dir).payments())


UPLIFT_COST_SQL = sql.build_statement(f"""
    WITH by_group AS (
        SELECT mes_competencia, uf, {sql.total("valor_total_pago")} AS base_total,
            {sql.total("valor_total_pago_novo")} AS uplifted_total
        FROM ({sql.fact_query("payments")}) GROUP BY ALL
    ),
    by_payment AS (
        SELECT mes_competencia AS month, uf AS state,
            {sql.total("round(valor_parcela * 1.1504, 2)")} AS per_payment_total
        FROM payments GROUP BY ALL
    )
    SELECT by_group.*, (uplifted_total - base_total)::DECIMAL(28, 2) AS extra_cost, per_payment_total,
        (per_payment_total - uplifted_total)::DECIMAL(28, 2) AS rounding_gap
    FROM by_group JOIN by_payment ON mes_competencia = month AND uf IS NOT DISTINCT FROM state
    WHERE mes_competencia >= 202607
""")


def gender_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot payment counts and totals by gender for each month and state."""
    return gender.gender_split(Datasets(spark, data_dir).fact())


GENDER_SPLIT_SQL = sql.build_statement(f"""
    SELECT mes_competencia, uf,
        sum(if(feminine, n, 0))::BIGINT AS n_feminine, sum(if(masculine, n, 0))::BIGINT AS n_masculine,
        sum(if(feminine OR masculine, 0, n))::BIGINT AS n_other,
        {sql.total("if(feminine, valor_total_pago, 0)")} AS paid_feminine,
        {sql.total("if(masculine, valor_total_pago, 0)")} AS paid_masculine,
        {sql.total("if(feminine OR masculine, 0, valor_total_pago)")} AS paid_other,
        n_feminine / nullif(n_feminine + n_masculine, 0) AS feminine_share
    FROM (
        SELECT *, coalesce(total_beneficiarios, 0) AS n,
            lower(trim(genero, ' ')) = 'feminino' AS feminine, lower(trim(genero, ' ')) = 'masculino' AS masculine
        FROM stored
    )
    GROUP BY mes_competencia, uf
""")


def first_name_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each first name with its inferred gender and frequency, for validating the suffix rule."""
    return gender.first_name_frequency(Datasets(spark, data_dir).payments())


FIRST_NAME_FREQUENCY_SQL = f"""
    SELECT primeiro_nome, {sql.gender("primeiro_nome")} AS genero, count(*) AS n_payments,
        count(DISTINCT nullif(nis_favorecido, '')) AS n_beneficiaries
    FROM (SELECT upper({sql.first_name("nome_favorecido")}) AS primeiro_nome, nis_favorecido FROM benefit_payments)
    GROUP BY primeiro_nome
"""


def gender_rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments, beneficiaries and total paid by state, declared gender and suffix-inferred gender."""
    datasets = Datasets(spark, data_dir)
    return gender.gender_rule_accuracy(datasets.payments(), datasets.declared_genders())


GENDER_RULE_ACCURACY_SQL = sql.build_statement(f"""
    WITH latest AS (
        SELECT nis_favorecido, genero_declarado AS declared FROM declared_genders WHERE genero_declarado IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY nis_favorecido ORDER BY answered_at DESC, answer_id DESC) = 1
    )
    SELECT uf, declared, genero AS inferred, count(*) AS n_payments, count(DISTINCT nis_favorecido) AS n_beneficiaries,
        {sql.total("valor_parcela")} AS total_paid
    FROM identified JOIN latest USING (nis_favorecido) GROUP BY ALL
""")
