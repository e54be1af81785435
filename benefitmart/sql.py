"""Shared fragments for the reference SQL that accompanies each query.

The reference SQL reimplements each query in the DuckDB dialect, favouring simplicity over scalability. Tests compare
the results of the two implementations; jobs never run this SQL.
"""

FACT = (
    "data, genero, mes_competencia, nome_municipio, cod_municipio_siafi, total_beneficiarios, uf, "
    "valor_total_pago, valor_total_pago_novo"
)
PAYMENT = "mes_competencia, uf, nome_municipio, cod_municipio_siafi, primeiro_nome, nis_favorecido, valor_parcela"


def is_valid_month(value: str) -> str:
    """Return a SQL predicate that checks whether a number or string is a valid ``YYYYMM`` month."""
    return f"coalesce(regexp_full_match(trim({value}::VARCHAR, ' '), '(19|2[0-9])[0-9][0-9](0[1-9]|1[0-2])'), false)"


def is_invalid_code(text: str) -> str:
    """Return a SQL predicate that checks whether a code is malformed."""
    return f"coalesce(NOT regexp_full_match(trim({text}, ' '), '[0-9]{{1,9}}'), false)"


def is_invalid_amount(text: str) -> str:
    """Return a SQL predicate that checks whether an amount string is malformed."""
    return f"coalesce(NOT regexp_full_match(trim({text}, ' '), '-?0*[0-9]{{1,12}}([.][0-9]+)?'), false)"


def is_valid_row(month: str, code: str, amount_text: str) -> str:
    """Return a SQL predicate that validates the month, code and amount of a string-typed row."""
    return f"({is_valid_month(month)} AND NOT {is_invalid_code(code)} AND NOT {is_invalid_amount(amount_text)})"


def amount(value: str) -> str:
    """Return SQL that casts a number or string to a decimal with scale 6."""
    return f"TRY_CAST(trim({value}::VARCHAR, ' ') AS DECIMAL(24, 6))"


def total(value: str) -> str:
    """Return SQL that sums a value, treating nulls as 0, and rounds to two decimal places."""
    return f"round(coalesce(sum({value}), 0), 2)::DECIMAL(28, 2)"


def uplift(total_paid: str) -> str:
    """Return SQL that applies the uplift for the row's month to a rounded total."""
    return f"round({total_paid}::DECIMAL(28, 2) * if(mes_competencia >= 202607, 1.1504, 1), 2)::DECIMAL(18, 2)"


def first_day(month: str) -> str:
    """Return SQL for the first day of an integer ``YYYYMM`` month, which is null if the month is invalid."""
    return f"CASE WHEN {is_valid_month(month)} THEN make_date({month} // 100, {month} % 100, 1) END"


def month_number(month: str) -> str:
    """Return SQL that converts a valid month to the number of months since year 0."""
    return f"({month} // 100 * 12 + {month} % 100 - 1)"


def first_name(name: str) -> str:
    """Return SQL that extracts the first space-delimited word of a name, ignoring leading spaces."""
    return f"regexp_extract({name}, '^ *([^ ]*)', 1)"


def gender(name: str) -> str:
    """Return SQL that infers gender from the last letter of a first name."""
    return (
        f"CASE WHEN right({name}, 1) IN ('A', 'a') THEN 'Feminino' ELSE 'Masculino' END"
    )


def fold(text: str) -> str:
    """Return SQL that normalises text to trimmed, upper-case ASCII.

    DuckDB lacks NFKD normalisation, so this approximation covers accents and non-breaking spaces.
    """
    return f"upper(trim(regexp_replace(strip_accents(replace({text}, chr(160), ' ')), '[^[:ascii:]]', '', 'g'), ' '))"


def fact_query(from_clause: str, *group_keys: str) -> str:
    """Build a query that aggregates valid payments to the fact grain, plus any extra ``group_keys``.

    ``from_clause`` is the SQL that follows ``FROM`` and supplies the valid payments.
    """
    total_paid = "round(sum(valor_parcela), 2)::DECIMAL(18, 2)"
    extra_columns = "".join(f"{key}, " for key in group_keys)
    return f"""
        SELECT {extra_columns}{first_day("mes_competencia")} AS data, genero, mes_competencia, nome_municipio,
            cod_municipio_siafi, count(nis_favorecido) AS total_beneficiarios, uf,
            {total_paid} AS valor_total_pago, {uplift(total_paid)} AS valor_total_pago_novo
        FROM {from_clause}
        GROUP BY {extra_columns}mes_competencia, uf, nome_municipio, cod_municipio_siafi, genero
    """


def overwrite_months_query(batch_sql: str) -> str:
    """Build a query for the stored fact table after the rows of ``batch_sql`` have overwritten their months."""
    return f"""
        WITH batch AS ({batch_sql})
        SELECT {FACT} FROM fact_history ANTI JOIN batch USING (mes_competencia)
        UNION ALL
        SELECT {FACT} FROM batch
    """


def control_totals_query(fact_sql: str, *measures: str) -> str:
    """Build a query for the monthly control totals of the fact rows returned by ``fact_sql``."""
    return f"""
        SELECT mes_competencia, count(*) AS total_linhas_agregadas,
            sum(total_beneficiarios)::BIGINT AS soma_beneficiarios,
            sum(valor_total_pago)::DECIMAL(28, 2) AS soma_valor_pago, {", ".join(measures)}
        FROM ({fact_sql}) GROUP BY mes_competencia
    """


_SHARED_CTES = f"""
    raw_rows AS (
        SELECT 'benefit_payments' AS source_table, file_id, mes_competencia::VARCHAR AS month_text, mes_referencia,
            uf, cod_municipio_siafi AS code_text, nome_municipio, nis_favorecido, nome_favorecido,
            {amount("valor_parcela")} AS amount, coalesce(NOT abs(valor_parcela) < 1e12, false) AS bad_amount
        FROM benefit_payments
        UNION ALL
        SELECT 'resent_payments', file_id, mes_referencia, NULL, uf, codigo_municipio_siafi, nome_municipio,
            nis_favorecido, nome_favorecido, {amount("valor_parcela")}, {is_invalid_amount("valor_parcela")}
        FROM resent_payments
    ),
    flagged AS (
        SELECT *, NOT {is_valid_month("month_text")} AS bad_month, {is_invalid_code("code_text")} AS bad_code,
            bad_month OR bad_code OR bad_amount AS bad,
            TRY_CAST(month_text AS INTEGER) AS mes_competencia, TRY_CAST(code_text AS INTEGER) AS cod_municipio_siafi,
            amount AS valor_parcela, {first_name("nome_favorecido")} AS primeiro_nome,
            {gender("primeiro_nome")} AS genero
        FROM raw_rows
    ),
    good_rows AS (SELECT * FROM flagged WHERE NOT bad),
    payments AS (SELECT * FROM good_rows WHERE source_table = 'benefit_payments'),
    resent AS (SELECT * FROM good_rows WHERE source_table = 'resent_payments'),
    identified AS (SELECT *, {month_number("mes_competencia")} AS m FROM payments WHERE nis_favorecido <> ''),
    good_slice_rows AS (
        SELECT *, coalesce(cod_municipio_siafi, codigo_municipio_siafi) AS code_text,
            round({amount("valor_total_pago")}, 2) AS paid, round({amount("valor_total_pago_novo")}, 2) AS supplied
        FROM reduced_slices
        WHERE {is_valid_month("mes_competencia")} AND NOT {is_invalid_code("code_text")}
            AND coalesce(abs(valor_total_pago) < 1e12, true) AND coalesce(abs(valor_total_pago_novo) < 1e12, true)
    ),
    slices AS (
        SELECT file_id, if(layout = 'minimal', {first_day("mes_competencia")}, data) AS data, genero,
            mes_competencia, nome_municipio, TRY_CAST(code_text AS INTEGER) AS cod_municipio_siafi,
            total_beneficiarios::BIGINT AS total_beneficiarios, uf, paid::DECIMAL(18, 2) AS valor_total_pago,
            if(layout = 'minimal', {uplift("paid")}, supplied)::DECIMAL(18, 2) AS valor_total_pago_novo, lote
        FROM good_slice_rows
    ),
    files AS (
        SELECT *, TRY_CAST(regexp_extract(split_part(file_path, '/', -1), '[0-9]{{6}}') AS INTEGER) AS name_period,
            regexp_matches(lower(file_path), 'dimens|dim_|populacao|unificado|_delta_log|[.]checkpoint') AS excluded,
            suffix(lower(file_path), '.parquet') AS parquet, contains(lower(file_path), 'redz') AS reduced
        FROM landing_files
    ),
    candidates AS (SELECT * FROM files WHERE parquet AND NOT excluded),
    selected AS (SELECT * FROM candidates QUALIFY reduced = bool_or(reduced) OVER ()),
    extracts AS (SELECT * FROM files WHERE regexp_full_match(file_path, 'detalhado/[^/]*_fato[.]parquet')),
    newest_extract AS (SELECT * FROM extracts ORDER BY file_path DESC LIMIT 1),
    stored AS (SELECT * FROM fact_history WHERE {is_valid_month("mes_competencia")}),
    series AS (
        SELECT mes_competencia, cod_municipio_siafi, {month_number("mes_competencia")} AS m,
            coalesce(sum(total_beneficiarios), 0)::BIGINT AS n_payments, {total("valor_total_pago")} AS total_paid
        FROM stored WHERE cod_municipio_siafi IS NOT NULL GROUP BY mes_competencia, cod_municipio_siafi
    )
"""


def build_statement(query: str) -> str:
    """Build a complete statement by prepending the shared CTEs to a query over those CTEs and the datasets."""
    return f"WITH {_SHARED_CTES} SELECT * FROM ({query})"
