"""Column names and types for the source files, the fact table and the dimension tables.

Columns keep the publisher's Portuguese names; the constants provide English equivalents.
"""

# Payment-level extracts.
FILE_ID = "file_id"
MONTH = "mes_competencia"
REFERENCE_MONTH = "mes_referencia"
STATE = "uf"
MUNICIPALITY_CODE = "cod_municipio_siafi"
MUNICIPALITY_CODE_ALIAS = "codigo_municipio_siafi"
MUNICIPALITY_NAME = "nome_municipio"
TAX_NUMBER = "cpf_favorecido"
BENEFICIARY_ID = "nis_favorecido"
FULL_NAME = "nome_favorecido"
AMOUNT = "valor_parcela"

# Derived during type casting: the first name and the amount in micros (integer millionths).
FIRST_NAME = "primeiro_nome"
AMOUNT_MICROS = "amount_micros"

# The fact table and its slices.
DATE = "data"
GENDER = "genero"
BENEFICIARY_COUNT = "total_beneficiarios"
TOTAL_PAID = "valor_total_pago"
UPLIFTED_TOTAL = "valor_total_pago_novo"

# Dimensions and labels.
IBGE_CODE = "cod_ibge"
SUCCESSOR_CODE = "cod_sucessor"
REGION = "regiao"
YEAR = "ano"
POPULATION = "populacao"
PUBLISHED_ON = "publicado_em"
DECLARED_GENDER = "genero_declarado"

FEMININE = "Feminino"
MASCULINE = "Masculino"

AMOUNT_TYPE = "decimal(24,6)"
MONEY_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"

FACT_SCHEMA = {
    DATE: "date",
    GENDER: "string",
    MONTH: "int",
    MUNICIPALITY_NAME: "string",
    MUNICIPALITY_CODE: "int",
    BENEFICIARY_COUNT: "bigint",
    STATE: "string",
    TOTAL_PAID: MONEY_TYPE,
    UPLIFTED_TOTAL: MONEY_TYPE,
}
FACT_COLUMNS = tuple(FACT_SCHEMA)
FACT_GRAIN = (MONTH, STATE, MUNICIPALITY_NAME, MUNICIPALITY_CODE, GENDER)

# Deduplication key for instalments. Applies only to payments that have a beneficiary ID.
INSTALMENT_KEY = (
    MONTH,
    REFERENCE_MONTH,
    BENEFICIARY_ID,
    MUNICIPALITY_CODE,
    AMOUNT_MICROS,
)

# Maps alternative column names used by some sources to their canonical names.
COLUMN_ALIASES = {REFERENCE_MONTH: MONTH, MUNICIPALITY_CODE_ALIAS: MUNICIPALITY_CODE}
