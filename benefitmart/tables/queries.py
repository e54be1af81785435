"""Table maintenance queries that run on a scratch copy of the fact table, leaving the original unchanged.

Each query writes the copy to the shared folder, applies one operation and reads back the result.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benefitmart import sql, workspace
from benefitmart.columns import (
    BENEFICIARY_ID,
    MUNICIPALITY_CODE,
    FACT_COLUMNS,
    FILE_ID,
    MONTH,
)
from benefitmart.operators.facts import aggregate_monthly, collect_valid_periods
from benefitmart.operators.headers import resolve_aliases
from benefitmart.operators.payments import ERROR_FLAGS, project_raw, union_all
from benefitmart.operators.slices import conform_reduced
from benefitmart.sources.datasets import Datasets
from benefitmart.tables.catalog import read_fact, scan_table
from benefitmart.tables.merge import restate_uplift
from benefitmart.tables.periods import delete_periods, replace_periods
from benefitmart.tables.writes import (
    append_with_schema_evolution,
    create_table,
    create_scratch_copy,
)

MONTHS_TO_READ = (202505, 202512, 202607, 203001)
MONTHS_TO_WITHDRAW = (202403, 202505, 202608, 203001)
BATCH_LABEL_COLUMN = "lote"


def whole_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full fact table by name from the catalog."""
    return read_fact(spark, create_scratch_copy(Datasets(spark, data_dir).fact()))


WHOLE_TABLE_SQL = "SELECT * FROM fact_history"


def chosen_months(
    spark: SparkSession, data_dir: str, periods: Iterable[int] = MONTHS_TO_READ
) -> DataFrame:
    """Read the given months of the fact table with partition pruning."""
    return scan_table(
        spark, create_scratch_copy(Datasets(spark, data_dir).fact()), periods
    ).select(*FACT_COLUMNS)


CHOSEN_MONTHS_SQL = (
    f"SELECT * FROM fact_history WHERE mes_competencia IN {MONTHS_TO_READ}"
)


def new_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all payments into a new fact table partitioned by month and return its rows."""
    table = workspace.new_scratch_table_name(spark, "fact")
    create_table(
        aggregate_monthly(project_raw(Datasets(spark, data_dir).payments())), table
    )
    return read_fact(spark, table)


NEW_FACT_TABLE_SQL = sql.build_statement(sql.fact_query("payments"))


def after_withdrawal(
    spark: SparkSession, data_dir: str, periods: Iterable[int] = MONTHS_TO_WITHDRAW
) -> DataFrame:
    """Return the fact table after deleting the given months."""
    table = create_scratch_copy(Datasets(spark, data_dir).fact())
    delete_periods(spark, table, periods)
    return read_fact(spark, table)


AFTER_WITHDRAWAL_SQL = f"SELECT * FROM fact_history WHERE (mes_competencia IN {MONTHS_TO_WITHDRAW}) IS NOT TRUE"


def after_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after appending the slices, with their batch label added as a new column."""
    datasets = Datasets(spark, data_dir)
    table = create_scratch_copy(datasets.fact())
    append_with_schema_evolution(
        conform_reduced(datasets.slices(), BATCH_LABEL_COLUMN), table
    )
    return read_fact(spark, table, BATCH_LABEL_COLUMN)


AFTER_APPEND_SQL = sql.build_statement(
    f"FROM fact_history UNION ALL BY NAME SELECT {sql.FACT}, lote FROM slices"
)


def after_replacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after overwriting the affected months with aggregates of the corrected payments."""
    datasets = Datasets(spark, data_dir)
    table = create_scratch_copy(datasets.fact())
    replace_periods(aggregate_monthly(project_raw(datasets.resent_payments())), table)
    return read_fact(spark, table)


AFTER_REPLACEMENT_SQL = sql.build_statement(
    sql.overwrite_months_query(sql.fact_query("resent"))
)


def after_atomic_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after swapping in the slices' months without disrupting concurrent readers."""
    datasets = Datasets(spark, data_dir)
    table = create_scratch_copy(datasets.fact(), atomic=True)
    replace_periods(conform_reduced(datasets.slices()), table)
    return read_fact(spark, table)


AFTER_ATOMIC_SWAP_SQL = sql.build_statement(sql.overwrite_months_query("FROM slices"))


def after_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after recomputing all missing or stale uplifted totals."""
    table = create_scratch_copy(Datasets(spark, data_dir).fact())
    restate_uplift(spark, table)
    return read_fact(spark, table)


AFTER_RESTATEMENT_SQL = f"""
    SELECT * REPLACE ({sql.uplift("valor_total_pago")} AS valor_total_pago_novo) FROM fact_history
"""


CORRECTIONS_SLICE_SQL = sql.build_statement(f"""
    SELECT max(mes_competencia) OVER () AS slice_period, * FROM ({sql.fact_query("resent")})
""")


QUARANTINED_ROWS_SQL = sql.build_statement("""
    SELECT source_table, file_id, nis_favorecido, month_text, code_text, bad_month, bad_code, bad_amount
    FROM flagged WHERE bad
""")
