"""Core table write operations: creation, schema evolution, append and partition overwrite."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from benefitmart.columns import MONTH
from benefitmart.errors import TableError
from benefitmart.operators.headers import align_to_schema, quoted
from benefitmart.session import enable_unsorted_writes
from benefitmart.tables.catalog import (
    TableInfo,
    build_columns_ddl,
    create_table_if_not_exists,
    describe_table,
    run_ddl,
    scan_table,
)
from benefitmart.tables.recovery import recover_interrupted_rewrite, safety_copy
from benefitmart.tables.swap import swap_partitions
from benefitmart.workspace import new_scratch_table_name, staged


def create_table(
    rows: DataFrame,
    table: str,
    *,
    partition_by: Sequence[str] = (MONTH,),
    location: str | None = None,
    atomic: bool = False,
) -> None:
    """Create and populate a table from a DataFrame. Rows with a null month get their own partition.

    The input may be a full history, so tasks write their rows without first sorting them by partition.

    Raises:
        TableError: The table already exists.
    """
    spark = rows.sparkSession
    if spark.catalog.tableExists(table):
        raise TableError(f"The table {table} already exists")
    create_table_if_not_exists(
        spark,
        table,
        rows.schema,
        partition_by=partition_by,
        location=location,
        atomic=atomic,
    )
    # The writer session has its own current database and table cache, so qualify the name and refresh afterwards.
    entry = spark.catalog.getTable(table)
    write_partitions(
        enable_unsorted_writes(rows),
        ".".join(map(quoted, [entry.catalog, *entry.namespace, entry.name])),
    )
    spark.catalog.refreshTable(table)


def create_scratch_copy(fact: DataFrame, *, atomic: bool = False) -> str:
    """Copy fact rows to a new scratch table for testing changes, and return its name."""
    table = new_scratch_table_name(fact.sparkSession, "fact")
    create_table(fact, table, atomic=atomic)
    return table


def prepare_table_for_write(spark: SparkSession, table: str, *by: str) -> TableInfo:
    """Validate that the table's partitions can be overwritten, and recover any interrupted rewrite.

    Every writer calls this before reading the table. If given, ``by`` must match the partition columns.
    """
    info = describe_table(spark, table)
    info.check_replaceable(*by)
    recover_interrupted_rewrite(
        spark, info, lambda rows: _align_and_overwrite(rows, info)
    )
    return info


def write_partitions(rows: DataFrame, table: str) -> None:
    """Overwrite the partitions present in ``rows``. If the table is missing, create it partitioned by month."""
    create_table_if_not_exists(rows.sparkSession, table, rows.schema)
    _align_and_overwrite(rows, prepare_table_for_write(rows.sparkSession, table))


def rewrite_partitions(rows: DataFrame, info: TableInfo) -> None:
    """Like :func:`write_partitions`, but crash-safe for rows read from the table itself, which cannot be reloaded."""
    with safety_copy(rows, info) as backup_df:
        _align_and_overwrite(backup_df, info)


def evolve_table_schema(
    spark: SparkSession, table: str, schema: StructType
) -> StructType:
    """Add any columns in ``schema`` missing from the table (case-insensitive) and return the table's schema.

    Existing rows are not rewritten; the new columns read as null.
    """
    existing_columns = {name.lower() for name in spark.table(table).columns}
    if new_fields := [
        field for field in schema if field.name.lower() not in existing_columns
    ]:
        run_ddl(
            spark,
            f"ALTER TABLE :table ADD COLUMNS ({build_columns_ddl(new_fields)})",
            table,
        )
    return spark.table(table).schema


def align_to_table_schema(rows: DataFrame, table: str) -> DataFrame:
    """Align ``rows`` to the table's exact column names, types and order, as required by ``insertInto``.

    New columns in ``rows`` are first added to the table. Columns missing from ``rows`` are filled with nulls.
    """
    target = evolve_table_schema(rows.sparkSession, table, rows.schema)
    rows = align_to_schema(rows, target)
    missing = {
        field.name: lit(None).cast(field.dataType)
        for field in target
        if field.name not in rows.columns
    }
    return rows.withColumns(missing).select(*map(quoted, target.names))


def overwrite_partitions(rows: DataFrame, info: TableInfo) -> None:
    """Like :func:`write_partitions`, for rows already aligned to the table schema and distributed for writing."""
    info.check_replaceable()
    if info.atomic:
        swap_partitions(rows, info)
    else:
        rows.write.insertInto(info.name, overwrite=True)


def collect_partition_values(rows: DataFrame, info: TableInfo) -> list:
    """Collect the distinct partition values in ``rows``. Safe on the driver, as the catalog must hold them anyway."""
    return [
        value for (value,) in rows.select(info.partition_column).distinct().collect()
    ]


def append_with_schema_evolution(rows: DataFrame, table: str) -> None:
    """Append rows, matching columns by name and adding new ones to the table. Nothing is deleted or merged."""
    spark = rows.sparkSession
    info = describe_table(spark, table)
    recover_interrupted_rewrite(
        spark, info, lambda backup_df: _align_and_overwrite(backup_df, info)
    )
    rows = align_to_table_schema(rows, table)
    if not info.atomic:
        _rebalance_for_write(rows, info).write.insertInto(table)
        return
    # Files appended to a live partition would become visible one at a time, so swap entire partitions instead.
    with staged(rows) as new_df:
        rewrite_partitions(
            scan_table(
                spark, table, collect_partition_values(new_df, info)
            ).unionByName(new_df),
            info,
        )


def _align_and_overwrite(rows: DataFrame, info: TableInfo) -> None:
    overwrite_partitions(
        _rebalance_for_write(align_to_table_schema(rows, info.name), info), info
    )


def _rebalance_for_write(rows: DataFrame, info: TableInfo) -> DataFrame:
    """Rebalance rows by the partition columns. Adaptive query execution splits large partitions across tasks."""
    return rows.hint("rebalance", *map(col, info.partition_columns))
