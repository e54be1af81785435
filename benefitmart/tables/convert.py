"""Migrate an existing fact table to monthly partitions with dynamic partition overwrite."""

import logging
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from benefitmart import storage
from benefitmart.columns import MONTH
from benefitmart.errors import RowCountError, TableError
from benefitmart.operators.headers import quoted
from benefitmart.tables.catalog import (
    describe_table,
    has_metastore,
    run_ddl,
    scan_table,
)
from benefitmart.tables.writes import create_table

log = logging.getLogger(__name__)

ORIGINAL_SUFFIX = "__original"
_COPY_SUFFIX = "__by_month"
_COMPARED_PER_TASK = 500_000


def convert_table(spark: SparkSession, table: str) -> bool:
    """Partition a table by month, preserving its name, rows, column names and types.

    The rows are copied to an external table in a sibling directory, and the copy is validated before it takes the
    table's name. The original is kept with :data:`ORIGINAL_SUFFIX` for its owner to drop. If interrupted, rerun this
    before anything else writes to the table. Returns whether a conversion was needed.

    Raises:
        TableError: The table does not exist, or its backup name is already in use.
        RowCountError: The copy does not match the table. The table is left unchanged.
    """
    table_exists = spark.catalog.tableExists
    staging_table = table + _COPY_SUFFIX
    backup_table = table + ORIGINAL_SUFFIX
    # The staging and backup tables coexist only between the two renames, after the copy has been validated.
    if not (table_exists(staging_table) and table_exists(backup_table)):
        info = describe_table(spark, table)
        if info.dynamic and [name.lower() for name in info.partition_columns] == [
            MONTH
        ]:
            return False
        if table_exists(backup_table):
            raise TableError(
                f"Converting {table} needs the name {backup_table}, which is taken"
            )
        if table_exists(staging_table):
            _rename(spark, staging_table, storage.unique_name(f"{table}__abandoned"))
        new_location = storage.unique_name(info.location)
        create_table(
            scan_table(spark, table),
            staging_table,
            location=new_location,
            atomic=has_metastore(spark),
        )
        if not _have_same_rows(
            scan_table(spark, table), scan_table(spark, staging_table)
        ):
            raise RowCountError(
                f"{staging_table} does not hold the same rows as {table}; was it written to meanwhile?"
            )
        _rename(spark, table, backup_table)
    if table_exists(table):
        raise TableError(
            f"{table} was created anew during its conversion; its earlier rows are in {staging_table}"
        )
    _rename(spark, staging_table, table)
    log.info(
        "Converted %s; %s holds the old files and can be dropped", table, backup_table
    )
    return True


def _have_same_rows(one: DataFrame, other: DataFrame) -> bool:
    """Return whether both DataFrames have the same rows, including duplicates. Task count scales to bound task size.

    Nearly all rows are distinct, so partial aggregation before the shuffle would only make each task buffer its input.
    """
    columns = list(map(quoted, one.columns))
    signed_df = one.withColumn("_sign", lit(1)).unionByName(
        other.withColumn("_sign", lit(-1))
    )
    n_partitions = max(
        ceil(signed_df.count() / _COMPARED_PER_TASK),
        one.sparkSession.sparkContext.defaultParallelism,
    )
    count_diff_df = (
        signed_df.repartition(n_partitions, *columns)
        .groupBy(*columns)
        .agg(F.sum("_sign").alias("_balance"))
    )
    return (
        dict(one.dtypes) == dict(other.dtypes)
        and count_diff_df.filter("_balance != 0").isEmpty()
    )


def _rename(spark: SparkSession, table: str, name: str) -> None:
    run_ddl(spark, "ALTER TABLE :table RENAME TO IDENTIFIER(:name)", table, name=name)
