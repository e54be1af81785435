"""Overwrite and delete monthly partitions of a fact table."""

import logging
from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from benefitmart.columns import BENEFICIARY_COUNT, MONTH
from benefitmart.errors import InvalidPeriodError
from benefitmart.functions.months import to_period
from benefitmart.functions.numbers import sum_or_zero
from benefitmart.operators.headers import quoted
from benefitmart.tables.catalog import (
    create_fact_table_if_not_exists,
    run_ddl,
    scan_table,
)
from benefitmart.tables.layout import DEFAULT_LAYOUT, Layout, write_clustered
from benefitmart.tables.swap import new_version_path, set_partition_locations
from benefitmart.tables.writes import align_to_table_schema, prepare_table_for_write
from benefitmart.workspace import staged

log = logging.getLogger(__name__)


def replace_periods(
    fact: DataFrame, table: str, layout: Layout = DEFAULT_LAYOUT
) -> list[int]:
    """Overwrite the **entire** partition for each month in ``fact`` and return those months.

    All existing rows for those months are replaced, even if ``fact`` covers only a few states. Other partitions are
    untouched. The table is created if missing; otherwise its column names and types take precedence. Output is
    compacted and Z-ordered. The operation is idempotent, so an interrupted run can be recovered by rerunning it.

    Raises:
        InvalidPeriodError: A row has no valid month. Nothing is written.
        TableError: The table is not partitioned by month, so other months would be lost.
    """
    with staged(fact) as staged_df:
        return replace_periods_from_materialized(staged_df, table, layout)


def replace_periods_from_materialized(
    fact: DataFrame, table: str, layout: Layout = DEFAULT_LAYOUT
) -> list[int]:
    """Like :func:`replace_periods`, for input that is already materialized and therefore cheap to rescan."""
    spark = fact.sparkSession
    row_counts = dict(fact.groupBy(to_period(MONTH)).agg(count("*")).collect())
    if None in row_counts:
        raise InvalidPeriodError(
            f"{row_counts[None]} rows for {table} have no valid {MONTH}"
        )
    create_fact_table_if_not_exists(spark, table, fact.schema)
    info = prepare_table_for_write(spark, table, MONTH)
    if row_counts:
        log.info("Replacing the months %s of %s", sorted(row_counts), table)
        write_clustered(align_to_table_schema(fact, table), info, row_counts, layout)
    return sorted(row_counts)


def find_partial_periods(fact: DataFrame, table: str, min_share: Decimal) -> list[int]:
    """Return the existing months for which ``fact`` has less than ``min_share`` of the stored payment count.

    Overwriting these months with a few late-arriving rows, or with only some states, would lose most of their data.
    """
    spark = fact.sparkSession
    if not min_share or not spark.catalog.tableExists(table):
        return []

    def count_payments_by_period(df: DataFrame) -> dict[int, int]:
        return dict(
            df.groupBy(to_period(MONTH)).agg(sum_or_zero(BENEFICIARY_COUNT)).collect()
        )

    incoming = count_payments_by_period(fact)
    stored = count_payments_by_period(scan_table(spark, table, incoming))
    return sorted(
        period
        for period, n_stored in stored.items()
        if incoming[period] < min_share * n_stored
    )


def delete_periods(spark: SparkSession, table: str, periods: Iterable[int]) -> None:
    """Drop the given monthly partitions. Missing months are ignored and other partitions are untouched."""
    info = prepare_table_for_write(spark, table, MONTH)
    partition_spec = f"PARTITION ({quoted(info.partition_column)} = :period)"
    empty_query = f"SELECT {', '.join(['NULL'] * (len(spark.table(table).columns) - 1))} WHERE false"
    for period in periods:
        if info.atomic:
            # Repoint the partition first: dropping it deletes its folder, which running queries may still be reading.
            set_partition_locations(spark, info, {str(period): new_version_path(info)})
        elif info.external:
            # Empty the partition first: dropping it leaves external files that a later append would expose again.
            run_ddl(
                spark,
                f"INSERT OVERWRITE TABLE :table {partition_spec} {empty_query}",
                table,
                period=period,
            )
        run_ddl(
            spark,
            f"ALTER TABLE :table DROP IF EXISTS {partition_spec}",
            table,
            period=period,
        )
