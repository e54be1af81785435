"""Row-level upserts and updates that rewrite only the affected partitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from benefitmart.columns import MONTH, TOTAL_PAID, UPLIFTED_TOTAL
from benefitmart.functions.money import apply_uplift
from benefitmart.operators.joins import lookup_join
from benefitmart.rules import DEFAULT_RULES, Rules
from benefitmart.tables.catalog import scan_table
from benefitmart.tables.writes import (
    align_to_table_schema,
    prepare_table_for_write,
    collect_partition_values,
    rewrite_partitions,
)
from benefitmart.workspace import staged


def upsert_rows(updates_df: DataFrame, table: str, merge_keys: Sequence[str]) -> list:
    """Upsert ``updates_df``, replacing all existing rows for a key with all incoming rows for it. Matching is null-safe.

    New keys are inserted and unmatched rows are preserved. ``merge_keys`` must include the partition column. Returns
    the rewritten partitions. The operation is idempotent.
    """
    with staged(updates_df) as staged_df:
        return upsert_materialized_rows(staged_df, table, merge_keys)


def upsert_materialized_rows(
    updates_df: DataFrame, table: str, merge_keys: Sequence[str]
) -> list:
    """Like :func:`upsert_rows`, for input that is already materialized and therefore cheap to scan repeatedly."""
    spark = updates_df.sparkSession
    info = prepare_table_for_write(spark, table)
    if info.partition_column.lower() not in map(str.lower, merge_keys):
        raise ValueError(
            f"The merge key must include the partition column {info.partition_column}"
        )
    aligned_df = align_to_table_schema(updates_df, table)
    affected_partitions = collect_partition_values(aligned_df, info)
    if affected_partitions:
        unmatched_df = lookup_join(
            scan_table(spark, table, affected_partitions),
            aligned_df.select(*merge_keys).distinct(),
            merge_keys,
            "left_anti",
        )
        rewrite_partitions(unmatched_df.unionByName(aligned_df), info)
    return affected_partitions


def update_column(spark: SparkSession, table: str, column: str, value: Column) -> list:
    """Set a column to ``value`` in every row. Returns the partitions that changed."""
    info = prepare_table_for_write(spark, table)
    affected_partitions = collect_partition_values(
        scan_table(spark, table).filter(~col(column).eqNullSafe(value)), info
    )
    if affected_partitions:
        rewrite_partitions(
            scan_table(spark, table, affected_partitions).withColumn(column, value),
            info,
        )
    return affected_partitions


def restate_uplift(
    spark: SparkSession, table: str, rules: Rules = DEFAULT_RULES
) -> list[int | None]:
    """Recompute uplifted totals that are missing or were calculated under other rules. Returns the rewritten months."""
    return update_column(
        spark, table, UPLIFTED_TOTAL, apply_uplift(TOTAL_PAID, MONTH, rules)
    )
