"""Exact running totals over groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from benefitmart.operators.joins import lookup_join
from benefitmart.workspace import materialize

_BLOCK = "_block"


def running_totals(
    df: DataFrame, by: Sequence[str], order: Column, measures: Sequence[str]
) -> DataFrame:
    """Add ``<measure>_before`` (sum of preceding rows in the group) and ``<measure>_overall`` (group total).

    ``order`` must be unique within a group. Rows are range-partitioned into similarly sized blocks, so a large
    group spans many blocks. Each block is summed independently, and the group-wide window processes only the
    block totals, at most one per shuffle partition.
    """
    # Range boundaries are sampled, so materialize to ensure both downstream reads see the same block IDs.
    blocks = materialize(
        df.repartitionByRange(*by, order).withColumn(_BLOCK, spark_partition_id())
    )
    block_key = [*by, _BLOCK]

    group_window = Window.partitionBy(*by)
    preceding_blocks = group_window.orderBy(_BLOCK).rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_rows = (
        Window.partitionBy(*block_key)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def sum_over(name: str, window) -> Column:
        return coalesce(F.sum(name).over(window), lit(0))

    block_totals = blocks.groupBy(*block_key).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    offsets = block_totals.select(
        *block_key,
        *(
            sum_over(name, preceding_blocks).alias(f"{name}_before")
            for name in measures
        ),
        *(sum_over(name, group_window).alias(f"{name}_overall") for name in measures),
    )
    return (
        lookup_join(blocks, offsets, block_key)
        .withColumns(
            {
                f"{name}_before": col(f"{name}_before") + sum_over(name, preceding_rows)
                for name in measures
            }
        )
        .drop(_BLOCK)
    )
