"""Changelog tables that store numbered batches and are compacted periodically.

A regular batch is written without reading existing data or touching other batches' files. Every :data:`SLOTS`-th batch
is instead compacted with all earlier batches into a snapshot, and later batches reuse their partitions. A log thus has
at most :data:`SLOTS` partitions, and readers see one snapshot plus the few batches written since.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from benefitmart.tables.catalog import create_table_if_not_exists, scan_table
from benefitmart.tables.writes import (
    prepare_table_for_write,
    rewrite_partitions,
    write_partitions,
)

BATCH = "batch"
SLOTS = 16

_SLOT = "slot"


@dataclass(frozen=True)
class CompactedLog:
    """A changelog stored in ``table``. ``fold`` compacts rows tagged with :data:`BATCH` back to the untagged schema."""

    spark: SparkSession
    table: str
    fold: Callable[[DataFrame], DataFrame]

    def declare(self, template_df: DataFrame) -> None:
        """Create the log table from the schema of ``template_df`` if it does not exist."""
        create_table_if_not_exists(
            self.spark,
            self.table,
            _add_batch_columns(template_df, 0).schema,
            partition_by=[_SLOT],
            atomic=True,
        )

    def write(self, rows: DataFrame, number: int) -> None:
        """Write a batch to the log. Retrying the latest batch is idempotent."""
        info = prepare_table_for_write(self.spark, self.table, _SLOT)
        if number % SLOTS or not number:
            write_partitions(_add_batch_columns(rows, number), self.table)
        elif self._snapshot_number() < number:
            rewrite_partitions(
                _add_batch_columns(
                    self.fold(
                        self._live().unionByName(_add_batch_columns(rows, number))
                    ),
                    number,
                ),
                info,
            )

    def read(self) -> DataFrame:
        """Return the compacted result of all batches."""
        return self.fold(self._live())

    def next_number(self) -> int:
        """Return the batch ID that follows the latest non-empty batch."""
        snapshot_batch_id = self._snapshot_number()
        changes_df = scan_table(self.spark, self.table).filter(col(_SLOT) > 0)
        return max(snapshot_batch_id, changes_df.agg(F.max(BATCH)).first()[0] or 0) + 1

    def _live(self) -> DataFrame:
        return scan_table(self.spark, self.table).filter(
            col(BATCH) >= zeroifnull(self._snapshot().scalar())
        )

    def _snapshot_number(self) -> int:
        row = self._snapshot().first()
        return row[0] if row else 0

    def _snapshot(self) -> DataFrame:
        """Return one row with the batch ID shared by all snapshot rows, or no rows if the snapshot is empty."""
        return (
            scan_table(self.spark, self.table)
            .filter(col(_SLOT) == 0)
            .select(BATCH)
            .limit(1)
        )


def _add_batch_columns(rows: DataFrame, number: int) -> DataFrame:
    return rows.withColumns(
        {BATCH: lit(number).cast("bigint"), _SLOT: lit(number % SLOTS)}
    )
