"""Backup and crash recovery for in-place rewrites of non-atomic tables.

Spark's overwrite deletes a partition's folder before moving the new one in. If the job fails in between, an ingested
month can be reloaded from its source, but one being compacted or merged would be lost. Its rows are therefore first
backed up under the table location, where the next writer finds them. Atomic swaps delete nothing and need no backup.
"""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from benefitmart import storage
from benefitmart.tables.catalog import BACKUP_PREFIX, TableInfo

log = logging.getLogger(__name__)

# Marker files. A backup is pending from when it is fully written until its rows are committed to the table.
_PENDING = "_PENDING"
_FINISHED = "_FINISHED"


@contextmanager
def safety_copy(rows: DataFrame, info: TableInfo) -> Iterator[DataFrame]:
    """Back up and yield the full new contents of the partitions. The backup is retained if the block fails."""
    if info.atomic:
        yield rows
        return
    spark = rows.sparkSession
    with storage.temporary_folder(
        spark, info.location, BACKUP_PREFIX, keep_with=_PENDING
    ) as backup_path:
        rows.write.parquet(backup_path)
        storage.write_bytes(spark, storage.join(backup_path, _PENDING), b"")
        yield spark.read.schema(rows.schema).parquet(storage.escape_glob(backup_path))
        _mark_finished(spark, backup_path)


def recover_interrupted_rewrite(
    spark: SparkSession, info: TableInfo, overwrite: Callable[[DataFrame], None]
) -> None:
    """Replay each pending :func:`safety_copy` through ``overwrite`` once. Backups are left for manual cleanup."""
    pattern = storage.join(
        storage.escape_glob(info.location), f"{BACKUP_PREFIX}_*", _PENDING
    )
    for marker in storage.glob_paths(spark, pattern):
        backup_path = marker.rpartition("/")[0]
        overwrite(spark.read.parquet(storage.escape_glob(backup_path)))
        _mark_finished(spark, backup_path)
        log.warning(
            "Finished a stopped rewrite of %s; %s is no longer needed",
            info.name,
            backup_path,
        )


def _mark_finished(spark: SparkSession, backup_path: str) -> None:
    storage.move(
        spark, storage.join(backup_path, _PENDING), storage.join(backup_path, _FINISHED)
    )
