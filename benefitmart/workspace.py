"""Store intermediate results in the cluster's shared folder so that they survive executor loss.

Temporary data is removed when its job ends. Data backing a returned DataFrame is retained, like a checkpoint,
in one folder per Spark application, unless the job runs within :func:`cleaned_up`.
"""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from benefitmart import storage
from benefitmart.errors import BenefitMartError
from benefitmart.session import configured

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SCRATCH_SETTING = "spark.benefitmart.scratchFolder"
# Compressed size. Rows can take up to 20x as much memory in a hash table.
_SMALL_TASK_BYTES = 16 << 20
_TASK_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder in ``spark.checkpoint.dir``. Only a local session may go without that setting."""
    sc = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise BenefitMartError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="benefitmart-"))
        root = sc.getCheckpointDir()
    return storage.join(root, _get_app_namespace(spark))


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder for output that backs a returned DataFrame."""
    return storage.join(_get_scratch_folder(spark), storage.unique_name(label))


def new_scratch_table_name(spark: SparkSession, label: str) -> str:
    """Return a unique table name in this application's scratch database, created in the shared folder if needed."""
    database = _get_scratch_folder(spark).rpartition("/")[2]
    folder = storage.qualify_path(
        spark, storage.join(_get_scratch_folder(spark), "tables")
    )
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :folder",
        {"name": database, "folder": folder},
    )
    return f"{database}.{storage.unique_name(label)}"


def temporary_folder(spark: SparkSession, label: str) -> AbstractContextManager[str]:
    """Provide a unique path in the shared folder that is removed when the ``with`` block exits."""
    return storage.temporary_folder(spark, get_shared_folder(spark), label)


def materialize(
    rows: DataFrame, parent: str | None = None, reader: SparkSession | None = None
) -> DataFrame:
    """Compute ``rows`` once, write them to Parquet under ``parent`` or the shared folder, and read them back.

    Like ``checkpoint()``, this truncates the lineage. Parquet also gives downstream steps column pruning and accurate
    size statistics for planning broadcast joins. The result is bound to the ``reader`` session, if given.
    """
    spark = reader or rows.sparkSession
    folder = storage.join(
        parent or _get_scratch_folder(spark), storage.unique_name("rows")
    )
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(storage.escape_glob(folder))


def aggregate_in_small_tasks(
    rows: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run and :func:`materialize` a high-cardinality aggregation, where each task holds all its input in memory.

    Input splits are kept small and shuffle partitions scale with them, so more input means more tasks, not larger ones.
    Map-side partial aggregation still applies, which prevents skew from hot keys.
    """
    spark = rows.sparkSession
    sizes = {
        key: str(min(_parse_byte_size(spark.conf.get(key)), _SMALL_TASK_BYTES))
        for key in _TASK_SIZE_SETTINGS
    }
    with configured(spark, sizes):
        n_partitions = int(
            spark.conf.get(_PARTITIONS_SETTING, None)
            or spark.conf.get("spark.sql.shuffle.partitions")
        )
        # A DataFrame caches its physical plan, so derive a new one to pick up the split size.
        n_splits = rows.select("*").rdd.getNumPartitions()
        with configured(
            spark, {_PARTITIONS_SETTING: str(max(n_partitions, 2 * n_splits))}
        ):
            return materialize(aggregate(rows))


@contextmanager
def staged(rows: DataFrame, reader: SparkSession | None = None) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files when the ``with`` block exits."""
    with temporary_folder(rows.sparkSession, "staged") as folder:
        yield materialize(rows, folder, reader)


@contextmanager
def cleaned_up(spark: SparkSession) -> Iterator[None]:
    """Remove the block's intermediate results and scratch tables on exit. Consume results inside the block."""
    with temporary_folder(spark, "scratch") as folder, configured(
        spark, {_SCRATCH_SETTING: folder}
    ):
        try:
            yield
        finally:
            spark.sql(
                "DROP DATABASE IF EXISTS IDENTIFIER(:name) CASCADE",
                {"name": folder.rpartition("/")[2]},
            )


def _parse_byte_size(size: str) -> int:
    number, unit = re.match(r"\s*([0-9]+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def _get_scratch_folder(spark: SparkSession) -> str:
    return spark.conf.get(_SCRATCH_SETTING, None) or get_shared_folder(spark)


def _get_app_namespace(spark: SparkSession) -> str:
    return re.sub(r"\W", "_", f"benefitmart_{spark.sparkContext.applicationId}")
