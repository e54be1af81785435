"""Create and configure the Spark session used by benefitmart jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# In a partitioned write, a task falls back to sorting only once this many files are open. By default it always sorts.
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# Each open Parquet file buffers one row group.
OPEN_FILES = 32
_ROW_GROUP_BYTES = 8 << 20

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # One id or municipality can hold a third of the rows, so splitting skewed partitions is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Per (session, config key): the original value, stored under None, followed by the value of each active override.
_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_CONFIG_LOCK = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``.

    The library works in any session; its results do not depend on these settings.
    """
    builder = SparkSession.builder.appName("benefitmart").config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings within a ``with`` block. Blocks in different threads may exit in any order."""
    token = object()
    try:
        with _CONFIG_LOCK:
            for key, value in settings.items():
                _overrides.setdefault((spark, key), {None: spark.conf.get(key, None)})[
                    token
                ] = value
            for key, value in settings.items():
                spark.conf.set(key, value)
        yield
    finally:
        with _CONFIG_LOCK:
            for key in settings:
                _release_override(spark, key, token)


def unsorted_writer(df: DataFrame, partition_column: str) -> DataFrameWriter:
    """Return a Parquet writer that partitions by a low-cardinality column without sorting the rows first."""
    return enable_unsorted_writes(df).write.partitionBy(partition_column)


def enable_unsorted_writes(df: DataFrame) -> DataFrame:
    """Return ``df`` with concurrent output writers enabled, so partitioned writes to a folder or table skip the sort.

    By default Spark buffers and sorts all rows of a task first. The result is bound to a separate session, because
    changing this setting on the shared session could fail a write running in another thread.
    """
    spark = df.sparkSession
    view_name = f"rows_{uuid4().hex}"
    writer_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - writer_session.conf.getAll.items():
        writer_session.conf.set(key, value)
    writer_session.conf.set(OPEN_FILES_SETTING, OPEN_FILES)
    writer_session.conf.set("parquet.block.size", _ROW_GROUP_BYTES)
    df.createGlobalTempView(view_name)
    try:
        return writer_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _release_override(spark: SparkSession, key: str, token: object) -> None:
    del _overrides[spark, key][token]
    *earlier_values, value = _overrides[spark, key].values()
    if not earlier_values:
        del _overrides[spark, key]
    if value is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, value)
