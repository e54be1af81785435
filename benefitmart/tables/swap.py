"""Atomically replace partitions without disrupting concurrent readers.

Spark's built-in overwrite deletes a partition's folder before moving the new one in. A query starting in between
sees an empty month, and one already running fails on missing files. An *atomic* table treats files as immutable:
new rows are written to a new folder, then one catalog update per month points the partition at it. A query resolves
partition locations once, at planning time, so it sees either the old or the new version of each month in full.

A process deletes the versions it has both written and superseded once their retention period ends, so a long-running
stream retains an hour of versions by default. Versions from earlier runs are only listed, for manual cleanup.
"""

import time
from collections import defaultdict, deque
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from benefitmart import storage
from benefitmart.operators.headers import quoted
from benefitmart.tables.catalog import (
    COMPRESSION,
    VERSIONS_FOLDER,
    TableInfo,
    describe_table,
    list_partition_values,
    get_partition_locations,
    parse_partition_value,
    run_ddl,
)

# Retention period for superseded versions. Must exceed the duration of the longest query on the table.
RETENTION_SETTING = "spark.benefitmart.versionRetentionSeconds"
_DEFAULT_RETENTION = "3600"

# Partition folders written by this process, keyed by table location. Superseded ones record when they were replaced.
_active_locations: dict[str, dict[str | None, str]] = defaultdict(dict)
_superseded_locations: dict[str, deque[tuple[float, str]]] = defaultdict(deque)


def swap_partitions(df: DataFrame, info: TableInfo) -> None:
    """Write ``df`` as a new version and point the affected partitions at it."""
    spark = df.sparkSession
    version_path = new_version_path(info)
    df.write.option("compression", COMPRESSION).partitionBy(
        info.partition_column
    ).parquet(version_path)
    locations = {
        parse_partition_value(path): path
        for path in _list_version_partitions(spark, version_path)
    }
    set_partition_locations(spark, info, locations)
    _expire_own_versions(spark, info, locations)


def new_version_path(info: TableInfo) -> str:
    """Allocate an unused path under the table location that is hidden from the table's file listings."""
    return storage.allocate_managed_folder(
        storage.join(info.location, VERSIONS_FOLDER), "version"
    )


def set_partition_locations(
    spark: SparkSession, info: TableInfo, locations: Mapping[str | None, str]
) -> None:
    """Set the location of each partition, keyed by its string value. New partitions are added in one statement."""
    column = quoted(info.partition_column)
    existing_values = list_partition_values(spark, info.name)
    add_clauses, params = [], {}
    for index, (value, path) in enumerate(locations.items()):
        if value in existing_values:
            statement = (
                f"ALTER TABLE :table PARTITION ({column} = :value) SET LOCATION :folder"
            )
            run_ddl(spark, statement, info.name, value=value, folder=path)
        else:
            add_clauses.append(
                f"PARTITION ({column} = :value_{index}) LOCATION :folder_{index}"
            )
            params |= {f"value_{index}": value, f"folder_{index}": path}
    if add_clauses:
        run_ddl(
            spark,
            f"ALTER TABLE :table ADD {' '.join(add_clauses)}",
            info.name,
            **params,
        )


def list_superseded_folders(spark: SparkSession, table: str) -> list[str]:
    """List the partition folders that the catalog does not reference, oldest first.

    They are retained for in-flight queries. Delete them only after they have been superseded for longer than
    the longest query takes, and only while the table has no active writers.
    """
    info = describe_table(spark, table)
    versions_root = storage.join(info.location, VERSIONS_FOLDER)
    active_paths = get_partition_locations(
        spark, info, list_partition_values(spark, table)
    ).values()
    active_suffixes = {tuple(path.split("/")[-2:]) for path in active_paths}
    return [
        path
        for version in storage.list_child_names(spark, versions_root)
        for path in _list_version_partitions(
            spark, storage.join(versions_root, version)
        )
        if tuple(path.split("/")[-2:]) not in active_suffixes
    ]


def _expire_own_versions(
    spark: SparkSession, info: TableInfo, new_locations: Mapping[str | None, str]
) -> None:
    active, superseded, now = (
        _active_locations[info.location],
        _superseded_locations[info.location],
        time.monotonic(),
    )
    superseded.extend(
        (now, active[value]) for value in new_locations if value in active
    )
    active |= new_locations
    retention_seconds = float(spark.conf.get(RETENTION_SETTING, _DEFAULT_RETENTION))
    while superseded and now - superseded[0][0] >= retention_seconds:
        version_path, _, partition = superseded.popleft()[1].rpartition("/")
        if storage.exists(spark, version_path):
            storage.remove_managed_folder(spark, version_path, partition)
            if not _list_version_partitions(spark, version_path):
                storage.remove_managed_folder(spark, version_path)


def _list_version_partitions(spark: SparkSession, version_path: str) -> list[str]:
    return [
        storage.join(version_path, name)
        for name in storage.list_child_names(spark, version_path)
        if "=" in name
    ]
