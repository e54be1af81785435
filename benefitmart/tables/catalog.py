"""Create, inspect and read catalog tables that support overwriting individual partitions."""

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from benefitmart import storage
from benefitmart.columns import FACT_COLUMNS, FACT_SCHEMA, MONTH
from benefitmart.errors import TableError
from benefitmart.operators.facts import filter_periods
from benefitmart.operators.headers import quoted

COMPRESSION = "zstd"
VERSIONS_FOLDER = "_versions"
BACKUP_PREFIX = "_rewrite"

_ATOMIC_PROPERTY = "benefitmart.atomic"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# A corrupt file must not break schema inference for the load that replaces it. Spark can skip corrupt files, but on
# a local file system only if Hadoop's checksum verification does not fail the read first.
_IGNORE_CORRUPT_FILES_OPTIONS = {
    "ignoreCorruptFiles": "true",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


@dataclass(frozen=True)
class TableInfo:
    """Catalog metadata for a table.

    Attributes:
        dynamic: Whether an overwrite replaces only the partitions present in the incoming data.
        atomic: Whether partitions are replaced by updating their catalog location; see :mod:`benefitmart.tables.swap`.
    """

    name: str
    location: str
    partition_columns: tuple[str, ...]
    external: bool
    dynamic: bool
    atomic: bool

    @property
    def partition_column(self) -> str:
        """The table's only partition column."""
        if len(self.partition_columns) != 1:
            raise TableError(
                f"{self.name} must have exactly one partition column; copy it with create_table"
            )
        return self.partition_columns[0]

    def check_replaceable(self, *expected_columns: str) -> None:
        """Raise :class:`TableError` if overwriting one partition, or ``expected_columns`` value, would delete other rows."""
        if not self.partition_columns:
            raise TableError(f"{self.name} is not partitioned; convert it first")
        if expected_columns and expected_columns != tuple(
            map(str.lower, self.partition_columns)
        ):
            raise TableError(
                f"{self.name} is partitioned by {list(self.partition_columns)}, not by {list(expected_columns)}"
            )
        if not self.dynamic:
            raise TableError(
                f"{self.name} lacks the option partitionOverwriteMode=dynamic; convert it first"
            )


def run_ddl(spark: SparkSession, statement: str, table: str, **params) -> DataFrame:
    """Run a SQL statement, binding ``:table`` to the table identifier and other named parameters to ``params``."""
    return spark.sql(
        statement.replace(":table", "IDENTIFIER(:table)"), {"table": table, **params}
    )


def build_columns_ddl(fields: Iterable[StructField]) -> str:
    """Build DDL column definitions, with every column nullable."""
    return ", ".join(
        f"{quoted(field.name)} {field.dataType.simpleString()}" for field in fields
    )


def get_fact_schema() -> StructType:
    """Return the schema for a new fact table."""
    return StructType.fromDDL(
        ", ".join(f"{name} {dtype}" for name, dtype in FACT_SCHEMA.items())
    )


def parse_partition_value(partition_dir: str) -> str | None:
    """Parse the value from a ``column=value`` partition directory name."""
    value = unquote(partition_dir.rpartition("=")[2])
    return None if value == _NULL_PARTITION else value


def list_partition_values(spark: SparkSession, table: str) -> set[str | None]:
    """Return the values registered in the catalog for a table's last partition column, as strings."""
    return {
        parse_partition_value(name)
        for (name,) in run_ddl(spark, "SHOW PARTITIONS :table", table).collect()
    }


def get_partition_locations(
    spark: SparkSession, info: TableInfo, values: Iterable[str | None]
) -> dict[str | None, str]:
    """Map each partition value to its storage location. The partitions must already exist."""
    column = info.partition_column

    def get_location(value: str | None) -> str:
        catalog_value = _NULL_PARTITION if value is None else value
        if not info.atomic:
            return storage.join(info.location, f"{column}={catalog_value}")
        statement = f"DESCRIBE TABLE EXTENDED :table PARTITION ({quoted(column)} = :value) AS JSON"
        return json.loads(
            run_ddl(spark, statement, info.name, value=catalog_value).collect()[0][0]
        )["location"]

    return {value: get_location(value) for value in values}


def has_metastore(spark: SparkSession) -> bool:
    """Return whether the session uses a persistent catalog."""
    return spark.conf.get("spark.sql.catalogImplementation") != "in-memory"


def create_fact_table_if_not_exists(
    spark: SparkSession, table: str, schema: StructType
) -> None:
    """Call :func:`create_table_if_not_exists` for a load. With a metastore, the table is safe to read during writes."""
    create_table_if_not_exists(spark, table, schema, atomic=has_metastore(spark))


def create_table_if_not_exists(
    spark: SparkSession,
    table: str,
    schema: StructType,
    *,
    partition_by: Sequence[str] = (MONTH,),
    location: str | None = None,
    atomic: bool = False,
) -> None:
    """Create an empty table if it does not exist. Passing ``location`` creates an external table.

    The partition overwrite mode is stored as a table option. Spark ignores it as an ``insertInto`` option, and a
    session setting would rely on every future writer configuring it correctly.
    """
    if spark.catalog.tableExists(table):
        return
    if location:
        storage.make_folder(spark, location)
    run_ddl(
        spark,
        f"""
        CREATE TABLE :table ({build_columns_ddl(schema)})
        USING parquet OPTIONS (partitionOverwriteMode 'dynamic', compression '{COMPRESSION}')
        PARTITIONED BY ({", ".join(map(quoted, partition_by))}) {"LOCATION :folder" if location else ""}
        TBLPROPERTIES ('{_ATOMIC_PROPERTY}' = '{str(atomic).lower()}')
        """,
        table,
        folder=location and storage.qualify_path(spark, location),
    )


def register_table(
    spark: SparkSession, table: str, location: str, *, create: bool = False
) -> None:
    """Register a fact table directory under a table name, for catalogs that do not persist across sessions.

    With ``create``, a directory that is missing or has no data is registered as an empty fact table.

    Raises:
        TableError: The table already exists at another location, or the directory is not partitioned by month.
    """
    if spark.catalog.tableExists(table):
        if (
            existing_location := describe_table(spark, table).location
        ) != storage.qualify_path(spark, location):
            raise TableError(f"The table {table} already exists in {existing_location}")
        return
    child_names = storage.list_child_names(spark, location)
    if VERSIONS_FOLDER in child_names:
        raise TableError(
            f"{location} holds an atomic table; only its own catalog knows the current versions"
        )
    visible_names = [name for name in child_names if not name.startswith(("_", "."))]
    if visible_names and all(
        name.lower().startswith(f"{MONTH}=") for name in visible_names
    ):
        existing_df = spark.read.options(
            mergeSchema=True, **_IGNORE_CORRUPT_FILES_OPTIONS
        ).parquet(storage.escape_glob(location))
        create_table_if_not_exists(spark, table, existing_df.schema, location=location)
        spark.catalog.recoverPartitions(table)
    elif not visible_names and (
        create or any(name.startswith(BACKUP_PREFIX) for name in child_names)
    ):
        create_table_if_not_exists(spark, table, get_fact_schema(), location=location)
    else:
        raise TableError(
            f"{location} does not hold a table that is partitioned by {MONTH}"
        )


def describe_table(spark: SparkSession, table: str) -> TableInfo:
    """Return a table's catalog metadata, or raise :class:`TableError` if it does not exist."""
    _require_table(spark, table)
    metadata = json.loads(
        run_ddl(spark, "DESCRIBE TABLE EXTENDED :table AS JSON", table).collect()[0][0]
    )
    options = {
        key.lower(): value.lower()
        for key, value in metadata.get("storage_properties", {}).items()
    }
    return TableInfo(
        name=table,
        location=metadata.get("location", ""),
        partition_columns=tuple(metadata.get("partition_columns", ())),
        external=metadata["type"] == "EXTERNAL",
        dynamic=options.get("partitionoverwritemode") == "dynamic",
        atomic=metadata.get("table_properties", {}).get(_ATOMIC_PROPERTY) == "true",
    )


def scan_table(
    spark: SparkSession, table: str, periods: Iterable[int | None] | None = None
) -> DataFrame:
    """Refresh and read a table, optionally filtering its first partition column to ``periods``.

    Raises:
        TableError: The table does not exist.
    """
    _require_table(spark, table)
    spark.catalog.refreshTable(table)
    if periods is None:
        return spark.table(table)
    column, *_ = describe_table(spark, table).partition_columns or (MONTH,)
    return filter_periods(spark.table(table), periods, column)


def read_fact(spark: SparkSession, table: str, *extra_columns: str) -> DataFrame:
    """Read a fact table in canonical column order, since the catalog lists the month column last."""
    return scan_table(spark, table).select(*FACT_COLUMNS, *extra_columns)


def _require_table(spark: SparkSession, table: str) -> None:
    if not spark.catalog.tableExists(table):
        raise TableError(f"The table {table} does not exist")
