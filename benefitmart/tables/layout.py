"""Compact and Z-order a table's files without changing its data.

A marker file in the table directory stores a digest of the file count and total size of each clustered month.
Maintenance skips months whose digest still matches without opening their files, so its cost scales with the changed
data rather than the table's history. Losing the marker only causes one redundant rewrite.
"""

import hashlib
import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from itertools import accumulate
from math import ceil
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, coalesce, col, element_at, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from benefitmart import storage
from benefitmart.columns import MUNICIPALITY_CODE, GENDER, MONTH
from benefitmart.operators.headers import quoted
from benefitmart.sources.footers import read_footers, value_range
from benefitmart.tables.catalog import (
    TableInfo,
    list_partition_values,
    get_partition_locations,
    parse_partition_value,
    scan_table,
)
from benefitmart.tables.recovery import safety_copy
from benefitmart.tables.writes import prepare_table_for_write, overwrite_partitions
from benefitmart.tables.zorder import Z_POSITION, Z_VALUE, uniform_draw, with_z_value

log = logging.getLogger(__name__)

# The months to process. A None element selects the null partition; None instead of a collection selects all months.
Periods = Collection[int | None] | None

_CLUSTERING_MARKER = "_clustered"


@dataclass(frozen=True)
class Layout:
    """File layout within each monthly partition. The month is the partition column, so it needs no clustering.

    Attributes:
        keys: Z-order columns. Gender comes first because its two values provide only one bit to split on.
        rows_per_file: Target rows per file; the default is about 100 MB of fact rows.
        min_files: Minimum files per clustered month, so that filters on either key can skip files even in small months.
    """

    keys: tuple[str, ...] = (GENDER, MUNICIPALITY_CODE)
    rows_per_file: int = 8_000_000
    min_files: int = 4

    def files_for(self, n_rows: int) -> int:
        """Return the minimum number of files needed for a partition of ``n_rows`` rows."""
        return ceil(n_rows / self.rows_per_file)


DEFAULT_LAYOUT = Layout()


@dataclass(frozen=True)
class CompactionReport:
    """The rewritten months, with before and after file counts for all inspected months."""

    periods: list[int | None]
    files_before: int
    files_after: int


@dataclass(frozen=True)
class ClusteringReport:
    """The rewritten months, with before and after :func:`read_file_stats` output for all inspected months."""

    periods: list[int | None]
    ranges_before: DataFrame
    ranges_after: DataFrame


def compact_table(
    spark: SparkSession,
    table: str,
    periods: Periods = None,
    layout: Layout = DEFAULT_LAYOUT,
) -> CompactionReport:
    """Compact months that have more files than their row count requires. Idempotent."""
    info = prepare_table_for_write(spark, table, MONTH)
    partition_sizes = _get_partition_sizes(spark, info, periods)
    multi_file_periods = [
        period
        for period in _find_unclustered_periods(spark, info, partition_sizes, layout)
        if partition_sizes[period][0] > 1
    ]
    min_file_counts = {
        period: layout.files_for(n_rows)
        for period, n_rows in _count_rows_by_period(
            spark, table, multi_file_periods
        ).items()
    }
    target_file_counts = {
        period: n_files
        for period, n_files in min_file_counts.items()
        if n_files < partition_sizes[period][0]
    }
    if target_file_counts:
        with safety_copy(scan_table(spark, table, target_file_counts), info) as df:
            overwrite_partitions(
                _repartition_by_position(df, target_file_counts, uniform_draw()), info
            )
    files_before, files_after = (
        sum(n for n, _ in sizes.values())
        for sizes in (partition_sizes, _get_partition_sizes(spark, info, periods))
    )
    log.info("Compacted %s from %d to %d files", table, files_before, files_after)
    return CompactionReport(list(target_file_counts), files_before, files_after)


def zorder_table(
    spark: SparkSession,
    table: str,
    periods: Periods = None,
    layout: Layout = DEFAULT_LAYOUT,
) -> ClusteringReport:
    """Run :func:`optimize_table` and report each file's key ranges before and after."""
    stats_before = read_file_stats(spark, table, periods, layout)
    rewritten_periods = optimize_table(spark, table, periods, layout)
    return ClusteringReport(
        rewritten_periods, stats_before, read_file_stats(spark, table, periods, layout)
    )


def optimize_table(
    spark: SparkSession,
    table: str,
    periods: Periods = None,
    layout: Layout = DEFAULT_LAYOUT,
) -> list[int | None]:
    """Compact and Z-order unclustered months in a single rewrite. Returns the rewritten months."""
    info = prepare_table_for_write(spark, table, MONTH)
    unclustered_row_counts = _count_rows_by_period(
        spark,
        table,
        _find_unclustered_periods(
            spark, info, _get_partition_sizes(spark, info, periods), layout
        ),
    )
    if unclustered_row_counts:
        with safety_copy(scan_table(spark, table, unclustered_row_counts), info) as df:
            write_clustered(df, info, unclustered_row_counts, layout)
    log.info("Clustered %d months of %s", len(unclustered_row_counts), table)
    return list(unclustered_row_counts)


def read_file_stats(
    spark: SparkSession,
    table: str,
    periods: Periods = None,
    layout: Layout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Return one row per file with its month, row count and the min/max key values used for data skipping.

    Statistics come from the Parquet footers; no rows are scanned.
    """
    df = scan_table(spark, table, periods)
    paths = sorted(map(unquote, df.inputFiles()))
    paths = [
        path
        for path in paths
        if periods is None
        or _parse_period(parse_partition_value(path.split("/")[-2])) in periods
    ]
    columns = {MONTH: "bigint", "file_name": "string", "n_rows": "bigint"}
    columns |= {
        f"{bound}_{key}": dtype
        for key, dtype in df.select(*layout.keys).dtypes
        for bound in ("min", "max")
    }
    file_stats = []
    for path, footer in zip(paths, read_footers(spark, paths), strict=True):
        *_, partition_dir, file_name = path.split("/")
        bounds = [bound for key in layout.keys for bound in value_range(footer, key)]
        file_stats.append(
            dict(
                zip(
                    columns,
                    [
                        _parse_period(parse_partition_value(partition_dir)),
                        file_name,
                        footer.num_rows,
                        *bounds,
                    ],
                )
            )
        )
    schema = StructType.fromDDL(
        ", ".join(f"{quoted(name)} {dtype}" for name, dtype in columns.items())
    )
    return spark.createDataFrame(
        pa.Table.from_pylist(file_stats, to_arrow_schema(schema)), schema
    )


def write_clustered(
    df: DataFrame, info: TableInfo, row_counts: Mapping[int | None, int], layout: Layout
) -> None:
    """Overwrite months with the materialized ``df`` in Z-order. ``row_counts`` maps each month to its row count."""
    file_counts = {
        period: max(layout.files_for(n_rows), min(layout.min_files, n_rows))
        for period, n_rows in row_counts.items()
    }
    repartitioned_df = _repartition_by_position(
        with_z_value(df, layout.keys, sum(row_counts.values())),
        file_counts,
        col(Z_POSITION),
    )
    sorted_df = repartitioned_df.sortWithinPartitions(MONTH, Z_VALUE, *layout.keys)
    overwrite_partitions(sorted_df.select(*map(quoted, df.columns)), info)
    _mark_clustered(df.sparkSession, info, row_counts, layout)


def _get_partition_sizes(
    spark: SparkSession, info: TableInfo, periods: Periods
) -> dict[int | None, tuple[int, int]]:
    """Return the file count and total bytes of each monthly partition."""
    partition_values = [
        value
        for value in list_partition_values(spark, info.name)
        if periods is None or _parse_period(value) in periods
    ]
    locations = get_partition_locations(spark, info, partition_values)
    return {
        _parse_period(value): storage.get_content_summary(spark, location)
        for value, location in locations.items()
    }


def _parse_period(value: str | None) -> int | None:
    return None if value is None else int(value)


def _mark_clustered(
    spark: SparkSession, info: TableInfo, periods: Periods, layout: Layout
) -> None:
    digests = _read_clustering_marker(spark, info)
    for period, size in _get_partition_sizes(spark, info, periods).items():
        digests[str(period)] = _compute_clustering_digest(size, layout)
    text = "".join(f"{period} {digest}\n" for period, digest in sorted(digests.items()))
    storage.write_bytes(
        spark, storage.join(info.location, _CLUSTERING_MARKER), text.encode()
    )


def _read_clustering_marker(spark: SparkSession, info: TableInfo) -> dict[str, str]:
    path = storage.join(info.location, _CLUSTERING_MARKER)
    tokens = (
        storage.read_bytes(spark, path).decode().split()
        if storage.exists(spark, path)
        else []
    )
    return dict(zip(tokens[::2], tokens[1::2], strict=False))


def _compute_clustering_digest(partition_size: tuple[int, int], layout: Layout) -> str:
    return hashlib.blake2b(
        repr((partition_size, layout)).encode(), digest_size=8
    ).hexdigest()


def _find_unclustered_periods(
    spark: SparkSession,
    info: TableInfo,
    partition_sizes: Mapping[int | None, tuple[int, int]],
    layout: Layout,
) -> list[int | None]:
    digests = _read_clustering_marker(spark, info)
    return [
        period
        for period, size in partition_sizes.items()
        if digests.get(str(period)) != _compute_clustering_digest(size, layout)
    ]


def _count_rows_by_period(
    spark: SparkSession, table: str, periods: list[int | None]
) -> dict[int | None, int]:
    if not periods:
        return {}
    return dict(
        scan_table(spark, table, periods)
        .groupBy(col(MONTH).cast("bigint"))
        .count()
        .collect()
    )


def _repartition_by_position(
    df: DataFrame, file_counts: Mapping[int | None, int], position: Column
) -> DataFrame:
    """Repartition each month into one Spark partition per target file, assigning rows by a ``position`` from 0 to 1."""
    period_keys = lit([str(period) for period in file_counts])
    row_period_key = coalesce(col(MONTH).cast("bigint").cast("string"), lit(str(None)))
    period_index = array_position(period_keys, row_period_key).cast("int")
    partition_offset = element_at(
        lit([0, *accumulate(file_counts.values())]), period_index
    )
    partition_id = partition_offset + (
        position * element_at(lit(list(file_counts.values())), period_index)
    ).cast("int")
    return (
        df.withColumn("_task", partition_id)
        .repartitionById(sum(file_counts.values()), "_task")
        .drop("_task")
    )
