"""Read Parquet footer metadata, which takes a ranged read rather than a Spark job."""

from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from benefitmart import storage
from benefitmart.errors import UnreadableDeliveryError

READER_THREADS = 16

_MAGIC = b"PAR1"
# A Parquet file ends with the footer, followed by a trailer holding the footer length and the magic bytes.
_TRAILER_BYTES = 8
_FOOTER_PREFETCH_BYTES = 1 << 14


def read_footer(spark: SparkSession, path: str) -> pq.FileMetaData:
    """Read a Parquet file's schema, row counts and statistics from its footer.

    Raises:
        UnreadableDeliveryError: The file is empty, truncated or not Parquet.
    """
    tail = storage.read_bytes(spark, path, last=_FOOTER_PREFETCH_BYTES)
    required_bytes = (
        int.from_bytes(tail[-_TRAILER_BYTES : -len(_MAGIC)], "little") + _TRAILER_BYTES
    )
    if tail.endswith(_MAGIC) and required_bytes > len(tail):
        tail = storage.read_bytes(spark, path, last=required_bytes)
    try:
        return pq.read_metadata(pa.BufferReader(tail))
    except (pa.ArrowException, OSError) as error:
        raise UnreadableDeliveryError(
            f"{path} is empty, cut short or not Parquet; resend or remove it"
        ) from error


def read_footers(
    spark: SparkSession, paths: Iterable[str]
) -> Iterator[pq.FileMetaData]:
    """Run :func:`read_footer` on multiple files concurrently, yielding the footers in input order."""
    with ThreadPoolExecutor(READER_THREADS) as pool:
        yield from pool.map(partial(read_footer, spark), paths)


def value_range(footer: pq.FileMetaData, column: str) -> tuple:
    """Return a column's min and max from the row group statistics, or ``(None, None)`` if there are none.

    The column name is matched case-insensitively.
    """
    column_indices = [
        index
        for index, field in enumerate(footer.schema)
        if field.path.lower() == column.lower()
    ]
    row_groups = (footer.row_group(index) for index in range(footer.num_row_groups))
    column_stats = (
        row_group.column(index).statistics
        for row_group in row_groups
        for index in column_indices
    )
    bounds = [
        bound
        for stats in column_stats
        if stats and stats.has_min_max
        for bound in (stats.min, stats.max)
    ]
    return min(bounds, default=None), max(bounds, default=None)
