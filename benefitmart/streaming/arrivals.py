"""Resolve the source delivery and arrival time of incoming rows."""

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, timestamp_millis, xxhash64

from benefitmart import storage
from benefitmart.columns import FILE_ID
from benefitmart.operators.batches import SOURCE_FILE
from benefitmart.plans.replay import ARRIVAL_ORDER
from benefitmart.sources.deliveries import scan_parquet
from benefitmart.sources.landing import list_data_files
from benefitmart.streaming.feed import LookupLoader, path_below

# Matches a path up to its first *.parquet segment, so all part files of a dataset folder map to the same delivery.
_DELIVERY_PATH_PATTERN = r"(?is)\A.*?\.parquet(?=/|$)"


def read_arrivals(
    spark: SparkSession,
    folder: str,
    paths: Sequence[str],
    load_landing_files: LookupLoader | None,
) -> tuple[list[DataFrame], DataFrame]:
    """Read files under ``folder`` and return their rows, tagged with ``file_id``, and a log of each id's ``arrived_at``.

    Rows that already have a ``file_id`` use the landing log from ``load_landing_files``, if provided. Any other
    delivery gets a hash of its path as its id, and its earliest part file modification time as its arrival time.
    """
    deliveries = scan_parquet(spark, paths)
    logged_flags = [
        load_landing_files is not None and FILE_ID in df.columns for df in deliveries
    ]
    if all(logged_flags):
        return deliveries, load_landing_files().select(*ARRIVAL_ORDER)

    root = storage.qualify_path(spark, folder)
    delivery_names = sorted(
        {
            re.match(
                _DELIVERY_PATH_PATTERN,
                storage.qualify_path(spark, path).removeprefix(root),
            )[0]
            for path in paths
        }
    )
    arrival_times = [
        min(part.modified_ms for part in list_data_files(spark, root + name))
        for name in delivery_names
    ]
    arrival_log = spark.createDataFrame(
        pa.table({"name": delivery_names, "time": arrival_times})
    ).select(
        timestamp_millis("time").cast("timestamp_ntz").alias("arrived_at"),
        xxhash64("name").alias(FILE_ID),
    )
    path_hash = xxhash64(
        regexp_extract(
            path_below(spark, folder, col(SOURCE_FILE)), _DELIVERY_PATH_PATTERN, 0
        )
    )
    deliveries_with_id = [
        df if is_logged else df.withColumn(FILE_ID, path_hash)
        for df, is_logged in zip(deliveries, logged_flags)
    ]
    return deliveries_with_id, (
        arrival_log.unionByName(load_landing_files().select(*ARRIVAL_ORDER))
        if any(logged_flags)
        else arrival_log
    )
