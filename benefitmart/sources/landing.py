"""List a landing folder and select the input files for a job.

A *manifest* is a DataFrame with one row per landed file and a ``file_path`` relative to the root. Rules match
only this relative path, so the name of the root never causes a file to be excluded.
"""

import logging
import re
from collections import Counter
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import filterfalse

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count, count_if, desc, lit, substr, when

from benefitmart import storage
from benefitmart.columns import FILE_ID
from benefitmart.errors import NoDeliveriesError
from benefitmart.functions.months import period_from_name
from benefitmart.operators.payments import union_all
from benefitmart.rules import DEFAULT_RULES, Rules
from benefitmart.storage import FileEntry

log = logging.getLogger(__name__)

SELECTED = "selected"
HIDDEN = "hidden"
EXCLUDED = "excluded"
NOT_PARQUET = "not_parquet"

# Entries that are not delivered data: this library's internal files, uncommitted writes, success markers and checksums.
_INTERNAL_FILE_PATTERN = re.compile(
    r"_quarantine|_writing_.*|\..*\.source|_temporary|\.spark-staging.*|_SUCCESS|\..*\.crc"
)
_MANIFEST_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "n_bytes": pa.int64(),
        "arrived_at": pa.timestamp("ms", "UTC"),
        "path": pa.string(),
    }
)
_LISTING_THREADS = 16


def list_landing(
    spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES, recursive: bool = True
) -> DataFrame:
    """Build a folder's manifest: ``file_path``, absolute ``path``, ``name_period``, ``n_bytes`` and ``arrived_at``.

    Unlike Spark's file listing, this includes empty files and names that start with ``_`` or ``.``. A folder named
    ``*.parquet`` is treated as a single file, regardless of its part file names. A folder excluded by the rules is
    also listed as a single entry and is not traversed.

    Raises:
        NoDeliveriesError: The folder does not exist.
    """
    if not (storage.exists(spark, root) and storage.is_folder(spark, root)):
        raise NoDeliveriesError(f"The folder {root} does not exist")
    prefix = storage.join(storage.qualify_path(spark, root), "")

    def should_traverse(entry: FileEntry) -> bool:
        is_excluded = any(
            token.lower() in entry.name.lower() for token in rules.excluded_tokens
        )
        return (
            recursive
            and entry.is_folder
            and not (is_excluded or _is_named_parquet(entry))
        )

    def build_manifest_record(entry: FileEntry) -> dict:
        is_dataset = entry.is_folder and _is_named_parquet(entry)
        size, mtime = (
            get_delivery_version(spark, entry.path)
            if is_dataset
            else (entry.n_bytes, entry.modified_ms)
        )
        return {
            "file_path": entry.path.removeprefix(prefix),
            "n_bytes": size,
            "arrived_at": mtime,
            "path": entry.path,
        }

    records, folders = [], [prefix]
    with ThreadPoolExecutor(_LISTING_THREADS) as pool:
        while folders:
            entries = [
                entry
                for listing in pool.map(
                    partial(_list_delivered_entries, spark), folders
                )
                for entry in listing
            ]
            records += pool.map(
                build_manifest_record, filterfalse(should_traverse, entries)
            )
            folders = [entry.path for entry in entries if should_traverse(entry)]
    manifest = spark.createDataFrame(pa.Table.from_pylist(records, _MANIFEST_SCHEMA))
    return manifest.withColumn("name_period", period_from_name("file_path"))


def list_data_files(spark: SparkSession, path: str) -> list[FileEntry]:
    """List a delivery's data files: the file itself, or the part files found recursively in a dataset folder."""
    if not storage.is_folder(spark, path):
        return storage.list_entries(spark, path)
    part_files = []
    for entry in _list_delivered_entries(spark, path):
        if entry.is_folder:
            part_files += list_data_files(spark, entry.path)
        elif _is_named_parquet(entry) or not entry.name.startswith(("_", ".")):
            part_files.append(entry)
    return part_files


def get_delivery_version(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return a delivery's total size in bytes and its latest modification time in milliseconds.

    At least one of the two changes when the delivery is resent.
    """
    part_files = list_data_files(spark, path)
    return sum(part.n_bytes for part in part_files), max(
        (part.modified_ms for part in part_files), default=0
    )


def select_files(
    spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES
) -> tuple[dict[str, str], list[Row]]:
    """Return each landing entry's ``verdict``, keyed by relative path, and the selected manifest rows."""
    files = sorted(classify_files(list_landing(spark, root, rules), rules).collect())
    log.info("Entries of %s: %s", root, dict(Counter(file.verdict for file in files)))
    return {file.file_path: file.verdict for file in files}, [
        file for file in files if file.verdict == SELECTED
    ]


def filter_to_folder(manifest: DataFrame, folder: str) -> DataFrame:
    """Filter a manifest to one subfolder and make ``file_path`` relative to it."""
    prefix = storage.join(folder, "")
    folder_manifest = manifest.filter(col("file_path").startswith(prefix))
    return folder_manifest.withColumn(
        "file_path", substr("file_path", lit(len(prefix) + 1))
    )


def classify_files(manifest: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add a ``verdict`` column that classifies each file.

    Values are ``excluded`` (matches an excluded token), ``not_parquet``, ``hidden`` (a reduced file takes
    precedence) and ``selected``.
    """
    has_reduced_files = _any_reduced(filter_fact_files(manifest, rules), rules)
    return manifest.withColumn(
        "verdict",
        when(_is_excluded(rules), EXCLUDED)
        .when(~_is_parquet(), NOT_PARQUET)
        .when(has_reduced_files & ~_is_reduced(rules), HIDDEN)
        .otherwise(SELECTED),
    )


def filter_fact_files(manifest: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep the Parquet files that are not dimensions, backups or logs. Matching is case-insensitive."""
    return manifest.filter(_is_parquet() & ~_is_excluded(rules))


def discover_fact_files(
    spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List a folder recursively and apply :func:`filter_fact_files` to its manifest."""
    return filter_fact_files(list_landing(spark, root, rules), rules)


def prefer_reduced_files(
    candidates: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Keep only the reduced files if there are any.

    A single reduced file takes precedence over all raw files, including those of other months.
    """
    return candidates.filter(_is_reduced(rules) | ~_any_reduced(candidates, rules))


def filter_monthly_extracts(
    manifest: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Keep the top-level files whose names end with the monthly extract suffix. Matching is case-sensitive."""
    return manifest.filter(
        ~col("file_path").contains("/")
        & col("file_path").endswith(rules.extract_suffix)
    )


def get_latest_extract(manifest: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the manifest row of the latest monthly extract, or an empty DataFrame if there is none.

    The files from :func:`filter_monthly_extracts` are ordered by name, which starts with the month.
    """
    return filter_monthly_extracts(manifest, rules).orderBy(desc("file_path")).limit(1)


def rows_per_file(manifest: DataFrame, dfs: Sequence[DataFrame]) -> DataFrame:
    """Add an ``n_rows`` column to a manifest, counting the rows in ``dfs`` for each file id."""
    row_counts = (
        union_all([df.select(FILE_ID) for df in dfs])
        .groupBy(FILE_ID)
        .agg(count("*").alias("n_rows"))
    )
    return manifest.join(row_counts, FILE_ID, "left").fillna({"n_rows": 0})


def path_contains_any(path: Column, tokens: Sequence[str]) -> Column:
    """Check whether a path contains any of the tokens, matched literally and case-insensitively."""
    return (
        path.rlike("(?iu)" + "|".join(map(re.escape, tokens))) if tokens else lit(False)
    )


def _list_delivered_entries(spark: SparkSession, folder: str) -> list[FileEntry]:
    return [
        entry
        for entry in storage.list_entries(spark, folder)
        if not _INTERNAL_FILE_PATTERN.fullmatch(entry.name)
    ]


def _is_named_parquet(entry: FileEntry) -> bool:
    return entry.name.lower().endswith(".parquet")


def _is_parquet() -> Column:
    return col("file_path").rlike(r"(?i)\.parquet\z")


def _is_excluded(rules: Rules) -> Column:
    return path_contains_any(col("file_path"), rules.excluded_tokens)


def _is_reduced(rules: Rules) -> Column:
    return path_contains_any(col("file_path"), [rules.reduced_marker])


def _any_reduced(candidates: DataFrame, rules: Rules) -> Column:
    return candidates.agg(count_if(_is_reduced(rules)) > 0).scalar()
