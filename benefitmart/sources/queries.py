"""Queries that apply the input file selection rules to the landing log in a datasets folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from benefitmart import sql
from benefitmart.columns import FILE_ID
from benefitmart.functions.months import period_from_name
from benefitmart.sources.datasets import EXTRACTS_FOLDER, Datasets
from benefitmart.sources.landing import (
    filter_to_folder,
    filter_fact_files,
    get_latest_extract,
    prefer_reduced_files,
    rows_per_file,
)

_SIZES_SQL = """
    SELECT file_id, file_path, name_period, count(content.file_id) AS n_rows
    FROM {files} LEFT JOIN (SELECT file_id FROM raw_rows UNION ALL SELECT file_id FROM reduced_slices) AS content
        USING (file_id)
    GROUP BY ALL
"""


def _sizes(manifest: DataFrame, datasets: Datasets) -> DataFrame:
    files_with_period = manifest.select(
        FILE_ID, "file_path", period_from_name("file_path").alias("name_period")
    )
    return rows_per_file(files_with_period, datasets.deliveries())


def landed_fact_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed Parquet files that are not dimensions, backups or logs, with their row counts."""
    datasets = Datasets(spark, data_dir)
    return _sizes(filter_fact_files(datasets.landing_files()), datasets)


LANDED_FACT_FILES_SQL = sql.build_statement(_SIZES_SQL.format(files="candidates"))


def files_to_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact files that a load would read: only the reduced files, if there are any."""
    datasets = Datasets(spark, data_dir)
    return _sizes(
        prefer_reduced_files(filter_fact_files(datasets.landing_files())), datasets
    )


FILES_TO_LOAD_SQL = sql.build_statement(_SIZES_SQL.format(files="selected"))


def newest_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows of the latest monthly extract, determined by file name."""
    datasets = Datasets(spark, data_dir)
    latest_extract = get_latest_extract(
        filter_to_folder(datasets.landing_files(), EXTRACTS_FOLDER)
    )
    return datasets.payments().filter(
        col(FILE_ID) == latest_extract.select(FILE_ID).scalar()
    )


NEWEST_EXTRACT_SQL = sql.build_statement(
    "SELECT * FROM benefit_payments SEMI JOIN newest_extract USING (file_id)"
)


def volume_by_named_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the landed files and rows per month, using the month parsed from each file name."""
    datasets = Datasets(spark, data_dir)
    row_counts = _sizes(datasets.landing_files(), datasets)
    return row_counts.groupBy("name_period").agg(
        count("*").alias("n_files"), F.sum("n_rows").alias("n_rows")
    )


VOLUME_BY_NAMED_PERIOD_SQL = sql.build_statement(f"""
    SELECT name_period, count(*) AS n_files, sum(n_rows)::BIGINT AS n_rows
    FROM ({_SIZES_SQL.format(files="files")}) GROUP BY name_period
""")
