"""A dry run of the monthly load."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, map_from_arrays, try_element_at

from benefitmart.columns import BENEFICIARY_COUNT, MONTH
from benefitmart.errors import NoDeliveriesError
from benefitmart.operators.batches import (
    get_accepted_rows,
    build_batch,
    drop_other_months,
)
from benefitmart.operators.facts import preview, collect_valid_periods
from benefitmart.operators.headers import align_to_schema, normalize_header
from benefitmart.rules import DEFAULT_RULES, Rules
from benefitmart.sources.deliveries import inspect_deliveries, scan_deliveries
from benefitmart.sources.landing import select_files
from benefitmart.tables.catalog import scan_table
from benefitmart.tables.periods import find_partial_periods
from benefitmart.workspace import materialize


@dataclass(frozen=True)
class FileHeaders:
    """A file's column names and the layout inferred from them."""

    spelled: list[str]

    @property
    def normalised(self) -> list[str]:
        """The column names with case, accents and separators normalized."""
        return [normalize_header(header) for header in self.spelled]

    @property
    def layout(self) -> str:
        """``reduced`` if the file is already aggregated, else ``raw``."""
        return "reduced" if BENEFICIARY_COUNT in self.normalised else "raw"


@dataclass(frozen=True)
class LoadPreview:
    """The result of a dry-run load.

    Attributes:
        files: The selection status of each landing file, keyed by path relative to the root.
        headers: The headers of each selected file.
        batch: The rows to write, aligned to the table schema. ``stored_rows`` is the month's existing row count.
        replaced: Existing months that the batch would overwrite.
        added: Months in the batch that are not yet in the table.
        held_back: Delivered months excluded from the batch by ``Rules.min_month_share``.
    """

    files: Mapping[str, str]
    headers: Mapping[str, FileHeaders]
    batch: DataFrame
    replaced: list[int]
    added: list[int]
    held_back: list[int]

    @property
    def sample(self) -> DataFrame:
        """The batch's first five rows."""
        return preview(self.batch)


def preview_load(
    spark: SparkSession,
    root: str,
    table: str,
    *,
    periods: Collection[int] | None = None,
    rules: Rules = DEFAULT_RULES,
) -> LoadPreview:
    """Dry-run ``load_incremental`` with the same arguments, raising the same input file errors.

    Does not modify the landing directory or the table, and does not create the table if it is missing.
    """
    file_statuses, selected_files = select_files(spark, root, rules)
    if not selected_files:
        raise NoDeliveriesError(f"There are no fact files below {root}")
    file_metadata = inspect_deliveries(spark, [file.path for file in selected_files])
    headers = {
        file.file_path: FileHeaders(metadata.schema.names)
        for file, metadata in zip(selected_files, file_metadata, strict=True)
    }
    deliveries = scan_deliveries(spark, file_metadata)
    if periods is not None:
        deliveries = [drop_other_months(df, periods, rules) for df in deliveries]

    fact = materialize(get_accepted_rows(build_batch(deliveries, rules)))
    partial_periods = find_partial_periods(fact, table, rules.min_month_share)
    existing_counts = {
        period: 0
        for period in collect_valid_periods(fact)
        if period not in partial_periods
    }
    target_schema = fact.schema
    if spark.catalog.tableExists(table):
        existing_df = scan_table(spark, table, existing_counts)
        existing_counts |= dict(
            existing_df.groupBy(col(MONTH).cast("int")).count().collect()
        )
        target_schema = existing_df.schema
    count_map = map_from_arrays(
        lit(list(existing_counts)).cast("array<int>"),
        lit(list(existing_counts.values())).cast("array<long>"),
    )
    batch = fact.withColumn(
        "stored_rows", try_element_at(count_map, col(MONTH))
    ).dropna(subset="stored_rows")
    replaced, added = (
        [period for period, n in existing_counts.items() if bool(n) is exists]
        for exists in (True, False)
    )
    return LoadPreview(
        file_statuses,
        headers,
        align_to_schema(batch, target_schema),
        replaced,
        added,
        partial_periods,
    )
