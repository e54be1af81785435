"""Apply deliveries in bulk, keeping the latest arrival per month or per merge key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from benefitmart.columns import MUNICIPALITY_CODE, FACT_COLUMNS, FILE_ID, GENDER, MONTH
from benefitmart.operators.facts import aggregate_monthly
from benefitmart.operators.joins import filter_max_per_group, lookup_join
from benefitmart.operators.payments import union_extracts
from benefitmart.operators.slices import conform_reduced
from benefitmart.rules import DEFAULT_RULES, Rules
from benefitmart.tables.merge import upsert_rows
from benefitmart.tables.periods import replace_periods
from benefitmart.workspace import staged

ARRIVAL_ORDER = ("arrived_at", FILE_ID)
MERGE_KEY = (MONTH, MUNICIPALITY_CODE, GENDER)


def with_arrival_time(df: DataFrame, landing_files: DataFrame) -> DataFrame:
    """Add the source file's ``arrived_at`` to each row, dropping rows whose file is not in ``landing_files``."""
    return lookup_join(df, landing_files.select(*ARRIVAL_ORDER), [FILE_ID], "inner")


def replay_deliveries(
    extracts: Sequence[DataFrame],
    landing_files: DataFrame,
    table: str,
    rules: Rules = DEFAULT_RULES,
) -> list[int]:
    """Write the table as if all raw deliveries were loaded in arrival order, and return the months written.

    Each month comes from the latest file with a valid row for it, recorded in ``file_id``. To avoid one load
    per file, all payments are aggregated in one pass and the latest files are selected from the aggregates.
    """
    with staged(
        aggregate_monthly(union_extracts(extracts), rules, by=[FILE_ID])
    ) as fact_by_file:
        latest_df = filter_max_per_group(
            with_arrival_time(fact_by_file, landing_files), [MONTH], ARRIVAL_ORDER
        )
        return replace_periods(latest_df.select(*FACT_COLUMNS, FILE_ID), table)


def upsert_slices(
    slices: DataFrame,
    landing_files: DataFrame,
    table: str,
    rules: Rules = DEFAULT_RULES,
) -> list[int]:
    """Upsert slices by month, municipality and gender, so a partial slice preserves the month's other rows.

    Each key comes from the latest file that contains it, recorded in ``file_id``. Returns the months rewritten.
    """
    incoming_df = with_arrival_time(
        conform_reduced(slices, FILE_ID, rules=rules), landing_files
    )
    latest_df = filter_max_per_group(incoming_df, MERGE_KEY, ARRIVAL_ORDER)
    return sorted(
        upsert_rows(latest_df.select(*FACT_COLUMNS, FILE_ID), table, MERGE_KEY)
    )
