"""Pre-load data quality checks for landing files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    lower,
    posexplode,
    regexp_replace,
    trim,
    when,
)

from benefitmart.columns import (
    BENEFICIARY_ID,
    MUNICIPALITY_CODE,
    FILE_ID,
    FULL_NAME,
    BENEFICIARY_COUNT,
    MONTH,
    MUNICIPALITY_NAME,
    STATE,
    COLUMN_ALIASES,
    TAX_NUMBER,
)
from benefitmart.functions.months import period_from_name, to_period
from benefitmart.functions.names import to_ascii
from benefitmart.functions.numbers import safe_divide, sum_where
from benefitmart.operators.headers import SEPARATORS, resolve_aliases
from benefitmart.operators.payments import good_payments, union_all
from benefitmart.operators.slices import conform_reduced
from benefitmart.rules import DEFAULT_RULES, Rules
from benefitmart.sources.landing import HIDDEN, SELECTED, classify_files, rows_per_file
from benefitmart.workspace import aggregate_in_small_tasks

TEXT_COLUMNS = (
    STATE,
    MUNICIPALITY_CODE,
    MUNICIPALITY_NAME,
    TAX_NUMBER,
    BENEFICIARY_ID,
    FULL_NAME,
)

# Matches the leading and trailing ASCII characters that Python's str.strip removes.
_OUTER_WHITE_SPACE = r"\A[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"


def landing_report(
    manifest: DataFrame, contents: Sequence[DataFrame], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report each landing file's selection status or skip reason, the month in its name, and its row count."""
    classified_files = rows_per_file(classify_files(manifest, rules), contents)
    return classified_files.select(
        FILE_ID,
        "file_path",
        "verdict",
        period_from_name("file_path").alias("name_period"),
        "n_rows",
    )


def check_headers(manifest: DataFrame) -> DataFrame:
    """Return one row per ``header_names`` entry with its resolved name, a collision flag and the file's layout."""
    trimmed = regexp_replace(to_ascii("spelled"), _OUTER_WHITE_SPACE, "")
    headers = manifest.select(
        FILE_ID, posexplode("header_names").alias("position", "spelled")
    ).withColumn("normalized", regexp_replace(lower(trimmed), SEPARATORS, "_"))
    name = col("normalized")

    def has_header(header: str) -> Column:
        return bool_or(name.eqNullSafe(header)).over(Window.partitionBy(FILE_ID))

    resolved_aliases = [
        when((name == alias) & ~has_header(canonical), canonical)
        for alias, canonical in COLUMN_ALIASES.items()
    ]
    same_name_window = (
        Window.partitionBy(FILE_ID)
        .orderBy(name)
        .rangeBetween(Window.currentRow, Window.currentRow)
    )
    return headers.select(
        FILE_ID,
        (col("position") + 1).alias("ordinal"),
        "spelled",
        "normalized",
        coalesce(*resolved_aliases, name).alias("resolved"),
        (count(name).over(same_name_window) > 1).alias("collides"),
        when(has_header(BENEFICIARY_COUNT), "reduced").otherwise("raw").alias("layout"),
    )


def profile_extracts(
    payments: DataFrame, columns: Sequence[str] = TEXT_COLUMNS
) -> DataFrame:
    """Compute null, blank and distinct counts and maximum length per file and text column in a single scan.

    Pre-aggregating by value spreads a large file across all tasks and turns the distinct count into a plain count.
    The profile is computed eagerly and materialized in the shared directory.
    """
    return aggregate_in_small_tasks(payments, lambda df: _profile(df, columns))


def _profile(payments: DataFrame, columns: Sequence[str]) -> DataFrame:
    value = col("value")
    return (
        payments.unpivot(FILE_ID, list(columns), "column_name", "value")
        .groupBy(FILE_ID, "column_name", "value")
        .agg(count("*").alias("n"))
        .groupBy(FILE_ID, "column_name")
        .agg(
            F.sum("n").alias("n_rows"),
            sum_where(value.isNull(), "n").alias("n_null"),
            sum_where(trim(value) == "", "n").alias("n_blank"),
            count(value).alias("n_distinct"),
            F.max(length(value)).alias("max_length"),
        )
    )


def check_extract_periods(
    manifest: DataFrame, extracts: Sequence[DataFrame]
) -> DataFrame:
    """Compare row months with the month in the file name, since one mismatched row overwrites an entire month."""
    row_month = to_period(MONTH).alias("row_month")
    row_periods = union_all(
        [resolve_aliases(df).select(FILE_ID, row_month) for df in extracts]
    )
    filename_periods = manifest.select(
        FILE_ID, period_from_name("file_path").alias("name_period")
    )
    return (
        row_periods.groupBy(FILE_ID, "row_month")
        .agg(count("*").alias("n_rows"))
        .join(filename_periods, FILE_ID, "left")
        .select(
            FILE_ID,
            "row_month",
            "name_period",
            "n_rows",
            safe_divide(
                "n_rows", F.sum("n_rows").over(Window.partitionBy(FILE_ID))
            ).alias("share_of_file"),
            coalesce(col("row_month") == col("name_period"), lit(False)).alias(
                "agrees"
            ),
        )
    )


def find_conflicts(
    manifest: DataFrame,
    extracts: Sequence[DataFrame],
    slices: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Report whether each delivered month would be loaded from a ``single`` file or ``several``.

    A month is ``missed`` if all its files are raw extracts shadowed by a reduced file for another month.
    """
    valid_dfs = [
        *map(good_payments, extracts),
        conform_reduced(slices, FILE_ID, rules=rules),
    ]
    row_counts = (
        union_all([df.select(FILE_ID, MONTH) for df in valid_dfs])
        .groupBy(FILE_ID, MONTH)
        .count()
    )
    is_selected = col("verdict") == SELECTED
    is_hidden = col("verdict") == HIDDEN
    n_selected = col("selected_files")
    return (
        row_counts.join(
            classify_files(manifest, rules).filter(is_selected | is_hidden), FILE_ID
        )
        .groupBy(MONTH)
        .agg(
            count_if(is_selected).alias("selected_files"),
            count_if(is_hidden).alias("hidden_files"),
            sum_where(is_selected, "count").alias("selected_rows"),
            sum_where(is_hidden, "count").alias("hidden_rows"),
        )
        .withColumn(
            "status",
            when(n_selected == 0, "missed")
            .when(n_selected == 1, "single")
            .otherwise("several"),
        )
    )
