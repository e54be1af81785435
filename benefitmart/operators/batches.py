"""Transform deliveries of any layout into fact rows and separate out the invalid rows.

A *batch* holds the fact rows plus invalid row counts per source file and error type. Building it takes one scan and one
shuffle of partial aggregates, regardless of how many rows are invalid. The invalid rows themselves are read afterwards,
without a shuffle, and only from the files that contain them.
"""

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, struct, to_json, when

from benefitmart.columns import (
    AMOUNT,
    BENEFICIARY_ID,
    MUNICIPALITY_CODE,
    MUNICIPALITY_CODE_ALIAS,
    FACT_COLUMNS,
    FULL_NAME,
    GENDER,
    BENEFICIARY_COUNT,
    MONTH,
    TOTAL_PAID,
    MUNICIPALITY_NAME,
    STATE,
)
from benefitmart.functions.months import in_periods, is_period
from benefitmart.operators.facts import finalize_fact, group_payments
from benefitmart.operators.headers import (
    normalize_headers,
    quoted,
    require_columns,
    resolve_aliases,
)
from benefitmart.operators.local_formats import repair_payments, repaired_values
from benefitmart.operators.payments import (
    ERROR_FLAGS,
    nullify_invalid_rows,
    canonical_values,
    flag_payments,
    is_invalid,
    union_all,
)
from benefitmart.operators.slices import fact_values, flag_slices
from benefitmart.rules import DEFAULT_RULES, Rules

# Readers store each row's source file path in this column, so that quarantined rows can be traced to their file.
SOURCE_FILE = "_source_file"

RAW_HEADERS = (
    MONTH,
    STATE,
    MUNICIPALITY_NAME,
    MUNICIPALITY_CODE,
    FULL_NAME,
    BENEFICIARY_ID,
    AMOUNT,
)
REDUCED_HEADERS = (
    MONTH,
    STATE,
    MUNICIPALITY_NAME,
    MUNICIPALITY_CODE,
    GENDER,
    BENEFICIARY_COUNT,
    TOTAL_PAID,
)

_DIAGNOSTIC_COLUMNS = (SOURCE_FILE, *ERROR_FLAGS)


def is_reduced(delivery: DataFrame) -> bool:
    """Return whether a delivery with normalised headers is pre-aggregated."""
    return BENEFICIARY_COUNT in delivery.columns


def canonicalize_headers(delivery: DataFrame) -> DataFrame:
    """Normalise a delivery's headers and resolve column aliases.

    Raises:
        HeaderError: Headers collide, or a column required by the delivery's layout is missing.
    """
    delivery = resolve_aliases(normalize_headers(delivery))
    require_columns(delivery, REDUCED_HEADERS if is_reduced(delivery) else RAW_HEADERS)
    return delivery


def build_batch(
    deliveries: Iterable[DataFrame],
    rules: Rules = DEFAULT_RULES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Build a batch by aggregating raw deliveries together and passing pre-aggregated ones through row by row.

    The ``by`` columns are preserved and act as additional grouping keys.
    """
    deliveries = [canonicalize_headers(delivery) for delivery in deliveries]
    batches = [
        _build_reduced_batch(delivery, rules, by)
        for delivery in deliveries
        if is_reduced(delivery)
    ]
    if raw_deliveries := [
        delivery for delivery in deliveries if not is_reduced(delivery)
    ]:
        batches.append(_build_raw_batch(raw_deliveries, rules, by))
    return union_all(batches)


def get_accepted_rows(batch: DataFrame) -> DataFrame:
    """Return the valid fact rows of a batch, without the diagnostic columns."""
    return batch.filter(~is_invalid()).drop(*_DIAGNOSTIC_COLUMNS, "n_rows")


def get_rejected_rows(
    deliveries: Iterable[DataFrame],
    rules: Rules = DEFAULT_RULES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return each invalid row with its source file, error flags and original values as JSON."""

    def get_invalid_rows(delivery: DataFrame) -> DataFrame:
        original_values = struct(
            *(
                quoted(name)
                for name in delivery.columns
                if name not in (SOURCE_FILE, *by)
            )
        )
        invalid = _repair_and_flag(
            delivery.withColumn("_sent", original_values), rules
        ).filter(is_invalid())
        original_json = to_json("_sent", {"ignoreNullFields": "false"})
        return invalid.select(
            *by,
            _source_file_column(delivery).alias("source_file"),
            original_json.alias("original"),
            *ERROR_FLAGS,
        )

    return union_all(
        [get_invalid_rows(canonicalize_headers(delivery)) for delivery in deliveries]
    )


def drop_other_months(
    delivery: DataFrame, periods: Collection[int], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Drop rows outside ``periods``. Rows with an unparseable month are kept so that validation rejects them."""
    month = col(MONTH)
    if rules.repair_local_formats and not is_reduced(delivery):
        month = repaired_values(delivery).get(MONTH, month)
    return delivery.filter(
        ~is_period(month) | in_periods(month.try_cast("int"), periods)
    )


def _repair_and_flag(delivery: DataFrame, rules: Rules) -> DataFrame:
    if is_reduced(delivery):
        return flag_slices(delivery)
    return flag_payments(
        repair_payments(delivery) if rules.repair_local_formats else delivery
    )


def _build_raw_batch(
    deliveries: list[DataFrame], rules: Rules, by: Sequence[str]
) -> DataFrame:
    keys = [*by, *_DIAGNOSTIC_COLUMNS]
    values = [value.alias(name) for name, value in canonical_values().items()]
    flagged = [nullify_invalid_rows(_with_diagnostics(df, rules)) for df in deliveries]
    payments = union_all([df.select(*keys, *values) for df in flagged])
    groups = group_payments(payments, count("*").alias("n_rows"), by=keys)
    return finalize_fact(groups, rules, keep=[*keys, "n_rows"])


def _build_reduced_batch(
    delivery: DataFrame, rules: Rules, by: Sequence[str]
) -> DataFrame:
    typed_columns = [
        name
        for name in delivery.columns
        if name in (*FACT_COLUMNS, MUNICIPALITY_CODE_ALIAS)
    ]
    flagged = nullify_invalid_rows(_with_diagnostics(delivery, rules), typed_columns)
    values = [value.alias(name) for name, value in fact_values(flagged, rules).items()]
    return flagged.select(
        *by, *_DIAGNOSTIC_COLUMNS, lit(1).cast("bigint").alias("n_rows"), *values
    )


def _with_diagnostics(delivery: DataFrame, rules: Rules) -> DataFrame:
    """Add error flags and keep the source file only on invalid rows, so that valid rows aggregate across files."""
    return _repair_and_flag(delivery, rules).withColumn(
        SOURCE_FILE, when(is_invalid(), _source_file_column(delivery))
    )


def _source_file_column(delivery: DataFrame) -> Column:
    return (
        col(SOURCE_FILE)
        if SOURCE_FILE in delivery.columns
        else lit(None).cast("string")
    )
