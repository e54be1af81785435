"""Streaming jobs that deduplicate payments, maintain balances and monitor deliveries.

Each job writes to a log table, at a cost independent of the number of earlier batches, and has a matching function
for reading that table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    collect_set,
    count,
    inline,
    lit,
    max_by,
    size,
    trunc,
)
from pyspark.sql.streaming import StreamingQuery

from benefitmart.columns import (
    AMOUNT,
    BENEFICIARY_ID,
    MUNICIPALITY_CODE,
    FILE_ID,
    INSTALMENT_KEY,
    AMOUNT_MICROS,
    MONTH,
    REFERENCE_MONTH,
)
from benefitmart.functions.money import exact_sum, total_of, sum_micros
from benefitmart.functions.months import date_to_period, month_number
from benefitmart.functions.numbers import sum_where
from benefitmart.operators.batches import get_rejected_rows
from benefitmart.operators.facts import EXACT_SUM
from benefitmart.operators.joins import lookup_join
from benefitmart.operators.local_formats import repair_payments
from benefitmart.operators.payments import (
    nullify_invalid_rows,
    canonical_values,
    flag_payments,
    good_payments,
    has_id,
    filter_identified_payments,
    union_all,
    with_decimal_amount,
)
from benefitmart.plans.replay import with_arrival_time
from benefitmart.rules import DEFAULT_RULES, Rules
from benefitmart.streaming.arrivals import read_arrivals
from benefitmart.streaming.feed import Feed, LookupLoader
from benefitmart.tables.catalog import create_table_if_not_exists, scan_table
from benefitmart.tables.logs import BATCH, CompactedLog
from benefitmart.tables.writes import prepare_table_for_write, write_partitions

LATE_AFTER_MONTHS = 2

_BALANCE_COLUMNS = ("first_month", "last_month", "n_months", "n_payments", "total_paid")
_WEEKLY_COUNT_COLUMNS = ("n_rows", "n_bad", "n_late", "n_unknown_code")


def stream_deduplicated_payments(
    spark: SparkSession, source: Feed, table: str, rules: Rules = DEFAULT_RULES
) -> StreamingQuery:
    """Append valid instalments to ``table``, dropping duplicates no matter how late they arrive.

    Previously seen instalments are kept in the on-disk state store, so a batch costs one lookup per input row.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_partitions(batch_df.withColumn(BATCH, lit(batch_id)), table)

    schema = drop_repeats(source.payments(spark, rules)).schema.add(BATCH, "long")
    create_table_if_not_exists(spark, table, schema, partition_by=[MONTH, BATCH])
    prepare_table_for_write(spark, table, MONTH, BATCH)
    return source.follow_payments(
        spark, drop_repeats, append_batch, table, rules, also_needs=(REFERENCE_MONTH,)
    )


def drop_repeats(payments: DataFrame) -> DataFrame:
    """Deduplicate valid instalments. Rows without a beneficiary ID cannot be matched, so all of them are kept."""
    instalments = good_payments(payments).select(*INSTALMENT_KEY)
    return with_decimal_amount(
        instalments.filter(has_id())
        .dropDuplicates()
        .union(instalments.filter(~has_id()))
    )


def read_deduplicated_payments(spark: SparkSession, table: str) -> DataFrame:
    """Read the payments written by :func:`stream_deduplicated_payments`."""
    return scan_table(spark, table).select(
        MONTH, REFERENCE_MONTH, BENEFICIARY_ID, MUNICIPALITY_CODE, AMOUNT
    )


def stream_balances(
    spark: SparkSession, source: Feed, table: str, rules: Rules = DEFAULT_RULES
) -> StreamingQuery:
    """Maintain each beneficiary's payment months and totals in state, and log each batch's updates to ``table``.

    Partial aggregation combines the payments of a skewed beneficiary ID within each task before the shuffle.
    """
    balance_log = CompactedLog(spark, table, _get_latest_balances)
    balance_log.declare(_aggregate_balances(source.payments(spark, rules)))
    return source.follow_payments(
        spark, _aggregate_balances, balance_log.write, table, rules, "update"
    )


def read_current_balances(spark: SparkSession, table: str) -> DataFrame:
    """Read the latest record for each beneficiary from the log written by :func:`stream_balances`."""
    return CompactedLog(spark, table, _get_latest_balances).read()


def stream_delivery_monitor(
    spark: SparkSession,
    source: Feed,
    load_landing_files: LookupLoader | None,
    load_municipalities: LookupLoader,
    table: str,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Log each batch's :func:`compute_weekly_metrics` output to ``table``. Metrics are additive, so no state is needed.

    Each file is read with its own schema. See :func:`read_arrivals` for how arrival times are determined.
    """
    columns = [
        "week_start date",
        *(f"{name} bigint" for name in _WEEKLY_COUNT_COLUMNS),
        f"{EXACT_SUM} decimal(38,6)",
    ]
    empty_df = spark.range(0).select(
        inline(array().cast(f"array<struct<{', '.join(columns)}>>"))
    )
    metrics_log = CompactedLog(spark, table, _sum_weekly_metrics)
    metrics_log.declare(empty_df)

    def write_batch_metrics(paths: list[str], batch_id: int) -> None:
        metrics_dfs = [empty_df]
        if paths:
            deliveries, arrivals = read_arrivals(
                spark, source.folder, paths, load_landing_files
            )
            source.keep_bad_rows(get_rejected_rows(deliveries, rules), batch_id)
            for payments in (
                map(repair_payments, deliveries)
                if rules.repair_local_formats
                else deliveries
            ):
                metrics_dfs.append(
                    compute_weekly_metrics(payments, arrivals, load_municipalities())
                )
        metrics_log.write(union_all(metrics_dfs), batch_id)

    return source.follow_files(spark, write_batch_metrics, table, rules)


def compute_weekly_metrics(
    payments: DataFrame, landing_files: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Count total, invalid, late and unknown-code rows and sum unrounded amounts by file arrival week (from Monday).

    Payments are pre-aggregated by file, month and municipality before both lookup joins. Invalid rows get a null month.
    """
    aggregated_df = (
        nullify_invalid_rows(flag_payments(payments))
        .withColumns(canonical_values())
        .groupBy(FILE_ID, MONTH, MUNICIPALITY_CODE)
        .agg(count("*").alias("n"), exact_sum(AMOUNT_MICROS).alias(EXACT_SUM))
    )
    known_codes_df = municipalities.select(
        MUNICIPALITY_CODE, lit(True).alias("registered")
    )
    lag_months = month_number(date_to_period("arrived_at")) - month_number(MONTH)
    return (
        lookup_join(
            with_arrival_time(aggregated_df, landing_files),
            known_codes_df,
            [MUNICIPALITY_CODE],
        )
        .groupBy(trunc(col("arrived_at").cast("date"), "week").alias("week_start"))
        .agg(
            F.sum("n").alias("n_rows"),
            sum_where(col(MONTH).isNull(), "n").alias("n_bad"),
            sum_where(lag_months >= LATE_AFTER_MONTHS, "n").alias("n_late"),
            sum_where(
                col(MUNICIPALITY_CODE).isNotNull() & col("registered").isNull(), "n"
            ).alias("n_unknown_code"),
            F.sum(EXACT_SUM).alias(EXACT_SUM),
        )
    )


def read_weekly_report(spark: SparkSession, table: str) -> DataFrame:
    """Read one row per week from the log written by :func:`stream_delivery_monitor`."""
    grouped_by_week = (
        CompactedLog(spark, table, _sum_weekly_metrics)
        .read()
        .groupBy("week_start", *_WEEKLY_COUNT_COLUMNS)
    )
    return grouped_by_week.agg(total_of(EXACT_SUM).alias("total_paid"))


def _aggregate_balances(payments: DataFrame) -> DataFrame:
    months = collect_set(MONTH)
    return (
        filter_identified_payments(payments)
        .groupBy(BENEFICIARY_ID)
        .agg(
            array_min(months).alias("first_month"),
            array_max(months).alias("last_month"),
            size(months).alias("n_months"),
            count("*").alias("n_payments"),
            sum_micros(AMOUNT_MICROS).alias("total_paid"),
        )
    )


def _get_latest_balances(logged: DataFrame) -> DataFrame:
    return logged.groupBy(BENEFICIARY_ID).agg(
        *(max_by(name, BATCH).alias(name) for name in _BALANCE_COLUMNS)
    )


def _sum_weekly_metrics(logged: DataFrame) -> DataFrame:
    return logged.groupBy("week_start").agg(
        *(F.sum(name).alias(name) for name in (*_WEEKLY_COUNT_COLUMNS, EXACT_SUM))
    )
