"""Streaming jobs that incrementally update the fact table from incoming payments or slices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct
from pyspark.sql.streaming import StreamingQuery

from benefitmart.columns import FACT_GRAIN, FILE_ID, MONTH
from benefitmart.errors import HeaderError
from benefitmart.operators.batches import SOURCE_FILE, is_reduced, get_rejected_rows
from benefitmart.operators.facts import aggregate_monthly, collect_valid_periods
from benefitmart.operators.joins import lookup_join
from benefitmart.operators.payments import project_raw, union_all
from benefitmart.operators.slices import conform_reduced
from benefitmart.plans.replay import ARRIVAL_ORDER, with_arrival_time
from benefitmart.rules import DEFAULT_RULES, Rules
from benefitmart.streaming.arrivals import read_arrivals
from benefitmart.streaming.feed import Feed, LookupLoader
from benefitmart.tables.catalog import (
    create_table_if_not_exists,
    get_fact_schema,
    scan_table,
)
from benefitmart.tables.merge import upsert_materialized_rows
from benefitmart.tables.writes import (
    evolve_table_schema,
    align_to_table_schema,
    prepare_table_for_write,
    rewrite_partitions,
)
from benefitmart.workspace import materialize, temporary_folder

SOURCE_PART_COLUMN = "source_part"


def stream_monthly_fact(
    spark: SparkSession, source: Feed, table: str, rules: Rules = DEFAULT_RULES
) -> StreamingQuery:
    """Start a stream that maintains ``table`` as the monthly aggregate of all payments received so far.

    The state holds one count and one unrounded sum per fact row, so micro-batch boundaries never affect rounding.
    Each micro-batch upserts the rows it changed. If the table does not exist, it is created as an atomic table.
    """

    def aggregate_payments(payments: DataFrame) -> DataFrame:
        return aggregate_monthly(project_raw(payments), rules)

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        upsert_materialized_rows(batch_df, table, FACT_GRAIN)

    create_table_if_not_exists(spark, table, get_fact_schema(), atomic=True)
    return source.follow_payments(
        spark, aggregate_payments, upsert_batch, table, rules, "update"
    )


def stream_replace_months(
    spark: SparkSession,
    source: Feed,
    load_landing_files: LookupLoader | None,
    table: str,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Start a stream in which each slice overwrites its months, except those already loaded from a newer slice.

    Each slice is read with its own schema; see :func:`read_arrivals` for how its arrival time is determined.
    The table records each row's delivery id, arrival time and part file. This is the only state the job needs,
    so the result does not depend on file processing order. A raw extract among the slices fails the job.
    """
    schema = (
        get_fact_schema()
        .add(FILE_ID, "long")
        .add(SOURCE_PART_COLUMN, "string")
        .add("arrived_at", "timestamp_ntz")
    )
    create_table_if_not_exists(spark, table, schema, atomic=True)
    evolve_table_schema(spark, table, schema)

    def process_batch(paths: list[str], batch_id: int) -> None:
        if not paths:
            return
        deliveries, arrival_log = read_arrivals(
            spark, source.folder, paths, load_landing_files
        )
        if raw_extracts := [df for df in deliveries if not is_reduced(df)]:
            raise HeaderError(
                f"{raw_extracts[0].inputFiles()[0]} is a raw extract, not a slice"
            )
        source.keep_bad_rows(get_rejected_rows(deliveries, rules), batch_id)
        slices = union_all(
            [
                conform_reduced(df, FILE_ID, SOURCE_FILE, rules=rules)
                for df in deliveries
            ]
        )
        replace_unless_newer(
            with_arrival_time(slices, arrival_log).withColumnRenamed(
                SOURCE_FILE, SOURCE_PART_COLUMN
            ),
            table,
        )

    return source.follow_files(spark, process_batch, table, rules)


def replace_unless_newer(batch_df: DataFrame, table: str) -> None:
    """Overwrite each month partition with its latest delivery in ``batch_df``, unless the table holds a newer one.

    A multi-part delivery can span micro-batches, so its stored part files are retained unless they are redelivered.
    """
    spark = batch_df.sparkSession
    table_info = prepare_table_for_write(spark, table, MONTH)
    join_keys = [MONTH, *ARRIVAL_ORDER]

    def get_latest_delivery_per_month(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy(MONTH).agg(F.max(struct(*ARRIVAL_ORDER)).alias(alias))

    with temporary_folder(spark, "slices") as staging_folder:
        incoming_df = materialize(
            align_to_table_schema(batch_df, table), staging_folder
        )
        existing_df = scan_table(
            spark, table, collect_valid_periods(incoming_df)
        ).filter(col(FILE_ID).isNotNull())
        latest_deliveries = (
            get_latest_delivery_per_month(incoming_df, "new")
            .join(get_latest_delivery_per_month(existing_df, "stored"), MONTH, "left")
            .filter(col("stored").isNull() | (col("new") >= col("stored")))
            .select(MONTH, "new.*")
        )
        unmatched_df = lookup_join(
            existing_df,
            incoming_df.select(SOURCE_PART_COLUMN).distinct(),
            [SOURCE_PART_COLUMN],
            "left_anti",
        )
        # Safe to broadcast: latest_deliveries has at most one row per month.
        replacement_df = lookup_join(
            incoming_df.unionByName(unmatched_df),
            broadcast(latest_deliveries),
            join_keys,
            "left_semi",
        )
        rewrite_partitions(replacement_df, table_info)
