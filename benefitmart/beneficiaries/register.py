"""A merge-on-read table of the current record per beneficiary, with upserts from corrected deliveries.

The table is stored as a log. An upsert appends records without rewriting existing files, so its cost scales with
the corrections rather than the table. Each ID's current record is resolved on read and during compaction, which
runs on every sixteenth upsert.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from benefitmart.columns import (
    BENEFICIARY_ID,
    MUNICIPALITY_CODE,
    FILE_ID,
    FULL_NAME,
    MONTH,
)
from benefitmart.errors import TableError
from benefitmart.operators.payments import filter_identified_payments
from benefitmart.tables.logs import BATCH, CompactedLog

# Column order matters: it is the sort order used to select each ID's latest payment.
RECORD_COLUMNS = (MONTH, FILE_ID, MUNICIPALITY_CODE, FULL_NAME)


def get_latest_records(payments: DataFrame) -> DataFrame:
    """Return the record columns of each ID's latest valid payment, preserving nulls."""
    latest = (
        filter_identified_payments(payments)
        .groupBy(BENEFICIARY_ID)
        .agg(F.max(struct(*RECORD_COLUMNS)).alias("record"))
    )
    return latest.select(BENEFICIARY_ID, "record.*")


def build_register(payments: DataFrame, table: str) -> None:
    """Create the register table. Each record's ``outcome`` is ``kept`` until an upsert updates it.

    Raises:
        TableError: The table already exists.
    """
    if payments.sparkSession.catalog.tableExists(table):
        raise TableError(f"The table {table} already exists")
    records = get_latest_records(payments).withColumn("outcome", lit("kept"))
    register = CompactedLog(payments.sparkSession, table, _resolve_current_records)
    register.declare(records)
    register.write(records, 0)


def merge_into_register(corrections: DataFrame, table: str) -> None:
    """Upsert corrections by beneficiary ID. An existing record with a later month takes precedence."""
    register = CompactedLog(corrections.sparkSession, table, _resolve_current_records)
    register.write(
        get_latest_records(corrections).withColumn("outcome", lit("inserted")),
        register.next_number(),
    )


def read_register(spark: SparkSession, table: str) -> DataFrame:
    """Return the current record for each beneficiary."""
    return CompactedLog(spark, table, _resolve_current_records).read()


def _resolve_current_records(logged: DataFrame) -> DataFrame:
    latest_record = F.max(
        struct(MONTH, BATCH, FILE_ID, MUNICIPALITY_CODE, FULL_NAME, "outcome")
    )
    records = logged.groupBy(BENEFICIARY_ID).agg(
        latest_record.alias("winner"), F.min(BATCH).alias("first")
    )
    outcome = when(col(BATCH) > col("first"), "updated").otherwise(col("outcome"))
    return records.select("*", "winner.*").select(
        BENEFICIARY_ID, *RECORD_COLUMNS, outcome.alias("outcome")
    )
