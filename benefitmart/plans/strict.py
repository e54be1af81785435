"""All-or-nothing loads, for tables where a stale month is preferable to an incomplete one."""

import logging
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from benefitmart.columns import FILE_ID, MONTH, TOTAL_PAID
from benefitmart.functions.money import total_of
from benefitmart.functions.numbers import sum_where
from benefitmart.operators.batches import get_accepted_rows, build_batch
from benefitmart.operators.payments import is_invalid
from benefitmart.rules import DEFAULT_RULES, Rules
from benefitmart.tables.catalog import create_table_if_not_exists, scan_table
from benefitmart.tables.periods import replace_periods_from_materialized
from benefitmart.workspace import staged

log = logging.getLogger(__name__)

_REJECTION_REASONS = {
    "bad_month": "an invalid month",
    "bad_code": "a malformed code",
    "bad_amount": "a malformed amount",
}


@dataclass(frozen=True)
class LoadOutcome:
    """The load result for one delivery, with table-wide totals immediately after it was processed."""

    file_id: int
    status: str
    n_rows: int
    n_bad: int
    table_rows: int
    table_total: Decimal
    reason: str | None


def load_all_or_nothing(
    deliveries: DataFrame, table: str, rules: Rules = DEFAULT_RULES
) -> list[LoadOutcome]:
    """Load files in ascending ``file_id`` order, rejecting an entire file if any of its rows is invalid.

    All files are validated and aggregated in one pass before the first write. The per-file loop then reads
    only the staged aggregate and the months it has just overwritten.
    """
    spark = deliveries.sparkSession
    outcomes = []
    with staged(build_batch([deliveries], rules, by=[FILE_ID])) as batch:
        fact = get_accepted_rows(batch)
        create_table_if_not_exists(spark, table, fact.drop(FILE_ID).schema)
        stats_by_month = _collect_month_sizes(scan_table(spark, table))
        for file_stats in sorted(_count_errors_by_file(batch).collect()):
            reason = "; ".join(
                f"{file_stats[flag]} rows have {description}"
                for flag, description in _REJECTION_REASONS.items()
                if file_stats[flag]
            )
            if reason:
                log.warning("Refused file %s: %s", file_stats.file_id, reason)
            else:
                replaced_periods = replace_periods_from_materialized(
                    fact.filter(col(FILE_ID) == file_stats.file_id).drop(FILE_ID), table
                )
                stats_by_month |= _collect_month_sizes(
                    scan_table(spark, table, replaced_periods)
                )
            outcomes.append(
                LoadOutcome(
                    file_id=file_stats.file_id,
                    status="refused" if reason else "loaded",
                    n_rows=file_stats.n_rows,
                    n_bad=file_stats.n_bad,
                    table_rows=sum(stats.n_rows for stats in stats_by_month.values()),
                    table_total=sum(
                        (stats.total for stats in stats_by_month.values()), Decimal(0)
                    ),
                    reason=reason or None,
                )
            )
    return outcomes


def _count_errors_by_file(batch: DataFrame) -> DataFrame:
    error_conditions = {
        "n_bad": is_invalid(),
        **{flag: col(flag) for flag in _REJECTION_REASONS},
    }
    return batch.groupBy(FILE_ID).agg(
        F.sum("n_rows").alias("n_rows"),
        *(
            sum_where(condition, "n_rows").alias(name)
            for name, condition in error_conditions.items()
        ),
    )


def _collect_month_sizes(fact: DataFrame) -> dict[int | None, Row]:
    monthly_stats = fact.groupBy(MONTH).agg(
        count("*").alias("n_rows"), total_of(TOTAL_PAID).alias("total")
    )
    return {row[0]: row for row in monthly_stats.collect()}
