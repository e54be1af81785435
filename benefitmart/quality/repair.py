"""Preview which rows local format repair would recover before enabling it for a load."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from benefitmart.columns import AMOUNT, MUNICIPALITY_CODE, FILE_ID, MONTH
from benefitmart.operators.local_formats import repair_payments
from benefitmart.operators.payments import flag_payments, is_invalid

_LABELS = {MONTH: "month", MUNICIPALITY_CODE: "code", AMOUNT: "amount"}


def repair_report(payments: DataFrame) -> DataFrame:
    """Report the original and repaired values of each file's invalid rows, and whether they become ``loadable``."""
    invalid_counts = (
        flag_payments(payments)
        .filter(is_invalid())
        .groupBy(
            FILE_ID,
            *(
                col(name).cast("string").alias(f"sent_{label}")
                for name, label in _LABELS.items()
            ),
        )
        .agg(count("*").alias("n_rows"))
    )
    repaired = repair_payments(
        invalid_counts.withColumns(
            {name: col(f"sent_{label}") for name, label in _LABELS.items()}
        )
    )
    return flag_payments(repaired).select(
        *invalid_counts.columns,
        *(col(name).alias(f"repaired_{label}") for name, label in _LABELS.items()),
        (~is_invalid()).alias("loadable"),
    )
