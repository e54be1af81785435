"""Repair payments that fail validation only because of locale-specific spreadsheet formatting.

Only unambiguous values are normalized; ambiguous ones such as ``"1,234"`` and ``"2606"`` remain invalid. Jobs
apply these repairs only when ``Rules.repair_local_formats`` is enabled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import regexp_replace, translate, when

from benefitmart.columns import AMOUNT, MUNICIPALITY_CODE, MONTH
from benefitmart.operators.headers import resolve_aliases


def repair_payments(payments: DataFrame) -> DataFrame:
    """Normalize locale-formatted month, code and amount strings. Valid values are unchanged."""
    payments = resolve_aliases(payments)
    return payments.withColumns(repaired_values(payments))


def repaired_values(payments: DataFrame) -> dict[str, Column]:
    """Return repair expressions for string-typed month, code and amount columns. Expects canonical column names."""
    normalizers = {
        MONTH: _normalize_month,
        MUNICIPALITY_CODE: _normalize_code,
        AMOUNT: _normalize_amount,
    }
    dtypes = dict(payments.dtypes)
    return {
        name: normalize(name)
        for name, normalize in normalizers.items()
        if dtypes[name] == "string"
    }


def _normalize_month(text: str) -> Column:
    """Normalize ``07/2026``, ``2026-07``, ``2026-07-01`` and ``20260701`` to ``202607``."""
    year_first = regexp_replace(text, r"\A *([0-9]{2})/([0-9]{4}) *\z", "$2$1")
    without_dashes = regexp_replace(
        year_first, r"\A *([0-9]{4})-([0-9]{2})(-01)? *\z", "$1$2"
    )
    return regexp_replace(without_dashes, r"\A *([0-9]{6})01 *\z", "$1")


def _normalize_code(text: str) -> Column:
    """Normalize ``7001.0`` and ``7.001`` to ``7001``. ``7.000`` is ambiguous and is left unchanged."""
    without_decimal = regexp_replace(text, r"\A *([0-9]+)\.0 *\z", "$1")
    return regexp_replace(
        without_decimal, r"\A *([0-9]{1,3})\.(?!000)([0-9]{3}) *\z", "$1$2"
    )


def _normalize_amount(text: str) -> Column:
    """Strip the currency symbol and convert ``1.050,00`` to ``1050.00``, for amounts with exactly two decimals."""
    number = regexp_replace(text, r"\A *R\$ *(-?[0-9.]+[.,][0-9]{2}) *\z", "$1")
    has_decimal_comma = number.rlike(
        r"\A *-?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+),[0-9]{2} *\z"
    )
    return when(has_decimal_comma, translate(number, ",.", ".")).otherwise(number)
