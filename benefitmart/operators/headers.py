"""Reconcile column names and types across files and tables from different sources."""

import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from benefitmart.columns import COLUMN_ALIASES
from benefitmart.errors import HeaderError

SEPARATORS = "[ -]"


def quoted(name: str) -> str:
    """Quote a column name with backticks, so that dots and spaces are not parsed as syntax."""
    return "`" + name.replace("`", "``") + "`"


def normalize_header(header: str) -> str:
    """Convert a header to trimmed, lowercase ASCII and replace spaces and hyphens with underscores.

    ``" Mês-Referência"`` becomes ``"mes_referencia"``. Repeated separators are not collapsed, and other
    punctuation is preserved.
    """
    ascii_header = "".join(filter(str.isascii, unicodedata.normalize("NFKD", header)))
    return re.sub(SEPARATORS, "_", ascii_header.strip().lower())


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column using :func:`normalize_header`.

    Raises:
        HeaderError: Two headers normalise to the same name, making it ambiguous.
    """
    headers = df.columns
    names = [normalize_header(header) for header in headers]
    name_counts = Counter(names)
    if colliding := [
        header
        for header, name in zip(headers, names, strict=True)
        if name_counts[name] > 1
    ]:
        raise HeaderError(f"Headers collide once normalised: {colliding}")
    return df.toDF(*names)


def resolve_aliases(
    df: DataFrame, aliases: Mapping[str, str] = COLUMN_ALIASES
) -> DataFrame:
    """Rename each alias to its canonical name, unless a column with that name already exists."""
    columns = set(df.columns)
    renames = {
        alias: name
        for alias, name in aliases.items()
        if alias in columns and name not in columns
    }
    return df.withColumnsRenamed(renames) if renames else df


def require_columns(df: DataFrame, required: Iterable[str]) -> None:
    """Raise :class:`HeaderError` if ``df`` is missing any required column."""
    present = df.columns
    if missing := [name for name in required if name not in present]:
        raise HeaderError(f"Columns {missing} are missing from {present}")


def align_to_schema(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Rename and cast columns to the corresponding fields of ``target_schema``, matching names case-insensitively.

    Column order is preserved, and columns not in ``target_schema`` pass through unchanged.
    """
    target_fields = {field.name.lower(): field for field in target_schema}
    field_pairs = [
        (source, target_fields.get(source.name.lower(), source)) for source in df.schema
    ]
    return df.select(
        *(
            col(quoted(source.name)).cast(target.dataType).alias(target.name)
            for source, target in field_pairs
        )
    )
