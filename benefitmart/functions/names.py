"""Column functions for parsing and normalising person and place names."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    length,
    octet_length,
    rtrim,
    substring_index,
    trim,
    upper,
    when,
)

from benefitmart.columns import FEMININE, MASCULINE
from benefitmart.functions.numbers import ColumnOrName, as_column


def first_token(name: ColumnOrName) -> Column:
    """Return the first space-delimited token after trimming. Tabs, hyphens and no-break spaces are not delimiters."""
    return substring_index(trim(name), " ", 1)


def gender_label(first_name: ColumnOrName) -> Column:
    """Label a name by its suffix: feminine if the trimmed name ends in ASCII ``A`` or ``a``, otherwise masculine.

    This is a crude reporting convention, not a person's gender: ``LUCA`` is labelled feminine, while
    ``BEATRIZ``, ``TAINÁ`` and null names are labelled masculine.
    """
    first_name = rtrim(first_name)
    return when(
        first_name.endswith("A") | first_name.endswith("a"), FEMININE
    ).otherwise(MASCULINE)


def to_ascii(text: ColumnOrName) -> Column:
    """Apply Unicode NFKD and drop non-ASCII characters: ``"Nº São"`` becomes ``"No Sao"``.

    Spark has no Unicode normalisation, so non-ASCII values are processed with Arrow compute kernels. The UDF
    is nested so that it is pickled by value and executors do not need this package installed.
    """

    @arrow_udf("string")
    def decompose(batch: pa.Array) -> pa.Array:
        return pc.replace_substring_regex(
            pc.utf8_normalize(batch, "NFKD"), r"[^\x00-\x7F]+", ""
        )

    text = as_column(text)
    return coalesce(decompose(when(octet_length(text) != length(text), text)), text)


def fold(text: ColumnOrName) -> Column:
    """Normalise a name for comparison: convert to ASCII, trim spaces and uppercase."""
    return upper(trim(to_ascii(text)))
