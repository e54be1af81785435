"""Skew-tolerant join helpers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``lookup`` using null-safe equality. ``lookup`` must have at most one row per join key.

    No broadcast hint is used: Spark broadcasts the lookup automatically when it is below the session threshold.
    Otherwise both sides are shuffled, and adaptive query execution splits skewed partitions of ``rows``.
    This requires a shuffle directly below the join on both sides. A plain equi-join would reuse the partitioning
    of a ``groupBy`` on the same keys and send a hot key to one task; a null-safe join never reuses it.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def filter_max_per_group(
    rows: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the rows with the maximum ``order`` value in each ``by`` group, including ties. Nulls sort lowest.

    Aggregates the maximum and joins it back, because a window rank would sort each group in a single task.
    """
    max_per_group = (
        rows.groupBy(*by).agg(F.max(struct(*order)).alias("best")).select(*by, "best.*")
    )
    return lookup_join(rows, max_per_group, [*by, *order], "left_semi")
