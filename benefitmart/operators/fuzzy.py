"""An exact edit-distance join that uses signature blocking to avoid comparing all pairs."""

from collections.abc import Iterable, Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    from_json,
    length,
    levenshtein,
    lit,
    substring,
    transform,
    xxhash64,
)

MAX_EDITS = 2

# With more segments, each signature covers more of the string: fewer false candidates, at the cost of more rows.
_NUM_SEGMENTS = 10


def fuzzy_join(
    probes: DataFrame,
    probe_col: str,
    targets: DataFrame,
    target_col: str,
    within: Sequence[str],
) -> DataFrame:
    """Return all pairs of rows that match on ``within`` and whose strings are at most two edits apart.

    Both inputs must be deduplicated and share no columns except ``within``. The result has the columns of both
    plus ``edit_distance``.

    Each target is split into segments. Two edits affect at most two segments and change the length of each by at
    most one. (Two edits in one segment can be attributed to it and a neighbour.) A target gets one signature per
    choice of two edited segments, hashed from the remaining ones, and a probe gets one per choice and combination
    of length changes. An equi-join on these signatures has no false negatives and only pairs strings that share
    four fifths of their characters. The cost per string is linear in its length.
    """
    target_signatures = _with_signatures(targets, target_col, [(0, 0)])
    probe_signatures = _with_signatures(
        probes, probe_col, product((-1, 0, 1), repeat=2)
    )
    return (
        probe_signatures.join(target_signatures, ["_signature", *within])
        .drop("_signature")
        .withColumn("edit_distance", levenshtein(probe_col, target_col, MAX_EDITS))
        .filter(col("edit_distance") >= 0)
        .distinct()
    )


def _with_signatures(
    df: DataFrame, text_col: str, length_deltas: Iterable[tuple[int, int]]
) -> DataFrame:
    """Explode to one row per signature, given the allowed length changes of the two edited segments."""
    patterns = [
        [*edited, *deltas]
        for deltas in length_deltas
        for edited in combinations(range(_NUM_SEGMENTS), 2)
    ]

    def build_signature(pattern: Column) -> Column:
        first, second, first_delta, second_delta = (
            pattern[position] for position in range(4)
        )
        target_length = length(text_col) - first_delta - second_delta

        def slice_segments(start: Column, stop: Column, offset: Column) -> Column:
            begin, end = (
                (target_length * segment / _NUM_SEGMENTS).cast("int")
                for segment in (start, stop)
            )
            return substring(text_col, begin + offset + 1, end - begin)

        return xxhash64(
            target_length,
            first,
            second,
            slice_segments(lit(0), first, lit(0)),
            slice_segments(first + 1, second, first_delta),
            slice_segments(second + 1, lit(_NUM_SEGMENTS), first_delta + second_delta),
        )

    pattern_array = from_json(lit(str(patterns)), "array<array<int>>")
    signatures = explode(array_distinct(transform(pattern_array, build_signature)))
    # Spark's size estimates ignore the explode fan-out, so it would otherwise use one task and broadcast the result.
    repartitioned = df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    return repartitioned.withColumn("_signature", signatures).hint("merge")
