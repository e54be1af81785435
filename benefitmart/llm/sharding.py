"""Weighted rendezvous hashing (Thaler and Ravishankar, 1998; Schindelhauer and Schomaker, 2005).

Each shard is scored from a hash of the record's key and the shard index, and the record goes to the highest-scoring
shard. A score does not depend on the other shards, so adding, removing or reweighting a shard only moves records to
or from that shard.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_repeat,
    col,
    lit,
    log,
    monotonically_increasing_id,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from benefitmart.operators.ranking import running_totals
from benefitmart.workspace import materialize


def shard_for_key(key: Column, weights: Sequence[float], seed: int = 0) -> Column:
    """Return the key's shard as an index into ``weights``. Keys are distributed by weight; weight 0 disables a shard.

    Keys are hashed as strings, so widening the key type does not change assignments. Null is a valid key.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "Shard weights must be finite and not negative, and one must be positive"
        )
    shard_weights = lit([float(weight) for weight in weights])

    def score_shard(key_hash: Column, shard: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(key_hash, shard), 12) + 0.5) / 2.0**52
        return struct(
            (shard_weights[shard] / -log(uniform)).alias("bid"), shard.alias("shard")
        )

    return array_max(
        transform(array_repeat(_key_hash(key, seed), len(weights)), score_shard)
    )["shard"]


def assign_shards(
    df: DataFrame, key: str, weights: Sequence[float], seed: int = 0
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based index within the shard in seeded pseudo-random order.

    Rows with the same key, including null, share a shard and get consecutive slots in input order.
    Slots are computed in range blocks, so neither a shard nor a hot key has to fit into one task.
    """
    data_cols = df.drop("shard", "slot").columns
    sort_key = struct(
        _key_hash(col(key), seed),
        col(key).cast("string"),
        monotonically_increasing_id(),
    )
    shard = shard_for_key(col(key), weights, seed)
    placement = struct(
        shard.alias("shard"), sort_key.alias("order"), lit(1).alias("rows")
    )
    aliases = [f"c{i}" for i in range(len(data_cols))]
    keyed = (
        df.select("*", placement)
        .drop("shard", "slot")
        .toDF(*aliases, "placement")
        .select(*aliases, "placement.*")
    )
    numbered = running_totals(materialize(keyed), ["shard"], col("order"), ["rows"])
    return numbered.select(*aliases, "shard", "rows_before").toDF(
        *data_cols, "shard", "slot"
    )


def write_shards(
    df: DataFrame, path: str, key: str, weights: Sequence[float], seed: int = 0
) -> None:
    """Write the rows as Parquet to a new directory, with a ``shard=<n>`` partition for each non-empty shard.

    Spark splits a large shard across as many tasks and files as its size requires.
    """
    sharded = df.withColumn("shard", shard_for_key(col(key), weights, seed))
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def _key_hash(key: Column, seed: int) -> Column:
    return xxhash64(lit(seed).cast("long"), key.cast("string"))
