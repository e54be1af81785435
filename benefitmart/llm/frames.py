"""DataFrame helpers for unique temporary column names and size-aware, skew-tolerant lookup joins."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from benefitmart.workspace import materialize

MAX_BROADCAST_BYTES = 32 << 20
_SALTS_PER_PARTITION = 4


def temp_column_name(prefix: str) -> str:
    """Return a temporary column name with a random suffix to avoid collisions with input columns."""
    return f"_{prefix}_{uuid4().hex[:8]}"


def estimate_table_bytes(df: DataFrame) -> int:
    """Estimate the DataFrame's in-memory size in bytes with a full scan."""
    return df.agg(F.sum(_estimate_value_bytes(struct("*"), df.schema))).first()[0] or 0


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if the estimated size is under ``max_bytes``. Otherwise a join will shuffle the data."""
    return broadcast(df) if estimate_table_bytes(df) < max_bytes else df


def join_lookup(
    df: DataFrame,
    output_col: str,
    join_key: Column,
    lookup_df: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Left join ``lookup_df``, a key-value table with unique keys, on ``join_key`` and add its value as ``output_col``.

    The join is null-safe, and unmatched rows get null. The lookup table is materialised once. It is broadcast
    if it is under ``max_broadcast_bytes``, and otherwise joined with :func:`join_lookup_salted`.
    """
    lookup_key_col = temp_column_name("key")
    lookup_df = materialize(lookup_df.toDF(lookup_key_col, output_col))
    if estimate_table_bytes(lookup_df) >= max_broadcast_bytes:
        return join_lookup_salted(df, output_col, join_key, lookup_df)
    return df.join(
        broadcast(lookup_df), join_key.eqNullSafe(col(lookup_key_col)), "left"
    ).drop(lookup_key_col)


def join_lookup_salted(
    df: DataFrame, output_col: str, join_key: Column, lookup_df: DataFrame
) -> DataFrame:
    """Like :func:`join_lookup`, but use a shuffle join salted with a hash of each row's numeric and string columns.

    Salting spreads hot keys across tasks. Each lookup row is replicated only for the salts that occur with its key.
    """
    lookup_key_col = temp_column_name("key")
    lookup_salt_col = temp_column_name("salt")
    salt_col = temp_column_name("salt")
    n_salts = _SALTS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    positional_df = df.toDF(*(f"c{index}" for index in range(len(df.columns))))
    hash_cols = [
        field.name
        for field in positional_df.schema
        if isinstance(field.dataType, NumericType | StringType)
    ]
    salted_df = positional_df.withColumn(
        salt_col, pmod(xxhash64(lit(0), *hash_cols), lit(n_salts))
    ).toDF(*df.columns, salt_col)

    salted_keys_df = salted_df.select(
        join_key.alias("wanted"), col(salt_col).alias(lookup_salt_col)
    ).distinct()
    salted_lookup_df = salted_keys_df.join(
        lookup_df.toDF(lookup_key_col, output_col),
        col("wanted").eqNullSafe(col(lookup_key_col)),
    ).drop("wanted")
    join_condition = join_key.eqNullSafe(col(lookup_key_col)) & (
        col(salt_col) == col(lookup_salt_col)
    )
    return salted_df.join(salted_lookup_df, join_condition, "left").drop(
        lookup_key_col, lookup_salt_col, salt_col
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    word_size = lit(8).cast("long")
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            word_size,
        )
    if isinstance(data_type, ArrayType):
        return coalesce(
            aggregate(
                value,
                word_size,
                lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
            ),
            word_size,
        )
    if isinstance(data_type, StringType | BinaryType):
        return coalesce(octet_length(value) + word_size, word_size)
    return word_size
