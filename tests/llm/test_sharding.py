"""Rendezvous hashing respects shard weights and reassigns as few records as possible."""

import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col

from benefitmart.llm import queries
from benefitmart.llm.sharding import assign_shards, shard_for_key, write_shards
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_document_table,
    documents,
    write_corpus,
)
from tests.samples import collect_sorted_rows

N_KEYS = 20_000


def count_shard_transitions(spark, old_weights, new_weights):
    keys = spark.range(N_KEYS)
    return Counter(
        collect_sorted_rows(
            keys.select(
                shard_for_key(keys.id, old_weights).alias("a"),
                shard_for_key(keys.id, new_weights).alias("b"),
            )
        )
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    counts = count_shard_transitions(spark, [1, 2, 0, 5], [1, 2, 0, 5])
    assert [counts[shard, shard] / N_KEYS for shard in range(4)] == pytest.approx(
        [1 / 8, 2 / 8, 0, 5 / 8], abs=0.01
    )


@pytest.mark.parametrize(
    ("after", "changed", "share"),
    [([1, 1, 1, 1, 1], 4, 1 / 5), ([1, 0, 1, 1], 1, 1 / 4), ([1, 1, 3, 1], 2, 1 / 4)],
)
def test_records_move_only_to_or_from_changed_shard(spark, after, changed, share):
    moved = {
        pair: n
        for pair, n in count_shard_transitions(spark, [1, 1, 1, 1], after).items()
        if pair[0] != pair[1]
    }
    assert all(changed in pair for pair in moved)
    assert sum(moved.values()) / N_KEYS == pytest.approx(share, abs=0.01)


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    docs = documents(
        spark, ["x"] * 900, doc_id=[*range(500), *[7] * 300, *[None] * 100]
    )
    assignments = collect_sorted_rows(
        assign_shards(docs, "doc_id", [1, 1, 2]), "shard", "slot", "doc_id"
    )
    sizes = Counter(shard for shard, _, _ in assignments)
    assert [row[:2] for row in assignments] == [
        (shard, slot) for shard in range(3) for slot in range(sizes[shard])
    ]
    assert (
        collect_sorted_rows(
            assign_shards(docs.repartition(5), "doc_id", [1, 1, 2]),
            "shard",
            "slot",
            "doc_id",
        )
        == assignments
    )


def test_writes_every_row_to_its_shard_partition(spark, tmp_path):
    docs = documents(spark, EDGE_CASE_TEXTS)
    write_shards(docs, str(tmp_path / "shards"), "doc_id", [1, 1, 1])
    expected = docs.withColumn(
        "shard", shard_for_key(col("doc_id").cast("int"), [1, 1, 1])
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "shards"))
    ) == collect_sorted_rows(expected)


def test_document_shards_computes_size_and_checksum_from_utf8_bytes(spark, tmp_path):
    result = queries.document_shards(
        spark, write_corpus(tmp_path, make_document_table([None, "", "é🧪"]))
    )
    assert collect_by_id(result, "size", "text_crc32") == [
        (1, 0),
        (1, 0),
        (7, zlib.crc32("é🧪".encode())),
    ]


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        shard_for_key(col("id"), weights)
