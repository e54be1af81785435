"""Near-duplicate detection with SimHash (Charikar, 2002) and sharded BK-trees.

Fingerprints are deduplicated first, so exact copies add no search cost. The distinct ones are sharded using the
pigeonhole principle: when split into radius + m blocks, two fingerprints within the radius agree on m whole blocks,
so both land in the shard keyed by those bits. Each shard gets a BK-tree, which its members probe. No match is missed.

A shard with many near duplicates is split into several trees of bounded size. Searching each tree on its own already
connects most of the shard into one component, within which more edges would be redundant. Only the members outside the
shard's largest component then probe all its trees, using a broadcast join, or a shuffle join if the trees are too big.
The trees of unsplit shards, which together hold every fingerprint in the corpus, are searched without being moved.
"""

import math
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from benefitmart.llm import bk_trees
from benefitmart.llm.batches import (
    Batches,
    add_arrow_columns,
    as_bytes,
    as_lists,
    flatten,
    map_batches,
)
from benefitmart.llm.frames import (
    MAX_BROADCAST_BYTES,
    join_lookup,
    join_lookup_salted,
    broadcast_if_small,
    temp_column_name,
)
from benefitmart.operators.graphs import connected_components
from benefitmart.workspace import materialize, staged

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_TARGET_SHARD_SIZE = 128
_MAX_MATCHED_BLOCKS = 4


def add_simhash(
    docs: DataFrame, shingle_words: int = 4, text: str = "text"
) -> DataFrame:
    """Add ``simhash``, a long in which a bit is set if it is set in over half the XXH64 hashes of the shingles.

    Shingles are word n-grams, split on ASCII whitespace with A-Z lowercased; duplicates count. A text with fewer than
    ``shingle_words`` words is one shingle. A null or blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    def hash_texts(texts: pa.Array) -> list:
        return [
            np.frombuffer(
                b"".join(
                    _simhash(content, shingle_words) for content in as_bytes(texts)
                ),
                "<i8",
            )
        ]

    return add_arrow_columns(docs, [text], hash_texts, "simhash long")


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return only each row's integer ``key``, ``simhash`` and ``component_id``, the smallest key in its component.

    Fingerprints match within Hamming distance ``radius``, and matches are grouped transitively. Rows with the same key
    are one document. A row with a null key adds no edges: it gets the component of an equal fingerprint, or else null.
    """
    texts = docs.select(col(key).cast("long").alias("id"), col(text).alias("text"))
    fingerprints = materialize(add_simhash(texts, shingle_words).drop("text"))
    return group_fingerprints(fingerprints, radius).toDF(key, "simhash", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest key in each group of near duplicates, breaking ties by ascending text.

    Null and blank texts form one group. Rows with a null key cannot be identified as duplicates and are all kept.
    """
    rank_col = temp_column_name("rank")
    root_col = temp_column_name("keeper")
    groups = find_near_duplicates(docs, shingle_words, radius, key, text)
    roots = groups.filter(col(key) == col("component_id")).select(
        col(key).alias(root_col)
    )
    ranked = docs.withColumn(
        rank_col,
        row_number().over(Window.partitionBy(key).orderBy(asc_nulls_last(text))),
    )
    deduped = (
        ranked.filter(col(rank_col) == 1)
        .drop(rank_col)
        .join(roots, col(key) == col(root_col), "left_semi")
    )
    return deduped.union(docs.filter(col(key).isNull()))


def group_fingerprints(
    fingerprints: DataFrame,
    radius: int,
    tree_size: int = 1024,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add ``component_id`` to ``(id, simhash)`` rows, which are read repeatedly. Size limits don't affect results."""
    if not 0 <= radius <= 16:
        raise ValueError("The radius must be between 0 and 16 bits")
    with_ids = fingerprints.filter(col("id").isNotNull())
    nodes = materialize(with_ids.groupBy("simhash").agg(F.min("id").alias("id")))
    members = materialize(
        join_lookup_salted(fingerprints, "node", col("simhash"), nodes)
    )
    with staged(_build_trees(nodes, radius, tree_size, max_broadcast_bytes)) as trees:
        self_searches = trees.withColumns(
            {"probes": col("values"), "probe_ids": col("ids")}
        )
        roots = connected_components(
            _search_trees(self_searches, radius).union(_links_by_shared_id(members))
        )
        split_trees = trees.filter("parts > 1")
        if not split_trees.isEmpty():
            probe_batches = _build_probe_batches(
                split_trees, roots, tree_size, max_broadcast_bytes
            )
            cross_searches = probe_batches.join(
                broadcast_if_small(split_trees, max_broadcast_bytes), ["shard", "part"]
            )
            roots = connected_components(
                _search_trees(cross_searches, radius).union(roots)
            )
    labelled = join_lookup_salted(members, "root", col("node"), roots)
    return labelled.select(
        "id", "simhash", coalesce("root", "node").alias("component_id")
    )


def shard_masks(n_fingerprints: int, radius: int) -> list[int]:
    """Return the fewest bit masks that keep typical shards small. Fingerprints within the radius agree under one."""
    bits_needed = math.log2(max(n_fingerprints / _TARGET_SHARD_SIZE, 1))
    candidates = (
        m for m in range(1, _MAX_MATCHED_BLOCKS) if 64 * m / (radius + m) >= bits_needed
    )
    n_matched = next(candidates, _MAX_MATCHED_BLOCKS)
    blocks = [
        sum(1 << bit for bit in range(offset, 64, radius + n_matched))
        for offset in range(radius + n_matched)
    ]
    return [sum(subset) for subset in combinations(blocks, n_matched)]


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _build_trees(
    nodes: DataFrame, radius: int, tree_size: int, max_broadcast_bytes: int
) -> DataFrame:
    """Return one row per BK-tree, with its shard, its part index and its nodes' values, ids and parents."""
    masks = (
        np.array(shard_masks(nodes.count(), radius), np.uint64).view(np.int64).tolist()
    )
    shards = array(
        *(xxhash64(lit(mask), col("simhash").bitwiseAND(lit(mask))) for mask in masks)
    )
    members = nodes.withColumn("shard", explode(shards))
    split_shards = (
        members.groupBy("shard")
        .agg(ceil(count("*") / tree_size).alias("parts"))
        .filter("parts > 1")
    )
    members = join_lookup(
        members, "parts", col("shard"), split_shards, max_broadcast_bytes
    ).fillna({"parts": 1})
    groups = members.groupBy(
        "shard", pmod(xxhash64("simhash"), "parts").alias("part"), "parts"
    ).agg(sort_array(collect_list(struct("id", "simhash"))).alias("nodes"))
    groups = groups.filter((size("nodes") > 1) | (col("parts") > 1)).select(
        "shard",
        "part",
        "parts",
        col("nodes.simhash").alias("values"),
        col("nodes.id").alias("ids"),
    )

    def compute_parents(value_lists: pa.Array) -> list:
        values, sizes = flatten(value_lists)
        return [as_lists(bk_trees.build_trees(values, sizes).astype(np.int32), sizes)]

    return add_arrow_columns(groups, ["values"], compute_parents, "parents array<int>")


def _build_probe_batches(
    trees: DataFrame, roots: DataFrame, tree_size: int, max_broadcast_bytes: int
) -> DataFrame:
    """For each tree of a split shard, batch the members that are not yet in the shard's largest component."""
    members = trees.select(
        "shard", "parts", inline(arrays_zip("values", "ids")).alias("simhash", "node")
    )
    members = members.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    n_batches = ceil((F.sum("count") - F.max("count")) / tree_size)
    stats_expr = struct(
        F.max(struct("count", "root"))["root"].alias("root"), n_batches.alias("parties")
    )
    shard_stats = (
        members.groupBy("shard", "root").count().groupBy("shard").agg(stats_expr)
    )
    probes = join_lookup(
        members, "crowd", col("shard"), shard_stats, max_broadcast_bytes
    ).filter("root != crowd.root")
    batches = probes.groupBy(
        "shard", "parts", pmod(xxhash64("simhash"), "crowd.parties").alias("party")
    )
    batches = batches.agg(collect_list(struct("simhash", "node")).alias("members"))
    # Probe batches are small but expensive to process, so AQE must not coalesce their partitions by size.
    n_partitions = int(trees.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        batches.withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
        .repartition(n_partitions, "shard", "part", "party")
        .select(
            "shard",
            "part",
            col("members.simhash").alias("probes"),
            col("members.node").alias("probe_ids"),
        )
    )


def _search_trees(searches: DataFrame, radius: int) -> DataFrame:
    """Search each row's tree for its probes and return edges ``(a, b)`` with the same connectivity as all matches."""

    def search(batches: Batches) -> Batches:
        for batch in batches:
            (
                (values, sizes),
                (ids, _),
                (parents, _),
                (probes, n_probes),
                (probe_ids, _),
            ) = map(flatten, batch.columns)
            unique_ids, indices = np.unique(
                np.concatenate([ids, probe_ids]), return_inverse=True
            )
            roots = np.arange(len(unique_ids))
            for probe, node in bk_trees.search(
                values, parents, sizes, probes, n_probes, radius
            ):
                _union_sets(roots, indices[len(ids) + probe], indices[node])
            non_root = roots != np.arange(len(roots))
            yield pa.record_batch(
                {"a": unique_ids[non_root], "b": unique_ids[roots[non_root]]}
            )

    return map_batches(
        searches.select("values", "ids", "parents", "probes", "probe_ids"),
        search,
        "a long, b long",
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place, compressing paths so every element points to its set's minimum."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _links_by_shared_id(members: DataFrame) -> DataFrame:
    """Return edges from each id with multiple fingerprints to the nodes of those fingerprints."""
    pairs = members.select(col("id").alias("a"), col("node").alias("b")).dropna()
    shared_ids = (
        pairs.groupBy("a")
        .agg((F.min("b") != F.max("b")).alias("several"))
        .filter("several")
    )
    return pairs.filter("a != b").join(shared_ids, "a", "left_semi")
