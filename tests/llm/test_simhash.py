"""Check SimHash, BK-trees and connected components against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from benefitmart.llm import bk_trees, queries
from benefitmart.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    shard_masks,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_document_table,
    documents,
    generate_text,
    write_corpus,
)
from tests.samples import frame, collect_sorted_rows


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(fingerprints, radius=4):
    fingerprints = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    labels = np.arange(len(fingerprints))
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, len(fingerprints)).min(axis=1), labels
    ):
        labels = min_labels
    return labels.tolist()


def flip_random_bits(rng, value, n_bits, among=64):
    return value ^ sum(1 << bit for bit in rng.sample(range(among), n_bits))


def generate_fingerprints():
    """Generate unrelated fingerprints, pairs within and beyond the radius, a long chain, a dense cluster and duplicates."""
    rng = random.Random(0)
    fingerprints = [rng.getrandbits(64) for _ in range(300)]
    fingerprints += [
        flip_random_bits(rng, value, rng.randint(1, 7)) for value in fingerprints[:200]
    ]
    for _ in range(40):
        fingerprints.append(flip_random_bits(rng, fingerprints[-1], 4))
    fingerprints += [
        flip_random_bits(rng, fingerprints[0], rng.randint(1, 9), among=24)
        for _ in range(300)
    ] + [fingerprints[1]] * 300
    return rng.sample(fingerprints, len(fingerprints))


def test_fingerprints_and_duplicate_groups_match_brute_force(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "A b C d",
        "a  B\nc d",
        "Ä b c d e",
        *(f"{generate_text(1, 900)} {n}" for n in range(5)),
        generate_text(2),
    ]
    fingerprints = list(map(plain_simhash, texts))
    result = queries.near_duplicate_groups(
        spark, write_corpus(tmp_path, make_document_table(texts))
    )
    expected = list(
        zip(
            map("{:016x}".format, fingerprints),
            reference_connected_components(fingerprints),
        )
    )
    assert collect_by_id(result, "fingerprint", "component_id") == expected


@pytest.mark.parametrize(
    ("radius", "tree_size", "max_broadcast_bytes"),
    [(4, 1024, 2**30), (4, 8, 2**30), (3, 8, 0)],
)
def test_components_match_reference_across_tree_sizes_and_broadcast_limits(
    spark, radius, tree_size, max_broadcast_bytes
):
    fingerprints = generate_fingerprints()
    df = frame(
        spark,
        id=list(range(len(fingerprints))),
        simhash=np.array(fingerprints, np.uint64).view(np.int64),
    )
    groups = collect_sorted_rows(
        group_fingerprints(df, radius, tree_size, max_broadcast_bytes),
        "id",
        "component_id",
    )
    assert groups == list(
        enumerate(reference_connected_components(fingerprints, radius))
    )


def test_bk_tree_search_returns_exactly_the_neighbors_within_radius():
    fingerprints = np.unique(np.array(generate_fingerprints(), np.uint64))
    sizes = np.array([1, 500, len(fingerprints) - 501])
    parents = bk_trees.build_trees(fingerprints, sizes)
    actual = [
        pair
        for hits in bk_trees.search(
            fingerprints, parents, sizes, fingerprints, sizes, 4
        )
        for pair in zip(*hits)
    ]
    tree_ids = np.repeat(range(3), sizes)
    expected = (np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 4) & (
        tree_ids[:, None] == tree_ids
    )
    assert sorted(actual) == list(zip(*np.nonzero(expected)))


@pytest.mark.parametrize("n_fingerprints", [0, 10**7, 10**9, 10**11])
def test_four_bit_flips_leave_at_least_one_mask_unaffected(n_fingerprints):
    masks = shard_masks(n_fingerprints, 4)
    for bits in combinations(range(0, 64, 3), 4):
        assert any(not mask & sum(1 << bit for bit in bits) for mask in masks)
    assert n_fingerprints / 2 ** min(mask.bit_count() for mask in masks) <= 256


def test_handles_duplicate_and_null_ids(spark):
    df = frame(
        spark, id=pa.array([1, 5, 5, 2, None, None]), simhash=[0, 0, -1, -1, -1, 0xFFFF]
    )
    expected = [
        (1, 0, 1),
        (2, -1, 1),
        (5, -1, 1),
        (5, 0, 1),
        (None, -1, 1),
        (None, 0xFFFF, None),
    ]
    assert collect_sorted_rows(group_fingerprints(df, 4)) == expected


def test_deduplication_keeps_one_row_per_group(spark):
    texts = [
        generate_text(1, 900),
        generate_text(1, 900),
        f"{generate_text(1, 900)} more",
        generate_text(2),
        None,
        "",
        generate_text(2),
    ]
    docs = documents(spark, texts, doc_id=[3, 3, 9, 4, 6, 5, None])
    assert collect_sorted_rows(drop_near_duplicates(docs), "doc_id") == [
        (3,),
        (4,),
        (5,),
        (None,),
    ]
