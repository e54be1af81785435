"""Compare token budgets with exact recursive allocation, and sampling with a full sort of every epoch."""

import random
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql.functions import col, explode, lit, xxhash64

from benefitmart.llm.mixing import (
    WILDCARD,
    Mixture,
    count_words,
    mix_sources,
    allocate_token_budgets,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents
from tests.samples import frame, collect_sorted_rows


def collect_budgets(spark, leaf_tokens, config):
    df = frame(
        spark,
        path=[list(path) for path in leaf_tokens],
        tokens=list(leaf_tokens.values()),
    )
    budgets_df = allocate_token_budgets(df, config, len(next(iter(leaf_tokens))))
    return {tuple(row.path): row.budget for row in budgets_df.collect()}


def reference_budgets(leaf_tokens, config, node, budget):
    if node in leaf_tokens:
        return {node: budget}
    children = {
        path[: len(node) + 1] for path in leaf_tokens if path[: len(node)] == node
    }
    capacity = {
        c: config.max_epochs
        * sum(n for path, n in leaf_tokens.items() if path[: len(c)] == c)
        for c in children
    }
    allocated = {}
    while pending := children - allocated.keys():
        rate = Fraction(
            budget - sum(allocated.values()),
            sum(config.weights[child] for child in pending),
        )
        capped = {
            child: capacity[child]
            for child in pending
            if capacity[child] < rate * config.weights[child]
        }
        allocated |= capped or {
            child: rate * config.weights[child] for child in pending
        }
    return {
        leaf: n
        for child in children
        for leaf, n in reference_budgets(
            leaf_tokens, config, child, allocated[child]
        ).items()
    }


def test_redistributes_shortfall_to_siblings_before_ancestors(spark):
    leaf_tokens = {
        ("web", "en"): 1000,
        ("web", "de"): 20,
        ("books", "en"): 1000,
        ("code", None): 10,
    }
    expected = {
        ("web", "en"): 130,
        ("web", "de"): 20,
        ("books", "en"): 150,
        ("code", None): 10,
    }
    assert collect_budgets(spark, leaf_tokens, Mixture(tokens=310)) == expected


def test_uses_most_specific_weight_and_excludes_zero_weight_sources(spark):
    leaf_tokens = dict.fromkeys(product(("web", "books", "spam"), ("en", "de")), 1000)
    config = Mixture(
        {("spam",): 0, (WILDCARD, "en"): 3, ("books", "en"): 0.25}, tokens=200
    )
    assert collect_budgets(spark, leaf_tokens, config) == dict(
        zip(leaf_tokens, [75, 25, 20, 80, 0, 0])
    )


@pytest.mark.parametrize(("share", "scale"), [(0.3, 1), (1.5, 10**9), (5, 1)])
def test_budgets_match_recursive_allocation_and_preserve_total(spark, share, scale):
    rng = random.Random(share)
    leaf_tokens = {
        path: scale * round(10 ** rng.uniform(0, 4))
        for path in product("abc", "def", "ghij")
    }
    weights = {
        path[:depth]: rng.randint(1, 9) for path in leaf_tokens for depth in (1, 2, 3)
    }
    config = Mixture(weights, corpus_share=share, max_epochs=2)
    total = round(share * sum(leaf_tokens.values()))
    actual = collect_budgets(spark, leaf_tokens, config)
    expected = reference_budgets(leaf_tokens, config, (), total)
    assert (
        sum(actual.values())
        == sum(expected.values())
        == min(total, 2 * sum(leaf_tokens.values()))
    )
    assert all(
        abs(actual[leaf] - expected[leaf]) < 3 and actual[leaf] <= 2 * leaf_tokens[leaf]
        for leaf in leaf_tokens
    )


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 30, 0])
def test_samples_each_leaf_in_seeded_epoch_order_until_budget_is_met(
    spark, max_broadcast_bytes
):
    sources = ["hot"] * 9000 + ["small"] * 500 + [None] * 30
    docs = documents(
        spark,
        [""] * len(sources),
        source=sources,
        n=[i % 7 for i in range(len(sources))],
    )
    config = Mixture(tokens=8000, max_epochs=3, seed=5)
    key = xxhash64(lit(5).cast("long"), col("doc_id").cast("string"))
    epochs_df = docs.filter("n > 0").withColumn("epoch", explode(lit([0, 1, 2])))
    candidates_df = epochs_df.withColumn("draw", xxhash64(key, "epoch"))
    remaining = collect_budgets(
        spark,
        {(row[0],): row[1] for row in docs.groupBy("source").sum("n").collect()},
        config,
    )

    expected = []
    for epoch, _, doc_id, source, n in collect_sorted_rows(
        candidates_df, "epoch", "draw", "doc_id", "source", "n"
    ):
        if remaining[source,] > 0:
            remaining[source,] -= n
            expected.append((doc_id, epoch))
    mixed_df = mix_sources(
        docs, config, [col("source")], col("n"), max_broadcast_bytes=max_broadcast_bytes
    )
    assert collect_sorted_rows(mixed_df, "doc_id", "epoch") == sorted(expected)


def test_count_words_splits_on_ascii_whitespace(spark):
    counts_df = documents(spark, EDGE_CASE_TEXTS).withColumn(
        "n", count_words(col("text"))
    )
    assert collect_by_id(counts_df, "n") == [
        len((text or "").encode().split()) for text in EDGE_CASE_TEXTS
    ]
