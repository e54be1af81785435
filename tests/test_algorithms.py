"""Test the distributed algorithms against brute-force reference implementations."""

import random
from itertools import pairwise, product

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, spark_partition_id, when

from benefitmart.operators.fuzzy import fuzzy_join
from benefitmart.operators.graphs import connected_components, resolve_chains
from benefitmart.operators.joins import filter_max_per_group, lookup_join
from benefitmart.operators.ranking import running_totals
from benefitmart.session import configured
from tests.samples import frame, sort_rows, collect_sorted_rows


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = list(pairwise(rng.sample(range(100), 100)))
    edges += [(150, leaf) for leaf in range(100, 200)]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]

    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]

    src, dst = zip(*edges, strict=True)
    assert collect_sorted_rows(
        connected_components(frame(spark, a=src, b=dst))
    ) == sort_rows(expected)


def test_resolve_chains_follows_long_chains_and_returns_null_for_cycles(spark):
    successors = {node: node + 1 for node in range(33)} | {
        33: None,
        40: 404,
        50: 50,
        60: 61,
        61: 62,
        62: 60,
        63: 60,
    }

    def find_terminal_node(node: int) -> tuple:
        for hops in range(len(successors)):
            if successors[node] not in successors:
                return node, hops
            node = successors[node]
        return None, None

    successors_df = frame(
        spark, node=list(successors), successor=list(successors.values())
    )
    assert collect_sorted_rows(resolve_chains(successors_df)) == [
        (node, *find_terminal_node(node)) for node in sorted(successors)
    ]


def test_fuzzy_join_returns_exactly_the_pairs_within_edit_distance_two(spark):
    rng = random.Random(2)

    def apply_random_edits(text: str) -> str:
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", "A", "B", "C"])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    lengths = [0, 1, 2, 3, 5, 12, 38, 39, 40, 41, 42, 43, 60, 300]
    targets = sorted({"".join(rng.choices("ABC", k=length)) for length in lengths * 2})
    probes = sorted({apply_random_edits(text) for text in targets * 25})
    all_pairs = duckdb.from_arrow(
        pa.Table.from_pylist([{"p": p, "t": t} for p, t in product(probes, targets)])
    )
    expected = (
        all_pairs.select("p, t, levenshtein(p, t) AS distance")
        .filter("distance <= 2")
        .fetchall()
    )

    targets_df = frame(
        spark, target=targets * 2, state=["SP"] * len(targets) + ["BA"] * len(targets)
    )
    matches_df = fuzzy_join(
        frame(spark, probe=probes, state=["SP"] * len(probes)),
        "probe",
        targets_df,
        "target",
        ["state"],
    )
    assert collect_sorted_rows(
        matches_df, "probe", "target", "edit_distance"
    ) == sort_rows(expected)


def test_running_totals_accumulate_across_partitions(spark):
    rows = [
        (group, position, position % 7)
        for group, size in (("big", 300), (None, 5))
        for position in range(size)
    ]
    groups, positions, weights = zip(*rows, strict=True)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        totals_df = running_totals(
            frame(spark, g=groups, p=positions, w=weights), ["g"], desc("p"), ["w"]
        )

    def sum_weights_above(group: str | None, position: int) -> int:
        return sum(w for g, p, w in rows if g == group and p > position)

    expected = [
        (
            group,
            position,
            sum_weights_above(group, position),
            sum_weights_above(group, -1),
        )
        for group, position, _ in rows
    ]
    assert collect_sorted_rows(
        totals_df, "g", "p", "w_before", "w_overall"
    ) == sort_rows(expected)


def test_filter_max_per_group_keeps_ties(spark):
    df = frame(
        spark, key=["a", "a", "a", None, None, "b"], version=[1, 2, 2, None, 0, None]
    )
    assert collect_sorted_rows(filter_max_per_group(df, ["key"], ["version"])) == [
        ("a", 2),
        ("a", 2),
        ("b", None),
        (None, 0),
    ]


def test_lookup_join_splits_skewed_key_when_lookup_is_too_large_to_broadcast(spark):
    skewed_df = spark.range(0, 60_000, numPartitions=12).withColumn(
        "key", when(col("id") % 3 > 0, col("id"))
    )
    lookup_df = skewed_df.groupBy("key").agg(F.min("id").alias("first"))
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    with configured(spark, skew_join_conf):
        joined_df = lookup_join(skewed_df, lookup_df, ["key"]).withColumn(
            "task", spark_partition_id()
        )
        partition_sizes = [
            size
            for _, size in joined_df.groupBy("task")
            .agg(count_if(col("first") <= col("id")))
            .collect()
        ]
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 15_000
