"""Iterative graph algorithms whose iteration count grows logarithmically with path length.

Each iteration is materialized to shared storage, which truncates lineage and limits recomputation after an executor
failure to part of one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    struct,
    when,
)

from benefitmart.operators.joins import lookup_join
from benefitmart.workspace import materialize, temporary_folder


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each node of the undirected edges ``(a, b)`` with the smallest node in its connected component.

    Returns ``(node, root)`` for every non-root node. Alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Neither step adds edges, and both need
    only a node's minimum neighbour, so the edges of a high-degree node are never collected in one task.
    """
    edges = input_edges.filter(col("a") != col("b"))
    edges = edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    ).distinct()
    with temporary_folder(input_edges.sparkSession, "components") as checkpoint_dir:
        edges = materialize(edges, checkpoint_dir)
        while True:
            edges = materialize(_small_star(_large_star(edges)), checkpoint_dir)
            if edges.filter("moved").isEmpty():
                return materialize(edges.drop("moved"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbours = edges.groupBy(col("node").alias("via")).agg(
        F.min("root").alias("smallest")
    )
    return lookup_join(
        edges.select("node", col("root").alias("via")), min_neighbours, ["via"]
    ).select(
        "node",
        coalesce("smallest", "via").alias("root"),
        col("smallest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    is_rewired = col("root") != col("smallest")
    return (
        lookup_join(edges, min_neighbours, ["node"])
        .select(
            when(is_rewired, col("root")).otherwise(col("node")).alias("node"),
            col("smallest").alias("root"),
            (col("moved") | is_rewired).alias("moved"),
        )
        .groupBy("node", "root")
        .agg(bool_or("moved").alias("moved"))
    )


def resolve_chains(pointers: DataFrame) -> DataFrame:
    """Follow unique ``(node, successor)`` rows to a terminal node, whose successor is null or not a known node.

    Returns ``(node, last, hops)``, with null ``last`` and ``hops`` for chains that form or enter a cycle. Pointer
    jumping doubles the distance covered in each iteration. An acyclic chain has a node at every distance from its
    terminal, so once an iteration resolves no new nodes, only cyclic chains remain.
    """
    known_nodes = pointers.select(
        col("node").alias("successor"), lit(True).alias("goes_on")
    )
    is_terminal = col("goes_on").isNull()
    paths = lookup_join(pointers, known_nodes, ["successor"]).select(
        "node",
        when(is_terminal, col("node")).otherwise(col("successor")).alias("last"),
        (~is_terminal).cast("bigint").alias("hops"),
        when(is_terminal, 0).alias("ended_in"),
    )
    with temporary_folder(pointers.sparkSession, "chains") as checkpoint_dir:
        iteration = 0
        paths = materialize(paths, checkpoint_dir)
        while _needs_another_pass(paths, iteration):
            iteration += 1
            paths = materialize(_jump_pointers(paths, iteration), checkpoint_dir)
        is_resolved = col("ended_in").isNotNull()
        result_columns = [
            when(is_resolved, col(name)).alias(name) for name in ("last", "hops")
        ]
        return materialize(paths.select("node", *result_columns))


def _needs_another_pass(paths: DataFrame, iteration: int) -> bool:
    n_unresolved, last_resolved_iteration = paths.agg(
        count_if(col("ended_in").isNull()), F.max("ended_in")
    ).first()
    return n_unresolved > 0 and last_resolved_iteration == iteration


def _jump_pointers(paths: DataFrame, iteration: int) -> DataFrame:
    """Run one pointer-jumping step, extending each unresolved path with the path of its last node."""
    next_paths = paths.select(
        col("node").alias("last"), struct("last", "hops", "ended_in").alias("ahead")
    )
    is_unresolved = col("ended_in").isNull()
    extended_paths = lookup_join(
        paths.filter(is_unresolved), next_paths, ["last"]
    ).select(
        "node",
        "ahead.last",
        (col("hops") + col("ahead.hops")).alias("hops"),
        when(col("ahead.ended_in").isNotNull(), iteration).alias("ended_in"),
    )
    return paths.filter(~is_unresolved).unionByName(extended_paths)
