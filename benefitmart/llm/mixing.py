"""Mix sources to target weights by hierarchical budget allocation.

Documents are grouped into the leaves of a hierarchy such as domain, language, source. The token budget is allocated
top-down: each node splits its budget among its children by weight. A child whose share exceeds its capacity is capped,
and the shortfall is redistributed to its siblings. Only what they cannot cover goes to the parent's siblings.

A leaf's documents form a sequence of epochs, each in its own seeded order, and the leaf contributes the prefix of that
sequence that fills its budget. The prefix ends at a cutoff hash, which is found from histograms. No leaf is ever
sorted or collected, and the documents themselves need no shuffle.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from benefitmart.llm.frames import MAX_BROADCAST_BYTES, join_lookup, temp_column_name
from benefitmart.workspace import materialize, staged

WILDCARD = "*"

_WEIGHT_UNITS = 1_000_000
# The cutoff is refined using the first byte of the sampling hash, then the first two bytes, and then the full hash.
_PREFIX_BIT_WIDTHS = (8, 16, 64)


@dataclass(frozen=True)
class Mixture:
    """Weights, token budget and sampling settings for a data mixture.

    ``weights`` maps paths, such as ``("web",)`` or ``(WILDCARD, "en")``, to a node's weight relative to its siblings.
    If several paths match a node, the one with the fewest wildcards applies. Unmatched nodes use ``default_weight``,
    and weight 0 excludes a node. The budget is ``tokens`` if set, otherwise ``corpus_share`` of all tokens. No document
    is used more than ``max_epochs`` times, even if that leaves the budget unfilled.
    """

    weights: Mapping[tuple[str | None, ...], float] = field(default_factory=dict)
    default_weight: float = 1.0
    tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        amounts = (
            self.default_weight,
            self.tokens or 0,
            self.corpus_share,
            *self.weights.values(),
        )
        if self.max_epochs < 1 or min(amounts) < 0:
            raise ValueError(
                "Weights and the budget cannot be negative, and there must be at least one epoch"
            )


def count_words(text: Column) -> Column:
    """Count words separated by ASCII whitespace, as a token count estimate that needs no vocabulary."""
    return coalesce(regexp_count(text, lit(r"[^ \t-\r]+")), lit(0)).cast("long")


def mix_sources(
    docs: DataFrame,
    mixture: Mixture,
    levels: list[Column],
    tokens: Column,
    key: str = "doc_id",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return the sampled rows, repeated once per epoch in which they appear, with a zero-based ``epoch`` column.

    ``levels`` define a row's path in the hierarchy, and ``tokens`` is its token count. Documents are never truncated,
    so a leaf may exceed its budget by less than the size of its last document. Within a leaf, rows with the same key,
    including null, are sampled together. A null in a path identifies a node like any other value. Rows with a zero or
    null token count are never sampled.
    """
    path = array(*(level.cast("string") for level in levels))
    key_hash = xxhash64(lit(mixture.seed).cast("long"), col(key).cast("string"))
    sizes = docs.select(
        path.alias("path"),
        key_hash.alias("key_hash"),
        tokens.cast("long").alias("tokens"),
    )
    plan_name = temp_column_name("plan")
    with staged(sizes) as sizes:
        sizes = sizes.filter("tokens > 0")
        leaves = sizes.groupBy("path").agg(F.sum("tokens").alias("tokens"))
        plans = _find_sampling_cutoffs(
            sizes,
            allocate_token_budgets(leaves, mixture, len(levels)),
            max_broadcast_bytes,
        )
        joined = join_lookup(
            docs.filter(tokens > 0), plan_name, path, plans, max_broadcast_bytes
        )

    plan = col(plan_name)
    within_cutoff = coalesce(
        _draw(key_hash, plan["epochs"]) <= plan["last_draw"], lit(False)
    )
    copies = plan["epochs"] + within_cutoff.cast("int")
    return joined.withColumn(
        "epoch", explode(when(copies > 0, sequence(lit(0), copies - 1)))
    ).drop(plan_name)


def allocate_token_budgets(
    leaves: DataFrame, mixture: Mixture, depth: int
) -> DataFrame:
    """Add ``budget`` to ``(path, tokens)`` rows whose paths have ``depth`` levels. No tokens are lost to rounding."""
    path = col("path")
    is_included = (
        least(
            lit(1),
            *(_node_weight(mixture, path, level) for level in range(1, depth + 1)),
        )
        > 0
    )
    capacity = when(is_included, col("tokens") * mixture.max_epochs).otherwise(0)
    leaves = materialize(leaves.withColumn("capacity", capacity))
    total_budget = mixture.tokens
    if total_budget is None:
        total_budget = round(
            mixture.corpus_share * (leaves.agg(F.sum("tokens")).first()[0] or 0)
        )

    budgets = None
    for level in range(1, depth + 1):
        nodes = leaves.groupBy(F.slice(path, 1, level).alias("path")).agg(
            F.sum("tokens").alias("tokens"), F.sum("capacity").alias("capacity")
        )
        nodes = nodes.withColumns(
            {
                "parent": F.slice(path, 1, level - 1),
                "weight": _node_weight(mixture, path, level),
            }
        )
        if budgets is None:
            nodes = nodes.withColumn("available", lit(total_budget).cast("long"))
        else:
            nodes = nodes.join(
                budgets.select(path.alias("parent"), col("budget").alias("available")),
                "parent",
            )
        budgets = _allocate_sibling_budgets(nodes)
    return budgets


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Allocate by integer water-filling: cap the capacity-limited siblings first, then split the rest by weight."""
    siblings = Window.partitionBy("parent")
    by_capacity_ratio = siblings.orderBy(try_divide("capacity", "weight"), "path")
    preceding = by_capacity_ratio.rowsBetween(Window.unboundedPreceding, -1)
    capacity = col("capacity")
    weight = col("weight")
    is_capped = col("is_short")

    def to_decimal(value: Column) -> Column:
        return coalesce(value, lit(0)).cast("decimal(19,0)")

    remaining_budget = col("available") - zeroifnull(F.sum(capacity).over(preceding))
    remaining_weight = F.sum(weight).over(siblings) - zeroifnull(
        F.sum(weight).over(preceding)
    )
    hits_cap = to_decimal(capacity) * to_decimal(remaining_weight) <= to_decimal(
        remaining_budget
    ) * to_decimal(weight)
    nodes = nodes.withColumn("is_short", hits_cap).withColumns(
        {
            "rest": to_decimal(col("available"))
            - to_decimal(F.sum(when(is_capped, capacity)).over(siblings)),
            "weight_before": to_decimal(
                F.sum(when(~is_capped, weight)).over(preceding)
            ),
            "weight_of_rest": F.sum(when(~is_capped, weight)).over(siblings),
        }
    )
    # Round the running total rather than each share so that no tokens are lost.
    share = expr(
        "rest * (weight_before + weight) div weight_of_rest - rest * weight_before div weight_of_rest"
    )
    return nodes.select(
        "path", "tokens", when(is_capped, capacity).otherwise(share).alias("budget")
    )


def _find_sampling_cutoffs(
    sizes: DataFrame, budgets: DataFrame, max_broadcast_bytes: int
) -> DataFrame:
    """Return each leaf's number of full epochs and the inclusive cutoff hash of its partial epoch (null if none)."""
    split = expr("struct(int(budget div tokens) AS epochs, budget % tokens AS rest)")
    splits = materialize(budgets.select("path", split.alias("split")))
    sampling_hash = _draw(col("key_hash"), col("split.epochs")).alias("draw")
    hashes = join_lookup(sizes, "split", col("path"), splits, max_broadcast_bytes)
    hashes = hashes.select("path", "tokens", "split.rest", sampling_hash)
    for bits in _PREFIX_BIT_WIDTHS[:-1]:
        hashes = join_lookup(
            hashes,
            "end",
            col("path"),
            _find_cutoff_bins(hashes, bits),
            max_broadcast_bytes,
        )
        hashes = hashes.filter(_hash_bin(bits) == col("end.bin")).select(
            "path", "tokens", "end.rest", "draw"
        )
    cutoffs = splits.join(
        _find_cutoff_bins(hashes, _PREFIX_BIT_WIDTHS[-1]), "path", "left"
    )
    return cutoffs.select(
        "path", struct("split.epochs", col("end.bin").alias("last_draw"))
    )


def _find_cutoff_bins(df: DataFrame, bits: int) -> DataFrame:
    """Find each leaf's hash ``bin`` where cumulative tokens reach ``rest``, and the tokens needed from that bin."""
    bins = (
        df.filter("rest > 0")
        .groupBy("path", "rest", _hash_bin(bits).alias("bin"))
        .agg(F.sum("tokens").alias("tokens"))
    )
    tokens_before = F.sum("tokens").over(
        Window.partitionBy("path").orderBy("bin")
    ) - col("tokens")
    cutoff_bins = bins.withColumn("rest", col("rest") - tokens_before).filter(
        "rest between 1 and tokens"
    )
    return cutoff_bins.select("path", struct("bin", "rest").alias("end"))


def _hash_bin(bits: int) -> Column:
    return shiftright("draw", 64 - bits)


def _draw(key_hash: Column, epoch: Column) -> Column:
    """Return the sampling hash that orders a document within an epoch."""
    return xxhash64(key_hash, epoch)


def _node_weight(mixture: Mixture, path: Column, level: int) -> Column:
    """Return the weight of the path's node at this level, in integer millionths."""
    weight = lit(round(mixture.default_weight * _WEIGHT_UNITS))
    for pattern in sorted(
        (p for p in mixture.weights if len(p) == level),
        key=lambda p: -p.count(WILDCARD),
    ):
        matches = lit(True)
        for position, name in enumerate(pattern):
            if name != WILDCARD:
                matches &= path[position].eqNullSafe(name)
        weight = when(
            matches, round(mixture.weights[pattern] * _WEIGHT_UNITS)
        ).otherwise(weight)
    return weight.cast("long")
