"""Corpus statistics keyed by 64-bit hashes and partitioned into blocks of bounded size.

A corpus has about as many distinct n-grams as words, so they are shuffled as packed arrays instead of one row each.
Each block covers a hash range, so word frequency does not skew block sizes. The block count grows with the corpus.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, monotonically_increasing_id

from benefitmart.llm.arrays import merge_counts, run_starts, preaggregate_counts
from benefitmart.llm.batches import Annotation, Batches, add_arrow_columns, map_batches
from benefitmart.llm.frames import estimate_table_bytes
from benefitmart.session import configured
from benefitmart.workspace import materialize

_INPUT_BYTES_PER_BLOCK = 8 << 20
_BUNDLE_BYTES = 8 << 20
_MAX_TASKS = 100_000
_FREE_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

BlockParts = Sequence[bytes]
SummarizeFn = Callable[
    [np.ndarray, np.ndarray], tuple[Sequence[np.ndarray], Sequence[int]]
]
LookupFn = Callable[[BlockParts | None, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class KeyTable:
    """Materialised ``(block, parts, totals)`` rows of packed arrays and totals. Blocks without keys have no row."""

    blocks: DataFrame
    n_blocks: int

    def totals(self, n_totals: int) -> list[int]:
        """Sum each of the first ``n_totals`` totals across all blocks."""
        sums = self.blocks.agg(
            *(F.sum(col("totals")[index]) for index in range(n_totals))
        ).first()
        return [total or 0 for total in sums]


class LookupBatch(Protocol):
    """A batch of texts being processed by :func:`lookup_keys`."""

    keys: np.ndarray
    """The sorted distinct keys to look up."""

    def conclude(self, answers: np.ndarray) -> Sequence:
        """Compute the new columns from the int64 lookup results, given in key order."""


def count_keys(
    rows: DataFrame,
    extract_keys: Callable[[pa.Array], np.ndarray],
    summarize: SummarizeFn,
    input_bytes: int,
) -> KeyTable:
    """Count the keys that ``extract_keys`` returns for the single column of ``rows``, whose size is ``input_bytes``.

    ``summarize`` converts a block's sorted keys and their counts into the arrays and totals to store.
    """
    n_blocks = 1 + input_bytes // _INPUT_BYTES_PER_BLOCK

    def compute_partial_counts(batches: Batches) -> Batches:
        for keys, counts in preaggregate_counts(
            np.unique(extract_keys(batch.column(0)), return_counts=True)
            for batch in batches
        ):
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "block": block,
                        "keys": keys[span].tobytes(),
                        "counts": counts[span].tobytes(),
                    }
                    for block, span in _split_by_block(keys, n_blocks)
                ]
            )

    def merge_block(group: pa.Table) -> pa.Table:
        key_counts = _unpack(group["keys"], np.uint64), _unpack(
            group["counts"], np.int64
        )
        parts, totals = summarize(*merge_counts([key_counts]))
        packed_parts = [part.tobytes() for part in parts]
        totals_array = pa.array([totals], pa.list_(pa.int64()))
        return pa.table(
            {
                "block": group["block"][:1],
                "parts": [packed_parts],
                "totals": totals_array,
            }
        )

    partial_counts_df = map_batches(
        rows, compute_partial_counts, "block long, keys binary, counts binary"
    )
    # Partition by ID to get one task per block. Hash partitioning would give some tasks several blocks and others none.
    partitioned_df = partial_counts_df.withColumn(
        "block", col("block").cast("int")
    ).repartitionById(min(n_blocks, _MAX_TASKS), "block")
    blocks_df = partitioned_df.groupBy("block").applyInArrow(
        merge_block, "block int, parts array<binary>, totals array<long>"
    )
    with configured(rows.sparkSession, _FREE_SHUFFLE_FILES):
        return KeyTable(materialize(blocks_df), n_blocks)


def lookup_keys(
    rows: DataFrame,
    input_cols: Sequence[str],
    table: KeyTable,
    batch_factory: Callable[..., LookupBatch],
    answer: LookupFn,
    added_schema: str,
    max_broadcast_bytes: int,
) -> DataFrame:
    """Add columns derived from lookups in ``table``. ``answer`` takes a block's parts (or None) and keys to look up.

    A table under ``max_broadcast_bytes`` is broadcast, which avoids shuffling the rows. A larger table stays
    distributed, and each batch's distinct keys are shuffled to their blocks. Both strategies give the same results.
    """
    if estimate_table_bytes(table.blocks) >= max_broadcast_bytes:
        return _lookup_by_shuffle(
            rows, input_cols, table, batch_factory, answer, added_schema
        )
    broadcasts = list(_broadcast_blocks(table))
    n_blocks = table.n_blocks

    def compute_columns(*columns: pa.Array) -> Sequence:
        parts_by_block = {
            block: parts
            for broadcast in broadcasts
            for block, parts in broadcast.value.items()
        }
        lookup_batch = batch_factory(*columns)
        results = [
            answer(parts_by_block.get(block), lookup_batch.keys[span])
            for block, span in _split_by_block(lookup_batch.keys, n_blocks)
        ]
        return lookup_batch.conclude(
            np.concatenate([np.zeros(0, np.int64), *results], axis=None)
        )

    return add_arrow_columns(rows, input_cols, compute_columns, added_schema)


def _broadcast_blocks(table: KeyTable) -> Iterator[Broadcast]:
    """Broadcast the blocks in chunks, so the Python driver never holds them all in memory."""
    sc = table.blocks.sparkSession.sparkContext
    chunk, chunk_bytes = {}, 0
    for block, parts in table.blocks.select("block", "parts").toLocalIterator():
        chunk[block] = parts
        chunk_bytes += sum(map(len, parts))
        if chunk_bytes >= _BUNDLE_BYTES:
            yield sc.broadcast(chunk)
            chunk, chunk_bytes = {}, 0
    yield sc.broadcast(chunk)


def _lookup_by_shuffle(
    rows: DataFrame,
    input_cols: Sequence[str],
    table: KeyTable,
    batch_factory: Callable[..., LookupBatch],
    answer: LookupFn,
    added_schema: str,
) -> DataFrame:
    source_df, layout = Annotation.prepare(rows, input_cols, added_schema)
    n_blocks = table.n_blocks

    def serialize_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(
                {"content": [b"".join([batch.schema.serialize(), batch.serialize()])]}
            )

    def build_requests(batches: Batches) -> Batches:
        for record in _iter_records(batches):
            keys = batch_factory(
                *layout.inputs_of(_deserialize_batch(record["content"]))
            ).keys
            if len(keys):
                yield pa.RecordBatch.from_pylist(
                    [
                        {
                            "block": block,
                            "parcel": record["parcel"],
                            "keys": keys[span].tobytes(),
                        }
                        for block, span in _split_by_block(keys, n_blocks)
                    ]
                )

    def process_requests(batches: Batches) -> Batches:
        parts_by_block = {}
        for batch in batches:
            responses = []
            for row in batch.to_pylist():
                if row["parcel"] is None:
                    parts_by_block = {row["block"]: row["parts"]}
                else:
                    results = answer(
                        parts_by_block.get(row["block"]),
                        np.frombuffer(row["keys"], np.uint64),
                    ).astype(np.int64)
                    responses.append(
                        {
                            "parcel": row["parcel"],
                            "block": row["block"],
                            "answers": results.tobytes(),
                        }
                    )
            if responses:
                yield pa.RecordBatch.from_pylist(responses)

    def enrich_batch(batch_group: pa.Table, responses: pa.Table) -> pa.Table:
        batch = _deserialize_batch(batch_group["content"][0].as_py())
        results = _unpack(responses.sort_by("block")["answers"], np.int64)
        return pa.Table.from_batches(
            [
                layout.extend(
                    batch, batch_factory(*layout.inputs_of(batch)).conclude(results)
                )
            ]
        )

    # Materialise the batches so that each batch ID maps to the same rows when a task is retried.
    batches_df = map_batches(source_df, serialize_batches, "content binary").withColumn(
        "parcel", monotonically_increasing_id()
    )
    batches_df = materialize(batches_df)
    requests_df = map_batches(
        batches_df, build_requests, "block long, parcel long, keys binary"
    )
    combined_df = requests_df.unionByName(
        table.blocks.select("block", "parts"), allowMissingColumns=True
    )
    combined_df = combined_df.repartition("block").sortWithinPartitions(
        "block", asc_nulls_first("parcel")
    )
    responses_df = map_batches(
        combined_df, process_requests, "parcel long, block long, answers binary"
    )
    cogrouped = batches_df.groupBy("parcel").cogroup(responses_df.groupBy("parcel"))
    return cogrouped.applyInArrow(enrich_batch, layout.schema).toDF(*layout.names)


def _split_by_block(
    sorted_keys: np.ndarray, n_blocks: int
) -> Iterator[tuple[int, slice]]:
    block_ids = (sorted_keys >> 32) * n_blocks >> 32
    for start, end in pairwise([*run_starts(block_ids).tolist(), len(block_ids)]):
        yield int(block_ids[start]), slice(start, end)


def _unpack(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _deserialize_batch(content: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(content).read_next_batch()


def _iter_records(batches: Batches) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())
