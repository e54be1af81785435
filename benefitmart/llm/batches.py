"""Apply vectorised functions to a DataFrame in size-bounded Arrow batches, regardless of text length."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from benefitmart import storage, workspace
from benefitmart.llm.arrays import offsets, run_starts

# Intermediate arrays are tens of times larger than the input text. At this size they mostly fit in the CPU cache.
SLICE_BYTES = 1 << 20
_ROW_BYTES = 64
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 4 << 20

Batches = Iterator[pa.RecordBatch]

_shipped_to: set[str] = set()
_shipping_lock = threading.Lock()


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Batches],
    schema: StructType | str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Ship this library to the executors and run ``mapInArrow`` on batches of about ``slice_bytes``.

    Spark's default batches hold up to 64 MB, and several copies are in memory at once. A lower limit is set unless
    the session already configures one. The setting is not restored because the result is evaluated lazily.
    """
    spark = df.sparkSession
    _ship_library(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, _ARROW_BATCH_BYTES)

    def process_partition(batches: Batches) -> Batches:
        _tune_allocator()
        return func(_slice_batches(batches, slice_bytes))

    return df.mapInArrow(process_partition, schema)


def add_arrow_columns(
    df: DataFrame,
    input_cols: Sequence[str | Column],
    func: Callable[..., Sequence],
    added_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns declared in ``added_ddl`` by calling ``func`` with one Arrow array per input column."""
    input_df, layout = Annotation.prepare(df, input_cols, added_ddl)

    def append_columns(batches: Batches) -> Batches:
        return (
            layout.extend(batch, func(*layout.inputs_of(batch))) for batch in batches
        )

    return map_batches(input_df, append_columns, layout.schema, slice_bytes).toDF(
        *layout.names
    )


@dataclass(frozen=True)
class Annotation:
    """Layout for adding columns to batches. Access is positional, so names may collide, repeat or contain dots."""

    inputs: list[int]
    kept: list[int]
    added_types: list[pa.DataType]
    schema: StructType
    names: list[str]

    @classmethod
    def prepare(
        cls, df: DataFrame, input_cols: Sequence[str | Column], added_ddl: str
    ) -> tuple[DataFrame, "Annotation"]:
        """Return the input DataFrame for the workers and the layout of their output."""
        added_schema = StructType.fromDDL(added_ddl)
        col_names = [name.lower() for name in df.columns]
        derived_cols, input_indices = [], []
        for column in input_cols:
            if isinstance(column, str) and column.lower() in col_names:
                input_indices.append(col_names.index(column.lower()))
            else:
                input_indices.append(len(col_names) + len(derived_cols))
                derived_cols.append(column)
        passthrough_indices = [
            i
            for i, name in enumerate(col_names)
            if name not in map(str.lower, added_schema.names)
        ]
        fields = [*(df.schema[i] for i in passthrough_indices), *added_schema]
        schema = StructType(
            [StructField(f"c{i}", field.dataType) for i, field in enumerate(fields)]
        )
        input_df = df.select("*", *derived_cols).toDF(
            *(f"c{i}" for i in range(len(col_names) + len(derived_cols)))
        )
        return input_df, cls(
            input_indices,
            passthrough_indices,
            to_arrow_schema(added_schema).types,
            schema,
            [field.name for field in fields],
        )

    def inputs_of(self, batch: pa.RecordBatch) -> list[pa.Array]:
        """Return the input arrays used to compute the new columns."""
        return [batch.column(i) for i in self.inputs]

    def extend(self, batch: pa.RecordBatch, columns: Sequence) -> pa.RecordBatch:
        """Return a batch with the passthrough columns followed by the new columns."""
        new_arrays = [
            pa.array(values, dtype)
            for values, dtype in zip(columns, self.added_types, strict=True)
        ]
        return pa.record_batch(
            [*(batch.column(i) for i in self.kept), *new_arrays],
            names=self.schema.names,
        )


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to UTF-8 bytes, treating nulls as empty."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def as_strings(texts: pa.Array) -> list[str]:
    """Convert texts to Python strings, treating nulls as empty and replacing invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def as_lists(
    values: np.ndarray, sizes: np.ndarray, null_mask: pa.Array | None = None
) -> pa.ListArray:
    """Build an Arrow list array from flat values and list sizes."""
    return pa.ListArray.from_arrays(
        pa.array(offsets(sizes), pa.int32()), pa.array(values), mask=null_mask
    )


def flatten(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and list sizes of an Arrow list array. Inverse of :func:`as_lists`."""
    return (
        lists.flatten().to_numpy(),
        pc.list_value_length(lists).fill_null(0).to_numpy(),
    )


def _slice_batches(batches: Iterable[pa.RecordBatch], slice_bytes: int) -> Batches:
    for batch in batches:
        row_sizes = sum(
            map(_value_bytes, batch.columns), np.full(batch.num_rows, _ROW_BYTES)
        )
        starts = run_starts(offsets(row_sizes)[:-1] // slice_bytes)
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def _value_bytes(column: pa.Array) -> np.ndarray | int:
    if column.type in (pa.string(), pa.large_string(), pa.binary(), pa.large_binary()):
        return pc.binary_length(column).fill_null(0).to_numpy()
    if pa.types.is_list(column.type):
        return 8 * pc.list_value_length(column).fill_null(0).to_numpy().astype(np.int64)
    return 0


def _tune_allocator() -> None:
    """Avoid repeated page faults on each batch's arrays, which can cost more than the computation itself.

    The C allocator keeps returning freed memory to the OS until a block of this size has been allocated and freed.
    """
    np.empty(31 << 20, np.uint8)


def _ship_library(spark: SparkSession) -> None:
    """Distribute this library with ``addPyFile`` so executors can import it without installing it."""
    package_dir = Path(storage.__file__).parent
    with _shipping_lock:
        # If the package is not a directory, it was loaded from an archive that Spark has already distributed.
        if spark.sparkContext.applicationId in _shipped_to or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        archive_name = f"{storage.unique_name('library')}.zip"
        path = storage.qualify_path(
            spark, storage.join(workspace.get_shared_folder(spark), archive_name)
        )
        storage.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_to.add(spark.sparkContext.applicationId)
