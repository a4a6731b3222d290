"""Helpers for running NumPy kernels over Arrow batches with bounded memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from proteotally.session import get_parallelism

SLICE_BYTES = 2 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * SLICE_BYTES
RESULT_BYTES = 64 << 10

TextKernel = Callable[[pa.Array], pa.Array]
GroupKernel = Callable[[pa.RecordBatch], pa.RecordBatch | None]


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a size.

    Kernels process slices anyway, and each default-sized batch of full texts is held in several
    copies outside the executor's heap.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices of about ``SLICE_BYTES`` of text each, without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    split_points = (
        np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // SLICE_BYTES)) + 1
    )
    return (
        slice(*bounds)
        for bounds in pairwise([0, *split_points, len(texts)])
        if len(texts)
    )


def make_text_udf(
    kernel_factory: Callable[[], TextKernel], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF for a text column that builds its kernel once per task.

    Nulls are treated as empty strings.
    """

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for texts in batches:
            for row_slice in iter_text_slices(texts):
                yield kernel(texts[row_slice].fill_null(""))

    # Mark as nondeterministic so the optimizer does not rerun the UDF for a filter on its result.
    return arrow_udf(apply_kernel, return_type).asNondeterministic()


def iter_key_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch for each run of consecutive rows with equal numeric ``keys``."""
    chunks, current_key = [], None
    for batch in filter(len, batches):
        key_values = np.column_stack([batch[key].to_numpy() for key in keys])
        split_points = (
            np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
        )
        for start, end in pairwise([0, *split_points.tolist(), len(batch)]):
            key = key_values[start].tolist()
            if chunks and key != current_key:
                yield _concat_batches(chunks)
                chunks = []
            current_key = key
            chunks.append(batch.slice(start, end - start))
    if chunks:
        yield _concat_batches(chunks)


def map_groups(
    df: DataFrame, keys: Sequence[str], kernel: GroupKernel, schema: str
) -> DataFrame:
    """Apply ``kernel`` to each group, like ``applyInArrow`` but without its per-group overhead.

    The caller must bound the group size.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results, buffered_bytes = [], 0
        for result in filter(None, map(kernel, iter_key_groups(batches, keys))):
            results.append(result)
            buffered_bytes += result.get_total_buffer_size()
            if buffered_bytes >= RESULT_BYTES:
                yield _concat_batches(results)
                results, buffered_bytes = [], 0
        if results:
            yield _concat_batches(results)

    partitioned_df = df.repartition(get_parallelism(df.sparkSession), *keys)
    return partitioned_df.sortWithinPartitions(*keys).mapInArrow(map_partition, schema)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def list_offsets(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the offsets of a list column, treating null lists as empty."""
    return sizes_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a list column. Values must not be null."""
    return pc.list_flatten(lists).to_numpy(), list_offsets(lists)


def _concat_batches(batches: Sequence[pa.RecordBatch]) -> pa.RecordBatch:
    return batches[0] if len(batches) == 1 else pa.concat_batches(list(batches))
