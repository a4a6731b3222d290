"""Table partitioning by a single column, with partition pruning and filter pushdown for joins.

Each key maps to a position: the value itself for integers, or a hash bucket for strings. A slice
is a partition that holds an aligned range of positions, such as the directory ``slice=4096-8191``.
"""

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat_ws,
    explode,
    lit,
    pmod,
    xxhash64,
)

from proteotally.operators.bloom import BloomFilter

SLICE_COLUMN = "slice"
HASH_BUCKETS = 1 << 20

# During a lookup, listing one more slice costs about as much as reading this many more rows.
ROWS_PER_LISTING = 1_000

# Maximum number of values in an IN filter, which is pushed down so the scan can skip Parquet pages.
MAX_PUSHDOWN_VALUES = 1_000
# A Bloom filter is broadcast to every executor, so it needs this many rows per value to pay off.
FILTERED_ROWS_PER_VALUE = 8


def compute_slice_width(n_rows: int, n_positions: int = HASH_BUCKETS) -> int:
    """Return the positions per slice, balancing the cost of listing all slices and reading one.

    A million rows get about 30 slices, and ten billion about 3,000.
    """
    n_slices = math.sqrt(max(n_rows / ROWS_PER_LISTING, 1))
    return 1 << round(math.log2(max(n_positions / n_slices, 1)))


def compute_slice_id(df: DataFrame, column: str, width: int) -> Column:
    """Return an expression for each row's slice ID, derived from ``column``."""
    is_string = dict(df.dtypes)[column] == "string"
    position = pmod(xxhash64(column), lit(HASH_BUCKETS)) if is_string else col(column)
    range_start = position - position % width
    return concat_ws("-", range_start, range_start + (width - 1))


def with_slice_metadata(df: DataFrame, column: str, widths: Iterable[int]) -> DataFrame:
    """Record the source ``column`` and slice ``widths`` as metadata for :func:`prune_slices`."""
    return df.withMetadata(
        SLICE_COLUMN, {"column": column, "widths": sorted(set(widths))}
    )


def prune_slices(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Restrict ``df`` to the slices that can contain a key in ``keys_df``.

    Tables that are not sliced by a column of ``keys_df`` are not filtered. Joining on the keys'
    slice IDs triggers dynamic partition pruning. The number of IDs is bounded by the table's
    partition count, regardless of the number of keys.
    """
    layout = df.schema[SLICE_COLUMN].metadata if SLICE_COLUMN in df.columns else {}
    if not layout.get("widths") or layout["column"] not in keys_df.columns:
        return df.drop(SLICE_COLUMN)
    slice_ids = array(
        *[
            compute_slice_id(keys_df, layout["column"], width)
            for width in layout["widths"]
        ]
    )
    # Dynamic partition pruning requires a predicate on the build side, so add an always-true one.
    slices = (
        keys_df.select(explode(slice_ids).alias(SLICE_COLUMN))
        .filter(col(SLICE_COLUMN) > "")
        .distinct()
    )
    return df.join(broadcast(slices), SLICE_COLUMN).drop(SLICE_COLUMN)


def push_down_in_filter(df: DataFrame, keys_df: DataFrame, column: str) -> DataFrame:
    """Push down an IN filter on the keys in ``keys_df`` so a scan of sorted files can skip pages.

    This is only an optimization for a later join with the keys. With too many keys for an IN list,
    every page is read, but a Bloom filter still drops nearly all non-matching rows before the
    shuffle. If the rows do not far outnumber the keys, the shuffle is cheaper than the Bloom
    filter and ``df`` is returned unfiltered.
    """
    key_rows = (
        keys_df.select(column)
        .dropna()
        .distinct()
        .limit(MAX_PUSHDOWN_VALUES + 1)
        .collect()
    )
    if len(key_rows) > MAX_PUSHDOWN_VALUES:
        use_bloom_filter = df.count() >= FILTERED_ROWS_PER_VALUE * keys_df.count()
        return BloomFilter(keys_df, column).passed(df) if use_bloom_filter else df
    return df.filter(col(column).isin([value for (value,) in key_rows]))
