"""PCA whitening of embeddings, with a covariance matrix that is exact until the final division.

Entries are quantized to integers. Tasks then sum only the squares of centred values, for each
dimension and for each pairwise sum of dimensions. The polarisation identity

    cov(a, b) = (var(a + b) - var(a) - var(b)) / 2

recovers every cross-covariance. In floating point that difference would suffer catastrophic
cancellation; in integers it is exact, and the result does not depend on partitioning.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, expr, floor, forall, size

from proteotally.llm.batches import to_list_array, flatten_list_array
from proteotally.workspace import release_materialized, materialize

# Limits the size of the covariance matrix, which is decomposed on the driver.
MAX_DIMENSIONS = 4_096
CHUNK_ENTRIES = 1 << 17
# Partial sums are split into digits of this many bits so Spark can add them without overflow.
DIGIT_BITS = 32
WHITENED_SCHEMA = "struct<whitened: array<double>, deviation: decimal(38, 0)>"


@dataclass(frozen=True)
class Whitening:
    """The mean and principal axes of the ``n`` distinct quantized vectors in ``fit_list``.

    ``sums`` holds Python integers. The columns of ``axes`` are unit eigenvectors in descending
    order of ``variances``, each with its largest-magnitude entry positive. Zero-variance axes are
    dropped. A model loaded from a folder has no ``fit_list``.
    """

    fit_list: DataFrame | None
    steps: int
    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Whitening":
        """Load a model saved by :meth:`write`, to project new vectors onto the same axes."""
        steps, n, sums, total_variance = spark.read.parquet(f"{folder}/mean").first()
        axes_table = spark.read.parquet(f"{folder}/axes").toArrow().sort_by("component")
        axes = _to_matrix(axes_table["axis"], len(sums)).T
        variances = axes_table["variance"].to_numpy()
        sums = np.array([int(total) for total in sums], object)
        return cls(None, steps, n, sums, axes, variances, total_variance)

    def write(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new folder without loss of precision."""
        d, k = self.axes.shape
        axes = {
            "component": np.arange(k) + 1,
            "variance": self.variances,
            "axis": to_list_array(self.axes.T.ravel(), np.arange(k + 1) * d),
        }
        mean = {
            "steps": [self.steps],
            "n": [self.n],
            "sums": pa.array([list(map(str, self.sums))], pa.list_(pa.string())),
            "total_variance": [self.total_variance],
        }
        for name, columns in {"axes": axes, "mean": mean}.items():
            spark.createDataFrame(pa.table(columns)).write.parquet(f"{folder}/{name}")

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each axis."""
        return [float(variance / self.total_variance) for variance in self.variances]

    def whiten(self, embeddings: DataFrame) -> DataFrame:
        """Return ``vec_id, whitened, deviation`` for each row kept by :func:`quantize_embeddings`.

        ``whitened`` has one coordinate per axis. ``deviation`` is the exact squared distance from
        the mean, times ``n`` squared, or null if that exceeds 38 digits. Vectors are truncated or
        zero-padded to the fitted dimension. Duplicate rows and null ids are preserved.
        """
        quantized = quantize_embeddings(embeddings, self.steps)
        result = self._transform(_pad_or_truncate(len(self.sums))).alias("result")
        return quantized.select("vec_id", result).select("vec_id", "result.*")

    def identity_error(self, embeddings: DataFrame | None = None) -> float:
        """Return the maximum absolute difference between the whitened covariance and the identity.

        The covariance is measured on ``fit_list`` by default. If ``embeddings`` is given, it is
        measured on those instead, around the fitted mean, so the error indicates drift from the
        model. Returns 0 if there are no vectors or no axes.
        """
        vectors, k = self.fit_list, len(self.variances)
        if embeddings is not None:
            x = _pad_or_truncate(len(self.sums)).alias("x")
            vectors = quantize_embeddings(embeddings, self.steps).select(x).distinct()
        if vectors is None:
            raise ValueError("a model without its fit list needs embeddings to measure")
        if not k:
            return 0.0
        whitened = vectors.select(self._transform(col("x")).whitened.alias("x"))
        products = whitened.mapInArrow(
            partial(_sum_outer_products, k=k), "entry long, total double, n long"
        )
        means = (
            products.filter("n > 0")
            .groupBy("entry")
            .agg(F.sum("total") / F.sum("n"))
            .toArrow()
        )
        entries, values = (column.to_numpy() for column in means.columns)
        return float(np.abs(values - np.eye(k).ravel()[entries]).max(initial=0))

    def _transform(self, x: Column) -> Column:
        n = self.n
        sums = self.sums
        scaled_axes = self.axes / np.sqrt(self.variances)

        def transform(vectors: pa.Array) -> pa.Array:
            return _whiten(_to_matrix(vectors, len(sums)), n, sums, scaled_axes)

        # Mark the UDF nondeterministic so the optimizer does not rerun it for each use of its result.
        return arrow_udf(transform, WHITENED_SCHEMA).asNondeterministic()(x)


def quantize_embeddings(embeddings: DataFrame, steps: int) -> DataFrame:
    """Return ``vec_id, x`` with ``floor(steps * c)`` for each entry c, clamped to the int64 range.

    Rows whose ``embedding`` is null or has a null or non-finite entry are dropped.
    """
    is_finite = forall(
        "embedding", lambda entry: F.abs(entry.cast("double")) < math.inf
    )
    x = F.transform("embedding", lambda entry: floor(steps * entry.cast("double")))
    return embeddings.filter(is_finite).select("vec_id", x.alias("x"))


def fit_whitening(
    embeddings: DataFrame, components: int | None = None, steps: int = 256
) -> Whitening:
    """Fit up to ``components`` axes (all by default), quantizing to ``steps`` levels per unit.

    Quantized vectors are deduplicated so that duplicates do not bias the axes. Shorter vectors are
    zero-padded. Equal variances give an arbitrary orthonormal basis of their eigenspace. Input that
    is empty or has a single distinct vector produces no axes. Other columns are ignored.
    """
    vectors = materialize(quantize_embeddings(embeddings, steps).select("x").distinct())
    n, min_dim, d = vectors.agg(count("*"), F.min(size("x")), F.max(size("x"))).first()
    if not d:
        return Whitening(
            vectors, steps, n, np.zeros(0, object), np.eye(0), np.zeros(0), 0.0
        )
    if d > MAX_DIMENSIONS:
        raise ValueError(f"vectors may have up to {MAX_DIMENSIONS} entries, not {d}")
    if min_dim < d:
        unpadded = vectors
        vectors = materialize(vectors.select(_pad_or_truncate(d).alias("x")).distinct())
        n = vectors.count()
        release_materialized(unpadded)
    sums = _aggregate_exact_sums(vectors, d, _sum_columns)
    covariance = compute_covariance_by_polarisation(vectors, n, sums)
    variances, axes = np.linalg.eigh(covariance)
    top_indices = np.flatnonzero(variances > variances[-1] * d * np.finfo(float).eps)[
        ::-1
    ][:components]
    axes = axes[:, top_indices]
    axes *= np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(top_indices))])
    return Whitening(
        vectors, steps, n, sums, axes, variances[top_indices], float(covariance.trace())
    )


def compute_covariance_by_polarisation(
    vectors: DataFrame, n: int, sums: np.ndarray
) -> np.ndarray:
    """Return the population covariance of ``n`` integer vectors ``x`` with column sums ``sums``."""
    d = len(sums)
    centre, remainder = _split_mean(n, sums)
    i, j = np.triu_indices(d)
    squares = _aggregate_exact_sums(
        vectors, d, partial(_sum_centred_squares, centre=centre)
    )
    # n^2 times each variance, corrected for the remainder left by centring on the rounded mean.
    scaled_variances = (
        n * squares - np.where(i == j, remainder[i], remainder[i] + remainder[j]) ** 2
    )
    diagonal = scaled_variances[i == j]
    numerators = np.where(
        i == j, 2 * scaled_variances, scaled_variances - diagonal[i] - diagonal[j]
    )
    covariance = np.empty((d, d))
    covariance[i, j] = covariance[j, i] = numerators / (2 * n * n)
    return covariance


def _pad_or_truncate(d: int) -> Column:
    return expr(
        f"IF(size(x) = {d}, x, slice(concat(x, array_repeat(0L, {d})), 1, {d}))"
    )


def _split_mean(n: int, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean rounded to the nearest integers, and the remainder ``sums - n * centre``."""
    centre = (2 * sums + n) // (2 * max(n, 1))
    return centre, sums - n * centre


def _to_matrix(vectors: pa.Array, d: int) -> np.ndarray:
    return flatten_list_array(vectors)[0].reshape(len(vectors), d)


def _max_abs(values: np.ndarray) -> int:
    return max(int(values.max(initial=0)), -int(values.min(initial=0)))


def _select_integer_dtype(max_value: int) -> type:
    """Return int64 if it can hold ``max_value``, otherwise object for arbitrary-precision ints."""
    return np.int64 if max_value < 1 << 63 else object


def _centre_vectors(x: np.ndarray, centre: np.ndarray) -> np.ndarray:
    dtype = _select_integer_dtype(_max_abs(x) + _max_abs(centre))
    return x.astype(dtype) - centre.astype(dtype)


def _sum_columns(x: np.ndarray) -> np.ndarray:
    return x.astype(_select_integer_dtype(_max_abs(x) * len(x))).sum(axis=0)


def _sum_centred_squares(x: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Sum the centred squares of each dimension and each pairwise sum, in upper-triangular order."""
    centred = _centre_vectors(x, centre)
    dimensions = centred.T.astype(
        _select_integer_dtype(4 * _max_abs(centred) ** 2 * len(x)), order="C"
    )
    totals = []
    for i, values in enumerate(dimensions):
        pair_sums = dimensions[i:] + values
        pair_sums[0] = values
        totals.append(np.einsum("ij,ij->i", pair_sums, pair_sums))
    return np.concatenate(totals)


def _aggregate_exact_sums(
    vectors: DataFrame, d: int, summarize: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply ``summarize`` to each chunk of vectors and sum the results with arbitrary precision."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in filter(len, batches):
            x = _to_matrix(batch["x"], d)
            for subtotal in map(
                summarize, np.array_split(x, -(-x.size // CHUNK_ENTRIES))
            ):
                total = (
                    total.astype(
                        _select_integer_dtype(_max_abs(total) + _max_abs(subtotal))
                    )
                    + subtotal
                )
        entries = np.arange(len(total))
        signs = np.sign(total)
        for shift in range(0, _max_abs(total).bit_length() + 1, DIGIT_BITS):
            digits = (signs * ((abs(total) >> shift) % (1 << DIGIT_BITS))).astype(
                np.int64
            )
            shifts = np.full(len(total), shift)
            yield pa.record_batch({"entry": entries, "shift": shifts, "digit": digits})

    digits = vectors.mapInArrow(
        sum_partition, "entry bigint, shift bigint, digit bigint"
    )
    digit_sums = digits.groupBy("entry", "shift").sum("digit").toArrow()
    entries, shifts, values = (column.to_numpy() for column in digit_sums.columns)
    totals = np.zeros(entries.max() + 1, object)
    np.add.at(totals, entries, values.astype(object) << shifts.astype(object))
    return totals


def _whiten(
    x: np.ndarray, n: int, sums: np.ndarray, scaled_axes: np.ndarray
) -> pa.StructArray:
    centre, remainder = _split_mean(n, sums)
    centred = _centre_vectors(x, centre)
    whitened = (
        centred.astype(float) - (remainder / max(n, 1)).astype(float)
    ) @ scaled_axes
    dtype = _select_integer_dtype(
        (_max_abs(centred) + 1) * (_max_abs(centred) + n) * len(sums)
    )
    centred = centred.astype(dtype)
    squared_norms = (centred * centred).sum(axis=1)
    cross_terms = centred @ remainder.astype(dtype)
    deviations = (
        n * n * squared_norms.astype(object)
        - 2 * n * cross_terms.astype(object)
        + remainder @ remainder
    )
    fields = {
        "whitened": to_list_array(
            whitened.ravel(), np.arange(len(x) + 1) * scaled_axes.shape[1]
        ),
        "deviation": pa.array(
            np.where(deviations < 10**38, deviations, None), pa.decimal128(38)
        ),
    }
    return pa.StructArray.from_arrays(fields.values(), list(fields))


def _sum_outer_products(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    total = np.zeros(k * k)
    n = np.zeros(k * k, np.int64)
    for batch in batches:
        whitened = _to_matrix(batch["x"], k)
        total += (whitened.T @ whitened).ravel()
        n += len(batch)
    yield pa.record_batch({"entry": np.arange(k * k), "total": total, "n": n})
