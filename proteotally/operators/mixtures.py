"""Maximum-likelihood estimation of each isolate's share of each sample.

A sample is modelled as a mixture of the isolates' cluster profiles, so a cluster shared by related
isolates is apportioned using the evidence from all other clusters. The problem is convex and is
solved by a primal-dual interior-point method (Koenker and Mizera, 2014), which needs only the
gradient and an isolate-by-isolate Hessian. Both are sums over clusters, so a sample of any size can
be processed in blocks.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from proteotally.functions.kernels import register_pickle_by_value
from proteotally.operators.skew import fan_out_join
from proteotally.workspace import release_materialized, materialize

register_pickle_by_value(__name__)

# Approximate per-task limits on (cluster, isolate) pairs and on dense matrix cells.
BLOCK_ENTRIES = 2_000_000
DENSE_CELLS = 1 << 21
MAX_ITERATIONS = 200

# ``slack`` is the dual variable of a share, and ``gap`` is an upper bound on the optimality gap.
FIT_SCHEMA = (
    "sample_id string, isolate string, mixture_share double, slack double,"
    " log_likelihood double, gap double"
)
PARTIAL_STATS_SCHEMA = (
    "sample_id string, isolate string, other string, curvature double, value double"
)


def fit_isolate_mixtures(
    abundance: DataFrame, profiles: DataFrame, tolerance: float = 1e-5
) -> DataFrame:
    """Estimate the mixture share for each sample and isolate that have a cluster in common.

    Returns ``sample_id, isolate, mixture_share, known_share, log_likelihood``. ``profiles`` has
    each ``isolate``'s ``sum_proportion`` per cluster. ``known_share`` is the fraction of the
    sample's abundance on clusters of any isolate, and ``log_likelihood`` is the mean log
    probability of that fraction, guaranteed to be within ``tolerance`` of its maximum. Isolates
    with identical profiles get equal shares. Both inputs are read several times.
    """
    totals = profiles.groupBy("isolate").agg(F.sum("sum_proportion").alias("total"))
    probabilities = profiles.join(materialize(totals), "isolate").selectExpr(
        "isolate", "sseqid", "sum_proportion / total AS chance"
    )
    weights = abundance.selectExpr(
        "sample_id", "sseqid", "sseqid_proportion_sum AS weight"
    )
    sample_stats = materialize(
        weights.join(materialize(profiles.groupBy("sseqid").count()), "sseqid", "left")
        .groupBy("sample_id")
        .agg(
            expr("sum(weight) AS total"),
            expr("sum(weight) FILTER (WHERE count > 0) AS known"),
            expr(f"ceil(sum(count) / {BLOCK_ENTRIES}) AS n_blocks"),
        )
    )
    bucketed_weights = weights.join(sample_stats, "sample_id").selectExpr(
        "sample_id",
        "sseqid",
        "weight / known AS weight",
        "n_blocks",
        "pmod(xxhash64(sseqid), n_blocks) AS block",
    )
    entries = materialize(
        fan_out_join(bucketed_weights, probabilities, "sseqid", ["sample_id"])
    )

    fits = entries.filter("n_blocks = 1").groupBy("sample_id")
    fits = fits.applyInArrow(lambda block: _fit_block(block, tolerance), FIT_SCHEMA)
    if not sample_stats.filter("n_blocks > 1").isEmpty():
        fits = fits.union(_fit_across_blocks(entries.filter("n_blocks > 1"), tolerance))
    return fits.join(sample_stats, "sample_id").selectExpr(
        "sample_id",
        "isolate",
        "mixture_share",
        "known / total AS known_share",
        "log_likelihood",
    )


def _fit_across_blocks(entries: DataFrame, tolerance: float) -> DataFrame:
    """Fit multi-block samples like ``_fit_block``, with one pass over unconverged ones per step."""
    block_keys = ["sample_id", "block"]
    block_isolates = materialize(entries.select(*block_keys, "isolate").distinct())
    pairs = block_isolates.drop("block").distinct()
    fits = materialize(
        pairs.groupBy("sample_id").applyInArrow(
            lambda sample_pairs: _initialize_fit(sample_pairs), FIT_SCHEMA
        )
    )
    for _ in range(MAX_ITERATIONS):
        unconverged = fits.filter(col("gap") > tolerance)
        if unconverged.isEmpty():
            return fits
        shares = block_isolates.join(unconverged, ["sample_id", "isolate"])
        stats = (
            entries.join(unconverged.select("sample_id").distinct(), "sample_id")
            .groupBy(*block_keys)
            .cogroup(shares.groupBy(*block_keys))
            .applyInArrow(
                lambda block, fit: _compute_partial_stats(block, fit),
                PARTIAL_STATS_SCHEMA,
            )
            .groupBy("sample_id", "isolate", "other")
            .agg(F.sum("curvature").alias("curvature"), F.sum("value").alias("value"))
        )
        updated = stats.groupBy("sample_id").cogroup(unconverged.groupBy("sample_id"))
        updated = updated.applyInArrow(
            lambda terms, fit: _update_fit(
                fit, _merge_partial_stats(terms, fit), tolerance
            ),
            FIT_SCHEMA,
        )
        previous = fits
        fits = materialize(updated.union(fits.filter(col("gap") <= tolerance)))
        release_materialized(previous)
    raise ArithmeticError(f"a mixture did not converge in {MAX_ITERATIONS} steps")


class _LikelihoodStats(NamedTuple):
    """The log-likelihood and its negative Hessian. The gradient is ``curvature @ shares``."""

    value: float
    curvature: np.ndarray


def _get_isolate_indices(names: pa.ChunkedArray, fit: pa.Table) -> np.ndarray:
    return pc.index_in(names, fit["isolate"]).to_numpy()


def _initialize_fit(pairs: pa.Table) -> pa.Table:
    fit = pairs.group_by(["sample_id", "isolate"]).aggregate([]).sort_by("isolate")
    ones = np.ones(len(fit))
    return _build_fit_table(fit, ones / len(fit), ones, 0.0, np.inf)


def _build_fit_table(
    pairs: pa.Table, shares: np.ndarray, slack: np.ndarray, value: float, gap: float
) -> pa.Table:
    key_columns = {name: pairs[name] for name in ("sample_id", "isolate")}
    metric_columns = {
        "log_likelihood": np.full(len(pairs), value),
        "gap": np.full(len(pairs), gap),
    }
    return pa.table(
        key_columns | {"mixture_share": shares, "slack": slack} | metric_columns
    )


def _make_evaluator(
    block: pa.Table, fit: pa.Table
) -> Callable[[np.ndarray], _LikelihoodStats]:
    """Return a function from the shares of the isolates in ``fit`` to the block's partial sums."""
    block = block.sort_by("sseqid")
    cluster_indices = (
        block["sseqid"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    isolate_indices = _get_isolate_indices(block["isolate"], fit)
    probabilities = block["chance"].to_numpy()
    weights = block["weight"].to_numpy()[
        np.flatnonzero(np.diff(cluster_indices, prepend=-1))
    ]
    chunk_size = max(DENSE_CELLS // len(fit), 1)
    chunk_bounds = cluster_indices.searchsorted(
        range(0, len(weights) + chunk_size, chunk_size)
    )

    def evaluate(shares: np.ndarray) -> _LikelihoodStats:
        likelihoods = np.bincount(
            cluster_indices, probabilities * shares[isolate_indices]
        )
        scaled = probabilities * (np.sqrt(weights) / likelihoods)[cluster_indices]
        curvature = 0
        for chunk in map(slice, chunk_bounds[:-1], chunk_bounds[1:]):
            dense = np.zeros((min(chunk_size, len(weights)), len(fit)))
            dense[cluster_indices[chunk] % chunk_size, isolate_indices[chunk]] = scaled[
                chunk
            ]
            curvature += dense.T @ dense
        return _LikelihoodStats(weights @ np.log(likelihoods), curvature)

    return evaluate


def _update_fit(fit: pa.Table, sums: _LikelihoodStats, tolerance: float) -> pa.Table:
    """Record the optimality gap, and take one interior-point step if it exceeds ``tolerance``.

    By Jensen's inequality, the gap is at most the log of the largest gradient entry.
    """
    shares = fit["mixture_share"].to_numpy()
    slack = fit["slack"].to_numpy()
    gradient = sums.curvature @ shares
    if (gap := np.log(gradient.max())) > tolerance:
        barrier = max(
            0.1 * shares @ slack / len(shares), 1e-3 * tolerance / len(shares)
        )
        newton_matrix = sums.curvature * np.outer(shares, shares) + np.diag(
            shares * slack
        )
        relative_step = np.linalg.solve(
            newton_matrix, shares * (gradient - 1) + barrier
        )
        slack = np.maximum(barrier / shares - slack * relative_step, 0.05 * slack)
        shares = shares * (1 + relative_step / max(1, -relative_step.min() / 0.95))
        shares /= shares.sum()
    return _build_fit_table(fit, shares, slack, sums.value, gap)


def _fit_block(block: pa.Table, tolerance: float) -> pa.Table:
    fit = _initialize_fit(block)
    evaluate = _make_evaluator(block, fit)
    for _ in range(MAX_ITERATIONS):
        fit = _update_fit(fit, evaluate(fit["mixture_share"].to_numpy()), tolerance)
        if fit["gap"][0].as_py() <= tolerance:
            return fit
    raise ArithmeticError(f"a mixture did not converge in {MAX_ITERATIONS} steps")


def _compute_partial_stats(block: pa.Table, fit: pa.Table) -> pa.Table:
    """Return the block's nonzero curvature entries, with its log-likelihood on the first row."""
    sums = _make_evaluator(block, fit)(fit["mixture_share"].to_numpy())
    row_indices, column_indices = np.nonzero(sums.curvature)
    return pa.table(
        {
            "sample_id": fit["sample_id"].take(row_indices),
            "isolate": fit["isolate"].take(row_indices),
            "other": fit["isolate"].take(column_indices),
            "curvature": sums.curvature[row_indices, column_indices],
            "value": sums.value * (np.arange(len(row_indices)) == 0),
        }
    )


def _merge_partial_stats(terms: pa.Table, fit: pa.Table) -> _LikelihoodStats:
    curvature = np.zeros((len(fit), len(fit)))
    curvature[
        _get_isolate_indices(terms["isolate"], fit),
        _get_isolate_indices(terms["other"], fit),
    ] = terms["curvature"]
    return _LikelihoodStats(pc.sum(terms["value"]).as_py(), curvature)
