"""Sketches and summary statistics whose size does not grow with sequencing depth."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    expr,
    hll_sketch_agg,
    inline,
    lit,
    percentile_approx,
    xxhash64,
)

from proteotally.functions.kernels import register_pickle_by_value
from proteotally.functions.scores import is_mapped, uniform_hash
from proteotally.operators.skew import fan_out_join
from proteotally.session import get_parallelism
from proteotally.workspace import materialize

register_pickle_by_value(__name__)

# 2^14 registers give a standard error of 0.8%.
HLL_PRECISION = 14

# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# This sketch size gives Jaccard estimates a standard error of at most 0.007.
SKETCH_CLUSTERS = 8_192

# A pair collides in some LSH band with probability 99.9% at similarity 0.4, and 2.5% at 0.1.
BANDS, BAND_WIDTH = 256, 4


def estimate_richness(hits: DataFrame) -> DataFrame:
    """Count mapped hits and estimate distinct reads and clusters, per sample and for the study.

    The study total has a null ``sample_id`` and uses the union of the per-sample sketches. Only
    HyperLogLog sketches are shuffled.
    """
    sketches = (
        hits.filter(expr("qseqid IS NOT NULL AND sseqid IS NOT NULL") & is_mapped())
        .groupBy("sample_id")
        .agg(
            count("*").alias("n_hits"),
            hll_sketch_agg(xxhash64("sample_id", "qseqid"), HLL_PRECISION).alias(
                "reads"
            ),
            hll_sketch_agg(xxhash64("sseqid"), HLL_PRECISION).alias("clusters"),
        )
    )
    study_total = sketches.selectExpr(
        "NULL",
        "coalesce(sum(n_hits), 0)",
        "hll_union_agg(reads)",
        "hll_union_agg(clusters)",
    )
    return sketches.union(study_total).selectExpr(
        "sample_id",
        "n_hits",
        "hll_sketch_estimate(reads) AS approx_reads",
        "hll_sketch_estimate(clusters) AS approx_clusters",
    )


def estimate_abundance_quantiles(
    abundance: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Return approximate percentiles of isolate abundance per source, without interpolation."""
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        abundance.groupBy("type")
        .agg(
            lit(list(percentiles)).alias("percent"),
            count("*").alias("n_values"),
            percentile_approx("sum_proportion", quantiles, QUANTILE_ACCURACY).alias(
                "abundance"
            ),
        )
        .select("type", "n_values", inline(arrays_zip("percent", "abundance")))
        .select("type", "percent", "n_values", "abundance")
    )


def find_heavy_hitters(weighted_hits: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the clusters with at least ``min_share`` of the total weight, and their ``share``.

    Map-side aggregation already reduces the hits to one row per cluster, so approximating would
    gain nothing. The shares are exact, with a floating-point tolerance at the threshold.
    """
    totals = weighted_hits.groupBy("sseqid").agg(F.sum("proportion").alias("weight"))
    share = col("weight") / totals.agg(F.sum("weight")).scalar()
    return totals.select("sseqid", share.alias("share")).filter(
        col("share") >= min_share - 1e-9
    )


def build_sample_sketches(abundance: DataFrame) -> DataFrame:
    """Return ``sample_id, size, sketch`` for each sample.

    A sketch holds the hashes of about ``SKETCH_CLUSTERS`` clusters, chosen by hash-based sampling.
    """
    cluster_counts = materialize(
        abundance.groupBy("sample_id").agg(count("*").alias("size"))
    )
    return materialize(
        abundance.join(cluster_counts, "sample_id")
        .filter(uniform_hash("sseqid") * col("size") < SKETCH_CLUSTERS)
        .groupBy("sample_id", "size")
        .agg(collect_list(xxhash64("sseqid")).alias("sketch"))
    )


def find_candidate_pairs(sketches: DataFrame) -> DataFrame:
    """Return the pairs ``sample_a < sample_b`` whose MinHash signatures match in any LSH band."""
    band_keys = arrow_udf(_compute_band_keys, "array<bigint>")("sketch")
    sample_bands = materialize(sketches.select("sample_id", explode(band_keys)))
    left, right = (sample_bands.toDF(name, "band") for name in ("sample_a", "sample_b"))
    collisions = fan_out_join(left, right, "band", ["sample_a"]).filter(
        "sample_a < sample_b"
    )
    return collisions.select("sample_a", "sample_b").distinct()


def find_similar_samples(abundance: DataFrame, min_jaccard: float = 0.35) -> DataFrame:
    """Return sample pairs whose cluster sets have estimated Jaccard similarity >= ``min_jaccard``.

    Only pairs from :func:`find_candidate_pairs` are scored. The smaller sample's sketch covers a
    wider hash range, so the intersection is estimated from the fraction of the larger sample's
    sketch that it contains. The result is exact for samples that fit entirely in a sketch.
    """
    sketches = build_sample_sketches(abundance)
    pairs = find_candidate_pairs(sketches).repartition(
        get_parallelism(abundance.sparkSession)
    )
    sketch_lookup = sketches.selectExpr(
        "sample_id", "sketch", "struct(size, size(sketch) AS held)"
    )
    for side in "ab":
        pairs = pairs.join(
            sketch_lookup.toDF(f"sample_{side}", f"sketch_{side}", side),
            f"sample_{side}",
        )
    intersection_expr = "size(array_intersect(sketch_a, sketch_b)) * greatest(a, b).size / greatest(a, b).held"
    capped_expr = f"least({intersection_expr}, a.size, b.size) AS shared"
    overlaps = pairs.selectExpr(
        "sample_a", "sample_b", capped_expr, "a.size + b.size AS sizes"
    )
    return (
        materialize(overlaps)
        .selectExpr(
            "sample_a", "sample_b", "shared / (sizes - shared) AS approx_jaccard"
        )
        .filter(col("approx_jaccard") >= min_jaccard)
    )


def _compute_band_keys(sketches: pa.Array) -> pa.Array:
    """Compute a one-permutation MinHash signature per sketch and hash each band to an LSH key.

    Empty bins are filled with the minimum under a per-bin hash function (Dahlgaard et al., 2017).
    """
    n_bins = BANDS * BAND_WIDTH
    max_hash = np.iinfo(np.uint64).max
    multipliers = np.random.default_rng(0).integers(
        max_hash, size=n_bins, dtype=np.uint64
    ) | np.uint64(1)
    band_keys = []
    for sketch in sketches:
        hashes = sketch.values.to_numpy().view(np.uint64)
        signature = np.full(n_bins, max_hash, np.uint64)
        np.minimum.at(signature, hashes % np.uint64(n_bins), hashes)
        empty_bins = signature == max_hash
        signature[empty_bins] = (multipliers[empty_bins, None] * hashes).min(axis=1)
        band_keys.append(
            (signature * multipliers).reshape(BANDS, -1).sum(axis=1).view(np.int64)
        )
    return pa.array(band_keys, pa.list_(pa.int64()))
