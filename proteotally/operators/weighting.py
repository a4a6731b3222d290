"""Compute protein cluster abundance from alignment hits.

For each read, hits scoring at least ``top_x`` percent of its best score are retained, and the
read's weight of 1 is split equally among them. A cluster's abundance is the sum of its hit weights.
All per-read steps share one shuffle, and the sums are partially aggregated before the second.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    lit,
    rand,
    substring_index,
    xxhash64,
)

from proteotally.functions.scores import (
    DEFAULT_TOP_X,
    is_mapped,
    is_within_top_x,
    is_valid_hit,
)
from proteotally.operators.bloom import BloomFilter
from proteotally.operators.skew import (
    AttachFn,
    GroupTransform,
    SkewAwareGroups,
    get_probe_fraction,
)
from proteotally.schemas import (
    ASSEMBLED,
    ISOLATE_KEYS,
    ISOLATE_HITS_SCHEMA,
    READS,
    SAMPLE,
)
from proteotally.workspace import materialize


def exclude_samples(df: DataFrame, excluded: Iterable[str | None]) -> DataFrame:
    """Filter out the listed samples. IDs must match exactly, and null entries are ignored."""
    return df.filter(
        ~col("sample_id").isin(
            [sample_id for sample_id in excluded if sample_id is not None]
        )
    )


def flag_mapped(hits: DataFrame) -> DataFrame:
    """Add a ``mapped`` column, which is false for rows that represent unmapped reads."""
    return hits.withColumn("mapped", is_mapped())


def combine_sources(assembled_hits: DataFrame, read_hits: DataFrame) -> DataFrame:
    """Union the isolate hits from both sources into one schema, with the source in ``type``.

    A read's strand is appended to its name, so each strand is treated as a separate query.
    ``query_isolate`` is the prefix before the first ``|`` of an assembled protein's name. It is
    informational only: hits are attributed by the ``isolate`` column.
    """
    assembled_df = assembled_hits.withColumns(
        {"type": lit(ASSEMBLED), "query_isolate": substring_index("qseqid", "|", 1)}
    )
    reads_df = read_hits.withColumns(
        {
            "type": lit(READS),
            "query_isolate": col("isolate"),
            "qseqid": expr("concat(qseqid, coalesce(qstrand, ''))"),
        }
    )
    return assembled_df.selectExpr(*ISOLATE_HITS_SCHEMA).union(
        reads_df.selectExpr(*ISOLATE_HITS_SCHEMA)
    )


def apply_per_read(
    hits: DataFrame,
    group_keys: Sequence[str],
    transform: GroupTransform,
    reads: SkewAwareGroups | None = None,
) -> DataFrame:
    """Add each read's ``top_score`` to the valid hits, then apply ``transform(df, attach)``.

    The hits are sampled to detect skewed reads unless ``reads`` is provided.
    """

    def transform_with_top_score(df: DataFrame, attach: AttachFn) -> DataFrame:
        return transform(attach(df, top_score=F.max("bitscore")), attach)

    valid_hits = hits.filter(is_valid_hit(hits.columns))
    return (reads or SkewAwareGroups(valid_hits, [*group_keys, "qseqid"])).apply(
        valid_hits, transform_with_top_score
    )


def weigh_hits(
    hits: DataFrame,
    group_keys: Sequence[str],
    top_x: float = DEFAULT_TOP_X,
    pair_fanout: bool = False,
    reads: SkewAwareGroups | None = None,
) -> DataFrame:
    """Filter to each read's top-scoring hits and add ``top_score, n_hits, perc, proportion``.

    Each row is filtered on its own score. With ``pair_fanout``, a (read, cluster) pair with k rows,
    m of them within ``top_x``, yields k * m rows instead. This matches databases whose scores were
    joined back on that pair.
    """
    is_top_hit = is_within_top_x(top_x)
    pair_keys = [*group_keys, "qseqid", "sseqid"]

    def filter_top_hits(df: DataFrame, attach: AttachFn) -> DataFrame:
        top_hits = df.filter(is_top_hit)
        if pair_fanout:
            top_hits = df.join(top_hits.select(*pair_keys), pair_keys).select(
                *df.columns
            )
        return attach(top_hits, n_hits=count("*"))

    return with_weights(apply_per_read(hits, group_keys, filter_top_hits, reads))


def weigh_hits_for_clusters(
    hits: DataFrame,
    clusters: DataFrame,
    group_keys: Sequence[str],
    top_x: float = DEFAULT_TOP_X,
) -> DataFrame:
    """Return all :func:`weigh_hits` rows whose ``sseqid`` is in ``clusters``, plus false positives.

    A hit's weight depends on all hits of its read, so the cluster filter cannot be pushed down.
    Instead, the scan that samples for skewed reads also records the reads that hit a target cluster,
    and only those are shuffled and weighted. Both Bloom filters are capped in size. Beyond roughly
    100 million such reads the false positive rate rises, but the weights are unaffected.
    """
    read_keys = [*group_keys, "qseqid"]
    probe_fraction = get_probe_fraction()
    cluster_filter = BloomFilter(clusters, "sseqid")
    valid_hits = hits.filter(is_valid_hit(hits.columns)).withColumn(
        "_group", xxhash64(*read_keys)
    )
    read_stats = materialize(
        cluster_filter.marked(valid_hits.select("_group", "sseqid"), "is_wanted")
        .withColumn("is_probed", rand(0) < probe_fraction)
        .filter("is_wanted OR is_probed")
        .groupBy("_group")
        .agg(
            bool_or("is_wanted").alias("is_wanted"),
            (count_if("is_probed") / probe_fraction).alias("count"),
        )
    )
    candidate_hits = (
        BloomFilter(read_stats.filter("is_wanted"), "_group")
        .passed(valid_hits)
        .drop("_group")
    )
    return cluster_filter.passed(
        weigh_hits(
            candidate_hits,
            group_keys,
            top_x,
            reads=SkewAwareGroups(candidate_hits, read_keys, read_stats),
        )
    )


def with_weights(top_hits: DataFrame) -> DataFrame:
    """Add ``perc`` and ``proportion`` to retained hits that already have ``top_score, n_hits``."""
    return top_hits.selectExpr(
        "*", "100 * bitscore / top_score AS perc", "1 / n_hits AS proportion"
    )


def sum_sample_weights(weighted_hits: DataFrame) -> DataFrame:
    """Count the weighted hits and sum their weights per sample and cluster."""
    return weighted_hits.groupBy(*SAMPLE, "sseqid").agg(
        count("*").alias("sseqid_count"),
        F.sum("proportion").alias("sseqid_proportion_sum"),
    )


def sum_isolate_weights(weighted_hits: DataFrame) -> DataFrame:
    """Sum the hit weights per source, isolate and cluster."""
    return weighted_hits.groupBy(*ISOLATE_KEYS, "sseqid").agg(
        F.sum("proportion").alias("sum_proportion")
    )


def sample_abundance(hits: DataFrame, top_x: float = DEFAULT_TOP_X) -> DataFrame:
    """Compute cluster abundance per sample from raw sample hits."""
    return sum_sample_weights(weigh_hits(hits, SAMPLE, top_x))


def isolate_abundance(hits: DataFrame, top_x: float = DEFAULT_TOP_X) -> DataFrame:
    """Compute cluster abundance per source and isolate from :func:`combine_sources` output."""
    return sum_isolate_weights(weigh_hits(hits, ISOLATE_KEYS, top_x))


def compute_sample_totals(abundance: DataFrame) -> DataFrame:
    """Compute each sample's ``total_weight``, which equals its number of reads with a retained hit.

    The totals are materialized so that joins against them are planned from their actual size and
    do not shuffle all rows of a deeply sequenced sample into one task.
    """
    total_weight = F.sum("sseqid_proportion_sum").alias("total_weight")
    return materialize(abundance.groupBy(*SAMPLE).agg(total_weight))
