"""Reports on how the score threshold affects sample reads. Each report shuffles the hits once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, inline, try_divide, when

from proteotally.functions.scores import (
    DEFAULT_TOP_X,
    is_mapped,
    is_within_top_x,
    is_valid_hit,
)
from proteotally.operators.skew import AttachFn, apply_per_group
from proteotally.operators.weighting import apply_per_read
from proteotally.schemas import SAMPLE

READ_KEYS = ("sample_id", "qseqid")
SWEEP_THRESHOLDS = (0, 50, 80, 90, 95, 100)


def summarize_reads(hits: DataFrame, top_x: float = DEFAULT_TOP_X) -> DataFrame:
    """Summarize each read's best hit, retained hit and cluster counts, and runner-up score.

    The runner-up score is the highest score on any cluster other than the best one.
    """
    meets_threshold = is_within_top_x(top_x)

    def summarize(df: DataFrame, attach: AttachFn) -> DataFrame:
        df = attach(
            df, best_sseqid=F.expr("min(IF(bitscore = top_score, sseqid, NULL))")
        )
        pairs = df.groupBy(*READ_KEYS, "best_sseqid", "sseqid").agg(
            F.max("bitscore").alias("score"), count_if(meets_threshold).alias("n_kept")
        )
        return pairs.groupBy(*READ_KEYS, "best_sseqid").agg(
            F.max("score").alias("top_score"),
            F.sum("n_kept").alias("n_hits"),
            F.expr("count_if(n_kept > 0) AS n_clusters"),
            F.expr("max(IF(sseqid != best_sseqid, score, NULL)) AS runner_up_score"),
        )

    return apply_per_read(hits, SAMPLE, summarize).select(
        *READ_KEYS,
        "top_score",
        "best_sseqid",
        "n_hits",
        "n_clusters",
        "runner_up_score",
    )


def alignment_report(hits: DataFrame, top_x: float = DEFAULT_TOP_X) -> DataFrame:
    """Count each sample's rows and reads, and how many are mapped, retained or ambiguous."""
    is_retained = col("usable") & is_within_top_x(top_x)
    flagged_hits = hits.withColumns(
        {"usable": is_valid_hit(hits.columns), "unmapped": ~is_mapped()}
    )

    def count_pair_hits(df: DataFrame, attach: AttachFn) -> DataFrame:
        df = attach(df, top_score=F.expr("max(IF(usable, bitscore, NULL))"))
        pairs = df.groupBy(
            *READ_KEYS, when(is_retained, col("sseqid")).alias("kept_on")
        ).agg(
            count("*").alias("n_rows"),
            count_if("unmapped").alias("n_unmapped"),
            count_if("usable").alias("n_usable"),
        )
        return attach(pairs, width=count("kept_on"), first_kept_on=F.min("kept_on"))

    # Count a read only on its first read-cluster pair, so reads and clusters aggregate in one pass.
    agg_exprs = {
        "n_rows": "sum(n_rows)",
        "n_unmapped": "sum(n_unmapped)",
        "n_reads": "count_if(qseqid IS NOT NULL AND kept_on <=> first_kept_on)",
        "n_usable": "sum(n_usable)",
        "n_kept": "sum(IF(kept_on IS NULL, 0, n_rows))",
        "n_clusters": "max(IF(kept_on IS NULL, 0, 1))",
        "n_mapped_reads": "count_if(kept_on = first_kept_on)",
        "n_ambiguous_reads": "count_if(kept_on = first_kept_on AND width > 1)",
    }
    return (
        apply_per_group(flagged_hits, READ_KEYS, count_pair_hits)
        .groupBy("sample_id", "kept_on")
        .agg(*[F.expr(expr).alias(name) for name, expr in agg_exprs.items()])
        .groupBy("sample_id")
        .agg(*[F.sum(name).alias(name) for name in agg_exprs])
        .withColumn("mapped_share", try_divide("n_mapped_reads", "n_reads"))
    )


def threshold_sweep(
    hits: DataFrame, thresholds: Sequence[int] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Count retained hits, clusters, reads and single-hit reads per sample and threshold."""
    threshold_by_col = {
        f"kept_{index}": top_x for index, top_x in enumerate(thresholds)
    }

    def count_pair_hits(df: DataFrame, attach: AttachFn) -> DataFrame:
        pairs = df.groupBy(*READ_KEYS, "sseqid").agg(
            *[
                count_if(is_within_top_x(top_x)).alias(name)
                for name, top_x in threshold_by_col.items()
            ]
        )
        read_totals = {f"read_{name}": F.sum(name) for name in threshold_by_col}
        return attach(pairs, first_sseqid=F.min("sseqid"), **read_totals)

    struct_exprs = ", ".join(
        f"struct({top_x} AS top_x, sum({name}) AS n_kept,"
        " count_if(sseqid = first_sseqid) AS n_reads,"
        f" count_if(sseqid = first_sseqid AND read_{name} = 1) AS n_single_reads)"
        for name, top_x in threshold_by_col.items()
    )
    return (
        apply_per_read(hits, SAMPLE, count_pair_hits)
        .groupBy("sample_id", "sseqid")
        .agg(F.expr(f"array({struct_exprs}) AS outcomes"))
        .select("sample_id", inline("outcomes"))
        .groupBy("sample_id", "top_x")
        .agg(
            F.sum("n_kept").alias("n_kept"),
            F.expr("count_if(n_kept > 0) AS n_clusters"),
            F.sum("n_reads").alias("n_reads"),
            F.sum("n_single_reads").alias("n_single_reads"),
        )
    )


def fanout_abundance(hits: DataFrame, top_x: float = DEFAULT_TOP_X) -> DataFrame:
    """Compute abundance both per row and with the k * m fan-out of duplicate read-cluster pairs.

    See ``pair_fanout`` in :func:`~proteotally.operators.weighting.weigh_hits`. Here the fan-out
    is computed as a product of counts, so no rows are duplicated.
    """
    meets_threshold = is_within_top_x(top_x)

    def count_pair_hits(df: DataFrame, attach: AttachFn) -> DataFrame:
        pairs = df.groupBy(*READ_KEYS, "sseqid").agg(
            count_if(meets_threshold).alias("kept"),
            (count("*") * count_if(meets_threshold)).alias("fanned"),
        )
        return attach(
            pairs.filter("kept > 0"),
            read_kept=F.sum("kept"),
            read_fanned=F.sum("fanned"),
        )

    return (
        apply_per_read(hits, SAMPLE, count_pair_hits)
        .groupBy("sample_id", "sseqid")
        .agg(
            F.expr("sum(kept) AS sseqid_count"),
            F.expr("sum(kept / read_kept) AS sseqid_proportion_sum"),
            F.expr("sum(fanned) AS fanout_count"),
            F.expr("sum(fanned / read_fanned) AS fanout_proportion_sum"),
        )
    )
