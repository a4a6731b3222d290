"""Compare the isolates' assembled proteins with their raw reads by cluster, term and family."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, explode, expr, lit, log10, when

from proteotally.functions.scores import round_share, round_weight
from proteotally.operators.annotation import count_cluster_families, count_cluster_terms
from proteotally.operators.ranking import add_cumulative_shares
from proteotally.operators.skew import fan_out_join
from proteotally.schemas import (
    ASSEMBLED,
    DISTRIBUTION_SCHEMA,
    ISOLATE_KEYS,
    READS,
    SOURCES,
)
from proteotally.workspace import materialize

# Maps each aggregation level to its feature ID column.
FEATURE_COLUMN_BY_LEVEL = {"cluster": "sseqid", "go": "go", "family": "uniref50"}
COVERAGE_PERCENTS = (95, 99)


def sum_over_isolates(abundance: DataFrame, feature_col: str = "sseqid") -> DataFrame:
    """Aggregate ``sum_proportion`` by source and feature."""
    return abundance.groupBy("type", feature_col).agg(
        F.sum("sum_proportion").alias("sum_proportion")
    )


def roll_up(
    abundance: DataFrame,
    mapping: DataFrame,
    level: str,
    group_cols: Sequence[str],
    terms: DataFrame | None = None,
) -> DataFrame:
    """Aggregate cluster abundance to the ``go`` or ``family`` level, grouped by ``group_cols``.

    ``sum_proportion`` counts a cluster once per member with the feature, ``distinct`` only once.
    If the mapping's ``count_cluster_terms`` result is already stored, pass it as ``terms``.
    """
    if level == "family":
        joined = abundance.join(count_cluster_families(mapping), "sseqid")
    elif "isolate" in group_cols:
        terms = materialize(count_cluster_terms(mapping)) if terms is None else terms
        joined = fan_out_join(abundance, terms, "sseqid", group_cols)
    else:
        joined = abundance.join(
            count_cluster_terms(mapping) if terms is None else terms, "sseqid"
        )
    return joined.groupBy(*group_cols, FEATURE_COLUMN_BY_LEVEL[level]).agg(
        expr("sum(sum_proportion * n_members) AS sum_proportion"),
        F.sum("sum_proportion").alias("distinct"),
    )


def compute_feature_weights(
    abundance: DataFrame,
    mapping: DataFrame,
    group_cols: Sequence[str],
    levels: Sequence[str] = (*FEATURE_COLUMN_BY_LEVEL,),
    terms: DataFrame | None = None,
) -> DataFrame:
    """Return member-weighted abundance as ``level, *group_cols, feature, sum_proportion``."""

    def compute_level_weights(level: str) -> DataFrame:
        weights = (
            abundance
            if level == "cluster"
            else roll_up(abundance, mapping, level, group_cols, terms)
        )
        return weights.selectExpr(
            f"'{level}' AS level",
            *group_cols,
            f"{FEATURE_COLUMN_BY_LEVEL[level]} AS feature",
            "sum_proportion",
        )

    return reduce(DataFrame.union, map(compute_level_weights, levels))


def compute_feature_totals(
    abundance: DataFrame, mapping: DataFrame, terms: DataFrame | None = None
) -> DataFrame:
    """Return the weight of each cluster, term and family per source, summed over all isolates."""
    return compute_feature_weights(
        sum_over_isolates(abundance), mapping, ["type"], terms=terms
    )


def compute_grand_totals(totals: DataFrame) -> DataFrame:
    """Count features and sum weights per level and source of :func:`compute_feature_totals`."""
    return totals.groupBy("level", "type").agg(
        count("*").alias("n_features"), F.sum("sum_proportion").alias("total")
    )


def pivot_by_source(df: DataFrame, keys: Sequence[str], *value_cols: str) -> DataFrame:
    """Pivot to one row per key with ``VALUE_assembled`` and ``VALUE_reads``, null if missing."""
    return df.groupBy(*keys).agg(
        *[
            expr(
                f"sum(IF(type = '{source}', `{value_col}`, NULL)) AS {value_col}_{source}"
            )
            for value_col in value_cols
            for source in SOURCES
        ]
    )


def cluster_totals(abundance: DataFrame) -> DataFrame:
    """Return each cluster's weight in both sources and its share of each source's total."""
    totals = sum_over_isolates(abundance)
    source_totals = totals.groupBy("type").agg(F.sum("sum_proportion").alias("total"))
    shares = totals.join(broadcast(source_totals), "type").selectExpr(
        "*", "sum_proportion / total AS share"
    )
    return pivot_by_source(shares, ["sseqid"], "sum_proportion", "share")


def compute_annotation_totals(
    abundance: DataFrame, mapping: DataFrame, level: str
) -> DataFrame:
    """Return each term's or family's weight in both sources, counted per member and per cluster."""
    totals = roll_up(sum_over_isolates(abundance), mapping, level, ["type"])
    return pivot_by_source(
        totals, [FEATURE_COLUMN_BY_LEVEL[level]], "sum_proportion", "distinct"
    )


def compute_cumulative_distributions(totals: DataFrame) -> DataFrame:
    """Rank the features of each level and source by weight, with running sums and shares."""
    ranked = add_cumulative_shares(
        totals, ["level", "type"], "feature", "sum_proportion"
    )
    renamed = ranked.withColumnsRenamed(
        {
            "rank": "feature_rank",
            "running_total": "cumulative_sum",
            "share": "cumulative_sum_perc",
        }
    )
    return renamed.select(*DISTRIBUTION_SCHEMA)


def find_coverage_ranks(
    distributions: DataFrame, percents: Sequence[int] = COVERAGE_PERCENTS
) -> DataFrame:
    """Return the first rank at which each cumulative distribution reaches each percentage."""
    meets_threshold = col("share") >= col("percent") / 100
    return (
        distributions.withColumn("share", round_share("cumulative_sum_perc"))
        .withColumn("percent", explode(lit(list(percents))))
        .groupBy("level", "type", "percent")
        .agg(
            F.min(when(meets_threshold, col("feature_rank"))).alias("first_rank"),
            count("*").alias("n_features"),
            F.sum("sum_proportion").alias("total"),
        )
    )


def pivot_weights_by_source(weights: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum each key's weight into ``assembled`` and ``reads`` columns, null for a missing source."""
    return pivot_by_source(weights, keys, "sum_proportion").toDF(*keys, *SOURCES)


def build_source_pairs(abundance: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return each isolate's ``assembled`` and ``reads`` weights per cluster and per term."""
    weights = compute_feature_weights(
        abundance, mapping, ISOLATE_KEYS, ["cluster", "go"]
    )
    return pivot_weights_by_source(weights, ["level", "isolate", "feature"])


def complete_pairs(pairs: DataFrame) -> DataFrame:
    """Return the pairs that have a weight in both sources."""
    return pairs.dropna(subset=list(SOURCES))


def marked_pairs(pairs: DataFrame, gap: float = -1.0) -> DataFrame:
    """Select the level and both source weights, filling nulls with the sentinel ``gap``."""
    return pairs.select("level", *SOURCES).fillna(gap)


def _compute_log_moments(abundance: DataFrame) -> DataFrame:
    """Return per-isolate cluster counts and moments of x (log reads) and y (log assembled)."""
    x, y = (log10(round_weight(source)) for source in (READS, ASSEMBLED))
    pairs = pivot_weights_by_source(abundance, ["isolate", "sseqid"]).withColumns(
        {"x": x, "y": y}
    )
    pair_filter = "FILTER (WHERE x IS NOT NULL AND y IS NOT NULL)"
    return pairs.groupBy("isolate").agg(
        expr("count(assembled + reads) AS n_both"),
        expr("count_if(reads IS NULL) AS n_assembled_only"),
        expr("count_if(assembled IS NULL) AS n_reads_only"),
        expr("sum(IF(assembled IS NULL, reads, 0)) / sum(reads) AS unassembled_share"),
        expr("regr_avgx(y, x) AS mean_x"),
        expr("regr_avgy(y, x) AS mean_y"),
        expr("regr_sxy(y, x) AS sxy"),
        # Detect constant columns with min/max, as their computed variance may be rounding noise.
        expr(
            f"IF(min(x) {pair_filter} < max(x) {pair_filter}, regr_sxx(y, x), NULL) AS sxx"
        ),
        expr(
            f"IF(min(y) {pair_filter} < max(y) {pair_filter}, regr_syy(y, x), NULL) AS syy"
        ),
    )


def compute_concordance(abundance: DataFrame) -> DataFrame:
    """Return per-isolate cluster counts by source and the correlation of their log weights."""
    return _compute_log_moments(abundance).selectExpr(
        "isolate",
        "n_both",
        "n_assembled_only",
        "n_reads_only",
        "unassembled_share",
        "sxy / sqrt(sxx * syy) AS correlation",
    )


def fit_log_regression(abundance: DataFrame) -> DataFrame:
    """Fit a least-squares regression of log assembled weight on log reads weight per isolate."""
    return (
        _compute_log_moments(abundance)
        .filter("n_both > 0")
        .selectExpr(
            "isolate",
            "n_both AS n_pairs",
            "sxy / sxx AS slope",
            "mean_y - mean_x * sxy / sxx AS intercept",
            "sxy * sxy / (sxx * syy) AS r_squared",
        )
    )
