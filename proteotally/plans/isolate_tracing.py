"""Tracing the isolates of a finished comparison in a built sample database."""

from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from proteotally.operators import matching
from proteotally.plans.derived_data import DerivedDataStore
from proteotally.plans.isolate_comparison import IsolateComparison
from proteotally.plans.sample_database import SampleDatabase
from proteotally.schemas import ISOLATE_KEYS
from proteotally.sources.store import compute_fingerprint
from proteotally.sources.tables import read_parquet
from proteotally.workspace import materialize


def trace_isolates(
    spark: SparkSession, comparison_folder: str, sample_database: str, output: str
) -> DataFrame:
    """Find the samples that share protein clusters with each isolate, and those clusters' GO terms.

    Writes the Parquet datasets ``summary`` and ``presence`` to ``output``, plus ``best_matches`` and
    ``term_matches`` partitioned by source and isolate. Only stored results are read, and reruns write
    only missing or stale datasets. Returns output statistics for each isolate with a retained hit.
    """
    comparison = IsolateComparison(spark, comparison_folder)
    database = SampleDatabase(spark, sample_database)
    hits = comparison.weighted_hits.read()
    abundance = database.abundance()
    mapping = database.mapping()
    database_files = sorted(abundance.inputFiles() + mapping.inputFiles())
    store = DerivedDataStore(
        spark, output, compute_fingerprint(comparison.version(), database_files)
    )
    get_clusters = cache(lambda: materialize(matching.aggregate_isolate_clusters(hits)))

    store.ensure(
        "presence", lambda: matching.compute_containment(get_clusters(), abundance)
    )
    summary_path = store.ensure(
        "summary", lambda: matching.summarize_matches(get_clusters(), abundance)
    )
    best_matches_path = store.ensure(
        "best_matches",
        lambda: matching.best_matches(get_clusters(), abundance),
        ISOLATE_KEYS,
    )
    term_matches_path = store.ensure(
        "term_matches",
        lambda: matching.term_matches(
            get_clusters(), abundance, mapping, by_isolate=True
        ),
        ISOLATE_KEYS,
        arranged=True,
    )

    def read_dataset(path: str, **column_types: str) -> DataFrame:
        return read_parquet(
            spark, path, dict.fromkeys(ISOLATE_KEYS, "string") | column_types
        )

    def aggregate_by_isolate(
        path: str, weight_column: str, count_alias: str, sum_alias: str
    ) -> DataFrame:
        grouped = read_dataset(path, **{weight_column: "double"}).groupBy(*ISOLATE_KEYS)
        return grouped.agg(
            count("*").alias(count_alias), F.sum(weight_column).alias(sum_alias)
        )

    metric_dfs = [
        hits.groupBy(*ISOLATE_KEYS).agg(count("*").alias("n_kept_hits")),
        aggregate_by_isolate(
            term_matches_path,
            "sum_isolate_proportion",
            "n_go_matches",
            "go_match_weight",
        ),
        aggregate_by_isolate(
            best_matches_path,
            "sseqid_proportion_sum",
            "n_best_matches",
            "best_match_abundance",
        ),
        read_dataset(
            summary_path, num_distinct_clusters="bigint", max_sample_abundance="double"
        ),
    ]
    report = reduce(
        lambda left, right: left.join(right, list(ISOLATE_KEYS), "left"), metric_dfs
    )
    return report.fillna(0, report.drop("max_sample_abundance").columns)
