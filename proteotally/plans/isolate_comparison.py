"""Isolate comparison job: build distributions and GO matrices from both sources' hit files."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from proteotally.functions.scores import DEFAULT_TOP_X, validate_top_x
from proteotally.operators.annotation import annotate_with_terms, count_cluster_terms
from proteotally.operators.comparison import (
    FEATURE_COLUMN_BY_LEVEL,
    compute_cumulative_distributions,
    compute_feature_totals,
    pivot_by_source,
)
from proteotally.operators.matrices import term_matrix
from proteotally.operators.ranking import DEFAULT_COVERAGE
from proteotally.operators.runs import mark_runs, weigh_runs
from proteotally.operators.weighting import sum_isolate_weights
from proteotally.plans.annotation_tables import MAPPING_TABLE, refresh_mapping
from proteotally.plans.derived_data import UNSORTED_WRITE_CONF
from proteotally.schemas import (
    DISTRIBUTION_SCHEMA,
    GO_MATRIX_SCHEMA,
    ISOLATE_KEYS,
    ISOLATE_ABUNDANCE_SCHEMA,
    ISOLATE_GO_ABUNDANCE_SCHEMA,
    ISOLATE_HITS_SCHEMA,
    SOURCES,
    WEIGHTED_ISOLATE_HITS_SCHEMA,
)
from proteotally.session import in_background, get_parallelism, clone_session
from proteotally.sources.catalog import NamedTables
from proteotally.sources.filesystem import SourceFile
from proteotally.sources.hit_files import find_both_sources, read_both_sources
from proteotally.sources.store import (
    CheckpointLog,
    StepCheckpointLog,
    PartitionKey,
    PartitionedStore,
    compute_fingerprint,
)
from proteotally.workspace import materialize, temporary_stages

TERM_COUNT_TABLE = "cluster_term_counts"
DISTRIBUTION_PARTITIONS = [
    (level, source) for level in FEATURE_COLUMN_BY_LEVEL for source in SOURCES
]
MATRIX_PARTITIONS = [(source,) for source in SOURCES]

# Target number of annotated isolates per write task, well below the concurrent file writer limit.
ISOLATES_PER_TASK = 4
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


class IsolateComparison:
    """The partitioned stores and catalog tables of one comparison of assemblies with reads."""

    def __init__(self, spark: SparkSession, folder: str, name: str | None = None):
        self.spark = spark
        self.folder = folder
        self.weighted_hits = PartitionedStore(
            spark, f"{folder}/weighted_hits", ISOLATE_KEYS, WEIGHTED_ISOLATE_HITS_SCHEMA
        )
        self.abundance = PartitionedStore(
            spark, f"{folder}/abundance", ISOLATE_KEYS, ISOLATE_ABUNDANCE_SCHEMA
        )
        self.go_abundance = PartitionedStore(
            spark, f"{folder}/go_abundance", ISOLATE_KEYS, ISOLATE_GO_ABUNDANCE_SCHEMA
        )
        self.distributions = PartitionedStore(
            spark, f"{folder}/distributions", ["level", "type"], DISTRIBUTION_SCHEMA
        )
        self.go_matrices = PartitionedStore(
            spark, f"{folder}/go_matrices", ["type"], GO_MATRIX_SCHEMA
        )
        self.tables = NamedTables(spark, f"{folder}/tables", name)

    def steps(self) -> StepCheckpointLog:
        return StepCheckpointLog(self.spark, f"{self.folder}/finished_steps")

    def version(self) -> str:
        """A fingerprint of all that the finished comparison was made from."""
        if (version := self.steps().version("totals")) is None:
            raise FileNotFoundError(f"{self.folder} holds no finished comparison")
        return version

    def summarize(
        self,
        abundance: DataFrame,
        mapping: DataFrame,
        coverage: float = DEFAULT_COVERAGE,
        terms: DataFrame | None = None,
    ) -> None:
        """Write the six distributions in rank order, and the two isolate-by-term matrices."""
        terms = materialize(count_cluster_terms(mapping)) if terms is None else terms
        distributions = compute_cumulative_distributions(
            compute_feature_totals(abundance, mapping, terms)
        )
        self.distributions.replace(
            distributions, DISTRIBUTION_PARTITIONS, order_by=["feature_rank"]
        )
        matrix_cells = term_matrix(
            abundance, mapping, coverage, self.distributions.read(), terms
        )
        self.go_matrices.replace(
            matrix_cells, MATRIX_PARTITIONS, sort_by=["isolate", "go"]
        )

    def publish_totals(self) -> None:
        """Publish ``cluster_totals``, ``go_totals`` and ``family_totals``, pivoted by source."""
        distributions = self.distributions.read()
        for level, feature_column in FEATURE_COLUMN_BY_LEVEL.items():
            totals = distributions.filter(col("level") == level).withColumnRenamed(
                "feature", feature_column
            )
            pivoted_totals = pivot_by_source(totals, [feature_column], "sum_proportion")
            self.tables.publish(f"{level}_totals", pivoted_totals, "replace")


def normalize_isolate_hits(
    spark: SparkSession, assembled_folder: str, reads_folder: str, output: str
) -> DataFrame:
    """Write both sources' hits in one schema, partitioned by source and isolate, and read them back."""
    files = find_both_sources(spark, assembled_folder, reads_folder)
    store = PartitionedStore(spark, output, ISOLATE_KEYS, ISOLATE_HITS_SCHEMA)
    store.replace(read_both_sources(spark, files), files, shuffle=False)
    return store.read()


def compare_isolates(
    spark: SparkSession,
    assembled_folder: str,
    reads_folder: str,
    mapping_file: str,
    output: str,
    *,
    top_x: float = DEFAULT_TOP_X,
    coverage: float = DEFAULT_COVERAGE,
    pair_fanout: bool = False,
    trim_terms: bool = True,
    name: str | None = None,
) -> IsolateComparison:
    """Write each isolate's weighted hits and its cluster and GO abundance, then summarize them.

    Each hit folder holds one ``ISOLATE.tsv`` per isolate. Reruns process only incomplete steps and
    those whose files or settings have changed; a new mapping does not recompute the hit weights.
    """
    validate_top_x(top_x)
    comparison = IsolateComparison(spark, output, name)
    files = find_both_sources(spark, assembled_folder, reads_folder)
    checkpoints = comparison.steps()
    catalog = comparison.tables

    def publish_term_counts() -> None:
        catalog.publish(
            TERM_COUNT_TABLE,
            count_cluster_terms(catalog.read(MAPPING_TABLE)),
            "replace",
        )

    def load_annotations() -> str:
        version = refresh_mapping(catalog, checkpoints, mapping_file, trim_terms)
        checkpoints.run(TERM_COUNT_TABLE, version, publish_term_counts)
        return version

    # Decompressing the mapping uses a single task, so process the hits concurrently.
    with in_background(spark, load_annotations) as mapping_future:
        abundance_versions = _update_abundance(comparison, files, top_x, pair_fanout)
    mapping = catalog.read(MAPPING_TABLE)
    terms = catalog.read(TERM_COUNT_TABLE)
    versions = {
        key: compute_fingerprint(version, mapping_future.result())
        for key, version in abundance_versions.items()
    }
    study_version = compute_fingerprint(sorted(versions.items()), coverage)
    summarize = partial(
        comparison.summarize, comparison.abundance.read(), mapping, coverage, terms
    )
    with in_background(spark, partial(_update_annotation, comparison, terms, versions)):
        checkpoints.run("summary", study_version, summarize)
    checkpoints.run("totals", study_version, comparison.publish_totals)
    return comparison


def _update_abundance(
    comparison: IsolateComparison,
    files: Mapping[PartitionKey, Sequence[SourceFile]],
    top_x: float,
    pair_fanout: bool,
) -> dict[PartitionKey, str]:
    """Compute abundance for new or stale isolates, and return all stored isolates' fingerprints."""
    checkpoints = CheckpointLog(
        comparison.spark, f"{comparison.folder}/weighed_isolates", ISOLATE_KEYS
    )
    input_fingerprints = {
        key: compute_fingerprint(
            [file.version for file in isolate_files], float(top_x), pair_fanout
        )
        for key, isolate_files in files.items()
    }
    if pending := checkpoints.pending(input_fingerprints):
        # Hits stay in input file order, so the partitioned write does not need a sort.
        session = clone_session(comparison.spark, UNSORTED_WRITE_CONF)
        hits = read_both_sources(session, {key: files[key] for key in pending})
        with temporary_stages():
            hits = materialize(
                mark_runs(hits.drop("query_isolate"), ISOLATE_KEYS, top_x)
            )
            checkpoints.begin(pending)
            weighted_hits = weigh_runs(hits, ISOLATE_KEYS, top_x, pair_fanout)
            comparison.weighted_hits.replace(weighted_hits, pending, shuffle=False)
        weighted_hits = comparison.weighted_hits.read(pending)
        comparison.abundance.replace(sum_isolate_weights(weighted_hits), pending)
        checkpoints.finish(pending)
    return checkpoints.finished


def _update_annotation(
    comparison: IsolateComparison,
    terms: DataFrame,
    versions: Mapping[PartitionKey, str],
) -> None:
    """Write abundance by GO term for new or stale isolates.

    These rows are so repetitive that even a small shuffle partition would require a very large
    sort. Each task therefore receives only a few isolates and writes their rows without sorting.
    """
    checkpoints = CheckpointLog(
        comparison.spark, f"{comparison.folder}/annotated_isolates", ISOLATE_KEYS
    )
    if pending := checkpoints.pending(versions):
        checkpoints.begin(pending)
        term_occurrences = terms.selectExpr(
            "sseqid", "explode(array_repeat(go, int(n_members))) AS go"
        )
        session = clone_session(
            comparison.spark, UNSORTED_WRITE_CONF | NO_COALESCE_CONF
        )
        abundance = replace(comparison.abundance, spark=session).read(pending)
        n_tasks = max(get_parallelism(session), len(pending) // ISOLATES_PER_TASK)
        go_abundance = annotate_with_terms(abundance, term_occurrences).hint(
            "rebalance", n_tasks, *ISOLATE_KEYS
        )
        comparison.go_abundance.replace(go_abundance, pending, shuffle=False)
        checkpoints.finish(pending)
