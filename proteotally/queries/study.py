"""Access to a study's input tables and the derived DataFrames shared by most analyses."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from proteotally.functions.scores import DEFAULT_TOP_X
from proteotally.operators import weighting
from proteotally.operators.annotation import parse_mapping
from proteotally.operators.matrices import term_matrix
from proteotally.operators.taxonomy import build_lineages
from proteotally.plans.annotation_tables import fingerprint_input
from proteotally.schemas import ISOLATE_KEYS, SAMPLE
from proteotally.sources.store import compute_fingerprint
from proteotally.sources.tables import read_table, write_parquet
from proteotally.workspace import new_scratch_path, materialize


@dataclass(frozen=True)
class Study:
    """A directory containing one ``NAME.parquet`` per table in ``schemas.STUDY_TABLES``."""

    spark: SparkSession
    data_dir: str
    top_x: float = DEFAULT_TOP_X

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def mapping(self) -> DataFrame:
        return parse_mapping(self.table("id_mapping"))

    def lineages(self) -> DataFrame:
        return build_lineages(self.table("lineage_rows"))

    def weighted_sample_hits(self) -> DataFrame:
        return weighting.weigh_hits(self.table("sample_hits"), SAMPLE, self.top_x)

    def sample_abundance(self) -> DataFrame:
        return weighting.sample_abundance(self.table("sample_hits"), self.top_x)

    def sample_hits_on(self, clusters: DataFrame) -> DataFrame:
        """Return weighted hits for at least ``clusters``, without shuffling most other reads."""
        return weighting.weigh_hits_for_clusters(
            self.table("sample_hits"), clusters, SAMPLE, self.top_x
        )

    def abundance_of(self, clusters: DataFrame) -> DataFrame:
        """Return per-sample abundance for ``clusters``. The result may include other clusters."""
        return weighting.sum_sample_weights(self.sample_hits_on(clusters))

    def isolate_hits(self) -> DataFrame:
        return weighting.combine_sources(
            self.table("assembled_hits"), self.table("read_hits")
        )

    def weighted_isolate_hits(self) -> DataFrame:
        return weighting.weigh_hits(self.isolate_hits(), ISOLATE_KEYS, self.top_x)

    def isolate_abundance(self) -> DataFrame:
        return weighting.isolate_abundance(self.isolate_hits(), self.top_x)

    def term_matrix(self) -> DataFrame:
        return term_matrix(materialize(self.isolate_abundance()), self.mapping())

    def version(self, *parameters: object) -> str:
        """Return a fingerprint of the study's input files and the analysis parameters."""
        input_fingerprint = fingerprint_input(self.spark, f"{self.data_dir}/*.parquet")
        return compute_fingerprint(input_fingerprint, float(self.top_x), *parameters)

    def save(
        self,
        df: DataFrame,
        output: str | None,
        *parameters: object,
        by: Sequence[str] = (),
    ) -> DataFrame:
        """Write ``df`` as Parquet unless ``output`` is up to date, and return the stored result."""
        version = output and self.version(df.columns, *parameters)
        output_dir = resolve_output_dir(self.spark, output)
        return write_parquet(df, output_dir, partition_by=by, version=version)


def resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a new path in the shared scratch directory."""
    return output or new_scratch_path(spark, "result")
