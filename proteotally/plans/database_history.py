"""Version history and row-level diffs for a sample database.

Each version stores a fingerprint per sample, so unchanged samples can be skipped without reading
them. The cost of a diff therefore scales with the size of the update rather than of the database.
"""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from proteotally.functions.scores import round_weight
from proteotally.operators.keys import CLUSTER
from proteotally.plans.annotation_tables import MAPPING_TABLE
from proteotally.plans.lookup_tables import PublishedTables
from proteotally.sources.tables import create_local_df
from proteotally.sources.versions import VersionedFolder

HISTORY_SCHEMA = {
    "version": "int",
    "n_samples": "bigint",
    "n_added": "bigint",
    "n_replaced": "bigint",
    "n_removed": "bigint",
    "n_withdrawn": "bigint",
    "n_cluster_keys": "bigint",
    "mapping_changed": "boolean",
    "top_x": "double",
}


def version_history(spark: SparkSession, folder: str) -> DataFrame:
    """List a sample database's versions, each with a summary of changes from the previous one.

    ``n_withdrawn`` counts the samples whose latest hits are excluded after a restore.
    """
    versions = _require_versions(spark, folder)
    records = []
    for old, new in pairwise(
        PublishedTables(versions, n) for n in [0, *versions.numbers()]
    ):
        old_samples = old.samples()
        new_samples = new.samples()
        n_added = len(new_samples.keys() - old_samples)
        n_removed = len(old_samples.keys() - new_samples)
        n_replaced = len(new_samples.items() - old_samples.items()) - n_added
        sample_counts = (
            len(new_samples),
            n_added,
            n_replaced,
            n_removed,
            len(new.withdrawn),
        )
        mapping_changed = old.parts.get(MAPPING_TABLE) != new.parts.get(MAPPING_TABLE)
        n_cluster_keys = new.key_counts().get(CLUSTER, 0)
        records.append(
            (
                new.number,
                *sample_counts,
                n_cluster_keys,
                mapping_changed,
                new.settings["top_x"],
            )
        )
    return create_local_df(spark, records, HISTORY_SCHEMA)


def version_changes(
    spark: SparkSession, folder: str, since: int, version: int | None = None
) -> DataFrame:
    """Return the abundance rows that differ between two versions of a sample database.

    ``version`` defaults to the current version, and ``since`` may be 0 for the empty database.
    ``change`` is ``added``, ``removed`` or ``changed``, with nulls on the side missing the row.
    Weights that differ only beyond the sixth decimal place are treated as equal.
    """
    versions = _require_versions(spark, folder)
    old = PublishedTables(versions, since)
    new = PublishedTables(versions, version)
    changed_samples = {
        sample_id for sample_id, _ in old.samples().items() ^ new.samples().items()
    }
    join_keys = ["sample_id", "sseqid"]
    old_df, new_df = (
        tables.abundance_of(changed_samples).toDF(
            *join_keys, f"{prefix}_count", f"{prefix}_abundance"
        )
        for prefix, tables in {"old": old, "new": new}.items()
    )
    abundance_changed = round_weight(col("new_abundance") - col("old_abundance")) != 0
    change_type = (
        when(isnull("old_count"), "added")
        .when(isnull("new_count"), "removed")
        .when(abundance_changed | (col("old_count") != col("new_count")), "changed")
    )
    return (
        old_df.join(new_df, join_keys, "full")
        .select(
            *join_keys,
            change_type.alias("change"),
            *old_df.columns[2:],
            *new_df.columns[2:],
        )
        .filter("change IS NOT NULL")
    )


def _require_versions(spark: SparkSession, folder: str) -> VersionedFolder:
    versions = VersionedFolder(spark, folder)
    if not versions.numbers():
        raise FileNotFoundError(f"{folder} holds no built sample database")
    return versions
