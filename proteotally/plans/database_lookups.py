"""Single and batch lookups against a built sample database."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from proteotally.operators import lookups
from proteotally.operators.slices import prune_slices
from proteotally.plans.annotation_tables import MAPPING_TABLE
from proteotally.plans.lookup_tables import TERM_TABLE
from proteotally.plans.sample_database import SampleDatabase
from proteotally.schemas import SAMPLE_ABUNDANCE_SCHEMA, to_ddl
from proteotally.sources.filesystem import claim_output_dir
from proteotally.sources.tables import (
    TSV_OPTIONS,
    create_local_df,
    read_tsv,
    write_parquet,
)


def look_up(
    spark: SparkSession,
    folder: str,
    term: str | None = None,
    taxon: int | None = None,
    family: str | None = None,
    members: bool = False,
    version: int | None = None,
) -> DataFrame:
    """Look up abundance in a built sample database by GO term, clade, both, or protein family.

    With ``members``, a term's or family's clusters are listed once per member protein. All tables
    are read from the same ``version``, which defaults to the current one.
    """
    if (term is None and taxon is None) == (family is None):
        raise ValueError("give a term, a taxon or both, or else a family")
    if members and taxon is not None:
        raise ValueError("members are listed for a term or a family only")
    database = SampleDatabase(spark, folder, version)
    abundance = database.keyed_abundance()
    if family is not None:
        lookup_fn = lookups.members_by_family if members else lookups.by_family
        family_proteins = prune_slices(
            database.tables.read(MAPPING_TABLE),
            _build_names_df(spark, [family], "uniref50"),
        )
        return lookup_fn(abundance, family_proteins, family)
    if term is None:
        return lookups.lookup_by_clade(
            abundance, database.mapping(), database.lineages(), taxon
        )
    term_proteins = prune_slices(
        database.tables.read(TERM_TABLE), _build_names_df(spark, [term], "go")
    )
    if taxon is not None:
        return lookups.lookup_by_term_in_clade(
            abundance, term_proteins, database.lineages(), term, taxon
        )
    return (lookups.members_by_term if members else lookups.by_term)(
        abundance, term_proteins, term
    )


def run_lookups(
    database: SampleDatabase,
    requests: DataFrame,
    terms: Iterable[str],
    families: Iterable[str],
    output: str,
) -> DataFrame:
    """Run ``request_id, go, taxon`` lookups, and list the member proteins of terms and families.

    Writes ``requests`` and ``term_members`` to ``output`` as Parquet, labelled by ``request_id``
    and ``go``, and ``family_members`` as TSV partitioned by family. Results from earlier runs are
    overwritten. Returns the counts and totals of each lookup's stored result.
    """
    spark = database.spark
    abundance = database.keyed_abundance()
    terms = _build_names_df(spark, terms, "go")
    families = _build_names_df(spark, families, "uniref50")
    claim_output_dir(spark, output)

    request_proteins = prune_slices(database.tables.read(TERM_TABLE), requests)
    request_results = lookups.answer_requests(
        abundance, request_proteins, database.lineages(), requests
    )
    request_results = write_parquet(
        request_results, f"{output}/requests", mode="overwrite"
    )

    term_proteins = prune_slices(database.tables.read(TERM_TABLE), terms).join(
        terms, "go"
    )
    term_results = lookups.join_member_abundance(abundance, term_proteins, "go")
    term_results = write_parquet(
        term_results, f"{output}/term_members", mode="overwrite"
    )

    family_proteins = prune_slices(database.tables.read(MAPPING_TABLE), families).join(
        families, "uniref50"
    )
    family_results = lookups.join_member_abundance(
        abundance, family_proteins, "uniref50"
    )
    export_schema = {
        **SAMPLE_ABUNDANCE_SCHEMA,
        "uniprotkb_ac": "string",
        "uniprotkb_ac_key": "bigint",
    }
    writer = family_results.select(*export_schema, "uniref50").write.partitionBy(
        "uniref50"
    )
    writer.csv(f"{output}/family_members", "overwrite", **TSV_OPTIONS)
    family_results = read_tsv(
        spark, f"{output}/family_members", f"{to_ddl(export_schema)}, uniref50 string"
    )

    summaries = [
        _summarize_lookups(
            "request", requests.select("request_id").distinct(), request_results
        ),
        _summarize_lookups("term_members", terms, term_results),
        _summarize_lookups("family_members", families, family_results),
    ]
    return reduce(DataFrame.union, summaries)


def _build_names_df(
    spark: SparkSession, names: Iterable[str], column: str
) -> DataFrame:
    return create_local_df(spark, [(name,) for name in set(names)], {column: "string"})


def _summarize_lookups(
    kind: str, lookup_keys: DataFrame, results: DataFrame
) -> DataFrame:
    [key_column] = lookup_keys.columns
    stats = results.groupBy(key_column).agg(
        count("*").alias("n_rows"),
        count_distinct("sample_id").alias("n_samples"),
        count_distinct("sseqid").alias("n_clusters"),
        F.sum("sseqid_count").alias("total_count"),
        F.sum("sseqid_proportion_sum").alias("total_abundance"),
    )
    return (
        lookup_keys.join(stats, key_column, "left")
        .fillna(0)
        .selectExpr(
            f"'{kind}' AS kind", f"string({key_column}) AS lookup", *stats.columns[1:]
        )
    )
