"""Protein abundance analytics for metagenomic studies."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from proteotally.functions.scores import DEFAULT_TOP_X
from proteotally.operators.search import GAPLESS, GAPPED, SENSITIVE
from proteotally.plans.database_history import version_changes, version_history
from proteotally.plans.database_lookups import look_up, run_lookups
from proteotally.plans.exploration_data import build_exploration_data
from proteotally.plans.figure_data import build_figure_data
from proteotally.plans.isolate_comparison import compare_isolates
from proteotally.plans.isolate_study import study_isolates
from proteotally.plans.isolate_tracing import trace_isolates
from proteotally.plans.sample_database import (
    SampleDatabase,
    build_sample_database,
    restore_version,
    update_sample_database,
)
from proteotally.plans.sample_study import study_samples
from proteotally.plans.search_database import build_search_database
from proteotally.queries import figures, isolates, lookups, profiles, samples, sequences
from proteotally.schemas import to_ddl
from proteotally.session import build_session
from proteotally.sources.catalog import NamedTables
from proteotally.sources.tables import (
    export_tsv,
    create_local_df,
    read_parquet,
    write_parquet,
)

SEARCH_MODES = {"gapless": GAPLESS, "gapped": GAPPED, "sensitive": SENSITIVE}
REQUESTS_SCHEMA = {"request_id": "bigint", "go": "string", "taxon": "bigint"}

ANALYSES = {
    name: function
    for module in (samples, lookups, profiles, isolates, figures, sequences)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def look_up_many(
    spark: SparkSession,
    folder: str,
    output: str,
    requests: str | None,
    terms: Sequence[str],
    families: Sequence[str],
) -> DataFrame:
    """Look up a batch of requests, terms and families in an existing sample database."""
    if requests is None:
        requests_df = create_local_df(spark, [], REQUESTS_SCHEMA)
    elif requests.rstrip("/").endswith(".parquet"):
        requests_df = read_parquet(spark, requests, REQUESTS_SCHEMA)
    else:
        requests_df = spark.read.csv(
            requests, to_ddl(REQUESTS_SCHEMA), sep="\t", header=True, mode="FAILFAST"
        )
    return run_lookups(
        SampleDatabase(spark, folder), requests_df, terms, families, output
    )


def run_sql(
    spark: SparkSession,
    folder: str,
    statement: str,
    values: Sequence[str],
    version: int | None,
) -> DataFrame:
    """Run SQL on a job's named tables, binding the values to ? placeholders as strings."""
    published_catalog = SampleDatabase(spark, folder, version).tables
    catalog = (
        published_catalog
        if published_catalog.number
        else NamedTables(spark, f"{folder}/tables")
    )
    return catalog.sql(statement, values or None)


def analyze(
    spark: SparkSession, analysis: str, data_dir: str, parameters: Sequence[str] = ()
) -> DataFrame:
    """Run a built-in analysis on a folder of study tables, with NAME=VALUE parameters."""
    declared_params = list(inspect.signature(ANALYSES[analysis]).parameters.values())[
        2:
    ]
    param_types = {
        p.name: p.annotation if p.annotation in (int, float) else str
        for p in declared_params
    }
    options = {}
    for name, _, value in (parameter.partition("=") for parameter in parameters):
        if name not in param_types:
            raise ValueError(
                f"{analysis} takes {', '.join(param_types) or 'no parameters'}, not {name}"
            )
        options[name] = param_types[name](value)
    return ANALYSES[analysis](spark, data_dir, **options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="proteotally", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable, *arguments: str
    ) -> argparse.ArgumentParser:
        summary = inspect.getdoc(action).splitlines()[0]
        command_parser = subparsers.add_parser(name, help=summary, description=summary)
        command_parser.set_defaults(action=action)
        for argument in arguments:
            command_parser.add_argument(argument)
        return command_parser

    source_args = ("assembled_folder", "reads_folder")
    input_args = ("source_pattern", "mapping_file", "lineage_path")
    build = add_command("build-samples", build_sample_database, *input_args, "output")
    add_command("build-search-database", build_search_database, "sequences", "folder")
    sample_study = add_command(
        "study-samples",
        study_samples,
        "reads_folder",
        "protein_database",
        *input_args[1:],
        "output",
    )
    sample_study.add_argument(
        "--search", choices=["gapped", "sensitive"], default="gapped"
    )
    for subparser in (build, sample_study):
        subparser.add_argument(
            "--exclude", dest="excluded", nargs="+", default=[], metavar="SAMPLE"
        )
    update = add_command(
        "update-samples", update_sample_database, "folder", "deliveries"
    )
    restore = add_command("restore-version", restore_version, "folder")
    restore.add_argument("version", type=int)
    compare = add_command(
        "compare-isolates", compare_isolates, *source_args, "mapping_file", "output"
    )
    isolate_study = add_command(
        "study-isolates",
        study_isolates,
        *source_args,
        "protein_database",
        "mapping_file",
        "output",
    )
    isolate_study.add_argument("--search", choices=SEARCH_MODES, default="gapless")
    build.add_argument(
        "--read-keys", action="store_true", help="number each sample's reads"
    )
    for subparser in (build, sample_study, compare, isolate_study):
        subparser.add_argument(
            "--top-x",
            type=float,
            default=DEFAULT_TOP_X,
            help="least percent of the best score",
        )
    for subparser in (build, sample_study, update, restore, compare, isolate_study):
        subparser.add_argument(
            "--name", help="the catalog database to publish the tables in"
        )
    for subparser in (build, compare):
        subparser.add_argument(
            "--pair-fanout",
            action="store_true",
            help="count a repeated read-cluster pair k*m times",
        )
        subparser.add_argument(
            "--untrimmed",
            dest="trim_terms",
            action="store_false",
            help="keep spaces in GO terms",
        )

    figure_data = add_command("figure-data", build_figure_data, "comparison_folder")
    exploration = add_command(
        "exploration-data", build_exploration_data, "comparison_folder"
    )
    exploration.add_argument("--fraction", type=float, default=0.3)
    exploration.add_argument("--seed", type=int, default=0)
    trace_args = ("comparison_folder", "sample_database")
    trace = add_command("trace-isolates", trace_isolates, *trace_args, "output")
    lookup = add_command("lookup", look_up, "folder")
    lookup.add_argument("--term")
    lookup.add_argument("--taxon", type=int)
    lookup.add_argument("--family")
    lookup.add_argument(
        "--members", action="store_true", help="one row per member protein"
    )
    lookup_many = add_command("lookup-many", look_up_many, "folder", "output")
    lookup_many.add_argument(
        "--requests", help="Parquet, or TSV with the header request_id, go, taxon"
    )
    lookup_many.add_argument(
        "--terms", nargs="+", default=[], help="list these member by member"
    )
    lookup_many.add_argument(
        "--families", nargs="+", default=[], help="list these member by member"
    )
    sql = add_command("sql", run_sql, "folder", "statement")
    sql.add_argument("values", nargs="*")
    history = add_command("history", version_history, "folder")
    changes = add_command("changes", version_changes, "folder")
    changes.add_argument(
        "--since", type=int, required=True, help="the version to compare with"
    )
    for subparser in (lookup, sql, changes):
        subparser.add_argument(
            "--version", type=int, help="an earlier version of a sample database"
        )
    analysis = add_command("analyze", analyze)
    analysis.add_argument(
        "analysis", choices=ANALYSES, metavar="NAME", help=", ".join(ANALYSES)
    )
    analysis.add_argument("data_dir")
    analysis.add_argument("parameters", nargs="*", metavar="NAME=VALUE")
    database_parsers = (lookup, lookup_many, sql, history, changes)
    for subparser in (figure_data, exploration, trace, *database_parsers, analysis):
        subparser.add_argument(
            "--parquet", metavar="FOLDER", help="write the result as Parquet"
        )
        subparser.add_argument(
            "--tsv", metavar="FOLDER", help="write the result as TSV"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, showing the first rows of its result unless --parquet or --tsv is given."""
    parser = _build_parser()
    arguments = vars(parser.parse_args(argv))
    action, parquet_path, tsv_path = (
        arguments.pop(key, None) for key in ("action", "parquet", "tsv")
    )
    if "search" in arguments:
        arguments["settings"] = SEARCH_MODES[arguments.pop("search")]
    try:
        result = action(build_session(), **arguments)
    except (ValueError, FileExistsError, FileNotFoundError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if parquet_path:
        result = write_parquet(result, parquet_path)
    if tsv_path:
        export_tsv(result, tsv_path)
    if isinstance(result, DataFrame) and not (parquet_path or tsv_path):
        result.show(truncate=False)
