"""Helpers for comparing results."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from proteotally.schemas import MAPPING_FIELDS, STUDY_TABLES


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run DuckDB SQL over the study tables in a directory."""
    with duckdb.connect() as connection:
        for name in STUDY_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(statement).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    exact_keys = {
        name: table[name]
        for name in table.column_names
        if table[name].type != pa.float64()
    }
    # Sort doubles by their leading digits so that floating-point error cannot reorder rows.
    rounded_keys = {
        name: pc.round(pc.asinh(table[name]), 9)
        for name in table.column_names
        if name not in exact_keys
    }
    keys = pa.table(exact_keys | rounded_keys)
    return table.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order and floating-point error."""
    actual, expected = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema.types,
        expected.schema.types,
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        if actual[name].type == pa.float64():
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"nulls in {name} differ"
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                1e-9,
                1e-12,
                err_msg=name,
            )
        else:
            assert actual[name].equals(expected[name]), f"column {name} differs"


def assert_has_records(actual: DataFrame, expected: list[dict] | list[tuple]) -> None:
    """Run :func:`assert_same_table` against dicts or tuples. Extra dict keys are ignored."""
    table = actual.toArrow()
    records = [
        row if isinstance(row, dict) else dict(zip(actual.columns, row))
        for row in expected
    ]
    assert_same_table(table, pa.Table.from_pylist(records, table.schema))


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small result as sorted tuples, nulls first, with doubles rounded to 9 places."""
    collected = (df.select(*columns) if columns else df).collect()
    rounded = [
        tuple(round(x, 9) if isinstance(x, float) else x for x in row)
        for row in collected
    ]
    return sorted(rounded, key=lambda row: [(x is not None, x) for x in row])


def sum_plan_metric(
    df: DataFrame, node_prefix: str, metric: str, containing: str = ""
) -> int:
    """Run a query and sum a metric over plan nodes matching a name prefix and description text."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    total = 0
    while stack:
        plan = stack.pop()
        name, children = plan.nodeName(), plan.children()
        if name.startswith(node_prefix) and containing in plan.simpleString(100):
            total += plan.metrics().apply(metric).value()
        stack += [children.apply(n) for n in range(children.size())]
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            stack.append(
                plan.plan() if name.endswith("QueryStage") else plan.executedPlan()
            )
    return total


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written so far in a local session."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def get_data_file_mtimes(folder: Path) -> dict[Path, int]:
    """Map each data file under a directory to its modification time, to detect rewrites."""
    files = [
        path
        for path in folder.rglob("*")
        if path.is_file() and path.name[0] not in "._"
    ]
    return {path.relative_to(folder): path.stat().st_mtime_ns for path in files}


def write_lines(path: Path, lines: list[str]) -> None:
    """Write a text file, inferring the compression codec from its extension."""
    path.parent.mkdir(parents=True, exist_ok=True)
    codec = {".gz": "gzip", ".zst": "zstd", ".zstd": "zstd"}.get(path.suffix)
    with pa.output_stream(path, compression=codec) as file:
        file.write("".join(f"{line}\n" for line in lines).encode())


def make_mapping_line(
    accession: str, cluster: str, terms: str, taxon: str = "", **extra_fields: str
) -> str:
    """Build one line of the identifier mapping file."""
    fields = {
        "uniprotkb_ac": accession,
        "uniref90": cluster,
        "go": terms,
        "ncbi_taxon": taxon,
    }
    return "\t".join((fields | extra_fields).get(name, "") for name in MAPPING_FIELDS)
