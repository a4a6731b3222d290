"""Readers and writers for Parquet and TSV datasets."""

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from proteotally.schemas import STUDY_TABLES, ColumnTypes, to_ddl
from proteotally.sources.filesystem import HadoopPath, is_write_complete, list_files

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
}

TSV_OPTIONS = {
    "sep": "\t",
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_parquet(spark: SparkSession, path: str, columns: ColumnTypes) -> DataFrame:
    """Read a Parquet file, glob or partitioned directory with an explicit schema.

    The schema keeps partition columns as strings; type inference would turn sample ``007`` into 7.
    """
    return spark.read.schema(to_ddl(columns)).parquet(path).selectExpr(*columns)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of a study's input tables."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet", STUDY_TABLES[name])


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], columns: ColumnTypes
) -> DataFrame:
    """Create a small metadata DataFrame as a local relation, so the optimizer knows its size."""
    arrow_types = [
        ARROW_TYPES.get(ddl) or to_arrow_type(DataType.fromDDL(ddl))
        for ddl in columns.values()
    ]
    schema = pa.schema(zip(columns, arrow_types))
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def write_parquet(
    df: DataFrame,
    path: str,
    *,
    partition_by: Sequence[str] = (),
    codec: str = "zstd",
    level: int = 3,
    mode: str = "errorifexists",
    version: str | None = None,
) -> DataFrame:
    """Write a Parquet dataset and read it back. ``level`` is the zstd compression level.

    Passing the input fingerprint as ``version`` makes the write idempotent: a rerun reuses
    completed output or retries an interrupted write. If the directory contains anything else,
    ``FileExistsError`` is raised.
    """
    writer = df.write.option("parquet.compression.codec.zstd.level", level)

    def write(mode: str) -> None:
        writer.parquet(path, mode, list(partition_by) or None, codec)

    _write_versioned(df.sparkSession, path, write, mode, version)
    return (
        df.sparkSession.read.schema(df.schema).parquet(path).to(df.schema.toNullable())
    )


def _write_versioned(
    spark: SparkSession,
    path: str,
    write_fn: Callable[[str], None],
    mode: str,
    version: str | None,
) -> None:
    if version is None:
        return write_fn(mode)
    version_marker = HadoopPath(spark, f"{path}/_version_{version}")
    if version_marker.exists() and is_write_complete(spark, path):
        return
    if HadoopPath(spark, path).has_content() and (
        not version_marker.exists() or list_files(spark, path)
    ):
        raise FileExistsError(f"{path} holds something other than this result")
    version_marker.touch()
    write_fn("append")


def export_tsv(df: DataFrame, path: str, version: str | None = None) -> DataFrame:
    """Write tab-separated part files, each with a header, and read them back."""
    spark = df.sparkSession
    _write_versioned(
        spark,
        path,
        lambda mode: df.write.csv(path, mode, **TSV_OPTIONS),
        "error",
        version,
    )
    return read_tsv(spark, path, df.schema.toDDL())


def read_tsv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read TSV files in the format written by :func:`export_tsv`."""
    # With the default nullValue, quoted empty strings would also be read as null.
    return spark.read.csv(
        path, schema, nullValue="\0", multiLine=True, mode="FAILFAST", **TSV_OPTIONS
    )
