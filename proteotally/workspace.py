"""Scratch space for intermediate tables, in the folder that ``spark.checkpoint.dir`` names."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from proteotally.sources.filesystem import HadoopPath

_STAGED_PATHS: WeakKeyDictionary[DataFrame, HadoopPath] = WeakKeyDictionary()
_TEMP_STAGED_DFS: ContextVar[list[DataFrame]] = ContextVar("temporary_stages")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It is optional only in local mode."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="proteotally-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame,
    spark: SparkSession | None = None,
    lasting: bool = False,
    **options: str,
) -> DataFrame:
    """Write ``df`` to Parquet in the shared directory and read it back, using ``spark`` if given.

    This truncates the lineage, survives executor loss and keeps generated ids stable. It also lets
    Spark plan joins from the actual table size and split skewed join keys, which it cannot do
    directly after an aggregation. The files are kept until :func:`release_materialized` is called
    or the application exits. With ``lasting=True``, they also outlive the enclosing
    :func:`temporary_stages` block. ``options`` are passed to the Parquet writer.
    """
    spark = spark or df.sparkSession
    path = new_scratch_path(spark, "stage")
    df.write.parquet(path, **options)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _STAGED_PATHS[materialized_df] = HadoopPath(spark, path)
    _STAGED_PATHS[materialized_df].remove_at_exit()
    if not lasting:
        _TEMP_STAGED_DFS.get([]).append(materialized_df)
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by :func:`materialize`, ignoring any others."""
    for df in dfs:
        if df in _STAGED_PATHS:
            _STAGED_PATHS.pop(df).remove_scratch()


@contextmanager
def temporary_stages() -> Iterator[None]:
    """On exit, release the DataFrames this thread materialized in the block, unless ``lasting``."""
    token = _TEMP_STAGED_DFS.set(materialized_dfs := [])
    try:
        yield
    finally:
        _TEMP_STAGED_DFS.reset(token)
        release_materialized(*materialized_dfs)
