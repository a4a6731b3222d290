"""Datasets derived from a completed job, each written once per input version."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from proteotally.session import session_settings
from proteotally.sources.filesystem import claim_output_dir, is_write_complete
from proteotally.sources.store import StepCheckpointLog
from proteotally.sources.tables import write_parquet

# A task falls back to sorting by partition columns only once it has this many files open.
UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


class DerivedDataStore:
    """A directory of Parquet datasets. Reruns write only those that are missing or stale."""

    def __init__(self, spark: SparkSession, folder: str, version: str):
        claim_output_dir(spark, folder)
        self._spark = spark
        self._folder = folder
        self._version = version
        self._steps = StepCheckpointLog(spark, f"{folder}/finished_data_sets")

    def ensure(
        self,
        name: str,
        compute: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
        arranged: bool = False,
    ) -> str:
        """Write a dataset, partitioned by ``partition_by``, if missing or stale. Return its path.

        Set ``arranged`` to skip the shuffle and sort when each task already has few output partitions.
        """
        path = f"{self._folder}/{name}"

        def write_dataset() -> None:
            df = (
                compute().hint("rebalance", *partition_by)
                if partition_by and not arranged
                else compute()
            )
            with session_settings(
                df.sparkSession, UNSORTED_WRITE_CONF if arranged else {}
            ):
                write_parquet(df, path, partition_by=partition_by, mode="overwrite")

        self._steps.run(
            name,
            self._version,
            write_dataset,
            force=not is_write_complete(self._spark, path),
        )
        return path
