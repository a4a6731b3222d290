"""Parquet datasets with per-sample or per-isolate partition overwrite, and checkpoint logs."""

import hashlib
import posixpath
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from proteotally.schemas import ColumnTypes, to_ddl
from proteotally.sources.filesystem import HadoopPath, claim_output_dir
from proteotally.sources.tables import create_local_df, read_parquet

# The values of a partition's key columns. There is about one partition per input file, so
# partition lists are no larger than the file listings that Spark already keeps on the driver.
PartitionKey = tuple[str, ...]


def get_partition_keys(df: DataFrame, keys: Sequence[str]) -> list[PartitionKey]:
    """Return the distinct partition keys in ``df``, sorted."""
    return sorted(tuple(row) for row in df.select(*keys).distinct().collect())


def build_partition_filter(
    keys: Sequence[str], partitions: Iterable[PartitionKey]
) -> Column:
    """Build a predicate for ``partitions`` that allows partition and Parquet row group pruning."""
    values_by_prefix: dict[PartitionKey, list[str]] = {}
    for partition in partitions:
        values_by_prefix.setdefault(partition[:-1], []).append(partition[-1])
    predicate = lit(False)
    for prefix, values in values_by_prefix.items():
        condition = col(keys[-1]).isin(values)
        for key, value in zip(keys[:-1], prefix, strict=True):
            condition &= col(key) == value
        predicate |= condition
    return predicate


def compute_fingerprint(*parts: object) -> str:
    """Return a SHA-256 digest of the inputs that a stored result depends on."""
    return hashlib.sha256(repr(parts).encode()).hexdigest()


@dataclass(frozen=True)
class PartitionedStore:
    """A zstd-compressed Parquet dataset with Hive-style ``key=value`` partitions."""

    spark: SparkSession
    root: str
    keys: Sequence[str]
    columns: ColumnTypes

    def exists(self) -> bool:
        return HadoopPath(self.spark, self.root).exists()

    def read(self, partitions: Iterable[PartitionKey] | None = None) -> DataFrame:
        """Read the given partitions, or all by default. A store never written to reads as empty."""
        if not self.exists():
            return create_local_df(self.spark, [], self.columns)
        df = read_parquet(self.spark, self.root, self.columns)
        return (
            df
            if partitions is None
            else df.filter(build_partition_filter(self.keys, partitions))
        )

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[PartitionKey] | DataFrame = (),
        *,
        sort_by: Sequence[str] = (),
        order_by: Sequence[str] = (),
        shuffle: bool = True,
    ) -> None:
        """Overwrite the partitions present in ``df``, and truncate any others in ``partitions``.

        ``partitions`` may be the input DataFrame of ``df``, in which case its keys are used.
        Rows are rebalanced so that a small partition gets one file and a large one is split across
        tasks. Pass ``shuffle=False`` if they are already grouped. ``sort_by`` sorts within each
        file; ``order_by`` also sorts across a partition's files.
        """
        if isinstance(partitions, DataFrame):
            partitions = (
                get_partition_keys(partitions, self.keys) if self.exists() else ()
            )
        old_files = self.files(partitions)
        claim_output_dir(self.spark, self.root)
        df = df.selectExpr(*self.columns)
        if order_by:
            df = df.orderBy(*self.keys, *order_by)
        elif shuffle:
            df = df.hint("rebalance", *self.keys)
        if sort_by:
            df = df.sortWithinPartitions(*self.keys, *sort_by)
        df.write.option("partitionOverwriteMode", "dynamic").parquet(
            self.root, mode="overwrite", partitionBy=list(self.keys), compression="zstd"
        )
        if old_files:
            self._empty_folders_of(old_files & self.files(partitions))

    def clear(self, partitions: Collection[PartitionKey]) -> None:
        """Truncate the given partitions."""
        claim_output_dir(self.spark, self.root)
        self._empty_folders_of(self.files(partitions))

    def files(self, partitions: Collection[PartitionKey]) -> set[str]:
        """Return the data files of the given partitions. File names change with every write."""
        if not (requested := set(partitions)):
            return set()
        return {path for path in self._listing() if self._unit_of(path) in requested}

    def units(self) -> set[PartitionKey]:
        """Return the keys of all existing partitions, including empty ones."""
        return set(map(self._unit_of, self._listing()))

    def _listing(self) -> Iterable[str]:
        if not self.exists():
            return []
        df = self.spark.read.schema(to_ddl(self.columns)).parquet(self.root)
        return map(unquote, df.inputFiles())

    def _unit_of(self, path: str) -> PartitionKey:
        folders = path.split("/")[-1 - len(self.keys) : -1]
        return tuple(unquote(folder.partition("=")[2]) for folder in folders)

    def _empty_folders_of(self, files: Iterable[str]) -> None:
        empty_df = create_local_df(self.spark, [], self.columns).drop(*self.keys)
        for folder in {posixpath.dirname(path) for path in files}:
            empty_df.write.parquet(folder, mode="overwrite")


class CheckpointLog:
    """An append-only log of completed partitions and their input fingerprints.

    Jobs call :meth:`begin` before modifying a partition's output and :meth:`finish` once it is
    fully written, so a partition interrupted at any point is reprocessed, and one with empty
    output still counts as complete. Only one job may use a log at a time.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self._spark = spark
        self._path = path
        self._columns = {
            **dict.fromkeys(keys, "string"),
            "fingerprint": "string",
            "entry": "int",
        }
        self._last_entry = 0
        self.finished: dict[PartitionKey, str] = {}
        if HadoopPath(spark, path).exists():
            entries_df = read_parquet(spark, path, self._columns)
            latest_df = entries_df.groupBy(*keys).agg(
                max_by("fingerprint", "entry"), F.max("entry")
            )
            for *partition, fingerprint, entry in latest_df.collect():
                self._last_entry = max(self._last_entry, entry)
                if fingerprint is not None:
                    self.finished[tuple(partition)] = fingerprint

    def pending(self, inputs: Mapping[PartitionKey, str]) -> dict[PartitionKey, str]:
        """Return the partitions that are incomplete or whose input fingerprint has changed."""
        return {
            key: fingerprint
            for key, fingerprint in inputs.items()
            if self.finished.get(key) != fingerprint
        }

    def begin(self, partitions: Iterable[PartitionKey]) -> None:
        """Invalidate the checkpoints of partitions that are about to be rewritten."""
        self._append({key: None for key in partitions if key in self.finished})

    def finish(self, inputs: Mapping[PartitionKey, str]) -> None:
        """Mark the partitions as complete and record their input fingerprints."""
        self._append(inputs)

    def _append(self, updates: Mapping[PartitionKey, str | None]) -> None:
        if not updates:
            return
        self._last_entry += 1
        rows = [
            (*key, fingerprint, self._last_entry)
            for key, fingerprint in updates.items()
        ]
        entry_df = create_local_df(self._spark, rows, self._columns)
        entry_df.coalesce(1).write.parquet(self._path, mode="append")
        merged = {**self.finished, **updates}
        self.finished = {
            key: fingerprint
            for key, fingerprint in merged.items()
            if fingerprint is not None
        }


class StepCheckpointLog:
    """A checkpoint log for job steps that process the whole study."""

    def __init__(self, spark: SparkSession, path: str):
        self._ledger = CheckpointLog(spark, path, ["step"])

    def version(self, name: str) -> str | None:
        """Return the step's input fingerprint, or ``None`` if it has not completed."""
        return self._ledger.finished.get((name,))

    def run(
        self,
        name: str,
        fingerprint: str,
        action: Callable[[], object],
        force: bool = False,
    ) -> None:
        """Run a step if it has not completed with this input fingerprint, or if ``force`` is set."""
        step = {(name,): fingerprint}
        if force or self._ledger.pending(step):
            self._ledger.begin(step)
            action()
            self._ledger.finish(step)
