"""Shared streaming utilities: file sources, triggers and idempotent micro-batch tables."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from proteotally.schemas import STUDY_TABLES, ColumnTypes, to_ddl
from proteotally.sources.filesystem import (
    HadoopPath,
    claim_output_dir,
    escape_glob,
    is_write_complete,
)
from proteotally.sources.store import PartitionedStore
from proteotally.sources.tables import create_local_df

# Compaction fan-in: the number of batches, or compacted spans, merged into one span.
MERGED_AT_ONCE = 8


def read_input_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder``, using a study table's schema."""
    reader = spark.readStream.schema(to_ddl(STUDY_TABLES[table]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def start(
    stream_df: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that resumes from its checkpoint under ``output``.

    With an ``interval`` such as ``"5 minutes"``, the query keeps running on a processing-time
    trigger. Otherwise it processes all available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(handle_batch)
        .option("checkpointLocation", f"{output}/checkpoint")
        .trigger(**trigger)
        .start()
    )


@dataclass(frozen=True)
class MicroBatchTable:
    """A table with one ``batch=N`` partition per micro-batch.

    After an interruption, Spark replays the last batch with the same ID and input. The replay
    overwrites its own partition, so every row is stored exactly once. Setting ``bloom_filter`` to
    a column lets selective filters on that column skip files with no matching values.
    """

    spark: SparkSession
    root: str
    columns: ColumnTypes
    bloom_filter: str | None = None

    def write(self, batch: int, df: DataFrame) -> DataFrame:
        """Write one batch's rows and read them back."""
        claim_output_dir(self.spark, self.root)
        self._store(df, f"{self.root}/batch={batch}")
        return self.read_batches([batch])

    def read_batches(self, batch_ids: Iterable[int]) -> DataFrame:
        """Read the given batches with their ``batch`` column, without listing other partitions."""
        folders = [f"{self.root}/batch={batch}" for batch in batch_ids]
        return self._load(
            folders, {**self.columns, "batch": "bigint"}, basePath=self.root
        )

    def read_before(self, end: int, order: Sequence[str]) -> DataFrame:
        """Read all batches before ``end``, compacting as needed. They must all be committed.

        Aligned spans of 8, 64 and more batches are each compacted once into their own directory,
        sorted by ``order``. The number of directories read, and of copies of each row, is therefore
        logarithmic in the number of batches.
        """
        folders, span = [], 1
        while end:
            while end % (span * MERGED_AT_ONCE):
                end -= span
                folders += self._span(end, span, order)
            span *= MERGED_AT_ONCE
        return self._load(folders, self.columns)

    def read(self) -> DataFrame:
        """Read all stored rows with their ``batch`` column."""
        columns = {**self.columns, "batch": "bigint"}
        return PartitionedStore(self.spark, self.root, ["batch"], columns).read()

    def _span(self, first_batch: int, span: int, order: Sequence[str]) -> list[str]:
        if span == 1:
            folder = f"{self.root}/batch={first_batch}"
            return [folder] if HadoopPath(self.spark, folder).exists() else []
        folder = f"{self.root}_merged/{first_batch}-{first_batch + span - 1}"
        child_span = span // MERGED_AT_ONCE
        if not is_write_complete(self.spark, folder):
            claim_output_dir(self.spark, f"{self.root}_merged")
            starts = range(first_batch, first_batch + span, child_span)
            child_folders = [
                child
                for start in starts
                for child in self._span(start, child_span, order)
            ]
            self._store(self._load(child_folders, self.columns).orderBy(*order), folder)
        return [folder]

    def _store(self, df: DataFrame, folder: str) -> None:
        writer = df.selectExpr(*self.columns).write
        if self.bloom_filter:
            writer.option(f"parquet.bloom.filter.enabled#{self.bloom_filter}", True)
        writer.parquet(folder, "overwrite", compression="zstd")

    def _load(
        self, folders: Sequence[str], columns: ColumnTypes, **options: str
    ) -> DataFrame:
        if not folders:
            return create_local_df(self.spark, [], columns)
        reader = self.spark.read.schema(to_ddl(columns)).options(**options)
        return reader.parquet(*map(escape_glob, folders)).selectExpr(*columns)
