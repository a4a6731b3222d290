"""Incremental validation of hit files as their lines arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and
from pyspark.sql.streaming import StreamingQuery

from proteotally.operators.deliveries import (
    BAD_LINES,
    VERDICTS,
    bad_lines,
    file_verdicts,
)
from proteotally.sources.catalog import NamedTables
from proteotally.sources.tables import create_local_df
from proteotally.streaming.batches import MicroBatchTable, start

VERDICT_TABLE = "file_verdicts"
LINE_COUNT_COLUMNS = ("n_lines", "n_empty", "n_good", "n_bad", "n_unmapped")


class HitFileIngestStream:
    """Quarantines each invalid line once and republishes validation results after every batch.

    Each batch appends one row of line counts per file it contains, and the results aggregate
    those rows by file.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._output = output
        self._counts = MicroBatchTable(spark, f"{output}/line_counts", VERDICTS)
        self.quarantine = MicroBatchTable(spark, f"{output}/quarantine", BAD_LINES)
        self.tables = NamedTables(spark, f"{output}/tables")

    def start(self, lines_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        return start(lines_df, self.handle_batch, self._output, interval)

    def handle_batch(self, lines_df: DataFrame, batch_id: int) -> None:
        self.quarantine.write(batch_id, bad_lines(lines_df))
        self._counts.write(batch_id, file_verdicts(lines_df))
        results_df = (
            self._counts.read()
            .groupBy("file_path")
            .agg(
                *[F.sum(name).alias(name) for name in LINE_COUNT_COLUMNS],
                F.min("first_bad_line").alias("first_bad_line"),
                bool_and("is_accepted").alias("is_accepted"),
            )
        )
        self.tables.publish(VERDICT_TABLE, results_df, "replace")

    def verdicts(self) -> DataFrame:
        """Return the current validation result for each file seen so far."""
        if not self.tables.attach(VERDICT_TABLE):
            return create_local_df(self.tables.spark, [], VERDICTS)
        return self.tables.read(VERDICT_TABLE)
