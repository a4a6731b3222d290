"""Incremental abundance updates from a stream of hits.

A read's hits may arrive arbitrarily late, and a better hit takes weight away from earlier ones, so
state cannot be evicted with a watermark. Hit history is therefore stored in Parquet rather than in
executor state. Each batch computes the old and new weights of only the affected reads, and adds
the delta to their partitions' stored totals. An index of 8 bytes per read records which reads were
seen before, and in which batches, so no other hits are rescanned.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, when, xxhash64
from pyspark.sql.streaming import StreamingQuery

from proteotally.functions.scores import (
    DEFAULT_TOP_X,
    validate_top_x,
    is_within_top_x,
    is_valid_hit,
)
from proteotally.operators.annotation import count_cluster_terms
from proteotally.operators.comparison import roll_up
from proteotally.operators.slices import push_down_in_filter
from proteotally.operators.skew import AttachFn
from proteotally.operators.weighting import combine_sources, apply_per_read
from proteotally.schemas import (
    ABUNDANCE_FIELDS,
    ISOLATE_KEYS,
    SAMPLE,
    SAMPLE_ABUNDANCE_SCHEMA,
    SHORT_HIT_FIELDS,
)
from proteotally.sources.store import (
    PartitionKey,
    PartitionedStore,
    build_partition_filter,
    get_partition_keys,
)
from proteotally.streaming.batches import MicroBatchTable, start
from proteotally.workspace import materialize, temporary_stages

ISOLATE_TERMS_SCHEMA = {
    "type": "string",
    "isolate": "string",
    "go": "string",
    "sum_proportion": "double",
}
TERM_TOTALS_SCHEMA = {
    "type": "string",
    "go": "string",
    "sum_proportion": "double",
    "n_isolates": "bigint",
}


class AbundanceStateStore:
    """Stores the hit history, an index of its reads, and each partition's abundance.

    Each partition's abundance is double-buffered across two slots, so a replayed batch can still
    read the previous totals.
    """

    def __init__(
        self, spark: SparkSession, folder: str, unit: Sequence[str], top_x: float
    ):
        validate_top_x(top_x)
        self._unit = unit
        self._top_x = top_x
        partition_schema = dict.fromkeys(unit, "string")
        read_key_schema = partition_schema | {"read_key": "bigint"}
        self._hits = MicroBatchTable(
            spark, f"{folder}/seen_hits", read_key_schema | SHORT_HIT_FIELDS
        )
        index_schema = read_key_schema | {"seen_in": "bigint"}
        self._reads = MicroBatchTable(
            spark, f"{folder}/seen_reads", index_schema, bloom_filter="read_key"
        )
        self._touches = MicroBatchTable(
            spark, f"{folder}/touched_units", partition_schema
        )
        slot_schema = {"slot": "string"} | partition_schema
        self._totals = PartitionedStore(
            spark, f"{folder}/totals", list(slot_schema), slot_schema | ABUNDANCE_FIELDS
        )

    def add(
        self, hits_df: DataFrame, batch_id: int
    ) -> tuple[list[PartitionKey], DataFrame]:
        """Ingest a batch and return the affected partitions and their updated abundance."""
        valid_df = hits_df.filter(is_valid_hit(hits_df.columns))
        keyed_df = valid_df.withColumn("read_key", xxhash64(*self._unit, "qseqid"))
        key_cols = [*self._unit, "read_key"]
        new_hits_df = self._hits.write(
            batch_id, keyed_df.sortWithinPartitions(*key_cols)
        )
        reads_df = (
            new_hits_df.select(*key_cols).distinct().sortWithinPartitions(*key_cols)
        )
        reads_df = self._reads.write(
            batch_id, reads_df.selectExpr("*", f"{batch_id}L AS seen_in")
        )
        batch_counts = self._turns(reads_df.select(*self._unit).distinct(), batch_id)
        with temporary_stages():
            affected_df = new_hits_df.unionByName(
                self._earlier_hits(reads_df, list(batch_counts), batch_id)
            )
            return list(batch_counts), self._add_to_totals(
                self._difference(affected_df, batch_id), batch_counts
            )

    def _earlier_hits(
        self, reads_df: DataFrame, partitions: list[PartitionKey], batch_id: int
    ) -> DataFrame:
        """Return earlier batches' hits for the given reads. ``read_key`` collisions are harmless."""
        partition_filter = build_partition_filter(self._unit, partitions)
        index_df = self._reads.read_before(batch_id, [*self._unit, "read_key"]).filter(
            partition_filter
        )
        matched_df = materialize(
            push_down_in_filter(index_df, reads_df, "read_key").join(
                reads_df, "read_key", "left_semi"
            )
        )
        batch_ids = [
            earlier_id for (earlier_id,) in get_partition_keys(matched_df, ["seen_in"])
        ]
        hits_df = self._hits.read_batches(batch_ids).filter(partition_filter)
        return push_down_in_filter(hits_df, matched_df, "read_key").join(
            matched_df, "read_key", "left_semi"
        )

    def _turns(
        self, partitions_df: DataFrame, batch_id: int
    ) -> dict[PartitionKey, int]:
        """Record a batch's partitions and count the batches that updated each, including this one."""
        partitions_df = self._touches.write(batch_id, partitions_df).drop("batch")
        history_df = self._touches.read_before(batch_id, self._unit).join(
            partitions_df, list(self._unit)
        )
        counts_df = partitions_df.union(history_df).groupBy(*self._unit).count()
        return {tuple(key): count for *key, count in counts_df.collect()}

    def _add_to_totals(
        self, deltas_df: DataFrame, batch_counts: dict[PartitionKey, int]
    ) -> DataFrame:
        previous_slots, current_slots = (
            [(str((count + offset) % 2), *key) for key, count in batch_counts.items()]
            for offset in (-1, 0)
        )
        is_odd = build_partition_filter(
            self._unit, [key for key, count in batch_counts.items() if count % 2]
        )
        totals_df = (
            deltas_df.unionByName(self._totals.read(previous_slots).drop("slot"))
            .groupBy(*self._unit, "sseqid")
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("sseqid_count", "sseqid_proportion_sum")
                )
            )
            .filter("sseqid_count > 0")
        )
        self._totals.replace(
            totals_df.withColumn("slot", when(is_odd, "1").otherwise("0")),
            current_slots,
        )
        return self._totals.read(current_slots).drop("slot")

    def _difference(self, hits_df: DataFrame, batch_id: int) -> DataFrame:
        is_old = col("batch") < batch_id
        top_x_flags = {
            "kept": is_within_top_x(self._top_x),
            "was_kept": is_old & is_within_top_x(self._top_x, "old_top_score"),
        }

        def add_kept_counts(df: DataFrame, attach: AttachFn) -> DataFrame:
            df = attach(df, old_top_score=F.max(when(is_old, col("bitscore"))))
            df = df.withColumns(top_x_flags).filter("kept OR was_kept")
            return attach(df, n_kept=count_if("kept"), n_was_kept=count_if("was_kept"))

        weight_delta = "IF(kept, 1 / n_kept, 0) - IF(was_kept, 1 / n_was_kept, 0)"
        return (
            apply_per_read(hits_df, self._unit, add_kept_counts)
            .groupBy(*self._unit, "sseqid")
            .agg(
                expr("count_if(kept) - count_if(was_kept) AS sseqid_count"),
                expr(f"sum({weight_delta}) AS sseqid_proportion_sum"),
            )
            .filter("sseqid_count != 0 OR sseqid_proportion_sum != 0")
        )


class SampleAbundanceStream:
    """Maintains ``abundance``, partitioned by sample, to match a batch build over all hits so far."""

    def __init__(self, spark: SparkSession, output: str, top_x: float = DEFAULT_TOP_X):
        self._output = output
        self._log = AbundanceStateStore(spark, output, SAMPLE, top_x)
        self.abundance = PartitionedStore(
            spark, f"{output}/abundance", SAMPLE, SAMPLE_ABUNDANCE_SCHEMA
        )

    def start(self, hits_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        return start(hits_df, self.handle_batch, self._output, interval)

    def handle_batch(self, hits_df: DataFrame, batch_id: int) -> None:
        samples, abundance_df = self._log.add(hits_df, batch_id)
        self.abundance.replace(abundance_df, samples)


class IsolateTermStream:
    """Maintains ``totals``: each GO term's total weight and isolate count per source."""

    def __init__(
        self, mapping_df: DataFrame, output: str, top_x: float = DEFAULT_TOP_X
    ):
        spark = mapping_df.sparkSession
        self._mapping = mapping_df
        self._output = output
        self._log = AbundanceStateStore(spark, output, ISOLATE_KEYS, top_x)
        self._by_isolate = PartitionedStore(
            spark, f"{output}/isolate_terms", ISOLATE_KEYS, ISOLATE_TERMS_SCHEMA
        )
        self.totals = PartitionedStore(
            spark, f"{output}/term_totals", ["type"], TERM_TOTALS_SCHEMA
        )

    @cached_property
    def _terms(self) -> DataFrame:
        return materialize(count_cluster_terms(self._mapping))

    def start(
        self,
        assembled_hits_df: DataFrame,
        read_hits_df: DataFrame,
        interval: str | None = None,
    ) -> StreamingQuery:
        hits_df = combine_sources(assembled_hits_df, read_hits_df)
        return start(hits_df, self.handle_batch, self._output, interval)

    def handle_batch(self, hits_df: DataFrame, batch_id: int) -> None:
        isolates, abundance_df = self._log.add(hits_df, batch_id)
        abundance_df = abundance_df.withColumnRenamed(
            "sseqid_proportion_sum", "sum_proportion"
        )
        isolate_terms_df = roll_up(
            abundance_df, self._mapping, "go", ISOLATE_KEYS, self._terms
        )
        self._by_isolate.replace(isolate_terms_df, isolates)
        sources = {(source,) for source, _ in isolates}
        totals_df = (
            self._by_isolate.read()
            .filter(build_partition_filter(["type"], sources))
            .groupBy("type", "go")
            .agg(
                F.sum("sum_proportion").alias("sum_proportion"),
                F.count("*").alias("n_isolates"),
            )
        )
        self.totals.replace(totals_df, sources)
