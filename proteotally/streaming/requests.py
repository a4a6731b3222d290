"""Streaming job that answers lookup requests as they arrive."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from proteotally.operators.annotation import explode_member_terms
from proteotally.operators.slices import push_down_in_filter
from proteotally.operators.lookups import (
    ANSWER_SUMMARY_SCHEMA,
    answer_requests,
    summarize_answers,
)
from proteotally.schemas import STUDY_TABLES
from proteotally.session import session_settings
from proteotally.streaming.batches import MicroBatchTable, start
from proteotally.workspace import materialize, temporary_stages

# Keep this small: every batch commits every state partition, and the session's shuffle partition
# count is sized for hits.
STATE_PARTITIONS = 8


class LookupRequestStream:
    """Appends one summary per request to ``answers``, deduplicating retries by ``request_id``.

    Request IDs are kept in streaming state without a watermark, because a retry may arrive at any
    time. The state takes a few bytes per request.
    """

    def __init__(
        self,
        abundance_df: DataFrame,
        mapping_df: DataFrame,
        lineages_df: DataFrame,
        output: str,
    ):
        spark = abundance_df.sparkSession
        self._abundance = abundance_df
        self._mapping = mapping_df
        self._lineages = lineages_df
        self._output = output
        self._requests = MicroBatchTable(
            spark, f"{output}/requests", STUDY_TABLES["lookup_requests"]
        )
        self.answers = MicroBatchTable(
            spark, f"{output}/answers", ANSWER_SUMMARY_SCHEMA
        )

    @cached_property
    def _carriers(self) -> DataFrame:
        terms_df = explode_member_terms(self._mapping).select(
            "go", "ncbi_taxon", "sseqid"
        )
        return materialize(terms_df.sortWithinPartitions("go"))

    def start(
        self, requests_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        deduplicated_df = requests_df.dropDuplicates(["request_id"])
        state_conf = {"spark.sql.shuffle.partitions": str(STATE_PARTITIONS)}
        with session_settings(requests_df.sparkSession, state_conf):
            return start(deduplicated_df, self.handle_batch, self._output, interval)

    def handle_batch(self, requests_df: DataFrame, batch_id: int) -> None:
        requests_df = self._requests.write(batch_id, requests_df)
        member_terms_df = push_down_in_filter(self._carriers, requests_df, "go")
        with temporary_stages():
            answers_df = answer_requests(
                self._abundance, member_terms_df, self._lineages, requests_df
            )
            self.answers.write(batch_id, summarize_answers(answers_df, requests_df))
