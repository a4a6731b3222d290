"""Test that streaming jobs match batch results, even when a written micro-batch is replayed."""

import pytest
from pyspark.errors import StreamingQueryException

from proteotally.schemas import STUDY_TABLES, to_ddl
from proteotally.streaming import batches
from proteotally.streaming.abundance import IsolateTermStream, SampleAbundanceStream
from proteotally.streaming.batches import read_input_stream
from proteotally.streaming.intake import HitFileIngestStream
from proteotally.streaming.requests import LookupRequestStream
from tests.awkward_study import month_start, make_sample_hit
from tests.support import get_data_file_mtimes, rows


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that appends rows to a table's input directory and returns its stream."""

    def append_records(table: str, *records: tuple):
        input_dir = str(tmp_path / table)
        df = spark.createDataFrame(records, to_ddl(STUDY_TABLES[table]))
        df.repartition(1).write.parquet(input_dir, mode="append")
        return read_input_stream(spark, input_dir, table, files_per_batch=1)

    return append_records


def run_with_failure_and_restart(job, *streams) -> None:
    """Fail the next micro-batch after all its writes but before its commit, then restart."""
    handle_batch = job.handle_batch

    def handle_batch_then_fail(batch_df, batch_id):
        handle_batch(batch_df, batch_id)
        raise InterruptedError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(job, "handle_batch", handle_batch_then_fail)
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            job.start(*streams).awaitTermination()
    job.start(*streams).awaitTermination()


@pytest.fixture
def mapping(spark):
    mapping_records = [
        ("A", ["GO:1", "GO:1"], 10),
        ("B", ["GO:2"], 10),
        ("B", ["GO:1"], 20),
    ]
    return spark.createDataFrame(
        mapping_records, "sseqid string, go array<string>, ncbi_taxon bigint"
    )


def test_late_higher_scoring_hit_retracts_earlier_weights(spark, deliver, tmp_path):
    job = SampleAbundanceStream(spark, str(tmp_path / "out"))
    initial_hits = [
        ("007", "r1", "A", 20.0),
        ("007", "r1", "B", 18.5),
        ("007", "r2", "A", 9.0),
        ("7", "r1", "B", 5.0),
    ]
    job.start(
        deliver("sample_hits", *(make_sample_hit(*hit) for hit in initial_hits))
    ).awaitTermination()
    assert rows(job.abundance.read())[:2] == [
        ("007", "A", 2, 1.5),
        ("007", "B", 1, 0.5),
    ]
    original_mtimes = get_data_file_mtimes(tmp_path / "out/abundance/sample_id=7")

    deliver(
        "sample_hits",
        make_sample_hit("007", "r1", "C", 21.0),
        make_sample_hit("007", "r2", "D", 1.0),
    )
    run_with_failure_and_restart(
        job, deliver("sample_hits", make_sample_hit("007", "r1", "D", 99.0, length=-1))
    )

    assert rows(job.abundance.read()) == [
        ("007", "A", 2, 1.5),
        ("007", "C", 1, 0.5),
        ("7", "B", 1, 1.0),
    ]
    assert (
        get_data_file_mtimes(tmp_path / "out/abundance/sample_id=7") == original_mtimes
    )


def test_term_totals_update_from_both_streams(mapping, deliver, tmp_path):
    job = IsolateTermStream(mapping, str(tmp_path / "out"))
    assembled_stream = deliver("assembled_hits", ("i1", "g", "B", 0.0, 50.0))
    reads_stream = deliver(
        "read_hits", ("i1", "r", "+", "B", 0.0, 10.0), ("i2", "r", "-", "A", 0.0, 10.0)
    )
    job.start(assembled_stream, reads_stream).awaitTermination()
    assert rows(job.totals.read([("reads",)]))[1] == ("reads", "GO:2", 1.0, 1)

    run_with_failure_and_restart(
        job, assembled_stream, deliver("read_hits", ("i1", "r", "+", "A", 0.0, 90.0))
    )

    assembled_totals = [("assembled", "GO:1", 1.0, 1), ("assembled", "GO:2", 1.0, 1)]
    assert rows(job.totals.read()) == [*assembled_totals, ("reads", "GO:1", 4.0, 2)]


def test_malformed_lines_are_quarantined_exactly_once(spark, deliver, tmp_path):
    def append_lines(*numbered_lines: tuple):
        return deliver(
            "incoming_hit_lines",
            *(("f", *line, month_start(1)) for line in numbered_lines),
        )

    job = HitFileIngestStream(spark, str(tmp_path / "out"))
    assert job.verdicts().isEmpty()
    job.start(append_lines((3, "r\tA\t5"), (4, ""))).awaitTermination()
    assert rows(job.verdicts()) == [("f", 2, 1, 1, 0, 0, None, True)]

    # These lines are intentionally malformed.
    run_with_failure_and_restart(job, append_lines((2, "r\tA\tNaN"), (1, "r A 5")))

    assert rows(job.verdicts()) == [("f", 4, 1, 1, 2, 0, 1, False)]
    assert rows(job.quarantine.read(), "line_no", "fault") == [
        (1, "field_count"),
        (2, "bad_double"),
    ]


def test_lookup_requests_are_answered_exactly_once(spark, mapping, deliver, tmp_path):
    abundance_df = spark.createDataFrame(
        [("s1", "A", 1, 0.5), ("s1", "B", 1, 2.0), ("s2", "B", 1, 1.0)],
        "sample_id string, sseqid string, sseqid_count bigint, sseqid_proportion_sum double",
    )
    lineages_df = spark.createDataFrame(
        [(10, [1, 10])], "ncbi_taxon bigint, lineage array<bigint>"
    )
    job = LookupRequestStream(abundance_df, mapping, lineages_df, str(tmp_path / "out"))
    first_request = (1, "GO:1", None, month_start(6))
    job.start(
        deliver("lookup_requests", first_request, first_request)
    ).awaitTermination()

    run_with_failure_and_restart(
        job,
        deliver(
            "lookup_requests",
            first_request,
            (2, "GO:1", 1, month_start(1)),
            (3, None, 1, month_start(1)),
        ),
    )

    assert rows(job.answers.read().drop("batch")) == [
        (1, 2, 2, 3.5),
        (2, 1, 1, 0.5),
        (3, 0, 0, 0.0),
    ]


def test_micro_batch_scans_hit_history_only_for_recurring_reads(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "MERGED_AT_ONCE", 2)
    job = SampleAbundanceStream(spark, str(tmp_path))

    def process_batch(batch_id: int, *hits: tuple) -> None:
        records = [make_sample_hit("s", *hit) for hit in hits]
        job.handle_batch(
            spark.createDataFrame(records, to_ddl(STUDY_TABLES["sample_hits"])),
            batch_id,
        )

    for batch_id in range(4):
        process_batch(batch_id, (f"r{batch_id}", "A", 9.0))
    # Corrupt the other batches' hit files so that any attempt to read them fails.
    for path in tmp_path.glob("seen_hits/batch=[023]/*.parquet"):
        path.write_bytes(bytes(path.stat().st_size))

    process_batch(4, ("r1", "B", 99.0), ("r4", "B", 9.0))

    assert rows(job.abundance.read()) == [("s", "A", 3, 3.0), ("s", "B", 2, 2.0)]


def test_batch_history_is_read_from_compacted_directories(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "MERGED_AT_ONCE", 3)
    batch_table = batches.MicroBatchTable(spark, f"{tmp_path}/log", {"id": "bigint"})
    batch_ids = [0, 2, 7, 10, 12]
    for batch_id in [*batch_ids, 13]:
        batch_table.write(
            batch_id, spark.range(batch_id, batch_id + 1, numPartitions=1)
        )

    history_df = batch_table.read_before(13, ["id"])

    assert rows(history_df) == [(batch_id,) for batch_id in batch_ids]
    assert {file.split("/")[-2] for file in history_df.inputFiles()} == {
        "0-8",
        "9-11",
        "batch=12",
    }
