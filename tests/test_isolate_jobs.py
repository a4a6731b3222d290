"""End-to-end tests for the isolate jobs, from input files to figure data, including restarts."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id
from proteotally.plans import isolate_study
from proteotally.plans.exploration_data import build_exploration_data
from proteotally.plans.isolate_comparison import (
    compare_isolates,
    normalize_isolate_hits,
)
from proteotally.sources.filesystem import list_files
from proteotally.sources.store import PartitionedStore
from tests.support import (
    get_data_file_mtimes,
    make_mapping_line,
    rows,
    write_lines,
)

ASSEMBLED_HEADER = "qseqid\tsseqid\tevalue\tbitscore"
READS_HEADER = "qseqid\tqstrand\tsseqid\tevalue\tbitscore"


@pytest.fixture
def inputs(tmp_path):
    genes = [f"x|g{n}\t{cluster}\t0\t50" for n, cluster in enumerate("AAAAAABC")]
    write_lines(tmp_path / "assembled/007.tsv", [ASSEMBLED_HEADER, *genes])
    write_lines(
        tmp_path / "reads/007.tsv",
        [READS_HEADER, "r\t+\tA\t0\t50", "r\t-\tB\t0\t9", "\t\t\t\t"],
    )
    members = [("P1", "A", "GO:1; GO:2"), ("P2", "A", "GO:1"), ("P3", "B", "GO:2")]
    write_lines(
        tmp_path / "mapping.gz", [make_mapping_line(*member) for member in members]
    )
    return [f"{tmp_path}/{name}" for name in ("assembled", "reads", "mapping.gz")]


@pytest.fixture
def unsorted_stores(monkeypatch):
    """Record stores whose write tasks can keep a file open per output partition, avoiding a sort."""
    stores = []
    original_replace = PartitionedStore.replace

    def spy_replace(store, df, *args, **options):
        if options == {"shuffle": False}:
            task_partitions = df.select(
                spark_partition_id().alias("task"), *store.keys
            ).distinct()
            max_partitions = max(
                n for _, n in task_partitions.groupBy("task").count().collect()
            )
            max_writers = df.sparkSession.conf.get(
                "spark.sql.maxConcurrentOutputFileWriters"
            )
            if max_partitions < int(max_writers):
                stores.append(store)
        original_replace(store, df, *args, **options)

    monkeypatch.setattr(PartitionedStore, "replace", spy_replace)
    return stores


def test_normalized_hits_keep_every_row(spark, inputs, tmp_path):
    hits = normalize_isolate_hits(spark, *inputs[:2], str(tmp_path / "out"))
    actual = rows(hits, "type", "isolate", "query_isolate", "qseqid")
    assert actual[0] == ("assembled", "007", "x", "x|g0")
    assert actual[8:] == [("reads", "007", "007", read) for read in (None, "r+", "r-")]


def test_comparison_skips_completed_isolates_and_processes_new_ones(
    spark, inputs, tmp_path
):
    comparison = compare_isolates(spark, *inputs, str(tmp_path / "out"))
    assert rows(comparison.tables.read("cluster_totals")) == [
        ("A", 6, 1),
        ("B", 1, 1),
        ("C", 1, None),
    ]
    assert rows(comparison.tables.read("go_totals")) == [
        ("GO:1", 12, 2),
        ("GO:2", 7, 2),
    ]
    assert rows(comparison.tables.read("family_totals")) == [(None, 13, 3)]
    assert rows(comparison.go_matrices.read(), "go", "cell_value") == [
        ("GO:1", 2),
        ("GO:1", 12),
    ]
    distribution = pq.read_table(
        tmp_path / "out/distributions/level=cluster/type=assembled"
    )
    assert distribution["cumulative_sum_perc"].to_pylist() == [0.75, 0.875, 1.0]

    initial_mtimes = get_data_file_mtimes(tmp_path / "out")
    compare_isolates(spark, *inputs, str(tmp_path / "out"))
    assert get_data_file_mtimes(tmp_path / "out") == initial_mtimes

    write_lines(tmp_path / "reads/7.tsv", [READS_HEADER, "r\t+\tC\t0\t50"])
    comparison = compare_isolates(spark, *inputs, str(tmp_path / "out"))
    assert rows(comparison.tables.read("cluster_totals"))[2] == ("C", 1, 1)
    completed_mtimes = {
        path: mtime
        for path, mtime in initial_mtimes.items()
        if "isolate=007" in path.parts
    }
    assert (
        completed_mtimes
        and completed_mtimes.items() <= get_data_file_mtimes(tmp_path / "out").items()
    )


def test_many_isolates_are_annotated_without_a_sort(
    spark, inputs, tmp_path, unsorted_stores
):
    # Synthetic hits: a duplicate, one on a cluster without GO terms, and one without a cluster.
    hits = ["g\tA\t0\t50", "g\tA\t0\t50", "h\tC\t0\t50", "k\t\t0\t50"]
    isolates = [f"i{n:02}" for n in range(40)]
    for isolate in isolates:
        write_lines(tmp_path / f"assembled/{isolate}.tsv", [ASSEMBLED_HEADER, *hits])
    write_lines(tmp_path / "assembled/empty.tsv", [ASSEMBLED_HEADER])
    store = compare_isolates(spark, *inputs, str(tmp_path / "out")).go_abundance
    assert rows(store.read().filter("isolate != '007'")) == [
        ("assembled", isolate, "A", go, 1)
        for isolate in isolates
        for go in ("GO:1", "GO:1", "GO:2")
    ]
    assert store in unsorted_stores


def test_weighted_hits_are_stored_without_a_sort(
    spark, inputs, tmp_path, unsorted_stores
):
    # Synthetic hits: non-adjacent duplicates and one without a query ID.
    hits = ["g\tA\t0\t50", "h\tB\t0\t50", "\tB\t0\t50", "g\tA\t0\t50"]
    write_lines(tmp_path / "assembled/odd.tsv", [ASSEMBLED_HEADER, *hits])
    write_lines(tmp_path / "assembled/empty.tsv", [ASSEMBLED_HEADER])
    store = compare_isolates(spark, *inputs, str(tmp_path / "out")).weighted_hits
    actual = rows(
        store.read().filter("isolate != '007'"), "qseqid", "sseqid", "proportion"
    )
    assert actual == [("g", "A", 0.5), ("g", "A", 0.5), ("h", "B", 1)]
    assert store in unsorted_stores


def test_exploration_data_needs_only_the_stored_comparison(spark, inputs, tmp_path):
    output_dir = str(tmp_path / "out")
    with pytest.raises(FileNotFoundError, match="no finished comparison"):
        build_exploration_data(spark, output_dir)
    compare_isolates(spark, *inputs, output_dir)
    for name in ("assembled/007.tsv", "reads/007.tsv", "mapping.gz"):
        (tmp_path / name).write_text("made unreadable for the test")
    comparison_mtimes = get_data_file_mtimes(tmp_path / "out")

    assert rows(build_exploration_data(spark, output_dir, fraction=1.0)) == [
        ("assembled_values", 3, 8, 0, 3),
        ("cluster_pairs", 2, 7, 2, 2),
        ("cluster_pairs_with_gaps", 3, 8, 2, 3),
        ("go_pairs", 2, 19, 4, 2),
        ("go_pairs_with_gaps", 2, 19, 4, 2),
        ("reads_values", 2, 0, 2, 2),
    ]
    exploration_mtimes = get_data_file_mtimes(tmp_path / "out")
    assert comparison_mtimes.items() < exploration_mtimes.items()
    build_exploration_data(spark, output_dir, fraction=1.0)
    assert get_data_file_mtimes(tmp_path / "out") == exploration_mtimes
    zero_fraction_summary = build_exploration_data(spark, output_dir, fraction=0.0)
    assert rows(zero_fraction_summary)[0] == ("assembled_values", 3, 8, 0, 0)


def test_reads_are_written_as_ordered_fasta_and_invalid_reads_are_quarantined(
    spark, tmp_path
):
    # The third record is deliberately corrupted: it has too few quality scores.
    records = [[f"@r{n} x", "ACGT", "+", "@" if n == 2 else "@+II"] for n in range(12)]
    write_lines(
        tmp_path / "in/007_2.fastq.gz", [line for record in records for line in record]
    )
    isolate_study.stage_reads(
        spark, list_files(spark, str(tmp_path / "in")), str(tmp_path / "out")
    )
    parts = sorted((tmp_path / "out/fasta/isolate=007/mate=2").glob("part-*"))
    expected = "".join(f">r{n} x\nACGT\n" for n in range(12) if n != 2)
    assert "".join(part.read_text() for part in parts) == expected
    assert pq.read_table(tmp_path / "out/quarantine")["title"].to_pylist() == ["@r2 x"]
