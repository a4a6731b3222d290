"""Test round trips and input validation for readers, stores and catalog tables.

The malformed files are synthetic test data.
"""

import gzip
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, PySparkException
from proteotally.plans.annotation_tables import (
    load_cluster_terms,
    load_mapping,
    read_mapping_file,
)
from proteotally.session import session_settings
from proteotally.sources.catalog import NamedTables
from proteotally.sources.filesystem import list_files, create_task_dir
from proteotally.sources.store import CheckpointLog, PartitionedStore
from proteotally.sources.tables import export_tsv, create_local_df, read_table
from proteotally.sources.text_files import read_numbered_lines, get_read_session
from proteotally.sources.wide_matrix import read_wide_matrix, write_wide_matrix
from tests.awkward_study import SAMPLES
from tests.support import (
    assert_same_table,
    get_data_file_mtimes,
    make_mapping_line,
    sum_plan_metric,
    rows,
    write_lines,
)

COUNTS_SCHEMA = {"unit": "string", "n": "int"}
CELLS_SCHEMA = {"isolate": "string", "go": "string", "cell_value": "double"}


@pytest.mark.parametrize("suffix", ["txt", "txt.gz", "txt.zst", "txt.zstd"])
def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, suffix):
    rng = random.Random(0)
    lines = [rng.randbytes(rng.randrange(20)).hex() for _ in range(2_000)]
    write_lines(tmp_path / f"a [1].{suffix}", lines)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        actual_df = read_numbered_lines(spark, list_files(spark, str(tmp_path)))
    assert rows(actual_df, "line_no", "line") == list(enumerate(lines, 1))


def test_reading_zstd_does_not_modify_session_config(spark, tmp_path):
    write_lines(tmp_path / "a.zstd", ["a"])
    split_size_key = "spark.sql.files.maxPartitionBytes"
    with session_settings(
        spark, {split_size_key: "4096", "spark.sql.shuffle.partitions": "3"}
    ):
        read_session = get_read_session(spark, list_files(spark, str(tmp_path)))
        assert (
            int(read_session.conf.get(split_size_key))
            > int(spark.conf.get(split_size_key))
            == 4096
        )
    assert read_session.conf.get("spark.sql.shuffle.partitions") == "3"


def test_tsv_export_preserves_special_characters_and_nulls(spark, tmp_path):
    input_df = create_local_df(
        spark,
        [(text, 1) for text in [*SAMPLES, '"a"\t\\', "b\nc", "", None]],
        COUNTS_SCHEMA,
    )
    assert_same_table(export_tsv(input_df, str(tmp_path / "out")), input_df)


def test_store_overwrites_and_clears_only_specified_partitions(spark, tmp_path):
    store = PartitionedStore(spark, str(tmp_path / "a store"), ["unit"], COUNTS_SCHEMA)
    store.replace(
        create_local_df(spark, [(name, 1) for name in SAMPLES], COUNTS_SCHEMA)
    )
    original_mtimes = get_data_file_mtimes(tmp_path / "a store" / "unit=007")

    target_partitions = [(name,) for name in SAMPLES if name != "007"]
    store.replace(create_local_df(spark, [("7", 2)], COUNTS_SCHEMA), target_partitions)

    assert rows(store.read()) == [("007", 1), ("7", 2)]
    assert rows(store.read([("7",)])) == [("7", 2)]
    assert get_data_file_mtimes(tmp_path / "a store" / "unit=007") == original_mtimes


def test_partition_stays_sorted_across_multiple_files(spark, tmp_path):
    unsorted_df = spark.range(3_000).selectExpr(
        "string(id % 2) AS unit", "int(id * 7 % 3000) AS n"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        PartitionedStore(spark, str(tmp_path), ["unit"], COUNTS_SCHEMA).replace(
            unsorted_df, order_by=["n"]
        )
    part_files = sorted((tmp_path / "unit=0").glob("part-*"))
    stored_values = [
        n for path in part_files for n in pq.ParquetFile(path).read()["n"].to_pylist()
    ]
    assert len(part_files) > 1 and stored_values == list(range(0, 3_000, 2))


def test_store_rejects_directory_with_unmanaged_files(spark, tmp_path):
    write_lines(tmp_path / "unit=a" / "precious.txt", ["keep me"])
    with pytest.raises(FileExistsError):
        PartitionedStore(spark, str(tmp_path), ["unit"], COUNTS_SCHEMA).replace(
            create_local_df(spark, [("a", 1)], COUNTS_SCHEMA)
        )
    assert (tmp_path / "unit=a" / "precious.txt").exists()


def test_interrupted_partition_is_pending_even_if_input_is_unchanged(spark, tmp_path):
    def open_checkpoint_log() -> CheckpointLog:
        return CheckpointLog(spark, str(tmp_path / "ledger"), ["unit"])

    fingerprints = {("a",): "old", ("b",): "old"}
    open_checkpoint_log().finish(fingerprints)
    assert open_checkpoint_log().pending(fingerprints | {("b",): "new"}) == {
        ("b",): "new"
    }
    open_checkpoint_log().begin([("b",)])
    assert open_checkpoint_log().pending(fingerprints) == {("b",): "old"}


def test_publish_honors_save_mode_for_existing_table(spark, tmp_path):
    catalog = NamedTables(spark, str(tmp_path / "it's here"))
    first_df, second_df = (
        create_local_df(spark, [row], COUNTS_SCHEMA) for row in [("a", 1), ("b", 2)]
    )
    catalog.publish("counts", first_df)
    with pytest.raises(AnalysisException, match="already exists"):
        catalog.publish("counts", second_df)
    assert rows(catalog.publish("counts", second_df, "skip")) == [("a", 1)]
    assert rows(catalog.publish("counts", second_df.select("n", "unit"), "append")) == [
        ("a", 1),
        ("b", 2),
    ]
    assert rows(catalog.publish("counts", second_df, "replace")) == [("b", 2)]


def test_sql_binds_parameters_on_reopened_catalog(spark, tmp_path):
    # Synthetic test value that simulates a SQL injection attempt.
    injection_payload = "x' OR '1'='1"
    NamedTables(spark, str(tmp_path)).publish(
        "counts",
        create_local_df(spark, [("a", 1), (injection_payload, 2)], COUNTS_SCHEMA),
    )
    reopened_catalog = NamedTables(spark, str(tmp_path), "reopened")
    assert rows(
        reopened_catalog.sql(
            "SELECT n FROM counts WHERE unit = :unit", {"unit": injection_payload}
        )
    ) == [(2,)]
    assert rows(
        reopened_catalog.sql(
            "SELECT unit FROM counts WHERE n < ? AND unit != ?", [3, injection_payload]
        )
    ) == [("a",)]
    assert spark.catalog.currentDatabase() == "default"


def test_mapping_is_loaded_once_unless_replaced(spark, tmp_path):
    path = tmp_path / "mapping.tab.gz"
    catalog = NamedTables(spark, str(tmp_path / "tables"))
    write_lines(
        path,
        [
            make_mapping_line("P1", "A", "GO:1; GO:2;GO:1; "),
            make_mapping_line("P2", "", ""),
        ],
    )
    expected = [("P1", "A", ["GO:1", "GO:2", "GO:1"]), ("P2", None, None)]
    assert (
        rows(load_mapping(catalog, str(path)), "uniprotkb_ac", "sseqid", "go")
        == expected
    )
    assert rows(load_cluster_terms(catalog, str(path))) == [
        ("A", "GO:1"),
        ("A", "GO:1"),
        ("A", "GO:2"),
    ]
    assert (
        rows(load_mapping(catalog, "no such file"), "uniprotkb_ac", "sseqid", "go")
        == expected
    )
    untrimmed_df = load_mapping(catalog, str(path), "replace", trim=False).filter(
        "sseqid = 'A'"
    )
    assert untrimmed_df.first()["go"] == ["GO:1", " GO:2", "GO:1", " "]


def test_mapping_lines_are_repartitioned_without_sorting(spark, tmp_path):
    # Synthetic mapping records, including a duplicate, blank lines and an all-empty record.
    lines = [make_mapping_line(f"P{n:03}", "A", "GO:1") for n in [0, *range(200)]]
    write_lines(
        tmp_path / "mapping.gz", [*lines, "", "", make_mapping_line("", "", "")]
    )
    mapping_df = read_mapping_file(spark, str(tmp_path / "mapping.gz"))
    # Spark sorts each partition before a round-robin shuffle, even though the plan shows no sort.
    assert (
        sum_plan_metric(mapping_df, "Exchange", "shuffleRecordsWritten", "RoundRobin")
        == 0
    )
    assert (
        sum_plan_metric(
            mapping_df, "Exchange", "shuffleRecordsWritten", "hashpartitioning(line"
        )
        == 202
    )
    expected_members = [(f"P{n:03}", "A") for n in [0, *range(200)]]
    assert rows(mapping_df, "uniprotkb_ac", "sseqid") == [
        (None, None),
        *expected_members,
    ]
    write_lines(tmp_path / "empty.gz", [])
    assert read_mapping_file(spark, str(tmp_path / "empty.gz")).isEmpty()


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        (make_mapping_line("P1", "B", ""), "'P1' occurs 2 times"),
        (make_mapping_line("", "B", ""), "no accession"),
        ("P2\ttoo short", "expected 22 tab-separated fields"),
    ],
)
def test_invalid_mapping_is_not_published(spark, tmp_path, line, complaint):
    path = tmp_path / "mapping.tab.gz"
    catalog = NamedTables(spark, str(tmp_path / "tables"))
    path.write_bytes(
        gzip.compress(f"{make_mapping_line('P1', 'A', '')}\n{line}\n".encode())
    )
    with pytest.raises((ValueError, PySparkException), match=complaint):
        load_mapping(catalog, str(path))
    assert not catalog.attach("protein_mapping")


def test_wide_matrix_has_sorted_rows_and_one_column_per_term(spark, tmp_path):
    cells_df = create_local_df(
        spark,
        [("7", "go:1", 0.1), ("007", "GO:1", 1 / 3), ("7", "GO.2", 3.0)],
        CELLS_SCHEMA,
    )
    path = str(tmp_path / "matrix")
    with pytest.raises(ValueError, match="more than 2 columns"):
        write_wide_matrix(cells_df, path, max_columns=2)
    write_wide_matrix(cells_df, path, max_columns=3)
    assert list(pq.read_table(path).to_pydict().items()) == [
        ("isolate", ["007", "7"]),
        ("GO.2", [None, 3.0]),
        ("GO:1", [1 / 3, None]),
        ("go:1", [None, 0.1]),
    ]
    assert_same_table(
        read_wide_matrix(spark, path).dropna().drop("column_no"), cells_df
    )


def test_create_task_dir_rejects_path_requiring_hadoop_config(spark, tmp_path):
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.mounted.link./data", tmp_path.as_uri())
    assert create_task_dir(spark, f"{tmp_path}/local") == f"file:{tmp_path}/local"
    with pytest.raises(ValueError, match="does not use Spark's Hadoop settings"):
        create_task_dir(spark, "viewfs://mounted/data/hits")
