"""End-to-end CLI tests, from hit files to lookups and isolate tracing."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from proteotally import cli
from tests.awkward_study import write_study
from tests.support import get_data_file_mtimes, make_mapping_line, rows, write_lines


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_build_lookup_and_trace(spark, run, tmp_path, capsys):
    write_study(tmp_path, lineage_rows=[(100, 0, 1)])
    write_lines(
        tmp_path / "mapping.gz",
        [make_mapping_line("P1", "A", "GO:1; GO:2; GO:2", "100")],
    )
    for sample in ("007", "bad"):
        write_lines(tmp_path / f"in/{sample}.tsv", ["r1\tA\t50", "r1\tB\t41"])
    write_lines(
        tmp_path / "assembled/i1.tsv",
        ["qseqid\tsseqid\tevalue\tbitscore", "g\tA\t0\t9"],
    )
    (tmp_path / "reads").mkdir()
    inputs = [
        tmp_path / name
        for name in ("in/{sample}.tsv", "mapping.gz", "lineage_rows.parquet")
    ]
    database = tmp_path / "db"

    run("build-samples", *inputs, database, "--top-x", 80, "--exclude", "bad")
    run("lookup", database, "--term", "GO:2", "--taxon", 1, "--tsv", tmp_path / "found")
    run(
        "sql", database, "SELECT sample_id FROM protein_abundance WHERE sseqid = ?", "B"
    )
    comparison = tmp_path / "comparison"
    run(
        "compare-isolates",
        tmp_path / "assembled",
        tmp_path / "reads",
        inputs[1],
        comparison,
    )
    for name in ("mapping.gz", "in/007.tsv", "assembled/i1.tsv"):
        (tmp_path / name).write_text("made unreadable for the test")
    run("trace-isolates", comparison, database, tmp_path / "traced")
    initial_mtimes = get_data_file_mtimes(tmp_path / "traced")
    run("trace-isolates", comparison, database, tmp_path / "traced")
    assert get_data_file_mtimes(tmp_path / "traced") == initial_mtimes
    write_lines(
        tmp_path / "asked.tsv", ["request_id\tgo\ttaxon", "5\tGO:1\t", "6\tGO:1\t9"]
    )
    run(
        "lookup-many",
        database,
        tmp_path / "answers",
        "--requests",
        tmp_path / "asked.tsv",
    )
    assert pq.read_table(tmp_path / "answers/requests")["request_id"].to_pylist() == [5]

    exported = [
        part.read_text().splitlines()[1:] for part in (tmp_path / "found").glob("*.csv")
    ]
    assert sum(exported, []) == ["007\tA\t1\t0.5\tA"]
    assert "|007" in capsys.readouterr().out
    presence = spark.read.parquet(f"{tmp_path}/traced/presence")
    assert rows(presence) == [("assembled", "i1", "007", 1, 1.0, 0.5)]
    term_matches = spark.read.parquet(f"{tmp_path}/traced/term_matches")
    assert rows(term_matches, "go", "num_of_proportion") == [("GO:1", 1), ("GO:2", 2)]

    write_lines(tmp_path / "drop/late.tsv", ["r1\tA\t50"])
    run("update-samples", database, tmp_path / "drop")
    for version_args, has_late_sample in [((), True), (("--version", 1), False)]:
        run("lookup", database, "--term", "GO:1", *version_args)
        assert ("|late" in capsys.readouterr().out) == has_late_sample

    run("restore-version", database, 1)
    run("changes", database, "--since", 2, "--parquet", tmp_path / "changes")
    run("history", database, "--parquet", tmp_path / "history")
    assert pq.read_table(tmp_path / "changes")["change"].to_pylist() == ["removed"]
    assert sorted(pq.read_table(tmp_path / "history")["n_samples"].to_pylist()) == [
        1,
        1,
        2,
    ]


def test_user_error_is_reported_in_one_line(run, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        run("lookup", tmp_path, "--term", "GO:1")
    assert exc_info.value.code == 1
    assert capsys.readouterr().err.endswith("holds no table protein_abundance\n")


def test_documented_analyses_match_cli_analyses():
    guide = (Path(__file__).parents[1] / "docs" / "analyses.md").read_text()
    documented = re.findall(
        r"^\| `(\w+)` \|", guide[guide.index("| Analysis |") :], re.MULTILINE
    )
    assert sorted(documented) == sorted(cli.ANALYSES)
