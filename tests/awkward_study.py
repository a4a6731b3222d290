"""A small test study covering the edge cases that the input formats allow.

All names, sequences and malformed lines are synthetic.
"""

import random
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from proteotally.queries.lookups import DEFAULT_FAMILY, DEFAULT_TAXON, DEFAULT_TERM
from proteotally.schemas import STUDY_TABLES
from proteotally.sources.tables import ARROW_TYPES

SAMPLES = [
    "007",
    "7",
    " 7",
    "a",
    "A",
    "_hidden",
    ".dot",
    "a=b:c",
    "50%20",
    "é [x]*",
    "1e3",
    "v1.2",
]
ISOLATES = ["001", "1", "iso", "ISO", "_x y", "a.b%41", "ü:{1}"]
CLUSTERS = [f"C{n}" for n in range(24)] + [
    "c1",
    " C1",
    'C"2\\',
    "é",
    "\U0001f9ec",
    "￮",
    "#3",
]
TERMS = [DEFAULT_TERM, DEFAULT_TERM.lower(), "GO:1", "go:1", "GO.2", "`GO 3`", "G'O\"4"]
TERMS += [f"GO:{n}" for n in range(5, 16)]
LARGE_TAXON_ID = 2**40

VALID_LINE_TEMPLATE = (
    "r{read}\t{cluster}\t90.5\t{length}\t1\t0\t1\t150\t40000\t40050\t1e-300\t{score}"
)
EDGE_CASE_VALID_LINES = [
    "",
    "\t\t",
    "\t" * 11,
    '"r 1\t C1\t21',
    "r1\tC2\t18.9",
    "r1\tC3\t1E+1",
    "r9\tC1\t1e308\t-0000000000001\t2147483647\t-2147483648\t\t\t\t\t1e-9999\t0001.0",
]
INVALID_LINES = [
    " ",
    "r1 C1 50.0",
    "r1\tC1\t50.0\t",
    "qseqid\tsseqid\tbitscore",
    *(
        f"r1\tC1\t{x}"
        for x in ["NaN", "1,5", "1e999", " 5", "5\r", "+5", ".5", "5.", "5d", "٥"]
    ),
    *(
        VALID_LINE_TEMPLATE.format(read=1, cluster="C1", length=x, score="x")
        for x in ["2147483648", "1.0", "-"]
    ),
]


def write_study(folder: Path, **tables: list[tuple]) -> str:
    """Write each study table to Parquet. Omitted tables are written with no rows."""
    arrow_types = ARROW_TYPES | {"timestamp": pa.timestamp("us", "UTC")}
    for name, columns in STUDY_TABLES.items():
        schema = pa.schema(
            [(column, arrow_types[dtype]) for column, dtype in columns.items()]
        )
        records = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def month_start(month: int) -> datetime:
    return datetime(2024, month, 1, tzinfo=UTC)


def make_sample_hit(sample, read, cluster, score, length=50, landed_month=1) -> tuple:
    return (
        sample,
        read,
        cluster,
        90.0,
        length,
        1,
        0,
        1,
        150,
        40_000,
        40_050,
        1e-300,
        score,
        month_start(landed_month),
    )


def number_lines(file_name: str, lines: list[str], *extra: object) -> list[tuple]:
    return [
        (file_name, line_number, line, *extra)
        for line_number, line in enumerate(lines, 1)
    ]


def reverse_complement(bases: str) -> str:
    return bases.translate(str.maketrans("ACGT", "TGCA"))[::-1]


def _generate_alignments(rng: random.Random, n_rows: int, n_reads: int) -> list[tuple]:
    reads = [f"r{n}" for n in range(n_reads)] + ["R1", "r1 ", "r1+", "x|y|z", None]
    scores = [21.0, 21.0, 18.9, 18.8, 20.0, 10.5, 0.0, -1.0, None]
    alignments = [
        (rng.choice(reads), rng.choice([*CLUSTERS, None]), rng.choice(scores))
        for _ in range(n_rows)
    ]
    return [*alignments, *alignments[:5], (None, None, None)]


def _generate_sample_hits(rng: random.Random) -> list[tuple]:
    hits = [
        make_sample_hit(
            sample, *row, rng.choice([50, 50, 50, None, -1]), rng.choice(months)
        )
        for sample, months in zip(SAMPLES, [[1, 3], [4, 6], [2, 4]] * 4)
        for row in _generate_alignments(rng, rng.randint(10, 90), 25)
    ]
    proportional_hits = [
        make_sample_hit(f"twin{k}", f"r{n}", f"C{n % 3}", 30.0)
        for k in (1, 2)
        for n in range(3 * k)
    ]
    return [
        *hits,
        *proportional_hits,
        make_sample_hit("unmapped", "r1", "*", -1.0, -1),
        make_sample_hit("alone", "r", "Z", 9.0),
    ]


def _mapping(rng: random.Random) -> list[tuple]:
    members = []
    for i, cluster in enumerate(
        rng.choices([*CLUSTERS[1:], None], k=90) + ["C1"] * 600
    ):
        terms = rng.choice(["; ", ";", " ; ;"]).join(
            rng.choices(TERMS, k=rng.randint(1, 4))
        )
        member = dict.fromkeys(STUDY_TABLES["id_mapping"]) | {
            "uniprotkb_ac": rng.choice(["P", "p", '"', " "]) + str(i),
            "geneid": rng.choice([None, "007; 7", " ;", "12;007"]),
            "go": rng.choice(
                [terms, terms, terms + "; ", "GO:1; " * 3 + terms, None, " ; "]
            ),
            "uniref90": cluster,
            "uniref50": rng.choice([DEFAULT_FAMILY, "F1", "f1", "F2", None]),
            "ncbi_taxon": rng.choice(
                [10, 11, 12, 13, 14, 99, LARGE_TAXON_ID, DEFAULT_TAXON, None]
            ),
            "pubmed": rng.choice([None, None, '"quoted\\', "0012"]),
        }
        members.append(tuple(member.values()))
    return members


def _build_lineage_rows() -> list[tuple]:
    lineages = {
        10: [(0, 1), (2, DEFAULT_TAXON), (2, DEFAULT_TAXON), (5, 10)],
        11: [(0, 1), (1, DEFAULT_TAXON), (1, None), (1, 5)],
        12: [(0, 1), (1, 5), (2, 12)],
        13: [(0, None)],
        LARGE_TAXON_ID: [(0, 2), (1, LARGE_TAXON_ID)],
        DEFAULT_TAXON: [(0, 1)],
    }
    return [
        (taxon, *node)
        for taxon, lineage in lineages.items()
        for node in reversed(lineage)
    ]


def _generate_incoming_hit_lines(rng: random.Random) -> list[tuple]:
    def make_valid_lines(length: int = 50) -> list[str]:
        return [
            VALID_LINE_TEMPLATE.format(
                read=n // 2,
                cluster=rng.choice(CLUSTERS),
                length=length,
                score=20 + n % 4,
            )
            for n in range(12)
        ]

    return [
        *number_lines(
            "in/b/007.tsv.zst",
            make_valid_lines() + EDGE_CASE_VALID_LINES,
            month_start(5),
        ),
        *number_lines("in/c/007.tsv.zst", make_valid_lines(), month_start(4)),
        *number_lines("in/a/7.tsv.zst", make_valid_lines(length=-1), month_start(5)),
        *number_lines(
            "in/a/a.tsv.zst", make_valid_lines() + INVALID_LINES, month_start(5)
        ),
        *number_lines("in/a/A.tsv.zst", ["", ""], month_start(5)),
        *number_lines("in.1/a/new:1.tsv.zstd", make_valid_lines(), month_start(5)),
        *number_lines("in.1/b/new:1.tsv.zst", make_valid_lines(), month_start(5)),
        *number_lines("in.1/c/new:1.tsv.zst", INVALID_LINES[:1], month_start(6)),
        *number_lines("in/a/unmapped.tsv.zst", make_valid_lines(), month_start(5)),
        *number_lines("in/a/spoiled.tsv.zst", INVALID_LINES[3:], month_start(5)),
    ]
