"""Test queries on small studies with hand-computed results, covering ties, nulls and boundaries."""

import math
from fractions import Fraction
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pytest

from proteotally.operators.associations import hypergeometric_tail
from proteotally.queries import figures, isolates, lookups, profiles, samples
from proteotally.schemas import MAPPING_FIELDS, STUDY_TABLES
from tests.awkward_study import month_start, write_study
from tests.support import assert_has_records, rows

LOG10_2 = math.log10(2)

# Abundance table rows: sample, cluster, retained hit count and total weight.
S_A = ("s", "A", 2, 1.5)
S_B = ("s", "B", 1, 0.5)
S_U = ("s", "U", 3, 2.0)
T_B = ("t", "B", 1, 1.0)
# Weights of clusters A and B for each source of isolate i.
SOURCE_WEIGHTS = [("assembled", 1, 2), ("reads", 2, 8)]


def _make_row(columns: dict, **values: object) -> tuple:
    return tuple((dict.fromkeys(columns) | values).values())


def _make_hit(sample, read, cluster, score, span=(None, None), length=None) -> tuple:
    hit_fields = {
        "sample_id": sample,
        "qseqid": read,
        "sseqid": cluster,
        "bitscore": score,
    }
    metadata = {
        "sstart": span[0],
        "send": span[1],
        "length": length,
        "landed_at": month_start(1),
    }
    return _make_row(STUDY_TABLES["sample_hits"], **hit_fields, **metadata)


def _make_mapping_row(accession, cluster, terms, taxon, family) -> tuple:
    id_fields = {"uniprotkb_ac": accession, "uniref90": cluster, "uniref50": family}
    return _make_row(MAPPING_FIELDS, **id_fields, go=terms, ncbi_taxon=taxon)


@pytest.fixture(scope="module")
def study(tmp_path_factory) -> str:
    """Write a small study with known cluster weights and return its path.

    Sample s has A 1.5, B 0.5 and the unmapped cluster U 2; sample t has B 1.
    Isolate i has A 1, B 2 and C 1 in its assembly, and A 2, B 8 and U 2 in its reads.
    """
    return write_study(
        tmp_path_factory.mktemp("worked"),
        sample_hits=[
            _make_hit("s", "r1", "A", 21.0, (4, -2)),
            _make_hit("s", "r1", "B", 18.9, (3, None)),
            _make_hit("s", "r1", "C", 18.8),
            _make_hit("s", "r2", "A", 5.0, (3, 6)),
            _make_hit("s", "r2", "C", 99.0, length=-1),
            _make_hit("s", "r3", "U", 5.0, (1, 2)),
            _make_hit("s", "r3", "U", 5.0, (1, 2)),
            _make_hit("s", "r4", "U", 5.0),
            _make_hit("s", None, "A", 5.0),
            _make_hit("t", "r1", "B", 5.0, (7, 9)),
            _make_hit("t", "r2", "A", 0.0),
        ],
        assembled_hits=[
            ("i", f"g{n}", cluster, 0.0, 50.0) for n, cluster in enumerate("ABBC")
        ],
        read_hits=[
            ("i", f"r{n}", None, c, 0.0, 50.0) for n, c in enumerate("AABBBBBBBBUU")
        ],
        id_mapping=[
            _make_mapping_row("P1", "A", "GO:1; GO:2", 11, "F"),
            _make_mapping_row("P2", "A", "GO:1", 12, "F"),
            _make_mapping_row("P3", "B", "GO:2; GO:3; ", 11, None),
            _make_mapping_row("P4", "C", None, None, "F"),
            _make_mapping_row("P5", "D", "GO:4", 99, "G"),
            _make_mapping_row("P6", "E", "GO:4", 12, "G"),
        ],
        lineage_rows=[
            (11, 0, 1),
            (11, 1, 10),
            (11, 2, 11),
            (12, 0, 1),
            (12, 5, 10),
            (12, 6, 12),
        ],
        cluster_sequences=[("A", "M" * 10), ("B", "M" * 5)],
        lookup_requests=[
            *[(1, "GO:3", None, month_start(1))] * 2,
            (2, "GO:2", 12, month_start(1)),
            (3, "GO:1", 10, month_start(1)),
            (4, " GO:1", None, month_start(1)),
            (5, None, None, month_start(1)),
        ],
    )


def _expected_histogram(
    source: str, low: float, high: float, counts: list[int]
) -> list[tuple]:
    edges = np.linspace(math.log10(low), math.log10(high), len(counts) + 1)
    total = sum(counts)
    return [
        (source, i, *edges[i : i + 2], n, 100 * n / total) for i, n in enumerate(counts)
    ]


def _expected_density_curve(source: str, *values: float) -> list[tuple]:
    log_values = np.log10(values)
    kernels = [
        NormalDist(x, log_values.std(ddof=1) * len(log_values) ** -0.2)
        for x in log_values
    ]
    points = enumerate(np.linspace(log_values.min(), log_values.max(), 200))
    return [
        (source, i, x, np.mean([kernel.pdf(x) for kernel in kernels]))
        for i, x in points
    ]


def _expected_ranking(level: str, source: str, weights: dict) -> list[tuple]:
    cumulative = np.cumsum([*weights.values()])
    return [
        (
            level,
            source,
            *feature,
            rank,
            cumulative[rank],
            cumulative[rank] / cumulative[-1],
        )
        for rank, feature in enumerate(weights.items())
    ]


EXPECTED = {
    samples.approx_heavy_clusters: [("A", 0.3), ("B", 0.3), ("U", 0.4)],
    samples.read_key_encoding: [
        *(
            ("s", "r1", 0, *hit, True)
            for hit in [("A", 21.0), ("B", 18.9), ("C", 18.8)]
        ),
        ("s", "r2", 1, "A", 5.0, True),
        ("s", "r2", 1, "C", 99.0, False),
        *[("s", "r3", 2, "U", 5.0, True)] * 2,
        ("s", "r4", 3, "U", 5.0, True),
        ("t", "r1", 0, "B", 5.0, True),
        ("t", "r2", 1, "A", 0.0, True),
    ],
    lookups.mapping_key_encoding: [
        *(("cluster", name, key) for key, name in enumerate("ABCDEU")),
        *(("member", f"P{key + 1}", key) for key in range(6)),
    ],
    isolates.isolate_weighted_hits_store: [
        (source, "i", f"{prefix}{n}", cluster, 0.0, 50.0, 100.0, 1.0)
        for source, prefix, clusters in [
            ("assembled", "g", "ABBC"),
            ("reads", "r", "AABBBBBBBBUU"),
        ]
        for n, cluster in enumerate(clusters)
    ],
    isolates.source_grand_totals: [
        *[("cluster", "assembled", 3, 4.0), ("cluster", "reads", 3, 12.0)],
        *[("go", "assembled", 3, 7.0), ("go", "reads", 3, 22.0)],
        *[("family", "assembled", 2, 5.0), ("family", "reads", 2, 12.0)],
    ],
    isolates.cumulative_distributions: [
        *_expected_ranking("cluster", "assembled", {"B": 2.0, "A": 1.0, "C": 1.0}),
        *_expected_ranking("cluster", "reads", {"B": 8.0, "A": 2.0, "U": 2.0}),
        *_expected_ranking("go", "assembled", {"GO:2": 3.0, "GO:1": 2.0, "GO:3": 2.0}),
        *_expected_ranking("go", "reads", {"GO:2": 10.0, "GO:3": 8.0, "GO:1": 4.0}),
        *_expected_ranking("family", "assembled", {"F": 3.0, None: 2.0}),
        *_expected_ranking("family", "reads", {None: 8.0, "F": 4.0}),
    ],
    samples.sample_alignment_report: [
        ("s", 9, 1, 4, 7, 6, 3, 4, 1, 1.0),
        ("t", 2, 0, 2, 1, 1, 1, 1, 0, 0.5),
    ],
    samples.read_score_summary: [
        ("s", "r1", 21.0, "A", 2, 2, 18.9),
        ("s", "r2", 5.0, "A", 1, 1, None),
        ("s", "r3", 5.0, "U", 2, 1, None),
        ("s", "r4", 5.0, "U", 1, 1, None),
        ("t", "r1", 5.0, "B", 1, 1, None),
    ],
    lookups.cluster_common_ancestor: [
        ("A", 2, 2, 10),
        ("B", 1, 1, 11),
        ("C", 1, 0, None),
        ("D", 1, 0, None),
        ("E", 1, 1, 12),
    ],
    profiles.sample_taxon_profile: [
        *(("s", taxon, 2, 2.0, 2.0) for taxon in (1, 10)),
        ("s", 11, 2, 2.0, 0.5),
        ("s", 12, 1, 1.5, 0.0),
        *(("t", taxon, 1, 1.0, 1.0) for taxon in (1, 10, 11)),
    ],
    profiles.cluster_prevalence: [
        ("A", 1, 0.5, 1.5, 1.5, "s"),
        ("B", 2, 1.0, 1.5, 0.75, "t"),
        ("U", 1, 0.5, 2.0, 2.0, "s"),
    ],
    profiles.sample_go_profile: [
        ("s", "GO:1", 1, 1.5, 0.375),
        ("s", "GO:2", 2, 2.0, 0.5),
        ("s", "GO:3", 1, 0.5, 0.125),
        ("t", "GO:2", 1, 1.0, 1.0),
        ("t", "GO:3", 1, 1.0, 1.0),
    ],
    profiles.sample_family_profile: [("s", "F", 1, 1.5, 0.375)],
    profiles.annotation_coverage: [
        ("s", 4, 0.5, 0.5, 0.375, 0.5),
        ("t", 1, 1, 1, 0, 1),
    ],
    profiles.sample_dominant_clusters: [
        ("s", "U", 0, 2.0, 0.5),
        ("s", "A", 1, 1.5, 0.875),
    ],
    profiles.sample_similarity: [("s", "t", 1, 0.125)],
    figures.abundance_log_histogram: [
        *_expected_histogram("assembled", 1, 2, [2, *[0] * 198, 1]),
        *_expected_histogram("reads", 2, 8, [2, *[0] * 198, 1]),
    ],
    figures.abundance_log_density: [
        *_expected_density_curve("assembled", 1, 1, 2),
        *_expected_density_curve("reads", 2, 2, 8),
    ],
    # GO:1 and GO:3 tie in the assembly; the tie-break by name drops GO:3. The reads drop GO:1.
    figures.go_matrix_cells: [
        ("assembled", "i", "GO:1", 2),
        ("assembled", "i", "GO:2", 3),
        ("reads", "i", "GO:2", 10),
        ("reads", "i", "GO:3", 8),
    ],
    figures.threshold_heatmap_cells: [("i", "GO:1", 2, 0), ("i", "GO:2", 3, None)],
    figures.matrix_cell_histogram: [
        *_expected_histogram("assembled", 2, 3, [1, 1]),
        *_expected_histogram("reads", 8, 10, [1, 1]),
    ],
    figures.matrix_cell_density: [
        *_expected_density_curve("assembled", 2, 3),
        *_expected_density_curve("reads", 8, 10),
    ],
    figures.matrix_distances: [("go", "GO:1", "GO:2", 1.0)],
    samples.cluster_breadth_and_depth: [
        ("s", "A", 1.5, 10, 6, 0.6, 0.6, 600_000),
        ("s", "B", 0.5, 5, None, None, None, 400_000),
        ("s", "U", 2.0, None, None, None, None, None),
        ("t", "B", 1.0, 5, 0, 0.0, 0.0, 1_000_000),
    ],
    # Sample s has four reads: two hit A, one hits B and two hit U.
    samples.sample_rarefaction: [
        *(("s", percent, 1, 1 / 2 + 1 / 4 + 1 / 2) for percent in (10, 20)),
        *(("s", percent, 2, 5 / 6 + 1 / 2 + 5 / 6) for percent in (30, 40, 50)),
        *(("s", percent, 3, 1 + 3 / 4 + 1) for percent in (60, 70)),
        *(("s", percent, 4, 3) for percent in (80, 90, 100)),
        *(("t", percent, 1, 1) for percent in range(10, 101, 10)),
    ],
    profiles.go_coabundance_network: [
        ("GO:1", "GO:2", 1, -1),
        ("GO:1", "GO:3", 1, -1),
        ("GO:2", "GO:3", 2, 1),
    ],
    # Each source draws A and B from the background set {A, B, D, E}, which has four GO terms.
    isolates.isolate_go_enrichment: [
        (source, "i", *term_stats)
        for source in ("assembled", "reads")
        for term_stats in [
            ("GO:1", 1, 1, 0.5, 1 / 2, 2 / 3),
            ("GO:2", 2, 2, 1.0, 1 / 6, 2 / 3),
            ("GO:3", 1, 1, 0.5, 1 / 2, 2 / 3),
        ]
    ],
    # GO:2 in A and GO:3 in B only appear second in a list, so they have a leading space.
    lookups.untrimmed_term_audit: [
        ("GO:1", 1, 0, 1.5, 0.0),
        ("GO:2", 2, 1, 3.0, 1.5),
        ("GO:3", 1, 1, 1.5, 1.5),
    ],
    isolates.source_concordance: [("i", 2, 1, 1, 2 / 12, 1.0)],
    isolates.reads_to_assembled_regression: [("i", 2, 0.5, -LOG10_2 / 2, 1.0)],
    isolates.isolate_match_summary: [
        ("assembled", "i", 2, 2, 1.5),
        ("reads", "i", 2, 3, 2.0),
    ],
    isolates.isolate_presence_in_samples: [
        ("assembled", "i", "s", 2, 2 / 3, 0.5),
        ("assembled", "i", "t", 1, 1 / 3, 1.0),
        ("reads", "i", "s", 3, 1.0, 1.0),
        ("reads", "i", "t", 1, 1 / 3, 1.0),
    ],
    isolates.cluster_source_totals: [
        ("A", 1, 2, 1 / 4, 2 / 12),
        ("B", 2, 8, 2 / 4, 8 / 12),
        ("C", 1, None, 1 / 4, None),
        ("U", None, 2, None, 2 / 12),
    ],
    isolates.go_source_totals: [
        ("GO:1", 2, 4, 1, 2),
        ("GO:2", 3, 10, 3, 10),
        ("GO:3", 2, 8, 2, 8),
    ],
    isolates.family_source_totals: [("F", 3, 4, 2, 2), (None, 2, 8, 2, 8)],
    # Read r1 of sample s has hits at 100%, exactly 90% and just under 90% of its best bitscore.
    samples.top_x_sweep: [
        *(("s", top_x, 7, 4, 4, 2) for top_x in (0, 50, 80)),
        ("s", 90, 6, 3, 4, 2),
        *(("s", top_x, 5, 2, 4, 3) for top_x in (95, 100)),
        *(("t", top_x, 1, 1, 1, 1) for top_x in (0, 50, 80, 90, 95, 100)),
    ],
    samples.sample_abundance_table_load: [
        ("s", "A", 2, 4 / 3),
        ("s", "B", 1, 1 / 3),
        ("s", "C", 1, 1 / 3),
        S_U,
        T_B,
    ],
    # The two duplicate hits of r3 on U fan out to four rows.
    samples.pair_fanout_abundance: [
        (*S_A, 2, 1.5),
        (*S_B, 1, 0.5),
        (*S_U, 5, 2.0),
        (*T_B, 1, 1.0),
    ],
    # The weights of A and B always sum to 2, so each of ten iterations halves B's share of r1.
    samples.read_weight_reestimation: [
        ("s", "A", 1.5, 2 - 0.5**11),
        ("s", "B", 0.5, 0.5**11),
        ("s", "U", 2, 2),
        ("t", "B", 1, 1),
    ],
    lookups.taxon_lineages_build: [(11, "1,10,11", 3), (12, "1,10,12", 3)],
    # A matches GO:2 and taxon 12 through different members, so request 2 returns no rows.
    lookups.lookup_batch: [(1, *S_B), (1, *T_B), (3, *S_A)],
    isolates.isolate_abundance_store: [
        *(
            ("assembled", "i", *cluster_weight)
            for cluster_weight in zip("ABC", (1, 2, 1))
        ),
        *(("reads", "i", *cluster_weight) for cluster_weight in zip("ABU", (2, 8, 2))),
    ],
    # Both members of A have GO:1.
    isolates.isolate_go_annotation: [
        (source, "i", *row)
        for source, a, b in SOURCE_WEIGHTS
        for row in [
            *[("A", "GO:1", a)] * 2,
            ("A", "GO:2", a),
            ("B", "GO:2", b),
            ("B", "GO:3", b),
        ]
    ],
    isolates.isolate_sample_go_matches: [
        (source, "i", sample, cluster, term, weight, weight)
        for source, a, b in SOURCE_WEIGHTS
        for sample, cluster, term, weight in [
            ("s", "A", "GO:1", 2 * a),
            ("s", "A", "GO:2", a),
            *((sample, "B", term, b) for sample in "st" for term in ("GO:2", "GO:3")),
        ]
    ],
    # The best match is the sample's most abundant shared cluster, with ties broken by query name.
    isolates.isolate_best_match_per_sample: [
        ("assembled", "i", "s", "g0", "A", 1.5),
        ("assembled", "i", "t", "g1", "B", 1.0),
        ("reads", "i", "s", "r10", "U", 2.0),
        ("reads", "i", "t", "r2", "B", 1.0),
    ],
    isolates.coverage_ranks: [
        (level, source, percent, n_features - 1, n_features, total)
        for level, n_features, *totals in [
            ("cluster", 3, 4, 12),
            ("go", 3, 7, 22),
            ("family", 2, 5, 12),
        ]
        for source, total in zip(("assembled", "reads"), totals)
        for percent in (95, 99)
    ],
    isolates.source_pairs_complete: [
        ("cluster", "i", "A", 1, 2),
        ("cluster", "i", "B", 2, 8),
        ("go", "i", "GO:1", 2, 4),
        ("go", "i", "GO:2", 3, 10),
        ("go", "i", "GO:3", 2, 8),
    ],
    isolates.source_pairs_with_gaps: [
        *(("cluster", *pair) for pair in [(1, 2), (2, 8), (1, -1), (-1, 2)]),
        *(("go", *pair) for pair in [(2, 4), (3, 10), (2, 8)]),
    ],
    figures.family_matrix_cells: [("assembled", "i", "F", 3), ("reads", "i", "F", 4)],
    figures.missing_go_terms: [("GO:1", True, 1), ("GO:2", False, 1)],
    figures.go_matrix_wide_export: [
        ("assembled", "i", "GO:1", 0, 0, 2),
        ("assembled", "i", "GO:2", 0, 1, 3),
        ("reads", "i", "GO:2", 0, 0, 10),
        ("reads", "i", "GO:3", 0, 1, 8),
    ],
}


@pytest.mark.parametrize("query", EXPECTED)
def test_query_returns_expected_rows(spark, study, query):
    assert_has_records(query(spark, study), EXPECTED[query])


@pytest.mark.parametrize(
    ("lookup", "asked", "expected"),
    [
        (
            lookups.abundance_by_go,
            {"term": "GO:2"},
            [(*S_A, "A"), (*S_B, "B"), (*T_B, "B")],
        ),
        (lookups.abundance_by_go, {"term": "go:2"}, []),
        (lookups.abundance_by_go_taxon, {"term": "GO:1", "taxon": 10}, [(*S_A, "A")]),
        (lookups.abundance_by_go_taxon, {"term": "GO:2", "taxon": 12}, []),
        (
            lookups.abundance_by_taxon,
            {"taxon": 11},
            [(*S_A, 2, 1), (*S_B, 1, 1), (*T_B, 1, 1)],
        ),
        (lookups.parameterized_sql_query, {"taxon": 12}, [("GO:1", 1, 1, 1.5)]),
        (
            lookups.family_hit_drilldown,
            {"family": "F"},
            [
                ("s", "r1", "A", None, 4, -2, 21.0, 0.5, "", 2),
                ("s", "r2", "A", None, 3, 6, 5.0, 1.0, "", 2),
            ],
        ),
    ],
)
def test_lookup_returns_expected_rows(spark, study, lookup, asked, expected):
    assert_has_records(lookup(spark, study, **asked), expected)


@pytest.mark.parametrize(
    ("lookup", "asked"),
    [
        (lookups.abundance_by_go_keyed, "GO:1"),
        (lookups.abundance_by_family_export, "F"),
    ],
)
def test_each_member_has_full_cluster_abundance_and_unique_key(
    spark, study, lookup, asked
):
    actual = rows(lookup(spark, study, asked))
    assert [row[:5] for row in actual] == [(*S_A, "P1"), (*S_A, "P2")]
    min_key, max_key = sorted(row[-1] for row in actual)
    assert 0 <= min_key < max_key


def test_hypergeometric_tails_equal_exact_fractions():
    params = [(n, marked, 12) for n in range(1, 13) for marked in range(1, 13)] + [
        (300, 400, 5_000)
    ]
    cases, expected = [], []
    for n, marked, population in params:
        counts = [
            math.comb(marked, k) * math.comb(population - marked, n - k)
            for k in range(n + 1)
        ]
        for k in range(max(1, n + marked - population), min(n, marked) + 1):
            cases.append((k, n, marked, population))
            expected.append(float(Fraction(sum(counts[k:]), sum(counts))))
    actual = hypergeometric_tail(*map(pa.array, zip(*cases)))
    assert actual.to_pylist() == pytest.approx(expected, rel=1e-9, abs=1e-300)
