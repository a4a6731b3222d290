"""Test source mixing: hand-computed targets, exponential tilting and rounding to copy counts."""

import random
from collections import Counter

import numpy as np
import pytest

from proteotally.llm import queries
from proteotally.llm.mixing import MixConfig, mix_documents, mix_report
from tests.llm import brute_force
from tests.llm.support import DOCUMENTS_SCHEMA, read_table_as_dict, table
from tests.support import rows


def _assert_balanced(report) -> None:
    for _, group in report.groupby("source", dropna=False):
        target = group["target"].iloc[0]
        sizes = group["size"]
        assert (group["source_size"] == sizes.sum()).all()
        assert (group["rate"] * sizes).sum() == pytest.approx(target, rel=1e-5)
        assert abs(group["taken"].sum() - target) <= sizes.max() / 2
        unclipped = group[(group["rate"] > 1e-200) & (group["rate"] < 3)]
        tilts = np.log(unclipped["rate"]) / unclipped["size"]
        assert np.allclose(tilts, tilts.mean())
        assert np.allclose(
            group["rate"], brute_force.solve_tilted_rates(sizes, target), atol=1e-3
        )
    assert ((report["copies"] - report["rate"]).abs() < 1).all() and report[
        "copies"
    ].max() <= 3


def test_source_mix_query_meets_targets_without_python_udfs(
    spark, medium_study, capsys
):
    mixed_df = queries.source_mix(spark, medium_study)
    report = mixed_df.toPandas()
    texts, sources = (
        read_table_as_dict(medium_study, "documents", "doc_id", column)
        for column in ("text", "source")
    )
    sizes = {doc_id: len(brute_force.words(text)) for doc_id, text in texts.items()}
    assert dict(zip(report["doc_id"], report["size"])) == sizes
    report["source"] = report["doc_id"].map(sources)
    weights = np.resize([5, 2, 1], report["source"].nunique())
    targets = report.groupby("source")["target"].first()
    assert np.allclose(targets, weights / weights.sum() * sum(sizes.values()))
    _assert_balanced(report)
    mixed_df.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Arrow" not in plan


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    rng = random.Random(2)
    word_counts = {"B": 100, "a": 1_000, "b": 6_900, "é": 0, None: 2_000}
    documents = []
    for source, total in word_counts.items():
        split_points = sorted([0, total, *(rng.randint(0, total) for _ in range(40))])
        documents += [("w\n" * size, source) for size in np.diff(split_points)]
    documents_df = table(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, *row) for doc_id, row in enumerate(documents)],
    )

    report = mix_report(documents_df, MixConfig((5, 2, 1))).toPandas()

    report["source"] = [documents[doc_id][1] for doc_id in report["doc_id"]]
    targets = {
        documents[doc_id][1]: target
        for doc_id, target in zip(report["doc_id"], report["target"])
    }
    assert targets == pytest.approx(
        {"B": 300, "a": 3000, "b": 6700 / 3, "é": 0, None: 13400 / 3}
    )
    _assert_balanced(report)
    mixed_df = mix_documents(documents_df.repartition(5), MixConfig((5, 2, 1)))
    assert mixed_df.columns == documents_df.columns
    assert Counter(doc_id for (doc_id,) in rows(mixed_df, "doc_id")) == Counter(
        dict(zip(report["doc_id"], report["copies"]))
    )


def test_handles_named_weights_and_edge_cases(spark):
    documents = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c d", "x"),
        (2, None, "x"),
        (3, "w " * 300_000, "unlisted"),
        (4, "e\xa0f", None),
    ]
    config = MixConfig({"x": 1, None: 1}, length_power=0)
    actual = rows(
        mix_report(table(spark, DOCUMENTS_SCHEMA, documents), config),
        "doc_id",
        "size",
        "taken",
    )
    assert actual == [
        (None, 2, 6),
        (1, 2, 6),
        (1, 2, 6),
        (2, 0, 0),
        (3, 300_000, 0),
        (4, 1, 3),
    ]


def test_handles_empty_input(spark):
    assert rows(mix_report(table(spark, DOCUMENTS_SCHEMA, []), MixConfig((1,)))) == []
