"""Test PCA, community types and the presence classifier against NumPy reference results."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from proteotally.operators.presence import predict_assembly_presence, compute_roc_auc
from proteotally.queries import profiles_sql
from proteotally.queries.study import Study
from proteotally.schemas import MAPPING_FIELDS
from tests.awkward_study import make_sample_hit, write_study
from tests.support import assert_same_table, run_sql


def _write_cluster_study(folder, clusters_by_sample: dict[str, list[int]]) -> str:
    """Write a study with one read per listed cluster. Cluster n maps to GO:n; 0 is unannotated."""
    null_record = dict.fromkeys(MAPPING_FIELDS)
    mapping_records = [
        null_record | {"uniprotkb_ac": f"P{n}", "uniref90": f"C{n}", "go": f"GO:{n}"}
        for n in range(1, 40)
    ]
    hits = [
        make_sample_hit(sample, f"r{read_index}", f"C{cluster}", 50.0)
        for sample, clusters in clusters_by_sample.items()
        for read_index, cluster in enumerate(clusters)
    ]
    return write_study(
        folder,
        sample_hits=hits,
        id_mapping=[tuple(record.values()) for record in mapping_records],
    )


@pytest.fixture
def many_samples(tmp_path):
    rng = random.Random(4)
    return _write_cluster_study(
        tmp_path, {f"s{n}": rng.choices(range(10 + n % 30), k=25) for n in range(130)}
    )


@pytest.fixture
def two_profiles(tmp_path):
    return _write_cluster_study(
        tmp_path,
        {f"s{n}": [0] if n % 2 else [1, 2, 2] * (1 + n % 7) for n in range(120)},
    )


@pytest.fixture
def one_profile(tmp_path):
    return _write_cluster_study(tmp_path, {"a": [1, 2, 3], "b": [1, 2, 3] * 7})


parametrize_studies = pytest.mark.parametrize(
    "study",
    ["small_study", "awkward_study", "many_samples", "two_profiles", "one_profile"],
)


def _build_profile_matrix(data_dir: str) -> pd.DataFrame:
    sample_ids = sorted(
        run_sql(data_dir, profiles_sql.ANNOTATED_SHARES)["sample_id"].to_pylist()
    )
    long_pdf = run_sql(data_dir, profiles_sql.TERM_PROFILE).to_pandas()
    wide_pdf = long_pdf.pivot(
        index="sample_id", columns="go", values="relative_abundance"
    )
    return wide_pdf.reindex(sample_ids).fillna(0.0)


def _compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    margins = scores[labels].to_numpy()[:, None] - scores[~labels].to_numpy()
    return (np.sign(margins).mean() + 1) / 2


def test_roc_auc_counts_ties_as_half(spark):
    scores_pdf = pd.DataFrame(
        {"label": [True, False, True, False, True], "x": [1.0, 1.0, 2.0, 0.5, 0.1]}
    )
    actual = compute_roc_auc(spark.createDataFrame(scores_pdf), "label", "x")
    assert actual == {
        "x": pytest.approx(_compute_roc_auc(scores_pdf.label, scores_pdf.x))
    }


def test_held_out_labels_do_not_leak_into_training(spark, medium_study):
    weighted_df = Study(spark, medium_study).weighted_isolate_hits()
    before_df = predict_assembly_presence(weighted_df)
    held_out_isolates = [
        name for (name,) in before_df.select("isolate").distinct().collect()
    ]
    is_held_out_label = col("isolate").isin(held_out_isolates) & (
        col("type") == "assembled"
    )
    relabelled_df = weighted_df.withColumn(
        "sseqid", when(is_held_out_label, "other").otherwise(col("sseqid"))
    )
    after_df = predict_assembly_presence(relabelled_df)
    assert after_df.where("in_assembly").isEmpty()
    assert_same_table(after_df.drop("in_assembly"), before_df.drop("in_assembly"))
