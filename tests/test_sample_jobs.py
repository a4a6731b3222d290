"""Test builds, restarts and updates of the sample stores.

All hit files, both valid and corrupted, are synthetic test data.
"""

import pyarrow.parquet as pq
import pytest

from proteotally.operators import lookups
from proteotally.queries import samples
from proteotally.queries.lookups import abundance_by_go
from proteotally.sources.tables import read_table
from tests.support import rows


def test_selective_lookup_does_not_shuffle_abundance_table(spark, capsys):
    abundance_df = spark.range(10**12).selectExpr(
        "'s' AS sample_id",
        "string(id) AS sseqid",
        "1 AS sseqid_count",
        "1 AS sseqid_proportion_sum",
    )
    mapping_df = spark.range(2_000_000).selectExpr(
        "string(id) AS sseqid", "array(string(id)) AS go"
    )
    lookups.by_term(abundance_df, mapping_df, "7").explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_weighted_hit_files_are_sorted_by_cluster(spark, small_study, tmp_path):
    samples.sample_weighted_hits_store(spark, small_study, output=str(tmp_path))
    files = list(tmp_path.glob("sample_id=*/*.parquet"))
    assert files
    for path in files:
        clusters = pq.ParquetFile(path).read()["sseqid"].to_pylist()
        assert clusters == sorted(clusters)
