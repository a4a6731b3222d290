"""End-to-end sample pipeline, starting from unaligned reads."""

import re
from collections.abc import Iterable
from itertools import batched

from pyspark.sql import SparkSession

from proteotally.functions.scores import DEFAULT_TOP_X, validate_top_x
from proteotally.functions.text import MATE_SUFFIX, parse_fastq_sample
from proteotally.operators.search import GAPPED, SearchSettings, align_reads
from proteotally.operators.sequences import fastq_records
from proteotally.plans.sample_database import SampleDatabase, build_sample_database
from proteotally.plans.search_database import searchable
from proteotally.schemas import INVALID_READ_SCHEMA, SAMPLE
from proteotally.sources.filesystem import SourceFile, claim_output_dir, list_files
from proteotally.sources.hit_files import SAMPLE_FILE_NAME, write_sample_hits
from proteotally.sources.sequence_files import read_sequence_lines
from proteotally.sources.store import (
    CheckpointLog,
    PartitionKey,
    PartitionedStore,
    compute_fingerprint,
)
from proteotally.workspace import materialize, temporary_stages

# Progress is checkpointed after each batch. All batches share one index of the protein database.
SAMPLES_PER_BATCH = 100


def study_samples(
    spark: SparkSession,
    reads_folder: str,
    protein_database: str,
    mapping_file: str,
    lineage_path: str,
    output: str,
    *,
    top_x: float = DEFAULT_TOP_X,
    excluded: Iterable[str | None] = (),
    settings: SearchSettings = GAPPED,
    name: str | None = None,
    samples_per_batch: int = SAMPLES_PER_BATCH,
) -> SampleDatabase:
    """Align the samples' reads, write their hit files, and build the sample database from them.

    ``reads_folder`` holds ``SAMPLE_1.fastq.gz`` and ``SAMPLE_2.fastq.gz``, and ``protein_database``
    is either a prebuilt search database or raw sequences. Hits are written to ``output/hit_files``
    and invalid FASTQ records to ``output/quarantine``. A sample is realigned only if its files, the
    protein database or the search settings have changed.
    """
    validate_top_x(top_x)
    excluded = set(excluded)
    hit_folder = f"{output}/hit_files"
    database_version, get_database = searchable(spark, protein_database)
    files: dict[PartitionKey, list[SourceFile]] = {}
    for file in list_files(spark, reads_folder):
        sample_id, is_mate = re.subn(f"{MATE_SUFFIX}$", "", file.name)
        if is_mate and sample_id and sample_id not in excluded:
            files.setdefault((sample_id,), []).append(file)
    input_fingerprints = {
        key: compute_fingerprint(
            database_version, settings, *(file.version for file in sample_files)
        )
        for key, sample_files in files.items()
    }
    claim_output_dir(spark, hit_folder)
    checkpoints = CheckpointLog(spark, f"{output}/aligned_samples", SAMPLE)
    quarantine_schema = {"sample_id": "string", **INVALID_READ_SCHEMA}
    quarantine = PartitionedStore(
        spark, f"{output}/quarantine", SAMPLE, quarantine_schema
    )
    for batch in batched(checkpoints.pending(input_fingerprints), samples_per_batch):
        checkpoints.begin(batch)
        with temporary_stages():
            lines = read_sequence_lines(
                spark, [file for key in batch for file in files[key]]
            )
            records = materialize(
                fastq_records(lines).withColumn(
                    "sample_id", parse_fastq_sample("file_name")
                )
            )
            quarantine.replace(records.filter("NOT is_valid"), batch)
            hits = align_reads(records, get_database(), settings)
            write_sample_hits(hits, hit_folder, [sample_id for (sample_id,) in batch])
        checkpoints.finish({key: input_fingerprints[key] for key in batch})
    input_paths = f"{hit_folder}/{SAMPLE_FILE_NAME}", mapping_file, lineage_path
    return build_sample_database(
        spark, *input_paths, output, top_x=top_x, excluded=excluded, name=name
    )
