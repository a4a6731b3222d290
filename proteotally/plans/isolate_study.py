"""End-to-end isolate pipeline, starting from unaligned sequences."""

import re
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from proteotally.functions.scores import DEFAULT_TOP_X, validate_top_x
from proteotally.operators.search import (
    GAPLESS,
    SearchSettings,
    search_proteins,
    search_reads,
)
from proteotally.operators.sequences import fasta_records, fastq_records
from proteotally.plans.isolate_comparison import IsolateComparison, compare_isolates
from proteotally.plans.search_database import searchable
from proteotally.schemas import ASSEMBLED, INVALID_READ_SCHEMA, ISOLATE_KEYS, READS
from proteotally.sources.filesystem import HadoopPath, SourceFile, list_files
from proteotally.sources.hit_files import (
    find_isolate_files,
    isolate_of,
    write_isolate_hits,
)
from proteotally.sources.sequence_files import read_sequence_lines, write_fasta
from proteotally.sources.store import (
    CheckpointLog,
    PartitionKey,
    PartitionedStore,
    compute_fingerprint,
)
from proteotally.workspace import materialize, temporary_stages

# Sequence file name pattern for each source. The capture group is the isolate name.
FILE_NAME_PATTERNS = {ASSEMBLED: r"([^.]*).*", READS: r"([^._]*).*\d\.fastq(?:\.gz)?"}

# Progress is checkpointed after each batch. All batches share one index of the protein database.
ISOLATES_PER_BATCH = 100
WRITE_IN_PROGRESS = "being written"

PROTEIN_SCHEMA = {
    "file_name": "string",
    "record_no": "bigint",
    "isolate": "string",
    "seq_id": "string",
    "header": "string",
    "residues": "string",
    "line_no": "bigint",
}
INVALID_ISOLATE_READ_SCHEMA = {"isolate": "string", **INVALID_READ_SCHEMA}


def _parse_isolate_name(file: SourceFile, source: str) -> str | None:
    """Return the file's isolate name, or None for a non-matching file such as a checksum."""
    match = re.fullmatch(FILE_NAME_PATTERNS[source], file.name, re.DOTALL)
    return match[1] if match else None


def stage_proteins(
    spark: SparkSession, files: Sequence[SourceFile], output: str
) -> DataFrame:
    """Write amino-acid FASTA records as Parquet and as unwrapped FASTA, partitioned by isolate."""
    isolates = {(_parse_isolate_name(file, ASSEMBLED),) for file in files}
    store = PartitionedStore(spark, f"{output}/records", ["isolate"], PROTEIN_SCHEMA)
    store.replace(fasta_records(read_sequence_lines(spark, files)), isolates)
    records = store.read(isolates)
    write_fasta(records, f"{output}/fasta", ["isolate"], "residues")
    return records


def stage_reads(
    spark: SparkSession, files: Sequence[SourceFile], output: str
) -> DataFrame:
    """Convert FASTQ mate files to FASTA by isolate and mate, and return the valid records.

    Invalid records are quarantined.
    """
    isolates = {(_parse_isolate_name(file, READS),) for file in files}
    records = materialize(fastq_records(read_sequence_lines(spark, files)))
    quarantine = PartitionedStore(
        spark, f"{output}/quarantine", ["isolate"], INVALID_ISOLATE_READ_SCHEMA
    )
    quarantine.replace(records.filter("NOT is_valid"), isolates)
    valid_records = records.filter("is_valid")
    write_fasta(valid_records, f"{output}/fasta", ["isolate", "mate"], "bases")
    return valid_records


def study_isolates(
    spark: SparkSession,
    assembled_folder: str,
    reads_folder: str,
    protein_database: str,
    mapping_file: str,
    output: str,
    *,
    top_x: float = DEFAULT_TOP_X,
    settings: SearchSettings = GAPLESS,
    name: str | None = None,
    isolates_per_batch: int = ISOLATES_PER_BATCH,
) -> IsolateComparison:
    """Search isolate proteins and reads against the protein database, then compare the sources.

    ``protein_database`` is either a prebuilt search database or raw sequences.
    An isolate is searched again only if its files, the database or the settings have changed. Hit
    files from another aligner can be placed under ``output/hits``; those isolates are not searched.
    """
    validate_top_x(top_x)
    database_version, get_database = searchable(spark, protein_database)
    search_fingerprint = compute_fingerprint(database_version, settings)
    checkpoints = CheckpointLog(spark, f"{output}/searched_isolates", ISOLATE_KEYS)
    hit_folders = []
    for source, folder, stage_sequences, search in (
        (ASSEMBLED, assembled_folder, stage_proteins, search_proteins),
        (READS, reads_folder, stage_reads, search_reads),
    ):
        hit_folder = f"{output}/hits/{source}"
        HadoopPath(spark, hit_folder).make_folder()
        hit_folders.append(hit_folder)
        files = _list_sequence_files(spark, folder, source)
        input_fingerprints = {
            key: compute_fingerprint(
                search_fingerprint, *(file.version for file in files[key])
            )
            for key in files
        }
        hit_fingerprints = _fingerprint_hit_files(spark, hit_folder, source)
        pending = [
            key
            for key in input_fingerprints
            if _needs_search(
                input_fingerprints[key],
                hit_fingerprints.get(key),
                checkpoints.finished.get(key),
            )
        ]
        for batch in batched(pending, isolates_per_batch):
            checkpoints.finish(dict.fromkeys(batch, WRITE_IN_PROGRESS))
            batch_files = [file for key in batch for file in files[key]]
            with temporary_stages():
                records = stage_sequences(
                    spark, batch_files, f"{output}/sequences/{source}"
                )
                hits = search(records, get_database(), settings)
                write_isolate_hits(
                    hits, hit_folder, source, [isolate for _, isolate in batch]
                )
            hit_fingerprints = _fingerprint_hit_files(spark, hit_folder, source)
            checkpoints.finish(
                {
                    key: f"{input_fingerprints[key]} {hit_fingerprints[key]}"
                    for key in batch
                }
            )
    return compare_isolates(
        spark, *hit_folders, mapping_file, output, top_x=top_x, name=name
    )


def _list_sequence_files(
    spark: SparkSession, folder: str, source: str
) -> dict[PartitionKey, list[SourceFile]]:
    files: dict[PartitionKey, list[SourceFile]] = {}
    for file in list_files(spark, folder):
        if isolate := _parse_isolate_name(file, source):
            files.setdefault((source, isolate), []).append(file)
    return files


def _fingerprint_hit_files(
    spark: SparkSession, folder: str, source: str
) -> dict[PartitionKey, str]:
    files = find_isolate_files(spark, folder)
    return {
        (source, isolate_of(file)): compute_fingerprint(file.size, file.modified_at)
        for file in files
    }


def _needs_search(
    input_fingerprint: str, hit_fingerprint: str | None, checkpoint: str | None
) -> bool:
    """Return whether a hit file is missing, incomplete, or written by this job from other inputs."""
    if hit_fingerprint is None or checkpoint == WRITE_IN_PROGRESS:
        return True
    last_input_fingerprint, _, last_hit_fingerprint = (checkpoint or "").partition(" ")
    return (
        last_hit_fingerprint == hit_fingerprint
        and last_input_fingerprint != input_fingerprint
    )
