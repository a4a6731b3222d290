"""Readers for FASTA and FASTQ files, and a FASTA writer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from proteotally.operators.sequences import fasta_records
from proteotally.schemas import SEQUENCE_LINES_SCHEMA, STUDY_TABLES
from proteotally.sources.filesystem import SourceFile, claim_output_dir, list_files
from proteotally.sources.tables import read_parquet
from proteotally.sources.text_files import read_numbered_lines


def read_sequence_lines(spark: SparkSession, files: Sequence[SourceFile]) -> DataFrame:
    """Read plain or compressed sequence files as ``file_name, line_no, line``."""
    if len({file.name for file in files}) < len(files):
        raise ValueError("sequence files in different folders must not share a name")
    lines_df = read_numbered_lines(spark, files, file_name=lambda file: file.name)
    return lines_df.select(*SEQUENCE_LINES_SCHEMA)


def read_cluster_sequences(spark: SparkSession, path: str) -> DataFrame:
    """Read the protein database as ``sseqid, residues`` from a ``.parquet`` path or FASTA."""
    if path.rstrip("/").endswith(".parquet"):
        return read_parquet(spark, path, STUDY_TABLES["cluster_sequences"])
    records_df = fasta_records(read_sequence_lines(spark, list_files(spark, path)))
    return records_df.selectExpr("seq_id AS sseqid", "residues")


def write_fasta(
    records_df: DataFrame, folder: str, partition_cols: Sequence[str], sequence_col: str
) -> None:
    """Write two-line FASTA records, overwriting only the partitions present in ``records_df``.

    Records are range-partitioned, so reading a large partition's part files in name order
    preserves the record order.
    """
    claim_output_dir(records_df.sparkSession, folder)
    sort_cols = [*partition_cols, "file_name", "record_no"]
    (
        records_df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select(
            *partition_cols,
            concat(lit(">"), "header", lit("\n"), sequence_col).alias("record")
        )
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .text(folder)
    )
