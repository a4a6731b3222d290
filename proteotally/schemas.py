"""Schemas of all input and stored tables, as ordered ``name -> SQL type`` mappings."""

from collections.abc import Mapping

ColumnTypes = Mapping[str, str]

# Key columns of a unit, the scope of a set of read IDs: a sample, or one source of an isolate.
SAMPLE = ("sample_id",)
ISOLATE_KEYS = ("type", "isolate")

ASSEMBLED = "assembled"
READS = "reads"
SOURCES = (ASSEMBLED, READS)

# The twelve fields of the standard tabular alignment format, in file order.
HIT_FIELDS = {
    "qseqid": "string",
    "sseqid": "string",
    "pident": "double",
    "length": "int",
    "mismatch": "int",
    "gapopen": "int",
    "qstart": "int",
    "qend": "int",
    "sstart": "int",
    "send": "int",
    "evalue": "double",
    "bitscore": "double",
}
SHORT_HIT_FIELDS = {"qseqid": "string", "sseqid": "string", "bitscore": "double"}

# The header columns of an isolate's hit file, keyed by source.
ISOLATE_FILE_FIELDS = {
    ASSEMBLED: {
        "qseqid": "string",
        "sseqid": "string",
        "evalue": "double",
        "bitscore": "double",
    },
    READS: {
        "qseqid": "string",
        "qstrand": "string",
        "sseqid": "string",
        "evalue": "double",
        "bitscore": "double",
    },
}

# The 22 fields of UniProt's selected identifier mapping, in file order.
MAPPING_FIELDS = {
    "uniprotkb_ac": "string",
    "uniprotkb_id": "string",
    "geneid": "string",
    "refseq": "string",
    "gi": "string",
    "pdb": "string",
    "go": "string",
    "uniref100": "string",
    "uniref90": "string",
    "uniref50": "string",
    "uniparc": "string",
    "pir": "string",
    "ncbi_taxon": "bigint",
    "mim": "string",
    "unigene": "string",
    "pubmed": "string",
    "embl": "string",
    "embl_cds": "string",
    "ensembl": "string",
    "ensembl_trs": "string",
    "ensembl_pro": "string",
    "additional_pubmed": "string",
}

SEQUENCE_LINES_SCHEMA = {"file_name": "string", "line_no": "bigint", "line": "string"}
INVALID_READ_SCHEMA = {
    "file_name": "string",
    "record_no": "bigint",
    "title": "string",
    "bases": "string",
    "separator": "string",
    "qualities": "string",
}

STUDY_TABLES = {
    "sample_hits": {"sample_id": "string", **HIT_FIELDS, "landed_at": "timestamp"},
    "incoming_hit_lines": {
        "file_path": "string",
        "line_no": "bigint",
        "line": "string",
        "modified_at": "timestamp",
    },
    "excluded_samples": {"sample_id": "string", "reason": "string"},
    "assembled_hits": {"isolate": "string", **ISOLATE_FILE_FIELDS[ASSEMBLED]},
    "read_hits": {"isolate": "string", **ISOLATE_FILE_FIELDS[READS]},
    "id_mapping": MAPPING_FIELDS,
    "lineage_rows": {"taxid": "bigint", "i": "int", "lineage_taxid": "bigint"},
    "lookup_requests": {
        "request_id": "bigint",
        "go": "string",
        "taxon": "bigint",
        "requested_at": "timestamp",
    },
    "cluster_sequences": {"sseqid": "string", "residues": "string"},
    "fasta_lines": SEQUENCE_LINES_SCHEMA,
    "fastq_lines": SEQUENCE_LINES_SCHEMA,
}

WEIGHT_FIELDS = {"perc": "double", "proportion": "double"}
ABUNDANCE_FIELDS = {
    "sseqid": "string",
    "sseqid_count": "bigint",
    "sseqid_proportion_sum": "double",
}

TYPED_SAMPLE_HITS_SCHEMA = {
    "sample_id": "string",
    **HIT_FIELDS,
    "mapped": "boolean",
    "qseqid_key": "bigint",
}
WEIGHTED_SAMPLE_HITS_SCHEMA = {"sample_id": "string", **HIT_FIELDS, **WEIGHT_FIELDS}
SAMPLE_ABUNDANCE_SCHEMA = {"sample_id": "string", **ABUNDANCE_FIELDS}

ISOLATE_HITS_SCHEMA = {
    "type": "string",
    "isolate": "string",
    "query_isolate": "string",
    **ISOLATE_FILE_FIELDS[ASSEMBLED],
}
WEIGHTED_ISOLATE_HITS_SCHEMA = {
    "type": "string",
    "isolate": "string",
    **ISOLATE_FILE_FIELDS[ASSEMBLED],
    **WEIGHT_FIELDS,
}
ISOLATE_ABUNDANCE_SCHEMA = {
    "type": "string",
    "isolate": "string",
    "sseqid": "string",
    "sum_proportion": "double",
}
ISOLATE_GO_ABUNDANCE_SCHEMA = {
    "type": "string",
    "isolate": "string",
    "sseqid": "string",
    "go": "string",
    "sum_proportion": "double",
}
DISTRIBUTION_SCHEMA = {
    "level": "string",
    "type": "string",
    "feature": "string",
    "sum_proportion": "double",
    "feature_rank": "bigint",
    "cumulative_sum": "double",
    "cumulative_sum_perc": "double",
}
GO_MATRIX_SCHEMA = {
    "type": "string",
    "isolate": "string",
    "go": "string",
    "cell_value": "double",
}


def to_ddl(schema: ColumnTypes) -> str:
    """Format a schema mapping as a DDL string."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())
