"""Training corpus pipeline: quality filtering, deduplication, PII redaction, mixing and encoding.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the directory of the corpus tables. All stages but the last preserve their input
columns, whatever their names, and every stage returns an empty table for empty input. Texts are
never truncated, and time and memory are linear in text length.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from proteotally.llm.mixing import mix_documents
from proteotally.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from proteotally.llm.personal_data import fit_span_model, redact_personal_data
from proteotally.llm.quality import drop_low_quality
from proteotally.llm.queries import (
    DEFAULT_MIX_CONFIG,
    read_corpus_table,
    load_default_codec,
)
from proteotally.llm.span_examples import generate_synthetic_examples
from proteotally.workspace import release_materialized, materialize, temporary_stages


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that resemble those labelled as high quality.

    Null and blank texts are dropped. Duplicate rows are kept or dropped together, and null ids
    are allowed.
    """
    return drop_low_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of documents sharing 80% of their five-word shingles.

    A duplicate id is kept once, all null and blank texts are kept, and rows with a null id are
    dropped.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if it is present.

    All rows are kept, and null texts stay null.
    """
    redacted_df = redact_personal_data(
        docs, fit_span_model(generate_synthetic_examples(spark))
    )
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn("n_chars", length("text").cast("bigint"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows to match the source weights, emitting each up to three times with the same id.

    All words are weighted equally, so each source keeps its distribution of text lengths.
    A null source is treated as a separate source, and null and blank texts are dropped.
    """
    return mix_documents(docs, replace(DEFAULT_MIX_CONFIG, length_power=0))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id, source, n_tokens, token_ids, lossless``.

    ``lossless`` is true if decoding reproduces the text. A null text is encoded as an empty string.
    """
    round_trip_col = load_default_codec(spark).round_trip("text").alias("trip")
    return docs.select("doc_id", "source", "text", round_trip_col).selectExpr(
        "doc_id",
        "source",
        "bigint(size(trip.ids)) AS n_tokens",
        "trip.ids AS token_ids",
        "trip.decoded = coalesce(text, '') AS lossless",
    )


STAGES = [
    ("quality", select_quality),
    ("near_dedup", deduplicate),
    ("pii", redact),
    ("mix", mix),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory.

    A stage's input and intermediate tables are released as soon as its result is written.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with temporary_stages():
            previous_docs, docs = docs, materialize(
                stage(spark, docs, sf_dir), lasting=True
            )
        release_materialized(previous_docs)
    return docs
