"""Queries that run each corpus operator on a full input table, as ``query(spark, data_dir)``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    posexplode,
    sha2,
    size,
    transform,
)

from proteotally.llm.bpe import BytePairCodec
from proteotally.llm.licenses import scan_licenses
from proteotally.llm.main_text import extract_main_text
from proteotally.llm.mixing import MixConfig, mix_report
from proteotally.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from proteotally.llm.neighbours import nearest_neighbours
from proteotally.llm.personal_data import find_personal_data, fit_span_model
from proteotally.llm.quality import select_by_quality
from proteotally.llm.span_candidates import RULE_BASED_KINDS
from proteotally.llm.span_examples import generate_synthetic_examples
from proteotally.llm.toxicity import score_toxicity
from proteotally.llm.vector_duplicates import find_near_duplicate_vectors
from proteotally.llm.warc import WarcArchive
from proteotally.llm.whitening import fit_whitening
from proteotally.sources.filesystem import HadoopPath
from proteotally.workspace import new_scratch_path

DEFAULT_MIX_CONFIG = MixConfig(weights=(5, 2, 1), budget=1.0, max_copies=3)
DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``pages`` Parquet table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_default_codec(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> BytePairCodec:
    """Load the 50,000-merge byte-level BPE from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return BytePairCodec(spark, os.path.join(directory, DEFAULT_TOKENIZER_FILE))


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity of their word bigrams."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicates(
        documents, SimilarityConfig(shingle_words=2, percent=80)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled from each document, with source weights cycling through 5, 2, 1."""
    return mix_report(
        read_corpus_table(spark, data_dir, "documents"), DEFAULT_MIX_CONFIG
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the rule-based matches."""
    model = fit_span_model(generate_synthetic_examples(spark))
    detections = find_personal_data(
        read_corpus_table(spark, data_dir, "documents"), model
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column | str) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    return detections.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in RULE_BASED_KINDS
        ),
        sha2(serialize_spans(filter_spans(*RULE_BASED_KINDS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans("spans").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out about 20% of the labels from training."""
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    return score_toxicity(
        read_corpus_table(spark, data_dir, "documents"), train_labels
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each vector whose id is divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings.filter("vec_id % 50 = 0"), embeddings, k=5)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC with payload deduplication and read back the record metadata."""
    archive_dir = new_scratch_path(spark, "warc")
    archive = WarcArchive(spark, archive_dir)
    archive.write(read_corpus_table(spark, data_dir, "pages"), revisit_bytes=1000)
    HadoopPath(spark, archive_dir).remove_at_exit()
    records = archive.read(payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the documents kept when resampling the corpus to match its high-quality subset."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    selection = select_by_quality(documents, labels)
    return selection.select("doc_id", "kept", "log_weight", "sampling_key", "rank")


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's match count and near-duplicate cluster at cosine similarity 0.95."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), cosine=0.95
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    documents = read_corpus_table(spark, data_dir, "documents")
    tokenized = documents.select(
        "doc_id", load_default_codec(spark).round_trip("text").alias("trip")
    )
    return tokenized.selectExpr(
        "doc_id",
        "bigint(size(trip.ids)) AS n_tokens",
        "sha2(concat_ws(',', CAST(trip.ids AS array<string>)), 256) AS ids_sha256",
        "sha2(trip.decoded, 256) AS decoded_sha256",
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's article text, removing menus, adverts, comments and markup."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages)


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten each vector on the top four principal components and report fit diagnostics."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    model = fit_whitening(embeddings, components=4, steps=256)
    coordinates = model.whiten(embeddings).select(
        "vec_id", "deviation", posexplode("whitened")
    )
    return coordinates.select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(model.n).cast("bigint").alias("n"),
        col("deviation").try_cast("bigint"),
        col("col").alias("whitened"),
        get(lit(model.explained).cast("array<double>"), "pos").alias("explained"),
        lit(model.identity_error()).alias("identity_error"),
    )
