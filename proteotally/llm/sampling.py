"""Deterministic random draws and size-limited sampling of labelled documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, shiftrightunsigned, xxhash64

from proteotally.workspace import materialize

MAX_EXAMPLES = 5_000_000


def uniform_draw(salt: str, seed: int, *key_cols: Column | str) -> Column:
    """Hash the salt, seed and key columns to a deterministic uniform value in (0, 1)."""
    bits = shiftrightunsigned(xxhash64(lit(salt), lit(seed), *key_cols), 12)
    return (bits + 0.5) / float(1 << 52)


def deduplicate_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id, label`` with one binary label per document, resolving conflicts to 1."""
    int_labels = labels.select("doc_id", col(label_col).cast("int").alias("label"))
    valid_labels = int_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    return valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``text, label`` for a uniform sample of up to ``max_examples`` labelled documents.

    The limit keeps the labels small enough to broadcast, which avoids shuffling the text.
    """
    if max_examples > MAX_EXAMPLES:
        raise ValueError(f"max_examples must not exceed {MAX_EXAMPLES}")
    matched_labels = labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = materialize(
        matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    texts = documents.select("doc_id", "text")
    return texts.join(broadcast(sampled_labels), "doc_id").select("text", "label")
