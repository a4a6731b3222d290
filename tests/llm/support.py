"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
LABELS_SCHEMA = {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
EMBEDDINGS_SCHEMA = {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
PAGES_SCHEMA = {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = """id size key row rank kept kept_id nth label score matches spans rate copies target
    draw source_key vector payload refers_to license passage trip log_weight odd.name""".split()


def table(spark: SparkSession, schema: dict, rows) -> DataFrame:
    """Create a DataFrame with up to three partitions and extra columns with conflicting names.

    Rows shorter than the schema are padded with nulls.
    """
    records = [dict(zip(schema, row)) for row in rows]
    df = spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(schema)))
    return df.coalesce(3).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra"))
    )


def read_table_as_dict(
    data_dir: str, table_name: str, key_col: str, value_col: str
) -> dict:
    columns = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pydict()
    return dict(zip(columns[key_col], columns[value_col]))


def generate_words(rng: random.Random, n_words: int) -> list[str]:
    """Generate random pseudo-words with a Zipf-like frequency distribution."""
    syllables = ["ba", "ne", "ku", "ri", "fo", "ze", "wa", "gi", "pu", "ye"]
    word_ids = (int(5000 ** rng.random()) for _ in range(n_words))
    return [
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    ]
