"""Test the backtracking BPE encoder and the decoder against the tokenizers library."""

import hashlib
import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from proteotally.llm import bpe, queries
from tests.llm.support import DOCUMENTS_SCHEMA, read_table_as_dict, table
from tests.support import rows

FRAGMENTS = [
    *" \n\t\xa0\x85　\x1c'.,!1٣é࢏",
    "  ",
    "<|endoftext|>",
    "'ll",
    "the",
    "aaa",
    "==",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=20).map(
    "".join
)


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.DEFAULT_TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return bpe.Encoder(bpe.load_encoder_tables(tokenizer_file))


def _encode_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=400, database=None)
@given(st.lists(TEXTS, max_size=4))
def test_encode_matches_reference_tokenizer(encoder, library, texts):
    actual = encoder.encode_texts(pa.array(texts, pa.string())).to_pylist()
    assert actual == [_encode_ids(library, text) for text in texts]


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 300) | st.integers(50_200, 50_300))))
def test_decode_matches_reference_tokenizer(encoder, library, id_lists):
    actual = bpe.decode_token_ids(
        pa.array(id_lists, pa.list_(pa.int32())), encoder.tables["spellings"]
    )
    assert actual.to_pylist() == [
        library.decode(ids, skip_special_tokens=False) for ids in id_lists
    ]


def test_round_trip_query_matches_reference_tokenizer(spark, medium_study, library):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    texts = read_table_as_dict(medium_study, "documents", "doc_id", "text")
    token_ids = {doc_id: _encode_ids(library, text) for doc_id, text in texts.items()}
    assert rows(queries.bpe_round_trip(spark, medium_study)) == [
        (
            doc_id,
            len(token_ids[doc_id]),
            sha256_hex(",".join(map(str, token_ids[doc_id]))),
            sha256_hex(texts[doc_id]),
        )
        for doc_id in sorted(texts)
    ]


def test_handles_edge_cases_and_long_texts_without_whitespace(spark, library):
    long_word = "".join(random.Random(11).choices("aeinrst", k=200_000))
    texts = [
        None,
        "",
        " ",
        "twice",
        "twice",
        long_word,
        "=" * 100_001,
        "a  <|endoftext|> b\0😀",
    ]
    codec = queries.load_default_codec(spark)
    encoded_df = table(spark, DOCUMENTS_SCHEMA, enumerate(texts)).withColumn(
        "ids", codec.encode("text")
    )
    actual = rows(
        encoded_df.withColumn("decoded", codec.decode("ids")),
        "doc_id",
        "ids",
        "decoded",
    )
    assert actual == [
        (doc_id, _encode_ids(library, text), text or "")
        for doc_id, text in enumerate(texts)
    ]
    invalid_ids_df = spark.sql("VALUES (NULL), (array(64, NULL, -1, 65)) AS lists(ids)")
    assert rows(invalid_ids_df.select(codec.decode("ids"))) == [("",), ("ab",)]
    assert (
        rows(table(spark, DOCUMENTS_SCHEMA, []).select(codec.round_trip("text"))) == []
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_encoder_tables(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
