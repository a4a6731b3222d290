"""Byte-level BPE encoding by backtracking (van Antwerpen and Neubeck, 2024), and decoding.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the
encoding of its own bytes. The encoder therefore never replays merges: it takes the longest
matching token, tries shorter ones while the pair is incompatible, and backtracks when none is
left. Each dead end is visited once, so the running time is linear even for text with no separators.
"""

import json
import re
from array import array
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from proteotally.llm.batches import (
    to_list_array,
    list_offsets,
    make_text_udf,
    configure_arrow_batch_size,
)
from proteotally.llm.tokens import bytes_to_binary_array, split_tokens, texts_to_bytes

# Splits text into pieces (pre-tokens). BPE merges never cross a piece boundary.
PRETOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Possible first bytes of a UTF-8 encoded whitespace character.
WHITESPACE_LEAD_BYTES = b" \t\n\v\f\r\x1c\x1d\x1e\x1f\xc2\xe1\xe2\xe3"
IS_SEPARATOR_BYTE = bytes(byte in b" \n" for byte in range(256))
PUNCTUATION_MARKS = ".,;:!?"

N_BYTES = 256
MAX_CACHE_ENTRIES = 400_000
MAX_CACHE_KEY_BYTES = 64


class BytePairCodec:
    """Column functions for the byte-level BPE tokenizer defined in a ``tokenizer.json`` file.

    Added tokens are recognized wherever their text occurs. None are inserted, and nothing is
    truncated or padded. The file is read on the driver and its lookup tables are broadcast.
    Rows are processed independently, in time linear in their length, so duplicate rows give the
    same result, other columns are unchanged, and empty input gives empty output.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str):
        configure_arrow_batch_size(spark)
        self._tables = spark.sparkContext.broadcast(load_encoder_tables(tokenizer_file))

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids. Null and empty texts give an empty array."""
        tables = self._tables
        return make_text_udf(lambda: Encoder(tables.value).encode_texts, "array<int>")(
            text
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, skipping null and unknown ids. Invalid UTF-8 becomes U+FFFD."""
        tables = self._tables

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            return decode_token_ids(id_lists, tables.value["spellings"])

        return arrow_udf(decode_batch, "string")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode a text in one pass, returning a struct of ``ids`` and ``decoded``."""
        tables = self._tables
        return_type = "struct<ids: array<int>, decoded: string>"
        return make_text_udf(
            lambda: partial(_round_trip, Encoder(tables.value)), return_type
        )(text)


def load_encoder_tables(tokenizer_file: str) -> dict:
    """Build the encoder's lookup tables, identifying each token by its rank.

    Ranks 0-255 are the single bytes, and merged tokens follow in merge order.
    """
    # Import lazily so that the other operators work without this dependency.
    import ahocorasick

    spec = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
    _validate_tokenizer_spec(spec)
    unicode_to_byte = _byte_alphabet()
    vocabulary = {
        text.translate(unicode_to_byte): id_
        for text, id_ in spec["model"]["vocab"].items()
    }
    added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}

    ranks = {chr(byte): byte for byte in range(N_BYTES)}
    merge_pairs, merges = [None] * N_BYTES, {}
    for merge in spec["model"]["merges"]:
        symbols = merge.split(" ") if isinstance(merge, str) else merge
        left, right = (symbol.translate(unicode_to_byte) for symbol in symbols)
        pair = (ranks.get(left), ranks.get(right))
        if (
            None in pair
            or left + right in ranks
            or not _is_valid_token_pair(*pair, merge_pairs, merges)
        ):
            raise ValueError(
                f"the merge {merge} is not the one way in which its token forms"
            )
        ranks[left + right] = merges[pair] = len(merge_pairs)
        merge_pairs.append(pair)

    # Match on reversed text to find the tokens that start, rather than end, at each position.
    matcher = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for text, rank in ranks.items():
        matcher.add_word(text[::-1], rank)
    matcher.make_automaton()

    token_bytes = {id_: text.encode("latin-1") for text, id_ in vocabulary.items()}
    token_bytes |= {id_: text.encode() for text, id_ in added_tokens.items()}
    return {
        "matcher": matcher,
        "parts": merge_pairs,
        "merges": merges,
        "lengths": [len(text) for text in ranks],
        "shorter": [_longest_prefix_token(text, ranks) for text in ranks],
        "ids": [vocabulary[text] for text in ranks],
        "added": added_tokens,
        "spellings": texts_to_bytes(
            pa.array(map(token_bytes.get, range(max(token_bytes) + 2)))
        ),
        # Each worker process fills its own copy of these caches and reuses it across tasks.
        "compatible_pairs": {},
        "known_segments": {},
    }


class Encoder:
    """Per-task text encoder that uses the tables from :func:`load_encoder_tables`."""

    def __init__(self, tables: dict):
        from tokenizers import Regex, pre_tokenizers

        self.tables = tables
        added_tokens = sorted(tables["added"], key=len, reverse=True)
        self._added = re.compile(
            f"({'|'.join(map(re.escape, added_tokens)) or '(?!)'})"
        )
        unsafe_lead_bytes = WHITESPACE_LEAD_BYTES + bytes(
            text.encode()[0] for text in added_tokens
        )
        self._starts_word = bytes(
            byte not in unsafe_lead_bytes for byte in range(N_BYTES)
        )
        # What counts as a letter depends on the Unicode version, so run the pattern with the
        # regex engine of the tokenizers library, which the vocabulary comes from.
        self._pieces = pre_tokenizers.Split(
            Regex(PRETOKENIZER_PATTERN), "isolated"
        ).pre_tokenize_str

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        """Split before the space or newline preceding each word and encode each segment once."""
        data, text_offsets = texts_to_bytes(texts)
        starts_word = np.frombuffer(
            data.translate(self._starts_word) + b"\0", bool
        ).copy()
        starts_word[text_offsets] = False
        is_separator = np.frombuffer(data.translate(IS_SEPARATOR_BYTE), bool)
        segments = split_tokens(data, text_offsets, is_separator & starts_word[1:])
        cache = self.tables["known_segments"]
        if len(cache) > MAX_CACHE_ENTRIES:
            cache.clear()
        distinct_segments = segments.vocabulary.to_numpy(zero_copy_only=False)
        packed = [
            cache.get(segment) or self._encode_segment(segment)
            for segment in distinct_segments
        ]
        ids, byte_offsets = texts_to_bytes(
            pa.array(packed, pa.large_binary()).take(segments.ids)
        )
        return to_list_array(
            np.frombuffer(ids, np.int32), byte_offsets[segments.offsets] // 4
        )

    def encode_piece(self, piece: bytes) -> list[int]:
        """Return the BPE token ids of a non-empty piece."""
        tables = self.tables
        lengths = tables["lengths"]
        prefix_tokens = tables["shorter"]
        pair_cache = tables["compatible_pairs"]
        # Matches at each position come longest first, so reverse them to keep the longest.
        longest_matches = dict(
            reversed(list(tables["matcher"].iter(piece[::-1].decode("latin-1"))))
        )
        tokens = []
        dead_ends = set()
        remaining = len(piece)
        token = longest_matches[remaining - 1]
        while True:
            next_remaining = remaining - lengths[token]
            is_valid = next_remaining not in dead_ends
            if (
                is_valid
                and tokens
                and (is_valid := pair_cache.get(tokens[-1] << 32 | token)) is None
            ):
                is_valid = self._learn_pair(tokens[-1], token)
            if is_valid:
                tokens.append(token)
                if not next_remaining:
                    return list(map(tables["ids"].__getitem__, tokens))
                remaining = next_remaining
                token = longest_matches[next_remaining - 1]
            elif token >= N_BYTES:
                token = prefix_tokens[token]
            else:
                dead_ends.add(remaining)
                token = tokens.pop()
                remaining += lengths[token]

    def _learn_pair(self, left: int, right: int) -> bool:
        pair_cache = self.tables["compatible_pairs"]
        if len(pair_cache) > MAX_CACHE_ENTRIES:
            pair_cache.clear()
        is_valid = _is_valid_token_pair(
            left, right, self.tables["parts"], self.tables["merges"]
        )
        return pair_cache.setdefault(left << 32 | right, is_valid)

    def _encode_segment(self, segment: bytes) -> bytes:
        """Encode a segment as packed integer ids, treating each piece recursively as a segment."""
        text = segment.decode()
        cache = self.tables["known_segments"]
        if text in self.tables["added"]:
            packed = array("i", [self.tables["added"][text]]).tobytes()
        elif len(pieces := self._split(text)) == 1:
            packed = array("i", self.encode_piece(segment)).tobytes()
        else:
            byte_pieces = map(str.encode, pieces)
            packed = b"".join(
                [
                    cache.get(piece) or self._encode_segment(piece)
                    for piece in byte_pieces
                ]
            )
        if len(segment) <= MAX_CACHE_KEY_BYTES:
            cache[segment] = packed
        return packed

    def _split(self, text: str) -> list[str]:
        if self._added.search(text):
            return list(filter(None, self._added.split(text)))
        word = text.rstrip(PUNCTUATION_MARKS)
        if word.removeprefix(" ").isalpha():
            return [text] if word == text else [word, text[len(word) :]]
        return [piece for piece, _ in self._pieces(text)]


def decode_token_ids(
    id_lists: pa.Array, token_bytes: tuple[bytes, np.ndarray]
) -> pa.Array:
    """Decode lists of token ids. Null and unknown ids map to the table's empty last entry."""
    table = bytes_to_binary_array(*token_bytes)
    ids = pc.list_flatten(id_lists).fill_null(-1).to_numpy()
    indices = np.where((ids >= 0) & (ids < len(table)), ids, len(table) - 1)
    data, byte_offsets = texts_to_bytes(table.take(indices))
    utf8_texts = bytes_to_binary_array(data, byte_offsets[list_offsets(id_lists)])
    try:
        return utf8_texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [text.decode(errors="replace") for text in utf8_texts.to_pylist()]
        )


def _round_trip(encoder: Encoder, texts: pa.Array) -> pa.StructArray:
    ids = encoder.encode_texts(texts)
    decoded = decode_token_ids(ids, encoder.tables["spellings"])
    return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])


def _is_valid_token_pair(
    left: int, right: int, merge_pairs: list, merges: dict
) -> bool:
    """Check whether the concatenated bytes of two tokens encode to exactly those two tokens.

    Undoes their merges, latest first, looking for an earlier merge across the token boundary.
    Of two merges with equal rank, the leftmost is applied first.
    """
    rank_limit = len(merge_pairs)
    while merges.get((left, right), rank_limit) >= rank_limit:
        if max(left, right) < N_BYTES:
            return True
        if left > right:
            rank_limit, left = left, merge_pairs[left][1]
        else:
            rank_limit = right + 1
            right = merge_pairs[right][0]
    return False


def _longest_prefix_token(text: str, ranks: dict[str, int]) -> int | None:
    prefixes = (text[:length] for length in range(len(text) - 1, 0, -1))
    return next((ranks[prefix] for prefix in prefixes if prefix in ranks), None)


def _byte_alphabet() -> dict[int, int]:
    """Map the vocabulary's escape characters, from U+0100 on, back to non-printable bytes."""
    escaped_bytes = [
        byte
        for byte in range(N_BYTES)
        if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return {N_BYTES + index: byte for index, byte in enumerate(escaped_bytes)}


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type"), spec["normalizer"])
        != ("BPE", "ByteLevel", None)
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or " " in token["content"]
            for token in spec["added_tokens"]
        )
    ):
        raise ValueError("only plain byte-level BPE without a normalizer is supported")
