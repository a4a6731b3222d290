"""Vectorized tokenization of text batches, avoiding per-token Python overhead."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

WHITESPACE_BYTES = b" \t\n\v\f\r"

# Byte class lookup tables. A token is a maximal run of one class; class 0 marks delimiters.
NON_WHITESPACE_CLASSES = bytes(byte not in WHITESPACE_BYTES for byte in range(256))
WORD_PUNCTUATION_CLASSES = bytes(
    0 if byte in WHITESPACE_BYTES else 1 if byte > 127 or chr(byte).isalnum() else 2
    for byte in range(256)
)

# SplitMix64 constants.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
MIX_FACTORS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class Tokens(NamedTuple):
    """Dictionary-encoded tokens, with text ``n`` at ``vocabulary[ids[offsets[n]:offsets[n + 1]]]``.

    ``starts`` holds each token's byte offset in the concatenated texts.
    """

    vocabulary: pa.LargeBinaryArray
    ids: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token."""
        vocab_hashes = map(
            xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(vocab_hashes, np.uint64, len(self.vocabulary))[self.ids]

    def remaining(self) -> np.ndarray:
        """Return the number of tokens from each token (inclusive) to the end of its text."""
        return np.repeat(self.offsets[1:], np.diff(self.offsets)) - np.arange(
            len(self.ids)
        )


def texts_to_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the texts' concatenated UTF-8 bytes and their offsets, treating nulls as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def bytes_to_binary_array(
    data: bytes | np.ndarray, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Build an Arrow binary array from bytes and offsets; the inverse of :func:`texts_to_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_tokens(
    data: bytes,
    text_offsets: np.ndarray,
    is_start: np.ndarray,
    classes: np.ndarray | None = None,
) -> Tokens:
    """Split at each ``is_start`` byte and text boundary, dropping tokens that start in class 0."""
    is_start[text_offsets[text_offsets < len(data)]] = True
    starts = np.flatnonzero(is_start)
    tokens = bytes_to_binary_array(data, np.append(starts, len(data)))
    if classes is not None:
        keep_indices = np.flatnonzero(classes[starts])
        tokens = tokens.take(keep_indices)
        starts = starts[keep_indices]
    encoded = tokens.dictionary_encode()
    return Tokens(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        starts.searchsorted(text_offsets),
        starts,
    )


def split(data: bytes, text_offsets: np.ndarray, byte_classes: bytes) -> Tokens:
    """Tokenize texts into maximal runs of the same byte class."""
    classes = np.frombuffer(data.translate(byte_classes), np.uint8)
    return split_tokens(data, text_offsets, classes != np.roll(classes, 1), classes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit hash with full avalanche."""
    values = (values ^ (values >> np.uint64(30))) * MIX_FACTORS[0]
    values = (values ^ (values >> np.uint64(27))) * MIX_FACTORS[1]
    return values ^ (values >> np.uint64(31))
