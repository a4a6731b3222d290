"""Test parallel reads of splittable compressed files. The corrupt files are synthetic."""

import gzip
import random
import struct
import zlib
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from proteotally.sources import frames
from proteotally.sources.filesystem import list_files
from proteotally.sources.text_files import read_lines, read_numbered_lines
from tests.support import rows


def _compress_zstd_frame(piece: bytes) -> bytes:
    """Return a sized frame for odd-length input, otherwise a skippable frame and a streamed one."""
    if len(piece) % 2:
        return pa.Codec("zstd").compress(piece, asbytes=True)
    with pa.CompressedOutputStream(frame := pa.BufferOutputStream(), "zstd") as stream:
        stream.write(piece)
    return struct.pack("<II", 0x184D2A5E, 3) + b"abc" + frame.getvalue().to_pybytes()


def _compress_gzip_block(piece: bytes) -> bytes:
    body = zlib.compress(piece, wbits=-15) + struct.pack(
        "<II", zlib.crc32(piece), len(piece)
    )
    header = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff\x06\0BC\x02\0"
    return header + struct.pack("<H", len(body) + 17) + body


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.text("ab\n", max_size=9), min_size=1),
    st.booleans(),
    st.integers(20, 90),
)
def test_every_line_is_read_once_regardless_of_frame_boundaries(
    chunks, is_zstd, split_bytes
):
    codec, compress = (
        ("zstd", _compress_zstd_frame) if is_zstd else ("gzip", _compress_gzip_block)
    )
    file = pa.BufferReader(b"".join(compress(chunk.encode()) for chunk in chunks))
    splits = pairwise(
        [*frames._find_split_offsets(file, codec, split_bytes), file.size()]
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(frames, "CHUNK_BYTES", 4)
        streams = [frames._iter_split_bytes(file, codec, *bounds) for bounds in splits]
        batches = [batch for stream in streams for batch in frames._lines(stream)]
    assert [line.as_py().decode() for batch in batches for line in batch] == "".join(
        chunks
    ).splitlines()


def test_framed_files_are_read_in_parallel_preserving_lines_and_line_numbers(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(frames, "SPLIT_BYTES", 40_000)
    rng = random.Random(40)
    lines = [
        f"é{rng.randbytes(rng.randrange(90)).hex()}\r"[: n % 200] for n in range(3_000)
    ]
    lines[1_000:1_000] = [rng.randbytes(150_000).hex(), "A" * 400_000]
    text = "\n".join(["\N{BYTE ORDER MARK}first", *lines]).encode()
    offsets = [
        *range(0, 500_000, 10_001),
        *range(950_000, len(text), 10_000),
        len(text),
    ]
    (tmp_path / "framed.zstd").write_bytes(
        b"".join(_compress_zstd_frame(text[a:b]) for a, b in pairwise(offsets))
    )
    chunks = [
        text[start : start + 60_000] for start in range(0, len(text) + 60_000, 60_000)
    ]
    (tmp_path / "framed [1].gz").write_bytes(
        b"".join(map(_compress_gzip_block, chunks))
    )
    (tmp_path / "whole.zst").write_bytes(pa.Codec("zstd").compress(text))
    (tmp_path / "whole.gz").write_bytes(b"".join(map(gzip.compress, chunks)))
    files = list_files(spark, str(tmp_path))

    actual = rows(read_numbered_lines(spark, files), "file_path", "line_no", "line")

    expected = list(enumerate(["first", *lines], 1))
    assert actual == [(file.path, *line) for file in files for line in expected]
    file_partitions = (
        read_lines(spark, files).select("file_path", spark_partition_id()).distinct()
    )
    assert [n > 1 for _, n in rows(file_partitions.groupBy("file_path").count())] == [
        1,
        1,
        0,
        0,
    ]


@pytest.mark.parametrize(
    ("name", "compress"),
    [("cut.zst", _compress_zstd_frame), ("cut.gz", _compress_gzip_block)],
)
def test_truncated_file_is_not_split(spark, tmp_path, monkeypatch, name, compress):
    monkeypatch.setattr(frames, "SPLIT_BYTES", 100)
    (tmp_path / name).write_bytes((compress(b"line\n") * 50)[:-3])
    assert frames.find_splits(spark, list_files(spark, str(tmp_path))) == {}
