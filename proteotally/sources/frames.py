"""Parallel reads of compressed files that consist of independent frames.

Multi-frame zstd (RFC 8878) and block gzip (BGZF, in the SAM specification) store their sizes in
their headers. One task per file scans those headers without decompressing, and divides the file
into frame-aligned splits. A line belongs to the split that contains the preceding newline.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from proteotally.functions.kernels import register_pickle_by_value
from proteotally.sources.filesystem import SourceFile, resolve_arrow_path
from proteotally.sources.tables import create_local_df

register_pickle_by_value(__name__)

CODECS = {"gz": "gzip", "zst": "zstd", "zstd": "zstd"}
SPLIT_BYTES = 32 << 20
# A file whose first frame is larger than this many splits is assumed to be single-frame.
MAX_FIRST_FRAME_SPLITS = 4
CHUNK_BYTES = 4 << 20

# Magic numbers for zstd frames and the 16 skippable frame types, and BGZF header markers.
ZSTD_FRAME = 0xFD2FB528
SKIPPABLE_FRAME = 0x184D2A50
GZIP_WITH_EXTRA = b"\x1f\x8b\x08\x04"
BLOCK_SIZE_FIELD = b"BC\x02\x00"
BYTE_ORDER_MARK = b"\xef\xbb\xbf"


def find_splits(
    spark: SparkSession, files: Iterable[SourceFile]
) -> dict[SourceFile, list[int]]:
    """Return the split start offsets for each splittable file.

    Omits small, single-frame and corrupt files, and files that executors cannot open.
    """
    large_files = {
        file.path: file
        for file in files
        if _infer_codec(file.path) and file.size > SPLIT_BYTES
    }
    if not large_files:
        return {}
    paths_df = _create_one_row_per_partition(
        spark, [(path,) for path in large_files], {"path": "string"}
    )
    find_offsets = partial(_find_splits_in_batches, split_bytes=SPLIT_BYTES)
    offset_rows = paths_df.mapInArrow(
        find_offsets, "path string, starts array<bigint>"
    ).collect()
    return {
        large_files[path]: starts for path, starts in offset_rows if len(starts) > 1
    }


def scan_splits(
    spark: SparkSession, splits: Mapping[SourceFile, Sequence[int]]
) -> DataFrame:
    """Read the splits from :func:`find_splits` as ``uri, split, line``, one task per split."""
    split_ranges = [
        (file.uri, file.path, start, end)
        for file, starts in splits.items()
        for start, end in pairwise([*starts, file.size])
    ]
    columns = {"uri": "string", "path": "string", "start": "bigint", "end": "bigint"}
    tasks_df = _create_one_row_per_partition(spark, split_ranges, columns)
    lines_df = tasks_df.mapInArrow(
        _read_splits, "uri string, split bigint, line binary"
    )
    return lines_df.selectExpr("uri", "split", "string(line) AS line")


def _create_one_row_per_partition(
    spark: SparkSession, rows: list[tuple], columns: Mapping[str, str]
) -> DataFrame:
    indexed_rows = [(index, *row) for index, row in enumerate(rows)]
    df = create_local_df(spark, indexed_rows, {"task": "int", **columns})
    return df.repartitionById(len(rows), "task")


def _infer_codec(path: str) -> str | None:
    return CODECS.get(path.rpartition(".")[2])


def _open_file(path: str) -> pa.NativeFile:
    fs, fs_path = resolve_arrow_path(path)
    return fs.open_input_file(fs_path)


def _find_splits_in_batches(
    batches: Iterator[pa.RecordBatch], split_bytes: int
) -> Iterator[pa.RecordBatch]:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        try:
            with _open_file(path) as file:
                starts = _find_split_offsets(file, _infer_codec(path), split_bytes)
        except (OSError, ValueError):
            # Fall back to Spark's built-in reader, which reports the file if it is corrupt.
            starts = [0]
        yield pa.record_batch({"path": [path], "starts": [starts]})


def _find_split_offsets(file: pa.NativeFile, codec: str, split_bytes: int) -> list[int]:
    find_frame_end = _find_zstd_frame_end if codec == "zstd" else _find_gzip_block_end
    starts, offset, size = [0], 0, file.size()
    while offset < size:
        if offset - starts[-1] >= split_bytes:
            starts.append(offset)
        limit = size if offset else min(size, MAX_FIRST_FRAME_SPLITS * split_bytes)
        if (offset := find_frame_end(file, offset, limit)) > limit:
            raise ValueError("a frame is too long or cut off")
    return starts


def _read_uint_le(file: pa.NativeFile, offset: int, n_bytes: int) -> int:
    return int.from_bytes(file.read_at(n_bytes, offset), "little")


def _find_zstd_frame_end(file: pa.NativeFile, offset: int, limit: int) -> int:
    flags, magic = divmod(_read_uint_le(file, offset, 5), 1 << 32)
    if magic & ~0xF == SKIPPABLE_FRAME:
        return offset + 8 + _read_uint_le(file, offset + 4, 4)
    if magic != ZSTD_FRAME:
        raise ValueError("not a zstd frame")
    is_single_segment = flags >> 5 & 1
    has_checksum = flags >> 2 & 1
    window_descriptor_size = 1 - is_single_segment
    dictionary_id_size = (0, 1, 2, 4)[flags & 3]
    offset += (
        5
        + window_descriptor_size
        + dictionary_id_size
        + (is_single_segment, 2, 4, 8)[flags >> 6]
    )
    is_last_block = False
    while not is_last_block and offset <= limit:
        header = _read_uint_le(file, offset, 3)
        is_last_block = header & 1
        is_rle_block = header >> 1 & 3 == 1
        offset += 3 + (1 if is_rle_block else header >> 3)
    return offset + 4 * has_checksum


def _find_gzip_block_end(file: pa.NativeFile, offset: int, limit: int) -> int:
    header = file.read_at(min(18, limit - offset), offset)
    if (header[:4], header[12:16]) != (GZIP_WITH_EXTRA, BLOCK_SIZE_FIELD):
        raise ValueError("not a block gzip member")
    return offset + int.from_bytes(header[16:], "little") + 1


def _read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split in (row for batch in batches for row in batch.to_pylist()):
        path, start = split["path"], split["start"]
        with _open_file(path) as file:
            for lines in _lines(
                _iter_split_bytes(file, _infer_codec(path), start, split["end"])
            ):
                source_columns = [
                    pa.repeat(value, len(lines)) for value in (split["uri"], start)
                ]
                yield pa.record_batch(
                    [*source_columns, lines], ["uri", "split", "line"]
                )


def _iter_split_bytes(
    file: pa.NativeFile, codec: str, start: int, end: int
) -> Iterator[bytes]:
    """Yield decompressed bytes after the split's first newline, through the first one past its end.

    The first split is read from the start of the file, without any byte order mark.
    """

    def decompress_chunks(source: pa.NativeFile) -> Iterator[bytes]:
        return iter(
            partial(pa.CompressedInputStream(source, codec).read, CHUNK_BYTES), b""
        )

    found_line_start = start == 0
    for index, chunk in enumerate(
        decompress_chunks(file.get_stream(start, end - start))
    ):
        if not found_line_start:
            _, found_line_start, chunk = chunk.partition(b"\n")
        yield chunk.removeprefix(BYTE_ORDER_MARK) if start == index == 0 else chunk
    if found_line_start and end < file.size():
        for chunk in decompress_chunks(file.get_stream(end, file.size() - end)):
            remainder, newline, _ = chunk.partition(b"\n")
            yield remainder + newline
            if newline:
                return


def _lines(chunks: Iterator[bytes]) -> Iterator[pa.Array]:
    buffer = []
    for chunk in chunks:
        complete_lines, newline, remainder = chunk.rpartition(b"\n")
        if newline:
            yield pc.split_pattern(
                pa.array([b"".join([*buffer, complete_lines])]), "\n"
            ).flatten()
            buffer = []
        buffer.append(remainder)
    if last_line := b"".join(buffer):
        yield pa.array([last_line])
