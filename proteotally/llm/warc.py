"""Indexed reading and writing of web archives (WARC 1.1, ISO 28500).

Each record is its own gzip member, and the index holds its file, offset, length, URL and payload
digest. A reader selects index rows with ordinary filters and joins; only those byte ranges are
fetched, in file order, with neighbouring ranges coalesced into one read.

Every task attempt writes uniquely named files, and Spark commits the index rows of one attempt per
task. Only indexed files belong to the archive, so files orphaned by a lost executor are ignored.
"""

import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import batched, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, floor, lit, struct
from pyspark.sql.pandas.types import from_arrow_schema

from proteotally.operators.bloom import BloomFilter
from proteotally.sources.filesystem import (
    HadoopPath,
    create_task_dir,
    resolve_arrow_path,
)
from proteotally.workspace import materialize, temporary_stages

FILE_BYTES = 1 << 30
BYTES_PER_TASK = 32 << 20
MAX_READ_BYTES = 4 << 20
MAX_GAP_BYTES = 64 << 10
BATCH_BYTES = 16 << 20
INDEX_BATCH_ROWS = 10_000

GZIP_WBITS = 31
URL_SAFE_CHARACTERS = "%/:?#[]@!$&'()*+,;="
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

METADATA_FIELDS = [
    ("page_id", pa.int64()),
    ("url", pa.string()),
    ("record_type", pa.string()),
    ("refers_to", pa.int64()),
    ("payload_digest", pa.string()),
    ("payload_bytes", pa.int64()),
]
LOCATION_FIELDS = [
    ("file", pa.string()),
    ("offset", pa.int64()),
    ("length", pa.int64()),
]
INDEX_SCHEMA = pa.schema([*METADATA_FIELDS, *LOCATION_FIELDS])
RECORD_SCHEMA = pa.schema([*METADATA_FIELDS, ("payload", pa.binary())])


class WarcArchive:
    """A folder of ``records/*.warc.gz`` and their Parquet ``index``, accessible to all executors."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(HadoopPath(spark, folder))

    def write(
        self,
        pages: DataFrame,
        *,
        revisit_bytes: int = 1000,
        captured_at: datetime | None = None,
    ) -> None:
        """Write one record per ``page_id, url, html`` row. The archive must not already exist.

        The payload is the UTF-8 encoded html, with null treated as empty. Among identical payloads
        of at least ``revisit_bytes``, the largest ``page_id`` is written as the response and the
        others as revisit records. Rows with a null id are always responses, duplicate rows produce
        duplicate records, and a null URL is written as an empty string. Other columns are ignored,
        and empty input produces an empty archive. Each task buffers a few hundred pages at a time,
        regardless of their size.
        """
        folder = create_task_dir(self.spark, f"{self.folder}/records")
        date = (
            f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        )
        with temporary_stages():
            index = plan_records(pages, revisit_bytes).mapInArrow(
                partial(_write_partition, folder=folder, date=date),
                from_arrow_schema(INDEX_SCHEMA),
            )
            index.write.parquet(f"{self.folder}/index")

    def index(self) -> DataFrame:
        return self.spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
            f"{self.folder}/index"
        )

    def read(
        self, index_rows: DataFrame | None = None, *, payloads: bool = True
    ) -> DataFrame:
        """Read the records for ``index_rows`` (all by default), without resolving revisits.

        A response's payload is verified against its digest even if it is not returned. A revisit
        has no payload, but reports the original's digest and size. URLs are percent-encoded.
        """
        locations = (self.index() if index_rows is None else index_rows).select(
            "file", "offset", "length"
        )
        split_id = floor(col("offset") / BYTES_PER_TASK)
        n_splits = locations.select("file", split_id).distinct().count()
        return (
            locations.repartitionByRange(max(n_splits, 1), "file", "offset")
            .sortWithinPartitions("file", "offset")
            .mapInArrow(
                partial(
                    _read_partition, folder=f"{self.folder}/records", payloads=payloads
                ),
                from_arrow_schema(RECORD_SCHEMA),
            )
        )

    def pages(self, index_rows: DataFrame | None = None) -> DataFrame:
        """Return ``page_id, url, html`` for ``index_rows`` (all by default), resolving revisits."""
        join_keys = ["holder", "payload_digest"]
        response_key = array(coalesce("refers_to", "page_id")).alias("holder")
        index_rows = self.index() if index_rows is None else index_rows
        requested = index_rows.select("page_id", "url", response_key, "payload_digest")
        responses = (
            self.index().where("record_type = 'response'").select("*", response_key)
        )
        required_responses = responses.join(
            requested.select(*join_keys).distinct(), join_keys
        ).dropDuplicates(join_keys)
        bodies = self.read(required_responses).select(
            response_key, "payload_digest", col("payload").cast("string").alias("html")
        )
        return requested.join(bodies, join_keys).drop(*join_keys)


def plan_records(pages: DataFrame, revisit_bytes: int) -> DataFrame:
    """Return each page with its payload, its digest and the page it ``refers_to``, if any.

    A Bloom filter on the revisit ids lets nearly all other pages bypass the join and its shuffle.
    """
    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    rows = pages.select(col("page_id").cast("bigint").alias("id"), "url", payload)

    def add_digest(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "id AS page_id", "url", "payload", "sha1(payload) AS payload_digest"
        )

    revisits = _find_revisits(
        add_digest(rows.where(F.length("payload") >= revisit_bytes)).drop("payload")
    )
    bloom = BloomFilter(revisits.selectExpr("page_id AS id"))
    joined = add_digest(bloom.passed(rows)).join(
        revisits, ["page_id", "payload_digest"], "left"
    )
    return joined.unionByName(add_digest(bloom.stopped(rows)), allowMissingColumns=True)


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]],
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted ``offset, length`` pairs into reads, splitting at gaps that justify a seek."""
    group = []
    for offset, length in ranges:
        if group and (
            offset - sum(group[-1]) > MAX_GAP_BYTES
            or offset - group[0][0] >= MAX_READ_BYTES
        ):
            yield group
            group = []
        group.append((offset, length))
    if group:
        yield group


def _find_revisits(pages: DataFrame) -> DataFrame:
    pages = materialize(pages.where("page_id IS NOT NULL"))
    responses = materialize(
        pages.groupBy("payload_digest")
        .agg(
            F.max(struct("page_id", "url")).alias("last"),
            F.min("page_id").alias("first_id"),
        )
        .where("first_id < last.page_id")
        .selectExpr(
            "payload_digest", "last.page_id AS refers_to", "last.url AS refers_to_url"
        )
    )
    revisits = (
        pages.drop("url")
        .join(responses, "payload_digest")
        .where("page_id != refers_to")
    )
    return materialize(materialize(revisits).distinct())


def _rows(batches: Iterable[pa.RecordBatch], chunk_size: int) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            yield from batch.slice(start, chunk_size).to_pylist()


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, date: str
) -> Iterator[pa.RecordBatch]:
    for entries in batched(
        _write_files(_rows(batches, 256), folder, date), INDEX_BATCH_ROWS
    ):
        yield pa.RecordBatch.from_pylist(list(entries), INDEX_SCHEMA)


def _write_files(pages: Iterator[dict], folder: str, date: str) -> Iterator[dict]:
    fs, root = resolve_arrow_path(folder)
    page = next(pages, None)
    while page is not None:
        fs.create_dir(root)
        filename = f"{uuid.uuid4().hex}.warc.gz"
        offset = 0
        with fs.open_output_stream(f"{root}/{filename}", compression=None) as file:
            while page is not None and offset < FILE_BYTES:
                page["record_type"] = (
                    "response" if page["refers_to"] is None else "revisit"
                )
                member = zlib.compress(_format_record(page, date), 1, GZIP_WBITS)
                file.write(member)
                page["payload_bytes"] = len(page.pop("payload"))
                yield page | {"file": filename, "offset": offset, "length": len(member)}
                page, offset = next(pages, None), offset + len(member)


def _format_record(page: dict, date: str) -> bytes:
    digest = page["payload_digest"]
    is_revisit = page["record_type"] == "revisit"
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else page["payload"]
    )
    warc_headers = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": _make_record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "", URL_SAFE_CHARACTERS),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Page-ID": page["page_id"],
    }
    if is_revisit:
        warc_headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(page["refers_to"], digest),
            "WARC-Refers-To-Target-URI": quote(
                page["refers_to_url"] or "", URL_SAFE_CHARACTERS
            ),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": page["refers_to"],
        }
    warc_headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_headers("WARC/1.1", warc_headers) + block + b"\r\n\r\n"


def _format_headers(start_line: str, headers: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines, "", ""]).encode()


def _make_record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest}').urn}>"


def _read_partition(
    batches: Iterator[pa.RecordBatch], folder: str, payloads: bool
) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for member in _fetch_byte_ranges(_rows(batches, INDEX_BATCH_ROWS), folder):
        content = zlib.decompress(member, GZIP_WBITS)
        records.append(_parse_record(content, payloads))
        buffered_bytes += len(content)
        if buffered_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
            records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)


def _fetch_byte_ranges(locations: Iterator[dict], folder: str) -> Iterator[memoryview]:
    fs, root = resolve_arrow_path(folder)
    for filename, file_locations in groupby(locations, itemgetter("file")):
        with fs.open_input_file(f"{root}/{filename}") as file:
            for ranges in coalesce_ranges(
                map(itemgetter("offset", "length"), file_locations)
            ):
                start = ranges[0][0]
                data = memoryview(file.read_at(sum(ranges[-1]) - start, start))
                yield from (
                    data[offset - start :][:length] for offset, length in ranges
                )


def _parse_record(content: bytes, include_payload: bool) -> dict:
    warc_headers, body = _parse_headers(content)
    http_headers, payload = _parse_headers(body[: int(warc_headers["Content-Length"])])
    digest = warc_headers["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = warc_headers["WARC-Type"] == "response"
    if is_response and hashlib.sha1(payload).hexdigest() != digest:
        raise OSError(
            f"the payload of {warc_headers['WARC-Record-ID']} does not match its digest"
        )
    page_id, refers_to = (
        warc_headers.get(name) for name in ("WARC-Page-ID", "WARC-Refers-To-Page-ID")
    )
    return {
        "page_id": page_id and int(page_id),
        "url": warc_headers["WARC-Target-URI"],
        "record_type": warc_headers["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "payload_digest": digest,
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["Content-Length"])
        ),
        "payload": payload if is_response and include_payload else None,
    }


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = message.partition(b"\r\n\r\n")
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), body
