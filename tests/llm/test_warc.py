"""Test archive round trips, WARC format compliance, and index-based range reads."""

import gzip
import hashlib
import random
import re

import duckdb
import pytest
from pyspark.errors import PythonException

from proteotally.llm import queries, queries_sql, warc
from proteotally.session import session_settings
from tests.llm.support import PAGES_SCHEMA, table
from tests.support import assert_same_table, sum_plan_metric, rows

LARGE, SMALL = "é" * 500, "x" * 999
# These synthetic pages and the URL containing a line break imitate WARC record framing.
WARC_LIKE_PAYLOAD = "WARC/1.1\r\nContent-Length: 1\r\n\r\n\0" * 100_000
EDGE_CASE_PAGES = [
    (0, "http://a.example/é\r\nWARC-Type: revisit", LARGE),
    (0, "http://a.example/é\r\nWARC-Type: revisit", LARGE),
    (9, None, LARGE),
    (3, "http://b.example/", LARGE),
    (4, "http://c.example/", SMALL),
    (5, "http://c.example/", SMALL),
    (6, "", None),
    (7, "http://d.example/", ""),
    (8, "http://e.example/", WARC_LIKE_PAYLOAD),
    (None, "http://f.example/", LARGE),
]


def test_full_table_matches_reference_sql(spark, medium_study):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_study}/pages.parquet").create_view("pages")
        expected = connection.sql(queries_sql.ARCHIVED_RECORDS_SQL).to_arrow_table()
    assert len(expected)
    assert_same_table(queries.warc_round_trip(spark, medium_study), expected)


def test_edge_case_pages_round_trip_through_revisit_records(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(warc, "FILE_BYTES", 500)
    archive = warc.WarcArchive(spark, str(tmp_path / "an archive"))
    archive.write(table(spark, PAGES_SCHEMA, EDGE_CASE_PAGES))

    records = rows(
        archive.read(), "page_id", "refers_to", "payload_bytes", "payload_digest"
    )
    assert [row[:2] for row in records if row[1] is not None] == [
        (0, 9),
        (0, 9),
        (3, 9),
    ]
    payloads = {page_id: (html or "").encode() for page_id, _, html in EDGE_CASE_PAGES}
    for page_id, _, size, digest in records:
        assert size == len(payloads[page_id])
        assert digest == hashlib.sha1(payloads[page_id]).hexdigest()
    expected_pages = [
        (page_id, url, html or "") for page_id, url, html in EDGE_CASE_PAGES
    ]
    assert sorted(map(repr, rows(archive.pages()))) == sorted(map(repr, expected_pages))

    files = (tmp_path / "an archive/records").iterdir()
    remaining = b"".join(gzip.decompress(file.read_bytes()) for file in files)
    record_types = []
    while remaining:
        header, _, remaining = remaining.partition(b"\r\n\r\n")
        record_types.append(re.match(rb"WARC/1.1\r\nWARC-Type: (\w+)", header)[1])
        remaining = remaining[
            int(re.search(rb"\nContent-Length: (\d+)", header)[1]) + 4 :
        ]
    assert sorted(record_types) == [b"response"] * 7 + [b"revisit"] * 3


def test_only_revisits_are_shuffled_when_many_pages_are_duplicates(spark, tmp_path):
    pages = [(n, "u", f"{n % 50 if n % 3 == 0 else -n} {LARGE}") for n in range(900)]
    table(spark, PAGES_SCHEMA, pages).write.parquet(f"{tmp_path}/pages.parquet")
    canonical_ids = {html: n for n, _, html in pages}
    expected = [
        (n, len(html.encode()), hashlib.sha1(html.encode()).hexdigest())
        + (
            ("response", None)
            if canonical_ids[html] == n
            else ("revisit", canonical_ids[html])
        )
        for n, _, html in pages
    ]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert rows(queries.warc_round_trip(spark, str(tmp_path))) == expected
        records = warc.plan_records(
            queries.read_corpus_table(spark, str(tmp_path), "pages"), 1000
        )
        n_joined = sum_plan_metric(records, "SortMergeJoin", "numOutputRows")
    assert n_joined == len(pages) - len(canonical_ids) == 250


def test_only_the_selected_records_are_read(spark, tmp_path):
    rng = random.Random(7)
    pages = [
        (n, f"http://{n % 2}.example/", rng.randbytes(300).hex()) for n in range(30)
    ]
    archive = warc.WarcArchive(spark, str(tmp_path))
    archive.write(table(spark, PAGES_SCHEMA, pages))
    # Zero out the unselected records so that reading them fails.
    for entry in archive.index().filter("page_id % 2 = 0").collect():
        with open(tmp_path / "records" / entry.file, "r+b") as file:
            file.seek(entry.offset)
            file.write(bytes(entry.length))

    assert (
        rows(archive.pages(archive.index().filter("url LIKE '%//1.%'"))) == pages[1::2]
    )
    with pytest.raises(PythonException):
        archive.read().collect()


def test_nearby_ranges_are_coalesced_into_bounded_reads():
    far_offset = 50 + warc.MAX_GAP_BYTES
    ranges = [
        (0, 10),
        (10, 10),
        (30, 10),
        (far_offset, warc.MAX_READ_BYTES),
        (far_offset + warc.MAX_READ_BYTES, 5),
    ]
    assert list(warc.coalesce_ranges(ranges)) == [ranges[:3], ranges[3:4], ranges[4:]]


def test_empty_table_round_trips(spark, tmp_path):
    archive = warc.WarcArchive(spark, str(tmp_path))
    archive.write(table(spark, PAGES_SCHEMA, []))
    assert rows(archive.read()) == []
