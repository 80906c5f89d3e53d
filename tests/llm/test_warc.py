"""WARC archives: round trips with revisits, filters, other writers' files, odd rows."""

from __future__ import annotations

import gzip
import hashlib
import os

import pytest

from weekcast.llm import results, warc


@pytest.fixture(scope="module")
def archived(spark, tmp_path_factory):
    """Pages made up for the test: repeats, a short repeat, null and empty bodies, a long one, a null url."""
    folder = str(tmp_path_factory.mktemp("pages"))
    long = "é" * 3_000_000
    rows = [(9, "http://a/1", "x" * 100, 1), (3, "http://a/2", "x" * 100, 1), (5, None, "x" * 100, 1),
            (1, "http://a/3", "short", 1), (2, "http://a/4", "short", 1), (4, "http://a/\r\n5", None, 1),
            (6, "http://a/6", "", 1), (7, "http://a/7", long, 1), (8, "http://a/8", long, 1)]
    (spark.createDataFrame(rows, "page_id long, url string, html string, payload_digest int")
     .write.parquet(f"{folder}/pages.parquet"))
    return {r[0]: r[2] for r in rows}, results.page_archive(spark, folder).collect()


def test_report_matches_pages(archived):
    bodies, rows = archived
    assert sorted(r.page_id for r in rows) == sorted(bodies)
    for r in rows:
        body = (bodies[r.page_id] or "").encode()
        same = min(p for p, b in bodies.items() if (b or "").encode() == body) if len(body) >= 100 else r.page_id
        assert (r.payload_bytes, r.payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
        assert (r.record_type, r.refers_to) == (("response", None) if same == r.page_id else ("revisit", same))


def _write(spark, folder, rows):
    frame = spark.createDataFrame(rows, warc.SCHEMA)
    frame.write.format("warc").mode("append").save(folder)


def test_filters_and_skipped_payloads(spark, scratch_dir):
    warc.register(spark)
    rows = [("response", f"urn:{i}", None, "http://a", None, None, None, bytearray(b"ab" * i * 1000)) for i in range(20)]
    rows += [("revisit", "urn:r", "urn:3", "http://a", None, None, 6000, None)]
    _write(spark, scratch_dir, rows)
    read = spark.read.format("warc").load(scratch_dir)
    assert read.count() == 21
    assert [r.record_id for r in read.where("record_type = 'revisit'").collect()] == ["urn:r"]
    assert {r.payload_bytes for r in read.where("record_id in ('urn:3', 'urn:4')").collect()} == {6000, 8000}
    names = spark.read.schema("record_id string, payload_bytes long").format("warc").load(scratch_dir)
    assert {r.record_id: r.payload_bytes for r in names.collect()} == {f"urn:{i}": 2000 * i for i in range(20)} | {
        "urn:r": 6000}


def test_reads_plain_and_foreign_gzip_files(spark, scratch_dir):
    warc.register(spark)

    def record(size):
        return warc.format_record({"record_type": "response", "record_id": f"urn:{size}", "payload": b"q" * size,
                                   "payload_bytes": None}, "2020")

    info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    with open(os.path.join(scratch_dir, "a.warc"), "wb") as file:
        file.write(info + record(1) + record(70_000))
    with open(os.path.join(scratch_dir, "b.warc.gz"), "wb") as file:
        file.write(gzip.compress(info) + gzip.compress(record(2)) + gzip.compress(record(2_000_000)))
    rows = spark.read.format("warc").load(scratch_dir).collect()
    assert sorted(len(r.payload) for r in rows) == [1, 2, 5, 5, 70_000, 2_000_000]
    assert spark.read.format("warc").load(scratch_dir).where("record_id = 'urn:2'").count() == 1


def test_reads_lower_case_names_and_bodies_without_a_length(spark, scratch_dir):
    warc.register(spark)
    block = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n" + b"q" * 500
    head = f"WARC/1.0\r\nwarc-type: response\r\nwarc-record-id: <urn:a>\r\ncontent-type: application/http\r\ncontent-length: {len(block)}"
    record = head.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    with open(os.path.join(scratch_dir, "a.warc"), "wb") as file:
        file.write(record * 2)
    with open(os.path.join(scratch_dir, "b.warc.gz"), "wb") as file:
        file.write(gzip.compress(record))
    for schema in (warc.SCHEMA, "record_id string, payload_bytes long"):
        rows = spark.read.schema(schema).format("warc").load(scratch_dir).where("record_id = 'urn:a'").collect()
        assert [r.payload_bytes for r in rows] == [500] * 3
    assert b"WARC-Record-ID: <urn:b>" in warc.format_record({"record_type": "response", "record_id": "urn:b",
                                                             "payload": b"", "payload_bytes": None}, "2020")


def test_rows_that_share_an_id_keep_their_own_payloads(spark):
    rows = [(1, b"x" * 100), (2, b"x" * 100), (2, b"y" * 100), (2, b"x" * 100)]
    marked = warc.with_revisits(spark.createDataFrame(rows, "page_id long, payload binary"), "page_id").collect()
    assert sorted((r.page_id, bytes(r.payload[:1]), r.record_type, r.first) for r in marked if r.first is None) == [
        (1, b"x", "response", None), (2, b"y", "response", None)]
    assert [r.first for r in marked if r.record_type == "revisit"] == [1, 1]


def test_empty_table(spark, scratch_dir):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{scratch_dir}/pages.parquet")
    assert results.page_archive(spark, scratch_dir).count() == 0
