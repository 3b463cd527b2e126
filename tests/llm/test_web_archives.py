"""Archive parsing matches the standard library and reports corrupt data without failing the job."""

import base64
import gzip
import hashlib
import io
import json
import zipfile
from pathlib import Path

import pyarrow as pa
import pytest

from phasorlake.llm import queries, warc, web_archives, zip_directory
from tests.llm.corpus import generate_text, table, very_long_texts
from tests.support import assert_same_rows, collect_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def make_response_record(url, body, http_headers=""):
    """Build a synthetic WARC response record without using the code under test."""
    block = f"HTTP/1.1 200 OK\r\n{http_headers}\r\n{body}".encode()
    warc_header = (
        f"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI:\r\n {url}\r\n"
        f"Content-Type: application/http\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block + b"\r\n\r\n"


def build_index_lines(filename, records):
    offset, lines = 0, []
    for record in records:
        location = {
            "filename": filename,
            "offset": str(offset),
            "length": str(len(record)),
        }
        lines.append(f"key 20240101000000 {json.dumps(location)}\n".encode())
        offset += len(record)
    return lines


def test_query_matches_equivalent_sql(spark, corpus_dir, corpus_duck):
    result = queries.archived_pages(spark, corpus_dir)
    expected = corpus_duck.sql(
        queries.equivalent_sql("archived_pages")
    ).to_arrow_table()
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)


def test_records_match_python_reference(spark, corpus_dir):
    pages = queries.read_table(spark, corpus_dir, "pages").select("page_id", "html")
    first_id_by_payload, expected = {}, []
    for page_id, html in sorted(collect_rows(pages)):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        first_id = first_id_by_payload.setdefault(payload, page_id)
        dedup_fields = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append((page_id, len(payload), digest, *dedup_fields, None))
    assert_same_rows(queries.archived_pages(spark, corpus_dir), expected)


@pytest.mark.parametrize("limit", [zipfile.ZIP64_LIMIT, 10])
def test_reads_central_directory_with_and_without_zip64(monkeypatch, limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    contents = {"empty": b"", "ü/plain": b"x" * 99, "deflated": bytes(3 << 20)}
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.comment = b"a comment that quotes PK\x05\x06" + bytes(30)
        for name, content in contents.items():
            archive.writestr(name, content, zipfile.ZIP_DEFLATED * (name == "deflated"))
    assert (b"PK\x06\x06" in buffer.getvalue()) == (limit == 10)
    file = pa.BufferReader(buffer.getvalue())
    members = zip_directory.read_members(file)
    assert {
        m.name: b"".join(zip_directory.member_chunks(file, m)) for m in members
    } == contents
    for truncated in (
        b"",
        b"PK\x05\x06",
        buffer.getvalue()[:-70],
        buffer.getvalue()[500:],
    ):
        with pytest.raises(ValueError):
            zip_directory.read_members(pa.BufferReader(truncated))


def test_reads_third_party_archives_and_reports_corruption(spark, tmp_path):
    chunked = make_response_record(
        "a:2", "3\r\ntwo\r\n1;x\r\n!\r\n0\r\n\r\n", "Transfer-Encoding: chunked\r\n"
    )
    # Deliberately include one record with a mismatched digest and one corrupt record.
    bad_digest_header = b"\r\nWARC-Payload-Digest: sha1:" + b"A" * 32 + b"\r\n"
    bad_digest_record = make_response_record("a:3", "three").replace(
        b"\r\n", bad_digest_header, 1
    )
    indexed = [
        *map(
            gzip.compress,
            [make_response_record("a:1", "one"), chunked, bad_digest_record],
        ),
        b"\x1f\x8b\0" * 9,
    ]
    lines = [
        *build_index_lines("a.warc.gz", indexed),
        b"nonsense\n",
        *build_index_lines("absent.warc", [b"x"]),
    ]
    archive_dir = tmp_path / "my archives"
    archive_dir.mkdir()
    with zipfile.ZipFile(archive_dir / "foreign.wacz", "w") as archive:
        archive.writestr("archive/a.warc.gz", b"".join(indexed))
        index = b"".join(map(gzip.compress, lines))
        archive.writestr("indexes/i.cdx.gz", index, zipfile.ZIP_DEFLATED)
        archive.writestr(
            "archive/b.warc",
            make_response_record("b:1", "") + make_response_record("b:2", "x\r\n\r\ny"),
        )
        archive.writestr(
            "archive/c.warc.gz",
            gzip.compress(make_response_record("c:1", generate_text(1, 60_000))) * 2,
        )
        archive.writestr(
            "archive/d.warc", make_response_record("d:1", "z"), zipfile.ZIP_DEFLATED
        )
    (archive_dir / "broken.zip").write_bytes(b"no archive")

    records = web_archives.read_records(
        web_archives.list_archives(spark, str(archive_dir))
    ).collect()
    assert sorted(
        (row.url, row.payload.decode()) for row in records if not row.problem
    ) == [
        *[("a:1", "one"), ("a:2", "two!"), ("b:1", ""), ("b:2", "x\r\n\r\ny")],
        *[("c:1", generate_text(1, 60_000))] * 2,
    ]
    assert len({row.problem for row in records} - {None}) == len(records) - 6 == 6


def test_written_archives_are_interoperable_and_splittable(spark, tmp_path):
    rows = [
        (n, f"http://example.org/{n}", generate_text(n, 30)) for n in range(100, 300)
    ]
    rows += [(2, None, "copy"), *[(1, "a b\r\nc", "copy")] * 2, (None, "u", "copy")]
    rows += [(3, "u", None), (4, "u", "")]
    archives = web_archives.write_archives(
        table(spark, rows, PAGES_SCHEMA),
        str(tmp_path),
        min_revisit_bytes=1,
        archive_bytes=30_000,
    )
    assert archives.count() > 2
    for path, record_count in collect_rows(archives):
        with zipfile.ZipFile(Path(path.removeprefix("file:"))) as archive:
            assert archive.testzip() is None
            data = archive.read("archive/data.warc.gz")
            assert gzip.decompress(data).count(b"WARC/1.1\r\n") == record_count
            _, offset, length = warc.parse_index_line(
                archive.open("indexes/index.cdxj").readline()
            )
            assert gzip.decompress(data[offset : offset + length]).startswith(
                b"WARC/1.1"
            )

    records = web_archives.read_records(archives.union(archives), task_bytes=5000)
    assert len(set(collect_rows(records.selectExpr("spark_partition_id()")))) > 15
    resolved = web_archives.with_originals(records, ["url"]).selectExpr(
        "bigint(page_id)", "url", "string(payload)", "original.url AS original_url"
    )
    encoded_url = "a%20b%0D%0Ac"
    expected = [(*row, None) for row in rows[:200]] + [
        (1, encoded_url, "copy", None)
    ] * 2
    expected += [(2, "about:blank", None, encoded_url), (None, "u", None, encoded_url)]
    assert_same_rows(resolved, [*expected, (3, "u", "", None), (4, "u", "", None)])


def test_very_long_pages_round_trip_without_truncation(spark, tmp_path):
    pages = table(
        spark,
        [(n, "u", html) for n, html in enumerate(very_long_texts())],
        PAGES_SCHEMA,
    )
    records = web_archives.read_records(
        web_archives.write_archives(pages, str(tmp_path))
    )
    assert {row[0].decode() for row in collect_rows(records.select("payload"))} == {
        *very_long_texts()
    }


def test_empty_table(spark, tmp_path):
    archives = web_archives.write_archives(
        table(spark, [], PAGES_SCHEMA), str(tmp_path)
    )
    assert collect_rows(web_archives.read_records(archives)) == []
