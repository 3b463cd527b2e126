"""Read ZIP-packaged web archives (WACZ) in place and write them in parallel.

A WACZ package stores its WARC files without ZIP compression, alongside an index of their records,
so each record is a byte range of the ZIP file. The reader lists these ranges first and then
partitions them evenly, regardless of archive size. No files are extracted and no payloads are
shuffled.
"""

import hashlib
import json
import string
import uuid
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2, struct, unhex, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from phasorlake.llm import warc, zip_directory
from phasorlake.llm.joins import join_lookup, null_safe_join, make_temp_column_name
from phasorlake.llm.texts import utf8
from phasorlake.sources.files import Folder, arrow_location
from phasorlake.sources.scratch import materialize

RANGES_SCHEMA = (
    "archive string, member string, offset long, length long, problem string"
)
RECORDS_SCHEMA = (
    f"{RANGES_SCHEMA}, record_id string, record_type string, url string, date string, page_id string, "
    "refers_to string, payload binary, payload_digest string"
)

_WARC_NAME = "data.warc.gz"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
# Cap the records per archive, because the writer buffers the archive's index in memory.
_ARCHIVE_RECORDS = 200_000
_BATCH_ROWS, _BATCH_BYTES = 1024, 8 << 20


def _map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply a generator to each partition's rows, using small batches to limit memory use."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            b.slice(i, _BATCH_ROWS)
            for b in batches
            for i in range(0, len(b), _BATCH_ROWS)
        )
        buffer, payload_bytes = [], 0
        for result in func(chain.from_iterable(batch.to_pylist() for batch in slices)):
            buffer.append(result)
            payload_bytes += len(result.get("payload") or b"")
            if len(buffer) >= _BATCH_ROWS or payload_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, payload_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(map_partition, schema)


def _record_id(page_id: str | None, content_hash: bytes) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {content_hash.hex()}').urn}>"


def _target_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else "about:blank"


def _pack_page_record(page: dict, date: str, level: int) -> bytes:
    payload = page["payload"]
    is_revisit = page["original_id"] is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["id"], page["content"]),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Page-ID": None if page["id"] is None else quote(str(page["id"])),
        "WARC-Payload-Digest": f"sha1:{warc.sha1_base32(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(page["original_id"], page["content"]),
            "WARC-Refers-To-Target-URI": _target_uri(page["original_url"]),
            "WARC-Refers-To-Date": date,
        }
    block = _HTTP_HEAD % len(payload) + (b"" if is_revisit else payload)
    return warc.pack_record(headers, block, level)


def _add_member(zip_file: zipfile.ZipFile, path: str, chunks: Iterable[bytes]) -> dict:
    """Write a ZIP member and return its resource entry for the package manifest."""
    digest, size = hashlib.sha256(), 0
    with zip_file.open(path, "w", force_zip64=True) as member:
        for chunk in chunks:
            digest.update(chunk)
            size += member.write(chunk)
    name = path.rpartition("/")[2]
    return {
        "name": name,
        "path": path,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": size,
    }


def _write_archive(
    pages: Iterator[dict], path: str, date: str, max_bytes: int, level: int
) -> int:
    """Write pages until the archive is full or the input is exhausted; return the record count."""
    index_lines = []

    def generate_records() -> Iterator[bytes]:
        offset = 0
        for page in pages:
            yield (record := _pack_page_record(page, date, level))
            url = _target_uri(page["url"])
            index_lines.append(
                warc.format_index_line(url, date, _WARC_NAME, offset, len(record))
            )
            offset += len(record)
            if offset >= max_bytes or len(index_lines) >= _ARCHIVE_RECORDS:
                return

    filesystem, location = arrow_location(path)
    with (
        filesystem.open_output_stream(
            location, buffer_size=zip_directory.CHUNK_BYTES
        ) as stream,
        zipfile.ZipFile(stream, "w") as zip_file,
    ):
        resources = [_add_member(zip_file, f"archive/{_WARC_NAME}", generate_records())]
        resources.append(
            _add_member(zip_file, "indexes/index.cdxj", sorted(index_lines))
        )
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        _add_member(zip_file, "datapackage.json", [json.dumps(manifest).encode()])
    return len(index_lines)


def _write_archives(pages: Iterator[dict], folder: str, **options) -> Iterator[dict]:
    for first in pages:
        path = f"{folder}/{uuid.uuid4().hex}.wacz"
        yield {
            "archive": path,
            "records": _write_archive(chain([first], pages), path, **options),
        }


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = 1 << 30,
    gzip_level: int = 3,
) -> DataFrame:
    """Write one record per page and return each ``archive`` path with its ``records`` count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    ID becomes a response record and the others become revisit records that reference it. Null HTML
    is written as an empty payload, and a null or empty URL as ``about:blank``. A page with a null
    ID is never referenced. Duplicate rows produce duplicate records.

    The result is also saved in ``folder`` as ``archives.parquet``, which must not already exist.
    It lists only files from successful tasks, so use it instead of a directory listing.
    """
    output_dir = Folder(pages.sparkSession, folder)
    df = pages.select(
        col(id_col).alias("id"),
        col(url_col).alias("url"),
        utf8(html_col).alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))
    candidates = materialize(
        df.where(F.length("payload") >= min_revisit_bytes).drop("payload")
    )
    min_id_page = F.min(when(col("id").isNotNull(), struct("id", "url")))
    originals = candidates.groupBy("content").agg(
        min_id_page["id"].alias("original_id"),
        min_id_page["url"].alias("original_url"),
        count("*").alias("n"),
    )
    revisits = join_lookup(
        candidates, originals.where("n > 1").drop("n"), ["content"], "id"
    )
    revisits = revisits.where("original_id IS NOT NULL AND NOT id <=> original_id")
    df = null_safe_join(
        df, materialize(revisits.drop("url").distinct()), ["id", "content"], "left"
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_archives,
        folder=output_dir.path,
        date=date,
        max_bytes=archive_bytes,
        level=gzip_level,
    )
    output_dir.create()
    manifest = _map_rows(df, write_partition, "archive string, records long")
    manifest.write.parquet(f"{output_dir.path}/archives.parquet")
    return pages.sparkSession.read.schema(manifest.schema).parquet(
        f"{output_dir.path}/archives.parquet"
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``archive`` paths of all ``.wacz`` and ``.zip`` files under a folder."""
    files = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.{wacz,zip}", recursiveFileLookup=True
    )
    return files.select(col("path").alias("archive"))


def _gunzip_chunks(chunks: Iterable[bytes]) -> Iterator[bytes]:
    decompressor = zlib.decompressobj(warc.GZIP_WBITS)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk, zip_directory.CHUNK_BYTES)
            chunk = decompressor.unconsumed_tail
            if decompressor.eof:
                chunk = decompressor.unused_data
                decompressor = zlib.decompressobj(warc.GZIP_WBITS)


def _read_index_lines(
    file: pa.NativeFile, index: zip_directory.Member
) -> Iterator[bytes]:
    chunks = zip_directory.member_chunks(file, index)
    partial_line = b""
    for chunk in chain(
        _gunzip_chunks(chunks) if index.name.endswith(".gz") else chunks, [b"\n"]
    ):
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from (
            line for line in lines if line.strip() and not line.startswith(b"!")
        )


def _find_record_ranges(file: pa.NativeFile) -> Iterator[dict]:
    members = zip_directory.read_members(file)
    data_offsets = {}
    for member in members:
        if not member.name.endswith((".warc", ".warc.gz")):
            continue
        if member.method == zip_directory.STORED:
            data_offsets[member] = zip_directory.data_offset(file, member)
        else:
            yield {
                "member": member.name,
                "problem": "the WARC file is compressed by the ZIP file",
            }
    members_by_name = {
        member.name.rpartition("/")[2]: member for member in data_offsets
    }
    unindexed = dict(data_offsets)
    indexes = (member for member in members if member.name.endswith(_INDEX_SUFFIXES))
    for line in chain.from_iterable(
        _read_index_lines(file, index) for index in indexes
    ):
        try:
            filename, offset, length = warc.parse_index_line(line)
            member = members_by_name.get(filename.rpartition("/")[2])
            if not (member and 0 <= offset < offset + length <= member.size):
                raise ValueError(f"the index points outside {filename}")
        except ValueError as error:
            yield {"problem": str(error)}
        else:
            unindexed.pop(member, None)
            yield {
                "member": member.name,
                "offset": data_offsets[member] + offset,
                "length": length,
            }
    for member, start in unindexed.items():
        for offset, length in warc.scan_records(file, start, start + member.size):
            yield {"member": member.name, "offset": offset, "length": length}


def _open(path: str) -> pa.NativeFile:
    filesystem, location = arrow_location(path)
    return filesystem.open_input_file(location)


def _list_ranges(archives: Iterator[dict]) -> Iterator[dict]:
    for archive in archives:
        with _open(archive["archive"]) as file:
            try:
                yield from (
                    archive | record_range for record_range in _find_record_ranges(file)
                )
            except (ValueError, zlib.error) as error:
                yield archive | {"problem": str(error)}


def record_ranges(archives: DataFrame) -> DataFrame:
    """Return each record's byte range in its ``archive``, using the ZIP directory and indexes.

    Unindexed WARC files are scanned instead. Anything that cannot be located produces a row with
    an error message in ``problem`` and a null range.
    """
    paths = archives.select("archive").where("archive IS NOT NULL")
    num_partitions = archives.sparkSession.sparkContext.defaultParallelism
    return _map_rows(
        paths.repartition(num_partitions, "archive").distinct(),
        _list_ranges,
        RANGES_SCHEMA,
    )


def _parse_record(data: bytes) -> dict:
    headers, payload = warc.unpack_record(data)
    is_revisit = headers.get("warc-type") == "revisit"
    algorithm, _, expected = (
        headers.get("warc-payload-digest", "").upper().partition(":")
    )
    expected = expected if algorithm == "SHA1" and len(expected) == 32 else None
    digest = expected if is_revisit else warc.sha1_base32(payload)
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "page_id": (
            unquote(headers["warc-page-id"]) if "warc-page-id" in headers else None
        ),
        "refers_to": headers.get("warc-refers-to"),
        "payload": None if is_revisit else payload,
        "payload_digest": digest,
        "problem": (
            None
            if expected in (None, digest)
            else "the payload doesn't match its digest"
        ),
    }


def _read_ranges(ranges: Iterator[dict]) -> Iterator[dict]:
    for path, archive_ranges in groupby(ranges, itemgetter("archive")):
        with _open(path) as file:
            # Ranges are sorted by offset, so one buffered read serves many small records.
            buffer, start = b"", 0
            for row in archive_ranges:
                if row["problem"]:
                    yield row
                    continue
                offset, length = row["offset"], row["length"]
                if not start <= offset <= start + len(buffer) - length:
                    read_size = max(length, zip_directory.CHUNK_BYTES)
                    buffer, start = (
                        file.read_at(min(read_size, file.size() - offset), offset),
                        offset,
                    )
                try:
                    yield row | _parse_record(
                        buffer[offset - start : offset - start + length]
                    )
                except (ValueError, zlib.error) as error:
                    yield row | {"problem": str(error)}


def read_records(archives: DataFrame, task_bytes: int = 64 << 20) -> DataFrame:
    """Read all records from the listed archives into a DataFrame with ``RECORDS_SCHEMA``.

    ``payload`` is the body without HTTP headers, and ``payload_digest`` is computed from it.
    Revisit records have a null payload and take the digest from their header. Corrupt data is
    reported in ``problem`` instead of failing the job or dropping rows. Duplicate archive paths
    are read only once.
    """
    ranges = materialize(record_ranges(archives))
    total_bytes = ranges.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        total_bytes // task_bytes + 1,
        archives.sparkSession.sparkContext.defaultParallelism,
    )
    sort_cols = "archive", "offset"
    partitioned = ranges.repartitionByRange(
        num_partitions, *sort_cols
    ).sortWithinPartitions(*sort_cols)
    return _map_rows(partitioned, _read_ranges, RECORDS_SCHEMA)


def with_originals(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an ``original`` struct with the given columns of the record each revisit references.

    The struct is null for other record types and when the referenced record is not in ``records``.
    The input is scanned more than once, so select the required columns and materialize it first.
    """
    join_key = make_temp_column_name("referred")
    keyed = records.withColumn(
        join_key, when(col("record_type") == "revisit", col("refers_to"))
    )
    originals = (
        records.select(
            col("record_id").alias(join_key), struct(*columns).alias("original")
        )
        .join(keyed.select(join_key).distinct(), join_key, "left_semi")
        .dropDuplicates([join_key])
    )
    return join_lookup(keyed, originals, [join_key], "record_id").drop(join_key)
