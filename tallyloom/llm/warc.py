"""Read and write WARC files (ISO 28500).

Files of the size this module writes go through Spark's own file I/O as one row each, so any storage that Spark supports
works. Larger files, such as gigabyte-sized crawler output, are streamed through a buffer of a few megabytes.
"""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import groupby
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyloom.llm.documents import null_to_empty
from tallyloom.operators.batches import Batches

ARCHIVE_BYTES = 32 << 20
MAX_WHOLE_FILE_BYTES = 64 << 20

_GZIP_WBITS = 31
_GZIP_MAGIC = b"\x1f\x8b\x08"
_RECORD_START_PATTERN = re.compile(re.escape(_GZIP_MAGIC) + rb"|WARC/1\.[01]\r\n")
_HEADER_PATTERN = re.compile(rb"WARC/1\.[01]\r\n((?:[^\r\n]+\r\n)+)\r\n")
_RECORD_END = b"\r\n\r\n"
_HEADER_END_PATTERN = re.compile(_RECORD_END)
_COMMITTED_FILE_PATTERN = r"(?<![^/])archive=([^/]*)/part-[^/]*\.txt$"
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_INFLATE_CHUNK_BYTES = 1 << 14
_SEARCH_CHUNK_BYTES = 1 << 16
_MAX_RECORD_START_BYTES = len(b"WARC/1.1\r\n")
_WINDOW_BYTES = 8 << 20
_BYTES_PER_OUTPUT_BATCH = 1 << 20
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "sha256": pa.string(),
        "is_readable": pa.bool_(),
        "record_id": pa.string(),
        "url": pa.string(),
        "page_id": pa.string(),
        "block": pa.binary(),
    }
)


class Span(NamedTuple):
    """A byte range of a file: either a record with lowercased header names, or unreadable bytes with no headers."""

    start: int
    stop: int
    headers: dict[str, str]
    block: bytes | None


class BufferedFileView:
    """A sliceable, bytes-like view of an open file. Buffers ``window_bytes`` at a time, or one slice if larger."""

    def __init__(self, file: pa.NativeFile, window_bytes: int = _WINDOW_BYTES):
        self._file = file
        self._size = file.size()
        self._window_bytes = window_bytes
        self._start, self._held = 0, memoryview(b"")

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, key: slice) -> memoryview:
        start, stop, _ = key.indices(self._size)
        if start < self._start or stop > self._start + len(self._held):
            n_bytes = max(stop - start, self._window_bytes)
            self._start, self._held = start, memoryview(
                self._file.read_at(n_bytes, start)
            )
        return self._held[start - self._start : stop - self._start]


Content = bytes | memoryview | BufferedFileView


def _build_gzip_record(page_id: str | None, url: str, html: bytes, date: str) -> bytes:
    digest = hashlib.sha256(html).hexdigest()
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((page_id, url, digest))).urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, _URI_SAFE_CHARS) or "about:blank",
        "WARC-Block-Digest": f"sha256:{digest}",
        "Page-ID": page_id and quote(page_id),
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": str(len(html)),
    }
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value
    )
    return zlib.compress(
        f"WARC/1.1\r\n{header_text}\r\n".encode() + html + _RECORD_END,
        wbits=_GZIP_WBITS,
    )


def pack_archives(
    pages: DataFrame, captured_at: datetime, archive_bytes: int = ARCHIVE_BYTES
) -> DataFrame:
    """Pack pages (page_id, url, html) into files of about ``archive_bytes``, returned as (archive, content) rows.

    Every row, including duplicates, becomes one record in its own gzip member. Null html is written as empty, a null
    or empty url as ``about:blank``, and a null id omits the Page-ID header. Other columns are ignored. No shuffle is
    required.
    """
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def iter_archive_contents(batches: Batches) -> Iterator[bytearray]:
        content = bytearray()
        for page in (page for batch in batches for page in zip(*batch.columns)):
            content += _build_gzip_record(*(value.as_py() for value in page), date)
            if len(content) >= archive_bytes:
                yield content
                content = bytearray()
        if content:
            yield content

    def pack_partition(batches: Batches) -> Batches:
        for index, content in enumerate(iter_archive_contents(batches)):
            name = f"{TaskContext.get().partitionId():05d}-{index:05d}.warc.gz"
            yield pa.record_batch(
                {"archive": [name], "content": pa.array([content], pa.binary())}
            )

    df = pages.select(
        F.col("page_id").cast("string"),
        null_to_empty("url"),
        null_to_empty("html").cast("binary"),
    )
    return df.toDF("page_id", "url", "html").mapInArrow(
        pack_partition, "archive string, content binary"
    )


def save_archives(archives: DataFrame, directory: str) -> None:
    """Write each gzipped archive as the only file in an ``archive=<name>`` partition. ``directory`` must not exist.

    Spark's text writer commits and names the files, so a failed or retried task leaves no partial file. That writer
    appends a line separator to every row. A gzip file almost always ends in a zero byte, so that byte is used as the
    separator; any other file is first extended with an empty gzip member, which readers skip.
    """
    content = F.col("content")
    empty_member = F.lit(zlib.compress(b"", wbits=_GZIP_WBITS)[:-1])
    ends_in_zero = F.substring(content, -1, 1) == F.lit(b"\0")
    without_last_byte = F.substring(content, 1, F.length(content) - 1)
    body = F.when(ends_in_zero, without_last_byte).otherwise(
        F.concat(content, empty_member)
    )
    archives.select("archive", body.cast("string")).write.partitionBy("archive").text(
        directory, "none", lineSep="\0"
    )

    name_counts = (
        load_archives(archives.sparkSession, directory).groupBy("archive").count()
    )
    if duplicate := name_counts.where(F.col("count") > 1).first():
        raise OSError(f"The archive {duplicate.archive} was given twice.")


def rename_archive_files(spark: SparkSession, directory: str) -> None:
    """Rename the part files from ``save_archives`` to their archive names, for tools that rely on file extensions.

    This library does not require it, and on an object store each rename copies the file.
    """
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    fs = hadoop_path(directory).getFileSystem(spark._jsc.hadoopConfiguration())
    for partition_dir in (
        entry.getPath()
        for entry in fs.listStatus(hadoop_path(directory))
        if entry.isDirectory()
    ):
        parts = fs.listStatus(partition_dir)
        name = unquote(partition_dir.getName().removeprefix("archive="))
        if len(parts) != 1 or not fs.rename(
            parts[0].getPath(), hadoop_path(f"{partition_dir.toString()}/{name}")
        ):
            raise OSError(f"The archive {name} was given twice or could not be named.")


def load_archives(
    spark: SparkSession, directory: str, max_whole_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Recursively load the ``.warc`` and ``.warc.gz`` files in a directory as (archive, content) rows.

    ``archive`` is the path relative to the directory, so it is unique. Files written by ``save_archives`` keep their
    original archive names. A file larger than ``max_whole_bytes`` is not loaded. It gets a null ``content`` and a
    ``stream_from`` URI, which must point to storage that Arrow can open: a shared file system, HDFS, S3 or GCS.
    """
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz,txt}"
    )
    root = spark._jvm.org.apache.hadoop.fs.Path(directory)
    prefix = (
        root.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(root)
        .toString()
        .rstrip("/")
    )
    path = F.substr("path", F.lit(len(prefix) + 2))
    files = reader.load(directory).where(
        ~path.endswith(".txt") | path.rlike(_COMMITTED_FILE_PATTERN)
    )
    saved_name = F.url_decode(
        F.replace(
            F.regexp_extract(path, _COMMITTED_FILE_PATTERN, 1), F.lit("+"), F.lit("%2B")
        )
    )
    name = F.concat(
        F.regexp_replace(
            path, f"{_COMMITTED_FILE_PATTERN}|(?<![^/])archive=[^/]*/", ""
        ),
        saved_name,
    ).alias("archive")
    small_files = files.where(F.col("length") <= max_whole_bytes).select(
        name, "content"
    )
    large_files = files.where(F.col("length") > max_whole_bytes).select(
        name, "_metadata.file_path"
    )
    return small_files.unionByName(
        large_files.toDF("archive", "stream_from"), allowMissingColumns=True
    )


@contextmanager
def _open_content(content: pa.Scalar, stream_from: pa.Scalar) -> Iterator[Content]:
    if content.is_valid:
        yield memoryview(content.as_buffer()).cast("B")
    else:
        fs, path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", stream_from.as_py()))
        with fs.open_input_file(path) as file:
            yield BufferedFileView(file)


def _matches_digest(block: bytes, digest_header: str) -> bool:
    """Check a block against its hex or base32 digest. A missing digest or unknown algorithm counts as a match."""
    algorithm, _, expected = digest_header.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, block).digest()
    return expected == digest.hex() or expected.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")


def _find_pattern(
    pattern: re.Pattern, data: Content, start: int
) -> tuple[int, int] | None:
    """Return the start and end offsets of the next match, which must be no longer than a record's version line."""
    for position in range(start, len(data), _SEARCH_CHUNK_BYTES):
        if match := pattern.search(
            data[position : position + _SEARCH_CHUNK_BYTES + _MAX_RECORD_START_BYTES]
        ):
            return position + match.start(), position + match.end()
    return None


def _parse_plain_record(data: Content, start: int) -> Span | None:
    blank_line = _find_pattern(_HEADER_END_PATTERN, data, start)
    if not (
        header_match := blank_line
        and _HEADER_PATTERN.match(data[start : blank_line[1]])
    ):
        return None
    lines = (
        line.partition(":")
        for line in header_match[1].decode(errors="replace").split("\r\n")[:-1]
    )
    headers = {name.lower(): value.strip() for name, _, value in lines}
    if (
        not re.fullmatch("[0-9]{1,18}", headers.get("content-length", ""))
        or "warc-record-id" not in headers
    ):
        return None
    end = start + header_match.end() + int(headers["content-length"])
    if data[end : end + len(_RECORD_END)] != _RECORD_END:
        return None
    block = bytes(data[start + header_match.end() : end])
    is_valid = _matches_digest(block, headers.get("warc-block-digest", ""))
    return Span(start, end + len(_RECORD_END), headers, block) if is_valid else None


def _parse_gzip_member(data: Content, start: int) -> list[Span]:
    """Return a gzip member's records, each with the member's full byte range, or none if any part is corrupt."""
    decompressor, decompressed, stop = (
        zlib.decompressobj(_GZIP_WBITS),
        bytearray(),
        start,
    )
    try:
        while not decompressor.eof and stop < len(data):
            decompressed += decompressor.decompress(
                data[stop : stop + _INFLATE_CHUNK_BYTES]
            )
            stop = min(stop + _INFLATE_CHUNK_BYTES, len(data))
    except zlib.error:
        return []
    records, position = [], 0
    while record := _parse_plain_record(memoryview(decompressed), position):
        records.append(record)
        position = record.stop
    if not decompressor.eof or position < len(decompressed):
        return []
    return [
        Span(start, stop - len(decompressor.unused_data), *span[2:])
        for span in records or [Span(0, 0, {}, b"")]
    ]


def scan(content: Content) -> Iterator[Span]:
    """Yield the records and unreadable ranges of a plain or gzipped file, resuming at the next valid record.

    Each gzip member is decompressed in full and usually holds one record. Records in the same member share its byte
    range and are all unreadable if any part of it is corrupt.
    """
    read_up_to = position = 0
    while match := _find_pattern(_RECORD_START_PATTERN, content, position):
        start, position = match
        is_gzipped = content[start:position] == _GZIP_MAGIC
        for record in filter(
            None,
            (
                _parse_gzip_member(content, start)
                if is_gzipped
                else [_parse_plain_record(content, start)]
            ),
        ):
            if record.start > read_up_to:
                yield Span(read_up_to, record.start, {}, None)
            if record.headers:
                yield record
            read_up_to = position = record.stop
    if read_up_to < len(content):
        yield Span(read_up_to, len(content), {}, None)


def _sha256(content: Content, start: int, stop: int) -> str:
    digest = hashlib.sha256()
    for position in range(start, stop, _WINDOW_BYTES):
        digest.update(content[position : min(position + _WINDOW_BYTES, stop)])
    return digest.hexdigest()


def _iter_file_spans(batches: Batches) -> Iterator[tuple[str, str, Span]]:
    """Yield (archive name, SHA-256 of the span's stored bytes, span) for every span of every file."""
    for name, *source in (
        archive for batch in batches for archive in zip(*batch.columns)
    ):
        with _open_content(*source) as content:
            for byte_range, spans in groupby(
                scan(content), lambda span: (span.start, span.stop)
            ):
                sha256 = _sha256(content, *byte_range)
                yield from ((name.as_py(), sha256, span) for span in spans)


def read_records(archives: DataFrame, with_blocks: bool = True) -> DataFrame:
    """Parse archives into one row per record and one row per unreadable byte range.

    Every row has archive, offset, length, sha256 (of the stored bytes) and is_readable. Records also have record_id,
    url, page_id and, if ``with_blocks`` is set, the content ``block``. A file produces no rows if it is empty or has
    neither ``content`` nor a ``stream_from`` URI. In-memory and streamed reads return the same rows.
    """

    def read_partition(batches: Batches) -> Batches:
        rows, batch_bytes = [], 0
        for name, sha256, (start, stop, headers, block) in _iter_file_spans(batches):
            fields = map(headers.get, ("warc-record-id", "warc-target-uri", "page-id"))
            rows.append(
                (
                    name,
                    start,
                    stop - start,
                    sha256,
                    block is not None,
                    *fields,
                    block if with_blocks else None,
                )
            )
            batch_bytes += max(stop - start, len(block or b""))
            if batch_bytes > _BYTES_PER_OUTPUT_BATCH:
                yield pa.RecordBatch.from_struct_array(
                    pa.array(rows, pa.struct(_RECORD_SCHEMA))
                )
                rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(_RECORD_SCHEMA))
        )

    uri = F.col("stream_from") if "stream_from" in archives.columns else F.lit(None)
    files = archives.select(
        "archive", "content", uri.cast("string").alias("stream_from")
    )
    files = files.dropna("all", subset=["content", "stream_from"])
    records = files.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))
    records = records.withColumn("page_id", F.col("page_id").try_cast("bigint"))
    return records if with_blocks else records.drop("block")
