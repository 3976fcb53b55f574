"""Write and read web archives in the WARC 1.1 format, with each record compressed as a separate gzip member."""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8, substring_index
from pyspark.sql.pandas.types import from_arrow_schema

from gridlume.runtime import materialized, pickle_module_by_value
from gridlume.sources.filesystem import children, get_qualified_uri

pickle_module_by_value(__name__)

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES, _WRITE_BYTES = 2**14, 2**20
_RECORDS_PER_BATCH = 512

_FILE_SUMMARY_SCHEMA = "file string, n_pages long, n_bytes long"
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "sha256": pa.binary(),
        "intact": pa.bool_(),
        "record_type": pa.string(),
        "url": pa.string(),
        "payload": pa.binary(),
    }
)


def _encode_record(
    record_type: str,
    record_key: str,
    fields: dict[str, str],
    block: bytes,
    compression_level: int,
) -> bytes:
    digest = base64.b32encode(hashlib.sha256(block).digest()).decode()
    header = {
        "WARC-Type": record_type,
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_key} {digest}')}>",
        **fields,
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in header.items())]
    )
    return zlib.compress(
        header_text.encode() + _BLANK_LINE + block + _BLANK_LINE,
        compression_level,
        _GZIP_WBITS,
    )


def _build_response(
    url: str | None, html: bytes | None
) -> tuple[dict[str, str], bytes]:
    body, status = (b"", "204 No Content") if html is None else (html, "200 OK")
    http_header = f"HTTP/1.1 {status}\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(body)}"
    target_uri = re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
    )
    fields = {
        "WARC-Target-URI": target_uri,
        "Content-Type": "application/http; msgtype=response",
    }
    return fields, http_header.encode() + _BLANK_LINE + body


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    file_bytes: int = 16 * 2**20,
    compression_level: int = 1,
) -> DataFrame:
    """Write each page as a WARC response record under ``folder``, without a shuffle. The folder must be empty or new.

    Returns one row per ``file`` with its ``n_pages`` and ``n_bytes``. Each file starts with a ``warcinfo`` record and
    rolls over once it reaches ``file_bytes``; records are never split, regardless of size. A null ``html`` is written
    as an empty response with status 204, and a null or empty ``url`` as ``about:blank``. Spaces and control characters
    in URLs are percent-encoded. Duplicate rows are preserved, other columns are ignored, and empty input produces an
    empty folder.

    Tasks write to hidden temporary files. Only files from the task attempts that Spark accepted are renamed to their
    final names, so losing an executor cannot duplicate or drop a page.
    """
    spark = pages.sparkSession
    if children(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    folder_uri = get_qualified_uri(spark, folder)
    date_field = {
        "WARC-Date": captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    }

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(folder_uri)
        rows = chain.from_iterable(
            zip(batch["url"], batch["html"]) for batch in batches
        )
        for file_no, first_row in enumerate(rows):
            name = f"pages-{TaskContext.get().partitionId():05d}-{file_no:04d}.warc.gz"
            temp_name = f"_{uuid.uuid4().hex}"
            with fs.open_output_stream(
                f"{path}/{temp_name}", buffer_size=_WRITE_BYTES
            ) as sink:
                info_fields = {
                    **date_field,
                    "WARC-Filename": name,
                    "Content-Type": "application/warc-fields",
                }
                n_bytes = sink.write(
                    _encode_record(
                        "warcinfo",
                        f"{info_fields}",
                        info_fields,
                        b"format: WARC File Format 1.1\r\n",
                        compression_level,
                    )
                )
                for n_pages, (url, html) in enumerate(chain([first_row], rows), 1):
                    fields, block = _build_response(url.as_py(), html.as_py())
                    n_bytes += sink.write(
                        _encode_record(
                            "response",
                            f"{info_fields} {n_pages}",
                            date_field | fields,
                            block,
                            compression_level,
                        )
                    )
                    if n_bytes >= file_bytes:
                        break
            yield pa.record_batch(
                {
                    "file": [name],
                    "n_pages": [n_pages],
                    "n_bytes": [n_bytes],
                    "hidden": [temp_name],
                }
            )

    def commit_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(folder_uri)
        for batch in batches:
            for temp_name, name in zip(
                batch["hidden"].to_pylist(), batch["file"].to_pylist()
            ):
                if fs.get_file_info(f"{path}/{name}").type == FileType.NotFound:
                    fs.move(f"{path}/{temp_name}", f"{path}/{name}")
            yield batch.drop_columns("hidden")

    FileSystem.create_dir(*FileSystem.from_uri(folder_uri))
    contents = pages.select(
        make_valid_utf8("url").alias("url"), col("html").cast("binary").alias("html")
    )
    staged_files = materialized(
        contents.mapInArrow(write_partition, f"{_FILE_SUMMARY_SCHEMA}, hidden string")
    )
    return materialized(staged_files.mapInArrow(commit_files, _FILE_SUMMARY_SCHEMA))


def _decompress_member(data: memoryview, start: int) -> tuple[bytes, int] | None:
    """Return the content and end offset of the gzip member at ``start``, or None if no valid member starts there."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    parts = []
    for position in range(start, len(data), _READ_BYTES):
        chunk = data[position : position + _READ_BYTES]
        try:
            parts.append(decompressor.decompress(chunk))
        except zlib.error:
            return None
        if decompressor.eof:
            return b"".join(parts), position + len(chunk) - len(
                decompressor.unused_data
            )
    return None


def _iter_gzip_members(data: bytes) -> Iterator[tuple[int, int, bytes | None]]:
    """Yield ``(start, end, content)`` for each gzip member. Each corrupt byte range is one item with content None."""
    last_end, start = 0, data.find(_GZIP_MAGIC)
    while start >= 0:
        member = _decompress_member(memoryview(data), start)
        if member is not None:
            if last_end < start:
                yield last_end, start, None
            content, last_end = member
            yield start, last_end, content
        start = data.find(_GZIP_MAGIC, max(start + 1, last_end))
    if last_end < len(data):
        yield last_end, len(data), None


def _matches_digest(block: bytes, expected_digest: str) -> bool:
    """Check ``block`` against a base32 or hex digest. A missing digest or an unsupported algorithm always passes."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, block).digest()
    return value == digest.hex() or value.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")


def _parse_record(
    record: bytes | None,
) -> tuple[bool, str | None, str | None, bytes | None]:
    """Parse a WARC record into ``(intact, record_type, target_uri, payload)``."""
    if record is None or not record.startswith(b"WARC/"):
        return False, None, None, None
    header, _, rest = record.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    fields = {name.lower(): value.strip(" \t") for name, _, value in lines}
    block = rest.removesuffix(_BLANK_LINE)
    length_matches = fields.get("content-length") == str(len(block))
    intact = length_matches and _matches_digest(
        block, fields.get("warc-block-digest", "")
    )
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    return intact, fields.get("warc-type"), fields.get("warc-target-uri"), payload


def read_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``file`` name and binary ``content`` of each archive directly under ``folder``."""
    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(folder)
    )
    return archives.select(substring_index("path", "/", -1).alias("file"), "content")


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the WARC files under ``folder`` into one row per record.

    Returns ``file``, ``offset``, ``length``, ``sha256``, ``intact``, ``record_type``, ``url`` and ``payload``. The
    offset, length and hash refer to the compressed bytes, and a file's rows cover every byte in it. A record is intact
    if its gzip checksum, declared length and block digest are valid. An unreadable byte range becomes one row with
    ``intact`` set to false, and reading resumes at the next valid record. Each task loads one file at a time, which
    must be under 2 GB.
    """

    def iter_records(name: str, data: bytes) -> Iterator[tuple]:
        for start, end, content in _iter_gzip_members(data):
            *metadata, payload = _parse_record(content)
            digest = hashlib.sha256(data[start:end]).digest()
            yield name, start, end - start, digest, *metadata, (
                payload if payloads else None
            )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = chain.from_iterable(
            zip(batch["file"], batch["content"]) for batch in batches
        )
        rows = chain.from_iterable(
            iter_records(name.as_py(), content.as_py()) for name, content in files
        )
        while batch_rows := list(islice(rows, _RECORDS_PER_BATCH)):
            yield pa.record_batch(list(zip(*batch_rows)), schema=_RECORD_SCHEMA)

    return read_archive_files(spark, folder).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )
