"""Write web pages to WARC 1.1 archives with payload deduplication, and read them back.

Each record is a separate gzip member, so it can be fetched by offset and length. Executors read and write the files
directly, on any file system that PyArrow supports and all executors can access. Paths are resolved as in Spark: a
path without a scheme refers to the default file system, not an executor's local disk.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    make_valid_utf8,
    replace,
    sha2,
    timestamp_add,
    unix_seconds,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tonewire.operators.joins import lookup
from tonewire.sources.storage import qualify_path, stage, write_table

# The WARC 1.1 profile URI for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_MANIFEST_SCHEMA = "path string, records bigint, bytes bigint"
_RECORD_SCHEMA = """
    path string, offset bigint, length bigint, record_type string, page_id bigint, refers_to bigint, url string,
    captured_at string, payload_bytes bigint, payload_digest string, payload binary
"""

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_PAGE_ID_PATTERN = re.compile(r"<urn:tonewire:page:(-?\d+):")
_SCHEME_PATTERN = re.compile(r"([A-Za-z][\w+.-]*):(?://([^/]*))?(?=/)")
_UNSAFE_URL_CHARS = re.compile(r"[\x00-\x20\x7f]")
_READ_BYTES = 1 << 14
_BATCH_RECORDS = 256


def write_archives(
    pages: DataFrame,
    output_dir: str,
    timestamp_col: str | None = None,
    min_revisit_bytes: int = 100,
    file_bytes: int = 64 << 20,
    compression_level: int = 3,
) -> DataFrame:
    """Write a record for each ``(page_id, url, html)`` row, and return the manifest ``(path, records, bytes)``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest ``page_id`` gets a response record and
    the duplicates get revisit records referring to it. ``timestamp_col`` optionally names the capture time column.
    Files roll over on reaching ``file_bytes``. The manifest is also written to ``output_dir``, overwriting any
    previous one. It lists only files from this run's successful tasks, so reruns and lost executors cause no missing
    or duplicate records. Raises ``ValueError`` before writing anything if PyArrow cannot open the file system.

    Null HTML becomes an empty payload, a null timestamp the Unix epoch and a null URL ``about:blank``. Spaces and
    control characters in URLs are percent-encoded. Every row gets a record, and rows that tie for the smallest id
    are all responses. Null ids sort last. Other columns are ignored, and empty input produces no archive files.
    """
    output_dir = qualify_path(pages.sparkSession, output_dir)
    _resolve_filesystem(output_dir)
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    epoch_seconds = (
        coalesce(unix_seconds(timestamp_col), lit(0)) if timestamp_col else lit(0)
    )
    date = timestamp_add(
        "SECOND", epoch_seconds, lit("1970-01-01").cast("timestamp_ntz")
    )
    pages = pages.select(
        col("page_id").cast("bigint"),
        make_valid_utf8(coalesce("url", lit("about:blank"))).alias("url"),
        concat(replace(date.cast("string"), lit(" "), lit("T")), lit("Z")).alias(
            "date"
        ),
        sha2(payload, 256).alias("digest"),
        payload.alias("payload"),
    )
    by_digest = pages.where(F.length("payload") >= min_revisit_bytes).groupBy("digest")
    duplicates = by_digest.agg(
        F.min("page_id").alias("original"), count("*").alias("copies")
    ).where("copies > 1")
    pages_with_original = lookup(
        pages, stage(duplicates.drop("copies")), "digest", "left"
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[i : i + _BATCH_RECORDS]
            for batch in batches
            for i in range(0, len(batch), _BATCH_RECORDS)
        )
        members = (
            _gzip(_serialize_record(**page), compression_level)
            for chunk in chunks
            for page in chunk.to_pylist()
        )
        for file_index, first_member in enumerate(members):
            name = f"{TaskContext.get().partitionId():06d}-{file_index:04d}"
            yield pa.RecordBatch.from_pylist(
                [
                    _write_file(
                        output_dir, name, chain([first_member], members), file_bytes
                    )
                ]
            )

    return write_table(
        pages_with_original.mapInArrow(write_partition, _MANIFEST_SCHEMA),
        output_dir,
        "manifest",
    )


def read_archives(files: DataFrame, payloads: bool = True) -> DataFrame:
    """Stream response and revisit records in parallel from the ``.warc.gz`` files listed in the ``path`` column.

    Returns ``(path, offset, length, record_type, page_id, refers_to, url, captured_at, payload_bytes,
    payload_digest, payload)``. A response's size and SHA-256 are computed from the bytes read; a revisit has those
    of the payload it refers to, and a null ``payload``. Corrupt files raise an error. The ``payload`` column is
    omitted if ``payloads`` is false.
    """
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))
    root_dir, working_dir = (
        qualify_path(files.sparkSession, directory).rstrip("/")
        for directory in ("/", ".")
    )

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            prefix = (
                ""
                if _SCHEME_PATTERN.match(path)
                else root_dir if path.startswith("/") else f"{working_dir}/"
            )
            records = _read_file(prefix + path, payloads)
            while rows := list(islice(records, _BATCH_RECORDS)):
                yield pa.RecordBatch.from_pylist(rows, schema)

    paths = files.select("path").dropna()
    records = paths.repartition(max(paths.count(), 1)).mapInArrow(
        read_partition, _RECORD_SCHEMA
    )
    records = records.withColumn(
        "captured_at", col("captured_at").try_cast("timestamp")
    )
    return records if payloads else records.drop("payload")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's ``payload`` from a response with the same digest, leaving it null if there is no match."""
    records = stage(records)
    responses = records.where(col("record_type") == "response")
    unique_payloads = responses.select("payload_digest", "payload").dropDuplicates(
        ["payload_digest"]
    )
    revisits = records.where(col("record_type") == "revisit").drop("payload")
    return responses.unionByName(
        lookup(revisits, unique_payloads, "payload_digest", "left", small=False)
    )


def _serialize_record(
    page_id: int | None,
    url: str,
    date: str,
    digest: str,
    payload: bytes,
    original: int | None,
) -> bytes:
    is_revisit = original is not None and original != page_id
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = http_header.encode() + _BLANK_LINE + (b"" if is_revisit else payload)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_URL_CHARS.sub(lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        **(
            {
                "WARC-Profile": _REVISIT_PROFILE,
                "WARC-Refers-To": _record_id(original, digest),
            }
            if is_revisit
            else {}
        ),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:tonewire:page:{'' if page_id is None else page_id}:{digest}>"


def _gzip(record: bytes, level: int) -> bytes:
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    return compressor.compress(record) + compressor.flush()


def _write_file(
    output_dir: str, name: str, members: Iterator[bytes], file_bytes: int
) -> dict:
    """Write one archive to a temporary path, then move it to its final name, which includes a content hash."""
    fs, fs_path = _resolve_filesystem(output_dir)
    fs.create_dir(fs_path)
    temp_path = f"{fs_path}/_{uuid.uuid4().hex}.open"
    content_hash = hashlib.sha256()
    num_records = 0
    size = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        for member in members:
            content_hash.update(member)
            num_records, size = num_records + 1, size + file.write(member)
            if size >= file_bytes:
                break
    name = f"{name}-{content_hash.hexdigest()[:16]}.warc.gz"
    fs.move(temp_path, f"{fs_path}/{name}")
    return {"path": f"{output_dir}/{name}", "records": num_records, "bytes": size}


def _read_file(path: str, payloads: bool) -> Iterator[dict]:
    for offset, length, record in _iter_gzip_members(path):
        header, _, body = record.partition(_BLANK_LINE)
        fields = _fields(header)
        block_bytes = int(fields.get("content-length", -1))
        if not header.startswith(b"WARC/") or body[block_bytes:] != _BLANK_LINE:
            raise ValueError(
                f"{path} does not hold exactly one WARC record at offset {offset}."
            )
        if fields.get("warc-type") not in ("response", "revisit"):
            continue
        http_header, _, payload = body[:block_bytes].partition(_BLANK_LINE)
        if fields["warc-type"] == "response":
            size = len(payload)
            digest = hashlib.sha256(payload).hexdigest()
        else:
            payload = None
            size = int(_fields(http_header).get("content-length", 0))
            digest = fields.get("warc-payload-digest", "").removeprefix("sha256:")
        yield {
            "path": path,
            "offset": offset,
            "length": length,
            "record_type": fields["warc-type"],
            "page_id": _parse_page_id(fields.get("warc-record-id", "")),
            "refers_to": _parse_page_id(fields.get("warc-refers-to", "")),
            "url": fields.get("warc-target-uri"),
            "captured_at": fields.get("warc-date"),
            "payload_bytes": size,
            "payload_digest": digest,
            "payload": payload if payloads else None,
        }


def _iter_gzip_members(path: str) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member in a file."""
    fs, fs_path = _resolve_filesystem(path)
    with fs.open_input_stream(fs_path, compression=None, buffer_size=1 << 20) as file:
        offset, buffer = 0, b""
        while buffer := buffer or file.read(_READ_BYTES):
            decompressor = zlib.decompressobj(_GZIP_WBITS)
            chunks, bytes_read = [decompressor.decompress(buffer)], len(buffer)
            while not decompressor.eof:
                if not (buffer := file.read(_READ_BYTES)):
                    raise ValueError(
                        f"{path} ends inside the record at offset {offset}."
                    )
                chunks.append(decompressor.decompress(buffer))
                bytes_read += len(buffer)
            buffer = decompressor.unused_data
            yield offset, bytes_read - len(buffer), b"".join(chunks)
            offset += bytes_read - len(buffer)


def _fields(header: bytes) -> dict[str, str]:
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}


def _parse_page_id(record_id: str) -> int | None:
    match = _PAGE_ID_PATTERN.match(record_id)
    return int(match[1]) if match else None


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style path with a scheme to a PyArrow file system and the path within it."""
    match = _SCHEME_PATTERN.match(path)
    scheme = match[1]
    host = match[2] or ""
    fs_path = path[match.end() :]
    if scheme == "file":
        return LocalFileSystem(), fs_path
    try:
        return FileSystem.from_uri(
            f"{'s3' if scheme == 's3a' else scheme}://{host}{quote(fs_path)}"
        )
    except (OSError, pa.ArrowException) as error:
        raise ValueError(
            f"Archives need a store that PyArrow can open, which {path} is not on."
        ) from error
