"""Read gzipped WARC archives in parallel splits without an index.

Each split is a byte range and reads the records that start within it, even if they end beyond it. The reader
finds the first record by scanning for the gzip magic bytes and decoding each candidate, then reads sequentially.

A payload may itself be an archive, which deflate stores uncompressed, so its members can be mistaken for records.
Since a stored block is limited to 65,535 bytes, a candidate is only accepted if consecutive valid records span
more than that or reach the end of the file.
"""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallymart.llm.storage import resolve_filesystem
from tallymart.llm.warc_writer import GZIP_WBITS

_GZIP_MAGIC = re.compile(b"\x1f\x8b\x08")
_VERSIONS = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_BLANK_LINE = b"\r\n\r\n"
_STORED_BLOCK_BYTES = 65_535
_SPLITS_PER_CORE = 8
_LEAST_SPLIT_BYTES = 1 << 18
_MOST_SPLIT_BYTES = 64 << 20
_READ_BYTES = 1 << 20
_STEP_BYTES = 1 << 13
_BATCH_BYTES = 8 << 20

_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)


class CorruptWarcError(ValueError):
    """Raised when no complete WARC record is found at an expected offset."""


class WarcRecord(NamedTuple):
    """A WARC record and the byte range of its gzip member in the file."""

    start: int
    stop: int
    headers: dict[str, str]
    block: bytes


def read_warc(
    spark: SparkSession, folder: str, split_bytes: int | None = None
) -> DataFrame:
    """Read the ``*.warc.gz`` files under a folder into one row per record, regardless of split size.

    Each row has the record's ``path``, ``offset`` and ``record_type``, its ``headers`` and ``http_headers`` keyed
    by lowercase name, and its raw ``payload``. ``payload_bytes`` and ``payload_digest`` (hex SHA-1) are computed
    from the payload; for revisit records, they are the values declared for the original, if any. Repeated headers
    are joined with commas. Empty files and folders yield no rows. Corrupt data fails the job with an error that
    includes the file and offset.

    The default split size targets several splits per core, clamped to between 256 KB and 64 MB.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    archives = reader.load(folder).select("path", "length").where("length > 0")
    total_bytes = archives.agg(F.zeroifnull(F.sum("length"))).first()[0]
    target_split_bytes = total_bytes // (
        _SPLITS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    split_bytes = split_bytes or min(
        max(target_split_bytes, _LEAST_SPLIT_BYTES), _MOST_SPLIT_BYTES
    )
    splits = archives.select(
        "path", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes)))
    )

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*batch.to_pydict().values()):
                filesystem, fs_path = resolve_filesystem(path)
                with filesystem.open_input_file(fs_path) as file:
                    yield from _to_record_batches(
                        path,
                        WarcReader(file).records_starting_in(
                            start, start + split_bytes
                        ),
                    )

    return splits.repartition(total_bytes // split_bytes + 1).mapInArrow(
        read_splits, from_arrow_schema(_SCHEMA)
    )


class WarcReader:
    """A random-access reader for the records in an open WARC file."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._size = file, file.size()
        self._buffer = memoryview(b"")
        self._buffer_start = 0

    def records_starting_in(self, start: int, stop: int) -> Iterator[WarcRecord]:
        """Yield the records that start in the byte range ``[start, stop)``."""
        stop = min(stop, self._size)
        offset = (
            next(filter(self._is_boundary, self._candidates(start, stop)), None)
            if start
            else 0
        )
        if offset is None:
            return
        while offset < stop:
            record = self._record_at(offset)
            yield record
            offset = record.stop
        # Validate past the end: the next split would skip a corrupt record near its start as a false positive.
        self._validate(offset)

    def _candidates(self, start: int, stop: int) -> Iterator[int]:
        for chunk_start in range(start, stop, _STEP_BYTES):
            data = self._read(
                chunk_start,
                min(_STEP_BYTES, stop - chunk_start) + len(_GZIP_MAGIC.pattern) - 1,
            )
            yield from (
                chunk_start + match.start() for match in _GZIP_MAGIC.finditer(data)
            )

    def _is_boundary(self, offset: int) -> bool:
        try:
            self._validate(offset)
        except CorruptWarcError:
            return False
        return True

    def _validate(self, start: int) -> None:
        offset = start
        while offset < self._size and offset - start <= _STORED_BLOCK_BYTES:
            offset = self._record_at(offset).stop

    def _record_at(self, start: int) -> WarcRecord:
        decompressor, content, offset = (
            zlib.decompressobj(GZIP_WBITS),
            bytearray(),
            start,
        )
        while not decompressor.eof:
            data = self._read(offset, _STEP_BYTES)
            offset += len(data)
            try:
                content += decompressor.decompress(data)
            except zlib.error as error:
                raise CorruptWarcError(f"no gzip member at byte {start}") from error
            if not data or not any(
                version.startswith(content[: len(version)]) for version in _VERSIONS
            ):
                raise CorruptWarcError(f"no whole WARC record at byte {start}")
        headers, body = _parse_headers(bytes(content))
        length = _parse_content_length(headers)
        if length is None or body[length:] != _BLANK_LINE:
            raise CorruptWarcError(
                f"the gzip member at byte {start} is not exactly one record"
            )
        return WarcRecord(
            start, offset - len(decompressor.unused_data), headers, body[:length]
        )

    def _read(self, offset: int, size: int) -> memoryview:
        stop = min(offset + size, self._size)
        if offset < self._buffer_start or stop > self._buffer_start + len(self._buffer):
            self._buffer, self._buffer_start = (
                memoryview(self._file.read_at(_READ_BYTES, offset)),
                offset,
            )
        return self._buffer[offset - self._buffer_start : stop - self._buffer_start]


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a message into its headers and body, skipping the start line."""
    head, _, body = message.partition(_BLANK_LINE)
    headers = {}
    for line in re.sub(r"\r\n[ \t]+", " ", head.decode(errors="replace")).split("\r\n")[
        1:
    ]:
        name, _, value = line.partition(":")
        name, value = name.strip().lower(), value.strip()
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers, body


def _parse_content_length(headers: dict[str, str]) -> int | None:
    raw_length = headers.get("content-length", "")
    return int(raw_length) if re.fullmatch("[0-9]{1,18}", raw_length) else None


def _parse_digest(headers: dict[str, str]) -> str | None:
    match = re.fullmatch(
        "SHA-?1:(?:([A-Z2-7]{32})|([0-9A-F]{40}))",
        headers.get("warc-payload-digest", "").upper(),
    )
    return match and (
        base64.b32decode(match[1]).hex() if match[1] else match[2].lower()
    )


def _record_to_row(path: str, record: WarcRecord) -> tuple:
    headers = record.headers
    record_type = record.headers.get("warc-type")
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    http_headers, payload = (
        _parse_headers(record.block) if is_http else ({}, record.block)
    )
    if record_type == "revisit":
        size = _parse_content_length(http_headers)
        digest = _parse_digest(headers)
    else:
        size = len(payload)
        digest = hashlib.sha1(payload, usedforsecurity=False).hexdigest()
    return path, record.start, record_type, headers, http_headers, payload, size, digest


def _to_record_batches(
    path: str, records: Iterator[WarcRecord]
) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    try:
        for record in records:
            rows.append(_record_to_row(path, record))
            n_bytes += len(record.block) + record.stop - record.start
            if n_bytes >= _BATCH_BYTES:
                yield pa.record_batch(list(zip(*rows)), schema=_SCHEMA)
                rows, n_bytes = [], 0
    except CorruptWarcError as error:
        raise CorruptWarcError(f"{path}: {error}") from error
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=_SCHEMA)
