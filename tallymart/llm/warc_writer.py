"""Write web pages as WARC 1.1 archives (ISO 28500), with one gzip member per record."""

import base64
import zlib
from collections.abc import Iterator
from datetime import datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.llm.storage import resolve_filesystem
from tallymart.operators.joins import skew_join
from tallymart.sources import files

GZIP_WBITS = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 4
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Non-alphanumeric characters that are valid in a URI and should not be percent-encoded.
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="


def write_warc(
    pages: DataFrame, folder: str, fetched_at: datetime, min_revisit_bytes: int = 1000
) -> int:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new folder and return the record count.

    The payload is the UTF-8 encoded HTML, and ``fetched_at`` is in UTC. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the highest id is written as a response record, and the
    others as revisit records that reference it and omit the payload. A null ``html`` becomes an empty payload,
    and a null ``url`` becomes ``about:blank``. Duplicate rows produce records of the same type. A page with a null
    id can be a revisit but cannot be referenced by one. Other columns are ignored.

    Each task writes to a hidden temporary file and renames it on completion, so retries do not duplicate records.
    """
    spark = pages.sparkSession
    if files.list_folder(spark, folder):
        raise FileExistsError(folder)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed_pages = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest")
    )

    # Shuffle only ids and digests by digest. Payloads are joined by id to avoid skew from heavily duplicated pages.
    large_pages = (
        hashed_pages.filter(F.length("payload") >= min_revisit_bytes)
        .select("page_id", "digest")
        .distinct()
    )
    originals = large_pages.groupBy("digest").agg(F.max("page_id").alias("original"))
    revisits = skew_join(large_pages, originals, "digest").filter(
        "NOT page_id <=> original"
    )
    page_key = F.struct("page_id", "digest").alias("page")
    records = hashed_pages.select(page_key, "url", "payload").join(
        revisits.select(page_key, "original"), "page", "left"
    )

    write_partition = partial(
        _write_partition,
        files.qualify_path(spark, folder),
        f"{fetched_at:%Y-%m-%dT%H:%M:%SZ}",
    )
    record_counts = records.select("page.*", "url", "payload", "original").mapInArrow(
        write_partition, "n_records long"
    )
    n_records = record_counts.agg(F.zeroifnull(F.sum("n_records"))).first()[0]
    files.write_text(spark, f"{folder}/_SUCCESS", "")
    return n_records


def extract_page_id(record_id: Column) -> Column:
    """Extract the page id from a record id generated by :func:`write_warc`."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("long")


def _write_partition(
    folder: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    if (first_row := next(rows, None)) is None:
        return
    task, (filesystem, path) = TaskContext.get(), resolve_filesystem(folder)
    filename = f"part-{task.partitionId():05d}.warc.gz"
    temp_path = f"{path}/_attempt-{task.taskAttemptId()}-{filename}"
    filesystem.create_dir(path)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as archive:
        for n_records, row in enumerate(chain([first_row], rows), 1):
            archive.write(
                zlib.compress(
                    _serialize_record(date=date, **row), _COMPRESSION_LEVEL, GZIP_WBITS
                )
            )
    filesystem.move(temp_path, f"{path}/{filename}")
    yield pa.record_batch({"n_records": [n_records]})


def _serialize_record(
    page_id: int | None,
    digest: str,
    url: str | None,
    payload: bytes,
    original: int | None,
    date: str,
) -> bytes:
    block = _serialize_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}:{digest}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=_URI_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original is None:
        block += payload
    else:
        refers_to = f"<urn:page:{original}:{digest}>"
        headers |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": refers_to,
        }
    return (
        _serialize_headers("WARC/1.1", headers | {"Content-Length": len(block)})
        + block
        + b"\r\n\r\n"
    )


def _serialize_headers(start_line: str, headers: dict[str, object]) -> bytes:
    return "\r\n".join(
        [start_line, *[f"{name}: {value}" for name, value in headers.items()], "", ""]
    ).encode()
