"""Test that WARC reads are independent of split size and that corrupt archives raise an error."""

import gzip
import random
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallymart.llm.warc_reader import WarcReader, CorruptWarcError, read_warc
from tallymart.llm.warc_writer import extract_page_id, write_warc
from tests.compare import rows_of
from tests.llm.corpora import make_df, generate_text


def member(block: bytes) -> bytes:
    """Build a WARC record as an uncompressed gzip member, so its block appears verbatim in the file."""
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: {len(block)}\r\n\r\n"
    return gzip.compress(header.encode() + block + b"\r\n\r\n", compresslevel=0)


def read_blocks_by_split(data: bytes, split_bytes: int) -> list[bytes]:
    reader = WarcReader(pa.BufferReader(data))
    offsets = range(0, len(data), split_bytes)
    return [
        record.block
        for start in offsets
        for record in reader.records_starting_in(start, start + split_bytes)
    ]


@pytest.mark.parametrize("split", [1, 7, 100, 8_192, 70_000, 10**9])
def test_reads_each_record_once_when_payloads_resemble_records(split):
    blocks = [
        b"",
        b"\x1f\x8b\x08" * 20,
        gzip.compress(b"no record"),
        member(b"nested") + member(b"archive"),
        random.Random(0).randbytes(100_000),
        b"last" + member(b"nested at the end"),
    ]
    assert read_blocks_by_split(b"".join(map(member, blocks)), split) == blocks


@pytest.mark.parametrize("split", [50, 1_000, 10**9])
@pytest.mark.parametrize("place", [0, 150, 1_000, 1_500, -1])
def test_corrupt_archive_raises_in_at_least_one_split(split, place):
    # Deliberately corrupt a synthetic archive by deleting one byte.
    data = bytearray(b"".join(member(b"%d" % n * 20) for n in range(20)))
    del data[place]
    with pytest.raises(CorruptWarcError):
        read_blocks_by_split(bytes(data), split)


def test_pages_round_trip_with_small_splits(spark, tmp_path):
    duplicate_html = generate_text("copied", 300)
    output_dir = str(tmp_path / "an archive")
    unique_pages = [
        (n, f"https://example.org/{n}", generate_text(n, 40 * n)) for n in range(30)
    ] + [(30, None, generate_text(0, 200_000))]
    pages = unique_pages + [
        (page_id, "https://example.org/", duplicate_html)
        for page_id in (40, 40, 41, 41, None)
    ]
    conflicting_columns = {
        name: F.lit(name) for name in ("payload", "digest", "original", "page")
    }
    assert write_warc(
        make_df(spark, pages, "pages").withColumns(conflicting_columns),
        output_dir,
        datetime(2025, 1, 2),
    ) == len(pages)

    records_df = read_warc(spark, output_dir, split_bytes=30_000)
    id_columns = [
        extract_page_id(F.col("headers")[name])
        for name in ("warc-record-id", "warc-refers-to")
    ]
    assert rows_of(
        records_df.select(*id_columns, "record_type", F.col("payload").cast("string"))
    ) == [
        *[(page_id, None, "response", html) for page_id, _, html in unique_pages],
        *[(40, 41, "revisit", "")] * 2,
        *[(41, None, "response", duplicate_html)] * 2,
        (None, 41, "revisit", ""),
    ]
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*/*.warc.gz")
    )
    assert decompressed.count(b"WARC-Date: 2025-01-02T00:00:00Z\r\n") == len(pages)
    with pytest.raises(FileExistsError):
        write_warc(make_df(spark, pages, "pages"), output_dir, datetime(2025, 1, 2))
