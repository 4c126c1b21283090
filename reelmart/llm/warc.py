"""Read and write WARC 1.1 files (ISO 28500) as DataFrames of records.

A record consists of its raw ``head`` (the WARC header and any HTTP header that follows) and its ``payload``. In a
file, each record is terminated by two CRLFs.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.batches import MAX_SLICE_BYTES

LINE_END = "\r\n"
BLANK_LINE = 2 * LINE_END

_GZIP_MAGIC = b"\x1f\x8b"
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^Content-Length:[ \t]*(\d+)[ \t]*\r$", re.IGNORECASE | re.MULTILINE
)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"^Content-Type:[ \t]*application/http", re.IGNORECASE | re.MULTILINE
)
# The base32 alphabets used by Spark's conv() and by RFC 4648, respectively.
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def write_warc(
    records: DataFrame, output_dir: str, records_per_file: int = 10_000
) -> None:
    """Write ``records`` as WARC files with whole-file gzip compression. ``output_dir`` must not already exist.

    Spark's text writer passes bytes through unchanged, so any file system works and task retries don't duplicate files.
    """
    raw_records = records.select(F.concat("head", "payload").cast("string"))
    raw_records.write.option("maxRecordsPerFile", records_per_file).text(
        output_dir, compression="gzip", lineSep=BLANK_LINE
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``file``, uncompressed ``offset``, ``head`` and ``payload`` of each record in the files at ``path``.

    Files may be uncompressed, or gzipped per file or per record. A task holds one file's stored bytes in memory and
    decompresses them one record at a time. A truncated or malformed file fails the job.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(
        _read_files, "file string, offset long, head binary, payload binary"
    )


def get_header_field(name: str) -> Column:
    """Return the value of a WARC header field in ``head``, or null if it is missing. ``name`` is case-insensitive."""
    header = F.substring_index(F.col("head").cast("string"), BLANK_LINE, 1)
    return F.nullif(
        F.trim(
            F.regexp_extract(header, rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r]*)", 1)
        ),
        F.lit(""),
    )


def build_header_block(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Build a WARC or HTTP header, including the trailing blank line. Null fields are omitted."""
    lines = [
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return F.concat(F.concat_ws(LINE_END, F.lit(first_line), *lines), F.lit(BLANK_LINE))


def base32_sha1(payload: Column | str) -> Column:
    """Return the SHA-1 digest of ``payload`` in uppercase base32, as used in WARC headers."""

    def hex_to_base32(hex_digest: Column) -> Column:
        groups = (
            F.conv(F.substring(hex_digest, start + 1, 10), 16, 32)
            for start in range(0, 40, 10)
        )
        return F.translate(
            F.concat(*(F.lpad(group, 8, "0") for group in groups)), _DIGITS, _BASE32
        )

    # Pass the digest through transform() so that it is computed once for all four groups.
    return F.transform(F.array(F.sha1(payload)), hex_to_base32)[0]


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
            rows, buffered_bytes = [], 0
            for offset, head, payload in _parse_records(
                gzip.open(stream) if stream.peek(2)[:2] == _GZIP_MAGIC else stream, path
            ):
                rows.append(
                    {"file": path, "offset": offset, "head": head, "payload": payload}
                )
                buffered_bytes += len(head) + len(payload)
                if buffered_bytes >= MAX_SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows)
                    rows, buffered_bytes = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows)


def _parse_records(stream: BinaryIO, path: str) -> Iterator[tuple[int, bytes, bytes]]:
    separator, offset = BLANK_LINE.encode(), 0
    while head := stream.readline():
        while (
            head.startswith(b"WARC/")
            and not head.endswith(separator)
            and (line := stream.readline())
        ):
            head += line
        length_match = _CONTENT_LENGTH_PATTERN.search(head)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not length_match or stream.read(len(separator)) != separator:
            raise ValueError(f"{path} has no whole WARC record at byte {offset}")
        payload_start = (
            block.find(separator) + len(separator)
            if _HTTP_CONTENT_TYPE_PATTERN.search(head) and separator in block
            else 0
        )
        yield offset, head + block[:payload_start], block[payload_start:]
        offset += len(head) + len(block) + len(separator)
