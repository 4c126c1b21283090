"""Exact round-trip tests for the content-addressed archive and WARC files. All pages are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib

import pytest
from pyspark.errors import PythonException, SparkRuntimeException
from pyspark.sql import functions as F

from reelmart.llm.archive import PageArchive
from reelmart.llm.queries import archived_pages
from reelmart.llm.tables import read_table
from reelmart.llm.warc import get_header_field, read_warc
from tests.llm.support import EDGE_CASE_TEXTS, to_multiset, generate_text, table

PAGES_SCHEMA = "page_id long, url string, html string"


def make_warc_record(header: bytes, block: bytes) -> bytes:
    return b"WARC/1.0\r\n%bcontent-length:  %d\r\n\r\n%b\r\n\r\n" % (
        header,
        len(block),
        block,
    )


# Records from an external writer, with unusual whitespace, non-UTF-8 bytes, and a payload that looks like a record.
BINARY_PAYLOAD = bytes(range(256)) + b"\r\n\r\nWARC/1.0\r\n"
EXTERNAL_WARC_RECORDS = [
    make_warc_record(b"WARC-Type: warcinfo\r\nX-Odd:\t\xff\r\n", b"software: test\r\n"),
    make_warc_record(
        b"warc-type:response\r\nContent-Type: application/http\r\n",
        b"HTTP/1.0 200 OK\r\nA: 1\r\n\r\n" + BINARY_PAYLOAD,
    ),
    make_warc_record(b"WARC-Type: resource\r\n", BINARY_PAYLOAD),
    make_warc_record(b"WARC-Type: metadata\r\n", b""),
]


def build_expected_index(pages: list[tuple]) -> list[tuple]:
    rows, page_id_by_payload = [], {}
    for page_id, _, html in sorted(
        pages, key=lambda page: (page[0] is not None, page[0] or 0), reverse=True
    ):
        payload = (html or "").encode()
        type_and_reference = (
            ("revisit", page_id_by_payload[payload])
            if payload in page_id_by_payload
            else ("response", None)
        )
        page_id_by_payload.setdefault(payload, page_id)
        rows.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_reference,
            )
        )
    return rows


def test_sample_pages_round_trip(spark, sample):
    pages = read_table(spark, sample, "pages").collect()
    assert to_multiset(archived_pages(spark, sample).drop("url")) == to_multiset(
        build_expected_index(pages)
    )


def test_deduplicates_payloads_with_revisit_records(spark, tmp_path, any_size):
    htmls = [
        *EDGE_CASE_TEXTS,
        "a\r\n\r\nWARC/1.1\r\nPage-ID: 5\r\n",
        generate_text(300_000, 1),
    ]
    pages = [
        (page_id, f"http://a.example/{page_id}", html)
        for page_id, html in enumerate(htmls * 2 + ["hot"] * 40)
    ]
    pages += [
        (None, None, "a"),
        (None, "", "nameless"),
        (99, "http://a.example/\r\nWARC-Type: x", "twice"),
    ] * 2
    table(spark, pages, PAGES_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    assert to_multiset(
        archived_pages(spark, str(tmp_path), str(tmp_path)).drop("url")
    ) == to_multiset(build_expected_index(pages))
    payloads = {(html or "").encode() for _, _, html in pages} - {b""}
    assert to_multiset(spark.read.parquet(f"{tmp_path}/store/payloads")) == to_multiset(
        (hashlib.sha256(payload).digest(), payload) for payload in payloads
    )
    exported_df = read_warc(spark, f"{tmp_path}/warc").select("head", "payload")
    assert to_multiset(exported_df) == to_multiset(
        PageArchive(spark, f"{tmp_path}/store").records()
    )


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_external_records_round_trip_byte_for_byte(spark, tmp_path, pack):
    (tmp_path / "crawl.warc").write_bytes(b"".join(map(pack, EXTERNAL_WARC_RECORDS)))
    archive = PageArchive.of_records(
        read_warc(spark, f"{tmp_path}/crawl.warc"), f"{tmp_path}/store"
    )
    restored = (
        archive.records()
        .orderBy("offset")
        .select("head", "payload", get_header_field("WARC-Type"))
        .collect()
    )
    assert [
        head + payload + b"\r\n\r\n" for head, payload, _ in restored
    ] == EXTERNAL_WARC_RECORDS
    assert [record_type for *_, record_type in restored] == [
        "warcinfo",
        "response",
        "resource",
        "metadata",
    ]
    assert spark.read.parquet(f"{tmp_path}/store/payloads").count() == 2
    archive.export(f"{tmp_path}/out")
    exported_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in (tmp_path / "out").glob("*.gz")
    )
    assert len(exported_bytes) == sum(map(len, EXTERNAL_WARC_RECORDS)) and all(
        record in exported_bytes for record in EXTERNAL_WARC_RECORDS
    )


@pytest.mark.parametrize(
    "damage",
    [lambda df: df.limit(0), lambda df: df.withColumn("payload", F.lit(b"forged"))],
)
def test_missing_or_corrupted_payload_raises(spark, tmp_path, damage):
    # Simulate corruption in a copy of a valid archive.
    PageArchive.of_pages(
        table(spark, [(1, "http://a.example/", "real")], PAGES_SCHEMA),
        f"{tmp_path}/good",
    )
    spark.read.parquet(f"{tmp_path}/good/headers").write.parquet(
        f"{tmp_path}/bad/headers"
    )
    damage(spark.read.parquet(f"{tmp_path}/good/payloads")).write.parquet(
        f"{tmp_path}/bad/payloads"
    )
    with pytest.raises(SparkRuntimeException, match="missing or altered"):
        PageArchive(spark, f"{tmp_path}/bad").records().collect()


def test_rejects_truncated_warc_file(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(EXTERNAL_WARC_RECORDS[1][:-20])
    with pytest.raises(PythonException, match="no whole WARC record at byte 0"):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_input_returns_no_records(spark, tmp_path):
    table(spark, [], PAGES_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    assert archived_pages(spark, str(tmp_path)).isEmpty()
