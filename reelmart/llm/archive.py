"""A content-addressed web archive. Payloads are deduplicated by SHA-256 and stored separately from record headers.

    <folder>/headers     head, sha256     one row per record, with its exact header bytes
    <folder>/payloads    sha256, payload  one row per distinct non-empty payload

Joining the two tables reconstructs every record byte for byte. Each payload is verified against its hash on read.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.steps import StepMaterializer, releasing_shuffles
from reelmart.llm.warc import (
    base32_sha1,
    build_header_block,
    get_header_field,
    write_warc,
)
from reelmart.operators.joins import lookup_join

PAGE_ID_FIELD = "Page-ID"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


@dataclass(frozen=True)
class PageArchive:
    """A content-addressed page archive stored under ``folder``."""

    spark: SparkSession
    folder: str

    @classmethod
    def of_records(cls, records_df: DataFrame, output_dir: str) -> PageArchive:
        """Store the rows of :func:`~reelmart.llm.warc.read_warc`, with their ``file`` and ``offset``, in a new folder."""
        headers_df = records_df.select(
            "file", "offset", "head", _content_address("payload").alias("sha256")
        )
        return cls._store(headers_df, records_df.select("payload"), output_dir)

    @classmethod
    def of_pages(
        cls, pages_df: DataFrame, output_dir: str, captured_at: datetime | None = None
    ) -> PageArchive:
        """Archive one record per page in a new directory, using the full UTF-8 encoded ``html`` as the payload.

        Among records with identical payloads, the one with the largest ``page_id`` is the response and the rest are
        revisit records. Null ids sort lowest, and duplicate rows yield only one response. A null ``html`` is treated
        as empty, a null ``url`` becomes ``about:blank``, and line breaks in URLs are percent-encoded. Other columns
        are ignored, and empty input produces an empty archive.
        """
        captures_df = pages_df.select(
            "page_id",
            "url",
            F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
        )
        metadata_df = captures_df.select(
            "page_id",
            "url",
            F.uuid().alias("record_id"),
            _content_address("payload").alias("sha256"),
            base32_sha1("payload").alias("sha1"),
            F.length("payload").alias("payload_bytes"),
        )
        with StepMaterializer(pages_df.sparkSession) as materializer:
            index_df = materializer.keep(metadata_df)
            responses_df = index_df.groupBy("sha256").agg(
                F.max(F.struct("page_id", "record_id", "url")).alias("response")
            )
            records_df = lookup_join(
                index_df, responses_df, "sha256", spread_by="record_id"
            )
            return cls._store(
                _build_record_headers(records_df, captured_at or datetime.now(UTC)),
                captures_df.select("payload"),
                output_dir,
            )

    @classmethod
    def _store(
        cls, headers_df: DataFrame, payloads_df: DataFrame, output_dir: str
    ) -> PageArchive:
        hashed_df = payloads_df.filter(F.length("payload") > 0).select(
            _content_address("payload").alias("sha256"), "payload"
        )
        with releasing_shuffles(headers_df.sparkSession):
            # Duplicates are dropped map-side first, so each payload is shuffled at most once per task.
            hashed_df.dropDuplicates(["sha256"]).write.parquet(
                f"{output_dir}/payloads", compression="zstd"
            )
            headers_df.write.parquet(f"{output_dir}/headers", compression="zstd")
        return cls(headers_df.sparkSession, output_dir)

    def records(self) -> DataFrame:
        """The original ``head`` and ``payload`` of every record. A missing or altered payload fails the job."""
        headers_df, payloads_df = (
            self.spark.read.parquet(f"{self.folder}/{name}")
            for name in ("headers", "payloads")
        )
        payload = F.coalesce("payload", F.lit(b""))
        checksum_error = F.raise_error(
            F.concat(
                F.lit("Payload missing or altered: sha256 "), F.lower(F.hex("sha256"))
            )
        )
        verified_payload = F.when(
            _content_address(payload) == F.col("sha256"), payload
        ).otherwise(checksum_error)
        return (
            lookup_join(headers_df, payloads_df, "sha256", spread_by="head")
            .withColumn("payload", verified_payload)
            .drop("sha256")
        )

    def export(self, output_dir: str) -> None:
        """Write all records as WARC files to a new directory."""
        with releasing_shuffles(self.spark):
            write_warc(self.records(), output_dir)


def build_page_index(records_df: DataFrame) -> DataFrame:
    """Index page records as ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``, ``url``.

    The size and SHA-1 digest are computed from the actual payload. Revisit records have no payload, so they inherit
    both from the referenced response, whose page id is returned in ``refers_to``.
    """
    metadata_df = records_df.select(
        get_header_field(PAGE_ID_FIELD).try_cast("long").alias("page_id"),
        get_header_field("WARC-Type").alias("record_type"),
        get_header_field("WARC-Target-URI").alias("url"),
        get_header_field("WARC-Record-ID").alias("record_id"),
        get_header_field("WARC-Refers-To").alias("response_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        base32_sha1("payload").alias("payload_digest"),
    )
    index_df = StepMaterializer(records_df.sparkSession).keep(
        metadata_df.withColumn("response_id", F.coalesce("response_id", "record_id"))
    )
    payload_cols = ["payload_bytes", "payload_digest"]
    is_response = F.col("record_type") == "response"
    responses_df = index_df.filter(is_response).select(
        "response_id", F.col("page_id").alias("refers_to"), *payload_cols
    )
    resolved_df = lookup_join(
        index_df.drop(*payload_cols), responses_df, "response_id", spread_by="record_id"
    )
    refers_to = F.when(~is_response, F.col("refers_to")).alias("refers_to")
    return resolved_df.select("page_id", *payload_cols, "record_type", refers_to, "url")


def _content_address(payload: Column | str) -> Column:
    return F.unhex(F.sha2(payload, 256))


def _build_record_headers(records_df: DataFrame, captured_at: datetime) -> DataFrame:
    """Build each page record's ``head`` and payload hash. Revisit records get the hash of an empty payload."""
    warc_date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    is_revisit = F.col("record_id") != F.col("response.record_id")
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": F.col("payload_bytes"),
    }
    http_header = build_header_block("HTTP/1.1 200 OK", http_fields)
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _format_urn("record_id"),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _request_target("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "sha1"),
        "WARC-Profile": F.when(is_revisit, IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _format_urn("response.record_id")),
        "WARC-Refers-To-Target-URI": F.when(
            is_revisit, _request_target("response.url")
        ),
        "WARC-Refers-To-Date": F.when(is_revisit, warc_date),
        PAGE_ID_FIELD: F.col("page_id"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.octet_length(http_header)
        + F.when(is_revisit, 0).otherwise(F.col("payload_bytes")),
    }
    payload_hash = F.when(is_revisit, _content_address(F.lit(b""))).otherwise(
        F.col("sha256")
    )
    return records_df.select(
        F.concat(build_header_block("WARC/1.1", warc_fields), http_header)
        .cast("binary")
        .alias("head"),
        payload_hash.alias("sha256"),
    )


def _format_urn(record_id_col: str) -> Column:
    return F.concat(F.lit("<urn:uuid:"), record_id_col, F.lit(">"))


def _request_target(url_col: str) -> Column:
    target_uri = F.coalesce(F.nullif(url_col, F.lit("")), F.lit("about:blank"))
    for char in "\r\n\t ":
        target_uri = F.replace(target_uri, F.lit(char), F.lit(f"%{ord(char):02X}"))
    return target_uri
