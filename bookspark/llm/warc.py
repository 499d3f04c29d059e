"""Write web pages to WARC archives and assemble archived records into complete captures.

A crawler stores each fetch as several records that reference each other via ``WARC-Concurrent-To``
and may be in different files. Reading has three steps: :func:`read_records` parses the files in
parallel, :func:`assemble_captures` joins the records of each fetch, and :func:`resolve_revisits`
looks up the original capture that holds each revisit's payload.
"""

import gzip
import uuid
from datetime import datetime, timezone
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from bookspark.llm.batches import Batches, slice_batches
from bookspark.llm.corpus import select_typed_columns
from bookspark.llm.warc_format import (
    FIELDS_CONTENT_TYPE,
    compress_record,
    format_fields,
    parse_records,
)
from bookspark.operators.lookup import Lookup, salted_join
from bookspark.sources import files

MIN_REVISIT_BYTES = 100
PAGES_PER_ARCHIVE = 10_000

_SLICE_BYTES = 2**22
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_SAFE_CHARACTERS = "%/:?#[]@!$&'()*+,;="
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "start_line": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "archive": pa.string(),
    }
)


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    pages_per_archive: int = PAGES_PER_ARCHIVE,
) -> None:
    """Write ``page_id``, ``url`` and ``html`` to ``.warc.gz`` files in a new directory.

    Each page produces a request, a response and a metadata record containing its ``page-id``.
    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest id gets the response, and the others get revisit records that refer to it.
    ``captured_at`` defaults to now. Each task starts a new file after ``pages_per_archive`` pages,
    because readers load a whole file into memory.

    Null html becomes an empty payload, and long pages are not truncated. A null url becomes
    ``about:blank``, and invalid URL characters are percent-encoded. Null ids sort last. Duplicate
    rows are written again with the same record ids. Other columns are ignored, and empty input
    produces an archive with no records.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    captures_df = (
        select_typed_columns(pages_df, page_id="long", url="string", html="string")
        .select(
            "page_id",
            "url",
            payload.alias("payload"),
            F.sha2(payload, 256).alias("digest"),
        )
        .withColumn("capture", F.md5(F.to_json(F.struct("page_id", "url", "digest"))))
    )
    first_page = F.min(F.struct(F.isnull("page_id"), "page_id", "capture"))
    originals_df = (
        captures_df.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(first_page.capture.alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    warc_date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    joined_df = Lookup(originals_df, ["digest"]).attach(captures_df, "capture")
    encoded_df = joined_df.mapInArrow(
        partial(_encode_captures, warc_date), "value binary"
    )
    # The text sink writes bytes unchanged and commits each task's file once on any file system.
    lines_df = encoded_df.select(F.col("value").cast("string"))
    writer = lines_df.write.option("maxRecordsPerFile", pages_per_archive)
    writer.text(output_dir, compression="none", lineSep="\0")
    for part_path in files.glob_paths(
        pages_df.sparkSession, f"{output_dir}/part-*.txt"
    ):
        files.rename(
            pages_df.sparkSession,
            part_path,
            part_path.removesuffix(".txt") + ".warc.gz",
        )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped archives into one row per record. Files are limited to 2 GB each.

    HTTP messages are split into ``start_line``, header ``fields`` and ``payload``. The block of a
    metadata record is parsed into ``fields``. Field names are lowercased, and a repeated field
    keeps its last value. A corrupt file yields its complete records, then one of type ``damaged``.
    """
    archives_df = spark.read.format("binaryFile").load(path).select("path", "content")
    return archives_df.mapInArrow(_parse_archives, from_arrow_schema(_RECORD_SCHEMA))


def assemble_captures(records_df: DataFrame) -> DataFrame:
    """Join each response, revisit or resource record with its related records in one nested row.

    The output columns are ``capture_id``, ``response``, ``request`` and the array ``metadata``.
    Each record is a struct of all columns of ``records_df``, which is scanned several times and
    should be materialized first. References are followed in both directions, from the related
    record to the response and vice versa.

    Without related records, ``request`` is null and ``metadata`` is empty. If there are several
    requests, the one with the smallest record id is kept. Metadata is sorted by record id.
    Duplicate responses produce duplicate rows. Related records are deduplicated, and dropped if
    they have no response. Empty input produces empty output.
    """
    nested_df = records_df.selectExpr(
        "record_id", "record_type", "concurrent_to", "struct(*) AS record"
    )
    responses_df = nested_df.where("record_type IN ('response', 'revisit', 'resource')")
    related_df = nested_df.where("record_type IN ('request', 'metadata')")
    refs_df = responses_df.selectExpr(
        "record_id AS capture_id", "explode(concurrent_to) AS record_id"
    )
    linked_df = related_df.withColumn(
        "capture_id", F.explode("concurrent_to")
    ).unionByName(related_df.join(refs_df, "record_id"))

    def collect_records(record_type: str) -> Column:
        records = F.collect_list(
            F.when(F.col("record_type") == record_type, F.col("record"))
        )
        return F.array_sort(
            records, lambda a, b: F.when(a.record_id < b.record_id, -1).otherwise(1)
        )

    aggregated_df = (
        linked_df.repartition("capture_id")
        .dropDuplicates(["capture_id", "record_id"])
        .groupBy("capture_id")
        .agg(
            F.get(collect_records("request"), 0).alias("request"),
            collect_records("metadata").alias("metadata"),
        )
    )
    return (
        responses_df.selectExpr("record_id AS capture_id", "record AS response")
        .join(aggregated_df, "capture_id", "left")
        .withColumn("metadata", F.coalesce("metadata", F.array()))
    )


def resolve_revisits(captures_df: DataFrame) -> DataFrame:
    """Add ``original``, the ``response`` and ``metadata`` of the capture that a revisit refers to.

    It is null for non-revisits and when the original is missing from ``captures_df``. The join is
    salted to handle skew, since one error page may be the original for a third of a crawl.
    """
    is_revisit = F.isnotnull("response.refers_to")
    revisits_df = captures_df.where(is_revisit).withColumn(
        "wanted", F.col("response.refers_to")
    )
    originals_df = (
        captures_df.selectExpr(
            "capture_id AS wanted", "struct(response, metadata) AS original"
        )
        .join(revisits_df.select("wanted").distinct(), "wanted")
        .dropDuplicates(["wanted"])
    )
    resolved_df = salted_join(revisits_df, originals_df, ["wanted"], "capture_id").drop(
        "wanted"
    )
    return resolved_df.unionByName(
        captures_df.where(~is_revisit), allowMissingColumns=True
    )


def _encode_captures(moment: str, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "payload", _SLICE_BYTES):
        values = [
            _strip_trailing_zero(_encode_capture(moment, **page))
            for page in batch.to_pylist()
        ]
        yield pa.record_batch({"value": values})


def _strip_trailing_zero(gzip_data: bytes) -> bytes:
    """Strip the high byte of gzip's size field, which the sink restores as its NUL line separator."""
    return (
        gzip_data
        if gzip_data.endswith(b"\0")
        else gzip_data + gzip.compress(b"", mtime=0)
    )[:-1]


def _encode_capture(
    moment: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    capture: str,
    original: str | None,
) -> bytes:
    """Encode a page as its request, response (or revisit) and metadata records."""
    target_uri = quote(url or "about:blank", _URL_SAFE_CHARACTERS)
    host, _, resource = target_uri.partition("#")[0].partition("://")[2].partition("/")

    def encode_record(
        record_type: str,
        index: int,
        content_type: str,
        block: bytes,
        extra_headers: dict,
    ) -> bytes:
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": _record_id(capture, index),
            "WARC-Date": moment,
            "WARC-Target-URI": target_uri,
            "Content-Type": content_type,
        }
        return compress_record(headers | extra_headers, block)

    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    response = b"HTTP/1.1 200 OK\r\n" + format_fields(http_headers) + b"\r\n"
    warc_headers = {"WARC-Payload-Digest": f"sha256:{digest}"}
    if original in (None, capture):
        response_type = "response"
        response = response + payload
    else:
        response_type = "revisit"
        warc_headers |= {
            "WARC-Refers-To": _record_id(original, 0),
            "WARC-Profile": _REVISIT_PROFILE,
        }
    request = f"GET /{resource} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    concurrent_to = {"WARC-Concurrent-To": _record_id(capture, 0)}
    return (
        encode_record(
            "request", 1, "application/http; msgtype=request", request, concurrent_to
        )
        + encode_record(
            response_type,
            0,
            "application/http; msgtype=response",
            response,
            warc_headers,
        )
        + encode_record(
            "metadata",
            2,
            FIELDS_CONTENT_TYPE,
            format_fields({"page-id": page_id}),
            concurrent_to,
        )
    )


def _record_id(capture: str, index: int) -> str:
    """Derive a deterministic id, so task retries are idempotent and revisits can reference it."""
    return f"<{uuid.UUID(int=int(capture, 16) ^ index, version=3).urn}>"


def _parse_archives(batches: Batches) -> Batches:
    records, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for record in parse_records(content.as_py()):
                records.append(record | {"archive": path})
                buffered_bytes += len(record.get("payload", b"")) + 2**10
                if buffered_bytes > _SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                    records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
