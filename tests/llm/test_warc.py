"""Test WARC write/read round trips and capture assembly from hand-built records."""

import gzip
import zlib
from datetime import datetime, timezone

import pytest
from pyspark.errors import AnalysisException

from bookspark.llm import warc
from bookspark.llm.warc_format import (
    DAMAGED_RECORD_TYPE,
    FIELDS_CONTENT_TYPE,
    compress_record,
    parse_records,
)
from bookspark.sources.scratch import materialize
from tests.llm.samples import assert_same_multiset, with_conflicting_columns

# Synthetic page that mimics WARC syntax, to verify that only Content-Length delimits a record.
WARC_LIKE_PAYLOAD = "é\0\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 5


def make_warc_record(record_type, record_id, block=b"", **link_headers):
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "Content-Type": FIELDS_CONTENT_TYPE,
    }
    headers |= {
        f"WARC-{key.replace('_', '-')}": value for key, value in link_headers.items()
    }
    return compress_record(headers, block)


def test_pages_round_trip_through_standard_archives(spark, tmp_path):
    rows = [
        (1, "http://example.test/a?b=c", WARC_LIKE_PAYLOAD),
        (2, "http://example.test/é x\r\nEvil: 1", "x" * (2**24 + 5)),
        (None, None, None),
        (4, "http://example.test/", WARC_LIKE_PAYLOAD),
        (4, "http://example.test/", WARC_LIKE_PAYLOAD),
    ]
    schema = "page_id long, url string, html string"
    pages_df = with_conflicting_columns(spark.createDataFrame(rows, schema))
    folder = str(tmp_path / "crawl")
    crawl_time = datetime(2024, 3, 1, tzinfo=timezone.utc)
    warc.write_archives(pages_df.coalesce(2), folder, crawl_time)
    records_df = materialize(warc.read_records(spark, folder))
    result_df = warc.resolve_revisits(
        materialize(warc.assemble_captures(records_df))
    ).selectExpr(
        "metadata[0].fields['page-id']",
        "request.start_line",
        "response.record_type",
        "response.date",
        "string(coalesce(original.response, response).payload)",
    )

    warc_date = "2024-03-01T00:00:00Z"
    expected = [
        ("1", "GET /a?b=c HTTP/1.1", "response", warc_date, WARC_LIKE_PAYLOAD),
        (
            "2",
            "GET /%C3%A9%20x%0D%0AEvil:%201 HTTP/1.1",
            "response",
            warc_date,
            rows[1][2],
        ),
        (None, "GET / HTTP/1.1", "response", warc_date, ""),
    ]
    assert_same_multiset(
        result_df,
        expected
        + [("4", "GET / HTTP/1.1", "revisit", warc_date, WARC_LIKE_PAYLOAD)] * 2,
    )
    for archive in (tmp_path / "crawl").glob("*.warc.gz"):
        first_member = zlib.decompressobj(31).decompress(archive.read_bytes())
        assert [record["record_type"] for record in parse_records(first_member)] == [
            "request"
        ]
        assert gzip.decompress(archive.read_bytes()).endswith(b"\r\n\r\n")
    with pytest.raises(AnalysisException, match="already exists"):
        warc.write_archives(pages_df.limit(1), folder)


def test_record_links_resolve_in_both_directions_and_across_files(spark, tmp_path):
    first_file_records = [
        make_warc_record("warcinfo", "<info>"),
        make_warc_record("request", "<q1>"),
        make_warc_record("response", "<r2>"),
        make_warc_record("metadata", "<m2>", concurrent_to="<r1>"),
        make_warc_record("metadata", "<stray>", concurrent_to="<nowhere>"),
    ]
    second_file_records = [
        make_warc_record("response", "<r1>", concurrent_to="<q1>"),
        make_warc_record("metadata", "<m1>", concurrent_to="<r1>"),
        make_warc_record("metadata", "<m1>", concurrent_to="<r1>"),
        make_warc_record("request", "<q3>", concurrent_to="<r2>"),
        make_warc_record("request", "<q2>", concurrent_to="<r2>"),
        make_warc_record("revisit", "<r3>", refers_to="<older crawl>"),
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(first_file_records))
    (tmp_path / "b.warc").write_bytes(gzip.decompress(b"".join(second_file_records)))
    captures_df = warc.assemble_captures(
        materialize(warc.read_records(spark, str(tmp_path)))
    )
    result_df = warc.resolve_revisits(materialize(captures_df)).select(
        "capture_id", "request.record_id", "metadata.record_id", "original"
    )
    expected = [
        ("<r1>", "<q1>", ["<m1>", "<m2>"]),
        ("<r2>", "<q2>", []),
        ("<r3>", None, []),
    ]
    assert_same_multiset(result_df, [(*capture, None) for capture in expected])


@pytest.mark.parametrize("compressed", [True, False])
def test_truncated_archive_yields_complete_records_and_damage_marker(compressed):
    archive = make_warc_record("metadata", "<a>", b"Via: one\r\n two\r\n")
    archive += make_warc_record("resource", "<b>", b"x" * 99)
    complete, damaged = parse_records(
        (archive if compressed else gzip.decompress(archive))[:-20]
    )
    assert (complete["fields"], damaged["record_type"]) == (
        {"via": "one two"},
        DAMAGED_RECORD_TYPE,
    )


def test_task_rolls_over_to_new_archive_at_page_limit(spark, tmp_path):
    pages_df = spark.range(0, 25, 1, 1).selectExpr(
        "id AS page_id", "'x' AS url", "string(id) AS html"
    )
    folder = str(tmp_path / "crawl")
    warc.write_archives(pages_df, folder, pages_per_archive=10)

    counts_df = warc.read_records(spark, folder).groupBy("archive").count()
    assert sorted(record_count for _, record_count in counts_df.collect()) == [
        15,
        30,
        30,
    ]
