"""Round-trip tests for WARC archives. All pages and corrupt files are synthetic."""

import gzip
import io
from pathlib import Path

import pytest

from cyclewatch.llm import warc
from cyclewatch.llm.warc_format import IDENTICAL_PAYLOAD_PROFILE, digest, parse_records
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import table, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"
DATE = "2024-05-01T12:00:00Z"


def build_raw_warc_record(record_type, record_number, block, *extra_headers):
    base_headers = [
        f"warc-type: {record_type}",
        f"WARC-Record-ID: <urn:n:{record_number}>",
        f"WARC-Date: 2020-01-0{record_number}T00:00:00Z",
    ]
    header = "\r\n".join(
        [
            "WARC/1.0",
            *base_headers,
            *extra_headers,
            "Content-Type: application/http",
            f"Content-Length: {len(block)}",
        ]
    )
    return b"%b\r\n\r\n%b\r\n\r\n" % (header.encode(), block)


def test_each_payload_is_stored_once_and_every_revisit_resolves(
    spark, out_dir, like_a_cluster
):
    warc_like_html = "é📶\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    pages = [
        (5, "a\r\nWARC-Type: x", warc_like_html),
        (2, "http://é/", warc_like_html),
        (3, None, None),
        (4, "u", ""),
        (None, "u", ""),
    ]
    pages += [
        (6, "long", "x" * 3_000_000),
        *((n, f"copy/{n}", "same") for n in range(10, 60)),
    ]
    records_df = warc.build_response_records(
        with_conflicting_columns(
            table(spark, pages + pages[:2], PAGES_SCHEMA), "payload", "date"
        ),
        DATE,
    )
    manifest_df = warc.write_archives(
        warc.deduplicate(records_df), out_dir, archive_bytes=4000
    )
    loaded_df = warc.read_archives(spark, out_dir)

    original_id_by_html = {warc_like_html: 2, "": 3, "x" * 3_000_000: 6, "same": 10}
    responses_df = loaded_df.filter("record_type = 'response'")
    assert collect_sorted_rows(responses_df, "page_id", "payload") == [
        (page_id, html.encode()) for html, page_id in original_id_by_html.items()
    ]
    resolved = (
        warc.resolve_revisits(loaded_df)
        .select("page_id", "payload_bytes", "payload_digest", "refers_to")
        .collect()
    )
    expected = [
        (page_id, (html or "").encode(), original_id_by_html[html or ""])
        for page_id, _, html in pages
    ]
    assert len(resolved) == len(pages)
    assert set(resolved) == {
        (
            page_id,
            len(body),
            digest(body),
            None if page_id == original_id else original_id,
        )
        for page_id, body, original_id in expected
    }
    rows_by_page = {row.page_id: row for row in loaded_df.drop("payload").collect()}
    assert (rows_by_page[5].original_record_id, rows_by_page[5].original_url) == (
        rows_by_page[2].record_id,
        "http://%C3%A9/",
    )

    archives = [
        gzip.decompress(file.read_bytes()) for file in Path(out_dir).glob("*.warc.gz")
    ]
    assert (
        len(archives) == manifest_df.count() > 3
        and b"".join(archives).count(IDENTICAL_PAYLOAD_PROFILE.encode()) == 52
    )


def test_payloads_below_min_size_are_not_deduplicated(spark):
    records_df = warc.build_response_records(
        table(spark, [(n, "u", "x" * (2 + n % 2)) for n in range(4)], PAGES_SCHEMA),
        DATE,
    )
    assert collect_sorted_rows(
        warc.deduplicate(records_df, least_bytes=3).filter("record_type = 'revisit'"),
        "page_id",
    ) == [(3,)]


def test_deduplicates_third_party_archives(spark, tmp_path):
    http_header = b"HTTP/1.1 200 OK\r\n\r\n"
    records = [
        build_raw_warc_record("request", 9, b"GET /"),
        build_raw_warc_record("response", 2, http_header + b"body"),
        build_raw_warc_record("response", 1, http_header + b"body"),
        build_raw_warc_record(
            "revisit",
            3,
            http_header,
            f"WARC-Payload-Digest: {digest(b'body')}",
            "WARC-Refers-To: <urn:n:2>",
        ),
        build_raw_warc_record(
            "revisit", 4, http_header, f"WARC-Payload-Digest: {digest(b'elsewhere')}"
        ),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    loaded_df = warc.read_warc_files(
        table(spark, [(f"file:{tmp_path}/a.warc",)], "path string")
    )
    resolved_df = warc.resolve_revisits(warc.deduplicate(loaded_df))
    assert collect_sorted_rows(
        resolved_df, "record_id", "original_record_id", "payload_bytes"
    ) == [
        ("<urn:n:1>", None, 4),
        ("<urn:n:2>", "<urn:n:1>", 4),
        ("<urn:n:3>", "<urn:n:1>", 4),
        ("<urn:n:4>", None, None),
    ]


@pytest.mark.parametrize(
    "content",
    [
        b"<html>",
        b"WARC/1.1\r\n",
        build_raw_warc_record("response", 1, b"0123456789")[:-9],
    ],
)
def test_corrupt_archive_raises(content):
    with pytest.raises(ValueError):
        list(parse_records(io.BytesIO(content)))


def test_empty_input_round_trips(spark, out_dir):
    warc.write_archives(
        warc.deduplicate(
            warc.build_response_records(table(spark, [], PAGES_SCHEMA), DATE)
        ),
        out_dir,
    )
    assert warc.resolve_revisits(warc.read_archives(spark, out_dir)).collect() == []


def test_unique_payloads_are_not_shuffled(spark, like_a_cluster):
    pages_df = spark.range(0, 200, 1, 2).selectExpr(
        "id AS page_id", "string(id) AS url", "string(id % 150) AS html"
    )
    records_df = warc.deduplicate(warc.build_response_records(pages_df, DATE))
    rows = records_df.selectExpr(
        "page_id", "record_type", "spark_partition_id() AS task"
    ).collect()
    response_partitions = [
        (row.page_id, row.task) for row in rows if row.record_type == "response"
    ]
    assert len(rows) == 200 and response_partitions == [
        (page_id, page_id // 100) for page_id in range(150)
    ]
