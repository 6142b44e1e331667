"""Tests for writing, indexing and reading WARC archives."""

import base64
import gzip
import hashlib
import shutil
from collections import Counter

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from milemarker.llm import warc
from milemarker.llm.warc_format import parse_record
from milemarker.operators.frames import create_local_dataframe
from tests.llm.corpus import row_multiset, prose, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
LARGE, SMALL = "é" * 500, "s" * 999
# Synthetic pages. Page 6 injects a WARC header into its URL and a record boundary into its body.
ROWS = [
    *((n, f"https://example.org/{n}", LARGE) for n in (1, 2, 2, None, 30, 30)),
    *((n, None, SMALL) for n in (4, 5)),
    (6, "https://example.org/a b\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (7, "", None),
    (7, "", ""),
    (8, "https://example.org/long", prose(8, 50_000)),
    *((n, f"https://example.org/{n}", prose(n, 200)) for n in range(100, 140)),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "web archives"
    pages_df = with_conflicting_columns(
        create_local_dataframe(spark, ROWS, PAGES_SCHEMA)
    )
    warc.write_archives(pages_df, str(archive_dir), archive_bytes=5_000)
    return archive_dir


def test_all_payloads_round_trip(spark, folder):
    records_df = warc.read_records(warc.read_index(spark, str(folder)), str(folder))
    resolved_df = warc.resolve_revisits(records_df).withColumn(
        "html", F.col("payload").cast("string")
    )

    def build_expected_row(page_id, _, html):
        is_revisit = html == LARGE and page_id != 30
        return (
            page_id,
            html or "",
            *(("revisit", 30) if is_revisit else ("response", None)),
        )

    actual = row_multiset(resolved_df, "page_id", "html", "record_type", "refers_to")
    assert actual == Counter(build_expected_row(*row) for row in ROWS)


def test_index_locates_each_record_in_standard_gzip_file(spark, folder):
    index_rows = warc.read_index(spark, str(folder)).collect()
    assert len({row.archive for row in index_rows}) > 3
    assert len({row.record_id for row in index_rows}) == len(ROWS)
    for row in index_rows:
        content = (folder / row.archive).read_bytes()
        assert gzip.decompress(content).startswith(b"WARC/1.1\r\nWARC-Type: warcinfo")
        record = parse_record(content[row.offset : row.offset + row.length])
        assert (record["record_id"], record["url"]) == (row.record_id, row.url)
        if row.record_type == "response":
            assert hashlib.sha1(record["payload"]).hexdigest() == row.payload_digest


@pytest.mark.usefixtures("without_broadcasts")
def test_unique_payloads_are_not_shuffled(spark, capsys):
    pages_df = spark.range(50).selectExpr(
        "struct(id) page", "id % 9 payload_digest", "'x' payload"
    )
    responses_df = warc._exclude_revisits(
        pages_df.checkpoint(), pages_df.limit(5).drop("payload").checkpoint()
    )
    responses_df.explain()
    bypass_plan, join_plan = capsys.readouterr().out.split("SortMergeJoin")
    assert (
        "hashpartitioning(page" in join_plan
        and "hashpartitioning(page" not in bypass_plan
    )
    assert "payload#" in bypass_plan and responses_df.count() == 45


def test_only_selected_records_are_read(spark, folder):
    (folder / "left-by-a-lost-task.warc.gz").write_bytes(b"\x1f\x8b cut short")
    selected_df = warc.read_index(spark, str(folder)).filter(
        F.col("url").rlike("/1[0-3]5$")
    )
    assert set(
        row_multiset(warc.read_records(selected_df, str(folder)), "page_id")
    ) == {(n,) for n in (105, 115, 125, 135)}


def test_selected_revisit_resolves_payload_from_unselected_response(spark, folder):
    selected_df = warc.read_index(spark, str(folder)).filter(
        F.col("page_id").isin(2, 4)
    )
    pages_df = warc.read_pages(selected_df, str(folder))
    actual = row_multiset(
        pages_df, "page_id", F.col("payload").cast("string"), "refers_to"
    )
    assert actual == {(2, LARGE, 30): 2, (4, SMALL, None): 1}


def test_scanning_archives_rebuilds_index(spark, folder, tmp_path):
    index_df = warc.read_index(spark, str(folder))
    for (name,) in row_multiset(index_df, "archive"):
        shutil.copy(folder / name, tmp_path)
    assert row_multiset(warc.index_archives(spark, str(tmp_path)), "*") == row_multiset(
        index_df, "*"
    )


def make_legacy_warc_record(record_type, record_number, block=b"", *headers):
    """Build a synthetic gzipped record in the older WARC/1.0 format used by crawlers."""
    lines = [
        "WARC/1.0",
        f"WARC-Type: {record_type}",
        f"WARC-Record-ID: <urn:test:{record_number}>",
        *headers,
    ]
    header_bytes = "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode()
    return gzip.compress(header_bytes + b"\r\n\r\n" + block + b"\r\n\r\n")


def test_indexes_and_reads_legacy_crawler_archive(spark, tmp_path):
    url_header = "WARC-Target-URI:\r\n <https://example.org/>"
    type_header = "Content-Type: application/http"
    body = b"\xff not text"
    digest_header = f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(body).digest()).decode()}"
    records = [
        make_legacy_warc_record("warcinfo", 0, b"software: made up"),
        make_legacy_warc_record(
            "request", 1, b"GET / HTTP/1.1\r\n\r\n", url_header, type_header
        ),
        make_legacy_warc_record(
            "response", 2, b"HTTP/1.1 200 OK\r\n\r\n" + body, url_header, type_header
        ),
        make_legacy_warc_record(
            "revisit", 3, b"", url_header, digest_header, "WARC-Refers-To: <urn:test:2>"
        ),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(records))
    (tmp_path / "empty.warc.gz").touch()

    index_df = warc.index_archives(spark, str(tmp_path))

    expected_row = "https://example.org/", hashlib.sha1(body).hexdigest()
    assert row_multiset(index_df, "url", "payload_digest") == {expected_row: 2}
    assert [
        row.payload for row in warc.read_pages(index_df, str(tmp_path)).collect()
    ] == [body] * 2


def test_truncated_archive_error_includes_file_name(spark, tmp_path):
    (tmp_path / "short.warc.gz").write_bytes(
        make_legacy_warc_record("warcinfo", 0)[:-3]
    )
    with pytest.raises(PythonException, match="short.warc.gz cannot be indexed"):
        warc.index_archives(spark, str(tmp_path))


def test_reads_are_coalesced_across_small_gaps_up_to_max_read_size():
    distant_offset = 30 + 2 * warc.MAX_GAP_BYTES
    ranges = [
        ("a", 0, 10),
        ("a", 10 + warc.MAX_GAP_BYTES, 10),
        ("a", distant_offset, 10),
        ("a", distant_offset + 10, warc.MAX_READ_BYTES),
        ("b", 0, 10),
        ("b", 10, 10),
    ]
    locations = [
        dict(zip(("archive", "offset", "length"), byte_range)) for byte_range in ranges
    ]
    assert [len(batch) for batch in warc.coalesce_reads(locations)] == [2, 1, 1, 2]


def test_empty_input_produces_empty_index(spark, tmp_path):
    index_df = warc.write_archives(
        create_local_dataframe(spark, [], PAGES_SCHEMA), str(tmp_path)
    )
    assert (
        warc.resolve_revisits(warc.read_records(index_df, str(tmp_path))).collect()
        == []
    )
    assert warc.index_archives(spark, str(tmp_path / "no archives")).collect() == []
