"""Tests for writing and reading WARC archives. All pages and corrupt records are synthetic."""

import base64
import gzip
import hashlib
import zlib
from datetime import datetime, timezone

import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, create_df
from tickloom.llm import warc, warc_format

PAGES_SCHEMA = "page_id bigint, url string, html string"
CAPTURED_AT = datetime(2024, 3, 10, 2, tzinfo=timezone.utc)
FORGED_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n\0"
ROWS = [
    *(
        (page_id, f"http://copy.example/{page_id}", "<p>é</p>")
        for page_id in range(-5, 40)
    ),
    (None, "http://nameless.example", "<p>é</p>"),
    (50, None, None),
    (51, "http://empty.example", ""),
    (52, f"http://forged.example/{FORGED_WARC_HEADER}", FORGED_WARC_HEADER),
    (53, "http://long.example", "long " * 500_000),
]


def round_trip_warc(spark, archive_dir, rows, **options):
    responses_df = warc.build_response_records(
        with_conflicting_columns(create_df(spark, PAGES_SCHEMA, rows)), CAPTURED_AT
    )
    warc.write_archives(warc.deduplicate(responses_df, **options), str(archive_dir))
    return warc.read_archives(spark, str(archive_dir))


def test_resolve_revisits_restores_all_payloads(spark, tmp_path, as_if_large):
    records_df = round_trip_warc(
        spark, tmp_path, [*ROWS, ROWS[0], ROWS[44]], archive_bytes=500_000
    )
    resolved_df = warc.resolve_revisits(records_df, with_payloads=True)
    expected = []
    for page_id, _, html in ROWS:
        payload = (html or "").encode()
        original_id = max(
            other_id or 0
            for other_id, _, other_html in ROWS
            if (other_html or "") == (html or "")
        )
        digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        dedup_fields = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append((page_id, *dedup_fields, digest, len(payload), payload))
    columns = (
        "page_id record_type original_page_id payload_digest payload_bytes payload"
    )
    assert_same_rows(resolved_df.select(columns.split()), expected)

    records_by_page_id = {row["page_id"]: row for row in records_df.collect()}
    assert len({row["record_id"] for row in records_by_page_id.values()}) == len(ROWS)
    assert (
        records_by_page_id[0]["payload"] == b""
        and records_by_page_id[50]["url"] == "about:blank"
    )
    assert [
        records_by_page_id[0][name]
        for name in ("refers_to", "refers_to_url", "refers_to_date")
    ] == [
        records_by_page_id[39]["record_id"],
        "http://copy.example/39",
        "2024-03-10T02:00:00Z",
    ]


def test_dedup_skips_small_payloads_and_each_record_is_a_gzip_member(spark, tmp_path):
    records_df = round_trip_warc(spark, tmp_path, ROWS[43:49], min_bytes=1)
    assert_same_rows(
        records_df.filter("record_type = 'revisit'").select("page_id"), [(38,), (None,)]
    )
    [path] = tmp_path.glob("*.warc.gz")
    remaining_bytes, members = path.read_bytes(), []
    while remaining_bytes:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(remaining_bytes))
        remaining_bytes = decompressor.unused_data
    assert len(members) == 6
    for member in members:
        header, _, block = member.partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and block.endswith(b"\r\n\r\n")
        assert header.endswith(b"Content-Length: %d" % (len(block) - 4))


def test_empty_input_produces_no_records(spark, tmp_path):
    assert warc.resolve_revisits(round_trip_warc(spark, tmp_path, [])).count() == 0


def test_reads_third_party_archive_with_orphaned_revisit(spark, tmp_path):
    (tmp_path / "other.warc").write_bytes(
        b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
        b"WARC/1.0\r\nwarc-type: revisit\r\nWARC-Target-URI: http://a.example/\r\n folded\r\n"
        b"WARC-Payload-Digest: sha1:GONE\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    )
    resolved_df = warc.resolve_revisits(warc.read_archives(spark, str(tmp_path)))
    actual_df = resolved_df.select("url", "payload_bytes", "original_page_id")
    assert_same_rows(actual_df, [("http://a.example/ folded", None, None)])


@pytest.mark.parametrize(
    "damaged", [b"<html>", b"WARC/1.1\r\nContent-Length: 9\r\n\r\ncut"]
)
def test_corrupt_archive_raises_value_error(damaged):
    with pytest.raises(ValueError):
        list(warc_format.parse(damaged))


def test_large_compressed_record_ends_with_line_separator():
    record = b"x" * (1 << 24)
    compressed = warc_format.compress(record)
    assert compressed[-1] == 0 and gzip.decompress(compressed) == record
