"""Test the WARC file layout and lossless write/read round trips."""

from __future__ import annotations

import base64
import hashlib
import struct
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark.errors import PythonException

from tests.comparing import assert_same_rows, plain_rows
from tests.llm.samples import generate_text, read_table_rows, with_conflicting_columns
from tidetable.llm.queries import archived_pages, read_table
from tidetable.llm.web_archive import (
    fetch_record,
    read_archive,
    resolve_revisits,
    write_archive,
)

PAGES_SCHEMA = "page_id long, url string, html string"


def test_archived_pages_have_expected_digests_and_record_types(spark, corpus_dir):
    payloads = {
        p["page_id"]: (p["html"] or "").encode()
        for p in read_table_rows(corpus_dir, "pages")
    }
    max_id_by_payload = {
        payload: page_id for page_id, payload in sorted(payloads.items())
    }
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if max_id_by_payload[payload] == page_id
            else ("revisit", max_id_by_payload[payload])
        )
        for page_id, payload in payloads.items()
    ]
    assert_same_rows(plain_rows(archived_pages(spark, corpus_dir)), expected)


def test_round_trip_preserves_edge_case_pages(spark, tmp_path, either_join):
    warc_like_html = "a\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\né😀\x00"
    large_html = generate_text(1, 900) * 1000
    cases = [
        (1, "http://a.example/1", "copy", "revisit", 9),
        (None, "http://a.example/2", "copy", "revisit", 9),
        *[(9, "http://a.example/9", "copy", "response", None)] * 2,
        (2, None, None, "revisit", 3),
        (3, "http://a.example/?q=%20#top", "", "response", None),
        (None, "http://a.example/4", warc_like_html, "response", None),
        (-5, "http://a.example/5", large_html, "response", None),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame([case[:3] for case in cases], PAGES_SCHEMA)
    )
    path = str(tmp_path / "an archive 100%")
    write_archive(pages_df.coalesce(3), path)
    records_df = resolve_revisits(read_archive(spark, path))
    actual = plain_rows(
        records_df.select("page_id", "url", "payload", "record_type", "refers_to")
    )
    assert_same_rows(
        actual, [(*case[:2], (case[2] or "").encode(), *case[3:]) for case in cases]
    )
    with pytest.raises(FileExistsError):
        write_archive(pages_df, path)


def test_small_payloads_are_not_deduplicated_and_urls_cannot_inject_headers(
    spark, tmp_path
):
    rows = [
        (1, "http://é/a b\r\nWARC-Type: x", "abc"),
        (2, "u", "abc"),
        (3, "u", "abcd"),
        (4, "u", "abcd"),
    ]
    write_archive(
        spark.createDataFrame(rows, PAGES_SCHEMA).coalesce(1),
        str(tmp_path),
        min_revisit_bytes=4,
    )
    actual = sorted(
        plain_rows(
            read_archive(spark, str(tmp_path)).select("page_id", "record_type", "url")
        )
    )
    assert [record_type for _, record_type, _ in actual] == [
        "response",
        "response",
        "revisit",
        "response",
    ]
    assert actual[0][2] == "http://%C3%A9/a%20b%0D%0AWARC-Type:%20x"


def test_each_file_has_zstd_dictionary_and_one_frame_per_record(
    spark, corpus_dir, tmp_path
):
    pages_df = read_table(spark, corpus_dir, "pages")
    captured_at = datetime(2025, 3, 1, tzinfo=UTC)
    index = write_archive(
        pages_df, str(tmp_path), captured_at=captured_at, file_bytes=150_000
    ).collect()
    assert len({entry.file for entry in index}) > 1
    size_without_dictionary = 0
    for entry in index:
        content = (tmp_path / entry.file).read_bytes()
        magic, size = struct.unpack("<II", content[:8])
        assert magic == 0x184D2A5D
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content[8 : 8 + size])
        )
        frame = content[entry.offset : entry.offset + entry.length]
        assert (
            zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() != 0
        )
        record = zstandard.ZstdDecompressor(dictionary).decompress(
            frame, allow_extra_data=False
        )
        assert (
            record.startswith(b"WARC/1.1\r\n")
            and b"WARC-Date: 2025-03-01T00:00:00Z" in record
        )
        assert (
            fetch_record(str(tmp_path / entry.file), entry.offset).to_bytes() == record
        )
        size_without_dictionary += len(zstandard.compress(record, 6))
    assert sum(entry.length for entry in index) < 0.8 * size_without_dictionary


def test_read_ignores_orphaned_files_and_detects_truncation(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(n, "u", generate_text(n, 50)) for n in range(5)], PAGES_SCHEMA
    ).coalesce(1)
    last_entry = max(
        write_archive(pages_df, str(tmp_path)).collect(), key=lambda entry: entry.offset
    )
    content = (tmp_path / last_entry.file).read_bytes()
    (tmp_path / "lost-attempt.warc.zst").write_bytes(content)
    assert read_archive(spark, str(tmp_path)).count() == 5
    (tmp_path / last_entry.file).write_bytes(content[: last_entry.offset])
    with pytest.raises(PythonException, match="4 of its 5 records"):
        read_archive(spark, str(tmp_path)).collect()


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert (
        write_archive(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path)).collect()
        == []
    )
    assert resolve_revisits(read_archive(spark, str(tmp_path))).collect() == []
