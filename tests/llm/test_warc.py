"""Tests for round-tripping pages through WARC files and assembling captures from any crawler's records.

The handwritten archives in this module are synthetic, and some are deliberately corrupt.
"""

import base64
import gzip
import hashlib
import zlib
from pathlib import Path

import pytest
from geomerge.llm.warc import (
    assemble_captures,
    read_records,
    resolve_revisits,
    write_archives,
)
from geomerge.llm.warc_format import CorruptArchiveError
from geomerge.plans.joins import lookup
from tests.llm.support import LARGE_SCALE_CONF, with_conflicting_columns
from tests.support import make_df, largest_task_share


def record(
    record_type: str, record_id: str, *concurrent_to: str, block: bytes = b""
) -> bytes:
    link_headers = "".join(
        f"warc-concurrent-to:\r\n <urn:{target_id}>\r\n" for target_id in concurrent_to
    )
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: <urn:{record_id}>\r\n{link_headers}Content-Length: {len(block)}\r\n"
    return header.encode() + b"\r\n" + block + b"\r\n\r\n"


def test_payloads_round_trip_exactly_through_small_files(spark, tmp_path, settings):
    settings(LARGE_SCALE_CONF)
    payload = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"
    output_dir = str(tmp_path / "a b%20c")
    rows = [
        (None, None, payload),
        (5, "http://example.com/a b\r\nX: y", payload),
        *[(7, "", payload)] * 2,
        (8, "x", None),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, rows, "page_id bigint, url string, html string")
    )
    assert (
        write_archives(pages_df, output_dir, revisit_from_bytes=1, file_bytes=1).count()
        == 5
    )

    for file in Path(output_dir).iterdir():
        member_count, remaining = 0, file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            assert decompressor.decompress(remaining).startswith(b"WARC/1.1\r\n")
            member_count = member_count + 1
            remaining = decompressor.unused_data
        assert member_count == 3

    captures_df = resolve_revisits(
        assemble_captures(read_records(spark, output_dir))
    ).selectExpr(
        "coalesce(metadata[0].fields['page-id'], '')",
        "request.target_uri",
        "response.record_type",
        "string(coalesce(response.payload, original.response.payload))",
    )
    assert sorted(captures_df.collect()) == [
        ("", "about:blank", "revisit", payload),
        ("5", "http://example.com/a%20b%0D%0AX:%20y", "response", payload),
        ("7", "", "revisit", payload),
        ("8", "x", "response", ""),
    ]


def test_records_are_joined_regardless_of_reference_direction(spark, tmp_path):
    responses = [
        record("response", "a", block=b"A"),
        record("response", "b", "b1"),
        record("resource", "c"),
    ]
    other_records = [
        record("request", "a1", "a"),
        record("metadata", "a3", "a"),
        record("metadata", "a2", "a", "a1"),
    ]
    other_records += [
        record("request", "b1"),
        record("metadata", "b2", "b1"),
        record("request", "z1", "z"),
    ]
    (tmp_path / "one.warc").write_bytes(
        b"".join([record("warcinfo", "i"), *responses, *other_records[:2]])
    )
    (tmp_path / "two.warc.gz").write_bytes(gzip.compress(b"".join(other_records)))
    captures_df = assemble_captures(
        read_records(spark, str(tmp_path)).selectExpr(
            "*", "1 AS handle", "2 AS capture_id"
        )
    )
    result_df = captures_df.selectExpr(
        "capture_id",
        "request.record_id",
        "string(response.payload)",
        "metadata.record_id",
    )
    assert sorted(result_df.collect()) == [
        ("urn:a", "urn:a1", "A", ["urn:a2", "urn:a3"]),
        ("urn:b", "urn:b1", "", ["urn:b2"]),
        ("urn:c", None, "", []),
        ("urn:z", "urn:z1", None, []),
    ]


def test_direct_reference_takes_precedence_over_shared_id(spark, tmp_path):
    responses = [
        record("response", "a", "crawl", "b"),
        record("response", "b", "crawl"),
        record("response", "c", "c1"),
    ]
    other_records = [
        record("request", "a1", "a", "crawl"),
        record("request", "b1", "b", "crawl"),
    ]
    other_records += [
        record("request", "c1", "crawl"),
        record("metadata", "m", "crawl"),
    ]
    (tmp_path / "one.warc").write_bytes(b"".join([*responses, *other_records]))
    captures_df = assemble_captures(read_records(spark, str(tmp_path)))
    result_df = captures_df.selectExpr(
        "capture_id", "request.record_id", "metadata.record_id"
    )
    assert sorted(result_df.collect()) == [
        ("urn:a", "urn:a1", ["urn:m"]),
        ("urn:b", "urn:b1", []),
        ("urn:c", "urn:c1", []),
    ]


def test_corrupt_file_yields_valid_records_and_an_error(spark, tmp_path):
    valid_record = record("response", "a", block=b"payload")
    (tmp_path / "cut.warc").write_bytes(valid_record + valid_record[:-8])
    (tmp_path / "junk.warc").write_bytes(valid_record + b"<html>")
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(valid_record) + gzip.compress(valid_record)[:30]
    )
    bad_length_archive = valid_record + valid_record.replace(
        b"Content-Length: 7", b"Content-Length: 999999999999999"
    )
    (tmp_path / "length.warc").write_bytes(bad_length_archive)
    (tmp_path / "length.warc.gz").write_bytes(gzip.compress(bad_length_archive))
    records_df = read_records(spark, str(tmp_path))
    assert (
        records_df.groupBy("file")
        .agg({"record_id": "count", "error": "count"})
        .drop("file")
        .collect()
        == [(1, 1)] * 5
    )

    with pytest.raises(CorruptArchiveError, match="5 files are damaged"):
        assemble_captures(records_df)
    captures_df = resolve_revisits(
        assemble_captures(records_df, allow_damage=True).selectExpr(
            "*", "1 AS revisited"
        )
    )
    assert captures_df.select("capture_id", "revisited", "original").collect() == [
        ("urn:a", 1, None)
    ]


def test_skewed_join_key_is_spread_across_tasks(spark, tmp_path, settings, monkeypatch):
    settings(
        {**LARGE_SCALE_CONF, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    joined_dfs = []
    monkeypatch.setattr(
        "geomerge.llm.warc.lookup",
        lambda *args: joined_dfs.append(lookup(*args)) or joined_dfs[-1],
    )
    record_pairs = (
        record("response", f"a{i}", "crawl")
        + record("request", f"q{i}", f"a{i}", "crawl")
        for i in range(8000)
    )
    (tmp_path / "crawl.warc").write_bytes(b"".join(record_pairs))
    captures_df = assemble_captures(read_records(spark, str(tmp_path)))
    assert (
        captures_df.where("replace(request.record_id, 'q', 'a') = capture_id").count()
        == 8000
    )
    assert largest_task_share(*joined_dfs) < 0.3
