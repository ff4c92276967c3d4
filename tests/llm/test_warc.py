import gzip
import hashlib
from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from scoreduel.errors import DataError, UnsafeOverwriteError
from scoreduel.llm import queries, warc
from tests.llm.corpora import (
    assert_same_multiset,
    read_stored_rows,
    table,
    with_clashing_columns,
)

SCHEMA = "page_id bigint, url string, html string"
CAPTURED_AT = datetime(2024, 5, 6, 7, 8, 9, tzinfo=timezone.utc)


def edge_case_pages():
    # The injected header line and the WARC record embedded in a page are synthetic test data.
    return [
        *((n, f"http://example.org/{n}", "é" * 50) for n in range(700, 100, -1)),
        *((1, "http://example.org/a", "x" * 99), (2, "http://example.org/b", "x" * 99)),
        *((3, None, None), (4, "", "")),
        (
            5,
            "http://a.test/\r\nContent-Length: 1\r\n\r\n",
            "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
        ),
        *[(-6, "http://example.org/twice", "y" * 100)] * 2,
        *(
            (None, "http://example.org/c", "y" * 100),
            (None, "http://example.org/d", "z" * 100),
        ),
        (7, "http://example.org/long", "<p>\x00漢</p>" * 300_000),
    ]


def reference_report(pages):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    for page_id, payload in payloads:
        original_id = min(
            (
                other_id
                for other_id, other in payloads
                if other_id is not None and other == payload
            ),
            default=None,
        )
        type_and_ref = (
            ("revisit", original_id)
            if len(payload) >= 100 and page_id != original_id
            else ("response", None)
        )
        yield page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref


def test_query_matches_reference_on_sample(spark, medium_folder):
    expected = reference_report(
        read_stored_rows(medium_folder, "pages", "page_id", "url", "html")
    )
    assert_same_multiset(
        queries.warc_round_trip(spark, medium_folder).collect(), expected
    )


@pytest.mark.parametrize("pages", [edge_case_pages(), []], ids=["odd", "empty"])
def test_query_matches_reference_on_edge_cases(spark, tmp_path, pages):
    with_clashing_columns(table(spark, pages, SCHEMA)).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert_same_multiset(
        queries.warc_round_trip(spark, str(tmp_path)).collect(), reference_report(pages)
    )


def test_record_serializes_to_expected_bytes(spark, tmp_path):
    warc.archive_pages(
        table(spark, [(7, "http://example.org/", "é!")], SCHEMA),
        str(tmp_path),
        CAPTURED_AT,
    )
    digest = hashlib.sha256("é!".encode()).hexdigest()
    assert warc.read_archive(spark, str(tmp_path)).first().record.decode() == (
        f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:7:{digest[:16]}>\r\n"
        "WARC-Date: 2024-05-06T07:08:09Z\r\nWARC-Target-URI: http://example.org/\r\n"
        f"WARC-Payload-Digest: sha256:{digest}\r\nContent-Type: application/http; msgtype=response\r\n"
        "Content-Length: 81\r\n\r\n"
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: 3\r\n\r\né!\r\n\r\n"
    )


def test_archive_deduplicates_payloads_and_round_trips_through_warc_files(
    spark, tmp_path
):
    source_dir, export_dir, reimport_dir = (
        str(tmp_path / name) for name in ("first's archive", "files", "second")
    )
    warc.archive_pages(table(spark, edge_case_pages(), SCHEMA), source_dir, CAPTURED_AT)
    assert spark.read.parquet(f"{source_dir}/payloads-*").count() == len(
        {html or "" for _, _, html in edge_case_pages()}
    )

    records_df = warc.read_archive(spark, source_dir).select("record")
    warc.write_warc_files(records_df, export_dir)
    exported = b"".join(
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "files").glob("part-*")
    )
    assert len(exported) == sum(len(row.record) for row in records_df.collect())
    warc.archive_records(warc.read_warc_files(spark, export_dir), reimport_dir)
    assert_same_multiset(
        warc.read_archive(spark, reimport_dir).collect(),
        warc.read_archive(spark, source_dir).collect(),
    )


@pytest.mark.parametrize("filled", [True, False])
def test_imported_revisits_resolve_payload_by_declared_digest(spark, tmp_path, filled):
    def make_record(warc_type, declared_digest, payload=b""):
        digest_header = (
            f"WARC-Payload-Digest: {declared_digest}\r\n" if declared_digest else ""
        )
        return (
            f"WARC/1.0\r\nWARC-Type: {warc_type}\r\n{digest_header}Content-Length: {len(payload)}\r\n\r\n".encode(),
            payload,
        )

    # The declared digests are dummy values.
    cases = filled * [
        (make_record("response", "sha1:AAAA", b"popular"), b"popular"),
        *[(make_record("revisit", "SHA1:aaaa"), b"popular")] * 600,
        (make_record("revisit", "sha1:ELSEWHERE"), b""),
        (make_record("response", None, b"undeclared"), b"undeclared"),
        (make_record("revisit", None), b""),
        (make_record("response", "sha1:TWICE", b"one"), b"one"),
        (make_record("response", "sha1:TWICE", b"other"), b"other"),
        (make_record("revisit", "sha1:TWICE"), b""),
        ((None, b"no header"), b"no header"),
        ((None, None), b""),
    ]
    records_df = table(
        spark, [record for record, _ in cases], "header binary, payload binary"
    )
    warc.archive_records(
        records_df.selectExpr("*", "1 AS digest", "2 AS declared"), str(tmp_path)
    )
    actual = (
        warc.read_archive(spark, str(tmp_path)).select("record", "payload").collect()
    )
    assert_same_multiset(
        actual,
        [
            (b"".join([*filter(None, record), b"\r\n\r\n"]), resolved_payload)
            for record, resolved_payload in cases
        ],
    )
    stored_payloads = (
        spark.read.schema("payload binary, uses bigint")
        .parquet(f"{tmp_path}/payloads-*")
        .collect()
    )
    assert_same_multiset(
        stored_payloads,
        Counter(resolved_payload for _, resolved_payload in cases).items(),
    )


@pytest.mark.parametrize("whole_file_bytes", [0, 1_000])
def test_streams_large_uncompressed_and_multi_member_gzip_files(
    spark, tmp_path, whole_file_bytes
):
    payloads = [b"", bytes(range(256)) * 20_000, b"WARC/1.1\r\n\r\n"]
    records = [
        (b"WARC/1.1\r\nContent-Length: %d\r\n\r\n" % len(payload), payload)
        for payload in payloads
    ]
    serialized = [b"".join([*record, b"\r\n\r\n"]) for record in records]
    (tmp_path / "plain 100%.warc").write_bytes(b"".join(serialized))
    (tmp_path / "zipped.warc.gz").write_bytes(b"".join(map(gzip.compress, serialized)))
    (tmp_path / "small.warc").write_bytes(serialized[0])
    session = spark.newSession()
    session.conf.set("spark.sql.sources.binaryFile.maxLength", 1_000)
    actual_df = warc.read_warc_files(session, str(tmp_path), whole_file_bytes)
    assert_same_multiset(actual_df.collect(), [*records, *records, records[0]])


def test_detects_digest_collisions_and_mismatches(spark, tmp_path, monkeypatch):
    pages_df = table(
        spark,
        [(1, "http://example.org/a", "one"), (2, "http://example.org/b", "two")],
        SCHEMA,
    )
    warc.archive_pages(pages_df, str(tmp_path / "sound"))
    monkeypatch.setattr(warc, "_digest", lambda: F.length("payload").cast("string"))
    with pytest.raises(Exception, match="Different payloads share a digest"):
        warc.archive_pages(pages_df, str(tmp_path / "colliding"))
    with pytest.raises(Exception, match="damaged or missing"):
        warc.read_archive(spark, str(tmp_path / "sound")).select("header").collect()
    with pytest.raises(DataError):
        warc.read_archive(spark, str(tmp_path / "colliding"))


def test_detects_missing_payload(spark, tmp_path):
    warc.archive_pages(
        table(spark, [(1, "http://example.org/", "one")], SCHEMA), str(tmp_path)
    )
    headers_dir = str(tmp_path / "headers")
    spark.read.parquet(headers_dir).withColumn("digest", F.lit("unknown")).write.mode(
        "append"
    ).parquet(headers_dir)
    with pytest.raises(Exception, match="damaged or missing: unknown"):
        warc.read_archive(spark, str(tmp_path)).collect()


def test_rejects_truncated_file_and_non_empty_output_dir(spark, tmp_path):
    # This record is deliberately truncated.
    (tmp_path / "cut.warc").write_bytes(
        b"WARC/1.1\r\nContent-Length: 50\r\n\r\nshort\r\n\r\n"
    )
    with pytest.raises(Exception, match="malformed or cut short"):
        warc.read_warc_files(spark, str(tmp_path)).collect()
    with pytest.raises(UnsafeOverwriteError):
        warc.archive_pages(table(spark, [], SCHEMA), str(tmp_path))
