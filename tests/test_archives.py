import zipfile
from collections import Counter
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from scoreduel.plans.extract import run_extract
from scoreduel.queries import ingestion, streams
from scoreduel.sources import archives as archive_source
from scoreduel.sources.archives import extract_tapes, read_archive_folder, scan_archives
from scoreduel.sources.delimited import Delivery, read_tape
from scoreduel.sources.files import Folder, task_file_system
from tests.portfolios import make_zip
from tests.support import assert_same_rows, unpack, unpacked_records


@pytest.fixture(scope="module")
def contents(awkward):
    return dict(
        awkward.table("tape_archives").select("archive_id", "content").collect()
    )


def test_members_are_listed_in_stored_order(spark, awkward_folder):
    members = (
        ingestion.archive_members(spark, awkward_folder)
        .filter("archive_id < 0")
        .collect()
    )
    assert {member.archive_id for member in members} == {-1, -2, -4, -5, -6, -7}
    assert sorted(
        (m.member_no, m.member_name, m.is_tape) for m in members if m.archive_id == -1
    ) == [
        (1, "notes/", False),
        (2, "notes/tapé.csv", True),
        (3, "second.csv", False),
    ]
    assert {m.member_bytes for m in members if m.member_name == "second.csv"} == {6}


def test_extracted_files_match_archive_members(awkward, contents, tmp_path, caplog):
    (tmp_path / "archive--1.csv").write_text("left by an earlier run")
    outcomes = run_extract(awkward.table("tape_archives"), str(tmp_path)).collect()

    expected_outcomes, expected_files = [], {}
    for archive_id, content in contents.items():
        outcome, name, data = unpack(content)
        expected_outcomes.append(
            (
                archive_id,
                outcome,
                name,
                name and len(data),
                name and len(data.splitlines()),
            )
        )
        if name:
            expected_files[f"archive-{archive_id}.csv"] = data
    assert_same_rows(outcomes, expected_outcomes)
    assert {
        path.name: path.read_bytes() for path in tmp_path.iterdir() if path.is_file()
    } == expected_files
    assert "unreadable" in caplog.text and "no_tape" in caplog.text


def test_rerun_replaces_previous_output_and_preserves_unrelated_files(spark, tmp_path):
    def extract_lines(contents):
        extract_tapes(
            spark.createDataFrame(
                contents.items(), "archive_id bigint, content binary"
            ),
            str(tmp_path),
        )
        return sorted(
            row.line_text
            for row in Delivery.from_files(spark, str(tmp_path)).lines.collect()
        )

    archives = {i: make_zip([("tape.csv", f"header\nloan {i}")]) for i in (1, 2, -3)}
    (tmp_path / "by-hand.csv").write_text("header\nadded")
    assert extract_lines(archives) == ["added", "loan -3", "loan 1", "loan 2"]
    assert extract_lines({1: archives[1], 2: b"not an archive"}) == ["added", "loan 1"]
    assert extract_lines({2: archives[2], 11: archives[1]}) == [
        "added",
        "loan 1",
        "loan 2",
    ]
    assert (tmp_path / "by-hand.csv").read_text() == "header\nadded"


def test_extract_fails_without_writing_when_output_dir_is_not_shared(spark, tmp_path):
    archives_df = spark.createDataFrame(
        [(1, make_zip([("t.csv", "h\n1|2")]))], "archive_id bigint, content binary"
    )
    # Omit the session's marker to simulate executors that resolve the same path on a different machine.
    with patch.object(Folder, "mark"), pytest.raises(
        Exception, match="not shared with every executor"
    ):
        extract_tapes(archives_df, str(tmp_path))
    assert not [path for path in tmp_path.iterdir() if path.is_file()]


def test_extracted_and_scanned_records_agree_on_control_characters(
    spark, sample, tmp_path
):
    # The malformed lines are synthetic test data.
    content = make_zip([("t.csv", "\x01\n1|2||A\0B|x\n\t\n\x1a")])
    archives_df = spark.createDataFrame(
        [(1, content)], "archive_id bigint, content binary"
    )
    extract_tapes(archives_df, str(tmp_path))
    extracted_df = read_tape(
        Delivery.from_files(spark, str(tmp_path)).lines, sample.layout
    ).drop("file_name")
    assert extracted_df.count() == 3
    assert_same_rows(
        extracted_df.collect(),
        scan_archives(archives_df, sample.layout)[0]
        .select(extracted_df.columns)
        .collect(),
    )


def test_late_checksum_failure_leaves_no_partial_output(spark, sample, tmp_path):
    # Synthetic archive whose last tape line is modified after the checksum is computed.
    large_zip = make_zip(
        [("t.csv", "h\n" + f"1|2|{'x' * 995}\n" * 9_000 + "last")], zipfile.ZIP_STORED
    )
    rows = [
        (1, large_zip.replace(b"last", b"lost")),
        (2, make_zip([("t.csv", "h\n1|3")])),
    ]
    archives_df = spark.createDataFrame(rows, "archive_id bigint, content binary")
    records_df, rejected_df = scan_archives(archives_df, sample.layout)
    assert (records_df.select("loan_identifier").collect(), rejected_df.collect()) == (
        [(3,)],
        [(1, "unreadable")],
    )
    extract_tapes(archives_df, str(tmp_path))
    assert [path.name for path in tmp_path.iterdir() if path.is_file()] == [
        "archive-2.csv"
    ]


def test_each_member_is_decompressed_once(tmp_path):
    content = make_zip([("readme.txt", "x"), ("t.csv", "h\n1|2")])
    with patch.object(
        zipfile.ZipFile, "open", autospec=True, side_effect=zipfile.ZipFile.open
    ) as open_spy:
        assert archive_source._extract(str(tmp_path), 1, content) == [
            (1, "extracted", "t.csv", 5, 2)
        ]
    assert open_spy.call_count == 2


def test_scan_returns_records_from_all_tapes(spark, awkward, contents):
    scanned_df = ingestion.scan_archive(spark, awkward.folder)
    assert_same_rows(
        scanned_df.collect(),
        unpacked_records(awkward, contents).select(scanned_df.columns).collect(),
    )


def test_streaming_ingest_deduplicates_archives_by_content(spark, awkward, contents):
    distinct_contents = dict(enumerate(set(contents.values())))
    record_counts = Counter()
    delinquent_counts = Counter()
    for pool_id, status in (
        unpacked_records(awkward, distinct_contents)
        .select("pool_id", "delinquency_status")
        .collect()
    ):
        record_counts[pool_id] += 1
        delinquent_counts[pool_id] += (status or "").strip(" ").isdigit() and int(
            status
        ) > 0
    expected = [
        (pool_id, count, delinquent_counts[pool_id])
        for pool_id, count in record_counts.items()
    ]
    assert_same_rows(
        streams.stream_archive_ingest(spark, awkward.folder).collect(), expected
    )


@pytest.mark.filterwarnings("ignore:Duplicate name")
def test_scans_multi_chunk_tape_from_archive_files(spark, sample, tmp_path):
    tape = "".join(f"1|{line_no}|{'é' * 40}\r\n" for line_no in range(1, 120_001))
    (tmp_path / "large.zip").write_bytes(
        make_zip([("a.txt", "x"), ("CIRT.dat", tape), ("CIRT.dat", "h\n2|2")])
    )
    (tmp_path / "error_page.zip").write_text("<html>")

    records_df, rejected_df = scan_archives(
        read_archive_folder(spark, str(tmp_path)), sample.layout
    )
    matching_count = F.count_if(
        (F.col("line_no") == F.col("loan_identifier")) & (F.col("pool_id") == 1)
    )
    assert records_df.agg(F.count("*"), matching_count).first() == (119_999, 119_999)
    assert [row.outcome for row in rejected_df.collect()] == ["unreadable"]


@pytest.mark.parametrize("as_files", [False, True])
def test_scan_tolerates_single_byte_corruption(spark, sample, tmp_path, as_files):
    # Synthetic archives, each with a different single-byte corruption.
    compression_methods = (
        zipfile.ZIP_STORED,
        zipfile.ZIP_DEFLATED,
        zipfile.ZIP_BZIP2,
        zipfile.ZIP_LZMA,
    )
    corrupt_zips = [
        valid_zip[:offset] + bytes([valid_zip[offset] ^ mask]) + valid_zip[offset + 1 :]
        for valid_zip in (
            make_zip([("é.csv", "h\n1|2\n")], method) for method in compression_methods
        )
        for offset in range(len(valid_zip))
        for mask in (0x01, 0xFF)
    ]
    archives_df = spark.createDataFrame(
        enumerate(corrupt_zips), "archive_id bigint, content binary"
    )
    if as_files:
        for i, content in enumerate(corrupt_zips):
            (tmp_path / f"{i} 100%.zip").write_bytes(content)
        archives_df = read_archive_folder(spark, str(tmp_path))
    records_df, rejected_df = scan_archives(archives_df, sample.layout)
    assert records_df.select("pool_id", "loan_identifier").distinct().collect() == [
        (1, 2)
    ]
    assert records_df.count() + rejected_df.count() == len(corrupt_zips)


def test_missing_archive_raises_instead_of_being_marked_unreadable(
    spark, sample, tmp_path
):
    archives_df = spark.createDataFrame(
        [(1, str(tmp_path / "gone.zip"))], "archive_id bigint, content string"
    )
    with pytest.raises(Exception, match="gone.zip"):
        scan_archives(archives_df, sample.layout)


@pytest.mark.parametrize(
    "uri", ["/a b/c%20#d", "file:/a b/c%20#d", "file:///a b/c%20#d"]
)
def test_local_paths_preserve_special_characters(uri):
    assert task_file_system(uri)[1] == "/a b/c%20#d"
