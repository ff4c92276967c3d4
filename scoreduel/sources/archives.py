"""Read loan tapes from ZIP archives, represented as rows of ``archive_id`` and ``content`` (bytes or a file path).

Spark has no ZIP reader, so tasks open the archives in Python. Python only decompresses, one chunk at a time;
Spark parses the fields. A bad archive is reported without blocking the others.
"""

import io
import lzma
import struct
import uuid
import zipfile
import zlib
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import IO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scoreduel.errors import StorageError
from scoreduel.operators.skew import broadcast_if_small
from scoreduel.sources.delimited import WITHDRAWN, read_tape, filter_record_lines
from scoreduel.sources.files import Folder, StoredFile, task_file_system
from scoreduel.sources.layout import TapeLayout
from scoreduel.sources.parquet import replace_folder
from scoreduel.workspace import scratch_table, repartition_for_parallelism

# An archive's tape is its first member whose name ends with the suffix or contains the marker (case-sensitive).
TAPE_SUFFIX = ".csv"
TAPE_MARKER = "CIRT"

EXTRACTED = "extracted"
NO_TAPE = "no_tape"
UNREADABLE = "unreadable"

ArchiveContent = bytes | str | None

_CHUNK_BYTES = 4 << 20
_TAPE_FILE_TEMPLATE = "archive-%s.csv"
_TAPE_FILE_PATTERN = r"^archive--?[0-9]+\.csv$"
_SHARED_MARKER = "_outcomes/_SHARED"

# Exceptions that zipfile raises on corrupt, encrypted or unsupported content.
_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class _UnusableArchiveError(Exception):
    """Raised when an archive is unreadable or contains no tape."""

    def __init__(self, outcome: str) -> None:
        self.outcome = outcome


def read_archive_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read downloaded ZIP files as archive rows, keyed by a hash of their path.

    The rows hold file paths rather than bytes, so an archive can be much larger than a task's memory.
    """
    return _to_archive_rows(spark.read.format("binaryFile").load(path), content="path")


def stream_archive_folder(spark: SparkSession, path: str) -> DataFrame:
    """Stream ZIP files from a landing folder as archive rows with binary content. Each file is limited to 2 GB."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    return _to_archive_rows(
        spark.readStream.format("binaryFile").schema(schema).load(path),
        content="content",
    )


def list_members(archives: DataFrame) -> DataFrame:
    """List each archive's members in stored order and flag the tape. Only the ZIP central directory is read."""
    schema = "archive_id bigint, member_no int, member_name string, member_bytes bigint, is_tape boolean"
    return _map_archives(archives, _list_member_rows, schema)


def extract_tapes(archives: DataFrame, raw_folder: str) -> DataFrame:
    """Write each tape to ``raw_folder`` as ``archive-<id>.csv``, byte for byte, and return each archive's outcome.

    A file gets its final name only when complete, so task retries and reruns safely overwrite it. Tapes from
    earlier runs that this run did not extract are marked as withdrawn, which excludes them from the folder's
    ``Delivery`` without deleting any files. The outcomes are stored next to the tapes, in ``_outcomes``.

    A task fails if it cannot see the driver's ``raw_folder``, to avoid writing tapes to executor-local disk.
    """
    spark = archives.sparkSession
    folder = Folder(spark, raw_folder)
    has_existing_files = bool(folder.names())
    if not folder.has(_SHARED_MARKER):
        folder.mark(_SHARED_MARKER)
    schema = "archive_id bigint, outcome string, member_name string, tape_bytes bigint, line_count bigint"
    outcomes = _map_archives(
        repartition_for_parallelism(archives),
        partial(_extract_to_shared, folder.uri),
        schema,
    )
    outcomes = replace_folder(outcomes, f"{folder.uri}/_outcomes/report")
    if has_existing_files:
        replace_folder(
            _find_stale_tapes(folder.uri, outcomes), f"{folder.uri}/{WITHDRAWN}/names"
        )
    return outcomes


def scan_archives(
    archives: DataFrame, layout: TapeLayout
) -> tuple[DataFrame, DataFrame]:
    """Return the parsed records from all tapes, and the ``outcome`` of each failed archive.

    A ZIP member is not splittable, so one task decompresses it. Its lines are staged in a scratch table so that
    the more expensive parsing runs in parallel even if a single archive holds most of the data.
    """
    schema = "archive_id bigint, outcome string, line_no bigint, line_text string"
    unpacked = (
        repartition_for_parallelism(archives)
        .select("archive_id", "content")
        .mapInArrow(_unpack_tape_lines, schema)
    )
    lines = scratch_table(unpacked, "tape-lines")
    failures = lines.where(F.col("outcome") != EXTRACTED)
    # The checksum is verified at the end of a tape, so a large tape may emit lines before it fails.
    partial_archives = failures.where(F.col("line_no") > 1).select("archive_id")
    if partial_count := partial_archives.count():
        lines = lines.join(
            broadcast_if_small(partial_archives, partial_count),
            "archive_id",
            "left_anti",
        )
    return read_tape(
        filter_record_lines(lines).drop("outcome"), layout
    ), failures.select("archive_id", "outcome")


def _find_stale_tapes(raw_folder: str, outcomes: DataFrame) -> DataFrame:
    files = outcomes.sparkSession.read.format("binaryFile").load(
        raw_folder, recursiveFileLookup=True
    )
    file_names = files.select(F.substring_index("path", "/", -1).alias("base_name"))
    extracted = outcomes.where(F.col("outcome") == EXTRACTED).select(
        F.format_string(_TAPE_FILE_TEMPLATE, "archive_id")
    )
    return file_names.where(F.col("base_name").rlike(_TAPE_FILE_PATTERN)).subtract(
        extracted
    )


def _to_archive_rows(files: DataFrame, content: str) -> DataFrame:
    return files.select(
        F.shiftrightunsigned(F.xxhash64("path"), 1).alias("archive_id"),
        F.substring_index("path", "/", -1).alias("archive_name"),
        F.col("modificationTime").alias("landed_at"),
        F.col(content).alias("content"),
    )


def _iter_contents(batch: pa.RecordBatch) -> Iterator[tuple[int, ArchiveContent]]:
    for archive_id, content in zip(batch["archive_id"], batch["content"]):
        yield archive_id.as_py(), content.as_py()


def _map_archives(
    archives: DataFrame,
    process_archive: Callable[[int, ArchiveContent], list[tuple]],
    schema: str,
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (
                row
                for archive in _iter_contents(batch)
                for row in process_archive(*archive)
            )
            yield pa.RecordBatch.from_pylist(
                [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
            )

    return archives.select("archive_id", "content").mapInArrow(process_batches, schema)


def _open_content(content: ArchiveContent) -> IO[bytes]:
    if isinstance(content, str):
        return io.BufferedReader(StoredFile(content), _CHUNK_BYTES)
    return io.BytesIO(content)


def _find_tape(members: list[zipfile.ZipInfo]) -> zipfile.ZipInfo | None:
    tapes = (
        entry
        for entry in members
        if entry.filename.endswith(TAPE_SUFFIX) or TAPE_MARKER in entry.filename
    )
    return next(tapes, None)


@contextmanager
def _translate_corruption_errors() -> Iterator[None]:
    try:
        yield
    except _CORRUPTION_ERRORS as error:
        raise _UnusableArchiveError(UNREADABLE) from error


def _iter_member_chunks(
    archive: zipfile.ZipFile, member: zipfile.ZipInfo
) -> Iterator[bytes]:
    """Yield a member's decompressed chunks. They are unverified until the final checksum and size checks pass."""
    size = 0
    with _translate_corruption_errors(), archive.open(member) as stream:
        while chunk := stream.read(_CHUNK_BYTES):
            size += len(chunk)
            yield chunk
    if size != member.file_size:
        raise _UnusableArchiveError(UNREADABLE)


def _open_tape(content: ArchiveContent) -> tuple[str, Iterator[bytes]]:
    """Return the tape's name and chunk iterator after verifying the integrity of all other archive members."""
    source = _open_content(content)
    with _translate_corruption_errors():
        archive = zipfile.ZipFile(source)
    tape = _find_tape(archive.infolist())
    for member in archive.infolist():
        if member is not tape:
            deque(_iter_member_chunks(archive, member), maxlen=0)
    if tape is None:
        raise _UnusableArchiveError(NO_TAPE)
    return tape.filename, _iter_member_chunks(archive, tape)


def _list_member_rows(archive_id: int, content: ArchiveContent) -> list[tuple]:
    source = _open_content(content)
    try:
        members = zipfile.ZipFile(source).infolist()
    except _CORRUPTION_ERRORS:
        return []
    tape = _find_tape(members)
    return [
        (archive_id, member_no, member.filename, member.file_size, member is tape)
        for member_no, member in enumerate(members, 1)
    ]


def _extract_to_shared(
    raw_folder: str, archive_id: int, content: ArchiveContent
) -> list[tuple]:
    file_system, marker_path = task_file_system(f"{raw_folder}/{_SHARED_MARKER}")
    if not file_system.get_file_info(marker_path).is_file:
        raise StorageError(f"{raw_folder} is not shared with every executor")
    return _extract(raw_folder, archive_id, content)


def _extract(raw_folder: str, archive_id: int, content: ArchiveContent) -> list[tuple]:
    try:
        member_name, chunks = _open_tape(content)
        return [
            (
                archive_id,
                EXTRACTED,
                member_name,
                *_write_atomically(
                    chunks, raw_folder, _TAPE_FILE_TEMPLATE % archive_id
                ),
            )
        ]
    except _UnusableArchiveError as error:
        return [(archive_id, error.outcome, None, None, None)]


def _write_atomically(
    chunks: Iterator[bytes], raw_folder: str, file_name: str
) -> tuple[int, int]:
    """Write to a hidden temporary file, rename it on success, and return its byte and line counts."""
    file_system, folder = task_file_system(raw_folder)
    temp_path = f"{folder}/.{file_name}.{uuid.uuid4().hex}"
    size = 0
    newline_count = 0
    has_unterminated_line = False
    try:
        with file_system.open_output_stream(temp_path) as target:
            for chunk in chunks:
                size += target.write(chunk)
                newline_count += chunk.count(b"\n")
                has_unterminated_line = not chunk.endswith(b"\n")
    except _UnusableArchiveError:
        file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, f"{folder}/{file_name}")
    return size, newline_count + has_unterminated_line


def _unpack_tape_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each tape's numbered lines. For a failed archive, the last row has null text and the failure outcome."""

    def build_batch(
        archive_id: int, outcome: str, first_line_no: int, lines: list[str | None]
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "archive_id": pa.repeat(archive_id, len(lines)),
                "outcome": pa.repeat(outcome, len(lines)),
                "line_no": first_line_no + np.arange(len(lines), dtype=np.int64),
                "line_text": pa.array(lines, pa.string()),
            }
        )

    for archive_id, content in (
        archive for batch in batches for archive in _iter_contents(batch)
    ):
        next_line_no = 1
        try:
            for lines in _iter_line_chunks(_open_tape(content)[1]):
                yield build_batch(archive_id, EXTRACTED, next_line_no, lines)
                next_line_no += len(lines)
        except _UnusableArchiveError as error:
            yield build_batch(archive_id, error.outcome, next_line_no, [None])


def _iter_line_chunks(chunks: Iterator[bytes]) -> Iterator[list[str]]:
    def decode_lines(data: bytes) -> list[str]:
        return [
            line.removesuffix("\r")
            for line in data.decode(errors="replace").split("\n")
        ]

    remainder = b""
    for chunk in chunks:
        complete_lines, newline, remainder = (remainder + chunk).rpartition(b"\n")
        if newline:
            yield decode_lines(complete_lines)
    if remainder:
        yield decode_lines(remainder)
