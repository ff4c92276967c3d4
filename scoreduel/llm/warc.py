"""Content-addressed web archive that deduplicates payloads and reconstructs WARC records with a join.

An archive is a directory with two Parquet tables. ``headers`` stores the exact bytes preceding each record's payload.
``payloads-<n>`` stores each distinct payload keyed by SHA-256, in n buckets, so that reads shuffle only the headers.
"""

import gzip
import re
from collections.abc import Iterator
from datetime import datetime, timezone
from io import BufferedReader, BytesIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreduel.errors import DataError, UnsafeOverwriteError
from scoreduel.llm.batches import BATCH_BYTES
from scoreduel.llm.documents import USES, find_skewed_keys, salted_join, utf8_bytes
from scoreduel.sources.bucketed import read_bucketed, write_bucketed
from scoreduel.sources.files import Folder, StoredFile
from scoreduel.workspace import scratch_scope, scratch_table, shuffle_partitions

MIN_REVISIT_BYTES = 100
WHOLE_FILE_BYTES = 32 << 20

_CRLF = "\r\n"
_HEADER_TERMINATOR = _CRLF * 2
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEADER_SCHEMA = "digest string, header binary, holds_payload boolean"
_PAYLOAD_SCHEMA = f"digest string, payload binary, {USES} bigint"
_RECORD_SCHEMA = "header binary, payload binary"


@scratch_scope()
def archive_pages(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write a new archive with one record per (``page_id``, ``url``, ``html``) row.

    Among identical payloads of at least ``min_revisit_bytes``, the page with the smallest id becomes the response
    record and the others become revisit records that refer to it. A page with a null id refers to a page with a
    non-null id, if one exists. Null html becomes an empty payload, a null URL becomes about:blank, and line breaks in
    URLs are percent-encoded. Duplicate rows produce duplicate records, empty input produces an empty archive, and
    other columns are ignored.
    """
    payloads = pages.select(
        "page_id", "url", utf8_bytes("html").alias("payload")
    ).withColumn("digest", _digest())
    metadata = scratch_table(
        payloads.withColumn("size", F.length("payload")).drop("payload"), "pages"
    )
    originals = metadata.groupBy("digest").agg(
        F.min("page_id").alias("original"), F.count("*").alias(USES)
    )
    joined = salted_join(
        metadata, scratch_table(originals, "originals"), "digest", "page_id"
    )
    is_revisit = (F.col("size") >= min_revisit_bytes) & ~F.col("page_id").eqNullSafe(
        F.col("original")
    )
    header = _build_page_header(is_revisit, captured_at or datetime.now(timezone.utc))
    _store(
        joined.select(
            "digest", header.alias("header"), (~is_revisit).alias("holds_payload")
        ),
        payloads,
        path,
    )


@scratch_scope()
def archive_records(records: DataFrame, path: str) -> None:
    """Write a new archive from ``header`` and ``payload`` columns, as returned by :func:`read_warc_files`.

    A revisit record without a payload resolves to the payload of the records that declare the same
    WARC-Payload-Digest, regardless of hash algorithm. Its payload stays empty if no record matches or the matching
    payloads differ. Null headers and payloads are treated as empty. Duplicate rows produce duplicate records, empty
    input produces an empty archive, and other columns are ignored.
    """
    columns = (
        F.coalesce(name, F.lit(b"")).alias(name) for name in ("header", "payload")
    )
    warc_digest = F.lower(header_field("WARC-Payload-Digest"))
    has_payload = F.col("holds_payload")
    is_reference = (
        header_field("WARC-Type").eqNullSafe("revisit")
        & warc_digest.isNotNull()
        & (F.length("payload") == 0)
    )
    df = records.select(*columns).withColumns(
        {"digest": _digest(), "declared": warc_digest, "holds_payload": ~is_reference}
    )
    metadata = scratch_table(df.drop("payload"), "records")

    stored_digest = F.when(has_payload, F.col("digest"))
    original_digest = F.when(
        F.min(stored_digest) == F.max(stored_digest), F.min(stored_digest)
    ).alias("original")
    originals = (
        metadata.groupBy("declared")
        .agg(original_digest, F.count_if(~has_payload).alias(USES))
        .filter(F.col(USES) > 0)
    )
    revisits = salted_join(
        metadata.filter(~has_payload),
        scratch_table(originals, "originals"),
        "declared",
        "header",
    ).withColumns(
        {
            "digest": F.coalesce("original", "digest"),
            "payload": F.when(F.isnull("original"), F.lit(b"")),
        }
    )
    headers = (
        metadata.filter(has_payload)
        .unionByName(revisits.drop("original", "payload"))
        .drop("declared")
    )
    _store(headers, df.filter(has_payload).unionByName(revisits.drop("original")), path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Return each record's original bytes as ``record``, with its ``header`` and resolved ``payload`` and ``digest``.

    Revisit rows include the full payload even though the record itself has none. Raises an error if a payload is
    missing or does not match its digest or its record's declared length.
    """
    payload_dirs = [
        name
        for name in Folder(spark, path).names()
        if re.fullmatch(r"payloads-\d+", name)
    ]
    if len(payload_dirs) != 1 or not Folder(spark, path).has("headers/_SUCCESS"):
        raise DataError(f"{path} is not a finished archive")
    payloads = read_bucketed(
        spark,
        f"{path}/{payload_dirs[0]}",
        _PAYLOAD_SCHEMA,
        "digest",
        int(payload_dirs[0].partition("-")[2]),
    )
    headers = spark.read.schema(_HEADER_SCHEMA).parquet(f"{path}/headers")

    # A heavily referenced payload would skew its bucket, so handle its records in a separate salted join.
    is_skewed = F.col("digest").isin(
        [digest for (digest,) in find_skewed_keys(payloads).select("digest").collect()]
    )
    bucket_joined = headers.filter(~is_skewed).join(
        payloads.drop(USES).hint("merge"), "digest", "left"
    )
    joined = bucket_joined.unionByName(
        salted_join(
            headers.filter(is_skewed), payloads.filter(is_skewed), "digest", "header"
        )
    )

    body = F.when(F.col("holds_payload"), F.col("payload")).otherwise(F.lit(b""))
    record = F.concat("header", body, F.lit(_HEADER_TERMINATOR.encode())).alias(
        "record"
    )
    reconstructed = joined.select(record, "header", "payload", "digest")
    block_bytes = (
        F.length("record")
        - F.octet_length(_warc_fields())
        - 2 * len(_HEADER_TERMINATOR)
    )
    length_matches = (
        block_bytes == header_field("Content-Length").try_cast("bigint")
    ) | (F.length("header") == 0)
    is_valid = (_digest() == F.col("digest")) & length_matches
    return reconstructed.filter(
        _assert_condition(is_valid, "A record or its payload is damaged or missing: ")
    )


def header_field(name: str) -> Column:
    """Extract a WARC field from the ``header`` column, or return null if the field is missing."""
    value = F.regexp_extract(_warc_fields(), rf"(?i)\n\Q{name}\E:[ \t]*([^\r\n]*)", 1)
    return F.nullif(value, F.lit(""))


def extract_page_id(field: str) -> Column:
    """Extract the page id from the record id in ``field``, for records written by :func:`archive_pages`."""
    return F.regexp_extract(header_field(field), r"^<urn:page:(-?\d+):", 1).try_cast(
        "bigint"
    )


def write_warc_files(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Export the ``record`` column to a new directory as standard WARC files, one per partition."""
    unterminated = F.substring(
        "record", F.lit(1), F.length("record") - len(_HEADER_TERMINATOR)
    ).cast("string")
    records.select(unterminated).write.text(
        path, compression=compression, lineSep=_HEADER_TERMINATOR
    )


def read_warc_files(
    spark: SparkSession, path: str, whole_file_bytes: int = WHOLE_FILE_BYTES
) -> DataFrame:
    """Read the ``header`` and ``payload`` of every record from plain or gzipped WARC files of any size.

    Spark loads files of up to ``whole_file_bytes`` in full. Larger files are streamed through PyArrow, which
    needs its own access to the storage, so a task buffers only a few megabytes of records at a time.
    """
    files = spark.read.format("binaryFile").load(path)
    is_small = F.col("length") <= whole_file_bytes
    small_file_records = (
        files.filter(is_small)
        .select("content")
        .mapInArrow(_parse_warc_files, _RECORD_SCHEMA)
    )
    return small_file_records.unionByName(
        files.filter(~is_small)
        .select("path")
        .mapInArrow(_parse_warc_files, _RECORD_SCHEMA)
    )


def _store(headers: DataFrame, payloads: DataFrame, path: str) -> None:
    """Write the headers and deduplicated payloads, given one row per record.

    A null payload only increments the reference count of its digest.
    """
    spark = headers.sparkSession
    if Folder(spark, path).names():
        raise UnsafeOverwriteError(
            f"An archive needs a new or empty folder, which {path} is not"
        )
    checksum = F.when(F.isnotnull("payload"), F.xxhash64("payload"))
    deduplicated = payloads.groupBy("digest").agg(
        F.first("payload", ignorenulls=True).alias("payload"),
        F.count("*").alias(USES),
        (F.min(checksum) == F.max(checksum)).alias("alike"),
    )
    verified = deduplicated.filter(
        _assert_condition(F.col("alike"), "Different payloads share a digest: ")
    ).drop("alike")
    num_buckets = shuffle_partitions(spark)
    write_bucketed(
        verified,
        f"{path}/payloads-{num_buckets}",
        "digest",
        num_buckets,
        compression="zstd",
    )
    headers.write.parquet(f"{path}/headers", compression="zstd")


def _build_page_header(is_revisit: Column, captured_at: datetime) -> Column:
    def format_record_id(id_column: str) -> Column:
        return F.format_string(
            "<urn:page:%s:%s>", id_column, F.left("digest", F.lit(16))
        )

    def format_header(start_line: str, fields: dict[str, Column]) -> Column:
        field_lines = (
            F.concat(F.lit(f"{name}: "), value.cast("string"))
            for name, value in fields.items()
        )
        return F.concat(
            F.concat_ws(_CRLF, F.lit(start_line), *field_lines),
            F.lit(_HEADER_TERMINATOR),
        )

    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.col("size"),
    }
    http_header = format_header("HTTP/1.1 200 OK", http_fields)
    url = F.replace(
        F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": format_record_id("page_id"),
        "WARC-Date": F.lit(
            f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
        ),
        "WARC-Target-URI": F.coalesce(url, F.lit("about:blank")),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, format_record_id("original")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header)
        + F.when(is_revisit, 0).otherwise(F.col("size")),
    }
    return F.concat(format_header("WARC/1.1", warc_fields), http_header).cast("binary")


def _digest() -> Column:
    return F.sha2("payload", 256)


def _warc_fields() -> Column:
    return F.substring_index(F.col("header").cast("string"), _HEADER_TERMINATOR, 1)


def _assert_condition(condition: Column, message: str) -> Column:
    return F.when(condition, True).otherwise(
        F.raise_error(F.concat(F.lit(message), "digest"))
    )


def _parse_warc_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records = (
        record
        for batch in batches
        for source in batch[0]
        for record in _iter_records(source.as_py())
    )
    for first_record in records:
        buffer, buffered_bytes = [first_record], sum(map(len, first_record))
        while buffered_bytes < BATCH_BYTES and (record := next(records, None)):
            buffer.append(record)
            buffered_bytes += sum(map(len, record))
        yield pa.record_batch(
            [pa.array(column, pa.binary()) for column in zip(*buffer)],
            ["header", "payload"],
        )


def _iter_records(source: bytes | str) -> Iterator[tuple[bytes, bytes]]:
    """Yield (header, payload) pairs from a file's contents or path.

    Records are split by their declared Content-Length, because a payload may itself look like a record.
    """
    reader = BufferedReader(
        StoredFile(source) if isinstance(source, str) else BytesIO(source), BATCH_BYTES
    )
    stream = gzip.open(reader) if reader.peek().startswith(b"\x1f\x8b") else reader
    terminator = _HEADER_TERMINATOR.encode()
    while warc_header := stream.readline():
        while not warc_header.endswith(terminator) and (line := stream.readline()):
            warc_header += line
        length_match = re.search(rb"(?i)\ncontent-length:[ \t]*(\d+)", warc_header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if (
            not length_match
            or not warc_header.startswith(b"WARC/")
            or stream.read(len(terminator)) != terminator
        ):
            raise DataError(
                f"A WARC record is malformed or cut short: {warc_header[:200]!r}"
            )
        is_http = re.search(rb"(?i)\ncontent-type: *application/http", warc_header)
        http_header = b"".join(block.partition(terminator)[:2]) if is_http else b""
        yield warc_header + http_header, block[len(http_header) :]
