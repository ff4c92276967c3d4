"""Readers for pipe-delimited tape and score data, stored as files or as a table with one row per line.

Lines are split here instead of by the CSV reader, because a CSV schema cannot distinguish missing fields from
empty ones and applies the same column order to every file.
"""

import io
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreduel.functions.parsing import is_blank, is_plain_decimal, parse, split_fields
from scoreduel.operators.frames import create_dataframe, named
from scoreduel.operators.skew import broadcast_if_small, fits_broadcast
from scoreduel.schemas import SCORE_FIELDS, TAPE_FIELD_TYPES
from scoreduel.sources.files import Folder, task_file_system
from scoreduel.sources.layout import TapeLayout
from scoreduel.workspace import checkpoint

# Optional table in a delivery folder whose ``base_name`` column lists the files to exclude.
WITHDRAWN = "_withdrawn"

# Ordered from narrowest to widest: each type can hold every value of the preceding types.
_INFERRED_TYPES = ["int", "bigint", "double", "string"]
_INT, _BIGINT, _DOUBLE, _STRING = range(len(_INFERRED_TYPES))


@dataclass(frozen=True)
class Delivery:
    """A set of delimited files.

    ``headers`` contains each ``file_name`` and its first line as ``header``. ``lines`` contains the remaining
    non-blank lines as ``line_text``, including any repeated headers or trailers.
    """

    headers: DataFrame
    lines: DataFrame

    @classmethod
    def from_line_table(cls, lines_df: DataFrame) -> "Delivery":
        """Build a delivery from a table of ``file_name``, ``line_no`` (1-based) and ``line_text``."""
        headers = lines_df.filter(F.col("line_no") == 1).select(
            "file_name", F.col("line_text").alias("header")
        )
        return cls(
            headers, filter_record_lines(lines_df).select("file_name", "line_text")
        )

    @classmethod
    def from_files(
        cls, spark: SparkSession, path: str, *, header: bool = True
    ) -> "Delivery":
        """Read UTF-8 files with LF or CRLF line endings from a file, folder or glob.

        ``file_name`` is the full path. Set ``header=False`` to treat line 1 as a record in headerless tapes.
        Files listed in the folder's ``_withdrawn`` table are excluded.
        """
        file_name = F.col("_metadata.file_path").alias("file_name")
        files = (
            spark.read.format("binaryFile")
            .load(path, recursiveFileLookup=True)
            .select(file_name)
        )
        raw_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
        line = F.when(
            F.col("value").endswith("\r"), F.left("value", F.length("value") - 1)
        ).otherwise(F.col("value"))
        is_header = _is_first_line() if header else F.lit(False)
        flagged_df = raw_df.select(
            file_name, line.alias("line_text"), is_header.alias("dropped")
        )
        lines = flagged_df.filter(
            ~F.col("dropped") & ~is_blank(F.col("line_text"))
        ).drop("dropped")

        if Folder(spark, path).has(WITHDRAWN):
            names_df = spark.read.parquet(f"{path}/{WITHDRAWN}/names")
            withdrawn_df = broadcast_if_small(names_df, names_df.count())
            is_withdrawn = F.substring_index("file_name", "/", -1) == F.col("base_name")
            files, lines = (
                df.join(withdrawn_df, is_withdrawn, "left_anti")
                for df in (files, lines)
            )
        return cls(
            files.mapInArrow(_read_headers, "file_name string, header string"), lines
        )

    def lines_with(self, **header_exprs: Column) -> DataFrame:
        """Return the lines with additional columns computed once per file from its ``header``."""
        per_file = checkpoint(self.headers.select("file_name", *named(header_exprs)))
        return self.lines.join(
            F.broadcast(per_file) if fits_broadcast(per_file) else per_file,
            "file_name",
            "left",
        )


def filter_record_lines(lines_df: DataFrame) -> DataFrame:
    """Drop blank lines and the first line of each file, regardless of its content."""
    return lines_df.filter((F.col("line_no") > 1) & ~is_blank(F.col("line_text")))


def extract_tape_fields(lines: DataFrame, layout: TapeLayout) -> DataFrame:
    """Replace ``line_text`` with the layout's fields as strings; flag field count mismatches as ``misshapen``."""
    fields = {
        name: F.get("pieces", position - 1)
        for name, position in layout.positions().items()
    }
    is_malformed = F.size("pieces") != len(layout.fields)
    return (
        _split_lines_into_fields(lines)
        .withColumns(fields | {"misshapen": is_malformed})
        .drop("pieces")
    )


def extract_score_fields(delivery: Delivery) -> DataFrame:
    """Extract score fields as strings using each file's header. Duplicate names resolve to the first occurrence."""
    header_names = split_fields(F.col("header"))
    indices = {
        f"{name}_at": (F.array_position(header_names, name) - 1).cast("int")
        for name in SCORE_FIELDS
    }
    fields = {name: F.get("pieces", F.col(f"{name}_at")) for name in SCORE_FIELDS}
    return _split_lines_into_fields(delivery.lines_with(**indices)).select(
        "file_name", *named(fields)
    )


def read_tape(
    lines: DataFrame, layout: TapeLayout, types: Mapping[str, str] = TAPE_FIELD_TYPES
) -> DataFrame:
    """Parse typed tape records. Missing, empty or malformed fields become null, and no lines are dropped."""
    return _cast_fields(
        extract_tape_fields(lines, layout),
        {name: types.get(name, "string") for name in layout.positions()},
    )


def read_scores(delivery: Delivery) -> DataFrame:
    """Parse typed score records. Missing, empty or malformed fields become null, and no lines are dropped."""
    return _cast_fields(extract_score_fields(delivery), SCORE_FIELDS)


def infer_field_types(delivery: Delivery, layout: TapeLayout) -> DataFrame:
    """Infer the narrowest type that fits all values per file and field position, ignoring repeated headers."""
    # Headers can be arbitrarily long, so join only their length and hash to the lines.
    joined_df = delivery.lines_with(
        header_bytes=F.octet_length("header"), header_digest=F.sha2("header", 256)
    )
    same_size = F.octet_length("line_text").eqNullSafe(F.col("header_bytes"))
    lines = joined_df.filter(
        ~(same_size & (F.sha2("line_text", 256) == F.col("header_digest")))
    )
    exploded_df = lines.select(
        "file_name",
        F.posexplode(split_fields(F.col("line_text"))).alias("index", "piece"),
    )
    values_df = exploded_df.withColumn("value", F.trim("piece"))

    value = F.col("value")
    bigint_value = value.try_cast("bigint")
    numeric_rank = (
        F.when(value.contains("."), _DOUBLE)
        .when(bigint_value.between(-(2**31), 2**31 - 1), _INT)
        .when(bigint_value.isNotNull(), _BIGINT)
        .otherwise(_DOUBLE)
    )
    type_rank = F.when(
        value != "", F.when(is_plain_decimal(value), numeric_rank).otherwise(_STRING)
    )
    field_stats_df = (
        values_df.select(
            "file_name",
            (F.col("index") + 1).alias("field_position"),
            type_rank.alias("width"),
        )
        .groupBy("file_name", "field_position")
        .agg(
            F.count("width").alias("value_count"),
            F.coalesce(F.max("width"), F.lit(_STRING)).alias("width"),
        )
    )
    glossary = [(field.position, field.field_name) for field in layout.fields]
    glossary_df = create_dataframe(
        lines.sparkSession, glossary, "field_position int, field_name string"
    )
    return field_stats_df.join(glossary_df, "field_position", "left").select(
        "file_name",
        "field_position",
        "field_name",
        "value_count",
        F.lit(_INFERRED_TYPES)[F.col("width")].alias("inferred_type"),
    )


def infer_tape_types(delivery: Delivery, layout: TapeLayout) -> dict[str, str]:
    """Infer the narrowest type that fits each non-empty column across all files."""
    types_df = infer_field_types(delivery, layout).filter(
        (F.col("value_count") > 0) & F.col("field_name").isNotNull()
    )
    widest_type = F.max_by(
        "inferred_type",
        F.array_position(F.lit(_INFERRED_TYPES), F.col("inferred_type")),
    )
    types = dict(types_df.groupBy("field_position").agg(widest_type).collect())
    return {
        name: types[position]
        for name, position in layout.positions().items()
        if position in types
    }


def _split_lines_into_fields(lines: DataFrame) -> DataFrame:
    # The generator blocks predicate pushdown, so downstream filters reuse this split instead of recomputing it.
    fields = F.explode_outer(F.array(split_fields(F.col("line_text"))))
    return lines.withColumn("pieces", fields).drop("line_text")


def _cast_fields(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    return df.withColumns(
        {name: parse(F.col(name), sql_type) for name, sql_type in types.items()}
    )


def _is_first_line() -> Column:
    """Flag the first line of each file in a text scan: the first row of a split that starts at byte 0.

    A task reads its splits sequentially, so a change of file path marks that row. Only one integer per row is
    sent to the Python worker.
    """

    @F.arrow_udf("boolean")
    def differs_from_previous(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = np.zeros(1, np.int64)
        for batch in batches:
            hashes = np.append(hashes[-1], batch.to_numpy())
            yield pa.array(hashes[1:] != hashes[:-1])

    is_first_split = F.col("_metadata.file_block_start") == 0
    path_hash = F.when(is_first_split, F.xxhash64("_metadata.file_path")).otherwise(0)
    return is_first_split & differs_from_previous.asNondeterministic()(path_hash)


def _read_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read only the first line of each file."""

    def read_first_line(uri: str) -> str:
        file_system, path = task_file_system(unquote(uri))
        with io.TextIOWrapper(
            file_system.open_input_stream(path), "utf-8-sig", "replace", "\n"
        ) as reader:
            return reader.readline().removesuffix("\n").removesuffix("\r")

    for batch in batches:
        yield batch.append_column(
            "header",
            pa.array(map(read_first_line, batch["file_name"].to_pylist()), pa.string()),
        )
