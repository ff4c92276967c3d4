"""Parquet I/O for plain folders and for a dataset partitioned by quarter and clustered by score."""

import re
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from scoreduel.errors import UnsafeOverwriteError
from scoreduel.functions.statistics import sum_amounts
from scoreduel.schemas import FICO, LOAN_ID, QUARTER, UPB, VS4
from scoreduel.sources.files import Folder

_QUARTER_FOLDER = "quarter_key"

# Matches the files and folders created by a Spark write, including leftovers from an interrupted one.
_PARQUET_OUTPUT_PATTERN = re.compile(
    rf"\.?(_SUCCESS|part-[0-9]{{5,}}\b.*\.parquet)(\.crc)?|_temporary|\.spark-staging-.*|{_QUARTER_FOLDER}=x[0-9A-F]*"
)


def replace_folder(
    rows: DataFrame, path: str, *, single_file: bool = False
) -> DataFrame:
    """Overwrite a Parquet folder and return the written rows.

    ``single_file`` writes all rows in one task. Use it only for consumers that cannot read a folder.
    """
    _safe_overwrite_writer(rows.repartition(1) if single_file else rows, path).parquet(
        path
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_clustered(loans: DataFrame, path: str) -> DataFrame:
    """Overwrite a dataset partitioned by quarter and sorted by FICO and VS4, and return the written rows.

    The layout replaces indexes: partition pruning limits a lookup to one quarter, and Parquet statistics skip
    out-of-range scores. Range partitioning includes the loan ID to spread large quarters across write tasks.
    """
    sort_columns = (_QUARTER_FOLDER, FICO, VS4)
    keyed_df = loans.withColumn(_QUARTER_FOLDER, _quarter_key(F.col(QUARTER)))
    clustered_df = keyed_df.repartitionByRange(
        *sort_columns, LOAN_ID
    ).sortWithinPartitions(*sort_columns)
    _safe_overwrite_writer(clustered_df, path).partitionBy(_QUARTER_FOLDER).parquet(
        path
    )
    return (
        loans.sparkSession.read.schema(keyed_df.schema)
        .parquet(path)
        .drop(_QUARTER_FOLDER)
    )


def lookup_clustered(
    spark: SparkSession, path: str, quarter: str, min_fico: int, max_fico: int
) -> DataFrame:
    """Read one quarter's loans with a FICO score between ``min_fico`` and ``max_fico``, inclusive."""
    predicate = (F.col(_QUARTER_FOLDER) == _quarter_key(F.lit(quarter))) & F.col(
        FICO
    ).between(min_fico, max_fico)
    return spark.read.parquet(path).filter(predicate).drop(_QUARTER_FOLDER)


def range_totals(loans: DataFrame, min_fico: int, max_fico: int) -> DataFrame:
    """Return each quarter's total loan count, plus the count and balance of loans in the inclusive FICO range."""
    in_range = F.col(FICO).between(min_fico, max_fico)
    return loans.groupBy(QUARTER).agg(
        F.count("*").alias("loan_count"),
        F.count_if(in_range).alias("lookup_count"),
        sum_amounts(UPB, in_range).alias("lookup_upb"),
    )


def require_no_input_overlap(
    spark: SparkSession, output_path: str, input_paths: Iterable[str]
) -> None:
    """Raise :class:`UnsafeOverwriteError` if the output path equals or contains any input path."""
    output_prefix = f"{Folder(spark, output_path).uri}/"
    for input_path in input_paths:
        if f"{Folder(spark, input_path).uri}/".startswith(output_prefix):
            raise UnsafeOverwriteError(
                f"Refusing to write to {output_path}, which holds the input {input_path}"
            )


def _safe_overwrite_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that overwrites only Parquet output, so a mistyped path cannot delete other files."""
    names = Folder(rows.sparkSession, path).names()
    unexpected_names = [
        name for name in names if not _PARQUET_OUTPUT_PATTERN.fullmatch(name)
    ]
    if unexpected_names:
        raise UnsafeOverwriteError(
            f"Refusing to overwrite {path}, which holds {unexpected_names[0]}"
        )
    if names:
        require_no_input_overlap(
            rows.sparkSession,
            path,
            {unquote(file).rpartition("/")[0] for file in rows.inputFiles()},
        )
    return rows.write.mode("overwrite")


def _quarter_key(quarter: Column) -> Column:
    # Encode the partition value: empty strings are read back as null, and some file systems are case-insensitive.
    return F.concat(F.lit("x"), F.hex(quarter))
