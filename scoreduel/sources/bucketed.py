"""Read and write bucketed Parquet folders, so joins and aggregations on the bucket key avoid a shuffle.

Spark stores bucketing metadata only in the catalog, so each folder is temporarily registered as an external
table while it is written or opened. Dropping that table does not delete the files.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from scoreduel.sources.files import Folder


def write_bucketed(
    rows: DataFrame, path: str, key: str, num_buckets: int, **options: object
) -> DataFrame:
    """Write a new bucketed folder and return it as a DataFrame.

    Each task writes one file per bucket it has rows for, so partition the input by key to avoid small files.
    """
    spark = rows.sparkSession
    with _temporary_table(spark) as table_name:
        writer = rows.write.format("parquet").options(
            path=Folder(spark, path).uri, **options
        )
        writer.bucketBy(num_buckets, key).sortBy(key).saveAsTable(table_name)
        return spark.table(table_name)


def read_bucketed(
    spark: SparkSession, path: str, schema: str, key: str, num_buckets: int
) -> DataFrame:
    """Read a folder written by :func:`write_bucketed` with the same key and number of buckets."""
    location = Folder(spark, path).uri.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table(spark) as table_name:
        bucket_spec = (
            f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {num_buckets} BUCKETS"
        )
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet {bucket_spec} LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"bucketed_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
