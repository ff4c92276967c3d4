"""Register tables and views, with descriptions, in the session catalog for SQL users."""

import threading
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from scoreduel.sources.files import Folder

# Replacing a table or view is not atomic in Spark: another thread could create it between the drop and the create.
_replace_view_lock = threading.Lock()


def quoted(name: str) -> str:
    """Quote a table name, optionally database-qualified, for use in SQL."""
    return ".".join(_quote_identifier(part) for part in name.split("."))


def parquet_source(spark: SparkSession, path: str) -> str:
    """Return the SQL identifier for querying a Parquet file or folder directly."""
    return f"parquet.{_quote_identifier(Folder(spark, path).uri)}"


def replace_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    description: str,
    column_descriptions: Mapping[str, str] | None = None,
) -> DataFrame:
    """Create or replace an external table over a fully written Parquet folder. Dropping it deletes no data."""
    comments = {
        column: {"comment": text}
        for column, text in (column_descriptions or {}).items()
    }
    fields = [
        StructField(field.name, field.dataType, metadata=comments.get(field.name))
        for field in schema
    ]
    location = Folder(spark, path).uri
    with _replace_view_lock:
        spark.sql(f"DROP TABLE IF EXISTS {quoted(name)}")
        return spark.catalog.createTable(
            quoted(name), location, "parquet", StructType(fields), description
        )


def replace_view(spark: SparkSession, name: str, query: str, description: str) -> None:
    """Create or replace a catalog view. It is permanent because temporary views cannot store a description."""
    comment = description.replace("\\", "\\\\").replace("'", "\\'")
    with _replace_view_lock:
        spark.sql(
            f"CREATE OR REPLACE VIEW {quoted(name)} COMMENT '{comment}' AS {query}"
        )


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
