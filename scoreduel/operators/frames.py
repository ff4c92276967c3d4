"""DataFrame reshaping helpers shared by the operators."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so the plan needs no Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    ).coalesce(1)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_placeholder_rows(
    df: DataFrame, keys: Iterable[Sequence], schema: str
) -> DataFrame:
    """Append one row per key with all other columns null, so keys absent from the data still appear when grouped."""
    return union_all([df, create_dataframe(df.sparkSession, keys, schema)])


def unpivot_columns(
    columns: Mapping[object, Column], name_col: str, value_col: str
) -> Column:
    """Return a generator expression that expands each row into one (name, value) row per entry in ``columns``."""
    structs = [
        F.struct(F.lit(key).alias(name_col), column.alias(value_col))
        for key, column in columns.items()
    ]
    return F.inline(F.array(*structs))


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the greatest row per key by ``order_by`` (nulls sort lowest), plus any ``extra_aggs``.

    Uses an aggregate instead of a window, so skewed keys are partially aggregated before the shuffle and
    the same code works on streaming DataFrames.
    """
    payload_cols = [column for column in df.columns if column not in (*keys, *order_by)]
    max_rows = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *payload_cols)).alias("winner"), *extra_aggs
    )
    return max_rows.select(
        *("winner.*" if column == "winner" else column for column in max_rows.columns)
    )
