"""Skew-aware joins for tables in which one key accounts for a large share of the rows.

Heavy keys are detected by scanning only the key column. The profile affects only how work is distributed:
every row takes part in the join regardless, and without heavy keys the plan is a plain join.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreduel.schemas import COPIES
from scoreduel.workspace import run_concurrently, shuffle_partitions

MIN_HEAVY_ROWS = 1_000
MAX_HEAVY_KEYS = 1_000
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 64 << 20

# A key with MIN_HEAVY_ROWS rows has 50 expected rows in the sample, and a 1 in 30,000 chance of fewer than 25.
_SAMPLE_FRACTION = 0.05
_SALT_BUCKETS_PER_PARTITION = 4
_COPIES_PER_CHUNK = 50_000

SaltBuckets = Mapping[object, int]


@dataclass(frozen=True)
class KeyProfile:
    """Row counts for a table and its heavy keys. If ``complete`` is false, only the heaviest keys are included."""

    rows: int = 0
    heavy: Mapping[object, int] = field(default_factory=dict)
    complete: bool = True


def profile_keys(key: str, *tables: DataFrame) -> list[KeyProfile]:
    """Profile the join key of each table. Sampling finds candidate heavy keys, and only those are counted exactly.

    The sample is a fixed fraction of the rows, so heavy keys are detectable at any table size.
    """

    def profile_table(table: DataFrame) -> KeyProfile:
        sampled = (
            table.select(F.when(F.rand(0) < _SAMPLE_FRACTION, F.col(key)).alias(key))
            .groupBy(key)
            .count()
        )
        candidate_key = F.when(
            F.col("count") >= MIN_HEAVY_ROWS * _SAMPLE_FRACTION / 2, F.col(key)
        ).alias(key)
        # Count sampled rows per candidate key, and count every row under null to get the table total.
        key_counts = sampled.select(
            F.explode(F.array_distinct(F.array(F.lit(None), candidate_key))).alias(key),
            "count",
        )
        ranked = (
            key_counts.groupBy(key)
            .agg(F.sum("count").alias("rows"))
            .orderBy(F.desc("rows"), key)
        )
        (_, row_count), *candidates = ranked.limit(MAX_HEAVY_KEYS + 2).collect() or [
            (None, 0)
        ]
        if not candidates:
            return KeyProfile(row_count)
        exact_counts = (
            table.filter(
                F.col(key).isin([value for value, _ in candidates[:MAX_HEAVY_KEYS]])
            )
            .groupBy(key)
            .count()
        )
        heavy_counts = dict(
            exact_counts.filter(F.col("count") >= MIN_HEAVY_ROWS).collect()
        )
        return KeyProfile(
            row_count, heavy_counts, complete=len(candidates) <= MAX_HEAVY_KEYS
        )

    return run_concurrently(
        tables[0].sparkSession, [partial(profile_table, table) for table in tables]
    )


def plan_salt_buckets(
    spark: SparkSession, left: KeyProfile, right: KeyProfile
) -> tuple[SaltBuckets, SaltBuckets]:
    """Return each side's salt bucket count per heavy key, based on the session's shuffle partitions.

    A key is assigned tasks in proportion to its output rows. If it is heavy on both sides, the buckets form
    a grid shaped to minimise row replication.
    """
    key_counts = {
        key: (left.heavy.get(key, 1), right.heavy.get(key, 1))
        for key in {*left.heavy, *right.heavy}
    }
    output_rows = max(left.rows, right.rows) + sum(
        n_left * n_right - max(n_left, n_right)
        for n_left, n_right in key_counts.values()
    )
    left_buckets, right_buckets = {}, {}
    for key, (n_left, n_right) in key_counts.items():
        num_tasks = math.ceil(
            shuffle_partitions(spark)
            * _SALT_BUCKETS_PER_PARTITION
            * n_left
            * n_right
            / output_rows
        )
        num_left_buckets = min(
            math.ceil(math.sqrt(num_tasks * n_left / n_right)), num_tasks, n_left
        )
        num_right_buckets = min(math.ceil(num_tasks / num_left_buckets), n_right)
        if num_left_buckets > 1:
            left_buckets[key] = num_left_buckets
        if num_right_buckets > 1:
            right_buckets[key] = num_right_buckets
    return left_buckets, right_buckets


def balanced_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    profiles: Sequence[KeyProfile] | None = None,
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Inner join on ``key`` and ``also_on``, salting each heavy key in proportion to its output size.

    Each side's heavy rows are split into salt buckets and the matching rows are replicated once per bucket, so
    every pair of rows joins exactly once even if a key is heavy on both sides. The salt hashes all columns and
    blocks column pruning and predicate pushdown, so select and filter both sides first.
    """
    profiles = profiles or profile_keys(key, left, right)
    return salted_join(
        left, right, key, *plan_salt_buckets(left.sparkSession, *profiles), also_on
    )


def lookup_rows_by_key(
    table: DataFrame,
    lookup_keys: DataFrame,
    key: str,
    profile: KeyProfile | None = None,
) -> DataFrame:
    """Return the rows of ``table`` matching the distinct keys in ``lookup_keys``, plus any other lookup columns.

    Materialise ``lookup_keys`` first, as its size is measured. If it is small, ``table`` is neither profiled nor shuffled.
    """
    if fits_broadcast(lookup_keys):
        return table.join(F.broadcast(lookup_keys), key)
    return balanced_join(
        table, lookup_keys, key, [profile or profile_keys(key, table)[0], KeyProfile()]
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_buckets: SaltBuckets,
    right_buckets: SaltBuckets,
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Inner join on ``key`` and ``also_on``, salting each side with the given number of buckets per key."""
    salt_columns = []
    if left_buckets:
        left, right = _add_salt(left, right, key, left_buckets, "_left_piece")
        salt_columns.append("_left_piece")
    if right_buckets:
        right, left = _add_salt(right, left, key, right_buckets, "_right_piece")
        salt_columns.append("_right_piece")
    return left.join(right, [key, *also_on, *salt_columns]).drop(*salt_columns)


def weighted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    profiles: Sequence[KeyProfile] | None = None,
) -> DataFrame:
    """Inner join on ``key`` and return weighted rows for downstream aggregation.

    Duplicate rows of a heavy key are pre-aggregated and their counts multiplied, so the cost of a key repeated
    on both sides depends on its distinct rows rather than the product of its row counts. Select only the
    required columns first: fewer columns make the pre-aggregation more effective.
    """
    profiles = profiles or profile_keys(key, left, right)
    left = _aggregate_heavy_keys(left, key, profiles, "_left_copies")
    right = _aggregate_heavy_keys(right, key, profiles, "_right_copies")
    joined = balanced_join(left, right, key, profiles)
    copies = F.col("_left_copies") * F.col("_right_copies")
    return joined.withColumn(COPIES, copies).drop("_left_copies", "_right_copies")


def broadcast_if_small(table: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if ``row_count`` is within the limit; larger tables are shuffled."""
    return F.broadcast(table) if row_count <= MAX_BROADCAST_ROWS else table


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a table is within both the row and byte limits for broadcasting."""
    size = F.sum(F.octet_length(F.struct("*").cast("string")))
    ((row_count, total_bytes),) = table.agg(
        F.count("*"), F.coalesce(size, F.lit(0))
    ).collect()
    return row_count <= MAX_BROADCAST_ROWS and total_bytes <= MAX_BROADCAST_BYTES


def get_heavy_keys(profiles: Sequence[KeyProfile]) -> list[object]:
    """Return the sorted keys that are heavy in any of the profiled tables."""
    return sorted({value for profile in profiles for value in profile.heavy})


def expand_copies(weighted: DataFrame) -> DataFrame:
    """Explode materialised weighted rows into one row per ``copy`` (1-based), splitting large weights across tasks."""
    chunks = weighted.withColumn("_first", F.lit(1).cast("bigint"))
    is_heavy = F.col(COPIES) > _COPIES_PER_CHUNK
    if not weighted.filter(is_heavy).isEmpty():
        chunk_starts = F.explode(F.sequence("_first", COPIES, F.lit(_COPIES_PER_CHUNK)))
        heavy_chunks = chunks.filter(is_heavy).withColumn("_first", chunk_starts)
        chunks = chunks.filter(~is_heavy).unionByName(
            heavy_chunks.repartition(shuffle_partitions(weighted.sparkSession))
        )
    chunk_end = F.least(F.col("_first") + _COPIES_PER_CHUNK - 1, F.col(COPIES))
    return chunks.withColumn("copy", F.explode(F.sequence("_first", chunk_end))).drop(
        "_first", COPIES
    )


def _add_salt(
    skewed: DataFrame,
    replicated: DataFrame,
    key: str,
    buckets: SaltBuckets,
    salt_column: str,
) -> tuple[DataFrame, DataFrame]:
    bucket_map = F.create_map(
        *(F.lit(item) for entry in buckets.items() for item in entry)
    )
    num_buckets = F.coalesce(
        bucket_map.cast(f"map<{dict(skewed.dtypes)[key]}, int>")[F.col(key)], F.lit(1)
    )
    # The partition ID spreads exact duplicates across buckets and, unlike a random number, is stable across task retries.
    salt = F.pmod(F.hash(F.spark_partition_id(), "*"), num_buckets)
    all_salts = F.explode(F.sequence(F.lit(0), num_buckets - 1))
    return skewed.withColumn(salt_column, salt), replicated.withColumn(
        salt_column, all_salts
    )


def _aggregate_heavy_keys(
    rows: DataFrame, key: str, profiles: Sequence[KeyProfile], count: str
) -> DataFrame:
    def count_duplicates(df: DataFrame) -> DataFrame:
        return df.groupBy(*rows.columns).agg(F.count("*").alias(count))

    if not all(profile.complete for profile in profiles):
        return count_duplicates(rows)
    unit_weighted = rows.withColumn(count, F.lit(1).cast("bigint"))
    if not get_heavy_keys(profiles):
        return unit_weighted
    is_heavy = F.col(key).isin(get_heavy_keys(profiles))
    return unit_weighted.filter(~is_heavy).unionByName(
        count_duplicates(rows.filter(is_heavy))
    )
