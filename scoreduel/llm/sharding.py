"""Size-balanced sharding that co-locates groups of rows, using Karmarkar-Karp differencing.

Each group starts as a partial partition with one non-empty shard. The two partial partitions with the largest spread
are repeatedly merged, pairing the largest shard of one with the smallest of the other, until one remains.

A fixed number of the largest (heavy) groups are assigned first. The rest are hashed into batches of bounded size
(the ``lot`` column) that are processed in parallel. Each batch includes a proportional share of the heavy groups'
shard loads as an extra partial partition, so that together the batches offset any imbalance those groups left.
"""

import heapq
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreduel.llm.documents import USES, salted_join
from scoreduel.operators.frames import create_dataframe
from scoreduel.operators.skew import broadcast_if_small
from scoreduel.workspace import scratch_table, shuffle_partitions

HEAVY_GROUPS_PER_SHARD = 32
GROUPS_PER_BATCH = 16_384
MAX_SHARDS = 4_096


def assign_shards(
    df: DataFrame,
    group_key: Column,
    size: Column,
    num_shards: int,
    *,
    lot_groups: int = GROUPS_PER_BATCH,
) -> DataFrame:
    """Return each input ``row`` (a struct of all columns) with its ``shard`` and ``slot``, contiguous from 0 per shard.

    Rows with the same ``group_key``, cast to string, share a shard; null is treated as the empty string. Null and
    negative sizes count as 0. A group larger than the average shard size gets its own shard and the rest are balanced.
    With too few groups, some shards stay empty. Ties are broken by group digest and slots are ordered by row hash, so
    the result is independent of input order. Duplicate rows each get a slot, and empty input returns no rows. All
    input columns are shuffled, so select only those needed.
    """
    if not 1 <= num_shards <= MAX_SHARDS:
        raise ValueError(f"There must be between 1 and {MAX_SHARDS} shards")
    digest = F.unhex(F.md5(F.coalesce(group_key.cast("string"), F.lit("")))).alias(
        "group"
    )
    sized_rows = df.select(
        F.struct("*").alias("row"),
        digest,
        F.greatest(size.cast("bigint"), F.lit(0)).alias("bytes"),
    )
    sized_rows = scratch_table(sized_rows, "sized-rows")
    groups = sized_rows.groupBy("group").agg(
        F.sum("bytes").alias("bytes"), F.count("*").alias(USES)
    )
    assignments = _assign_groups_to_shards(
        scratch_table(groups, "groups"),
        num_shards,
        max(lot_groups, HEAVY_GROUPS_PER_SHARD * num_shards),
    )
    keyed_rows = sized_rows.select(
        "row", "group", F.xxhash64(F.col("row").cast("string")).alias("order")
    )
    return _with_slots(
        salted_join(
            keyed_rows, scratch_table(assignments, "placed-groups"), "group", "order"
        ),
        num_shards,
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write :func:`assign_shards` output to a new Parquet dataset partitioned by shard, with a slot range per file."""
    sorted_rows = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_rows.write.partitionBy("shard").parquet(path)


def partition_by_differencing(
    sizes: Sequence[int], initial_loads: Sequence[float]
) -> np.ndarray:
    """Return each item's shard using the largest differencing method, starting from the given shard loads.

    A partial partition lists its non-empty shards as (total size, representative member), largest first.
    """
    num_shards = len(initial_loads)
    num_items = len(sizes)
    parents = list(range(num_items + num_shards))

    def to_heap_entry(
        partition: list[tuple[float, int]],
    ) -> tuple[float, list[tuple[float, int]]]:
        partition.sort(reverse=True)
        return (partition[-1][0] if len(partition) == num_shards else 0) - partition[0][
            0
        ], partition

    heap = [to_heap_entry([(size, item)]) for item, size in enumerate(sizes)]
    heap.append(
        to_heap_entry(
            [(load, num_items + shard) for shard, load in enumerate(initial_loads)]
        )
    )
    heapq.heapify(heap)
    while len(heap) > 1:
        left = heapq.heappop(heap)[1]
        right = heapq.heappop(heap)[1]
        # Pair each side's largest shards with the other's empty shards, then pair the rest in reverse order.
        num_left_only = num_shards - len(right)
        num_right_only = num_shards - len(left)
        merged = left[:num_left_only] + right[:num_right_only]
        for (total, member), (other_total, other_member) in zip(
            left[num_left_only:], reversed(right[num_right_only:])
        ):
            parents[min(member, other_member)] = max(member, other_member)
            merged.append((total + other_total, max(member, other_member)))
        heapq.heappush(heap, to_heap_entry(merged))

    for item in reversed(range(num_items)):
        parents[item] = parents[parents[item]]
    return np.array(parents[:num_items], np.int32) - num_items


def _assign_groups_to_shards(
    groups: DataFrame, num_shards: int, lot_groups: int
) -> DataFrame:
    num_groups, total_bytes = groups.select(F.count("*"), F.sum("bytes")).first()
    heavy_groups = (
        groups.orderBy(F.desc("bytes"), "group")
        .limit(HEAVY_GROUPS_PER_SHARD * num_shards)
        .collect()
    )
    sizes = [group["bytes"] for group in heavy_groups]
    shard_ids = partition_by_differencing(sizes, [0] * num_shards)
    loads = np.bincount(shard_ids, sizes, minlength=num_shards)
    rows = [
        (bytes(group["group"]), group[USES], shard_id)
        for group, shard_id in zip(heavy_groups, shard_ids.tolist())
    ]
    schema = f"group binary, {USES} bigint, shard int"
    heavy_assignments = create_dataframe(groups.sparkSession, rows, schema)
    light_bytes = max((total_bytes or 0) - sum(sizes), 1)

    def assign_batch(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by("group")
        group_sizes = batch["bytes"].to_pylist()
        initial_loads = (loads - loads.min()) * sum(group_sizes) / light_bytes
        return batch.select(["group", USES]).append_column(
            "shard",
            pa.array(partition_by_differencing(group_sizes, initial_loads.tolist())),
        )

    light_groups = groups.join(F.broadcast(heavy_assignments), "group", "left_anti")
    batched = light_groups.withColumn(
        "lot",
        F.pmod(F.xxhash64("group"), F.lit(max(1, math.ceil(num_groups / lot_groups)))),
    )
    return (
        batched.groupBy("lot")
        .applyInArrow(assign_batch, schema)
        .unionByName(heavy_assignments)
    )


def _with_slots(assigned: DataFrame, num_shards: int) -> DataFrame:
    """Number each shard's rows by ``order``, using hash range offsets to avoid moving a whole shard to one task."""
    range_bits = max(
        1,
        math.ceil(
            math.log2(16 * shuffle_partitions(assigned.sparkSession) / num_shards)
        ),
    )
    with_ranges = scratch_table(
        assigned.withColumn("range", F.shiftright("order", 64 - range_bits)),
        "placed-rows",
    )
    shard_window = Window.partitionBy("shard").orderBy("range")
    counts = with_ranges.groupBy("shard", "range").count()
    offsets = counts.select(
        "shard",
        "range",
        (F.sum("count").over(shard_window) - F.col("count")).alias("start"),
    )
    index_in_range = (
        F.row_number().over(
            Window.partitionBy("shard", "range").orderBy("order", "group")
        )
        - 1
    )
    with_offsets = with_ranges.join(
        broadcast_if_small(offsets, num_shards << range_bits), ["shard", "range"]
    )
    return with_offsets.select(
        "row", "shard", (F.col("start") + index_in_range).alias("slot")
    )
