import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scoreduel.llm import queries, sharding
from tests.llm.corpora import (
    assert_same_multiset,
    edge_case_documents,
    read_stored_rows,
    table,
    with_clashing_columns,
)

SCHEMA = "n int, family string, weight bigint"


def reference_differencing(sizes, num_shards):
    partitions = [[size] + [0] * (num_shards - 1) for size in sizes]
    while len(partitions) > 1:
        partitions.sort(key=lambda totals: totals[0] - totals[-1])
        partitions.append(
            sorted(
                map(sum, zip(partitions.pop(), reversed(partitions.pop()))),
                reverse=True,
            )
        )
    return partitions[0]


def check_and_sum_shards(assignments):
    """Check (group, size, shard, slot) rows for unsplit groups and contiguous slots; return sorted shard byte totals."""
    shards_by_group = defaultdict(set)
    slots_by_shard = defaultdict(list)
    totals = defaultdict(int)
    for group, size, shard, slot in assignments:
        shards_by_group[group].add(shard)
        slots_by_shard[shard].append(slot)
        totals[shard] += size or 0
    assert all(len(shards) == 1 for shards in shards_by_group.values())
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sorted(totals.values())


def test_differencing_on_known_examples():
    sizes = [8, 7, 6, 5, 4]
    assert sorted(
        np.bincount(sharding.partition_by_differencing(sizes, [0, 0]), sizes)
    ) == [14, 16]
    assert sharding.partition_by_differencing([3, 2], [10, 0]).tolist() == [1, 1]


@given(st.integers(), st.integers(1, 60), st.integers(1, 7))
@settings(deadline=None)
def test_differencing_matches_reference(seed, num_items, num_shards):
    sizes = random.Random(seed).sample(range(1, 10**12), num_items)
    totals = np.bincount(
        sharding.partition_by_differencing(sizes, [0] * num_shards),
        sizes,
        minlength=num_shards,
    )
    assert sorted(totals, reverse=True) == reference_differencing(sizes, num_shards)


def test_query_balances_shards_on_sample_data(spark, medium_folder):
    texts = dict(read_stored_rows(medium_folder, "documents", "doc_id", "text"))
    actual = queries.balanced_shards(spark, medium_folder).collect()
    assert sorted(row.doc_id for row in actual) == sorted(texts)
    totals = check_and_sum_shards(
        (texts[row.doc_id], row.size, row.shard, row.slot) for row in actual
    )
    assert len(totals) == 16 and totals[-1] - totals[0] < 100


@pytest.mark.parametrize("documents", [edge_case_documents(), []], ids=["odd", "empty"])
def test_query_handles_edge_cases(spark, tmp_path, documents):
    with_clashing_columns(table(spark, documents)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = queries.balanced_shards(spark, str(tmp_path)).collect()
    texts = [(doc_id, (text or "").encode()) for doc_id, text in documents]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts
    ]
    assert_same_multiset([(*row[:4], row.grown_shard) for row in actual], expected)
    check_and_sum_shards(
        (row.text_crc32, row.size, row.shard, row.slot) for row in actual
    )


def test_batched_assignment_balances_skewed_groups_regardless_of_row_order(
    spark, tmp_path
):
    rng = random.Random(0)
    rows = [(n, str(n), rng.randrange(1, 1_000)) for n in range(4_000)]
    rows += [(n, "a third of all rows", 500) for n in range(2_000)] + [
        (0, "heavy", 200_000),
        (0, None, None),
    ]

    def assign_shards(num_partitions):
        weighted_df = with_clashing_columns(table(spark, rows, SCHEMA, num_partitions))
        return sharding.assign_shards(
            weighted_df, F.col("family"), F.col("weight"), 8, lot_groups=500
        )

    assigned_df = assign_shards(5)
    assignments = assigned_df.select(
        "row.family", "row.weight", "shard", "slot"
    ).collect()
    *balanced, oversized = check_and_sum_shards(assignments)
    assert len(assignments) == len(rows) and oversized == 1_000_000
    assert balanced[-1] - balanced[0] < 100

    sharding.write_shards(assign_shards(2), str(tmp_path / "shards"))
    assert_same_multiset(
        spark.read.parquet(str(tmp_path / "shards"))
        .select(assigned_df.columns)
        .collect(),
        assigned_df.collect(),
    )
