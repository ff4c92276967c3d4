import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scoreduel.llm.batches import (
    get_bytes_and_offsets,
    merge_spans,
    slice_by_size,
    rebatch_by_bytes,
    rebatch_by_key,
)
from scoreduel.llm.components import LINK_SCHEMA, connected_components
from scoreduel.llm.documents import salted_join
from tests.llm.corpora import table


@given(st.lists(st.integers(0, 8)), st.integers(1, 5), st.integers(1, 6))
@settings(deadline=None)
def test_rebatch_by_key_preserves_rows_and_never_splits_a_key(
    keys, batch_rows, target_rows
):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_rows
    )
    rebatched = [
        batch["key"].to_pylist()
        for batch in rebatch_by_key(batches, "key", target_rows)
    ]
    assert sum(rebatched, []) == sorted(keys)
    assert sum(len(set(batch)) for batch in rebatched) == len(set(keys))
    assert all(len(batch) - batch.count(batch[-1]) < target_rows for batch in rebatched)


def test_slice_by_size_keeps_oversized_row_intact():
    assert list(slice_by_size(np.array([1, 0, 9, 2, 2, 0]), 4)) == [
        slice(0, 3),
        slice(3, 5),
        slice(5, 6),
    ]


def test_rebatch_by_bytes_splits_and_merges_batches():
    texts = pa.table({"text": [b"x" * size for size in (84, 84, 0, 500, 184, 4)]})
    rebatched = list(rebatch_by_bytes(texts.to_batches(3), "text", 200))
    assert [len(batch) for batch in rebatched] == [
        2,
        2,
        1,
        1,
    ] and pa.Table.from_batches(rebatched) == texts


def test_get_bytes_and_offsets_handles_sliced_array():
    data, offsets = get_bytes_and_offsets(
        pa.array([b"ab", b"", b"cde", b"f"], pa.large_binary())[1:3]
    )
    assert (data.tobytes(), offsets.tolist()) == (b"cde", [0, 0, 3])


def test_merges_overlapping_and_adjacent_spans():
    assert merge_spans([(5, 6), (0, 2), (2, 4), (1, 3)]) == [(0, 4), (5, 6)]


def test_salted_join_distributes_hot_key_and_preserves_rows(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(30_000).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0)
    )
    lookup_df = skewed_df.groupBy("key").agg(
        F.count("*").alias("uses"), F.min("id").alias("value")
    )
    joined_df = salted_join(skewed_df, lookup_df, "key", "id").filter("key = value")
    partition_sizes = [
        count
        for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 10_000


def test_connected_components_of_paths_star_and_self_loop(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
    shuffled_nodes = random.Random(1).sample(range(1_000, 2_000), 150)
    subgraphs = [
        list(pairwise(shuffled_nodes)),
        list(pairwise(range(-20, 6))),
        [(550, n) for n in range(500, 600)],
    ]
    components_df = connected_components(
        table(session, [*sum(subgraphs, []), (70, 70)], LINK_SCHEMA)
    )
    node_sets = {
        frozenset(nodes)
        for _, nodes in components_df.groupBy("component")
        .agg(F.collect_list("node"))
        .collect()
    }
    assert node_sets == {frozenset(sum(edges, ())) for edges in subgraphs} | {
        frozenset([70])
    }
