import random
import re
from itertools import combinations

import pytest
import xxhash

from scoreduel.llm import queries, simhash
from tests.llm.corpora import (
    assert_same_multiset,
    edge_case_documents,
    random_text,
    read_stored_rows,
    table,
    with_clashing_columns,
)
from tests.support import measured_work, physical_plan


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return sum(
        1 << 63 - bit
        for bit, column in enumerate(zip(*hashes))
        if 2 * column.count("1") > len(hashes)
    )


def connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def group_by_hamming_distance(nodes, max_distance):
    return connected_components(
        nodes,
        [
            (a, b)
            for a, b in combinations(nodes, 2)
            if ((a ^ b) % 2**64).bit_count() <= max_distance
        ],
    )


def reference_groups(documents):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in documents]
    groups = group_by_hamming_distance({fp for _, fp in fingerprints}, 4)
    return [
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in fingerprints
                    if other_id is not None and other_fp in groups[fp]
                ),
                default=None,
            ),
        )
        for doc_id, fp in fingerprints
    ]


def near_duplicate_documents():
    words = random_text("original", 1_500).split()
    return [
        (n, " ".join(words[: n * 50] + ["EDIT"] + words[n * 50 :]).upper())
        for n in range(20, 0, -1)
    ]


def test_query_matches_all_pairs_reference(spark, medium_folder):
    expected = reference_groups(
        read_stored_rows(medium_folder, "documents", "doc_id", "text")
    )
    assert len({group_id for _, _, group_id in expected}) < len(
        {fp for _, fp, _ in expected}
    )
    actual = queries.simhash_groups(spark, medium_folder).collect()
    assert_same_multiset(
        actual, [(doc_id, f"{fp:016x}", group_id) for doc_id, fp, group_id in expected]
    )


def test_groups_match_reference_on_edge_cases(spark):
    documents = edge_case_documents() + near_duplicate_documents()
    actual = simhash.find_near_duplicate_groups(
        with_clashing_columns(table(spark, documents))
    ).collect()
    assert_same_multiset(
        [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual],
        reference_groups(documents),
    )


@pytest.mark.parametrize(
    ("distance", "block_size"), [(4, 256), (4, 8), (0, 8), (1, 8), (6, 64), (7, 64)]
)
def test_preserves_connectivity_in_chains_and_skewed_shards(
    spark, distance, block_size
):
    rng = random.Random(distance)

    def flip_random_bits(value, num_bits, bit_width=64):
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), num_bits))

    nodes = [rng.getrandbits(64) for _ in range(40)]
    for _ in range(400):
        nodes.append(flip_random_bits(rng.choice(nodes), distance + rng.randrange(2)))
    nodes += [flip_random_bits(nodes[0], 5, bit_width=24) for _ in range(150)]
    nodes = {node - 2**63 for node in nodes}
    edges_df = simhash.link_similar_fingerprints(
        table(spark, [(node,) for node in nodes], "node bigint"), distance, block_size
    )
    assert connected_components(nodes, edges_df.collect()) == group_by_hamming_distance(
        nodes, distance
    )


def test_splits_skewed_shard_to_avoid_quadratic_shuffle(spark):
    rng = random.Random(0)
    skewed_nodes = [rng.getrandbits(47) << 16 for _ in range(4_000)]
    # Each near-duplicate matches its original in the two bytes all nodes share and in only two of the other six.
    near_duplicates = {
        node: node ^ sum(1 << 8 * byte for byte in rng.sample(range(2, 8), 4))
        for node in skewed_nodes[:200]
    }
    nodes_df = table(
        spark,
        [(node,) for node in [*skewed_nodes, *near_duplicates.values()]],
        "node bigint",
    )
    with measured_work(spark) as metrics:
        edges = simhash.link_similar_fingerprints(nodes_df, block_size=8).collect()
    assert {*map(frozenset, edges)} == {*map(frozenset, near_duplicates.items())}
    assert metrics.rows_shuffled < len(skewed_nodes) ** 2 / 8 / 5


def test_dedup_keeps_one_document_per_group_and_preserves_columns(spark):
    documents_df = with_clashing_columns(
        table(spark, edge_case_documents() + near_duplicate_documents())
    )
    deduplicated_df = simhash.drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert_same_multiset(
        [row.doc_id for row in deduplicated_df.collect()],
        [1, 900, 903, 904, None, None, 905, 905, 906, -907],
    )


def test_texts_are_shuffled_once(spark, sample_folder):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = physical_plan(
        simhash.drop_near_duplicates(
            session.read.parquet(f"{sample_folder}/documents.parquet")
        )
    )
    assert "Exchange" not in plan[: plan.index("SortMergeJoin")]


def test_handles_empty_input_and_rejects_invalid_distance(spark):
    assert simhash.drop_near_duplicates(table(spark, [])).collect() == []
    with pytest.raises(ValueError):
        simhash.link_similar_fingerprints(
            table(spark, [], "node bigint"), max_distance=8
        )
