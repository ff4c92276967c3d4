import math
import random

import pytest

from scoreduel.llm import queries, search
from tests.llm.corpora import (
    assert_same_multiset,
    read_stored_rows,
    table,
    with_clashing_columns,
)

SCHEMA = "vec_id bigint, embedding array<double>"


def reference_top_k(embeddings, is_query, k):
    vectors = {
        vec_id: [math.floor(64 * x) for x in vector] for vec_id, vector in embeddings
    }
    for query_id in filter(is_query, vectors):
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vector))
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        scores = {
            vec_id: max(-(2**63), min(score, 2**63 - 1))
            for vec_id, score in scores.items()
        }
        for rank, vec_id in enumerate(
            sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k], 1
        ):
            yield query_id, rank, vec_id, scores[vec_id]


def search_all(spark, embeddings, k, **block_sizes):
    embeddings_df = with_clashing_columns(table(spark, embeddings, SCHEMA))
    vectors = search.quantise_vectors(embeddings_df, "vec_id", "embedding", 64)
    return search.top_k(vectors, vectors, k, **block_sizes).collect()


def test_query_matches_brute_force(spark, medium_folder):
    expected = reference_top_k(
        read_stored_rows(medium_folder, "embeddings", "vec_id", "embedding"),
        lambda n: n % 20 == 0,
        20,
    )
    actual_df = queries.exact_neighbours(spark, medium_folder)
    assert actual_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_multiset(actual_df.collect(), expected)


@pytest.mark.parametrize("magnitude", [0.05, 40, 1e6, 1e12])
def test_blockwise_search_handles_sparse_and_tied_vectors_at_any_magnitude(
    spark, magnitude
):
    rng = random.Random(0)

    def random_sparse_vector():
        return [
            rng.uniform(-magnitude, magnitude) * (rng.random() < 1 / dim)
            for dim in range(1, 30)
        ]

    shared_vector = random_sparse_vector()
    embeddings = [
        (n, random_sparse_vector() if n % 3 else shared_vector) for n in range(-30, 120)
    ]
    actual = search_all(spark, embeddings, 7, query_block_rows=60, corpus_block_rows=40)
    assert_same_multiset(actual, reference_top_k(embeddings, lambda n: True, 7))


def test_drops_invalid_vectors_and_deduplicates_ids(spark):
    valid = [
        (1, [1.0, -1.0]),
        (2, []),
        (3, [0.0, 0.0]),
        (4, [-1.0, 0.5, 3.0]),
        (5, [0.5, 0.5]),
    ]
    invalid = [
        (6, None),
        (7, [1.0, None]),
        (8, [math.nan]),
        (9, [-math.inf, 1.0]),
        (None, [1.0]),
    ]
    duplicates = [(1, [1.0, -1.0]), (5, [0.25, 9.0])]
    assert_same_multiset(
        search_all(spark, valid + invalid + duplicates, 20),
        reference_top_k(valid, lambda n: True, 20),
    )


@pytest.mark.parametrize("embeddings", [[], [(0, [1.0])]])
def test_no_candidates(spark, embeddings):
    assert search_all(spark, embeddings, 3) == []
