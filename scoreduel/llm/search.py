"""Exact top-k inner product search with term-at-a-time scoring.

Queries and corpus are split into blocks of bounded size, and each (query block, corpus block) pair is processed in
one task. The task builds an inverted index of its corpus block, accumulates each term's weighted postings into dense
score arrays and selects the top rows with a partial sort. Spark then merges the per-block results. Nothing is
broadcast or collected.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreduel.workspace import scratch_table

CORPUS_BLOCK_ROWS = 8_192
QUERY_BLOCK_ROWS = 4_096

_SCORES_PER_BATCH = 1 << 18
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "id": pa.int64(), "score": pa.int64()}
)

Postings = dict[int, tuple[np.ndarray | slice, np.ndarray]]


def quantise_vectors(
    embeddings: DataFrame, id_column: str, vector_column: str, scale: int
) -> DataFrame:
    """Quantise dense vectors to floor(scale * x) and materialise them as sparse (``id``, ``terms``, ``weights``) rows.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Duplicate ids keep the
    lexicographically greatest quantised vector. Empty vectors have no terms, and vector lengths may differ. Other
    columns are ignored.
    """
    vectors = embeddings.select(
        F.col(id_column).cast("bigint").alias("id"),
        F.col(vector_column).cast("array<double>").alias("vector"),
    )
    valid = vectors.filter(
        F.col("id").isNotNull() & F.forall("vector", lambda x: F.abs(x) < math.inf)
    )
    dense = valid.groupBy("id").agg(
        F.max(F.transform("vector", lambda x: F.floor(x * scale))).alias("dense")
    )
    terms = F.array_compact(
        F.transform("dense", lambda weight, term: F.when(weight != 0, term))
    )
    weights = F.array_remove("dense", 0)
    return scratch_table(
        dense.select("id", terms.alias("terms"), weights.alias("weights")), "vectors"
    )


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    *,
    skip_own_id: bool = True,
    query_block_rows: int = QUERY_BLOCK_ROWS,
    corpus_block_rows: int = CORPUS_BLOCK_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` corpus rows by inner product as ``query_id``, ``rank``, ``id``, ``score``.

    Both inputs must be sparse rows with unique ids and integer weights, as returned by :func:`quantise_vectors`.
    Every row is a candidate, even with a zero or negative score. Ties are broken by ascending id. A query with fewer
    than ``k`` candidates returns them all, and the result is empty if either input is. Scores are exact and clamped
    to the int64 range.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    num_query_blocks = max(1, math.ceil(queries.count() / query_block_rows))
    num_corpus_blocks = max(1, math.ceil(corpus.count() / corpus_block_rows))
    # Block pairs are compute-heavy for their byte size, so set the partition count instead of relying on AQE.
    num_partitions = min(
        2 * num_query_blocks * num_corpus_blocks,
        64 * corpus.sparkSession.sparkContext.defaultParallelism,
    )

    def group_by_block_pair(
        df: DataFrame,
        block_column: str,
        num_blocks: int,
        other_column: str,
        num_other_blocks: int,
    ):
        block = F.pmod(F.xxhash64("id"), F.lit(num_blocks)).cast("int")
        other_block = F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1)))
        replicated = df.select(
            "id",
            "terms",
            "weights",
            block.alias(block_column),
            other_block.alias(other_column),
        )
        return replicated.repartition(num_partitions, "across", "down").groupBy(
            "across", "down"
        )

    def search(query_block: pa.Table, corpus_block: pa.Table) -> pa.Table:
        return _search_block(query_block, corpus_block, k + skip_own_id)

    block_pairs = group_by_block_pair(
        queries, "down", num_query_blocks, "across", num_corpus_blocks
    ).cogroup(
        group_by_block_pair(
            corpus, "across", num_corpus_blocks, "down", num_query_blocks
        )
    )
    hits = block_pairs.applyInArrow(search, "query_id bigint, id bigint, score bigint")
    if skip_own_id:
        hits = hits.filter("id != query_id")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return hits.select("query_id", rank.alias("rank"), "id", "score").filter(
        F.col("rank") <= k
    )


def _search_block(queries: pa.Table, corpus: pa.Table, k: int) -> pa.Table:
    if not len(queries) or not len(corpus):
        return _HITS_SCHEMA.empty_table()
    corpus = corpus.sort_by("id")
    ids = corpus["id"].to_numpy()
    score_type = _narrowest_type(_max_norm(queries) * _max_norm(corpus))
    index = _build_postings(corpus, score_type)
    hits = []
    for batch in queries.to_batches(max(1, _SCORES_PER_BATCH // len(ids))):
        scores = _accumulate_scores(
            _build_postings(batch, score_type),
            index,
            np.zeros((len(batch), len(ids)), score_type),
        )
        rows, columns = _top_k_indices(scores, min(k, len(ids)))
        hit_arrays = (
            batch["id"].take(rows),
            ids[columns],
            scores[rows, columns].astype(np.int64),
        )
        hits.append(pa.record_batch(list(hit_arrays), _HITS_SCHEMA))
    return pa.Table.from_batches(hits).combine_chunks()


def _build_postings(vectors: pa.Table | pa.RecordBatch, score_type: type) -> Postings:
    """Map each term to its row indices and weights. Frequent terms use a dense, zero-filled array over all rows."""
    rows = pc.list_parent_indices(vectors["terms"]).to_numpy()
    terms = pc.list_flatten(vectors["terms"]).to_numpy()
    weights = pc.list_flatten(vectors["weights"]).to_numpy().astype(score_type)
    order = np.argsort(terms, kind="stable")
    unique_terms, starts = np.unique(terms[order], return_index=True)
    postings = {}
    for term, entries in zip(unique_terms.tolist(), np.split(order, starts[1:])):
        if 4 * len(entries) > len(vectors):
            dense_weights = np.zeros(len(vectors), score_type)
            dense_weights[rows[entries]] = weights[entries]
            postings[term] = slice(None), dense_weights
        else:
            postings[term] = rows[entries], weights[entries]
    return postings


def _accumulate_scores(
    queries: Postings, index: Postings, scores: np.ndarray
) -> np.ndarray:
    for term in queries.keys() & index.keys():
        (rows, query_weights), (columns, weights) = queries[term], index[term]
        both_sparse = isinstance(rows, np.ndarray) and isinstance(columns, np.ndarray)
        scores[
            np.ix_(rows, columns) if both_sparse else (rows, columns)
        ] += np.multiply.outer(query_weights, weights)
    if scores.dtype == object:
        return scores.clip(np.iinfo(np.int64).min, np.iinfo(np.int64).max).astype(
            np.int64
        )
    return scores


def _top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's k highest scores, breaking ties by lowest column index."""
    threshold = np.partition(scores, -k, axis=1)[:, [-k]]
    above = scores > threshold
    tied = scores == threshold
    remaining_slots = k - above.sum(axis=1, keepdims=True)
    return np.nonzero(
        above | tied & (tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots)
    )


def _max_norm(vectors: pa.Table) -> float:
    squares = pc.list_flatten(vectors["weights"]).to_numpy().astype(float) ** 2
    return math.sqrt(
        np.bincount(pc.list_parent_indices(vectors["weights"]).to_numpy(), squares).max(
            initial=1
        )
    )


def _narrowest_type(bound: float) -> type:
    """Return the fastest dtype that fits every partial sum, each bounded by the product of the two vector norms."""
    return next(
        (
            dtype
            for dtype in (np.int16, np.int32, np.int64)
            if 1.001 * bound < np.iinfo(dtype).max
        ),
        object,
    )
