"""SimHash near-duplicate detection using a byte-position inverted index and a count filter.

Fingerprints within Hamming distance d match in at least 8 - d of their 8 bytes. The index maps each (position, byte)
to a posting list of fingerprints, and the exact distance is computed only for pairs sharing at least 8 - d lists.

A single posting list holds 1/256 of the corpus, far too much for pairwise counting. The index is therefore sharded
on a pair's first k matching bytes, which must fall within its first d + k positions, and each shard counts matches
at the later positions. A shard skewed by near duplicates is split again on the next matching byte, up to the
guaranteed 8 - d matches.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreduel.llm.batches import lengths_to_offsets, rebatch_by_key
from scoreduel.llm.components import LINK_SCHEMA, connected_components, build_star_links
from scoreduel.llm.documents import (
    DOC_ID,
    DOC_KEY,
    USES,
    document_key,
    to_keyed_rows,
    salted_join,
    utf8_bytes,
)
from scoreduel.operators.frames import union_all
from scoreduel.operators.skew import broadcast_if_small
from scoreduel.workspace import scratch_table, shuffle_partitions

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BLOCK_SIZE = 256

_SEED = 42
_BYTES = 8
_MIN_SHARD_BYTES = 2
_SHINGLES_PER_BATCH = 1 << 15
_FINGERPRINTS_PER_BATCH = 1_024


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group near duplicates; return ``doc_id``, ``doc_key``, ``fingerprint``, ``component_id``, ``is_first`` per row.

    A group is a connected component of fingerprints linked within Hamming distance ``max_distance``. It is identified
    by its smallest document id, and ``is_first`` marks its first document. Null and blank texts have fingerprint 0 and
    are linked normally. Texts are never truncated. Null ids sort last, so ``component_id`` is null only if every id in
    the group is. Duplicate rows get identical results, empty input returns no rows, and other columns are ignored.
    """
    fingerprints = documents.select(
        document_key(), fingerprint(utf8_bytes(), shingle_words).alias("node")
    )
    fingerprints = scratch_table(fingerprints, "fingerprints")
    nodes = fingerprints.groupBy("node").agg(
        F.min(DOC_KEY).alias("first"), F.count("*").alias(USES)
    )
    nodes = scratch_table(nodes, "distinct-fingerprints")

    components = connected_components(
        link_similar_fingerprints(nodes.select("node"), max_distance)
    )
    linked_nodes = scratch_table(
        components.join(nodes.drop(USES), "node"), "linked-fingerprints"
    )
    leaders = linked_nodes.groupBy("component").agg(
        F.min("first").alias("leader"), F.count("*").alias(USES)
    )
    node_leaders = salted_join(
        linked_nodes.drop("first"),
        scratch_table(leaders, "leaders"),
        "component",
        "node",
    )
    groups = nodes.join(node_leaders, "node", "left").select(
        "node", USES, F.coalesce("leader", "first").alias("leader")
    )

    return salted_join(
        fingerprints, scratch_table(groups, "groups"), "node", DOC_KEY
    ).select(
        F.col(DOC_KEY)[DOC_ID].alias(DOC_ID),
        DOC_KEY,
        F.col("node").alias("fingerprint"),
        F.col("leader")[DOC_ID].alias("component_id"),
        (F.col(DOC_KEY) == F.col("leader")).alias("is_first"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one copy of the first document in each group from :func:`find_near_duplicate_groups`, with all columns."""
    first_keys = (
        find_near_duplicate_groups(documents, shingle_words, max_distance)
        .filter("is_first")
        .select(DOC_KEY)
    )
    # Keep the materialised key on the left so the window reuses the join's shuffle.
    first_rows = first_keys.distinct().join(to_keyed_rows(documents), DOC_KEY)
    row_number = F.row_number().over(Window.partitionBy(DOC_KEY).orderBy(DOC_KEY))
    return first_rows.withColumn("copy", row_number).filter("copy = 1").select("row.*")


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of UTF-8 bytes: the bits set in more than half of the word shingles' XXH64 hashes.

    Text is split on ASCII whitespace and only A-Z are lowercased. A text with fewer than ``shingle_words`` words
    forms a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash(text)


def link_similar_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Link the distinct fingerprints in ``node``, giving the same components as all pairs within ``max_distance`` bits.

    Shards with more than ``block_size`` fingerprints are split into blocks, and each block pair is compared in one
    ``cell``. Cells emit only spanning links, so a cluster of near duplicates yields a linear rather than quadratic
    number of links.
    """
    if not 0 <= max_distance < _BYTES:
        raise ValueError(f"Only distances below {_BYTES} bits guarantee a shared byte")
    block_pairs = _shard_fingerprints(
        fingerprints, max_distance, block_size
    ).withColumns(
        {
            "own": F.pmod(F.xxhash64("node"), "blocks"),
            "other": F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)),
        }
    )
    cell = F.xxhash64("shard", F.least("own", "other"), F.greatest("own", "other"))
    # Block pairs are compute-heavy for their byte size, so set the partition count instead of relying on AQE.
    num_partitions = shuffle_partitions(fingerprints.sparkSession)
    cells = block_pairs.select(
        cell.alias("cell"), "next_position", "missing", "node"
    ).repartition(num_partitions, "cell")
    link_partition = partial(_link_cells, max_distance=max_distance)
    return (
        cells.sortWithinPartitions("cell")
        .mapInArrow(link_partition, LINK_SCHEMA)
        .distinct()
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, shift, None)
                for shift in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])


def _shard_fingerprints(
    fingerprints: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Return one row per ``node`` and shard it belongs to, with the shard's block count in ``blocks``.

    Every pair within ``max_distance`` shares a shard in which it has at least ``missing`` matching bytes from
    ``next_position`` onward. Split depth affects only performance.
    """
    min_shared_bytes = _BYTES - max_distance
    num_fingerprints = fingerprints.count()
    members = fingerprints.select(
        "node", F.lit(0).alias("shard"), F.lit(0).alias("next_position")
    )
    final_shards = []
    for depth in range(1, min_shared_bytes + 1):
        members = _split_on_next_byte(members, max_distance + depth - 1)
        remaining_matches = min_shared_bytes - depth
        if remaining_matches and (
            depth < _MIN_SHARD_BYTES or num_fingerprints > block_size * 256**depth
        ):
            continue
        with_counts, max_blocks = _with_block_counts(
            members.withColumn("missing", F.lit(remaining_matches)), block_size
        )
        if not remaining_matches:
            # Include the shard key's last byte in the count filter, which only sees pairs that share a posting list.
            with_counts = with_counts.withColumns(
                {"next_position": F.col("next_position") - 1, "missing": F.lit(1)}
            )
        # Splitting replicates a row at most this many times, whereas block pairing replicates it once per block.
        fan_out = max_distance + 1
        if not remaining_matches or max_blocks <= fan_out:
            return union_all([*final_shards, with_counts])
        final_shards.append(with_counts.filter(F.col("blocks") <= fan_out))
        members = scratch_table(
            with_counts.filter(F.col("blocks") > fan_out), "crowd-members"
        )


def _split_on_next_byte(members: DataFrame, last_position: int) -> DataFrame:
    """Split each shard into one sub-shard per (position, byte) that could be a pair's next match."""
    position = F.explode(F.sequence("next_position", F.lit(last_position))).alias(
        "position"
    )
    shard = F.xxhash64(
        "shard", "position", F.expr("shiftright(node, 8 * position) & 255")
    )
    exploded = members.select("node", "shard", position)
    return exploded.select(
        "node", shard.alias("shard"), (F.col("position") + 1).alias("next_position")
    )


def _with_block_counts(members: DataFrame, block_size: int) -> tuple[DataFrame, int]:
    """Return the members with their shard's block count in ``blocks``, and the maximum block count."""
    block_counts = members.groupBy("shard").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    oversized = scratch_table(block_counts.filter("blocks > 1"), "crowded-shards")
    count, max_blocks = oversized.select(F.count("*"), F.max("blocks")).first()
    return (
        members.join(broadcast_if_small(oversized, count), "shard", "left").fillna(
            {"blocks": 1}
        ),
        max_blocks or 1,
    )


def _link_cells(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    links = []
    for batch in rebatch_by_key(batches, "cell", _FINGERPRINTS_PER_BATCH):
        nodes = batch["node"].to_numpy()
        pairs, match_counts = _count_shared_bytes(batch)
        left, right = np.divmod(pairs, len(nodes))
        is_candidate = match_counts >= batch["missing"].to_numpy()[left]
        left = left[is_candidate]
        right = right[is_candidate]
        within_distance = (
            np.bitwise_count((nodes[left] ^ nodes[right]).view(np.uint64))
            <= max_distance
        )
        links.append(
            build_star_links(
                nodes[left[within_distance]], nodes[right[within_distance]]
            )
        )
        if len(links) == _FINGERPRINTS_PER_BATCH:
            yield _merge_star_links(links)
            links = []
    if links:
        yield _merge_star_links(links)


def _merge_star_links(links: list[pa.RecordBatch]) -> pa.RecordBatch:
    return build_star_links(
        *(column.to_numpy() for column in pa.concat_batches(links).columns)
    )


def _count_shared_bytes(members: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return row pairs that share a posting list, encoded as left * num_rows + right, and their shared list counts."""
    nodes = members["node"].to_numpy()
    next_position = members["next_position"].to_numpy()
    cells = np.unique(members["cell"].to_numpy(), return_inverse=True)[1]
    rows, positions = np.nonzero(np.arange(_BYTES) >= next_position[:, None])
    posting_keys = (cells[rows] * _BYTES + positions) * 256 + (
        nodes[rows] >> 8 * positions & 0xFF
    )
    posting_keys, rows = np.divmod(
        np.sort(posting_keys * len(nodes) + rows), len(nodes)
    )
    rows = rows.astype(np.promote_types(np.min_scalar_type(len(nodes) ** 2), np.uint32))

    posting_indices = np.arange(len(posting_keys))
    pair_counts = (
        np.searchsorted(posting_keys, posting_keys, "right") - posting_indices - 1
    )
    offsets = lengths_to_offsets(pair_counts)
    right_indices = np.arange(offsets[-1]) + np.repeat(
        posting_indices + 1 - offsets[:-1], pair_counts
    )
    return np.unique(
        np.repeat(rows * len(nodes), pair_counts) + rows[right_indices],
        return_counts=True,
    )
