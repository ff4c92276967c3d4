"""Exact substring deduplication: remove long repeated byte strings from a corpus using suffix arrays.

A corpus-wide suffix array would be too large and is unnecessary: only suffixes that start with the same *window* of
``min_bytes`` need to be co-located. Each window has an *anchor* (a minimizer), the minimum hash of its half-length
substrings, so identical windows have identical anchors. Spark counts the anchors, drops windows with a unique anchor
and partitions the rest into buckets of bounded size. Anchors that first occur together share a bucket, so a
duplicated passage is shuffled as one segment and each bucket is highly repetitive, which suits prefix-free parsing.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreduel.llm.batches import (
    get_bytes_and_offsets,
    merge_spans,
    lengths_to_offsets,
    slice_by_size,
    rebatch_by_key,
)
from scoreduel.llm.documents import (
    DOC_ID,
    DOC_KEY,
    USES,
    document_key,
    salted_join,
    utf8_bytes,
)
from scoreduel.llm.prefix_free import rolling_hashes, build_suffix_array
from scoreduel.workspace import scratch_table, shuffle_partitions

MIN_BYTES = 400
BUCKET_BYTES = 1 << 19

_MIN_WINDOW_BYTES = 8
_WINDOWS_PER_BATCH = 1 << 16
_SORT_BATCH_BYTES = 1 << 17
_BUCKETS_PER_MERGE_GROUP = 8
_POSITION_BITS = 20
_ROUTING_COLUMNS = ("bucket", "crowded", "meetings")


def remove_repeated_strings(
    documents: DataFrame, min_bytes: int = MIN_BYTES, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that occurs more than once, within or across documents.

    Returns, per row, ``doc_id``, ``n_bytes``, the maximal ``removed`` spans (``start``, ``stop``) as UTF-8 byte
    offsets and the ``kept`` bytes, which may start or end mid-character. All occurrences are removed, including the
    first and any that overlap.

    Null text is treated as empty, and texts are never truncated. Each row is a separate document regardless of its
    id, even a null one, so duplicate rows count as repeats of each other. Empty input returns no rows, and other
    columns are ignored.
    """
    if not _MIN_WINDOW_BYTES <= min_bytes <= _WINDOWS_PER_BATCH:
        raise ValueError(
            f"min_bytes must lie between {_MIN_WINDOW_BYTES} and {_WINDOWS_PER_BATCH}"
        )
    texts = documents.select(document_key(), utf8_bytes().alias("bytes"))
    key_schema = f"{DOC_KEY} {texts.schema[DOC_KEY].dataType.simpleString()}"

    find_runs = partial(_extract_anchor_runs, min_bytes=min_bytes)
    runs = texts.mapInArrow(
        find_runs,
        f"{key_schema}, anchor bigint, start bigint, stop bigint, places bigint",
    )
    merged_runs = _merge_adjacent_runs(
        _assign_buckets(scratch_table(runs, "anchor-runs"), min_bytes, bucket_bytes)
    )

    size = (F.col("stop") - F.col("start") + min_bytes - 1).cast("int")
    segment = F.substring("bytes", F.col("start").cast("int") + 1, size)
    runs_with_text = texts.join(merged_runs, DOC_KEY).select(
        DOC_KEY, "bytes", F.inline("stretches")
    )
    segments = runs_with_text.select(
        DOC_KEY, *_ROUTING_COLUMNS, "start", size.alias("size"), segment.alias("bytes")
    )
    buckets = segments.repartition(
        shuffle_partitions(documents.sparkSession), "bucket"
    ).sortWithinPartitions("bucket")
    find_repeats = partial(
        _find_repeats,
        min_bytes=min_bytes,
        portion_bytes=min(bucket_bytes, _SORT_BATCH_BYTES),
    )
    span_schema = f"{key_schema}, start bigint, stop bigint"
    candidates = buckets.mapInArrow(
        find_repeats,
        f"meeting bigint, spans array<struct<{span_schema}, digest binary>>",
    )
    confirmed = (
        candidates.repartition("meeting")
        .sortWithinPartitions("meeting")
        .mapInArrow(_confirm_repeats, span_schema)
    )

    spans = confirmed.groupBy(DOC_KEY).agg(
        F.collect_set(F.array("start", "stop")).alias("spans")
    )
    remove_spans_udf = F.arrow_udf(
        _remove_spans, "removed array<struct<start: bigint, stop: bigint>>, kept binary"
    )
    deduplicated = texts.join(spans, DOC_KEY, "left").select(
        F.col(DOC_KEY)[DOC_ID].alias(DOC_ID),
        F.length("bytes").cast("bigint").alias("n_bytes"),
        remove_spans_udf("bytes", "spans").alias("cut"),
    )
    return deduplicated.select(DOC_ID, "n_bytes", "cut.*")


def _assign_buckets(runs: DataFrame, min_bytes: int, bucket_bytes: int) -> DataFrame:
    """Assign a bucket to each run whose anchor occurs more than once.

    A skewed anchor (``crowded``) is salted across many small buckets, whose results are later reconciled in merge
    groups of bounded size. ``meetings`` holds the number of merge groups.
    """
    position_in_doc = F.pmod(
        F.floor(F.col("start") / min_bytes), F.lit(1 << _POSITION_BITS)
    )
    anchors = runs.groupBy("anchor").agg(
        F.sum("places").alias(USES),
        F.sum(F.col("stop") - F.col("start") + min_bytes).alias("load"),
        F.min(F.shiftleft(F.xxhash64(DOC_KEY), _POSITION_BITS) + position_in_doc).alias(
            "first_place"
        ),
    )
    first_doc_hash = F.shiftright("first_place", _POSITION_BITS)
    cumulative_window = (
        Window.partitionBy(first_doc_hash)
        .orderBy("first_place", "anchor")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    repeated_anchors = anchors.filter(F.col(USES) > 1).select(
        "anchor",
        USES,
        F.xxhash64(
            first_doc_hash,
            F.floor(F.sum("load").over(cumulative_window) / bucket_bytes),
        ).alias("bucket"),
        F.ceil(F.col("load") / bucket_bytes).alias("meetings"),
    )
    salt = F.xxhash64(DOC_KEY, "start")
    routed = salted_join(
        runs.drop("places"),
        scratch_table(repeated_anchors, "repeated-anchors"),
        "anchor",
        salt,
    )
    skewed_anchor = F.when(F.col("meetings") > 1, F.col("anchor"))
    salted_bucket = F.xxhash64(
        "anchor", F.pmod(salt, F.col("meetings") * _BUCKETS_PER_MERGE_GROUP)
    )
    bucket = F.nvl2(skewed_anchor, salted_bucket, F.col("bucket")).alias("bucket")
    return routed.select(
        DOC_KEY,
        "start",
        "stop",
        bucket,
        F.coalesce(skewed_anchor, F.lit(0)).alias("crowded"),
        "meetings",
    )


def _merge_adjacent_runs(runs: DataFrame) -> DataFrame:
    """Merge adjacent runs assigned to the same bucket and collect them per document."""
    run_window = Window.partitionBy(DOC_KEY, *_ROUTING_COLUMNS).orderBy("start", "stop")
    is_segment_start = ~F.lag("stop").over(run_window).eqNullSafe(F.col("start"))
    flagged = runs.repartition(DOC_KEY).distinct().withColumn("opens", is_segment_start)
    numbered = flagged.withColumn("stretch", F.count_if("opens").over(run_window))
    bounds = F.min("start").alias("start"), F.max("stop").alias("stop")
    merged = numbered.groupBy(DOC_KEY, *_ROUTING_COLUMNS, "stretch").agg(*bounds)
    return merged.groupBy(DOC_KEY).agg(
        F.collect_list(F.struct(*_ROUTING_COLUMNS, "start", "stop")).alias("stretches")
    )


def _extract_anchor_runs(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of consecutive windows with the same anchor, counting its occurrences in ``places``."""
    for batch in batches:
        data, offsets = get_bytes_and_offsets(batch["bytes"])
        chunk_starts = range(0, len(data) - min_bytes + 1, _WINDOWS_PER_BATCH)
        chunk_runs = [
            _compute_runs_from_offset(chunk_start, data, offsets, min_bytes)
            for chunk_start in chunk_starts
        ]
        if chunk_runs:
            rows, *columns = map(np.concatenate, zip(*chunk_runs))
            yield pa.record_batch(
                [batch[DOC_KEY].take(rows), *columns],
                [DOC_KEY, "anchor", "start", "stop", "places"],
            )


def _compute_runs_from_offset(
    chunk_start: int, data: np.ndarray, offsets: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, ...]:
    hashes = rolling_hashes(
        data[chunk_start : chunk_start + _WINDOWS_PER_BATCH + min_bytes - 1],
        min_bytes // 2,
    )
    # Pack the position into the low bits so ties resolve to the leftmost offset, the same in identical windows.
    minimizers = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    covered = 1
    hashes_per_window = min_bytes - min_bytes // 2 + 1
    while step := min(covered, hashes_per_window - covered):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step

    is_boundary = np.append(True, minimizers[1:] != minimizers[:-1])
    local_offsets = (
        offsets[
            slice(
                *np.searchsorted(
                    offsets, [chunk_start, chunk_start + len(minimizers) + min_bytes]
                )
            )
        ]
        - chunk_start
    )
    split_points = np.concatenate([local_offsets, local_offsets - min_bytes + 1])
    is_boundary[
        split_points[(split_points >= 0) & (split_points < len(minimizers))]
    ] = True
    starts = np.flatnonzero(is_boundary)
    anchors = hashes[minimizers[starts] & (1 << _POSITION_BITS) - 1].view(np.int64)
    starts, stops = chunk_start + starts, chunk_start + np.append(
        starts[1:], len(minimizers)
    )
    rows = np.searchsorted(offsets, starts, "right") - 1
    within_doc = starts + min_bytes <= offsets[rows + 1]

    # Merge runs with equal anchors: periodic text shifts its anchor every period and would emit a row each time.
    run_indices = np.flatnonzero(
        np.append(
            True, (np.diff(anchors) != 0) | (np.diff(rows) != 0) | np.diff(within_doc)
        )
    )
    counts = np.diff(run_indices, append=len(starts))[within_doc[run_indices]]
    run_indices = run_indices[within_doc[run_indices]]
    doc_starts = offsets[rows[run_indices]]
    return (
        rows[run_indices],
        anchors[run_indices],
        starts[run_indices] - doc_starts,
        stops[run_indices + counts - 1] - doc_starts,
        counts,
    )


def _find_repeats(
    batches: Iterator[pa.RecordBatch], min_bytes: int, portion_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Build suffix arrays over whole buckets and emit the spans where adjacent suffixes match.

    A window with a skewed anchor may have its duplicate in another bucket. Each distinct such window is therefore
    also emitted with a 128-bit digest, which determines its merge group (``meeting``).
    """
    for segments in rebatch_by_key(batches, "bucket", portion_bytes, "size"):
        data, offsets = get_bytes_and_offsets(segments["bytes"])
        suffixes, matches_next = build_suffix_array(data, offsets, min_bytes)
        byte_to_segment = np.repeat(np.arange(len(segments)), np.diff(offsets))
        buckets, skewed_anchors, num_merge_groups, segment_starts = (
            segments[name].to_numpy() for name in (*_ROUTING_COLUMNS, "start")
        )

        is_repeated = np.zeros(len(data), bool)
        is_repeated[suffixes] = np.append(matches_next, False) | np.append(
            False, matches_next
        )
        starts, stops = (
            np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
        )

        candidate_starts = suffixes[
            np.append(True, ~matches_next)
            & (num_merge_groups > 1)[byte_to_segment[suffixes]]
        ]
        text, rows = data.tobytes(), byte_to_segment[candidate_starts]
        digests = [
            xxhash.xxh3_128_digest(text[start : start + min_bytes])
            for start in candidate_starts.tolist()
        ]
        candidate_groups = (
            skewed_anchors[rows]
            + np.frombuffer(b"".join(digests), np.int64)[::2] % num_merge_groups[rows]
        )

        merge_groups = np.append(buckets[byte_to_segment[starts]], candidate_groups)
        rows = np.append(byte_to_segment[starts], rows)
        spans = {
            DOC_KEY: segments[DOC_KEY].take(rows),
            "start": np.append(starts, candidate_starts)
            + (segment_starts - offsets[:-1])[rows],
            "stop": np.append(stops - 1, candidate_starts)
            + (segment_starts - offsets[:-1])[rows]
            + min_bytes,
            "digest": pa.array([None] * len(starts) + digests, segments["bytes"].type),
        }
        yield _collect_spans_by_merge_group(merge_groups, pa.record_batch(spans))


def _collect_spans_by_merge_group(
    merge_groups: np.ndarray, spans: pa.RecordBatch
) -> pa.RecordBatch:
    unique_groups, counts = np.unique(merge_groups, return_counts=True)
    span_lists = pa.ListArray.from_arrays(
        lengths_to_offsets(counts),
        spans.take(np.argsort(merge_groups)).to_struct_array(),
    )
    return pa.record_batch({"meeting": unique_groups, "spans": span_lists})


def _confirm_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit spans repeated within a bucket, plus windows whose digest reaches a merge group from multiple buckets."""
    carryover = []
    for batch in batches:
        for rows in slice_by_size(
            batch["spans"].value_lengths().to_numpy(), _WINDOWS_PER_BATCH
        ):
            span_lists = batch["spans"][rows]
            merge_groups = batch["meeting"][rows]
            spans = pa.RecordBatch.from_struct_array(span_lists.flatten())
            yield spans.filter(spans["digest"].is_null()).drop_columns("digest")

            spans = spans.append_column(
                "meeting", merge_groups.take(span_lists.value_parent_indices())
            )
            windows = pa.concat_batches(
                [*carryover, spans.filter(spans["digest"].is_valid())]
            )
            digest_codes = windows["digest"].dictionary_encode().indices.to_numpy()
            yield windows.filter(
                np.bincount(digest_codes)[digest_codes] > 1
            ).drop_columns(["digest", "meeting"])
            unique_windows = windows.take(np.unique(digest_codes, return_index=True)[1])
            carryover = [
                unique_windows.filter(
                    pc.equal(unique_windows["meeting"], merge_groups[-1])
                )
            ]


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    removed_spans = [merge_spans(doc_spans or ()) for doc_spans in spans.to_pylist()]

    def strip_spans(text: bytes, doc_spans: list[tuple[int, int]]) -> bytes:
        boundaries = [0, *(offset for span in doc_spans for offset in span), len(text)]
        return b"".join(
            text[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
        )

    remaining_bytes = pa.array(
        (
            strip_spans(text.as_py(), doc_spans)
            for text, doc_spans in zip(texts, removed_spans)
        ),
        texts.type,
    )
    span_list_type = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))
    return pa.StructArray.from_arrays(
        [pa.array(removed_spans, span_list_type), remaining_bytes], ["removed", "kept"]
    )
