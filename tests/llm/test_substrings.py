import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scoreduel.llm import prefix_free, queries, substrings
from scoreduel.llm.batches import lengths_to_offsets
from tests.llm.corpora import (
    assert_same_multiset,
    edge_case_documents,
    random_text,
    read_stored_rows,
    table,
    with_clashing_columns,
)


def reference_substring_dedup(documents, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in documents]
    hash_counts = Counter(
        hash(text[i : i + length])
        for _, text in texts
        for i in range(len(text) - length + 1)
    )
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if hash_counts[hash(text[i : i + length])] > 1:
                duplicate_mask[i : i + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


@st.composite
def repetitive_texts(draw):
    fragments = draw(
        st.lists(
            st.text("ab\0", min_size=1, max_size=25).map(str.encode),
            min_size=1,
            max_size=4,
        )
    )
    text_strategy = st.lists(st.sampled_from(fragments), min_size=1, max_size=12).map(
        b"".join
    )
    return draw(st.lists(text_strategy, min_size=1, max_size=5))


@given(repetitive_texts(), st.integers(8, 40), st.sampled_from([1, 2, 5, 48]))
@settings(max_examples=400, deadline=None)
def test_prefix_free_parsing_builds_sorted_suffix_array(
    texts, depth, mean_phrase_bytes
):
    corpus = b"".join(texts)
    offsets = lengths_to_offsets([len(text) for text in texts])
    suffix_array, matches_next = prefix_free.build_suffix_array(
        np.frombuffer(corpus, np.uint8), offsets, depth, mean_phrase_bytes
    )
    assert sorted(suffix_array) == [
        i
        for start, end in zip(offsets, offsets[1:])
        for i in range(start, end - depth + 1)
    ]
    prefixes = [corpus[i : i + depth] for i in suffix_array]
    assert prefixes == sorted(prefixes)
    assert matches_next.tolist() == [a == b for a, b in zip(prefixes, prefixes[1:])]


def test_duplicate_texts_do_not_grow_dictionary():
    text = random_text("copied", 500).encode()

    def build_dictionary(num_copies):
        data = np.frombuffer(text * num_copies, np.uint8)
        return prefix_free.parse_texts(
            data, lengths_to_offsets([len(text)] * num_copies)
        ).dictionary

    assert len(build_dictionary(1)) > 20
    assert build_dictionary(30) == build_dictionary(1)


def test_query_matches_brute_force_reference(spark, medium_folder):
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in reference_substring_dedup(
            read_stored_rows(medium_folder, "documents", "doc_id", "text"), 400
        )
    ]
    assert any(0 < removed_bytes < size for _, size, removed_bytes, _, _ in expected)
    assert_same_multiset(
        queries.substring_dedup(spark, medium_folder).collect(), expected
    )


@pytest.mark.parametrize(
    ("length", "bucket_bytes"),
    [(400, substrings.BUCKET_BYTES), (400, 2_000), (21, 100)],
)
def test_dedup_matches_reference_on_edge_cases_and_across_buckets(
    spark, length, bucket_bytes
):
    passage, at_threshold, below_threshold, split_text = (
        random_text(seed, 200) for seed in ("passage", "just", "short", "halves")
    )
    documents = [
        *edge_case_documents(),
        *(
            (
                n,
                f"{random_text(-n, 30)} {passage[n : n + 420 + n]} {random_text(n + 0.5, 30)}",
            )
            for n in range(100, 160)
        ),
        *((1, f"<{at_threshold[:length]}>"), (2, f"[{at_threshold[:length]}]")),
        *(
            (3, f"<{below_threshold[: length - 1]}>"),
            (4, f"[{below_threshold[: length - 1]}]"),
        ),
        *((5, split_text[:300]), (6, split_text[300:600]), (7, split_text[:600])),
        *(
            (8, "x" * length),
            (9, "y" * (length + 1)),
            (10, "é" * 70_000),
            (11, "start " + "tick tock " * 90 + "end"),
        ),
        (12, f"{random_text('twice', 80)} between {random_text('twice', 80)}"),
    ]
    actual_df = substrings.remove_repeated_strings(
        with_clashing_columns(table(spark, documents)), length, bucket_bytes
    )
    assert_same_multiset(
        actual_df.collect(), reference_substring_dedup(documents, length)
    )


@pytest.mark.parametrize("documents", [[], [(1, None), (2, "")]])
def test_handles_empty_and_null_input(spark, documents):
    actual_df = substrings.remove_repeated_strings(table(spark, documents))
    assert_same_multiset(actual_df.collect(), reference_substring_dedup(documents, 400))
