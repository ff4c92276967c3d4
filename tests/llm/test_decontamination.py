import hashlib
import re
from collections import defaultdict

import pytest

from scoreduel.llm import decontamination, queries
from scoreduel.workspace import scratch_table
from tests.llm.corpora import (
    assert_same_multiset,
    edge_case_documents,
    random_text,
    read_stored_rows,
    table,
    with_clashing_columns,
)
from tests.support import physical_plan

ITEM_SCHEMA = "item_id bigint, text string"


def tokenize(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def reference_contamination(documents, items):
    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            item_ids_by_window[words[start : start + 13]].add(item_id)
    for doc_id, text in documents:
        words = tokenize(text)
        hits = set()
        matched_ids = set()
        for width in set(map(len, item_ids_by_window)):
            for start in range(len(words) - width + 1):
                if words[start : start + width] in item_ids_by_window:
                    hits.update(range(start, start + width))
                    matched_ids.update(item_ids_by_window[words[start : start + width]])
        yield doc_id, len(words), len(hits), sorted(
            map(str, matched_ids - {None})
        ), bool(hits) and 20 * len(hits) >= len(words)


def build_benchmark_windows(spark, items):
    return decontamination.benchmark_windows(
        with_clashing_columns(table(spark, items, ITEM_SCHEMA))
    )


def test_query_matches_brute_force(spark, medium_folder):
    documents = read_stored_rows(medium_folder, "documents", "doc_id", "text")
    reference_rows = reference_contamination(
        documents, read_stored_rows(medium_folder, "benchmark", "item_id", "text")
    )
    expected = [
        (
            *counts,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            contaminated,
        )
        for *counts, ids, contaminated in reference_rows
    ]
    assert any(row[-1] for row in expected)
    assert_same_multiset(
        queries.benchmark_contamination(spark, medium_folder).collect(), expected
    )


@pytest.mark.parametrize("automaton_bytes", [decontamination.AUTOMATON_BYTES, 1_500])
def test_edge_cases_with_single_or_multiple_automata(spark, automaton_bytes):
    question = random_text("question", 30).split()
    items = [
        (10, " ".join(question)),
        *[(9, " ".join(question[:14]))] * 2,
        (3, "Ho, ho"),
        (4, "ÉCOLE"),
    ]
    items += [(5, None), (6, " ?! "), (7, random_text(1_999, 20)), (None, "one")]
    documents = [
        *edge_case_documents(),
        (1, "?\n".join(question).upper()),
        (2, " ".join(question[:12])),
        (3, f"{random_text(3.5, 247)} {' '.join(question[5:18])}"),
        (4, f"{random_text(4.5, 248)} {' '.join(question[5:18])}"),
        (5, "ho ho ho oho ho hoho école"),
    ]
    documents_df = with_clashing_columns(table(spark, documents))
    actual = decontamination.detect_contamination(
        documents_df,
        build_benchmark_windows(spark, items),
        automaton_bytes=automaton_bytes,
    )
    actual = actual.select(
        "doc_id", "n_words", "n_hit", "items", "contaminated"
    ).collect()
    assert_same_multiset(actual, reference_contamination(documents, items))
    assert {row.doc_id for row in actual if row.contaminated} == {1, 3, 5, 903, 904}


@pytest.mark.parametrize("few_hits", [True, False])
def test_multiple_automata_never_materialise_text_and_shuffle_it_at_most_once(
    spark, sample_folder, monkeypatch, few_hits
):
    written_columns = []

    def spy_scratch_table(rows, purpose):
        written_columns.extend(rows.columns)
        return scratch_table(rows, purpose)

    monkeypatch.setattr(decontamination, "scratch_table", spy_scratch_table)
    monkeypatch.setattr(decontamination, "fits_broadcast", lambda _: few_hits)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    documents = read_stored_rows(sample_folder, "documents", "doc_id", "text")
    items = [(doc_id, " ".join(text.split()[:25])) for doc_id, text in documents[:10]]
    documents_df = session.read.parquet(f"{sample_folder}/documents.parquet")
    clean_df = decontamination.drop_contaminated(
        documents_df, build_benchmark_windows(session, items), automaton_bytes=4_000
    )

    assert set(written_columns) == {"window", "item", "doc_key", "finding"}
    assert physical_plan(clean_df).count("Exchange hashpartitioning") == (
        0 if few_hits else 2
    )
    expected_ids = [
        doc_id
        for doc_id, *_, contaminated in reference_contamination(documents, items)
        if not contaminated
    ]
    assert len(expected_ids) < len(documents)
    assert_same_multiset([row.doc_id for row in clean_df.collect()], expected_ids)


def test_spans_locate_questions_and_answers_in_original_text(spark):
    items = [("q1", "What is two plus two?", "Just four")]
    benchmark_df = table(spark, items, "name string, question string, answer string")
    windows_df = decontamination.benchmark_windows(
        benchmark_df, "name", ["question", "answer"]
    )
    text = "漢字 ... WHAT  is\ntwo-plus-two?! Né: just, FOUR."
    spans = (
        decontamination.detect_contamination(table(spark, [(1, text)]), windows_df)
        .first()
        .spans
    )
    assert [text[span.start : span.stop] for span in spans] == [
        "WHAT  is\ntwo-plus-two",
        "just, FOUR",
    ]


def test_filter_preserves_clean_rows_and_handles_empty_inputs(spark):
    documents_df = with_clashing_columns(table(spark, edge_case_documents()))
    clean_df = decontamination.drop_contaminated(
        documents_df, build_benchmark_windows(spark, [(1, "one")])
    )
    assert_same_multiset(
        clean_df.collect(), documents_df.filter("doc_id IS DISTINCT FROM 903").collect()
    )
    assert decontamination.drop_contaminated(
        documents_df, build_benchmark_windows(spark, [])
    ).count() == len(edge_case_documents())
    assert (
        decontamination.detect_contamination(
            table(spark, []), build_benchmark_windows(spark, [(1, "one")])
        ).collect()
        == []
    )
