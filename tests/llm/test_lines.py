import pytest

from scoreduel.llm import lines, queries
from tests.llm.corpora import (
    assert_same_multiset,
    edge_case_documents,
    read_stored_rows,
    table,
    with_clashing_columns,
)


def reference_line_dedup(documents, width=3):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(documents), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        doc_lines = [] if text is None else text.split("\n")
        non_blank_lines = [
            (line_no, content)
            for line_no, line in enumerate(doc_lines)
            if (content := line.strip(" \t\r\f\v"))
        ]
        removed = set()
        for start in range(len(non_blank_lines) - width + 1):
            line_numbers, window = zip(*non_blank_lines[start : start + width])
            if window in seen:
                removed.update(range(line_numbers[0], line_numbers[-1] + 1))
            seen.add(window)
        deduplicated_text = "\n".join(
            line for line_no, line in enumerate(doc_lines) if line_no not in removed
        )
        results[doc_id, text] = (
            doc_id,
            len(doc_lines),
            len(removed),
            None if text is None else deduplicated_text,
        )
    return [results[row] for row in documents]


def documents_with_duplicate_lines():
    return [
        (2, "own\na\n\n  b\r\nc\nd\nend"),
        (1, "a\nb\nc\nd"),
        (3, "a\nb\nother\nc\nd"),
        (4, "a\nb\nc\nd\n"),
        (5, "x\ny\nz\nmiddle\nx\ny\nz\nb\nc\nd\nlast"),
        (6, "same\n" * 6),
        (None, "a\nb\nc\nnameless"),
    ]


def test_query_matches_sequential_reference(spark, medium_folder):
    expected = reference_line_dedup(
        read_stored_rows(medium_folder, "documents", "doc_id", "text")
    )
    assert any(0 < num_removed < num_lines for _, num_lines, num_removed, _ in expected)
    assert_same_multiset(queries.line_dedup(spark, medium_folder).collect(), expected)


@pytest.mark.parametrize("width", [1, 3])
def test_handles_edge_cases_and_frequent_boilerplate(spark, width):
    boilerplate_documents = [
        (n, f"title {n}\nmenu\nsearch\nlog in\nbody {n}") for n in range(1_000, 1_600)
    ]
    documents = (
        edge_case_documents()
        + documents_with_duplicate_lines() * 2
        + boilerplate_documents
    )
    actual_df = lines.remove_repeated_lines(
        with_clashing_columns(table(spark, documents)), width
    )
    actual_df = actual_df.select("row.doc_id", "n_lines", "n_removed", "text")
    assert_same_multiset(actual_df.collect(), reference_line_dedup(documents, width))


def test_removes_duplicate_lines_and_preserves_columns(spark):
    documents_df = with_clashing_columns(
        table(spark, [*documents_with_duplicate_lines(), (7, None), (8, "")])
    )
    deduplicated_df = lines.deduplicate_document_lines(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert dict(deduplicated_df.select("doc_id", "text").collect()) == {
        1: "a\nb\nc\nd",
        2: "own\nend",
        3: "a\nb\nother\nc\nd",
        5: "x\ny\nz\nmiddle\nlast",
        6: "same\n",
        7: None,
        8: "",
        None: "nameless",
    }


def test_empty_table(spark):
    assert lines.deduplicate_document_lines(table(spark, [])).collect() == []
