import re

import pytest

from scoreduel.llm import license_texts, licenses, queries
from tests.llm.corpora import (
    assert_same_multiset,
    edge_case_documents,
    random_text,
    read_stored_rows,
    table,
    with_clashing_columns,
)

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
NOTICE = dict(license_texts.NOTICES)["mit-notice"].split()


def reference_license_scan(documents):
    for doc_id, text in documents:
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        ngrams = {
            (start, " ".join(words[start : start + width]))
            for start in range(len(words))
            for width in (2, 4)
        }
        positions = [start for start, ngram in ngrams if ngram in PHRASES]
        labels = ",".join(
            sorted({PHRASES[ngram] for _, ngram in ngrams if ngram in PHRASES})
        )
        yield doc_id, len(words), len(positions), min(positions, default=None), max(
            positions, default=None
        ), labels


def assert_base_matches(spark, folder, documents):
    actual = queries.license_scan(spark, folder).collect()
    assert_same_multiset([row[:6] for row in actual], reference_license_scan(documents))
    for row in actual:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert (0 < row.score <= 1) if row.labels else row.score == 0


def test_query_matches_reference_on_sample_data(spark, medium_folder):
    assert_base_matches(
        spark,
        medium_folder,
        read_stored_rows(medium_folder, "documents", "doc_id", "text"),
    )


@pytest.mark.parametrize("filled", [True, False])
def test_query_matches_reference_on_edge_cases(spark, tmp_path, filled):
    documents = filled * [
        *edge_case_documents(),
        *[(1, "CC-BY cc by, CC\nBY-NC and the mit_LICENSE")] * 2,
        (
            1,
            "GNU general public licence; submit license; MİT license; apache licenses; gnu general gnu public license",
        ),
        (None, "gnu GNU General Public License Apache License"),
        (2, "MIT License " * 5_000),
    ]
    with_clashing_columns(table(spark, documents)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_base_matches(spark, str(tmp_path), documents)


def test_fuzzy_matching_tolerates_insertions_and_deletions_but_rejects_fragments(spark):
    variants = {
        "verbatim": NOTICE,
        "inserted": NOTICE[:10] + ["or", "firm"] + NOTICE[10:],
        "dropped": NOTICE[:10] + NOTICE[12:20] + NOTICE[21:],
        "twice": NOTICE * 2,
        "half": NOTICE[:15],
        "far apart": NOTICE[:15] + random_text(0, 40).split() + NOTICE[15:],
        "out of order": sum(
            (
                NOTICE[start + 3 : start + 6] + NOTICE[start : start + 3]
                for start in range(0, 30, 6)
            ),
            [],
        ),
    }
    documents = [
        (n, " ".join(["preface", *words, "end"]))
        for n, words in enumerate(variants.values())
    ]
    actual = {
        list(variants)[n]: matches
        for n, _, matches in licenses.scan_licenses(table(spark, documents)).collect()
    }
    assert len(NOTICE) == 29
    assert actual == {
        "verbatim": [(1, 29, "mit-notice", 1.0)],
        "inserted": [(1, 31, "mit-notice", 1.0)],
        "dropped": [(1, 26, "mit-notice", 26 / 29)],
        "twice": [(1, 29, "mit-notice", 1.0), (30, 58, "mit-notice", 1.0)],
        "half": [],
        "far apart": [],
        "out of order": [],
    }


def test_custom_templates_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(licenses, "MAX_BROADCAST_BYTES", 0)
    custom_templates = [
        *[("word", "Copyleft", None)] * 2,
        (None, "left", 1.0),
        ("blank", "?", 1.0),
        ("null", None, 0.5),
    ]
    documents_df = table(spark, [(1, "left, copyleft")])
    for templates, expected_matches in (custom_templates, [(1, 1, "word", 1.0)]), (
        [],
        [],
    ):
        scanned_df = licenses.scan_licenses(
            documents_df, table(spark, templates, licenses.TEMPLATE_SCHEMA)
        )
        assert scanned_df.collect() == [(1, 2, expected_matches)]
