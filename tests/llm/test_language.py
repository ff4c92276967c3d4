import zlib
from collections import Counter

import pytest
import regex

from scoreduel.errors import DataError
from scoreduel.llm import language, queries
from tests.llm.corpora import (
    assert_same_multiset,
    edge_case_documents,
    random_text,
    read_stored_rows,
    table,
    with_clashing_columns,
)

SCHEMA = "doc_id bigint, text string, lang string"
GREEK = "αβγδεζηθικ"


def reference_profile(texts, size):
    words = [
        f" {word} "
        for text in texts
        for word in regex.findall(r"[\p{L}\p{M}]+", (text or "").lower())
    ]
    counts = Counter(
        word[start : start + n]
        for word in words
        for n in (1, 2, 3)
        for start in range(len(word) - n + 1)
    )
    return sorted(counts.keys() - {" "}, key=lambda ngram: (-counts[ngram], ngram))[
        :size
    ]


def reference_prediction(text, profiles):
    if not regex.search(r"\p{L}", text or ""):
        return "und", 0.0
    doc_profile = reference_profile([text], language.DOCUMENT_PROFILE_SIZE)
    penalty = language.PROFILE_SIZE
    distance, lang = min(
        (
            sum(
                abs(rank - profile.index(ngram)) if ngram in profile else penalty
                for rank, ngram in enumerate(doc_profile)
            ),
            lang,
        )
        for lang, profile in profiles.items()
    )
    return lang, 1 - distance / (penalty * len(doc_profile))


def labelled_documents():
    training_rows = [
        (n, random_text(n, 400, letters=GREEK), "el") for n in range(5)
    ] + [(5, "123 ?!", "digits"), (6, "xyz", None)]
    return training_rows + [(*row, "xx") for row in edge_case_documents()]


def test_held_out_accuracy(spark, medium_folder):
    labels = dict(read_stored_rows(medium_folder, "documents", "doc_id", "lang"))
    predictions = queries.language_predictions(spark, medium_folder).collect()
    assert_same_multiset(
        [row[:2] for row in predictions],
        [(n, zlib.crc32(str(n).encode()) % 4 == 2) for n in labels],
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) / len(is_correct) > 0.97


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (
            n,
            random_text(n, 30),
            "secret" if zlib.crc32(str(n).encode()) % 4 == 2 else "open",
        )
        for n in range(40)
    ]
    table(spark, [*rows, (None, "abc", None)], SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert {
        row.lang_pred
        for row in queries.language_predictions(spark, str(tmp_path)).collect()
    } == {"open"}


def test_profiles_and_predictions_match_reference_on_edge_cases(spark):
    rows = labelled_documents()
    documents_df = with_clashing_columns(table(spark, rows, SCHEMA))
    profiles = language.learn_profiles(documents_df)
    assert profiles == {
        lang: reference_profile(
            [text for _, text, label in rows if label == lang], language.PROFILE_SIZE
        )
        for lang in ("el", "xx")
    }
    predictions = documents_df.select(
        "doc_id", language.identify_language(profiles)
    ).collect()
    assert_same_multiset(
        predictions,
        [(doc_id, reference_prediction(text, profiles)) for doc_id, text, _ in rows],
    )


def test_ties_are_broken_alphabetically(spark):
    prediction = language.identify_language({"second": ["a", "b"], "first": ["a", "b"]})
    assert table(spark, [(1, "ab")]).select(prediction["lang"]).first()[0] == "first"


def test_filter_rejects_non_alphabetic_text_and_unknown_scripts(spark):
    profiles = language.learn_profiles(table(spark, labelled_documents(), SCHEMA))
    rows = [
        (1, random_text("new", 9)),
        (2, random_text("new", 9, letters=GREEK)),
        (3, "Съешь ещё"),
        (4, "12 + 3"),
        (5, None),
    ]
    documents_df = with_clashing_columns(table(spark, rows))
    assert_same_multiset(
        language.filter_by_language_score(documents_df, profiles).collect(),
        documents_df.filter("doc_id < 3").collect(),
    )
    assert language.filter_by_language_score(documents_df, {}).count() == 3


def test_empty_training_set_predicts_undetermined(spark):
    assert language.learn_profiles(table(spark, [], SCHEMA)) == {}
    assert table(spark, [(1, "words")]).select(language.identify_language({})).first()[
        0
    ] == ("und", 0.0)


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(DataError):
        language.learn_profiles(
            table(spark, [(n, "some words", str(n)) for n in range(3)], SCHEMA), size=5
        )
