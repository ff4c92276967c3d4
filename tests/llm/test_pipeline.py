import pytest

import corpus_pipeline
from tests.llm.corpora import (
    CLASHING_NAMES,
    assert_same_multiset,
    edge_case_documents,
    random_text,
    table,
    with_clashing_columns,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
QUESTION = random_text("question", 30)


def write_corpus(spark, folder, documents, lang="xx"):
    rows = [
        (doc_id, text, lang if doc_id != 2 else None, None, None)
        for doc_id, text in documents
    ]
    with_clashing_columns(table(spark, rows, SCHEMA)).write.parquet(
        str(folder / "documents.parquet")
    )
    table(spark, [(1, QUESTION)], "item_id bigint, text string").write.parquet(
        str(folder / "benchmark.parquet")
    )
    return str(folder)


def test_pipeline_applies_every_stage_and_handles_edge_cases(spark, tmp_path):
    menu = "\n".join(random_text(f"menu {n}", 5) for n in range(3))
    essay = random_text("essay", 2_000)
    documents = [
        (1, f"{menu}\n{random_text('first', 60)}"),
        (2, f"{menu}\n{random_text('second', 60)}"),
        (3, menu),
        (4, essay),
        (5, f"{essay} abba"),
        (6, f"{random_text('leak', 60)} {QUESTION}"),
        (7, "404 - 500"),
    ]
    edge_cases = [row for row in edge_case_documents() if row[0] not in (903, 904)]
    result = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, documents + edge_cases)
    ).collect()

    expected = [
        documents[0],
        (2, random_text("second", 60)),
        documents[3],
        *{row for row in edge_cases if (row[1] or "").strip()},
    ]
    assert_same_multiset(
        [(row.doc_id, row.text, row.n_chars) for row in result],
        [(*row, len(row[1])) for row in expected],
    )
    assert all(
        row.lossless and row.n_tokens == len(row.token_ids) > 0 for row in result
    )
    assert {
        row[name] for row in result for name in CLASHING_NAMES if name != "token_ids"
    } == {"extra"}


@pytest.mark.parametrize(
    "documents", [edge_case_documents(), []], ids=["unlabelled", "empty"]
)
@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_preserves_schema_in_isolation(
    spark, tmp_path, documents, name, stage
):
    folder = write_corpus(spark, tmp_path, documents, lang=None)
    documents_df = spark.read.parquet(f"{folder}/documents.parquet")
    result_df = stage(spark, documents_df, folder)
    num_dropped = {"language_id": 4, "simhash_near_dedup": 4}.get(name, 0)
    assert len(result_df.collect()) == max(len(documents) - num_dropped, 0)
    assert name == "byte_bpe" or result_df.dtypes == documents_df.dtypes
