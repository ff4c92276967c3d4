import hashlib

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from scoreduel.errors import DataError
from scoreduel.llm import bpe, queries
from scoreduel.llm.corpus import load_standard_tokenizer
from tests.llm.corpora import (
    assert_same_multiset,
    edge_case_documents,
    random_text,
    read_stored_rows,
    table,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def tokenizer(spark):
    return load_standard_tokenizer(spark)


@pytest.fixture(scope="module")
def library(tokenizer):
    return tiktoken.Encoding(
        "test",
        pat_str=tokenizer.pattern,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    )


@pytest.fixture(scope="module")
def unsplit_library(tokenizer):
    return tiktoken.Encoding(
        "whole", pat_str=r"[\s\S]+", mergeable_ranks=tokenizer.ranks, special_tokens={}
    )


@given(st.text(min_size=1) | st.text("aeth -", min_size=1, max_size=60))
@settings(max_examples=300, deadline=None)
def test_merge_pairs_matches_tiktoken(tokenizer, unsplit_library, word):
    assert bpe.merge_pairs(
        word.encode(), tokenizer.ranks
    ) == unsplit_library.encode_ordinary(word)


def test_query_matches_tiktoken(spark, medium_folder, library):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    documents = read_stored_rows(medium_folder, "documents", "doc_id", "text")
    encoded = [
        (doc_id, text, library.encode_ordinary(text)) for doc_id, text in documents
    ]
    expected = [
        (doc_id, len(ids), sha256_hex(" ".join(map(str, ids))), sha256_hex(text))
        for doc_id, text, ids in encoded
    ]
    assert_same_multiset(
        queries.bpe_round_trip(spark, medium_folder).collect(), expected
    )


@pytest.mark.parametrize("frequent_words", [0, 50, bpe.FREQUENT_WORDS])
def test_edge_cases_round_trip_for_any_frequent_word_limit(
    spark, tokenizer, library, frequent_words
):
    documents = [
        *edge_case_documents(),
        *((n, random_text(n, 40, vocabulary=200)) for n in range(100, 160)),
        (1, "It's  we'LL   don't\t\n\n x \x1c\x85  <|endoftext|> 1,234.50 ٣ é  "),
        (2, "ab" * 20_000 + "-" * 5_000),
    ]
    documents_df = with_clashing_columns(table(spark, documents))
    passthrough_columns = "doc_id", "chunk", "token_ids"
    encoded_df = bpe.encode(
        documents_df,
        tokenizer,
        passthrough_columns,
        frequent_words=frequent_words,
        chunk_bytes=2_000,
    )
    expected = [
        (doc_id, "extra", library.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in documents
    ]
    assert_same_multiset(bpe.decode(encoded_df, tokenizer).collect(), expected)


@pytest.mark.parametrize("documents", [[], [(1, None), (2, "")]])
def test_empty_input_produces_no_tokens(spark, tokenizer, documents):
    decoded_df = bpe.decode(bpe.encode(table(spark, documents), tokenizer), tokenizer)
    assert_same_multiset(
        decoded_df.collect(), [(doc_id, [], b"") for doc_id, _ in documents]
    )


def test_unknown_token_ids_decode_to_null(spark, tokenizer):
    rows = [(1, [64, 65]), (2, None), (3, [64, 50_256]), (4, [None]), (5, [-7])]
    decoded_df = bpe.decode(
        table(spark, rows, "n int, token_ids array<int>"), tokenizer
    )
    assert dict(decoded_df.select("n", "decoded").collect()) == {
        1: b"ab",
        2: b"",
        3: None,
        4: None,
        5: None,
    }


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(DataError):
        bpe.Tokenizer({b"a": 0})
