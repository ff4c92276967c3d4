"""Corpus preprocessing pipeline: language ID, line deduplication, near-deduplication, decontamination, tokenization.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the directory of the input tables, and processes the full
output of the previous stage. Every stage handles nulls in any column, duplicate rows, an empty table and texts of any
length, and passes extra columns through regardless of their names.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreduel.llm import bpe, decontamination, language, lines, simhash
from scoreduel.llm.batches import configure_arrow_batch_size
from scoreduel.llm.corpus import read_table, load_standard_tokenizer
from scoreduel.llm.documents import TEXT, utf8_bytes
from scoreduel.operators.frames import named
from scoreduel.session import session_builder
from scoreduel.sources.parquet import replace_folder, require_no_input_overlap
from scoreduel.workspace import scratch_path, scratch_scope


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, contain no letters, or match none of the languages labelled in ``docs``."""
    configure_arrow_batch_size(spark)
    return language.filter_by_language_score(docs, language.learn_profiles(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate three-line windows (keeping the first), drop documents left blank, and recompute ``n_chars``."""
    return lines.deduplicate_document_lines(docs).withColumn(
        "n_chars", F.length(TEXT).cast("bigint")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents linked by a SimHash Hamming distance of at most 4, and keep the smallest id per cluster."""
    configure_arrow_batch_size(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words covered by 13-grams from the ``benchmark`` table."""
    configure_arrow_batch_size(spark)
    windows = decontamination.benchmark_windows(read_table(spark, sf_dir, "benchmark"))
    return decontamination.drop_contaminated(docs, windows)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace ``token_ids``, ``n_tokens`` and ``lossless`` (whether the decoded text matches the original).

    ``text`` is replaced with the decoded text, so a null text becomes an empty string.
    """
    configure_arrow_batch_size(spark)
    tokenizer = load_standard_tokenizer(spark)
    row_with_checksum = (
        F.struct("*").withField(TEXT, F.xxhash64(utf8_bytes())).alias("row")
    )
    decoded_df = bpe.decode(bpe.encode(docs, tokenizer, [row_with_checksum]), tokenizer)
    derived_cols = {
        TEXT: F.col("decoded").cast("string"),
        bpe.TOKEN_IDS: F.col(bpe.TOKEN_IDS),
        "n_tokens": F.size(bpe.TOKEN_IDS).cast("bigint"),
        "lossless": F.xxhash64("decoded") == F.col("row")[TEXT],
    }
    passthrough_cols = {
        name: F.col("row")[name]
        for name in docs.columns
        if name.lower() not in derived_cols
    }
    return decoded_df.select(named(passthrough_cols | derived_cols))


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final result.

    Each result is written as Parquet under its stage's name, in ``output`` (default: the shared scratch directory).
    """
    output = output or scratch_path(spark, "corpus")
    require_no_input_overlap(spark, output, [sf_dir])
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope():
            docs = replace_folder(stage(spark, docs, sf_dir), f"{output}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="the folder that receives each stage's result")
    arguments = parser.parse_args()
    run(session_builder().getOrCreate(), arguments.tables, arguments.output)
