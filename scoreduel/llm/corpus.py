"""Loaders for the input tables and tokenizer vocabularies used by the corpus operators."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from scoreduel.llm.batches import configure_arrow_batch_size
from scoreduel.llm.bpe import Tokenizer
from scoreduel.sources.files import Folder

VOCABULARY_FOLDER_VARIABLE = "TOKENIZER_DIR"
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"

_REPARTITION_BYTES_RANGE = range(2 << 20, 128 << 20)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``folder`` and configure the session's Arrow batch size for text processing.

    A single medium-sized file has one row group and would use only one core, so it is repartitioned across all cores.
    """
    configure_arrow_batch_size(spark)
    path = f"{folder}/{name}.parquet"
    df = spark.read.parquet(path)
    if (
        len(df.inputFiles()) == 1
        and Folder(spark, path).size() in _REPARTITION_BYTES_RANGE
    ):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def load_standard_tokenizer(
    spark: SparkSession, folder: str | None = None
) -> Tokenizer:
    """Load the 50k byte-level BPE tokenizer from ``folder``, defaulting to the local directory in TOKENIZER_DIR."""
    folder = folder or f"file:{Path(os.environ[VOCABULARY_FOLDER_VARIABLE]).resolve()}"
    return Tokenizer.from_rank_file(spark, f"{folder}/{VOCABULARY_FILE}")
