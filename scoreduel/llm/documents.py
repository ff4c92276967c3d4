"""Shared helpers for the corpus operators: document keys, word tokenisation and skew-aware joins."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreduel.workspace import shuffle_partitions

DOC_ID = "doc_id"
TEXT = "text"
DOC_KEY = "doc_key"
USES = "uses"

ROWS_PER_SALT = 256
MAX_SALTED_KEYS = 10_000

_ALPHANUMERIC_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def document_key() -> Column:
    """Return a non-null key that distinguishes documents even when their ids are null or duplicated.

    Keys sort by id, nulls last. Rows share a key only if both their id and their text are equal.
    """
    fields = (
        F.col(DOC_ID).isNull().alias("no_id"),
        F.col(DOC_ID).alias(DOC_ID),
        F.xxhash64(TEXT).alias("text_hash"),
    )
    return F.struct(*fields).alias(DOC_KEY)


def to_keyed_rows(documents: DataFrame) -> DataFrame:
    """Return each document's key and its columns, nested in a ``row`` struct to avoid column name collisions."""
    return documents.select(document_key(), F.struct("*").alias("row"))


def utf8_bytes(text: Column | str = TEXT) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def alphanumeric_words(text: Column | str = TEXT) -> Column:
    """Tokenise text into runs of digits, letters and non-ASCII characters, lowercasing only A-Z. Null yields []."""
    lowercased = F.translate(
        F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(_ALPHANUMERIC_WORD), 0)


def sliding_windows(array_column: str, width: int) -> Column:
    """Return the window starting at each array element as a struct with fields "0", "1", ..., padded with nulls."""
    return F.arrays_zip(
        *(
            F.slice(array_column, offset + 1, F.size(array_column)).alias(str(offset))
            for offset in range(width)
        )
    )


def find_skewed_keys(key_counts: DataFrame) -> DataFrame:
    """Return the rows of a materialised table with over 1/10,000 of its total ``uses``, so fewer than 10,000 rows."""
    total = key_counts.select(F.sum(USES)).scalar()
    return key_counts.filter(
        (F.col(USES) > ROWS_PER_SALT) & (F.col(USES) > total / MAX_SALTED_KEYS)
    )


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, salt_by: Column | str
) -> DataFrame:
    """Inner-join ``df`` to a materialised lookup table with unique keys and each key's row count in ``uses``.

    Keys returned by :func:`find_skewed_keys` are salted: their rows are distributed by a hash of ``salt_by``, and
    their lookup row is replicated for each salt value. Only the list of skewed keys is broadcast.
    """
    salts_per_key = F.least(
        F.ceil(F.col(USES) / ROWS_PER_SALT), F.lit(shuffle_partitions(df.sparkSession))
    )
    skewed_keys = F.broadcast(
        find_skewed_keys(lookup).select(key, salts_per_key.alias("_pieces"))
    )
    n_salts = F.coalesce("_pieces", F.lit(1))
    salted = df.join(skewed_keys, key, "left").withColumn(
        "_piece", F.pmod(F.xxhash64(salt_by), n_salts)
    )
    replicated = lookup.join(skewed_keys, key, "left").withColumn(
        "_piece", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        salted.drop("_pieces")
        .join(replicated.drop("_pieces", USES), [key, "_piece"])
        .drop("_piece")
    )
