"""Small test corpora. All text is synthetic."""

import random
from collections import Counter

import pyarrow.parquet as pq

from scoreduel.operators.frames import create_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Names that collide with the operators' intermediate and output columns.
CLASHING_NAMES = (
    "row doc_key uses _piece _pieces node first last copy bytes start stop spans lines kept cuts n_lines n_removed "
    "finding n_hit contaminated words n_words hash template chunk slots ids token_ids decoded group order range "
    "shard slot digest payload size header id vector score carried checksum odd.name"
).split()


def random_text(seed, num_words, vocabulary=2_000, letters="abcdefghij"):
    """Generate random words. The output is deterministic for the given arguments."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", letters)
    return " ".join(
        str(rng.randrange(vocabulary) * 7919).translate(digits_to_letters)
        for _ in range(num_words)
    )


def edge_case_documents():
    """Return documents covering null, blank, non-Latin and long text, null and duplicate IDs, and a duplicate row."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\n "),
        (903, "One"),
        (904, "ÉCOLE İstanbul Straße ΟΔΟΣ K 漢字かな 😀 no break \x00 \x1f 12½"),
        (None, None),
        (None, random_text("no id", 90)),
        (None, random_text("no id either", 90)),
        (905, random_text("reused id", 90)),
        (905, random_text("reused id again", 90)),
        (906, random_text("repeated row", 90)),
        (906, random_text("repeated row", 90)),
        (-907, "\n".join(random_text(line, 20) for line in range(2_000))),
    ]


def table(spark, rows, schema=DOCUMENT_SCHEMA, num_partitions=3):
    return create_dataframe(spark, rows, schema).repartition(num_partitions)


def with_clashing_columns(df):
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CLASHING_NAMES))


def read_stored_rows(folder, table_name, *columns):
    return list(
        zip(
            *pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def assert_same_multiset(actual, expected):
    assert Counter(map(_to_hashable, actual)) == Counter(map(_to_hashable, expected))


def _to_hashable(value):
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value
