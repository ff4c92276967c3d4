"""Benchmark contamination detection with an Aho-Corasick automaton, in a single corpus scan and without a shuffle.

Corpus and benchmark texts are normalised to words joined by single spaces. The automaton indexes every sliding word
window of the benchmark's questions and answers, and matches are mapped back to offsets in the original text.
"""

import math
import re
import string
from collections.abc import Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreduel.errors import DataError
from scoreduel.llm.batches import merge_spans
from scoreduel.llm.documents import (
    DOC_ID,
    DOC_KEY,
    TEXT,
    alphanumeric_words,
    document_key,
    to_keyed_rows,
    utf8_bytes,
)
from scoreduel.operators.frames import union_all
from scoreduel.operators.skew import fits_broadcast
from scoreduel.workspace import scratch_table

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
AUTOMATON_BYTES = 4 << 20

_SCAN_RESULT_SCHEMA = "n_words bigint, items array<string>, spans array<struct<first_word: bigint, words: bigint, start: int, stop: int>>"
_SPAN_TYPE = pa.struct(
    {
        "first_word": pa.int64(),
        "words": pa.int64(),
        "start": pa.int32(),
        "stop": pa.int32(),
    }
)
_SCAN_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "items": pa.list_(pa.string()),
        "spans": pa.list_(_SPAN_TYPE),
    }
)

_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMALISATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


def benchmark_windows(
    benchmark: DataFrame,
    id_column: str = "item_id",
    text_columns: Sequence[str] = (TEXT,),
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """Return the distinct pairs of a normalised word ``window`` and the benchmark ``item`` that contains it.

    Questions and answers may be in separate columns; windows never span columns. A text shorter than ``window_words``
    yields one window, and a null or wordless text yields none. Items with a null id are still matched, but are not
    listed in the results.
    """
    item = F.col(id_column).cast("string").alias("item")
    texts = benchmark.select(item, F.explode(F.array(*text_columns)).alias(TEXT))
    tokenised = texts.select("item", alphanumeric_words().alias("words"))
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    windows = F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, window_words), " ")
    )
    return (
        tokenised.select(F.explode(windows).alias("window"), "item")
        .filter(F.col("window") != "")
        .distinct()
    )


def detect_contamination(
    documents: DataFrame,
    windows: DataFrame,
    min_hit_percent: int = MIN_HIT_PERCENT,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, the matched ``items`` and ``spans``, ``n_hit`` and ``contaminated`` per row.

    A word is a hit if it falls inside any matched window. ``spans`` are the maximal runs of hits, given as word
    indices and as character offsets in the original text. A document is contaminated if at least ``min_hit_percent``
    of its words are hits. Null and empty texts have no words and are clean, and long texts are never truncated. Rows
    are evaluated independently, regardless of id. An empty benchmark matches nothing, and other columns are ignored.
    """
    flagged = _flag_contaminated(
        documents.select(DOC_ID, TEXT), windows, min_hit_percent, automaton_bytes
    )
    return flagged.select(
        F.col("row")[DOC_ID].alias(DOC_ID), "finding.*", "n_hit", "contaminated"
    )


def drop_contaminated(
    documents: DataFrame,
    windows: DataFrame,
    min_hit_percent: int = MIN_HIT_PERCENT,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Drop the rows flagged by :func:`detect_contamination` and return the rest unchanged, with all their columns."""
    return (
        _flag_contaminated(documents, windows, min_hit_percent, automaton_bytes)
        .filter("NOT contaminated")
        .select("row.*")
    )


def _flag_contaminated(
    documents: DataFrame, windows: DataFrame, min_hit_percent: int, automaton_bytes: int
) -> DataFrame:
    """Flag contaminated rows, using several automata and one scan each if the windows exceed ``automaton_bytes``.

    All scans but the last materialise only their hits. The last scan merges those hits with its own.
    """
    *prior_partitions, last_partition = _partition_windows(windows, automaton_bytes)
    if prior_partitions:
        hits = _find_hits(documents, prior_partitions)
        rows = to_keyed_rows(documents).join(
            F.broadcast(hits) if fits_broadcast(hits) else hits, DOC_KEY, "left"
        )
    else:
        rows = documents.select(
            F.struct("*").alias("row"), _null_scan_result().alias("finding")
        )
    rows = rows.withColumn(
        "finding",
        _build_scan_column(
            last_partition, utf8_bytes(F.col("row")[TEXT]), F.col("finding")
        ),
    )

    n_hit = F.aggregate(
        "finding.spans.words",
        F.lit(0).cast("bigint"),
        lambda total, words: total + words,
    )
    is_contaminated = (n_hit > 0) & (
        100 * n_hit >= min_hit_percent * F.col("finding.n_words")
    )
    return rows.withColumns({"n_hit": n_hit, "contaminated": is_contaminated})


def _partition_windows(windows: DataFrame, automaton_bytes: int) -> list[DataFrame]:
    """Hash-partition the windows and check that each partition is small enough for one automaton."""
    windows = scratch_table(windows, "benchmark-windows")
    size_bytes = F.sum(F.octet_length(F.concat_ws(" ", "window", "item"))).alias("size")
    n_partitions = max(
        1, math.ceil((windows.select(size_bytes).first()[0] or 0) / automaton_bytes)
    )
    partition_id = F.pmod(F.xxhash64("window", "item"), F.lit(n_partitions))
    if (
        n_partitions > 1
        and not windows.groupBy(partition_id)
        .agg(size_bytes)
        .filter(F.col("size") > 4 * automaton_bytes)
        .isEmpty()
    ):
        raise DataError(
            "Single benchmark windows are too long for an automaton of this size"
        )
    return [windows.filter(partition_id == i) for i in range(n_partitions)]


def _find_hits(documents: DataFrame, partitions: Sequence[DataFrame]) -> DataFrame:
    """Return one ``finding`` per document that matches any window partition. Its spans may still overlap."""

    def scan_for_partition(partition: DataFrame) -> DataFrame:
        results = documents.select(
            document_key(),
            _build_scan_column(partition, utf8_bytes(), _null_scan_result()).alias(
                "finding"
            ),
        )
        return scratch_table(results.filter(F.size("finding.spans") > 0), "scan-hits")

    agg_exprs = (
        F.flatten(F.collect_set(f"finding.{name}")).alias(name)
        for name in ("items", "spans")
    )
    hits = (
        union_all(map(scan_for_partition, partitions))
        .groupBy(DOC_KEY)
        .agg(F.struct(*agg_exprs).alias("finding"))
    )
    return scratch_table(hits, "benchmark-hits")


def _null_scan_result() -> Column:
    return F.lit(None).cast(f"struct<{_SCAN_RESULT_SCHEMA}>")


def _build_automaton(windows: DataFrame) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for window, item in windows.select(
        F.col("window").cast("binary"), "item"
    ).collect():
        pattern = f" {window.decode('latin-1')} "
        if pattern not in automaton:
            automaton.add_word(pattern, (pattern.count(" ") - 1, []))
        if item is not None:
            automaton.get(pattern)[1].append(item)
    automaton.make_automaton()
    return automaton


def _build_scan_column(
    windows: DataFrame, text: Column, prior_result: Column
) -> Column:
    automaton = windows.sparkSession.sparkContext.broadcast(_build_automaton(windows))

    @F.arrow_udf(_SCAN_RESULT_SCHEMA)
    def scan_for_benchmark(texts: pa.Array, prior_results: pa.Array) -> pa.Array:
        pairs = zip(texts, prior_results.to_pylist())
        return pa.array(
            [_scan(text.as_py(), automaton.value, prior) for text, prior in pairs],
            _SCAN_RESULT_TYPE,
        )

    return scan_for_benchmark(text, prior_result)


def _scan(
    text: bytes, automaton: ahocorasick.Automaton, prior_result: dict | None
) -> tuple[int, list, list]:
    """Return a text's word count and its matched items and spans, merged with those in ``prior_result``."""
    words = text.translate(_NORMALISATION_TABLE).split()
    normalised = b" ".join([b"", *words, b""]).decode("latin-1")
    items = set(prior_result["items"] if prior_result else ())
    hits = [
        (span["first_word"], span["first_word"] + span["words"])
        for span in (prior_result["spans"] if prior_result else ())
    ]

    word_offset = position = 0
    for end, (length, item_ids) in automaton.iter(normalised) if len(automaton) else ():
        word_offset = word_offset + normalised.count(" ", position, end)
        position = end
        hits.append((word_offset - length, word_offset))
        items.update(item_ids)

    char_spans = (
        [word.span() for word in _WORD.finditer(text.decode(errors="replace"))]
        if hits
        else []
    )
    spans = [
        (start, stop - start, char_spans[start][0], char_spans[stop - 1][1])
        for start, stop in merge_spans(hits)
    ]
    return len(words), sorted(items), spans
