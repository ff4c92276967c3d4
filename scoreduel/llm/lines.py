"""Removal of repeated passages by overlapping windows of lines, in built-in functions only.

A single repeated line is often just a common sentence, while three in a row are boilerplate or a copy. Windows are
hashed and counted over the whole corpus, and every occurrence of one but the first is cut out of its document.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreduel.llm.documents import (
    DOC_KEY,
    TEXT,
    USES,
    document_key,
    to_keyed_rows,
    salted_join,
    sliding_windows,
)
from scoreduel.workspace import scratch_table

WINDOW_LINES = 3

_LINE_END = "\n"
_PADDING = " \t\r\f\v"


def remove_repeated_lines(
    documents: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Per input ``row`` (a struct of all its columns): the remaining ``text``, ``n_lines`` and ``n_removed``.

    A window is ``window_lines`` consecutive non-blank lines, compared without the white space around each. Its first
    occurrence stays: that with the smallest ``doc_id`` (null last, equal ids by a hash of their texts), and in it
    the earliest. Every other one loses its lines and the blank lines among them, also inside the same document.

    Windows are judged on the input. A null text stays null and has no lines, texts too short for a window are
    unchanged, and long ones count whole. Rows that repeat both id and text are one document, and each gets its
    result. No rows give none.
    """
    if window_lines < 1:
        raise ValueError("A window needs at least one line")
    windows = scratch_table(_hash_line_windows(documents, window_lines), "line-windows")
    place = F.struct(DOC_KEY, "first")
    counted = windows.groupBy("window").agg(
        F.min(place).alias("original"), F.count("*").alias(USES)
    )
    repeated = scratch_table(counted.filter(F.col(USES) > 1), "repeated-windows")
    later = salted_join(windows, repeated, "window", place).filter(
        place != F.col("original")
    )
    cuts = later.groupBy(DOC_KEY).agg(
        F.sort_array(F.collect_set(F.struct("first", "last"))).alias("cuts")
    )

    lines = F.split(F.col("row")[TEXT], _LINE_END).alias("lines")
    lined = (
        to_keyed_rows(documents)
        .join(cuts, DOC_KEY, "left")
        .select("row", "cuts", lines)
    )
    kept = lined.withColumn(
        "kept",
        F.when(F.col("cuts").isNull(), F.col("lines")).otherwise(_remaining_lines()),
    )
    return kept.select(
        "row",
        F.array_join("kept", _LINE_END).alias(TEXT),
        F.coalesce(F.array_size("lines"), F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce(F.array_size("lines") - F.array_size("kept"), F.lit(0))
        .cast("bigint")
        .alias("n_removed"),
    )


def deduplicate_document_lines(
    documents: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """The documents with all their columns and their remaining texts, less those that the cuts left blank."""
    outcome = remove_repeated_lines(documents, window_lines)
    emptied = (F.col("n_removed") > 0) & (
        F.btrim(TEXT, F.lit(_PADDING + _LINE_END)) == ""
    )
    return (
        outcome.filter(~emptied)
        .select(F.col("row").withField(TEXT, F.col(TEXT)).alias("row"))
        .select("row.*")
    )


def _hash_line_windows(documents: DataFrame, window_lines: int) -> DataFrame:
    """Each window's 128-bit digest, and the numbers of its ``first`` and ``last`` line, counted from 1."""

    def numbered(line: Column, index: Column) -> Column:
        return F.struct(
            (index + 1).alias("number"), F.btrim(line, F.lit(_PADDING)).alias("content")
        )

    lines = F.filter(
        F.transform(F.split(TEXT, _LINE_END), numbered),
        lambda line: line["content"] != "",
    )
    lined = documents.select(document_key(), lines.alias("lines"))
    neighbours = lined.select(DOC_KEY, F.inline(sliding_windows("lines", window_lines)))
    members = [F.col(str(shift)) for shift in range(window_lines)]
    return neighbours.filter(members[-1].isNotNull()).select(
        DOC_KEY,
        F.unhex(
            F.md5(F.concat_ws(_LINE_END, *(line["content"] for line in members)))
        ).alias("window"),
        members[0]["number"].alias("first"),
        members[-1]["number"].alias("last"),
    )


def _remaining_lines() -> Column:
    """The lines in the gaps of the sorted cuts. Cuts that overlap or touch leave no gap, which merges them."""
    after = F.array_prepend(F.col("cuts.last"), 0)
    before = F.array_append(F.col("cuts.first"), F.size("lines") + 1)
    gaps = F.zip_with(
        after,
        before,
        lambda low, high: F.slice(
            "lines", low + 1, F.greatest(high - low - 1, F.lit(0))
        ),
    )
    return F.flatten(gaps)
