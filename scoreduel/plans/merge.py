"""Job that merges delimited tape and score files into one Parquet dataset."""

import logging
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from scoreduel.operators.frames import create_dataframe
from scoreduel.operators.merge import merge_scores, preview
from scoreduel.operators.skew import profile_keys
from scoreduel.schemas import LOAN_ID, TAPE_FIELD_TYPES
from scoreduel.sources.delimited import (
    Delivery,
    infer_tape_types,
    read_scores,
    read_tape,
)
from scoreduel.sources.layout import TapeLayout
from scoreduel.sources.parquet import replace_folder, require_no_input_overlap
from scoreduel.workspace import run_concurrently, scratch_scope, scratch_table

log = logging.getLogger(__name__)


class TableShape(NamedTuple):
    """The row and column counts of a table."""

    rows: int
    columns: int


@dataclass(frozen=True)
class MergeResult:
    """The persisted merged rows, the input and output shapes, and a few preview rows."""

    rows: DataFrame
    tape: TableShape
    scores: TableShape
    merged: TableShape
    preview: list[Row]

    @property
    def match_rate(self) -> float:
        """The percentage of merged rows with a score row: 100 after an inner join, or 0 if the result is empty."""
        return 100.0 if self.merged.rows else 0.0

    def shapes(self) -> DataFrame:
        """Return the row and column counts of both inputs and the output as a DataFrame."""
        rows = [
            ("tape", *self.tape),
            ("scores", *self.scores),
            ("merged", *self.merged),
        ]
        return create_dataframe(
            self.rows.sparkSession,
            rows,
            "stage string, row_count bigint, column_count int",
        )


def merge_files(
    spark: SparkSession,
    tape_path: str,
    scores_path: str,
    layout_path: str,
    output_path: str,
    *,
    tape_header: bool = True,
    infer_types: bool = False,
    single_file: bool = False,
) -> MergeResult:
    """Call :func:`run_merge` on files, folders or globs of delimited text."""
    require_no_input_overlap(spark, output_path, [tape_path, scores_path, layout_path])
    tape = Delivery.from_files(spark, tape_path, header=tape_header)
    scores = Delivery.from_files(spark, scores_path)
    layout = TapeLayout.read(spark, layout_path)
    return run_merge(
        tape,
        scores,
        layout,
        output_path,
        infer_types=infer_types,
        single_file=single_file,
    )


@scratch_scope()
def run_merge(
    tape_files: Delivery,
    score_files: Delivery,
    layout: TapeLayout,
    output_path: str,
    *,
    infer_types: bool = False,
    single_file: bool = False,
) -> MergeResult:
    """Join tape and score records on loan ID, and overwrite ``output_path`` with all their columns.

    Nothing is validated or deduplicated here, so the output reflects the source data as delivered. Tape
    fields without a declared type remain strings unless ``infer_types`` is set, which costs an extra pass.
    """
    types = (
        infer_tape_types(tape_files, layout) if infer_types else {}
    ) | TAPE_FIELD_TYPES
    tape = read_tape(tape_files.lines, layout, types).drop("file_name", "misshapen")
    scores = read_scores(score_files).drop("file_name")
    # Text has no column pruning, so parse it once and materialise it. Key profiling then reads only one column.
    tape, scores = run_concurrently(
        tape.sparkSession,
        [partial(scratch_table, df, "records") for df in (tape, scores)],
    )
    profiles = profile_keys(LOAN_ID, tape, scores)
    merged = replace_folder(
        merge_scores(tape, scores, profiles), output_path, single_file=single_file
    )

    result = MergeResult(
        rows=merged,
        tape=TableShape(profiles[0].rows, len(tape.columns)),
        scores=TableShape(profiles[1].rows, len(scores.columns)),
        merged=TableShape(merged.count(), len(merged.columns)),
        preview=preview(merged).collect(),
    )
    log.info("Tape %s and scores %s gave %s", result.tape, result.scores, result.merged)
    log.info(
        "Match rate %.2f%%. First rows:\n%s",
        result.match_rate,
        "\n".join(map(str, result.preview)),
    )
    return result
