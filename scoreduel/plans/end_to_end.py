"""Multi-stage pipelines."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreduel.functions.parsing import parse
from scoreduel.functions.statistics import sum_amounts
from scoreduel.operators.cohort import cohort_of_merged
from scoreduel.operators.frames import union_all
from scoreduel.operators.merge import merge_scores
from scoreduel.plans.analysis import run_analysis
from scoreduel.plans.extract import run_extract, skipped_archives
from scoreduel.plans.load import MERGED_TABLE, load_catalog_table, load_database_table
from scoreduel.plans.merge import MergeResult, run_merge
from scoreduel.plans.stages import RetryPolicy, StageLedger
from scoreduel.schemas import STATUS, UPB
from scoreduel.sources.database import Database
from scoreduel.sources.delimited import Delivery
from scoreduel.sources.layout import TapeLayout
from scoreduel.sources.parquet import replace_folder
from scoreduel.workspace import OwnFolder

log = logging.getLogger(__name__)


def run_end_to_end(
    archives: DataFrame,
    score_files: Delivery,
    layout: TapeLayout,
    output_folder: str,
    *,
    table: str = MERGED_TABLE,
    database: Database | None = None,
    retry: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Run the extract, merge, load, analyse and cleanup stages, and return the one-row report.

    The merged table is loaded into ``database`` if given, otherwise into the catalog. Writes
    ``skipped_archives``, ``merged``, ``analysis`` and ``report`` to ``output_folder``. Tapes are extracted to
    a per-run staging folder, which is kept for inspection if a stage fails permanently.
    """
    spark = archives.sparkSession
    raw_folder = OwnFolder.create(spark, "extracted-tapes")

    def extract() -> None:
        skipped = skipped_archives(archives, run_extract(archives, raw_folder.path))
        replace_folder(skipped, f"{output_folder}/skipped_archives")

    def merge() -> MergeResult:
        return run_merge(
            Delivery.from_files(spark, raw_folder.path),
            score_files,
            layout,
            f"{output_folder}/merged",
        )

    def load(merged: DataFrame) -> DataFrame:
        if database:
            return load_database_table(merged, database, table)
        return load_catalog_table(merged, f"{output_folder}/table", table)

    def analyse(loaded: DataFrame, merge_result: MergeResult) -> DataFrame:
        cohort = cohort_of_merged(
            loaded.withColumn(STATUS, parse(F.col(STATUS), "int"))
        )
        analysis_report = run_analysis(cohort, f"{output_folder}/analysis")
        shapes = {
            "tape": merge_result.tape,
            "score": merge_result.scores,
            "merged": merge_result.merged,
        }
        count_columns = [
            F.lit(shape.rows).cast("bigint").alias(f"{name}_rows")
            for name, shape in shapes.items()
        ]
        report = analysis_report.select(
            *count_columns, "samples", "correlation", "fico_auc", "vs4_auc"
        )
        return replace_folder(report, f"{output_folder}/report")

    retry.run("extract", extract)
    merge_result = retry.run("merge", merge)
    loaded = retry.run("load", lambda: load(merge_result.rows))
    report = retry.run("analyse", lambda: analyse(loaded, merge_result))
    log.info(
        "Removed %d bytes of extracted tapes", retry.run("clean up", raw_folder.remove)
    )
    return report


@dataclass(frozen=True)
class CohortPipeline:
    """A pipeline of merge, load and cohort stages that can resume after an interruption at any point.

    Each stage writes its output under ``folder``, overwriting any partial output from an interrupted attempt.
    """

    tape: DataFrame
    scores: DataFrame
    folder: str
    table: str = MERGED_TABLE

    @property
    def ledger(self) -> StageLedger:
        """The ledger that tracks completed stages."""
        return StageLedger(self.tape.sparkSession, f"{self.folder}/ledger")

    def stages(self) -> dict[str, Callable[[], object]]:
        """Return the stages keyed by name, in execution order."""
        return {
            "merge": lambda: replace_folder(
                merge_scores(self.tape, self.scores), self.path("merge")
            ),
            "load": lambda: load_catalog_table(
                self.output("merge"), self.path("load"), self.table
            ),
            "cohort": lambda: replace_folder(
                cohort_of_merged(self.output("load"), UPB), self.path("cohort")
            ),
        }

    def run(self, retry: RetryPolicy = RetryPolicy()) -> DataFrame:
        """Run the pending stages; return each stage's completing run, row count and total balance."""
        self.ledger.resume(self.stages(), retry)
        return union_all(
            self.output(stage).agg(
                F.lit(stage).alias("stage"),
                F.lit(run_id).alias("finished_in_run"),
                F.count("*").alias("row_count"),
                sum_amounts(UPB).alias("upb_total"),
            )
            for stage, run_id in self.ledger.finished().items()
        )

    def path(self, stage: str) -> str:
        """Return a stage's output path."""
        return f"{self.folder}/{stage}"

    def output(self, stage: str) -> DataFrame:
        """Read a stage's output."""
        return self.tape.sparkSession.read.parquet(self.path(stage))
