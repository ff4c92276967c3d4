"""Access to a folder of input tables, each stored as ``<name>.parquet`` (a file or a folder of files)."""

import re
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from scoreduel.operators.cohort import build_cohort
from scoreduel.operators.merge import merge_scores, weighted_merge
from scoreduel.operators.quality import valid_loans
from scoreduel.schemas import INPUT_TABLES, to_ddl
from scoreduel.sources.delimited import Delivery
from scoreduel.sources.layout import TapeLayout


@dataclass(frozen=True)
class Portfolio:
    """Reads input tables with their declared schemas and builds the merged, cohort and valid loan datasets."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of an input table."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read an input table with its declared schema."""
        return self.spark.read.schema(to_ddl(INPUT_TABLES[name])).parquet(
            self.path(name)
        )

    def stream(self, name: str, files_per_batch: int = 1_000) -> DataFrame:
        """Read an input table as a stream of existing and new files."""
        # A glob is required for the streaming source to accept either a single file or a folder.
        escaped_folder = re.sub(r"([\\*?\[\]{}])", r"\\\1", str(self.folder))
        reader = self.spark.readStream.schema(to_ddl(INPUT_TABLES[name]))
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
            f"{escaped_folder}/{name}.{{parquet}}"
        )

    def delivery(self, name: str) -> Delivery:
        """Load delimited files from an input table that stores one row per line."""
        return Delivery.from_line_table(self.table(name))

    @cached_property
    def tape(self) -> DataFrame:
        """The loan tape, including FICO scores and delinquency statuses."""
        return self.table("loan_tape")

    @cached_property
    def scores(self) -> DataFrame:
        """The loans' VS4 scores."""
        return self.table("loan_scores")

    @cached_property
    def layout(self) -> TapeLayout:
        """The field layout of the tape files."""
        return TapeLayout.from_table(self.table("tape_layout"))

    def merged(self) -> DataFrame:
        """Join the tape to the scores, keeping all columns."""
        return merge_scores(self.tape, self.scores)

    def weighted_merge(self, *columns: str) -> DataFrame:
        """Return the given columns of the merged rows, weighted for aggregation."""
        return weighted_merge(self.tape, self.scores, columns)

    def cohort(self, *extra_columns: str) -> DataFrame:
        """Return the merged rows that have both scores and a known status, including any ``extra_columns``."""
        return build_cohort(self.tape, self.scores, *extra_columns)

    def valid_loans(self) -> DataFrame:
        """Return the merged rows that pass the comparison table's validation rules."""
        return valid_loans(self.tape, self.scores)
