"""Streaming jobs that maintain one row per loan, using stateful aggregation and upserting only changed loans."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from scoreduel.operators.history import (
    build_delinquency_labels,
    get_latest_scores,
    standing_reports,
)
from scoreduel.schemas import LOAN_ID, PERIOD
from scoreduel.sources.keyed_table import KeyedTable
from scoreduel.streaming.job import LARGE_STATE_SETTINGS, StreamJob, deduplicate_stream


class LatestScores(StreamJob):
    """Maintains each loan's latest score and ``update_count``, its number of distinct score updates."""

    state_settings = LARGE_STATE_SETTINGS

    def __init__(self, updates: DataFrame, folder: str) -> None:
        super().__init__(updates.sparkSession, folder)
        self._updates = updates
        self._scores = KeyedTable(self.spark, f"{folder}/scores", [LOAN_ID])

    def writer(self) -> DataStreamWriter:
        deduplicated_df = deduplicate_stream(
            self._updates.filter(F.col(LOAN_ID).isNotNull()), "update_id"
        )
        latest_scores_df = get_latest_scores(
            deduplicated_df, F.count("*").alias("update_count")
        )
        return latest_scores_df.writeStream.outputMode("update").foreachBatch(
            self._upsert
        )

    def read(self) -> DataFrame:
        return self._scores.read()

    def _upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        self._scores.upsert(changes_df, version=batch_id)


class DelinquencyLabels(StreamJob):
    """Maintains each loan's delinquency label from monthly status reports.

    A correction can reverse an earlier delinquency, so the effective report for each month is also stored,
    and each updated loan is relabelled from its full history.
    """

    state_settings = LARGE_STATE_SETTINGS

    def __init__(self, reports: DataFrame, folder: str) -> None:
        super().__init__(reports.sparkSession, folder)
        self._reports = reports
        self._standing = KeyedTable(
            self.spark, f"{folder}/standing_reports", [LOAN_ID, PERIOD]
        )
        self._labels = KeyedTable(self.spark, f"{folder}/labels", [LOAN_ID])

    def writer(self) -> DataStreamWriter:
        return (
            standing_reports(self._reports)
            .writeStream.outputMode("update")
            .foreachBatch(self._relabel)
        )

    def read(self) -> DataFrame:
        return self._labels.read()

    def _relabel(self, changes_df: DataFrame, batch_id: int) -> None:
        changes_df = self._standing.upsert(changes_df, version=batch_id)
        history_df = self._standing.read(
            as_of=batch_id, matching=changes_df.select(LOAN_ID)
        )
        self._labels.upsert(build_delinquency_labels(history_df), version=batch_id)
