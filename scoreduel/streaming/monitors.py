"""Streaming jobs that maintain summary metrics. Their state does not grow with the number of loans."""

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from scoreduel.functions.loans import months_delinquent, is_valid_score, utc_date
from scoreduel.operators.agreement import compute_weighted_quarter_summary
from scoreduel.operators.cohort import label_tape, count_by_score
from scoreduel.operators.quality import violates_rules
from scoreduel.operators.roc import compare_cohort_auc
from scoreduel.operators.skew import weighted_join
from scoreduel.schemas import COPIES, FICO, LABEL, LOAN_ID, QUARTER, VS4
from scoreduel.sources.keyed_table import KeyedTable
from scoreduel.streaming.job import StreamJob
from scoreduel.streaming.static_side import StreamStaticJoin

_DAY = "report_day"


class DailyQualityMonitor(StreamJob):
    """Counts null keys, out-of-range values and unknown statuses in the tape stream, per UTC day."""

    def __init__(self, tape: DataFrame, folder: str) -> None:
        super().__init__(tape.sparkSession, folder)
        self._tape = _with_report_day(tape)
        self._days = KeyedTable(self.spark, f"{folder}/days", [_DAY])

    def writer(self) -> DataStreamWriter:
        violation_counts = [
            F.count_if(violates_rules(self._tape, f"chk_{name}_range")).alias(
                f"{name}_violations"
            )
            for name in ("fico", "ltv", "dti")
        ]
        daily_metrics_df = self._tape.groupBy(_DAY).agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col(LOAN_ID).isNull()).alias("null_ids"),
            *violation_counts,
            F.count_if(months_delinquent().isNull()).alias("unknown_statuses"),
        )
        return daily_metrics_df.writeStream.outputMode("complete").foreachBatch(
            self._days.replace
        )

    def read(self) -> DataFrame:
        return self._days.read()


class _CountMonitor(StreamJob):
    """Base class for monitors that accumulate counts across micro-batches and derive exact metrics from them.

    Counts are stored in a table rather than in streaming state, so that the upstream join runs as a batch
    query and can pre-aggregate skewed loan IDs.
    """

    count_key: tuple[str, ...]
    figure_key: str

    def __init__(self, stream: DataFrame, folder: str) -> None:
        super().__init__(stream.sparkSession, folder)
        self._stream = stream
        self._counts = KeyedTable(self.spark, f"{folder}/counts", self.count_key)
        self._figures = KeyedTable(self.spark, f"{folder}/figures", [self.figure_key])

    @abstractmethod
    def count(self, batch_df: DataFrame) -> DataFrame:
        """Return the ``count_key`` columns and additive counts for a micro-batch."""

    @abstractmethod
    def summarise(self, counts: DataFrame) -> DataFrame:
        """Compute summary metrics from the cumulative counts."""

    def writer(self) -> DataStreamWriter:
        return self._stream.writeStream.foreachBatch(self._add)

    def read(self) -> DataFrame:
        return self._figures.read()

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        counts = self.count(batch_df)
        if batch_id > 0:
            counts = counts.unionByName(self._counts.read(as_of=batch_id - 1))
        sum_exprs = [
            F.sum(name).alias(name)
            for name in counts.columns
            if name not in self.count_key
        ]
        cumulative_counts = self._counts.replace(
            counts.groupBy(*self.count_key).agg(*sum_exprs), batch_id
        )
        self._figures.replace(self.summarise(cumulative_counts), batch_id)


class QuarterMonitor(_CountMonitor):
    """Maintains the quarterly score summary by joining streaming scores to a static tape."""

    count_key = (QUARTER, FICO, VS4)
    figure_key = QUARTER

    def __init__(self, tape: DataFrame, scores: DataFrame, folder: str) -> None:
        valid_scores = scores.filter(is_valid_score(VS4) & F.col(QUARTER).isNotNull())
        super().__init__(valid_scores.select(LOAN_ID, QUARTER, VS4), folder)
        self._tape = StreamStaticJoin(
            tape.filter(is_valid_score(FICO)).select(LOAN_ID, FICO)
        )

    def count(self, batch_df: DataFrame) -> DataFrame:
        return self._tape.join(batch_df, weighted_join).select(*self.count_key, COPIES)

    def summarise(self, counts: DataFrame) -> DataFrame:
        return compute_weighted_quarter_summary(counts)


class AucMonitor(_CountMonitor):
    """Tracks ROC AUC for both scores over sliding windows of ``window_days`` days, starting at each UTC midnight.

    Loans are counted once, on their report day; only the daily counts are exploded across overlapping windows.
    """

    count_key = (_DAY, "score_name", "score")
    figure_key = "window_start"

    def __init__(
        self, tape: DataFrame, scores: DataFrame, folder: str, window_days: int = 7
    ) -> None:
        super().__init__(
            label_tape(_with_report_day(tape)).select(LOAN_ID, FICO, LABEL, _DAY),
            folder,
        )
        self._scores = StreamStaticJoin(scores.select(LOAN_ID, VS4).dropna())
        self._days = window_days

    def count(self, batch_df: DataFrame) -> DataFrame:
        return count_by_score(self._scores.join(batch_df, weighted_join), [_DAY])

    def summarise(self, counts: DataFrame) -> DataFrame:
        day_offset = F.explode(F.sequence(F.lit(0), F.lit(self._days - 1)))
        exploded_df = counts.withColumn("offset", day_offset)
        windowed_df = exploded_df.withColumn(
            self.figure_key, F.date_sub(_DAY, "offset")
        )
        return compare_cohort_auc(windowed_df, [self.figure_key]).drop("winner")


def _with_report_day(tape: DataFrame) -> DataFrame:
    return tape.filter(F.col("reported_at").isNotNull()).withColumn(
        _DAY, utc_date("reported_at")
    )
